"""Tests for persisted logs, reports and merged tables, including failed and repeated writes."""

from pathlib import Path

import pytest
from pyspark.sql.functions import collect_list, lit

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.plant import timestamp_at
from weirwatch.operators import batches
from weirwatch.sources import metric_log
from weirwatch.sources.metric_log import BatchCounts, MetricLog
from weirwatch.sources.resource_log import read_samples
from weirwatch.sources.small import (
    collect_as_arrow,
    read_report,
    create_small_dataframe,
    write_report,
)
from weirwatch.sources.tables import BATCH_LOG_LINES, BATCH_LOGS
from weirwatch.sources.versions import read_current_table, publish_table
from weirwatch.stores.batch_table import BatchStore
from weirwatch.stores.partitioned import PartitionedTable
from weirwatch.stores.verdict_table import PredictionStore

# Batch row count and latency, followed by the two rates expected in its log line.
RATES = [
    (0, 544, "0.00", "0.00"),
    (919, 1856, "183.80", "495.15"),
    (2474, 543, "494.80", "4556.17"),
    (7, 0, "1.40", "0.00"),
    (1, 1600, "0.20", "0.63"),
    (201, 200_000, "40.20", "1.01"),
]


def test_live_and_exported_logs_report_same_rates(spark, tmp_path):
    live_log = MetricLog(str(tmp_path / "live.csv"))
    for batch_id, (num_rows, latency_ms, *_) in enumerate(RATES):
        live_log.append(
            spark, batch_id, BatchCounts(num_rows, num_rows, 0), latency_ms, 5000
        )
    lines = (tmp_path / "live.csv").read_text().splitlines()
    assert [tuple(line.split(",")[-2:]) for line in lines[1:]] == [
        case[2:] for case in RATES
    ]

    metrics_df = batches.with_logged_rates(
        live_log.read(spark).withColumn("run_id", lit(3))
    )
    export_dir = Path(metric_log.export_logs(metrics_df, str(tmp_path / "export")))
    files = export_dir.glob("*/run_id=3/part-*")
    assert "".join(file.read_text() for file in sorted(files)).splitlines() == lines


def test_large_log_is_exported_as_ordered_part_files_with_one_header(
    spark, awkward_dir, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    metrics_df = batches.with_logged_rates(
        batches.deduplicate_batches(BATCH_LOGS.read(spark, awkward_dir))
    )
    export_dir = Path(metric_log.export_logs(metrics_df, str(tmp_path)))
    assert len(list(export_dir.glob(f"*/run_id={2**62}/part-*"))) > 1
    for run_id, batch_ids in collect_sorted_rows(
        metrics_df.groupBy("run_id").agg(collect_list("batch_id"))
    ):
        files = sorted(export_dir.glob(f"*/run_id={run_id}/part-*"))
        header, *lines = "".join(file.read_text() for file in files).splitlines()
        assert header == metric_log.HEADER
        assert [int(line.split(",")[1]) for line in lines] == sorted(batch_ids)


def test_export_writes_separate_csv_logs_for_thousands_of_runs(spark, tmp_path):
    num_runs = 5_050
    logs_df = spark.range(2 * num_runs).selectExpr(
        "id DIV 2 AS run_id",
        "id % 2 AS batch_id",
        "timestamp_ntz'2025-03-09 02:30' AS logged_at",
        *(f"id AS {name}" for name in batches.METRIC_COLUMNS),
    )
    export_dir = Path(
        metric_log.export_logs(batches.with_logged_rates(logs_df), str(tmp_path))
    )
    run_dirs = list(export_dir.glob("bucket=*/run_id=*"))
    assert len(run_dirs) == num_runs
    for run_dir in run_dirs:
        header, *lines = "".join(
            file.read_text() for file in sorted(run_dir.glob("part-*"))
        ).split()
        assert header == metric_log.HEADER
        assert [(line.count(","), line.split(",")[1]) for line in lines] == [
            (7, "0"),
            (7, "1"),
        ]


def test_local_export_writes_only_part_files_and_matches_remote_export(spark, tmp_path):
    mount_key = "fs.viewfs.mounttable.logs.link./mounted"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    rows = [(run_id, 0, timestamp_at(0), 5, 4, 1, 10) for run_id in (-1, 7, None)]
    metrics_df = batches.with_logged_rates(
        create_small_dataframe(spark, rows, BATCH_LOGS.schema)
    )
    local_path = metric_log.export_logs(metrics_df, str(tmp_path / "logs 100%"))
    remote_path = metric_log.export_logs(metrics_df, "viewfs://logs/mounted/remote")
    assert spark.read.text(local_path).count() == 6
    assert_rows_equal(spark.read.text(local_path), spark.read.text(remote_path))
    assert {file.name[:5] for file in Path(local_path).glob("*/run_id=*/*")} == {
        "part-"
    }


@pytest.mark.parametrize("lost_bytes", [1, 2, 30])
def test_batch_retried_after_truncated_log_line_is_counted_once(
    spark, tmp_path, lost_bytes
):
    log_path = tmp_path / "metrics.csv"
    log = MetricLog(str(log_path))
    log.append(spark, 0, BatchCounts(3, 2, 1), 10, 5000)
    log_path.write_bytes(log_path.read_bytes()[:-lost_bytes])
    log.append(spark, 0, BatchCounts(3, 2, 1), 20, 5000)
    assert_rows_equal(log.read(spark).select("batch_id", "latency_ms"), [(0, 20)])


def test_read_samples_parses_resource_log(spark, tmp_path):
    header = "timestamp,process_cpu_percent,system_relative_cpu,ram_rss_mb,ram_vms_mb"
    (tmp_path / "log.csv").write_text(
        f"{header}\n1741487400.346115,153.0,38.25,2.5,4.0\n1741487401.5,,\n"
    )
    expected = [
        (6, timestamp_at(0.346115), 153.0, 2_621_440, 4_194_304),
        (6, timestamp_at(1.5), None, None, None),
    ]
    assert_rows_equal(
        read_samples(spark, str(tmp_path / "log.csv"), run_id=6), expected
    )


def test_batch_log_merge_is_idempotent(spark, awkward_dir, tmp_path):
    store = BatchStore(spark, str(tmp_path))
    lines_df = BATCH_LOG_LINES.read(spark, awkward_dir)
    store.merge_rows(BATCH_LOGS.read(spark, awkward_dir))
    merged_df = store.merge(lines_df)
    assert_rows_equal(
        merged_df.select("action").distinct(), [("kept",), ("updated",), ("inserted",)]
    )
    assert_rows_equal(
        store.merge(lines_df), merged_df.withColumn("action", lit("kept"))
    )
    assert_rows_equal(store.read(), merged_df.drop("action"))
    assert "disk full" in {row.line for row in store.invalid_lines().collect()}


def test_single_run_merge_rewrites_only_affected_bucket(spark, awkward_dir, tmp_path):
    store = BatchStore(spark, str(tmp_path))
    logs_df = BATCH_LOGS.read(spark, awkward_dir)
    deduplicated_df = batches.deduplicate_batches(logs_df)
    assert_rows_equal(
        store.merge_rows(logs_df), deduplicated_df.withColumn("action", lit("inserted"))
    )
    line = (17, 1, "2025-03-09T02:30:01,500,3,2,1,40,0.60,75.00")
    merged_df = store.merge(
        create_small_dataframe(spark, [line], BATCH_LOG_LINES.schema)
    )
    unchanged_rows = [(*row, "kept") for row in collect_sorted_rows(deduplicated_df)]
    assert_rows_equal(
        merged_df,
        [*unchanged_rows, (17, 500, timestamp_at(1), 3, 2, 1, 40, "inserted")],
    )
    bucket_counts = [
        len(list(tmp_path.glob(f"batches/v00000{n}/bucket=*"))) for n in (1, 2)
    ]
    assert bucket_counts[0] > bucket_counts[1] == 1


def test_failed_merge_leaves_all_partitions_unchanged(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "id bigint, part bigint", "part")
    df = spark.range(100).selectExpr("id", "id % 4 AS part")
    table.merge(df, lambda existing_df, incoming_df: incoming_df)
    failing_expr = "if(id = 99, raise_error('made-up'), -id) AS id"
    with pytest.raises(Exception, match="made-up"):
        table.merge(
            df,
            lambda existing_df, incoming_df: incoming_df.selectExpr(
                failing_expr, "part"
            ),
        )
    assert_rows_equal(table.read(), df)


def create_daily_predictions_df(spark, *rows_per_day):
    """Create a predictions DataFrame, assigning the row lists to consecutive days."""
    schema = (
        "run_id bigint, partition_no bigint, msg_offset bigint, model_name string, "
        "prediction double, sent_at timestamp_ntz"
    )
    timestamped_rows = [
        (*row, timestamp_at(day * 86_400))
        for day, rows in enumerate(rows_per_day)
        for row in rows
    ]
    return create_small_dataframe(spark, timestamped_rows, schema)


def test_prediction_merge_is_idempotent(spark, tmp_path):
    old_rows = [(1, 0, 0, "forest", 1.0), (1, 0, 1, "forest", 1.0)]
    new_rows = [(1, 0, 1, "boosted", 0.0), (1, 1, 1, "boosted", 1.0)]
    store = PredictionStore(spark, str(tmp_path))
    store.merge(create_daily_predictions_df(spark, old_rows))
    for _ in range(2):
        store.merge(create_daily_predictions_df(spark, new_rows))
        assert_rows_equal(store.read(), [old_rows[0], *new_rows])


def test_prediction_merge_rewrites_only_affected_day_partitions(spark, tmp_path):
    old_rows = [(1, 0, offset, "forest", 1.0) for offset in range(3)]
    new_rows = [(1, 0, offset, "boosted", 0.0) for offset in (2, 3)]
    store = PredictionStore(spark, str(tmp_path))
    store.merge(create_daily_predictions_df(spark, old_rows[:1], old_rows[1:]))
    merged_df = store.merge(
        create_daily_predictions_df(spark, [], new_rows[:1], new_rows[1:])
    )
    actions = [(None, "kept"), (None, "kept"), (1.0, "updated"), (None, "inserted")]
    assert_rows_equal(
        merged_df,
        [row + action for row, action in zip(old_rows[:2] + new_rows, actions)],
    )
    rewritten_partitions = sorted(path.name for path in tmp_path.glob("v000002/day=*"))
    assert rewritten_partitions == ["day=2025-03-10", "day=2025-03-11"]


def test_failed_publish_preserves_previous_table_version(spark, tmp_path):
    publish_table(spark.range(3), str(tmp_path))
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "if(id = 99, raise_error('made-up'), id) AS id"
    )
    with pytest.raises(Exception, match="made-up"):
        publish_table(failing_df, str(tmp_path))
    assert_rows_equal(read_current_table(spark, str(tmp_path)), spark.range(3))


def test_write_report_overwrites_previous_report(spark, tmp_path):
    for num_rows in (5, 2):
        write_report(spark, str(tmp_path), figures=spark.range(num_rows))
    assert_rows_equal(read_report(spark, str(tmp_path), "figures"), [(0,), (1,)])


def test_collect_as_arrow_raises_above_row_limit_instead_of_truncating(spark):
    assert collect_as_arrow(spark.range(10), 10).num_rows == 10
    with pytest.raises(ValueError, match="at most 9 rows"):
        collect_as_arrow(spark.range(10), 9)
