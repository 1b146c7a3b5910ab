"""Test the CLI end to end, from CSV input to predictions and a run summary."""

import signal
import time
from dataclasses import replace
from threading import Thread

import pytest
from pyspark.sql.functions import lit, nullif

from tests import plant
from tests.compare import assert_rows_equal
from weirwatch.cli import main
from weirwatch.models.base import DamagedModelWarning
from weirwatch.models.store import load_model
from weirwatch.plans.readings import class_balance
from weirwatch.sources.metric_log import MetricLog
from weirwatch.sources.small import read_report
from weirwatch.sources.tables import DATASET_LINES, MESSAGES, READINGS, RUNS, TREE_NODES
from weirwatch.streaming.routing import route_by_run_model
from weirwatch.streaming.sinks import FolderSink


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `@` to the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_train_produce_detect_and_summarize(spark, run, tmp_path, capsys):
    records = [plant.NORMAL_RECORD, plant.NORMAL_RECORD, plant.ATTACK_RECORD] * 20
    (tmp_path / "data.csv").write_text(
        "\n".join([plant.HEADER, *map(plant.csv_line, records)])
    )
    (tmp_path / "usage.csv").write_text("1741487400.5,150.0,37.5,100.0,200.0\n")

    run("train logistic --dataset @data.csv --model @model --report @report")
    run("load-test --dataset @data.csv --target @topic --total 90 --no-wait")
    stream_args = "--model logistic @model --source @topic --drain"
    run(
        f"detect {stream_args} --sink @records --log @metrics.csv --checkpoint @progress"
    )
    route_counts_df = (
        FolderSink(str(tmp_path / "records"))
        .read(spark)
        .groupBy("route", "label")
        .count()
    )
    assert_rows_equal(route_counts_df, [("normal", 0.0, 120), ("anomaly", 1.0, 60)])

    run(f"monitor confusion {stream_args} --table @confusion --checkpoint @watched")
    run("summarize --log @metrics.csv --resource-log @usage.csv --cores 4")
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|0|60|0|0|120|0|1.0|" in stdout
    assert "total_rows|180" in stdout
    assert "mean_system_cpu|37.5" in stdout


@pytest.mark.parametrize(
    ("training", "kinds"),
    [
        ("boosted --trees 2 --max-depth 2", ["boosted"]),
        ("network --epochs 3 --batch-rows 16 --shards 2", ["network", "network_graph"]),
    ],
)
def test_trains_and_serves_model_with_custom_schema(
    spark, run, tmp_path, training, kinds
):
    # Synthetic readings from a plant with a different schema.
    lines = [f"{n % 7},{n % 2},{10 * (n % 2) + n % 3}" for n in range(300)]
    (tmp_path / "data.csv").write_text("\n".join(["Inlet_Flow,label,pH", *lines]))
    run(
        f"train {training} --own-columns --dataset @data.csv --model @model --report @report"
    )
    run(
        "load-test --own-columns --dataset @data.csv --target @topic --total 50 --no-wait"
    )
    for kind in kinds:
        output_args = (
            f"--sink @{kind}/out --log @{kind}/log --checkpoint @{kind}/progress"
        )
        run(f"detect --model {kind} @model --source @topic {output_args} --drain")
        output_df = spark.read.json(str(tmp_path / kind / "out"))
        assert {"Inlet_Flow", "pH"} < set(output_df.columns)
        assert_rows_equal(
            output_df.groupBy("route", "label").count(),
            [("normal", 0, 50), ("anomaly", 1, 50)],
        )


def test_options_configure_hyperparameters_and_train_test_split(
    spark, run, small_dir, tmp_path
):
    path_args = (
        f"--dataset {DATASET_LINES.path(small_dir)} --model @model --report @report"
    )
    run(
        f"train forest --trees 3 --max-depth 2 --bins 8 --seed 7 --test-share 0.5 {path_args}"
    )
    classifier = load_model(spark, str(tmp_path / "model"), "forest").classifier
    actual_params = (
        classifier.getNumTrees,
        classifier.getMaxDepth(),
        classifier.getMaxBins(),
        classifier.getSeed(),
    )
    assert actual_params == (3, 2, 8, 7)
    counts = read_report(spark, str(tmp_path / "report"), "rows").first()
    assert counts.test_rows == pytest.approx(counts.total_rows / 2, rel=0.2)
    with pytest.raises(SystemExit, match="forest takes no --l1-share"):
        run(f"train forest --l1-share 0.5 {path_args}")


def test_network_detector_applies_null_fill_and_epsilon_options(
    spark, run, models, small_dir, tmp_path
):
    messages_df = plant.messages(
        spark, [plant.payload(plant.NORMAL_RECORD, dam_level=None)]
    )
    messages_df.write.parquet(str(tmp_path / "topic"))
    run(
        f"detect --model network {small_dir} --null-fill 30 --epsilon 0.5 "
        "--source @topic --sink @out --log @log --checkpoint @progress --drain"
    )
    base_model = models["network"]
    adjusted_model = replace(
        base_model,
        scaler=replace(
            base_model.scaler, stds=[s + 0.5 for s in base_model.scaler.stds]
        ),
    )
    expected = adjusted_model.score(
        plant.create_readings_df(spark, [plant.NORMAL_RECORD | {"dam_level": 30}])
    ).first()
    actual = FolderSink(str(tmp_path / "out")).read(spark).first()
    assert actual.probability == pytest.approx(expected.probability, rel=1e-4)


def test_training_without_usable_records_fails_and_saves_nothing(run, tmp_path):
    (tmp_path / "data.csv").write_text(f"{plant.HEADER}\n1,2,3\n")
    with pytest.raises(SystemExit, match="no usable records"):
        run("train network --dataset @data.csv --model @model --report @report")
    assert not (tmp_path / "model").exists()


def test_detect_rejects_corrupted_model(spark, run, small_dir, tmp_path):
    nodes_df = TREE_NODES.read(spark, small_dir)
    corrupted_df = nodes_df.withColumn("threshold", nullif("threshold", lit(0.5)))
    corrupted_df.write.parquet(TREE_NODES.path(tmp_path))
    with pytest.raises(DamagedModelWarning):
        run(
            "detect --model forest @ --source @topic --sink @out --log @log --checkpoint @progress"
        )


def test_query_writes_result_to_output_path(spark, run, small_dir, tmp_path):
    run(f"query class_balance --data-dir {small_dir} --output @result")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "result")), class_balance(spark, small_dir)
    )


def test_query_writes_report_to_workspace(spark, run, small_dir, tmp_path):
    run(f"query split_random --data-dir {small_dir} --workspace @split")
    counts = read_report(spark, str(tmp_path / "split"), "rows").first()
    assert counts.total_rows == READINGS.read(spark, small_dir).count()
    with pytest.raises(SystemExit, match="keeps no files"):
        run(f"query class_balance --data-dir {small_dir} --workspace @balance")


def test_detect_routes_by_run_model_and_respects_max_messages(
    spark, run, models, awkward_dir, tmp_path
):
    messages_df = MESSAGES.read(spark, awkward_dir)
    messages_df.coalesce(1).write.parquet(str(tmp_path / "topic"))
    run(
        f"detect --routing model-per-run --model boosted {awkward_dir} --runs-dir {awkward_dir} "
        "--source @topic --sink @out --log @log --checkpoint @progress --max-messages 200 --drain"
    )
    expected_df = route_by_run_model(
        RUNS.read(spark, awkward_dir), models, default="boosted"
    )(messages_df)
    assert_rows_equal(
        FolderSink(str(tmp_path / "out")).read(spark).select(expected_df.columns),
        expected_df,
    )
    metrics_df = MetricLog(str(tmp_path / "log")).read(spark)
    assert_rows_equal(
        metrics_df.select("total_rows"), [(200,), (messages_df.count() - 200,)]
    )


def test_running_detector_shuts_down_gracefully_on_sigint(
    spark, run, awkward_dir, tmp_path
):
    def interrupt_after_first_batch():
        while not (tmp_path / "progress/commits/0").exists():
            time.sleep(0.1)
        signal.raise_signal(signal.SIGINT)

    original_handler = signal.getsignal(signal.SIGINT)
    Thread(target=interrupt_after_first_batch, daemon=True).start()
    run(
        f"detect --model logistic {awkward_dir} --source {MESSAGES.path(awkward_dir)} "
        "--sink @out --log @log --checkpoint @progress"
    )
    assert not spark.streams.active
    assert signal.getsignal(signal.SIGINT) is original_handler
    output_df = FolderSink(str(tmp_path / "out")).read(spark)
    assert output_df.count() == MESSAGES.read(spark, awkward_dir).count()
