"""Builders for small test datasets. All records, payloads and log lines are synthetic."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from weirwatch.record import DECLARED_FIELDS, FIELDS
from weirwatch.sources import metric_log, tables
from weirwatch.sources.small import create_small_dataframe

NAN, INF = math.nan, math.inf
EPOCH = datetime(1970, 1, 1)
# This local time falls in a daylight saving gap in the test session's time zone.
START = datetime(2025, 3, 9, 2, 30)
HEADER = ",".join(DECLARED_FIELDS)
MODEL_TABLES = (
    tables.LINEAR_WEIGHTS,
    tables.TREE_NODES,
    tables.NETWORK_UNITS,
    tables.NETWORK_FILES,
)

# A record that all saved models classify as normal, and one with an abnormally high chlorine level.
NORMAL_RECORD = dict(
    zip(FIELDS, [26, 3.6, 4.1, 803, 31, 12640, 70, 0, 1, 1, 0, 0, 0, 1, 0, 0.9, 0])
)
ATTACK_RECORD = NORMAL_RECORD | {"dam_chlor_raw": 2.5, "label": 1}


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def payload(record: dict, **changes) -> bytes:
    return json.dumps(dict(zip(DECLARED_FIELDS, (record | changes).values()))).encode()


def csv_line(record: dict, **changes) -> str:
    return ",".join(
        "" if value is None else str(value) for value in (record | changes).values()
    )


def create_readings_df(spark: SparkSession, records: list[dict]) -> DataFrame:
    rows = [(reading_id, *record.values()) for reading_id, record in enumerate(records)]
    return create_small_dataframe(spark, rows, tables.READINGS.schema)


def messages(
    spark: SparkSession, payloads: list, first_offset: int = 0, times=None
) -> DataFrame:
    """Create a messages DataFrame for run 1, partition 0.

    Timestamps are one second apart unless `times` specifies them as seconds since `START`.
    """
    offsets = range(first_offset, first_offset + len(payloads))
    rows = [
        (1, 0, offset, timestamp_at(seconds), body)
        for offset, seconds, body in zip(offsets, times or offsets, payloads)
    ]
    return create_small_dataframe(spark, rows, tables.MESSAGES.schema)


def create_lines_df(spark: SparkSession, *files: list[str]) -> DataFrame:
    rows = [
        (file_id, line_no, line)
        for file_id, lines in enumerate(files, 1)
        for line_no, line in enumerate(lines, 1)
    ]
    return create_small_dataframe(spark, rows, tables.DATASET_LINES.schema)


def write_tables(
    spark: SparkSession, data_dir: Path, models_dir: str, rows_by_table: dict
) -> str:
    """Write the data tables to `data_dir`, symlink the saved models and return the directory path.

    Data tables missing from `rows_by_table` are written empty.
    """
    for table in MODEL_TABLES:
        Path(table.path(data_dir)).symlink_to(table.path(models_dir))
    for table in vars(tables).values():
        if isinstance(table, tables.Table) and table not in MODEL_TABLES:
            create_small_dataframe(
                spark, rows_by_table.get(table, []), table.schema
            ).write.parquet(table.path(data_dir))
    return str(data_dir)


def generate_edge_case_tables(seed: int = 7) -> dict:
    """Generate edge-case rows, keyed by table.

    The data is skewed toward one run and includes very large, negative and sparse IDs, ties,
    duplicates, nulls and malformed records.
    """
    rng = random.Random(seed)
    run_ids = [2**62] * 3 + [-5, 0, 17, 18]

    def sample_nullable(*choices):
        return None if rng.random() < 0.1 else rng.choice(choices)

    def generate_record() -> dict:
        values = dict(rng.choice([NORMAL_RECORD, ATTACK_RECORD]))
        values["treat_scenarioid"] = rng.choice([17, 17, 17, 0.0, -0.0, 3.5, NAN, None])
        for field in (
            "treat_level1",
            "treat_currentvolume",
            "dam_level",
            "dam_chlor_raw",
        ):
            values[field] = round(values[field] * rng.uniform(0.5, 1.5), 2)
        if rng.random() < 0.3:
            values[rng.choice(FIELDS)] = rng.choice([None, NAN, INF, -INF, 1e6])
        if rng.random() < 0.1:
            values["label"] = rng.choice([None, NAN, -1, 2])
        return values

    # Synthetic payloads and CSV lines that are intentionally malformed.
    malformed_payloads = [
        None,
        b"",
        b"{}",
        b"[]",
        b"\xff\xfe",
        b'{"label": 1} x',
        b'{"label": 1, "label": "0"}',
    ]
    malformed_payloads += [
        b'{"Dam_Level": "NaN", "a\\u0062": [{"label": 0}], "": null}',
        payload(NORMAL_RECORD)[:50],
    ]
    malformed_lines = [
        "",
        "  ",
        "1,2",
        '"1,5",2',
        " 7 ,1e3,Inf,-Inf,NaN,1d,0x1p3,Infinity,.5,5.",
        HEADER,
    ]
    headers = [
        HEADER,
        HEADER,
        HEADER.lower(),
        ",".join(reversed(DECLARED_FIELDS)),
        f"{HEADER},label",
    ]

    offsets = [*range(60), 10**9, 10**9 + 1, 2**55]
    message_keys = sorted(
        {
            (rng.choice(run_ids), rng.choice([0, 0, 9]), rng.choice(offsets))
            for _ in range(500)
        }
    )
    batch_logs = [
        (
            rng.choice(run_ids),
            rng.choice([*range(-2, 25), 10**12]),
            timestamp_at(rng.randrange(60)),
            sample_nullable(0, 1, 7, 5000, 123457, -3),
            sample_nullable(0, 5),
            sample_nullable(0, 1, 2),
            sample_nullable(0, -2500, 8, 1000, 1000, 5000, 5001, 7000, 200_000, 10**10),
        )
        for _ in range(200)
    ]
    resource_samples = [
        (
            rng.choice(run_ids),
            timestamp_at(rng.randrange(-20, 140) / 2),
            sample_nullable(0.0, 35.5, 210.0, NAN, INF),
            sample_nullable(2**30, 2**31, 3 * 10**9),
            sample_nullable(2**33),
        )
        for _ in range(300)
    ]
    log_lines = [
        (
            run_id,
            f"{(timestamp + timedelta(seconds=rng.randrange(-1, 2))).isoformat()},{batch_id},"
            f"{','.join(map(str, metrics))},0.00,1.5",
        )
        for run_id, batch_id, timestamp, *metrics in batch_logs
    ]
    timestamps = [
        "2025-03-09T02:31",
        "2025-02-30T00:00",
        "2025-03-09T24:00",
        "2025-03-09T02:31:00.123456789",
    ]
    log_lines += [
        (99, f"{timestamp},1,2,1,1,4,0.40,500.00") for timestamp in timestamps
    ]
    log_lines += [
        (99, line)
        for line in [
            "",
            " ",
            metric_log.HEADER,
            "disk full",
            f"{timestamps[0]},1,2,1,1,4,0,4,5,0",
        ]
    ]
    return {
        tables.READINGS: [
            (reading_id, *generate_record().values())
            for reading_id in rng.sample(range(-(2**61), 2**61), 300)
        ],
        tables.MESSAGES: [
            (
                *message_key,
                timestamp_at(rng.randrange(-10, 200) / 2),
                (
                    rng.choice(malformed_payloads)
                    if rng.random() < 0.2
                    else payload(generate_record())
                ),
            )
            for message_key in message_keys
        ],
        tables.DATASET_LINES: [
            (2**60 - file_index, 1000 * line_no - 7000, line)
            for file_index, header in enumerate([*headers, ""])
            for line_no, line in enumerate(
                [
                    header,
                    *(
                        malformed_lines
                        + [csv_line(generate_record()) for _ in range(20)]
                    )
                    * min(file_index, 2),
                ]
            )
        ],
        tables.RUNS: [
            (2**62, timestamp_at(20), " Network ", 2, 50, 16, "-1", 5000, 4),
            (-5, timestamp_at(10**6), "logistic", 2, None, 16, "0", 5000, 0),
            (0, timestamp_at(-100), "rules", None, 0, 64, "1", None, None),
            (17, timestamp_at(0), None, 1, 20, 64, "1", 7, 8),
            (44, timestamp_at(0), "BOOSTED", 1, 20, 64, "all", 7, 8),
        ],
        tables.BATCH_LOGS: batch_logs
        + batch_logs[:20]
        + [(77, 0, timestamp_at(0), None, None, None, None)],
        tables.BATCH_LOG_LINES: [
            (run_id, line_no, line) for line_no, (run_id, line) in enumerate(log_lines)
        ],
        tables.RESOURCE_SAMPLES: resource_samples
        + resource_samples[:30]
        + [(77, timestamp_at(0), None, 5, None)],
    }
