"""Tests for parsing CSV files and loading them into the training table."""

import gzip

import pytest
from pyspark.errors import AnalysisException

from tests import plant
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.plant import NORMAL_RECORD, HEADER, INF, NAN, csv_line
from weirwatch.operators import datasets
from weirwatch.record import DECLARED_FIELDS, FIELDS
from weirwatch.sources.lines import read_lines
from weirwatch.stores.training_table import TrainingStore

# Synthetic cells typical of a spreadsheet or a corrupt export, mapped to their parsed values.
CELLS = {
    "1.5": 1.5,
    " -2 ": -2.0,
    "+3e2": 300.0,
    '"4"': 4.0,
    '" 5 "': 5.0,
    ".5": 0.5,
    "NaN": NAN,
    "Inf": INF,
    "-Inf": -INF,
    **dict.fromkeys(
        ["", " ", '""', '"1,5"', "--", ".", "1.2.3", "1-2", "1d", "0x1p3", "1e"]
    ),
    **dict.fromkeys(["nan", "Infinity", "+Inf", "\t1", "1\r", "١", "Störung"]),
}


def parse_by_header(lines_df):
    return datasets.read_by_name(lines_df, datasets.read_headers(lines_df))


def test_invalid_cell_parses_to_null_without_affecting_next_column(spark):
    lines_df = plant.create_lines_df(spark, [HEADER, *(f"{cell},7" for cell in CELLS)])
    expected = [
        (line_no, value, 7.0, None)
        for line_no, value in enumerate(CELLS.values(), start=2)
    ]
    assert_rows_equal(
        datasets.read_by_position(lines_df).select("line_no", *FIELDS[:3]), expected
    )


def test_column_order_only_affects_positional_parsing(spark):
    reordered_lines = [
        ",".join(reversed(line.split(",")))
        for line in (HEADER, csv_line(NORMAL_RECORD))
    ]
    lines_df = plant.create_lines_df(spark, reordered_lines)
    assert_rows_equal(parse_by_header(lines_df), [(1, 2, *NORMAL_RECORD.values())])
    assert_rows_equal(
        datasets.read_by_position(lines_df), [(1, 2, *reversed(NORMAL_RECORD.values()))]
    )


def test_header_matching_is_case_sensitive_and_uses_first_duplicate(spark):
    lines_df = plant.create_lines_df(
        spark, ['LABEL,"label",label', "5,1,0", "label,LABEL,x", "  ", "5,0,1"]
    )
    assert_rows_equal(
        parse_by_header(lines_df).select("line_no", "label"),
        [(2, 1.0), (3, None), (5, 0.0)],
    )


def test_reports_files_missing_declared_columns(spark):
    lines_df = plant.create_lines_df(spark, [HEADER], [",".join(DECLARED_FIELDS[1:-1])])
    incomplete_df = datasets.find_incomplete_headers(datasets.read_headers(lines_df))
    assert_rows_equal(incomplete_df, [(2, ["Treat_ScenarioID", "label"])])


def test_loads_each_record_once_into_training_table_or_quarantine(spark, tmp_path):
    invalid_lines = [
        csv_line(NORMAL_RECORD) + ",9",
        csv_line(NORMAL_RECORD, label=2),
        csv_line(NORMAL_RECORD, dam_level="Inf", dam_pump1=None),
    ]
    files = [
        [HEADER, csv_line(NORMAL_RECORD), csv_line(NORMAL_RECORD), *invalid_lines],
        [HEADER.lower(), csv_line(NORMAL_RECORD)],
    ]
    store = TrainingStore(spark, str(tmp_path))
    store.load(plant.create_lines_df(spark, files[0]))
    for _ in range(2):
        store.load(plant.create_lines_df(spark, *files))
        assert_rows_equal(
            store.training_table(),
            [(1, 2, *NORMAL_RECORD.values()), (1, 3, *NORMAL_RECORD.values())],
        )
        assert collect_sorted_rows(store.quarantine()) == [
            (1, 4, invalid_lines[0], "wrong_width", None),
            (1, 5, invalid_lines[1], "bad_label", None),
            (1, 6, invalid_lines[2], "bad_feature", "dam_level"),
            (2, 2, csv_line(NORMAL_RECORD), "bad_header", None),
        ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    file_lines = [
        [f"line {line_no}" * (line_no % 3) for line_no in range(1, 900)],
        ["a", "b"],
        ["c"],
    ]
    (tmp_path / "1 long.csv").write_text("\r\n".join(file_lines[0]))
    (tmp_path / "2.csv.gz").write_bytes(gzip.compress(b"a\nb\n"))
    (tmp_path / "3.csv").write_text("﻿c")
    assert_rows_equal(
        read_lines(spark, str(tmp_path)), plant.create_lines_df(spark, *file_lines)
    )


@pytest.mark.parametrize("name", ["absent.csv", "absent.parquet"])
def test_missing_dataset_raises_path_not_found(spark, tmp_path, name):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_lines(spark, str(tmp_path / name))
