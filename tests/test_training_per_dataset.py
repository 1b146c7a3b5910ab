"""Tests for training one model per CSV schema, using small synthetic files."""

import json

import pytest

from tests import plant
from tests.compare import assert_rows_equal
from weirwatch.cli import main
from weirwatch.models.store import load_model
from weirwatch.record import Sensors
from weirwatch.streaming.routing import by_verdict
from weirwatch.training.per_dataset import train_each_dataset

EDGE_CASE_NAMES = ("flow, l/min", "pH", "PH", "split", "", "it's `a.b`")
EDGE_CASE_HEADER = '"flow, l/min",pH,PH,split,,it\'s `a.b`,label,pH,Remark'


def make_edge_case_values(n: int) -> list[int]:
    return [n % 7, 10 * (n % 2), n % 3, n % 5, n % 4, -n]


def make_edge_case_line(n: int) -> str:
    return ",".join(map(str, [*make_edge_case_values(n), n % 2, 99, "checked"]))


def test_distinct_sensor_names_map_to_unique_columns():
    columns = Sensors(("pH", "PH", "a b", "Label", "null", "Dam_Level")).features
    assert columns == (
        "pH",
        "_sensor_2",
        "_sensor_3",
        "_sensor_4",
        "_sensor_5",
        "dam_level",
    )
    for invalid_names in [(), ("a", "a"), ("label",)]:
        with pytest.raises(ValueError, match="names of their own"):
            Sensors(invalid_names)


def test_classifier_preserves_csv_header_case(spark, tmp_path):
    header = plant.HEADER.lower()
    records = [plant.NORMAL_RECORD, plant.ATTACK_RECORD]
    (tmp_path / "data.csv").write_text(
        "\n".join([header, *map(plant.csv_line, records * 10)])
    )
    path_args = [
        "--dataset",
        str(tmp_path / "data.csv"),
        "--output",
        str(tmp_path / "output"),
    ]
    main(["train-each", "boosted", "--trees", "2", *path_args])

    detector = by_verdict(
        load_model(spark, str(tmp_path / "output/models/1"), "boosted")
    )
    predictions_df = detector(
        plant.messages(spark, [json.dumps(record).encode() for record in records])
    )
    assert_rows_equal(
        predictions_df.select("msg_offset", "route"), [(0, "normal"), (1, "anomaly")]
    )
