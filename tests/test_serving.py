"""A newly trained forest is served with vectorized scoring that matches the saved model."""

from unittest.mock import create_autospec

from pyspark.ml import PipelineModel

from tests import plant
from tests.compare import assert_rows_equal
from weirwatch.models.store import load_model
from weirwatch.plans import streams
from weirwatch.sources.tables import MESSAGES, READINGS
from weirwatch.streaming import routing


def test_new_forest_uses_vectorized_scoring_and_matches_spark_ml(
    spark, tmp_path, monkeypatch
):
    data_dir = str(tmp_path)
    workspace = str(tmp_path / "workspace")
    plant.create_readings_df(
        spark, [plant.NORMAL_RECORD, plant.ATTACK_RECORD] * 30
    ).write.parquet(READINGS.path(data_dir))
    # The malformed payloads are synthetic.
    payloads = [
        plant.payload(plant.NORMAL_RECORD),
        plant.payload(plant.ATTACK_RECORD),
        b"{}",
        b"junk",
        None,
    ]
    plant.messages(spark, payloads).write.parquet(MESSAGES.path(data_dir))
    transform_spy = create_autospec(
        PipelineModel.transform, side_effect=PipelineModel.transform
    )
    monkeypatch.setattr(PipelineModel, "transform", transform_spy)
    predictions_df = streams.train_then_serve(spark, data_dir, workspace)
    assert transform_spy.call_count == 0
    loaded_detector = routing.by_verdict(
        load_model(spark, f"{workspace}/model", "forest")
    )
    assert_rows_equal(
        predictions_df,
        loaded_detector(MESSAGES.read(spark, data_dir)).select(predictions_df.columns),
    )
    assert transform_spy.call_count == 1
