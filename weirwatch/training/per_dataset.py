"""Train one model per dataset in a set of CSV files, using each dataset's own columns."""

import logging

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import avg, col, count_if, desc, lit, when
from pyspark.sql.types import StructType

from weirwatch.models.scaler import Scaler
from weirwatch.operators import layouts
from weirwatch.operators.datasets import read_headers
from weirwatch.operators.features import scaler_statistics
from weirwatch.operators.splits import TEST, TRAIN, stratified_split
from weirwatch.record import LINE_KEY, Sensors
from weirwatch.session import (
    truncate_lineage,
    scratch_folder,
    scratch_tables,
    run_concurrently,
)
from weirwatch.sources.lines import read_lines
from weirwatch.sources.small import collect_as_arrow, create_small_dataframe
from weirwatch.sources.versions import publish_table
from weirwatch.training.classifiers import fit_classifier
from weirwatch.training.descent import NetworkRecipe
from weirwatch.training.jobs import DataSettings, save_and_report
from weirwatch.training.network import fit_network

# Each model is a separate distributed fit. Exceeding this limit fails before any training starts.
MAX_MODELS = 100_000

_RESULT_SCHEMA = (
    "file_id bigint, line_no bigint, dataset_id bigint, feature_count int, label double, "
    "split string, probability double, prediction double"
)

log = logging.getLogger(__name__)


def train_each_dataset(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    model_spec: NetworkRecipe | Estimator = NetworkRecipe(),
    data_settings: DataSettings = DataSettings(),
) -> DataFrame:
    """Fit a network or a Spark ML classifier to each dataset (see `operators.layouts`).

    Returns every usable record with its split, probability and prediction. Under `output_dir`,
    `models/<dataset_id>` holds a model that a detector can load and `reports/<dataset_id>` its
    evaluation report. The `datasets` table records what was skipped or rejected and each model's
    accuracy, and the `columns` table records which columns were excluded.
    """
    lines_df = read_lines(spark, input_path)
    headers_df = read_headers(lines_df)
    with scratch_tables(spark) as materialize, scratch_folder(spark) as temp_dir:
        datasets_df = materialize(layouts.group_files_by_header(headers_df))
        records_df = materialize(layouts.read_values(lines_df, headers_df, datasets_df))
        roles_df = publish_table(
            layouts.infer_column_roles(datasets_df, records_df), f"{output_dir}/columns"
        )
        feature_lists_df = materialize(layouts.build_feature_lists(roles_df))

        features_df = layouts.bind_features(records_df, feature_lists_df)
        features_df.write.partitionBy("dataset_id").parquet(f"{temp_dir}/bound")
        features_df = spark.read.schema(features_df.schema).parquet(f"{temp_dir}/bound")
        summary_df = materialize(
            layouts.summarize_datasets(feature_lists_df, features_df)
        )

        def train_dataset(dataset: Row) -> None:
            partition_df = features_df.filter(col("dataset_id") == dataset.dataset_id)
            scored_df = _train_and_score(
                partition_df, dataset, output_dir, model_spec, data_settings
            )
            scored_df.write.parquet(
                f"{temp_dir}/scored/dataset_id={dataset.dataset_id}"
            )

        trainable = collect_as_arrow(
            summary_df.filter("skip_reason IS NULL").orderBy(desc("kept")), MAX_MODELS
        )
        result_df = create_small_dataframe(spark, [], _RESULT_SCHEMA)
        if run_concurrently(
            spark, train_dataset, [Row(**dataset) for dataset in trainable.to_pylist()]
        ):
            scored_df = spark.read.schema(_RESULT_SCHEMA).parquet(f"{temp_dir}/scored")
            result_df = truncate_lineage(
                scored_df.select(StructType.fromDDL(_RESULT_SCHEMA).names)
            )
        publish_table(
            summary_df.join(_compute_accuracy(result_df), "dataset_id", "left"),
            f"{output_dir}/datasets",
        )
        log.info(
            "%d of %d datasets have a model in %s",
            len(trainable),
            summary_df.count(),
            output_dir,
        )
        return result_df


def _train_and_score(
    features_df: DataFrame,
    dataset: Row,
    output_dir: str,
    model_spec: NetworkRecipe | Estimator,
    data_settings: DataSettings,
) -> DataFrame:
    sensors = Sensors(tuple(dataset.feature_names))
    feature_exprs = (
        f"features[{index}] AS {name}" for index, name in enumerate(sensors.features)
    )
    valid_df = features_df.filter(col("verdict") == layouts.KEPT).selectExpr(
        *LINE_KEY, *feature_exprs, "label"
    )
    split_df = stratified_split(
        valid_df, LINE_KEY, data_settings.test_share, data_settings.seed
    )
    report_sections = {}
    if isinstance(model_spec, NetworkRecipe):
        scaler = Scaler.from_statistics(scaler_statistics(valid_df, sensors), sensors)
        model, report_sections["epochs"] = fit_network(
            split_df, LINE_KEY, scaler, model_spec
        )
    else:
        model = fit_classifier(
            split_df.filter(col("split") == TRAIN), model_spec.copy(), sensors
        )
    output_paths = (
        f"{output_dir}/{subdir}/{dataset.dataset_id}"
        for subdir in ("models", "reports")
    )
    scored_df = save_and_report(split_df, model, *output_paths, **report_sections)
    return scored_df.withColumn("feature_count", lit(len(sensors.declared)))


def _compute_accuracy(scored_df: DataFrame) -> DataFrame:
    is_test = col("split") == TEST
    is_correct = col("prediction") == col("label")
    return scored_df.groupBy("dataset_id").agg(
        count_if(~is_test).alias("train_rows"),
        count_if(is_test).alias("test_rows"),
        avg(when(is_test, is_correct.cast("double"))).alias("test_accuracy"),
    )
