"""Group CSV files into datasets by header and infer each dataset's feature and label columns.

Files with identical headers form one dataset, whose `dataset_id` is their lowest file_id.
All datasets are profiled together, so the number of passes does not depend on the dataset count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    collect_list,
    count,
    count_if,
    forall,
    get,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from weirwatch.functions.cells import parse_csv_doubles
from weirwatch.functions.values import is_finite, is_labelled
from weirwatch.operators.columns import with_column_no_pushdown
from weirwatch.operators.datasets import get_record_lines
from weirwatch.operators.lookup import attach

FEATURE, LABEL, KEPT = "feature", "label", "kept"


def group_files_by_header(headers: DataFrame) -> DataFrame:
    """Return one row per dataset with its header `names` and `dataset_id`."""
    return headers.groupBy("names").agg(F.min("file_id").alias("dataset_id"))


def read_values(lines: DataFrame, headers: DataFrame, datasets: DataFrame) -> DataFrame:
    """Parse records into numeric `values`, truncated to the header width, and add `dataset_id`."""
    files = attach(headers, datasets, ["names"]).drop("places")
    values = F.slice(parse_csv_doubles(col("line")), 1, col("width")).alias("values")
    return get_record_lines(lines, files).select(
        "file_id", "line_no", "dataset_id", values
    )


def infer_column_roles(datasets: DataFrame, records: DataFrame) -> DataFrame:
    """Return the zero-based index (`place`), `name` and `role` of each column in each dataset.

    Only the first occurrence of a duplicate name is used. Any column other than `label` is a
    feature if it is finite in more than half of the records.
    """
    cells = records.select("dataset_id", posexplode("values").alias("place", "value"))
    finite_counts = (
        cells.filter(is_finite("value")).groupBy("dataset_id", "place").count()
    )
    record_counts = records.groupBy("dataset_id").agg(count("*").alias("records"))
    columns = datasets.select("*", posexplode("names").alias("place", "name"))
    is_first = array_position("names", col("name")) == col("place") + 1
    columns = columns.select("dataset_id", "place", "name", is_first.alias("is_first"))
    role = (
        when(~col("is_first"), "repeated name")
        .when(col("name") == LABEL, LABEL)
        .when(2 * col("count") > col("records"), FEATURE)
        .otherwise("too few numbers")
    )
    column_stats = columns.join(finite_counts, ["dataset_id", "place"], "left")
    column_stats = column_stats.join(record_counts, "dataset_id", "left")
    return column_stats.select("dataset_id", "place", "name", role.alias("role"))


def build_feature_lists(roles: DataFrame) -> DataFrame:
    """Collect each dataset's `feature_names` and `places` in header order, plus `label_place`."""
    role = col("role")
    features = sort_array(collect_list(when(role == FEATURE, struct("place", "name"))))
    return roles.groupBy("dataset_id").agg(
        features["name"].alias("feature_names"),
        features["place"].alias("places"),
        F.min(when(role == LABEL, col("place"))).alias("label_place"),
    )


def bind_features(records: DataFrame, feature_lists: DataFrame) -> DataFrame:
    """Extract each record's `features` and `label`, and validate it for training in `verdict`."""
    joined = attach(records, feature_lists.drop("feature_names"), ["dataset_id"])
    features = transform("places", lambda index: get("values", index))
    with_features = with_column_no_pushdown(joined, "features", features)
    is_complete = forall("features", lambda value: is_finite(value).eqNullSafe(True))
    status = (
        when(~is_labelled(), "bad_label")
        .when(~is_complete, "bad_feature")
        .otherwise(KEPT)
    )
    return with_features.withColumn("label", get("values", "label_place")).select(
        "file_id", "line_no", "dataset_id", "features", "label", status.alias("verdict")
    )


def summarize_datasets(feature_lists: DataFrame, records: DataFrame) -> DataFrame:
    """Count each dataset's records by `verdict` and set `skip_reason` if it is not trainable."""
    status = col("verdict")
    counts = records.groupBy("dataset_id").agg(
        *(
            count_if(status == name).alias(name)
            for name in (KEPT, "bad_label", "bad_feature")
        ),
        count_if((status == KEPT) & (col("label") == 1)).alias("attacks"),
    )
    has_one_class = (col("attacks") == 0) | (col("attacks") == col(KEPT))
    reason = when(array_size("feature_names") == 0, "no features")
    summary = feature_lists.select("dataset_id", "feature_names").join(
        counts, "dataset_id", "left"
    )
    return summary.fillna(0).withColumn(
        "skip_reason", reason.when(has_one_class, "lacks a class")
    )
