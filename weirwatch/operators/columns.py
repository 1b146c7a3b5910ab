"""Helpers for columns that are expensive to compute, such as parsed records or predictions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode

from weirwatch.record import DEFAULT_SENSORS, Sensors


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column and block predicate pushdown so later filters don't recompute it.

    Catalyst pushes a filter below a projection by inlining the column's expression into every
    predicate, which would parse a record once per field. Using a generator prevents this.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))


def filter_no_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on a model prediction. A plain `where` would evaluate the model a second time."""
    return with_column_no_pushdown(df, "_kept", condition).filter("_kept").drop("_kept")


def get_hashable_columns(df: DataFrame) -> list[Column]:
    """Return the columns Spark can hash, excluding any that contain map or variant types."""
    return [
        col("`" + name.replace("`", "``") + "`")
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]


def build_field_exprs(
    values_col: str, indices_col: str | None = None, sensors: Sensors = DEFAULT_SENSORS
) -> list[str]:
    """Build SQL to extract each field from an array, in declared order or via an index array."""
    return [
        f"get({values_col}, {f'{indices_col}[{index}]' if indices_col else index}) AS {name}"
        for index, name in enumerate(sensors.fields)
    ]
