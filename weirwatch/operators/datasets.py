"""Parse training CSV files, given as (file_id, line_no, line) rows, into sensor records.

A file's header is its lowest-numbered line; every other non-blank line is a record. Only headers
are aggregated per file. Records are parsed in their existing partitions, regardless of file size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    posexplode,
    size,
    struct,
    transform,
    trim,
    when,
)

from weirwatch.functions.cells import (
    NUMBER_PATTERN,
    INTEGER_PATTERN,
    split_csv_line,
    is_blank,
    parse_csv_doubles,
)
from weirwatch.functions.values import (
    is_labelled,
    is_trainable,
    name_array,
    columns_to_array,
)
from weirwatch.operators.columns import with_column_no_pushdown, build_field_exprs
from weirwatch.operators.lookup import attach
from weirwatch.record import (
    DECLARED_FIELDS,
    FEATURES,
    FIELDS,
    LINE_KEY,
    DEFAULT_SENSORS,
    Sensors,
)
from weirwatch.session import truncate_lineage

ACCEPTED = "accepted"


def infer_sensors(lines: DataFrame) -> Sensors:
    """Infer the feature names from the first file's header, excluding `label`."""
    first_header = F.min(struct(*LINE_KEY, "line"))["line"].alias("header")
    names = (
        lines.agg(first_header).select(split_csv_line(col("header"))).first()[0] or []
    )
    return Sensors(tuple(name for name in dict.fromkeys(names) if name != "label"))


def read_headers(lines: DataFrame, sensors: Sensors = DEFAULT_SENSORS) -> DataFrame:
    """Parse each file's header into `header_no`, column `names`, `width` and `places`.

    `places` holds each field's zero-based column index, or -1 if the header lacks the field.
    """
    first_lines = lines.groupBy("file_id").agg(
        F.min(struct("line_no", "line")).alias("first")
    )
    headers = first_lines.select(
        "file_id",
        col("first.line_no").alias("header_no"),
        split_csv_line(col("first.line")).alias("names"),
    )
    expected_names = name_array(sensors.declared_fields)
    indices = transform(
        expected_names, lambda name: (array_position("names", name) - 1).cast("int")
    )
    return truncate_lineage(
        headers.withColumns({"width": size("names"), "places": indices})
    )


def find_incomplete_headers(headers: DataFrame) -> DataFrame:
    """Return the files whose header lacks declared fields, listing those in `missing_names`."""
    missing = array_except(name_array(DECLARED_FIELDS), "names")
    return headers.filter(size(missing) > 0).select(
        "file_id", missing.alias("missing_names")
    )


def get_record_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the non-blank, non-header lines, joined with their file's header metadata."""
    joined = attach(lines.filter(~is_blank("line")), headers.drop("names"), ["file_id"])
    return joined.filter(col("line_no") != col("header_no")).drop("header_no")


def bind_by_name(records: DataFrame, sensors: Sensors = DEFAULT_SENSORS) -> DataFrame:
    """Add the parsed fields and the cell count (`cells`) to the output of `get_record_lines`."""
    return with_column_no_pushdown(
        records, "_numbers", parse_csv_doubles(col("line"))
    ).selectExpr(
        *records.columns,
        *build_field_exprs("_numbers", "places", sensors),
        "size(_numbers) AS cells",
    )


def read_by_name(
    lines: DataFrame, headers: DataFrame, sensors: Sensors = DEFAULT_SENSORS
) -> DataFrame:
    """Parse records by header name, mapping each field to the first column that matches exactly."""
    return bind_by_name(get_record_lines(lines, headers), sensors).select(
        *LINE_KEY, *sensors.fields
    )


def read_by_position(lines: DataFrame) -> DataFrame:
    """Parse records by column position, ignoring the header names."""
    headers = truncate_lineage(
        lines.groupBy("file_id").agg(F.min("line_no").alias("header_no"))
    )
    parsed = with_column_no_pushdown(
        get_record_lines(lines, headers), "_numbers", parse_csv_doubles(col("line"))
    )
    return parsed.selectExpr(*LINE_KEY, *build_field_exprs("_numbers"))


def count_binding_mismatches(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """For each file with records, count those that parse differently by position and by name.

    `misread_usable` counts the mismatches that look valid when parsed by position, and so would
    silently be used for training.
    """
    parsed = with_column_no_pushdown(
        get_record_lines(lines, headers), "_numbers", parse_csv_doubles(col("line"))
    )
    parsed = parsed.selectExpr(
        "file_id",
        *build_field_exprs("_numbers"),
        "transform(places, k -> get(_numbers, k)) AS by_name",
    )
    is_mismatch = columns_to_array(FIELDS) != col("by_name")
    return parsed.groupBy("file_id").agg(
        count("*").alias("records"),
        count_if(is_mismatch).alias("misread"),
        count_if(is_mismatch & is_trainable()).alias("misread_usable"),
    )


def validate_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse records by name and return them with `line`, `verdict` and the first `bad_field`.

    `verdict` is the first failed check among bad_header, wrong_width, bad_label and bad_feature,
    or accepted if all pass. `bad_field` is set only for bad_feature.
    """
    checks = (
        f"WHEN (abs({name}) < double('inf')) IS NOT TRUE THEN '{name}'"
        for name in FEATURES
    )
    first_bad_feature = expr(f"CASE {' '.join(checks)} END")
    validation_status = (
        when(array_contains("places", -1), "bad_header")
        .when(col("cells") != col("width"), "wrong_width")
        .when(~is_labelled(), "bad_label")
        .when(isnotnull("bad_field"), "bad_feature")
        .otherwise(ACCEPTED)
    )
    return (
        bind_by_name(get_record_lines(lines, headers))
        .withColumn("bad_field", first_bad_feature)
        .withColumn("verdict", validation_status)
        .withColumn(
            "bad_field", when(col("verdict") == "bad_feature", col("bad_field"))
        )
        .select(*LINE_KEY, *FIELDS, "line", "verdict", "bad_field")
    )


def infer_columns(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Infer the narrowest type of each column in each file, and whether it is a feature.

    Only cells present in a record are inspected, so a wide malformed header adds no per-record cost.
    """
    cell = col("cell")
    types_widest_first = ("string", "double", "bigint")
    cell_type = (
        when(trim(cell).isin("", "NaN"), "empty")
        .when(cell.rlike(INTEGER_PATTERN), "bigint")
        .when(cell.rlike(NUMBER_PATTERN), "double")
        .otherwise("string")
    )
    truncated_cells = F.slice(split_csv_line(col("line")), 1, col("width"))
    type_counts = [
        count_if(col("type") == name).alias(name) for name in types_widest_first
    ]
    counts = (
        get_record_lines(lines, headers)
        .select("file_id", posexplode(truncated_cells).alias("index", "cell"))
        .withColumn("type", cell_type)
        .groupBy("file_id", "index")
        .agg(count("*").alias("cells"), *type_counts)
    )
    columns = headers.select(
        "file_id", posexplode("names").alias("index", "column_name")
    )
    column_stats = columns.join(counts, ["file_id", "index"], "left").fillna(0)
    inferred_type = coalesce(
        *(when(col(name) > 0, name) for name in types_widest_first), lit("empty")
    )
    # Every record has a first cell, so the maximum cell count equals the record count.
    record_count = F.max("cells").over(Window.partitionBy("file_id"))
    return column_stats.select(
        "file_id",
        (col("index") + 1).alias("position"),
        "column_name",
        (col("column_name") != "label").alias("is_feature"),
        inferred_type.alias("inferred_type"),
        (record_count - sum(map(col, types_widest_first))).alias("missing_cells"),
        col("string").alias("text_cells"),
    )
