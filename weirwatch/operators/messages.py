"""Convert between JSON payloads and sensor records."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    expr,
    from_json,
    is_valid_utf8,
    lit,
    struct,
    to_json,
    when,
)

from weirwatch.functions import payloads
from weirwatch.functions.values import finite, columns_to_array
from weirwatch.operators.columns import with_column_no_pushdown, build_field_exprs
from weirwatch.record import DECLARED_FIELDS, FIELDS, DEFAULT_SENSORS, Sensors

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_rejected",
}


def decode(messages: DataFrame, sensors: Sensors = DEFAULT_SENSORS) -> DataFrame:
    """Parse each `payload` into fields and a `malformed` flag. Bad payloads never fail the job.

    Each field uses the last top-level key that exactly matches its declared name. Numbers are
    accepted, as are NaN, Infinity and -Infinity (quoted or unquoted); any other value becomes null.
    A payload that is not a single complete UTF-8 JSON object is malformed and all fields are null.

    Flat objects of plain numbers are parsed once with a schema. The few remaining payloads fall
    back to the slower strict parser, as do all payloads if sensor names can't be used in a schema.
    """
    parsed, values = _build_decode_columns(sensors)
    return with_column_no_pushdown(
        messages.withColumn("_parsed", parsed), "_values", values
    ).selectExpr(
        *messages.columns,
        *build_field_exprs("_values", sensors=sensors),
        "_values IS NULL AS malformed",
    )


@cache
def _build_decode_columns(sensors: Sensors) -> tuple[Column, Column]:
    """Build the `_parsed` and `_values` expressions. Cached to avoid rebuilding them per batch."""
    keys = sensors.declared_fields
    strict_values = payloads.parse_fields_strict(payloads.decode_payload(), keys)
    if not sensors.has_plain_names:
        return lit(None), strict_values
    text = col("payload").cast("string")
    parsed = col("_parsed")
    is_parsed = parsed.isNotNull() & parsed["_rejected"].isNull()
    use_fast_path = is_parsed & payloads.ends_at_first_brace(text) & is_valid_utf8(text)
    fast_path_values = columns_to_array([f"_parsed.{name}" for name in keys])
    values = when(use_fast_path, fast_path_values).otherwise(strict_values)
    schema = "".join(f"{name} double, " for name in keys) + "_rejected string"
    return from_json(text, schema, _STRICT_JSON_OPTIONS), values


def encode(records: DataFrame) -> DataFrame:
    """Serialize each record's non-null fields to a JSON `payload` and add its `key_count`."""
    key_count = " + ".join(f"int({name} IS NOT NULL)" for name in FIELDS)
    return records.withColumns(
        {"payload": payloads.to_json_payload(FIELDS), "key_count": expr(key_count)}
    )


def encode_portable_json(
    records: DataFrame,
    sensors: Sensors = DEFAULT_SENSORS,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Replace the fields with a standard JSON `payload` that has every key, null if non-finite.

    Columns in `extra_cols` are kept in the output and also included in the payload.
    """
    json_keys = dict(zip(sensors.fields, sensors.declared_fields))
    payload_struct = struct(
        *(finite(name).alias(key) for name, key in json_keys.items()), *extra_cols
    )
    payload = to_json(payload_struct, {"ignoreNullFields": "false"}).alias("payload")
    return records.select(
        *(name for name in records.columns if name not in json_keys), payload
    )


def audit_keys(messages: DataFrame) -> DataFrame:
    """Count messages and runs by top-level JSON key and value type.

    Most payloads differ only in their numbers, so they are pre-aggregated by run and normalized
    shape. Only the few resulting rows are parsed and exploded.
    """
    shapes = messages.groupBy(
        "run_id", payloads.normalize_numbers(payloads.decode_payload()).alias("shape")
    ).agg(count("*").alias("messages"), F.min("sent_at").alias("first_sent_at"))
    members, key = col("members"), col("json_key")
    key_usage = (
        shapes.withColumn("members", payloads.parse_json_members(col("shape")))
        .withColumn("json_key", explode(array_distinct(members["key"])))
        .withColumn("json_key", payloads.strip_marker(key))
        .withColumn(
            "kind", payloads.get_json_type(payloads.get_member_value(members, key))
        )
    )
    return key_usage.groupBy(
        "json_key", "kind", key.isin(*DECLARED_FIELDS).alias("declared")
    ).agg(
        F.sum("messages").alias("messages"),
        count_distinct("run_id").alias("runs"),
        F.min("first_sent_at").alias("first_sent_at"),
    )
