"""Strict parsing and serialization of JSON payloads.

`from_json` alone is too permissive: it ignores trailing text after the first value and does not
distinguish the string "1.5" from the number 1.5. Before parsing, every string in the payload is
therefore prefixed with a marker, and the payload is wrapped in an array, followed by a sentinel
object. Only the sentinel's key is unmarked, and the sentinel is the second element if and only if
the payload was a single complete value.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    btrim,
    col,
    concat,
    expr,
    from_json,
    get,
    length,
    lit,
    map_contains_key,
    map_entries,
    regexp_replace,
    reverse,
    substr,
    substring,
    to_json,
    transform,
    try_validate_utf8,
    when,
)

from weirwatch.functions.values import name_array
from weirwatch.record import DECLARED_FIELDS, FIELDS

_STRING_MARKER = "'"
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
# Infinity literals that Spark's parser accepts but that are invalid in payloads.
_NONSTANDARD_INFINITY_PATTERN = r"INF|\+I"
# A quote right after a letter or digit can only close a string, so what follows is a real value.
_NUMBER_AFTER_KEY_PATTERN = r'"(?<=\w"): ?-?(?:0|[1-9]\d*+)(?:\.\d++)?(?=[,}])'


def decode_payload(payload_column: str = "payload") -> Column:
    """Decode the payload as a string, returning null for invalid UTF-8."""
    return try_validate_utf8(col(payload_column).cast("string"))


def ends_at_first_brace(text: Column) -> Column:
    """Check whether the only closing brace is the last byte, which rules out trailing content."""
    raw_bytes = text.cast("binary")
    prefix = substring(raw_bytes, 1, length(raw_bytes) - 1).cast("string")
    return text.endswith("}") & ~prefix.contains("}")


def parse_json_members(text: Column) -> Column:
    """Return marked (key, value) entries in reverse order, or null if not a single JSON object."""
    marked_json = regexp_replace(text, _STRING_PATTERN, f'"{_STRING_MARKER}$1')
    wrapped_json = concat(lit("["), marked_json, lit(',{"end":0}]'))
    parsed = from_json(
        wrapped_json, "array<map<string,string>>", {"allowSingleQuotes": "false"}
    )

    def extract_members(objects: Column) -> Column:
        is_single_object = map_contains_key(get(objects, 1), "end")
        return when(is_single_object, reverse(map_entries(get(objects, 0))))

    has_nonstandard_infinity = regexp_replace(text, _STRING_PATTERN, "").rlike(
        _NONSTANDARD_INFINITY_PATTERN
    )
    return when(~has_nonstandard_infinity, _evaluate_once(parsed, extract_members))


def parse_fields_strict(text: Column, keys: Sequence[str] = DECLARED_FIELDS) -> Column:
    """Return the values of `keys` as an array of doubles, or null if not a single JSON object."""

    def extract_fields(members: Column) -> Column:
        names = name_array(keys)
        values = transform(
            names, lambda name: parse_number(get_member_value(members, name))
        )
        return when(members.isNotNull(), values)

    return _evaluate_once(parse_json_members(text), extract_fields)


def get_member_value(members: Column, key: Column) -> Column:
    """Return a key's marked value, or null if absent. Duplicate keys resolve to the last value."""
    position = array_position(members["key"], concat(lit(_STRING_MARKER), key))
    return get(members, (position - 1).cast("int"))["value"]


def strip_marker(marked_value: Column) -> Column:
    """Remove the marker prefix from a key or string value."""
    return substr(marked_value, lit(len(_STRING_MARKER) + 1))


def parse_number(value: Column) -> Column:
    """Cast a marked value to double. The only strings accepted are NaN, Infinity and -Infinity."""
    unmarked_value = regexp_replace(
        value, rf"\A{_STRING_MARKER}(?=(NaN|-?Infinity)\z)", ""
    )
    return btrim(unmarked_value, lit('"')).try_cast("double")


def get_json_type(value: Column) -> Column:
    """Return the JSON type of a marked value."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def normalize_numbers(text: Column) -> Column:
    """Replace plain numeric values with 0, preserving keys, types and JSON validity."""
    return regexp_replace(text, _NUMBER_AFTER_KEY_PATTERN, '":0')


def to_json_payload(columns: Sequence[str]) -> Column:
    """Serialize the columns as a JSON object, using the declared names for sensor fields."""
    declared_names = dict(zip(FIELDS, DECLARED_FIELDS))
    struct_args = ", ".join(
        f"'{declared_names.get(name, name)}', `{name}`" for name in columns
    )
    return to_json(expr(f"named_struct({struct_args})"), {"ignoreNullFields": "true"})


def _evaluate_once(value: Column, expr_fn: Callable[[Column], Column]) -> Column:
    """Apply `expr_fn` to an expensive value, evaluating it once however often it is referenced."""
    return transform(array(value), expr_fn)[0]
