"""Tests for payload decoding and encoding, using Python's JSON parser as the reference."""

import json
import random
from collections import Counter

from tests import plant
from tests.compare import assert_rows_equal, collect_sorted_rows
from weirwatch.operators.messages import (
    audit_keys,
    decode,
    encode,
    encode_portable_json,
)
from weirwatch.plans.readings import encode_readings_json
from weirwatch.record import DECLARED_FIELDS, FIELDS
from weirwatch.sources.tables import READINGS

# Synthetic payloads that are deliberately malformed or easy to misparse.
EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b" ",
    b"{}",
    b' \n{ "label" :\t1 }\r\n',
    b"null",
    b"17",
    b'"label"',
    b'[{"label": 1}]',
    b'{"label": 1} trailing',
    b'{"label": 1}{"label": 0}',
    b'{"label": 1},{"end":0}',
    b'{"label": 1},{"end":0}]',
    b'{"label": 1}}',
    b'{"label": 1,}',
    b"{'label': 1}",
    b'{"label": 01}',
    b'{"label": +1}',
    b'{"label": 1.}',
    b'{"label": .5}',
    b'{"label": INF}',
    b'{"x": -INF, "label": 1}',
    b'{"label": +Infinity}',
    b'{"label": -NaN}',
    b'{"label": NaN, "Dam_Level": -Infinity, "Dam_Pump1": Infinity}',
    b'{"label": "NaN", "Dam_Level": "-Infinity", "Dam_Pump1": "Infinity"}',
    b'{"label": "INF", "Dam_Level": "-INF", "Dam_Pump1": "+Infinity", "Dam_Pump2": "nan"}',
    b'{"label": "\\"NaN\\"", "Dam_Level": "N\\u0061N", '
    b'"Dam_Pump1": "\'NaN", "Dam_Pump2": "NaN\\n"}',
    b'{"label": "1.5", "Dam_Level": true, "Dam_Pump1": [1], '
    b'"Dam_Pump2": {"label": 1}, "Dam_Pump3": 2}',
    b'{"label": 1, "label": 0}',
    b'{"label": 1, "label": null}',
    b'{"label": 1, "label": "x"}',
    b'{"label": "", "label": 1}',
    b'{"l\\u0061bel": 1, "Label": 0, " label": 0, "\'label": 0}',
    b'{"label": 1e999, "Dam_Level": -1E-3, "Dam_Pump1": 123456789012345678901234567890}',
    b'{"note": "a } and a \\" and \\\\", "label": 1}',
    b'{"a\\": 12,": 3, ": 12,": 4, "_rejected": "x", "end": 0}',
    b'{"note": "\\x,"label": 1}',
    b'{"note": "line\nbreak", "label": 1}',
    b'{"note": "\xff", "label": 1}',
    '{"é": 1, "é": 2, "水": "💧", "label": 0}'.encode(),
    b'\xef\xbb\xbf{"label": 1}',
    b'{"trace": "' + b'ab\\"' * 20_000 + b'", "label": 1}',
]


def generate_fuzzed_payloads(count: int) -> list[bytes]:
    """Generate payloads with a few bytes randomly inserted, deleted or replaced."""
    rng, payloads = random.Random(1), []
    tokens = [
        *(bytes([c]) for c in b'{}[]",:\\ 0-.eE'),
        b"",
        b"",
        b"null",
        b"NaN",
        b'"label":7,',
    ]
    for _ in range(count):
        payload = rng.choice(
            [plant.payload(plant.NORMAL_RECORD), *EDGE_CASE_PAYLOADS[3:-1]]
        )
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(payload) + 1)
            payload = (
                payload[:position]
                + rng.choice(tokens)
                + payload[position + rng.choice([0, 1, 2]) :]
            )
        payloads.append(payload)
    return payloads


def members_of(payload: bytes | None) -> dict | None:
    try:
        value = json.loads(payload.decode())
    except (AttributeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def as_number(value) -> float | None:
    if type(value) in (int, float) or value in ("NaN", "Infinity", "-Infinity"):
        return float(value)
    return None


def test_decoding_matches_strict_parser(spark):
    payloads = EDGE_CASE_PAYLOADS + generate_fuzzed_payloads(4000)
    expected = [
        (
            offset,
            *(as_number((members or {}).get(name)) for name in DECLARED_FIELDS),
            members is None,
        )
        for offset, members in enumerate(map(members_of, payloads))
    ]
    decoded_df = decode(plant.messages(spark, payloads).repartition(4))
    assert_rows_equal(decoded_df.select("msg_offset", *FIELDS, "malformed"), expected)


def test_key_audit_matches_strict_parser(spark):
    payloads = EDGE_CASE_PAYLOADS + generate_fuzzed_payloads(4000)
    json_types = {
        int: "number",
        float: "number",
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    key_type_counts = Counter(
        (key, json_types.get(type(value), "null"))
        for members in map(members_of, payloads)
        for key, value in (members or {}).items()
    )
    expected = [
        (key, json_type, key in DECLARED_FIELDS, count)
        for (key, json_type), count in key_type_counts.items()
    ]
    audit_df = audit_keys(plant.messages(spark, payloads))
    assert_rows_equal(
        audit_df.select("json_key", "kind", "declared", "messages"), expected
    )


def test_readings_round_trip_through_json(spark, awkward_dir):
    encoded_df = encode_readings_json(spark, awkward_dir)
    assert_rows_equal(
        decode(encoded_df).select("reading_id", *FIELDS),
        READINGS.read(spark, awkward_dir),
    )
    for _, payload, key_count in collect_sorted_rows(encoded_df):
        keys = list(json.loads(payload))
        assert len(keys) == key_count
        assert keys == [name for name in DECLARED_FIELDS if name in keys]


def test_encoding_omits_nulls_and_quotes_non_finite_values(spark):
    null_record = dict.fromkeys(FIELDS)
    records_df = plant.create_readings_df(
        spark,
        [null_record, null_record | {"dam_level": plant.NAN, "label": -plant.INF}],
    )
    expected = [("{}", 0), ('{"Dam_Level":"NaN","label":"-Infinity"}', 2)]
    assert_rows_equal(encode(records_df).select("payload", "key_count"), expected)


def test_portable_encoding_has_all_keys_and_only_finite_numbers(spark):
    record = plant.NORMAL_RECORD | {
        "dam_level": plant.NAN,
        "dam_pump1": plant.INF,
        "label": None,
    }
    ((_, payload),) = collect_sorted_rows(
        encode_portable_json(plant.create_readings_df(spark, [record]))
    )
    assert json.loads(payload) == json.loads(
        plant.payload(record, dam_level=None, dam_pump1=None)
    )
