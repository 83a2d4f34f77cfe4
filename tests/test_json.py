"""Tests for JSON records and messages against Python's json parser. All malformed inputs are synthetic."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.rows import NOW, deliveries, lake_lines, make_message, values
from wardhouse.functions.json_text import (
    infer_field_types,
    to_json_object,
    append_json_fields,
)
from wardhouse.functions.parsing import parse_timestamp
from wardhouse.schemas import RAW_PAYLOAD_COLUMNS
from wardhouse.session import create_local_df
from wardhouse.sources.lake import parse_lines
from wardhouse.sources.queue import kafka_to_deliveries
from wardhouse.streaming.messages import decode, encode

EDGE_CASE_BODIES = [
    *(
        b"",
        b" ",
        b"{}",
        b" {\r\n} ",
        b"null",
        b"5",
        b'"x"',
        b"true",
        b"[]",
        b'[{"a": 1}]',
        b"\xff{}",
        b'{"a": "\xc3"}',
    ),
    *(
        b'{"a": 1} {"a": 2}',
        b'{"a": 1},{"a": 2}',
        b'{"a": 1}]',
        b'{"a": 1}}',
        b"{},0]",
        b'{"a": 1} x',
        b"5 6",
    ),
    *(
        b"{'a': 1}",
        b"{a: 1}",
        b'{"a": NaN}',
        b'{"a": 01}',
        b'{"a": 1,}',
        b'{"a": 1',
        b'{"a": "\\x"}',
        b"NaN",
        b"'x'",
    ),
    *(
        b'{"a": "\t"}',
        b'{"status": "\t", "city": "x"}',
        b'{"a": 1}\x00',
        b'\xef\xbb\xbf{"a": 1}',
        b'{"a": 1 /* */}',
    ),
    *(
        b'{"_malformed": "x"}',
        b'{"a": {"b": [1, {"c": null}]}}',
        b'{"a": "\xed\xa0\x80"}',
    ),
]


def expected_reason(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return (
            None
            if isinstance(
                json.loads(body.decode(), parse_constant=reject_constant), dict
            )
            else "not_object"
        )
    except UnicodeDecodeError:
        return "not_utf8"
    except ValueError:
        return "not_json" if body else "empty"


def decode_reasons(spark, bodies):
    return dict(values(decode(deliveries(spark, *enumerate(bodies))), "body", "reason"))


def test_decode_accepts_only_a_single_valid_json_object(spark):
    assert decode_reasons(spark, EDGE_CASE_BODIES) == {
        body: expected_reason(body) for body in EDGE_CASE_BODIES
    }


def test_decode_matches_python_on_truncations_and_single_byte_mutations(spark):
    valid_body = '{"unique_key": 12, "status": "caf\\u00e9 é", "more": [1.5e3, {"a": true}], "city": null}'.encode()
    bodies = {valid_body[:end] for end in range(len(valid_body))}
    for pos in range(len(valid_body) + 1):
        for mutation in (b"", *(bytes([code]) for code in b"\"'\\{}[],:0-.e \n")):
            bodies |= {
                valid_body[:pos] + mutation + valid_body[pos:],
                valid_body[:pos] + mutation + valid_body[pos + 1 :],
            }
    assert decode_reasons(spark, bodies) == {
        body: expected_reason(body) for body in bodies
    }


def test_fields_are_decoded_as_strings(spark):
    body = b'{"unique_key": 12, "city": "a", "city": "b", "Status": "x", "agency": [1,true], "borough": null}'
    row = decode(deliveries(spark, (1, body))).first()
    assert (row.unique_key, row.city, row.status, row.agency, row.borough) == (
        "12",
        "b",
        None,
        "[1,true]",
        None,
    )


def test_numeric_literals_are_preserved_in_messages_and_lake_lines(spark):
    literals = [
        "1.50",
        "1.5",
        "12345678.0",
        "0.00001",
        "-0",
        "1e999",
        "41.123456789012345678",
        '[1.50,{"a":-0,"b":"7"}]',
    ]
    bodies = [
        f'{{"city": "a\\":1.0, 2.50]", "unique_key" : {literal} , "latitude":{literal}}}'
        for literal in literals
    ]
    expected = sorted((literal, literal, 'a":1.0, 2.50]') for literal in literals)
    decoded_df = decode(deliveries(spark, *enumerate(map(str.encode, bodies))))
    assert values(decoded_df, "unique_key", "latitude", "city") == expected
    assert (
        values(
            parse_lines(lake_lines(spark, {NOW.date(): bodies})),
            "unique_key",
            "latitude",
            "city",
        )
        == expected
    )


def test_numeric_literals_are_preserved_regardless_of_key_format_or_sibling_fields(
    spark,
):
    expected = {
        b'{"c\\u0069ty":1.50}': "1.50",
        b'{"city"\n:\t1.50}': "1.50",
        b'{"city":{"deep":1.50}}': '{"deep":1.50}',
        b'{"city":"<1.50>","other":[2.50]}': "<1.50>",
        b'{"city":"x","other":' + b"9" * 2000 + b"}": "x",
    }
    assert (
        dict(values(decode(deliveries(spark, *enumerate(expected))), "body", "city"))
        == expected
    )


def test_malformed_body_decodes_to_null_fields(spark):
    decoded_df = decode(deliveries(spark, (1, b'{"unique_key": "1", "status": "Op')))
    assert values(decoded_df, "unique_key", "readable") == [(None, False)]


def test_decode_derives_lineage_columns(spark):
    bodies = [
        make_message("a", source_dataset_id="other"),
        make_message("b", "", ""),
        make_message("c", "not a date at all", None),
    ]
    decoded_df = decode(deliveries(spark, *enumerate(bodies)), NOW, "ours")
    assert values(
        decoded_df,
        "unique_key",
        "source_dataset_id",
        "source_partition_date",
        "etl_extracted_at_utc",
    ) == [
        ("a", "ours", "2025-01-15", "2025-02-01T00:00:00+00:00"),
        ("b", "ours", None, NOW.isoformat()),
        ("c", "ours", "not a date", NOW.isoformat()),
    ]


def test_missing_timestamp_defaults_to_current_time_without_clock(spark):
    decoded_df = decode(deliveries(spark, (1, b"{}")))
    assert decoded_df.select(
        parse_timestamp(F.col("etl_extracted_at_utc")) == F.current_timestamp()
    ).first()[0]


@settings(max_examples=4, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text(),
        min_size=len(RAW_PAYLOAD_COLUMNS),
        max_size=len(RAW_PAYLOAD_COLUMNS),
    )
)
def test_encode_decode_round_trip(spark, payload):
    edge_cases = [
        '"quoted"',
        "two\nlines",
        "back\\slash",
        "🚧 修理",
        "",
        "}",
        " 007 ",
    ] * 3
    payloads = [
        tuple(payload),
        tuple(edge_cases[: len(payload)]),
        (None,) * len(payload),
    ]
    df = create_local_df(
        spark, payloads, ", ".join(f"{name} string" for name in RAW_PAYLOAD_COLUMNS)
    )
    bodies = [
        bytes(row.body)
        for row in encode(
            df.select(to_json_object(df.columns).alias("record")), NOW
        ).collect()
    ]
    assert "🚧 修理".encode() in bodies[1]
    assert (
        list(
            map(
                tuple,
                decode(deliveries(spark, *enumerate(bodies)))
                .select(*RAW_PAYLOAD_COLUMNS)
                .collect(),
            )
        )
        == payloads
    )


def test_append_json_fields_preserves_other_fields(spark):
    records = ["{}", " { } \r", '{"a": {}}', '{"tag": "old", "b": [1.50]}']
    result_df = create_local_df(spark, zip(records), "text string").select(
        append_json_fields(F.col("text"), {"tag": F.lit("new")})
    )
    assert [json.loads(text) for (text,) in result_df.collect()] == [
        json.loads(text) | {"tag": "new"} for text in records
    ]


def test_infer_field_types_distinguishes_strings_from_other_json_types(spark):
    record = {
        "a": "5",
        "b": 5,
        "c": "null",
        "d": None,
        "e": '["\\',
        "f": [],
        'g"': {"x": 1},
        "": False,
        "i": -1e-9,
    }
    expected_types = [
        "string",
        "number",
        "string",
        "null",
        "string",
        "array",
        "object",
        "boolean",
        "number",
    ]
    actual = (
        spark.range(1).select(infer_field_types(F.lit(json.dumps(record)))).first()[0]
    )
    assert list(map(tuple, actual)) == list(zip(record, expected_types, strict=True))


def test_infer_field_types_handles_very_long_strings(spark):
    text = json.dumps({"a": 'line "one"\n' * 50_000})
    assert (
        spark.range(1).select(infer_field_types(F.lit(text))).first()[0][0].kind
        == "string"
    )


def test_converts_kafka_records_to_deliveries(spark):
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    kafka_df = create_local_df(spark, [(0, 7, NOW, b"{}"), (1, 7, NOW, None)], schema)
    assert values(kafka_to_deliveries(kafka_df), "message_id", "body") == [
        (7, b"{}"),
        (2**48 + 7, b""),
    ]
