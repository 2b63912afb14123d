"""Test JSON field parsing, text key normalisation and time handling with synthetic values."""

from __future__ import annotations

import json
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from squadlake.functions import documents, fields, text, times
from tests.support.by_hand import INVALID, as_double, get_field, parse
from tests.support.compare import collect_rows


def create_texts_df(spark, values):
    return spark.range(1).select(F.posexplode(F.lit(list(values))).alias("n", "value"))


def results(df) -> list:
    return [row["result"] for row in collect_rows(df.orderBy("n"))]


@pytest.mark.parametrize(
    ("read", "cases"),
    [
        (
            fields.text,
            {
                '" a "': " a ",
                "7": "7",
                "7.0": "7",
                "1e10": "10000000000",
                "7.5": None,
                '"7.5"': "7.5",
                "true": None,
                '"true"': "true",
                "[1]": None,
                '"[1]"': "[1]",
                "null": None,
            },
        ),
        (
            fields.number,
            {
                "1.5": 1.5,
                '"\\u00a0-2e1 "': -20.0,
                "true": 1.0,
                '"true"': None,
                '"NaN"': None,
                '"1d"': None,
                '""': None,
                "1e400": None,
                "1706222177.5": 1706222177.5,
                "{}": None,
            },
        ),
        (
            fields.integer,
            {
                "3.7": 3,
                "-3.7": -3,
                '"3.7"': None,
                '" +4"': 4,
                "false": 0,
                str(2**63): None,
                str(2**63 - 1): 2**63 - 1,
                '"1e2"': None,
            },
        ),
        (
            fields.flag,
            {
                "true": True,
                "1": True,
                "0.0": False,
                '" Yes"': True,
                '"OFF"': False,
                "2": None,
                '"1.0"': None,
            },
        ),
        (
            fields.timestamp,
            {
                '"2024-01-01T23:30:00-05:00"': datetime(2024, 1, 2, 4, 30),
                '"2024-01-01T10:00Z"': datetime(2024, 1, 1, 10),
                '"2024-01-01"': datetime(2024, 1, 1),
                '"2024"': None,
                '"2024-02-30"': None,
                '"0001-01-01T00:00:00+01:00"': None,
                "17": None,
            },
        ),
        (fields.json_object, {'{"a":1}': '{"a":1}', '"{}"': None, "[]": None}),
        (fields.joined_text, {'["a",2]': "a,2", "[]": None, '"[a]"': "[a]"}),
    ],
)
def test_field_is_cast_to_requested_type(spark, read, cases):
    df = create_texts_df(spark, (f'{{"outer":{{"key":{value}}}}}' for value in cases))
    assert results(fields.with_fields(df, "value", result=read("outer.key"))) == list(
        cases.values()
    )


def test_malformed_json_yields_null_fields(spark):
    malformed = [
        '{"a":1',
        '{"a":1} junk',
        '{"a":1}}',
        '{"a":1},{"a":2}',
        "{'a':1}",
        '{"a":1,"b":NaN}',
        "",
    ]
    df = create_texts_df(spark, malformed)
    assert set(results(fields.with_fields(df, "value", result=fields.number("a")))) == {
        None
    }
    assert set(results(df.withColumn("result", documents.is_valid("value")))) == {False}


def test_fuzzed_json_parsing_matches_python_parser(spark):
    rng = random.Random(0)
    valid_docs = [
        '{"a":1,"s":{"x":"y"},"t":[{"b":null}]}',
        '[{"a":2},"x"]',
        '{"s":5,"a":3}',
        "7",
    ]
    fragments = [
        *'{}[],:"\\ x1',
        ',"k":1',
        "}]",
        "}}",
        ',"value":',
        '],"k":[',
        '},"frame":{"value":',
    ]

    def mutate(doc: str) -> str:
        pos = rng.choice([len(doc), rng.randrange(len(doc))])
        inserted = "".join(rng.choices(fragments, k=rng.randrange(4)))
        return doc[:pos] + inserted + doc[pos + rng.randrange(2) :]

    fuzzed_docs = [mutate(rng.choice(valid_docs)) for _ in range(20_000)]
    df = spark.createDataFrame(enumerate(fuzzed_docs), "n int, value string")
    df = fields.with_fields(df, "value", a=fields.number("a"), x=fields.text("s.x"))
    parsed_df = df.select(
        "value",
        documents.is_valid("value"),
        "a",
        F.array_size(documents.split_json_array("value")),
    )
    for doc, *actual in parsed_df.collect():
        value = parse(doc)
        length = len(value) if isinstance(value, list) else None
        assert actual == [
            value is not INVALID,
            as_double(get_field(value, "a")),
            length,
        ], doc


def test_canonical_json_distinguishes_integers_from_floats_at_any_magnitude(spark):
    numbers = ["5", "1706580000", "1" + "0" * 40, "1" + "0" * 39 + "1"]
    values = [n + suffix for n in numbers for suffix in ("", ".0", ".00", "e0")] + [
        '"5"',
        '"5|"',
        '"|5"',
    ]
    records = [f'{{"a":[{v}],"b":"\\""}}' for v in values] + [
        '{"b":"\\u0022", "a":[5]}'
    ]
    actual = results(
        create_texts_df(spark, records).withColumn(
            "result", documents.canonical("value")
        )
    )
    expected = [json.dumps(json.loads(record), sort_keys=True) for record in records]
    assert list(map(actual.index, actual)) == list(map(expected.index, expected))


def test_with_member_overwrites_existing_key(spark):
    records = ["{}", '{"a":null}', '{"id":"old","a":[1,{"id":2}]}', '{"id":"old"}']
    with_id_col = documents.with_member("value", "id", F.lit('n"ew'))
    actual = results(create_texts_df(spark, records).withColumn("result", with_id_col))
    assert [json.loads(doc) for doc in actual] == [
        {**json.loads(r), "id": 'n"ew'} for r in records
    ]
    assert not any("old" in document for document in actual)


def test_case_folding_matches_python_casefold(spark):
    words = ["Straße", "STRAẞE", " ΟΔΟΣ\t", "ıIİi", "ﬁn", "Łé"]
    folded = results(
        create_texts_df(spark, words).withColumn("result", text.folded("value"))
    )
    assert folded == [word.strip().casefold() for word in words]


def test_uuids_are_normalised_or_null(spark):
    canonical = "abcdef01-0000-4000-8000-00000000000a"
    variants = [
        canonical.upper(),
        f"{{{canonical}}}",
        f"urn:uuid:{canonical}",
        canonical.replace("-", ""),
    ]
    df = create_texts_df(spark, [*variants, f"{canonical}\n", canonical[1:]])
    assert (
        results(df.withColumn("result", text.as_uuid("value")))
        == [canonical] * 4 + [None] * 2
    )


def test_epoch_parsing_accepts_seconds_or_milliseconds(spark):
    df = create_texts_df(spark, [1704067200.123, 1704067200123.0, 9e11, float("nan")])
    expected_ts = datetime(2024, 1, 1, microsecond=123_000)
    assert results(df.withColumn("result", times.from_mixed_epoch("value"))) == [
        expected_ts,
        expected_ts,
        None,
        None,
    ]


def test_date_range_requires_both_bounds_in_order():
    assert times.DateRange.optional(None, None) is None
    with pytest.raises(ValueError, match="before the start"):
        times.DateRange(date(2024, 1, 2), date(2024, 1, 1))
    with pytest.raises(ValueError, match="both"):
        times.DateRange.optional(date(2024, 1, 2), None)


def test_objects_are_extracted_verbatim_from_json_arrays(spark):
    flat = '{"at":1706222177.0, "note":"}"}'
    nested = '{"a":{"b":{"c":1}}}'
    arrays = [f'[{flat}, "{{}}", 5, {nested}, [{{}}]]', f"[{flat}"]
    result_df = create_texts_df(spark, arrays).withColumn(
        "result", documents.extract_verbatim_objects(F.col("value"))
    )
    assert results(result_df) == [[flat, nested], None]
