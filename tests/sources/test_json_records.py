"""Tests for conforming JSON to a schema. All payloads are synthetic, and many are deliberately malformed."""

from __future__ import annotations

from pyspark.sql.types import StructType

from plumbline.runtime import create_local_dataframe
from plumbline.sources.json_records import conform_json
from tests.support.frames import assert_rows_equal

VALID_RECORDS = {
    "{}": (None, None),
    ' \n{"n": 1, "t": " a "}\t': (1.0, " a "),
    '{"n": -2.5e-1, "t": "\\u00c9\\"\\n\\ud83c\\udfe1"}': (-0.25, 'É"\n\U0001f3e1'),
    '{"n": 0.1, "t": ""}': (0.1, ""),
    '{"n": 123456789012345678901234567890123456789012}': (1.2345678901234568e41, None),
    '{"n": "1", "t": 1}': (None, None),
    '{"n": true, "t": false}': (None, None),
    '{"n": [1], "t": {"t": "nested"}}': (None, None),
    '{"n": null, "t": "null"}': (None, "null"),
    '{"N": 1, "T": "other case", "inner": {"n": 2}}': (None, None),
    '{"\\u006e": 3}': (3.0, None),
}
INVALID_RECORDS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"{}"',
    "[]",
    '[{"n": 1}]',
    '{"n": 1',
    '{"n": 1,}',
    '{"n": 1} trailing',
    '{"n": 1}]',
    '{"n": 1}, 5]',
    '{"n": 1}, {"n": 2}',
    '{"n": 1}{"n": 2}',
    "{'n': 1}",
    '{"n": NaN}',
    '{"n": 01}',
]


def test_conform_json_requires_single_object_and_does_not_coerce_types(spark):
    df = create_local_dataframe(
        spark, zip([*VALID_RECORDS, *INVALID_RECORDS]), "payload string"
    )
    parsed_df = conform_json(
        df, "payload", StructType.fromDDL("n int, t string"), keep=["payload"]
    )
    expected = [(payload, True, *fields) for payload, fields in VALID_RECORDS.items()]
    expected += [(payload, False, None, None) for payload in INVALID_RECORDS]
    assert_rows_equal(parsed_df, expected, rel=0, abs_tol=0)


def test_conform_json_handles_oversized_and_deeply_nested_payloads(spark):
    nested_json = '[{"a": ' * 20_000 + '"]}"' + "}]" * 20_000
    oversized_values = [
        f'"{"x" * 21_000_000}"',
        nested_json,
        "9" * 5000,
        f'{{"{"k" * 60_000}": 1}}',
    ]
    valid_payloads = [
        f'{{"n": 2, "ignored": {value}, "t": "\\u00e9"}}' for value in oversized_values
    ]
    invalid_payloads = [
        f'{{"n": 2, "ignored": {nested_json[:-1]}}}',
        f'{{"ignored": {nested_json.replace("}]", "]}", 1)}, "n": NaN}}',
        f'{{"ignored": {nested_json}}} trailing',
        nested_json,
        *(f"{payload}{' ' * 1000}" for payload in INVALID_RECORDS),
    ]
    df = create_local_dataframe(
        spark, enumerate([*valid_payloads, *invalid_payloads]), "at int, payload string"
    )
    parsed_df = conform_json(
        df, "payload", StructType.fromDDL("n int, t string"), keep=["at"]
    )
    expected = [(True, 2.0, "é")] * len(valid_payloads) + [(False, None, None)] * len(
        invalid_payloads
    )
    assert_rows_equal(parsed_df, [(i, *record) for i, record in enumerate(expected)])
