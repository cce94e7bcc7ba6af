"""Tests for strict JSON Lines decoding. The malformed lines are synthetic test data."""

import json

from scanhouse.operators.json_lines import decode_lines, object_keys, with_extra_fields
from scanhouse.schemas import EVENT_FIELDS, RAW_LINES
from tests.support import make_df, fuzz_text, make_json_line, add_row_numbers, values


def lines(spark, *texts):
    return make_df(
        spark,
        add_row_numbers(({"line_text": text} for text in texts), "line_seq"),
        RAW_LINES,
    )


def test_line_is_malformed_unless_single_object_with_numeric_weight(spark):
    valid_line = make_json_line()
    malformed_lines = [
        valid_line[:-1],
        valid_line + valid_line,
        f"{valid_line},{valid_line}",
        f"[{valid_line}]",
        f"{valid_line} x",
        f"{valid_line}]}}",
        f'{valid_line},{{"status":"1"}}]}}',
        "null",
        '"text"',
        "{'status': 'AT_HUB'}",
        '{"status": "AT_HUB",}',
        '{"status": "AT\tHUB"}',
        '{"weight_kg": NaN}',
        '{"weight_kg": 01}',
        *(
            make_json_line(weight_kg=weight)
            for weight in ("2.5", "", "NaN", True, [1], {})
        ),
    ]
    actual = values(
        decode_lines(lines(spark, *malformed_lines)), "is_malformed", *EVENT_FIELDS
    )
    assert actual == [(True, *[None] * len(EVENT_FIELDS))] * len(malformed_lines)


def test_decoding_fuzzed_lines_matches_python_json_parser(spark):
    def reference_decode(text):
        try:
            record = json.loads(text, parse_constant=int)
        except ValueError:
            return True, None
        if not isinstance(record, dict) or type(record.get("weight_kg")) not in (
            int,
            float,
            type(None),
        ):
            return True, None
        return False, record.get("weight_kg")

    alphabet = [
        *"{}[],:\"'\\/ \t\x00\x0c\xa0019.eE+-é",
        "null",
        "NaN",
        "//",
        "\\u00",
        "{}",
    ]
    texts = list(
        fuzz_text(
            '{"status": "a\\n", "weight_kg": 10.5, "x": [1, {"y": null}]}',
            alphabet,
            20_000,
        )
    )
    actual = (
        decode_lines(lines(spark, *texts))
        .select("line_text", "is_malformed", "weight_kg")
        .collect()
    )
    assert (
        len(actual) == len(texts)
        and [row for row in actual if row[1:] != reference_decode(row.line_text)] == []
    )


def test_blank_lines_are_skipped(spark):
    assert values(
        decode_lines(lines(spark, "", " \t\r", " ", "{}")), "line_seq", "is_malformed"
    ) == [(4, False)]


def test_matches_only_exact_top_level_keys(spark):
    text = ' {"Status": "x", "extra": {"hub_code": "x"}, "hub_\\u0063ity": " Z\\u00fc", "destination_pincode": 56} '
    actual = values(
        decode_lines(lines(spark, text)),
        "status",
        "hub_code",
        "hub_city",
        "destination_pincode",
    )
    assert actual == [(None, None, " Zü", "56")]


def test_object_keys_returns_distinct_keys_regardless_of_value(spark):
    texts = [
        '{"a": null, "b": {"c": 1}, "a": 2, "weight_kg": "heavy"}',
        "{}",
        "[1]",
        '{"a": 1} {"b": 2}',
    ]
    assert values(object_keys(lines(spark, *texts)), "keys") == [
        [],
        ["a", "b", "weight_kg"],
    ]


def test_numeric_literals_in_string_fields_are_preserved_verbatim(spark):
    numbers = ["12345678.5", "1e3", "1.50", "-0", "1E+400", "1" * 30]
    texts = [
        f'{{"hub_cit\\u0079" : {n} , "status": ": 1.0,\\": 2.0}}", "weight_k\\u0067": 2e0, "hub_code":{n}}}'
        for n in numbers
    ]

    actual = values(
        decode_lines(lines(spark, *texts)),
        "line_seq",
        "hub_city",
        "hub_code",
        "status",
        "weight_kg",
    )

    assert [row[1:] for row in actual] == [
        (number, number, ': 1.0,": 2.0}', 2) for number in numbers
    ]


def test_extra_fields_preserve_type_and_full_value(spark):
    extras = {
        "a": "1",
        "b": 1,
        "c": "true",
        "d": False,
        "e": ["s", {}],
        "f": {"status": None},
        "": "",
        "é": '\\"' * 9000,
    }
    text = f'{{"a": 0, "gone": 1, "status": "x", {json.dumps(extras)[1:-1]}, "gone": null}}'

    (actual,) = values(
        with_extra_fields(decode_lines(lines(spark, text))), "extra_fields"
    )

    assert {
        name: value if json_type == "string" else json.loads(value)
        for name, json_type, value in actual
    } == extras
    assert [
        json_type for _, json_type, _ in actual
    ] == "string number string boolean array object string string".split()
