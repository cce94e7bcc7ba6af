"""Parse JSON Lines strictly, without failing tasks on malformed input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType

from scanhouse.functions.values import expand_struct_once
from scanhouse.schemas import EVENT, EVENT_FIELDS, STRING, build_schema

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# Matches a key's numeric value. Only a closing quote can follow a letter or digit. Keys ending in "g" are
# skipped to exclude ``weight_kg``, the only event field with that ending.
_NUMBER_IN_TEXT_FIELD_PATTERN = r'("(?<=\w")(?<!g"|\\u0067")\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)(?=\s*[,}])'
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+")'


def is_blank_line() -> Column:
    """Return whether ``line_text`` is empty or contains only whitespace."""
    return ~F.col("line_text").rlike(r"(?U)\S")


def decode_lines(lines: DataFrame, keep_blank: bool = False) -> DataFrame:
    """Add ``is_malformed`` and the eight event fields to each non-blank line.

    A line is malformed unless it is exactly one JSON object whose weight is a number or null. All fields
    of a malformed line are null. Missing keys are also null, and unknown keys are ignored. Numbers in
    string fields are quoted before parsing to preserve their original formatting.
    """
    if not keep_blank:
        lines = lines.filter(~is_blank_line())
    return _with_parsed_object(
        lines,
        F.regexp_replace("line_text", _NUMBER_IN_TEXT_FIELD_PATTERN, '$1"$2"'),
        EVENT,
    ).select(
        *lines.columns,
        (F.col("object").isNull() & ~is_blank_line()).alias("is_malformed"),
        *(f"object.{field}" for field in EVENT_FIELDS),
    )


def fail_on_malformed(decoded: DataFrame) -> DataFrame:
    """Return the decoded lines with an assertion that fails the job when it reads a malformed line."""
    error_message = F.format_string(
        "a line in %s of %s is malformed",
        "file_name",
        F.col("batch_date").cast("string"),
    )
    return decoded.filter(
        F.assert_true(~F.col("is_malformed"), error_message).isNull()
    ).drop("is_malformed")


def with_extra_fields(decoded: DataFrame) -> DataFrame:
    """Add ``extra_fields``: the name, JSON type and value of each non-null field outside the event schema.

    Parsed as strings, "1" and 1 are indistinguishable, so the line is parsed again with a marker prefixed to
    every string. A value's first character then identifies its type. For duplicate keys, the last value is used.
    """
    raw_json = F.col("line_text")
    tagged_json = F.regexp_replace("line_text", _JSON_STRING_PATTERN, '"s$1')
    raw_map, tagged_map = (
        F.from_json(text, MapType(STRING, STRING)) for text in (raw_json, tagged_json)
    )
    parsed = F.struct(
        F.map_keys(raw_map).alias("_names"),
        F.map_values(raw_map).alias("_values"),
        F.map_values(tagged_map).alias("_kinds"),
    )
    type_by_tag = {
        "s": "string",
        "t": "boolean",
        "f": "boolean",
        "[": "array",
        "{": "object",
    }

    def build_extra_field(name: Column, index: Column) -> Column:
        first_char = F.get("_kinds", index).substr(1, 1)
        json_type = F.coalesce(
            *(
                F.when(first_char == tag, type_name)
                for tag, type_name in type_by_tag.items()
            ),
            F.lit("number"),
        )
        is_last = ~F.array_contains(
            F.slice("_names", index + 2, F.size("_names")), name
        )
        value = F.get("_values", index)
        is_extra = ~name.isin(*EVENT_FIELDS) & value.isNotNull() & is_last
        return F.when(
            is_extra,
            F.struct(name.alias("name"), json_type.alias("type"), value.alias("value")),
        )

    extra_fields = F.array_compact(F.transform("_names", build_extra_field)).alias(
        "extra_fields"
    )
    return decoded.select("*", expand_struct_once(parsed)).select(
        *decoded.columns, extra_fields
    )


def object_keys(lines: DataFrame) -> DataFrame:
    """Return the lines that are exactly one JSON object, each with its distinct top-level ``keys``."""
    objects = _with_parsed_object(
        lines, F.col("line_text"), MapType(STRING, STRING)
    ).filter(F.col("object").isNotNull())
    return objects.select(
        *lines.columns, F.array_distinct(F.map_keys("object")).alias("keys")
    )


def _with_parsed_object(lines: DataFrame, text: Column, schema: DataType) -> DataFrame:
    """Add ``object``: the parsed ``text``, or null unless it is exactly one JSON object matching ``schema``.

    ``from_json`` stops after the first value, so it would accept two concatenated records and silently
    drop the second. The line is therefore parsed as the first element of an array, followed by a sentinel
    derived from the line's hash. The sentinel is the second element only if there is no trailing content.
    """
    sentinel = F.xxhash64("line_text").cast("string")
    wrapped = F.concat(
        F.lit('{"items":['), text, F.lit(',{"status":"'), sentinel, F.lit('"}]}')
    )
    parsed = F.from_json(
        wrapped,
        build_schema(items=ArrayType(schema), damage=STRING),
        _STRICT_JSON_OPTIONS,
    )
    is_valid = F.col("damage").isNull() & (F.get("items", 1)["status"] == sentinel)
    return lines.select("*", expand_struct_once(parsed)).select(
        *lines.columns, F.when(is_valid, F.get("items", 0)).alias("object")
    )
