"""Column expressions for strict, standards-compliant handling of JSON strings.

Spark's parser stops after the first value and accepts single quotes and NaN by default, so it would treat
concatenated or incorrectly quoted messages as valid. To verify that it consumed the entire input, an end marker is
appended before parsing. The marker is a hash of the input, so the input cannot spoof it.

The parser also normalizes numbers, e.g. `1.50` to `1.5`. To preserve them, each is quoted between two such markers
and unwrapped after parsing. This is expensive, so it is only done when a requested field may contain a number.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wardhouse.schemas import build_schema

_END_MARKER_FIELD = "_end_mark"
_CORRUPT_RECORD_COLUMN = "_malformed"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_UNLIMITED_NUMBER_OPTIONS = {"maxNumLen": str(2**31 - 1)}
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"

# Captures everything before the next unquoted number, then the number, if it is valid JSON in a value position.
_NEXT_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|"{_STRING_CONTENT_PATTERN}")*+)({_NUMBER_PATTERN})(?=\s*+[,}}\]])'

# JSON value types, in alphabetical order.
JSON_TYPES = ("array", "boolean", "null", "number", "object", "string")


def _end_marker(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def is_json_value(text: Column) -> Column:
    """Check whether `text` is exactly one valid JSON value of any type."""
    marked_json = F.concat(F.lit("["), text, F.lit(","), _end_marker(text), F.lit("]"))
    return F.get(
        F.from_json(marked_json, "array<string>", _STRICT_JSON_OPTIONS), 1
    ).eqNullSafe(_end_marker(text))


def _number_marker(text: Column) -> Column:
    return F.concat(F.lit("<"), _end_marker(text), F.lit(">"))


def _may_contain_numbers(text: Column, fields: Sequence[str]) -> Column:
    """Check whether any of `fields` may be or contain a number. An escaped field name could match any of them."""
    names_pattern = "|".join(
        map(re.escape, [*fields, _END_MARKER_FIELD, _CORRUPT_RECORD_COLUMN])
    )
    # Anchor the search on colons, the least frequent token. A colon after whitespace could belong to any field.
    matches_by_name = text.rlike(
        rf':(?=\s*+[-\d\[{{])(?<=["\s]:)(?<=(?:"(?:{names_pattern})"|\s):)'
    )
    return F.when(text.contains("\\u00"), text.rlike(r'"\s*+:\s*+[-\d\[]')).otherwise(
        matches_by_name
    )


def parse_object(text: Column, fields: Sequence[str]) -> Column:
    """Parse `fields` from a JSON object. Validate with `is_valid_object` and read with `extract_field_texts`."""
    replacement = F.concat(
        F.lit('$1"'),
        _number_marker(text),
        F.lit("$2"),
        _number_marker(text),
        F.lit('"'),
    )
    with_end_marker = _replace_closing_brace(
        text,
        F.concat(F.lit(f'"{_END_MARKER_FIELD}":"'), _end_marker(text), F.lit('"}')),
    )
    may_have_numbers = _may_contain_numbers(text, fields)
    marked_json = F.when(
        may_have_numbers,
        F.regexp_replace(with_end_marker, F.lit(_NEXT_NUMBER_PATTERN), replacement),
    ).otherwise(with_end_marker)
    schema = build_schema(
        **dict.fromkeys(
            [*fields, _END_MARKER_FIELD, _CORRUPT_RECORD_COLUMN], StringType()
        )
    )
    return F.from_json(
        F.when(F.is_valid_utf8(text), marked_json),
        schema,
        _STRICT_JSON_OPTIONS | _UNLIMITED_NUMBER_OPTIONS,
    )


def is_valid_object(text: Column, parsed: Column) -> Column:
    """Check whether `text` is valid UTF-8 and exactly one valid JSON object, given its `parse_object` result."""
    return (
        parsed[_END_MARKER_FIELD].eqNullSafe(_end_marker(text))
        & parsed[_CORRUPT_RECORD_COLUMN].isNull()
    )


def extract_field_texts(parsed_col: str, fields: Sequence[str]) -> list[Column]:
    """Extract fields from a `parse_object` column, returning strings unquoted and other values as JSON text."""
    marker_args = f"'<', {parsed_col}.{_END_MARKER_FIELD}, '>'"
    marker_exprs = (
        f"""concat('"', {marker_args})""",
        f"""concat({marker_args}, '"')""",
        f"concat({marker_args})",
    )

    def strip_markers(value_expr: str) -> str:
        stripped_expr = value_expr
        for marker_expr in marker_exprs:
            stripped_expr = f"replace({stripped_expr}, {marker_expr})"
        return f"if(contains({value_expr}, '<'), {stripped_expr}, {value_expr})"

    return [
        F.expr(f"{strip_markers(f'{parsed_col}.{name}')} AS {name}") for name in fields
    ]


def normalize_json_literals(text: Column) -> Column:
    """Blank string values and cut numbers to one digit in valid JSON, so records with the same schema look alike."""
    name_pattern = rf'("{_STRING_CONTENT_PATTERN}"\s*+:)'
    string_pattern = f'("){_STRING_CONTENT_PATTERN}(")'
    number_pattern = r"-?(\d)[\d.eE+-]*+"
    return F.regexp_replace(
        text, f"{name_pattern}|{string_pattern}|{number_pattern}", "$1$2$3$4"
    )


def infer_field_types(text: Column) -> Column:
    """Return the top-level fields of a valid JSON object as (name, kind) structs, preserving order and duplicates.

    `"5"` and `5` are indistinguishable when parsed as strings, so every JSON string is first prefixed with `s`.
    The first character of each value then identifies its type.
    """
    prefixed_json = F.regexp_replace(text, f'"({_STRING_CONTENT_PATTERN})"', '"s$1"')

    def describe_field(field: Column) -> Column:
        first_char = F.substring(field["value"], 1, 1)
        json_type = (
            F.when(first_char.isNull(), "null")
            .when(first_char == "s", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        return F.struct(
            F.substr(field["key"], F.lit(2)).alias("name"), json_type.alias("kind")
        )

    return F.transform(
        F.map_entries(
            F.from_json(prefixed_json, "map<string, string>", _STRICT_JSON_OPTIONS)
        ),
        describe_field,
    )


def has_duplicate_field_name(text: Column) -> Column:
    """Check whether any field name appears more than once in a JSON string, even across different objects."""
    names = F.regexp_extract_all(
        text, F.lit(rf'[{{,]\s*+"({_STRING_CONTENT_PATTERN})"\s*+:')
    )
    return F.size(names) > F.size(F.array_distinct(names))


def to_json_object(columns: Sequence[str], with_nulls: bool = False) -> Column:
    """Serialize columns to a single-line JSON object, omitting nulls by default. Non-ASCII text is not escaped."""
    fields = [F.col("`" + name.replace("`", "``") + "`") for name in columns]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": str(not with_nulls)})


def append_json_fields(record: Column, fields: Mapping[str, Column]) -> Column:
    """Append fields to a JSON object without parsing it, leaving its existing content unchanged.

    Parsers keep the last value of a duplicate key, so an appended field overrides an existing one of the same name.
    """
    fields_json = F.to_json(
        F.struct(*(value.alias(name) for name, value in fields.items())),
        {"ignoreNullFields": "false"},
    )
    return _replace_closing_brace(record, F.substr(fields_json, F.lit(2)))


def _replace_closing_brace(record: Column, suffix: Column) -> Column:
    """Replace an object's closing brace with `suffix` (extra fields and a brace). Return null if it has none."""
    trimmed = F.when(record.endswith("}"), record).otherwise(
        F.rtrim(record, F.lit(" \t\r\n"))
    )
    prefix = F.substr(
        trimmed.cast("binary"), F.lit(1), F.octet_length(trimmed) - 1
    ).cast("string")
    separator = F.when(record.contains('"'), ",").otherwise("")
    return F.when(trimmed.endswith("}"), F.concat(prefix, separator, suffix))
