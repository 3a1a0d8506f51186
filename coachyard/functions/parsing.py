"""Strict parsing of user-entered form data. Malformed values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, from_json, when

from coachyard.catalog.fields import Field

# Spark's casts also accept exponents, partial dates and words such as "yes", so each type's
# format is validated first. The cast then rounds, and rejects overflows and invalid dates.
_TYPE_PATTERNS = {
    "decimal": r" *[+-]?[0-9]+(\.[0-9]+)? *",
    "bigint": r" *[+-]?[0-9]+ *",
    "int": r" *[+-]?[0-9]+ *",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}(:[0-9]{2}){2}(\.[0-9]+)?",
    "boolean": r"[01]",
}

# `from_json` also accepts numbers, nested values, single quotes and trailing text. The quantifiers
# are possessive, so matching takes linear time and constant stack space for any payload length.
_JSON_WHITESPACE = r"[ \t\r\n]*+"
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_JSON_MEMBER = rf"{_JSON_WHITESPACE}{_JSON_STRING}{_JSON_WHITESPACE}:{_JSON_WHITESPACE}(?:{_JSON_STRING}|null){_JSON_WHITESPACE}"
_JSON_FLAT_OBJECT = rf"\A{_JSON_WHITESPACE}\{{(?:{_JSON_MEMBER}(?:,{_JSON_MEMBER})*+|{_JSON_WHITESPACE})\}}{_JSON_WHITESPACE}\z"


def parse_flat_json(json_col: str) -> Column:
    """Parse a JSON column into a map; null unless it is one flat object of strings and nulls."""
    return when(
        col(json_col).rlike(_JSON_FLAT_OBJECT),
        from_json(json_col, "map<string,string>"),
    )


def cast_to_field_type(column: str, field: Field) -> Column:
    """Cast a string column to the field's type. Strings within the length limit are unchanged."""
    if field.type != "string":
        pattern = _TYPE_PATTERNS[field.type.partition("(")[0]]
        return expr(
            rf"IF({column} RLIKE r'\A{pattern}\z', try_cast({column} AS {field.type}), NULL)"
        )
    if field.max_length:
        return expr(
            f"IF(length(rtrim({column})) <= {field.max_length}, {column}, NULL)"
        )
    return col(column)
