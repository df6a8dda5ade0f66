"""Strict JSON parsing.

Plain `from_json` stops after the first value and reports a field type mismatch as a corrupt record.
Here, text is valid only if it is exactly one JSON value, and a field of the wrong type is parsed as null.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    # With the default limit, a page of more than 20 million characters would be treated as malformed.
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "trouble",
}
STRING_LITERAL = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
# Field name of the envelope around each input. Randomly generated at import time, so input data cannot spoof it.
SENTINEL = f"seal_{secrets.token_hex(8)}"


def parse_json_document(
    text: Column,
    data_type: str,
    fallback_parser: Callable[[Column], Column] | None = None,
) -> Column:
    """Parse the text into a single-element array, or an empty array if it isn't valid JSON.

    The element is null if the document doesn't match `data_type`, a struct or a map. Text with a type mismatch is
    passed to `fallback_parser`, which may recover more of it. Exploding the array drops invalid text with a single
    parse, whereas a filter would make Spark parse once for the predicate and again for the projection.
    """
    is_struct = data_type.startswith("struct<")
    element_type = (
        data_type.replace("struct<", f"struct<{SENTINEL}:string, ", 1)
        if is_struct
        else data_type
    )
    # The sentinel is the second array element only if the text is exactly one value and doesn't close the array.
    envelope = F.concat(
        F.lit(f'{{"{SENTINEL}":['), text, F.lit(f',{{"{SENTINEL}":"end"}}]}}')
    )
    parsed = F.from_json(
        envelope, f"{SENTINEL} array<{element_type}>, trouble string", JSON_OPTIONS
    )

    def is_valid(record: Column) -> Column:
        has_sentinel = (F.size(record[SENTINEL]) == 2) & F.get(record[SENTINEL], 1)[
            SENTINEL
        ].isNotNull()
        # A corrupt record means a type mismatch or a syntax error the parser recovered from. Reparse only then.
        return F.when(record["trouble"].isNull(), has_sentinel).otherwise(
            _is_single_json_value(text)
        )

    def extract_document(record: Column) -> Column:
        value = (
            F.get(record[SENTINEL], 0).dropFields(SENTINEL)
            if is_struct
            else F.get(record[SENTINEL], 0)
        )
        return (
            F.when(record["trouble"].isNull(), value).otherwise(fallback_parser(text))
            if fallback_parser
            else value
        )

    return F.transform(F.filter(F.array(parsed), is_valid), extract_document)


def _is_single_json_value(text: Column) -> Column:
    """Check that the text parses as an object value and as one array element; no input can escape both wrappers."""
    parsed_object = F.from_json(
        F.concat(F.lit('{"":'), text, F.lit(f',"{SENTINEL}":true}}')),
        f"{SENTINEL} boolean",
        JSON_OPTIONS,
    )
    return parsed_object[SENTINEL] & (
        F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    )


def extract_json_string(text: Column, field: str) -> Column:
    """Extract `field` from a valid JSON object as a string, regardless of its other fields."""
    return F.from_json(text, f"{field} string", JSON_OPTIONS)[field]


def extract_json_objects(text: Column, field: str, element_type: str) -> Column:
    """Extract the array `field` from a valid JSON object, parsing each element separately; non-objects become null."""
    elements = F.from_json(text, f"{field} array<string>", JSON_OPTIONS)[field]
    prefixed_elements = F.from_json(
        _prefix_strings(text), f"s{field} array<string>", JSON_OPTIONS
    )[f"s{field}"]
    objects = F.zip_with(
        elements,
        prefixed_elements,
        lambda element, prefixed: F.when(prefixed.startswith("{"), element),
    )
    return F.transform(
        objects, lambda element: F.from_json(element, element_type, JSON_OPTIONS)
    )


def _prefix_strings(text: Column) -> Column:
    """Prefix every string literal, including keys, with "s" so that 7 and "7" stay distinct when parsed as strings."""
    return F.regexp_replace(text, STRING_LITERAL, '"s$1"')


def parse_json_object(text: Column, data_type: str) -> Column:
    """Parse the text as a struct or map of `data_type`; return null unless it is one complete JSON object."""
    return F.get(parse_json_document(text, data_type), 0)


def is_json(text: Column) -> Column:
    """Return whether the text is valid JSON of any type; false for null input."""
    return F.size(parse_json_document(text, "struct<unused:string>")) == 1


def json_field_types(text: Column) -> Column:
    """Return the distinct (field, json_type) pairs of a JSON object's top-level fields, or null for any other text."""
    prefixed_text = _prefix_strings(text)

    def infer_field_type(entry: Column) -> Column:
        value = entry["value"]
        json_type = (
            F.when(value.isNull(), "null")
            .when(value.startswith("s"), "string")
            .when(value.startswith("["), "array")
            .when(value.startswith("{"), "object")
            .when(value.isin("true", "false"), "boolean")
            .when(value.rlike(r"^-?\d+$"), "integer")
            .otherwise("decimal")
        )
        return F.struct(
            F.substr(entry["key"], F.lit(2)).alias("field"),
            json_type.alias("json_type"),
        )

    return F.array_distinct(
        F.transform(
            F.map_entries(parse_json_object(prefixed_text, "map<string,string>")),
            infer_field_type,
        )
    )
