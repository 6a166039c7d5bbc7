"""Strict JSON parsing.

By default, ``from_json`` accepts single quotes and trailing text, and coerces numbers to strings to fit a schema.
These helpers validate the entire record and parse its fields as variants to preserve their original JSON types.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.sqltext import quoted

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}


def object_keys(text: Column) -> Column:
    """Return the top-level keys if ``text`` is exactly one well-formed JSON object, otherwise null.

    The parser stops at the first complete value, so the text is wrapped in an envelope to force a full parse.
    """
    checksum = F.xxhash64(text)
    envelope = F.from_json(
        F.concat(
            F.lit('{"items":['),
            text,
            F.lit('],"seal":'),
            checksum.cast("string"),
            F.lit("}"),
        ),
        "items array<map<string, string>>, seal bigint, _corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_keys(parsed: Column) -> Column:
        is_valid = (
            parsed["_corrupt"].isNull()
            & (parsed["seal"] == checksum)
            & (F.size(parsed["items"]) == 1)
        )
        return F.when(is_valid, F.map_keys(parsed["items"][0]))

    return F.transform(F.array(envelope), extract_keys)[0]


def parse_json_fields(text: Column, schema: str) -> Column:
    """Parse JSON into one column per field of ``schema``, keeping the last value for duplicate keys.

    Using a generator expression also stops the optimizer from duplicating the parse in each filter on a field.
    """
    return F.inline(F.array(F.from_json(text, schema, _STRICT_JSON_OPTIONS)))


def variant_schema(field_names: Iterable[str]) -> str:
    """Build a DDL schema string that declares each field as a variant."""
    return ", ".join(f"{quoted(name)} variant" for name in field_names)


def string_sql(variant: str) -> str:
    """Build SQL that returns a variant's value if it is a JSON string, otherwise null."""
    return f"if(schema_of_variant({variant}) = 'STRING', string({variant}), NULL)"


def number_sql(variant: str) -> str:
    """Build SQL that returns a variant as a double if it is a JSON number, otherwise null."""
    return f"if(schema_of_variant({variant}) IN ('STRING', 'BOOLEAN'), NULL, try_cast({variant} AS double))"
