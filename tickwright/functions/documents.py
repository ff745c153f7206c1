"""Strict JSON parsing and field extraction without coercion between JSON types."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickwright.functions.sql import text, with_columns, with_column_evaluated_once
from tickwright.session import apply_defaults

_STRICT_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'corrupt')"
)
# A JSON object may contain duplicate keys. The last value is used.
_ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}


def parse_document(
    df: DataFrame, payload: str, fields_ddl: str | None = None
) -> DataFrame:
    """Parse the payload into ``document``: a struct if ``fields_ddl`` is given, else a variant.

    The result is null unless the entire payload parses. Spark's parser ignores trailing text after
    the first value, so the payload is wrapped in two sentinels containing its own hash, which it
    cannot forge. The sentinels enclose exactly one value only if there is no trailing text.
    """
    apply_defaults(df.sparkSession, _ALLOW_DUPLICATE_KEYS_CONF)
    sentinel = f"""concat('{{"seal":"', sha1({payload}), '"}}')"""
    envelope = (
        f"""concat('{{"parts":[', {sentinel}, ',', {payload}, ',', {sentinel}, ']}}')"""
    )
    element_type = f"struct<seal: string, {fields_ddl}>" if fields_ddl else "variant"
    envelope_schema = text(f"parts array<{element_type}>, corrupt string")
    parsed_df = with_column_evaluated_once(
        df, "document", f"from_json({envelope}, {envelope_schema}, {_STRICT_OPTIONS})"
    )
    sentinel_template = (
        "{}.seal" if fields_ddl else "try_variant_get({}, '$.seal', 'string')"
    )
    first_hash, last_hash = (
        sentinel_template.format(f"get(document.parts, {i})") for i in (0, 2)
    )
    is_valid = f"""document.corrupt IS NULL AND size(document.parts) = 3
        AND {first_hash} = {last_hash} AND {last_hash} = sha1({payload})"""
    return with_columns(
        parsed_df, document=f"IF({is_valid}, get(document.parts, 1), NULL)"
    )


def parse_object(df: DataFrame, payload: str) -> DataFrame:
    """Parse the payload into a ``document`` map; null unless it is a single JSON object."""
    parsed_df = parse_document(df, payload).withColumnRenamed("document", "_whole")
    return with_column_evaluated_once(parsed_df, "document", as_object("_whole")).drop(
        "_whole"
    )


def member(variant: str, key: str) -> str:
    """Look up a JSON object field by a per-row key; null if missing or not an object."""
    return f"try_element_at({as_object(variant)}, {key})"


def as_object(variant: str) -> str:
    """Extract a JSON object as a map of variants; null for other types."""
    return f"try_variant_get({variant}, '$', 'map<string, variant>')"


def as_array(variant: str) -> str:
    """Extract a JSON array as an array of variants; null for other types."""
    return f"try_variant_get({variant}, '$', 'array<variant>')"


def as_text(variant: str) -> str:
    """Extract a JSON string; null for other types."""
    return f"IF(schema_of_variant({variant}) = 'STRING', try_cast({variant} AS STRING), NULL)"


def as_number(variant: str) -> str:
    """Extract a JSON number as a double; null for other types."""
    is_number = f"schema_of_variant({variant}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
    return f"IF({is_number}, try_cast({variant} AS DOUBLE), NULL)"


def as_integer(variant: str) -> str:
    """Extract an integral JSON number that fits in an int; null otherwise."""
    number = as_number(variant)
    return f"IF({number} = rint({number}), try_cast({number} AS INT), NULL)"


def array_length(variant: str) -> str:
    """Return the length of a JSON array; null for other types."""
    return f"array_size({as_array(variant)})"
