"""Column helpers over parsed JSON documents held as VARIANT.

A parsed line keeps JSON's own types apart: a quoted ``"7"`` is a string, ``7`` an
integer, ``7.0`` a number and ``null`` a present null.  These helpers expose that
distinction as plain columns so contract checks never coerce a value.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON types as JSON Schema draft 4 names them.
JSON_TYPES = ("object", "array", "string", "integer", "number", "boolean", "null")


def variant_path(keys: tuple[str, ...] | list[str]) -> str:
    """A variant extraction path for nested object keys, e.g. ``$['src']['net']``."""
    parts = []
    for key in keys:
        if "'" not in key:
            parts.append(f"['{key}']")
        elif '"' not in key:
            parts.append(f'["{key}"]')
        else:
            raise ValueError(f"key {key!r} holds both quote characters and cannot be addressed")
    return "$" + "".join(parts)


def member(doc: Column, keys: tuple[str, ...] | list[str]) -> Column:
    """The variant at ``keys`` below ``doc``; SQL NULL when absent, a VOID variant for JSON null."""
    if not keys:
        return doc
    return F.variant_get(doc, variant_path(keys), "variant")


def json_type(value: Column) -> Column:
    """JSON type name of a variant, or NULL when the value is absent.

    Integers are numbers written without fraction or exponent.  Parsing keeps those
    as 64-bit integers, and as decimals of scale 0 only when they have 19 or more
    digits; a written ``7.0`` becomes a small scale-0 decimal and stays a number.
    """
    tag = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(tag.startswith("OBJECT"), "object")
        .when(tag.startswith("ARRAY"), "array")
        .when(tag == "STRING", "string")
        .when(tag == "BOOLEAN", "boolean")
        .when(tag == "VOID", "null")
        .when(tag.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "integer")
        .when(tag.rlike(r"^DECIMAL\((19|[23][0-9]),0\)$"), "integer")
        .otherwise("number")
    )


def json_type_sql(value: str) -> str:
    """SQL text of :func:`json_type` for a variant given as SQL text."""
    return tag_type_sql(f"schema_of_variant({value})")


def tag_type_sql(tag: str, written: str | None = None) -> str:
    """JSON type for a variant's schema text, which is NULL for an absent value.

    Numbers of 19 or more digits, and those kept as doubles, look alike whether or not they were
    written with a fraction or exponent; ``written``, the number's own text, settles them.
    """
    long_integer = f"(endswith({tag}, ',0)') AND {tag} RLIKE '^DECIMAL\\\\((19|[23][0-9]),0\\\\)$')"
    if written:
        long_integer = f"({long_integer} OR {tag} = 'DOUBLE') AND coalesce(NOT {written} RLIKE '[.eE]', {tag} <> 'DOUBLE')"
    return (
        f"CASE WHEN {tag} IS NULL THEN CAST(NULL AS STRING) "
        f"WHEN {tag} IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT') THEN 'integer' WHEN {tag} = 'STRING' THEN 'string' "
        f"WHEN startswith({tag}, 'OBJECT') THEN 'object' WHEN startswith({tag}, 'ARRAY') THEN 'array' "
        f"WHEN {tag} = 'BOOLEAN' THEN 'boolean' WHEN {tag} = 'VOID' THEN 'null' "
        f"WHEN {long_integer} THEN 'integer' ELSE 'number' END"
    )


def written_number_sql(line: str, keys) -> str:
    """SQL text for a member's number as the line has it: the last one written after its key."""
    key = re.escape(keys[-1]).replace("\\", "\\\\").replace("'", "\\'") if keys else ""
    before = f'"{key}"\\\\s*:\\\\s*' if keys else "^\\\\s*"
    return f"element_at(regexp_extract_all({line}, '{before}(-?[0-9][-+.0-9eE]*)', 1), -1)"


def member_sql(doc: str, keys) -> str:
    """SQL text of :func:`member`."""
    if not keys:
        return doc
    path = variant_path(keys)
    literal = '"' + path + '"' if '"' not in path else "'" + path + "'"
    return f"variant_get({doc}, {literal}, 'variant')"


def text_sql(value: str, jtype: str) -> str:
    """SQL text for a string's own text or a number's digits, given the variant and its JSON type as SQL text.

    Spark sets up a new conversion for every variant that it reads as a number, which takes far longer than reading
    the number from its digits.  So a value is turned into text once, and all else is read from that.
    """
    return (
        f"CASE WHEN {jtype} = 'string' THEN try_variant_get({value}, '$', 'string') "
        f"WHEN {jtype} IN ('integer', 'number') THEN to_json({value}) END"
    )


def double_sql(text: str, value: str) -> str:
    """SQL text for a number as double, from its digits; only numbers beyond all doubles are read from the variant."""
    return f"coalesce(try_cast({text} AS DOUBLE), try_variant_get({value}, '$', 'double'))"


def as_string(value: Column, jtype: Column | None = None) -> Column:
    """The text of a JSON string; NULL for any other type (no coercion).

    ``jtype`` is the value's JSON type when already computed."""
    jtype = json_type(value) if jtype is None else jtype
    return F.when(jtype == "string", F.try_variant_get(value, "$", "string"))


def as_double(value: Column, jtype: Column | None = None) -> Column:
    """A JSON number as double; NULL for non-numbers."""
    jtype = json_type(value) if jtype is None else jtype
    return F.when(jtype.isin("integer", "number"), F.try_variant_get(value, "$", "double"))


def as_decimal(value: Column, jtype: Column | None = None) -> Column:
    """A JSON number as decimal(38,18) for exact comparison; NULL when not a number or too wide."""
    jtype = json_type(value) if jtype is None else jtype
    return F.when(jtype.isin("integer", "number"), F.try_variant_get(value, "$", "decimal(38,18)"))


def object_keys(value: Column) -> Column:
    """Top-level key names of a JSON object (each once), NULL for other types."""
    return F.map_keys(F.try_variant_get(value, "$", "map<string,variant>"))
