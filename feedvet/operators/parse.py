"""Parse every line once into a VARIANT document, keeping malformed lines as NULL."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedvet.functions.json import json_type_sql, member_sql, tag_type_sql, text_sql, written_number_sql

# A key written twice in one object keeps its last value instead of making the line malformed.
DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
# Columns that one generator adds.
GENERATED_COLUMNS = 3


def parse_lines(df: DataFrame, col: str = "line", out: str = "doc") -> DataFrame:
    """Add ``out``: the first JSON value of each line as VARIANT, NULL when the line is malformed.

    Leading white space is skipped and text after the first value is ignored, so an object
    followed by junk or by a second object keeps the first object, and a line opening with a
    quoted string parses as a string.  Blank lines, bare words, single quotes, NaN, Infinity,
    trailing commas and NUL bytes give NULL.  A repeated key keeps its last value; that needs
    the session setting ``spark.sql.variant.allowDuplicateKeys``, which this call turns on.

    The parse sits behind a one-row generator.  Without it the optimizer copies the parse into
    every predicate pushed below later projections, and each line would be parsed once per rule.
    """
    df.sparkSession.conf.set(DUPLICATE_KEYS_CONF, "true")
    return df.select("*", F.explode(F.array(F.try_parse_json(F.col(col)))).alias(out))


@dataclass(frozen=True)
class Members:
    """Column names of exposed JSON members: path -> (variant column, JSON type column, column of text or digits)."""

    columns: dict
    prefix: str = "_m"

    def value(self, keys) -> Column:
        return F.col(self.columns[tuple(keys)][0])

    def type(self, keys) -> Column:
        return F.col(self.columns[tuple(keys)][1])

    def value_sql(self, keys) -> str:
        return f"`{self.columns[tuple(keys)][0]}`"

    def type_sql(self, keys) -> str:
        return f"`{self.columns[tuple(keys)][1]}`"

    def text_sql(self, keys) -> str:
        return f"`{self.columns[tuple(keys)][2]}`"

    def __contains__(self, keys) -> bool:
        return tuple(keys) in self.columns


def root_type_sql(doc: str, line: str) -> str:
    """JSON type of a parsed line's root, read from the line's first non-blank character.

    Typing the root through its variant schema would walk the whole object on every line;
    the first character settles every type but integer-or-number, which stays cheap.
    """
    first = f"substring(TRIM(LEADING ' \\t\\r\\n' FROM {line}), 1, 1)"
    return (
        f"CASE WHEN {doc} IS NULL THEN CAST(NULL AS STRING) WHEN {first} = '{{' THEN 'object' "
        f"WHEN {first} = '[' THEN 'array' WHEN {first} = '\"' THEN 'string' "
        f"WHEN {first} IN ('t', 'f') THEN 'boolean' WHEN {first} = 'n' THEN 'null' "
        f"ELSE {json_type_sql(doc)} END"
    )


def generated(df: DataFrame, *columns: Column) -> DataFrame:
    """Add named columns through a one-row generator; see :func:`barrier`."""
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def barrier(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Add (name, SQL expression) columns through a one-row generator.

    Later steps see them as plain attributes: the optimizer neither inlines these expressions
    into later projections nor copies them into pushed-down filters, so each is computed
    exactly once per row.  A generator takes a few columns only, as each becomes one Java method, and
    Java interprets methods beyond 8,000 bytes of code instead of compiling them.
    """
    for i in range(0, len(columns), GENERATED_COLUMNS):
        df = generated(df, *[F.expr(sql).alias(name) for name, sql in columns[i : i + GENERATED_COLUMNS]])
    return df


def expose_members(
    df: DataFrame, paths, doc: str = "doc", prefix: str = "_m", line: str | None = None
) -> tuple[DataFrame, Members]:
    """Look up each JSON member path, type it and take its text once, each step behind a one-row generator.

    Rules then refer to small columns instead of repeating lookups, which keeps the
    generated code compact and stops predicate pushdown from copying the lookups.
    With ``line`` given, the root's type is read from the line text, and so is whether a long number
    was written with a fraction or exponent, which parsing does not keep.
    """
    ordered = []
    for p in [()] + [tuple(p) for p in paths]:
        if p not in ordered:
            ordered.append(p)
    values, tags, kinds, texts, columns = [], [], [], [], {}
    for i, keys in enumerate(ordered):
        name = f"{prefix}{i}"
        columns[keys] = (name, f"{name}_type", f"{name}_text")
        texts.append((f"{name}_text", text_sql(f"`{name}`", f"`{name}_type`")))
        values.append((name, member_sql(f"`{doc}`", keys)))
        if not keys and line:
            kinds.append((f"{name}_type", root_type_sql(f"`{name}`", f"`{line}`")))
        else:
            tags.append((f"{name}_tag", f"schema_of_variant(`{name}`)"))
            written = written_number_sql(f"`{line}`", keys) if line else None
            kinds.append((f"{name}_type", tag_type_sql(f"`{name}_tag`", written)))
    df = barrier(barrier(barrier(barrier(df, values), tags), kinds), texts)
    return df.drop(*[name for name, _ in tags]), Members(columns, prefix)


def drop_members(df: DataFrame, prefix: str = "_m") -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(prefix)])
