"""From parsed documents to typed records of the output schema.

Values are never coerced or invented: a field converts only when the line holds it with the
matching JSON type and it fits the output type (an ``int`` field needs a JSON integer within
32 bits).  A field the line is not asked for takes its declared default.  A line that passes
its contract but cannot be converted is a *failure*, kept aside with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedvet.functions.json import double_sql
from feedvet.operators.parse import Members, expose_members, generated
from feedvet.sources.documents import OutputRecord, RecordField

_JSON_TYPE_FOR = {
    T.StringType(): ("string",),
    T.IntegerType(): ("integer",),
    T.LongType(): ("integer",),
    T.FloatType(): ("integer", "number"),
    T.DoubleType(): ("integer", "number"),
    T.BooleanType(): ("boolean",),
}
_RANGE_TEXT = {T.IntegerType(): "32-bit", T.LongType(): "64-bit"}


def _converted(members: Members, field: RecordField) -> Column:
    """The line's value in the field's type, NULL when it doesn't fit."""
    keys = (field.name,)
    if isinstance(field.spark_type, (T.FloatType, T.DoubleType)):
        # Read as double, then narrow: the nearest 32-bit float of the written number.
        raw = F.when(members.type(keys).isin("integer", "number"), F.expr(double_sql(members.text_sql(keys), members.value_sql(keys))))
        return raw if isinstance(field.spark_type, T.DoubleType) else raw.cast("float")
    if isinstance(field.spark_type, T.BooleanType):
        return F.try_variant_get(members.value(keys), "$", "boolean")
    return F.expr(f"try_cast({members.text_sql(keys)} AS {field.spark_type.simpleString()})")


def _failure(members: Members, field: RecordField, value: Column) -> Column:
    """Why a field can't be read from the line; NULL on success."""
    inst = members.value((field.name,))
    jt = members.type((field.name,))
    wanted = _JSON_TYPE_FOR[field.spark_type]
    return (
        F.when(inst.isNull(), F.lit(f"field {field.name} is absent"))
        .when(jt == "null", F.lit(f"field {field.name} is null"))
        .when(~jt.isin(*wanted), F.concat(F.lit(f"field {field.name}: expected {'/'.join(wanted)}, found "), jt))
        .when(
            value.isNull(),
            F.concat(
                F.lit(f"field {field.name}: "),
                F.to_json(inst),
                F.lit(f" is outside the {_RANGE_TEXT.get(field.spark_type, field.spark_type.simpleString())} range"),
            ),
        )
    )


def _from_default(field: RecordField) -> tuple[Column, Column]:
    if field.has_default:
        return F.lit(field.default).cast(field.spark_type), F.lit(None).cast("string")
    if field.nullable:
        return F.lit(None).cast(field.spark_type), F.lit(None).cast("string")
    return F.lit(None).cast(field.spark_type), F.lit(f"field {field.name} has no value and no default")


def record_paths(record: OutputRecord, line_fields) -> list[tuple[str, ...]]:
    """Member paths a record reads from the line."""
    return [(f.name,) for f in record.fields if f.name in set(line_fields)]


def record_columns(
    df: DataFrame, members: Members, record: OutputRecord, line_fields
) -> tuple[DataFrame, list[Column], Column, Column]:
    """Typed columns in record order, the first failing field's name, and its reason.

    Each field read from the line is converted and judged behind its own one-row generators, whose columns the
    returned frame has.  So no value is converted twice, and the generated code stays in methods small enough
    for Java to compile; larger ones would be interpreted on every line.
    """
    values, fails, reasons = [], [], []
    for i, field in enumerate(record.fields):
        if field.name in line_fields:
            converted, reason, value = (f"{members.prefix}f{i}_{part}" for part in ("converted", "reason", "value"))
            df = generated(df, _converted(members, field).alias(converted))
            df = generated(df, _failure(members, field, F.col(converted)).alias(reason))
            df = df.withColumn(value, F.when(F.col(reason).isNull(), F.col(converted)))
            columns = F.col(value), F.col(reason)
        else:
            columns = _from_default(field)
        values.append(columns[0].alias(field.name))
        fails.append(F.when(columns[1].isNotNull(), F.lit(field.name)))
        reasons.append(columns[1])
    return df, values, F.coalesce(*fails), F.coalesce(*reasons)


def extract_typed(
    df: DataFrame, record: OutputRecord, line_fields, doc: str = "doc", members: Members | None = None
) -> DataFrame:
    """Add ``record`` (a struct in output-schema order), ``failure_field`` and ``failure_reason``.

    ``line_fields`` names the record fields that are read from the line; every other field of
    the record takes its declared default.
    """
    if members is None:
        df, members = expose_members(df, record_paths(record, line_fields), doc, prefix="_r")
    kept = df.columns
    df, values, fail_field, reason = record_columns(df, members, record, set(line_fields))
    return df.select(
        *[F.col(f"`{c}`") for c in kept],
        F.struct(*values).alias("record"),
        fail_field.alias("failure_field"),
        reason.alias("failure_reason"),
    )


def conform(df: DataFrame, record: OutputRecord, struct_col: str = "record") -> DataFrame:
    """Lay records out flat in output-schema order, with the output's types."""
    return df.select(*[F.col(f"{struct_col}.{f.name}").cast(f.spark_type).alias(f.name) for f in record.fields])


def capture_failures(df: DataFrame) -> DataFrame:
    """Lines that passed their contract but could not be converted, with field and reason."""
    return df.where(F.col("status") == "failed").select(
        *[c for c in df.columns if c in ("source_file", "byte_offset", "received_at", "line")],
        F.col("failure_field").alias("field"),
        F.col("failure_reason").alias("reason"),
    )
