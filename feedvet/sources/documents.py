"""Run documents: validation contracts (JSON Schema draft 4) and output records (Avro record schema).

Both are small JSON texts given to a run as arguments.  They are read once on the Spark
driver and turned into column expressions; no row of data passes through here.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from decimal import Decimal
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Document kinds as stored in a schema document table.
KIND_CONTRACT = "json_schema"
KIND_RECORD = "avro_record"

# Avro primitive types and the Spark types they land in.
AVRO_TO_SPARK = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "long": T.LongType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
}


def parse_json_text(text: str) -> Any:
    """Parse a document keeping decimal bounds exact (``-273.15`` stays a Decimal)."""
    return json.loads(text, parse_float=Decimal)


@dataclass(frozen=True)
class RecordField:
    name: str
    spark_type: T.DataType
    nullable: bool
    has_default: bool
    default: Any


@dataclass(frozen=True)
class OutputRecord:
    """An Avro record schema as the ordered fields of the clean table."""

    name: str
    fields: tuple[RecordField, ...]

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    def struct_type(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.spark_type, f.nullable) for f in self.fields])


def _field_type(avro_type: Any) -> tuple[T.DataType, bool]:
    if isinstance(avro_type, str):
        if avro_type not in AVRO_TO_SPARK:
            raise ValueError(f"unsupported Avro type {avro_type!r}")
        return AVRO_TO_SPARK[avro_type], False
    if isinstance(avro_type, list):
        non_null = [t for t in avro_type if t != "null"]
        if len(non_null) != 1 or len(avro_type) > 2:
            raise ValueError(f"unsupported Avro union {avro_type!r}")
        spark_type, _ = _field_type(non_null[0])
        return spark_type, True
    if isinstance(avro_type, dict) and avro_type.get("type") in AVRO_TO_SPARK:
        return AVRO_TO_SPARK[avro_type["type"]], False
    raise ValueError(f"unsupported Avro type {avro_type!r}")


def output_record(document: dict | str) -> OutputRecord:
    """Read an Avro record schema into an :class:`OutputRecord`; raises on anything unsupported."""
    doc = parse_json_text(document) if isinstance(document, str) else document
    if not isinstance(doc, dict) or doc.get("type") != "record" or not isinstance(doc.get("fields"), list):
        raise ValueError("an output record must be an Avro schema of type 'record' with a field list")
    fields = []
    for raw in doc["fields"]:
        if not isinstance(raw, dict) or "name" not in raw or "type" not in raw:
            raise ValueError(f"malformed Avro field {raw!r}")
        spark_type, nullable = _field_type(raw["type"])
        fields.append(RecordField(raw["name"], spark_type, nullable, "default" in raw, raw.get("default")))
    if len({f.name for f in fields}) != len(fields):
        raise ValueError("duplicate field names in output record")
    return OutputRecord(doc.get("name", "record"), tuple(fields))


def contract_document(document: dict | str) -> dict:
    """Read a JSON Schema contract.  The contract must be a JSON object."""
    doc = parse_json_text(document) if isinstance(document, str) else document
    if not isinstance(doc, dict):
        raise ValueError("a contract must be a JSON object")
    return doc


def read_document(spark: SparkSession, table_path: str, doc_id: int, kind: str | None = None) -> str:
    """Fetch one document body by id from a schema document table (a handful of small rows)."""
    docs = spark.read.parquet(table_path).where(F.col("doc_id") == F.lit(doc_id))
    if kind is not None:
        docs = docs.where(F.col("kind") == kind)
    rows = docs.select("body").limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected exactly one document {doc_id} in {table_path}, found {len(rows)}")
    return rows[0]["body"]


def read_documents(spark: SparkSession, table_path: str, doc_ids) -> dict[int, tuple[str, str]]:
    """Several documents by id in one small read: id -> (kind, body).  Raises if one is missing."""
    wanted = sorted({int(i) for i in doc_ids})
    rows = (
        spark.read.parquet(table_path)
        .where(F.col("doc_id").isin(wanted))
        .select("doc_id", "kind", "body")
        .collect()
    )
    found = {int(r["doc_id"]): (r["kind"], r["body"]) for r in rows}
    missing = [i for i in wanted if i not in found]
    if missing or len(rows) != len(found):
        raise ValueError(f"documents {missing or wanted} missing or repeated in {table_path}")
    return found


def read_contracts(spark: SparkSession, table_path: str) -> list[tuple[int, dict]]:
    """All validation contracts of a schema document table, ordered by id."""
    rows = (
        spark.read.parquet(table_path)
        .where(F.col("kind") == KIND_CONTRACT)
        .select("doc_id", "body")
        .orderBy("doc_id")
        .collect()
    )
    return [(int(r["doc_id"]), contract_document(r["body"])) for r in rows]
