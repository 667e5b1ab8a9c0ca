"""Removing lines that many documents share, such as menus, notices and footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedvet.workspace import stored

SPACES = " \t\n\v\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """What two lines must have in common to be the same: the line stripped, A-Z as a-z."""
    return F.translate(F.btrim(line, F.lit(SPACES)), UPPER, LOWER)


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def drop_shared_lines(docs: DataFrame, min_length: int = 20, min_documents: int = 3) -> DataFrame:
    """Keep each widely shared line in one document only.

    A line whose key has ``min_length`` characters or more and stands in ``min_documents``
    documents or more stays only in the largest ``doc_id`` that holds it; there, and for all other
    lines, every occurrence stays.  Returns ``docs`` with ``text`` replaced by the remaining lines
    and, in place of columns of the same names, ``n_lines`` and ``n_dropped``.

    Rows that share a ``doc_id`` are one document when documents are counted.  Rows without a
    ``doc_id`` neither count nor lose lines.  A null text becomes the empty text.

    Only hashes of lines are shuffled to count them; the texts move once, to meet the positions
    of the lines to drop.  The shared lines are stored first: their known size decides whether they go to
    all tasks, and if not, the copies of a very common line can be split over several.
    """
    rows = docs.select(
        F.col("doc_id").alias("id"),
        F.xxhash64("text").alias("version"),
        F.posexplode(text_lines(F.col("text"))).alias("position", "line"),
    ).where("id IS NOT NULL").withColumn("key", line_key(F.col("line"))).where(F.length("key") >= min_length)
    # Two hashes with different seeds make 128 bits, so that no two lines are taken for one.
    lines = rows.select("id", "version", "position", F.xxhash64("key").alias("k1"), F.xxhash64(F.lit(1), "key").alias("k2"))
    shared = stored(
        lines.groupBy("k1", "k2")
        .agg(F.count_distinct("id").alias("documents"), F.max("id").alias("keeper"))
        .where(F.col("documents") >= min_documents)
        .select("k1", "k2", "keeper"),
        "shared-lines",
    )
    dropped = (
        lines.join(shared, ["k1", "k2"])
        .where("id <> keeper")
        .groupBy(F.col("id").alias("dropped_id"), F.col("version").alias("dropped_version"))
        .agg(F.collect_set("position").alias("positions"))
    )
    whole = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64("text").alias("version"))
    joined = whole.join(
        dropped, (F.col("doc.doc_id") == F.col("dropped_id")) & (F.col("version") == F.col("dropped_version")), "left"
    ).select("doc", "positions", text_lines(F.col("doc.text")).alias("lines"))
    kept = F.array_sort(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("positions")))
    text = F.when(F.col("positions").isNull(), F.coalesce("doc.text", F.lit(""))).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(F.col("lines"), i)), "\n")
    )
    others = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    return joined.select(
        *others,
        text.alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("positions"), F.lit(0)).cast("long").alias("n_dropped"),
    )
