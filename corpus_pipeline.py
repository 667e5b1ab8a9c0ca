"""From raw documents to a training mix: readable, without shared lines, copies and benchmark items.

Each stage takes (spark, docs, folder of tables) and returns documents; ``run`` applies them in order and
stores what each one keeps, so that no stage is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedvet.llm import decontaminate, jaccard_join, language, line_dedup, mixing
from feedvet.workspace import lower_setting, scratch

BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents without any language: nothing to read, or text unlike every language of the corpus.

    Texts go to Python when the result is written, so this call lowers the session's size of batches for them.
    """
    lower_setting(spark, BATCH_CONF, BATCH_BYTES)
    found = language.identify(docs, declared=F.col("lang"), host=F.col("source"))
    return found.where(F.col("found.language") != language.UNKNOWN).select("doc.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep lines that three or more documents share in one of them only; documents stay, if need be empty."""
    return line_dedup.drop_shared_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of documents linked by four fifths of their five-word runs, keep the one with the smallest doc_id."""
    groups = jaccard_join.link_similar(docs, size=5, part=4, whole=5)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also an edited one; lowers the size of batches like the first stage."""
    lower_setting(spark, BATCH_CONF, BATCH_BYTES)
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    found = decontaminate.find_leaks(docs, benchmark)
    return found.where(F.size("leaks") == 0).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near weights of 5, 2, 1 in turn."""
    mixed = mixing.mix(docs, lambda sources: mixing.repeating_weights(sources, (5, 2, 1)))
    return mixing.take(docs, mixed)


STAGES = [
    ("language", keep_known_languages),
    ("shared lines", drop_shared_lines),
    ("similar documents", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mix", mix_sources),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The training mix made from the documents of a folder of tables."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES:
        path = scratch(spark, "corpus")
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
