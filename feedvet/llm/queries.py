"""Corpus jobs over a folder of text tables, each a function of (spark, folder of tables)."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedvet.llm import (
    decontaminate,
    exact_copies,
    jaccard_join,
    language,
    language_model,
    licenses,
    line_dedup,
    mixing,
    quality,
    secret_scan,
    token_alignment,
    topk_search,
    whitening,
)


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _joined_labels(items: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(items)), ",")


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """The licenses that each document names, with the places of the plain phrases."""
    found = licenses.find_licenses(table(spark, tables, "documents"))
    phrases, signatures = F.col("phrases"), F.col("licenses")
    starts = phrases["start"]
    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        _joined_labels(phrases["label"]).alias("base_labels"),
        _joined_labels(F.concat(phrases["label"], signatures["label"])).alias("labels"),
        F.coalesce(
            F.array_max(signatures["confidence"]), F.when(F.size(phrases) > 0, 0.5), F.lit(0.0)
        ).alias("score"),
    )


def documents_without_shared_lines(spark: SparkSession, tables: str) -> DataFrame:
    """What remains of each document once lines shared by many documents are dropped."""
    kept = line_dedup.drop_shared_lines(table(spark, tables, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes.

    Sources in code-point order weigh 5, 2, 1 and so on; the mix is half as large again as the corpus.
    """
    docs = table(spark, tables, "documents")
    taken = mixing.mix(docs, lambda sources: mixing.repeating_weights(sources, (5, 2, 1)))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Passwords, keys and tokens in each document, as counts, spans and a digest of the plain patterns' spans."""
    found = secret_scan.find_secrets(table(spark, tables, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    plain = F.filter("spans", lambda s: s["kind"] != "literal")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, by whole-numbered inner product."""
    vectors = table(spark, tables, "embeddings")
    return topk_search.top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def _remainder(divisor: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is of good quality, learned from the labels outside the held-out quarter."""
    docs = table(spark, tables, "documents")
    labels = table(spark, tables, "labels").where(_remainder(4) != 2).select("doc_id", F.col("quality").alias("label"))
    scored = quality.score(docs, quality.train(docs, labels))
    return scored.select(
        "doc_id", F.coalesce(_remainder(4) == 2, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document, from its text, its declared language and its source."""
    docs = table(spark, tables, "documents")
    found = language.identify(docs, declared=F.col("lang"), host=F.col("source"))
    return found.select("doc.doc_id", "found.*")


def page_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each web page, from its visible text, markup language, address suffix and host."""
    pages = table(spark, tables, "pages")
    hidden = r"(?is)<(script|style|head|nav)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&\w+;"
    host = F.lower(F.regexp_extract("url", r"^\w+://([^/:?#]+)", 1))
    found = language.identify(
        pages.select("page_id", "url", F.regexp_replace("html", hidden, " ").alias("text"), "html"),
        declared=F.nullif(F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\blang=[\"']?([a-z]{2,3})", 1)), F.lit("")),
        host=host,
        suffix=F.substring_index(host, ".", -1),
    )
    return found.select("doc.page_id", "doc.url", "found.*")


def document_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is under a language model that learns from six documents in seven."""
    docs = table(spark, tables, "documents")
    held_out = F.coalesce(_remainder(7) == 2, F.lit(False))
    scored = language_model.score_texts(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items found in documents, a row for each document and item."""
    found = decontaminate.find_leaks(table(spark, tables, "documents"), table(spark, tables, "benchmark"))
    return found.select("doc.doc_id", F.inline("leaks"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    return jaccard_join.link_similar(table(spark, tables, "documents"), size=3, part=9, whole=10)


def equal_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which document stays of those with equal texts: the one with the largest doc_id."""
    found = exact_copies.find_copies(table(spark, tables, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def whitened_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The first four decorrelated components of each vector, a row for each vector and component."""
    vectors = table(spark, tables, "embeddings")
    learned = whitening.fit(vectors, components=4, scale=256)
    white = whitening.whiten(vectors, learned).where("found IS NOT NULL")
    rows = white.select("row.vec_id", "found.deviation", F.posexplode("found.whitened").alias("at", "whitened"))
    shares = F.array(*[F.lit(float(share)) for share in learned.explained]).cast("array<double>")
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(learned.rows).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, "at").alias("explained"), F.lit(learned.identity_error).cast("double").alias("identity_error"),
    )


def token_alignments(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies line up in each document.

    ``tokenizers`` is the folder of their files, by default the one that TOKENIZER_DIR names.
    """
    folder = Path(tokenizers or os.environ["TOKENIZER_DIR"])
    first, second = (folder / "byte_bpe_50k.json").read_text("utf-8"), (folder / "piece_bpe_32k.model").read_bytes()
    found = token_alignment.align(table(spark, tables, "documents"), first, second)
    return found.select(
        "doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum",
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"),
    )
