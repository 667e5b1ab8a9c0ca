"""Telling the language of documents from their text, what they declare and where they come from.

Four kinds of evidence are fused by Bayes' rule: how likely the text's letter triples are in each
language; the language that the markup or metadata declares, as far as such declarations proved
right; and how often the host's documents are in each language, smoothed towards the hosts with
the same address suffix and these towards all documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedvet.llm.words import mix, pieces
from feedvet.workspace import stored

BINS = 1 << 15
UNKNOWN = "und"  # no language: nothing to read, or letters unlike any language learned
CELLS = 1 << 24  # numbers in a table of places or documents by languages that is made at a time, to bound memory
TEMPER = 0.1  # neighbouring triples overlap and words repeat, so their evidence counts in part

_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[65:91] += 32
_FOLD[[c for c in range(128) if not chr(c).isalpha()]] = 32  # digits and signs say nothing: as spaces


def _triples(piece: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed letter triples of texts, and for each text where its triples begin."""
    texts = [b" " + text.encode("utf-8", "surrogatepass") + b"  " for text in piece.to_pylist()]
    data = _FOLD[np.frombuffer(b"".join(texts), np.uint8)]
    codes = data[:-2] << np.uint64(16) | data[1:-1] << np.uint64(8) | data[2:]
    silent = codes & np.uint64(0xFFFF00) == 0x202000  # between words
    bins = (mix(codes) >> np.uint64(49)).astype(np.int32)
    bins[silent] = BINS
    ends = np.cumsum([len(t) for t in texts])
    return bins, np.concatenate([[0], ends[:-1]])


def learn_letters(docs: DataFrame, together: int = 200) -> tuple[list[str], np.ndarray]:
    """Log-likelihoods of letter triples in each declared language, counted over all documents.

    ``docs`` has ``text`` and ``declared``.  Tasks count ``together`` languages at a time, which bounds their memory.
    The last row stands for text in none of them: all triples are alike.
    """
    languages = sorted(r["declared"] for r in docs.where("declared IS NOT NULL").select("declared").distinct().collect())
    logs = np.full((len(languages) + 1, BINS), -np.log(BINS), np.float32)
    texts = docs.where("declared IS NOT NULL AND text IS NOT NULL").select("text", "declared")
    for low in range(0, len(languages), together):
        block = languages[low : low + together]
        number = {language: i for i, language in enumerate(block)}

        def count(batches, number=number):
            counts = np.zeros((len(number), BINS + 1), np.int64)
            for batch in batches:
                declared = np.array([number.get(d, -1) for d in batch.column(1).to_pylist()])
                for i in np.unique(declared[declared >= 0]):
                    for piece in pieces(batch.column(0).filter(pa.array(declared == i))):
                        counts[i] += np.bincount(_triples(piece)[0], minlength=BINS + 1)
            language, at = np.nonzero(counts[:, :BINS])
            yield pa.RecordBatch.from_arrays(
                [pa.array(language.astype(np.int32)), pa.array(at.astype(np.int32)), pa.array(counts[language, at])],
                names=["language", "bin", "n"],
            )

        rows = texts.where(F.col("declared").between(block[0], block[-1])) if len(block) < len(languages) else texts
        table = rows.mapInArrow(count, "language int, bin int, n bigint").groupBy("language", "bin").agg(F.sum("n").alias("n")).toArrow()
        counts = np.full((len(block), BINS), 0.5)
        counts[table["language"].to_numpy(), table["bin"].to_numpy()] += table["n"].to_numpy()
        logs[low : low + len(block)] = np.log(counts / counts.sum(axis=1, keepdims=True))
    return languages, logs


def _sums(table: np.ndarray, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of rows of a table, for each run of ``rows`` from one start to the next."""
    out = np.zeros((len(starts), table.shape[1]), np.float32)
    step = max(1, CELLS // table.shape[1])
    for a in range(0, len(rows), step):
        first, last = np.searchsorted(starts, [a, a + step - 1], "right")
        begins = np.concatenate([[0], starts[first:last] - a])
        out[first - 1 : last] += np.add.reduceat(table[rows[a : a + step]], begins, axis=0)
    return out


def _dense(votes: pa.Array, size: int) -> np.ndarray:
    """Lists of guess and count as a table of documents by languages."""
    out = np.zeros((len(votes), size))
    row, cells = np.repeat(np.arange(len(votes)), pc.list_value_length(votes).to_numpy(zero_copy_only=False)), votes.flatten()
    out[row, cells.field("guess").to_numpy(zero_copy_only=False)] = cells.field("n").to_numpy(zero_copy_only=False)
    return out


def identify(
    docs: DataFrame, declared: Column, host: Column, suffix: Column | None = None, trust: float = 20.0
) -> DataFrame:
    """Find each document's language.  Returns ``doc``, the whole row of ``docs``, and ``found``.

    ``found`` has ``language``, ``confidence`` (its probability) and ``from_text``, the language that the text
    alone points to.  ``declared``, ``host`` and ``suffix`` are columns over ``docs``; each may be null, which is
    no evidence.  ``trust`` is how many documents a host needs for its own share of languages to count
    as much as that of its suffix.  Texts without letters, null ones included, are ``und``.
    """
    rows = docs.select(
        F.struct("*").alias("doc"),
        F.coalesce("text", F.lit("")).alias("text"),
        declared.cast("string").alias("declared"),
        F.coalesce(host.cast("string"), F.lit("")).alias("host"),
        F.coalesce(F.lit(None).cast("string") if suffix is None else suffix.cast("string"), F.lit("")).alias("suffix"),
    )
    languages, logs = learn_letters(rows.select("text", "declared"))
    size = len(languages) + 1
    padded = np.hstack([logs, np.zeros((size, 1), np.float32)]).T.copy()

    @F.arrow_udf("array<float>")
    def likelihoods(texts: pa.Array) -> pa.Array:
        """Log-likelihood of each text in each language and in none; null without letters."""
        out = []
        for piece in pieces(texts):
            bins, starts = _triples(piece)
            sums = _sums(padded, bins, starts) * TEMPER
            spoken = np.add.reduceat((bins < BINS).astype(np.int64), starts) > 0
            out += [row if some else None for row, some in zip(sums, spoken, strict=True)]
        return pa.array(out, pa.list_(pa.float32()))

    # The languages that texts alone point to, by host, suffix and declaration.
    names = F.array(*map(F.lit, [*languages, UNKNOWN]))
    scored = rows.withColumn("likelihoods", likelihoods("text"))
    guess = F.coalesce(F.array_position("likelihoods", F.array_max("likelihoods")), F.lit(size)).cast("int") - 1
    counted = stored(scored.groupBy("suffix", "host", "declared", guess.alias("guess")).count(), "languages")

    # How declarations relate to languages; the last row is for documents that declare none.
    number = {language: i for i, language in enumerate(languages)}
    cells = counted.where("declared IS NOT NULL").groupBy("declared", "guess").agg(F.sum("count").alias("n")).collect()
    agree = np.full((len(languages), size), 1.0)
    for cell in cells:
        agree[number[cell["declared"]], cell["guess"]] += cell["n"]
    agree = np.vstack([np.log(agree / agree.sum(axis=0)), np.zeros(size)])
    total = np.full(size, 1.0)
    for cell in counted.groupBy("guess").agg(F.sum("count").alias("n")).collect():
        total[cell["guess"]] += cell["n"]
    total /= total.sum()

    def votes(keys: list[str], name: str) -> DataFrame:
        sums = counted.groupBy(*keys, "guess").agg(F.sum("count").alias("n"))
        return sums.groupBy(*keys).agg(F.collect_list(F.struct("guess", "n")).alias(name))

    @F.arrow_udf("struct<at: int, confidence: double>")
    def fuse(likelihoods: pa.Array, by_host: pa.Array, by_suffix: pa.Array, declared: pa.Array) -> pa.Array:
        """The most likely language by all evidence, and its probability; null without letters."""
        at, confidence = np.zeros(len(declared), np.int32), np.zeros(len(declared))
        spoken = np.flatnonzero(likelihoods.is_valid().to_numpy(zero_copy_only=False))
        step = max(1, CELLS // 8 // size)
        for low in range(0, len(spoken), step):
            rows = spoken[low : low + step]
            prior = total
            for level in (by_suffix, by_host):
                own = _dense(level.take(pa.array(rows)), size)
                prior = (own + trust * prior) / (own.sum(axis=1, keepdims=True) + trust)
            said = agree[[number.get(d, -1) for d in declared.take(pa.array(rows)).to_pylist()]]
            logs = likelihoods.take(pa.array(rows)).flatten().to_numpy().reshape(-1, size) + np.log(prior) + said
            at[rows] = logs.argmax(axis=1)
            confidence[rows] = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
        silent = pa.array(~likelihoods.is_valid().to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([pa.array(at), pa.array(confidence)], ["at", "confidence"], mask=silent)

    hosts = votes(["suffix", "host"], "by_host").join(votes(["suffix"], "by_suffix"), "suffix")
    return (
        scored.join(hosts, ["suffix", "host"])
        .withColumn("fused", fuse("likelihoods", "by_host", "by_suffix", "declared"))
        .select("doc", F.struct(
            F.coalesce(F.get(names, F.col("fused.at")), F.lit(UNKNOWN)).alias("language"),
            F.coalesce("fused.confidence", F.lit(0.0)).alias("confidence"),
            F.get(names, guess).alias("from_text"),
        ).alias("found"))
    )
