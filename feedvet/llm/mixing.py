"""Mixing sources to target weights by repeating or leaving out whole documents."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedvet.llm.line_dedup import SPACES
from feedvet.workspace import cut_lineage

GROUP = 128  # documents that one step of the reduction tree rounds together


def word_count(text: Column) -> Column:
    """Number of words in a text, 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(f"[^{SPACES}]+")).cast("long")


def source_targets(sources: DataFrame, total_share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Words to take from each source.

    ``sources`` has ``source``, ``source_size`` and ``weight``.  The targets add up to ``total_share``
    of all sizes and are in proportion to the weights, but none is above ``most`` times its source's
    size: what a source can't give is shared again among the others.  Adds ``target``.  Each round
    sends two sums to the driver, whatever the number of sources.
    """
    limit = F.col("source_size") * F.lit(float(most))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        at_limit = F.col("weight") * F.lit(level) >= limit
        row = sources.agg(
            F.count_if(at_limit).alias("full"),
            F.sum(F.when(at_limit, F.col("source_size")).otherwise(0)).alias("given"),
            F.sum(F.when(~at_limit, F.col("weight")).otherwise(0)).alias("weights"),
        ).first()
        if row["full"] == full or not row["weights"]:
            break
        full = row["full"]
        level = max(level, (total * total_share - row["given"] * most) / row["weights"])
    return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))


def repeating_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Give the sources, in code-point order with null last, the weights in turn, over and over.

    Sources are sorted across tasks and numbered within each, so no task sees them all.
    """
    placed = cut_lineage(
        sources.orderBy(F.asc_nulls_last("source"))
        .withColumn("task", F.spark_partition_id())
        .withColumn("place", F.monotonically_increasing_id())
    )
    tasks = placed.groupBy("task").agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    before = F.coalesce(F.sum("rows").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    number = F.col("place") - F.col("first") + F.col("before")
    numbered = placed.join(tasks.select("task", "first", before.alias("before")), "task").withColumn("number", number)
    turn = F.array(*map(F.lit, weights))
    return numbered.select(*sources.columns, F.get(turn, F.col("number") % len(weights)).alias("weight"))


def _rounded(items: Column) -> Column:
    """Round a group's fractional shares, one pair at a time; one document's share stays open.

    Of a pair, words move from one document's share to the other's until one share is 0 or 1.
    Which of the two ways is drawn so that every document's expected share stays what it was,
    and the words taken together don't change.
    """

    def step(state: Column, b: Column) -> Column:
        a = state["open"]
        mass_a, mass_b = a["share"] * a["size"], b["share"] * b["size"]
        up = F.least(a["size"] - mass_a, mass_b)  # words that can move from b to a
        down = F.least(mass_a, b["size"] - mass_b)  # words that can move from a to b
        drawn = F.xxhash64(F.lit("pair"), a["order"], b["order"]).bitwiseAND(F.lit((1 << 48) - 1)) / F.lit(float(1 << 48))
        rising = drawn * (up + down) < down
        # Who is settled follows from the limit that was reached, so rounding errors leave no share between.
        a_settles = F.when(rising, a["size"] - mass_a <= mass_b).otherwise(mass_a <= b["size"] - mass_b)
        moved = F.when(rising, up).otherwise(-down)
        end_a = F.when(rising, 1.0).otherwise(0.0)
        settled = F.when(a_settles, a.withField("share", end_a)).otherwise(b.withField("share", 1.0 - end_a))
        still_open = F.when(a_settles, b.withField("share", (mass_b - moved) / b["size"])).otherwise(
            a.withField("share", (mass_a + moved) / a["size"])
        )
        return F.struct(still_open.alias("open"), F.concat(state["settled"], F.array(settled)).alias("settled"))

    start = F.struct(F.get(items, F.lit(0)).alias("open"), F.slice(items, 1, 0).alias("settled"))
    return F.aggregate(F.slice(items, F.lit(2), F.size(items)), start, step)


def round_shares(items: DataFrame, seed: int = 0) -> DataFrame:
    """Turn fractional shares into 0 or 1 so that each source's words stay what they add up to.

    ``items`` has ``source``, ``doc_id``, ``size`` (above 0), ``share`` (0 to 1) and any other columns; only
    ``share`` changes.  Documents are dealt to groups of bounded size by hash; each group settles all
    but one of its documents, and the ones left meet in the next, smaller level, until a source has
    one left, which takes the nearer of 0 and 1.  So the words of a source miss what its shares add
    up to by half of one document at most.
    """
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    left = items.select("source", F.struct(order.alias("order"), *items.columns).alias("item"))
    fractional = (F.col("item.share") > 0) & (F.col("item.share") < 1)
    done, left, level = left.where(~fractional), left.where(fractional), 0
    while (largest := left.groupBy("source").count().agg(F.max("count")).first()[0] or 0) > 1:
        # All sources have as many groups as the largest needs; the small ones wait, mostly alone in a group.
        groups = -(-largest // GROUP)
        group = F.pmod(F.xxhash64(F.lit(seed), F.lit(level), "item.order"), F.lit(groups)) if groups > 1 else F.lit(0)
        rounded = cut_lineage(
            left.groupBy("source", group.alias("group"))
            .agg(F.array_sort(F.collect_list("item")).alias("items"))
            .select("source", _rounded(F.col("items")).alias("state"))
        )
        still = rounded.select("source", F.col("state.open").alias("item"))
        done = done.unionByName(rounded.select("source", F.explode("state.settled").alias("item")))
        done = done.unionByName(still.where(~fractional))
        left, level = still.where(fractional), level + 1
    last = left.select("source", F.col("item").withField("share", F.round("item.share")).alias("item"))
    return done.unionByName(last).select(*(F.col("item")[c].alias(c) for c in items.columns))


def mix(docs: DataFrame, weigh: Callable[[DataFrame], DataFrame], total_share: float = 1.5, most: int = 2) -> DataFrame:
    """Decide how often each document enters a mix whose sources come near their target sizes.

    ``weigh`` gets the sources (``source``, ``source_size``) and returns them with ``weight``; see
    ``source_targets`` for what follows from the weights.  A document's size is its number of words.
    Every document gets the whole part of its source's target over size, and the fraction decides
    about one more copy (``round_shares``).

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``, a row for each row of
    ``docs``.  A null source is a source of its own.  Rows equal in doc_id, source and size are
    taken equally often.  Documents without words get no extra copy, but one at least, as they cost nothing.
    """
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("words")).groupBy("doc_id", "source", "words").count()
    sizes = cut_lineage(sizes.withColumn("size", F.col("words") * F.col("count")))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = cut_lineage(source_targets(cut_lineage(weigh(sources)), total_share, most)).withColumnRenamed("source", "of")
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    whole = F.least(F.floor(ratio), F.lit(most)).cast("int")
    items = sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        *sizes.columns, "source_size", "target", whole.alias("copies"), (ratio - whole).alias("share")
    )
    some, none = items.where("size > 0"), items.where("size = 0")
    rounded = round_shares(some).unionByName(none.withColumns({"copies": F.lit(1), "share": F.lit(0.0)}))
    return rounded.select(
        "doc_id", "source", F.col("words").alias("size"), "source_size", "target",
        (F.col("copies") + F.col("share")).cast("int").alias("copies"),
        F.explode(F.sequence(F.lit(1), "count")).alias("row"),
    ).drop("row")


def take(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as ``mixed`` (from ``mix`` over the same rows) says."""
    size = word_count(F.col("text"))
    copies = mixed.select(F.struct("doc_id", "source", "size").alias("key"), "copies").where("copies > 0").distinct()
    rows = docs.select(F.struct("*").alias("doc"), F.struct("doc_id", "source", size.alias("size")).alias("own"))
    matched = rows.join(copies, F.col("own").eqNullSafe(F.col("key")))
    return matched.select("doc", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("doc.*")
