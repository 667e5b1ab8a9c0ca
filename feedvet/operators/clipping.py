"""Iterative sigma clipping per group, as rounds of distributed aggregation.

Each group starts with all its values.  A round computes the mean ``m`` and population
standard deviation ``s`` of the kept values and drops those with ``|v - m| > k * s``; a group
that loses nothing is settled and set aside, and the job ends when every group is.

Rows are first reduced to (group, value, count): a group that holds a large share of all
rows shrinks to its distinct values before any round, so no task ever holds a whole group.
Rounds join what is left of that reduced table with per-group statistics; lineage is cut after
each round with a reliable checkpoint.  The joins are sorted merges, as groups grow with the feed: broadcasts
would gather the statistics of all groups in the driver in every round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedvet.workspace import cut_lineage


def _stats(values: DataFrame, keys: list[str], centre: str) -> DataFrame:
    """Count, mean and population deviation of each group, from sums taken around its ``centre``."""
    v = F.col("_v") - F.col(centre)
    n, total, squares = F.sum("_w"), F.sum(F.col("_w") * v), F.sum(F.col("_w") * v * v)
    variance = F.greatest(squares / n - F.pow(total / n, 2), F.lit(0.0))
    return values.groupBy(*keys).agg(
        n.alias("_kept"), (F.first(centre) + total / n).alias("_m"), F.sqrt(variance).alias("_s")
    )


def sigma_clip(
    df: DataFrame, keys: list[str], value: str = "value", k: float = 3.0
) -> DataFrame:
    """Per group of ``keys``: kept, removed, mean_value and std_value after clipping at ``k`` sigma."""
    values = cut_lineage(
        df.groupBy(*keys, F.col(value).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_w")).repartition(*keys)
    )
    totals = values.groupBy(*keys).agg(
        F.sum("_w").alias("_total"), (F.sum(F.col("_w") * F.col("_v")) / F.sum("_w")).alias("_centre")
    )
    totals = cut_lineage(totals)
    stats = cut_lineage(_stats(values.join(totals.hint("merge"), keys), keys, "_centre"))
    settled = []
    while True:  # ends, as each round but the last removes a value
        near = F.abs(F.col("_v") - F.col("_m")) <= F.lit(k) * F.col("_s")
        judged = values.join(stats.select(*keys, "_m", "_s").hint("merge"), keys).withColumn("_near", near)
        open_groups = cut_lineage(judged.where(~F.col("_near")).select(*keys).distinct())
        settled.append(stats.join(open_groups.hint("merge"), keys, "left_anti"))
        if open_groups.isEmpty():
            break
        left = cut_lineage(judged.where("_near").join(open_groups.hint("merge"), keys, "left_semi"))
        stats = cut_lineage(_stats(left, keys, "_m"))
        values = left.select(*keys, "_v", "_w")
    return reduce(DataFrame.unionAll, settled).join(totals.hint("merge"), keys).select(
        *keys,
        F.col("_kept").cast("bigint").alias("kept"),
        (F.col("_total") - F.col("_kept")).cast("bigint").alias("removed"),
        F.col("_m").alias("mean_value"),
        F.col("_s").alias("std_value"),
    )
