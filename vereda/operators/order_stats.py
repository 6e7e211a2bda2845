"""Exact order statistics per group without sorting a whole group in one task.

``percentile_disc`` and a window ``row_number`` both gather every value of a
group into one task, which fails when one group (a landing day, a merchant)
holds a large share of the rows.  Here the value range of each group is first
cut into equal-width bins; bin counts (a partial aggregate) locate the bin that
holds the wanted rank; only that bin's values, pre-aggregated by distinct
value, are ranked.  The final ranking sees at most ``bins`` fewer values per
group than a plain sort, and a group of repeated values collapses to one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vereda.operators.joins import join_null_safe


def order_statistic(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    rank: Column,
    out: str = "value",
    bins: int = 4096,
) -> DataFrame:
    """Per group of ``keys``, the value at 1-based position ``rank`` in ascending order.

    ``rank`` is an expression of ``n`` (the group's count of non-NULL values),
    e.g. ``F.ceil(F.col("n") / 2)`` for the lower median.  NULL values are
    ignored; groups without values are absent.  ``value`` must be numeric.
    """
    keys = list(keys)
    vals = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_x"))
    stats = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.min("_x").alias("_lo"), F.max("_x").alias("_hi")
    ).withColumn("_k", rank.cast("long"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    bin_of = F.when(width > 0, F.least(F.floor((F.col("_x") - F.col("_lo")) / width), F.lit(bins - 1))).otherwise(
        F.lit(0)
    )
    # Bins per group are few (at most `bins`), so ranking them by a window is cheap.
    binned = join_null_safe(vals, stats, keys).withColumn("_b", bin_of.cast("int"))
    counts = binned.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("_cum", F.sum("_c").over(w))
    target = (
        join_null_safe(cum, stats.select(*keys, "_k"), keys)
        .where((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k")))
        .select(*keys, "_b", (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_r"))
    )
    # Only the target bin of each group: distinct values with multiplicities.
    inside = (
        join_null_safe(binned, target, keys + ["_b"], "left_semi")
        .groupBy(*keys, "_x")
        .agg(F.count(F.lit(1)).alias("_m"))
    )
    w2 = Window.partitionBy(*keys).orderBy("_x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = join_null_safe(inside.withColumn("_cm", F.sum("_m").over(w2)), target.select(*keys, "_r"), keys)
    picked = ranked.where((F.col("_cm") >= F.col("_r")) & (F.col("_cm") - F.col("_m") < F.col("_r")))
    return picked.select(*keys, F.col("_x").alias(out))
