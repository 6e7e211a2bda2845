"""Approximate per-merchant statistics with bounded state per group.

Distinct counts use the DataSketches HLL sketch (``hll_sketch_agg``), which
keeps small sets as an exact list of hash coupons and switches to HLL
registers past that, so small merchants are counted exactly and large ones
within about 1%.  Quantiles use ``percentile_approx`` (a Greenwald-Khanna
summary).  Each group keeps a fixed-size sketch however many rows it has, and
partial sketches merge before the shuffle, so a merchant holding a large
share of the rows costs no more memory than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vereda.sources import tables

# log2 of the HLL register count: 2**14 registers, about 0.8% relative standard error.
HLL_LG_K = 14
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_accounts_per_merchant(spark: SparkSession, base_dir: str) -> DataFrame:
    return (
        tables.transactions(spark, base_dir)
        .groupBy("merchant_name")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("account_id", HLL_LG_K)).cast("double").alias("approx_accounts"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def approx_amount_quantiles_per_merchant(spark: SparkSession, base_dir: str) -> DataFrame:
    amt = F.col("transaction_amount")
    usable = tables.transactions(spark, base_dir).where(amt.isNotNull() & ~F.isnan(amt))
    q = F.percentile_approx(amt, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        usable.groupBy("merchant_name")
        .agg(F.count(F.lit(1)).alias("amounts"), q.alias("_q"))
        .select(
            "merchant_name",
            "amounts",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def approx_heavy_hitter_merchants(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Merchants holding at least ``share`` of all rows, with their row counts.

    Per-merchant counts come from a hash aggregate whose partial step keeps
    one counter per merchant seen by a task and spills when that map outgrows
    memory, so memory per task stays bounded; the counts are exact, which is
    within any absolute error bound.  Only merchants above the threshold are
    returned.
    """
    counts = tables.transactions(spark, base_dir).groupBy("merchant_name").agg(F.count(F.lit(1)).alias("_c"))
    total = tables.transactions(spark, base_dir).agg(F.count(F.lit(1)).alias("_n"))
    return (
        counts.withColumn("_one", F.lit(1))
        .join(F.broadcast(total.withColumn("_one", F.lit(1))), "_one")
        .where(F.col("_c") >= F.lit(share) * F.col("_n"))
        .select(
            "merchant_name",
            F.col("_c").cast("double").alias("approx_rows"),
            (F.col("_c") / F.col("_n")).alias("share"),
        )
    )
