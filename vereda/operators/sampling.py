"""Seeded exact-size sampling and fault injection that do not depend on partitioning.

Every row gets a 52-bit draw from a hash of ``(seed, purpose, row contents)``.
The same seed therefore picks the same rows however the input is split or
ordered; identical copies share a draw, which does not change the resulting
multiset.  ``rand(seed)`` would change with the partition layout.

Exact-size selection needs the k-th smallest draw.  A bounded histogram of
draws (``HISTOGRAM_BINS`` counts) is narrowed until the k-th draw is among the
first few of its bin.  Every row with a smaller draw is in, every row with a
larger draw is out, and rows that share the k-th draw are ranked by the full
row, so the selection is exact and repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DRAW_BITS = 52
DRAW_RANGE = float(1 << DRAW_BITS)
HISTOGRAM_BINS = 4096
# The k-th draw is looked up once it is among so many first draws of its bin.
FINAL_BIN_ROWS = 1_000


def draw(seed: int, purpose: str, *cols: Column) -> Column:
    """A 52-bit non-negative integer per row, from the seed, a purpose tag and the row."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *cols)
    return F.shiftright(h, 64 - DRAW_BITS).bitwiseAND(F.lit((1 << DRAW_BITS) - 1))


def uniform(seed: int, purpose: str, *cols: Column) -> Column:
    """A repeatable uniform double in [0, 1) per row."""
    return draw(seed, purpose, *cols).cast("double") / F.lit(DRAW_RANGE)


def _row_cols(df: DataFrame) -> list[Column]:
    return [F.col(c) for c in df.columns]


def _threshold(hashed: DataFrame, k: int) -> tuple[int, int, bool]:
    """The k-th smallest draw, how many of the k rows have it, and whether further rows have it too.

    Each round counts rows per bin of the current range (a small aggregate
    brought to the driver) and keeps the bin holding the k-th draw.
    """
    lo, hi, below, held = 0, (1 << DRAW_BITS) - 1, 0, 0
    while k - below > FINAL_BIN_ROWS and lo < hi:
        inside = hashed.where((F.col("_h") >= lo) & (F.col("_h") <= hi))
        width = max(1, -(-(hi - lo + 1) // HISTOGRAM_BINS))
        counts = (
            inside.groupBy(((F.col("_h") - F.lit(lo)) / F.lit(width)).cast("long").alias("_b"))
            .agg(F.count(F.lit(1)).alias("_c"))
            .collect()
        )
        for b, held in sorted((r["_b"], r["_c"]) for r in counts):
            if below + held >= k:
                lo, hi = lo + b * width, min(hi, lo + (b + 1) * width - 1)
                break
            below += held
        else:
            raise ValueError(f"cannot pick {k} rows from {below}")
    need = k - below
    if need > FINAL_BIN_ROWS:
        return lo, need, held > need
    inside = hashed.where((F.col("_h") >= lo) & (F.col("_h") <= hi))
    draws = [r["_h"] for r in inside.select("_h").orderBy("_h").limit(need + 1).collect()]
    if len(draws) < need:
        raise ValueError(f"cannot pick {k} rows from {len(draws)}")
    cut = draws[need - 1]
    return cut, draws[:need].count(cut), draws[need:] == [cut]


def _with_draw(df: DataFrame, seed: int, purpose: str) -> DataFrame:
    return df.withColumn("_h", draw(seed, purpose, *_row_cols(df)))


def pick_mask(df: DataFrame, k: int, seed: int, purpose: str) -> DataFrame:
    """``df`` with a boolean ``_pick`` that is true on exactly k rows, chosen by seed.

    Rows are equally likely to be picked; copies of a row are interchangeable.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    hashed = _with_draw(df, seed, purpose)
    if k == 0:
        return hashed.withColumn("_pick", F.lit(False)).drop("_h")
    cut, tied, more = _threshold(hashed, k)
    if not more:
        return hashed.withColumn("_pick", F.col("_h") <= cut).drop("_h")
    # Only some of the rows that share the last draw are picked, so these are ranked.
    rank = F.row_number().over(Window.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]))
    ranked = hashed.where(F.col("_h") == cut).withColumn("_pick", rank <= tied)
    rest = hashed.where(F.col("_h") != cut).withColumn("_pick", F.col("_h") < cut)
    return rest.unionByName(ranked).drop("_h")


def sample_exact(df: DataFrame, fraction: float, seed: int, rows: int | None = None) -> DataFrame:
    """Exactly ``floor(n * fraction)`` rows without replacement (the product in double precision).

    ``rows`` is the number of rows, where the caller has counted them.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    n = df.count() if rows is None else rows
    k = int(float(n) * float(fraction))
    if k == n:
        return df
    return pick_mask(df, k, seed, "sample").where(F.col("_pick")).drop("_pick")


def inject(df: DataFrame, column: str, value: Column, k: int, seed: int, purpose: str) -> DataFrame:
    """Set ``column`` to ``value`` on exactly k rows chosen by seed; all else is unchanged.

    ``value`` may use ``_u``, a per-row uniform draw in [0, 1) independent of
    the choice of rows.
    """
    marked = pick_mask(df, k, seed, purpose)
    marked = marked.withColumn("_u", uniform(seed, purpose + ":value", *_row_cols(df)))
    out = marked.withColumn(column, F.when(F.col("_pick"), value).otherwise(F.col(column)))
    return out.drop("_pick", "_u").select(*df.columns)


def inject_negative_amounts(df: DataFrame, k: int = 20, seed: int = 0) -> DataFrame:
    """Overwrite k amounts with draws from [-500, -1)."""
    value = F.lit(-500.0) + F.col("_u") * F.lit(499.0)
    return inject(df, "transaction_amount", value, k, seed, "negative_amount")


def inject_future_dates(df: DataFrame, as_of, k: int = 5, seed: int = 0) -> DataFrame:
    """Move k transaction dates to ``as_of`` plus 1 to 9 whole days."""
    days = (F.floor(F.col("_u") * F.lit(9)) + F.lit(1)).cast("int")
    anchor = as_of.isoformat(sep=" ") if hasattr(as_of, "isoformat") else str(as_of)
    value = F.lit(anchor).cast("timestamp_ntz") + F.make_dt_interval(days=days)
    return inject(df, "transaction_date", value, k, seed, "future_date")


def inject_nulls(df: DataFrame, k_accounts: int = 15, k_merchants: int = 10, seed: int = 0) -> DataFrame:
    """Set k1 account ids and, chosen separately, k2 merchant names to NULL."""
    out = inject(df, "account_id", F.lit(None).cast("string"), k_accounts, seed, "null_account")
    return inject(out, "merchant_name", F.lit(None).cast("string"), k_merchants, seed, "null_merchant")


def inject_blank_text(df: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Set k review texts to the empty string."""
    return inject(df, "review_text", F.lit(""), k, seed, "blank_text")


def inject_orphan_keys(reviews: DataFrame, transactions: DataFrame, k: int = 3, seed: int = 0) -> DataFrame:
    """Point k reviews at distinct transaction ids that no transaction has.

    New keys carry a prefix outside the id format, the seed and a rank among the
    picked rows; a check against the transactions guarantees none exists there.
    """

    def orphan_key(number: Column) -> Column:
        return F.format_string("ORPHAN-%d-%05d", F.lit(int(seed)), number)

    new = transactions.sparkSession.range(1, k + 1).select(orphan_key(F.col("id")).alias("transaction_id"))
    # The scan skips files and row groups that hold no id with this prefix.
    alike = transactions.select("transaction_id").where(F.col("transaction_id").startswith(f"ORPHAN-{int(seed)}-"))
    if not alike.join(new, "transaction_id", "left_semi").isEmpty():
        raise ValueError("generated orphan keys collide with transaction ids")
    marked = pick_mask(reviews, k, seed, "orphan_key").withColumn(
        "_h", draw(seed, "orphan_key:id", *_row_cols(reviews))
    )
    rank = F.row_number().over(Window.orderBy("_h", *[F.col(c).asc_nulls_first() for c in reviews.columns]))
    # Only the k picked rows are ranked.
    picked = marked.where(F.col("_pick")).withColumn("transaction_id", orphan_key(rank))
    kept = marked.where(~F.col("_pick"))
    return kept.unionByName(picked).select(*reviews.columns)


def dense_index(df: DataFrame, seed: int, purpose: str, n: int, out: str = "index") -> DataFrame:
    """Number rows 0..n-1 densely in the order of their seeded draw (ties by row).

    Rows are bucketed by the top bits of the draw, bucket sizes are counted,
    and each row's number is its bucket's offset plus its rank inside the
    bucket.  The number of buckets grows with the square root of n, and so do the
    rows of a bucket: neither the one task that adds up the bucket sizes nor a
    task that ranks a bucket sees many rows.
    """
    bits = n.bit_length() // 2 + 1
    hashed = _with_draw(df, seed, purpose).withColumn("_bk", F.shiftright(F.col("_h"), DRAW_BITS - bits))
    counts = hashed.groupBy("_bk").agg(F.count(F.lit(1)).alias("_c"))
    # One row for each bucket: a single ordered window over them is cheap.
    offsets = counts.select(
        "_bk", (F.sum("_c").over(Window.orderBy("_bk")) - F.col("_c")).alias("_off")
    )
    within = Window.partitionBy("_bk").orderBy("_h", *[F.col(c).asc_nulls_first() for c in df.columns])
    return (
        hashed.join(offsets, "_bk")
        .withColumn(out, F.col("_off") + F.row_number().over(within) - F.lit(1))
        .drop("_h", "_bk", "_off")
    )
