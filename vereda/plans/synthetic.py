"""Seeded sampling, fault injection and synthetic reviews over the landed tables.

These exercise the cleaning and checking stages with defects of known count:
every operator changes exactly the requested number of rows, picked by seed,
and gives the same rows however the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vereda.operators import sampling
from vereda.sources import files, tables

# Default texts of synthetic reviews: good, bad, mixed and neutral ones.
DEFAULT_REVIEW_TEXTS = (
    "Cheguei cedo e fui muito bem recebido, excelente.",
    "O café veio frio e a conta veio errada.",
    "Recomendo a loja do bairro, preço justo.",
    "A tela quebrou no segundo dia, péssima compra.",
    "Levei dois pares e troquei um deles.",
    "Ótimo sabor, mas a fila estava horrível.",
    "Equipe atenciosa, adorei a visita.",
    "O pacote ficou uma semana parado nos correios.",
    "Atendimento ruim no caixa da entrada.",
    "Paguei com cartão e retirei no balcão.",
)

DEFAULT_SEED = 42


def synth_reviews_from(
    transactions: DataFrame,
    texts: Sequence[str] = DEFAULT_REVIEW_TEXTS,
    seed: int = DEFAULT_SEED,
    fraction: float = 0.7,
    blanks: int = 5,
    orphans: int = 3,
) -> DataFrame:
    """One review for each of exactly floor(n * fraction) transactions, with defects injected.

    Only ``transaction_id`` of the input is read.  Review ids are dense,
    ``REV`` followed by at least 5 digits, in the order of the seeded draw.
    """
    ids = transactions.select("transaction_id")
    n = ids.count()
    picked = sampling.sample_exact(ids, fraction, seed, rows=n)
    m = int(float(n) * float(fraction))
    numbered = sampling.dense_index(picked, seed, "review_id", m)
    pool = F.array(*[F.lit(t) for t in texts])
    u = sampling.uniform(seed, "review_text", F.col("transaction_id"), F.col("index"))
    reviews = numbered.select(
        F.format_string("REV%05d", F.col("index")).alias("review_id"),
        "transaction_id",
        F.element_at(pool, (F.floor(u * F.lit(len(texts))) + F.lit(1)).cast("int")).alias("review_text"),
    )
    # Each injection reads the reviews more than once, so they are drawn and numbered once.
    reviews = sampling.inject_blank_text(files.staged(reviews, "synthetic-reviews"), blanks, seed)
    return sampling.inject_orphan_keys(reviews, ids, orphans, seed)


def sample_exact(spark: SparkSession, base_dir: str, fraction: float = 0.7, seed: int = DEFAULT_SEED) -> DataFrame:
    return sampling.sample_exact(tables.transactions(spark, base_dir), fraction, seed)


def synth_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return synth_reviews_from(tables.transactions(spark, base_dir))


def inject_negative_amounts(spark: SparkSession, base_dir: str, k: int = 20, seed: int = DEFAULT_SEED) -> DataFrame:
    return sampling.inject_negative_amounts(tables.transactions(spark, base_dir), k, seed)


def inject_future_dates(spark: SparkSession, base_dir: str, k: int = 5, seed: int = DEFAULT_SEED, as_of=None) -> DataFrame:
    """Move k dates past ``as_of``; by default the latest landing time in the table."""
    tx = tables.transactions(spark, base_dir)
    if as_of is None:
        as_of = tx.agg(F.max("landed_at")).first()[0]
    return sampling.inject_future_dates(tx, as_of, k, seed)


def inject_nulls(spark: SparkSession, base_dir: str, k1: int = 15, k2: int = 10, seed: int = DEFAULT_SEED) -> DataFrame:
    return sampling.inject_nulls(tables.transactions(spark, base_dir), k1, k2, seed)


def inject_blank_text(spark: SparkSession, base_dir: str, k: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    rv = tables.reviews(spark, base_dir).select("review_id", "transaction_id", "review_text", "landed_at")
    return sampling.inject_blank_text(rv, k, seed)


def inject_orphan_keys(spark: SparkSession, base_dir: str, k: int = 3, seed: int = DEFAULT_SEED) -> DataFrame:
    rv = tables.reviews(spark, base_dir).select("review_id", "transaction_id", "review_text", "landed_at")
    return sampling.inject_orphan_keys(rv, tables.transactions(spark, base_dir), k, seed)
