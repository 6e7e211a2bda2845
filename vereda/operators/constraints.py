"""Enforcing keys, references and text widths on rows before they are stored.

Each function splits rows into those that keep a rule and a report of those that
break it.  A report has a row per different rejected row: ``rule``, ``key_value``,
``content`` (the row as JSON) and ``copies``.  Keys are checked by aggregates, so
a key with very many rows is never gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vereda.session import run_dir
from vereda.sources import files

REPORT_DDL = "rule STRING, key_value STRING, content STRING, copies BIGINT"


def report(rows: DataFrame, rule: Column | str, key: str, columns: Sequence[str], copies: Column | None = None) -> DataFrame:
    """Rejected rows as a report; equal rows are counted together."""
    content = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    rows = rows.select(
        (F.lit(rule) if isinstance(rule, str) else rule).alias("rule"),
        F.col(key).cast("string").alias("key_value"),
        content.alias("content"),
        (F.lit(1) if copies is None else copies).alias("n"),
    )
    return rows.groupBy("rule", "key_value", "content").agg(F.sum("n").cast("long").alias("copies"))


def within_width(rows: DataFrame, key: str, columns: Iterable[str], width: int) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``columns`` hold at most ``width`` characters, and a report of the first that is too long."""
    broken = F.coalesce(*(F.when(F.char_length(c) > width, F.lit(f"{c} too long")) for c in columns), F.lit(None))
    return rows.where(broken.isNull()), report(rows.where(broken.isNotNull()), broken, key, rows.columns)


def first_of_key(rows: DataFrame, key: str, order: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """One row per non-NULL key, the smallest in ``order`` (NULL lowest, NaN highest), and a report of the others.

    Full ties are broken by the remaining columns.  Only the rows of repeated keys
    are compared in full.  The first rows are written out, so that storing them and
    reporting the others shuffles all rows once.
    """
    rest = [c for c in rows.columns if c not in (key, *order)]
    packed = F.struct(*order, *rest)
    keyed = rows.where(F.col(key).isNotNull())
    path = f"{run_dir(rows.sparkSession, 'first-of-key')}/first"
    files.write_parquet(keyed.groupBy(key).agg(F.min(packed).alias("_first"), F.count("*").alias("_rows")), path)
    first = rows.sparkSession.read.parquet(path)
    repeated = first.where("_rows > 1").select(F.col(key).alias("_key"), "_first")
    versions = keyed.join(repeated.select("_key"), F.col(key) == F.col("_key"), "left_semi").groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    versions = versions.join(repeated, F.col(key) == F.col("_key"))
    others = versions.withColumn("_copies", F.col("_copies") - F.when(packed.eqNullSafe(F.col("_first")), 1).otherwise(0))
    broken = report(others.where("_copies > 0"), "repeated key", key, rows.columns, F.col("_copies")).unionByName(
        report(rows.where(F.col(key).isNull()), "null key", key, rows.columns)
    )
    return first.select(key, "_first.*").select(*rows.columns), broken


def not_stored(rows: DataFrame, key: str, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose key ``stored`` lacks, and a report of those that differ from the stored row of their key.

    A row that equals the stored one is a reload and no violation.
    """
    columns = stored.columns
    old = stored.select(F.col(key).alias("_key"), F.struct(*columns).alias("_old"))
    met = rows.join(old, F.col(key) == F.col("_key"), "left")
    other = met.where(F.col("_key").isNotNull() & ~F.struct(*columns).eqNullSafe(F.col("_old")))
    return met.where("_key IS NULL").select(*rows.columns), report(other, "repeated key", key, rows.columns)


def with_reference(rows: DataFrame, key: str, column: str, parent: DataFrame, parent_key: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``column`` is NULL or a key of ``parent``, and a report of the others.

    Each missing key is looked up once, however many rows hold it.
    """
    held = rows.where(F.col(column).isNotNull()).select(F.col(column).alias("_held")).distinct()
    missing = held.join(parent.select(F.col(parent_key).alias("_parent")), F.col("_held") == F.col("_parent"), "left_anti")
    met = F.col(column) == F.col("_held")
    return rows.join(missing, met, "left_anti"), report(rows.join(missing, met, "left_semi"), f"{column} unknown", key, rows.columns)
