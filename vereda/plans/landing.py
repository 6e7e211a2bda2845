"""Landing zone jobs: raw CSV files to Bronze, quarantine reports, and the two full runs.

The landed files are read from a table of their physical lines (see
``vereda.sources.csv_lines``).  Each file binds its fields by its own header.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vereda import schemas
from vereda.plans import layers
from vereda.plans.quality import orphan_reviews
from vereda.session import run_dir, shared_dir
from vereda.sources import csv_lines, files, tables
from vereda.sources.store import ParquetStore, TableStore

log = logging.getLogger(__name__)

QUARANTINE_COLUMNS = ("file_path", "line_no", "record", "reason")


class MissingColumnError(ValueError):
    """A landed file's header lacks a declared column."""


def _require_columns(lines: DataFrame, columns) -> None:
    """Check the header of every file, also of those without data records."""
    missing = csv_lines.missing_header_columns(csv_lines.headers(lines), columns).limit(10).collect()
    if missing:
        detail = "; ".join(f"{r['file_path']}: {', '.join(r['missing'])}" for r in missing)
        raise MissingColumnError(f"header lacks declared columns: {detail}")


def parse_bronze_transactions(raw_lines: DataFrame) -> DataFrame:
    """Transaction records with the four Bronze columns, bound by header name.

    Raises ``MissingColumnError`` when a file's header lacks a declared column.
    """
    lines = csv_lines.lines_of_kind(raw_lines, csv_lines.TRANSACTIONS)
    _require_columns(lines, schemas.BRONZE_TRANSACTIONS_COLUMNS)
    typed = csv_lines.parsed_records(lines).select(*csv_lines.transaction_columns())
    return typed.select(*schemas.BRONZE_TRANSACTIONS_COLUMNS)


def parse_bronze_reviews(raw_lines: DataFrame) -> DataFrame:
    lines = csv_lines.lines_of_kind(raw_lines, csv_lines.REVIEWS)
    _require_columns(lines, schemas.BRONZE_REVIEWS_COLUMNS)
    return csv_lines.parsed_records(lines).select(*csv_lines.review_columns())


def load_bronze(spark: SparkSession, raw_lines: DataFrame, store: TableStore, quarantine: str | None = None) -> None:
    """Append both landed kinds to Bronze, transactions first; report orphan reviews apart.

    Any failed write raises, so the run fails instead of continuing on partial data.
    """
    tx = parse_bronze_transactions(raw_lines)
    rv = parse_bronze_reviews(raw_lines)
    store.append(tx, "bronze_transactions")
    store.append(rv, "bronze_reviews")
    if quarantine is not None:
        files.write_parquet(orphan_reviews(tx, rv.withColumn("landed_at", F.lit(None).cast("timestamp_ntz"))), quarantine)


def bronze_load_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed transaction files appended to the Bronze transactions table, read back."""
    store = ParquetStore(run_dir(spark, "bronze"))
    store.append(parse_bronze_transactions(tables.raw_csv_lines(spark, base_dir)), "bronze_transactions")
    return store.read(spark, "bronze_transactions")


def bronze_load_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed review files appended to Bronze after the transactions, read back.

    Reviews whose transaction is in no landed transaction file are written to
    a separate report; they are still loaded.
    """
    out = run_dir(spark, "bronze")
    store = ParquetStore(out)
    load_bronze(spark, tables.raw_csv_lines(spark, base_dir), store, quarantine=f"{out}/orphan_reviews")
    return store.read(spark, "bronze_reviews")


def classified_records(raw_lines: DataFrame) -> DataFrame:
    """Every data record of both kinds with its kind and bad-record reason (NULL if good)."""
    parts = [
        csv_lines.classify(raw_lines, kind).select(
            F.lit(kind).alias("kind"), "file_path", "line_no", "record", "reason"
        )
        for kind in (csv_lines.TRANSACTIONS, csv_lines.REVIEWS)
    ]
    return parts[0].unionByName(parts[1])


def quarantine_report(raw_lines: DataFrame) -> DataFrame:
    """Bad records per file and reason, with the first line of the first one."""
    return (
        classified_records(raw_lines)
        .where(F.col("reason").isNotNull())
        .groupBy("file_path", "reason")
        .agg(F.count(F.lit(1)).alias("records"), F.min("line_no").alias("first_line"))
    )


def csv_quarantine_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return quarantine_report(tables.raw_csv_lines(spark, base_dir))


def typed_with_quarantine(spark: SparkSession, raw_lines: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Split landed transaction records into typed good rows and quarantined bad ones.

    Records are parsed and classified once and written once, partitioned by
    status; the good and the quarantined sets are then read back by partition.
    """
    p = csv_lines.classify(raw_lines, csv_lines.TRANSACTIONS)
    staged = p.select(
        *csv_lines.transaction_columns(),
        F.col("file_path").alias("source_file"),
        "line_no",
        "record",
        "reason",
        F.when(F.col("reason").isNull(), F.lit("good")).otherwise(F.lit("quarantined")).alias("status"),
    )
    staged.write.mode("overwrite").partitionBy("status").parquet(out)
    back = spark.read.parquet(out)
    good = back.where(F.col("status") == "good").select(*schemas.TRANSACTIONS_COLUMNS, "source_file", "line_no")
    bad = back.where(F.col("status") == "quarantined").select(
        F.col("source_file").alias("file_path"), "line_no", "record", "reason"
    )
    return good, bad


def csv_scan_typed_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    good, _bad = typed_with_quarantine(
        spark, tables.raw_csv_lines(spark, base_dir), f"{run_dir(spark, 'typed-scan')}/records"
    )
    return good


# ---------------------------------------------------------------- inference

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Integers with more digits may not fit a BIGINT, and a DOUBLE would change them.
LONG_INTEGER_PATTERN = r"^[+-]?[0-9]{19,}$"


def infer_types(parsed: DataFrame, names) -> dict[str, str]:
    """Infer a type per header column from all non-empty values: bigint, double, timestamp or string.

    A column of integers is text if one has more than 18 digits, so that long
    ids keep all of theirs.

    One aggregate counts, per column and candidate type, the values that do
    not fit; only those counts reach the driver.
    """
    checks = []
    for i, name in enumerate(names):
        v = csv_lines.empty_as_null(csv_lines.field(name))
        checks += [
            F.count_if(v.isNotNull() & ~v.rlike(INTEGER_PATTERN)).alias(f"i{i}"),
            F.count_if(v.rlike(LONG_INTEGER_PATTERN)).alias(f"l{i}"),
            F.count_if(v.isNotNull() & ~csv_lines.is_plain_decimal(v)).alias(f"d{i}"),
            F.count_if(v.isNotNull() & ~csv_lines.is_timestamp_text(v)).alias(f"t{i}"),
            F.count_if(v.isNotNull()).alias(f"n{i}"),
        ]
    if not checks:
        return {}
    row = parsed.agg(*checks).first()
    types = {}
    for i, name in enumerate(names):
        if row[f"n{i}"] == 0:
            types[name] = "string"
        elif row[f"i{i}"] == 0:
            types[name] = "string" if row[f"l{i}"] else "bigint"
        elif row[f"d{i}"] == 0:
            types[name] = "double"
        elif row[f"t{i}"] == 0:
            types[name] = "timestamp_ntz"
        else:
            types[name] = "string"
    return types


def _typed(name: str, type_name: str):
    v = csv_lines.empty_as_null(csv_lines.field(name))
    if type_name == "double":
        v = csv_lines.typed_amount(v)
    elif type_name == "timestamp_ntz":
        v = csv_lines.typed_timestamp(v)
    elif type_name == "bigint":
        v = v.try_cast("bigint")
    return v.alias(name)


def header_names(parsed: DataFrame) -> list[str]:
    """Distinct header column names over all files (a handful), in first-seen order."""
    rows = parsed.select(F.posexplode("header").alias("pos", "name")).groupBy("name").agg(F.min("pos").alias("p"))
    return [r["name"] for r in rows.orderBy("p", "name").collect()]


def scan_inferred(raw_lines: DataFrame, kind: str) -> DataFrame:
    """One kind's records with columns named by the headers and types inferred from values."""
    parsed = csv_lines.parsed_records(csv_lines.lines_of_kind(raw_lines, kind))
    names = header_names(parsed)
    types = infer_types(parsed, names)
    return parsed.select(
        F.col("file_path").alias("source_file"), "line_no", *[_typed(n, types[n]) for n in names]
    )


def csv_scan_inferred(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both landed kinds with inferred types, side by side under a ``kind`` column."""
    raw = tables.raw_csv_lines(spark, base_dir)
    tx = scan_inferred(raw, csv_lines.TRANSACTIONS).withColumn("kind", F.lit(csv_lines.TRANSACTIONS))
    rv = scan_inferred(raw, csv_lines.REVIEWS).withColumn("kind", F.lit(csv_lines.REVIEWS))
    return tx.unionByName(rv, allowMissingColumns=True)


# ---------------------------------------------------------------- full runs


def file_run(spark: SparkSession, raw_lines: DataFrame, out: str) -> DataFrame | None:
    """Landed files to all-transactions Silver and Gold, both stored as Parquet.

    Column types are inferred from the files; the amount is money and is
    always a plain dot-decimal number or NULL.  Returns None, after reporting
    it, when the landing holds no transaction records.
    """
    # The parsed records feed the emptiness check, header names, type inference
    # and the Silver write; a reliable checkpoint in the shared folder parses once.
    shared_dir(spark)
    tx_parsed = csv_lines.parsed_records(csv_lines.lines_of_kind(raw_lines, csv_lines.TRANSACTIONS)).checkpoint()
    if tx_parsed.isEmpty():
        log.warning("file run skipped: no landed transaction records")
        return None
    names = header_names(tx_parsed)
    # Declared columns keep their declared types, so ids like 007 still match; only other columns are inferred.
    declared = dict.fromkeys(schemas.TRANSACTIONS_COLUMNS, "string")
    declared |= {"transaction_amount": "double", "transaction_date": "timestamp_ntz"}
    others = [n for n in names if n not in declared]
    types = {**(infer_types(tx_parsed, others) if others else {}), **declared}
    tx = tx_parsed.select(*[_typed(n, types.get(n, "string")) for n in names])
    for c in schemas.TRANSACTIONS_COLUMNS:
        if c not in tx.columns:
            raise MissingColumnError(f"no landed transaction file has column {c}")
    rv = csv_lines.parsed_records(csv_lines.lines_of_kind(raw_lines, csv_lines.REVIEWS)).select(
        *csv_lines.review_columns()
    )
    done = layers.run_silver_all_transactions(spark, tx, rv, f"{out}/silver")
    if done is None:
        return None
    return layers.run_gold_parquet(spark, f"{out}/silver", f"{out}/gold", silver_rows=done[1])


def file_run_end_to_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """The file run over the landed lines in ``base_dir``; no rows, and a warning, if they are missing."""
    try:
        raw_lines = tables.raw_csv_lines(spark, base_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        log.warning("file run skipped: no landed files in %s", base_dir)
        return spark.createDataFrame([], schemas.GOLD_DDL)
    gold = file_run(spark, raw_lines, run_dir(spark, "file-run"))
    return gold if gold is not None else spark.createDataFrame([], schemas.GOLD_DDL)


def database_run(spark: SparkSession, raw_lines: DataFrame, store: TableStore) -> DataFrame | None:
    """Landed files into Bronze tables, then reviewed-only Silver and Gold, all in ``store``."""
    load_bronze(spark, raw_lines, store)
    if layers.run_silver_reviewed_only(spark, store) is None:
        return None
    return layers.run_gold_store(spark, store)


def database_run_end_to_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """The database-backed run on an empty table store (Parquet tables below the shared folder)."""
    store = ParquetStore(run_dir(spark, "database-run"))
    gold = database_run(spark, tables.raw_csv_lines(spark, base_dir), store)
    return gold if gold is not None else spark.createDataFrame([], schemas.GOLD_DDL)


# ---------------------------------------------------------------- raw landing


def land_raw(df: DataFrame, root: str, table_name: str, columns) -> None:
    """Write a table's rows as header CSV under ``<root>/<table>/year=/month=/day=`` of the run date.

    The run date is the landing day.  Dynamic partition overwrite replaces
    only the dates present in ``df``, so rerunning one run date leaves the
    other dates untouched.
    """
    day = F.to_date("landed_at")
    dated = df.select(
        *columns,
        F.date_format(day, "yyyy").alias("year"),
        F.date_format(day, "MM").alias("month"),
        F.date_format(day, "dd").alias("day"),
    )
    files.write_dated(dated, f"{root}/{table_name}")


def landed_counts(spark: SparkSession, root: str, table_name: str, ddl: str) -> DataFrame:
    """Read a landed table back (header CSV, partition folders) and count rows per run date."""
    back = files.read_csv_typed(spark, f"{root}/{table_name}", ddl + ", year INT, month INT, day INT")
    return back.groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table_name).alias("table_name"), "year", "month", "day", "rows"
    )


def raw_landing_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land both tables as dated header CSV and report the rows read back per table and date."""
    root = run_dir(spark, "raw-landing")
    land_raw(tables.transactions(spark, base_dir), root, "bank_transactions", schemas.TRANSACTIONS_COLUMNS)
    land_raw(tables.reviews(spark, base_dir), root, "reviews", schemas.REVIEWS_COLUMNS)
    return landed_counts(spark, root, "bank_transactions", schemas.TRANSACTIONS_DDL).unionByName(
        landed_counts(spark, root, "reviews", schemas.REVIEWS_DDL)
    )
