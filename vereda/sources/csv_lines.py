"""Parsing landed CSV files that are stored as one row per physical line.

Input rows are ``(file_path, line_no, line)``.  A CSV record can span lines
when a quoted field holds a line break, so records are rebuilt first:

1. a leading byte-order mark (line 1) and trailing carriage returns are removed;
2. a line starts a new record unless it begins inside a quoted field.  Only a
   quote at the start of a field opens one; any other is text, as in `5" pipe`.
   For each line two questions are answered: does it end inside a quoted field
   if it began outside one, and if it began inside one?  Chained line by line
   these answers give the state at each line, in two levels (per block of lines,
   then across blocks), so no file is ever handled by one task;
3. blank lines outside quotes are dropped and the lines of each record are
   grouped by the record's first line and joined with ``\\n``;
4. records are split on commas outside quotes and quoted fields are unquoted,
   all with built-in string and array functions.

Line 1 of every file is its header; fields bind to columns by the header's
names, so files may order their columns differently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vereda.functions.amounts import is_plain_decimal

# Lines per block of the two-level prefix sum over a file.
BLOCK_LINES = 1 << 16
# What a quoted field holds after its first quote.
# Possessive quantifiers take each character once, so the time is linear and nothing recurs.
QUOTED = r'[^"]*+(?:""[^"]*+)*+'
# A comma and the field after it: a quoted part, if any, and all up to the next comma.
# A quote that is never closed takes the rest of the record.
FIELD = rf',((?:"{QUOTED}(?:"|\z))?+[^,]*+)'
# All whole fields from a comma on, and then one whose quote stays open.
OPENS = rf'(?:,(?:"{QUOTED}"[^,]*+|(?!")[^,]*+))*+,"'
# yyyy-MM-dd HH:mm:ss with 0 to 6 fraction digits.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"

TRANSACTIONS = "transactions"
REVIEWS = "reviews"


def lines_of_kind(raw_lines: DataFrame, kind: str) -> DataFrame:
    """Lines of the files whose path contains ``/<kind>/``."""
    return raw_lines.where(F.col("file_path").contains(f"/{kind}/"))


def clean_lines(raw_lines: DataFrame) -> DataFrame:
    """Strip the byte-order mark of line 1 and trailing carriage returns."""
    line = F.regexp_replace(F.col("line"), r"\r+$", "")
    line = F.when(F.col("line_no") == 1, F.regexp_replace(line, "^\ufeff", "")).otherwise(line)
    return raw_lines.select("file_path", F.col("line_no").cast("long").alias("line_no"), line.alias("line"))


def _chained(rows: DataFrame, order: str, *by: str) -> DataFrame:
    """Add the state before each row as ``_fixed`` and ``_flips``, chained in ``order`` within ``by``.

    A row has ``_flip`` 1 if it turns the state around, or ``_sets`` if it leads to
    that state from either one.  The state is ``_fixed`` (from the last row that
    sets it, or NULL) turned around ``_flips`` times.
    """
    before = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_flips", F.coalesce(F.sum("_flip").over(before), F.lit(0)))
    # Flips before a setting row are taken off again by the flips counted up to later rows.
    level = F.when(F.col("_sets").isNotNull(), (F.col("_sets") + F.col("_flips")) % 2)
    return rows.withColumn("_fixed", F.last(level, ignorenulls=True).over(before))


def _with_states(lines: DataFrame) -> DataFrame:
    """Add ``inside``: whether a line begins inside a quoted field (two-level scan)."""
    line = F.col("line")
    from_outside = F.concat(F.lit(","), line).rlike(f"^{OPENS}")
    from_inside = ~line.rlike(f'^{QUOTED}"') | line.rlike(f'^{QUOTED}"[^,]*+{OPENS}')
    has_quote = line.contains('"')
    rows = lines.select(
        "*",
        F.floor(F.col("line_no") / F.lit(BLOCK_LINES)).alias("_blk"),
        F.when(has_quote, from_outside).otherwise(False).cast("int").alias("_out"),
        F.when(has_quote, from_inside).otherwise(True).cast("int").alias("_in"),
    )
    flip, sets = F.when(F.col("_out") > F.col("_in"), 1).otherwise(0), F.when(F.col("_out") == F.col("_in"), F.col("_out"))
    rows = _chained(rows.withColumn("_flip", flip).withColumn("_sets", sets), "line_no", "file_path", "_blk")
    # What a block does as a whole: its last setting row fixes the state, turned by the flips after it.
    level = F.when(F.col("_sets").isNotNull(), F.struct("line_no", ((F.col("_sets") + F.col("_flips")) % 2).alias("level")))
    blocks = rows.groupBy("file_path", "_blk").agg(F.sum("_flip").alias("_all"), F.max(level)["level"].alias("_level"))
    blocks = blocks.select(
        "file_path",
        "_blk",
        F.when(F.col("_level").isNull(), F.col("_all") % 2).otherwise(0).alias("_flip"),
        ((F.col("_level") + F.col("_all")) % 2).alias("_sets"),
    )
    state = (F.coalesce("_fixed", F.lit(0)) + F.col("_flips")) % 2
    blocks = _chained(blocks, "_blk", "file_path").select("file_path", "_blk", state.alias("_start"))
    rows = rows.join(blocks, ["file_path", "_blk"])
    inside = (F.coalesce("_fixed", "_start") + F.col("_flips")) % 2 == 1
    return rows.select("file_path", "_blk", "line_no", "line", inside.alias("inside"))


def _record_starts(lines: DataFrame) -> DataFrame:
    """Add ``record_line``: the first line_no of the record each line belongs to."""
    starts = F.when(~F.col("inside"), F.col("line_no"))
    in_block = Window.partitionBy("file_path", "_blk").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    marked = lines.withColumn("_start", starts).withColumn("_last", F.max("_start").over(in_block))
    # Lines at the top of a block that continue a record from an earlier block.
    block_last = marked.groupBy("file_path", "_blk").agg(F.max("_start").alias("_bl"))
    prev = Window.partitionBy("file_path").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = block_last.select("file_path", "_blk", F.max("_bl").over(prev).alias("_carry"))
    return (
        marked.join(carry, ["file_path", "_blk"])
        .withColumn("record_line", F.coalesce(F.col("_last"), F.col("_carry")))
        .drop("_start", "_last", "_carry")
    )


def records(raw_lines: DataFrame) -> DataFrame:
    """Rebuild CSV records: ``(file_path, line_no, record)``, line_no of the record's first line.

    Blank lines outside quotes are skipped; a record that ends inside an
    unclosed quote runs to the end of its file.  One aggregate joins the lines
    of each record in line order (almost all records are a single line).
    """
    lines = _record_starts(_with_states(clean_lines(raw_lines)))
    blank = (F.col("line_no") == F.col("record_line")) & (F.col("line") == "")
    grouped = lines.where(~blank).groupBy("file_path", "record_line").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_parts")
    )
    return grouped.select(
        "file_path",
        F.col("record_line").alias("line_no"),
        F.array_join(F.transform("_parts", lambda p: p["line"]), "\n").alias("record"),
    )


def unquote(field: Column) -> Column:
    """A field that begins with a quote without its quotes and with doubled quotes undone; text after the quotes stays."""
    inner = F.regexp_extract(field, f'^"({QUOTED})', 1)
    after = F.regexp_replace(field, f'^"{QUOTED}"?', "")
    return F.when(field.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), after)).otherwise(field)


def split_fields(record: Column) -> Column:
    """Split a record on commas outside quotes and unquote each field."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), F.lit(1)), unquote)


def headers(raw_lines: DataFrame) -> DataFrame:
    """The header of every file: its line 1, cleaned and split (one small row per file)."""
    first = clean_lines(raw_lines.where(F.col("line_no") == 1))
    return first.select("file_path", split_fields(F.col("line")).alias("header"))


def parsed_records(raw_lines: DataFrame) -> DataFrame:
    """Data records with their fields and their file's header: one row per record after line 1.

    Columns: file_path, line_no, record, fields, header.  The header table has
    one row per file, so adaptive execution broadcasts it once sizes are known.
    """
    recs = records(raw_lines).where(F.col("line_no") != 1).withColumn("fields", split_fields(F.col("record")))
    return recs.join(headers(raw_lines), "file_path")


def field(name: str) -> Column:
    """The record's field under header column ``name`` (NULL if absent or missing)."""
    pos = F.array_position(F.col("header"), F.lit(name))
    return F.when(pos > 0, F.get(F.col("fields"), (pos - 1).cast("int")))


def empty_as_null(c: Column) -> Column:
    return F.when(c != "", c)


def is_timestamp_text(c: Column) -> Column:
    return c.rlike(TIMESTAMP_PATTERN) & c.try_cast("timestamp_ntz").isNotNull()


def typed_amount(c: Column) -> Column:
    """A plain dot-decimal amount, else NULL (``12,50`` and ``R$ 40,00`` give NULL)."""
    return F.when(is_plain_decimal(c), c.try_cast("double"))


def typed_timestamp(c: Column) -> Column:
    return F.when(is_timestamp_text(c), c.try_cast("timestamp_ntz"))


def missing_header_columns(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Files whose header lacks one of ``columns``: (file_path, missing)."""
    headers = parsed.select("file_path", "header").distinct()
    missing = F.filter(F.array(*[F.lit(c) for c in columns]), lambda c: ~F.array_contains(F.col("header"), c))
    return headers.select("file_path", missing.alias("missing")).where(F.size("missing") > 0)


def bad_record_reason(kind: str) -> Column:
    """The first reason a record is bad, or NULL for a good record."""
    n_fields, n_header = F.size("fields"), F.size("header")
    reason = F.when(n_fields < n_header, F.lit("missing_fields")).when(n_fields > n_header, F.lit("extra_fields"))
    if kind == TRANSACTIONS:
        amount = empty_as_null(field("transaction_amount"))
        date = empty_as_null(field("transaction_date"))
        reason = reason.when(amount.isNotNull() & ~is_plain_decimal(amount), F.lit("bad_amount")).when(
            date.isNotNull() & ~is_timestamp_text(date), F.lit("bad_timestamp")
        )
    return reason


def transaction_columns() -> list[Column]:
    """The six transaction columns, typed, from a parsed transaction record."""
    return [
        empty_as_null(field("transaction_id")).alias("transaction_id"),
        empty_as_null(field("account_id")).alias("account_id"),
        typed_amount(empty_as_null(field("transaction_amount"))).alias("transaction_amount"),
        empty_as_null(field("transaction_type")).alias("transaction_type"),
        typed_timestamp(empty_as_null(field("transaction_date"))).alias("transaction_date"),
        empty_as_null(field("merchant_name")).alias("merchant_name"),
    ]


def review_columns() -> list[Column]:
    return [
        empty_as_null(field("review_id")).alias("review_id"),
        empty_as_null(field("transaction_id")).alias("transaction_id"),
        empty_as_null(field("review_text")).alias("review_text"),
    ]


def parse_transactions(raw_lines: DataFrame) -> DataFrame:
    """Every transaction record, bound by header name; unparsable values are NULL."""
    p = parsed_records(lines_of_kind(raw_lines, TRANSACTIONS))
    return p.select(*transaction_columns(), F.col("file_path").alias("source_file"), "line_no")


def parse_reviews(raw_lines: DataFrame) -> DataFrame:
    """Every review record, bound by header name; missing fields are NULL."""
    p = parsed_records(lines_of_kind(raw_lines, REVIEWS))
    return p.select(*review_columns(), F.col("file_path").alias("source_file"), "line_no")


def classify(raw_lines: DataFrame, kind: str) -> DataFrame:
    """Every data record of ``kind`` with ``reason`` (NULL when good)."""
    p = parsed_records(lines_of_kind(raw_lines, kind))
    return p.withColumn("reason", bad_record_reason(kind))
