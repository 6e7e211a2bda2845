"""Dropping lines that many documents share, such as menus, banners and license texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vereda.llm.texts import BLANKS, lower_ascii, once, row_key, stored
from vereda.sources.tables import read_table


def line_ids(lines: Column, min_chars: int) -> Column:
    """For each line a hash of its normalised form, or null where that is too short to count."""

    def one(line: Column) -> Column:
        key = lower_ascii(F.btrim(line, F.lit(BLANKS)))
        return F.when(F.char_length(key) >= min_chars, F.md5(key))

    return F.transform(lines, one)


def drop_frequent_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """Drop every line whose normalised form occurs in at least ``min_docs`` documents.

    Lines are normalised by stripping white space at both ends and lower-casing
    A-Z.  Each row is a document and counts once for a line, however often it
    holds it.  Returns the rows of ``docs`` (``doc_id``, ``text`` and whatever
    else it has) with ``text`` reduced and two more columns, ``n_lines`` (before
    dropping) and ``n_dropped``; input columns of these names are replaced.  A
    null text is one empty line and stays null.  Repeated rows and null ids are
    documents like any other.

    The texts are shuffled once, to meet the positions that they lose.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    ids = docs.select(row_key(F.col("doc_id"), F.col("text")).alias("key"), line_ids(lines, min_chars).alias("ids"))
    frequent = stored(
        ids.select(F.explode(F.array_distinct("ids")).alias("id"))
        .where("id IS NOT NULL")
        .groupBy("id")
        .count()
        .where(F.col("count") >= min_docs)
        .select("id"),
        "frequent-lines",
    )
    lost = (
        ids.select("key", F.posexplode("ids").alias("at", "id"))
        .where("id IS NOT NULL")
        .join(frequent, "id")
        .groupBy("key")
        .agg(F.collect_set("at").alias("lost"))
    )
    rows = docs.select(F.struct(*docs.columns).alias("row"), row_key(F.col("doc_id"), F.col("text")).alias("key"))
    rows = once(rows.join(lost, "key", "left"), lines=F.split(F.coalesce("row.text", F.lit("")), "\n", -1))
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "lost")
    left = F.array_join(F.transform(places, lambda i: F.get("lines", i)), "\n")
    made = {
        "text": F.when(F.col("lost").isNull(), F.col("row.text")).otherwise(left),
        "n_lines": F.size("lines").cast("long"),
        "n_dropped": F.coalesce(F.size("lost"), F.lit(0)).cast("long"),
    }
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in made]
    return rows.select(*kept, *(c.alias(n) for n, c in made.items())).select(
        *docs.columns, *(c for c in made if c not in docs.columns)
    )


def document_line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped as shared, and a digest of what stays."""
    docs = drop_frequent_lines(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return docs.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


#: The result of ``document_line_dedup`` over a view of the documents, in DuckDB's SQL.
DOCUMENT_LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(ls, 1) AS pos, unnest(ls) AS line
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS ls FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), frequent AS (
    SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10
), marked AS (
    SELECT keyed.*, frequent.key IS NOT NULL AS lost FROM keyed LEFT JOIN frequent USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE lost) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE NOT lost), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
