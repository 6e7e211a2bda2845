"""Document fingerprints from closed syncmers of words.

A run of five words is an anchor if the smallest of its word hashes is its first
or its last.  Whether it is one depends on the run alone, so texts that share a
passage share its anchors, wherever the passage stands.  The anchors of a text,
in order, are its fingerprint.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from vereda.llm.texts import once, stored, word_hashes
from vereda.sources.tables import read_table

RUN_WORDS = 5


def with_anchors(docs: DataFrame, text: str, to: str) -> DataFrame:
    """Add the anchors of a text column, distinct and in order, as an array of integers.

    A text with words but without such a run has one anchor, made of all its
    words; a null text or one without words has none.
    """
    rows = once(docs, _hashes=word_hashes(F.col(text)))
    starts = F.sequence(F.lit(0), F.size("_hashes") - RUN_WORDS)

    def anchor(i: Column) -> Column:
        run = [F.get("_hashes", i + k) for k in range(RUN_WORDS)]
        return F.when(F.least(run[0], run[-1]) <= F.least(*run[1:-1]), F.hash(*run))

    found = F.array_distinct(F.array_compact(F.transform(starts, anchor)))
    none = F.array().cast("array<int>")
    rows = once(rows, _found=F.when(F.size("_hashes") >= RUN_WORDS, found).otherwise(none))
    whole = F.when(F.size("_hashes") > 0, F.array(F.hash("_hashes"))).otherwise(none)
    return rows.withColumn(to, F.when(F.size("_found") > 0, F.col("_found")).otherwise(whole)).drop("_hashes", "_found")


def as_text(anchors: Column) -> Column:
    """A fingerprint as a string: eight hexadecimal digits for each anchor."""
    return F.array_join(F.transform(anchors, lambda a: F.lpad(F.hex(a.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Shared anchors over all anchors of two fingerprints; 1 if both have none."""
    shared = F.size(F.array_intersect(a, b))
    every = F.size(a) + F.size(b) - shared
    return F.when(every == 0, 1.0).otherwise(shared / every)


def id_range(docs: DataFrame) -> Column:
    """The number of the range that a ``doc_id`` lies in; null for a null id.

    The ranges hold about equally many rows, however the ids are spread, and
    their number and size both grow with the square root of the rows.
    """
    ranges = math.isqrt(docs.count()) + 1
    quantiles = [i / ranges for i in range(ranges)]
    found = docs.agg(F.percentile_approx("doc_id", quantiles, 10 * ranges)).first()[0]
    bounds = sorted(set(found or [0]))
    lows = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    # a binary search for the last bound that isn't above the id
    jumps = F.array(*(F.lit(1 << k) for k in reversed(range(len(bounds).bit_length()))))
    jump = lambda at, by: F.when(F.get(lows, at + by) <= F.col("doc_id"), at + by).otherwise(at)
    return F.when(F.col("doc_id").isNotNull(), F.aggregate(jumps, F.lit(0), jump))


def down_the_ids() -> WindowSpec:
    """Documents in descending order of their ids, within a range of ids."""
    return Window.partitionBy("part").orderBy("guest", F.desc("doc_id"), "text")


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add ``next_text``, the text of the next document in descending order of ``doc_id``, to id and text.

    The first document follows the last.  Null ids come last; rows with the same
    id are ordered by their texts.  The result also has the
    columns of ``down_the_ids``: a range of ids ends with the first document of
    the range that follows it, as a guest, so that every range is read alone.
    """
    rows = docs.select("doc_id", "text", F.coalesce(id_range(docs), F.lit(-1)).alias("part"))
    down = Window.orderBy(F.desc("part"))
    heads = rows.groupBy("part").agg(F.max("doc_id").alias("head"))
    before = F.coalesce(F.lag("part").over(down), F.min("part").over(Window.partitionBy()))
    heads = stored(heads.select("head", before.alias("to")), "range-heads")
    guests = rows.join(heads, rows.doc_id.eqNullSafe(heads["head"])).select("doc_id", "text", F.col("to").alias("part"))
    rows = rows.withColumn("guest", F.lit(False)).unionByName(guests.withColumn("guest", F.lit(True)))
    return rows.withColumn("next_text", F.lead("text").over(down_the_ids()))


def fingerprinted(docs: DataFrame) -> DataFrame:
    """Fingerprint the texts of ``docs`` (``doc_id``, ``text``) and an edited form of each.

    The edited text has its second half replaced by the beginning of the next
    document's text, as ``with_next_text`` orders them; where that is shorter,
    by all of it.  A null text counts as empty.  Returns ``doc_id``, ``text``,
    ``edited``, the anchors of both, and ``next_anchors``, those of the next
    document.  Repeated rows each get a row.
    """
    rows = with_next_text(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - half), F.substring("next_text", F.lit(1), half))
    rows = with_anchors(rows, "text", "anchors").withColumn("next_anchors", F.lead("anchors").over(down_the_ids()))
    rows = rows.where("NOT guest").withColumn("edited", edited)
    return with_anchors(rows, "edited", "edited_anchors").drop("part", "guest", "next_text")


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its fingerprint, that of an edited copy, and how alike it is to that copy and to the next document."""
    rows = fingerprinted(read_table(spark, base_dir, "documents"))
    return rows.select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("anchors")).alias("fingerprint"),
        as_text(F.col("edited_anchors")).alias("edited_fingerprint"),
        likeness(F.col("anchors"), F.col("edited_anchors")).alias("near_edited"),
        likeness(F.col("anchors"), F.col("next_anchors")).alias("near_next"),
    )
