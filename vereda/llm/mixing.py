"""Mixing the sources of a corpus to target weights.

The words of each source are packed into blocks of equal length.  A source gets
as many slots in the mix as its target asks for; each slot picks an output shard
at random, so that a shard's counts over the sources are a multinomial draw, and
takes the block that a pseudorandom permutation of the source's blocks names.
Whole turns through a source come before any block is taken once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vereda.llm.texts import WORD, once, row_key, stored, words
from vereda.sources.tables import read_table

BLOCK_WORDS = 64
#: Weights of the sources in order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: Documents of a source are numbered in this many parts at once.
PARTS = 4096
#: Slots that one row makes at a time.
RUN = 4096


def permuted(index: Column, count: Column, seed: Column) -> Column:
    """Where a pseudorandom permutation of 0 .. count-1 sends an index.

    A swap-or-not shuffle: each round pairs the places x and k-x and swaps the
    pair or not by a hash, which is one-to-one for any count.
    """

    def swap(x: Column, turn: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(seed, turn), count) - x, count)
        return F.when(F.xxhash64(seed, turn, F.greatest(x, other)) % 2 == 0, other).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(24)), index, swap)


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0, weights=WEIGHTS) -> DataFrame:
    """A target for each row (``source``, ``source_size``): its weight's share of the mix.

    Sources take the weights in turn by name, null last.  The mix has ``share``
    times all words.  No target exceeds ``most`` times its source; what is over
    goes to the others by weight.  So a target is weight times level, or the
    source's limit; the level is the largest that holds when the sources are
    filled in the order in which they reach their limits.
    """
    names = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(names) - 1, F.lit(len(weights))))
    rows = sizes.withColumn("weight", weight.cast("double")).withColumn("limit", most * F.col("source_size"))
    every = Window.partitionBy()
    full = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    left = share * F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / rest)
    target = F.least(F.col("limit"), F.col("weight") * F.max("level").over(every))
    return rows.select("source", "source_size", target.alias("target"))


def placed(rows: DataFrame) -> DataFrame:
    """Number the words of each source: adds ``start``, the words before a row (``source``, ``key``, ``size``).

    A source is dealt into parts by hash, which are summed apart and then moved
    by the size of the parts before them, so a large source is no single task.
    """
    rows = rows.withColumn("part", F.pmod(F.xxhash64("key"), F.lit(PARTS)))
    inside = Window.partitionBy("source", "part").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("all"))
    parts = parts.select(
        F.col("source").alias("s"), F.col("part").alias("p"), F.coalesce(F.sum("all").over(before), F.lit(0)).alias("before")
    )
    rows = rows.withColumn("start", F.sum("size").over(inside) - F.col("size")).withColumn("nth", F.row_number().over(inside))
    rows = rows.join(parts, rows.source.eqNullSafe(parts.s) & (rows.part == parts.p))
    return rows.withColumn("start", F.col("start") + F.col("before")).drop("s", "p", "before")


def slots(targets: DataFrame, block_words: int, shards: int, seed: int) -> DataFrame:
    """The slots of the mix: ``source``, ``block``, ``turn`` and output ``shard``."""
    blocks = F.ceil(F.col("source_size") / block_words)
    sources = targets.where("source_size > 0").select(
        "source", blocks.alias("blocks"), F.round(blocks * F.col("target") / F.col("source_size")).cast("long").alias("slots")
    )
    runs = sources.where("slots > 0").withColumn("run", F.explode(F.sequence(F.lit(0), (F.col("slots") - 1).cast("long"), F.lit(RUN))))
    last = F.least(F.col("run") + RUN, F.col("slots")) - 1
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = runs.repartition(tasks, "source", "run").withColumn("slot", F.explode(F.sequence("run", last)))
    chosen = F.xxhash64(F.lit(seed), F.col("source"))
    return rows.select(
        "source",
        permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), chosen).alias("block"),
        F.floor(F.col("slot") / F.col("blocks")).alias("turn"),
        F.pmod(F.xxhash64(chosen, "slot"), F.lit(shards)).cast("int").alias("shard"),
    )


def taken_words(docs: DataFrame, share: float = 1.5, block_words: int = BLOCK_WORDS, shards: int = 64, seed: int = 17) -> DataFrame:
    """What the mix takes from each row of ``docs`` (``doc_id``, ``source``, ``text``).

    Returns ``doc_id``, ``key`` (see ``row_key``), ``source``, ``size`` (words), ``source_size``,
    ``target``, ``taken`` (words, repeats counted) and ``pieces``: for each block
    taken its turn, output shard and the row's words ``first`` to ``last``.  A
    text without words, or null, gives nothing.  Rows with a null source form a
    source of their own.  Repeated rows are packed one by one.  The same rows
    give the same mix, however they are partitioned.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    key = row_key(F.col("doc_id"), F.col("text"))
    rows = stored(docs.select("doc_id", "source", key.alias("key"), size.alias("size")), "document-sizes")
    targets = stored(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"))), "source-targets")
    start, end = F.col("start"), F.col("start") + F.col("size")
    touched = F.when(F.col("size") > 0, F.sequence(F.floor(start / block_words), F.floor((end - 1) / block_words)))
    cut = placed(rows).withColumn("block", F.explode_outer(touched))
    cut = cut.withColumn("first", F.greatest(start, F.col("block") * block_words) - start)
    cut = cut.withColumn("last", F.least(end, (F.col("block") + 1) * block_words) - 1 - start)
    drawn = slots(targets, block_words, shards, seed).select(F.col("source").alias("s"), F.col("block").alias("b"), "turn", "shard")
    cut = cut.join(drawn.hint("merge"), cut.source.eqNullSafe(drawn.s) & (cut.block == drawn.b), "left")
    piece = F.when(F.col("turn").isNotNull(), F.struct("turn", "first", "last", "shard"))
    each = cut.groupBy("source", "part", "nth").agg(
        F.first("doc_id").alias("doc_id"),
        F.first("key").alias("key"),
        F.first("size").alias("size"),
        F.sum(F.when(F.col("turn").isNotNull(), F.col("last") - F.col("first") + 1).otherwise(0)).alias("taken"),
        F.sort_array(F.collect_list(piece)).alias("pieces"),
    )
    targets = targets.withColumnRenamed("source", "s")
    return each.join(targets, each.source.eqNullSafe(targets.s)).drop("s", "part", "nth")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``.

    A document comes once for each turn that takes some of it.  Its text is then
    what that turn takes: all of it, as it was, or the taken words joined by
    blanks.  Documents without words are in no block and go.  Takes the options
    of ``taken_words``.
    """
    takes = taken_words(docs, **options).where("taken > 0").groupBy("key").agg(F.sort_array(F.collect_list("pieces")).alias("copies"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), row_key(F.col("doc_id"), F.col("text")).alias("key"))
    rows = rows.withColumn("copy", F.row_number().over(Window.partitionBy("key").orderBy("key")))
    rows = rows.join(takes, "key").select("row", F.get("copies", F.col("copy") - 1).alias("pieces"))
    rows = rows.withColumn("turn", F.explode(F.array_distinct(F.col("pieces.turn"))))
    own = F.filter("pieces", lambda p: p["turn"] == F.col("turn"))
    rows = once(rows, words=words(F.col("row.text")), own=own)
    some = F.flatten(F.transform("own", lambda p: F.slice("words", p["first"].cast("int") + 1, (p["last"] - p["first"] + 1).cast("int"))))
    whole = F.aggregate("own", F.lit(0).cast("long"), lambda n, p: n + p["last"] - p["first"] + 1) == F.size("words")
    rows = rows.withColumn("text", F.when(whole, F.col("row.text")).otherwise(F.array_join(some, " ")))
    made = {"text": F.col("text")} | ({"n_chars": F.char_length("text").cast("long")} if "n_chars" in docs.columns else {})
    return rows.select(*(made.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", "text")
    return taken_words(docs).select("doc_id", "size", "source_size", "target", "taken")
