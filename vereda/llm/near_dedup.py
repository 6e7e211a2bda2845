"""Near-duplicate documents by consistent weighted sampling.

A text is its runs of five words, weighted by how often it holds them and by how
rare they are in the corpus.  Improved consistent weighted sampling picks one
run of a text for each of a series of seeds, so that two texts pick the same run
with a probability equal to their weighted Jaccard similarity.  The same is done
with equal weights.  Texts that agree on all picks of a band are compared, and
links of similar texts join them into classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vereda.llm.texts import once, removed, row_key, stored, words
from vereda.sources.tables import read_table

RUN_WORDS = 5
SIMILAR = 0.8
#: Texts meet if they agree on all picks of one band.
BANDS, PICKS = 20, 5
#: Runs held by a smaller share of the different texts all weigh the same.
COMMON = 0.01
#: Random draws for each pick; a run uses those that its hash names.
DRAWS = 1 << 12
#: Runs of a text that are weighed at a time.
SLICE = 1 << 10
#: Runs that are passed to Spark at a time.
ROWS = 1 << 15


def shingles(hashes: np.ndarray) -> np.ndarray:
    """A hash for each run of five words; one for all words of a shorter text."""
    hashes = hashes.astype(np.uint64)
    if not len(hashes):
        return hashes
    size = min(RUN_WORDS, len(hashes))
    run = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        run = (run ^ hashes[k : len(run) + k]) * np.uint64(0x9E3779B97F4A7C15)
        run ^= run >> np.uint64(29)
    return run


class Weights:
    """Weights of runs: times in the text, times the smoothed inverse document frequency.

    ``common`` are the hashes of the runs that at least a share ``COMMON`` of all
    different texts hold, sorted, and ``shares`` their shares.  A run that all
    hold still weighs half as much as a rare one, so that the many versions of a
    text don't make what they share too light against their edits.
    """

    def __init__(self, common: np.ndarray, shares: np.ndarray):
        self.common = np.append(common, np.uint64(2**64 - 1))
        self.idf = np.append((1 + np.log(np.minimum(shares, 1.0)) / np.log(COMMON)) / 2, 1.0)

    def of(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        runs, times = np.unique(shingles(hashes), return_counts=True)
        at = np.searchsorted(self.common, runs)
        return runs, times * np.where(self.common[at] == runs, self.idf[at], 1.0)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """The Jaccard similarity of two texts' runs, weighted or plain, whichever is larger."""
    _, left, right = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][left], b[1][right]).sum()
    weighted = shared / max(a[1].sum() + b[1].sum() - shared, 1e-12)
    return float(max(weighted, len(left) / max(len(a[0]) + len(b[0]) - len(left), 1)))


class Sampler:
    """Picks one run of a text for each of a series of seeds."""

    def __init__(self, picks: int, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.r = rng.gamma(2, 1, (picks, DRAWS)).astype(np.float32)
        self.log_c = np.log(rng.gamma(2, 1, (picks, DRAWS))).astype(np.float32)
        self.beta = rng.random((picks, DRAWS), np.float32)
        self.odd = rng.integers(0, 1 << 62, picks, np.uint64) * np.uint64(2) + np.uint64(1)
        #: for runs of weight 1, the usual case, all that the pick needs
        self.plain = self.log_c - self.r * (np.floor(self.beta) - self.beta + 1)

    def pick(self, runs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """For each seed a hash of the picked run and its quantised weight."""
        best = np.full(len(self.odd), np.inf, np.float32)
        found = np.zeros(len(self.odd), np.uint64)
        each = np.arange(len(self.odd))
        rows = (each * DRAWS)[:, None]
        for plain in (True, False):
            chosen = np.flatnonzero((weights == 1.0) == plain)
            for at in range(0, len(chosen), SLICE):
                some = runs[chosen[at : at + SLICE]]
                draw = self.odd[:, None] * some
                draw >>= np.uint64(52)
                draw = draw.view(np.int64)
                draw += rows
                # no draw is out of range; "clip" only spares the check
                if plain:
                    value = self.plain.take(draw, mode="clip")
                else:
                    r, beta = self.r.take(draw, mode="clip"), self.beta.take(draw, mode="clip")
                    level = np.floor(np.log(weights[chosen[at : at + SLICE]]) / r + beta)
                    value = self.log_c.take(draw, mode="clip") - r * (level - beta + 1)
                # runs are sorted, so equal values go to the smallest hash
                i = value.argmin(axis=1)
                value, mark = value[each, i], some[i]
                if not plain:
                    mark = mark ^ (level[each, i].astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                better = (value < best) | ((value == best) & (mark < found))
                best, found = np.where(better, value, best), np.where(better, mark, found)
        return found


def common_runs(texts: DataFrame, rows: int) -> Weights:
    """Weights by the runs that at least a share ``COMMON`` of all ``rows`` of ``texts`` (``hashes``) hold.

    All five words of such a run are as common themselves.  So words are counted
    first, and then only the runs made of common words.  Both lists are bounded:
    they can't be longer than a text's distinct words, or runs, over ``COMMON``.
    """
    least = max(2.0, COMMON * rows)

    def frequent(items: DataFrame) -> dict[int, int]:
        return {r[0]: r[1] for r in items.groupBy("item").count().where(F.col("count") >= least).collect()}

    known = np.array(sorted(frequent(texts.select(F.explode(F.array_distinct("hashes")).alias("item")))), np.int64)

    @F.arrow_udf("array<bigint>")
    def candidates(rows: pa.Array) -> pa.Array:
        found = []
        for row in rows:
            hashes = row.values.to_numpy(zero_copy_only=False)
            runs = shingles(hashes)
            at = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
            usual = np.concatenate([[0], np.cumsum(known[at] == hashes if len(known) else np.zeros(len(hashes)))])
            size = min(RUN_WORDS, len(hashes))
            full = usual[size:] - usual[: len(usual) - size] == size if size else np.zeros(0, bool)
            found.append(np.unique(runs[full]).astype(np.int64))
        return pa.array(found, pa.list_(pa.int64()))

    counts = frequent(texts.select(F.explode(candidates("hashes")).alias("item"))) if len(known) else {}
    runs = np.array(list(counts), np.int64).astype(np.uint64)
    order = np.argsort(runs)
    return Weights(runs[order], (np.array(list(counts.values()), float) / max(1, rows))[order])


def classes(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (``a``, ``b``): each ``node`` with the smallest node of its component.

    Every node takes the smallest label among its neighbours, and then its
    label's own label, until nothing changes; each round is stored.  A round
    sends one row for each link, and minima are taken before rows are sent.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("label")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        next_labels = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("least"))
        jump = labels.select(F.col("node").alias("least"), F.col("label").alias("far"))
        next_labels = stored(next_labels.join(jump, "least").select("node", F.least("least", "far").alias("new"), "label"), "labels")
        changed = next_labels.where("new < label").limit(1).count()
        labels = next_labels.select("node", F.col("new").alias("label"))
        if not changed:
            return labels


def first_meetings(met: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of each text and the first text of each of its bands (``node``, ``band``)."""
    ends = met.groupBy("band").agg(F.min("node").alias("a"))
    return met.join(ends, "band").select("a", F.col("node").alias("b")).where("a != b").distinct()


def apart(met: DataFrame, labels: DataFrame) -> DataFrame:
    """The texts (``node``) of bands that hold texts of several classes."""
    rows = met.join(labels, "node", "left").select("band", "node", F.coalesce("label", "node").alias("label"))
    mixed = rows.groupBy("band").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least < most")
    return rows.join(mixed.select("band"), "band").select("node").distinct()


def come_early(share: float) -> Column:
    """Whether a run and those after it are at least a share of the text's runs, or of their weight."""
    return (F.col("runs_left") >= share * F.col("size") - 1e-6) | (F.col("weight_left") >= share * F.col("total") - 1e-6)


def early_runs(runs: DataFrame, similar: float) -> DataFrame:
    """The runs by which texts that are similar are sure to meet.

    ``runs`` has a row for each different ``run`` of a text (``node``), with its
    ``weight`` and the text's number of runs ``size`` and their ``total`` weight.
    Runs are put in order, the rarest first.  What two texts share lies behind
    the first run that they share, so this run can't come late in either.  Runs
    that one text alone holds come first and never meet, so texts that differ
    much have few left to meet by, however many share a template.
    """
    held = runs.groupBy("run").agg(F.count("*").alias("texts")).where("texts > 1")
    behind = Window.partitionBy("node").orderBy(F.desc("texts"), "run")
    behind = behind.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = runs.join(held, "run").withColumns({"runs_left": F.count("*").over(behind), "weight_left": F.sum("weight").over(behind)})
    return rows.where(come_early(similar)).drop("texts", "weight")


def centre_meetings(early: DataFrame) -> DataFrame:
    """Pairs of each text and, for each of its early runs, the text that has the least of its own."""
    centres = early.groupBy("run").agg(F.max_by("node", F.struct(F.col("weight_left") / F.col("total"), "node")).alias("a"))
    return early.join(centres, "run").where("a != node").select("a", F.col("node").alias("b")).distinct()


def other_meetings(early: DataFrame, similar: float) -> DataFrame:
    """Pairs of texts of different classes (``label``), among them all that are similar.

    In the lighter text of a pair the first run that both hold comes earlier still.
    """
    least = similar / (1 + similar)

    def enough(left: str, whole: str) -> Column:
        return F.least(f"l.{left}", f"r.{left}") >= least * (F.col(f"l.{whole}") + F.col(f"r.{whole}")) - 1e-6

    met = (F.col("l.run") == F.col("r.run")) & (F.col("l.label") != F.col("r.label")) & (enough("runs_left", "size") | enough("weight_left", "total"))
    pairs = early.where(come_early(2 * least)).alias("l").join(early.alias("r").hint("merge"), met)
    return pairs.select(F.least("l.node", "r.node").alias("a"), F.greatest("l.node", "r.node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """Add ``copy_class`` and ``first_copy`` to the rows of ``docs`` (``doc_id``, ``text``).

    Rows have the same ``copy_class`` if a chain of texts leads from one to the
    other in which neighbours have a Jaccard similarity of ``similar`` or more,
    weighted or plain.  ``first_copy`` marks one row of each class, that with the smallest
    id.  Words are compared in lower case.  Texts that differ in nothing else
    are equal; a null text is like an empty one, and texts without words have
    no copies but each other.  Repeated rows are copies; of rows that agree in
    id and text only one is first.  Input columns with these names are replaced.

    Equal texts are told by a hash and take part once.  Each text is first
    compared with one other of each of its bands, which joins most classes.  The
    texts of bands that still hold several classes then meet by their rarest runs,
    again first with one other for each, and then with all that are still apart.
    """
    key = row_key(F.col("doc_id"), F.col("text"))
    found = F.transform(words(F.lower("text")), lambda w: F.xxhash64(w))
    texts = once(docs.select("doc_id", key.alias("row_key"), "text"), hashes=found)
    text_key = F.md5(F.array_join(F.col("hashes").cast("array<string>"), " "))
    # five words tell a run apart by half of their hashes, too
    halves = F.transform("hashes", lambda w: F.shiftright(w, 32).cast("int"))
    texts = texts.select("doc_id", "row_key", halves.alias("hashes"), text_key.alias("text_key"), F.monotonically_increasing_id().alias("row_id"))
    texts = stored(texts, "word-hashes")

    # one row stands for all that have its text
    first = texts.groupBy("text_key").agg(F.min("row_id").alias("node"), F.count("*").alias("rows")).where("rows > 1")
    again = texts.select("text_key", "row_id").join(stored(first, "first-rows"), "text_key").where("row_id != node")
    again = stored(again.select("row_id", "node"), "repeated-texts")
    different = texts.join(again.select("row_id"), "row_id", "left_anti").select(F.col("row_id").alias("node"), "hashes")
    different = stored(different, "different-texts")
    rows = texts.select("row_key", "doc_id", "row_id").join(again, "row_id", "left")
    named = stored(rows.select("row_key", "doc_id", F.coalesce("node", "row_id").alias("node")), "texts-of-rows")
    removed(texts)
    weights = common_runs(different, different.count())
    sampler = Sampler(BANDS * PICKS)

    def banded(picks: np.ndarray) -> np.ndarray:
        mixed = np.zeros(BANDS, np.uint64)
        for k in range(PICKS):
            mixed = (mixed ^ picks[k::PICKS]) * np.uint64(0xD6E8FEB86659FD93)
            mixed ^= mixed >> np.uint64(32)
        return (mixed + np.arange(BANDS, dtype=np.uint64)).astype(np.int64)

    @F.arrow_udf("array<bigint>")
    def bands(rows: pa.Array) -> pa.Array:
        made = []
        for row in rows:
            runs, weight = weights.of(row.values.to_numpy(zero_copy_only=False))
            equal = np.ones(len(runs))
            ways = [equal] if (weight == 1).all() else [equal, weight]
            made.append(np.unique([banded(sampler.pick(runs, way)) for way in ways]) if len(runs) else np.zeros(0, np.int64))
        return pa.array(made, pa.list_(pa.int64()))

    every = stored(different.select("node", F.explode(bands("hashes")).alias("band")), "all-bands")
    shared = stored(every.groupBy("band").count().where("count > 1").select("band"), "shared-bands")
    met = stored(every.join(shared, "band"), "bands")
    removed(every)

    @F.arrow_udf("boolean")
    def alike(a: pa.Array, b: pa.Array, left: pa.Array, right: pa.Array) -> pa.Array:
        known = {}

        def weighed(name: int, row: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
            if name not in known:
                known[name] = weights.of(row.values.to_numpy(zero_copy_only=False))
            return known[name]

        pairs = zip(a.to_pylist(), b.to_pylist(), left, right)
        return pa.array([similarity(weighed(a, x), weighed(b, y)) >= similar for a, b, x, y in pairs], pa.bool_())

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs, "pairs")
        involved = stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "compared-texts")
        compared = stored(different.join(involved, "node"), "compared-words")
        left = compared.select(F.col("node").alias("a"), F.col("hashes").alias("left"))
        right = compared.select(F.col("node").alias("b"), F.col("hashes").alias("right"))
        # the words take far more memory than their files suggest, so they are never broadcast
        both = pairs.join(left.hint("merge"), "a").join(right.hint("merge"), "b")
        links = stored(both.where(alike("a", "b", "left", "right")).select("a", "b"), "similar-pairs")
        removed(compared)
        return links

    def weighed_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["node", "size", "total", "run", "weight"]
        for batch in batches:
            held, rows = [], 0
            for node, row in zip(batch.column(0).to_pylist(), batch.column(1)):
                runs, weight = weights.of(row.values.to_numpy(zero_copy_only=False))
                same = [np.full(len(runs), x) for x in (node, len(runs), weight.sum())]
                held.append((*same, runs.view(np.int64), weight.astype(float)))
                rows += len(runs)
                if rows >= ROWS:
                    yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*held)], names)
                    held, rows = [], 0
            if held:
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*held)], names)

    def joined(labels: DataFrame, links: DataFrame) -> DataFrame:
        return classes(labels.select(F.col("node").alias("a"), F.col("label").alias("b")).union(links))

    labels = classes(linked(first_meetings(met)))
    left = different.join(stored(apart(met, labels), "texts-apart"), "node").select("node", "hashes")
    left = stored(left.mapInArrow(weighed_runs, "node long, size long, total double, run long, weight double"), "runs-apart")
    early = stored(early_runs(left, similar), "early-runs")
    removed(left)
    labels = joined(labels, linked(centre_meetings(early)))
    early = early.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    labels = joined(labels, linked(other_meetings(stored(early, "labelled-runs"), similar)))
    rows = named.join(labels, "node", "left").select("row_key", "doc_id", F.coalesce("label", "node").alias("label"))
    rows = stored(rows.distinct(), "classes-of-rows")
    heads = rows.groupBy("label").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("head"))
    marked = rows.join(stored(heads.select("label", F.col("head.row_key").alias("copy_class")), "first-copies"), "label")
    marked = marked.select("row_key", "copy_class", (F.col("row_key") == F.col("copy_class")).alias("first_copy"))
    kept = [c for c in docs.columns if c not in ("copy_class", "first_copy")]
    result = docs.select(F.struct(*docs.columns).alias("row"), key.alias("row_key")).join(marked, "row_key")
    # repeated rows share a key
    nth = F.row_number().over(Window.partitionBy("row_key").orderBy("first_copy"))
    result = result.withColumn("nth", nth).withColumn("first_copy", F.col("first_copy") & (F.col("nth") == 1))
    return result.select(*(F.col("row")[c].alias(c) for c in kept), "copy_class", "first_copy")


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the smallest id among its near copies and itself, and whether it is that one."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    rows = stored(near_duplicates(docs).select("doc_id", "copy_class", "first_copy"), "document-copies")
    heads = rows.where("first_copy").select("copy_class", F.col("doc_id").alias("class_id"))
    return rows.join(heads, "copy_class").select("doc_id", "class_id", "first_copy")
