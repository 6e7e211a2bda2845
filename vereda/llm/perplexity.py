"""Scoring texts with an interpolated modified Kneser-Ney model of word triples.

Spark first counts the words and numbers them, frequent words first, so that
runs of words can be dealt out in a few bytes each.  Then it counts the triples:
each task reduces its texts to arrays of different triples and their counts,
dealt out by hash into shards; one task merges each shard and writes its arrays
below the shared folder.  Workers map these files into memory to score texts, so
a model larger than a worker's memory still works.

Most triples and pairs occur once; of these only the hashes are stored, without a count.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from vereda.session import run_dir
from vereda.sources.tables import read_table

#: The end of a text, which also stands before its first word.
END = np.int64(7)
#: Bytes of text for each shard of the counts.
SHARD_BYTES = 12_000_000
#: Bytes of text whose words are counted or scored at a time.
SLICE_BYTES = 7_000_000
#: Different words that a task counts before it deals them out.
HELD_WORDS = 1 << 20

#: Arrays that are dealt out, and what they tell of.
DEALT = "shard int, kind string, rows binary"
#: The key of what stands before the first word of a text; no pair of word numbers is likely to have it.
START = np.uint64(0x5851F42D4C957F2D)
#: Pairs and triples are told apart by the upper 40 bits of their hashes within a shard.
UNUSED_BITS = np.uint64(24)


def hashed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the words of texts, A-Z in lower case, each text with its end, and the number for each text."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = lists.flatten().dictionary_encode()
    different = words.dictionary.cast(pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary())
    hashes = hash_array(different.to_numpy(zero_copy_only=False), categorize=False).view(np.int64)
    at = words.indices.to_numpy()
    # white space at either end of a text leaves an empty string
    full = pc.binary_length(different).to_numpy()[at] > 0
    text = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy())
    sizes = np.bincount(text[full], minlength=len(texts)) + 1
    found, word = np.full(sizes.sum(), END), np.ones(sizes.sum(), bool)
    word[np.cumsum(sizes) - 1] = False
    found[word] = hashes[at[full]]
    return found, sizes


def portions(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``hashed`` for many texts, some at a time."""
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(size // SLICE_BYTES, prepend=-1)).tolist()
    for start, stop in zip(starts, [*starts[1:], len(texts)]):
        yield hashed(texts.slice(start, stop - start))


def pair_hash(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    mixed = (before.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ word.astype(np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def previous(words: np.ndarray, end: int = END) -> np.ndarray:
    """The word before each one; the first of a text follows the end of another."""
    return np.concatenate([[end], words[:-1]])


def last_but_one(words: np.ndarray, end: int = END) -> np.ndarray:
    """The word before the previous one; ends stand before the first word of a text."""
    before = previous(words, end)
    return np.where(before == end, end, previous(before, end))


def followers(counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """What each word that follows a context adds to the context's sum of counts, and to how many are one, two and more."""
    return counts, counts == 1, counts == 2, counts > 2


def one_to_four(counts: np.ndarray) -> list[int]:
    """How many counts are one, two, three and four."""
    return [int((counts == n).sum()) for n in (1, 2, 3, 4)]


def summed(keys: np.ndarray, columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and for each the sums of its ``columns``."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    sums = np.empty((len(columns), len(starts)), np.int64)
    for k, column in enumerate(columns):
        sums[k] = np.add.reduceat(column[order], starts, dtype=np.int64) if len(starts) else 0
    return keys[starts], sums


def triple_counts(size: int, first: np.ndarray, before: np.ndarray, word: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
    """The different triples of words numbered below ``size``, by their last two words, and their counts."""
    pairs, pair = np.unique(before * size + word, return_inverse=True)
    triples, count = summed(pair * size + first, [count])
    pair, first = np.divmod(triples, size)
    return first, *np.divmod(pairs[pair], size), count[0]


def packed(*columns: np.ndarray) -> bytes:
    """Arrays of any length in one blob.

    The first bytes of an array's numbers are compressed together, then the
    second ones and so on: small numbers have the same last bytes.
    """
    sizes, parts = [], []
    for c in columns:
        c = c.ravel().astype(np.min_scalar_type(c.max(initial=0)))
        found = [pa.compress(x.tobytes(), "zstd", asbytes=True) for x in c.view(np.uint8).reshape(-1, c.itemsize).T]
        sizes += [len(c), len(found), *map(len, found)]
        parts += found
    return np.array([len(sizes), *sizes], np.int32).tobytes() + b"".join(parts)


def unpacked(blob: pa.BinaryScalar) -> list[np.ndarray]:
    data = blob.as_buffer()
    head = np.frombuffer(data, np.int32, 1)[0]
    sizes, at, columns = iter(np.frombuffer(data, np.int32, head, 4).tolist()), 4 * (int(head) + 1), []
    for length in sizes:
        column = np.empty((length, next(sizes)), np.uint8)
        for k, size in enumerate([next(sizes) for _ in range(column.shape[1])]):
            column[:, k] = np.frombuffer(pa.decompress(data.slice(at, size), length, "zstd"), np.uint8)
            at += size
        columns.append(column.view(f"u{column.shape[1]}").ravel())
    return columns


def distances(keys: np.ndarray) -> np.ndarray:
    """From each of some sorted keys to the next, from 0 to the first: shorter numbers than the keys."""
    return np.diff(keys, prepend=np.uint64(0))


def groups(shard: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard that occurs, and where, in order."""
    # short numbers are sorted in linear time
    order = np.argsort(shard.astype(np.min_scalar_type(shard.max(initial=0))), kind="stable")
    found, starts = np.unique(shard[order], return_index=True)
    return zip(found.tolist(), np.split(order, starts[1:]))


def dealt(kind: str, parts: Iterable[tuple[int, bytes]]) -> pa.RecordBatch:
    shards, rows = zip(*parts) if (parts := list(parts)) else ((), ())
    return pa.record_batch([pa.array(shards, pa.int32()), pa.array([kind] * len(shards), pa.string()), pa.array(rows, pa.binary())], ["shard", "kind", "rows"])


def gathered(table: pa.Table, kind: str) -> Iterator[list[np.ndarray]]:
    """The arrays of each blob of one kind."""
    return (unpacked(b) for b in table.filter(pc.equal(table.column("kind"), kind)).column("rows"))


def joined(blobs: Iterable[list[np.ndarray]]) -> list[np.ndarray]:
    """The arrays of many blobs, put together; the first ones hold distances."""
    restored = ([np.cumsum(b[0], dtype=np.uint64), *b[1:]] for b in blobs)
    return [np.concatenate(columns) for columns in zip(*restored)]


def save(path: str, array: np.ndarray) -> None:
    """Write a file at once; a repeated task replaces it by an equal one."""
    part = f"{path}.{os.getpid()}.part"
    with open(part, "wb") as f:
        np.save(f, array)
    os.replace(part, path)


def save_keys(path: str, keys: np.ndarray) -> None:
    """Write sorted 40-bit keys: the upper 32 bits of all, then the last 8 of all."""
    save(path, np.concatenate([(keys >> np.uint64(8)).astype(np.uint32).view(np.uint8), keys.astype(np.uint8)]))


def save_counts(folder: str, kind: str, shard: int, keys: np.ndarray, counts: np.ndarray) -> None:
    """Write 40-bit keys in order and their counts, a row each; rows of small counts take a byte for each."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    large = counts.max(axis=1, initial=0) > 255
    for size, own in (("few", ~large), ("many", large)):
        save_keys(f"{folder}/{kind}-{size}-{shard}.npy", keys[own])
        save(f"{folder}/{kind}-{size}-counts-{shard}.npy", counts[own].astype(np.min_scalar_type(counts[own].max(initial=0))))


@dataclass(frozen=True)
class Model:
    """Where the arrays of a model lie, and what holds for all its words."""

    folder: str
    shards: int
    total: int
    distinct: int
    pairs: int
    after_two: tuple[float, float, float]
    after_one: tuple[float, float, float]
    alone: tuple[float, float, float]
    spare: float


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """What is taken from counts of one, two, and three or more, given how many counts are one to four."""
    y = n1 / max(1, n1 + 2 * n2)
    return tuple(min(max(k - (k + 1) * y * b / a, 0.05 * k), 0.95 * k) if a else 0.5 * k for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))


@F.arrow_udf(ArrayType(LongType()))
def model_hashes(texts: pa.Array) -> pa.Array:
    """Hashes of the words of a text, A-Z in lower case."""
    found, sizes = hashed(texts)
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes - 1)).astype(np.int32), found[np.delete(np.arange(len(found)), np.cumsum(sizes) - 1)])


def learned(texts: DataFrame) -> Model:
    """Count the model over all rows of ``texts`` (``text``); null texts count as empty."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + size // SHARD_BYTES
    where = urlparse(run_dir(texts.sparkSession, "language-model"))
    if where.scheme not in ("", "file"):
        raise ValueError("the model is mapped into memory, so the shared folder must be mounted on all workers")
    folder = where.path
    texts = texts.select(F.col("text").cast("string"))

    def word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        deal = lambda: dealt("words", ((s, packed(distances(words[own]), counts[0, own])) for s, own in groups(words % np.uint64(shards))))
        words, counts = np.zeros(0, np.uint64), np.zeros((1, 0), np.int64)
        for batch in batches:
            for found, _ in portions(batch.column(0)):
                found, times = np.unique(found.view(np.uint64), return_counts=True)
                words, counts = summed(np.append(words, found), [np.append(counts[0], times)])
                if len(words) > HELD_WORDS:
                    yield deal()
                    words, counts = words[:0], counts[:, :0]
        yield deal()

    def number_words(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        words, counts = joined(gathered(table, "words"))
        words, (counts,) = summed(words, [counts])
        order = np.argsort(-counts, kind="stable")
        places = np.empty(len(order), np.uint32)
        places[order] = np.arange(len(order))
        os.makedirs(folder, exist_ok=True)
        save(f"{folder}/words-{shard}.npy", words)
        save(f"{folder}/word-places-{shard}.npy", places)
        save(f"{folder}/word-counts-{shard}.npy", counts[order].astype(np.min_scalar_type(counts.max())))
        return pa.table({"words": [len(words)], "total": [int(counts.sum())]})

    found = texts.mapInArrow(word_counts, DEALT).groupBy("shard").applyInArrow(number_words, "words bigint, total bigint")
    distinct, total, most = found.agg(F.sum("words"), F.sum("total"), F.max("words")).first()
    # above all numbers of words
    bound = (most or 0) * shards

    def triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found, _ in portions(batch.column(0)):
                words, at = np.unique(found, return_inverse=True)
                numbers = numbered(folder, shards, words)
                word, end = numbers[at], numbers[np.searchsorted(words, END)]
                rows = triple_counts(bound, last_but_one(word, end), previous(word, end), word, np.ones(len(at), np.uint8))
                parts = groups(pair_hash(rows[1], rows[2]) % np.uint64(shards))
                yield dealt("triples", ((s, packed(distances(rows[1][own].view(np.uint64)), rows[2][own], rows[0][own], rows[3][own])) for s, own in parts))

    def merge_triples(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        before, word, first, count = joined(gathered(table, "triples"))
        first, before, word, count = triple_counts(bound, first.astype(np.int64), before.view(np.int64), word.astype(np.int64), count)
        end = numbered(folder, shards, np.array([END]))[0]
        pairs = pair_hash(before, word)
        keys, once = pair_hash(first, pairs) >> UNUSED_BITS, count == 1
        save_keys(f"{folder}/triple-single-{shard}.npy", np.sort(keys[once]))
        save_counts(folder, "triple", shard, keys[~once], count[~once, None])
        del keys

        starts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
        pairs, ahead, behind, times = pairs[starts], before[starts], word[starts], np.add.reduceat(count, starts)
        # nothing but an end stands before an end, so there the pair itself is counted
        kinds = np.where(ahead == end, times, np.diff(np.append(starts, len(count))))
        once = times == 1
        save_keys(f"{folder}/pair-single-{shard}.npy", np.sort(pairs[once] >> UNUSED_BITS))
        often = np.flatnonzero(~once)[np.argsort(pairs[~once])]
        own = dealt("pairs", [(shard, packed(distances(pairs[often] >> UNUSED_BITS), kinds[often]))])
        sums = dealt("sums", [(shard, packed(np.array([*one_to_four(count), *one_to_four(kinds)])))])

        contexts, stats = summed(np.where(before == end, START, pair_hash(first, before)), followers(count))
        parts = list(groups(contexts % np.uint64(shards)))
        contexts, once = contexts >> UNUSED_BITS, stats[0] == 1
        single = dealt("single contexts", ((s, packed(distances(contexts[own[once[own]]]))) for s, own in parts))
        more = ((s, own[~once[own]]) for s, own in parts)
        more = dealt("contexts", ((s, packed(distances(contexts[own]), *stats[:, own])) for s, own in more))

        words, stats = summed(behind, [np.ones(len(behind), np.uint8)])
        last = dealt("last words", ((s, packed(distances(words[own].view(np.uint64) // np.uint64(shards)), *stats[:, own])) for s, own in groups(words % shards)))
        words, stats = summed(ahead, followers(kinds))
        front = dealt("first words", ((s, packed(distances(words[own].view(np.uint64) // np.uint64(shards)), *stats[:, own])) for s, own in groups(words % shards)))
        return pa.Table.from_batches([own, sums, single, more, last, front])

    def merge_stats(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        none = [np.zeros(0, np.uint64)] * 5
        pairs, kinds = joined(gathered(table, "pairs")) or none[:2]
        single = (joined(gathered(table, "single contexts")) or none)[0]
        contexts, *stats = joined(gathered(table, "contexts")) or none
        # a pair that occurs once is stored already, also as a context
        one, no = np.ones(len(single), np.uint8), np.zeros(len(single), np.uint8)
        keys, stats = summed(np.append(contexts, single), [np.append(x, y) for x, y in zip(stats, (one, one, no, no))])
        often = (stats[0] > 1) | (keys == START >> UNUSED_BITS)
        keys, stats = keys[often], stats[:, often]
        nothing = np.zeros((len(pairs) + len(keys)), np.int64)
        columns = [nothing.copy() for _ in range(5)]
        columns[0][: len(pairs)] = kinds
        for column, x in zip(columns[1:], stats):
            column[len(pairs) :] = x
        keys, stats = summed(np.append(pairs, keys), columns)
        save_counts(folder, "pair", shard, keys, stats.T)

        known = mapped(f"{folder}/word-counts-{shard}.npy")
        stats = np.zeros((0 if known is None else len(known), 5), np.int64)
        for kind, columns in (("last words", slice(0, 1)), ("first words", slice(1, 5))):
            for places, *found in gathered(table, kind):
                stats[np.cumsum(places, dtype=np.int64), columns] += np.stack(found, axis=1).astype(np.int64)
        save(f"{folder}/word-stats-{shard}.npy", stats.astype(np.min_scalar_type(stats.max(initial=0))))
        before = stats[:, 0]
        sums = np.sum([np.zeros(8, np.int64), *(b[0].astype(np.int64) for b in gathered(table, "sums"))], axis=0).tolist()
        return pa.table({"sums": pa.array([[*sums, *one_to_four(before), int((before > 2).sum()), int(before.sum())]], pa.list_(pa.int64()))})

    found = texts.mapInArrow(triples, DEALT).groupBy("shard").applyInArrow(merge_triples, DEALT).groupBy("shard").applyInArrow(merge_stats, "sums array<bigint>")
    # a few numbers for each shard
    sums = np.array([r[0] for r in found.collect()] or [[0] * 14]).sum(axis=0).tolist()
    alone, (more, types) = discounts(*sums[8:12]), sums[12:]
    spare = (alone[0] * sums[8] + alone[1] * sums[9] + alone[2] * more) / types if types else 1.0
    return Model(folder, shards, total or 0, distinct or 0, types, discounts(*sums[:4]), discounts(*sums[4:8]), alone, spare)


@lru_cache(maxsize=8192)
def mapped(path: str) -> np.ndarray | None:
    return np.load(path, mmap_mode="r") if os.path.exists(path) else None


def found_at(stored: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``keys`` are ``stored``, as whole hashes or by ``save_keys``, and where."""
    if stored.dtype == np.uint64:
        at = np.minimum(np.searchsorted(stored, keys), len(stored) - 1)
        hit = np.flatnonzero(stored[at] == keys)
        return hit, at[hit]
    size = len(stored) // 5
    upper, last = stored[: 4 * size].view(np.uint32), stored[4 * size :]
    keys = keys >> UNUSED_BITS
    wanted, ending = (keys >> np.uint64(8)).astype(np.uint32), keys.astype(np.uint8)
    at, left, hits = np.searchsorted(upper, wanted), np.arange(len(keys)), []
    while len(left):
        left = left[at[left] < size]
        left = left[upper[at[left]] == wanted[left]]
        same = last[at[left]] == ending[left]
        hits.append(left[same])
        # few keys share their upper bits with another
        left = left[~same]
        at[left] += 1
    hit = np.concatenate([np.zeros(0, np.int64), *hits])
    return hit, at[hit]


def numbered(folder: str, shards: int, words: np.ndarray) -> np.ndarray:
    """The numbers of words by their hashes, -1 for unknown ones: the place in the shard, then the shard."""
    numbers = np.full(len(words), -1)
    words = words.view(np.uint64)
    for s, own in groups(words % np.uint64(shards)):
        if (stored := mapped(f"{folder}/words-{s}.npy")) is not None:
            hit, at = found_at(stored, words[own])
            numbers[own[hit]] = mapped(f"{folder}/word-places-{s}.npy")[at].astype(np.int64) * shards + s
    return numbers


def word_stats(model: Model, numbers: np.ndarray) -> np.ndarray:
    """How often each numbered word occurs, how many words precede it, and what is counted of it as a context."""
    found = np.zeros((len(numbers), 6), np.int64)
    known = np.flatnonzero(numbers >= 0)
    for s, own in groups(numbers[known] % model.shards):
        places = numbers[known[own]] // model.shards
        found[known[own], 0] = mapped(f"{model.folder}/word-counts-{s}.npy")[places]
        found[known[own], 1:] = mapped(f"{model.folder}/word-stats-{s}.npy")[places]
    return found


def looked_up(model: Model, kind: str, keys: np.ndarray, single: tuple[int, ...], dealt_by: np.ndarray) -> np.ndarray:
    """The counts stored for each of some sorted keys, ``single`` for keys without counts, 0 where it has none."""
    found = np.zeros((len(keys), len(single)), np.int64)
    for s, own in groups(dealt_by % np.uint64(model.shards)):
        for size in ("single", "few", "many"):
            stored = mapped(f"{model.folder}/{kind}-{size}-{s}.npy")
            if stored is None or not len(stored):
                continue
            hit, at = found_at(stored, keys[own])
            found[own[hit]] = single if size == "single" else mapped(f"{model.folder}/{kind}-{size}-counts-{s}.npy")[at]
            own = np.delete(own, hit) if len(hit) else own
    return found


def interpolated(seen: np.ndarray, context: np.ndarray, taken: tuple[float, float, float], lower: np.ndarray) -> np.ndarray:
    """Probabilities by counts after a context, what the discounts take going to the ``lower`` ones."""
    total, once, twice, more = context.T
    left = np.where(total > 0, (taken[0] * once + taken[1] * twice + taken[2] * more) / np.maximum(total, 1), 1.0)
    return (seen - np.array([0.0, *taken])[np.minimum(seen, 3)]) / np.maximum(total, 1) + left * lower


def scored(model: Model, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word: whether it is known, its log10 probability by counts alone, and by the model."""
    unique, at = np.unique(np.append(words, END), return_inverse=True)
    numbers = numbered(model.folder, model.shards, unique)
    known = word_stats(model, numbers)
    count, before = known[:, 0], known[:, 1]
    plain = np.log10((count + 0.1) / (model.total + 0.1 * (model.distinct + 1)))
    taken = np.array([0.0, *model.alone])[np.minimum(before, 3)]
    alone = (before - taken) / max(1, model.pairs) + model.spare / (model.distinct + 1)
    end, at = at[-1], at[:-1]
    ahead, first = previous(at, end), last_but_one(at, end)
    ends = pair_hash(numbers[ahead], numbers[at])
    keys, pair = np.unique(np.append(ends, START), return_inverse=True)
    pairs = looked_up(model, "pair", keys, (1, 1, 1, 0, 0), keys)
    start, pair = pair[-1], pair[:-1]
    after_one = interpolated(pairs[pair, 0], known[ahead, 2:], model.after_one, alone[at])
    # the two words before a word are the pair of the previous one
    contexts = pairs[np.where(ahead == end, start, previous(pair, start)), 1:]
    keys = pair_hash(numbers[first], ends)
    order = np.argsort(keys)
    seen = np.empty(len(keys), np.int64)
    seen[order] = looked_up(model, "triple", keys[order], (1,), ends[order])[:, 0]
    return count[at] > 0, plain[at], np.log10(interpolated(seen, contexts, model.after_two, after_one))


def with_scores(docs: DataFrame, model: Model) -> DataFrame:
    """Add to the rows of ``docs`` how probable ``text`` is: ``n_tokens``, ``n_known``, ``base_score``, ``score``.

    The tokens are the words, A-Z in lower case, and one end; a null text has
    only the end.  ``n_known`` are those that the model has seen.  ``score`` is
    the log10 probability of the text by the model, ``base_score`` that by the
    words' counts alone, each count raised by 0.1.  Perplexity per token is
    ``10 ** (-score / n_tokens)``.  Input columns with these names are replaced.
    """

    @F.arrow_udf("struct<n_tokens bigint, n_known bigint, base_score double, score double>")
    def score(texts: pa.Array) -> pa.Array:
        columns = [[np.zeros(0, t)] for t in (np.int64, np.int64, float, float)]
        for words, sizes in portions(texts):
            starts = np.cumsum(sizes) - sizes
            known, plain, full = scored(model, words)
            sums = (sizes, *(np.add.reduceat(x, starts) for x in (known.astype(np.int64), plain, full)))
            for column, x in zip(columns, sums):
                column.append(x)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in columns], ["n_tokens", "n_known", "base_score", "score"])

    made = ("n_tokens", "n_known", "base_score", "score")
    rows = docs.select(F.struct(*docs.columns).alias("row"), score(F.col("text").cast("string")).alias("made"))
    return rows.select(*(F.col("row")[c].alias(c) for c in docs.columns if c not in made), "made.*")


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its probability by a model of nine tenths of the documents, and whether it was held out."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    model = learned(docs.where(~held_out).select("text"))
    rows = with_scores(docs, model)
    return rows.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score"
    )
