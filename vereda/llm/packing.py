"""Packing tokenized texts into sequences of bounded length with little padding.

Texts keep their order.  They form one stream of tokens, which is cut into
windows at the ends of texts or sentences; dynamic programming picks the cuts
with the least padding plus penalties for cutting a text.  The best start of a
window is a minimum over the starts within reach, which a monotone queue yields
in constant time.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vereda.sources.tables import read_table

#: How byte-level vocabularies split a text into words before any merge.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Penalties in tokens of padding: a cut after a sentence, a cut anywhere else, a sequence shorter than the window.
AFTER_SENTENCE, ELSEWHERE, SHORT = 4, 32, 16
#: Sentences of more tokens may be cut after every so many.
LONG_SENTENCE, STEP = 128, 16
#: Tokens that are cut together, or one longer text.
BLOCK = 1 << 18


class Encoder:
    """Token ids of texts by a byte-level vocabulary, and which ids end a sentence or a line.

    The vocabulary comes from a file of the tokenizers library.  Special tokens
    in a text are encoded as ordinary text.
    """

    def __init__(self, tokenizer_file: str):
        vocabulary = Tokenizer.from_file(tokenizer_file)
        special = vocabulary.get_added_tokens_decoder()
        # Such files write a byte as a visible character: itself if it is one in Latin-1, else one from U+0100 on.
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in visible]
        byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        tokens = {bytes(byte[c] for c in t): i for t, i in vocabulary.get_vocab().items() if i not in special}
        self.lib = tiktoken.Encoding("texts", pat_str=WORDS, mergeable_ranks=tokens, special_tokens={})
        self.ends = np.zeros(vocabulary.get_vocab_size(), bool)
        self.starts = np.zeros_like(self.ends)
        self.breaks = np.zeros_like(self.ends)
        for token, i in tokens.items():
            self.ends[i] = token.rstrip(b"\"')]").endswith((b".", b"!", b"?"))
            self.starts[i] = token[:1] == b" "
            self.breaks[i] = b"\n" in token

    def ids(self, text: str | None) -> np.ndarray:
        return self.lib.encode_to_numpy(text or "", disallowed_special=()).astype("<u4")


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> Encoder:
    return Encoder(tokenizer_file)


def allowed_cuts(ids: np.ndarray, first: np.ndarray, lib: Encoder, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the stream may be cut, from 0 to its end, and the penalty of each cut.

    ``first`` holds where each text starts.  Long sentences may be cut at regular
    distances.  Any place is allowed in the last window, so that the stream ends
    with little padding.
    """
    penalty = np.full(len(ids) + 1, np.inf)
    penalty[1:-1][lib.breaks[ids[:-1]] | lib.ends[ids[:-1]] & lib.starts[ids[1:]]] = AFTER_SENTENCE
    penalty[first] = penalty[-1] = 0
    at = np.flatnonzero(penalty < np.inf)
    for i in np.flatnonzero(np.diff(at) > LONG_SENTENCE):
        penalty[at[i] + STEP : at[i + 1] : STEP] = ELSEWHERE
    tail = penalty[-window:]
    tail[tail == np.inf] = ELSEWHERE
    at = np.flatnonzero(penalty < np.inf)
    return at, penalty[at]


def chosen_cuts(at: np.ndarray, penalty: np.ndarray, window: int) -> np.ndarray:
    """The cheapest of the allowed cuts ``at`` that leave no more than ``window`` tokens between two.

    A sequence is padded to the window, unless its length is a power of two.
    """
    pairs = []
    for size in 2 ** np.arange((window - 1).bit_length()):
        earlier = np.searchsorted(at, at - size)
        later = np.flatnonzero(at[earlier] == at - size)
        pairs.append(np.stack([later, earlier[later]], 1))
    pairs = np.concatenate(pairs)
    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")].tolist() + [[len(at), 0]]
    places, costs = at.tolist(), penalty.tolist()
    best, came, queue, pair = [0.0], [0], deque([(0.0, 0)]), 0
    for j in range(1, len(places)):
        here = places[j]
        while places[queue[0][1]] < here - window:
            queue.popleft()
        cost, start = queue[0]
        cost += window - here
        while pairs[pair][0] == j:
            i = pairs[pair][1]
            pair += 1
            if best[i] + SHORT < cost:
                cost, start = best[i] + SHORT, i
        cost += costs[j]
        best.append(cost)
        came.append(start)
        while queue and queue[-1][0] >= cost + here:
            queue.pop()
        queue.append((cost + here, j))
    cuts = [len(places) - 1]
    while cuts[-1]:
        cuts.append(came[cuts[-1]])
    return at[cuts[::-1]]


def packed_block(keys: list, ids: list[np.ndarray], lib: Encoder, window: int, sequences: int) -> tuple[dict[str, pa.Array], int]:
    """The pieces of some texts, by column, and the number of their sequences; these are numbered from ``sequences`` on."""
    sizes = np.array([len(i) for i in ids])
    first = np.cumsum(sizes) - sizes
    stream = np.concatenate(ids)
    cuts = chosen_cuts(*allowed_cuts(stream, first, lib, window), window)
    bounds = np.union1d(cuts, first)
    starts, ends = bounds[bounds < len(stream)], bounds[1:]
    text = np.searchsorted(first, starts, "right") - 1
    sequence = np.searchsorted(cuts, starts, "right") - 1
    data = [None, pa.py_buffer((bounds * 4).astype("<i8").tobytes()), pa.py_buffer(stream.tobytes())]
    columns = {
        "doc_id": pa.array(keys).take(pa.array(text)),
        "start": pa.array(starts - first[text]),
        "length": pa.array(ends - starts),
        "doc_tokens": pa.array(sizes[text]),
        "sequence_id": pa.array(sequence + sequences),
        "offset": pa.array(starts - cuts[sequence]),
        "ids": pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), data).cast(pa.binary()),
    }
    return columns, len(cuts) - 1


def packed(docs: DataFrame, tokenizer_file: str, window: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack the texts of ``docs`` (``doc_id``, ``text``) into sequences of at most ``window`` tokens.

    Each text is followed by ``end_id``; a null or empty one is that token alone.
    Returns a row per piece of a text: ``doc_id``, ``start`` and ``length`` within
    the text's tokens, ``doc_tokens`` (all of them), ``sequence_id``, ``offset``
    within the sequence, and ``ids``, its tokens as little-endian 32-bit numbers.
    The offsets of a sequence have no gaps.  Repeated rows and rows with a null
    id are packed one by one; other columns are not returned.

    Every partition packs its own rows in their order, so nothing is shuffled.
    Sequences are numbered by partition: the same partitions give the same numbers.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lib, end = encoder(tokenizer_file), np.array([end_id], "<u4")
        made = TaskContext.get().partitionId() << 40
        keys, ids, size, kind = [], [], 0, None

        def block() -> pa.RecordBatch:
            nonlocal made, keys, ids, size
            columns, count = packed_block(keys, ids, lib, window, made)
            made, keys, ids, size = made + count, [], [], 0
            columns["doc_id"] = columns["doc_id"].cast(kind)
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            kind = batch.column(0).type
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(np.concatenate([lib.ids(text.as_py()), end]))
                keys.append(key)
                size += len(ids[-1])
                if size >= BLOCK:
                    yield block()
        if keys:
            yield block()

    return docs.select("doc_id", "text").mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 1024 tokens, each with a checksum of its tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packed(read_table(spark, base_dir, "documents"), path)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
