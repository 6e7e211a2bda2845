"""SentencePiece encoding and decoding for vocabularies whose pieces are merged.

Encoding starts from characters.  An agenda holds the pairs of neighbours that
form a piece; the pair with the best score, the leftmost of equals, is merged
first, and its new neighbours join the agenda, until none is left.  A space only
ever begins a piece and a line feed stands alone, so texts are cut there, and
each different chunk is encoded once: short ones in lockstep, as rows of a
matrix, longer ones with a heap.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vereda.sources.tables import read_table

SPACE = "▁"
CHUNK = re.compile("\n| *[^ \n]+| +")
#: Characters of a text that are cut into chunks at a time.
PORTION = 1 << 18
#: Characters of texts whose chunks are learned together.
GROUP = 1 << 20
#: Longer chunks have an agenda of their own.
SHORT = 32
#: Encoded chunks that a worker remembers.
REMEMBERED = 300_000
#: One of so many texts of each Arrow batch is also encoded by the library.
CHECKED = 32

NONE, END = np.float32(np.inf), 1 << 24


class Encoder:
    """Encodes and decodes texts with the model in a file."""

    def __init__(self, path: str):
        self.library = lib = sentencepiece.SentencePieceProcessor(model_file=path)
        special = lambda i: lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i)
        self.ids = {lib.id_to_piece(i): i for i in range(lib.vocab_size()) if not special(i)}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        pairs = []
        for piece, i in self.ids.items():
            if "\n" in piece[1:] or piece.lstrip(SPACE).count(SPACE) or (len(piece) > 1 and piece[0] == "\n"):
                raise ValueError(f"the model has a piece that goes across words: {piece!r}")
            for k in range(1, len(piece)):
                if piece[:k] in self.ids and piece[k:] in self.ids:
                    pairs.append((self.ids[piece[:k]] << 32 | self.ids[piece[k:]], -lib.get_score(i), i))
        pairs.sort()
        self.keys = np.array([k for k, _, _ in pairs] + [1 << 62], np.int64)
        self.costs = np.array([c for _, c, _ in pairs] + [NONE], np.float32)
        self.merged = np.array([i for _, _, i in pairs] + [0], np.int32)
        self.merges = {k: (c, i) for k, c, i in pairs}
        # a character that is no piece is kept as a negative number
        self.letters = -np.arange(0x110000, dtype=np.int32) - 1
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = i
        self.known: dict[str, tuple[int, ...]] = {}

    def portions(self, text: str) -> Iterator[list[str]]:
        """The chunks of a text, some at a time."""
        text = " " + text.replace(SPACE, " ") if text else ""
        at = 0
        while at < len(text):
            # a portion ends where a chunk does: before a space that follows another character
            end = at + PORTION
            while end < len(text) and not (text[end] == " " and text[end - 1] != " "):
                end += 1
            yield CHUNK.findall(text, at, end)
            at = end

    def encode(self, text: str) -> list[int]:
        """The ids of a text; none for an empty one."""
        found: list[int] = []
        for chunks in self.portions(text):
            try:
                ids = list(chain.from_iterable(map(self.known.__getitem__, chunks)))
            except KeyError:
                self.learn(chunks)
                ids = list(chain.from_iterable(map(self.known.__getitem__, chunks)))
            found += ids
        return found

    def encode_all(self, texts: list[str]) -> Iterator[list[int]]:
        """The ids of each text; the chunks of short texts are learned together."""
        at = 0
        while at < len(texts):
            end, size = at + 1, len(texts[at])
            while end < len(texts) and size + len(texts[end]) <= GROUP:
                size += len(texts[end])
                end += 1
            if size <= GROUP:
                cut = [list(chain.from_iterable(self.portions(text))) for text in texts[at:end]]
                self.learn(list(chain.from_iterable(cut)))
                yield from (list(chain.from_iterable(map(self.known.__getitem__, chunks))) for chunks in cut)
            else:
                yield self.encode(texts[at])
            at = end

    def learn(self, chunks: list[str]) -> None:
        """Make sure that all these chunks are known."""
        new = set(chunks).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = set(chunks)
        for top in (8, 16, SHORT):
            if some := [c for c in new if top // 2 * (top > 8) < len(c) <= top]:
                self.known.update(zip(some, self.lockstep(some, top)))
        for chunk in new:
            if len(chunk) > SHORT:
                self.known[chunk] = self.spelled(self.agenda(self.letters[[ord(c) for c in chunk.replace(" ", SPACE)]].tolist()))

    def spelled(self, symbols) -> tuple[int, ...]:
        """Ids for merged symbols: characters that are no piece become their bytes."""
        if min(symbols) >= 0:
            return tuple(symbols)
        return tuple(chain.from_iterable([s] if s >= 0 else [self.bytes[b] for b in chr(-s - 1).encode()] for s in symbols))

    def agenda(self, symbols: list[int]) -> list[int]:
        """Merge one chunk with a heap of its pairs."""
        before, after = list(range(-1, len(symbols) - 1)), [*range(1, len(symbols)), -1]
        heap: list[tuple[float, int, int, int, int]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right >= 0 and (hit := self.merges.get(symbols[left] << 32 | symbols[right])) and symbols[left] >= 0:
                heapq.heappush(heap, (hit[0], left, symbols[left], symbols[right], hit[1]))

        for i in range(len(symbols) - 1):
            offer(i, i + 1)
        gone = 1 << 40
        while heap:
            _, left, a, b, piece = heapq.heappop(heap)
            right = after[left]
            if symbols[left] != a or right < 0 or symbols[right] != b:
                continue  # one of the two was merged meanwhile
            symbols[left], symbols[right], after[left] = piece, gone, after[right]
            if after[left] >= 0:
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [s for s in symbols if s != gone]

    def lockstep(self, chunks: list[str], width: int) -> list[tuple[int, ...]]:
        """Merge many short chunks at once: in each round, every chunk merges the best pair of its own agenda."""
        lengths = np.fromiter(map(len, chunks), np.int64, len(chunks))
        codes = np.array(chunks, f"<U{width}").view(np.uint32).reshape(len(chunks), width)
        symbols = self.letters[np.where(codes == 32, ord(SPACE), codes)]
        place = np.arange(width)
        symbols[place >= lengths[:, None]] = END
        cost, merged = self.pairs(symbols[:, :-1], symbols[:, 1:])
        done, rows = np.full_like(symbols, END), np.arange(len(chunks))
        while len(rows):
            # with one symbol left there is no pair
            best = cost.argmin(axis=1) if cost.shape[1] else np.zeros(len(rows), np.int64)
            line = np.arange(len(rows))
            more = cost[line, best] < NONE if cost.shape[1] else np.zeros(len(rows), bool)
            if not more.all():
                done[rows[~more], : symbols.shape[1]] = symbols[~more]
                rows, symbols, cost, merged, best = rows[more], symbols[more], cost[more], merged[more], best[more]
                line = np.arange(len(rows))
                if not len(rows):
                    break
            symbols[line, best] = merged[line, best]
            # close the gap that the right one of the pair leaves; every row is one symbol shorter then
            behind = place[: symbols.shape[1] - 1] > best[:, None]
            symbols = np.where(behind, symbols[:, 1:], symbols[:, :-1])
            cost, merged = (np.where(behind[:, :-1], each[:, 1:], each[:, :-1]) for each in (cost, merged))
            if last := cost.shape[1]:
                for left in (np.maximum(best - 1, 0), np.minimum(best, last - 1)):
                    cost[line, left], merged[line, left] = self.pairs(symbols[line, left], symbols[line, left + 1])
        sizes, plain = (done < END).sum(axis=1).tolist(), (done.min(axis=1) >= 0).tolist()
        return [tuple(row[:n]) if p else self.spelled(row[:n]) for row, n, p in zip(done.tolist(), sizes, plain)]

    def pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cost of merging each pair, infinite where it forms no piece, and the piece."""
        key = np.where((left >= 0) & (right >= 0), left.astype(np.int64) << 32 | right, -1)
        at = np.searchsorted(self.keys, key)
        hit = self.keys[at] == key
        return np.where(hit, self.costs[at], NONE), self.merged[at]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each worker and model."""
    return Encoder(path)


def with_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``ids`` and ``decoded``, the text that the ids stand for, to the rows of ``docs``.

    ``model_file`` must be readable on every worker.  A null text counts as
    empty: no ids, and an empty decoded text.  No begin or end ids are added.
    Input columns with these names are replaced.  In each Arrow batch some texts
    are also encoded by the library; a difference fails the job.
    """

    @F.arrow_udf("struct<ids array<int>, decoded string>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = encoder(model_file)
        for texts in batches:
            yield encoded(own, texts)
        # the worker lives on
        own.known.clear()

    def encoded(own: Encoder, texts: pa.Array) -> pa.Array:
        found, decoded = [], []
        texts = [text or "" for text in texts.to_pylist()]
        for n, (text, ids) in enumerate(zip(texts, own.encode_all(texts))):
            if n % CHECKED == 0 and ids != own.library.encode(text):
                raise ValueError(f"ids differ from the library's for a text that begins with {text[:80]!r}")
            decoded.append(own.library.decode(ids))
            found.append(np.array(ids, np.int32))
        ends = np.cumsum([0, *map(len, found)])
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*found, np.empty(0, np.int32)])))
        return pa.StructArray.from_arrays([ids, pa.array(decoded, pa.string())], ["ids", "decoded"])

    rows = docs.select(F.struct(*docs.columns).alias("row"), encode("text").alias("made"))
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("ids", "decoded")]
    return rows.select(*kept, "made.ids", "made.decoded")


def document_pieces(spark: SparkSession, base_dir: str, model_file: str | None = None) -> DataFrame:
    """Per document: the number of its SentencePiece ids, and digests of the ids and of the text decoded from them."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_digests(with_pieces(read_table(spark, base_dir, "documents").select("doc_id", "text"), path))


def piece_digests(rows: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens`` and digests of ``ids`` and ``decoded``."""
    return rows.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
