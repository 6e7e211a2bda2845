"""Token counts of texts by the best unigram segmentation of their words.

The different words of a batch are walked in sorted order, as the paths of a
trie: what was computed for a prefix serves every word that begins with it.
"""

from __future__ import annotations

import math
import os
import re
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vereda.llm.texts import WORD
from vereda.sources.tables import read_table

WORDS = re.compile(WORD)
#: The score of a character that is no piece.
UNSEEN = -20.0
#: Counted words that are kept for the texts after them.
REMEMBERED = 300_000


@lru_cache(maxsize=2)
def scores(path: str) -> dict[str, float]:
    """The pieces of a model, each scored by its place in the vocabulary, as word frequencies fall with rank."""
    lib = sentencepiece.SentencePieceProcessor(model_file=path)
    return {lib.id_to_piece(i): -math.log(i + 2) for i in range(lib.vocab_size()) if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i))}


def counts(words: set[str], pieces: dict[str, float]) -> dict[str, int]:
    """For each word the number of pieces in its best segmentation, the fewest of equally good ones."""
    longest = max(map(len, pieces))
    found, last, best = {}, "", [(0.0, 0)]
    for word in sorted(words):
        path = "▁" + word
        shared = len(os.path.commonprefix([last, path]))
        del best[shared + 1 :]
        for end in range(shared + 1, len(path) + 1):
            ways = [(best[end - 1][0] + UNSEEN, best[end - 1][1] - 1)]
            for start in range(max(0, end - longest), end):
                if (score := pieces.get(path[start:end])) is not None:
                    ways.append((best[start][0] + score, best[start][1] - 1))
            best.append(max(ways))
        found[word], last = -best[-1][1], path
    return found


def with_token_counts(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``n_tokens`` to the rows of ``docs``, replacing a column of that name; 0 for null and empty texts."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        pieces, known, sums = scores(model_file), {}, []
        for at in range(0, len(texts), 500):
            rows = [WORDS.findall(t or "") for t in texts[at : at + 500].to_pylist()]
            if len(known) > REMEMBERED:
                known = {}
            known |= counts({w for row in rows for w in row}.difference(known), pieces)
            sums += [sum(map(known.__getitem__, row)) for row in rows]
        return pa.array(sums, pa.int64())

    return docs.withColumn("n_tokens", count("text"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its number of tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return with_token_counts(read_table(spark, base_dir, "documents").select("doc_id", "text"), path).select("doc_id", "n_tokens")
