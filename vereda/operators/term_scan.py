"""Finding many terms in many texts at once.

An Aho-Corasick automaton walks each text once and meets every term, however
many there are.  Large vocabularies are scanned in blocks, so that no automaton
outgrows a worker.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Terms that one automaton holds.
BLOCK_TERMS = 200_000
#: Texts whose hits are held as Python objects at a time; these take many times the room of an Arrow array.
SLICE_TEXTS = 200
HITS = pa.list_(pa.struct([("term", pa.string()), ("starts", pa.list_(pa.int32()))]))


def with_hits(texts: DataFrame, column: str, terms: list[str]) -> DataFrame:
    """Add ``hits``: each of ``terms`` that the text holds as a substring, with the places (from 0) where it starts.

    Hits may overlap and lie inside longer words.  A null text has none; an empty
    term is never found.
    """
    held = texts.sparkSession.sparkContext.broadcast([t for t in terms if t])

    @F.arrow_udf("array<struct<term:string,starts:array<int>>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in held.value:
            automaton.add_word(term, term)
        if held.value:
            automaton.make_automaton()

        def hits(texts: pa.Array) -> pa.Array:
            rows = []
            for text in texts.to_pylist():
                found: dict[str, list[int]] = {}
                for end, term in automaton.iter(text) if text and held.value else ():
                    found.setdefault(term, []).append(end + 1 - len(term))
                rows.append(found.items())
            return pa.array([[{"term": t, "starts": s} for t, s in row] for row in rows], HITS)

        for batch in batches:
            slices = [hits(batch.slice(at, SLICE_TEXTS)) for at in range(0, len(batch), SLICE_TEXTS)]
            yield pa.concat_arrays(slices or [pa.array([], HITS)])

    return texts.withColumn("hits", find(column))


def hits_by_term(texts: DataFrame, column: str, terms: DataFrame) -> DataFrame:
    """A row for each text and each of its terms: the columns of ``texts`` with ``term`` and ``starts``.

    ``terms`` has one column, ``term``, of different terms.  Only one block of them
    is on the driver at a time.
    """
    blocks = -(-terms.count() // BLOCK_TERMS)
    found = None
    for block in range(max(1, blocks)):
        some = terms.where(F.pmod(F.xxhash64("term"), F.lit(max(1, blocks))) == block).toArrow()["term"].to_pylist()
        rows = with_hits(texts, column, some).select("*", F.inline("hits")).drop("hits")
        found = rows if found is None else found.unionByName(rows)
    return found
