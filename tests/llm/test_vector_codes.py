"""Vector codes against a plain version of the method that holds all vectors; the vectors are made up."""

import math
import random

import numpy as np
import pytest

from vereda.llm import vector_codes

DDL = "vec_id long, embedding array<float>, label int, code int"


def plain(rows, parts=8, entries=16, rounds=6):
    """The codebooks, and the code and error of each vector."""
    whole = {i: [math.floor(4096 * x) for x in v] for i, v in rows}
    width = len(rows[0][1]) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    near = lambda part, book: min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for v in cut.values():
                members[near(v[p], book)[1]].append(v[p])
            books[p] = [[sum(c) // len(m) for c in zip(*m)] if m else e for e, m in zip(book, members)]
    found = {i: [near(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return books, {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}


def vectors(count, seed=3):
    rng = random.Random(seed)
    some = [[rng.gauss(0, 0.2) for _ in range(16)] for _ in range(count)]
    return [[float(np.float32(x)) for x in (some[0] if i % 3 == 0 else v)] for i, v in enumerate(some)]


@pytest.mark.parametrize("count", [5, 400])
def test_codes_equal_the_plain_version(spark, count):
    rows = [(i * 7 % 1009, v) for i, v in enumerate(vectors(count))]
    bad = [(2000, None, 1, None), (2001, [float("nan")] * 16, 1, None), (2002, [float("inf")] * 16, 1, None), (2003, [None] * 16, None, None)]
    df = spark.createDataFrame([(i, v, i % 2, 9) for i, v in rows] + bad, DDL).repartition(5)
    codebooks = vector_codes.learned_codebooks(df, "vec_id", "embedding")
    books, codes = plain(rows)
    assert codebooks.tolist() == books
    got = {r.vec_id: (r.code, r.error) for r in vector_codes.with_codes(df, "embedding", codebooks).collect()}
    assert got == codes | {b[0]: (None, None) for b in bad}


def test_repeated_rows_null_ids_and_no_rows(spark):
    some = vectors(3)
    df = spark.createDataFrame([(1, some[0], None, None), (1, some[0], None, None), (None, some[1], None, None)], DDL)
    codebooks = vector_codes.learned_codebooks(df, "vec_id", "embedding")
    rows = vector_codes.with_codes(df, "embedding", codebooks).collect()
    assert len(rows) == 3 and all(r.error == 0 for r in rows)
    none = df.where("false")
    assert vector_codes.with_codes(none, "embedding", vector_codes.learned_codebooks(none, "vec_id", "embedding")).collect() == []
