"""Packing against the tokenizers library and against all ways to cut a short stream; the texts are made up."""

import os
import random
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from vereda.llm import packing

DDL = "doc_id long, text string, ids string, offset int"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def texts():
    rng = random.Random(5)
    prose = lambda n: " ".join("".join(rng.choices("abcdeé", k=rng.randint(1, 6))) + rng.choice([""] * 9 + [".", ".\n"]) for _ in range(n))
    odd = [None, "", " \t\n ", "日本語のテキスト。 次", "x" * 3000, "tail \x00   ² end  ", "<|endoftext|> is text", "12 345's\r\n\n  it's"]
    return [*odd, prose(9000), *(prose(rng.randint(1, 700)) for _ in range(150))]


def test_every_id_lies_in_one_piece_and_sequences_have_no_gaps(spark, path):
    rows = [(i, t, "x", 7) for i, t in enumerate(texts())] + [(3, "twice", None, None), (3, "twice", None, None), (None, "no id", None, None)]
    found = packing.packed(spark.createDataFrame(rows, DDL).repartition(3), path).collect()
    lib = Tokenizer.from_file(path)
    lib.encode_special_tokens = True
    texts_of, sequences = {}, {}
    for r in found:
        texts_of.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
        assert len(r.ids) == 4 * r.length > 0
    for i, text, *_ in rows[:-3]:
        if i == 3:
            continue
        pieces = sorted(texts_of[i], key=lambda r: r.start)
        want = lib.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(bytes(p.ids) for p in pieces), "<u4").tolist() == want
        assert [p.start for p in pieces] == np.cumsum([0, *(p.length for p in pieces)])[:-1].tolist()
        assert {p.doc_tokens for p in pieces} == {len(want)}
    assert sum(r.start == 0 for r in found) == len(rows)
    used = padding = 0
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [p.offset for p in pieces] == np.cumsum([0, *(p.length for p in pieces)])[:-1].tolist()
        size = sum(p.length for p in pieces)
        assert size <= 1024
        used += size
        padding += 0 if size & (size - 1) == 0 else 1024 - size
    assert padding < 0.02 * used


def test_no_rows_give_no_pieces(spark, path):
    assert packing.packed(spark.createDataFrame([], DDL), path).collect() == []


def cost(cuts, penalties, window):
    total = 0
    for a, b in zip(cuts, cuts[1:]):
        if b - a > window:
            return float("inf")
        short = b - a < window and (b - a) & (b - a - 1) == 0
        total += min(window - (b - a), packing.SHORT if short else window) + penalties[b]
    return total


def test_cuts_are_the_cheapest_of_all():
    rng = random.Random(2)
    for _ in range(60):
        at = [0, *sorted(rng.sample(range(1, 150), 9)), 150]
        penalties = {a: rng.choice([0, 4, 32]) for a in at}
        if max(np.diff(at)) > 64:
            continue
        cuts = packing.chosen_cuts(np.array(at), np.array([float(penalties[a]) for a in at]), 64).tolist()
        ways = ([0, *some, 150] for n in range(10) for some in combinations(at[1:-1], n))
        assert cost(cuts, penalties, 64) == min(cost(w, penalties, 64) for w in ways)
