"""Spelling variants against all pairs of words; the words are made up."""

import random
from collections import Counter

from vereda.llm import spelling


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain(counts):
    found = {}
    for w, n in counts.items():
        others = [v for v in counts if near(w, v)]
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        found[w] = (n, len(others), best if best and counts[best] >= 2 * n else None)
    result = []
    for w, (n, count, form) in found.items():
        root = w
        while found[root][2]:
            root = found[root][2]
        result.append((w, form, root, n, count, form and counts[form]))
    return sorted(result)


def test_variants_equal_all_pairs(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("aabé", k=rng.randint(4, 8))) for _ in range(700)]
    rows = [w for w in words for _ in range(rng.choice([1, 2, 3, 4, 9, 30, 100]))] + ["chain"] * 3 + ["chais"] * 6 + ["chaisx"] * 13 + ["haisx"] * 40
    df = spark.createDataFrame([(w, 1) for w in rows] + [(None, None)] * 5, "word string, n int")
    counts = {w: n for w, n in Counter(rows).items() if len(w) >= 5 and n >= 3}
    got = spelling.spelling_variants(df)
    assert sorted(map(tuple, got.collect())) == plain(counts)
    assert got.where("word = 'chain'").first().root == "haisx"
    assert spelling.spelling_variants(df.where("false")).collect() == []


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Été ÉTÉ-x2y"), (None, "b"), (3, None), (4, "")], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.word) for r in spelling.text_words(docs).collect())
    assert got == sorted([("1", "Été"), ("1", "ÉtÉ"), ("1", "x"), ("1", "y"), ("None", "b")])
