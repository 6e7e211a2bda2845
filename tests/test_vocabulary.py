"""Words and topics of reviews; the review texts are made up for the tests."""

import random
import unicodedata
from collections import Counter, defaultdict

import regex

from vereda.operators import term_scan

from .helpers import duck


def planted(seed):
    """Complaints about three things, with some words in common."""
    rng = random.Random(seed)
    things = {"delivery": "entrega atraso demora transportadora prazo", "price": "preço caro cobrança taxa valor", "staff": "atendente grosseiro fila caixa gerente"}
    rows = []
    for i in range(600):
        thing = rng.choice(list(things))
        text = rng.sample(things[thing].split(), 3) + rng.sample("loja produto ontem sempre".split(), 2)
        rows.append((f"R{i}", f"T{i}", " ".join(["Ruim:", *text]), thing))
    return rows


def test_ten_thousand_terms_equal_a_naive_search(spark, monkeypatch):
    monkeypatch.setattr(term_scan, "BLOCK_TERMS", 4000)
    rng = random.Random(4)
    terms = sorted({"".join(rng.choices("abcé ", k=rng.randint(1, 8))) for _ in range(40_000)})[:10_000]
    texts = ["", None, "aaaa", *("".join(rng.choices("abcé ", k=60)) for _ in range(40))]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = {(r.id, r.term): list(r.starts) for r in term_scan.hits_by_term(df, "text", spark.createDataFrame([(t,) for t in terms], "term string")).collect()}
    want = {(i, t): [at for at in range(len(text)) if text.startswith(t, at)] for i, text in enumerate(texts) if text for t in terms if t in text}
    assert len(terms) == 10_000 and got == want


def test_hits_stay_with_their_text_across_slices(spark):
    texts = spark.range(2 * term_scan.SLICE_TEXTS + 50, numPartitions=1).selectExpr("id", "if(id % 5 = 0, NULL, concat('a', id, 'a')) AS text")
    rows = term_scan.with_hits(texts, "text", ["a", "77"]).collect()
    assert len(rows) == 2 * term_scan.SLICE_TEXTS + 50
    for r in rows:
        text = r.text or ""
        want = {t: [i for i in range(len(text)) if text.startswith(t, i)] for t in ("a", "77") if t in text}
        assert {h.term: h.starts for h in r.hits} == want
