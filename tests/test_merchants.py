"""Spelling clusters, the mart reconciliation and column dependencies, against brute force."""

import re
import unicodedata
from collections import Counter
from itertools import combinations

import pytest

from vereda.operators.components import components
from vereda.plans import merchants

from .helpers import duck, same_rows


def plain_clusters(counts):
    """The expected rows, by comparing names with all strings one edit away."""
    def key(name):
        return " ".join("".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c)[0] != "M").lower().split())

    keys = {n: key(n) for n in counts if n and key(n)}
    known, group = set(keys.values()), {}
    letters = set("".join(known))
    def near(k):
        cuts = [(k[:i], k[i:]) for i in range(len(k) + 1)]
        made = {a + b[1:] for a, b in cuts} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts for c in letters}
        made |= {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
        return {m for m in made & known if re.sub("[^0-9]", "", m) == re.sub("[^0-9]", "", k)}
    for k in known:
        todo = [k]
        while todo:
            x = todo.pop()
            if x not in group:
                group[x] = k
                todo += near(x)
    rows = []
    for n, k in keys.items():
        names = [m for m in keys if group[keys[m]] == group[k]]
        rows.append((n, min(names, key=lambda m: (-counts[m], m)), counts[n], len(names), sum(counts[m] for m in names)))
    return rows


def test_clusters_equal_brute_force(spark):
    # Names made up for the test.
    names = ["Padaria Sol"] * 5 + ["padaria  sol ", "PADÁRIA SOL", "Padria Sol", "Pdaria Sol", "Paadria Sol", "Padaria So1", "Padaria Sol 1", "Padaria Sol 2", "Padaria Sol 11",
             "Padaria Sul", "Padaria Sul", "", " ", None, "a", "ab", "ba", "abc", "xyzt", "xyz", "wxyz", "x" * 300, "x" * 299 + "y"]
    counts = Counter(names)
    df = spark.createDataFrame(list(counts.items()), "merchant_name string, name_rows long")
    same_rows([tuple(r) for r in merchants.spelling_clusters(df).collect()], plain_clusters(counts))


def test_clusters_of_all_names_equal_brute_force(spark, sf001):
    counts = dict(duck(sf001).sql("SELECT merchant_name, count(*) FROM bank_transactions WHERE length(merchant_name) < 100 GROUP BY 1").fetchall())
    counts = dict(sorted((n, c) for n, c in counts.items() if n)[:700])
    df = spark.createDataFrame(list(counts.items()), "merchant_name string, name_rows long")
    same_rows([tuple(r) for r in merchants.spelling_clusters(df).collect()], plain_clusters(counts))


def test_components_of_a_long_chain(spark):
    links = [(f"{i:03}", f"{i + 1:03}") for i in range(60) if i != 40] + [("zz", "zy")]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a string, b string")).collect()))
    assert {got[f"{i:03}"] for i in range(41)} == {"000"} and {got[f"{i:03}"] for i in range(41, 61)} == {"041"} and got["zz"] == "zy"


def test_reconciliation_equals_reference_sql_and_adds_up(spark, sf001):
    rows = merchants.mart_profile_reconciliation(spark, sf001).collect()
    same_rows([tuple(r) for r in rows], duck(sf001).sql(merchants.MART_PROFILE_RECONCILIATION_SQL).fetchall())
    assert all(r.reviewed_rows == r.all_rows - r.unreviewed + r.no_account for r in rows)


def plain_dependencies(rows, names, tolerated=0.01):
    found = []
    for size in range(1, len(names)):
        for held in combinations(sorted(names), size):
            for name in set(names) - set(held):
                if any(n == name and set(h) <= set(held) for h, n, _ in found):
                    continue
                groups = {}
                for r in rows:
                    groups.setdefault(tuple(repr(r[names.index(h)]) for h in held), Counter())[repr(r[names.index(name)])] += 1
                broken = sum(c.total() - max(c.values()) for c in groups.values())
                if broken <= tolerated * len(rows):
                    found.append((held, name, broken))
    return sorted((",".join(h), n, b, b / len(rows)) for h, n, b in found)
