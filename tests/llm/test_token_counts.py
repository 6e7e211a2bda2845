"""Token counts against every way to cut a word."""

from itertools import product

from vereda.llm.token_counts import UNSEEN, counts


def test_counts_equal_the_best_of_all_segmentations():
    pieces = {"▁": -3.0, "▁a": -2.0, "a": -2.5, "b": -2.6, "ab": -2.7, "ba": -3.1, "aba": -4.0, "▁ab": -3.3}
    words = {"".join(w) for n in range(1, 6) for w in product("abc", repeat=n)}

    def best(word):
        ways = [(0.0, 0)] if not word else []
        for k in range(1, len(word) + 1):
            score = pieces.get(word[:k], UNSEEN if k == 1 else None)
            if score is not None:
                rest = best(word[k:])
                ways.append((score + rest[0], rest[1] - 1))
        return max((round(s, 9), n) for s, n in ways)

    assert counts(words, pieces) == {w: -best("▁" + w)[1] for w in words}
