"""Quality rules for texts, applied as a cascade whose order is measured.

A few counts are taken from every text.  The rules that need more than these run
one after another, and a text that one rule rejects never reaches the next.  The
order follows a sample: rules that reject much for their cost come first.  The
verdict is the same in any order.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vereda.llm.texts import WORD, once, stored, words
from vereda.sources.tables import read_table

WINDOW = 8
SAMPLE_ROWS = 4000

#: Too short, or three of ten words repeat passages of the same text.
BASE_RULE = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"
#: A text fails a rule if the condition holds.
RULES = {
    # more than three symbols for ten words
    "symbols": "10 * n_symbols > 3 * n_words",
    # words are unusually short or long
    "word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    # most lines repeat earlier ones
    "repeated_lines": r"2 * n_dup_lines > size(split(text, '\\n'))",
    # most letters are capitals
    "capitals": r"2 * length(regexp_replace(text, '\\P{Lu}+', '')) > length(regexp_replace(text, '\\P{L}+', ''))",
    # less than half of the characters in words are letters
    "letters": r"2 * length(regexp_replace(text, '\\P{L}+', '')) < word_chars",
}


def measured(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules use to the rows of ``docs``.

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``, characters
    of ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier
    line; ``n_repeat_words``, words in windows of eight words that the text
    holds twice or more.  A null text counts as empty; input columns with these
    names are replaced.

    Most texts repeat no window.  Only where distinct windows are fewer than
    windows are these sorted, so that equal ones become neighbours; their places
    in order then tell how many words they cover.
    """
    text = F.coalesce("row.text", F.lit(""))
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    rows = once(rows, lines=lines, words=words(F.col("row.text")))
    rows = once(rows, hashes=F.transform("words", lambda w: F.xxhash64(w)))
    window = lambda i: F.xxhash64(*(F.get("hashes", i + k) for k in range(WINDOW)))
    starts = F.sequence(F.lit(0), F.size("hashes") - WINDOW)
    rows = once(rows, windows=F.when(F.size("hashes") >= WINDOW, F.transform(starts, window)))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    rows = once(rows, ranked=F.when(repeats, F.sort_array(placed)))
    same = lambda p, k: F.coalesce(F.get("ranked", k)["hash"] == p["hash"], F.lit(False))
    twins = F.filter("ranked", lambda p, k: same(p, k - 1) | same(p, k + 1))
    rows = once(rows, places=F.sort_array(F.transform(twins, lambda p: p["at"])))
    cover = F.transform("places", lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get("places", k + 1) - p, F.lit(WINDOW))))
    made = {
        "n_words": F.size("words"),
        "word_chars": F.char_length(F.array_join("words", "")),
        "n_symbols": F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.coalesce(F.aggregate(cover, F.lit(0), lambda a, b: a + b), F.lit(0)),
    }
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in made]
    rows = once(rows, **{n: c.cast("long") for n, c in made.items()})
    return rows.select(*kept, *made)


def cascade_order(docs: DataFrame, rules: dict[str, str], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """The rules' names by rejected rows per second, most first, measured on about ``sample_rows`` documents."""
    part = min(1.0, sample_rows / max(1, docs.count()))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(part * (1 << 20)) + 1
    sample = stored(measured(docs.where(drawn)).where(f"NOT ({BASE_RULE})"), "quality-sample")

    def run(condition: str) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.select(F.count_if(F.expr(condition))).first()[0]
        return time.perf_counter() - began, rejected

    run("length(text) < 0")
    idle = run("length(text) < 0")[0]
    seen = {name: run(condition) for name, condition in rules.items()}
    return sorted(rules, key=lambda name: (-seen[name][1] / max(seen[name][0] - idle, 1e-3), name))


def judged(docs: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """Add the counts of ``measured``, ``base_failed`` and ``kept`` to the rows of ``docs``.

    A text that fails the base rule is not kept and meets no other rule.  Empty
    and null texts have no words, so they fail it.  Repeated rows and null ids
    are judged like any other row.
    """
    rules = RULES if rules is None else rules
    order = cascade_order(docs, rules)
    failed = F.coalesce(*(F.when(F.expr(rules[name]), F.lit(name)) for name in order), F.lit(None).cast("string"))
    rows = measured(docs).withColumn("base_failed", F.expr(BASE_RULE))
    return rows.withColumn("kept", F.when(F.col("base_failed"), F.lit(False)).otherwise(failed.isNull()))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the counts behind the quality rules, and whether it is kept."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return judged(docs).drop("text")
