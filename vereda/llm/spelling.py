"""Grouping the spelling variants of words: each word is led to the frequent word that it differs from by one character.

All rotations of the words, each closed by an end mark, are sorted.  Moving a
character to the end of a rotation leaves the rest of the word as its prefix, so
words that differ in that character share the prefix, and so does the word that
lacks it.  One scan of these groups meets all words one edit apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vereda.llm.texts import lower_ascii, stored

#: A run of letters of the western European languages.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Closes a word before it is rotated; no word holds it.
END = "\x00"


def text_words(docs: DataFrame) -> DataFrame:
    """A row (``doc_id``, ``word``) for each run of letters in a text, with A-Z in lower case; none for a null text."""
    runs = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def rotations(words: DataFrame) -> DataFrame:
    """All rotations of the words (``word``, ``n``), as ``rest`` and the character ``lacks`` after it.

    ``lacks`` is empty where the rotation is taken whole, and ``once`` is false
    where the same rest comes of the character before, as in "aab" without an "a".
    """
    word, at = F.col("word"), F.col("at")
    size = F.char_length(word)
    every = words.withColumn("at", F.explode(F.sequence(F.lit(0), size)))
    after, before = F.substring(word, at + 1, size), F.substring(word, F.lit(1), at)
    whole = every.select("word", "n", F.concat(after, F.lit(END), before).alias("rest"), F.lit(False).alias("lacks"), F.lit(False).alias("once"))
    here, last = F.substring(word, at + 1, F.lit(1)), F.substring(word, at, F.lit(1))
    cut = every.where(at < size).select(
        "word",
        "n",
        F.concat(F.substring(word, at + 2, size), F.lit(END), before).alias("rest"),
        F.lit(True).alias("lacks"),
        ((at == 0) | (here != last)).alias("once"),
    )
    return whole.unionByName(cut)


def neighbours(words: DataFrame) -> DataFrame:
    """For each word (``word``, ``n``) with a word one edit away: their number ``n_near``, and the most frequent, ``near``.

    An edit inserts, deletes or replaces one character.  Of equally frequent words
    the first in code-point order counts.  ``near`` is a struct of ``n`` and ``word``.
    A group has at most one word for each character of the alphabet, and one more;
    it is scanned with its two most frequent words at hand, not paired.
    """
    group = Window.partitionBy("rest")
    ranked = group.orderBy(F.col("n").desc(), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    form = F.struct("n", "word")
    number = lambda c: F.sum(F.when(c, 1).otherwise(0)).over(group)
    found = rotations(words).select(
        "word",
        "lacks",
        "once",
        number(F.col("lacks")).alias("cut"),
        number(~F.col("lacks")).alias("whole"),
        number(F.col("once")).alias("cut_once"),
        F.first(form).over(ranked).alias("first"),
        F.nth_value(form, 2).over(ranked).alias("second"),
    )
    near = F.when(F.col("lacks"), F.col("cut") - 1 + F.when(F.col("once"), F.col("whole")).otherwise(0)).otherwise(F.col("cut_once"))
    other = F.when(F.col("first.word") == F.col("word"), F.col("second")).otherwise(F.col("first"))
    found = found.where("cut + whole > 1").select("word", near.alias("near"), F.struct((-other["n"]).alias("n"), other["word"].alias("word")).alias("form"))
    best = F.min("form")
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), F.struct((-best["n"]).alias("n"), best["word"].alias("word")).alias("near"))


def followed(forms: DataFrame) -> DataFrame:
    """For each word with a form (``word``, ``form``): the last word when forms are followed, as ``root``.

    Each turn joins every way with the way that goes on from its end, which
    doubles their length.
    """
    ways = stored(forms.select("word", F.col("form").alias("root")), "spelling-ways")
    while True:
        on = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(ways.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("on")), "spelling-ways")
        ways = longer.drop("on")
        if longer.where("on").isEmpty():
            return ways


def spelling_variants(words: DataFrame, min_chars: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Lead each different word of ``words`` (``word``, a row per occurrence) to the word that it is a variant of.

    Returns a row per word of at least ``min_chars`` characters and ``min_count``
    occurrences (``n``): ``form``, the most frequent of the words one edit away if
    it occurs at least ``ratio`` times as often, and how often (``form_n``), else
    null; ``root``, the last word when forms are followed from word to word, or the
    word itself; and ``n_near``, the number of words one edit away.  Null words and
    other columns are left out.
    """
    counts = words.where(F.char_length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n"))
    counts = stored(counts.where(F.col("n") >= min_count), "word-counts")
    found = counts.join(neighbours(counts), "word", "left")
    formed = F.col("near.n") >= ratio * F.col("n")
    found = stored(
        found.select(
            "word", "n", F.when(formed, F.col("near.word")).alias("form"), F.when(formed, F.col("near.n")).alias("form_n"), F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near")
        ),
        "spelling-forms",
    )
    roots = followed(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
