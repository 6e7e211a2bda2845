"""Keyword sentiment labelers as native Spark column expressions.

Two labelers exist, one per pipeline profile:

* the lexicon labeler (all-transactions profile) lower-cases the text by
  Unicode rules and looks for substrings from a positive and a negative list;
  both lists hitting gives ``mixed``, neither gives ``neutral``;
* the rule labeler (reviewed-only profile) tries ordered rules, each a label
  with terms, folding only ASCII letters A-Z; the first rule that hits wins and
  nothing hitting gives the default ``mixed``.

Both are pure ``Column -> Column`` functions built from ``lower``,
``translate`` and ``contains`` so they stay inside whole-stage code
generation; no Python runs per row.  The vocabularies are plain data and can
be replaced by the caller.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

POSITIVE = "positive"
NEGATIVE = "negative"
NEUTRAL = "neutral"
MIXED = "mixed"
LABELS = (POSITIVE, NEGATIVE, NEUTRAL, MIXED)

# Lexicon labeler vocabulary: terms matched as substrings of the lower-cased text.
LEXICON_POSITIVE_TERMS = ("excelente", "bom", "ótimo", "adorei", "recomendo", "parabéns", "superou")
LEXICON_NEGATIVE_TERMS = ("horrível", "péssima", "danificado", "insatisfeito", "deixou a desejar", "ruim")

# Rule labeler vocabulary, in rule order (first hit wins), ASCII-case-insensitive substrings.
RULES = (
    (POSITIVE, ("ótimo", "excelente", "bom", "satisfeito", "gostei", "perfeito")),
    (NEGATIVE, ("ruim", "péssimo", "horrível", "insatisfeito", "não gostei", "problema")),
    (NEUTRAL, ("pago", "reembolso", "compra", "recebido")),
)
RULES_DEFAULT = MIXED

_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _any_contains(text: Column, terms: Sequence[str]) -> Column:
    hit = F.lit(False)
    for term in terms:
        hit = hit | text.contains(term)
    return hit


def lexicon_text(text: Column | str) -> Column:
    """The text the lexicon labeler searches: Unicode lower case, NULL as empty."""
    return F.lower(F.coalesce(_col(text), F.lit("")))


def rules_text(text: Column | str) -> Column:
    """The text the rule labeler searches: only ASCII A-Z folded, NULL as empty."""
    return F.translate(F.coalesce(_col(text), F.lit("")), _ASCII_UPPER, _ASCII_LOWER)


def lexicon_label(
    text: Column | str,
    positive_terms: Sequence[str] = LEXICON_POSITIVE_TERMS,
    negative_terms: Sequence[str] = LEXICON_NEGATIVE_TERMS,
) -> Column:
    """Label text positive, negative, neutral or mixed by two keyword lists."""
    t = lexicon_text(text)
    pos = _any_contains(t, [s.lower() for s in positive_terms])
    neg = _any_contains(t, [s.lower() for s in negative_terms])
    return (
        F.when(pos & neg, F.lit(MIXED))
        .when(pos, F.lit(POSITIVE))
        .when(neg, F.lit(NEGATIVE))
        .otherwise(F.lit(NEUTRAL))
    )


def rules_label(
    text: Column | str,
    rules: Sequence[tuple[str, Sequence[str]]] = RULES,
    default: str = RULES_DEFAULT,
) -> Column:
    """Label text by ordered (label, terms) rules; the first rule with a hit wins."""
    t = rules_text(text)
    expr = None
    for label, terms in rules:
        folded = [s.translate(str.maketrans(_ASCII_UPPER, _ASCII_LOWER)) for s in terms]
        cond = _any_contains(t, folded)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_any(text_sql: str, terms: Sequence[str]) -> str:
    return "(" + " OR ".join(f"contains({text_sql}, {_sql_str(t)})" for t in terms) + ")"


def lexicon_sql_body(
    arg: str = "text",
    positive_terms: Sequence[str] = LEXICON_POSITIVE_TERMS,
    negative_terms: Sequence[str] = LEXICON_NEGATIVE_TERMS,
) -> str:
    """The lexicon labeler as a Spark SQL CASE expression over ``arg``."""
    t = f"lower(coalesce({arg}, ''))"
    pos = _sql_any(t, [s.lower() for s in positive_terms])
    neg = _sql_any(t, [s.lower() for s in negative_terms])
    return (
        f"CASE WHEN {pos} AND {neg} THEN '{MIXED}' WHEN {pos} THEN '{POSITIVE}' "
        f"WHEN {neg} THEN '{NEGATIVE}' ELSE '{NEUTRAL}' END"
    )


def rules_sql_body(
    arg: str = "text",
    rules: Sequence[tuple[str, Sequence[str]]] = RULES,
    default: str = RULES_DEFAULT,
) -> str:
    """The rule labeler as a Spark SQL CASE expression over ``arg``."""
    t = f"translate(coalesce({arg}, ''), '{_ASCII_UPPER}', '{_ASCII_LOWER}')"
    whens = " ".join(
        f"WHEN {_sql_any(t, [s.translate(str.maketrans(_ASCII_UPPER, _ASCII_LOWER)) for s in terms])} "
        f"THEN {_sql_str(label)}"
        for label, terms in rules
    )
    return f"CASE {whens} ELSE {_sql_str(default)} END"


def register_sentiment_functions(
    spark: SparkSession,
    lexicon_name: str = "sentiment_analyzer",
    rules_name: str = "sentiment_rules",
) -> None:
    """Register both labelers as temporary SQL functions from text to label.

    They are SQL functions, not Python UDFs, so Catalyst inlines their bodies
    into generated code and no Python worker is involved.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {lexicon_name}(text STRING) "
        f"RETURNS STRING RETURN {lexicon_sql_body('text')}"
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {rules_name}(text STRING) "
        f"RETURNS STRING RETURN {rules_sql_body('text')}"
    )


def vocabulary_rows() -> list[tuple[str, str, str]]:
    """Every (labeler, label, term) of both vocabularies, for term-level reports."""
    rows = [("lexicon", POSITIVE, t) for t in LEXICON_POSITIVE_TERMS]
    rows += [("lexicon", NEGATIVE, t) for t in LEXICON_NEGATIVE_TERMS]
    for label, terms in RULES:
        rows += [("rules", label, t) for t in terms]
    return rows
