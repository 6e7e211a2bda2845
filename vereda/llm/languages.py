"""Language identification from averaged subword embeddings.

The subwords of a text are its runs of two to four bytes, hashed into buckets.
Each bucket has an embedding; a linear softmax over their average gives a
probability for each language.  Both are trained together by stochastic gradient
descent on a bounded sample of labelled rows, and a temperature fitted on rows
held back from it makes the probabilities honest enough to reject by.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vereda.sources.tables import read_table

BUCKETS = 1 << 14
DIMENSIONS = 16
#: At most about so many labelled rows of a language are learned from.
ROWS_PER_LANGUAGE = 700
#: Longer texts (in bytes) aren't learned from; they are predicted like others.
LEARNED_BYTES = 50_000
#: Bytes of a text that are counted at a time.
SLICE = 1 << 20
UNKNOWN = "und"

#: Small letters for A-Z and a blank for every other ASCII character.
FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def subword_shares(text: bytes) -> np.ndarray:
    """The share of each bucket in the subwords of a text in UTF-8."""
    counts = np.zeros(BUCKETS)
    for at in range(0, len(text), SLICE):
        codes = np.frombuffer(b" " + text[at : at + SLICE + 3].translate(FOLDED) + b" ", np.uint8).astype(np.uint32)
        run = codes
        for size in (2, 3, 4):
            run = run[:-1] * np.uint32(0x01000193) + codes[size - 1 :]
            mixed = (run * np.uint32(0x9E3779B1)) >> np.uint32(18)
            counts += np.bincount(mixed, minlength=BUCKETS)
    return counts / max(1.0, counts.sum())


@dataclass
class LanguageModel:
    """``weights`` and ``bias`` turn subword shares into a score for each of ``languages``."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, shares: np.ndarray) -> np.ndarray:
        return softmax(shares @ self.weights + self.bias)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fitted(texts: list[bytes], labels: list[str], epochs: int = 30, rate: float = 30.0, seed: int = 7) -> LanguageModel:
    """Train on texts and their languages; every fifth row only sets the temperature."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(texts))
    # most texts use few of the buckets, so only batches are spread out
    used = [(at := np.flatnonzero(row), row[at].astype(np.float32)) for row in (subword_shares(texts[i]) for i in order)]

    def spread(rows: np.ndarray) -> np.ndarray:
        shares = np.zeros((len(rows), BUCKETS), np.float32)
        for k, i in enumerate(rows):
            shares[k, used[i][0]] = used[i][1]
        return shares

    truth = np.array([languages.index(labels[i]) for i in order])
    held = np.arange(len(order)) % 5 == 4
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    rows = np.flatnonzero(~held)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(rng.permutation(rows), -(-len(rows) // 32)):
            shares = spread(batch)
            mean = shares @ embeddings
            error = softmax(mean @ output + bias)
            error[np.arange(len(batch)), truth[batch]] -= 1
            error /= len(batch)
            back = error @ output.T
            output -= 0.1 * step * (mean.T @ error)
            bias -= 0.01 * step * error.sum(axis=0)
            embeddings -= step * (shares.T @ back)
    weights = embeddings @ output
    if held.any():
        scores = np.concatenate([spread(np.array([i])) @ weights + bias for i in np.flatnonzero(held)])
        right = truth[held]
        loss = lambda t: -np.log(softmax(scores * t)[np.arange(len(right)), right] + 1e-9).mean()
        sharpness = min(np.geomspace(0.1, 10, 41), key=loss)
        weights, bias = weights * sharpness, bias * sharpness
    return LanguageModel(languages, weights.astype(np.float32), bias.astype(np.float32))


def learned(docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel | None:
    """A model for the values of ``lang`` in ``docs`` (``doc_id``, ``text``, ``lang``); None if no row is labelled.

    Rows are picked by a hash of their ids, so the same table gives the same
    model.  ``rows_per_language`` and ``LEARNED_BYTES`` bound what the driver sees.
    """
    rows = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    whole = 1 << 30
    parts = {lang: min(whole, whole * rows_per_language // n) for lang, n in counts.items()}
    part = F.create_map(*(F.lit(x) for pair in parts.items() for x in pair))[F.col("lang")]
    picked = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(whole)) < part).where(F.octet_length("text") <= LEARNED_BYTES)
    sample = sorted((r["lang"], r["text"]) for r in picked.select("lang", "text").collect())
    if not sample:
        return None
    return fitted([text.encode() for _, text in sample], [lang for lang, _ in sample])


def with_language(docs: DataFrame, model: LanguageModel | None, min_score: float = 0.5) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to the rows of ``docs``, from the whole of ``text`` alone.

    ``score`` is the probability of the language.  Texts without a letter, null
    texts among them, have none: ``und`` with score 0; so has every text without
    a model.  These are rejected, and so are texts whose score is under
    ``min_score``.  Input columns with these names are replaced.
    """

    @F.arrow_udf("struct<lang_pred string, score double>")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for text in texts:
            if not text.is_valid:
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            chances = model.probabilities(subword_shares(text.as_buffer().to_pybytes()))
            best = int(chances.argmax())
            names.append(model.languages[best])
            scores.append(float(chances[best]))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    spoken = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    none = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), (predict(spoken) if model else none).alias("found"))
    made = {
        "lang_pred": F.col("found.lang_pred"),
        "score": F.col("found.score"),
        "rejected": (F.col("found.lang_pred") == UNKNOWN) | (F.col("found.score") < min_score),
    }
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in made]
    return rows.select(*kept, *(c.alias(n) for n, c in made.items()))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its predicted language, learned from four fifths of the documents, and whether it was held out."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = learned(docs.where(~held_out))
    rows = with_language(docs.select("doc_id", "text"), model)
    return rows.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
