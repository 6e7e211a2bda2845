"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes the session, the documents that the stage before it kept and
the folder of the tables, and returns documents.  Between stages the documents
are written as Parquet below the shared folder and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vereda.llm.languages import learned, with_language
from vereda.llm.line_dedup import drop_frequent_lines
from vereda.llm.mixing import mixed_documents
from vereda.llm.near_dedup import near_duplicates
from vereda.llm.pieces import with_pieces
from vereda.llm.texts import stored
from vereda.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that can be told; ``lang`` stays as it is."""
    rows = with_language(docs, learned(docs))
    return rows.where("NOT rejected").select(*docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    return drop_frequent_lines(docs).selectExpr(*(c if c != "n_chars" else "char_length(text) AS n_chars" for c in docs.columns))


def single_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates(docs).where("first_copy").select(*docs.columns)


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of a mix in which each source has its share; some come twice or in part."""
    return mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their SentencePiece ids."""
    rows = with_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return rows.select("doc_id", "source", "lang", "ids")


STAGES = [
    ("language", known_language),
    ("line_dedup", own_lines),
    ("near_dedup", single_copies),
    ("source_mix", weighted_sources),
    ("pieces", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
