"""From raw documents to tokens for training, in five stages.

Each stage takes the documents that the one before it kept and is written to
the session's work folder, from which the next one reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtally.llm import bpe, language_id, mixing, near_duplicates, quality
from streamtally.llm.tables import read_columns
from streamtally.sources.sinks import materialize


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in one of the languages that the labelled documents have; unlabelled ones get theirs as label."""
    return language_id.with_known_language(docs, language_id.learn_filters(docs))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and their language's perplexity bands."""
    return quality.judge(docs, keep=docs.columns).where("verdict.kept").select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents, in the order of a mix that holds the sources to their weights."""
    return mixing.in_mix_order(mixing.mix(docs))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document (little-endian 32-bit integers), with its place in the mix.

    Sorting by ``mix_position`` gives the order of the mix. A null text has no tokens.
    """
    placed = mixing.with_stored_position(docs)
    return bpe.encode_texts(placed, bpe.load_codec(), keep=("doc_id", "source", "lang", "mix_position"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", one_of_each_group),
    ("mix", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs = read_columns(spark, sf_dir, "documents", "*")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
