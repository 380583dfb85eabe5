"""A training corpus from raw documents, in stages that are each written before the next begins.

Low-quality documents go, one of each group of near-duplicates stays, personal
data gets surrogates, sources are mixed to their target weights, and the
result is encoded as SentencePiece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermoloop.llm.common import materialise, read_corpus
from thermoloop.llm.near_duplicates import keep_one_of_each
from thermoloop.llm.piece_encoding import encode_pieces
from thermoloop.llm.quality_classifier import drop_low_quality
from thermoloop.llm.queries import surrogate_key, tokenizer_file
from thermoloop.llm.source_mix import mixed_documents
from thermoloop.llm.surrogates import replace_personal_data


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return drop_low_quality(docs, read_corpus(spark, tables_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def impersonal_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with surrogates in place of personal data."""
    return replace_personal_data(docs, surrogate_key(spark)).select(*docs.columns)


def weighted_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """SentencePiece ids of each document."""
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", good_documents),
    ("SimHash near-duplicates", distinct_documents),
    ("personal data", impersonal_documents),
    ("source mix", weighted_documents),
    ("SentencePiece encoding", encoded_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written as Parquet and reread."""
    docs = read_corpus(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, tables_dir), name.lower().replace(" ", "-"))
    return docs
