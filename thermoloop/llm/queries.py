"""The corpus operators applied to a folder of tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoloop.llm import collocations, language_id, near_duplicates, piece_encoding, quality_classifier, quality_rules, source_mix, surrogates, text_search, token_files
from thermoloop.llm.common import read_corpus
from thermoloop.session import new_work_dir


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def surrogate_key(spark: SparkSession) -> str:
    """The secret that surrogates derive from. Set it per project: equal keys give equal surrogates."""
    return spark.conf.get("spark.thermoloop.surrogateKey", "thermoloop")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document, with its fingerprint in hex."""
    found = near_duplicates.near_duplicate_components(read_corpus(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled documents that are not held out."""
    return quality_classifier.classify(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "labels"))


def documents_without_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with surrogates for personal data."""
    return surrogates.replace_personal_data(read_corpus(spark, tables_dir, "documents"), surrogate_key(spark))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document a mix of all sources takes, the sources weighing 5, 2 and 1 in turn."""
    return source_mix.mix_sources(read_corpus(spark, tables_dir, "documents"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, with the 32k model in the folder that TOKENIZER_DIR names."""
    return piece_encoding.encode_pieces(read_corpus(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the byte-level BPE ids of all documents to compact files and read each document back."""
    path = new_work_dir(spark, "token-files")
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as vocabulary:
        token_files.write_token_files(read_corpus(spark, tables_dir, "documents"), vocabulary.read(), path, end_id=2)
    return token_files.read_token_files(spark, path)


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it, with cutoffs safe for each language."""
    return quality_rules.apply_rules(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "labels"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents by BM25 for every hundredth document, which itself is among them."""
    docs = read_corpus(spark, tables_dir, "documents")
    return text_search.search(docs, docs.where("doc_id % 100 = 0").withColumnRenamed("doc_id", "query_id"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    return language_id.predict_languages(read_corpus(spark, tables_dir, "documents"))


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(read_corpus(spark, tables_dir, "documents"))
