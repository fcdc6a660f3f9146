"""Corpus jobs: each applies one operator to its whole table under a data root."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from botrecon.llm import decontaminate, filter_audit, language, lines, near_duplicates, nearest, packing, pages, repeats, token_files
from botrecon.llm.storage import new_folder


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of the benchmark's questions and answers."""
    return decontaminate.contamination(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))


def token_file_contents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files, read them back and report each document's place and checksum."""
    folder = new_folder(spark, "tokens")
    token_files.write_token_files(spark.read.parquet(f"{root}/documents.parquet"), folder, tokenizer_file("word_bpe_49k.json"))
    return token_files.token_digests(token_files.read_token_files(spark, folder))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return packing.pack_documents(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside a held-out quarter."""
    return language.predict_languages(spark.read.parquet(f"{root}/documents.parquet"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_pages(spark.read.parquet(f"{root}/pages.parquet"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The component of near-duplicate documents that each document belongs to."""
    return near_duplicates.similar_documents(spark.read.parquet(f"{root}/documents.parquet"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, searched among all."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest.search(vectors, vectors.where("vec_id % 50 = 0"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without lines that repeat earlier ones."""
    found = lines.without_repeated_lines(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", "text", "removed_lines")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without long strings that also occur elsewhere."""
    return repeats.repeat_digests(repeats.without_repeats(spark.read.parquet(f"{root}/documents.parquet")))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five quality filters remove from each source's documents in every order they can run in."""
    return filter_audit.audit_filters(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
