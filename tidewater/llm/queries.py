"""The corpus operators applied to the standard tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm import (
    alignment, exact_dedup, licenses, line_rules, neighbours, packing, piece_lattice, pii, ranked_search, secrets, simhash, toxicity,
)
from tidewater.tables import read


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return tokenizer_file("word_bpe_49k.json")


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, access keys, long hexadecimal strings and other random keys in every document."""
    return secrets.secret_report(read(spark, data_dir, "documents"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails, addresses, card and phone numbers in every document."""
    return pii.personal_data_report(read(spark, data_dir, "documents"))


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and whole license texts in every document."""
    return licenses.license_report(read(spark, data_dir, "documents"))


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which one stays."""
    return exact_dedup.copy_report(read(spark, data_dir, "documents"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones outside the held-out fifth."""
    return toxicity.toxicity_report(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, decoded again as a check."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_lattice.encode_documents(read(spark, data_dir, "documents"), model)


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return neighbours.link_report(read(spark, data_dir, "embeddings"))


def find_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_report(read(spark, data_dir, "documents"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces in training sequences of 2048 ids."""
    return packing.packing_report(read(spark, data_dir, "documents"), word_tokenizer())


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that best match the words of each benchmark item."""
    return ranked_search.best_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a SentencePiece vocabulary cut every document, and how common their links are."""
    return alignment.alignment_report(
        read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def judge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-first quality measures and verdict of every document."""
    return line_rules.quality_report(read(spark, data_dir, "documents")).drop("cleaned")
