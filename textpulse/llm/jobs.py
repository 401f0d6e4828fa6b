"""The corpus operators over the tables of a data folder: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.llm.collocations import find_collocations
from textpulse.llm.common import read_table
from textpulse.llm.contamination import find_leaks
from textpulse.llm.language_model import score_documents
from textpulse.llm.mixing import mix_sources
from textpulse.llm.near_copies import near_copies
from textpulse.llm.near_vectors import near_vectors
from textpulse.llm.packing import pack_pieces, token_pieces
from textpulse.llm.personal_data import find_personal_data
from textpulse.llm.shards import shard_documents
from textpulse.llm.token_counts import count_tokens
from textpulse.llm.toxicity import score_toxicity
from textpulse.llm.whitening import whiten

SHARDS = 40
TOKEN_LIMIT = 4096


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts, and the spans to mask."""
    return find_personal_data(read_table(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings that say nearly the same, within their label."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; a fifth of the labels is held out to measure accuracy."""
    return score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among the documents, compared by runs of four words."""
    return near_copies(read_table(spark, data_dir, "documents"), shingle=4)


def even_shards(spark: SparkSession, data_dir: str, shards: int = SHARDS) -> DataFrame:
    """Shard and slot of each document, with shards of nearly equal bytes.

    ``law`` names what is kept even; growing by a shard packs anew, so ``grown_shard`` is NULL.
    """
    placed = shard_documents(read_table(spark, data_dir, "documents"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order in which training reads the documents, with small sources read more often."""
    return mix_sources(read_table(spark, data_dir, "documents")).select("doc_id", "source", "mix_pass", "mix_position")


def token_counts(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Tokens of each document, and whether it is too long for one training sequence.

    ``model_path`` is a SentencePiece model; by default the 32k one in the folder TOKENIZER_DIR names.
    """
    return count_tokens(read_table(spark, data_dir, "documents"), model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), TOKEN_LIMIT)


def text_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of each document under a language model of the corpus, beside a unigram baseline."""
    return score_documents(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, one row for each item held."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings on their 32 strongest components, each of unit variance and unrelated to the others."""
    return whiten(read_table(spark, data_dir, "embeddings"))


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most closely bound phrases of each language, for a phrase vocabulary or to spot boilerplate."""
    return find_collocations(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each document's tokens go in training sequences of 2048 tokens, with a checksum of the token ids.

    ``tokenizer_path`` is a tokenizer's JSON file; by default the 49k one in the folder TOKENIZER_DIR names.
    """
    pieces = token_pieces(read_table(spark, data_dir, "documents"), tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
