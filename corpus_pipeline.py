"""Turn raw documents into an ordered, sharded training corpus.

Each stage takes all that the one before it kept: toxic documents go, one document of each group
of near copies stays, documents that hold benchmark items go, the sources are mixed with small
ones repeated, and the stream is dealt into even shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.llm.common import read_table, saved
from textpulse.llm.contamination import holds_item
from textpulse.llm.mixing import mix_sources
from textpulse.llm.near_copies import near_copies
from textpulse.llm.shards import shard_documents
from textpulse.llm.toxicity import fit, labelled_sample, toxicity

SHARDS = 40


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored below one half by a network trained on the folder's labels."""
    sample, share = labelled_sample(docs, read_table(spark, sf_dir, "labels"), held_out_fold=None, folds=1)
    network = fit(sample["text"].tolist(), sample["toxic"].tolist(), share)
    return docs.where(toxicity(F.col("text"), network) < 0.5)


def with_copy_id(docs: DataFrame) -> DataFrame:
    """``row`` (all columns), ``text`` and ``copy_id``: the document's id, but a high one of its own for each further text under the same id."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text")
    text_hash = F.xxhash64("text")
    shared = saved(rows.groupBy("doc_id").agg(F.min(text_hash).alias("first"), F.max(text_hash).alias("last")).where("first <> last").select("doc_id", "first"), "pipeline")
    own = F.col("doc_id").cast("long")
    if shared.isEmpty():
        return rows.select("row", "text", own.alias("copy_id"))
    further = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2).bitwiseOR(F.lit(2**62))
    return rows.join(shared, "doc_id", "left").select("row", "text", F.when(F.col("first") != text_hash, further).otherwise(own).alias("copy_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies (five-word runs, similarity 0.8)."""
    named = with_copy_id(docs)
    groups = saved(near_copies(named.select(F.col("copy_id").alias("doc_id"), "text")), "pipeline").withColumnRenamed("doc_id", "copy_id")
    kept = named.join(groups.where("not kept").select("copy_id").distinct(), "copy_id", "left_anti")
    repeated = groups.where("kept and copy_id is not null").groupBy("copy_id").count().where("count > 1").select("copy_id")
    if repeated.isEmpty():
        return kept.select("row.*")
    once = kept.join(repeated, "copy_id", "left_semi").dropDuplicates(["copy_id"])
    return kept.join(repeated, "copy_id", "left_anti").unionByName(once).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return docs.where(~holds_item(F.col("text"), read_table(spark, sf_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in training order, small sources repeated."""
    return mix_sources(docs).orderBy("mix_position", "doc_id").select(docs.columns)


def deal_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shard and slot of every document of the stream; slots follow the order in which it is stored."""
    file = F.col("_metadata.file_name")
    place = F.struct(F.regexp_extract(file, r"part-(\d+)", 1).try_cast("int").alias("part"), file.alias("file"), F.col("_metadata.row_index").alias("row"))
    return shard_documents(docs.select("doc_id", "text", place.alias("place")), SHARDS, "place")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mixing", mix),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each stored before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "pipeline")
    return docs
