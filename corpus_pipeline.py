"""A training corpus from raw documents, in stages that each hand on a table of documents.

Quality rules clean and reject documents, one document of each group of
near-duplicates stays, documents with benchmark items go, sources are mixed to
equal shares, and the result is dealt into shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesvault.llm import decontaminate, line_quality, mixing, sharding, simhash
from salesvault.llm.jobs import N_SHARDS
from salesvault.plans.storage import stored


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass, without the lines that failed."""
    kept = line_quality.judge_lines(docs).where("kept")
    return kept.withColumn("text", F.col("cleaned")).withColumn("n_chars", F.length("cleaned").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group: the one with the smallest id, or any if none has an id.

    Rows are told apart by the hash of id and text, as ids can be null or repeated.
    """
    key = F.xxhash64("doc_id", "text")
    groups = simhash.near_duplicate_groups(docs.select(key.alias("key"), "text"), id_col="key")
    rows = groups.groupBy(F.col("doc_id").alias("key")).agg(F.min("component_id").alias("component"), F.count(F.lit(1)).alias("n"))
    rows = stored(rows.join(docs.select(key.alias("key"), "doc_id").distinct(), "key"), "near_duplicates")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"]
    kept = rows.groupBy("component").agg(first.alias("key"))
    repeated = stored(rows.where("n > 1").join(kept, "key", "left_semi").select("key"), "repeated_rows")
    dropped = stored(rows.join(kept, "key", "left_anti").select("key").unionByName(repeated), "dropped_rows")
    single = docs.join(dropped, key == dropped["key"], "left_anti")
    if repeated.isEmpty():
        return single
    row = F.min(F.struct(*docs.columns)).alias("row")
    return single.unionByName(docs.join(repeated, key == repeated["key"], "left_semi").groupBy(key).agg(row).select("row.*"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All sources in equal shares; a repeated document has one row per copy."""
    return mixing.mix_sources(docs).select(docs.columns)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard and slot, stored in that order."""
    return sharding.assign_shards(docs, N_SHARDS).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
