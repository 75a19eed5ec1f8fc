"""The corpus operators applied to a folder of tables, with production parameters.

Each job takes the session and a folder with ``documents``, ``pages``,
``labels``, ``benchmark`` and ``embeddings`` as Parquet, and reads its tables whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesvault.llm import (
    decontaminate, fill_in_middle, frequent_lines, line_quality, main_text, mixing, passage_classifier, repeated_text, sharding, simhash,
    url_filter, whitening,
)

N_SHARDS = 16

URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)

# A page's path names the document that was made from it, as in /en/123.html.
DOCUMENT_IN_PATH = r"^/[a-z]{2}/(\d{1,18})(?:[./]|$)"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of its word shingles found."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).drop("doc_key")


def mixed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All sources in equal shares, documents repeated or left out as it takes, in random order."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates it belongs to."""
    return simhash.near_duplicate_groups(_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules."""
    return line_quality.judge_lines(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A learned quality score for every document; a quarter of the ids is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = _table(spark, folder, "labels").where(~held_out)
    scores = passage_classifier.score_quality(_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document; shards differ by one row at most."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law")
    )
    return sharding.assign_shards(docs, N_SHARDS).withColumn("grown_shard", F.lit(None).cast("int"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by rule or by its host's record of good documents."""
    labels = _table(spark, folder, "labels").groupBy(F.col("doc_id").alias("labelled")).agg(F.min("quality").alias("quality"))
    pages = _table(spark, folder, "pages").select("page_id", "url")
    document = F.regexp_extract(url_filter.path_of(F.col("url")), DOCUMENT_IN_PATH, 1)
    pages = pages.withColumn("document", F.when(document != "", document.cast("long")))
    pages = pages.join(labels, F.col("document") == F.col("labelled"), "left")
    return url_filter.judge_urls(pages, F.col("quality"), URL_RULES).select("page_id", "host", "path", "rule", "verdict", "reputation")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(_table(spark, folder, "pages"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere too."""
    found = repeated_text.remove_repeated_text(_table(spark, folder, "documents"), keep_first=False)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with proof that its text can be rebuilt."""
    examples = fill_in_middle.fill_in_middle(_table(spark, folder, "documents"))
    rebuilt = fill_in_middle.original_text(F.col("output"), F.col("form"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return examples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        digest(F.col("output")).alias("output_sha256"), digest(rebuilt).alias("restored_sha256"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four strongest components of every embedding, uncorrelated and of equal variance."""
    return whitening.whiten(_table(spark, folder, "embeddings"), 4)


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines that ten documents or more share."""
    found = frequent_lines.drop_frequent_lines(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
