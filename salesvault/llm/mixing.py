"""Mixing the sources of a corpus to target weights by repeating documents.

Each source gets a repetition rate: its share of the wanted amount of text
over the text it has.  A document's number of copies is drawn from a Poisson
distribution with that mean, by inverting the distribution at a number hashed
from the document, so a rerun draws the same copies without any shared state.
A high rate is split over several such draws, whose sum has the same
distribution.  Copies are then shuffled over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesvault.plans.storage import stored

# Highest mean of a single draw, which keeps the inverted distributions short.
DRAW_RATE = 16.0

# Copies are numbered in blocks of this size, so that no array grows with a document's copies.
BLOCK = 1024

# Up to so many sources are sent to every executor (a few MB); more are joined by shuffling.
BROADCAST_SOURCES = 10_000


def poisson_cdf(rate: float) -> np.ndarray:
    """P(X <= k) for k = 0, 1, ... until it no longer changes."""
    k = np.arange(int(rate + 12 * rate**0.5 + 24))
    if rate <= 0:
        return np.ones(1)
    return np.minimum(np.cumsum(np.exp(k * np.log(rate) - rate - np.cumsum(np.log(np.maximum(k, 1))))), 1.0)


def source_rates(
    docs: DataFrame, weights: Mapping[str, float] | None, source_col: str, text_col: str, max_rate: float | None
) -> DataFrame:
    """``source, rate, draws, cdf`` for each source (null is a source of its own).

    ``cdf`` belongs to one of ``draws`` equal parts of the rate.  The texts
    are read once for this; a short result is marked for broadcasting.
    """
    n_bytes = F.coalesce(F.octet_length(text_col), F.lit(0))
    sizes = docs.groupBy(F.col(source_col).cast("string").alias("source")).agg(
        F.sum(n_bytes + 1).alias("size"), (F.max(n_bytes) > 0).alias("has_text")
    )
    weight = F.lit(1.0)
    if weights:
        weight = F.coalesce(F.create_map(*(F.lit(x) for pair in weights.items() for x in pair))[F.coalesce("source", F.lit(""))], weight)
    sizes = stored(sizes.withColumn("weight", F.when(F.col("has_text"), weight).otherwise(0.0)), "source_sizes")
    totals = sizes.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("sources")).first()
    rate = F.col("weight") / F.lit(float(totals["weight"] or 1)) * F.lit(float(totals["size"] or 0)) / F.col("size")
    rate = F.when(F.col("has_text"), rate if max_rate is None else F.least(rate, F.lit(max_rate))).otherwise(1.0)

    def invert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            draws = np.maximum(np.ceil(batch["rate"] / DRAW_RATE), 1).astype("int64")
            yield batch.assign(draws=draws, cdf=[poisson_cdf(r) for r in batch["rate"] / draws])

    rates = sizes.select("source", rate.alias("rate")).mapInPandas(
        invert, "source string, rate double, draws long, cdf array<double>"
    )
    return F.broadcast(rates) if totals["sources"] <= BROADCAST_SOURCES else rates


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    max_rate: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """Documents repeated to the target weights, in random order, with a column ``copy`` from 1.

    ``weights`` gives the relative amount of text (UTF-8 bytes) per source;
    a source that it doesn't name has weight 1, so without weights all
    sources get the same share.  The mixture is about as large as ``docs``.
    Documents drawn zero times are left out.  Null sources count as one
    source; equal rows get equal numbers of copies.  A source without any
    text has no share, and its documents are drawn once on average.  With
    ``max_rate``, documents are repeated so often at most on average, and
    sources that need more fall short.  A column named ``copy`` is replaced.
    """
    rates = source_rates(docs, weights, source_col, text_col, max_rate)
    rows = docs.select(
        F.struct("*").alias("row"), F.col(source_col).cast("string").alias("of"), F.xxhash64(F.lit(seed), id_col, text_col).alias("key")
    )

    def drawn(draw: Column) -> Column:
        # 53 random bits as a number from 0 to 1.
        at = F.shiftrightunsigned(F.when(draw == 1, F.col("key")).otherwise(F.xxhash64("key", draw)), 11) / F.lit(float(1 << 53))
        return F.size(F.filter("cdf", lambda p: p <= at)).cast("long")

    more = F.aggregate(F.sequence(F.lit(2).cast("long"), "draws"), F.lit(0).cast("long"), lambda n, draw: n + drawn(draw))
    copies = drawn(F.lit(1)) + F.when(F.col("draws") > 1, more).otherwise(0)
    first = F.explode(F.sequence(F.lit(1).cast("long"), "copies", F.lit(BLOCK).cast("long")))
    last = F.least(F.col("first") + BLOCK - 1, "copies")
    repeated = (
        rows.join(rates, F.col("of").eqNullSafe(F.col("source")))
        .select("row", "key", copies.alias("copies"))
        .where("copies > 0")
        .select("row", "key", "copies", first.alias("first"))
        .select("row", "key", F.explode(F.sequence("first", last)).alias("copy"))
        .withColumn("place", F.xxhash64(F.lit(seed + 1), "key", "copy"))
    )
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c != "copy"]
    return repeated.repartition("place").sortWithinPartitions("place").select(*kept, F.col("copy").cast("int").alias("copy"))
