"""A reproducible shuffle of a corpus into shards whose sizes differ by one row at most.

Rows get gapless numbers from 0, and a keyed permutation of these numbers
gives each row its place in the shuffled corpus: the shard is the place modulo
the number of shards, the slot the rest.  Where a row lands can be computed
from its number, the number of rows and the seed alone.

The permutation is a Feistel network over two digits whose ranges multiply to
slightly more than the number of rows; a place beyond the last row is sent
through the network again until it falls inside (cycle walking).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEISTEL_ROUNDS = 6

# Fewer than one place in sqrt(rows) lies outside, so more walks than this don't happen.
WALKS = 32

# Rows are numbered in so many ranges of hashed ids at once.
RANGES = 4096


def permuted(number: Column, n_rows: Column, seed: int) -> Column:
    """The place of row ``number`` (0 to ``n_rows`` - 1) under the permutation named by ``seed``."""
    high = F.ceil(F.sqrt(n_rows.cast("double"))).cast("long")
    low = F.ceil(n_rows / high).cast("long")

    def mixed(digits: Column, turn: Column) -> Column:
        to_high = F.pmod(digits["h"] + F.pmod(F.xxhash64(F.lit(seed), turn, digits["l"]), high), high)
        to_low = F.pmod(digits["l"] + F.pmod(F.xxhash64(F.lit(seed), turn, digits["h"]), low), low)
        return F.when(turn % 2 == 0, F.struct(to_high.alias("h"), digits["l"].alias("l"))).otherwise(
            F.struct(digits["h"].alias("h"), to_low.alias("l"))
        )

    def network(place: Column) -> Column:
        digits = F.struct(F.floor(place / low).cast("long").alias("h"), (place % low).alias("l"))
        return F.aggregate(F.sequence(F.lit(0), F.lit(FEISTEL_ROUNDS - 1)), digits, mixed, lambda d: d["h"] * low + d["l"])

    walked = F.aggregate(
        F.sequence(F.lit(1), F.lit(WALKS)), network(number), lambda place, _: F.when(place < n_rows, place).otherwise(network(place))
    )
    return F.when(walked < n_rows, walked).otherwise(F.raise_error(F.lit("a row found no place; use another seed")).cast("long"))


def assign_shards(docs: DataFrame, n_shards: int, id_col: str = "doc_id", seed: int = 0) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Rows are numbered by hashed id, ties by the id and all other columns that
    can be ordered, so equal input gives equal shards however it is stored.
    Columns named ``shard`` or ``slot`` are replaced; an empty table stays
    empty.
    """
    row, part = F.struct("*").alias("row"), F.pmod(F.xxhash64(id_col), F.lit(RANGES)).cast("int").alias("part")
    ordered = [F.col("row")[f.name] for f in docs.schema if f.dataType.typeName() not in ("map", "variant")]
    within = Window.partitionBy("part").orderBy(F.col("row")[id_col], *ordered)
    # One row per range, so at most RANGES rows meet in one task.
    counts = docs.groupBy(part).agg(F.count(F.lit(1)).alias("n"))
    first = counts.select(
        "part",
        (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("first"),
        F.sum("n").over(Window.partitionBy()).alias("n_rows"),
    )
    placed = (
        docs.select(row, part)
        .withColumn("number", F.row_number().over(within) - 1)
        .join(F.broadcast(first), "part")
        .withColumn("place", permuted(F.col("first") + F.col("number"), F.col("n_rows"), seed))
    )
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")]
    return placed.select(
        *kept, (F.col("place") % n_shards).cast("int").alias("shard"), F.floor(F.col("place") / n_shards).cast("long").alias("slot")
    )
