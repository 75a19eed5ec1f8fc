"""Sets rows apart whose keys can't match, so that only the others need to be shuffled.

Short hashes of the keys in question are entered in a table of bits that never
gets larger than ``WORDS`` rows, so that every task can hold it.  The fuller
the table, the more rows it lets through that have no match: whoever uses the
result must still compare their keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesvault.plans.storage import stored

# Rows of the table of bits at most, each with 64 bits: 16 MB.
WORDS = 1 << 20


def _word(short: Column) -> Column:
    return F.shiftright(short, 6).bitwiseAND(F.lit(WORDS - 1))


def _bit(short: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), short.bitwiseAND(F.lit(63)))


def bits_of(keys: DataFrame, short: Column) -> DataFrame:
    """The table of bits, written, with all values of ``short``, a 32-bit hash."""
    return stored(keys.groupBy(_word(short).alias("word")).agg(F.bit_or(_bit(short)).alias("bits")), "key_bits")


def with_entered(rows: DataFrame, bits: DataFrame, short: Column, name: str) -> DataFrame:
    """Adds ``name``: false only if ``short`` isn't in the table ``bits``."""
    named = F.broadcast(bits.select(F.col("word").alias("_word"), F.col("bits").alias("_bits")))
    found = F.coalesce(F.col("_bits").bitwiseAND(_bit(short)) != 0, F.lit(False))
    return rows.join(named, _word(short) == F.col("_word"), "left").withColumn(name, found).drop("_word", "_bits")


def with_repeats(rows: DataFrame, *keys: str) -> DataFrame:
    """Adds ``repeated``: false only if no other row has the row's value of any of ``keys``; nulls count as repeated."""
    shorts = rows.select(F.explode(F.array(*(F.hash(k) for k in keys))).alias("short"))
    bits = bits_of(shorts.groupBy("short").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), F.col("short"))
    repeated = F.lit(False)
    for key in keys:
        rows = with_entered(rows, bits, F.hash(key), f"_{key}")
        repeated = repeated | F.col(f"_{key}") | F.col(key).isNull()
    return rows.withColumn("repeated", repeated).drop(*(f"_{k}" for k in keys))
