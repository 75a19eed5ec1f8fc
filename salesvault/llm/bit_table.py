"""Tables of bits of a fixed size that tell tasks which rows can matter.

A table has the same size however much is entered.  The fuller it is, the more
rows it lets through that don't matter, so what follows must decide exactly.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Log2 of the number of bits: 2 MB.
TABLE_BITS = 24


def bit_table(slots: DataFrame) -> np.ndarray:
    """The places (0 to 2^TABLE_BITS - 1) in column ``slot``, put together from at most 2^(TABLE_BITS - 6) words."""
    words = slots.groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")
    ).toPandas()
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return table.astype("<i8").view(np.uint8)


def marked(table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (table[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def may_hold(keys: DataFrame, key: str) -> Callable[[str], Column]:
    """A test for rows whose hashed ``key`` may be among ``keys``; no row that is gets lost."""
    last = (1 << TABLE_BITS) - 1
    table = keys.sparkSession.sparkContext.broadcast(bit_table(keys.select(F.col(key).bitwiseAND(F.lit(last)).alias("slot"))))

    @F.pandas_udf("boolean")
    def test(found: pd.Series) -> pd.Series:
        return pd.Series(marked(table.value, found.to_numpy(np.int64) & last))

    return test
