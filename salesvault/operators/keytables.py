"""Insert-if-absent loads of hubs and the transaction link.

A key's row comes from the first file, in load order, that carries it; among
that file's rows the smallest value tuple wins (nulls first), so the result
does not depend on row order or partitioning.  Keys already stored are never
touched, which makes a rerun of a file a no-op.

The plan is one partial-plus-final aggregate on the hash key (map-side
combine absorbs hot keys such as a store with a tenth of all lines) and one
anti-join against the keys already stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesvault.plans.model import KeyTableSpec


def new_key_rows(spec: KeyTableSpec, staged: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Rows a load adds to a hub or link, with ``load_batch`` for reporting.

    ``staged`` carries the spec's columns plus ``load_ts, file_seq, batch_id``.
    """
    first = staged.groupBy(spec.key).agg(
        F.min(F.struct("load_ts", "file_seq", *spec.values, F.col("batch_id").alias("load_batch"))).alias("m")
    )
    rows = first.select(
        *[F.col(f"m.{v}").alias(v) for v in spec.values[:1]],
        spec.key,
        *[F.col(f"m.{v}").alias(v) for v in spec.values[1:]],
        F.col("m.load_ts").alias("load_date"),
        F.col("m.load_batch").alias("load_batch"),
    )
    if existing is not None:
        rows = rows.join(existing.select(spec.key), spec.key, "left_anti")
    return rows


def single_key_rows(spec: KeyTableSpec, staged: DataFrame) -> DataFrame:
    """As :func:`new_key_rows`, for rows that each have a key of their own."""
    return staged.select(
        spec.values[0], spec.key, *spec.values[1:], F.col("load_ts").alias("load_date"), F.col("batch_id").alias("load_batch"))
