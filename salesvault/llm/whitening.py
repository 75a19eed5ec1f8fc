"""Embeddings turned into uncorrelated components of equal variance.

Entries are taken on a grid of 1/256 as whole numbers, so that sums and
distances from the mean are exact.  Mean and covariance come from each distinct
vector once: copies, however many, don't tilt the components.  Every task
reduces its vectors to one matrix, and these are summed row by row, so neither a
task nor the driver holds more than matrices as wide as a vector is long.
The components are found by spectral divide and conquer and broadcast to the
tasks that whiten the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesvault.llm.spectral import EPS, leading_eigenvectors
from salesvault.plans.storage import stored

GRID = 256

WHITENED = T.ArrayType(T.DoubleType())


def on_grid(vector: Column) -> Column:
    """Entries in 1/``GRID``, rounded down; null if the vector or an entry is null, or an entry isn't finite."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(c.cast("double") * GRID)))


def covariance(vectors: DataFrame, mean: np.ndarray, n: int, onto: np.ndarray) -> np.ndarray:
    """Covariance of column ``x``, centred and then projected onto the columns of ``onto``."""
    width = onto.shape[1]

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                centred = (np.stack(batch["x"]) - mean) @ onto
                total += centred.T @ centred
        yield pd.DataFrame({"at": range(width), "products": list(total)})

    def summed(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"at": rows["at"][:1], "products": [np.sum(np.stack(rows["products"]), axis=0)]})

    schema = "at int, products array<double>"
    rows = vectors.select("x").mapInPandas(products, schema).groupBy("at").applyInPandas(summed, schema).collect()
    return np.array([row.products for row in sorted(rows, key=lambda row: row.at)]).reshape(width, width) / n


def deviations(x: np.ndarray, total: list[int], n: int) -> list[int | None]:
    """Exact sums of ``(n * x - total)^2`` per row; None where one doesn't fit 64 bits.

    Whole numbers wrap around at 64 bits, which leaves a result that fits exact.
    """
    wrapped = np.array([t % (1 << 64) for t in total], np.uint64).view(np.int64)
    exact = np.square(x * np.int64(n) - wrapped).sum(axis=1)
    rough = np.square(x.astype(float) * n - np.array(total, float)).sum(axis=1)
    return [int(e) if r < 2.0**63 * (1 - 1e-9) else None for e, r in zip(exact, rough)]


def whiten(vectors: DataFrame, n_components: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``, a row per vector and component.

    Vectors that are null or empty, or hold null or non-finite entries, are left
    out, as are those of another length than most distinct ones have (the
    shorter length if there are as many).  Components are numbered from 1 by
    falling variance; directions without variance are none, so that fewer than
    ``n_components`` may remain, or no rows at all for a single distinct
    vector.  ``n`` is the number of distinct vectors, ``deviation`` the exact
    squared distance of ``n`` times the vector from the sum of all (null beyond
    64 bits), ``explained`` the component's share of the variance and
    ``identity_error`` how far the whitened covariance is from the identity.
    Repeated rows and ids keep rows of their own.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("vec_id"), on_grid(F.col(vector_col)).alias("x")).where(F.col("x").isNotNull())
    distinct = stored(rows.select("x").distinct(), "distinct_vectors")
    lengths = distinct.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = lengths.length if lengths else 0
    fit = distinct.where(F.size("x") == length)
    sums = fit.agg(F.count(F.lit(1)), *(F.sum(F.col("x")[i].cast("decimal(20,0)")) for i in range(length))).first()
    n, total = sums[0], [int(s) for s in sums[1:]] if sums[0] else []

    columns = np.zeros((length, 0))
    mean = np.array([s / n for s in total])
    shares, error = np.zeros(0), 0.0
    if length:
        spread = covariance(fit, mean, n, np.eye(length))
        columns = leading_eigenvectors(spread, min(n_components, length))
        variances = np.einsum("ij,ik,kj->j", columns, spread, columns)
        real = variances > length * EPS * np.trace(spread)
        columns, shares = columns[:, real] / np.sqrt(variances[real]), variances[real] / np.trace(spread) if real.any() else shares
        if real.any():
            error = float(np.abs(covariance(fit, mean, n, columns) - np.eye(columns.shape[1])).max())
    projection = spark.sparkContext.broadcast(columns)

    @F.pandas_udf(T.StructType([T.StructField("deviation", T.LongType()), T.StructField("whitened", WHITENED)]))
    def project(x: pd.Series) -> pd.DataFrame:
        if not len(x):
            return pd.DataFrame({"deviation": [], "whitened": []})
        grid = np.stack(x)
        found = pd.DataFrame({"deviation": pd.array(deviations(grid, total, n), "Int64")})
        found["whitened"] = list((grid - mean) @ projection.value)
        return found

    explained = F.array(*(F.lit(float(s)) for s in shares)).cast(WHITENED)
    return (
        rows.where(F.size("x") == length)
        .select("vec_id", project("x").alias("found"))
        .select("vec_id", "found.deviation", F.posexplode("found.whitened").alias("at", "whitened"))
        .select(
            "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
            F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
        )
    )
