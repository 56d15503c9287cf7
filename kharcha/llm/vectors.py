"""Comparing a set of query vectors with all vectors, block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows and queries that one task compares at a time.
MOST_ROWS, MOST_QUERIES = 32768, 8192
#: Queries whose scores are held in memory together.
BATCH = 256


def is_finite(vector: Column) -> Column:
    """True for a vector that is neither null nor holds a null or non-finite component."""
    return F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))), F.lit(False)
    )


def stack(vectors: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in vectors])


def one_per_id(rows: pd.DataFrame, key: str = "vec_id") -> pd.DataFrame:
    """Rows in id order; of rows that repeat an id, the one whose vector sorts first."""
    if rows[key].duplicated().any():
        rows = rows.assign(_v=[tuple(v) for v in rows["embedding"]]).sort_values([key, "_v"], kind="stable")
        return rows.drop_duplicates(key).drop(columns="_v").reset_index(drop=True)
    return rows.sort_values(key).reset_index(drop=True)


def best_of(query: np.ndarray, row: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` best pairs: highest score first, ties to the smaller id."""
    order = np.lexsort((ids[row], -score, query))
    ranked = query[order]
    first = np.r_[0, np.flatnonzero(np.diff(ranked)) + 1] if len(ranked) else np.zeros(0, dtype=np.int64)
    rank = np.arange(len(ranked)) - np.repeat(first, np.diff(np.r_[first, len(ranked)]))
    return order[rank < k]


def nearest(
    rows: DataFrame,
    queries: DataFrame,
    find: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    k: int,
    score_type: str,
    n_rows: int,
) -> DataFrame:
    """Each query's ``k`` best rows, from the best that ``find`` gives for each pair of blocks.

    Rows and queries have ``vec_id`` and ``embedding``; both are cut into
    blocks of bounded size by a hash of the id, and every pair of blocks with
    vectors of one length is one group.  ``n_rows`` is the number of rows.
    ``find`` returns ``query_id``,
    ``vec_id`` and ``score``.
    """
    n_queries = queries.count()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    row_blocks = max(-(-n_rows // MOST_ROWS), min(cores, -(-n_rows // 1024)), 1)
    query_blocks = max(-(-n_queries // MOST_QUERIES), 1)

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64(F.lit("block"), "vec_id"), F.lit(n)).cast("int")

    length = F.size("embedding").alias("_length")
    left = rows.select("*", length, block(row_blocks).alias("_rows"), every(query_blocks).alias("_queries"))
    right = queries.select("*", length, block(query_blocks).alias("_queries"), every(row_blocks).alias("_rows"))
    pair = ["_length", "_rows", "_queries"]
    found = (
        left.groupBy(*pair)
        .cogroup(right.groupBy(*pair))
        .applyInPandas(
            lambda r, q: find(one_per_id(r), one_per_id(q)) if len(r) and len(q) else pd.DataFrame(
                {"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)}
            ),
            f"query_id long, vec_id long, score {score_type}",
        )
    )
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
