"""Exact top-k search over an impact-ordered index, score at a time.

Components are quantised to integers, and a vector is a document with a
posting of some impact for each component.  Postings are processed in segments
of descending impact.  After each segment the unprocessed rest of a vector
bounds how far its score can still move; processing stops only once these
bounds prove all but a few vectors out of the top k, and those few are scored
exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kharcha.llm.vectors import BATCH, best_of, is_finite, nearest, stack

#: Segments of a block's index, each with about as many postings.
SEGMENTS = 6
#: Share of a block that is cheaper to score exactly than to go on with the next segment.
FEW = 0.02


class ImpactIndex:
    """The postings of a block of integer vectors, in segments of descending impact."""

    def __init__(self, vectors: np.ndarray):
        impact = np.abs(vectors)
        row, term = np.nonzero(vectors)
        order = np.argsort(-impact[row, term], kind="stable")
        self.row, self.term = row[order], term[order]
        self.value = vectors[self.row, self.term]
        falling = -np.abs(self.value)
        # A segment ends where the impact changes, so postings of one impact stay together.
        cuts = {int(np.searchsorted(falling, falling[i], "right")) for i in range(0, len(falling), max(1, len(falling) // SEGMENTS))}
        self.ends = sorted(cuts | {len(falling)} if len(falling) else {0})
        self.shape = vectors.shape

    def segments(self):
        """For each segment: its postings as a matrix, and the length of each vector's unprocessed rest."""
        rest = np.zeros(self.shape[0])
        np.add.at(rest, self.row, self.value**2)
        start = 0
        for end in self.ends:
            part = np.zeros(self.shape)
            part[self.row[start:end], self.term[start:end]] = self.value[start:end]
            rest = rest - (part**2).sum(axis=1)
            start = end
            yield part, np.sqrt(np.maximum(rest, 0)) if end < len(self.value) else np.zeros(self.shape[0])


def find_top(rows: pd.DataFrame, queries: pd.DataFrame, k: int, levels: int) -> pd.DataFrame:
    """Each query's ``k`` highest integer inner products with a block of rows."""
    vectors, asked = np.floor(levels * stack(rows["embedding"])), np.floor(levels * stack(queries["embedding"]))
    ids, query_ids = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    whole, wanted = vectors.astype(np.int64), asked.astype(np.int64)
    largest = np.abs(vectors).max() * np.abs(asked).max() * vectors.shape[1]
    exact = np.float32 if largest < 1 << 24 else np.float64
    segments = [(part.astype(exact), rest.astype(exact)) for part, rest in ImpactIndex(vectors).segments()]
    out = []
    for start in range(0, len(asked), BATCH):
        some, own = asked[start : start + BATCH].astype(exact), query_ids[start : start + BATCH]
        length = np.sqrt((some.astype(np.float64) ** 2).sum(axis=1)).astype(exact)[:, None] * exact(1.0001)
        score = np.zeros((len(some), len(ids)), exact)
        at = np.searchsorted(ids, own)
        hit = np.flatnonzero((at < len(ids)) & (ids[np.minimum(at, len(ids) - 1)] == own))
        score[hit, at[hit]] = -np.inf
        possible = np.ones(score.shape, bool)
        for part, rest in segments:
            score += some @ part.T
            slack = length * rest
            if len(ids) > k + 1:
                least = np.partition(score - slack, -k, axis=1)[:, -k]
                possible = score + slack >= least[:, None]
            if np.count_nonzero(possible) <= FEW * possible.size:
                break
        possible[hit, at[hit]] = False
        query, row = np.nonzero(possible)
        final = np.empty(len(query), np.int64)
        for p in range(0, len(query), 1 << 18):
            span = slice(p, p + (1 << 18))
            final[span] = np.einsum("ij,ij->i", whole[row[span]], wanted[start : start + BATCH][query[span]])
        best = best_of(query, row, final, ids, k)
        out.append(pd.DataFrame({"query_id": own[query[best]], "vec_id": ids[row[best]], "score": final[best]}))
    return pd.concat(out)


def search(rows: DataFrame, queries: DataFrame, k: int = 20, levels: int = 64) -> DataFrame:
    """Each query's ``k`` highest integer scores: ``query_id``, ``rank``, ``vec_id``, ``score``.

    A component x counts as ``floor(levels * x)``.  Both tables have ``vec_id``
    and ``embedding``.  A query never finds the row with its own id; ties go to
    the smaller id; with fewer rows than ``k`` all are returned.  Vectors that
    are null or hold a null or non-finite component take no part, nor do rows
    without id; zero vectors do.  Of rows that repeat an id one counts.
    Vectors are compared with those of their own length.  Other columns are
    ignored.  Scores beyond 64 bits are not supported.
    """
    usable = F.col("vec_id").isNotNull() & is_finite(F.col("embedding"))
    columns = F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")
    plain, asked = rows.where(usable).select(*columns), queries.where(usable).select(*columns)
    return nearest(plain, asked, lambda r, q: find_top(r, q, k, levels), k, "long", plain.count())


def top_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 highest quantised inner products of every twentieth vector with all vectors."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return search(rows, rows.where(F.col("vec_id") % 20 == 0))
