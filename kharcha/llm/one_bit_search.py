"""Nearest neighbours by largest inner product, from randomly rotated one-bit codes.

A vector is padded with zeros, rotated at random and reduced to the signs of
its components.  Two scalars, its length and how well the signs align with the
rotated vector, turn the product of signs and a rotated query into an unbiased
estimate of the inner product with a known error bound.  Only vectors whose
bound reaches a query's k-th best score are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kharcha.llm.vectors import BATCH, best_of, is_finite, nearest, stack

#: Bits of a code per component of a vector.
BITS_PER_COMPONENT = 8
#: Width of the error bound in standard deviations of the estimate.
WIDTH = 3.0


def rotation(length: int, bits: int, seed: int = 7) -> np.ndarray:
    """The first ``length`` rows of a random rotation of ``bits`` dimensions."""
    q, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, length)))
    return np.ascontiguousarray(q.T)


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, lengths, and alignments (inner product of unit vector and unit signs)."""
    turned = vectors @ turn
    length = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    aligned = np.abs(turned).sum(axis=1) / (length * np.sqrt(turn.shape[1]))
    return np.packbits(turned > 0, axis=1), length, aligned


def encode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    turns: dict[int, np.ndarray] = {}
    for batch in batches:
        out = {"code": np.empty(len(batch), object), "length": np.zeros(len(batch)), "aligned": np.zeros(len(batch))}
        sizes = batch["embedding"].map(len).to_numpy()
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            turn = turns.setdefault(size, rotation(size, size * BITS_PER_COMPONENT))
            codes, out["length"][at], out["aligned"][at] = encode(stack(batch["embedding"].iloc[at]), turn)
            out["code"][at] = [c.tobytes() for c in codes]
        yield batch.assign(**out)


def find_nearest(rows: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` nearest of a block of encoded rows, by exact score."""
    vectors, asked = stack(rows["embedding"]), stack(queries["embedding"])
    ids, query_ids = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    bits = vectors.shape[1] * BITS_PER_COMPONENT
    turn = rotation(vectors.shape[1], bits)
    packed = np.frombuffer(b"".join(rows["code"]), np.uint8).reshape(len(rows), -1)
    signs = np.unpackbits(packed, axis=1).astype(np.float32) * 2 - 1
    length, aligned = rows["length"].to_numpy(), rows["aligned"].to_numpy()
    scale = (length / (aligned * np.sqrt(bits))).astype(np.float32)
    spread = length * np.sqrt(np.maximum(0, 1 - aligned**2)) / aligned / np.sqrt(bits - 1)
    out = []
    for start in range(0, len(asked), BATCH):
        some = asked[start : start + BATCH]
        own = query_ids[start : start + BATCH]
        estimate = ((some @ turn).astype(np.float32) @ signs.T) * scale
        at = np.searchsorted(ids, own)
        hit = np.flatnonzero((at < len(ids)) & (ids[np.minimum(at, len(ids) - 1)] == own))
        estimate[hit, at[hit]] = -np.inf
        reach = estimate + np.sqrt((some**2).sum(axis=1))[:, None].astype(np.float32) * (WIDTH * spread + 1e-6 * length).astype(np.float32)
        if len(ids) > k + 1:
            # The exact scores of the k best estimates set the score that others must be able to reach.
            first = np.argpartition(estimate, -k, axis=1)[:, -k:]
            least = np.einsum("qkd,qd->qk", vectors[first], some).min(axis=1)
            query, row = np.nonzero(reach >= (least - 1e-6 * np.abs(least))[:, None])
        else:
            query, row = np.nonzero(reach > -np.inf)
        score = np.empty(len(query))
        for part in range(0, len(query), 1 << 18):
            span = slice(part, part + (1 << 18))
            score[span] = np.einsum("ij,ij->i", vectors[row[span]], some[query[span]])
        best = best_of(query, row, score, ids, k)
        out.append(pd.DataFrame({"query_id": own[query[best]], "vec_id": ids[row[best]], "score": score[best]}))
    return pd.concat(out)


def search(rows: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Each query's ``k`` nearest rows: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``.  A query never finds the row
    with its own id; ties go to the smaller id; with fewer rows than ``k`` all
    are returned.  Vectors that are null, zero, or hold a null or non-finite
    component take no part, nor do rows without id.  Of rows that repeat an id
    one counts.  Vectors are compared with those of their own length.  Other
    columns are ignored.
    """
    usable = F.col("vec_id").isNotNull() & is_finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    columns = F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")
    plain = rows.where(usable).select(*columns)
    encoded = plain.mapInPandas(
        encode_batches, "vec_id long, embedding array<double>, code binary, length double, aligned double"
    )
    asked = queries.where(usable).select(*columns)
    return nearest(encoded, asked, lambda r, q: find_nearest(r, q, k), k, "double", plain.count())


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all vectors."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return search(rows, rows.where(F.col("vec_id") % 20 == 0))
