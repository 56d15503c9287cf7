"""Stable sharding by jump consistent hashing.

A document's shard follows from its key and the number of shards alone, with
no table of ring positions.  When a shard is appended, only the rows that the
new shard takes over move; all others stay where they were.

Everything is built from Spark's own column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kharcha.llm.running import running_start

#: Jumps followed for every row; the few rows that need more get them in a second pass.
COMMON_JUMPS = 64
#: Slices of a shard that are numbered independently.
SLOT_SLICES = 1024


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards - 1``, of a key; a null key counts as one more key.

    The key seeds a chain of 64-bit hashes, which serves as its random
    sequence.  From bucket ``b`` the key jumps to ``floor((b + 1) / u)`` for
    the next number ``u`` of (0, 1], until it would leave the range; the last
    bucket inside is its shard.  The number of jumps grows with the logarithm
    of ``shards``.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(state: Column, _: Column) -> Column:
        seed = F.xxhash64(state["seed"])
        u = (F.shiftrightunsigned(seed, 33) + F.lit(1)) / F.lit(float(1 << 31))
        to = F.floor((state["next"] + F.lit(1)) / u).cast("long")
        moved = F.struct(seed.alias("seed"), state["next"].alias("at"), to.alias("next"))
        return F.when(state["next"] < F.lit(shards), moved).otherwise(state)

    start = F.struct(
        F.xxhash64(key).alias("seed"), F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next")
    )
    end = F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, COMMON_JUMPS))), start, jump)
    if shards > COMMON_JUMPS:
        rest = F.when(end["next"] < F.lit(shards), F.sequence(F.lit(1), F.lit(shards))).otherwise(
            F.array().cast("array<int>")
        )
        end = F.aggregate(rest, end, jump)
    return end["at"].cast("int")


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every document in a shard and number the documents of each shard.

    Returns the key, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard``, ``slot`` (0, 1, 2... without gaps within the shard) and
    ``grown_shard``, the shard it would have with one more shard.

    A null text has size 1 and the checksum of no bytes.  Repeated rows each
    get a slot of their own in the same shard.  Other columns are ignored; an
    empty table gives an empty result.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    placed = docs.select(
        F.col(key),
        (F.octet_length(body) + F.lit(1)).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        jump_shard(F.col(key), shards).alias("shard"),
        jump_shard(F.col(key), shards + 1).alias("grown_shard"),
    )
    # Key and checksum spread the rows: neither a null key nor a much copied text fills one slice.
    part = F.pmod(F.xxhash64(F.lit("slot"), F.col(key), F.col("text_crc32")), F.lit(SLOT_SLICES))
    return running_start(placed, "shard", part, [key, "text_crc32", "size"], F.lit(1), "slot")


def sharded_documents(spark: SparkSession, sf_dir: str, shards: int = 8) -> DataFrame:
    """All documents in ``shards`` shards that depend on document and shard count only."""
    placed = shard_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
