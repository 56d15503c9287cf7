"""What changed between two versions of the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kharcha.operators.links import stored
from kharcha.schema import LEDGER_COLUMNS

#: Bits of the filter that tells which ids may differ, in words of 64.
FILTER_BITS = 1 << 26
VALUES = [c for c in LEDGER_COLUMNS if c != "id"]


def compare_ledgers(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per entry that only one of two ledger versions holds, or whose values differ.

    ``change`` is ``added``, ``removed`` or ``changed``; ``changed_columns``
    names what differs.  An entry is a distinct id, however often it is stored.

    Only an id and a hash of each row are compared at first.  The values are
    fetched for the few entries whose hashes differ; a small filter that every
    task holds keeps most others from being shuffled for that.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    word, bit = F.floor(place / 64).alias("_word"), F.expr(f"shiftleft(1L, cast(pmod(xxhash64(id), {FILTER_BITS}) % 64 as int))")

    def hashes(ledger: DataFrame, name: str) -> DataFrame:
        empty = {c: F.lit(None).cast("long") for c in ("old", "new") if c != name}
        return ledger.select("id", F.xxhash64(*[F.struct(F.col(c).isNull(), c) for c in VALUES]).alias(name)).withColumns(empty).select("id", "old", "new")

    both = hashes(old, "old").union(hashes(new, "new")).groupBy("id").agg(F.min("old").alias("old"), F.min("new").alias("new"))
    differing = stored(both.where(~F.col("old").eqNullSafe(F.col("new"))).select("id"), "differing")
    # At most one row for each word, however many entries differ.
    marks = F.broadcast(differing.groupBy(word).agg(F.bit_or(bit).alias("_bits")))

    def values(ledger: DataFrame, name: str) -> DataFrame:
        likely = ledger.withColumn("_word", word).join(marks, "_word").where(F.col("_bits").bitwiseAND(bit) != 0)
        return likely.join(differing, "id", "left_semi").select("id", F.struct(*VALUES).alias(name)).groupBy("id").agg(F.min(name).alias(name))

    differs = [F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c)) for c in VALUES]
    is_added, is_removed = F.col("before").isNull(), F.col("after").isNull()
    return values(old, "before").join(values(new, "after"), "id", "full").select(
        "id",
        F.when(is_added, "added").when(is_removed, "removed").otherwise("changed").alias("change"),
        F.when(is_added | is_removed, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs))).alias("changed_columns"),
        "before", "after",
    )
