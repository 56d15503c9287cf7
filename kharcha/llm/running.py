"""Running totals inside large groups, without bringing a group into one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_starts(
    rows: DataFrame,
    group: str,
    slice_of: Column,
    order: Sequence[str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add, under each name in ``amounts``, the sum of that amount over the rows that come earlier in the same group.

    Rows of a group are ordered by slice number first and by ``order`` inside
    a slice.  ``slice_of`` must spread a group's rows evenly over its slices,
    so a group that holds a third of the table is summed in as many tasks as it
    has slices; only one total per group and slice is summed in one place.
    Null groups count as a group.  ``rows`` is read twice and must give the
    same rows both times.
    """
    sliced = rows.withColumn("_slice", slice_of)
    totals = sliced.groupBy(group, "_slice").agg(*[F.sum(amount).alias(f"_sum_{name}") for name, amount in amounts.items()])
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col(group).alias("_group"),
        F.col("_slice").alias("_of"),
        *[F.coalesce(F.sum(f"_sum_{name}").over(before), F.lit(0)).alias(f"_offset_{name}") for name in amounts],
    )
    inside = (
        Window.partitionBy(group, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    )
    # Merged, as either side may be far larger than the planner expects of exploded rows.
    placed = sliced.withColumns(
        {f"_inside_{name}": F.coalesce(F.sum(amount).over(inside), F.lit(0)) for name, amount in amounts.items()}
    ).join(offsets.hint("merge"), F.col(group).eqNullSafe(F.col("_group")) & (F.col("_slice") == F.col("_of")))
    sums = [(F.col(f"_offset_{name}") + F.col(f"_inside_{name}")).cast("long").alias(name) for name in amounts]
    return placed.select(*rows.columns, *sums)


def running_start(
    rows: DataFrame,
    group: str,
    slice_of: Column,
    order: Sequence[str],
    amount: Column,
    name: str,
) -> DataFrame:
    """Add ``name``, the sum of one amount over the rows that come earlier in the same group; see :func:`running_starts`."""
    return running_starts(rows, group, slice_of, order, {name: amount})
