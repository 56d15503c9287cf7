"""The unit every report counts: one ledger entry per distinct id.

Copies of a row share its id (a storage fault, not a second purchase), so
reports first keep one row per id.  Only the columns a report needs are
kept before the de-duplication, which shuffles on ``id``: the id is unique
per entry, so this shuffle is evenly spread even when one account owns a
large share of the ledger.  Aggregations that follow run partially on the
map side of their own shuffle, so a hot account never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kharcha.schema import LEDGER_COLUMNS


def distinct_entries(ledger: DataFrame, columns: Sequence[str] | None = None, distinct: bool = False) -> DataFrame:
    """One row per ledger id, projected to ``columns`` (``id`` is always kept).

    ``distinct=True`` states that ``ledger`` already holds one row per id
    (for example the checkpointed output of this function), and skips the
    de-duplication shuffle.
    """
    cols = list(columns) if columns else list(LEDGER_COLUMNS)
    if "id" not in cols:
        cols = ["id", *cols]
    projected = ledger.select(*cols)
    # Copies are whole-row copies, so comparing all columns keeps one row per id and lets Spark use a hash aggregate.
    return projected if distinct else projected.distinct()


def distinct_by_sorting(rows: DataFrame) -> DataFrame:
    """``rows`` without repeats, for ledgers of which nearly every row is kept.

    ``distinct()`` first gathers the rows of each file split in a hash table,
    which then holds almost the whole split.  Here rows are only sorted, after the shuffle.
    """
    same = Window.partitionBy(*rows.columns).orderBy(rows.columns[0])
    return rows.withColumn("_before", F.lag(F.lit(True)).over(same)).where("_before is null").drop("_before")
