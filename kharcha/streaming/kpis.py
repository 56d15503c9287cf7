"""Live month figures: every owner's current-month and all-time totals kept
up to date while ledger rows stream in.

The ledger stream may deliver a row more than once, however late.  Spark's
streaming ``dropDuplicates`` on ``id`` keeps the ids seen so far in state
(use the RocksDB state store for large ledgers), and a streaming aggregation
per owner keeps the running sums.  In update mode each micro-batch emits
only the owners whose figures changed.  One join puts them in the place of
their old rows, and the table, one row for each owner, is written whole.
Restarts resume from the checkpoint with both states intact, so nothing is
counted twice; a replayed micro-batch puts the same figures in place again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kharcha import schema as S
from kharcha.functions.dates import as_date, in_range, month_bounds
from kharcha.functions.money import money_sum
from kharcha.sources.store import LedgerStore

TABLE = "live_month_kpis"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def month_kpi_stream(ledger_stream: DataFrame, as_of) -> DataFrame:
    """Streaming aggregation of distinct entries into per-owner month figures."""
    as_of = as_date(as_of)
    first, nxt = month_bounds(as_of.year, as_of.month)
    in_m = in_range(F.col("date"), first, nxt)
    return (
        ledger_stream.select("id", "user_id", "date", "amount")
        .dropDuplicates(["id"])
        .groupBy("user_id")
        .agg(
            money_sum(F.when(in_m, F.col("amount"))).alias("month_total"),
            F.count_if(F.coalesce(in_m, F.lit(False))).alias("month_txn_count"),
            money_sum(F.col("amount")).alias("all_time_total"),
        )
        .select(
            "user_id",
            "month_total",
            "month_txn_count",
            (F.col("month_total").cast("double") / F.lit(float(as_of.day))).alias("daily_avg"),
            "all_time_total",
        )
    )


def stream_month_kpis(
    store: LedgerStore,
    source: str,
    checkpoint: str,
    as_of,
    files_per_batch: int | None = None,
    available_now: bool = True,
    rocksdb_state: bool = True,
) -> StreamingQuery:
    """Keep the ``live_month_kpis`` store table current as ledger files land in ``source``.

    Every micro-batch writes one row for each owner, so let a batch take many
    files (by default all that have arrived).
    """
    spark = store.spark
    reader = spark.readStream.schema(S.EXPENSES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    figures = month_kpi_stream(reader.parquet(source), as_of)

    def merge(batch: DataFrame, batch_id: int) -> None:
        base = store.require_current()
        seg = store.write_segment(TABLE, with_changed(store.read(TABLE, base), batch))
        store.publish(base, {TABLE: [seg]}, {}, note=f"month figures stream batch {batch_id}")

    writer = figures.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    before = spark.conf.get(STATE_STORE)
    if rocksdb_state:
        spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()  # the query keeps the settings it starts with
    finally:
        spark.conf.set(STATE_STORE, before)


def with_changed(known: DataFrame | None, changed: DataFrame) -> DataFrame:
    """``known`` figures with those of the ``changed`` owners in place of their old ones."""
    if known is None:
        return changed
    old, new = known.select(F.struct("*").alias("old")), changed.select(F.struct("*").alias("new"))
    both = old.join(new, F.col("old.user_id").eqNullSafe(F.col("new.user_id")), "full_outer")
    return both.select(F.coalesce("new", "old").alias("row")).select("row.*")


def live_month_kpis(store: LedgerStore) -> DataFrame | None:
    """Current figures of every owner seen so far."""
    return store.read(TABLE)
