"""Streaming maintenance: expense forms and delete requests applied as they arrive.

Requests land as Parquet files in a folder, in ``request_id`` order.  A
Structured Streaming query reads the folder and hands every micro-batch to
the same store steps the batch jobs use, each micro-batch publishing one
store version.  Restarts resume from the query's checkpoint; a micro-batch
replayed after a crash finds its requests already in the store's request
log and skips them, so no request is applied twice and ids stay gap-free.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kharcha import schema as S
from kharcha.plans import maintenance as M
from kharcha.sources.store import LedgerStore


class OutOfOrderBatch(RuntimeError):
    """A micro-batch holds a request older than one already applied."""


def _check_order(change: M.Change, kind: str, batch: DataFrame) -> None:
    """Refuse a micro-batch holding an unhandled request older than one already applied.

    The largest handled request id is kept in the store's manifest, so the
    check reads only the micro-batch and the matching slice of the log.
    """
    newest_applied = change.last_ids.get(M.handled_key(kind))
    if newest_applied is None:
        return
    older = batch.where(F.col("request_id") < F.lit(newest_applied))
    rng = M.request_range(older)
    if rng[0] is None:
        return
    unhandled = M.unhandled_requests(change, kind, older, rng)
    oldest_new = unhandled.agg(F.min("request_id")).first()[0]
    if oldest_new is not None:
        raise OutOfOrderBatch(f"request {oldest_new} arrived after request {newest_applied} was applied")


def _run(
    spark: SparkSession,
    source: str,
    schema,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    files_per_batch: int | None,
    available_now: bool,
) -> StreamingQuery:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(source).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_expense_requests(
    store: LedgerStore,
    source: str,
    checkpoint: str,
    as_of,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Validate and append expense forms from ``source`` as they arrive.

    With ``available_now`` the query processes what has landed and stops;
    otherwise it keeps running until stopped.  Ids continue from the store's
    last issued id, in ``request_id`` order across all micro-batches.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        change = M.Change(store)
        _check_order(change, "expense_requests", batch)
        M.append_expense_requests(change, batch, as_of)
        change.publish(f"expense stream batch {batch_id}")

    return _run(store.spark, source, S.EXPENSE_REQUESTS, checkpoint, handle, files_per_batch, available_now)


def stream_delete_requests(
    store: LedgerStore,
    source: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Apply owner-checked delete requests from ``source`` as they arrive.

    Each micro-batch that removes entries writes the surviving ledger, and is
    published as a complete new version before the next one starts; so let
    micro-batches be large.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        change = M.Change(store)
        _check_order(change, "delete_requests", batch)
        M.delete_expense_requests(change, batch)
        change.publish(f"delete stream batch {batch_id}")

    return _run(store.spark, source, S.DELETE_REQUESTS, checkpoint, handle, files_per_batch, available_now)


def logged_outcomes(store: LedgerStore, kind: str) -> DataFrame:
    """Every outcome the store has logged for request kind ``kind``."""
    return store.read(M.LOGS[kind])
