"""Streaming jobs over a folder of Parquet tables: each table is read as a stream until all of it is handled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kharcha.plans import params as P
from kharcha.plans.store_jobs import open_store
from kharcha.session import scratch_path
from kharcha.sources.store import LedgerStore
from kharcha.sources.tables import table_path
from kharcha.streaming import kpis, requests


def streamed(sf_dir: str, name: str) -> str:
    """The table's path as a pattern: a stream takes a plain path for a folder, but a table may be one file."""
    return table_path(sf_dir, f"{{{name}}}")


def stream_expense_requests(spark: SparkSession, sf_dir: str, as_of=P.AS_OF) -> DataFrame:
    """Append submitted expense forms to the ledger as they arrive; returns their outcomes."""
    store = open_store(spark, sf_dir, "expense-stream")
    source = streamed(sf_dir, "expense_requests")
    requests.stream_expense_requests(store, source, scratch_path(spark, "stream"), as_of).awaitTermination()
    return requests.logged_outcomes(store, "expense_requests").select(
        "request_id", "status", "id", "user_id", "date", "day", "amount"
    )


def stream_delete_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delete entries as requests arrive; returns the requests' outcomes."""
    store = open_store(spark, sf_dir, "delete-stream")
    source = streamed(sf_dir, "delete_requests")
    requests.stream_delete_requests(store, source, scratch_path(spark, "stream")).awaitTermination()
    return requests.logged_outcomes(store, "delete_requests").select("request_id", "status", "removed_rows")


def stream_month_kpis(spark: SparkSession, sf_dir: str, as_of=P.AS_OF) -> DataFrame:
    """Every owner's month figures, kept up to date while ledger rows arrive."""
    store = LedgerStore(spark, scratch_path(spark, "kpi-stream"))
    store.ensure_started()
    source = streamed(sf_dir, "expenses")
    kpis.stream_month_kpis(store, source, scratch_path(spark, "stream"), as_of).awaitTermination()
    return kpis.live_month_kpis(store)
