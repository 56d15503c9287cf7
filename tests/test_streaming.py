"""Streaming jobs: micro-batches, stops and restarts give the batch result.

All requests and entries here are made up for the tests.
"""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from kharcha.operators import reports
from kharcha.sources.store import LedgerStore
from kharcha.streaming import kpis, requests
from tests import fixtures as fx


def make_store(spark, folder):
    s = LedgerStore(spark, folder)
    users = s.write_segment("users", fx.users(spark))
    ledger = s.write_segment("expenses", fx.ledger(spark), by_month=True)
    s.publish(None, {"users": [users], "expenses": [ledger]}, {"users": fx.LAST_USER_ID, "expenses": fx.LAST_ENTRY_ID})
    return s


@pytest.fixture()
def store(spark, workdir):
    return make_store(spark, os.path.join(workdir, "store"))


def land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_live_month_figures_count_late_copies_once(spark, workdir):
    store = LedgerStore(spark, os.path.join(workdir, "live"))
    store.ensure_started()
    ledger = fx.ledger(spark)
    landing, ckpt = os.path.join(workdir, "landing"), os.path.join(workdir, "ckpt")
    land(ledger.where("id <= 6"), landing)
    kpis.stream_month_kpis(store, landing, ckpt, fx.AS_OF, files_per_batch=1).awaitTermination()
    land(ledger.where("id > 4"), landing)  # ids 5 and 6 arrive again, late
    kpis.stream_month_kpis(store, landing, ckpt, fx.AS_OF, files_per_batch=1).awaitTermination()
    live = {r.user_id: tuple(r) for r in kpis.live_month_kpis(store).collect()}
    batch = {r.user_id: tuple(r) for r in reports.month_kpis(ledger, fx.AS_OF).collect()}
    assert live == batch
    assert live[2][1] == Decimal("8499.50")


def test_approximate_active_users_within_five_percent(spark):
    from tests.conftest import sf_dir
    from kharcha.sources.tables import load_ledger, table_path

    ledger = load_ledger(spark, table_path(sf_dir("0.1"), "expenses"))
    approx = {(r.year, r.month): r.active_users for r in reports.approx_monthly_active_users(ledger).collect()}
    exact = {
        (r.year, r.month): r.n
        for r in ledger.where("date IS NOT NULL")
        .groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(F.countDistinct("user_id").alias("n"))
        .collect()
    }
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_live_figures_hold_one_row_for_each_owner(spark, workdir):
    store = LedgerStore(spark, os.path.join(workdir, "batches"))
    store.ensure_started()
    ledger = fx.ledger(spark)
    landing, ckpt = os.path.join(workdir, "landing"), os.path.join(workdir, "ckpt")
    for lo in range(1, 12, 3):
        land(ledger.where(f"id >= {lo} AND id < {lo + 3}"), landing)
    provider = spark.conf.get(kpis.STATE_STORE)
    kpis.stream_month_kpis(store, landing, ckpt, fx.AS_OF, files_per_batch=1).awaitTermination()
    assert spark.conf.get(kpis.STATE_STORE) == provider
    live = sorted(map(tuple, kpis.live_month_kpis(store).collect()))
    assert live == sorted(map(tuple, reports.month_kpis(ledger, fx.AS_OF).collect()))


def test_changed_figures_replace_old_ones(spark):
    known = spark.createDataFrame([(1, 10), (2, 20), (None, 30)], "user_id long, n long")
    changed = spark.createDataFrame([(2, 21), (None, 31), (3, 40)], "user_id long, n long")
    assert {tuple(r) for r in kpis.with_changed(known, changed).collect()} == {(1, 10), (2, 21), (None, 31), (3, 40)}
    assert kpis.with_changed(None, changed) is changed
