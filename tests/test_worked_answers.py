"""Reports, audits and whole cycles on the hand-made ledger, with answers worked out by hand.

All requests are made up for the tests.
"""

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from kharcha import schema as S
from kharcha.operators import accounts, audits, calendars, reports
from kharcha.plans import cycles
from kharcha.streaming import requests
from tests import fixtures as fx
from tests.test_streaming import land, make_store

NOW = dt.datetime(2024, 3, 10, 9, 0)


@pytest.fixture(scope="module")
def ledger(spark):
    return fx.ledger(spark, with_copy=True)


@pytest.fixture()
def store(spark, workdir):
    return make_store(spark, os.path.join(workdir, "store"))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_dashboard_of_one_owner(ledger):
    (found,) = rows(reports.user_dashboard(ledger, 2, fx.AS_OF))
    assert found[:3] == (2, D("10000.00"), 6)
    assert found[3] == pytest.approx(10000 / 6)
    assert found[4:] == (D("8499.50"), 4, 849.95)
    assert rows(reports.user_dashboard(ledger, 4, fx.AS_OF)) == []


def test_mode_share_leaves_out_entries_without_mode(ledger):
    found = {(r.user_id, r.mode): (r.amount, r.share, r.grand_total) for r in reports.mode_share(ledger).collect()}
    assert found == {
        (2, "Online"): (D("9500.50"), 0.95005, D("10000.00")),
        (2, "Cash"): (D("499.50"), 0.04995, D("10000.00")),
        (3, "Cash"): (D("2.50"), 1.0, D("2.50")),
        (5, "Cash"): (D("40.00"), 1.0, D("100.00")),
        (5, "Online"): (D("0.00"), 0.0, D("100.00")),
        (99, "Cash"): (D("10.00"), 1.0, D("10.00")),
    }


def test_every_month_summary(ledger):
    assert sorted(rows(reports.all_month_summaries(ledger))) == [
        (2, 2023, 12, "December 2023", D("1200.00"), 1),
        (2, 2024, 2, "February 2024", D("300.50"), 1),
        (2, 2024, 3, "March 2024", D("8499.50"), 4),
        (3, 2024, 3, "March 2024", D("2.50"), 1),
        (5, 2020, 3, "March 2020", D("0.00"), 1),
        (5, 2021, 2, "February 2021", D("100.00"), 2),
        (99, 2024, 3, "March 2024", D("10.00"), 1),
    ]


def test_month_layouts(ledger):
    assert sorted(rows(calendars.month_geometry(ledger))) == [
        (2020, 3, 6, 31, 6), (2021, 2, 0, 28, 4), (2023, 12, 4, 31, 5), (2024, 2, 3, 29, 5), (2024, 3, 4, 31, 5),
    ]


def test_stored_values(ledger):
    found = dict(rows(audits.stored_value_audit(ledger.union(ledger))))
    assert found == {
        "date_null": 0, "amount_null": 1, "amount_not_positive": 0, "expense_type_null": 1,
        "expense_type_unknown": 1, "mode_null": 1, "mode_unknown": 0, "description_null": 1,
    }
    assert set(dict(rows(audits.stored_value_audit(ledger.where("false")))).values()) == {0}
    assert rows(audits.unknown_categories(ledger)) == [("Other", 1, 1)]


def test_weekdays(ledger):
    assert rows(audits.weekday_consistency(ledger)) == []
    wrong = ledger.withColumn("day", F.when(F.col("id") == 3, "friday").when(F.col("id") != 7, F.col("day")))
    assert sorted(rows(audits.weekday_consistency(wrong))) == [
        (3, 2, dt.date(2024, 3, 1), "friday", "Friday"), (7, 3, dt.date(2024, 3, 5), None, "Tuesday"),
    ]


def test_accounts_with_spend_and_bad_names(spark, ledger):
    users = fx.users(spark)
    found = [(r.id, r.total, r.txn_count) for r in accounts.directory_with_spend(users, ledger, fx.ADMIN).collect()]
    assert found == [(5, D("100.00"), 3), (4, D("0.00"), 0), (3, D("2.50"), 1), (2, D("10000.00"), 6)]
    odd = spark.createDataFrame([(7, " Zoë", "x", None), (8, "", "x", None), (9, "zoë", "x", None)], S.USERS)
    assert sorted(rows(audits.username_normalization_audit(odd))) == [(7, " Zoë", "zoë", "not_normalized"), (8, "", "", "empty")]


def test_refreshed_dashboards(store):
    found = {r.user_id: r for r in cycles.refresh_dashboards(store, fx.AS_OF).collect()}
    assert set(found) == {2, 3, 5, 99}
    assert (found[2].total, found[2].month_total, found[2].month_txn_count) == (D("10000.00"), D("8499.50"), 4)
    assert store.read("dashboard_monthly_trend").where("user_id = 2").count() == 3
    assert store.read("dashboard_category_share").where("user_id = 3").count() == 1


def test_deletes_streamed_with_a_restart(spark, store, workdir):
    landing, checkpoint = os.path.join(workdir, "landing"), os.path.join(workdir, "checkpoint")
    wanted = {1: "deleted", 2: "not_found", 3: "not_found", 4: "deleted"}
    for batch in ([(1, 4, 2), (2, 7, 2)], [(3, 4, 2), (4, 7, 3)]):
        land(spark.createDataFrame(batch, S.DELETE_REQUESTS), landing)
        requests.stream_delete_requests(store, landing, checkpoint).awaitTermination()
    assert {r.request_id: r.status for r in requests.logged_outcomes(store, "delete_requests").collect()} == wanted
    assert {r.id for r in store.read("expenses").collect()} == set(range(1, 12)) - {4, 7}


def daily_batches(spark):
    return {
        "bootstrap_accounts": spark.createDataFrame([(1, "admin", "example"), (2, "auditor", "example")], S.CREDENTIAL_REQUESTS),
        "registration_requests": spark.createDataFrame([(1, " Kiran ", "example9", "example9")], S.REGISTRATION_REQUESTS),
        "expense_requests": spark.createDataFrame([(1, 3, "2024-03-09", fx.PETS, "", 5.0, "Cash")], S.EXPENSE_REQUESTS),
        "delete_requests": spark.createDataFrame([(1, 13, 3), (2, 1, 3)], S.DELETE_REQUESTS),
        "user_delete_requests": spark.createDataFrame([(1, "asha"), (2, "admin")], S.USER_DELETE_REQUESTS),
    }


def test_daily_cycle(spark, store):
    found = cycles.apply_daily_changes(store, daily_batches(spark), fx.AS_OF, NOW, fx.ADMIN)
    ids = {(r.source, r.request_id): r.id for r in found.collect()}
    assert ids == {
        ("bootstrap_accounts", 1): None, ("bootstrap_accounts", 2): 6, ("registration_requests", 1): 7,
        ("expense_requests", 1): 13, ("delete_requests", 1): 13, ("delete_requests", 2): None,
        ("user_delete_requests", 1): 2, ("user_delete_requests", 2): None,
    }
    assert {r.id for r in store.read("expenses").collect()} == {7, 8, 9, 10, 11}
    assert {r.username for r in store.read("users").collect()} == {"admin", "auditor", "imported", "kiran", "meera", "ravi"}
    # Only the entry of the unknown owner 99 breaks a rule.
    assert {r.rule for r in store.read("audit").where("violations > 0").collect()} == {"expenses_user_id_orphan"}
