"""Request batches and store round trips on the hand-made ledger.

Every name, password and request here is made up for the tests.
"""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kharcha import schema as S
from kharcha.operators import accounts, maintenance
from kharcha.plans import cycles
from kharcha.sources.store import LedgerStore, Segment, adopt_tables
from tests import fixtures as fx

NOW = dt.datetime(2024, 3, 10, 9, 0)


@pytest.fixture()
def store(spark, workdir):
    """A store holding the hand-made users and ledger, with the fixture's last ids."""
    s = LedgerStore(spark, os.path.join(workdir, "store"))
    users = s.write_segment("users", fx.users(spark))
    ledger = s.write_segment("expenses", fx.ledger(spark), by_month=True)
    s.publish(None, {"users": [users], "expenses": [ledger]}, {"users": fx.LAST_USER_ID, "expenses": fx.LAST_ENTRY_ID})
    return s


def expense_requests(spark, rows):
    return spark.createDataFrame(rows, S.EXPENSE_REQUESTS)


def status_of(df):
    return {r.request_id: r.status for r in df.collect()}


# ---------------------------------------------------------------- validation


def test_expense_form_checks(spark):
    cat, nan = fx.GROCERIES, float("nan")
    reqs = expense_requests(
        spark,
        [
            (1, 2, "2024-03-01", cat, "", 0.0, "Cash"),
            (2, 2, "2024-03-01", cat, "", -1.0, "Cash"),
            (3, 2, "2024-03-01", cat, "", nan, "Cash"),
            (4, 2, "2024-03-01", cat, "", None, "Cash"),
            (5, 2, "2024-03-01", cat, "", 0.004, "Cash"),
            (6, 2, "2024-02-30", cat, "", 5.0, "Cash"),
            (7, 2, "2024-03-01", "Other", "", 5.0, "Cash"),
            (8, 2, "2024-03-01", cat, "", 5.0, "Card"),
            (9, 2, " 2024-03-01", cat, "", 5.0, "Cash"),
            (10, 2, "2024-03-01", "🛒 groceries", "", 5.0, "Cash"),
            (11, 2, "2024-03-01", cat, "", 0.005, "Online"),
            (12, 2, None, cat, None, 12.345, "Online"),
            (13, 2, "2024-03-01", cat, "", 1e17, "Cash"),
        ],
    )
    got = {r.request_id: r for r in maintenance.validate_expenses(reqs, fx.AS_OF).collect()}
    assert [got[i].status for i in range(1, 6)] == ["bad_amount"] * 5
    assert [got[i].status for i in (6, 7, 8, 9, 10)] == ["bad_date", "bad_category", "bad_mode", "bad_date", "bad_category"]
    assert got[11].status == "ok" and got[11].stored_amount == Decimal("0.01")
    assert got[12].status == "ok" and got[12].stored_amount == Decimal("12.35") and got[12].parsed_date == fx.AS_OF
    assert got[13].status == "bad_amount"
    assert got[6].parsed_date is None


def test_registration_checks(spark):
    reqs = spark.createDataFrame(
        [(1, "", "secret1", "secret1"), (2, "neel", "abc", "abd"), (3, "neel", "abc", "abc"), (4, " Admin ", "secret1", "secret1"), (5, None, "x", "x")],
        S.REGISTRATION_REQUESTS,
    )
    got = status_of(accounts.validate_registrations(reqs, fx.ADMIN))
    assert got == {1: "missing_field", 2: "mismatch", 3: "too_short", 4: "reserved", 5: "missing_field"}
    with pytest.raises(ValueError):
        accounts.validate_registrations(reqs, "Admin")


# ---------------------------------------------------------------- ids


def test_assign_ids_ignores_partitioning(spark):
    rows = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("request_id"))
    a = maintenance.assign_ids(rows.repartition(13), "request_id", 100)
    b = maintenance.assign_ids(rows.orderBy(F.rand(1)).repartition(3), "request_id", 100)
    got_a = {r.request_id: r.id for r in a.collect()}
    got_b = {r.request_id: r.id for r in b.collect()}
    assert got_a == got_b
    assert sorted(got_a.values()) == list(range(101, 5101))
    order = sorted(got_a)
    assert [got_a[k] for k in order] == list(range(101, 5101))


# ---------------------------------------------------------------- appends


# ---------------------------------------------------------------- deletes


def test_requests_without_id_stay_out_of_the_joins(spark, store):
    rows = [(i, None, 2) for i in range(1, 200)] + [(200, 4, 2)]
    out = maintenance.resolve_deletes(store.read("expenses"), spark.createDataFrame(rows, S.DELETE_REQUESTS))
    assert "isnull(id" in out._jdf.queryExecution().executedPlan().toString()
    assert status_of(out) == {i: "not_found" for i in range(1, 200)} | {200: "deleted"}


# ---------------------------------------------------------------- accounts


def test_sign_in_reconciliation(spark):
    reqs = spark.createDataFrame(
        [(1, " Asha ", "example1"), (2, "asha", "wrong"), (3, "nobody", "example1"), (4, "admin", "example0"), (5, "asha", "")],
        S.CREDENTIAL_REQUESTS,
    )
    got = {r.request_id: (r.status, r.user_id, r.is_admin) for r in accounts.match_credentials(fx.users(spark), reqs, fx.ADMIN).collect()}
    assert got == {
        1: ("ok", 2, False),
        2: ("invalid", None, False),
        3: ("invalid", None, False),
        4: ("ok", 1, True),
        5: ("missing_field", None, False),
    }


# ---------------------------------------------------------------- schema upgrade and tables


def test_init_tables_is_idempotent(spark, workdir):
    store = LedgerStore(spark, os.path.join(workdir, "fresh"))
    first = {r.table: (r.created, r.rows) for r in cycles.init_tables(store).collect()}
    second = {r.table: (r.created, r.rows) for r in cycles.init_tables(store).collect()}
    assert first == {"users": (True, 0), "expenses": (True, 0)}
    assert second == {"users": (False, 0), "expenses": (False, 0)}
    assert store.read("expenses").schema.fieldNames() == list(S.LEDGER_COLUMNS)


def test_dataframe_forms_of_append_and_deletes(spark):
    ledger, users = fx.ledger(spark), fx.users(spark)
    reqs = expense_requests(spark, [(1, 3, "2024-03-09", fx.PETS, None, 3.0, "Online")])
    grown = maintenance.append_expenses(ledger, reqs, fx.AS_OF, fx.LAST_ENTRY_ID)
    assert grown.count() == len(fx.EXPENSE_ROWS) + 1
    assert grown.where("id = 13").first().day == "Saturday"
    dels = spark.createDataFrame([(1, 4, 2), (2, 4, 2)], S.DELETE_REQUESTS)
    assert maintenance.delete_expenses(ledger, dels).count() == len(fx.EXPENSE_ROWS) - 1
    offs = spark.createDataFrame([(1, "ravi")], S.USER_DELETE_REQUESTS)
    new_users, new_ledger = accounts.delete_users(users, ledger, offs, fx.ADMIN)
    assert sorted(r.id for r in new_users.collect()) == [1, 2, 4, 5]
    assert 7 not in {r.id for r in new_ledger.collect()}


def test_start_up_sequence_twice(spark, store):
    seeds = spark.createDataFrame([(1, "admin", "another-pass"), (2, "ops", "pw-ops-1")], S.CREDENTIAL_REQUESTS)
    first = {r.step: (r.changed, r.rows_added) for r in cycles.prepare_store_at_start(store, seeds, NOW).collect()}
    second = {r.step: (r.changed, r.rows_added) for r in cycles.prepare_store_at_start(store, seeds, NOW).collect()}
    assert first == {"init_tables": (False, 0), "upgrade_schema": (False, 0), "ensure_accounts": (True, 1)}
    assert second == {"init_tables": (False, 0), "upgrade_schema": (False, 0), "ensure_accounts": (False, 0)}


def test_start_up_upgrades_an_old_ledger(spark, workdir):
    store = LedgerStore(spark, os.path.join(workdir, "old"))
    old = store.new_segment_path("expenses")
    legacy = spark.createDataFrame(
        [(1, "2024-01-01", "Monday", "tea", 5.0, "Cash")], S.LEGACY_EXPENSES
    ).select(F.col("id"), F.to_date("date").alias("date"), "day", "description", F.col("amount").cast(S.MONEY).alias("amount"), "mode")
    legacy.write.parquet(old)
    users = store.write_segment("users", fx.users(spark))
    store.publish(None, {"users": [users], "expenses": [Segment(old)]}, {"users": 5, "expenses": 1})
    assert cycles.upgrade_stored_ledger(store) is True
    row = store.read("expenses").first()
    assert (row.user_id, row.expense_type) == (1, "Other")
    assert cycles.upgrade_stored_ledger(store) is False


def test_loader_refuses_conflicting_files(spark, workdir):
    from kharcha.sources.tables import SchemaConflict, load_ledger

    path = os.path.join(workdir, "bad.parquet")
    fx.ledger(spark).withColumn("amount", F.col("amount").cast("double")).write.parquet(path)
    with pytest.raises(SchemaConflict):
        load_ledger(spark, path)


def test_start_with_an_old_export_of_text_dates(spark, workdir):
    old = spark.createDataFrame(
        [(1, "2019-02-30", "Sat", "tea", float("nan"), "Cash"), (2, "2019-03-01", "Fri", "rice", 12.345, "Cash")],
        "id long, date string, day string, description string, amount double, mode string",
    )
    path = os.path.join(workdir, "old")
    old.write.parquet(path)
    fx.users(spark).write.parquet(os.path.join(workdir, "users"))
    store = adopt_tables(spark, os.path.join(workdir, "store"), {"expenses": path, "users": os.path.join(workdir, "users")}, {"expenses": 2, "users": 9})
    seeds = spark.createDataFrame([], S.CREDENTIAL_REQUESTS)
    first = {r.step: r.changed for r in cycles.prepare_store_at_start(store, seeds, NOW).collect()}
    rows = {r.id: (r.date, r.amount, r.user_id) for r in store.read("expenses").collect()}
    assert first["upgrade_schema"]
    assert rows[1] == (None, None, 1)
    assert (str(rows[2][0]), str(rows[2][1])) == ("2019-03-01", "12.35")
    again = {r.step: r.changed for r in cycles.prepare_store_at_start(store, seeds, NOW).collect()}
    assert not any(again.values())
