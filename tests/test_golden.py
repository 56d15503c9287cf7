"""Reports on the hand-made ledger, checked against answers worked out by hand."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kharcha.operators import accounts, audits, calendars, reports
from tests import fixtures as fx

D = Decimal


@pytest.fixture(scope="module")
def ledger(spark):
    return fx.ledger(spark, with_copy=True)


@pytest.fixture(scope="module")
def users(spark):
    return fx.users(spark)


def by_user(df, key="user_id"):
    return {r[key]: r for r in df.collect()}


def test_spend_summary_and_month_kpis(ledger):
    s = by_user(reports.spend_summary(ledger))
    assert set(s) == {2, 3, 5, 99}
    assert (s[2].total, s[2].txn_count) == (D("10000.00"), 6)
    assert round(s[2].avg_per_txn, 4) == 1666.6667
    assert (s[5].total, s[5].txn_count) == (D("100.00"), 3)
    assert round(s[5].avg_per_txn, 4) == 33.3333
    k = by_user(reports.month_kpis(ledger, fx.AS_OF))
    assert (k[2].month_total, k[2].month_txn_count, k[2].daily_avg) == (D("8499.50"), 4, 849.95)
    assert (k[3].month_total, k[3].month_txn_count, k[3].daily_avg) == (D("2.50"), 1, 0.25)
    assert (k[5].month_total, k[5].month_txn_count, k[5].daily_avg) == (D("0.00"), 0, 0.0)
    assert (k[99].month_total, k[99].daily_avg, k[99].all_time_total) == (D("10.00"), 1.0, D("10.00"))
    assert all(k[u].all_time_total == s[u].total for u in s)


def test_transaction_history_order_and_copies(ledger):
    rows = reports.transaction_history(ledger).collect()
    assert [r.id for r in rows if r.user_id == 2] == [6, 5, 4, 3, 2, 1]
    assert len(rows) == 11  # the stored copy of entry 3 appears once
    assert [r.user_id for r in rows] == sorted(r.user_id for r in rows)


def test_user_ledger_and_month_transactions(ledger):
    assert [r.id for r in reports.user_ledger(ledger, 2).collect()] == [6, 5, 4, 3, 2, 1]
    assert reports.user_ledger(ledger, 4).count() == 0
    march = reports.month_transactions(ledger, 2024, 3).collect()
    assert "id" not in reports.month_transactions(ledger, 2024, 3).columns
    assert [(r.user_id, r.date.day) for r in march] == [(2, 25), (2, 5), (2, 5), (2, 1), (3, 5), (99, 20)]


def test_month_summary_and_daily_totals(ledger):
    feb = reports.month_summary(ledger, 2024, 2).collect()
    assert [(r.user_id, r.period, r.total, r.txn_count) for r in feb] == [(2, "February 2024", D("300.50"), 1)]
    days = {(r.user_id, r.day_of_month): r.amount for r in reports.daily_totals(ledger, 2020, 3).collect()}
    assert days == {(5, 15): D("0.00")}  # a day whose only entry has a NULL amount


def test_category_and_mode_totals(ledger):
    cats = [(r.expense_type, r.amount) for r in reports.category_totals(ledger).collect() if r.user_id == 2]
    assert cats == [(fx.RENT, D("8000.00")), (fx.GIFTS, D("1200.00")), (fx.GROCERIES, D("499.50")), (fx.OTHER, D("300.50"))]
    modes = {r.mode: r.amount for r in reports.mode_totals(ledger).collect() if r.user_id == 2}
    assert modes == {"Cash": D("499.50"), "Online": D("9500.50")}
    assert all(r.mode is not None for r in reports.mode_totals(ledger).collect())


def test_category_share_keeps_legacy_label_apart(ledger):
    rows = {r.expense_type: r for r in reports.category_share(ledger).collect() if r.user_id == 5}
    assert set(rows) == {"Other", fx.OTHER}
    assert (rows["Other"].amount, rows["Other"].share) == (D("40.00"), 1.0)
    assert (rows[fx.OTHER].amount, rows[fx.OTHER].share) == (D("0.00"), 0.0)
    assert rows["Other"].grand_total == D("100.00")
    shares = reports.category_share(ledger).groupBy("user_id").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in shares)


def test_monthly_totals_trend_and_years(ledger):
    m = [(r.period, r.amount) for r in reports.monthly_totals(ledger).collect() if r.user_id == 2]
    assert m == [("Dec 2023", D("1200.00")), ("Feb 2024", D("300.50")), ("Mar 2024", D("8499.50"))]
    trend = reports.monthly_trend(ledger).collect()
    assert {r.user_id for r in trend} == {2, 5} and len(trend) == 5
    years = [(r.user_id, r.year) for r in reports.active_years(ledger).collect()]
    assert years == [(2, 2024), (2, 2023), (3, 2024), (5, 2021), (5, 2020), (99, 2024)]


def test_daily_spend(ledger):
    rows = calendars.daily_spend(ledger, fx.AS_OF).collect()
    assert len(rows) == 30
    per = {(r.user_id, r.day_of_month): r.amount for r in rows}
    assert per[(2, 1)] == D("8000.00") and per[(2, 5)] == D("199.00")
    assert all(per[(99, d)] == 0 for d in range(1, 11))  # only a row after as_of


def test_calendar_cells_and_grid(ledger):
    cells = calendars.calendar_cells(ledger, 2024, 3).collect()
    assert len(cells) == 105
    label = {(r.user_id, r.day_of_month): r.label for r in cells}
    assert label[(3, 5)] == "5 ₹2"  # 2.50 rounds half to even
    assert label[(3, 6)] == "6 —"
    assert all(r.label == "" and r.amount is None for r in cells if r.day_of_month is None)
    grid = {(r.user_id, r.week_index): r for r in calendars.calendar_grid(ledger, 2024, 3).collect()}
    assert max(w for u, w in grid if u == 2) == 4
    assert grid[(2, 0)].amounts == [None, None, None, None, D("8000.00"), D("0.00"), D("0.00")]
    assert grid[(2, 4)].amounts == [D("300.50")] + [D("0.00")] * 6
    feb = calendars.calendar_grid(ledger, 2021, 2).collect()
    assert len(feb) == 4 and all(None not in r.amounts for r in feb)
    mar = calendars.calendar_grid(ledger, 2020, 3).collect()
    assert len(mar) == 6
    assert all(a in (None, D("0.00")) for r in mar for a in r.amounts)


def test_calendar_year_is_twelve_grids(ledger):
    year = calendars.calendar_year(ledger, 2024)
    assert {r.month for r in year.collect()} == {2, 3}
    march = year.where("month = 3").drop("month").orderBy("user_id", "week_index").collect()
    grid = calendars.calendar_grid(ledger, 2024, 3).orderBy("user_id", "week_index").collect()
    assert march == grid


def test_kpi_history_matches_month_kpis(ledger):
    hist = calendars.kpi_history(ledger, "2024-03-01", "2024-03-31")
    day10 = {r.user_id: r for r in hist.where(F.col("as_of") == F.lit(fx.AS_OF)).collect()}
    kpis = by_user(reports.month_kpis(ledger, fx.AS_OF))
    for uid, r in day10.items():
        assert (r.month_total, r.month_txn_count, r.daily_avg) == (
            kpis[uid].month_total,
            kpis[uid].month_txn_count,
            kpis[uid].daily_avg,
        )
    assert day10[2].month_to_date == D("8199.00")
    assert day10[99].month_to_date == D("0.00")


def test_directory_and_count(users):
    rows = accounts.user_directory(users, fx.ADMIN).collect()
    assert [r.username for r in rows] == ["imported", "meera", "ravi", "asha"]
    assert rows[-1].joined_at == "05 Dec 2023, 12:07 AM"
    assert "password_hash" not in accounts.user_directory(users, fx.ADMIN).columns
    assert accounts.user_count(users, fx.ADMIN).first().registered_users == 4


def test_constraint_audit(users, ledger):
    got = {r.rule: r.violations for r in audits.check_constraints(users, ledger).collect()}
    assert len(got) == 8
    assert got["expenses_user_id_orphan"] == 1
    assert got["expenses_id_duplicate"] == 1  # the stored copy of entry 3
    assert sum(got.values()) == 2


def test_orphans_and_future_rows(users, ledger):
    orphans = audits.orphan_expenses(ledger, users).collect()
    assert [(r.user_id, r.entries, r.total) for r in orphans] == [(99, 1, D("10.00"))]
    future = {r.id: r.days_ahead for r in audits.future_dated_expenses(ledger, fx.AS_OF).collect()}
    assert future == {6: 15, 11: 10}
    idle = [r.username for r in audits.accounts_without_expenses(users, ledger, fx.ADMIN).collect()]
    assert idle == ["meera"]


def test_labels(ledger):
    labels = by_user(reports.spend_labels(ledger))
    assert labels[2].label_2 == "₹10,000.00"
    assert labels[3].label_0 == "₹2"
    periods = {(r.year, r.month): r for r in reports.period_labels(ledger).collect()}
    assert (periods[(2024, 3)].short_label, periods[(2024, 3)].long_label, periods[(2024, 3)].month_label) == (
        "Mar 2024",
        "March 2024",
        "March",
    )


def test_duplicate_ids_tell_identical_copies_from_conflicts(spark):
    import datetime as dt

    from kharcha import schema as S

    d = dt.date(2024, 3, 1)
    rows = list(fx.EXPENSE_ROWS) + [
        fx.EXPENSE_ROWS[2],  # an exact copy of entry 3
        (20, 2, d, "Friday", fx.PETS, None, D("1.00"), "Cash"),
        (20, 2, d, "Friday", fx.PETS, "", D("1.00"), "Cash"),  # '' is not NULL
        (21, 2, d, "Friday", None, "Cash", D("1.00"), None),
        (21, 2, d, "Friday", "Cash", None, D("1.00"), None),  # NULLs in other places
        (22, 2, None, None, None, None, None, None),
        (22, 2, None, None, None, None, None, None),
    ]
    ledger = spark.createDataFrame(rows, S.EXPENSES)
    got = {r.id: (r.copies, r.identical) for r in audits.duplicate_entry_ids(ledger).collect()}
    assert got == {3: (2, True), 20: (2, False), 21: (2, False), 22: (2, True)}


def test_category_catalog(spark):
    from kharcha.schema import EXPENSE_CATEGORIES, category_catalog

    rows = category_catalog(spark).orderBy("category_no").collect()
    assert [r.category_no for r in rows] == list(range(1, 26))
    assert [r.expense_type for r in rows] == list(EXPENSE_CATEGORIES)
    assert "️" in rows[0].expense_type  # the dining emoji carries its variation selector
