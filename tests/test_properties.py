"""Invariants between reports on random small ledgers (generated for the test)."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kharcha import schema as S
from kharcha.operators import calendars, reports

AS_OF = dt.date(2024, 3, 10)

row = st.tuples(
    st.integers(min_value=1, max_value=40),  # id (small range, so copies occur)
    st.integers(min_value=1, max_value=4),  # owner
    st.one_of(st.none(), st.dates(min_value=dt.date(2023, 11, 1), max_value=dt.date(2024, 4, 30))),
    st.one_of(st.none(), st.sampled_from(["🛒 Groceries", "Other", "📦 Other"])),
    st.one_of(st.none(), st.decimals(min_value=-50, max_value=5000, places=2, allow_nan=False)),
    st.one_of(st.none(), st.sampled_from(["Cash", "Online"])),
)


def build(spark, rows):
    # Rows sharing an id are made copies of the first one, as stored copies are.
    first = {}
    for r in rows:
        first.setdefault(r[0], r)
    full = [
        (i, u, d, None if d is None else d.strftime("%A"), t, "", a, m) for (i, u, d, t, a, m) in (first[r[0]] for r in rows)
    ]
    return spark.createDataFrame(full, S.EXPENSES)


def total_by_user(df, col="amount"):
    return {r.user_id: r.s for r in df.groupBy("user_id").agg(F.sum(col).alias("s")).collect()}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=30))
def test_report_invariants(spark, rows):
    ledger = build(spark, rows)
    summary = {r.user_id: r for r in reports.spend_summary(ledger).collect()}
    no_null_keys = ledger.where("expense_type IS NOT NULL AND mode IS NOT NULL AND date IS NOT NULL")
    clean = {r.user_id: r.total for r in reports.spend_summary(no_null_keys).collect()}
    for part in (reports.category_totals(no_null_keys), reports.mode_totals(no_null_keys), reports.monthly_totals(no_null_keys)):
        assert total_by_user(part) == clean

    for r in reports.category_share(ledger).groupBy("user_id").agg(F.sum("share").alias("s")).collect():
        assert r.s is None or abs(r.s - 1.0) < 1e-9

    month = {r.user_id: r.total for r in reports.month_summary(ledger, 2024, 3).collect()}
    cells = total_by_user(calendars.calendar_cells(ledger, 2024, 3))
    assert {u: Decimal(v) for u, v in cells.items()} == month

    kpis = {r.user_id: r for r in reports.month_kpis(ledger, AS_OF).collect()}
    assert set(kpis) == set(summary)
    series = total_by_user(calendars.daily_spend(ledger, AS_OF))
    future = total_by_user(ledger.dropDuplicates(["id"]).where(F.col("date") > F.lit(AS_OF)).where(F.month("date") == 3))
    for u, k in kpis.items():
        assert k.all_time_total == summary[u].total
        if u in series:
            assert series[u] + (future.get(u) or 0) == k.month_total

    shuffled = ledger.repartition(7, "amount")
    assert sorted(map(tuple, reports.monthly_trend(shuffled).collect())) == sorted(
        map(tuple, reports.monthly_trend(ledger).collect())
    )
