"""Physical-plan checks: pushed filters, pruned columns and partitions, no
Python workers, and no repeated de-duplication shuffle."""

import datetime as dt
import os

from kharcha.operators import calendars, reports
from kharcha.operators.entries import distinct_entries
from kharcha.plans import jobs
from kharcha.sources.tables import load_ledger, table_path
from tests import fixtures as fx
from tests.conftest import sf_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_filter_reaches_the_scan(spark):
    df = jobs.month_summary(spark, sf_dir("0.01"), 2025, 3)
    text = plan(df)
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2025-03-01), LessThan(date,2025-04-01)]" in text


def test_scans_read_only_needed_columns(spark):
    text = plan(jobs.spend_summary(spark, sf_dir("0.01")))
    assert "ReadSchema: struct<id:bigint,user_id:bigint,amount:decimal(18,2)>" in text


def test_no_python_workers_in_any_report(spark):
    root = sf_dir("0.01")
    for job in (
        jobs.month_kpis,
        jobs.category_share,
        jobs.calendar_grid,
        jobs.calendar_year,
        jobs.kpi_history,
        jobs.daily_spend,
        jobs.audit_constraints,
        jobs.duplicate_entry_ids,
    ):
        text = plan(job(spark, root))
        assert "Python" not in text and "ArrowEval" not in text, job.__name__


def test_checkpointed_entries_are_not_shuffled_again(spark):
    ledger = load_ledger(spark, table_path(sf_dir("0.01"), "expenses"))
    entries = distinct_entries(ledger).checkpoint(eager=True)
    again = distinct_entries(entries, ["user_id", "amount"], distinct=True)
    assert "Exchange" not in plan(again)
    headline = reports.headline_figures(entries, "2025-03-15", distinct=True)
    assert plan(headline).count("Exchange hashpartitioning") == 1  # only the per-owner aggregation


def test_calendar_reports_keep_groups_bounded(spark):
    # The day map per owner and month is built from per-day partial sums, so
    # the collect runs over at most 31 rows per group.
    text = plan(calendars.calendar_grid(fx.ledger(spark), 2024, 3))
    assert "collect_list" in text and text.count("HashAggregate") >= 4
    text = plan(reports.monthly_trend(fx.ledger(spark)))
    assert "Window" in text


def test_breakdowns_use_hash_aggregates(spark):
    ledger = fx.ledger(spark)
    for report in (reports.category_totals, reports.mode_totals, reports.category_share, reports.mode_share):
        assert "SortAggregate" not in plan(report(ledger))
