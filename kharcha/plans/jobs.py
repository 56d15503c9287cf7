"""Ready-made report jobs over a folder of Parquet tables.

Each job takes a session and ``root``, the folder holding ``expenses.parquet``,
``users.parquet`` and the request tables, reads what it needs with the
declared schemas and returns the report as a lazy DataFrame.  Parameters
default to :mod:`kharcha.plans.params`.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from kharcha.operators import audits, budgets, calendars, habits, payees, reports, suggestions
from kharcha.operators.links import stored
from kharcha.plans import params as P
from kharcha.session import scratch_path
from kharcha.sources.tables import load_ledger, load_users, read_ledger, table_path

log = logging.getLogger(__name__)


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_ledger(spark, table_path(root, "expenses"))


def _users(spark: SparkSession, root: str) -> DataFrame:
    return load_users(spark, table_path(root, "users"))


# ---------------------------------------------------------------- listings


def load_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    """Every stored ledger row with the declared column order and types; refused if any file disagrees."""
    return load_ledger(spark, table_path(root, "expenses"))


def transaction_history(spark: SparkSession, root: str) -> DataFrame:
    """Every entry once, per owner newest date first, as the history listing shows it."""
    return reports.transaction_history(_ledger(spark, root))


def user_ledger(spark: SparkSession, root: str, user_id: int = P.USER_ID) -> DataFrame:
    """One owner's entries, newest first, as their signed-in history shows them."""
    return reports.user_ledger(_ledger(spark, root), user_id)


def month_transactions(spark: SparkSession, root: str, year: int = P.YEAR, month: int = P.MONTH) -> DataFrame:
    """All entries of one calendar month without ids, per owner newest first."""
    return reports.month_transactions(_ledger(spark, root), year, month)


# ---------------------------------------------------------------- figures


def spend_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each owner's all-time total, entry count and average per entry."""
    return reports.spend_summary(_ledger(spark, root))


def spend_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each owner's all-time total as rupee labels at two and zero decimals."""
    return reports.spend_labels(_ledger(spark, root))


def month_kpis(spark: SparkSession, root: str, as_of=P.AS_OF) -> DataFrame:
    """Each owner's current-month total, count and daily average with the all-time total."""
    return reports.month_kpis(_ledger(spark, root), as_of)


def user_dashboard(spark: SparkSession, root: str, user_id: int = P.USER_ID, as_of=P.AS_OF) -> DataFrame:
    """One signed-in owner's headline figures at the reporting day."""
    return reports.user_dashboard(_ledger(spark, root), user_id, as_of)


def month_summary(spark: SparkSession, root: str, year: int = P.YEAR, month: int = P.MONTH) -> DataFrame:
    """Total and entry count per owner for one chosen month, labelled like 'March 2024'."""
    return reports.month_summary(_ledger(spark, root), year, month)


def all_month_summaries(spark: SparkSession, root: str) -> DataFrame:
    """The month browser's summary for every owner and every month with entries."""
    return reports.all_month_summaries(_ledger(spark, root))


def monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Spend per owner and month with entries, oldest first, labelled like 'Mar 2024'."""
    return reports.monthly_totals(_ledger(spark, root))


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """The month-over-month series, for owners with at least two months of entries."""
    return reports.monthly_trend(_ledger(spark, root))


def active_years(spark: SparkSession, root: str) -> DataFrame:
    """Years with entries per owner, newest first, for the year pickers."""
    return reports.active_years(_ledger(spark, root))


def daily_totals(spark: SparkSession, root: str, year: int = P.YEAR, month: int = P.MONTH) -> DataFrame:
    """Spend per owner for each day of one month that has an entry."""
    return reports.daily_totals(_ledger(spark, root), year, month)


def period_labels(spark: SparkSession, root: str) -> DataFrame:
    """The three month labels for every month that has ledger entries."""
    return reports.period_labels(_ledger(spark, root))


def approx_monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct owners recording expenses in each month."""
    return reports.approx_monthly_active_users(_ledger(spark, root))


def category_totals(spark: SparkSession, root: str) -> DataFrame:
    """All-time spend per owner and category, largest first."""
    return reports.category_totals(_ledger(spark, root))


def mode_totals(spark: SparkSession, root: str) -> DataFrame:
    """All-time spend per owner and payment mode."""
    return reports.mode_totals(_ledger(spark, root))


def category_share(spark: SparkSession, root: str) -> DataFrame:
    """Each category's share of an owner's all-time spend, with the pie's grand total."""
    return reports.category_share(_ledger(spark, root))


def mode_share(spark: SparkSession, root: str) -> DataFrame:
    """Each payment mode's share of an owner's all-time spend, with the donut's grand total."""
    return reports.mode_share(_ledger(spark, root))


# ---------------------------------------------------------------- calendars


def daily_spend(spark: SparkSession, root: str, as_of=P.AS_OF) -> DataFrame:
    """Month-to-date daily series per owner with zeros for quiet days, for the bar chart."""
    return calendars.daily_spend(_ledger(spark, root), as_of)


def calendar_cells(spark: SparkSession, root: str, year: int = P.YEAR, month: int = P.MONTH) -> DataFrame:
    """Daily totals of one month placed on a Monday-first calendar, with labels."""
    return calendars.calendar_cells(_ledger(spark, root), year, month)


def calendar_grid(spark: SparkSession, root: str, year: int = P.YEAR, month: int = P.MONTH) -> DataFrame:
    """The heatmap matrix of one month: per owner, one row per week of seven cells."""
    return calendars.calendar_grid(_ledger(spark, root), year, month)


def calendar_year(spark: SparkSession, root: str, year: int = P.CALENDAR_YEAR) -> DataFrame:
    """All twelve monthly heatmaps of one year for every owner."""
    return calendars.calendar_year(_ledger(spark, root), year)


def month_geometry(spark: SparkSession, root: str) -> DataFrame:
    """Weekday of the 1st, length and week rows of every month with entries."""
    return calendars.month_geometry(_ledger(spark, root))


def kpi_history(spark: SparkSession, root: str, first_day=P.HISTORY_FIRST, last_day=P.HISTORY_LAST) -> DataFrame:
    """Month figures as they read on each day of a date range, per owner."""
    return calendars.kpi_history(_ledger(spark, root), first_day, last_day)


# ---------------------------------------------------------------- audits


def audit_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Breach counts of the key, uniqueness, not-null and owner rules."""
    return audits.check_constraints(_users(spark, root), _ledger(spark, root))


def stored_value_audit(spark: SparkSession, root: str) -> DataFrame:
    """Entries whose stored values the entry form could never produce, per rule."""
    return audits.stored_value_audit(_ledger(spark, root))


def unknown_categories(spark: SparkSession, root: str) -> DataFrame:
    """Stored category labels outside the picker list, with entry and owner counts."""
    return audits.unknown_categories(_ledger(spark, root))


def duplicate_entry_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ledger ids stored on several rows, and whether the copies agree."""
    return audits.duplicate_entry_ids(_ledger(spark, root))


def orphan_expenses(spark: SparkSession, root: str) -> DataFrame:
    """Ledger owners without an account, with what is booked to them."""
    return audits.orphan_expenses(_ledger(spark, root), _users(spark, root))


def future_dated_expenses(spark: SparkSession, root: str, as_of=P.AS_OF) -> DataFrame:
    """Entries dated after the reporting day, with how far ahead they are."""
    return audits.future_dated_expenses(_ledger(spark, root), as_of)


def weekday_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Entries whose stored weekday name does not match their date."""
    return audits.weekday_consistency(_ledger(spark, root))


def accounts_without_expenses(spark: SparkSession, root: str, admin: str = P.ADMIN) -> DataFrame:
    """Non-admin accounts that own no ledger entry."""
    return audits.accounts_without_expenses(_users(spark, root), _ledger(spark, root), admin)


def username_normalization_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored names sign-in can never match (empty or not normalised)."""
    return audits.username_normalization_audit(_users(spark, root))


def double_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Entries that look like the same form sent twice in a row."""
    return habits.double_submissions(_ledger(spark, root))


def unusual_expenses(spark: SparkSession, root: str, factor: int = 10) -> DataFrame:
    """Entries far above what their owner normally spends in that category."""
    return habits.unusual_expenses(_ledger(spark, root), factor)


def recurring_expenses(spark: SparkSession, root: str, min_months: int = 3) -> DataFrame:
    """Regular monthly expenses, with how long they ran and what they cost."""
    return habits.recurring_expenses(_ledger(spark, root), min_months)


def signup_retention(spark: SparkSession, root: str, admin: str = P.ADMIN, as_of=P.AS_OF) -> DataFrame:
    """Accounts of each sign-up month that still record expenses in every month since."""
    return habits.signup_retention(_users(spark, root), _ledger(spark, root), admin, as_of)


def suggest_categories(spark: SparkSession, root: str) -> DataFrame:
    """A category for every entry without one; logs how often suggestions are right on entries kept out of the learning."""
    ledger = _ledger(spark, root)
    path = scratch_path(spark, "description-counts")
    suggestions.description_counts(ledger).write.parquet(path)
    counts = spark.read.parquet(path)
    tested = suggestions.suggestion_accuracy(counts).first()
    log.info("%s of %s held-out entries would get the right category", tested["right"], tested["entries"])
    return suggestions.suggest_categories(ledger, counts)


def suggestion_accuracy(spark: SparkSession, root: str, folds: int = suggestions.FOLDS) -> DataFrame:
    """How often suggested categories are right, for each picker category."""
    return suggestions.category_accuracy(stored(suggestions.with_folds(_ledger(spark, root), folds), "description-folds"), folds)


# ---------------------------------------------------------------- budgets


def yearly_statement(spark: SparkSession, root: str) -> DataFrame:
    """Each owner's spending by year, month and category, with subtotals."""
    return budgets.yearly_statement(_ledger(spark, root))


def trip_costs(spark: SparkSession, root: str, gap_days: int = 3) -> DataFrame:
    """What each owner's trips cost in all."""
    return budgets.trip_costs(_ledger(spark, root), gap_days)


def typical_amounts(spark: SparkSession, root: str, first_month: str | None = None, last_month: str | None = None) -> DataFrame:
    """Quartiles of the amounts in each category, answered from stored monthly sketches."""
    return budgets.typical_amounts(stored(budgets.amount_sketches(_ledger(spark, root)), "amount-sketches"), first_month, last_month)


def forecast_spending(spark: SparkSession, root: str, month=P.FORECAST_MONTH) -> DataFrame:
    """What each owner will likely spend per category in a month, and how far such forecasts were off."""
    return budgets.forecast_spending(_ledger(spark, root), month)


def payee_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each owner's spending per payee, typing errors in descriptions aside."""
    return payees.payee_totals(_ledger(spark, root))
