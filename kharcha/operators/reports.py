"""Spending reports for every account holder at once.

Each function takes the ledger DataFrame (and parameters) and returns a
DataFrame; ``user_id`` leads every grouping key, so the single-user view is
just a filter on the result.  Sums treat a NULL amount as 0 and are exact
``decimal(28,2)``; ratios are computed in double from those exact sums.

Each ``*_SQL`` constant states the same result in plain SQL over tables named
``expenses`` and ``users`` (placeholders such as ``${as_of}`` are filled with
``string.Template``); the tests compare the DataFrame code with it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kharcha.functions.dates import as_date, in_month, in_range, month_bounds, period_label
from kharcha.functions.money import money_label, money_sum, ratio
from kharcha.operators.entries import distinct_entries
from kharcha.schema import TOTAL

# ---------------------------------------------------------------- listings


def for_user(ledger: DataFrame, user_id: int) -> DataFrame:
    """Keep one owner's rows; pushed down to the Parquet scan."""
    return ledger.where(F.col("user_id") == F.lit(user_id))


def _listing(ledger: DataFrame, keys: list[str], order: list, columns: list[str]) -> DataFrame:
    """Distinct entries in ``order``.

    Copies of an entry are identical rows, so ``distinct`` over the listed
    columns (plus the sort ``keys``, which end with ``id``) equals keeping
    one row per id.  The distinct aggregates partially on the map side
    before its shuffle, so even a huge group of copies reaches one task as a
    single row per map task; the following range-partitioned sort then works
    on unique rows, and its sampled bounds split a very large account's
    entries across partitions.
    """
    wanted = list(dict.fromkeys([*keys, *columns]))
    return ledger.select(*wanted).distinct().orderBy(*order).select(*columns)


def transaction_history(ledger: DataFrame) -> DataFrame:
    """Every entry once, per owner newest date first (NULL dates last), ties by id descending."""
    order = [F.col("user_id").asc(), F.col("date").desc_nulls_last(), F.col("id").desc()]
    keys = ["user_id", "date", "id"]
    return _listing(ledger, keys, order, ["user_id", "id", "date", "day", "expense_type", "description", "amount", "mode"])


TRANSACTION_HISTORY_SQL = """
SELECT user_id, id, date, day, expense_type, description, amount, mode
FROM (SELECT DISTINCT * FROM expenses)
ORDER BY user_id, date DESC NULLS LAST, id DESC
"""


def user_ledger(ledger: DataFrame, user_id: int) -> DataFrame:
    """One owner's history as the signed-in listing shows it."""
    order = [F.col("date").desc_nulls_last(), F.col("id").desc()]
    return _listing(
        for_user(ledger, user_id), ["date", "id"], order, ["id", "date", "day", "expense_type", "description", "amount", "mode"]
    )


USER_LEDGER_SQL = """
SELECT id, date, day, expense_type, description, amount, mode
FROM (SELECT DISTINCT * FROM expenses WHERE user_id = ${user_id})
ORDER BY date DESC NULLS LAST, id DESC
"""


def month_transactions(ledger: DataFrame, year: int, month: int) -> DataFrame:
    """Entries of one calendar month without ids, per owner newest first.

    The month test is a date range, so it reaches the Parquet scan as pushed
    filters; testing ``year(date)`` and ``month(date)`` would not.
    """
    order = [F.col("user_id").asc(), F.col("date").desc(), F.col("id").desc()]
    return _listing(
        ledger.where(in_month(F.col("date"), year, month)),
        ["user_id", "date", "id"],
        order,
        ["user_id", "date", "day", "expense_type", "description", "amount", "mode"],
    )


MONTH_TRANSACTIONS_SQL = """
SELECT user_id, date, day, expense_type, description, amount, mode
FROM (SELECT DISTINCT * FROM expenses
      WHERE date >= make_date(${year}, ${month}, 1)
        AND date < make_date(${year}, ${month}, 1) + INTERVAL 1 MONTH)
ORDER BY user_id, date DESC, id DESC
"""

# ---------------------------------------------------------------- headline figures


def spend_summary(ledger: DataFrame) -> DataFrame:
    """All-time total, entry count and average per entry for every owner."""
    return (
        distinct_entries(ledger, ["user_id", "amount"])
        .groupBy("user_id")
        .agg(money_sum(F.col("amount")).alias("total"), F.count(F.lit(1)).alias("txn_count"))
        .withColumn("avg_per_txn", F.col("total").cast("double") / F.col("txn_count").cast("double"))
    )


SPEND_SUMMARY_SQL = """
SELECT user_id, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS total,
       CAST(COUNT(*) AS BIGINT) AS txn_count,
       CAST(COALESCE(SUM(amount), 0) AS DOUBLE) / COUNT(*) AS avg_per_txn
FROM (SELECT DISTINCT id, user_id, amount FROM expenses)
GROUP BY user_id
"""


def spend_labels(ledger: DataFrame) -> DataFrame:
    """Rupee display strings of each owner's all-time total, at 2 and 0 decimals."""
    return spend_summary(ledger).select(
        "user_id",
        "total",
        money_label(F.col("total"), 2).alias("label_2"),
        money_label(F.col("total"), 0).alias("label_0"),
    )


SPEND_LABELS_SQL = """
SELECT user_id, total,
       '₹' || format('{:,.2f}', CAST(total AS DOUBLE)) AS label_2,
       '₹' || format('{:,.0f}', CAST(total AS DOUBLE)) AS label_0
FROM (SELECT user_id, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS total
      FROM (SELECT DISTINCT id, user_id, amount FROM expenses) GROUP BY user_id)
"""


def _month_flags(as_of: dt.date) -> tuple[Column, float]:
    first, nxt = month_bounds(as_of.year, as_of.month)
    return in_range(F.col("date"), first, nxt), float(as_of.day)


def headline_figures(ledger: DataFrame, as_of, distinct: bool = False) -> DataFrame:
    """All-time and current-month figures of every owner in one aggregation.

    The month is the whole calendar month of ``as_of``: entries dated later
    in that month count.  The daily average divides by the day of month of
    ``as_of``, not by the month's length.
    """
    as_of = as_date(as_of)
    in_m, day = _month_flags(as_of)
    return (
        distinct_entries(ledger, ["user_id", "date", "amount"], distinct)
        .groupBy("user_id")
        .agg(
            money_sum(F.col("amount")).alias("total"),
            F.count(F.lit(1)).alias("txn_count"),
            money_sum(F.when(in_m, F.col("amount"))).alias("month_total"),
            F.count_if(F.coalesce(in_m, F.lit(False))).alias("month_txn_count"),
        )
        .select(
            "user_id",
            "total",
            "txn_count",
            (F.col("total").cast("double") / F.col("txn_count").cast("double")).alias("avg_per_txn"),
            "month_total",
            "month_txn_count",
            (F.col("month_total").cast("double") / F.lit(day)).alias("daily_avg"),
            F.col("total").alias("all_time_total"),
        )
    )


def month_kpis(ledger: DataFrame, as_of) -> DataFrame:
    """Current-month total, count and daily average with the all-time total."""
    return headline_figures(ledger, as_of).select(
        "user_id", "month_total", "month_txn_count", "daily_avg", "all_time_total"
    )


_HEADLINE_CTE = """
WITH e AS (SELECT DISTINCT id, user_id, date, amount FROM expenses),
m AS (SELECT make_date(year(DATE '${as_of}'), month(DATE '${as_of}'), 1) AS first_day),
h AS (
  SELECT user_id,
         CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS total,
         CAST(COUNT(*) AS BIGINT) AS txn_count,
         CAST(COALESCE(SUM(amount) FILTER (WHERE date >= m.first_day AND date < m.first_day + INTERVAL 1 MONTH), 0)
              AS DECIMAL(28,2)) AS month_total,
         CAST(COUNT(*) FILTER (WHERE date >= m.first_day AND date < m.first_day + INTERVAL 1 MONTH) AS BIGINT)
              AS month_txn_count
  FROM e, m GROUP BY user_id)
"""

MONTH_KPIS_SQL = (
    _HEADLINE_CTE
    + """
SELECT user_id, month_total, month_txn_count,
       CAST(month_total AS DOUBLE) / day(DATE '${as_of}') AS daily_avg,
       total AS all_time_total
FROM h
"""
)

HEADLINE_FIGURES_SQL = (
    _HEADLINE_CTE
    + """
SELECT user_id, total, txn_count, CAST(total AS DOUBLE) / txn_count AS avg_per_txn,
       month_total, month_txn_count,
       CAST(month_total AS DOUBLE) / day(DATE '${as_of}') AS daily_avg,
       total AS all_time_total
FROM h
"""
)


def user_dashboard(ledger: DataFrame, user_id: int, as_of) -> DataFrame:
    """One signed-in owner's headline figures; no row when they own no entry."""
    return headline_figures(for_user(ledger, user_id), as_of).select(
        "user_id", "total", "txn_count", "avg_per_txn", "month_total", "month_txn_count", "daily_avg"
    )


USER_DASHBOARD_SQL = (
    _HEADLINE_CTE.replace("FROM expenses)", "FROM expenses WHERE user_id = ${user_id})", 1)
    + """
SELECT user_id, total, txn_count, CAST(total AS DOUBLE) / txn_count AS avg_per_txn,
       month_total, month_txn_count,
       CAST(month_total AS DOUBLE) / day(DATE '${as_of}') AS daily_avg
FROM h
"""
)

# ---------------------------------------------------------------- monthly views


def month_summary(ledger: DataFrame, year: int, month: int) -> DataFrame:
    """Total and entry count of one calendar month, labelled like ``March 2024``."""
    label = dt.date(year, month, 1).strftime("%B %Y")
    return (
        distinct_entries(ledger.where(in_month(F.col("date"), year, month)), ["user_id", "amount"])
        .groupBy("user_id")
        .agg(money_sum(F.col("amount")).alias("total"), F.count(F.lit(1)).alias("txn_count"))
        .select("user_id", F.lit(label).alias("period"), "total", "txn_count")
    )


MONTH_SUMMARY_SQL = """
SELECT user_id, strftime(make_date(${year}, ${month}, 1), '%B %Y') AS period,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS total, CAST(COUNT(*) AS BIGINT) AS txn_count
FROM (SELECT DISTINCT id, user_id, amount FROM expenses
      WHERE date >= make_date(${year}, ${month}, 1)
        AND date < make_date(${year}, ${month}, 1) + INTERVAL 1 MONTH)
GROUP BY user_id
"""


def _monthly(ledger: DataFrame, distinct: bool = False) -> DataFrame:
    """Per owner and calendar month: total and entry count (dated entries only)."""
    return (
        distinct_entries(ledger.where(F.col("date").isNotNull()), ["user_id", "date", "amount"], distinct)
        .groupBy("user_id", F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(money_sum(F.col("amount")).alias("amount"), F.count(F.lit(1)).alias("txn_count"))
    )


def all_month_summaries(ledger: DataFrame) -> DataFrame:
    """The month browser's summary for every owner and every month with entries."""
    return _monthly(ledger).select(
        "user_id",
        "year",
        "month",
        period_label(F.col("year"), F.col("month"), "long").alias("period"),
        F.col("amount").alias("total"),
        "txn_count",
    )


ALL_MONTH_SUMMARIES_SQL = """
SELECT user_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       strftime(make_date(year(date), month(date), 1), '%B %Y') AS period,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS total, CAST(COUNT(*) AS BIGINT) AS txn_count
FROM (SELECT DISTINCT id, user_id, date, amount FROM expenses WHERE date IS NOT NULL)
GROUP BY user_id, year(date), month(date), period
"""


def monthly_totals(ledger: DataFrame) -> DataFrame:
    """Spend per owner per month with entries, oldest first, labelled like ``Mar 2024``."""
    return (
        _monthly(ledger)
        .select(
            "user_id",
            "year",
            "month",
            period_label(F.col("year"), F.col("month"), "short").alias("period"),
            "amount",
        )
        .orderBy("user_id", "year", "month")
    )


MONTHLY_TOTALS_SQL = """
SELECT user_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       strftime(make_date(year(date), month(date), 1), '%b %Y') AS period,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount
FROM (SELECT DISTINCT id, user_id, date, amount FROM expenses WHERE date IS NOT NULL)
GROUP BY user_id, year(date), month(date), period
ORDER BY user_id, year, month
"""


def monthly_trend(ledger: DataFrame, distinct: bool = False) -> DataFrame:
    """``monthly_totals`` for owners with at least two months of entries.

    The window runs over the already-aggregated monthly rows (at most one
    per owner and month), never over ledger rows.
    """
    per_user = Window.partitionBy("user_id")
    return (
        _monthly(ledger, distinct)
        .withColumn("n_months", F.count(F.lit(1)).over(per_user))
        .where(F.col("n_months") >= 2)
        .select(
            "user_id",
            "year",
            "month",
            period_label(F.col("year"), F.col("month"), "short").alias("period"),
            "amount",
        )
        .orderBy("user_id", "year", "month")
    )


MONTHLY_TREND_SQL = """
WITH t AS (""" + MONTHLY_TOTALS_SQL.replace("ORDER BY user_id, year, month", "") + """)
SELECT * FROM t WHERE user_id IN (SELECT user_id FROM t GROUP BY user_id HAVING COUNT(*) >= 2)
ORDER BY user_id, year, month
"""


def active_years(ledger: DataFrame) -> DataFrame:
    """Distinct years with a dated entry, per owner newest first."""
    return (
        ledger.where(F.col("date").isNotNull())
        .select("user_id", F.year("date").alias("year"))
        .distinct()
        .orderBy(F.col("user_id").asc(), F.col("year").desc())
    )


ACTIVE_YEARS_SQL = """
SELECT DISTINCT user_id, CAST(year(date) AS INTEGER) AS year
FROM expenses WHERE date IS NOT NULL
ORDER BY user_id, year DESC
"""


def daily_totals(ledger: DataFrame, year: int, month: int) -> DataFrame:
    """Spend per owner for each day of one month that has an entry."""
    return (
        distinct_entries(ledger.where(in_month(F.col("date"), year, month)), ["user_id", "date", "amount"])
        .groupBy("user_id", F.dayofmonth("date").alias("day_of_month"))
        .agg(money_sum(F.col("amount")).alias("amount"))
    )


DAILY_TOTALS_SQL = """
SELECT user_id, CAST(day(date) AS INTEGER) AS day_of_month,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount
FROM (SELECT DISTINCT id, user_id, date, amount FROM expenses
      WHERE date >= make_date(${year}, ${month}, 1)
        AND date < make_date(${year}, ${month}, 1) + INTERVAL 1 MONTH)
GROUP BY user_id, day(date)
"""


def period_labels(ledger: DataFrame) -> DataFrame:
    """The three month labels for every calendar month that has a dated entry."""
    return (
        ledger.where(F.col("date").isNotNull())
        .select(F.year("date").alias("year"), F.month("date").alias("month"))
        .distinct()
        .select(
            "year",
            "month",
            period_label(F.col("year"), F.col("month"), "short").alias("short_label"),
            period_label(F.col("year"), F.col("month"), "long").alias("long_label"),
            period_label(F.col("year"), F.col("month"), "month").alias("month_label"),
        )
    )


PERIOD_LABELS_SQL = """
SELECT CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month,
       strftime(make_date(y, m, 1), '%b %Y') AS short_label,
       strftime(make_date(y, m, 1), '%B %Y') AS long_label,
       strftime(make_date(y, m, 1), '%B') AS month_label
FROM (SELECT DISTINCT year(date) AS y, month(date) AS m FROM expenses WHERE date IS NOT NULL)
"""


def approx_monthly_active_users(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct owners per calendar month (HyperLogLog++ sketches).

    The sketches merge map-side, so the shuffle carries one small sketch per
    month and task instead of owner ids; ``rsd`` 0.01 keeps estimates well
    within 5% of the exact count.
    """
    return (
        ledger.where(F.col("date").isNotNull())
        .groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(F.approx_count_distinct("user_id", rsd).alias("active_users"))
    )


# ---------------------------------------------------------------- breakdowns


def category_totals(ledger: DataFrame) -> DataFrame:
    """All-time spend per owner and category, largest first (NULL categories left out)."""
    return (
        distinct_entries(ledger, ["user_id", "expense_type", "amount"])
        .where(F.col("expense_type").isNotNull())
        .groupBy("user_id", "expense_type")
        .agg(money_sum(F.col("amount")).alias("amount"))
        .orderBy(F.col("user_id").asc(), F.col("amount").desc(), F.col("expense_type").asc())
    )


CATEGORY_TOTALS_SQL = """
SELECT user_id, expense_type, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount
FROM (SELECT DISTINCT id, user_id, expense_type, amount FROM expenses)
WHERE expense_type IS NOT NULL
GROUP BY user_id, expense_type
ORDER BY user_id, amount DESC, expense_type
"""


def mode_totals(ledger: DataFrame) -> DataFrame:
    """All-time spend per owner and payment mode (NULL modes left out)."""
    return (
        distinct_entries(ledger, ["user_id", "mode", "amount"])
        .where(F.col("mode").isNotNull())
        .groupBy("user_id", "mode")
        .agg(money_sum(F.col("amount")).alias("amount"))
    )


MODE_TOTALS_SQL = """
SELECT user_id, mode, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount
FROM (SELECT DISTINCT id, user_id, mode, amount FROM expenses)
WHERE mode IS NOT NULL
GROUP BY user_id, mode
"""


def share_of_total(ledger: DataFrame, by: str, distinct: bool = False) -> DataFrame:
    """Each slice's share of an owner's pie, and the grand total at its centre.

    ``grand_total`` covers every entry, the NULL group included; ``share``
    divides by the visible slices only and is NULL when they sum to 0.  The
    windows run over grouped rows (one per owner and slice), so their size
    is bounded by the number of categories, not by ledger rows.
    """
    per_user = Window.partitionBy("user_id")
    return (
        distinct_entries(ledger, ["user_id", by, "amount"], distinct)
        .groupBy("user_id", by)
        .agg(money_sum(F.col("amount")).alias("amount"))
        .withColumn("grand_total", F.sum("amount").over(per_user).cast(TOTAL))
        .where(F.col(by).isNotNull())
        .withColumn("visible_total", F.sum("amount").over(per_user))
        .select("user_id", by, "amount", ratio(F.col("amount"), F.col("visible_total")).alias("share"), "grand_total")
    )


def _share_sql(by: str) -> str:
    return f"""
WITH g AS (
  SELECT user_id, {by}, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount
  FROM (SELECT DISTINCT id, user_id, {by}, amount FROM expenses) GROUP BY user_id, {by}),
t AS (
  SELECT user_id, CAST(SUM(amount) AS DECIMAL(28,2)) AS grand_total,
         SUM(amount) FILTER (WHERE {by} IS NOT NULL) AS visible
  FROM g GROUP BY user_id)
SELECT g.user_id, g.{by}, g.amount,
       CASE WHEN t.visible <> 0 THEN CAST(g.amount AS DOUBLE) / CAST(t.visible AS DOUBLE) END AS share,
       t.grand_total
FROM g JOIN t USING (user_id)
WHERE g.{by} IS NOT NULL
"""


def category_share(ledger: DataFrame, distinct: bool = False) -> DataFrame:
    return share_of_total(ledger, "expense_type", distinct)


def mode_share(ledger: DataFrame, distinct: bool = False) -> DataFrame:
    return share_of_total(ledger, "mode", distinct)


CATEGORY_SHARE_SQL = _share_sql("expense_type")
MODE_SHARE_SQL = _share_sql("mode")
