"""Day-level views: the month-to-date bar series, the Monday-first heatmap
calendars and the replay of month figures over a range of dates.

All of them start from one small per-owner-and-month record: a map from day
of month to that day's total, with at most 31 entries.  It is built by two
partial aggregations (per day, then per month), so an owner with a huge
number of entries never reaches a single task as raw rows.  Calendar cells
and week rows are generated from that record with ``sequence``/``transform``,
never by joining against a generated grid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kharcha.functions.dates import as_date, days_in_month, first_weekday, in_range, month_bounds, week_rows
from kharcha.functions.money import cell_label, money_sum, zero_total
from kharcha.operators.entries import distinct_entries
from kharcha.schema import TOTAL


def month_day_totals(ledger: DataFrame, start: dt.date, end: dt.date, distinct: bool = False) -> DataFrame:
    """Per owner and month in ``[start, end)``: ``days`` (map day -> total),
    ``month_total`` and ``month_txn_count``.  Only owners with an entry dated
    in the month appear."""
    daily = (
        distinct_entries(ledger.where(in_range(F.col("date"), start, end)), ["user_id", "date", "amount"], distinct)
        .groupBy(
            "user_id",
            F.trunc("date", "month").alias("month_start"),
            F.dayofmonth("date").alias("d"),
        )
        .agg(money_sum(F.col("amount")).alias("amount"), F.count(F.lit(1)).alias("n"))
    )
    return daily.groupBy("user_id", "month_start").agg(
        F.map_from_entries(F.collect_list(F.struct("d", "amount"))).alias("days"),
        money_sum(F.col("amount")).alias("month_total"),
        F.sum("n").cast("bigint").alias("month_txn_count"),
    )


def _day_amount(days: Column, day: Column) -> Column:
    return F.coalesce(F.try_element_at(days, day), zero_total())


# ---------------------------------------------------------------- bar series


def daily_spend(ledger: DataFrame, as_of, distinct: bool = False) -> DataFrame:
    """Month-to-date daily series: one row per owner and day 1..day(as_of).

    Owners count when they have an entry anywhere in the month, even only
    after ``as_of``; days after ``as_of`` are not in the series, so it can sum
    to less than the month total.
    """
    as_of = as_date(as_of)
    first, nxt = month_bounds(as_of.year, as_of.month)
    return (
        month_day_totals(ledger, first, nxt, distinct)
        .select("user_id", "days", F.explode(F.sequence(F.lit(1), F.lit(as_of.day))).alias("day_of_month"))
        .select("user_id", "day_of_month", _day_amount(F.col("days"), F.col("day_of_month")).alias("amount"))
    )


DAILY_SPEND_SQL = """
WITH e AS (SELECT DISTINCT id, user_id, date, amount FROM expenses
           WHERE date >= make_date(year(DATE '${as_of}'), month(DATE '${as_of}'), 1)
             AND date < make_date(year(DATE '${as_of}'), month(DATE '${as_of}'), 1) + INTERVAL 1 MONTH),
u AS (SELECT DISTINCT user_id FROM e),
d AS (SELECT user_id, day(date) AS dom, SUM(amount) AS amount FROM e GROUP BY user_id, day(date)),
days AS (SELECT CAST(i AS INTEGER) AS dom FROM range(1, day(DATE '${as_of}') + 1) t(i))
SELECT u.user_id, days.dom AS day_of_month, CAST(COALESCE(d.amount, 0) AS DECIMAL(28,2)) AS amount
FROM u CROSS JOIN days LEFT JOIN d ON d.user_id = u.user_id AND d.dom = days.dom
"""

# ---------------------------------------------------------------- calendars


def month_geometry_of(month_start: Column) -> dict[str, Column]:
    """Weekday of the 1st (Monday 0), month length and Monday-first week rows."""
    return {
        "first_weekday": first_weekday(month_start),
        "n_days": days_in_month(month_start),
        "n_weeks": week_rows(month_start),
    }


def month_geometry(ledger: DataFrame) -> DataFrame:
    """Layout facts for every calendar month that has a dated ledger row."""
    months = (
        ledger.where(F.col("date").isNotNull()).select(F.trunc("date", "month").alias("month_start")).distinct()
    )
    geo = month_geometry_of(F.col("month_start"))
    return months.select(
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month"),
        geo["first_weekday"].alias("first_weekday"),
        geo["n_days"].alias("n_days"),
        geo["n_weeks"].alias("n_weeks"),
    )


MONTH_GEOMETRY_SQL = """
SELECT CAST(year(ms) AS INTEGER) AS year, CAST(month(ms) AS INTEGER) AS month,
       CAST(isodow(ms) - 1 AS INTEGER) AS first_weekday,
       CAST(day(last_day(ms)) AS INTEGER) AS n_days,
       CAST(ceil((isodow(ms) - 1 + day(last_day(ms))) / 7.0) AS INTEGER) AS n_weeks
FROM (SELECT DISTINCT CAST(date_trunc('month', date) AS DATE) AS ms FROM expenses WHERE date IS NOT NULL)
"""


def _cell_day(month_start: Column, cell: Column) -> Column:
    """Day of month shown in cell ``cell`` (0-based, Monday-first), NULL for padding."""
    day = cell - first_weekday(month_start) + F.lit(1)
    return F.when((day >= 1) & (day <= days_in_month(month_start)), day)


def _cells(per_month: DataFrame) -> DataFrame:
    """Explode each owner-month into its ``7 * n_weeks`` calendar cells."""
    ms = F.col("month_start")
    cells = per_month.select(
        "user_id",
        "month_start",
        "days",
        F.explode(F.sequence(F.lit(0), week_rows(ms) * 7 - 1)).alias("cell"),
    ).withColumn("day_of_month", _cell_day(ms, F.col("cell")))
    amount = F.when(F.col("day_of_month").isNotNull(), _day_amount(F.col("days"), F.col("day_of_month")))
    return cells.select(
        "user_id",
        "month_start",
        (F.col("cell") / 7).cast("int").alias("week_index"),
        (F.col("cell") % 7).cast("int").alias("weekday_index"),
        F.col("day_of_month").cast("int").alias("day_of_month"),
        amount.cast(TOTAL).alias("amount"),
    ).withColumn("label", cell_label(F.col("day_of_month"), F.col("amount")))


def calendar_cells(ledger: DataFrame, year: int, month: int) -> DataFrame:
    """Daily totals of one month on a Monday-first calendar of whole weeks."""
    first, nxt = month_bounds(year, month)
    return _cells(month_day_totals(ledger, first, nxt)).drop("month_start")


_CELLS_CTE = """
WITH e AS (SELECT DISTINCT id, user_id, date, amount FROM expenses
           WHERE date >= make_date(${year}, ${month}, 1)
             AND date < make_date(${year}, ${month}, 1) + INTERVAL 1 MONTH),
u AS (SELECT DISTINCT user_id FROM e),
d AS (SELECT user_id, day(date) AS dom, SUM(amount) AS amount FROM e GROUP BY user_id, day(date)),
g AS (SELECT isodow(make_date(${year}, ${month}, 1)) - 1 AS f, day(last_day(make_date(${year}, ${month}, 1))) AS n),
c AS (SELECT i, CASE WHEN i - f + 1 BETWEEN 1 AND n THEN i - f + 1 END AS dom
      FROM g, range(0, 42) t(i) WHERE i < 7 * ceil((f + n) / 7.0)),
cells AS (
  SELECT u.user_id, CAST(c.i // 7 AS INTEGER) AS week_index, CAST(c.i % 7 AS INTEGER) AS weekday_index,
         CAST(c.dom AS INTEGER) AS day_of_month,
         CAST(CASE WHEN c.dom IS NOT NULL THEN COALESCE(d.amount, 0) END AS DECIMAL(28,2)) AS amount
  FROM u CROSS JOIN c LEFT JOIN d ON d.user_id = u.user_id AND d.dom = c.dom),
labelled AS (
  SELECT *, CASE WHEN day_of_month IS NULL THEN ''
                 WHEN amount > 0 THEN CAST(day_of_month AS VARCHAR) || ' ₹' || format('{:,.0f}', CAST(amount AS DOUBLE))
                 ELSE CAST(day_of_month AS VARCHAR) || ' —' END AS label
  FROM cells)
"""

CALENDAR_CELLS_SQL = _CELLS_CTE + "SELECT user_id, week_index, weekday_index, day_of_month, amount, label FROM labelled"

CALENDAR_GRID_SQL = (
    _CELLS_CTE
    + """
SELECT user_id, week_index, list(amount ORDER BY weekday_index) AS amounts,
       list(label ORDER BY weekday_index) AS labels
FROM labelled GROUP BY user_id, week_index
"""
)


def _week_rows(per_month: DataFrame) -> DataFrame:
    """One row per owner-month and week with 7 amounts and 7 labels, Monday first.

    The month's layout (weekday of the 1st, length) is computed once per
    owner-month; each week's seven amounts come from the day map, and the
    labels from those amounts.
    """
    ms = F.col("month_start")
    weeks = per_month.select(
        "user_id",
        "month_start",
        "days",
        first_weekday(ms).alias("_f"),
        days_in_month(ms).alias("_n"),
        F.explode(F.sequence(F.lit(0), week_rows(ms) - 1)).alias("week_index"),
    )

    def cell_day(k: int) -> Column:
        day = F.col("week_index") * 7 + F.lit(k) - F.col("_f") + F.lit(1)
        return F.when((day >= 1) & (day <= F.col("_n")), day)

    # A week always has seven cells, so the arrays are built from seven plain
    # expressions: they compile into the stage's generated code, which a
    # lambda over ``sequence(0, 6)`` would not.
    days = [cell_day(k) for k in range(7)]
    amounts = [F.when(d.isNotNull(), _day_amount(F.col("days"), d)).cast(TOTAL) for d in days]
    with_amounts = weeks.select(
        "user_id",
        "month_start",
        F.col("week_index").cast("int").alias("week_index"),
        *[d.alias(f"_d{k}") for k, d in enumerate(days)],
        *[a.alias(f"_a{k}") for k, a in enumerate(amounts)],
    )
    return with_amounts.select(
        "user_id",
        "month_start",
        "week_index",
        F.array(*[F.col(f"_a{k}") for k in range(7)]).alias("amounts"),
        F.array(*[cell_label(F.col(f"_d{k}"), F.col(f"_a{k}")) for k in range(7)]).alias("labels"),
    )


def calendar_grid(ledger: DataFrame, year: int, month: int, distinct: bool = False) -> DataFrame:
    """The heatmap matrix of one month: one row per owner and calendar week."""
    first, nxt = month_bounds(year, month)
    return _week_rows(month_day_totals(ledger, first, nxt, distinct)).drop("month_start")


def calendar_year(ledger: DataFrame, year: int) -> DataFrame:
    """All twelve monthly heatmaps of ``year`` for every owner, in one job."""
    return _week_rows(month_day_totals(ledger, dt.date(year, 1, 1), dt.date(year + 1, 1, 1))).select(
        "user_id", F.month("month_start").alias("month"), "week_index", "amounts", "labels"
    )


CALENDAR_YEAR_SQL = """
WITH e AS (SELECT DISTINCT id, user_id, date, amount FROM expenses
           WHERE date >= make_date(${year}, 1, 1) AND date < make_date(${year} + 1, 1, 1)),
um AS (SELECT DISTINCT user_id, CAST(month(date) AS INTEGER) AS month FROM e),
d AS (SELECT user_id, month(date) AS month, day(date) AS dom, SUM(amount) AS amount
      FROM e GROUP BY user_id, month(date), day(date)),
g AS (SELECT CAST(m AS INTEGER) AS month, isodow(make_date(${year}, m, 1)) - 1 AS f,
             day(last_day(make_date(${year}, m, 1))) AS n FROM range(1, 13) t(m)),
c AS (SELECT month, i, CASE WHEN i - f + 1 BETWEEN 1 AND n THEN i - f + 1 END AS dom
      FROM g, range(0, 42) t(i) WHERE i < 7 * ceil((f + n) / 7.0)),
cells AS (
  SELECT um.user_id, um.month, CAST(c.i // 7 AS INTEGER) AS week_index, c.i % 7 AS weekday_index, c.dom,
         CAST(CASE WHEN c.dom IS NOT NULL THEN COALESCE(d.amount, 0) END AS DECIMAL(28,2)) AS amount
  FROM um JOIN c ON c.month = um.month
  LEFT JOIN d ON d.user_id = um.user_id AND d.month = um.month AND d.dom = c.dom),
labelled AS (
  SELECT *, CASE WHEN dom IS NULL THEN ''
                 WHEN amount > 0 THEN CAST(dom AS VARCHAR) || ' ₹' || format('{:,.0f}', CAST(amount AS DOUBLE))
                 ELSE CAST(dom AS VARCHAR) || ' —' END AS label
  FROM cells)
SELECT user_id, month, week_index, list(amount ORDER BY weekday_index) AS amounts,
       list(label ORDER BY weekday_index) AS labels
FROM labelled GROUP BY user_id, month, week_index
"""

# ---------------------------------------------------------------- replay


def kpi_history(ledger: DataFrame, first_day, last_day) -> DataFrame:
    """Month figures as they read on each day of ``[first_day, last_day]``.

    For each day ``as_of`` and each owner with an entry in that day's month:
    the whole month's total and count, the total of days up to ``as_of``, and
    the month total divided by the day of month.  Each owner-month's days are
    laid out once (at most 31 rows) and the month-to-date total is a running
    sum over them; the per-month aggregation already clusters the rows by
    owner and month, so the window adds no shuffle and no window ever spans
    more than one month of one owner.
    """
    first_day, last_day = as_date(first_day), as_date(last_day)
    if last_day < first_day:
        raise ValueError("last_day is before first_day")
    start = first_day.replace(day=1)
    end = month_bounds(last_day.year, last_day.month)[1]
    ms = F.col("month_start")
    days = month_day_totals(ledger, start, end).select(
        "user_id",
        "month_start",
        "month_total",
        "month_txn_count",
        "days",
        F.explode(F.sequence(F.lit(1), days_in_month(ms))).alias("d"),
    )
    upto = Window.partitionBy("user_id", "month_start").orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    running = days.select(
        F.make_date(F.year(ms), F.month(ms), F.col("d")).alias("as_of"),
        "user_id",
        "month_total",
        "month_txn_count",
        F.sum(_day_amount(F.col("days"), F.col("d"))).over(upto).cast(TOTAL).alias("month_to_date"),
        (F.col("month_total").cast("double") / F.col("d").cast("double")).alias("daily_avg"),
    )
    return running.where((F.col("as_of") >= F.lit(first_day)) & (F.col("as_of") <= F.lit(last_day)))


KPI_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT id, user_id, date, amount FROM expenses
           WHERE date >= CAST(date_trunc('month', DATE '${first_day}') AS DATE)
             AND date < CAST(date_trunc('month', DATE '${last_day}') AS DATE) + INTERVAL 1 MONTH),
days AS (SELECT CAST(d AS DATE) AS as_of FROM range(DATE '${first_day}', DATE '${last_day}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d))
SELECT days.as_of, e.user_id,
       CAST(COALESCE(SUM(e.amount), 0) AS DECIMAL(28,2)) AS month_total,
       CAST(COUNT(*) AS BIGINT) AS month_txn_count,
       CAST(COALESCE(SUM(e.amount) FILTER (WHERE e.date <= days.as_of), 0) AS DECIMAL(28,2)) AS month_to_date,
       CAST(COALESCE(SUM(e.amount), 0) AS DOUBLE) / day(days.as_of) AS daily_avg
FROM days JOIN e ON date_trunc('month', e.date) = date_trunc('month', days.as_of)
GROUP BY days.as_of, e.user_id
"""

