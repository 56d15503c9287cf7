"""Reports for planning a budget: yearly statements, trips, typical amounts and forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kharcha.functions.dates import as_date
from kharcha.operators.entries import distinct_entries
from kharcha.operators.links import stored

MONEY = "decimal(28,2)"
#: The picker category that marks an entry as travel.
TRAVEL = "✈️ Travel & Vacation"
#: Size of the quantile sketches; with it, ranks are off by about 0.3 %.
SKETCH_SIZE = 1000
#: Weight of the latest month in a forecast, and the number of past forecasts that are tested.
LATEST, TESTED_MONTHS = 0.08, 12


def amount_of(column: str = "amount") -> Column:
    return F.coalesce(column, F.lit(0))


def yearly_statement(ledger: DataFrame) -> DataFrame:
    """Each owner's spending by year, month and category, with subtotals.

    ``month`` is null in rows over all months, ``expense_type`` in rows over
    all categories.  Entries without category count only in the latter.
    """
    keys = ["user_id", "year", "month", "expense_type"]
    entries = distinct_entries(
        ledger.where("date is not null").withColumn("date", F.trunc("date", "month")), ["user_id", "date", "expense_type", "amount"]
    )
    monthly = entries.groupBy("user_id", "date", "expense_type").agg(F.sum(amount_of()).alias("amount"), F.count("*").alias("entries"))
    # Written once, so that the subtotals are formed from monthly figures without reading the ledger again.
    monthly = stored(monthly.withColumns({"year": F.year("date"), "month": F.month("date")}).drop("date"), "monthly-figures")

    def over(figures: DataFrame, *kept: str) -> DataFrame:
        summed = figures.groupBy(*kept).agg(F.sum("amount").alias("amount"), F.sum("entries").alias("entries"))
        return summed.withColumns({c: F.lit(None).cast(monthly.schema[c].dataType) for c in keys if c not in kept})

    known = monthly.where("expense_type is not null")
    rows = known.unionByName(over(monthly, *keys[:3])).unionByName(over(known, "user_id", "year", "expense_type")).unionByName(over(monthly, *keys[:2]))
    return rows.select(*keys, F.col("amount").cast(MONEY).alias("amount"), "entries")


YEARLY_STATEMENT_SQL = """
WITH e AS (SELECT DISTINCT id, user_id, date, expense_type, amount FROM expenses WHERE date IS NOT NULL)
SELECT user_id, CAST(YEAR(date) AS INT) AS year, CAST(MONTH(date) AS INT) AS month, expense_type,
       CAST(SUM(COALESCE(amount, 0)) AS DECIMAL(28,2)) AS amount, COUNT(*) AS entries
FROM e
GROUP BY GROUPING SETS ((user_id, YEAR(date), MONTH(date), expense_type), (user_id, YEAR(date), MONTH(date)),
                        (user_id, YEAR(date), expense_type), (user_id, YEAR(date)))
HAVING GROUPING(expense_type) = 1 OR expense_type IS NOT NULL
"""


def trip_costs(ledger: DataFrame, gap_days: int = 3) -> DataFrame:
    """What each trip cost: travel entries at most ``gap_days`` days apart, and all the owner spent in between.

    Travel entries of a single day are taken for bookings and left out.
    """
    daily = distinct_entries(ledger.where("date is not null"), ["user_id", "date", "expense_type", "amount"]).groupBy("user_id", "date").agg(
        F.count("*").alias("entries"), F.sum(amount_of()).alias("total"),
        F.sum(F.when(F.col("expense_type") == TRAVEL, amount_of())).alias("travel"), F.count_if(F.col("expense_type") == TRAVEL).alias("travels"),
    )
    # Half a day more than the days allowed between lets a session take in the last of them, and also works for none.
    session = F.session_window(F.col("date").cast("timestamp_ntz"), f"{gap_days} days 12 hours")
    trips = (
        daily.where("travels > 0")
        .groupBy("user_id", session)
        .agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.sum("travel").cast(MONEY).alias("travel_total"))
        .where("first_day < last_day")
        .select("user_id", "first_day", "last_day", "travel_total")
    )
    days = trips.withColumn("date", F.explode(F.sequence("first_day", "last_day")))
    return (
        days.join(daily.select("user_id", "date", "entries", "total"), ["user_id", "date"])
        .groupBy("user_id", "first_day", "last_day", "travel_total")
        .agg(F.sum("entries").alias("entries"), F.sum("total").cast(MONEY).alias("total"))
    )


TRIP_COSTS_SQL = f"""
WITH e AS (SELECT DISTINCT id, user_id, date, expense_type, COALESCE(amount, 0) AS amount FROM expenses WHERE date IS NOT NULL),
t AS (SELECT *, date - LAG(date) OVER (PARTITION BY user_id ORDER BY date) > 3 AS apart FROM e WHERE expense_type = '{TRAVEL}'),
n AS (SELECT *, COUNT_IF(apart) OVER (PARTITION BY user_id ORDER BY date) AS trip FROM t),
trips AS (
  SELECT user_id, MIN(date) AS first_day, MAX(date) AS last_day, CAST(SUM(amount) AS DECIMAL(28,2)) AS travel_total
  FROM n GROUP BY user_id, trip HAVING MIN(date) < MAX(date)
)
SELECT t.user_id, first_day, last_day, travel_total, COUNT(*) AS entries, CAST(SUM(amount) AS DECIMAL(28,2)) AS total
FROM trips t JOIN e ON e.user_id = t.user_id AND e.date BETWEEN first_day AND last_day
GROUP BY ALL
"""


def amount_sketches(ledger: DataFrame) -> DataFrame:
    """``entries`` and a quantile ``sketch`` of their amounts, for each ``month_start`` and ``expense_type``.

    A sketch stays small however many amounts it has seen, and sketches can be merged.
    """
    known = ledger.where("date is not null and expense_type is not null and amount is not null")
    return (
        distinct_entries(known, ["date", "expense_type", "amount"])
        .groupBy(F.trunc("date", "month").alias("month_start"), "expense_type")
        .agg(F.count("*").alias("entries"), F.kll_sketch_agg_double(F.col("amount").cast("double"), SKETCH_SIZE).alias("sketch"))
    )


def typical_amounts(sketches: DataFrame, first_month=None, last_month=None) -> DataFrame:
    """Quartiles of the amounts in each category over a span of months, from the monthly sketches alone.

    The span covers the months of both days given, and reaches to the first or
    last month with entries where none is.  A quartile may be off by 1 % of the entries.
    """
    if first_month is not None:
        sketches = sketches.where(F.col("month_start") >= F.trunc(F.lit(as_date(first_month)), "month"))
    if last_month is not None:
        sketches = sketches.where(F.col("month_start") <= F.trunc(F.lit(as_date(last_month)), "month"))
    merged = sketches.groupBy("expense_type").agg(F.sum("entries").alias("entries"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("_all"))
    at = lambda share: F.kll_sketch_get_quantile_double("_all", F.lit(share))
    return merged.select(
        "expense_type", "entries", at(0.25).alias("lower_quartile"), at(0.5).alias("median"), at(0.75).alias("upper_quartile")
    )


def forecast_spending(ledger: DataFrame, month) -> DataFrame:
    """What each owner will likely spend per category in ``month``, and how far such forecasts were off.

    A forecast is the average of all earlier months since the first with an
    entry, in which each month counts less than the one after it.
    ``past_error`` is the mean absolute error of the forecasts for the last 12
    months, each made from the months before it.
    """
    target = F.trunc(F.lit(as_date(month)), "month")
    age = F.months_between(target, F.trunc("date", "month")).cast("int")
    monthly = (
        distinct_entries(ledger.where(F.col("expense_type").isNotNull() & (F.col("date") < target)), ["user_id", "expense_type", "date", "amount"])
        .groupBy("user_id", "expense_type", age.alias("age"))
        .agg(F.sum(amount_of()).cast("double").alias("amount"))
    )
    # At most one figure for each month the ledger covers, by its distance from the month asked for.
    series = monthly.groupBy("user_id", "expense_type").agg(F.max("age").alias("oldest"), F.map_from_entries(F.collect_list(F.struct("age", "amount"))).alias("by_age"))

    def forecast(state: Column) -> Column:
        return F.greatest(state["sum"] / state["weight"], F.lit(0.0))

    def read_month(state: Column, age: Column) -> Column:
        actual = F.coalesce(F.try_element_at("by_age", age), F.lit(0.0))
        tested = (state["weight"] > 0) & (age <= TESTED_MONTHS)
        return F.struct(
            (state["sum"] * (1 - LATEST) + actual * LATEST).alias("sum"),
            (state["weight"] * (1 - LATEST) + LATEST).alias("weight"),
            (state["error"] + F.when(tested, F.abs(forecast(state) - actual)).otherwise(0.0)).alias("error"),
            (state["tests"] + F.when(tested, 1).otherwise(0)).alias("tests"),
        )

    start = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("weight"), F.lit(0.0).alias("error"), F.lit(0).alias("tests"))
    read = series.withColumn("_read", F.aggregate(F.sequence("oldest", F.lit(1)), start, read_month))
    return read.select(
        "user_id", "expense_type", target.alias("month"), forecast(F.col("_read")).alias("forecast"),
        F.try_divide("_read.error", "_read.tests").alias("past_error"),
    )
