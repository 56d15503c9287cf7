"""Hot keys: one account owning a third of the rows, one entry copied thousands
of times.  Results stay exact and every de-duplication aggregates map-side.

The ledger here is generated for the test.
"""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from kharcha import schema as S
from kharcha.operators import reports
from kharcha.operators.entries import distinct_entries
from tests import fixtures as fx


@pytest.fixture(scope="module")
def skewed(spark):
    base = spark.range(0, 30000).select(
        (F.col("id") + 1000).alias("id"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 500 + 100).cast("bigint").alias("user_id"),
        F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 90).cast("int")).alias("date"),
        F.lit("Monday").alias("day"),
        F.lit(fx.GROCERIES).alias("expense_type"),
        F.lit("").alias("description"),
        (F.col("id") % 100 + 1).cast(S.MONEY).alias("amount"),
        F.lit("Cash").alias("mode"),
    )
    copies = spark.range(0, 10000).select(
        F.lit(1).cast("bigint").alias("id"),
        F.lit(7).cast("bigint").alias("user_id"),
        F.lit(dt.date(2024, 3, 5)).alias("date"),
        F.lit("Tuesday").alias("day"),
        F.lit(fx.PETS).alias("expense_type"),
        F.lit("").alias("description"),
        F.lit(5).cast(S.MONEY).alias("amount"),
        F.lit("Online").alias("mode"),
    )
    return base.unionByName(copies).repartition(16)


def test_hot_account_and_copy_group_stay_exact(skewed):
    s = {r.user_id: r for r in reports.spend_summary(skewed).collect()}
    assert s[7].txn_count == 10000 + 1  # every third generated row plus the copied entry once
    history = reports.transaction_history(skewed)
    assert history.count() == 30001
    march = {r.day_of_month: r.amount for r in reports.daily_totals(skewed, 2024, 3).collect() if r.user_id == 7}
    assert march[5] >= 5


def test_deduplication_aggregates_before_the_shuffle(skewed):
    for df in (distinct_entries(skewed, ["user_id", "amount"]), reports.transaction_history(skewed)):
        text = df._jdf.queryExecution().executedPlan().toString()
        lines = text.split("\n")
        first_exchange = max(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
        below = "\n".join(lines[first_exchange + 1 :])
        assert re.search(r"(Hash|Sort)Aggregate\(keys=\[", below), text
