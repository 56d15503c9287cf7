"""Jobs over the whole ledger shuffle, write and hold no more than they need; all entries are made up for the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from kharcha import schema as S
from kharcha.operators import budgets, comparisons, payees
from kharcha.operators.entries import distinct_by_sorting

DAY = dt.date(2024, 2, 29)


def ledger_of(spark, rows):
    """A ledger from (id, owner, description) rows."""
    return spark.createDataFrame([(i, user, DAY, None, "Other", name, Decimal(5), "Cash") for i, user, name in rows], S.EXPENSES)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_descriptions_with_a_near_one_are_taken_apart(spark):
    names = ["monthly rent", "cinema tickets", "bus to the airport", "vegetables", "monthly rnet", "dentist, second visit"]
    spellings = spark.createDataFrame([(1, i, name) for i, name in enumerate(names)], "user_id long, node long, spelling string")
    assert {r.node for r in payees.meeting_places(spellings).collect()} == {0, 4}


def test_one_error_is_found_at_every_place_and_length(spark):
    rows = []
    for size in (*range(5, 14), 31, 32, 33, 97, 130):
        name = "".join(chr(97 + i * 7 % 26) for i in range(size))
        for at in range(size):
            for kind, other in enumerate((name[:at] + "!" + name[at:], name[:at] + "!" + name[at + 1 :], name[:at] + name[at : at + 2][::-1] + name[at + 2 :], name + "!")):
                if other != name:
                    owner = size * 1000 + at * 4 + kind
                    rows += [(2 * len(rows), owner, name), (2 * len(rows) + 1, owner, other)]
    found = payees.payee_totals(ledger_of(spark, rows))
    assert found.where(F.size("spellings") != 2).count() == 0 and found.count() == len(rows) // 2


def test_subtotals_are_formed_from_stored_monthly_figures(spark):
    plan = plan_of(budgets.yearly_statement(ledger_of(spark, [(1, 2, "a"), (2, 2, "b")])))
    assert "Expand" not in plan and "ExistingRDD" not in plan


def test_entries_that_agree_are_filtered_before_the_shuffle(spark):
    old, new = ledger_of(spark, [(i, 1, "a") for i in range(50)]), ledger_of(spark, [(i, 1, "a" if i % 9 else "b") for i in range(1, 50)])
    found = comparisons.compare_ledgers(old, new)
    assert plan_of(found).count("_bits") > 0
    assert {r.id: r.change for r in found.collect()} == {0: "removed", 9: "changed", 18: "changed", 27: "changed", 36: "changed", 45: "changed"}


def test_repeats_are_dropped_by_sorting(spark):
    rows = spark.createDataFrame([(1, None), (1, None), (1, "a"), (None, "a"), (None, "a"), (2, "b")], "id long, name string")
    found = distinct_by_sorting(rows)
    assert "HashAggregate" not in plan_of(found)
    assert sorted(found.collect(), key=str) == sorted(rows.distinct().collect(), key=str)
