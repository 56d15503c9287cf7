"""Mended entries and suggested categories; all entries are made up for the tests."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from kharcha import schema as S
from kharcha.operators import repairs, suggestions
from kharcha.plans import jobs, store_jobs
from tests.conftest import sf_dir
from tests.fixtures import GROCERIES, OTHER, PETS
from tests.oracle import assert_same, duck

THURSDAY = dt.date(2024, 2, 29)
ONE = Decimal("1.00")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repair_matches_sql(spark, folder):
    path = sf_dir("0.01").replace("sf0.01", folder)
    assert_same(store_jobs.repair_ledger(spark, path), duck(path), repairs.REPAIR_LEDGER_SQL)


def test_suggestions_follow_descriptions_then_words(spark):
    names = [("Milk", GROCERIES)] * 9 + [("milk ", PETS), ("dog food", PETS), ("cat food", PETS), ("rice", "Other")]
    asked = [" MILK", "bird food", "never seen", " ", None]
    rows = [(i, 2, THURSDAY, "Thursday", kind, name, ONE, "Cash") for i, (name, kind) in enumerate(names)]
    rows += [(100 + i, 2, THURSDAY, "Thursday", None, name, ONE, "Cash") for i, name in enumerate(asked)]
    ledger = spark.createDataFrame(rows, S.EXPENSES)
    found = {r.description: r for r in suggestions.suggest_categories(ledger, suggestions.description_counts(ledger)).collect()}
    wanted = {" MILK": GROCERIES, "bird food": PETS, "never seen": GROCERIES, "rice": GROCERIES, " ": None, None: None}
    assert {name: r.suggested_type for name, r in found.items()} == wanted
    assert all(r.confidence is None if r.suggested_type is None else 0 <= r.confidence <= 1 for r in found.values())
    none = suggestions.description_counts(ledger.where("false"))
    assert {r.suggested_type for r in suggestions.suggest_categories(ledger, none).collect()} == {OTHER, None}
    assert suggestions.suggestion_accuracy(none).first().share is None


def test_suggestions_are_mostly_right(spark):
    folder = sf_dir("0.01")
    ledger = jobs.load_ledger_job(spark, folder)
    assert suggestions.suggestion_accuracy(suggestions.description_counts(ledger)).first().share > 0.95
    clear = """
        WITH e AS (SELECT DISTINCT id, expense_type, LOWER(TRIM(description)) AS d FROM expenses),
        n AS (SELECT d, expense_type, COUNT(*) AS n FROM e WHERE LENGTH(d) > 0 AND expense_type <> 'Other' GROUP BY ALL)
        SELECT d, ARG_MAX(expense_type, n) FROM n GROUP BY d HAVING SUM(n) >= 5 AND MAX(n) >= 0.9 * SUM(n)"""
    known = dict(duck(folder).execute(clear).fetchall())
    found = [(known[d], r.suggested_type) for r in jobs.suggest_categories(spark, folder).collect() if (d := (r.description or "").strip().lower()) in known]
    assert len(found) > 100
    assert sum(a == b for a, b in found) >= 0.95 * len(found)
