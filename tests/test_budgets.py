"""Typical amounts, forecasts, payees, suggestion accuracy and version comparison against plain Python; all entries are made up for the tests."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from kharcha import schema as S
from kharcha.operators import budgets, comparisons, payees, suggestions
from kharcha.plans import jobs, store_jobs
from tests.conftest import sf_dir
from tests.oracle import duck

DAY = dt.date(2024, 2, 29)


def ledger_of(spark, rows):
    """A ledger from (id, owner, date, category, description, amount) rows."""
    full = [(i, user, day, None, kind, name, None if amount is None else Decimal(str(amount)), "Cash") for i, user, day, kind, name, amount in rows]
    return spark.createDataFrame(full, S.EXPENSES)


@pytest.mark.parametrize("months", [(None, None), ("2023-01-31", "2023-03-01"), ("2020-06-01", None)])
def test_quartiles_keep_their_error_bound(spark, months):
    folder = sf_dir("0.1")
    found = jobs.typical_amounts(spark, folder, *months).collect()
    first, last = months[0] or "1900-01-01", months[1] or "2999-01-01"
    amounts = defaultdict(list)
    for kind, amount in duck(folder).execute(f"""
        SELECT expense_type, amount FROM (SELECT DISTINCT id, expense_type, amount, date FROM expenses)
        WHERE expense_type IS NOT NULL AND amount IS NOT NULL AND date BETWEEN DATE_TRUNC('month', DATE '{first}') AND LAST_DAY(DATE '{last}')
    """).fetchall():
        amounts[kind].append(float(amount))
    assert {r.expense_type: r.entries for r in found} == {k: len(v) for k, v in amounts.items()}
    for r in found:
        own = amounts[r.expense_type]
        assert r.lower_quartile <= r.median <= r.upper_quartile
        for share, value in ((0.25, r.lower_quartile), (0.5, r.median), (0.75, r.upper_quartile)):
            assert sum(a < value for a in own) <= (share + 0.01) * len(own)
            assert sum(a <= value for a in own) >= (share - 0.01) * len(own)


def plain_forecast(sums, oldest):
    """The forecast from sums by age in months, oldest first."""
    weighted = weight = 0.0
    for age in range(oldest, 0, -1):
        weighted = weighted * (1 - budgets.LATEST) + sums.get(age, 0.0) * budgets.LATEST
        weight = weight * (1 - budgets.LATEST) + budgets.LATEST
    return max(weighted / weight, 0.0)


def test_forecasts_use_earlier_months_only(spark):
    month = lambda age: dt.date((2025 * 12 + 1 - age) // 12, (2025 * 12 + 1 - age) % 12 + 1, 17)
    sums = {1: 50.0, 2: 0.0, 5: 100.0, 20: 300.0}
    rows = [(age, 7, month(age), "Other", "", amount) for age, amount in sums.items()]
    rows += [rows[0], (90, 7, dt.date(2025, 2, 1), "Other", "", 999), (91, 7, None, "Other", "", 999), (92, 7, DAY, None, "", 5)]
    rows += [(93, 8, month(1), "Other", "", -4), (94, 9, dt.date(2025, 2, 1), "Other", "", 1), (95, 8, month(1), "New", "", None)]
    found = {(r.user_id, r.expense_type): r for r in budgets.forecast_spending(ledger_of(spark, rows), "2025-02-01").collect()}
    assert found.keys() == {(7, "Other"), (8, "Other"), (8, "New")}
    errors = [abs(plain_forecast({a - age: s for a, s in sums.items()}, 20 - age) - sums.get(age, 0.0)) for age in range(1, 13)]
    own = found[7, "Other"]
    assert own.forecast == pytest.approx(plain_forecast(sums, 20)) and own.past_error == pytest.approx(sum(errors) / 12)
    assert found[8, "Other"].forecast == 0 and found[8, "Other"].past_error is None


def test_forecasts_beat_the_previous_month(spark):
    folder = sf_dir("0.1")
    found = {(r.user_id, r.expense_type): r.forecast for r in jobs.forecast_spending(spark, folder).collect()}
    sums = {(u, k, m): float(a) for u, k, m, a in duck(folder).execute("""
        SELECT user_id, expense_type, MONTH(date), SUM(COALESCE(amount, 0))
        FROM (SELECT DISTINCT * FROM expenses) WHERE expense_type IS NOT NULL AND date BETWEEN DATE '2025-02-01' AND DATE '2025-03-31' GROUP BY ALL
    """).fetchall()}
    of = lambda key, month: sums.get((*key, month), 0.0)
    assert sum((f - of(k, 3)) ** 2 for k, f in found.items()) < 0.85 * sum((of(k, 2) - of(k, 3)) ** 2 for k in found)


def is_like(a, b):
    if min(len(a), len(b)) < 5 or [c for c in a if c in "0123456789"] != [c for c in b if c in "0123456789"]:
        return False
    a, b = sorted((a, b), key=len)
    if len(a) < len(b):
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))
    apart = [i for i in range(len(a)) if a[i] != b[i]]
    return len(apart) == 1 or len(apart) == 2 and apart[1] == apart[0] + 1 and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]]


def test_payees_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(payees, "STEP", 8)
    pick = random.Random(12)
    names = ["Metro Card", "rent room 12", "rent room 21", "tea", "tee", "दूध वाला", "a long note about the dinner with friends", "aaaaaaaaaaaaaaaa"]
    for _ in range(140):
        name = list(pick.choice(names))
        at = pick.randrange(len(name))
        name[at : at + 1] = pick.choice([[], ["x"], [name[at], "y"], [name[at], name[at]], ["7"]])
        if pick.random() < 0.5 and at + 1 < len(name):
            name[at], name[at + 1] = name[at + 1], name[at]
        names.append("".join(name))
    rows = [(i, pick.choice([1, 1, 2]), DAY, None, pick.choice(["", " ", "　"]) + pick.choice(names).upper(), pick.choice([None, 1.5])) for i in range(400)]
    rows += [rows[0], (900, 1, DAY, None, None, 5), (901, 1, DAY, None, " ", 5)]
    entries, totals = Counter(), Counter()
    for _, user, _, _, name, amount in set(rows):
        if name and name.strip():
            entries[user, name.strip().lower()] += 1
            totals[user, name.strip().lower()] += Decimal(str(amount or 0))
    group = {k: {k} for k in entries}
    for a in entries:
        for b in entries:
            if a[0] == b[0] and group[a] is not group[b] and is_like(a[1], b[1]):
                group[a] |= group[b]
                group.update(dict.fromkeys(group[a], group[a]))
    wanted = {
        (min(g)[0], min(g, key=lambda k: (-entries[k], k))[1], tuple(sorted(k[1] for k in g)), sum(entries[k] for k in g), sum(totals[k] for k in g))
        for g in group.values()
    }
    found = payees.payee_totals(ledger_of(spark, rows)).collect()
    assert len(found) == len(wanted) and {(r[0], r[1], tuple(r[2]), r[3], r[4]) for r in found} == wanted
    assert max(len(g) for g in group.values()) > 3


def test_accuracy_counts_every_tested_entry_once(spark):
    folder = sf_dir("0.01")
    found = jobs.suggestion_accuracy(spark, folder).collect()
    assert len(found) == 25
    tested = dict(duck(folder).execute("SELECT expense_type, COUNT(DISTINCT id) FROM expenses WHERE TRIM(description) <> '' GROUP BY 1").fetchall())
    assert {r.expense_type: r.tested for r in found} == {c: tested.get(c, 0) for c in S.EXPENSE_CATEGORIES}
    assert sum(r.suggested for r in found) == sum(r.tested for r in found)
    assert sum(r.correct for r in found) > 0.9 * sum(r.tested for r in found)
    none = suggestions.category_accuracy(suggestions.with_folds(jobs.load_ledger_job(spark, folder).where("false"), 2), 2).collect()
    assert len(none) == 25 and {(r.tested, r.suggested, r.correct, r.share_correct, r.share_found) for r in none} == {(0, 0, 0, None, None)}


def test_versions_are_compared_both_ways(spark):
    old = ledger_of(spark, [(1, 2, DAY, "Other", None, 1), (1, 2, DAY, "Other", None, 1), (2, 2, None, None, "x", 2), (3, 2, DAY, None, "y", None), (5, 2, DAY, None, "", 1)])
    new = ledger_of(spark, [(1, 2, DAY, "Other", "", 1), (2, 2, None, None, "x", 2), (4, 2, DAY, None, "z", 3), (5, 3, DAY, None, "", 2)])
    found = {r.id: (r.change, r.changed_columns, r.before and r.before.description, r.after and r.after.description) for r in comparisons.compare_ledgers(old, new).collect()}
    assert found == {
        1: ("changed", ["description"], None, ""), 3: ("removed", [], "y", None), 4: ("added", [], None, "z"), 5: ("changed", ["user_id", "amount"], "", ""),
    }
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    back = {r.id: (swapped[r.change], r.changed_columns, r.after and r.after.description, r.before and r.before.description) for r in comparisons.compare_ledgers(new, old).collect()}
    assert back == found
    assert comparisons.compare_ledgers(old, old).count() == 0


def test_a_maintenance_run_is_explained(spark):
    folder = sf_dir("0.001")
    changes = Counter(r.change for r in store_jobs.compare_ledger_versions(spark, folder).collect())
    added = store_jobs.append_expense_requests(spark, folder).where("id is not null").count()
    assert changes["added"] <= added and changes["removed"] > 0 and changes["changed"] > 0
