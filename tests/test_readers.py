"""Reading tables whose files disagree, labels outside UTC, and copies that differ."""

import datetime as dt
import os

import pytest

from kharcha.__main__ import _value
from kharcha.functions.dates import joined_label
from kharcha.operators import audits
from kharcha.sources.tables import SchemaConflict, load_ledger, read_ledger
from tests import fixtures as fx


@pytest.mark.parametrize("change", [lambda t: t.drop("mode"), lambda t: t.withColumn("user_id", t.user_id.cast("int"))])
def test_one_bad_file_among_good_ones_is_refused(spark, workdir, change):
    path = os.path.join(workdir, "expenses.parquet")
    fx.ledger(spark).coalesce(1).write.parquet(path)
    assert load_ledger(spark, path).count() == len(fx.EXPENSE_ROWS)
    change(fx.ledger(spark)).coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaConflict):
        load_ledger(spark, path)


def test_all_files_are_checked_in_a_few_jobs(spark, workdir):
    path = os.path.join(workdir, "expenses.parquet")
    fx.ledger(spark).repartition(40).write.parquet(path)
    spark.sparkContext.setJobGroup("footers", "")
    load_ledger(spark, path)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("footers")
    spark.sparkContext.setJobGroup("reports", "")
    read_ledger(spark, path)
    assert len(jobs) <= 6 and len(spark.sparkContext.statusTracker().getJobIdsForGroup("reports")) <= 1


def test_join_time_is_shown_as_stored_in_any_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    rows = spark.sql("select timestamp_ntz'2023-03-12 02:30:00' as t union all select timestamp_ntz'2023-12-05 00:07:00'")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        found = {r[0] for r in rows.select(joined_label(rows.t)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found == {"12 Mar 2023, 02:30 AM", "05 Dec 2023, 12:07 AM"}


def test_copies_are_compared_by_value(spark):
    ledger = fx.ledger(spark).where("id = 4").limit(1)
    other = ledger.selectExpr("* except(description)", "'changed' as description")
    same, different = ledger.union(ledger), ledger.unionByName(other)
    assert [tuple(r) for r in audits.duplicate_entry_ids(same).collect()] == [(4, 2, True)]
    assert [tuple(r) for r in audits.duplicate_entry_ids(different).collect()] == [(4, 2, False)]
    assert audits.duplicate_entry_ids(ledger).count() == 0


def test_command_line_values_follow_the_parameter():
    assert _value(None, "500", "int | None") == 500
    assert _value(dt.date(2025, 1, 1), "2025-03-15") == dt.date(2025, 3, 15)
    assert _value(None, "text", "str | None") == "text"
