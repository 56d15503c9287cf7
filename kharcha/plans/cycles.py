"""Multi-step plans over a :class:`~kharcha.sources.store.LedgerStore`:
table creation, the start-up sequence, ledger compaction, the dashboard
refresh, the incremental refresh of stored monthly totals and the daily
maintenance cycle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kharcha import schema as S
from kharcha.functions.dates import as_date, period_label
from kharcha.functions.money import money_sum
from kharcha.operators import calendars, reports
from kharcha.operators.audits import check_constraints
from kharcha.operators.entries import distinct_by_sorting, distinct_entries
from kharcha.plans import maintenance as M
from kharcha.session import scratch_path
from kharcha.sources.store import MONTH_COLUMN, LedgerStore, Segment
from kharcha.sources.tables import schema_conflicts

# ---------------------------------------------------------------- creation and start-up


def init_tables(store: LedgerStore) -> DataFrame:
    """Create the users and ledger tables if absent; never touch existing data.

    Returns ``table, created, rows`` (row count after the run).  Running it
    again reports ``created = false`` for both tables and the same counts.
    """
    spark = store.spark
    base = store.current()
    created: dict[str, bool] = {}
    new_tables: dict[str, list[Segment]] = {}
    for table, declared in (("users", S.USERS), ("expenses", S.EXPENSES)):
        present = base is not None and table in base.tables
        created[table] = not present
        if not present:
            empty = spark.createDataFrame([], declared)
            new_tables[table] = [store.write_segment(table, empty, by_month=(table == "expenses"))]
    if new_tables:
        ids = {t: 0 for t in new_tables}
        store.publish(base, new_tables, ids, note="init tables")
    rows = [(t, created[t], store.read(t).count()) for t in ("users", "expenses")]
    return spark.createDataFrame(rows, "table string, created boolean, rows bigint")


def upgrade_stored_ledger(store: LedgerStore) -> bool:
    """Add missing owner and category columns to stored ledger segments.

    Segments that already have every column are left as they are; a segment
    missing ``user_id`` or ``expense_type`` is rewritten with the defaults
    and the new version is published only when every rewrite is complete.
    Returns whether anything changed.
    """
    base = store.require_current()
    segments = base.tables.get("expenses", [])
    rewritten, changed = [], False
    for seg in segments:
        columns = set(store.spark.read.parquet(seg.path).columns)
        if {"user_id", "expense_type"} <= columns:
            rewritten.append(seg)
            continue
        raw = store.spark.read.parquet(seg.path)
        upgraded = M.upgrade_legacy_schema(raw)
        if schema_conflicts(upgraded.schema, S.EXPENSES):
            # An old export with text dates and floating amounts: bad ones become NULL, no row is lost.
            upgraded = M.typed_legacy(raw)
        upgraded = upgraded.select(*S.EXPENSES.fieldNames())
        new_seg = store.write_segment("expenses", upgraded, by_month=True)
        rewritten.append(new_seg)
        changed = True
    if changed:
        store.publish(base, {"expenses": rewritten}, {}, note="upgrade ledger schema")
    return changed


def prepare_store_at_start(store: LedgerStore, seeds: DataFrame, now, last_id: int | None = None) -> DataFrame:
    """Create missing tables, upgrade the ledger schema, ensure start-up accounts.

    Each step publishes on its own, as when run separately.  Returns
    ``step, changed, rows_added``.
    """
    spark = store.spark
    # A ledger that is already there may need the upgrade before its rows can be read.
    present = store.has_table("expenses")
    upgraded = present and upgrade_stored_ledger(store)
    init = init_tables(store)
    init_changed = init.where(F.col("created")).limit(1).count() > 0
    change = M.Change(store)
    outcomes = M.ensure_bootstrap_accounts(change, seeds, now, last_id)
    inserted = outcomes.where(F.col("status") == "inserted").count()
    if inserted:
        change.publish("ensure bootstrap accounts")
    rows = [
        ("init_tables", bool(init_changed), 0),
        ("upgrade_schema", bool(upgraded), 0),
        ("ensure_accounts", inserted > 0, int(inserted)),
    ]
    return spark.createDataFrame(rows, "step string, changed boolean, rows_added bigint")


# ---------------------------------------------------------------- layout


def compact_ledger(store: LedgerStore) -> DataFrame:
    """Rewrite the ledger as one month-partitioned segment sorted by owner and date.

    Every row is unchanged: copies, undated rows and orphans stay.
    The new version is published only after the rewrite is complete.
    Returns the rewritten ledger read back, with ``month_start``.
    """
    base = store.require_current()
    seg = store.write_segment("expenses", store.read("expenses", base), by_month=True)
    store.publish(base, {"expenses": [seg]}, {}, note="compact ledger")
    with_month = T.StructType(S.EXPENSES.fields + [T.StructField(MONTH_COLUMN, T.DateType(), True)])
    return store.spark.read.schema(with_month).parquet(seg.path)


# Ledger segments beyond which a compaction is worth its full rewrite.
COMPACT_AFTER_SEGMENTS = 256


def needs_compaction(store: LedgerStore) -> bool:
    """Whether ``compact_ledger`` is due.

    It is due once appends have left more than ``COMPACT_AFTER_SEGMENTS``
    ledger segments.  Reads only the manifest.
    """
    return len(store.require_current().tables.get("expenses", [])) > COMPACT_AFTER_SEGMENTS


# ---------------------------------------------------------------- dashboards

def refresh_dashboards(store: LedgerStore, as_of) -> DataFrame:
    """Recompute every owner's dashboard tables from one ledger version.

    The ledger of the pinned version is reduced once to distinct entries,
    keeping only the six columns the dashboards use, and written as Parquet
    to the shared checkpoint folder.  The six reports read that table with
    ``distinct=True`` and only their own columns, so the ledger is scanned
    and de-duplicated once instead of six times.  All six tables are
    published together in one new version, and the staged entries are then
    removed.  Returns the headline table.
    """
    as_of = as_date(as_of)
    base = store.require_current()
    narrow = ["id", "user_id", "date", "expense_type", "mode", "amount"]
    staged = scratch_path(store.spark, "dashboard-entries")
    distinct_by_sorting(store.read("expenses", base).select(*narrow)).write.parquet(staged)
    entries = store.spark.read.parquet(staged)
    built = {
        "dashboard_headline": reports.headline_figures(entries, as_of, distinct=True),
        "dashboard_daily_spend": calendars.daily_spend(entries, as_of, distinct=True),
        "dashboard_category_share": reports.category_share(entries, distinct=True),
        "dashboard_mode_share": reports.mode_share(entries, distinct=True),
        "dashboard_calendar_grid": calendars.calendar_grid(entries, as_of.year, as_of.month, distinct=True),
        "dashboard_monthly_trend": reports.monthly_trend(entries, distinct=True),
    }
    segments = {name: [store.write_segment(name, df)] for name, df in built.items()}
    store.publish(base, segments, {}, note=f"dashboards as of {as_of.isoformat()} from version {base.number}")
    store.files.remove_own_folder(staged)  # made above, in this run; no longer read
    return store.read("dashboard_headline")


# ---------------------------------------------------------------- incremental monthly totals


MONTHLY_TABLE = "monthly_totals"
MONTHLY_KEYS = ["user_id", "year", "month"]


def read_monthly_totals(store: LedgerStore) -> DataFrame:
    """The stored monthly totals."""
    return store.read(MONTHLY_TABLE)


def store_monthly_totals(store: LedgerStore) -> DataFrame:
    """Write ``monthly_totals`` of the current ledger as the stored table."""
    base = store.require_current()
    totals = reports.monthly_totals(store.read("expenses", base))
    seg = store.write_segment(MONTHLY_TABLE, totals.select(*MONTHLY_KEYS, "period", "amount"))
    store.publish(base, {MONTHLY_TABLE: [seg]}, {}, note="monthly totals")
    return read_monthly_totals(store)


def touched_months(appended: DataFrame | None, deleted: DataFrame | None) -> DataFrame:
    """``user_id, year, month`` keys changed by accepted appends and effective deletes."""
    parts = []
    if appended is not None:
        parts.append(
            appended.where((F.col("status") == "ok") & F.col("date").isNotNull()).select(
                "user_id", F.year("date").alias("year"), F.month("date").alias("month")
            )
        )
    if deleted is not None:
        parts.append(
            deleted.where((F.col("status") == "deleted") & F.col("entry_date").isNotNull()).select(
                F.col("owner").alias("user_id"), F.year("entry_date").alias("year"), F.month("entry_date").alias("month")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def refresh_touched_months(store: LedgerStore, touched: DataFrame) -> DataFrame:
    """Update stored monthly totals for the ``touched`` owner-months only.

    Only the calendar months that appear in ``touched`` are read from the
    ledger (partition pruning).  Their totals are computed anew and take the
    place of the stored ones; a touched month left without entries disappears,
    and rows of untouched months stay as they are.  The table, far smaller than
    the ledger, is written whole, so reads need no merging.  Returns the stored
    table after the update.
    """
    base = store.require_current()
    months = [dt.date(r[0], r[1], 1) for r in touched.select("year", "month").distinct().collect()]
    if months:
        ledger = store.read("expenses", base, months=months)
        dated = ledger.where(F.col("date").isNotNull()).withColumns({"year": F.year("date"), "month": F.month("date")})
        fresh = (
            distinct_entries(dated.join(touched, MONTHLY_KEYS, "left_semi"), [*MONTHLY_KEYS, "amount"])
            .groupBy(*MONTHLY_KEYS)
            .agg(money_sum(F.col("amount")).alias("amount"))
            .withColumn("period", period_label(F.col("year"), F.col("month"), "short"))
        )
        untouched = store.read(MONTHLY_TABLE, base).join(touched, MONTHLY_KEYS, "left_anti")
        seg = store.write_segment(MONTHLY_TABLE, untouched.unionByName(fresh))
        store.publish(base, {MONTHLY_TABLE: [seg]}, {}, note="refresh touched months")
    return read_monthly_totals(store)


# ---------------------------------------------------------------- daily cycle


def apply_daily_changes(
    store: LedgerStore,
    batches: dict[str, DataFrame],
    as_of,
    now,
    admin: str,
) -> DataFrame:
    """One maintenance cycle, published as a single version.

    Runs, each on the output of the one before: start-up accounts, sign-ups,
    expense appends, entry deletes (which may remove entries appended in the
    same cycle) and account removals, then audits the result.  Nothing is
    published if any step fails.  Returns ``source, request_id, status, id``
    for every request of the five batches, where ``id`` is the account or
    entry the request created or removed (NULL when it changed nothing, so a
    start-up account that already existed has none).
    """
    change = M.Change(store)
    boot = M.ensure_bootstrap_accounts(change, batches["bootstrap_accounts"], now)
    reg = M.register_accounts(change, batches["registration_requests"], admin, now)
    app = M.append_expense_requests(change, batches["expense_requests"], as_of)
    dele = M.delete_expense_requests(change, batches["delete_requests"])
    off = M.offboard_users(change, batches["user_delete_requests"], admin)
    after = change.view()  # entry deletes and account removals write the ledger once, here
    audit = check_constraints(store.read("users", after), store.read("expenses", after))
    change.append("audit", audit)
    change.publish("daily changes")
    parts = [
        boot.select(
            F.lit("bootstrap_accounts").alias("source"),
            "request_id",
            "status",
            F.when(F.col("status") == "inserted", F.col("id")).alias("id"),
        ),
        reg.select(F.lit("registration_requests").alias("source"), "request_id", "status", "id"),
        app.select(F.lit("expense_requests").alias("source"), "request_id", "status", "id"),
        dele.select(
            F.lit("delete_requests").alias("source"),
            "request_id",
            "status",
            F.when(F.col("status") == "deleted", F.col("id")).alias("id"),
        ),
        off.select(
            F.lit("user_delete_requests").alias("source"),
            "request_id",
            "status",
            F.when(F.col("status") == "deleted", F.col("user_id")).alias("id"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- equivalent SQL

INIT_LEDGER_TABLES_SQL = """
SELECT 'users' AS "table", FALSE AS created, CAST(COUNT(*) AS BIGINT) AS rows FROM users
UNION ALL SELECT 'expenses', FALSE, CAST(COUNT(*) AS BIGINT) FROM expenses
"""

PREPARE_STORE_AT_START_SQL = """
WITH new_names AS (SELECT DISTINCT username FROM bootstrap_accounts
                   WHERE username NOT IN (SELECT username FROM users))
SELECT 'init_tables' AS step, FALSE AS changed, CAST(0 AS BIGINT) AS rows_added
UNION ALL SELECT 'upgrade_schema', FALSE, CAST(0 AS BIGINT)
UNION ALL SELECT 'ensure_accounts', COUNT(*) > 0, CAST(COUNT(*) AS BIGINT) FROM new_names
"""

COMPACT_LEDGER_BY_MONTH_SQL = """
SELECT id, user_id, date, day, expense_type, description, amount, mode,
       CAST(date_trunc('month', date) AS DATE) AS month_start
FROM expenses
"""


def _append_then_delete_sql() -> str:
    """CTEs ``v`` (validated forms), ``num`` (new ids) and ``fin`` (ledger after
    appending accepted forms and then applying the delete batch)."""
    from kharcha.operators.maintenance import LAST_ENTRY_ID_SQL, VALIDATED_EXPENSES_SQL

    return f"""
WITH v AS ({VALIDATED_EXPENSES_SQL}),
num AS (SELECT request_id, {LAST_ENTRY_ID_SQL} + ROW_NUMBER() OVER (ORDER BY request_id) AS id
        FROM v WHERE status = 'ok'),
led AS (SELECT id, user_id, date, amount FROM expenses
        UNION ALL SELECT num.id, v.user_id, v.parsed_date, v.stored_amount FROM num JOIN v USING (request_id)),
st AS (SELECT id, user_id FROM led GROUP BY id, user_id),
dwin AS (SELECT r.id, MIN(r.request_id) AS request_id FROM delete_requests r
         JOIN st ON st.id = r.id AND st.user_id = r.user_id GROUP BY r.id),
fin AS (SELECT * FROM led WHERE id NOT IN (SELECT id FROM dwin))
"""


REFRESH_TOUCHED_MONTHS_SQL = (
    _append_then_delete_sql()
    + """
SELECT user_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       strftime(make_date(year(date), month(date), 1), '%b %Y') AS period,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS amount
FROM (SELECT DISTINCT id, user_id, date, amount FROM fin WHERE date IS NOT NULL)
GROUP BY user_id, year(date), month(date), period
"""
)


def _apply_daily_changes_sql() -> str:
    from kharcha.operators.accounts import VALIDATED_REGISTRATIONS_SQL
    from kharcha.operators.maintenance import LAST_ENTRY_ID_SQL, VALIDATED_EXPENSES_SQL

    registrations = VALIDATED_REGISTRATIONS_SQL
    return f"""
WITH
acc0 AS (SELECT username, MIN(id) AS uid FROM users GROUP BY username),
bm AS (SELECT b.request_id, b.username, acc0.uid FROM bootstrap_accounts b LEFT JOIN acc0 USING (username)),
bfirst AS (SELECT username, MIN(request_id) AS request_id FROM bm WHERE uid IS NULL GROUP BY username),
bnum AS (SELECT username, request_id AS first_request,
                (SELECT MAX(id) FROM users) + ROW_NUMBER() OVER (ORDER BY request_id) AS new_id FROM bfirst),
boot AS (SELECT bm.request_id, CASE WHEN bm.request_id = bnum.first_request THEN 'inserted' ELSE 'exists' END AS status,
                COALESCE(bm.uid, bnum.new_id) AS id FROM bm LEFT JOIN bnum USING (username)),
users1 AS (SELECT id, username FROM users UNION ALL SELECT new_id, username FROM bnum),
rv AS ({registrations}),
rfresh AS (SELECT * FROM rv WHERE status = 'ok' AND normalized_name NOT IN (SELECT username FROM users1)),
rwin AS (SELECT MIN(request_id) AS request_id FROM rfresh GROUP BY normalized_name),
rnum AS (SELECT request_id, (SELECT MAX(id) FROM users1) + ROW_NUMBER() OVER (ORDER BY request_id) AS id FROM rwin),
reg AS (SELECT rv.request_id,
               CASE WHEN rnum.id IS NOT NULL THEN 'ok' WHEN rv.status = 'ok' THEN 'taken' ELSE rv.status END AS status,
               rnum.id FROM rv LEFT JOIN rnum USING (request_id)),
users2 AS (SELECT id, username FROM users1
           UNION ALL SELECT rnum.id, rv.normalized_name FROM rnum JOIN rv USING (request_id)),
ev AS ({VALIDATED_EXPENSES_SQL}),
enum AS (SELECT request_id, {LAST_ENTRY_ID_SQL} + ROW_NUMBER() OVER (ORDER BY request_id) AS id
         FROM ev WHERE status = 'ok'),
app AS (SELECT ev.request_id, ev.status, enum.id FROM ev LEFT JOIN enum USING (request_id)),
led1 AS (SELECT id, user_id FROM expenses UNION ALL SELECT enum.id, ev.user_id FROM enum JOIN ev USING (request_id)),
st AS (SELECT id, user_id FROM led1 GROUP BY id, user_id),
dwin AS (SELECT r.id, MIN(r.request_id) AS request_id FROM delete_requests r
         JOIN st ON st.id = r.id AND st.user_id = r.user_id GROUP BY r.id),
del AS (SELECT r.request_id, CASE WHEN dwin.request_id IS NOT NULL THEN 'deleted' ELSE 'not_found' END AS status,
               CASE WHEN dwin.request_id IS NOT NULL THEN r.id END AS id
        FROM delete_requests r LEFT JOIN dwin ON dwin.request_id = r.request_id),
oacc AS (SELECT username, MIN(id) AS uid FROM users2 GROUP BY username),
ohits AS (SELECT r.request_id, r.username, oacc.uid FROM user_delete_requests r JOIN oacc USING (username)
          WHERE r.username <> '${{admin}}'),
owin AS (SELECT username, MIN(request_id) AS request_id, MIN(uid) AS uid FROM ohits GROUP BY username),
off AS (SELECT r.request_id,
               CASE WHEN r.username = '${{admin}}' THEN 'refused' WHEN owin.uid IS NOT NULL THEN 'deleted'
                    ELSE 'not_found' END AS status,
               owin.uid AS id
        FROM user_delete_requests r LEFT JOIN owin ON owin.request_id = r.request_id)
SELECT 'bootstrap_accounts' AS source, request_id, status,
       CAST(CASE WHEN status = 'inserted' THEN id END AS BIGINT) AS id FROM boot
UNION ALL SELECT 'registration_requests', request_id, status, CAST(id AS BIGINT) FROM reg
UNION ALL SELECT 'expense_requests', request_id, status, CAST(id AS BIGINT) FROM app
UNION ALL SELECT 'delete_requests', request_id, status, CAST(id AS BIGINT) FROM del
UNION ALL SELECT 'user_delete_requests', request_id, status, CAST(id AS BIGINT) FROM off
"""


APPLY_DAILY_CHANGES_SQL = _apply_daily_changes_sql()
