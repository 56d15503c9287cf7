"""Ready-made maintenance jobs over a folder of Parquet tables.

Each job starts a store in a fresh folder under the shared checkpoint root
that serves the given ``users`` and ``expenses`` tables in place (they are
never written), applies the request batch from the same folder, publishes
one new version and returns the outcome table read back from the store.
Dry-run checks (validation, sign-in reconciliation, delete resolution)
change nothing and need no store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kharcha.operators import accounts, comparisons, maintenance, sign_ins
from kharcha.plans import cycles
from kharcha.plans import maintenance as M
from kharcha.plans import params as P
from kharcha.session import scratch_path
from kharcha.sources.store import LedgerStore, adopt_tables, path_exists
from kharcha.sources.tables import load_legacy, load_requests, load_users, read_ledger, table_path


def default_last_entry_id(spark: SparkSession, root: str) -> int:
    """Greatest ledger id ever issued: the max id of the ledger and the legacy export."""
    ids = read_ledger(spark, table_path(root, "expenses")).select("id")
    legacy = table_path(root, "legacy_expenses")
    if path_exists(spark, legacy):
        ids = ids.unionByName(load_legacy(spark, legacy).select(F.col("id").cast("bigint")))
    return int(ids.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0])


def open_store(spark: SparkSession, root: str, purpose: str) -> LedgerStore:
    """A new store serving ``root``'s users and ledger, with last ids from the data."""
    return adopt_tables(
        spark,
        scratch_path(spark, purpose),
        {"users": table_path(root, "users"), "expenses": table_path(root, "expenses")},
        last_ids={"expenses": default_last_entry_id(spark, root)},
    )


def _requests(spark: SparkSession, root: str, kind: str) -> DataFrame:
    return load_requests(spark, table_path(root, kind), kind)


# ---------------------------------------------------------------- dry runs


def validate_expense_requests(spark: SparkSession, root: str, as_of=P.AS_OF) -> DataFrame:
    """Dry run: each submitted expense form with its outcome code and parsed date."""
    return maintenance.validate_expenses(_requests(spark, root, "expense_requests"), as_of).drop("stored_amount")


def validate_registrations(spark: SparkSession, root: str, admin: str = P.ADMIN) -> DataFrame:
    """Dry run: each sign-up form's first failing rule before name collisions."""
    return accounts.validate_registrations(_requests(spark, root, "registration_requests"), admin).select(
        "request_id", "normalized_name", "status"
    )


def reconcile_sign_ins(spark: SparkSession, root: str, admin: str = P.ADMIN) -> DataFrame:
    """Which sign-in attempts match an account, for whom, and whether as the admin."""
    users = load_users(spark, table_path(root, "users"))
    return accounts.match_credentials(users, _requests(spark, root, "credential_requests"), admin)


def password_guessing(spark: SparkSession, root: str, admin: str = P.ADMIN, min_failures: int = 3) -> DataFrame:
    """Series of failed sign-ins on one name, and whether a right password followed."""
    users = load_users(spark, table_path(root, "users"))
    return sign_ins.password_guessing(users, _requests(spark, root, "credential_requests"), admin, min_failures)


def resolve_delete_requests(spark: SparkSession, root: str) -> DataFrame:
    """Dry run: which delete requests would remove an entry, in arrival order."""
    ledger = read_ledger(spark, table_path(root, "expenses"))
    return (
        maintenance.resolve_deletes(ledger, _requests(spark, root, "delete_requests"))
        .select("request_id", "id", "user_id", "status", "owner")
        .orderBy("request_id")
    )


def assign_entry_ids(spark: SparkSession, root: str, last_id: int | None = None) -> DataFrame:
    """Consecutive new ids for a batch in arrival order, above every id issued."""
    last = default_last_entry_id(spark, root) if last_id is None else last_id
    rows = _requests(spark, root, "expense_requests").select("request_id")
    return maintenance.assign_ids(rows, "request_id", last).select("request_id", "id")


# ---------------------------------------------------------------- account views


def user_directory(spark: SparkSession, root: str, admin: str = P.ADMIN) -> DataFrame:
    """Non-admin accounts, newest first, with a readable join time."""
    return accounts.user_directory(load_users(spark, table_path(root, "users")), admin)


def user_count(spark: SparkSession, root: str, admin: str = P.ADMIN) -> DataFrame:
    """Number of accounts other than the admin."""
    return accounts.user_count(load_users(spark, table_path(root, "users")), admin)


def directory_with_spend(spark: SparkSession, root: str, admin: str = P.ADMIN) -> DataFrame:
    """The admin directory with each account's all-time spend."""
    return accounts.directory_with_spend(
        load_users(spark, table_path(root, "users")), read_ledger(spark, table_path(root, "expenses")), admin
    )


# ---------------------------------------------------------------- writers


def append_expense_requests(spark: SparkSession, root: str, as_of=P.AS_OF, last_id: int | None = None) -> DataFrame:
    """Validate expense forms, number the accepted ones and append them to the ledger."""
    change = M.Change(open_store(spark, root, "append"))
    out = M.append_expense_requests(change, _requests(spark, root, "expense_requests"), as_of, last_id)
    change.publish("append expense requests")
    return out.select("request_id", "status", "id", "user_id", "date", "day", "amount")


def delete_expense_requests(spark: SparkSession, root: str) -> DataFrame:
    """Apply owner-checked delete requests and report what each removed."""
    change = M.Change(open_store(spark, root, "delete"))
    out = M.delete_expense_requests(change, _requests(spark, root, "delete_requests"))
    change.publish("delete expense requests")
    return out.select("request_id", "status", "removed_rows")


def register_accounts(spark: SparkSession, root: str, admin: str = P.ADMIN, now=P.NOW, last_id: int | None = None) -> DataFrame:
    """Create accounts for valid sign-ups and report an outcome per form."""
    change = M.Change(open_store(spark, root, "register"))
    out = M.register_accounts(change, _requests(spark, root, "registration_requests"), admin, now, last_id)
    change.publish("register accounts")
    return out.select("request_id", "status", "id", "username").orderBy("request_id")


def offboard_users(spark: SparkSession, root: str, admin: str = P.ADMIN) -> DataFrame:
    """Remove named accounts with all their entries, never the admin."""
    change = M.Change(open_store(spark, root, "offboard"))
    out = M.offboard_users(change, _requests(spark, root, "user_delete_requests"), admin)
    change.publish("offboard users")
    return out.select("request_id", "status", "user_id", "removed_entries").orderBy("request_id")


def ensure_bootstrap_accounts(spark: SparkSession, root: str, now=P.NOW, last_id: int | None = None) -> DataFrame:
    """Insert configured start-up accounts that are missing; never change a password."""
    change = M.Change(open_store(spark, root, "bootstrap"))
    out = M.ensure_bootstrap_accounts(change, _requests(spark, root, "bootstrap_accounts"), now, last_id)
    change.publish("ensure bootstrap accounts")
    return out.select("request_id", "username", "status", "id").orderBy("request_id")


def migrate_legacy_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Move the old ownerless export into the ledger, reporting bad dates and amounts."""
    change = M.Change(open_store(spark, root, "migrate"))
    out = M.migrate_legacy_ledger(change, load_legacy(spark, table_path(root, "legacy_expenses")))
    change.publish("migrate legacy ledger")
    return out.select("id", "user_id", "date", "day", "expense_type", "description", "amount", "mode", "status")


def repair_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Mend entries that the entry form could never have produced, and mark what needs a person."""
    change = M.Change(open_store(spark, root, "repair"))
    mended = M.repair_ledger(change)
    change.publish("repair ledger")
    return mended


def compare_ledger_versions(spark: SparkSession, root: str, as_of=P.AS_OF, last_id: int | None = None) -> DataFrame:
    """What appends, deletes and repairs changed in the ledger, entry by entry."""
    store = open_store(spark, root, "compare")
    first = store.require_current()
    change = M.Change(store)
    M.append_expense_requests(change, _requests(spark, root, "expense_requests"), as_of, last_id)
    M.delete_expense_requests(change, _requests(spark, root, "delete_requests"))
    M.repair_ledger(change)
    last = change.publish("append, delete and repair")
    return comparisons.compare_ledgers(store.read("expenses", first), store.read("expenses", last))


def upgrade_ledger_schema(spark: SparkSession, root: str) -> DataFrame:
    """Upgrade the legacy export's columns and publish it as a new version of its own table."""
    store = adopt_tables(spark, scratch_path(spark, "upgrade"), {"legacy_expenses": table_path(root, "legacy_expenses")})
    change = M.Change(store)
    upgraded = M.upgrade_legacy_schema(change.read("legacy_expenses"))
    change.replace("legacy_expenses", [store.write_segment("legacy_expenses", upgraded)])
    change.publish("upgrade ledger schema")
    return store.read("legacy_expenses").select("id", "date", "day", "description", "amount", "mode", "user_id", "expense_type")


# ---------------------------------------------------------------- plans


def init_ledger_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create missing tables in a store serving ``root``'s tables (both exist, so none is created)."""
    return cycles.init_tables(open_store(spark, root, "init"))


def prepare_store_at_start(spark: SparkSession, root: str, now=P.NOW, last_id: int | None = None) -> DataFrame:
    """The start-up sequence: create tables, upgrade the ledger schema, ensure accounts."""
    store = open_store(spark, root, "startup")
    return cycles.prepare_store_at_start(store, _requests(spark, root, "bootstrap_accounts"), now, last_id)


def compact_ledger_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the ledger laid out by month and sorted by owner and date."""
    return cycles.compact_ledger(open_store(spark, root, "compact"))


def refresh_dashboards(spark: SparkSession, root: str, as_of=P.AS_OF) -> DataFrame:
    """Recompute every owner's dashboard tables from one ledger version."""
    return cycles.refresh_dashboards(open_store(spark, root, "dashboards"), as_of).select(
        "user_id", "total", "txn_count", "avg_per_txn", "month_total", "month_txn_count", "daily_avg", "all_time_total"
    )


def refresh_touched_months(spark: SparkSession, root: str, as_of=P.AS_OF) -> DataFrame:
    """Store monthly totals, apply the expense and delete batches, then refresh only the touched months."""
    store = open_store(spark, root, "touched")
    cycles.store_monthly_totals(store)
    change = M.Change(store)
    appended = M.append_expense_requests(change, _requests(spark, root, "expense_requests"), as_of)
    deleted = M.delete_expense_requests(change, _requests(spark, root, "delete_requests"))
    change.publish("append and delete")
    touched = cycles.touched_months(appended, deleted)
    return cycles.refresh_touched_months(store, touched).select("user_id", "year", "month", "period", "amount")


def apply_daily_changes(spark: SparkSession, root: str, as_of=P.AS_OF, now=P.NOW, admin: str = P.ADMIN) -> DataFrame:
    """One maintenance cycle over the folder's five request batches, published at once."""
    store = open_store(spark, root, "daily")
    kinds = ("bootstrap_accounts", "registration_requests", "expense_requests", "delete_requests", "user_delete_requests")
    batches = {k: _requests(spark, root, k) for k in kinds}
    return cycles.apply_daily_changes(store, batches, as_of, now, admin)
