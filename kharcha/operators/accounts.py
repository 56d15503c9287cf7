"""Account jobs: sign-up, sign-in reconciliation, removal of accounts with
their ledger entries, start-up accounts, and the admin's directory views.

Plain-text passwords exist only in request batches; every outcome table and
every written account row carries at most the digest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kharcha.functions.dates import joined_label
from kharcha.functions.money import money_sum, zero_total
from kharcha.functions.text import credential_digest, is_blank, normalize_username
from kharcha.operators.entries import distinct_entries
from kharcha.operators.maintenance import assign_ids
from kharcha.schema import LEDGER_COLUMNS, USER_COLUMNS


def _check_admin(admin: str) -> str:
    # An admin name with capitals or padding could never sign in, since
    # sign-in normalises the typed name; refuse such a setting outright.
    if admin != admin.strip().lower():
        raise ValueError(f"admin name must already be stripped and lower-case: {admin!r}")
    return admin


def _wall_clock(now) -> Column:
    """``now`` as a time-zone-free timestamp, built from its ISO text so the
    session and Python time zones cannot shift it."""
    if isinstance(now, str):
        now = dt.datetime.fromisoformat(now)
    return F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")


def _new_accounts(rows: DataFrame, now: dt.datetime) -> DataFrame:
    """Account rows from ``id, username, password_hash``."""
    return rows.select(
        "id",
        "username",
        "password_hash",
        _wall_clock(now).alias("created_at"),
    )


# ---------------------------------------------------------------- sign-up


def validate_registrations(requests: DataFrame, admin: str) -> DataFrame:
    """First failing sign-up rule per form, before any name collision.

    ``missing_field`` (a field NULL or ''; a whitespace-only name is not
    empty), ``mismatch``, ``too_short`` (under 6 characters), ``reserved``
    (normalised name equals the admin's), else ``ok``.  Adds
    ``normalized_name``.  Passwords are never trimmed.
    """
    _check_admin(admin)
    norm = normalize_username(F.col("username"))
    status = (
        F.when(is_blank(F.col("username")) | is_blank(F.col("password")) | is_blank(F.col("confirm")), F.lit("missing_field"))
        .when(F.col("password") != F.col("confirm"), F.lit("mismatch"))
        .when(F.length("password") < 6, F.lit("too_short"))
        .when(norm == F.lit(admin), F.lit("reserved"))
        .otherwise(F.lit("ok"))
    )
    return requests.select("*", norm.alias("normalized_name"), status.alias("status"))


def register_users(
    users: DataFrame, requests: DataFrame, admin: str, now: dt.datetime, last_id: int
) -> tuple[DataFrame, DataFrame]:
    """Create accounts for valid sign-ups.  Returns ``(outcomes, new_accounts)``.

    A valid form is ``taken`` when its normalised name already exists or an
    earlier valid form in the batch claimed it (the earliest ``request_id``
    per name wins, found with a ``min`` aggregation).  Accepted forms get ids
    after ``last_id`` in request order.
    """
    checked = validate_registrations(requests, admin)
    valid = checked.where(F.col("status") == "ok")
    existing = users.select(F.col("username").alias("normalized_name"))
    fresh = valid.join(existing, "normalized_name", "left_anti")
    winners = fresh.groupBy("normalized_name").agg(F.min("request_id").alias("request_id"))
    accepted = assign_ids(
        fresh.join(winners, ["normalized_name", "request_id"], "left_semi").select(
            # Numbering writes its rows to the checkpoint folder, so the password is hashed before.
            "request_id", "normalized_name", credential_digest(F.col("password")).alias("password_hash")
        ),
        "request_id",
        last_id,
    )
    outcomes = checked.join(accepted.select("request_id", "id"), "request_id", "left").select(
        "request_id",
        F.when(F.col("id").isNotNull(), F.lit("ok"))
        .when(F.col("status") == "ok", F.lit("taken"))
        .otherwise(F.col("status"))
        .alias("status"),
        "id",
        F.when(F.col("id").isNotNull(), F.col("normalized_name")).alias("username"),
    )
    new_accounts = _new_accounts(accepted.withColumnRenamed("normalized_name", "username"), now)
    return outcomes, new_accounts


# ---------------------------------------------------------------- sign-in


def match_credentials(users: DataFrame, requests: DataFrame, admin: str) -> DataFrame:
    """Reconcile sign-in attempts with stored accounts.

    ``missing_field`` when the name or password is NULL or ''; ``ok`` when
    the normalised name and the password digest match an account; otherwise
    ``invalid``, without telling an unknown name from a wrong password.
    """
    _check_admin(admin)
    typed = requests.select(
        "request_id",
        (is_blank(F.col("username")) | is_blank(F.col("password"))).alias("_missing"),
        normalize_username(F.col("username")).alias("_name"),
        credential_digest(F.col("password")).alias("_digest"),
    )
    # Only accounts named in the batch are grouped (a name could in principle
    # be stored twice; the smallest id answers).
    accounts = (
        users.select(F.col("username").alias("_name"), F.col("password_hash").alias("_digest"), "id")
        .join(typed.select("_name", "_digest").distinct(), ["_name", "_digest"], "left_semi")
        .groupBy("_name", "_digest")
        .agg(F.min("id").alias("_uid"))
    )
    joined = typed.join(accounts, ["_name", "_digest"], "left")
    ok = ~F.col("_missing") & F.col("_uid").isNotNull()
    return joined.select(
        "request_id",
        ok.alias("ok"),
        F.when(ok, F.col("_uid")).alias("user_id"),
        (ok & (F.col("_name") == F.lit(admin))).alias("is_admin"),
        F.when(F.col("_missing"), F.lit("missing_field")).when(ok, F.lit("ok")).otherwise(F.lit("invalid")).alias("status"),
    )


# ---------------------------------------------------------------- removal


def resolve_offboarding(users: DataFrame, ledger: DataFrame, requests: DataFrame, admin: str) -> DataFrame:
    """Outcome of each account-removal request, in arrival order.

    ``refused`` for the admin's name; ``deleted`` for the earliest request
    naming an existing account exactly; otherwise ``not_found``.  Deleted
    rows carry the account id and the number of distinct ledger ids it owns.
    """
    named = requests.select("request_id", "username")
    accounts = (
        users.select("username", "id")
        .join(named.select("username").distinct(), "username", "left_semi")
        .groupBy("username")
        .agg(F.min("id").alias("_uid"))
    )
    refused = F.coalesce(F.col("username") == F.lit(admin), F.lit(False))
    hits = named.where(~refused).join(accounts, "username", "inner")
    winners = hits.groupBy("username").agg(F.min("request_id").alias("request_id"), F.first("_uid").alias("_uid"))
    owned = (
        distinct_entries(ledger.select("id", "user_id").join(winners.select(F.col("_uid").alias("user_id")), "user_id", "left_semi"), ["user_id"])
        .groupBy(F.col("user_id").alias("_uid"))
        .agg(F.count(F.lit(1)).alias("_entries"))
    )
    resolved = named.join(winners.drop("username"), "request_id", "left").join(owned, "_uid", "left")
    return resolved.select(
        "request_id",
        F.when(refused, F.lit("refused")).when(F.col("_uid").isNotNull(), F.lit("deleted")).otherwise(F.lit("not_found")).alias("status"),
        F.col("_uid").alias("user_id"),
        F.coalesce(F.col("_entries"), F.lit(0)).cast("bigint").alias("removed_entries"),
        "username",
    )


def apply_offboarding(users: DataFrame, ledger: DataFrame, resolved: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Users and ledger without the removed accounts and everything they owned."""
    gone = resolved.where(F.col("status") == "deleted").select(F.col("user_id").alias("id"))
    new_users = users.join(gone, "id", "left_anti").select(*USER_COLUMNS)
    new_ledger = ledger.join(gone.withColumnRenamed("id", "user_id"), "user_id", "left_anti").select(*LEDGER_COLUMNS)
    return new_users, new_ledger


def delete_users(
    users: DataFrame, ledger: DataFrame, requests: DataFrame, admin: str
) -> tuple[DataFrame, DataFrame]:
    """Users and ledger after account-removal ``requests`` (DataFrame form)."""
    return apply_offboarding(users, ledger, resolve_offboarding(users, ledger, requests, admin))


# ---------------------------------------------------------------- start-up accounts


def ensure_accounts(
    users: DataFrame, seeds: DataFrame, now: dt.datetime, last_id: int
) -> tuple[DataFrame, DataFrame]:
    """Insert configured accounts whose exact name is absent.

    Returns ``(outcomes, new_accounts)``; outcomes are ``request_id,
    username, status, id`` with ``id`` the account the name maps to after
    the run.  Existing accounts keep their stored digest.
    """
    existing = (
        users.select("username", "id")
        .join(seeds.select("username"), "username", "left_semi")
        .groupBy("username")
        .agg(F.min("id").alias("_existing"))
    )
    marked = seeds.join(existing, "username", "left")
    firsts = (
        marked.where(F.col("_existing").isNull()).groupBy("username").agg(F.min("request_id").alias("request_id"))
    )
    inserted = assign_ids(
        marked.join(firsts, ["username", "request_id"], "left_semi").select(
            "request_id", "username", credential_digest(F.col("password")).alias("password_hash")
        ),
        "request_id",
        last_id,
    )
    name_ids = inserted.select("username", F.col("id").alias("_new"), F.col("request_id").alias("_by"))
    outcomes = marked.join(name_ids, "username", "left").select(
        "request_id",
        "username",
        F.when(F.col("request_id") == F.col("_by"), F.lit("inserted")).otherwise(F.lit("exists")).alias("status"),
        F.coalesce(F.col("_existing"), F.col("_new")).alias("id"),
    )
    return outcomes, _new_accounts(inserted, now)


# ---------------------------------------------------------------- directory


def user_directory(users: DataFrame, admin: str) -> DataFrame:
    """Non-admin accounts, newest first, with a readable join time and no digest."""
    return (
        users.where(~F.col("username").eqNullSafe(F.lit(admin)))
        .orderBy(F.col("created_at").desc_nulls_last(), F.col("id").desc())
        .select("id", "username", joined_label(F.col("created_at")).alias("joined_at"))
    )


def user_count(users: DataFrame, admin: str) -> DataFrame:
    """Number of accounts whose name is not exactly the admin's (one row)."""
    return users.agg(F.count_if(~F.col("username").eqNullSafe(F.lit(admin))).alias("registered_users"))


def directory_with_spend(users: DataFrame, ledger: DataFrame, admin: str) -> DataFrame:
    """The directory with each account's all-time total and entry count.

    The ledger is aggregated per owner before the join, so the join sees at
    most one row per account on each side.
    """
    spend = (
        distinct_entries(ledger, ["user_id", "amount"])
        .groupBy(F.col("user_id").alias("id"))
        .agg(money_sum(F.col("amount")).alias("total"), F.count(F.lit(1)).alias("txn_count"))
    )
    return (
        users.where(~F.col("username").eqNullSafe(F.lit(admin)))
        .join(spend, "id", "left")
        .orderBy(F.col("created_at").desc_nulls_last(), F.col("id").desc())
        .select(
            "id",
            "username",
            joined_label(F.col("created_at")).alias("joined_at"),
            F.coalesce(F.col("total"), zero_total()).alias("total"),
            F.coalesce(F.col("txn_count"), F.lit(0)).cast("bigint").alias("txn_count"),
        )
    )


# ---------------------------------------------------------------- equivalent SQL


def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def _normalized_sql(column: str) -> str:
    from kharcha.functions.text import WHITESPACE

    return f"lower(trim({column}, {_sql_text(WHITESPACE)}))"


USERNAME_NORMALIZATION_AUDIT_SQL = f"""
SELECT id, username, {_normalized_sql('username')} AS normalized,
       CASE WHEN username = '' THEN 'empty' ELSE 'not_normalized' END AS issue
FROM users WHERE username = '' OR username <> {_normalized_sql('username')}
"""

USER_DIRECTORY_SQL = """
SELECT id, username, strftime(created_at, '%d %b %Y, %I:%M %p') AS joined_at
FROM users WHERE username IS DISTINCT FROM '${admin}'
ORDER BY created_at DESC NULLS LAST, id DESC
"""

USER_COUNT_SQL = """
SELECT CAST(COUNT(*) FILTER (WHERE username IS DISTINCT FROM '${admin}') AS BIGINT) AS registered_users FROM users
"""

DIRECTORY_WITH_SPEND_SQL = """
WITH s AS (SELECT user_id, SUM(amount) AS total, COUNT(*) AS n
           FROM (SELECT DISTINCT id, user_id, amount FROM expenses) GROUP BY user_id)
SELECT u.id, u.username, strftime(u.created_at, '%d %b %Y, %I:%M %p') AS joined_at,
       CAST(COALESCE(s.total, 0) AS DECIMAL(28,2)) AS total, CAST(COALESCE(s.n, 0) AS BIGINT) AS txn_count
FROM users u LEFT JOIN s ON s.user_id = u.id
WHERE u.username IS DISTINCT FROM '${admin}'
ORDER BY u.created_at DESC NULLS LAST, u.id DESC
"""

VALIDATED_REGISTRATIONS_SQL = f"""
SELECT request_id, username, password, {_normalized_sql('username')} AS normalized_name,
  CASE WHEN username IS NULL OR username = '' OR password IS NULL OR password = ''
            OR confirm IS NULL OR confirm = '' THEN 'missing_field'
       WHEN password <> confirm THEN 'mismatch'
       WHEN length(password) < 6 THEN 'too_short'
       WHEN {_normalized_sql('username')} = '${{admin}}' THEN 'reserved'
       ELSE 'ok' END AS status
FROM registration_requests
"""

VALIDATE_REGISTRATIONS_SQL = f"SELECT request_id, normalized_name, status FROM ({VALIDATED_REGISTRATIONS_SQL})"

REGISTER_ACCOUNTS_SQL = f"""
WITH v AS ({VALIDATED_REGISTRATIONS_SQL}),
fresh AS (SELECT * FROM v WHERE status = 'ok' AND normalized_name NOT IN (SELECT username FROM users)),
win AS (SELECT MIN(request_id) AS request_id FROM fresh GROUP BY normalized_name),
num AS (SELECT request_id, CAST((SELECT MAX(id) FROM users) + ROW_NUMBER() OVER (ORDER BY request_id) AS BIGINT) AS id
        FROM win)
SELECT v.request_id,
       CASE WHEN num.id IS NOT NULL THEN 'ok' WHEN v.status = 'ok' THEN 'taken' ELSE v.status END AS status,
       num.id, CASE WHEN num.id IS NOT NULL THEN v.normalized_name END AS username
FROM v LEFT JOIN num USING (request_id)
ORDER BY v.request_id
"""

RECONCILE_SIGN_INS_SQL = f"""
WITH r AS (
  SELECT request_id, (username IS NULL OR username = '' OR password IS NULL OR password = '') AS missing,
         {_normalized_sql('username')} AS name, sha256(password) AS digest
  FROM credential_requests),
m AS (SELECT r.*, (SELECT MIN(u.id) FROM users u WHERE u.username = r.name AND u.password_hash = r.digest) AS uid
      FROM r)
SELECT request_id, (NOT missing AND uid IS NOT NULL) AS ok,
       CASE WHEN NOT missing AND uid IS NOT NULL THEN uid END AS user_id,
       COALESCE(NOT missing AND uid IS NOT NULL AND name = '${{admin}}', FALSE) AS is_admin,
       CASE WHEN missing THEN 'missing_field' WHEN uid IS NOT NULL THEN 'ok' ELSE 'invalid' END AS status
FROM m
"""

OFFBOARD_USERS_SQL = """
WITH acc AS (SELECT username, MIN(id) AS uid FROM users GROUP BY username),
hits AS (SELECT r.request_id, r.username, acc.uid FROM user_delete_requests r JOIN acc USING (username)
         WHERE r.username <> '${admin}'),
win AS (SELECT username, MIN(request_id) AS request_id, MIN(uid) AS uid FROM hits GROUP BY username),
owned AS (SELECT user_id, COUNT(DISTINCT id) AS n FROM expenses WHERE user_id IN (SELECT uid FROM win) GROUP BY user_id)
SELECT r.request_id,
       CASE WHEN r.username = '${admin}' THEN 'refused' WHEN win.uid IS NOT NULL THEN 'deleted' ELSE 'not_found' END
         AS status,
       win.uid AS user_id, CAST(COALESCE(owned.n, 0) AS BIGINT) AS removed_entries
FROM user_delete_requests r LEFT JOIN win ON win.request_id = r.request_id
LEFT JOIN owned ON owned.user_id = win.uid
ORDER BY r.request_id
"""

ENSURE_BOOTSTRAP_ACCOUNTS_SQL = """
WITH acc AS (SELECT username, MIN(id) AS uid FROM users GROUP BY username),
m AS (SELECT b.request_id, b.username, acc.uid FROM bootstrap_accounts b LEFT JOIN acc USING (username)),
firsts AS (SELECT username, MIN(request_id) AS request_id FROM m WHERE uid IS NULL GROUP BY username),
num AS (SELECT username, request_id AS first_request,
               CAST((SELECT MAX(id) FROM users) + ROW_NUMBER() OVER (ORDER BY request_id) AS BIGINT) AS new_id
        FROM firsts)
SELECT m.request_id, m.username,
       CASE WHEN m.request_id = num.first_request THEN 'inserted' ELSE 'exists' END AS status,
       COALESCE(m.uid, num.new_id) AS id
FROM m LEFT JOIN num USING (username)
ORDER BY m.request_id
"""
