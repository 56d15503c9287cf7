"""Ledger maintenance: validating expense forms, numbering accepted rows,
and resolving owner-checked deletes, all for whole batches of requests.

Each request batch is a DataFrame with a unique ``request_id`` that gives the
arrival order.  Results are one outcome row per request plus the rows to
append or the ids to remove; :mod:`kharcha.sources.store` persists them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kharcha.functions.dates import as_date, parse_iso_date, weekday_name
from kharcha.functions.money import amount_from_double
from kharcha.schema import LEDGER_COLUMNS, is_known_category, is_known_mode
from kharcha.session import checkpoint_root

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits

# ---------------------------------------------------------------- ids


def assign_ids(rows: DataFrame, order_col: str, last_id: int, id_col: str = "id") -> DataFrame:
    """Number ``rows`` ``last_id + 1, + 2, ...`` in ascending ``order_col``.

    A global ``row_number()`` would sort every row in one task.  Instead the
    rows are range-partitioned on ``order_col`` (sampled bounds, so the
    partitions are balanced whatever the key distribution), sorted inside
    each partition and tagged with their position there.  The tagged rows are
    checkpointed to the shared checkpoint folder, which fixes the partitioning
    for the two reads that follow and survives lost executors.  Partition
    sizes (one row per partition) give each partition's offset; that small
    table is broadcast back.  ``order_col`` must be unique and non-NULL.
    """
    checkpoint_root(rows.sparkSession)
    mask = (1 << _POSITION_BITS) - 1
    tagged = (
        rows.repartitionByRange(F.col(order_col).asc())
        .sortWithinPartitions(order_col)
        .withColumn("_tag", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_tag"), _POSITION_BITS))
        .withColumn("_pos", F.col("_tag").bitwiseAND(F.lit(mask)))
        .drop("_tag")
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a single-partition window over it is bounded.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (F.lit(last_id) + F.col("_offset") + F.col("_pos") + 1).cast("bigint"))
        .drop("_part", "_pos", "_offset")
    )


# ---------------------------------------------------------------- expense forms


def validate_expenses(requests: DataFrame, as_of) -> DataFrame:
    """Outcome code of each expense form, first failing check wins.

    ``bad_amount``: NULL, NaN, or not > 0 (or too large) after rounding
    half-up to cents from the shortest decimal text; ``bad_date``: present but
    not exact ``yyyy-MM-dd`` of a real day; ``bad_category``: not exactly a
    picker category; ``bad_mode``: not exactly ``Cash`` or ``Online``.  Adds
    ``status``, ``parsed_date`` (the parsed date, ``as_of`` when the form left
    it empty, NULL when unparseable) and ``stored_amount``.
    """
    as_of = as_date(as_of)
    amount = amount_from_double(F.col("amount"))
    parsed = parse_iso_date(F.col("date"))
    date_bad = F.col("date").isNotNull() & parsed.isNull()
    status = (
        F.when(amount.isNull() | (amount <= 0), F.lit("bad_amount"))
        .when(date_bad, F.lit("bad_date"))
        .when(~F.coalesce(is_known_category(F.col("expense_type")), F.lit(False)), F.lit("bad_category"))
        .when(~F.coalesce(is_known_mode(F.col("mode")), F.lit(False)), F.lit("bad_mode"))
        .otherwise(F.lit("ok"))
    )
    return requests.select(
        "*",
        status.alias("status"),
        F.when(~date_bad, F.coalesce(parsed, F.lit(as_of))).alias("parsed_date"),
        amount.alias("stored_amount"),
    )


def accept_expenses(requests: DataFrame, as_of, last_id: int) -> tuple[DataFrame, DataFrame]:
    """Validate a batch and number the accepted forms.

    Returns ``(outcomes, new_rows)``: one outcome per request (``request_id,
    status, id, user_id, date, day, amount``; id, date, day and amount are
    NULL when rejected) and the ledger rows to append.  Owners are not
    checked, and identical forms are all accepted.
    """
    checked = validate_expenses(requests, as_of)
    accepted = assign_ids(checked.where(F.col("status") == "ok"), "request_id", last_id)
    new_rows = accepted.select(
        "id",
        "user_id",
        F.col("parsed_date").alias("date"),
        weekday_name(F.col("parsed_date")).alias("day"),
        "expense_type",
        F.coalesce(F.col("description"), F.lit("")).alias("description"),
        F.col("stored_amount").alias("amount"),
        "mode",
    )
    outcomes = checked.join(accepted.select("request_id", "id"), "request_id", "left").select(
        "request_id",
        "status",
        "id",
        "user_id",
        F.when(F.col("id").isNotNull(), F.col("parsed_date")).alias("date"),
        F.when(F.col("id").isNotNull(), weekday_name(F.col("parsed_date"))).alias("day"),
        F.when(F.col("id").isNotNull(), F.col("stored_amount")).alias("amount"),
    )
    return outcomes, new_rows.select(*LEDGER_COLUMNS)


def append_expenses(ledger: DataFrame, requests: DataFrame, as_of, last_id: int) -> DataFrame:
    """The ledger with the accepted forms of ``requests`` appended (DataFrame form).

    To persist an append, use the store step
    :func:`kharcha.plans.maintenance.append_expense_requests`, which writes only
    the new rows.
    """
    _, new_rows = accept_expenses(requests, as_of, last_id)
    return ledger.select(*LEDGER_COLUMNS).unionByName(new_rows)


# ---------------------------------------------------------------- deletes


def resolve_deletes(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Decide which delete requests remove an entry when applied in arrival order.

    A request deletes when a stored row has exactly its id and user_id and
    no earlier request already deleted that id; every row carrying the id
    goes.  Returns ``request_id, id, user_id, status, owner, removed_rows,
    entry_date`` (the removed entry's date, which names the month it leaves).

    The ledger is read once: its rows whose id is requested are reduced to
    one summary row per id (owner, stored rows, date; copies of an id share
    their values) and checkpointed, since both the matching and the
    earliest-request step read it.  The earliest matching request per id
    comes from a ``min`` aggregation, so a much-repeated id never gathers its
    requests in one task.
    """
    checkpoint_root(requests.sparkSession)
    wanted = requests.where(F.col("id").isNotNull()).select("id").distinct()
    per_id = (
        ledger.select("id", "user_id", "date")
        .join(wanted, "id", "left_semi")
        .groupBy("id")
        .agg(
            F.min("user_id").alias("owner"),
            F.count(F.lit(1)).alias("_id_rows"),
            F.min("date").alias("_date"),
        )
        .checkpoint(eager=True)
    )
    # Requests without an id name no entry; in the joins they would all meet in one task.
    named, unnamed = requests.where(F.col("id").isNotNull()), requests.where(F.col("id").isNull())
    matched = named.join(per_id, "id", "left").withColumn(
        "_match", F.coalesce(F.col("user_id") == F.col("owner"), F.lit(False))
    )
    first = matched.where("_match").groupBy("id").agg(F.min("request_id").alias("_winner"))
    resolved = matched.join(first, "id", "left")
    deleted = F.coalesce(F.col("request_id") == F.col("_winner"), F.lit(False))
    outcomes = resolved.select(
        "request_id",
        "id",
        "user_id",
        F.when(deleted, F.lit("deleted")).otherwise(F.lit("not_found")).alias("status"),
        "owner",
        F.when(deleted, F.col("_id_rows")).otherwise(F.lit(0)).cast("bigint").alias("removed_rows"),
        F.when(deleted, F.col("_date")).alias("entry_date"),
    )
    nothing = unnamed.select(
        "request_id",
        "id",
        "user_id",
        F.lit("not_found").alias("status"),
        F.lit(None).cast("bigint").alias("owner"),
        F.lit(0).cast("bigint").alias("removed_rows"),
        F.lit(None).cast("date").alias("entry_date"),
    )
    return outcomes.union(nothing)


def apply_deletes(ledger: DataFrame, resolved: DataFrame) -> DataFrame:
    """The ledger without every row whose id a request deleted."""
    gone = resolved.where(F.col("status") == "deleted").select("id")
    return ledger.join(gone, "id", "left_anti").select(*LEDGER_COLUMNS)


def delete_expenses(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """The ledger after owner-checked delete ``requests`` (DataFrame form)."""
    return apply_deletes(ledger, resolve_deletes(ledger, requests))


# ---------------------------------------------------------------- equivalent SQL


def _category_list_sql() -> str:
    from kharcha.schema import EXPENSE_CATEGORIES

    return ", ".join("'" + c.replace("'", "''") + "'" for c in EXPENSE_CATEGORIES)


LAST_ENTRY_ID_SQL = "(SELECT MAX(id) FROM (SELECT id FROM expenses UNION ALL SELECT id FROM legacy_expenses))"

VALIDATED_EXPENSES_SQL = """
SELECT *,
  CASE WHEN stored_amount IS NULL OR stored_amount <= 0 THEN 'bad_amount'
       WHEN date IS NOT NULL AND parsed IS NULL THEN 'bad_date'
       WHEN expense_type IS NULL OR expense_type NOT IN (CATEGORIES) THEN 'bad_category'
       WHEN mode IS NULL OR mode NOT IN ('Cash', 'Online') THEN 'bad_mode'
       ELSE 'ok' END AS status,
  CASE WHEN date IS NOT NULL AND parsed IS NULL THEN NULL ELSE COALESCE(parsed, DATE '${as_of}') END AS parsed_date
FROM (SELECT *, TRY_CAST(TRY_CAST(amount AS VARCHAR) AS DECIMAL(18,2)) AS stored_amount,
             CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN TRY_CAST(TRY_STRPTIME(date, '%Y-%m-%d') AS DATE) END AS parsed
      FROM expense_requests)
""".replace("CATEGORIES", _category_list_sql())

VALIDATE_EXPENSE_REQUESTS_SQL = f"""
SELECT request_id, user_id, date, expense_type, description, amount, mode, status, parsed_date
FROM ({VALIDATED_EXPENSES_SQL})
"""

ASSIGN_ENTRY_IDS_SQL = f"""
SELECT request_id, CAST({LAST_ENTRY_ID_SQL} + ROW_NUMBER() OVER (ORDER BY request_id) AS BIGINT) AS id
FROM expense_requests
"""

APPEND_EXPENSE_REQUESTS_SQL = f"""
WITH v AS ({VALIDATED_EXPENSES_SQL}),
num AS (SELECT request_id, CAST({LAST_ENTRY_ID_SQL} + ROW_NUMBER() OVER (ORDER BY request_id) AS BIGINT) AS id
        FROM v WHERE status = 'ok')
SELECT v.request_id, v.status, num.id, v.user_id,
       CASE WHEN num.id IS NOT NULL THEN v.parsed_date END AS date,
       CASE WHEN num.id IS NOT NULL THEN dayname(v.parsed_date) END AS day,
       CASE WHEN num.id IS NOT NULL THEN v.stored_amount END AS amount
FROM v LEFT JOIN num USING (request_id)
"""

_RESOLVED_DELETES = """
WITH stored AS (SELECT id, user_id, COUNT(*) AS n FROM expenses GROUP BY id, user_id),
per_id AS (SELECT id, MIN(user_id) AS owner, SUM(n) AS id_rows FROM stored GROUP BY id),
win AS (SELECT r.id, MIN(r.request_id) AS request_id FROM delete_requests r
        JOIN stored s ON s.id = r.id AND s.user_id = r.user_id GROUP BY r.id)
SELECT r.request_id, r.id, r.user_id,
       CASE WHEN win.request_id IS NOT NULL THEN 'deleted' ELSE 'not_found' END AS status,
       per_id.owner,
       CAST(CASE WHEN win.request_id IS NOT NULL THEN per_id.id_rows ELSE 0 END AS BIGINT) AS removed_rows
FROM delete_requests r LEFT JOIN per_id ON per_id.id = r.id
LEFT JOIN win ON win.request_id = r.request_id
"""

RESOLVE_DELETE_REQUESTS_SQL = f"""
SELECT request_id, id, user_id, status, owner FROM ({_RESOLVED_DELETES}) ORDER BY request_id
"""

DELETE_EXPENSE_REQUESTS_SQL = f"SELECT request_id, status, removed_rows FROM ({_RESOLVED_DELETES})"

MIGRATE_LEGACY_LEDGER_SQL = """
SELECT id, CAST(1 AS BIGINT) AS user_id, parsed AS date, day, 'Other' AS expense_type, description,
       stored_amount AS amount, mode,
       CASE WHEN stored_amount IS NULL THEN 'bad_amount'
            WHEN date IS NOT NULL AND parsed IS NULL THEN 'bad_date' ELSE 'ok' END AS status
FROM (SELECT DISTINCT ON (id) *, TRY_CAST(TRY_CAST(amount AS VARCHAR) AS DECIMAL(18,2)) AS stored_amount,
             CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN TRY_CAST(TRY_STRPTIME(date, '%Y-%m-%d') AS DATE) END AS parsed
      FROM legacy_expenses)
"""

UPGRADE_LEDGER_SCHEMA_SQL = """
SELECT id, date, day, description, amount, mode, CAST(1 AS BIGINT) AS user_id, 'Other' AS expense_type
FROM legacy_expenses
"""
