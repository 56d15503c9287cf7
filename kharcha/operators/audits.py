"""Data-quality audits of the account and ledger tables.

Parquet enforces none of the declared keys, uniqueness, not-null or owner
rules, so these jobs count or list the breaches.  Every audit reads whole
tables; aggregations run partially on the map side, and per-owner figures
are aggregated before any join with the account table, so the join sees one
row per owner rather than one per entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kharcha.functions.dates import as_date, weekday_name
from kharcha.functions.money import money_sum
from kharcha.functions.text import normalize_username
from kharcha.operators.entries import distinct_entries
from kharcha.schema import EXPENSE_CATEGORIES, LEDGER_COLUMNS, is_known_category, is_known_mode


def _rule_rows(row_df: DataFrame, rules: list[str]) -> DataFrame:
    """Turn a one-row frame with one column per rule into ``rule, violations`` rows."""
    pairs = ", ".join(f"'{r}', `{r}`" for r in rules)
    return row_df.selectExpr(f"stack({len(rules)}, {pairs}) AS (rule, violations)").select(
        "rule", F.col("violations").cast("bigint").alias("violations")
    )


def _duplicates_beyond_first(df: DataFrame, column: str) -> DataFrame:
    """Rows minus distinct non-NULL values of ``column`` (NULLs excluded), as one row."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("v"))
    )


def check_constraints(users: DataFrame, ledger: DataFrame) -> DataFrame:
    """Breach counts of the eight declared rules; every rule always has a row.

    The ledger is read twice, one column each time: grouped by ``id`` for
    duplicate keys, and grouped by ``user_id`` for both the NULL-owner and
    the orphan counts, so the join against accounts sees one row per owner
    rather than one per entry.
    """
    simple_users = users.agg(
        F.count_if(F.col("id").isNull()).alias("users_id_null"),
        F.count_if(F.col("username").isNull()).alias("users_username_null"),
        F.count_if(F.col("password_hash").isNull()).alias("users_password_hash_null"),
    )
    account_ids = users.where(F.col("id").isNotNull()).select(F.col("id").alias("user_id"), F.lit(True).alias("_known")).distinct()
    owners = (
        ledger.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(account_ids, "user_id", "left")
        .agg(
            F.coalesce(F.sum(F.when(F.col("user_id").isNull(), F.col("n"))), F.lit(0)).alias("expenses_user_id_null"),
            F.coalesce(
                F.sum(F.when(F.col("user_id").isNotNull() & F.col("_known").isNull(), F.col("n"))), F.lit(0)
            ).alias("expenses_user_id_orphan"),
        )
    )
    parts = [
        _rule_rows(simple_users, ["users_id_null", "users_username_null", "users_password_hash_null"]),
        _duplicates_beyond_first(users, "id").select(F.lit("users_id_duplicate").alias("rule"), F.col("v").alias("violations")),
        _duplicates_beyond_first(users, "username").select(
            F.lit("users_username_duplicate").alias("rule"), F.col("v").alias("violations")
        ),
        _duplicates_beyond_first(ledger, "id").select(
            F.lit("expenses_id_duplicate").alias("rule"), F.col("v").alias("violations")
        ),
        _rule_rows(owners, ["expenses_user_id_null", "expenses_user_id_orphan"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CHECK_CONSTRAINTS_SQL = """
SELECT 'users_id_null' AS rule, CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) AS violations FROM users
UNION ALL SELECT 'users_id_duplicate', CAST(COUNT(id) - COUNT(DISTINCT id) AS BIGINT) FROM users
UNION ALL SELECT 'users_username_null', CAST(COUNT(*) FILTER (WHERE username IS NULL) AS BIGINT) FROM users
UNION ALL SELECT 'users_username_duplicate', CAST(COUNT(username) - COUNT(DISTINCT username) AS BIGINT) FROM users
UNION ALL SELECT 'users_password_hash_null', CAST(COUNT(*) FILTER (WHERE password_hash IS NULL) AS BIGINT) FROM users
UNION ALL SELECT 'expenses_id_duplicate', CAST(COUNT(id) - COUNT(DISTINCT id) AS BIGINT) FROM expenses
UNION ALL SELECT 'expenses_user_id_null', CAST(COUNT(*) FILTER (WHERE user_id IS NULL) AS BIGINT) FROM expenses
UNION ALL SELECT 'expenses_user_id_orphan', CAST(COUNT(*) AS BIGINT) FROM expenses e
  WHERE e.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM users u WHERE u.id = e.user_id)
"""


def stored_value_audit(ledger: DataFrame) -> DataFrame:
    """Entries whose stored values the entry form could never have produced."""
    broken = {
        "date_null": F.col("date").isNull(),
        "amount_null": F.col("amount").isNull(),
        "amount_not_positive": F.col("amount") <= 0,
        "expense_type_null": F.col("expense_type").isNull(),
        "expense_type_unknown": ~is_known_category(F.col("expense_type")),
        "mode_null": F.col("mode").isNull(),
        "mode_unknown": ~is_known_mode(F.col("mode")),
        "description_null": F.col("description").isNull(),
    }
    # Only ids and flags are shuffled to count copies once, and only those of faulty rows.
    flags = ledger.select("id", *[F.coalesce(rule, F.lit(False)).alias(name) for name, rule in broken.items()])
    faulty = flags.where(" or ".join(broken)).distinct()
    return _rule_rows(faulty.agg(*[F.count_if(name).alias(name) for name in broken]), list(broken))


def _category_list_sql() -> str:
    return ", ".join("'" + c.replace("'", "''") + "'" for c in EXPENSE_CATEGORIES)


STORED_VALUE_AUDIT_SQL = (
    """
WITH e AS (SELECT DISTINCT * FROM expenses),
c AS (SELECT
  COUNT(*) FILTER (WHERE date IS NULL) AS date_null,
  COUNT(*) FILTER (WHERE amount IS NULL) AS amount_null,
  COUNT(*) FILTER (WHERE amount <= 0) AS amount_not_positive,
  COUNT(*) FILTER (WHERE expense_type IS NULL) AS expense_type_null,
  COUNT(*) FILTER (WHERE expense_type IS NOT NULL AND expense_type NOT IN (CATEGORIES)) AS expense_type_unknown,
  COUNT(*) FILTER (WHERE mode IS NULL) AS mode_null,
  COUNT(*) FILTER (WHERE mode IS NOT NULL AND mode NOT IN ('Cash', 'Online')) AS mode_unknown,
  COUNT(*) FILTER (WHERE description IS NULL) AS description_null
  FROM e)
SELECT rule, CAST(violations AS BIGINT) AS violations FROM c
UNPIVOT (violations FOR rule IN (date_null, amount_null, amount_not_positive, expense_type_null,
                                 expense_type_unknown, mode_null, mode_unknown, description_null))
""".replace("CATEGORIES", _category_list_sql())
)


def unknown_categories(ledger: DataFrame) -> DataFrame:
    """Stored category labels outside the picker list, with entry and owner counts."""
    return (
        distinct_entries(
            ledger.where(F.col("expense_type").isNotNull() & ~is_known_category(F.col("expense_type"))), ["user_id", "expense_type"]
        )
        .groupBy("expense_type")
        .agg(F.count(F.lit(1)).alias("entries"), F.countDistinct("user_id").alias("owners"))
    )


UNKNOWN_CATEGORIES_SQL = """
SELECT expense_type, CAST(COUNT(*) AS BIGINT) AS entries, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS owners
FROM (SELECT DISTINCT id, user_id, expense_type FROM expenses)
WHERE expense_type IS NOT NULL AND expense_type NOT IN (CATEGORIES)
GROUP BY expense_type
""".replace("CATEGORIES", _category_list_sql())


def duplicate_entry_ids(ledger: DataFrame) -> DataFrame:
    """Ids stored on more than one row, and whether all copies agree.

    Only the ids are counted for the whole ledger; whole rows are compared for
    the few ids that occur more than once.
    """
    repeated = ledger.groupBy("id").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1)
    row = F.struct(*[c for c in LEDGER_COLUMNS if c != "id"])
    kinds = ledger.join(repeated.select("id"), "id", "left_semi").groupBy("id", row.alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
    return kinds.groupBy("id").agg(F.sum("_n").alias("copies"), (F.count(F.lit(1)) == 1).alias("identical"))


DUPLICATE_ENTRY_IDS_SQL = """
SELECT id, CAST(COUNT(*) AS BIGINT) AS copies,
       COUNT(DISTINCT (user_id, date, day, expense_type, description, amount, mode)) = 1 AS identical
FROM expenses GROUP BY id HAVING COUNT(*) > 1
"""


def orphan_expenses(ledger: DataFrame, users: DataFrame) -> DataFrame:
    """Ledger owners with no account, with their entry count, total and date span."""
    per_owner = (
        distinct_entries(ledger, ["user_id", "date", "amount"])
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            money_sum(F.col("amount")).alias("total"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    return per_owner.join(users.select(F.col("id").alias("user_id")), "user_id", "left_anti")


ORPHAN_EXPENSES_SQL = """
SELECT user_id, CAST(COUNT(*) AS BIGINT) AS entries, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS total,
       MIN(date) AS first_date, MAX(date) AS last_date
FROM (SELECT DISTINCT id, user_id, date, amount FROM expenses) e
WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.id = e.user_id)
GROUP BY user_id
"""


def future_dated_expenses(ledger: DataFrame, as_of) -> DataFrame:
    """Entries dated after ``as_of`` and how many days ahead they are."""
    as_of = as_date(as_of)
    return distinct_entries(ledger.where(F.col("date") > F.lit(as_of)), ["user_id", "date", "amount"]).select(
        "id", "user_id", "date", F.datediff("date", F.lit(as_of)).alias("days_ahead"), "amount"
    )


FUTURE_DATED_EXPENSES_SQL = """
SELECT DISTINCT id, user_id, date, CAST(date - DATE '${as_of}' AS INTEGER) AS days_ahead, amount
FROM expenses WHERE date > DATE '${as_of}'
"""


def weekday_consistency(ledger: DataFrame) -> DataFrame:
    """Entries whose stored weekday name is not the full English name of their date."""
    expected = weekday_name(F.col("date"))
    return distinct_entries(
        ledger.where(F.col("date").isNotNull() & ~F.col("day").eqNullSafe(expected)),
        ["user_id", "date", "day"],
    ).select("id", "user_id", "date", "day", expected.alias("expected_day"))


WEEKDAY_CONSISTENCY_SQL = """
SELECT DISTINCT id, user_id, date, day, dayname(date) AS expected_day
FROM expenses WHERE date IS NOT NULL AND day IS DISTINCT FROM dayname(date)
"""


def accounts_without_expenses(users: DataFrame, ledger: DataFrame, admin: str) -> DataFrame:
    """Non-admin accounts that own no ledger entry."""
    owners = ledger.select(F.col("user_id").alias("id")).distinct()
    return (
        users.where(~F.col("username").eqNullSafe(F.lit(admin)))
        .join(owners, "id", "left_anti")
        .select("id", "username", "created_at")
    )


ACCOUNTS_WITHOUT_EXPENSES_SQL = """
SELECT id, username, created_at FROM users u
WHERE u.username IS DISTINCT FROM '${admin}'
  AND NOT EXISTS (SELECT 1 FROM expenses e WHERE e.user_id = u.id)
"""


def username_normalization_audit(users: DataFrame) -> DataFrame:
    """Stored names sign-in can never match: empty, or not stripped and lower-cased."""
    norm = normalize_username(F.col("username"))
    return users.where((F.col("username") == "") | (F.col("username") != norm)).select(
        "id",
        "username",
        norm.alias("normalized"),
        F.when(F.col("username") == "", F.lit("empty")).otherwise(F.lit("not_normalized")).alias("issue"),
    )
