"""Series of failed sign-ins, as password guessing leaves them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kharcha.functions.text import WHITESPACE, normalize_username
from kharcha.operators.accounts import RECONCILE_SIGN_INS_SQL, match_credentials

#: Request ids of a slice; the attempts on one name are read slice by slice.
SLICE_IDS = 1 << 16


def password_guessing(users: DataFrame, requests: DataFrame, admin: str, min_failures: int = 3) -> DataFrame:
    """Unbroken series of at least ``min_failures`` failed sign-ins on one name, and the sign-in that ended them.

    A series is known by the first successful sign-in after it.  That is looked
    up within slices of request ids, so that even a name under heavy attack is
    spread over many tasks.
    """
    names = requests.select("request_id", normalize_username(F.col("username")).alias("username"))
    tried = names.join(match_credentials(users, requests, admin).select("request_id", "status"), "request_id").where("status != 'missing_field'")
    tried = tried.select("username", "request_id", F.when(F.col("status") == "ok", F.col("request_id")).alias("_ok"), F.floor(F.col("request_id") / SLICE_IDS).alias("_slice"))
    later = Window.partitionBy("username").orderBy("_slice").rowsBetween(1, Window.unboundedFollowing)
    slices = tried.groupBy("username", "_slice").agg(F.min("_ok").alias("_first")).select("username", "_slice", F.min("_first").over(later).alias("_later"))
    onward = Window.partitionBy("username", "_slice").orderBy("request_id").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    failed = (
        tried.withColumn("_next", F.min("_ok").over(onward)).where("_ok is null")
        .join(slices, ["username", "_slice"])
        .groupBy("username", F.coalesce("_next", "_later").alias("entered_by"))
        .agg(F.min("request_id").alias("first_request_id"), F.max("request_id").alias("last_request_id"), F.count("*").alias("failures"))
        .where(F.col("failures") >= min_failures)
    )
    accounts = users.select("username").join(failed.select("username"), "username", "left_semi").distinct().withColumn("_known", F.lit(True))
    return failed.join(accounts, "username", "left").select(
        "username", "first_request_id", "last_request_id", "failures", F.coalesce("_known", F.lit(False)).alias("is_account"), "entered_by"
    )


PASSWORD_GUESSING_SQL = f"""
WITH s AS ({RECONCILE_SIGN_INS_SQL}),
t AS (
  SELECT request_id, status, LOWER(TRIM(username, '{WHITESPACE}')) AS username
  FROM s JOIN credential_requests USING (request_id) WHERE status <> 'missing_field'
),
n AS (
  SELECT *, MIN(CASE WHEN status = 'ok' THEN request_id END) OVER (
    PARTITION BY username ORDER BY request_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS entered_by
  FROM t
)
SELECT username, MIN(request_id) AS first_request_id, MAX(request_id) AS last_request_id, COUNT(*) AS failures,
       username IN (SELECT username FROM users) AS is_account, entered_by
FROM n WHERE status = 'invalid' GROUP BY username, entered_by HAVING COUNT(*) >= 3
"""
