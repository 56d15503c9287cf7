"""Mending stored entries that the entry form could never have produced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kharcha.functions.dates import weekday_name
from kharcha.functions.text import WHITESPACE, normalize_username
from kharcha.operators.entries import distinct_entries
from kharcha.schema import EXPENSE_CATEGORIES, LEDGER_COLUMNS, PAYMENT_MODES, is_known_category, is_known_mode

#: Invisible character that asks for the coloured form of an emoji; exports often lose it.
SELECTOR = "\ufe0f"


def as_offered(stored: Column, offered: tuple[str, ...], ignored: str = "") -> Column:
    """The offered label that ``stored`` equals but for case, outer white space and ``ignored``, else ``stored``."""
    labels = F.create_map(*[F.lit(x) for label in offered for x in (label.replace(ignored, "").lower(), label)])
    plain = F.replace(stored, F.lit(ignored), F.lit("")) if ignored else stored
    return F.coalesce(F.try_element_at(labels, normalize_username(plain)), stored)


def repair_entries(ledger: DataFrame, distinct: bool = False) -> DataFrame:
    """One mended row per ledger id, with ``repaired`` and ``needs_review``.

    ``id``, ``user_id``, ``date`` and ``amount`` are never changed, so totals
    stay as they are, and mending a mended ledger changes nothing.
    ``needs_review`` marks entries that still hold a value the form refuses.
    With ``distinct=True`` every row is mended, copies too, and none is dropped.
    """
    mended = {
        "day": F.coalesce(weekday_name(F.col("date")), F.col("day")),
        "expense_type": as_offered(F.col("expense_type"), EXPENSE_CATEGORIES, SELECTOR),
        "description": F.coalesce("description", F.lit("")),
        "mode": as_offered(F.col("mode"), PAYMENT_MODES),
    }
    same = F.lit(True)
    for name, value in mended.items():
        same = same & F.col(name).eqNullSafe(value)
    fine = F.col("date").isNotNull() & (F.col("amount") > 0) & is_known_category(F.col("expense_type")) & is_known_mode(F.col("mode"))
    return (
        distinct_entries(ledger, distinct=distinct)
        .withColumns({"repaired": ~same, **mended})
        .withColumn("needs_review", ~F.coalesce(fine, F.lit(False)))
        .select(*LEDGER_COLUMNS, "repaired", "needs_review")
    )


REPAIR_LEDGER_SQL = (
    """
WITH p AS (SELECT UNNEST([CATEGORIES]) AS picked),
r AS (
  SELECT e.*, CASE WHEN date IS NULL THEN day ELSE DAYNAME(date) END AS new_day, COALESCE(picked, expense_type) AS new_type,
         CASE LOWER(TRIM(mode, 'BLANKS')) WHEN 'cash' THEN 'Cash' WHEN 'online' THEN 'Online' ELSE mode END AS new_mode
  FROM (SELECT DISTINCT * FROM expenses) e
  LEFT JOIN p ON LOWER(TRIM(REPLACE(expense_type, CHR(65039), ''), 'BLANKS')) = LOWER(REPLACE(picked, CHR(65039), ''))
)
SELECT id, user_id, date, new_day AS day, new_type AS expense_type, COALESCE(description, '') AS description, amount, new_mode AS mode,
       new_day IS DISTINCT FROM day OR new_type IS DISTINCT FROM expense_type OR description IS NULL OR new_mode IS DISTINCT FROM mode AS repaired,
       NOT COALESCE(date IS NOT NULL AND amount > 0 AND new_type IN (CATEGORIES) AND new_mode IN ('Cash', 'Online'), FALSE) AS needs_review
FROM r
""".replace("CATEGORIES", ", ".join(f"'{c}'" for c in EXPENSE_CATEGORIES)).replace("BLANKS", WHITESPACE)
)
