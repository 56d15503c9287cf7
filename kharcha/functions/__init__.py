"""Column expressions shared by the reports and the maintenance jobs."""

from kharcha.functions.dates import (
    as_date,
    date_parts,
    in_month,
    in_range,
    joined_label,
    month_bounds,
    parse_iso_date,
    period_label,
    weekday_name,
)
from kharcha.functions.money import amount_from_double, cell_label, money_label, money_sum, ratio
from kharcha.functions.text import WHITESPACE, credential_digest, is_blank, normalize_username

__all__ = [
    "WHITESPACE",
    "amount_from_double",
    "as_date",
    "date_parts",
    "cell_label",
    "credential_digest",
    "in_month",
    "in_range",
    "is_blank",
    "joined_label",
    "money_label",
    "money_sum",
    "month_bounds",
    "normalize_username",
    "parse_iso_date",
    "period_label",
    "ratio",
    "weekday_name",
]
