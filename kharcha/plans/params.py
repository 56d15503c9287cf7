"""Default parameters of the ready-made jobs, and SQL template rendering.

The jobs in :mod:`kharcha.plans.jobs` run reports "as of" a reporting day;
these are the values used when a caller gives none.  Every job also accepts
them as keyword arguments.
"""

from __future__ import annotations

import datetime as dt
from string import Template

# Reporting day: mid-month, so entries dated later in the same month exist.
AS_OF = dt.date(2025, 3, 15)
# Month shown by the month browser and the heatmap (the month of AS_OF).
YEAR, MONTH = AS_OF.year, AS_OF.month
# Year of the twelve-month heatmap job.
CALENDAR_YEAR = 2024
# Range replayed by the month-figure history.
HISTORY_FIRST, HISTORY_LAST = dt.date(2025, 2, 20), dt.date(2025, 3, 10)
# First day of the month that is forecast.
FORECAST_MONTH = dt.date(2025, 3, 1)
# Name of the administrator account.
ADMIN = "admin"
# Clock value stamped on accounts created by maintenance jobs.
NOW = dt.datetime(2025, 4, 1, 9, 30, 0)
# Account shown by the single-user views.
USER_ID = 2

DEFAULTS = {
    "as_of": AS_OF.isoformat(),
    "year": YEAR,
    "month": MONTH,
    "calendar_year": CALENDAR_YEAR,
    "first_day": HISTORY_FIRST.isoformat(),
    "last_day": HISTORY_LAST.isoformat(),
    "admin": ADMIN,
    "now": NOW.isoformat(sep=" "),
    "user_id": USER_ID,
}


def render_sql(template: str, **overrides) -> str:
    """Fill ``${name}`` placeholders of an equivalent-SQL text."""
    values = {**DEFAULTS, **overrides}
    return Template(template).substitute(values)
