"""A small hand-made ledger with one case per tricky rule.

All names, passwords and purchases here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

from kharcha import schema as S

AS_OF = dt.date(2024, 3, 10)
ADMIN = "admin"
LAST_USER_ID = 5
LAST_ENTRY_ID = 12  # entry 12 was deleted earlier, so new ids start at 13

OTHER = "📦 Other"
GROCERIES = "🛒 Groceries"
RENT = "🏠 Rent & Housing"
GIFTS = "🎁 Gifts & Occasions"
PETS = "🐾 Pets"


def digest(password: str) -> str:
    return hashlib.sha256(password.encode("utf-8")).hexdigest()


USER_ROWS = [
    (1, "admin", "example0", dt.datetime(2023, 12, 1, 0, 0)),
    (2, "asha", "example1", dt.datetime(2023, 12, 5, 0, 7)),
    (3, "ravi", "example2", dt.datetime(2024, 1, 10, 12, 30)),
    (4, "meera", "example3", dt.datetime(2024, 1, 10, 12, 30)),
    (5, "imported", "example4", dt.datetime(2024, 2, 1, 18, 45)),
]

D = Decimal
EXPENSE_ROWS = [
    (1, 2, dt.date(2023, 12, 31), "Sunday", GIFTS, "party", D("1200.00"), "Online"),
    (2, 2, dt.date(2024, 2, 29), "Thursday", GROCERIES, "", D("300.50"), "Cash"),
    (3, 2, dt.date(2024, 3, 1), "Friday", RENT, "rent", D("8000.00"), "Online"),
    (4, 2, dt.date(2024, 3, 5), "Tuesday", GROCERIES, "milk", D("99.50"), "Cash"),
    (5, 2, dt.date(2024, 3, 5), "Tuesday", GROCERIES, "milk", D("99.50"), "Cash"),
    (6, 2, dt.date(2024, 3, 25), "Monday", OTHER, "booking", D("300.50"), "Online"),
    (7, 3, dt.date(2024, 3, 5), "Tuesday", PETS, "", D("2.50"), "Cash"),
    (8, 5, dt.date(2021, 2, 1), "Monday", "Other", "", D("40.00"), "Cash"),
    (9, 5, dt.date(2021, 2, 28), "Sunday", None, None, D("60.00"), None),
    (10, 5, dt.date(2020, 3, 15), "Sunday", OTHER, "", None, "Online"),
    (11, 99, dt.date(2024, 3, 20), "Wednesday", PETS, "", D("10.00"), "Cash"),
]


def users(spark):
    rows = [(i, name, digest(pw), ts) for i, name, pw, ts in USER_ROWS]
    return spark.createDataFrame(rows, S.USERS)


def ledger(spark, with_copy: bool = False):
    rows = list(EXPENSE_ROWS)
    if with_copy:
        rows.append(EXPENSE_ROWS[2])  # a stored copy of entry 3 (same id)
    return spark.createDataFrame(rows, S.EXPENSES)
