"""Stored schemas, the category picker list and the payment modes.

The ledger keeps money as ``decimal(18,2)`` so that sums never depend on the
order in which partitions are combined; every total is ``decimal(28,2)``,
which is what Spark's ``sum`` gives for ``decimal(18,2)`` input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TOTAL = T.DecimalType(28, 2)

# The 25 expense categories offered by the entry form, in picker order.
# Several emoji carry an invisible U+FE0F variation selector; it is part of
# the stored value, so these strings must be kept code point for code point.
EXPENSE_CATEGORIES: tuple[str, ...] = (
    "🍽️ Food & Dining",
    "🛒 Groceries",
    "🚗 Transport & Fuel",
    "🏠 Rent & Housing",
    "💡 Electricity & Utilities",
    "📱 Mobile & Internet",
    "🏥 Medical & Health",
    "💊 Medicines",
    "👕 Clothing & Shopping",
    "🎓 Education & Fees",
    "🎬 Entertainment",
    "🧹 Household Supplies",
    "💇 Personal Care & Salon",
    "🏋️ Gym & Fitness",
    "✈️ Travel & Vacation",
    "🎁 Gifts & Occasions",
    "💰 Savings & Investment",
    "🏦 Loan & EMI",
    "🛡️ Insurance",
    "📺 Subscriptions (OTT/Apps)",
    "🐾 Pets",
    "🔧 Repairs & Maintenance",
    "👶 Child Care",
    "🙏 Donations & Charity",
    "📦 Other",
)

# Payment modes the entry form offers.
PAYMENT_MODES: tuple[str, ...] = ("Cash", "Online")

# Defaults given to ledgers that predate owners and categories: rows go to
# account 1 and get the plain (emoji-less) "Other" label.
LEGACY_OWNER = 1
LEGACY_CATEGORY = "Other"

USERS = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("username", T.StringType(), False),
        T.StructField("password_hash", T.StringType(), False),
        T.StructField("created_at", T.TimestampNTZType(), True),
    ]
)

EXPENSES = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("user_id", T.LongType(), False),
        T.StructField("date", T.DateType(), True),
        T.StructField("day", T.StringType(), True),
        T.StructField("expense_type", T.StringType(), True),
        T.StructField("description", T.StringType(), True),
        T.StructField("amount", MONEY, True),
        T.StructField("mode", T.StringType(), True),
    ]
)

LEDGER_COLUMNS: tuple[str, ...] = tuple(EXPENSES.fieldNames())
USER_COLUMNS: tuple[str, ...] = tuple(USERS.fieldNames())

EXPENSE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("user_id", T.LongType(), False),
        T.StructField("date", T.StringType(), True),
        T.StructField("expense_type", T.StringType(), True),
        T.StructField("description", T.StringType(), True),
        T.StructField("amount", T.DoubleType(), True),
        T.StructField("mode", T.StringType(), True),
    ]
)

DELETE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("id", T.LongType(), True),
        T.StructField("user_id", T.LongType(), True),
    ]
)

REGISTRATION_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("username", T.StringType(), True),
        T.StructField("password", T.StringType(), True),
        T.StructField("confirm", T.StringType(), True),
    ]
)

CREDENTIAL_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("username", T.StringType(), True),
        T.StructField("password", T.StringType(), True),
    ]
)

USER_DELETE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("username", T.StringType(), True),
    ]
)

LEGACY_EXPENSES = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("date", T.StringType(), True),
        T.StructField("day", T.StringType(), True),
        T.StructField("description", T.StringType(), True),
        T.StructField("amount", T.DoubleType(), True),
        T.StructField("mode", T.StringType(), True),
    ]
)


def category_catalog(spark: SparkSession) -> DataFrame:
    """The picker categories as rows ``category_no, expense_type``, numbered from 1."""
    arr = F.array(*[F.lit(c) for c in EXPENSE_CATEGORIES])
    return spark.range(1).select(F.posexplode(arr).alias("pos", "expense_type")).select(
        (F.col("pos") + 1).cast("int").alias("category_no"), "expense_type"
    )


def is_known_category(col):
    """True when ``col`` is exactly one of the picker categories (NULL stays NULL)."""
    return col.isin(*EXPENSE_CATEGORIES)


def is_known_mode(col):
    """True when ``col`` is exactly ``Cash`` or ``Online`` (NULL stays NULL)."""
    return col.isin(*PAYMENT_MODES)
