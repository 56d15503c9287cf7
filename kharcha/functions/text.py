"""Account-name and credential expressions."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's ``str.isspace`` accepts (29 code points, including
# U+00A0 and U+3000).  Sign-up and sign-in strip exactly these from both ends
# of a name; Spark's ``trim`` only removes the ASCII space.
WHITESPACE = "".join(ch for ch in map(chr, range(sys.maxunicode + 1)) if ch.isspace())


def normalize_username(col: Column) -> Column:
    """Strip outer Unicode whitespace, then lower-case, as sign-up and sign-in do."""
    return F.lower(F.btrim(col, F.lit(WHITESPACE)))


def credential_digest(col: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of ``col``.

    Unsalted SHA-256 is not a safe way to store passwords.  It is used only
    because the stored account table already holds digests in this format.
    """
    return F.sha2(col, 256)


def is_blank(col: Column) -> Column:
    """True for NULL or the empty string (a whitespace-only value is not blank)."""
    return col.isNull() | (col == F.lit(""))
