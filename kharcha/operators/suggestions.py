"""Suggesting categories for entries that have none, learned from the owners' own choices.

Descriptions are compared without outer white space and in lower case.  A
known description gets the category most often chosen for it; for others each
word votes for the category it mostly stands for.  Everything is learned from
counts per description, which are far fewer than entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kharcha.functions.text import normalize_username
from kharcha.operators.entries import distinct_entries
from kharcha.schema import EXPENSE_CATEGORIES, LEGACY_CATEGORY, is_known_category

#: One in so many entries is kept out of the learning when suggestions are tested.
HELD_OUT = 10
#: Parts of the ledger that are tested in turn when accuracy is reported per category.
FOLDS = 4


def description_counts(ledger: DataFrame) -> DataFrame:
    """``description``, ``expense_type``, ``n`` entries and how many of them are ``held`` out in a test."""
    named = ledger.where(is_known_category(F.col("expense_type"))).withColumn("description", normalize_username(F.col("description")))
    return (
        distinct_entries(named.where("description != ''"), ["description", "expense_type"])
        .groupBy("description", "expense_type")
        .agg(F.count("*").alias("n"), F.count_if(F.crc32(F.col("id").cast("string")) % HELD_OUT == 0).alias("held"))
    )


def leading_category(counts: DataFrame, key: str) -> DataFrame:
    """For each ``key`` the most frequent category, and its share, which is lower for rare keys."""
    return (
        counts.groupBy(key, "expense_type")
        .agg(F.sum("n").alias("n"))
        .groupBy(key)
        .agg(F.max_by("expense_type", F.struct("n", "expense_type")).alias("suggested_type"), (F.max("n") / (F.sum("n") + 1)).alias("confidence"))
    )


def words_of(description: Column) -> Column:
    return F.array_distinct(F.split(description, r"\s+"))


def suggestions(descriptions: DataFrame, counts: DataFrame) -> DataFrame:
    """``suggested_type`` and ``confidence`` for each of some distinct, compared ``description`` values."""
    most = counts.groupBy("expense_type").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "expense_type").first()
    usual = most["expense_type"] if most else EXPENSE_CATEGORIES[-1]
    words = leading_category(counts.select(F.explode(words_of(F.col("description"))).alias("word"), "expense_type", "n"), "word")
    known = descriptions.join(leading_category(counts, "description"), "description", "left")
    votes = (
        known.where("suggested_type is null")
        .select("description", F.size(words_of(F.col("description"))).alias("words"), F.explode(words_of(F.col("description"))).alias("word"))
        .join(words, "word")
        .groupBy("description", "words", "suggested_type")
        .agg(F.round(F.sum("confidence"), 9).alias("votes"))
        .groupBy("description")
        .agg(F.max_by("suggested_type", F.struct("votes", "suggested_type")).alias("_type"), F.max(F.col("votes") / F.col("words")).alias("_share"))
    )
    return known.join(votes, "description", "left").select(
        "description",
        F.coalesce("suggested_type", "_type", F.lit(usual)).alias("suggested_type"),
        F.coalesce("confidence", "_share", F.lit(0.0)).alias("confidence"),
    )


def suggest_categories(ledger: DataFrame, counts: DataFrame) -> DataFrame:
    """A category for every entry without one, or with only the migration default.

    ``counts`` comes from :func:`description_counts`.  Entries without
    description get no suggestion.
    """
    open_ = distinct_entries(
        ledger.where(F.col("expense_type").isNull() | (F.col("expense_type") == LEGACY_CATEGORY)), ["user_id", "description"]
    ).withColumn("_key", normalize_username(F.col("description")))
    asked = open_.where("_key != ''").select(F.col("_key").alias("description")).distinct()
    found = suggestions(asked, counts).withColumnRenamed("description", "_key")
    return open_.join(found, "_key", "left").select("id", "user_id", "description", "suggested_type", "confidence")


def suggestion_accuracy(counts: DataFrame) -> DataFrame:
    """One row: held-out ``entries``, how many would get the ``right`` category, and their ``share``."""
    learned = counts.where("n > held").select("description", "expense_type", (F.col("n") - F.col("held")).alias("n"))
    tested = counts.where("held > 0")
    found = suggestions(tested.select("description").distinct(), learned)
    right = F.coalesce(F.sum(F.when(F.col("expense_type") == F.col("suggested_type"), F.col("held"))), F.lit(0))
    entries = F.coalesce(F.sum("held"), F.lit(0))
    return tested.join(found, "description").agg(entries.alias("entries"), right.alias("right"), F.try_divide(right, entries).alias("share"))


def with_folds(ledger: DataFrame, folds: int) -> DataFrame:
    """``description``, ``expense_type`` and ``n`` entries of each ``fold``, into which entries are dealt by their id."""
    named = ledger.where(is_known_category(F.col("expense_type"))).withColumn("description", normalize_username(F.col("description")))
    return (
        distinct_entries(named.where("description != ''"), ["description", "expense_type"])
        .groupBy("description", "expense_type", (F.crc32(F.col("id").cast("string")) % folds).alias("fold"))
        .agg(F.count("*").alias("n"))
    )


def category_accuracy(counts: DataFrame, folds: int) -> DataFrame:
    """How often suggestions are right, for each of the picker categories.

    ``counts`` comes from :func:`with_folds`.  The entries of each fold get
    suggestions learned from the other folds.  ``tested`` entries are stored
    with the category, ``suggested`` ones get it, and for ``correct`` ones both hold.
    """
    results = None
    for fold in range(folds):
        tested = counts.where(F.col("fold") == fold)
        learned = counts.where(F.col("fold") != fold).groupBy("description", "expense_type").agg(F.sum("n").alias("n"))
        found = suggestions(tested.select("description").distinct(), learned)
        own = tested.join(found, "description").select("expense_type", "suggested_type", "n")
        results = own if results is None else results.union(own)
    pairs = results.groupBy("expense_type", "suggested_type").agg(F.sum("n").alias("n"))
    roles = F.array(
        F.struct(F.col("expense_type").alias("category"), F.lit(True).alias("is_own")), F.struct(F.col("suggested_type").alias("category"), F.lit(False).alias("is_own"))
    )
    right = F.col("is_own") & (F.col("expense_type") == F.col("suggested_type"))
    sums = pairs.select("*", F.inline(roles)).groupBy("category").agg(
        *[F.sum(F.when(which, F.col("n")).otherwise(0)).alias(name) for name, which in (("tested", F.col("is_own")), ("suggested", ~F.col("is_own")), ("correct", right))]
    )
    categories = counts.sparkSession.createDataFrame([(c,) for c in EXPENSE_CATEGORIES], "category string")
    filled = categories.join(sums, "category", "left").na.fill(0)
    return filled.select(
        F.col("category").alias("expense_type"), "tested", "suggested", "correct",
        F.try_divide("correct", "suggested").alias("share_correct"), F.try_divide("correct", "tested").alias("share_found"),
    )
