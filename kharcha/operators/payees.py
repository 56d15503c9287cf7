"""Spending per payee, with descriptions that differ by a typing error taken as one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kharcha.functions.text import normalize_username
from kharcha.operators.entries import distinct_entries
from kharcha.operators.links import component_roots, stored

#: Characters of a description that may hold a typing error.
SHORTEST = 5
#: Most characters from one window to the next; shorter descriptions have at least three windows.
STEP = 32
#: So many neighbouring lengths have their windows at the same places.
LENGTHS = 4


def without(text: Column, at: Column, count: int = 1) -> Column:
    """``text`` without ``count`` characters from place ``at`` (from 1) on."""
    return F.concat(F.substr(text, F.lit(1), at - 1), F.substr(text, at + count))


def windows(spellings: DataFrame) -> DataFrame:
    """Stretches ``text`` of each spelling, with a hash ``around`` of the owner, the digits and all the text around them.

    Two spellings that one typing error turns into each other have a window
    with the same ``around`` that holds the error.  Windows overlap by a
    character, as a swap may lie across their border.  A spelling that is the
    first of its range of lengths also gets the windows of the range below.
    """
    size = F.length("spelling")
    base = size - size % LENGTHS
    ranges = F.when(size == base, F.array(base, base - LENGTHS)).otherwise(F.array(base))
    known = spellings.select(
        "user_id", "node", "spelling", F.regexp_replace("spelling", "[^0-9]", "").alias("_digits"), F.explode(ranges).alias("_base")
    )
    step = F.least(F.ceil(F.col("_base") / 3).cast("int"), F.lit(STEP))

    def window(at: Column) -> Column:
        end = size - F.greatest(F.col("_base") - at - step - 1, F.lit(0))
        around = F.xxhash64("user_id", "_digits", "_base", at, F.substr("spelling", F.lit(1), at), F.substr("spelling", end + 1))
        return F.struct(around.alias("around"), F.substr("spelling", at + 1, end - at).alias("text"))

    return known.select("node", F.inline(F.transform(F.sequence(F.lit(0), F.col("_base") - 1, step), window)))


def meeting_places(spellings: DataFrame) -> DataFrame:
    """Where each spelling meets those that one typing error turns into it.

    Spellings that agree but for the character at one place meet there, and so
    do those in which two neighbouring characters are swapped: all that meet
    are alike.  A spelling with one character more comes to where the shorter
    one is at home.  Only spellings of one owner with the same digits meet.

    Most spellings share the text around a window with no other.  Only the
    windows of the rest are taken apart character by character.
    """
    same = Window.partitionBy("around")
    shared = windows(spellings).withColumn("_alone", F.min("node").over(same) == F.max("node").over(same)).where("not _alone")
    text, size = F.col("text"), F.length("text")
    place = lambda kind, at, rest: F.xxhash64(F.lit(kind), "around", at, rest)
    pair = lambda at: F.array_join(F.array_sort(F.array(F.substr(text, at, F.lit(1)), F.substr(text, at + 1, F.lit(1)))), "")
    each = F.filter(F.sequence(F.lit(0), size), lambda at: at > 0)
    replaced = F.transform(each, lambda at: place("replaced", at, without(text, at)))
    swapped = F.transform(F.filter(each, lambda at: at < size), lambda at: place("swapped", at, F.concat(without(text, at, 2), F.lit("|"), pair(at))))
    guest = F.transform(each, lambda at: place("home", F.lit(0), without(text, at)))
    met = lambda keys, role: F.transform(keys, lambda key: F.struct(key.alias("key"), F.lit(role).alias("role")))
    home = F.array(place("home", F.lit(0), text))
    return shared.select("node", F.inline(F.concat(met(F.concat(replaced, swapped), "alike"), met(home, "host"), met(guest, "guest"))))


def payee_totals(ledger: DataFrame) -> DataFrame:
    """Each owner's spending per payee.

    Descriptions are compared without outer white space and in lower case.  Of
    at least 5 characters each, two are alike if they hold the same digits and
    one inserted, deleted or replaced character, or two swapped neighbours,
    make the difference.  Descriptions that are alike, directly or through
    others, are one payee, named by the most frequent of them.
    """
    named = ledger.withColumn("description", normalize_username(F.col("description"))).where("description != ''")
    spellings = (
        distinct_entries(named, ["user_id", "description", "amount"])
        .groupBy("user_id", F.col("description").alias("spelling"))
        .agg(F.count("*").alias("entries"), F.sum(F.coalesce("amount", F.lit(0))).alias("total"))
        .withColumn("node", F.xxhash64("user_id", "spelling"))
    )
    spellings = stored(spellings, "spellings")
    met = meeting_places(spellings.where(F.length("spelling") >= SHORTEST))
    # The alphabet and the length of a window bound how many can meet at a place.
    groups = (
        met.groupBy("key")
        .agg(F.collect_set("node").alias("nodes"), F.max(F.when(F.col("role") == "host", F.col("node"))).alias("host"), F.bool_or(F.col("role") == "alike").alias("alike"))
        .where((F.size("nodes") > 1) & (F.col("alike") | F.col("host").isNotNull()))
    )
    roots = component_roots(groups.select(F.explode("nodes").alias("node"), F.coalesce("host", F.array_min("nodes")).alias("other")))
    return (
        spellings.join(roots, "node", "left")
        .groupBy("user_id", F.coalesce("root", "node").alias("_payee"))
        .agg(
            F.min(F.struct((-F.col("entries")).alias("n"), "spelling")).alias("_first"), F.array_sort(F.collect_list("spelling")).alias("spellings"),
            F.sum("entries").alias("entries"), F.sum("total").cast("decimal(28,2)").alias("total"),
        )
        .select("user_id", F.col("_first.spelling").alias("payee"), "spellings", "entries", "total")
    )
