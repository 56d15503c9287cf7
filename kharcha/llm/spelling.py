"""Grouping spelling variants of words by asymmetric q-chunks.

Two words are near if one inserted, deleted or replaced character turns one
into the other.  The word that is not longer is cut into two disjoint chunks;
one edit leaves at least one of them whole.  The other word offers its
positional grams of a chunk's length that lie within a shift of one, so a join
on chunks and grams brings all near words together, and an edit-distance check
keeps only those.  Where a chunk is so common that too many words meet at it,
the rest of these words is cut into two chunks again.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kharcha.llm.components import stored

#: Letters of a run, in Latin-1, which holds them all.
RUN = re.compile(rb"[A-Za-z\xC0-\xFF]+")
#: Code points and occurrences of a word that takes part.
SHORTEST, FEWEST = 5, 3
#: A word is a variant of a near one that occurs so many times as often.
RATIO = 2
#: One run in so many loses a character, which makes variants whose right form is known.
ONE_IN = 97
#: Comparisons at one chunk beyond which its words are cut further.
COMPARED = 1 << 16
#: Different words that are counted before they leave a task.
COUNTED = 1 << 18


def damaged(doc_id: str, run: bytes) -> bytes:
    """The run, or for one in ``ONE_IN`` by the checksum of document and run, the run less one character."""
    code = zlib.crc32(f"{doc_id}:{run.decode('latin-1')}".encode())
    if code % ONE_IN:
        return run
    at = code % len(run)
    return run[:at] + run[at + 1 :]


def count_runs(frames: Iterator[pd.DataFrame], shortest: int) -> Iterator[pd.DataFrame]:
    """Words of a partition with the number of their occurrences."""
    words: Counter[bytes] = Counter()

    def counted() -> pd.DataFrame:
        return pd.DataFrame({"word": [w.decode("latin-1") for w in words], "n": list(words.values())})

    for frame in frames:
        for doc_id, text in zip(frame["doc_id"], frame["text"]):
            # Latin-1 has one byte for each character, and bytes only lower-case A-Z.
            body = (text or "").encode("latin-1", "replace").lower()
            for run, times in Counter(map(re.Match.group, RUN.finditer(body))).items():
                if len(run) >= shortest:
                    word = damaged(doc_id, run)
                    if len(word) >= shortest:
                        words[word] += times
            if len(words) >= COUNTED:
                yield counted()
                words.clear()
    if words:
        yield counted()


def word_counts(docs: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST) -> DataFrame:
    """``word`` and ``n`` for the words of at least ``shortest`` characters and ``fewest`` occurrences.

    Words are runs of Latin letters with A-Z in lower case; see :func:`damaged`.
    A null text has none, and a null ``doc_id`` counts as an empty one.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"), F.col("text").cast("string"))
    counted = texts.mapInPandas(lambda frames: count_runs(frames, shortest), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def outside(word: Column, start: Column, end: Column) -> Column:
    """A hash of ``word`` without its characters from ``start`` to before ``end``, and of where they lie."""
    left, right = F.substr(word, F.lit(1), start), F.substr(word, end + 1)
    return F.xxhash64(start, left, right)


def keyed(words: DataFrame, role: str) -> DataFrame:
    """Add the ``key`` at which near words meet that agree outside a window.

    ``size`` is the length of the chunked word and ``start`` to ``end`` its
    window.  In a word that offers grams and is longer by one, the window is
    longer by one, and what follows is shifted by one.
    """
    shift = F.length("word") - F.col("size")
    return words.withColumn("key", F.xxhash64("size", "end", outside(F.col("word"), F.col("start"), F.col("end") + shift))).withColumn(
        "role", F.lit(role)
    )


def halves(words: DataFrame) -> DataFrame:
    """Each window cut in two: the edit lies in one half, and the other half is a chunk that stays whole."""
    middle = F.floor((F.col("start") + F.col("end")) / 2).cast("int")
    parts = F.array(F.struct("start", middle.alias("end")), F.struct(middle.alias("start"), "end"))
    return words.withColumn("_part", F.explode(parts)).select("word", "size", "_part.start", "_part.end")


def near_words(words: DataFrame, compared: int = COMPARED) -> DataFrame:
    """Pairs ``word`` and ``other`` of distinct words that one inserted, deleted or replaced character tells apart.

    Each pair comes once, with the longer word, or of equally long ones the
    later, as ``other``.  ``words`` has distinct, non-null words in ``word``.
    """
    length = F.length("word")
    whole = words.select("word", length.alias("size"), F.lit(0).alias("start"), length.alias("end"))
    # A longer word meets those of its own length and those shorter by one.
    sizes = F.explode(F.array(length, length - 1)).alias("size")
    chunks, grams = halves(whole), halves(words.select("word", sizes).select("*", F.lit(0).alias("start"), F.col("size").alias("end")))
    pairs = None
    while True:
        both = stored(keyed(chunks, "chunk").union(keyed(grams, "gram")), "chunks")
        is_chunk = F.col("role") == "chunk"
        # Windows of one character are never cut: the alphabet bounds how many words agree outside of one.
        met = both.groupBy("key").agg(
            F.count_if(is_chunk).alias("chunks"), F.count_if(~is_chunk).alias("grams"), F.max(F.col("end") - F.col("start")).alias("width")
        ).where("chunks > 0 and grams > 0")
        crowded = (F.col("chunks").cast("double") * F.col("grams") > compared) & (F.col("width") > 1)
        met = stored(met.select("key", crowded.alias("crowded")), "met")
        open_ = both.join(met.where("not crowded").select("key"), "key", "left_semi")
        left = open_.where(is_chunk).select("key", "word")
        right = open_.where(~is_chunk).select("key", F.col("word").alias("other"))
        found = left.join(right, "key").where(
            (F.length("word") < F.length("other")) | (F.col("word") < F.col("other"))
        ).where(F.levenshtein("word", "other", 1) == 1)
        found = stored(found.select("word", "other").distinct(), "near")
        pairs = found if pairs is None else pairs.union(found)
        if met.where("crowded").isEmpty():
            return pairs.distinct()
        dense = stored(both.join(met.where("crowded").select("key"), "key", "left_semi").drop("key"), "crowded")
        chunks, grams = halves(dense.where(is_chunk)), halves(dense.where(~is_chunk))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, from ``word`` and ``form`` of the words that have one.

    Each round doubles the steps taken; forms get more frequent at each step, so chains are short.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        further = stored(reached.join(onward, "root", "left").select("word", F.coalesce("_further", "root").alias("root"), F.col("_further").isNotNull().alias("_moved")), "forms")
        if further.where("_moved").isEmpty():
            return further.select("word", "root")
        reached = further.select("word", "root")


def spelling_variants(docs: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST, ratio: int = RATIO) -> DataFrame:
    """The words of all documents, each with the more frequent near word it is taken to be a variant of.

    Returns ``word``; ``form``, its near word with the most occurrences (ties:
    the first in code-point order), or null if that has under ``ratio`` times
    the word's own; ``root``, where following forms ends, the word itself if it
    has none; ``n``, its occurrences; ``n_near``, its number of near words; and
    ``form_n``, the occurrences of its form.

    Null and empty texts have no words, repeated rows each count, other columns
    are ignored, and an empty table gives an empty result.
    """
    words = stored(word_counts(docs, shortest, fewest), "words")
    pairs = stored(near_words(words.select("word")), "pairs")
    links = pairs.union(pairs.select("other", "word"))
    best = F.min(F.struct((-F.col("n")).alias("n"), F.col("other").alias("word")))
    near = (
        links.join(words.select(F.col("word").alias("other"), "n"), "other")
        .groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    )
    is_form = -F.col("best.n") >= ratio * F.col("n")
    formed = stored(
        words.join(near, "word", "left").select(
            "word", F.when(is_form, F.col("best.word")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, -F.col("best.n")).alias("form_n"),
        ),
        "formed",
    )
    roots = last_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def document_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The words of all documents and the spellings they are variants of."""
    return spelling_variants(spark.read.parquet(f"{sf_dir}/documents.parquet"))
