"""Removing long passages that occur more than once in a corpus.

A repeated string makes itself known by its rarest-looking part: the n-gram of
smallest hash in it is the same wherever the string occurs.  Stretches of text
whose smallest n-gram occurs once are settled.  The others are gathered by that
n-gram, equal ones as one text with a weight, and the merged Burrows-Wheeler
transforms of each gathering tell which strings in them are repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kharcha.llm import bwt
from kharcha.llm.components import stored

#: Bytes of a repeated string unless another length is asked for, and of the n-grams that stand for it.
STRING, GRAM = 400, 32
#: Bytes of a text that are hashed together, and of the stretches whose transforms are merged together.
BLOCK, CHUNK = 1 << 17, 1 << 17
#: Stretches that are returned together.
MOST_STRETCHES = 1 << 16
#: Different stretches with one n-gram that are gathered in one place; more are spread over several.
TOGETHER = 256


def smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` values from each place on."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    upto = np.minimum.accumulate(rows, axis=1).reshape(-1)
    onward = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    count = len(values) - width + 1
    return np.minimum(onward[:count], upto[width - 1 : width - 1 + count])


def stretches(body: bytes, string: int) -> Iterator[tuple[np.ndarray, list[int], np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of neighbouring strings with the same smallest n-gram.

    Gives the n-grams' hashes, a hash of each stretch of text, where it starts,
    how many strings start in it, and whether the n-gram comes again within it.
    """
    for at in range(0, len(body) - string + 1, BLOCK):
        part = body[at : at + BLOCK + string - 1]
        grams = bwt.codes(np.frombuffer(part, np.uint8), GRAM)
        least = smallest_ahead(grams, string - GRAM + 1)
        edge = np.flatnonzero(least[1:] != least[:-1]) + 1
        first, last = np.r_[0, edge], np.r_[edge, len(least)] - 1
        met = np.r_[0, np.cumsum(grams[: len(least)] == least)]
        digest = xxhash.xxh3_64_intdigest
        whole = [digest(part[a : b + string]) for a, b in zip(first.tolist(), last.tolist())]
        yield least[first], whole, first + at, last - first + 1, met[last] > met[first]


def find_stretches(frames: Iterator[pd.DataFrame], string: int) -> Iterator[pd.DataFrame]:
    """The stretches of every document, whose own columns are repeated for each."""
    for frame in frames:
        held, count = [], 0
        for doc_id, key, text in zip(frame["doc_id"].astype("Int64"), frame["text_key"], frame["text"]):
            for found in stretches((text or "").encode("utf-8", "replace"), string):
                held.append((doc_id, key, *found))
                count += len(found[0])
                if count >= MOST_STRETCHES:
                    yield stretch_rows(held)
                    held, count = [], 0
        if held:
            yield stretch_rows(held)


def stretch_rows(held: list[tuple]) -> pd.DataFrame:
    doc_id, key, gram, stretch, start, starts, again = zip(*held)
    sizes = [len(g) for g in gram]
    return pd.DataFrame({
        "gram": np.concatenate(gram).view(np.int64),
        "stretch": np.concatenate([np.array(s, np.uint64) for s in stretch]).view(np.int64),
        "doc_id": pd.array(doc_id, "Int64").repeat(sizes),
        "text_key": np.repeat(np.array(key, np.int64), sizes),
        "start": np.concatenate(start),
        "starts": np.concatenate(starts),
        "again": np.concatenate(again),
    })


def cut_stretches(frames: Iterator[pd.DataFrame], string: int) -> Iterator[pd.DataFrame]:
    """The bytes of the stretches that each document was chosen to show."""
    for frame in frames:
        for text, shown in zip(frame["text"], frame["shown"]):
            body = text.encode("utf-8", "replace")
            rows = [(s["gram"], s["stretch"], s["times"], s["places"], body[s["start"] : s["start"] + s["starts"] + string - 1]) for s in shown]
            yield pd.DataFrame(rows, columns=["gram", "stretch", "times", "places", "body"])


#: Strings of an n-gram that is gathered in more than one place: hash, where it was seen, and how often.
SEEN = np.dtype([("code", "u8"), ("gram", "i8"), ("stretch", "i8"), ("first", "i8"), ("times", "i8")])


def spans_of(gram: np.ndarray, stretch: np.ndarray, first: np.ndarray, last: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"gram": gram, "stretch": stretch, "first": first, "last": last, "part": -1, "seen": None})


def settle(rows: list[tuple], parts: int, string: int) -> pd.DataFrame:
    """Which strings of some stretches are repeated: those from ``first`` to ``last``.

    Of n-grams with more than one place, the strings seen here are also
    returned, packed in ``seen`` and dealt to ``parts`` by their hash, as they
    may be repeated in another place.
    """
    gram, stretch, times, places = (np.array(c, np.int64) for c in list(zip(*rows))[:4])
    bodies = [r[4] for r in rows]
    repeated, code, count = bwt.repeated_starts(bodies, times, string)
    base = np.r_[0, np.cumsum([len(b) + 1 for b in bodies])]
    edge = np.diff(np.r_[False, repeated, False].astype(np.int8))
    first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1
    own = np.searchsorted(base, first, "right") - 1
    out = [spans_of(gram[own], stretch[own], first - base[own], last - base[own])]
    at = np.flatnonzero((count > 0) & np.repeat(places > 1, np.diff(base)))
    if len(at):
        many = at[count[at] > 1]
        at = np.r_[at[count[at] == 1], many[np.unique(code[many], return_index=True)[1]]]
        own = np.searchsorted(base, at, "right") - 1
        seen = np.empty(len(at), SEEN)
        for name, values in zip(SEEN.names, (code[at], gram[own], stretch[own], at - base[own], count[at])):
            seen[name] = values
        part = (seen["code"] % np.uint64(parts)).astype(np.int64)
        seen, part = seen[np.argsort(part, kind="stable")], np.sort(part)
        cuts = np.flatnonzero(np.diff(part)) + 1
        packed = [x.tobytes() for x in np.split(seen, cuts)]
        out.append(pd.DataFrame({"gram": 0, "stretch": 0, "first": 0, "last": 0, "part": part[np.r_[0, cuts]], "seen": packed}))
    return pd.concat(out)


def settle_apart(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The strings that occur once in each of several places."""
    packed = [x for frame in frames for x in frame["seen"]]
    if packed:
        seen = np.frombuffer(b"".join(packed), SEEN)
        _, string = np.unique(seen["code"], return_inverse=True)
        late = seen[(np.bincount(string, weights=seen["times"])[string] > 1) & (seen["times"] == 1)]
        yield spans_of(late["gram"], late["stretch"], late["first"], late["first"])


def settle_groups(frames: Iterator[pd.DataFrame], parts: int, string: int) -> Iterator[pd.DataFrame]:
    """Settle whole groups of stretches, about ``CHUNK`` bytes at a time; rows come group by group."""
    held: list[tuple] = []
    size, group = 0, None
    for frame in frames:
        for row in zip(frame["gram"], frame["stretch"], frame["times"], frame["places"], frame["body"], frame["place"]):
            if size >= CHUNK and (row[0], row[5]) != group:
                yield settle(held, parts, string)
                held, size = [], 0
            held.append(row)
            size, group = size + len(row[4]), (row[0], row[5])
    if held:
        yield settle(held, parts, string)


def repeated_spans(docs: DataFrame, string: int) -> DataFrame:
    """``doc_id``, ``text_key`` and ``spans`` (first and last byte) for documents with repeated strings of ``string`` bytes.

    ``docs`` has ``doc_id``, ``text_key`` (a hash of the text) and ``text``.
    """
    found = stored(
        docs.mapInPandas(lambda f: find_stretches(f, string), "gram long, stretch long, doc_id long, text_key long, start long, starts long, again boolean"),
        "stretches",
    )
    known = stored(found.groupBy("gram").agg(F.count("*").alias("seen"), F.max("again").alias("again")).where("seen > 1 or again").select("gram"), "grams")
    open_ = stored(found.join(known, "gram", "left_semi"), "stretches")
    shown = stored(
        open_.groupBy("gram", "stretch").agg(F.count("*").alias("times"), F.min(F.struct("doc_id", "text_key", "start", "starts")).alias("at")),
        "shown",
    )
    kinds = stored(
        shown.groupBy("gram").agg(F.count("*").alias("kinds")).where(F.col("kinds") > TOGETHER)
        .select("gram", F.ceil(F.col("kinds") / TOGETHER).alias("places")),
        "places",
    )
    by_doc = (
        shown.join(kinds, "gram", "left")
        .groupBy(F.col("at.doc_id").alias("_doc"), F.col("at.text_key").alias("_key"))
        .agg(F.collect_list(F.struct("gram", "stretch", "times", F.coalesce("places", F.lit(1)).alias("places"), "at.start", "at.starts")).alias("shown"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_key") == F.col("_key"))
    bodies = docs.join(stored(by_doc, "shown").hint("merge"), same).select("text", "shown").mapInPandas(
        lambda f: cut_stretches(f, string), "gram long, stretch long, times long, places long, body binary"
    )
    place = F.pmod("stretch", "places").alias("place")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = "gram long, stretch long, first long, last long, part long, seen binary"
    settled = stored(
        bodies.select("*", place).repartition("gram", "place").sortWithinPartitions("gram", "place")
        .mapInPandas(lambda f: settle_groups(f, parts, string), schema),
        "settled",
    )
    late = settled.where("part >= 0").repartition("part").mapInPandas(settle_apart, schema)
    columns = ["gram", "stretch", "first", "last"]
    repeated = stored(settled.where("part < 0").select(columns).union(late.select(columns)), "repeated")
    span = F.struct((F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last") + string - 1).alias("last"))
    return (
        open_.join(repeated, ["gram", "stretch"])
        .groupBy("doc_id", "text_key")
        .agg(F.collect_list(span).alias("spans"))
    )


def removed(body: bytes, first: np.ndarray, last: np.ndarray, words: int) -> tuple[bytes, int]:
    """What is left of ``body`` without the spans, and the number of gaps they make; gaps of fewer ``words`` are not made."""
    change = np.zeros(len(body) + 1, np.int32)
    np.add.at(change, first, 1)
    np.add.at(change, last + 1, -1)
    edges = np.flatnonzero(np.diff(np.r_[False, np.cumsum(change) > 0].astype(np.int8))).tolist()
    gaps = [(a, b) for a, b in zip(edges[::2], edges[1::2]) if not words or len(body[a:b].split()) >= words]
    kept = zip([0, *(b for _, b in gaps)], [*(a for a, _ in gaps), len(body)])
    return b"".join([body[a:b] for a, b in kept]), len(gaps)


def cut(text: Column, spans: Column, words: int) -> Column:
    """``text`` without ``spans``, with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``.

    A character that a span cuts in two goes as a whole from the text; the digest is of the exact bytes.
    """

    def run(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, firsts, lasts in batches:
            out = []
            for text, first, last in zip(texts, firsts, lasts):
                body = (text or "").encode("utf-8", "replace")
                left, gaps = (body, 0) if first is None else removed(body, np.asarray(first), np.asarray(last), words)
                kept = text if not gaps else left.decode("utf-8", "ignore")
                out.append((kept, len(body), len(body) - len(left), gaps, hashlib.sha256(left).hexdigest()))
            yield pd.DataFrame(out, columns=["text", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    schema = "text string, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return F.pandas_udf(run, schema)(text, spans["first"], spans["last"])


def with_cuts(docs: DataFrame, string: int = STRING, words: int = 0) -> DataFrame:
    """Every row as ``_row``, and as ``_cut`` its text without repeated strings, with figures (see :func:`cut`).

    Every byte goes that lies in a string of ``string`` bytes that also starts
    elsewhere, in another document or the same one.  Strings don't cross
    documents and are judged on the texts as given, so all copies of a passage
    go.  With ``words``, what would go in one piece stays if it has fewer words.
    A null text stays null and counts as empty; texts shorter than a string
    stay as they are.  Repeated rows are copies of each other.
    """
    if string % bwt.DEPTH or string < 2 * GRAM:
        raise ValueError(f"string must be a multiple of {bwt.DEPTH} and at least {2 * GRAM}")
    text = F.col("text").cast("string")
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    spans = stored(repeated_spans(keyed, string), "spans").select(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"), "spans")
    whole = docs.select(F.struct("*").alias("_row"))
    text = F.col("_row.text").cast("string")
    same = F.col("_row.doc_id").cast("long").eqNullSafe(F.col("_doc")) & (F.xxhash64(text) == F.col("_key"))
    return whole.join(spans.hint("merge"), same, "left").select("_row", cut(text, F.col("spans"), words).alias("_cut"))


def without_repeats(docs: DataFrame, string: int = STRING, words: int = 0) -> DataFrame:
    """The documents, with all their columns, without the text that occurs more than once (see :func:`with_cuts`)."""
    found = with_cuts(docs, string, words)
    return found.select(*[(F.col("_cut.text") if c == "text" else F.col("_row")[c]).alias(c) for c in docs.columns])


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and what is left, with its digest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return with_cuts(docs).select("_row.doc_id", "_cut.n_bytes", "_cut.n_removed", "_cut.n_spans", "_cut.kept_sha256", "_cut.text")
