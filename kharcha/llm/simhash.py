"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints that differ in few bits agree in most of their bytes.  An
inverted index over bytes and their positions brings such fingerprints
together; pairs that share fewer bytes than that guarantees are dropped, and
the rest are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kharcha.llm.components import component_roots, stored

#: Words of a shingle, and the most bits in which linked fingerprints differ.
SHINGLE_WORDS, MOST_BITS = 3, 3
#: Sets of four byte positions such that any five of the eight contain one of them.
POSITION_SETS = [s for s in combinations(range(8), 4) if s[0] ^ s[1] ^ s[2] ^ s[3] == 0]
#: Shingles whose bits are counted together.
CHUNK = 1 << 16
#: Links held before they are reduced to a forest.
MOST_LINKS = 1 << 21
#: Fingerprints of a posting list that are compared pair by pair; longer lists are split first.
LONG_LIST = 512
#: Fingerprints from split lists that are compared together.
TOGETHER = 1 << 18


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number; 0 if it has no word.

    ASCII letters are lower-cased; words end at ASCII white space.  A text with
    fewer words than a shingle is one shingle.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    count = max(1, len(found) - words + 1)
    spans = list(zip(starts[:count].tolist(), ends[min(words, len(found)) - 1 :].tolist()))
    digest = xxhash.xxh64_digest
    ones = np.zeros(64, np.int64)
    for at in range(0, count, CHUNK):
        hashes = b"".join([digest(line[a:b], 42) for a, b in spans[at : at + CHUNK]])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, digests: bool = False) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row, and if asked for the ``digest`` of its text."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            prints = np.array([fingerprint(t, words) for t in frame["text"]], np.int64)
            yield frame.drop(columns="text").assign(doc_id=frame["doc_id"].astype("Int64"), fingerprint=prints)

    digest = [text_digest(F.col("text")).alias("digest")] if digests else []
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *digest)
    return rows.mapInPandas(batches, f"doc_id long, {'digest string, ' if digests else ''}fingerprint long")


def text_digest(text: Column) -> Column:
    """Tells texts apart; a null text counts as an empty one."""
    return F.md5(F.coalesce(text.cast("string"), F.lit("")))


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes as ``a[i] - b[i]``: each node with the smallest it reaches."""
    nodes, at = np.unique(np.r_[a, b], return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = np.minimum(root, root[root])
        if (root == before).all():
            break
    child = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[child], nodes[root[child]]


def near_pairs(sizes: np.ndarray, prints: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of one list, as a forest; ``prints`` holds lists of the given ``sizes`` one after another."""
    octets = prints.view(np.uint8).reshape(-1, 8)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(prints)) - 1
    near, held = [(prints[:0], prints[:0])], 0
    row, step = np.flatnonzero(left > 0), 1
    while len(row):
        # Each row against the one ``step`` further in its list: tally shared bytes, then compare bits.
        shared = (octets[row] == octets[row + step]).sum(axis=1)
        some = row[shared >= 8 - most_bits]
        some = some[np.bitwise_count((prints[some] ^ prints[some + step]).view(np.uint64)) <= most_bits]
        if len(some):
            near.append((prints[some], prints[some + step]))
            held += len(some)
        if held > MOST_LINKS:
            near = [forest(*(np.concatenate(x) for x in zip(*near)))]
            held = len(near[0][0])
        step += 1
        row = row[left[row] >= step]
    return forest(*(np.concatenate(x) for x in zip(*near)))


def split_list(prints: np.ndarray, most_bits: int) -> Iterator[np.ndarray]:
    """Lists of at most ``LONG_LIST`` of these distinct fingerprints; any two that differ in ``most_bits`` bits or fewer share one.

    The bits in which the fingerprints vary are dealt into one group more than
    bits may differ, so near fingerprints agree in a whole group.  Each group
    splits the list by its value, again and again while a part is long.
    """
    todo = [prints]
    while todo:
        part = todo.pop()
        if len(part) <= LONG_LIST:
            yield part
            continue
        varying = np.bitwise_or.reduce(part ^ part[0]).view(np.uint64)
        places = np.flatnonzero((varying >> np.arange(64, dtype=np.uint64)) & np.uint64(1)).astype(np.uint64)
        for group in range(most_bits + 1):
            key = part.view(np.uint64) & np.bitwise_or.reduce(np.uint64(1) << places[group :: most_bits + 1])
            order = np.argsort(key, kind="stable")
            cuts = np.flatnonzero(np.diff(key[order])) + 1
            todo += [p for p in np.split(part[order], cuts) if len(p) > 1]


def link_postings(frames: Iterator[pd.DataFrame], most_bits: int) -> Iterator[pd.DataFrame]:
    """Links between fingerprints of one partition that share a posting list."""
    parts = [(f["posting"].to_numpy(), f["fingerprint"].to_numpy()) for f in frames]
    if not parts:
        return
    posting, prints = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(posting, kind="stable")
    posting, prints = posting[order], prints[order]
    _, starts, sizes = np.unique(posting, return_index=True, return_counts=True)
    long = sizes > LONG_LIST
    found = [near_pairs(sizes[~long], prints[~np.repeat(long, sizes)], most_bits)]
    held, count = [], 0

    def flush() -> None:
        found.append(near_pairs(np.array([len(p) for p in held]), np.concatenate(held), most_bits))
        if sum(len(a) for a, _ in found) > MOST_LINKS:
            found[:] = [forest(*(np.concatenate(x) for x in zip(*found)))]

    for start, size in zip(starts[long], sizes[long]):
        for part in split_list(prints[start : start + size], most_bits):
            held.append(part)
            count += len(part)
            if count >= TOGETHER:
                flush()
                held, count = [], 0
    if held:
        flush()
    node, other = forest(*(np.concatenate(x) for x in zip(*found)))
    yield pd.DataFrame({"node": node, "other": other})


def posting_keys(print_: Column) -> Column:
    """The fingerprint's posting lists: its bytes at each set of positions, numbered by set."""
    keys = []
    for number, places in enumerate(POSITION_SETS):
        key = F.lit(number).cast("long")
        for place in places:
            key = key * 256 + F.shiftright(print_, 8 * place).bitwiseAND(F.lit(255))
        keys.append(key)
    return F.array(*keys)


def with_roots(distinct: DataFrame, most_bits: int) -> DataFrame:
    """``distinct``, one row for each ``fingerprint``, with the ``root`` that all fingerprints of its component share."""
    if not 0 <= most_bits <= 3:
        raise ValueError("the index finds all fingerprints that differ in 3 bits at most")
    postings = distinct.select("fingerprint", F.explode(posting_keys(F.col("fingerprint"))).alias("posting"))
    links = postings.repartition("posting").mapInPandas(lambda f: link_postings(f, most_bits), "node long, other long")
    roots = component_roots(links)
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
    return stored(rooted.select(*distinct.columns, F.coalesce("root", "fingerprint").alias("root")), "rooted")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Fingerprints are linked if they differ in at most ``most_bits`` (3 or fewer)
    bits; ``component_id`` is the smallest ``doc_id`` that links lead to, the
    row's own included.  A null text has no words, and all texts without words
    share the fingerprint zero.  Repeated rows are each returned.  Rows without
    ``doc_id`` take part but name no component; a component without any
    ``doc_id`` has a null one.  Other columns are ignored.
    """
    known = stored(fingerprints(docs, words), "fingerprints")
    rooted = with_roots(known.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), most_bits)
    first = stored(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "first")
    named = stored(rooted.join(first, "root").select("fingerprint", "component_id"), "named")
    return known.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """The documents without near copies: of every component the row with the smallest ``doc_id`` stays.

    All columns are kept.  A repeated row stays once.  Rows without ``doc_id``
    stay only if their whole component has none, and then one of them does.
    Texts that aren't near copies all stay, whether they share a ``doc_id`` or
    have none.
    """
    known = stored(
        fingerprints(docs, words, digests=True).groupBy("fingerprint", "doc_id", "digest").agg(F.count("*").alias("rows")), "fingerprints"
    )
    # Structs compare field by field: rows with a doc_id come first, then the smallest one, then the text's digest.
    choice = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "digest", "rows")
    rooted = with_roots(known.groupBy("fingerprint").agg(F.min(choice).alias("first")), most_bits)
    kept = stored(
        rooted.groupBy("root").agg(F.min("first").alias("first")).select(
            F.col("first.doc_id").alias("_kept"), F.col("first.digest").alias("_text"), F.col("first.rows").alias("_rows")
        ),
        "kept",
    )
    whole = docs.select(F.struct("*").alias("_row"), F.col("doc_id").cast("long").alias("_id"), text_digest(F.col("text")).alias("_digest"))
    # A table of all documents grows with them, so it is never broadcast, however small its file.
    stays = whole.join(kept.hint("merge"), F.col("_id").eqNullSafe(F.col("_kept")) & (F.col("_digest") == F.col("_text")))
    once = stays.where(F.col("_rows") == 1).select("_row")
    again = stays.where(F.col("_rows") > 1).groupBy("_kept", "_text").agg(F.min_by("_row", F.xxhash64("_row")).alias("_row"))
    return once.union(again.select("_row")).select("_row.*")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its fingerprint and the group of near copies it belongs to."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
