"""Prefix tree of conversations, measured by the Euler tour technique.

Conversations that begin with the same turns share the nodes of a tree, and a
model that reads the shared turns once saves the rest.  A tour of the tree goes
down an enter arc and up an exit arc for every node.  Ranking the list of arcs
gives each arc its position, and what lies below a node is the difference of
two running totals: the one where its exit arc begins and the one where its
enter arc does.

A node is named by its smallest conversation and its depth.  Nodes with the
same smallest conversation form a path straight down, along which the tour goes
without turning off, so a whole path is entered as one item of the list, and is
left as one item between any two places where other paths hang on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kharcha.llm.components import stored
from kharcha.llm.running import running_start, running_starts

#: Turns of a conversation, and arcs of the tour's shares, that are added up in one place.
TOGETHER, SHARES = 1024, 1024
#: Conversation ids that share a beginning, and the number of turns that it can have.
FAMILY, LONGEST_HEAD = 5, 8
#: Conversations that are hashed as one string.
JOINED = 1 << 16
#: Shares of a node's children that are put in order on their own.
CHILD_SHARES = 256
ENTER = -1


def with_places(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``at`` (0, 1, 2... in order of turn), ``digest`` and ``n_bytes`` of every turn.

    Null turns come first, and equal ones are put in order by role and text.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), F.left(text, F.lit(64)).alias("opening"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
        F.octet_length(text).cast("long").alias("n_bytes"),
    )
    rows = stored(rows, "turns")
    stretch = F.coalesce(F.floor(F.col("turn") / TOGETHER), F.lit(-(1 << 62)))
    order = [F.col("turn").asc_nulls_first(), "role", "opening", "digest"]
    return stored(running_start(rows, "conv_id", stretch, order, F.lit(1), "at").select("conv_id", "at", "digest", "n_bytes"), "places")


def with_shared_heads(turns: DataFrame) -> DataFrame:
    """Conversations that begin as another one does: ``conv_id``, ``depth`` (from 1), ``digest``, ``n_bytes`` and ``is_last``.

    A checksum of its id gives each conversation a number from 0 to
    ``LONGEST_HEAD``.  So many of its first turns are replaced by as many, or
    all if fewer, of the first turns of the conversation whose id is the
    multiple of ``FAMILY`` below its own.  Every conversation also has a row of
    depth 0, without digest.
    """
    ids = turns.groupBy("conv_id").agg(F.count("*").alias("size"))
    model = F.col("conv_id") - F.col("conv_id") % FAMILY
    head = F.crc32(F.col("conv_id").cast("string")) % (LONGEST_HEAD + 1)
    ids = ids.select("conv_id", "size", model.alias("model"), head.alias("head"))
    models = ids.select(F.col("conv_id").alias("model"), F.col("size").alias("model_size"))
    taken = F.least("head", F.coalesce("model_size", F.lit(0)))
    left = F.greatest(F.col("size") - F.col("head"), F.lit(0))
    plan = stored(ids.join(models, "model", "left").select("conv_id", "model", "head", taken.alias("taken"), (taken + left).alias("last")), "heads")
    first = turns.where(F.col("at") < LONGEST_HEAD).withColumnRenamed("conv_id", "model")
    heads = first.join(plan, "model").where(F.col("at") < F.col("head")).withColumn("depth", F.col("at") + 1)
    rest = turns.join(plan, "conv_id").where(F.col("at") >= F.col("head")).withColumn("depth", F.col("at") - F.col("head") + F.col("taken") + 1)
    tops = plan.withColumns({"depth": F.lit(0).cast("long"), "digest": F.lit(None).cast("string"), "n_bytes": F.lit(0).cast("long")})
    columns = ["conv_id", "depth", "digest", "n_bytes", (F.col("depth") == F.col("last")).alias("is_last")]
    return heads.select(columns).union(rest.select(columns)).union(tops.select(columns))


def packed(sums: list[Column]) -> list[Column]:
    """Four sums, each of its lowest 32 bits, as two numbers."""
    low = [s.bitwiseAND(F.lit(0xFFFFFFFF)) for s in sums]
    return [F.shiftleft(low[i], 32).bitwiseOR(low[i + 1]) for i in (0, 2)]


def with_prefixes(turns: DataFrame) -> DataFrame:
    """Add ``prefix``, which tells apart what conversations say up to each turn, and ``before``, the same for the turn above.

    A prefix is the sum of a 128-bit hash of each turn and its depth, so that
    even one very long conversation is added up in many places.
    """
    turns = stored(turns, "rebuilt")
    code = F.md5(F.concat(F.col("depth").cast("string"), F.lit(":"), F.col("digest")))
    parts = {f"_{i}": F.coalesce(F.conv(F.substr(code, F.lit(8 * i + 1), F.lit(8)), 16, 10).cast("long"), F.lit(0)) for i in range(4)}
    summed = running_starts(turns, "conv_id", F.floor(F.col("depth") / TOGETHER), ["depth"], parts)
    before = packed([F.col(name) for name in parts])
    prefix = packed([F.col(name) + part for name, part in parts.items()])
    return summed.select(*turns.columns, F.struct(*prefix).alias("prefix"), F.struct(*before).alias("before"))


def join_ids(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Conversation ids of each node, comma-joined in runs; rows come in order of node and id."""
    for frame in frames:
        groups = frame.groupby(["node", frame.index // JOINED], sort=False)["conv_id"]
        yield groups.agg(first="first", ids=lambda ids: ",".join(map(str, ids))).reset_index(level=0)


def digest_ids(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The SHA-256 of each node's runs of ids, comma-joined; rows come in order of node and first id."""
    node, sha = None, None
    for frame in frames:
        done = []
        for key, ids in zip(frame["node"], frame["ids"]):
            if key != node:
                if node is not None:
                    done.append((node, sha.hexdigest()))
                node, sha = key, hashlib.sha256(ids.encode())
            else:
                sha.update(b"," + ids.encode())
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(node, sha.hexdigest())], columns=["node", "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``, of the ``conv_id`` of the rows with that node in ascending order.

    The hash of a long list can only be taken from front to back, so lists are
    first joined to long strings in many places; one task then reads a node's strings.
    """
    parts = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = ends.repartitionByRange(parts, "node", "conv_id").sortWithinPartitions("node", "conv_id")
    joined = ordered.mapInPandas(join_ids, "node string, first long, ids string")
    return joined.repartition("node").sortWithinPartitions("node", "first").mapInPandas(digest_ids, "node string, ends_sha256 string")


def tree_nodes(members: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, ``parent_conv_id``, ``n_convs``, ``saved`` (bytes that this node alone saves) and ``ends_sha256`` of every node."""
    members = stored(members, "members")
    nodes = stored(
        members.groupBy("depth", "prefix").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("n_bytes").alias("n_bytes"), F.max("before").alias("before")
        ),
        "nodes",
    )
    name = F.concat_ws(":", "depth", "prefix.*").alias("node")
    digests = end_digests(members.where("is_last").select(name, "conv_id")).withColumnRenamed("node", "_node")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("before"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.withColumn("_name", name).join(stored(digests, "digests").hint("merge"), F.col("_name") == F.col("_node"), "left")
        .join(parents.hint("merge"), ["depth", "before"], "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )


def branches(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What hangs on each node, and the order in which the tour visits it.

    The first table has, by ``conv_id`` and ``depth``, ``n_children``,
    ``goes_on`` (whether the path itself does, which is visited first) and the
    ``first`` and ``last`` of the other paths that begin below.  The second has
    the path ``next`` to each ``conv_id`` that isn't the last.
    """
    share = F.pmod(F.xxhash64("conv_id"), F.lit(CHILD_SHARES))
    # A node may have very many children, so they are put in order share by share.
    shares = stored(
        nodes.where("parent_conv_id is not null").withColumn("is_own", F.col("parent_conv_id") == F.col("conv_id"))
        .groupBy("parent_conv_id", F.col("depth") - 1, F.when(~F.col("is_own"), share).alias("share"))
        .agg(F.count("*").alias("n"), F.min("conv_id").alias("first"), F.max("conv_id").alias("last"))
        .toDF("conv_id", "depth", "share", "n", "first", "last"),
        "shares",
    )
    kids = shares.groupBy("conv_id", "depth").agg(
        F.sum("n").alias("n_children"), F.bool_or(F.col("share").isNull()).alias("goes_on"),
        F.min_by("first", "share").alias("first"), F.max_by("last", "share").alias("last"),
    )
    turned_off = nodes.where("parent_conv_id != conv_id").select("conv_id", F.col("parent_conv_id").alias("_on"), (F.col("depth") - 1).alias("_at"), share.alias("_share"))
    beside = F.lead("conv_id").over(Window.partitionBy("_on", "_at", "_share").orderBy("conv_id"))
    onward = shares.where("share is not null").select(
        F.col("last").alias("conv_id"), F.lead("first").over(Window.partitionBy("conv_id", "depth").orderBy("share")).alias("next")
    )
    following = turned_off.select("conv_id", beside.alias("next")).union(onward).where("next is not null")
    return kids, following


def list_positions(items: DataFrame) -> DataFrame:
    """Add ``position`` to the items of a linked list: the summed ``length`` of all that come earlier.

    ``items`` has ``item`` and ``next``, null for the last.  Every item looks
    ahead to its next one, then as far again as it has seen, so the number of
    rounds is the logarithm of the list's length.
    """
    total = items.agg(F.sum("length")).first()[0] or 0
    seen = stored(items.select("item", F.col("next").alias("to"), F.col("length").alias("ahead")), "list")
    while not seen.where("to is not null").isEmpty():
        beyond = seen.select(F.col("item").alias("to"), F.col("to").alias("_to"), F.col("ahead").alias("_ahead"))
        seen = stored(
            seen.join(beyond.hint("merge"), "to", "left").select("item", F.col("_to").alias("to"), (F.col("ahead") + F.coalesce("_ahead", F.lit(0))).alias("ahead")),
            "list",
        )
    return items.join(seen.hint("merge"), "item").withColumn("position", F.lit(total) - F.col("ahead"))


def prefix_tree(members: DataFrame) -> DataFrame:
    """The tree of all prefixes of some conversations.

    ``members`` has ``conv_id``, ``depth``, ``prefix``, ``before``, ``n_bytes``
    and ``is_last`` for every turn, and for depth 0, of every conversation.
    Returns one row per node; see :func:`conversation_tree`.
    """
    nodes = stored(tree_nodes(members), "nodes")
    kids, following = branches(nodes)
    kids = stored(kids, "kids").select(F.col("conv_id").alias("_conv"), F.col("depth").alias("_depth"), "n_children", "goes_on", "first", "last")
    nodes = stored(nodes.join(kids.hint("merge"), (F.col("conv_id") == F.col("_conv")) & (F.col("depth") == F.col("_depth")), "left").drop("_conv", "_depth"), "nodes")
    # ``above``: the nodes higher on the path on which others hang; it numbers the stretches in which the path is left.
    sums = {"above": F.col("first").isNotNull().cast("long"), "saved_above": F.col("saved")}
    nodes = stored(running_starts(nodes, "conv_id", F.floor(F.col("depth") / TOGETHER), ["depth"], sums), "nodes")

    lowest = F.max_by(F.struct("n_children", "goes_on", "first", "last"), "depth").alias("low")
    runs = stored(nodes.groupBy("conv_id", "above").agg(F.count("*").alias("length"), F.sum("saved").alias("saved"), lowest), "runs")
    item = lambda conv, run: F.struct(F.col(conv).alias("conv_id"), run.cast("long").alias("run"))
    enter, leave = item("conv_id", F.lit(ENTER)), item("conv_id", F.col("above"))
    hung = F.col("low.first").isNotNull()
    links = [
        # Down to the end of the path, and from there to what hangs on it or straight up again.
        runs.where(F.col("low.n_children").isNull()).select(enter.alias("item"), leave.alias("next")),
        runs.where(hung).select(
            F.when(F.col("low.goes_on"), item("conv_id", F.col("above") + 1)).otherwise(enter).alias("item"), item("low.first", F.lit(ENTER)).alias("next")
        ),
        # From one path that hangs there to the next, and from the last one up again.
        following.select(item("conv_id", F.lit(0)).alias("item"), item("next", F.lit(ENTER)).alias("next")),
        runs.where(hung).select(item("low.last", F.lit(0)).alias("item"), leave.alias("next")),
    ]
    links = stored(links[0].union(links[1]).union(links[2]).union(links[3]), "links")
    paths = runs.groupBy("conv_id").agg(
        F.sum("length").alias("length"), F.sum("saved").alias("saved"), F.count_if(F.col("low.n_children").isNull()).alias("leaves")
    )
    nothing = F.lit(0).cast("long")
    items = paths.select(enter.alias("item"), "length", "saved", "leaves").union(runs.select(leave, "length", nothing, nothing))
    items = stored(items.join(links.hint("merge"), "item", "left"), "items")

    placed = stored(list_positions(items), "positions")
    share = F.floor(F.col("position") / F.lit(max(1, (placed.agg(F.max("position")).first()[0] or 0) // SHARES)))
    totals = running_starts(
        placed.select("item", "position", "saved", "leaves", F.lit(0).alias("tour")), "tour", share, ["position"],
        {"saved_before": F.col("saved"), "leaves_before": F.col("leaves")},
    ).select("item.*", "saved_before", "leaves_before")
    totals = stored(totals, "totals")
    down = totals.where(F.col("run") == ENTER).select("conv_id", F.col("saved_before").alias("_saved"), F.col("leaves_before").alias("_leaves"))
    below = totals.where(F.col("run") != ENTER).join(down, "conv_id").select(
        "conv_id", F.col("run").alias("above"), (F.col("saved_before") - F.col("_saved")).alias("saved_below"), (F.col("leaves_before") - F.col("_leaves")).alias("n_leaves")
    )
    return nodes.join(stored(below, "below").hint("merge"), ["conv_id", "above"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", nothing).alias("n_children"), "n_leaves",
        (F.col("saved_below") - F.col("saved_above")).alias("saved_tokens"), "ends_sha256",
    )


def conversation_tree(turns: DataFrame) -> DataFrame:
    """The prefix tree of the conversations, after each has taken over a shared beginning (see :func:`with_shared_heads`).

    One row per distinct beginning, the empty one included: ``conv_id``, the
    smallest conversation that begins so; ``depth``, its number of turns;
    ``parent_conv_id``, that of the beginning one turn shorter; ``n_convs``, the
    conversations that begin so; ``n_children``; ``n_leaves``, the ends without
    continuation in its subtree; ``saved_tokens``, the UTF-8 bytes of text that
    reading every node of the subtree once saves; and ``ends_sha256``, of the
    comma-joined ids of the conversations that end there.

    A null role or text counts as empty.  Rows without ``conv_id`` take no
    part; repeated rows are turns of their own.  Other columns are ignored.  An
    empty table has no nodes.
    """
    return prefix_tree(with_prefixes(with_shared_heads(with_places(turns))))


def conversation_prefixes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The prefix tree of all conversations, with what sharing each beginning saves."""
    return conversation_tree(spark.read.parquet(f"{sf_dir}/conversations.parquet"))
