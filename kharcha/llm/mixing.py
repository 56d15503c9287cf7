"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots of equally many words.  Bit-reversed (van der
Corput) points, mapped through the cumulative target weights, give each slot a
source, so every stretch of the mix holds the sources in nearly their target
proportions.  The r-th slot of a source reads the r-th block of that source's
shuffled text; a source that runs out starts again from its first block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kharcha.llm.components import stored
from kharcha.llm.running import running_start
from kharcha.session import scratch_path

WORD = r"[^\x20\x09-\x0D]+"
#: Words of a slot, and of a block.
BLOCK_WORDS = 512
#: Slices of a source that are laid out, or ranked, independently.
SLICES = 1024


def target_words(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """The target of each source, from one row per source with ``source`` and ``source_size``.

    Sources in code-point order, null last, take the weights in turn.  They
    share ``share`` times all words in proportion to their weights; no target
    exceeds ``most`` times its source's size, and what a capped source leaves
    goes to the others by weight, until none is above.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(most))
    # Sources reach their caps in order of cap per weight; the first that stays under its cap sets the level for the rest.
    by_level = Window.orderBy("_level", F.col("source").asc_nulls_last())
    before, onward = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    ranked = sizes.withColumn("_weight", weight).withColumn("_cap", cap).withColumn("_level", F.col("_cap") / F.col("_weight"))
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    left = total - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    level = left / F.sum("_weight").over(onward)
    free = ranked.withColumn("_total", total).withColumn("_fair", level)
    free = free.withColumn("_open", F.when(F.col("_level") > F.col("_fair"), F.col("_fair")))
    common = F.max("_open").over(Window.partitionBy())
    return free.withColumn(
        "target", F.when(common.isNull(), F.col("_cap")).otherwise(F.least(F.col("_cap"), common * F.col("_weight")))
    ).select("source", "source_size", "target")


def reversed_bits(number: Column, bits: int) -> Column:
    """``number`` with its lowest ``bits`` bits in reverse order."""
    return F.conv(F.reverse(F.lpad(F.bin(number), bits, "0")), 2, 10).cast("long")


def source_schedule(targets: DataFrame, slots: int) -> DataFrame:
    """The slots of the mix: ``position``, ``source_no`` and ``turn`` (its rank within the source).

    ``targets`` has ``source_no`` and ``n_slots`` for each source, ``slots`` their sum.
    A source owns the stretch of slot numbers between the cumulative counts; the
    position of slot number j is j with its bits reversed.
    """
    bits = max(1, (slots - 1).bit_length())
    upto = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    stretches = targets.withColumn("_from", F.coalesce(F.sum("n_slots").over(upto), F.lit(0)))
    numbered = stretches.where("n_slots > 0").select(
        "source_no", F.explode(F.sequence(F.lit(0), F.floor((F.col("n_slots") - 1) / SLICES))).alias("_run"), "_from", "n_slots"
    ).select(
        "source_no",
        F.explode(
            F.sequence(
                F.col("_from") + F.col("_run") * SLICES,
                F.col("_from") + F.least((F.col("_run") + 1) * SLICES, F.col("n_slots")) - 1,
            )
        ).alias("_number"),
    )
    placed = numbered.select("source_no", reversed_bits(F.col("_number"), bits).alias("position"))
    stretch = F.shiftright(F.col("position"), max(0, bits - 10))
    return running_start(placed, "source_no", stretch, ["position"], F.lit(1), "turn")


def mix_documents(
    docs: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """How much of every document the mix takes.

    Returns ``doc_id``, ``size`` (words), ``source_size`` and ``target`` of its
    source, ``taken`` (words read, repeats counted), and ``first_position`` and
    ``last_position``, the slots of the mix in which its first and its last
    reading start.  Slots are numbered in their order, with gaps.  A source's
    taken words equal its target up to rounding to a word; a document is read
    ``most`` times at most.  The result depends on the rows alone, so reruns agree.

    A null or empty text has size 0 and is taken 0 times; what isn't taken has no position.  Null sources form a
    source of their own.  Repeated rows are laid out one after another and may
    be taken differently.  Other columns are ignored.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "mix-sizes")
    docs.select(
        F.col("doc_id"),
        F.col("source"),
        F.coalesce(F.regexp_count(F.col("text"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).write.parquet(path)
    sized = spark.read.parquet(path)

    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).cast("long")
    quota = F.round("target").cast("long")
    block = F.lit(block_words)
    per_pass = F.ceil(F.col("source_size") / block)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("quota") / F.col("source_size"))).otherwise(0)
    targets_path = scratch_path(spark, "mix-targets")
    (
        target_words(sizes, weights, share, most)
        .withColumn("source_no", number)
        .withColumn("quota", quota)
        .withColumn("per_pass", per_pass)
        .withColumn("n_slots", whole * F.col("per_pass") + F.ceil((F.col("quota") - whole * F.col("source_size")) / block))
        .write.parquet(targets_path)
    )
    targets = spark.read.parquet(targets_path)
    slots = targets.agg(F.sum("n_slots")).first()[0] or 0

    # Tables of slots and of documents grow with the corpus, so they are never broadcast, however small their files.
    # Words that each slot reads from its block: all of it, but for the source's last slot.
    schedule = source_schedule(targets.select("source_no", "n_slots"), slots)
    passed = F.floor(F.col("turn") / F.col("per_pass"))
    index = F.pmod(F.col("turn"), F.col("per_pass"))
    due = F.col("quota") - passed * F.col("source_size") - index * block
    reads = stored(
        schedule.join(targets.select("source_no", "source_size", "quota", "per_pass"), "source_no")
        .select("source_no", index.cast("long").alias("block"), F.least(block, due).alias("upto"), "position"),
        "schedule",
    )

    # A source's shuffled text: its documents in hash order, cut into blocks of equally many words.
    named = sized.join(
        targets.select(F.col("source").alias("_source"), "source_no", "source_size", "target"),
        F.col("source").eqNullSafe(F.col("_source")),
    ).withColumn("_order", F.xxhash64(F.lit("mix"), "doc_id", "size"))
    laid = running_start(
        named.select("doc_id", "size", "source_no", "source_size", "target", "_order"),
        "source_no", F.pmod(F.col("_order"), F.lit(SLICES)), ["_order", "doc_id", "size"], F.col("size"), "start",
    )
    ends = F.col("start") + F.col("size")
    pieces = laid.where("size > 0").withColumn(
        "block", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((ends - 1) / block)))
    ).select(
        "doc_id", "size", "source_no", "start", "block",
        F.greatest(F.col("start") - F.col("block") * block, F.lit(0)).alias("_from"),
        F.least(ends - F.col("block") * block, block).alias("_to"),
    )
    words = F.greatest(F.least("_to", "upto") - F.col("_from"), F.lit(0))
    starts = F.when((words > 0) & (F.col("block") == F.floor(F.col("start") / block)), F.col("position"))
    took = (
        pieces.join(reads.hint("merge"), ["source_no", "block"])
        .groupBy("source_no", "start", "doc_id")
        .agg(F.sum(words).alias("taken"), F.min(starts).alias("first_position"), F.max(starts).alias("last_position"))
        .withColumnsRenamed({"source_no": "_no", "start": "_start", "doc_id": "_doc"})
    )
    return laid.join(
        took.hint("merge"),
        (F.col("source_no") == F.col("_no")) & (F.col("start") == F.col("_start"))
        & F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("size") > 0),
        "left",
    ).select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_position", "last_position"
    )


def mixture(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, with all their columns, as often as the mix takes them and in its order.

    A document comes as often as :func:`mix_documents` takes its words, rounded
    to whole documents; those without words, which take no room, stay once.
    Rows that repeat a ``doc_id`` share what the mix takes of them.  The copies
    of a document lie between its first and its last reading, so every stretch
    of the written mix holds the sources in nearly their target proportions.
    Documents without a place in the schedule are spread over the whole mix.
    """
    times = F.when(F.sum("size") == 0, F.count("*")).otherwise(F.round(F.count("*") * F.sum("taken") / F.sum("size")))
    share = stored(
        mix_documents(docs, **options).groupBy(F.col("doc_id").alias("_doc")).agg(
            F.count("*").alias("_rows"),
            times.cast("int").alias("_times"),
            F.min("first_position").alias("_first"),
            F.max("last_position").alias("_last"),
        ),
        "mix-times",
    )
    end = share.agg(F.coalesce(F.max("_last"), F.lit(0))).first()[0]
    whole = docs.select(F.struct("*").alias("_row")).join(share.hint("merge"), F.col("_row.doc_id").eqNullSafe(F.col("_doc")))
    # The copies due are dealt evenly to a doc_id's rows, which a hash of the row puts in order.
    even = F.floor(F.col("_times") / F.col("_rows"))
    lone = F.when(F.pmod(F.col("_hash"), F.col("_rows")) < F.pmod(F.col("_times"), F.col("_rows")), 1).otherwise(0)
    dealt = whole.withColumn("_hash", F.xxhash64("_row")).withColumn("_copies", (even + lone).cast("int")).where("_copies > 0")
    copies = dealt.select("_row", "_rows", "_first", "_last", "_hash", "_copies", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    # Where between the first and the last reading: one document's copies from end to end, anything else by chance.
    chance = F.pmod(F.xxhash64("_hash", "_copy"), F.lit(1 << 20)) / F.lit(1 << 20)
    along = F.when(F.col("_first").isNull() | (F.col("_rows") > 1), chance).otherwise((F.col("_copy") - 1) / F.greatest(F.col("_copies") - 1, F.lit(1)))
    first, last = F.coalesce("_first", F.lit(0)), F.coalesce("_last", F.lit(end))
    placed = copies.select("_row", (first + (last - first) * along).alias("_place"), "_hash")
    return placed.repartitionByRange("_place", "_hash").sortWithinPartitions("_place", "_hash").select("_row.*")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The words that a mix of one and a half times the corpus takes from every document."""
    return mix_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
