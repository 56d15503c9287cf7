"""Sharding and mixing."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from kharcha.llm import mixing, sharding


def test_a_new_shard_takes_rows_only_into_itself(spark):
    for shards in (1, 8, 100):
        keys = spark.range(20_000).select(
            sharding.jump_shard(F.col("id"), shards).alias("old"), sharding.jump_shard(F.col("id"), shards + 1).alias("new")
        )
        moved = keys.where("old != new")
        assert moved.where(F.col("new") != shards).count() == 0
        assert 0.7 < moved.count() / (20_000 / (shards + 1)) < 1.3
        assert keys.agg(F.countDistinct("old")).first()[0] == shards


def test_slots_have_no_gaps(documents):
    docs = documents([(i, "x" * (i % 7)) for i in range(500)] + [(None, None)] * 3 + [(1, "again")])
    found = sharding.shard_documents(docs, 8).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(found) == 504
    assert {(r.size, r.text_crc32) for r in found if r.doc_id is None} == {(1, 0)}
    assert len({r.shard for r in found if r.doc_id == 1}) == 1
    assert sharding.shard_documents(docs.where("false"), 8).count() == 0


def water_level(sizes, weights, share, most):
    """Targets by capping and sharing the excess again until no target is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), share * sum(sizes.values())
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if unit * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: unit * weight[s] for s in free}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        free -= full
    return target


def test_the_mix_meets_its_targets(documents):
    rows = [(i, " ".join(["w"] * (i % 90)), None, f"s{i % 5}" if i % 11 else None) for i in range(3000)]
    rows += [(5000, None, None, "s1"), (5001, "", None, "empty"), (None, "a b", None, "s1")]
    docs = documents(rows)
    found = mixing.mix_documents(docs).collect()
    sizes, taken = Counter(), Counter()
    source = {r[0]: r[3] for r in rows}
    for r in found:
        sizes[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
        assert 0 <= r.taken <= 2 * r["size"]
    wanted = water_level(dict(sizes), (5, 2, 1), 1.5, 2)
    for r in found:
        assert abs(r.target - wanted[source[r.doc_id]]) < 1e-6 * max(1, r.target)
        assert r.source_size == sizes[source[r.doc_id]]
    assert all(abs(taken[s] - wanted[s]) <= 1 for s in sizes)
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix_documents(docs).collect()))
    mixed = mixing.mixture(docs)
    assert mixed.columns == docs.columns
    assert 0.9 < mixed.where("source = 's0'").count() / (wanted["s0"] / sizes["s0"] * docs.where("source = 's0'").count()) < 1.1
    assert mixing.mix_documents(docs.where("false")).count() == 0


def test_every_stretch_of_the_mix_holds_the_sources_in_proportion(documents, workdir):
    rows = [(i, " ".join(["w"] * (20 + i % 60)), None, f"s{i % 3}") for i in range(6000)]
    docs = documents(rows + [(9000 + i, None, None, "s0") for i in range(30)] + [(None, "a b c", None, "s1")] * 20)
    mixing.mixture(docs, block_words=64).write.parquet(f"{workdir}/mix")
    mix = docs.sparkSession.read.parquet(f"{workdir}/mix").orderBy(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    mixed = [(r.source, len((r.text or "").split())) for r in mix.select("source", "text", "_metadata.file_path", "_metadata.row_index").collect()]
    words = lambda part, source: sum(n for s, n in part if s == source) / sum(n for _, n in part)
    stretches = [mixed[i : i + 500] for i in range(0, len(mixed) - 499, 500)]
    assert len(stretches) > 10
    for source in ("s0", "s1", "s2"):
        assert all(abs(words(part, source) - words(mixed, source)) < 0.08 for part in stretches)


def test_schedule_spreads_sources_evenly(spark):
    targets = spark.createDataFrame([(1, 600), (2, 300), (3, 100)], "source_no long, n_slots long")
    rows = sorted(mixing.source_schedule(targets, 1000).collect(), key=lambda r: r.position)
    assert [sum(r.source_no == n for r in rows) for n in (1, 2, 3)] == [600, 300, 100]
    for start in range(0, 900, 100):
        assert 50 <= sum(r.source_no == 1 for r in rows[start : start + 100]) <= 70
    assert [r.turn for r in rows if r.source_no == 2] == list(range(300))
