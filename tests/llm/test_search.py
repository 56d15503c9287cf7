"""Vector searches against brute force, on vectors made up for the tests."""

import numpy as np
import pytest

from kharcha.llm import impact_search, one_bit_search


def table(spark, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v]) for i, v in vectors]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def brute(vectors, queries, k, zero_counts, turn=lambda v: v):
    good = {}
    for i, v in vectors:
        if v is not None and all(x is not None and np.isfinite(x) for x in v) and (zero_counts or any(v)):
            good[i] = turn(np.asarray(v, np.float32).astype(float))
    out = {}
    for q in queries:
        if q in good:
            scores = sorted((-float(good[q] @ v), i) for i, v in good.items() if i != q)[:k]
            out[q] = [i for _, i in scores]
    return out


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(5)
    found = [(i, v.tolist()) for i, v in enumerate(random.standard_normal((3000, 16)) / 4)]
    found[7:10] = [(7, None), (8, [None] * 16), (9, [float("nan")] * 16)]
    found[10] = (10, [0.0] * 16)
    found[30:60] = [(i, found[30][1]) for i in range(30, 60)]
    return found


def ranked(result):
    out = {}
    for r in sorted(result.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append(r.vec_id)
    return out


def test_one_bit_search_finds_the_nearest(spark, vectors):
    rows = table(spark, vectors)
    found = ranked(one_bit_search.search(rows, rows.where("vec_id % 20 == 0")))
    wanted = brute(vectors, range(0, 3000, 20), 20, zero_counts=False)
    assert found.keys() == wanted.keys()
    hits = sum(len(set(found[q]) & set(wanted[q])) for q in wanted)
    assert hits >= 0.99 * 20 * len(wanted)
    assert found[40] == wanted[40]


def test_impact_search_is_exact(spark, vectors):
    rows = table(spark, vectors)
    found = ranked(impact_search.search(rows, rows.where("vec_id % 20 == 0")))
    assert found == brute(vectors, range(0, 3000, 20), 20, zero_counts=True, turn=lambda v: np.floor(64 * v))


@pytest.mark.parametrize("search", [one_bit_search.search, impact_search.search])
def test_few_or_no_rows(spark, search):
    rows = table(spark, [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (1, [0.5, 0.5]), (2, [1.0])])
    assert ranked(search(rows, rows)) == {0: [1], 1: [0]}
    assert search(rows.where("false"), rows.where("false")).count() == 0
