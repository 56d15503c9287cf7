"""Near copies and repeated passages against brute force, on texts made up for the tests."""

import hashlib
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash

from kharcha.llm import bwt, components, repeats, simhash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def test_near_duplicates_match_brute_force(documents):
    pick = random.Random(1)
    base = [" ".join(pick.choice("abcdefghij") * 3 for _ in range(200)) for _ in range(5)]
    rows = [(None, "no id"), (1000, None), (1001, ""), (1002, "É two"), (1003, "é two"), (7, base[0]), (7, base[0])]
    for i in range(10, 300):
        words = pick.choice(base).split()
        for _ in range(pick.choice([0, 1, 1, 3, 40])):
            words[pick.randrange(len(words))] = "Changed"
        rows.append((i, " ".join(words)))
    found = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.near_duplicates(documents(rows)).collect()}
    prints = {(i, f"{plain_fingerprint(t):016x}") for i, t in rows}
    assert found.keys() == prints
    nodes = sorted(prints, key=lambda p: (p[0] is None, p[0] or 0))
    root = {n: n for n in nodes}
    for _ in nodes:
        before = dict(root)
        for a in nodes:
            for b in nodes:
                if (int(a[1], 16) ^ int(b[1], 16)).bit_count() <= 3:
                    root[a] = min(root[a], root[b], key=nodes.index)
        if root == before:
            break
    assert found == {n: root[n][0] for n in nodes}


def joined(pairs):
    """The smallest member of each node's component."""
    root = {}

    def top(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = top(a), top(b)
        root[max(a, b)] = min(a, b)
    return {x: top(x) for x in root}


@pytest.mark.parametrize("most_bits", [0, 1, 3])
def test_long_posting_lists_lose_no_link(most_bits):
    pick = np.random.default_rng(5)
    # Made-up fingerprints: four common bytes, the others random or within a few bits of another one.
    prints = pick.integers(0, 1 << 32, 2000)
    near = prints[:1500] ^ (1 << pick.integers(0, 32, 1500)) ^ (1 << pick.integers(0, 32, 1500))
    prints = np.unique(np.r_[prints, near, pick.integers(0, 1 << 12, 1500)]) - (1 << 62)
    lists = np.r_[np.zeros(len(prints), np.int64), np.ones(300, np.int64)]
    frame = pd.DataFrame({"posting": lists, "fingerprint": np.r_[prints, prints[:300]]})
    found = joined(p for f in simhash.link_postings(iter([frame]), most_bits) for p in zip(f["node"].tolist(), f["other"].tolist()))
    differ = np.bitwise_count((prints[:, None] ^ prints[None]).view(np.uint64))
    a, b = np.nonzero(np.triu(differ <= most_bits, 1))
    assert found == joined(zip(prints[a].tolist(), prints[b].tolist()))


def test_one_document_of_each_group_stays(documents):
    docs = documents([(3, "a b c d"), (2, "a b c d"), (2, "a b c d"), (5, "quite another text"), (9, None)])
    kept = simhash.one_of_each(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 5, 9]
    assert kept.columns == docs.columns
    assert simhash.one_of_each(docs.where("false")).count() == 0


def test_unrelated_texts_stay_without_or_with_one_doc_id(documents):
    texts = ["a b c d", "quite another text", "some third one here", "and the fourth of them"]
    rows = [(None, t) for t in texts] + [(None, texts[0]), (None, None), (None, "")]
    rows += [(4, "said under four"), (4, "this too has number four"), (4, "said under four"), (6, "this too has number four"), (None, "said under four")]
    kept = Counter((r.doc_id, r.text or "") for r in simhash.one_of_each(documents(rows)).collect())
    assert kept == Counter([(None, t) for t in texts] + [(None, ""), (4, "said under four"), (4, "this too has number four")])


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 400).selectExpr("id as node", "id - 1 as other")
    assert {r.root for r in components.component_roots(edges).collect()} == {0}


def whole_counts(texts, weights, string):
    seen = Counter()
    for text, weight in zip(texts, weights):
        for i in range(len(text) - string + 1):
            seen[text[i : i + string]] += weight
    return seen


@pytest.mark.parametrize("string", [400, 200])
def test_merged_transforms_count_every_string(monkeypatch, string):
    monkeypatch.setattr(bwt, "SHARD", 3000)
    pick = random.Random(2)
    base = [bytes(pick.choices(b"abcd ", k=1200)) for _ in range(3)]
    texts = [b"", b"a" * 399, b"a" * 900, base[0][:450] * 2]
    for _ in range(25):
        start = pick.randrange(300)
        texts.append(bytes(pick.choices(b"xyz", k=pick.randrange(150))) + pick.choice(base)[start : start + pick.randrange(1100)])
    weights = np.array([pick.choice([1, 1, 2]) for _ in texts])
    seen = whole_counts(texts, weights, string)
    wanted = [seen[t[i : i + string]] if i + string <= len(t) else 0 for t in texts for i in range(len(t) + 1)]
    repeated, _, count = bwt.repeated_starts(texts, weights, string)
    assert count.tolist() == wanted
    assert repeated.tolist() == [w > 1 for w in wanted]


@pytest.mark.parametrize(("together", "string"), [(256, 400), (2, 400), (256, 200), (2, 200)])
def test_repeated_passages_match_brute_force(documents, monkeypatch, together, string):
    monkeypatch.setattr(repeats, "TOGETHER", together)
    pick = random.Random(4)
    passage = "".join(pick.choices("abcdeé ", k=700))
    rows = [(1, None), (2, ""), (3, "a" * 2000), (4, passage), (4, passage), (None, passage[:500])]
    for i in range(5, 60):
        before, after = ("".join(pick.choices("uvwxyz ", k=pick.randrange(900))) for _ in range(2))
        rows.append((i, before + passage[pick.randrange(200) :] * pick.choice([0, 1, 1, 2]) + after))
    bodies = [(t or "").encode() for _, t in rows]
    seen = whole_counts(bodies, [1] * len(bodies), string)
    wanted = []
    for (doc_id, text), body in zip(rows, bodies):
        gone = np.zeros(len(body) + 2, bool)
        for i in range(len(body) - string + 1):
            if seen[body[i : i + string]] > 1:
                gone[i + 1 : i + string + 1] = True
        left = bytes(b for b, g in zip(body, gone[1:]) if not g)
        wanted.append((doc_id, len(body), int(gone.sum()), int((gone[1:] > gone[:-1]).sum()), hashlib.sha256(left).hexdigest(), text if not gone.any() else left.decode("utf-8", "ignore")))
    docs = documents(rows)
    found = repeats.with_cuts(docs, string).select("_row.doc_id", "_cut.n_bytes", "_cut.n_removed", "_cut.n_spans", "_cut.kept_sha256", "_cut.text")
    assert Counter(map(tuple, found.collect())) == Counter(wanted)
    assert repeats.without_repeats(docs).columns == docs.columns


def test_short_repeats_stay_if_a_number_of_words_is_asked_for(documents):
    short, long = " ".join(["repeated"] * 3 + [f"w{i:06d}" for i in range(40)]), " ".join(f"x{i}" for i in range(90))
    docs = documents([(1, f"one {short}."), (2, f"two {short}!"), (3, f"three {long}."), (4, f"four {long}!")])
    kept = {r.doc_id: r.text for r in repeats.without_repeats(docs, 200, 51).collect()}
    assert kept == {1: f"one {short}.", 2: f"two {short}!", 3: "three.", 4: "four!"}
