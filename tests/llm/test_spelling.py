"""Spelling variants against brute force, on words made up for the tests."""

import random
import re
import zlib
from collections import Counter

import pytest

from kharcha.llm import spelling


def plain_words(rows):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            code = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if code % 97 == 0:
                run = run[: code % len(run)] + run[code % len(run) + 1 :]
            counts[run] += 1
    return {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}


def is_near(a, b):
    """Whether one edit turns ``a`` into ``b``, by trying all."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(words):
    near = {a: [b for b in words if is_near(a, b)] for a in words}
    form = {}
    for a, others in near.items():
        best = min(others, key=lambda b: (-words[b], b), default=None)
        form[a] = best if best and words[best] >= 2 * words[a] else None
    rows = set()
    for a in words:
        root = a
        while form[root]:
            root = form[root]
        rows.add((a, form[a], root, words[a], len(near[a]), words.get(form[a])))
    return rows


def test_variants_match_brute_force(documents):
    pick = random.Random(5)
    words = ["straße", "Étoile", "banana", "bananas", "aaaaaa", "z" * 300, "ñandú", "short"]
    for _ in range(250):
        word = pick.choice(words)
        at = pick.randrange(len(word) + 1)
        words.append(word[:at] + pick.choice(["", "a", "b", "é"]) + word[at + pick.randrange(2) :])
    rows = [(1, None), (2, ""), (None, "banana banana, Banana!"), (7, "banana×banana 12"), (7, "banana×banana 12")]
    rows += [(i, " ".join(pick.choices(words, k=60))) for i in range(10, 60)]
    found = spelling.spelling_variants(documents(rows))
    wanted = plain_variants(plain_words(rows))
    assert any(root not in (word, form) for word, form, root, *_ in wanted)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(wanted, key=str)


@pytest.mark.parametrize("compared", [0, 40])
def test_crowded_chunks_are_cut_without_losing_a_pair(spark, compared):
    pick = random.Random(6)
    words = sorted({"prefix" + "".join(pick.choices("ab", k=pick.choice([5, 6, 7]))) for _ in range(150)})
    found = spelling.near_words(spark.createDataFrame([(w,) for w in words], "word string"), compared).collect()
    pairs = Counter(frozenset((r.word, r.other)) for r in found)
    assert pairs == Counter(frozenset((a, b)) for a in words for b in words if a < b and is_near(a, b))


def test_no_documents_have_no_words(documents):
    found = spelling.spelling_variants(documents([(1, None)]))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert found.count() == 0
