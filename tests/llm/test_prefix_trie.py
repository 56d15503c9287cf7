"""The prefix tree of conversations against brute force; all chat turns are made up for the tests."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from kharcha.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_tree(rows):
    own = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            own[conv_id].append(((turn is not None, turn or 0), role or "", text or ""))
    own = {c: [t[1:] for t in sorted(turns)] for c, turns in own.items()}
    members, ends, children = defaultdict(set), defaultdict(list), defaultdict(list)
    for c in sorted(own):
        head = zlib.crc32(str(c).encode()) % 9
        turns = tuple(own.get(c - c % 5, [])[:head] + own[c][head:])
        ends[turns].append(str(c))
        for depth in range(len(turns) + 1):
            members[turns[:depth]].add(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows, leaves, saved = set(), {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        saved[node] = sum(saved[k] for k in children[node]) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(",".join(ends[node]).encode()).hexdigest()
        rows.add((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], digest))
    return rows


def made_up_turns():
    pick = random.Random(9)
    rows = [(None, 0, "user", "without a conversation", ""), (3, None, None, None, ""), (3, None, None, None, ""), (41, 7, "user", "late", "")]
    for c in pick.sample(range(400), 120):
        for turn in range(pick.choice([1, 2, 5, 12, 30])):
            rows.append((c, turn, pick.choice(["user", None]), pick.choice(["yes", "no", "é", ""]) if turn else "hello", ""))
    return rows + rows[10:14]


@pytest.mark.parametrize("together", [1024, 4])
def test_tree_matches_brute_force(spark, monkeypatch, together):
    monkeypatch.setattr(prefix_trie, "TOGETHER", together)
    monkeypatch.setattr(prefix_trie, "CHILD_SHARES", together)
    rows = made_up_turns()
    found = prefix_trie.conversation_tree(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_tree(rows), key=str)


def test_no_conversations_have_no_tree(spark):
    assert prefix_trie.conversation_tree(spark.createDataFrame([], SCHEMA)).count() == 0
