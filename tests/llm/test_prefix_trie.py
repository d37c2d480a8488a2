"""The prefix tree equals one built node by node in plain Python."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from regweave.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, key string, depth int"


def brute_force(conversations):
    members = defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv)
    rows = set()
    for node, ids in members.items():
        below = [x for x in members if x[:len(node)] == node]
        leaves = [x for x in below if not any(y[:-1] == x for y in members if y)]
        saved = sum((len(members[x]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", x[-1][1])) for x in below if x)
        ends = ",".join(map(str, sorted(c for c in ids if len(conversations[c]) == len(node))))
        rows.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                  sum(len(x) == len(node) + 1 for x in below), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def _table(spark, conversations):
    rows = [(conv, i, role, text, "x", 1) for conv, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA)


# Made-up turns, few enough that many conversations begin alike.
TURNS = [("user", "a b  c"), ("user", ""), ("assistant", "a b  c"), ("", "one word"), ("assistant", "d\te")]


@pytest.mark.parametrize("shard_turns", [10**6, 40])
def test_tree_equals_brute_force(spark, shard_turns):
    chance = random.Random(3)
    conversations = {i: [chance.choice(TURNS) for _ in range(chance.randrange(6))] for i in range(150)}
    conversations |= {i: [TURNS[0], TURNS[2]] for i in range(200, 290)}  # many copies of one
    conversations |= {i: [TURNS[i % 2]] * 70 + [TURNS[3]] * (i % 3) for i in range(300, 304)}  # long ones
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    got = prefix_trie(_table(spark, conversations), ids, shard_turns).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == brute_force(conversations)


def test_odd_rows(spark):
    rows = [(5, None, "user", "first", "", 0), (5, 1, None, None, "", 0), (5, 1, None, None, "", 0), (None, 0, "user", "no conversation", "", 0)]
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert set(map(tuple, got)) == brute_force({5: [("user", "first"), ("", ""), ("", "")]})
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
