"""The conversation trie against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from trendlake.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, key string, depth string, id int, parent int, n_convs int"
OWN = ("own", "own", 1, 1, 1)


def built_by_hand(rows, convs):
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    whole = {c: tuple(t[2:] for t in sorted(turns[c])) for c in convs if c is not None}
    members = defaultdict(list)
    for c, beginning in whole.items():
        for depth in range(len(beginning) + 1):
            members[beginning[:depth]].append(c)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs_of in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs_of) - 1) * len(node[-1][1].encode()) if node else 0
    return Counter((min(convs_of), len(node), min(members[node[:-1]]) if node else None, len(convs_of), children[node], leaves[node], saved[node],
                    hashlib.sha256(",".join(str(c) for c in sorted(convs_of) if len(whole[c]) == len(node)).encode()).hexdigest())
                   for node, convs_of in members.items())


@pytest.fixture(scope="module")
def rows():
    """Made-up chats: shared beginnings, one long chat and its copy, repeated rows, nulls and a chat without id."""
    rng = random.Random(11)
    out = []
    for conv in range(150):
        out += [(conv, turn, rng.choice(["user", "assistant"]) if turn % 5 == 4 else "user", rng.choice(["hi", "é", ""]), *OWN) for turn in range(rng.randint(0, 7))]
    out += [(conv, turn, "user", f"word {turn % 7}", *OWN) for conv in (500, 501) for turn in range(400)]
    out += [(600, None, None, None, *OWN), (600, None, "a", "b", *OWN), (600, 1, "user", "x", *OWN), (600, 1, "user", "x", *OWN), (None, 1, "user", "x", *OWN)]
    rng.shuffle(out)
    return out


@pytest.mark.parametrize("block", [prefix_trie.BLOCK, 40])
def test_trie(spark, rows, block):
    convs = [*range(150), 500, 501, 600, 700, None, 3]
    found = prefix_trie.conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame([(c, 1) for c in convs], "conv_id long, depth int"), block)
    assert Counter(map(tuple, found.collect())) == built_by_hand(rows, set(convs))


def test_no_turns(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.conversation_trie(nothing, nothing).collect() == []
    found = prefix_trie.conversation_trie(nothing, spark.createDataFrame([(4,), (10,)], "conv_id long")).collect()
    assert [tuple(r) for r in found] == [(4, 0, None, 2, 0, 1, 0, hashlib.sha256(b"4,10").hexdigest())]
