"""Nodes of conversation trees equal those counted one beginning at a time."""

import hashlib
import random

import pytest

from nightjar.llm.conversation_tries import conversation_trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, path string"


def counted(rows):
    """All nodes by looking at every beginning of every conversation."""
    members = {}
    for conv_id, turns, _ in rows:
        turns = tuple((role or "", text or "") for role, text in turns or [])
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append((conv_id, len(turns) == d))
    out = []
    for path, found in members.items():
        below = [p for p in members if p[: len(path)] == path]
        ends = ",".join(str(c) for c, ended in sorted(found) if ended)
        out.append((
            len(path), min(found)[0], min(members[path[:-1]])[0] if path else None, len(found), sum(len(p) == len(path) + 1 for p in below),
            sum(not any(q != p and q[: len(p)] == p for q in below) for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(ends.encode()).hexdigest() if ends else None,
        ))
    return out


@pytest.mark.parametrize("shard_rows", [1, 7, 5000])
def test_nodes_equal_counting(spark, shard_rows):
    # Turns are made up for the test.
    rng = random.Random(shard_rows)
    turn = lambda: (rng.choice(["user", "assistant", None, ""]), rng.choice(["hello", "héllo", "", None, "a", "b" * 50]))
    rows = [(3, None, "x"), (900, [], "x"), (12, [("user", "deep")] * 80, "x"), (13, [("user", "deep")] * 79 + [("user", "end")], "x")]
    common = [turn() for _ in range(3)]
    for i in rng.sample(range(1000, 5000), 250):
        rows.append((i, rng.choice([[], common, common[:2]]) + [turn() for _ in range(rng.randint(0, 3))], "x"))
    rows += [(i, common, "x") for i in range(100, 180)]
    nodes = conversation_trie(spark.createDataFrame([*rows, (None, common, "x")], SCHEMA).repartition(3), shard_rows)
    key = lambda row: tuple(map(str, row))
    assert sorted(map(tuple, nodes.collect()), key=key) == sorted(counted(rows), key=key)


def test_few_or_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    only = conversation_trie(spark.createDataFrame([(5, None, "x"), (4, [], "x")], SCHEMA)).collect()
    assert [tuple(r)[:7] for r in only] == [(0, 4, None, 2, 0, 1, 0)]
