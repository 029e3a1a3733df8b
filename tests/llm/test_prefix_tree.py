"""The tree of shared conversation beginnings, against brute force."""

from hashlib import sha256

import numpy as np

from shelfline.llm import prefix_tree
from shelfline.llm.prefix_tree import NODE_COLUMNS

SCHEMA = "conv_id long, turns array<struct<role string, text string>>, depth string"


def plain_tree(conversations):
    members = {}
    for conv_id, turns in conversations:
        path = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append((conv_id, len(path)))
    nodes = []
    for path, own in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(map(str, sorted(i for i, depth in own if depth == len(path))))
        leaves = sum(not any(q[:len(p)] == p and len(q) > len(p) for q in below) for p in below)
        parent = min(i for i, _ in members[path[:-1]]) if path else None
        nodes.append((min(i for i, _ in own), len(path), parent, len(own), len(children), leaves, saved,
                      sha256(ends.encode()).hexdigest()))
    return nodes


def order(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def made_up_conversations(rng, n):
    """Short turns from few words, so that many conversations begin alike or are equal."""
    turns = [("user", "hé"), ("assistant", "ok"), ("user", ""), ("user", None), (None, "ok"), ("use", "rhé")]
    return [(i * 7 % n, [turns[min(k, 5)] for k in rng.geometric(0.5, rng.integers(0, 6)) - 1]) for i in range(n)]


def check(spark, conversations):
    got = prefix_tree.prefix_tree(spark.createDataFrame([(*c, "") for c in conversations], SCHEMA))
    assert got.columns == list(NODE_COLUMNS)
    assert order(tuple(r) for r in got.collect()) == order(plain_tree([c for c in conversations if c[0] is not None]))


def test_tree_matches_brute_force_for_any_shards(spark, monkeypatch):
    conversations = made_up_conversations(np.random.default_rng(4), 300)
    conversations += [(1000, None), (5, [("user", "hé")]), (None, [("user", "lost")]), (2000, [("user", "a")] * 50)]
    for shard_turns in (4096, 40, 3):
        monkeypatch.setattr(prefix_tree, "SHARD_TURNS", shard_turns)
        check(spark, conversations)


def test_splitters_shorter_than_what_conversations_share(spark, monkeypatch):
    monkeypatch.setattr(prefix_tree, "SHARD_TURNS", 5)
    monkeypatch.setattr(prefix_tree, "SPLITTER_TURNS", 2)
    shared = [("user", "one"), ("assistant", "two"), ("user", "three")]
    check(spark, [(i, [*shared, ("assistant", str(i % 7))]) for i in range(60)])


def test_no_conversations(spark):
    assert prefix_tree.prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_turns_in_order(spark):
    rows = spark.createDataFrame([(1, 2, "user", "c"), (1, None, None, "a"), (1, 2, "user", "b"), (1, 0, "user", None),
                                  (None, 0, "user", "x")], "conv_id long, turn long, role string, text string")
    got = prefix_tree.conversation_turns(rows).collect()
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in got] == \
        [(1, [("", "a"), ("user", ""), ("user", "b"), ("user", "c")])]
