"""The prefix trie against one built turn by turn, on conversations made up for the test."""

import hashlib
import random

import pytest

from encore.llm import turn_trie


def _trie(convs):
    """The expected rows, from lists of (role, text)."""
    members, out = {}, {}
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    for path, own in members.items():
        below = [p for p in members if p[:len(path)] == path]
        kids = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:len(p)] == p and len(q) > len(p) for q in below)]
        ends = ",".join(str(c) for c in sorted(own) if len(convs[c]) == len(path))
        out[min(own), len(path)] = (min(members[path[:-1]]) if path else None, len(own), len(kids), len(leaves),
                                    sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
                                    hashlib.sha256(ends.encode()).hexdigest())
    return out


def _conversations():
    rng = random.Random(2)
    convs = {c: [(rng.choice("ua"), rng.choice(["Hi", "Ho.", "é"])) for _ in range(rng.randrange(7))] for c in range(-3, 140)}
    convs |= {c: convs[7] for c in range(200, 260)}  # one conversation many times
    convs[300] = convs[7] + [("u", f"Turn {i % 5}") for i in range(90)]  # a long one, and one that leaves it late
    convs[301] = convs[300][:80] + [("a", "Else")] * 40
    return convs


@pytest.mark.parametrize("rows", [1 << 16, 64, 13])
def test_nodes_match_a_trie_built_turn_by_turn(spark, monkeypatch, rows):
    convs, table = _conversations(), []
    for conv, turns in convs.items():
        table += [(conv, i or None, r, t, "x") for i, (r, t) in enumerate(turns)]
    table += [(None, 1, "u", "Nobody's", "x")]
    random.Random(1).shuffle(table)
    turns = spark.createDataFrame(table, "conv_id long, turn int, role string, text string, depth string")
    names = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    original = turn_trie._shard_nodes

    def small_shards(batches):
        turn_trie.SHARD_ROWS = rows
        return original(batches)

    monkeypatch.setattr(turn_trie, "_shard_nodes", small_shards)
    nodes, ends = turn_trie.prefix_trie(turns, names)
    digests = {(r.conv, r.depth): r.ends_sha256 for r in turn_trie.end_digests(ends).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    found = [((r.conv, r.depth), (r.parent, r.n_convs, r.n_children, r.n_leaves, r.saved,
                                  digests.get((r.conv, r.depth), empty))) for r in nodes.collect()]
    assert len(found) == len(dict(found))
    assert dict(found) == _trie(convs)


def test_empty_tables_and_null_texts(spark):
    turns = spark.createDataFrame([(1, None, None, None), (2, 1, "", "")], "conv_id int, turn int, role string, text string")
    nodes, ends = turn_trie.prefix_trie(turns)
    assert sorted((r.conv, r.depth, r.n_convs, r.n_leaves, r.saved) for r in nodes.collect()) == [(1, 0, 2, 1, 0), (1, 1, 2, 1, 0)]
    assert [r.ends for r in ends.collect()] == [[1, 2]]
    nodes, ends = turn_trie.prefix_trie(turns.limit(0), turns.limit(0))
    assert nodes.count() == 0 and turn_trie.end_digests(ends).count() == 0
