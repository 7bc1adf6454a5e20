"""Prefix trie of conversations from vertical bitmaps.

Conversations that begin with the same turns share a path from the root.  Turns
are dealt by ranges of conversation ids, sorted, and cut into shards of bounded
size.  In a shard, every (position, turn) that occurs more than once has a bitset
of the conversations that hold it.  Walking down from the root, a node's bitset is
intersected with those of its next turns: each result is a child, its bits are
counted, and conversations without a next turn end at the node.  Below a node with
one conversation there is nothing to intersect; the rest of it is a plain chain.

Shards name their nodes by a 128-bit digest of the path, so nodes that several
shards found are put together by an aggregation.  What a node needs to know about
all below it (leaves, saved characters) is summed along chains of nodes whose
smallest conversation is the same, and handed from chain to chain towards the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.text import mix
from encore.session import stable

SHARD_ROWS = 1 << 16

_NODES = pa.schema([*[(c, pa.int64()) for c in ("p1", "p2", "up1", "up2", "depth", "conv", "n_convs", "chars")],
                    ("ends", pa.list_(pa.int64()))])
_NODE_COLUMNS = ", ".join(f"{f.name} {'array<bigint>' if f.name == 'ends' else 'bigint'}" for f in _NODES)
_DEPTH_STEP = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)


def _bits(members: np.ndarray, width: int) -> int:
    held = np.zeros(width, dtype=bool)
    held[members] = True
    return int.from_bytes(np.packbits(held, bitorder="little").tobytes(), "little")


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


class _Shard:
    """Some conversations in order of their ids.

    ``turns`` has two hashes for each turn and ``chars`` its length; a row with
    length -1 only names a conversation.  ``before`` is the depth and path that the
    first conversation has reached in earlier shards, if it is too long for one, and
    ``goes_on`` tells that the last one continues in the next.
    """

    def __init__(self, conv: np.ndarray, turns: np.ndarray, chars: np.ndarray, before: tuple | None, goes_on: bool):
        first = np.flatnonzero(np.concatenate([[True], conv[1:] != conv[:-1]]))
        real = chars >= 0
        self.ids, self.before, self.goes_on = conv[first], before, goes_on
        self.owner = np.repeat(np.arange(len(first)), np.diff(first, append=len(conv)))[real]
        self.lengths = np.bincount(self.owner, minlength=len(first))
        self.starts = np.cumsum(self.lengths) - self.lengths
        depth = np.arange(len(self.owner)) - self.starts[self.owner] + 1
        if before:
            depth[:self.lengths[0]] += before[0]
        marks = mix(turns[real] + depth[:, None].astype(np.uint64) * _DEPTH_STEP)
        # The digest of a path is the exclusive or of its turns' marks.
        running = np.bitwise_xor.accumulate(np.vstack([np.zeros((1, 2), np.uint64), marks]), axis=0)
        offset = running[self.starts]
        if before:
            offset[0] ^= before[1]
        # One more row stands for the root.
        self.depth, self.chars = np.append(depth, 0), np.append(chars[real], 0)
        self.marks = np.vstack([marks, np.zeros((1, 2), np.uint64)])
        self.paths = np.vstack([running[1:] ^ offset[self.owner], np.zeros((1, 2), np.uint64)])

    def reached(self) -> tuple[int, np.ndarray]:
        """Depth and path of the last turn."""
        return int(self.depth[-2]), self.paths[-2]

    def _postings(self) -> dict[int, int]:
        """The conversations that hold a turn at its position, for the rows of turns that several hold."""
        marks = self.marks[:-1]
        order = np.lexsort((marks[:, 1], marks[:, 0]))
        borders = np.flatnonzero((marks[order][1:] != marks[order][:-1]).any(axis=1)) + 1
        borders = np.concatenate([[0], borders, [len(order)]])
        out: dict[int, int] = {}
        for i in np.flatnonzero(np.diff(borders) > 1).tolist():
            rows = order[borders[i]:borders[i + 1]]
            out.update(dict.fromkeys(rows.tolist(), _bits(self.owner[rows], len(self.ids))))
        return out

    def nodes(self) -> pa.RecordBatch:
        """The shard's part of the trie: its nodes with the conversations counted and ending there."""
        postings, starts, width = self._postings(), self.starts.tolist(), len(self.ids)
        ended = {n: _bits(np.flatnonzero(self.lengths == n), width) for n in np.unique(self.lengths).tolist()}
        everyone = (1 << width) - 1
        shared, alone, todo = [], [], []
        if self.before:
            everyone ^= 1
            alone.append((0, 0))
        if everyone:
            todo.append((everyone, 0))
        while todo:
            members, depth = todo.pop()
            done = members & ended.get(depth, 0)
            shared.append((_lowest(members), depth, members.bit_count(), self._members(done)))
            rest = members ^ done
            while rest:
                one = _lowest(rest)
                child = rest & postings.get(starts[one] + depth, 1 << one)
                rest ^= child
                if child & (child - 1):
                    todo.append((child, depth + 1))
                else:
                    alone.append((one, depth))
        return self._table(shared, alone)

    def _members(self, bits: int) -> np.ndarray:
        if not bits:
            return np.zeros(0, np.int64)
        raw = np.frombuffer(bits.to_bytes(-(-len(self.ids) // 8), "little"), dtype=np.uint8)
        return self.ids[np.flatnonzero(np.unpackbits(raw, bitorder="little", count=len(self.ids)))]

    def _table(self, shared: list[tuple], alone: list[tuple]) -> pa.RecordBatch:
        """Nodes of several conversations, then the chains of single ones after the depth they have in common."""
        one, depth, count = (np.array([x[i] for x in shared], dtype=np.int64) for i in range(3))
        chain, after = (np.array([x[i] for x in alone], dtype=np.int64) for i in range(2))
        sizes = self.lengths[chain] - after
        rows = np.repeat(self.starts[chain] + after - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        last = np.isin(rows, (self.starts + self.lengths - 1)[chain])
        if self.goes_on:
            last &= rows != len(self.owner) - 1
        rows = np.concatenate([np.where(depth > 0, self.starts[one] + depth - 1, len(self.owner)), rows])
        conv = self.ids[np.concatenate([one, np.repeat(chain, sizes)])]
        above = self.paths[rows] ^ self.marks[rows]
        columns = [*self.paths[rows].T.copy().view(np.int64), *above.T.copy().view(np.int64), self.depth[rows], conv,
                   np.concatenate([count, np.ones(len(last), np.int64)]), self.chars[rows]]
        offsets = np.cumsum(np.concatenate([[0], [len(x[3]) for x in shared], last])).astype(np.int32)
        ends = np.concatenate([*[x[3] for x in shared], conv[len(one):][last]])
        return pa.record_batch([*map(pa.array, columns), pa.ListArray.from_arrays(pa.array(offsets), pa.array(ends))], schema=_NODES)


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted rows into shards, between conversations where that is possible."""
    held, before = [np.zeros((0, 4), np.int64)], None

    def shard(rows: np.ndarray, goes_on: bool) -> _Shard:
        return _Shard(rows[:, 0], rows[:, 1:3].astype(np.uint64), rows[:, 3], before, goes_on)

    for batch in batches:
        held.append(np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1))
        if sum(map(len, held)) <= SHARD_ROWS:
            continue
        rows = np.concatenate(held)
        while len(rows) > SHARD_ROWS:
            cut = int(np.searchsorted(rows[:SHARD_ROWS + 1, 0], rows[SHARD_ROWS, 0]))
            part = shard(rows[:cut or SHARD_ROWS], goes_on=not cut)
            yield part.nodes()
            before = None if cut else part.reached()
            rows = rows[cut or SHARD_ROWS:]
        held = [rows]
    rows = np.concatenate(held)
    if len(rows):
        yield shard(rows, goes_on=False).nodes()


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """Add ``n_children``, ``n_leaves`` and ``saved`` to nodes that are named by their smallest conversation and depth.

    Nodes with the same smallest conversation form a chain downwards.  Each chain
    hangs on a node of another one; its sums go there, and from there on with that
    chain's own, until the root's chain has received all.
    """
    zero, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    key, up = ["conv", "depth"], [F.col("parent").alias("conv"), (F.col("depth") - 1).alias("depth")]
    children = nodes.where("parent IS NOT NULL").groupBy(*up).agg(F.count(one).alias("n_children"))
    nodes = stable(nodes.join(children, key, "left").withColumn("n_children", F.coalesce("n_children", zero))
                   .withColumn("saved", (F.col("n_convs") - 1) * F.col("chars"))
                   .withColumn("n_leaves", (F.col("n_children") == 0).cast("bigint")))
    sums = [F.sum(c).alias(c) for c in ("saved", "n_leaves")]
    tops = stable(nodes.where("parent IS NULL OR parent <> conv").select("conv", "parent", "depth"))
    chains, received = nodes.groupBy("conv").agg(*sums), []
    while True:
        handed = stable(chains.join(tops, "conv").where("parent IS NOT NULL").groupBy(*up).agg(*sums))
        if handed.isEmpty():
            break
        received.append(handed)
        chains = handed.groupBy("conv").agg(*sums)
    parts = nodes.select(*key, "saved", "n_leaves")
    for handed in received:
        parts = parts.unionByName(handed)
    below = Window.partitionBy("conv").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    totals = parts.groupBy(*key).agg(*sums).select(*key, *[F.sum(c).over(below).alias(c) for c in ("saved", "n_leaves")])
    return nodes.drop("saved", "n_leaves").join(totals, key)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id",
                turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """All distinct beginnings of conversations, as a table of nodes and a table of the conversations ending there.

    A node is named by ``conv`` (the smallest id of its conversations) and ``depth``
    (its number of turns; 0 is the root).  It has ``parent`` (the parent's ``conv``,
    null for the root), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes from it
    down) and ``saved`` (characters that need not be stored again, from it down).  The
    second table has ``conv, depth, first, ends``: lists of ascending ids, which follow
    each other by ``first``.

    Turns are ordered by ``turn_col``, nulls first, and of equal ones by a hash.  Null
    roles and texts are empty.  ``conversations`` may name further conversations, which
    have no turns and end at the root.  Ids are integers; rows without one take no
    part, nor do other columns.  Without conversations both tables are empty.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in (role_col, text_col))
    hashed = [F.xxhash64(F.lit(seed), role, text).alias(f"h{seed}") for seed in (1, 2)]
    rows = turns.select(F.col(conv_col).cast("bigint").alias("conv"), F.col(turn_col).alias("turn"), *hashed,
                        F.length(text).cast("bigint").alias("chars"))
    if conversations is not None:
        named = conversations.select(F.col(conv_col).cast("bigint").alias("conv")).distinct()
        rows = rows.unionByName(named.select("conv", *[F.lit(v).cast(t).alias(c) for (c, t), v in
                                                       zip(rows.dtypes[1:], (None, 0, 0, -1))]))
    dealt = (rows.where("conv IS NOT NULL").repartitionByRange("conv")
             .sortWithinPartitions("conv", F.col("chars") >= 0, F.asc_nulls_first("turn"), "h1", "h2"))
    local = stable(dealt.select("conv", "h1", "h2", "chars").mapInArrow(_shard_nodes, _NODE_COLUMNS))
    path = ["p1", "p2"]
    merged = local.groupBy(path).agg(F.min("conv").alias("conv"), F.sum("n_convs").alias("n_convs"),
                                     *[F.first(c).alias(c) for c in ("depth", "chars", "up1", "up2")])
    merged = stable(merged)
    parents = merged.select(F.col("p1").alias("up1"), F.col("p2").alias("up2"), F.col("conv").alias("parent"))
    root = merged.where("depth = 0").withColumn("parent", F.lit(None).cast("bigint"))
    nodes = merged.where("depth > 0").join(parents, ["up1", "up2"]).unionByName(root)
    ends = (local.where(F.size("ends") > 0).select(*path, F.col("ends")[0].alias("first"), "ends")
            .join(merged.select(*path, "conv", "depth"), path).select("conv", "depth", "first", "ends"))
    summed = _subtree_sums(nodes.select("conv", "depth", "parent", "n_convs", "chars"))
    return summed.select("conv", "depth", "parent", "n_convs", "n_children", "n_leaves", "saved"), ends


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, digest = None, None
    names = ["conv", "depth", "ends_sha256"]
    done: list[tuple] = []
    for rows in batches:
        for conv, depth, ends in zip(*(rows.column(c).to_pylist() for c in ("conv", "depth", "ends"))):
            text = ",".join(map(str, ends)).encode()
            if now == (conv, depth):
                digest.update(b"," + text)
                continue
            done += [(*now, digest.hexdigest())] if now else []
            now, digest = (conv, depth), hashlib.sha256(text)
        yield pa.record_batch([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string()))], names)
        done.clear()
    if now:
        yield pa.record_batch([[now[0]], [now[1]], [digest.hexdigest()]], names)


def end_digests(ends: DataFrame) -> DataFrame:
    """``conv, depth, ends_sha256``: SHA-256 of each node's ending conversations, ascending and joined by commas.

    The lists of a node are read one after another, so none is put together whole.
    """
    return (ends.repartition("conv", "depth").sortWithinPartitions("conv", "depth", "first")
            .mapInArrow(_digest_lists, "conv bigint, depth bigint, ends_sha256 string"))
