"""Near-duplicate texts by SimHash, with pairs pruned by pivot distance tables.

A text's fingerprint has a bit set where more than half of its word-shingle
hashes have it.  Texts whose fingerprints differ in few bits are linked, and
linked texts form groups.

Only distinct fingerprints are compared.  Two that differ in at most ``bits``
bits agree on two of ``bits + 2`` equal blocks of the 64 bits, so fingerprints
are dealt into cells by every pair of blocks, and only cells with company are
searched.  There, a table holds each fingerprint's Hamming distances to fixed
reference fingerprints ("pivots").  By the triangle inequality two
fingerprints are at least as far apart as any of their table columns, so pairs
whose columns differ by more than ``bits`` are discarded and the few survivors
are compared exactly.

A cell returns a spanning forest of its links, not all of them: a group of
thousands of near copies costs as many edges as it has members.  A cell with
more than ``CELL_ROWS`` members is split into chunks, and each pair of chunks
is searched by a task of its own, so no task has to hold a whole cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.components import connected_components
from encore.llm.text import LOWER, SPACE, blocks, mix, runs
from encore.session import stable

HASH_SEED = 42
CELL_ROWS = 2048
PIVOTS = mix(np.arange(1, 17, dtype=np.uint64))
_PIECE = 1 << 16  # hashes turned into bits at once


def _spaced_words(data: np.ndarray, offsets: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased words, each followed by one space, with their places and rows."""
    inside = ~SPACE[data]
    starts, ends, first = runs(inside, offsets)
    sizes = ends - starts
    new_ends = np.cumsum(sizes + 1) - 1
    out = np.full(int(sizes.sum()) + len(sizes), 32, dtype=np.uint8)
    out[np.arange(int(sizes.sum())) + np.repeat(np.arange(len(sizes)), sizes)] = LOWER[data[inside]]
    return out.tobytes(), new_ends - sizes, new_ends, first


def _fingerprint(text: bytes, starts: np.ndarray, ends: np.ndarray) -> int:
    """Majority bits of the hashes of ``text[start:end]``; zero for no shingle."""
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, len(starts), _PIECE):
        spans = zip(starts[i:i + _PIECE].tolist(), ends[i:i + _PIECE].tolist())
        hashed = np.array([xxhash.xxh64_intdigest(text[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
        counts += np.unpackbits(hashed.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``id, fingerprint`` (64 bits in a long) of every row.

    Words are split at ASCII white space and A-Z lower-cased; repeated shingles
    count each time.  A text of fewer than ``shingle`` words is one shingle;
    one without words (or null) has fingerprint zero.
    """
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches, "text"):
            text, starts, ends, first = _spaced_words(data, offsets)
            found = np.zeros(rows.num_rows, dtype=np.uint64)
            for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                if b > a:
                    size = min(shingle, b - a)
                    found[i] = _fingerprint(text, starts[a:b - size + 1], ends[a + size - 1:b])
            yield pa.record_batch([rows.column("id"), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(compute, f"id {kind}, fingerprint bigint")


def _block_masks(bits: int) -> list[int]:
    """Masks of all pairs among ``bits + 2`` blocks, as signed longs."""
    edges = [round(64 * i / (bits + 2)) for i in range(bits + 3)]
    single = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    both = [a | b for a, b in combinations(single, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in both]


def _join_roots(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the trees of linked members; afterwards every member points at its root."""
    while True:
        a, b = parent[left], parent[right]
        apart = a != b
        if not apart.any():
            return
        left, right = left[apart], right[apart]
        np.minimum.at(parent, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]


def linked_in_cells(cell: np.ndarray, prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links within ``bits`` bits between members of the same cell.

    ``cell`` numbers each fingerprint's cell.  Members are ordered by cell and
    distance to the first pivot, so a scan stops where that column alone rules
    the pair out.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int16)
    order = np.lexsort((table[:, 0], cell))
    cell, prints, table = cell[order], prints[order], table[order]
    parent = np.arange(len(prints))
    open_rows, step = np.arange(len(prints) - 1), 1
    while len(open_rows):
        open_rows = open_rows[open_rows + step < len(prints)]
        ahead = open_rows + step
        near = (cell[open_rows] == cell[ahead]) & (table[ahead, 0] - table[open_rows, 0] <= bits)
        open_rows, ahead = open_rows[near], ahead[near]
        left, right = open_rows, ahead
        for pivot in range(1, len(PIVOTS)):
            keep = np.abs(table[left, pivot] - table[right, pivot]) <= bits
            left, right = left[keep], right[keep]
        linked = np.bitwise_count(prints[left] ^ prints[right]) <= bits
        _join_roots(parent, left[linked], right[linked])
        step += 1
    child = np.flatnonzero(parent != np.arange(len(parent)))
    return prints[child], prints[parent[child]]


def _search_cells(bits: int):
    """Search whole cells as they arrive; rows must be sorted by ``cell``."""
    def links(cell: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        a, b = linked_in_cells(cell, prints.view(np.uint64), bits)
        return pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, prints = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            if batch.num_rows:
                cell = np.concatenate([cell, batch.column("cell").to_numpy()])
                prints = np.concatenate([prints, batch.column("fingerprint").to_numpy()])
                done = int(np.searchsorted(cell, cell[-1]))  # the last cell may go on
                if done:
                    yield links(cell[:done], prints[:done])
                    cell, prints = cell[done:], prints[done:]
        if len(cell):
            yield links(cell, prints)

    return search


def fingerprint_links(prints: DataFrame, bits: int, cell_rows: int = CELL_ROWS) -> DataFrame:
    """``a, b``: links that connect all distinct fingerprints within ``bits`` bits of each other.

    ``prints`` has one column ``fingerprint`` without repeats.
    """
    masks = F.array(*[F.lit(m).cast("bigint") for m in _block_masks(bits)])
    dealt = (prints.select("fingerprint", F.posexplode(masks).alias("blocks", "mask"))
             .select("fingerprint", F.xxhash64("blocks", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("cell")))
    shared = dealt.groupBy("cell").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    chunks = F.ceil(F.col("members") / F.lit(cell_rows)).cast("int")
    mine = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int")
    spread = (dealt.join(shared, "cell").withColumn("chunks", chunks).withColumn("mine", mine)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
              .select("fingerprint", F.when(F.col("chunks") == 1, F.col("cell")).otherwise(
                  F.xxhash64("cell", F.least("mine", "other"), F.greatest("mine", "other"))).alias("cell")))
    return (spread.repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(_search_cells(bits), "a bigint, b bigint"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = 3, bits: int = 3) -> DataFrame:
    """``id_col, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id of the row's group: all rows reachable
    through fingerprints at most ``bits`` bits apart.  Rows with equal text
    always share a group, texts without words form one with each other, and
    repeated rows come back repeated.  A null id never names a group unless the
    group has no other id.  Other columns of ``docs`` play no part.
    """
    marked = stable(fingerprints(docs, id_col, text_col, shingle))
    classes = stable(marked.groupBy("fingerprint").agg(F.min("id").alias("least")))
    groups = connected_components(fingerprint_links(classes.select("fingerprint"), bits), "a", "b")
    placed = stable(classes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                    .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")))
    smallest = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    named = stable(placed.join(smallest, "component").select("fingerprint", "component_id"))
    return marked.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
