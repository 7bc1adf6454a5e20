"""Greedy word-piece token counts by a linear longest-match automaton.

The vocabulary lies in a trie.  Where a word leaves the trie, a failure link
leads to the node that holds the rest of what was read once the longest pieces
are taken off, and the link carries how many pieces that took.  One walk over a
word's bytes therefore gives its number of pieces, and no piece is ever built.

All distinct words of a block walk at the same time, one byte per step.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.bpe import byte_characters
from encore.llm.text import blocks, hashes, words


def byte_level_pieces(path: str) -> list[bytes]:
    """The pieces of a byte-level tokenizer file; those that begin a word start with a space."""
    with open(path, encoding="utf-8") as file:
        vocab = json.load(file)["model"]["vocab"]
    to_byte = byte_characters()
    return [bytes(to_byte[c] for c in piece) for piece in vocab]


class PieceAutomaton:
    """Counts the longest-match pieces of words.  A word that no pieces can spell counts as one token."""

    def __init__(self, pieces: Iterable[bytes]):
        children, whole = [{}], [False]
        for piece in pieces:
            node = 0
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    whole.append(False)
                node = children[node][byte]
            whole[node] = node != 0
        fail, popped = [-1] * len(children), [0] * len(children)
        queue = deque([0])
        while queue:
            node = queue.popleft()
            for byte, child in children[node].items():
                queue.append(child)
                if whole[child]:
                    fail[child], popped[child] = 0, 1
                    continue
                count, back = popped[node], fail[node]
                while back >= 0 and byte not in children[back]:
                    count, back = count + popped[back], fail[back]
                if back >= 0:
                    fail[child], popped[child] = children[back][byte], count
        edges = sorted((node * 256 + byte, child) for node, c in enumerate(children) for byte, child in c.items())
        self.keys, self.targets = np.array(edges or [(-1, 0)], dtype=np.int64).T.copy()
        self.fail, self.popped = np.array(fail), np.array(popped)

    def _step(self, state: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """The next node of each state, or -1 where the trie has none."""
        wanted = state * 256 + byte
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.targets[at], -1)

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, prefix: bytes = b"") -> np.ndarray:
        """Pieces of each word ``prefix + data[start:end]``."""
        state, total = np.zeros(len(starts), dtype=np.int64), np.zeros(len(starts), dtype=np.int64)
        order = np.argsort(starts - ends, kind="stable")  # longest first: the active words are a prefix
        sizes = (ends - starts)[order]
        for place in range(-len(prefix), int(sizes[0]) if len(sizes) else 0):
            active = order[:np.searchsorted(-sizes, -place)] if place >= 0 else order
            active = active[state[active] >= 0]
            byte = data[starts[active] + place] if place >= 0 else np.full(len(active), prefix[place])
            while len(active):
                target = self._step(state[active], byte)
                lost = target < 0
                state[active[~lost]] = target[~lost]
                active, byte = active[lost], byte[lost]
                total[active] += self.popped[state[active]]
                state[active] = self.fail[state[active]]
                go_on = state[active] >= 0
                active, byte = active[go_on], byte[go_on]
        left = np.flatnonzero(state > 0)
        while len(left):
            total[left] += self.popped[state[left]]
            state[left] = self.fail[state[left]]
            left = left[state[left] > 0]
        return np.where(state < 0, 1, total)


def token_counts(docs: DataFrame, automaton: PieceAutomaton, id_col: str = "doc_id", text_col: str = "text",
                 prefix: bytes = b" ") -> DataFrame:
    """``id_col, n_words, n_tokens`` of every row, over its whole text.

    Words are cut at ASCII white space, and each is matched with ``prefix`` in
    front.  Null, empty and blank texts have no words and no tokens; repeated
    rows come back repeated; other columns play no part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches, "text"):
            starts, ends, first = words(data, offsets)
            _, sample, which = np.unique(hashes(data, starts, ends), return_index=True, return_inverse=True)
            pieces = shared.value.count(data, starts[sample], ends[sample], prefix)[which]
            total = np.concatenate([[0], np.cumsum(pieces)]).astype(np.int64)
            yield pa.record_batch([rows.column("id"), pa.array(np.diff(first)), pa.array(np.diff(total[first]))],
                                  ["id", "n_words", "n_tokens"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(count, f"id {kind}, n_words bigint, n_tokens bigint").withColumnRenamed("id", id_col)
