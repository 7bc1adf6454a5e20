"""Byte-level BPE encoding and decoding in batched merge rounds.

The texts of a block are split into pre-tokens, and each distinct pre-token is
encoded once.  The symbols of all of them lie in one flat array.  A round looks
up every neighbouring pair by binary search among the sorted pair keys, finds
each word's lowest merge rank, and applies that merge everywhere in the word.
Words without a merge leave the array, so it shrinks from round to round.

The tables come from a tokenizer file in the JSON format of the ``tokenizers``
library (a few megabytes whatever the corpus), read once by the calling
process and broadcast.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from encore.llm.text import blocks

# How byte-level tokenizers cut a text before merging: English contractions,
# then words, numbers and other marks with one leading space, then white space.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_NO_MERGE = np.int64(1 << 40)
LONG_WORD = 400  # a word of more bytes is merged by itself
_ENCODE_BYTES = 1 << 20


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairEncoder:
    """Encodes and decodes texts by the tables of one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        to_byte, vocab = byte_characters(), spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        tokens = {i: bytes(to_byte[c] for c in t) for t, i in vocab.items()}
        tokens |= {i: t.encode() for t, i in self.special.items()}
        self.size = max(tokens) + 1
        self.byte_ids = np.zeros(256, dtype=np.int64)
        for char, byte in to_byte.items():
            self.byte_ids[byte] = vocab[char]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        pieces = [tokens.get(i, b"") for i in range(self.size)]
        self.piece_bytes = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        self.piece_ends = np.cumsum([len(p) for p in pieces])

    def pre_tokens(self, text: str) -> list[str]:
        """Cut a text; special tokens written out in it stay whole."""
        find = regex.compile(PRE_TOKENS).findall
        if not any(s in text for s in self.special):
            return find(text)
        parts = re.split("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")", text)
        return [w for p in parts for w in ([p] if p in self.special else find(p))]

    def _pair_ranks(self, symbols: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Merge rank of each symbol with the next of its word."""
        ranks = np.full(len(symbols), _NO_MERGE)
        ranks[:-1] = np.where(word[:-1] == word[1:], self._ranks_of(symbols[:-1], symbols[1:]), _NO_MERGE)
        return ranks

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.ranks[at], _NO_MERGE)

    def _merge_long_word(self, symbols: np.ndarray) -> np.ndarray:
        """The tokens of one long word.  Pairs wait by rank, and only those next to a merge are looked up again."""
        n = len(symbols)
        ranks = self._pair_ranks(symbols, np.zeros(n, dtype=np.int64))
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        waiting: dict[int, list[int]] = {}
        for place in np.flatnonzero(ranks < _NO_MERGE).tolist():
            waiting.setdefault(int(ranks[place]), []).append(place)
        queue = list(waiting)
        heapq.heapify(queue)
        while queue:
            rank = heapq.heappop(queue)
            at = np.unique(waiting.pop(rank))
            at = at[ranks[at] == rank]
            if not len(at):
                continue
            at = _every_other(at, np.append(-1, after[at[:-1]]) == at)
            gone = after[at]
            symbols[at], symbols[gone], ranks[gone] = self.merged[rank], -1, _NO_MERGE
            after[at] = after[gone]
            before[after[at][after[at] < n]] = at[after[at] < n]
            left = np.unique(np.concatenate([at, before[at]]))
            left = left[left >= 0]
            right = after[left]
            last = right >= n
            found = self._ranks_of(symbols[left], symbols[np.where(last, 0, right)])
            ranks[left] = np.where(last, _NO_MERGE, found)
            for place, new in zip(left.tolist(), ranks[left].tolist()):
                if new < _NO_MERGE:
                    if new not in waiting:
                        waiting[new] = []
                        heapq.heappush(queue, new)
                    waiting[new].append(place)
        return symbols[symbols >= 0]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, one after another, and the number of each word's tokens."""
        raw = [b"" if w in self.special else w.encode() for w in words]
        fixed = [i for i, w in enumerate(words) if w in self.special]
        done = [(np.array(fixed, dtype=np.int64), np.array([self.special[words[i]] for i in fixed], dtype=np.int64))]
        for i, word in enumerate(raw):
            if len(word) > LONG_WORD:
                tokens = self._merge_long_word(self.byte_ids[np.frombuffer(word, dtype=np.uint8)])
                done.append((np.full(len(tokens), i), tokens))
                raw[i] = b""
        symbols = self.byte_ids[np.frombuffer(b"".join(raw), dtype=np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(r) for r in raw])
        while len(symbols):
            ranks = self._pair_ranks(symbols, word)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(word)))
            chosen = (ranks == best) & (best < _NO_MERGE)
            at = np.flatnonzero(chosen)
            at = _every_other(at, np.diff(at, prepend=-2) == 1)
            symbols[at] = self.merged[best[at]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[at + 1] = False
            finished = best == _NO_MERGE
            done.append((word[finished], symbols[finished]))
            keep &= ~finished
            symbols, word = symbols[keep], word[keep]
        owner, ids = (np.concatenate(x) for x in zip(*done))
        return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        cut = [self.pre_tokens(t) for t in texts]
        flat = np.array([w for words in cut for w in words], dtype=object)
        codes, distinct = pd.factorize(flat)
        ids, sizes = self.encode_words(list(distinct))
        tokens, ends = _gather(ids, np.cumsum(sizes), codes)
        per_text = np.concatenate([[0], ends])[np.cumsum([0] + [len(words) for words in cut])]
        return [tokens[a:b] for a, b in zip(per_text, per_text[1:])]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are not UTF-8 become U+FFFD."""
        return _gather(self.piece_bytes, self.piece_ends, ids)[0].tobytes().decode("utf-8", errors="replace")


def _every_other(at: np.ndarray, overlaps: np.ndarray) -> np.ndarray:
    """In a run of equal symbols, pairs overlap the one before: take every other one from the left."""
    place = np.arange(len(at))
    run = np.maximum.accumulate(np.where(overlaps, 0, place))
    return at[(place - run) % 2 == 0]


def _gather(flat: np.ndarray, ends: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the picked pieces of ``flat`` (piece ``i`` ends at ``ends[i]``); also their new ends."""
    starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    sizes = (ends - starts)[picks]
    new_ends = np.cumsum(sizes)
    return flat[np.repeat(starts[picks] - new_ends + sizes, sizes) + np.arange(new_ends[-1] if len(picks) else 0)], new_ends


def _replaced(df: DataFrame, old: str, new: str, kind: T.DataType) -> T.StructType:
    rest = [f for f in df.schema.fields if f.name != old]
    if new in [f.name for f in rest]:
        raise ValueError(f"the table already has a column {new!r}; name another output column")
    return T.StructType([*rest, T.StructField(new, kind)])


def encode_texts(docs: DataFrame, encoder: BytePairEncoder, text_col: str = "text",
                 ids_col: str = "token_ids", check_col: str | None = None) -> DataFrame:
    """Replace the text column by its token ids, as little-endian unsigned 32-bit integers.

    Whole texts are encoded; a null or empty text has no tokens.  Text that
    spells a special token becomes that token.  All other columns are kept.
    Read the ids with ``numpy.frombuffer(ids, "<u4")``.  With ``check_col``, every
    row's ids are decoded at once, and that column says whether they give its text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(encoder)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, _ in blocks(batches, text_col, _ENCODE_BYTES):
            texts = [t or "" for t in rows.column(text_col).to_pylist()]
            ids = shared.value.encode(texts)
            coded = pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary())
            out = rows.drop_columns([text_col]).append_column(ids_col, coded)
            if check_col:
                same = [shared.value.decode(i) == t for i, t in zip(ids, texts)]
                out = out.append_column(check_col, pa.array(same, pa.bool_()))
            yield out

    schema = _replaced(docs, text_col, ids_col, T.BinaryType())
    if check_col in schema.names:
        raise ValueError(f"the table already has a column {check_col!r}; name another output column")
    return docs.mapInArrow(encode, schema.add(check_col, T.BooleanType()) if check_col else schema)


def decode_tokens(encoded: DataFrame, encoder: BytePairEncoder, ids_col: str = "token_ids",
                  text_col: str = "text") -> DataFrame:
    """Add the text of each row's token ids (the reverse of :func:`encode_texts`); null ids are no tokens."""
    shared = encoded.sparkSession.sparkContext.broadcast(encoder)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                texts = [shared.value.decode(np.frombuffer(i or b"", "<u4")) for i in rows.column(ids_col).to_pylist()]
                yield rows.append_column(text_col, pa.array(texts, pa.string()))

    return encoded.mapInArrow(decode, _replaced(encoded, "", text_col, T.StringType()))
