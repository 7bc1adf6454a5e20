"""SentencePiece BPE encoding and decoding with a table of distinct marked words.

SentencePiece writes every space as a marker and puts one more before the text.
When no piece of a model runs across a marker that follows another character,
a text can be cut before every run of markers, and each cut segmented alone.
So every worker keeps a table of the marked words it has met: a new word is
segmented once, and a text's ids are put together from the table by position.

New words are segmented together.  Their symbols lie in one flat array, and in
every round each word merges its best pair: the highest score, and of equal
scores the leftmost.  Very long words use a queue of pairs instead.
"""

from __future__ import annotations

import codecs
import heapq
import re
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from encore.llm.text import blocks

MARK = "▁"
TABLE_WORDS = 400_000  # a worker's table is emptied beyond this many words
LONG_WORD = 200  # a word of more characters gets a queue of its own (at most 255)

_WORDS = re.compile(" +[^ ]*").findall
_NO_LEVEL = np.int64(1 << 40)

# A byte that is no text becomes one U+FFFD, as in the library.
codecs.register_error("piece_bytes", lambda e: ("�" * (e.end - e.start), e.end))


class PieceModel:
    """The tables of one SentencePiece BPE model; ``ValueError`` if it cannot be used this way."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(self.size)]
        plain = [i for i in range(self.size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.byte_ids = np.array([i for i in range(self.size) if model.is_byte(i)], dtype=np.int32)
        if len(self.byte_ids) != 256:
            raise ValueError("the model has no pieces for single bytes")
        if any(MARK in names[i].lstrip(MARK) for i in plain):
            raise ValueError("pieces of the model run across markers")
        # Symbols are piece ids; a character without a piece is its code point after them.
        self.symbol_of = np.arange(self.size, self.size + 0x110000, dtype=np.int64)
        self.symbol_of[[ord(names[i]) for i in plain if len(names[i]) == 1]] = [i for i in plain if len(names[i]) == 1]
        ids = {names[i]: i for i in plain}
        symbol = lambda s: ids.get(s, self.size + ord(s) if len(s) == 1 else None)
        levels = {s: n for n, s in enumerate(sorted({model.get_score(i) for i in plain}, reverse=True))}
        pairs = {}
        for i in plain:
            for cut in range(1, len(names[i])):
                a, b = symbol(names[i][:cut]), symbol(names[i][cut:])
                if a is not None and b is not None:
                    pairs[self._key(a, b)] = (levels[model.get_score(i)], i)
        self.keys = np.array(sorted(pairs), dtype=np.int64)
        self.levels = np.array([pairs[k][0] for k in self.keys.tolist()], dtype=np.int64)
        self.merged = np.array([pairs[k][1] for k in self.keys.tolist()], dtype=np.int64)
        pieces = [b"" if model.is_control(i) else names[i].replace(MARK, " ").encode() for i in range(self.size)]
        for value, i in enumerate(self.byte_ids.tolist()):
            pieces[i] = bytes([value])
        pieces[model.unk_id()] = " ⁇ ".encode()
        self.piece_bytes = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        self.piece_ends = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])
        self.marked = np.array([n.startswith(MARK) for n in names])
        self.silent = np.array([model.is_control(i) for i in range(self.size)])
        self.words = WordTable(self)
        probe = "  ﬁ É é 　Ａ\n\tx  "
        if self.segment(_WORDS(" " + probe))[0].tolist() != model.encode(probe):
            raise ValueError("the model changes texts before it segments them")

    def _key(self, a, b):
        return a * (self.size + 0x110000) + b

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Where each pair of symbols stands in the merge table, or -1."""
        key = self._key(left, right)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, at, -1)

    def segment(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of marked words (with spaces as markers), one after another, and the end of each word's."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        long = np.flatnonzero(sizes > LONG_WORD).tolist()
        if long:
            alone = {i: self._segment_alone(self._symbols(words[i])) for i in long}
            words = ["" if i in alone else w for i, w in enumerate(words)]
            sizes[long] = 0
        owner, found = self._segment_together("".join(words), np.repeat(np.arange(len(words)), sizes))
        if long:
            owner = np.concatenate([owner, *[np.full(len(x), i) for i, x in alone.items()]])
            found = np.concatenate([found, *alone.values()])
        found = found[np.argsort(owner, kind="stable")]
        ends = np.cumsum(np.bincount(owner, minlength=len(words)))
        rest = np.flatnonzero(found >= self.size)
        if len(rest):  # characters without a piece become their bytes
            raw = [chr(c).encode("utf-8", "surrogatepass") for c in (found[rest] - self.size).tolist()]
            sizes = np.ones(len(found), dtype=np.int64)
            sizes[rest] = list(map(len, raw))
            ends = np.concatenate([[0], np.cumsum(sizes)])[ends]
            missing = np.repeat(found >= self.size, sizes)
            found = np.repeat(found, sizes)
            found[missing] = self.byte_ids[np.frombuffer(b"".join(raw), dtype=np.uint8)]
        return found.astype(np.int32), ends

    def _symbols(self, text: str) -> np.ndarray:
        points = np.frombuffer(text.replace(" ", MARK).encode("utf-32-le", "surrogatepass"), dtype="<u4")
        return self.symbol_of[points]

    def _segment_together(self, text: str, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols that the words of ``text`` end as, each with its word; ``word`` numbers the characters' words."""
        symbols = self._symbols(text)
        pair = np.full(len(symbols), -1)
        pair[:-1] = np.where(word[:-1] == word[1:], self._pairs(symbols[:-1], symbols[1:]), -1)
        done = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lengths = np.diff(starts, append=len(word))
            # The lowest level of each word and its first place there, in one number.
            level = np.where(pair >= 0, self.levels[pair], _NO_LEVEL)
            best = np.minimum.reduceat((level << 8) + np.arange(len(word)) - np.repeat(starts, lengths), starts)
            merges = best < _NO_LEVEL << 8
            at = starts[merges] + (best[merges] & 255)
            symbols[at] = self.merged[pair[at]]
            keep = np.repeat(merges, lengths)
            done.append((word[~keep], symbols[~keep]))
            keep[at + 1] = False
            new = (np.cumsum(keep) - 1)[at]
            symbols, word, pair = symbols[keep], word[keep], pair[keep]
            last = len(symbols) - 1
            for left in (new, new[new > 0] - 1):
                right = np.minimum(left + 1, last)
                same = (word[left] == word[right]) & (left < right)
                pair[left] = np.where(same, self._pairs(symbols[left], symbols[right]), -1)
        owner, found = (np.concatenate(x) for x in zip(*done))
        return owner, found

    def _segment_alone(self, symbols: np.ndarray) -> np.ndarray:
        """The same for one word of any length: a queue of pairs over a linked list of symbols."""
        found = self._pairs(symbols[:-1], symbols[1:])
        at = np.flatnonzero(found >= 0)
        queue = list(zip(self.levels[found[at]].tolist(), at.tolist(), found[at].tolist()))
        heapq.heapify(queue)
        symbols, n = symbols.tolist(), len(symbols)
        after, before, pair = list(range(1, n + 1)), list(range(-1, n - 1)), [*found.tolist(), -1]
        table: dict[tuple[int, int], int] = {}
        while queue:
            _, place, which = heapq.heappop(queue)
            if pair[place] != which:
                continue
            gone = after[place]
            symbols[place], symbols[gone], pair[gone] = int(self.merged[which]), -1, -2
            after[place] = after[gone]
            if after[gone] < n:
                before[after[gone]] = place
            for left in (place, before[place]):
                if left < 0:
                    continue
                pair[left] = -1
                if after[left] < n:
                    two = symbols[left], symbols[after[left]]
                    if two not in table:
                        table[two] = int(self._pairs(*map(np.array, two)))
                    pair[left] = table[two]
                    if pair[left] >= 0:
                        heapq.heappush(queue, (int(self.levels[pair[left]]), left, pair[left]))
        return np.array([s for s in symbols if s >= 0], dtype=np.int64)

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The texts of ids that lie one text after another, each without the marker put before it."""
        raw, at = _gather(self.piece_bytes, self.piece_ends, ids)
        raw, texts, start = raw.tobytes(), [], 0
        for end in ends.tolist():
            spoken = next((i for i in ids[start:end] if not self.silent[i]), None)
            text = raw[at[start]:at[end]].decode("utf-8", "piece_bytes")
            texts.append(text[1:] if spoken is not None and self.marked[spoken] else text)
            start = end
        return texts


class _Codes(dict):
    """Numbers the words it is asked for, in the order of their first appearance."""

    def __missing__(self, word: str) -> int:
        self[word] = code = len(self)
        return code


class WordTable:
    """The ids of every marked word met so far, by a code for each word (kept without its first marker)."""

    def __init__(self, model: PieceModel, most: int = TABLE_WORDS):
        self.model, self.most = model, most
        self._clear()

    def _clear(self) -> None:
        self.codes = _Codes()
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    @staticmethod
    def _cut(text: str) -> list[str]:
        text = text.replace(MARK, " ")
        if "  " in text or text[:1] == " ":
            return [w[1:] for w in _WORDS(" " + text)]
        return text.split(" ") if text else []

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and the end of each text's."""
        words = list(map(self._cut, texts))
        if len(self.codes) > self.most:
            self._clear()
        known, count = len(self.codes), sum(map(len, words))
        codes = np.fromiter(map(self.codes.__getitem__, chain.from_iterable(words)), np.int64, count)
        if len(self.codes) > known:
            ids, ends = self.model.segment([" " + w for w in islice(self.codes, known, None)])
            self.ends = np.concatenate([self.ends, len(self.ids) + ends])
            self.ids = np.concatenate([self.ids, ids])
        ids, ends = _gather(self.ids, self.ends, codes)
        return ids, ends[np.cumsum([len(own) for own in words], dtype=np.int64)]


def _gather(flat: np.ndarray, ends: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The picked pieces of ``flat``, one after another (piece ``i`` lies between ``ends[i]`` and the next); and their new ends from 0."""
    starts = ends[picks]
    sizes = ends[picks + 1] - starts
    new = np.concatenate([[0], np.cumsum(sizes)])
    return flat[np.repeat(starts - new[:-1], sizes) + np.arange(new[-1])], new


def _with(df: DataFrame, gone: str, name: str, kind: T.DataType) -> T.StructType:
    rest = [f for f in df.schema.fields if f.name != gone]
    if name in [f.name for f in rest]:
        raise ValueError(f"the table already has a column {name!r}; name another output column")
    return T.StructType([*rest, T.StructField(name, kind)])


def encode_pieces(docs: DataFrame, model: PieceModel, text_col: str = "text", ids_col: str = "piece_ids") -> DataFrame:
    """Replace the text column by the ids of the text's pieces (an integer array).

    Whole texts are encoded, without begin or end ids; a null or empty text has
    none.  Other columns are kept; one named like ``ids_col`` raises an error.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value.words  # stays with the worker process, so its next task finds the words again
        for rows, _, _ in blocks(batches, text_col):
            ids, ends = table.encode([t or "" for t in rows.column(text_col).to_pylist()])
            offsets = np.concatenate([[0], ends]).astype(np.int32)
            coded = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids, pa.int32()))
            yield rows.drop_columns([text_col]).append_column(ids_col, coded)

    return docs.mapInArrow(encode, _with(docs, text_col, ids_col, T.ArrayType(T.IntegerType())))


def decode_pieces(coded: DataFrame, model: PieceModel, ids_col: str = "piece_ids", text_col: str = "text") -> DataFrame:
    """Add the text of each row's ids (the reverse of :func:`encode_pieces`); null ids give an empty text."""
    shared = coded.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                ids = rows.column(ids_col)
                flat = ids.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                texts = shared.value.decode(flat, ends)
                yield rows.append_column(text_col, pa.array(texts, pa.string()))

    return coded.mapInArrow(decode, _with(coded, "", text_col, T.StringType()))
