"""Personal data in texts: exact patterns, extended by a skip-chain random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  Tokens
that look alike but miss the pattern (a phone number without its prefix, an
address with a typing slip) are judged by a conditional random field over the
document's tokens with digits or an at sign.  Neighbouring tokens are linked in
a chain.  Skip links join each token to the previous one with the same or a
similar form, however far away, so a label found once reaches its repetitions.
A text without any pattern match is judged by the looks of its tokens and their links.
Loopy message passing settles all labels; pattern matches are fixed evidence.

All documents of a block form one graph, and messages move along all of its
links at once.  A token has at most six links, so work grows with the text even
where one number is repeated thousands of times.

The weights are learned from the pattern matches of a bounded sample.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.text import blocks, sample_share

KINDS = ("email", "ip", "card", "phone")
SAMPLE_TEXTS = 4000
SAMPLE_CHARS = 60_000_000  # of the texts learned from
ROUNDS = 20

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_GROUPED = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"\S+")
_OUTER = "\"'.,;:!?()[]{}<>*#$%&"

Span = tuple[int, int, int]  # start, end, kind


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        width = 64
        while True:  # widen the look back only as far as the name goes
            head = text[max(done, at - width):at]
            name = len(head) - len(head.rstrip(_LOCAL))
            if name < len(head) or len(head) < width:
                break
            width *= 4
        domain = _DOMAIN.match(text, at + 1) if name else None
        done = domain.end() if domain else at + 1
        if domain:
            yield at - name, done, 0
        at = text.find("@", done)


def _addresses(text: str) -> Iterator[Span]:
    for run in _DOTTED.finditer(text):
        start, parts = run.start(), run[0].split(".")
        for i in range(0, len(parts) - 3, 4):
            four = parts[i:i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in four):
                yield start, end, 1
            start = end + 1


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Exact matches by start, then kind.  Matches of one kind do not overlap."""
    found = list(_emails(text)) + list(_addresses(text))
    for match in _GROUPED.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((*match.span(), 2))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(c.isdigit() for c in match[0]) <= 15:
            found.append((*match.span(), 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


class _Graph:
    """The tokens of many texts with their features, evidence and links."""

    def __init__(self, texts: list[str], bases: list[list[Span]]):
        self.text, self.start, self.end, evidence, features, same = [], [], [], [], [], []
        last: dict[tuple, int] = {}
        for t, (text, base) in enumerate(zip(texts, bases)):
            last.clear()
            next_base = 0
            for match in _TOKEN.finditer(text):
                word = match[0]
                if not any(c in word for c in "0123456789@"):
                    continue
                start = match.start() + len(word) - len(word.lstrip(_OUTER))
                core = word.strip(_OUTER)
                if not core:
                    continue
                while next_base < len(base) and base[next_base][1] <= start:
                    next_base += 1
                inside = next_base < len(base) and base[next_base][0] < start + len(core)
                node = len(self.text)
                self.text.append(t)
                self.start.append(start)
                self.end.append(start + len(core))
                evidence.append(base[next_base][2] + 1 if inside else 0)
                plain = "".join(filter(str.isalnum, core)).lower()
                digits = "".join(c for c in core if "0" <= c <= "9")
                features.append(_features(core, plain, digits, text[max(start - 1, 0):start]))
                keys = [("form", plain)] if len(plain) >= 5 else []
                keys += [("tail", digits[-7:])] if len(digits) >= 7 else []
                keys += [("name", core.partition("@")[0].lower())] if "@" in core else []
                for key in keys:
                    if key in last:
                        same.append((last[key], node))
                    last[key] = node
        self.features = np.array(features, dtype=np.int64).reshape(-1, _FEATURES)
        self.evidence = np.array(evidence, dtype=np.int64)
        owner, start, end = np.array(self.text), np.array(self.start), np.array(self.end)
        follows = np.flatnonzero((owner[1:] == owner[:-1]) & (start[1:] - end[:-1] <= 4)) if len(owner) else owner
        self.chain = np.stack([follows, follows + 1]).astype(np.int64)
        self.skip = np.array(same, dtype=np.int64).reshape(-1, 2).T


_FEATURES, _VALUES = 7, 48


def _features(core: str, plain: str, digits: str, before: str) -> list[int]:
    """Coarse looks of a token; each feature has fewer than ``_VALUES`` values."""
    opening = 2 if core[0] == "+" else int(before == "(")  # "(269)" looks like part of a phone number, 269 does not
    return [3 * min(len(digits), 15) + opening, min(len(plain) - len(digits), 15), min(core.count("."), 4),
            min(core.count("-"), 3), int("@" in core), int("=" in core or "/" in core),
            1 + _luhn(digits) if len(plain) == len(digits) >= 14 else 0]


class SkipChainField:
    """Log-potentials of the random field over the labels none and ``KINDS``."""

    def __init__(self, looks: np.ndarray, chain: np.ndarray, skip: np.ndarray):
        self.looks, self.chain, self.skip = looks, chain, skip

    @classmethod
    def fit(cls, texts: list[str]) -> SkipChainField:
        """Log-odds from the pattern matches in ``texts``, smoothed towards no effect."""
        labels = len(KINDS) + 1
        graph = _Graph(texts, [pattern_spans(t) for t in texts])
        seen = np.ones((labels, _FEATURES, _VALUES))
        seen[1:] = 0.05  # looks that no match has shown speak against personal data
        seen[1:, _FEATURES - 1, 1] = 1e-6  # a long number that fails the card checksum is none of the kinds
        for f in range(_FEATURES):
            np.add.at(seen[:, f], (graph.evidence, graph.features[:, f]), 1)
        prior = np.bincount(graph.evidence, minlength=labels) + 1.0
        looks = np.log(seen / seen.sum(axis=2, keepdims=True)) + (np.log(prior / prior.sum()) / _FEATURES)[:, None, None]

        def together(links: np.ndarray, agree: float) -> np.ndarray:
            pairs = np.ones((labels, labels)) + agree * np.eye(labels)
            np.add.at(pairs, tuple(graph.evidence[links]), 1)
            pairs += pairs.T
            odds = np.log(pairs * pairs.sum() / np.outer(pairs.sum(axis=1), pairs.sum(axis=0)))
            return np.where(np.eye(labels, dtype=bool), np.maximum(odds, 0), odds)  # equal labels never speak against each other

        return cls(looks, together(graph.chain, 1.0), together(graph.skip, 20.0))

    def marginals(self, graph: _Graph) -> np.ndarray:
        """Probability of each label for each token, by loopy sum-product messages."""
        own = self.looks[:, np.arange(_FEATURES), graph.features].sum(axis=2).T
        fixed = graph.evidence > 0
        own[fixed] = -50.0
        own[fixed, graph.evidence[fixed]] = 0.0
        source = np.concatenate([graph.chain[0], graph.skip[0], graph.chain[1], graph.skip[1]])
        target = np.concatenate([graph.chain[1], graph.skip[1], graph.chain[0], graph.skip[0]])
        half = len(source) // 2
        tables = np.stack([self.chain, self.skip])[np.tile(np.repeat([0, 1], [graph.chain.shape[1], graph.skip.shape[1]]), 2)]
        messages = np.zeros((len(source), own.shape[1]))
        total = own.copy()
        for _ in range(ROUNDS):
            known = total[source] - np.roll(messages, half, axis=0)  # all but what came back along the link
            new = np.logaddexp.reduce(known[:, :, None] + tables, axis=1)
            new -= np.logaddexp.reduce(new, axis=1, keepdims=True)
            change = np.abs(new - messages).max(initial=0.0)
            messages = 0.5 * messages + 0.5 * new
            total = own + np.stack([np.bincount(target, m, minlength=len(own)) for m in messages.T], axis=1)
            if change < 1e-3:
                break
        return np.exp(total - np.logaddexp.reduce(total, axis=1, keepdims=True))


def find_spans(texts: list[str], field: SkipChainField) -> list[tuple[list[Span], list[Span]]]:
    """Pattern spans of each text, and the spans that the field adds.

    The field judges every text, also those without a pattern match.  No added span touches a pattern span.
    """
    bases = [pattern_spans(t) for t in texts]
    added: list[list[Span]] = [[] for _ in texts]
    graph = _Graph(texts, bases)
    if graph.text:
        chance = field.marginals(graph)
        label = chance.argmax(axis=1)
        for i in np.flatnonzero((label > 0) & (graph.evidence == 0) & (chance.max(axis=1) >= 0.5)).tolist():
            found, span = added[graph.text[i]], (graph.start[i], graph.end[i], int(label[i]) - 1)
            if found and found[-1][2] == span[2] and texts[graph.text[i]][found[-1][1]:span[0]].strip(" ()-.") == "" \
                    and not any(b[0] < span[0] and b[1] > found[-1][1] for b in bases[graph.text[i]]):
                found[-1] = (found[-1][0], span[1], span[2])  # parts of one number
            else:
                found.append(span)
    return list(zip(bases, added))


def _with_marks(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which texts have a digit or an at sign; the others hold no personal data."""
    marks = np.concatenate([[0], np.cumsum(((data >= 48) & (data <= 57)) | (data == 64))])[offsets]
    return np.flatnonzero(np.diff(marks))


def fit_field(docs: DataFrame, text_col: str = "text", sample: int = SAMPLE_TEXTS) -> SkipChainField:
    """Learn from at most ``sample`` texts of up to 200,000 characters with a digit or an at sign, drawn by their hash."""
    texts = docs.select(F.col(text_col).cast("string").alias("text")).where("length(text) <= 200000")
    share = sample_share(texts, 10 * sample, 10 * SAMPLE_CHARS)  # about a tenth of texts hold such marks
    drawn = (texts.where(F.pmod(F.xxhash64("text", F.lit("field")), F.lit(1 << 20)) < F.lit(share * (1 << 20)))
             .where(F.col("text").rlike("[0-9@]")).limit(sample))
    return SkipChainField.fit([r.text for r in drawn.collect()])


def _found(batches: Iterator[pa.RecordBatch], text_col: str, field: SkipChainField):
    for rows, data, offsets in blocks(batches, text_col):
        marked = _with_marks(data, offsets)
        texts = rows.column(text_col).take(pa.array(marked)).to_pylist()
        yield rows, marked.tolist(), texts, find_spans(texts, field)


def tag_personal_data(docs: DataFrame, field: SkipChainField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, base, spans`` of every row: pattern spans, and all spans.

    Spans are structs ``start, end, kind`` in characters, end exclusive, ordered by
    start and then as in ``KINDS``.  Null and empty texts have none.  Repeated
    rows come back repeated; other columns play no part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        as_rows = lambda spans: [{"start": a, "end": b, "kind": KINDS[k]} for a, b, k in spans]
        for rows, marked, _, found in _found(batches, "text", shared.value):
            base, every = ([[] for _ in range(rows.num_rows)] for _ in range(2))
            for i, (own, added) in zip(marked, found):
                base[i] = as_rows(own)
                every[i] = as_rows(sorted(own + added, key=lambda s: (s[0], s[2])))
            yield pa.record_batch([rows.column("id"), pa.array(base, kind), pa.array(every, kind)], ["id", "base", "spans"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    spans = "array<struct<start:int, end:int, kind:string>>"
    out = source.mapInArrow(tag, f"id {source.schema['id'].dataType.simpleString()}, base {spans}, spans {spans}")
    return out.select(F.col("id").alias(id_col), "base", "spans")


def redact(docs: DataFrame, field: SkipChainField, text_col: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind, as in ``[email]``; nulls stay null."""
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, marked, texts, found in _found(batches, text_col, shared.value):
            column = rows.column(text_col).to_pylist()
            for i, text, (own, added) in zip(marked, texts, found):
                pieces, done = [], 0
                for start, end, kind in sorted(own + added):
                    if start >= done:
                        pieces += [text[done:start], f"[{KINDS[kind]}]"]
                    done = max(done, end)
                column[i] = "".join(pieces) + text[done:]
            at = rows.schema.get_field_index(text_col)
            yield rows.set_column(at, text_col, pa.array(column, pa.string()))

    return docs.mapInArrow(replace, docs.schema)
