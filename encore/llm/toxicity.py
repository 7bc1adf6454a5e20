"""Toxicity scores by non-negative positive-unlabelled learning.

Only confirmed toxic texts are needed, beside texts of unknown kind.  The share
of toxic texts among the latter (the class prior) corrects the estimated risk,
and the corrected part is kept from turning negative, which would mean that the
classifier has learned the positives by heart.

Features are the words of a text and their beginnings, so inflected forms count
together.  Those that mark out the positives are chosen first, and a few linear
classifiers over them are trained with numpy, each with other unlabelled texts.
The model is a few thousand numbers; every task scores whole texts with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.text import LOWER, blocks, hashes, mix, runs, sample_share, utf8

PREFIXES = (4, 5, 6)  # bytes
MAX_FEATURES = 4096
MAX_CHARS = 200_000  # longest text used for training; scoring has no such limit
SAMPLE_CHARS = 60_000_000  # of a training sample

_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = _LETTER[128:] = True
_SLOTS = 20  # bits of a hash that tell at once that most words are no feature


def _features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and hash of every word, then of every word beginning of each length."""
    data = LOWER[data]
    starts, ends, first = runs(_LETTER[data], offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    yield row, hashes(data, starts, ends)
    for size in PREFIXES:
        longer = ends - starts > size
        yield row[longer], mix(hashes(data, starts[longer], starts[longer] + size) + np.uint64(size))


class ToxicityModel:
    """Linear classifiers over text features; ``score`` is their mean probability."""

    def __init__(self, keys: np.ndarray, weights: np.ndarray, biases: np.ndarray):
        self.keys, self.weights, self.biases = keys, weights, biases
        self.slots = np.zeros(1 << _SLOTS, dtype=bool)
        self.slots[keys >> np.uint64(64 - _SLOTS)] = True

    def present(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and feature number of each feature found in a text, once each."""
        found = [np.zeros(0, np.int64)]
        for row, key in _features(data, offsets):
            likely = self.slots[key >> np.uint64(64 - _SLOTS)]
            row, key = row[likely], key[likely]
            at = np.minimum(np.searchsorted(self.keys, key), max(len(self.keys) - 1, 0))
            known = self.keys[at] == key if len(self.keys) else np.zeros(0, bool)
            found.append(row[known] * len(self.keys) + at[known])
        return np.divmod(np.unique(np.concatenate(found)), max(len(self.keys), 1))

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        row, feature = self.present(data, offsets)
        margins = [b + np.bincount(row, w[feature], minlength=len(offsets) - 1)
                   for w, b in zip(self.weights, self.biases)]
        return (1 / (1 + np.exp(-np.clip(margins, -40, 40)))).mean(axis=0)


def _choose_features(positive: pa.Array, unlabelled: pa.Array) -> np.ndarray:
    """Features over-represented in positive texts, by the z-score of the two shares."""
    def keys_by_text(column: pa.Array) -> Iterator[np.ndarray]:
        for _, data, offsets in blocks(iter([pa.record_batch([column], ["text"])]), "text", limit=0):
            yield np.unique(np.concatenate([key for _, key in _features(data, offsets)]))

    keys, with_positive = np.unique(np.concatenate([*keys_by_text(positive), np.zeros(0, np.uint64)]), return_counts=True)
    with_other = np.zeros(len(keys))
    for found in keys_by_text(unlabelled) if len(keys) else ():
        at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
        with_other[at[keys[at] == found]] += 1
    a, b = len(positive), max(len(unlabelled), 1)
    pooled = np.clip((with_positive + with_other + 1) / (a + b + 2), 1e-9, 1 - 1e-9)
    z = (with_positive / max(a, 1) - with_other / b) / np.sqrt(pooled * (1 - pooled) * (1 / max(a, 1) + 1 / b))
    best = np.argsort(-z, kind="stable")[:MAX_FEATURES]
    return np.sort(keys[best[(z[best] > 3) & (with_positive[best] >= 3)]])


def _train(row: np.ndarray, feature: np.ndarray, texts: int, positives: int, width: int, prior: float,
           steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """One classifier by gradient steps on the non-negative risk (logistic loss, Adam steps)."""
    weights = np.append(np.zeros(width), np.log(prior / (1 - prior)))  # the bias comes last
    speed, size = np.zeros_like(weights), np.zeros_like(weights)
    is_positive = np.arange(texts) < positives
    unlabelled = texts - positives
    for step in range(1, steps + 1):
        margin = np.clip(weights[-1] + np.bincount(row, weights[feature], minlength=texts), -40, 40)
        p = 1 / (1 + np.exp(-margin))
        as_negative = np.where(is_positive, -prior / positives, 1 / unlabelled)  # weights of the loss log(1 + e^margin)
        slope = as_negative * p
        if (as_negative * np.logaddexp(0, margin)).sum() >= 0:
            slope = slope + np.where(is_positive, prior / positives * (p - 1), 0)
        else:
            slope = -slope
        gradient = np.append(np.bincount(feature, slope[row], minlength=width), slope.sum())
        gradient[:-1] += decay * weights[:-1]
        speed = 0.9 * speed + 0.1 * gradient
        size = 0.999 * size + 0.001 * gradient ** 2
        weights -= rate * (speed / (1 - 0.9 ** step)) / (np.sqrt(size / (1 - 0.999 ** step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def _sample(texts: DataFrame, most: int) -> pa.Array:
    """At most ``most`` texts, drawn by the hash of the text, and fewer where texts are very long."""
    share = sample_share(texts, most, SAMPLE_CHARS, length="length")
    drawn = texts.where(F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1 << 20)) < F.lit(share * (1 << 20)))
    return drawn.select("text").limit(most).toArrow().column("text").combine_chunks()


def fit_toxicity(positive: DataFrame, unlabelled: DataFrame, prior: float, text_col: str = "text",
                 positives: int = 2000, others: int = 6000, classifiers: int = 3, seed: int = 5,
                 length_col: str | None = None) -> ToxicityModel:
    """Train on a bounded sample: up to ``positives`` toxic and ``others`` unlabelled texts.

    ``unlabelled`` must be like the texts to score, toxic ones included, and
    ``prior`` is the share of toxic texts among them.  Null texts and
    texts over ``MAX_CHARS`` are not used for training.  Without any toxic text
    the model gives every text the score ``prior``.

    All texts are measured before the sample is drawn.  Where the frames come from
    a join, a ``length_col`` with the texts' lengths, made before it, spares the
    join from moving the texts themselves for that.
    """
    text = F.col(text_col).cast("string")
    length = F.col(length_col) if length_col else F.length(text)
    usable = [d.select(text.alias("text"), length.alias("length")).where(F.col("length") <= MAX_CHARS)
              for d in (positive, unlabelled)]
    toxic, rest = _sample(usable[0], positives), _sample(usable[1], others)
    prior = min(max(prior, 1e-4), 0.9)
    flat = ToxicityModel(np.zeros(0, np.uint64), np.zeros((1, 0)), np.array([np.log(prior / (1 - prior))]))
    if not len(toxic) or not len(rest):
        return flat
    model = ToxicityModel(_choose_features(toxic, rest), flat.weights, flat.biases)
    texts = pa.concat_arrays([toxic.cast(pa.large_string()), rest.cast(pa.large_string())])
    parts = []
    for first in range(0, len(texts), 500):  # a part at a time keeps the driver's memory small
        part, feature = model.present(*utf8(texts.slice(first, 500)))
        parts.append((part + first, feature))
    row, feature = map(np.concatenate, zip(*parts))
    rng, trained = np.random.default_rng(seed), []
    for _ in range(classifiers):
        used = np.concatenate([np.ones(len(toxic), bool), rng.random(len(rest)) < 0.7])
        used[-1] = True
        place, here = np.cumsum(used) - 1, used[row]
        trained.append(_train(place[row[here]], feature[here], int(used.sum()), len(toxic), len(model.keys), prior))
    return ToxicityModel(model.keys, np.stack([w for w, _ in trained]), np.array([b for _, b in trained]))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score`` (0 to 1) of every row, from its whole text alone.

    A null or empty text is scored as one without features.  Repeated rows come
    back repeated, and other columns play no part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches, "text"):
            yield pa.record_batch([rows.column("id"), pa.array(shared.value.score(data, offsets))], ["id", "score"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_col)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose score is below ``threshold``, with all their columns.

    Each row is judged by its own text, so rows with a null or repeated id need
    no special care, and nothing is shuffled.  Null and empty texts are scored as in
    :func:`toxicity_scores`.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in blocks(batches, text_col):
            yield rows.filter(pa.array(shared.value.score(data, offsets) < threshold))

    return docs.mapInArrow(keep, docs.schema)
