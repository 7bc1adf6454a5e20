"""Language-model scores against plain counting on small made-up texts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from encore.llm import language_model as lm


def _texts():
    rng = random.Random(8)
    vocabulary = [f"W{i}" for i in range(400)]
    texts = [" ".join(rng.choices(vocabulary, weights=range(1, 401), k=rng.randint(1, 300))) for _ in range(80)]
    passage = " ".join(f"rare{i}" for i in range(90))
    texts[2], texts[3] = passage, passage + " " + texts[3]
    texts += [None, "", " \n", "never seen words", passage, texts[3] + "\x0bmore"]
    return [(i, t, 1.5) for i, t in enumerate(texts)]


def _tokens(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [w for w in lower.translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w] + [None]


@pytest.mark.parametrize("frequent", [1 << 20, 50])
def test_base_score_is_exact(spark, monkeypatch, frequent):
    monkeypatch.setattr(lm, "MAX_FREQUENT", frequent)
    rows = _texts()
    got = {r.doc_id: r for r in lm.language_model_scores(
        spark.createDataFrame(rows, "doc_id long, text string, score double"), F.col("doc_id") < 70).collect()}
    counts = Counter(w for i, t, _ in rows if i < 70 for w in _tokens(t))
    n, v = sum(counts.values()), len(counts)
    for i, text, _ in rows:
        tokens = _tokens(text)
        want = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in tokens)
        assert got[i].base_score == pytest.approx(want, abs=1e-9)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(tokens), sum(w in counts for w in tokens), n)
    held = [got[i] for i, t, _ in rows if i >= 70]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert got[84].score > 0.6 * got[84].base_score  # a copy of a training text


def test_counts_are_read_back(spark):
    rng = np.random.default_rng(0)
    keys = np.sort(rng.integers(0, 2**64, 40000, dtype=np.uint64))
    counts = rng.geometric(0.02, 40000)
    parts = [lm.counted(keys[i::4], counts[i::4], i % 2 == 0, 64) for i in range(4)]
    parts.append(lm.counted(keys[0::4], counts[0::4], True, 64))  # counts of several blocks add up
    model = lm.gathered(lm.filter_segments(spark.createDataFrame(pa.Table.from_batches(parts))), 64)
    counts[0::4] *= 2
    read = model.words[model.level(keys[0::2])]
    assert np.mean(np.abs(read / counts[0::2] - 1) < 0.15) > 0.97
    read = model.pairs[model.level(keys[1::2])]
    assert np.all(read[counts[1::2] == 1] >= 1) and np.mean(np.abs(read / counts[1::2] - 1) <= 0.5) > 0.97
    absent = model.level(rng.integers(0, 2**64, 40000, dtype=np.uint64))
    assert (absent > 0).mean() < 0.03


def test_a_filter_too_large_to_broadcast_gives_the_same_scores(spark, monkeypatch):
    docs = spark.createDataFrame(_texts(), "doc_id long, text string, score double").repartition(3)
    monkeypatch.setattr(lm, "_BLOCK_BYTES", 1 << 12)
    want = {r.doc_id: r for r in lm.language_model_scores(docs, F.col("doc_id") < 70).collect()}
    monkeypatch.setattr(lm, "MAX_BROADCAST_BYTES", 1 << 7)
    got = {r.doc_id: r for r in lm.language_model_scores(docs, F.col("doc_id") < 70).collect()}
    assert got.keys() == want.keys()
    for i, row in want.items():
        assert tuple(got[i]) == pytest.approx(tuple(row), abs=1e-9)


def test_a_divided_filter_shuffles_the_texts_once(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(lm, "MAX_BROADCAST_BYTES", 1 << 7)
    monkeypatch.setattr(lm, "stable", lambda df: steps.append(df) or df)
    docs = spark.createDataFrame(_texts(), "doc_id long, text string, score double")
    lm.language_model_scores(docs, F.col("doc_id") < 70)
    assert len(steps[0].collect()) == docs.count()
    plan = steps[0]._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "ReusedExchange" in plan  # keys and scores are made from the same shuffled texts
    assert plan.count("MapInArrow") == 1


@pytest.mark.parametrize("segments", [1024, 128])
def test_keys_of_a_divided_filter_are_sent_in_few_bytes(segments):
    rng = np.random.default_rng(1)
    words, pairs = (np.unique(rng.integers(0, 2**64, size, dtype=np.uint64)) for size in (140_000, 490_000))
    n = np.minimum(rng.geometric(0.8, len(words) + len(pairs)), 300)
    order, places, used, begins = lm.dealt(words, pairs, segments, 128)
    low, high = lm.packed_counts(places, n[order], begins)
    assert sum(map(len, low + high)) < 3.7 * len(order)  # a key and its count as plain numbers take 8
    found = [lm.unpacked_counts(*part) for part in zip(low, high)]
    assert np.array_equal(np.concatenate([p for p, _ in found]), places)
    assert np.array_equal(np.concatenate([c for _, c in found]), n[order])
    keys = np.concatenate([words, pairs])[order]
    assert np.array_equal(places & np.uint64(2**32 - 1), keys & np.uint64(2**32 - 1))
    assert np.array_equal(np.repeat(used, np.diff(begins, append=len(order))), keys >> np.uint64(57))


def test_mostly_untrained_texts_in_a_divided_filter(spark, monkeypatch):
    docs = spark.createDataFrame(_texts(), "doc_id long, text string, score double").repartition(3)
    want = {r.doc_id: r for r in lm.language_model_scores(docs, F.col("doc_id") == 2).collect()}
    monkeypatch.setattr(lm, "MAX_BROADCAST_BYTES", 1 << 7)
    got = {r.doc_id: r for r in lm.language_model_scores(docs, F.col("doc_id") == 2).collect()}
    assert got.keys() == want.keys()
    for i, row in want.items():
        assert tuple(got[i]) == pytest.approx(tuple(row), abs=1e-9)


def test_no_training_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = lm.language_model_scores(docs, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and row.base_score == pytest.approx(0)
    assert lm.language_model_scores(docs.limit(0), F.lit(True)).count() == 0
