"""Held-out accuracy of positive-unlabelled learning on made-up texts with invented insults."""

import random
import re

from encore.llm.queries import toxicity_model
from encore.llm.toxicity import drop_toxic, fit_toxicity, toxicity_scores


def _corpus(n, seed):
    rng = random.Random(seed)
    plain = ["".join(rng.choices("aeioutnrs", k=rng.randint(2, 8))) for _ in range(800)]
    rows = []
    for i in range(n):
        words = rng.choices(plain, k=rng.choice([20, 150, 600]))
        toxic = rng.random() < 0.15
        for _ in range(3 if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(["Zorgwit!", "blatfink" + rng.choice(plain), "ZORGWIT"]))
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_finds_held_out_toxic_texts(spark):
    rows = _corpus(1500, 1)
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    known = docs.where("doc_id < 1000 AND doc_id % 2 = 0")
    model = fit_toxicity(known.where("score = 1"), docs.where("doc_id < 1000"), 0.15)
    truth = {i: t for i, _, t in rows}
    got = {r.doc_id: r.score for r in toxicity_scores(docs.where("doc_id >= 1000"), model).collect()}
    right = sum((s >= 0.3) == truth[i] for i, s in got.items())
    assert len(got) == 500 and right / 500 > 0.97


def test_odd_rows_and_no_positives(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "a b"), (2, "x" * 300_000)], "doc_id long, text string")
    model = fit_toxicity(docs.limit(0), docs, 0.2)
    assert [round(r.score, 6) for r in toxicity_scores(docs, model).collect()] == [0.2] * 4
    trained = fit_toxicity(docs, docs, 0.2)
    assert all(0 <= r.score <= 1 for r in toxicity_scores(docs, trained).collect())
    assert toxicity_scores(docs.limit(0), trained).count() == 0


def test_drops_toxic_rows_one_by_one(spark):
    # Made-up texts: an id shared by a toxic and a clean text, and a toxic text without id.
    docs = spark.createDataFrame(_corpus(1500, 2), "doc_id long, text string, score int")
    model = fit_toxicity(docs.where("score = 1"), docs, 0.15)
    mixed = spark.createDataFrame([(1, "zorgwit " * 9, 4), (1, "a plain text", 5), (None, "zorgwit zorgwit", 6), (2, None, 7)],
                                  "doc_id long, text string, score int")
    kept = drop_toxic(mixed, model, 0.3)
    assert kept.columns == mixed.columns and sorted(r.score for r in kept.collect()) == [5, 7]
    assert drop_toxic(mixed.limit(0), model, 0.3).count() == 0


def test_texts_are_measured_before_they_meet_their_labels(spark, sf001, monkeypatch):
    plans, frame = [], type(spark.range(0))
    first = frame.first
    monkeypatch.setattr(frame, "first", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or first(df))
    toxicity_model(*[spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels")])
    joined = [p for p in plans if "LeftSemi" in p]
    assert joined and all(re.search(r"Project \[doc_id#\d+L?, length\(text", p) for p in joined)
