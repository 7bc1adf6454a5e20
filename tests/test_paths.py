"""Event paths against plain enumeration, and the histories behind them, on rows made up for the test."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from encore.operators import paths
from encore.plans.profiles import paths_before_leaving
from encore.sources.tables import Dataset


def test_paths_equal_plain_enumeration(spark):
    rng = random.Random(3)
    histories = [rng.choices(["failed", "succeeded", "refunded"], k=rng.randint(0, 7)) for _ in range(60)] + [["failed"] * 5] * 20
    counts = Counter(p for h in histories for p in {c for n in (1, 2, 3) for c in combinations(h, n)})
    want = {" > ".join(p): n for p, n in counts.items() if n >= 0.2 * len(histories)}
    out = paths.frequent_paths(spark.createDataFrame([(h,) for h in histories], "events array<string>"), 0.2, 3).collect()
    assert {r.path: r.histories for r in out} == want and len(out) == len(want)
    assert all(r.share == r.histories / len(histories) and r.length == r.path.count(">") + 1 for r in out)


def test_no_histories(spark):
    assert paths.frequent_paths(spark.createDataFrame([], "events array<string>"), 0.2, 3).count() == 0


def test_histories_hold_only_the_last_days_of_ended_tenure(spark, sf001):
    ds = Dataset(spark, sf001)
    rows = paths.histories_before_leaving(ds, "2026-06-18", 90)
    assert rows.count() == rows.select("customer_id", "spell_end").distinct().count() > 0
    assert rows.agg(F.max("spell_end")).first()[0] < dt.date(2026, 6, 18)
    row = rows.where(F.array_contains("events", "failed")).orderBy("customer_id").first()
    subs = {r.subscription_id: r for r in ds.subscriptions.where(F.col("customer_id") == row.customer_id).collect()}
    charges = {(r.payment_date, r.status.strip().lower()) for r in ds.payments.where(F.col("subscription_id").isin(*subs)).collect()
               if row.spell_end - dt.timedelta(90) < r.payment_date <= row.spell_end}
    known = sorted(c for c in charges if c[1] in ("succeeded", "failed", "refunded"))
    assert [e for e in row.events if e != "new period"] == [c[1] for c in known]
    assert paths_before_leaving(spark, sf001).where("path = 'failed > succeeded'").count() == 1
