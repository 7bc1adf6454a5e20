"""Plans in force, odd days and revised listening figures, on rows made up for the test."""

import datetime as dt
import random

from pyspark.sql import functions as F

from encore.operators import audience, listening
from encore.plans import listening as jobs
from encore.sources.tables import SCHEMAS, Dataset

DAY = dt.date(2026, 1, 1)


def test_plan_in_force_matches_a_search_of_all_periods(spark):
    """One customer with hundreds of overlapping periods, equal starts and open or reversed ends, and some with few."""
    rng = random.Random(5)
    subs = [(i, c, rng.randrange(1, 6), DAY + dt.timedelta(start), end if end is None else DAY + dt.timedelta(start + end), "active")
            for i, (c, start, end) in enumerate([(1, rng.randrange(0, 90), rng.choice([None, -2, 0, 3, 40])) for _ in range(400)]
                                                + [(c, rng.randrange(90), rng.choice([None, 5, 60])) for c in range(2, 30) for _ in "ab"])]
    rows = [(n, c, DAY + dt.timedelta(d), 10, 3) for n, (c, d) in enumerate((c, d) for c in [1, 2, 3, 4, 5, 77] for d in range(-3, 130))]
    found = listening.plan_in_force(spark.createDataFrame(rows, SCHEMAS["activity"]), "activity_date",
                                    spark.createDataFrame(subs, SCHEMAS["subscriptions"]))
    assert found.count() == len(rows)
    for r in found.collect():
        covering = [(s[3], s[0], s[2]) for s in subs if s[1] == r.customer_id and s[3] <= r.activity_date
                    and (s[4] is None or s[4] >= r.activity_date)]
        assert r.plan_id == (max(covering)[2] if covering else None)


def test_unusual_days(spark):
    """A steady weekly pattern with one day missing and one doubled; neither makes later days unusual."""
    usual = lambda d: 100 + 10 * (d % 7) + (d // 7) % 3
    days = [(1, DAY + dt.timedelta(d), {70: 0, 100: 2 * usual(100)}.get(d, usual(d))) for d in range(140)]
    table = spark.createDataFrame(days, "market int, day date, minutes long")
    found = listening.unusual_days(table, "market", "day", "minutes", weeks=6, factor=6).collect()
    assert [((r.day - DAY).days, r.minutes) for r in found] == [(70, 0), (100, 2 * usual(100))]
    assert all(abs(r.expected - usual((r.day - DAY).days)) <= 1 for r in found)


def _feed(spark, rows):
    at = lambda h: dt.datetime(2026, 2, 1) + dt.timedelta(hours=h)
    return spark.createDataFrame([(c, DAY, m, None, at(h)) for c, m, h in rows], SCHEMAS["activity_feed"])


def test_revisions_are_kept_from_run_to_run(spark, tmp_path, monkeypatch):
    customers = spark.createDataFrame([(c, "", DAY, 1, 30) for c in (1, 2, 3)], SCHEMAS["customers"])
    stored = spark.createDataFrame([(5, 1, DAY, 40, 13), (9, 1, DAY, 50, 16), (7, 3, DAY, 9, 3)], SCHEMAS["activity"])
    first = [(1, 50, 1), (1, 60, 2), (1, 60, 3), (1, 55, 3), (2, 7, 1), (2, None, 2), (2, -1, 3), (8, 5, 1), (2, 7, 1)]
    later = [(1, 50, 9), (2, 7, 9), (3, 10, 9)]
    path, data = str(tmp_path / "history"), {}
    monkeypatch.setattr(jobs, "Dataset", lambda *_: Dataset.of(spark, customers=customers, **data))

    def run(rows, activity):
        data.update(activity_feed=_feed(spark, rows), activity=activity)
        return sorted((r.customer_id, r.version, r.minutes, r.valid_from and r.valid_from.hour, r.valid_to and r.valid_to.hour)
                      for r in jobs.listening_revisions(spark, "", path).collect())

    begun = [(1, 1, 50, None, 2), (1, 2, 60, 2, None), (2, 1, 7, 1, None)]
    assert run(first, stored) == begun
    assert run(first, stored) == begun
    # By the next run the delivered figures may have been stored.
    now = spark.createDataFrame([(9, 1, DAY, 60, 20), (7, 3, DAY, 9, 3)], SCHEMAS["activity"])
    grown = [(1, 1, 50, None, 2), (1, 2, 60, 2, 9), (1, 3, 50, 9, None), (2, 1, 7, 1, None), (3, 1, 9, None, 9), (3, 2, 10, 9, None)]
    assert run(later, now) == grown
    assert run(first + later, now) == grown
    assert run([], now) == grown


def test_audience_estimates_stay_within_their_bound(spark, sf001, tmp_path):
    ds, month = Dataset(spark, sf001), F.trunc("activity_date", "month").alias("month")
    exact = {}
    for r in (ds.activity.where("minutes > 0").join(ds.customers, "customer_id").select("market_id", month, "customer_id")
              .distinct().collect()):
        exact.setdefault((r.market_id, r.month), set()).add(r.customer_id)
    found = jobs.approx_monthly_audience(spark, sf001, str(tmp_path / "sketches")).collect()
    assert {(r.market_id, r.month) for r in found} == set(exact)
    for r in found:
        now = exact[r.market_id, r.month]
        before = exact.get((r.market_id, (r.month - dt.timedelta(days=1)).replace(day=1)), set())
        assert abs(r.listeners - len(now)) <= 0.05 * len(now)
        assert abs(r.returning - len(now & before)) <= 0.05 * len(now)
    week = audience.merged(spark.read.parquet(str(tmp_path / "sketches")).where(
        "activity_date BETWEEN '2026-03-28' AND '2026-04-03'"), F.lit(1))
    people = ds.activity.where("minutes > 0 AND activity_date BETWEEN '2026-03-28' AND '2026-04-03'").join(ds.customers, "customer_id")
    count = people.select("customer_id").distinct().count()
    assert abs(week.select(F.theta_sketch_estimate("listeners")).first()[0] - count) <= 0.05 * count
