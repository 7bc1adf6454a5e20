"""Sinks and loads: history snapshots, idempotent reruns, restartable streams."""

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from encore.operators.loads import validate_payments
from encore.plans import loads, streams
from encore.sources.tables import Dataset, conform

AS_OF = "2026-06-18"


def test_daily_load_rerun_adds_nothing(spark, sf001, tmp_path):
    target = str(tmp_path / "load")
    first = loads.daily_activity_load(spark, sf001, target)
    assert first.count() > 0
    assert loads.daily_activity_load(spark, sf001, target).count() == 0
    stored_max = Dataset(spark, sf001).activity.agg(F.max("activity_id")).first()[0]
    assert first.agg(F.min("activity_id")).first()[0] == stored_max + 1
    rejected = spark.read.parquet(f"{target}/rejected")
    assert rejected.where(F.array_contains("reasons", "later_delivery")).count() > 0


def test_validated_payments_partition_the_ids(spark, sf001, tmp_path):
    ds = Dataset(spark, sf001)
    kept, quarantined = validate_payments(ds)
    k = {r[0] for r in kept.select("payment_id").collect()}
    q = {r[0] for r in quarantined.select("payment_id").collect()}
    allids = {r[0] for r in ds.payments.select("payment_id").distinct().collect()}
    assert not (k & q) and (k | q) == allids and q
    out = str(tmp_path / "pay")
    a = loads.payments_validated_load(spark, sf001, out).count()
    assert loads.payments_validated_load(spark, sf001, out).count() == a == len(k)


def test_conform_fills_defaults(spark):
    df = spark.createDataFrame([(1, 2, None)], "payment_id long, subscription_id long, method_id int")
    row = conform(df, "payments").first()
    assert row["status"] == "succeeded" and row["method_id"] is None and row["currency"] is None


def _split_feed(src_dir, dst_dir, cut):
    os.makedirs(dst_dir, exist_ok=True)
    for t in ("customers", "activity"):
        shutil.copy(os.path.join(src_dir, f"{t}.parquet"), dst_dir)
    feed = pq.read_table(os.path.join(src_dir, "activity_feed.parquet"))
    split = pc.less(feed["received_at"], pa.scalar(dt.datetime.fromisoformat(cut), feed.schema.field("received_at").type))
    return feed.filter(split), feed.filter(pc.invert(split))


def test_stream_resumes_after_restart(spark, sf001, tmp_path):
    data = str(tmp_path / "data")
    early, late = _split_feed(sf001, data, "2026-06-16")
    assert early.num_rows and late.num_rows
    pq.write_table(early, os.path.join(data, "activity_feed-1.parquet"))
    target = str(tmp_path / "stream")
    streams.activity_feed_stream_load(spark, data, target)
    pq.write_table(late, os.path.join(data, "activity_feed-2.parquet"))
    resumed = streams.activity_feed_stream_load(spark, data, target)
    batch = loads.daily_activity_load(spark, sf001, str(tmp_path / "batch"))
    key = ["customer_id", "activity_date", "minutes", "tracks"]
    assert sorted(resumed.select(*key).collect()) == sorted(batch.select(*key).collect())
    ids = [r[0] for r in resumed.select("activity_id").collect()]
    assert len(ids) == len(set(ids))


def test_late_sessions_are_dropped(spark, tmp_path):
    data = str(tmp_path / "sessions")
    os.makedirs(data)
    t0 = dt.datetime(2026, 6, 1, 10, 0, 0)
    schema = pa.schema([("session_id", pa.int64()), ("customer_id", pa.int64()), ("subscription_id", pa.int64()),
                        ("started_at", pa.timestamp("us")), ("ended_at", pa.timestamp("us")),
                        ("ip_address", pa.string()), ("device", pa.string()), ("is_active", pa.bool_())])

    def part(starts, n0, name):
        # made-up session rows for the test
        n = len(starts)
        cols = [list(range(n0, n0 + n)), [1] * n, [1] * n, starts, [None] * n, [None] * n, ["tv"] * n, [True] * n]
        pq.write_table(pa.table(cols, schema=schema), f"{data}/{name}.parquet")

    part([t0, t0 + dt.timedelta(hours=3)], 0, "a")
    part([t0 + dt.timedelta(hours=2, minutes=30), t0 + dt.timedelta(minutes=5)], 10, "b")
    out = streams.stream_session_counts_late_drop(spark, data, str(tmp_path / "t"), max_files_per_trigger=1,
                                                  folder=True)
    got = {r["hour"].hour: r["sessions"] for r in out.collect()}
    assert got == {10: 1, 12: 1, 13: 1}


def test_delivery_choice_keeps_first_received_and_rejects_every_other_copy(spark):
    # Made-up deliveries: one customer-day sent five times (three identical
    # copies), ties on minutes broken by tracks, invalid and unknown rows.
    from encore.operators.loads import select_activity_deliveries
    from encore.sources.tables import SCHEMAS
    d, t = dt.date(2026, 6, 1), dt.datetime(2026, 6, 2, 1, 0)
    early = t - dt.timedelta(hours=1)
    feed = [(1, d, 10, None, t), (1, d, 10, None, t), (1, d, 10, None, t), (1, d, 12, 3, t), (1, d, 5, 1, early),
            (2, d, 7, 2, t), (2, d, 7, None, t), (2, d, None, 1, t), (3, d, -1, 0, t), (4, d, 4, 1, t)]
    existing = spark.createDataFrame([(1, 4, d, 1, 0)], SCHEMAS["activity"])
    customers = spark.createDataFrame([(c, f"c{c}@example.com", d, 1, 20) for c in (1, 2, 3)], SCHEMAS["customers"])
    chosen, rejected = select_activity_deliveries(spark.createDataFrame(feed, SCHEMAS["activity_feed"]),
                                                  existing, customers)
    assert sorted(tuple(r) for r in chosen.collect()) == [(1, d, 5, 1), (2, d, 7, 2)]
    got = sorted(((r.customer_id, r.minutes, r.tracks is None, tuple(r.reasons)) for r in rejected.collect()),
                 key=repr)
    assert got == sorted([(1, 10, True, ("later_delivery",))] * 3 + [(1, 12, False, ("later_delivery",)),
                         (2, 7, True, ("later_delivery",)), (2, None, False, ("null_minutes",)),
                         (3, -1, False, ("negative_minutes",)),
                         (4, 4, False, ("unknown_customer", "day_already_loaded"))], key=repr)


def test_failure_alert_resumes_with_stored_failures(spark, tmp_path):
    # Made-up payments in two deliveries: customer 1's second delivery brings a
    # failure that falls between two stored ones; customer 2's second delivery
    # repeats a stored failure, which must count once.
    from decimal import Decimal
    from encore.sources.tables import SCHEMAS
    data = str(tmp_path / "data")
    os.makedirs(data)
    d = dt.date(2026, 1, 1)

    def day(n):
        return d + dt.timedelta(days=n)

    subs = spark.createDataFrame([(11, 1, 1, d, None, "active"), (12, 2, 1, d, None, "active")],
                                 SCHEMAS["subscriptions"])
    pq.write_table(subs.toArrow(), os.path.join(data, "subscriptions.parquet"))

    def delivery(rows, name):
        df = spark.createDataFrame([(p, s, 1, "EUR", Decimal("9.90"), day(n), st) for p, s, n, st in rows],
                                   SCHEMAS["payments"])
        pq.write_table(df.toArrow(), os.path.join(data, name))

    delivery([(1, 11, 0, "failed"), (2, 11, 40, " Failed"), (3, 12, 5, "failed"), (4, 12, 6, "succeeded")],
             "payments-1.parquet")
    target = str(tmp_path / "alerts")
    assert streams.stream_failed_payment_alerts(spark, data, target).count() == 0
    delivery([(5, 11, 20, "failed"), (3, 12, 5, "failed"), (6, 11, 21, "failed")], "payments-2.parquet")
    out = [tuple(r) for r in streams.stream_failed_payment_alerts(spark, data, target).collect()]
    assert out == [(1, day(20), 2)]
