"""Laws the reports must obey on the shared tables, and approximation bounds."""

import datetime as dt
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from encore.model import Segment
from encore.operators import approx, churn, cohorts, ml, spells
from encore.sources.tables import SCHEMAS, Dataset

AS_OF = "2026-06-18"


@pytest.fixture(scope="module")
def ds(spark, sf001):
    return Dataset(spark, sf001)


def test_lost_never_exceeds_active(ds):
    assert churn.customer_churn(ds).where("lost_customers > active_customers").count() == 0


def test_churn_by_market_equals_filtered_report(ds):
    by = churn.customer_churn_by_market(ds).where("market_id = 2").select(
        "month", "active_customers", "lost_customers", "churn_pct")
    one = churn.customer_churn(ds, Segment(market_id=2))
    assert sorted(by.collect()) == sorted(one.collect())


def test_mrr_bridge_balances(ds):
    for r in churn.mrr_movements(ds).collect():
        assert r["opening_mrr"] + r["new_mrr"] + r["expansion_mrr"] - r["contraction_mrr"] - r["churned_mrr"] == \
            r["closing_mrr"]


def test_recovered_never_exceeds_failed(ds):
    from encore.operators.billing import payment_retry_recovery
    out = payment_retry_recovery(ds)
    assert out.where("recovered > failed_payments").count() == 0
    total = out.agg(F.sum("failed_payments")).first()[0]
    assert total == ds.payments.where(F.lower(F.trim("status")) == "failed").select("payment_id").distinct().count()


def test_retention_never_exceeds_cohort(ds):
    seg = cohorts.retention_all_segments(ds, AS_OF)
    assert seg.where("active_customers > cohort_size").count() == 0
    totals = seg.where("market_id IS NULL AND plan_id IS NULL").select("cohort", "month_offset", "active_customers")
    parts = (seg.where("market_id IS NOT NULL AND plan_id IS NOT NULL")
             .groupBy("cohort", "month_offset").agg(F.sum("active_customers").alias("active_customers")))
    assert sorted(totals.collect()) == sorted(parts.select("cohort", "month_offset",
                                                           F.col("active_customers").cast("bigint")).collect())


def test_cohort_revenue_adds_up(ds):
    total = churn.cohort_ltv(ds).agg(F.sum("revenue")).first()[0]
    paid = (ds.payments.dropDuplicates(["payment_id"]).where(F.lower(F.trim("status")) == "succeeded")
            .join(ds.subscriptions.join(ds.customers, "customer_id").select("subscription_id"), "subscription_id")
            .agg(F.sum("amount")).first()[0])
    assert total == paid


def test_split_keeps_class_shares_and_is_repeatable(ds):
    feats = ml.churn_features(ds, AS_OF)
    s1 = ml.stratified_split(feats)
    s2 = ml.stratified_split(feats.repartition(5))
    assert sorted(s1.select("subscription_id", "split").collect()) == sorted(
        s2.select("subscription_id", "split").collect())
    for row in s1.groupBy("churn").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("split") == "test").alias("t")
                                       ).collect():
        assert row["t"] == math.floor(0.2 * row["n"] + 0.5)


def test_spells_are_separated(ds):
    sp = spells.subscription_spells(ds, AS_OF).toPandas().sort_values(["customer_id", "spell_start"])
    gaps = sp.groupby("customer_id").apply(
        lambda g: (pd.to_datetime(g.spell_start).shift(-1) - pd.to_datetime(g.spell_end)).dt.days.min(),
        include_groups=False).dropna()
    assert (gaps >= 2).all()
    used = ds.subscriptions.where("end_date IS NULL OR end_date >= start_date").count()
    assert sp.periods.sum() == used


def test_approx_active_customers_within_bound(ds):
    est = approx.approx_monthly_active(ds, AS_OF).toPandas().set_index("month")
    exact = cohorts.monthly_active(ds, AS_OF).toPandas().set_index("month")
    assert set(est.index) == set(exact.index)
    rel = (est.active_customers - exact.active_customers).abs() / exact.active_customers
    assert rel.max() <= 0.05


def test_percentiles_within_rank_bound(ds):
    got = approx.approx_minutes_percentiles(ds).toPandas().set_index("market_id")
    rows = ds.activity.join(ds.customers.select("customer_id", "market_id"), "customer_id").toPandas()
    for market, g in rows.groupby("market_id"):
        values = sorted(g.minutes.tolist())
        n = len(values)
        assert got.loc[market, "activity_rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            lo, hi = max(1, math.floor(target - 0.01 * n)), min(n, math.ceil(target + 0.01 * n))
            assert got.loc[market, col] in values[lo - 1:hi]


def test_heavy_hitters_bounds(ds):
    sessions = ds.sessions
    true = sessions.groupBy("customer_id").count().toPandas().set_index("customer_id")["count"]
    n = int(true.sum())
    out = approx.heavy_hitters(sessions, "customer_id", share=0.01, counters=150).toPandas().set_index("customer_id")
    heavy = true[true >= 0.01 * n].index
    assert set(heavy) <= set(out.index)
    for cid, row in out.iterrows():
        assert row.estimate <= true[cid] <= row.estimate + row.error_bound


def test_batch_and_stream_loads_agree(spark, sf001, tmp_path):
    from encore.plans import loads, streams
    batch = loads.daily_activity_load(spark, sf001, str(tmp_path / "batch"))
    stream = streams.activity_feed_stream_load(spark, sf001, str(tmp_path / "stream"))
    cols = ["activity_id", "customer_id", "activity_date", "minutes", "tracks"]
    assert sorted(batch.select(*cols).collect()) == sorted(stream.select(*cols).collect())


def test_odd_data_runs(spark, odd):
    ds = Dataset(spark, odd)
    assert churn.customer_churn(ds).count() > 0
    assert os.path.isdir(odd)


def _merge_by_hand(periods, as_of):
    """Plain sort-and-sweep interval merging, the definition the spells follow."""
    cut = dt.date.fromisoformat(as_of)
    by_customer = {}
    for cust, start, end in periods:
        if end is not None and end < start:
            continue
        by_customer.setdefault(cust, []).append((start, end if end is not None else max(start, cut), end is None))
    out = set()
    for cust, ps in by_customer.items():
        ps.sort()
        cur = None
        for s, e, is_open in ps:
            if cur and s <= cur[1] + dt.timedelta(days=1):
                cur = [cur[0], max(cur[1], e), cur[2] + 1, cur[3] or is_open]
            else:
                if cur:
                    out.add((cust, *cur))
                cur = [s, e, 1, is_open]
        out.add((cust, *cur))
    return out


def test_spells_match_sweep_with_a_hot_customer(spark):
    # Made-up periods: customer 1 holds most rows (nested, repeated, touching,
    # back-to-back and gapped periods); others cover open ends, a reversed
    # period and a period ending on the day it starts.
    d = dt.date
    base = d(2020, 1, 1)
    periods = []
    for i in range(400):
        s = base + dt.timedelta(days=(i * 37) % 900)
        periods.append((1, s, s + dt.timedelta(days=(i * 13) % 20)))
    periods += [(1, d(2024, 1, 1), d(2024, 1, 31)), (1, d(2024, 2, 1), d(2024, 2, 29)),
                (1, d(2024, 3, 2), None), (1, d(2024, 3, 2), d(2024, 3, 2)),
                (2, d(2026, 7, 1), None), (2, d(2025, 1, 1), d(2024, 12, 1)),
                (3, d(2026, 1, 1), d(2026, 1, 1)), (3, d(2026, 1, 2), d(2026, 1, 2)),
                (3, d(2026, 1, 4), d(2026, 2, 1)), (3, d(2026, 1, 4), d(2026, 2, 1))]
    rows = [(n, c, 1, s, e, "active") for n, (c, s, e) in enumerate(periods, start=1)]
    ds = Dataset.of(spark, subscriptions=spark.createDataFrame(rows, SCHEMAS["subscriptions"]))
    got = {tuple(r) for r in spells.subscription_spells(ds, AS_OF).select(
        "customer_id", "spell_start", "spell_end", "periods", "is_open").collect()}
    assert got == _merge_by_hand(periods, AS_OF)
