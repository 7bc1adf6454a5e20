"""The churn forecast: what is known on each month's first day, and whether the forecast ranks customers well."""

import datetime as dt

from pyspark.sql import functions as F

from encore.operators import ml as model
from encore.operators.forecast import churn_forecast, subscriber_months
from encore.plans import ml
from tests.golden import golden

D = dt.date.fromisoformat


def test_subscribers_of_each_month(spark):
    rows = {(r.customer_id, str(r.month)[:7]): r for r in subscriber_months(golden(spark), "2026-06-01").collect()}
    assert sorted(m for c, m in rows if c == 2) == ["2026-02", "2026-03", "2026-04", "2026-05", "2026-06"]
    assert [rows[4, m].lost for m in ("2026-02", "2026-03")] == [0, 1] and (4, "2026-04") not in rows
    may, june = rows[1, "2026-05"], rows[1, "2026-06"]
    assert (may.days_active, may.avg_minutes, may.failed_payments, june.failed_payments) == (181, 20.0, 0, 1)
    assert (rows[2, "2026-04"].days_active, rows[2, "2026-04"].tenure_days) == (0, 60)


def test_features_ignore_everything_later(spark):
    ds, day = golden(spark), F.lit(D("2026-05-01"))
    blind = ds.with_table("activity", ds.activity.where(F.col("activity_date") < day)).with_table(
        "payments", ds.payments.where(F.col("payment_date") < day)).with_table(
        "subscriptions", ds.subscriptions.where(F.col("start_date") <= day).withColumns(
            {"status": F.lit("?"), "end_date": F.when(F.col("end_date") < day, F.col("end_date"))}))
    known = lambda d: sorted(map(str, subscriber_months(d, "2026-06-01").where(F.col("month") <= day).drop("lost").collect()))
    assert known(ds) == known(blind) != []


def test_without_earlier_months_everyone_gets_even_odds(spark):
    got = churn_forecast(golden(spark), "2025-11-01").collect()
    assert {(str(r.month), r.customer_id, r.lost, r.probability) for r in got} == {
        ("2025-11-01", 1, 0, 0.5), ("2025-12-01", 1, None, 0.5), ("2025-12-01", 3, None, 0.5)}


def test_lost_customers_rank_higher(spark, sf001, tmp_path):
    got = ml.churn_forecast(spark, sf001, out_dir=str(tmp_path / "out")).toPandas()
    lost, kept = got.probability[got.lost == 1], got.probability[got.lost == 0]
    wins = sum((p > kept).sum() + (p == kept).sum() / 2 for p in lost)
    assert len(lost) >= 50 and wins / (len(lost) * len(kept)) > 0.55
    open_month = spark.read.parquet(str(tmp_path / "out")).where("month = '2026-06-01'")
    assert open_month.count() > 0 and open_month.where("lost IS NOT NULL").count() == 0


def test_training_rows_are_dealt_by_their_number(spark, monkeypatch):
    dealt, stable = [], model.stable
    monkeypatch.setattr(model, "TRAINING_ROWS_PER_TASK", 100, raising=False)
    monkeypatch.setattr(model, "stable", lambda df: dealt.append(stable(df)) or dealt[-1])
    rows = spark.range(1000).coalesce(1).select((F.col("id") % 90).alias("age"), (F.col("id") % 7 % 2).alias("churn"))
    model.train_churn_model(rows, trees=2, depth=2, features=["age"])
    assert [r["count"] for r in dealt[0].groupBy(F.spark_partition_id()).count().collect()] == [100] * 10
