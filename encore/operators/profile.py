"""Customer profile: one row per customer joining the per-customer measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.expr import as_date, month_start
from encore.operators.churn import customer_revenue
from encore.operators.risk import current_subscription, recent_failed_payments
from encore.sources.tables import Dataset


def customer_360(ds: Dataset, as_of) -> DataFrame:
    """Country, cohort, subscription count, current plan, revenue and recent behaviour.

    Every measure is aggregated per customer before it is joined, so all the
    joins are on ``customer_id`` and reuse one partitioning.
    Columns: customer_id, country, cohort, subscriptions, current_plan, revenue,
    avg_minutes_7d, failed_30d.
    """
    cut = as_date(as_of)
    subs = ds.subscriptions.groupBy("customer_id").agg(
        month_start(F.min("start_date")).alias("cohort"), F.count(F.lit(1)).alias("subscriptions"))
    cur = current_subscription(ds, as_of).join(ds.catalog("plans").select("plan_id", "plan_name"), "plan_id", "left")
    act = (ds.activity.where(F.col("activity_date") >= F.date_sub(cut, 7)).groupBy("customer_id")
           .agg(F.avg("minutes").alias("avg_minutes_7d")))
    rev = customer_revenue(ds).select("customer_id", "revenue")
    failed = recent_failed_payments(ds, as_of, 30)
    markets = ds.catalog("markets").select("market_id", "country")
    base = ds.customers.select("customer_id", "market_id").join(markets, "market_id", "left")
    out = (base.join(subs, "customer_id", "left").join(cur.select("customer_id", "plan_name"), "customer_id", "left")
           .join(rev, "customer_id", "left").join(act, "customer_id", "left").join(failed, "customer_id", "left"))
    return out.select(
        "customer_id", "country", "cohort",
        F.coalesce("subscriptions", F.lit(0)).cast("bigint").alias("subscriptions"),
        F.col("plan_name").alias("current_plan"),
        F.coalesce("revenue", F.lit(0).cast("decimal(38,2)")).cast("decimal(38,2)").alias("revenue"),
        F.col("avg_minutes_7d").cast("double").alias("avg_minutes_7d"),
        F.coalesce("failed_payments", F.lit(0)).cast("bigint").alias("failed_30d"))


