"""Monthly customer churn, recurring revenue (MRR) and its churn, revenue and LTV.

Activity on a month means being subscribed on its first day.  A subscription
from ``start`` to ``end`` covers the month starts in
``[first month start >= start, month of end]``; an open end is capped at the
last spine month.  Exploding those few month starts and equi-joining replaces
the range join "month between start and end", so the work grows with
subscription-months and no nested-loop join appears.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.expr import (cents, first_month_start_from, half_up_ratio,
                                   mean_truncated, month_start, pct_text)
from encore.model import ALL, Segment
from encore.operators.base import (distinct_payments, month_spine, spine_bounds,
                                   subscriptions_of_customers)
from encore.sources.tables import Dataset


def covered_months(subs: DataFrame, spine: DataFrame, last_month) -> DataFrame:
    """One row per subscription and spine month start it covers (adds ``month``).

    The spine holds one row per calendar month spanned by the data, so its
    size is bounded by the calendar (a dozen rows a year) and it is broadcast.
    """
    lo = first_month_start_from("start_date")
    hi = F.coalesce(F.least(month_start("end_date"), F.lit(last_month)), F.lit(last_month))
    months = F.when(lo <= hi, F.sequence(lo, hi, F.expr("interval 1 month")))
    exploded = subs.withColumn("month", F.explode(months))
    return exploded.join(F.broadcast(spine), "month", "left_semi")


def active_at_month_start(ds: Dataset, seg: Segment = ALL) -> DataFrame:
    """Distinct (month, customer_id) subscribed on the first day of each spine month.

    Status is ignored; the segment filter applies to the customer's market and
    the subscription's plan.
    """
    spine = month_spine(ds)
    last = spine_bounds(ds)
    subs = subscriptions_of_customers(ds, seg).select("customer_id", "start_date", "end_date")
    return covered_months(subs, spine, last).select("month", "customer_id").distinct()


def _flag_lost(active: DataFrame, spine: DataFrame) -> DataFrame:
    """Mark customer-months not followed by the next calendar month.

    ``lead`` runs per customer over its distinct months, so a partition holds at
    most one row per spine month however many subscriptions the customer has.
    Adds ``lost`` and ``next_in_spine``.
    """
    w = Window.partitionBy("customer_id").orderBy("month")
    nxt = F.add_months("month", 1)
    flagged = active.withColumn("lost", F.coalesce(F.lead("month").over(w) != nxt, F.lit(True)))
    spine_next = spine.select(F.add_months("month", -1).alias("month"), F.lit(True).alias("next_in_spine"))
    return flagged.join(F.broadcast(spine_next), "month", "left").withColumn(
        "next_in_spine", F.coalesce("next_in_spine", F.lit(False)))


def customer_churn(ds: Dataset, seg: Segment = ALL) -> DataFrame:
    """Active customers, lost customers and churn % per spine month.

    A month appears only when it has an active customer and its next calendar
    month is in the spine.  Columns: month (yyyy-MM), active_customers,
    lost_customers, churn_pct.
    """
    spine = month_spine(ds)
    active = active_at_month_start(ds, seg)
    flagged = _flag_lost(active, spine).where("next_in_spine")
    per_month = flagged.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if("lost").alias("lost_customers"))
    return per_month.select(
        F.date_format("month", "yyyy-MM").alias("month"), "active_customers", "lost_customers",
        pct_text("lost_customers", "active_customers", 2).alias("churn_pct"))


def customer_churn_by_market(ds: Dataset) -> DataFrame:
    """``customer_churn`` for every market of ``markets`` in one job."""
    spine = month_spine(ds)
    last = spine_bounds(ds)
    subs = subscriptions_of_customers(ds).select("customer_id", "market_id", "start_date", "end_date")
    active = covered_months(subs, spine, last).select("month", "customer_id", "market_id").distinct()
    flagged = _flag_lost(active, spine).where("next_in_spine")
    per_month = flagged.groupBy("market_id", "month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.count_if("lost").alias("lost_customers"))
    markets = ds.catalog("markets").select("market_id", "country")
    return per_month.join(markets, "market_id", "inner").select(
        "market_id", "country", F.date_format("month", "yyyy-MM").alias("month"),
        "active_customers", "lost_customers",
        pct_text("lost_customers", "active_customers", 2).alias("churn_pct"))


def subscription_mrr(ds: Dataset) -> DataFrame:
    """MRR of every subscription: mean succeeded payment, truncated to 6 places, else 0.

    Columns: subscription_id, mrr decimal(38,6), succeeded_payments.
    """
    paid = distinct_payments(ds, "succeeded").groupBy("subscription_id").agg(
        F.sum("amount").alias("_sum"), F.count(F.lit(1)).alias("succeeded_payments"))
    subs = ds.subscriptions.select("subscription_id")
    return subs.join(paid, "subscription_id", "left").select(
        "subscription_id",
        F.coalesce(mean_truncated("_sum", "succeeded_payments"),
                   F.lit(0).cast("decimal(38,6)")).alias("mrr"),
        F.coalesce("succeeded_payments", F.lit(0)).cast("bigint").alias("succeeded_payments"))


def monthly_mrr(ds: Dataset, seg: Segment = ALL) -> DataFrame:
    """Per spine month and customer: the covering subscription that started last, and its MRR.

    Ties on start date go to the higher subscription id.  The winner is found
    with a ``max(struct)`` aggregate, which combines map-side.
    """
    spine = month_spine(ds)
    last = spine_bounds(ds)
    mrr = subscription_mrr(ds).select("subscription_id", "mrr")
    subs = (subscriptions_of_customers(ds, seg)
            .select("subscription_id", "customer_id", "market_id", "start_date", "end_date")
            .join(mrr, "subscription_id", "left"))
    covered = covered_months(subs, spine, last)
    best = covered.groupBy("month", "customer_id").agg(
        F.max(F.struct("start_date", "subscription_id", "mrr", "market_id")).alias("w"))
    return best.select("month", "customer_id", F.col("w.subscription_id").alias("subscription_id"),
                       F.col("w.mrr").cast("decimal(38,6)").alias("mrr"),
                       F.col("w.market_id").alias("market_id"))


def _mrr_churn_rows(ds: Dataset, per_customer: DataFrame, keys: list[str]) -> DataFrame:
    spine = month_spine(ds)
    flagged = _flag_lost(per_customer, spine)
    lost = F.col("lost") & F.col("next_in_spine")
    zero = F.lit(0).cast("decimal(38,6)")
    agg = flagged.groupBy(*keys, "month").agg(
        F.sum("mrr").cast("decimal(38,6)").alias("opening_mrr"),
        F.coalesce(F.sum(F.when(lost, F.col("mrr"))), zero).cast("decimal(38,6)").alias("lost_mrr"))
    def micro(c):
        return (F.col(c) * F.lit(1000000)).cast("decimal(38,0)")

    pct = half_up_ratio(micro("lost_mrr") * 100, micro("opening_mrr"), 2)
    return agg.withColumn("churn_pct", F.when(F.col("opening_mrr") != 0,
                                              F.concat(pct.cast("string"), F.lit("%"))))


def mrr_churn(ds: Dataset, seg: Segment = ALL) -> DataFrame:
    """Opening MRR, MRR lost a month later, and MRR churn % per spine month.

    A month whose next calendar month is not in the spine keeps its row with
    zero loss.  Currencies are added as stored.  Columns: month (yyyy-MM),
    opening_mrr, lost_mrr, churn_pct (NULL when opening MRR is 0).
    """
    rows = _mrr_churn_rows(ds, monthly_mrr(ds, seg), [])
    return rows.select(F.date_format("month", "yyyy-MM").alias("month"),
                       "opening_mrr", "lost_mrr", "churn_pct")


def mrr_churn_by_market(ds: Dataset) -> DataFrame:
    """``mrr_churn`` per market of ``markets``, each in its own currency."""
    rows = _mrr_churn_rows(ds, monthly_mrr(ds), ["market_id"])
    markets = ds.catalog("markets").select("market_id", "currency")
    return rows.join(markets, "market_id", "inner").select(
        "market_id", "currency", F.date_format("month", "yyyy-MM").alias("month"),
        "opening_mrr", "lost_mrr", "churn_pct")


def customer_revenue(ds: Dataset) -> DataFrame:
    """Total succeeded payments per customer over all of their subscriptions.

    Payments are summed per subscription before the join, so the join moves one
    row per paying subscription.  Columns: customer_id, revenue decimal(38,2),
    payments.
    """
    per_sub = distinct_payments(ds, "succeeded").groupBy("subscription_id").agg(
        F.sum("amount").alias("_rev"), F.count(F.lit(1)).alias("_n"))
    subs = ds.subscriptions.select("subscription_id", "customer_id")
    return per_sub.join(subs, "subscription_id", "inner").groupBy("customer_id").agg(
        F.sum("_rev").cast("decimal(38,2)").alias("revenue"),
        F.sum("_n").cast("bigint").alias("payments"))


def cohort_ltv(ds: Dataset, seg: Segment = ALL) -> DataFrame:
    """Customers, realized revenue and revenue per customer of each cohort.

    Non-payers stay in the denominator; only succeeded payments count.
    Columns: cohort (yyyy-MM), customers, revenue, avg_ltv (half-up, 2 places).
    """
    from encore.operators.cohorts import assign_cohorts

    cohorts = assign_cohorts(ds, seg).select("customer_id", "cohort")
    rev = customer_revenue(ds).select("customer_id", "revenue")
    per = cohorts.join(rev, "customer_id", "left").groupBy("cohort").agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"))
    return per.select(
        F.date_format("cohort", "yyyy-MM").alias("cohort"), "customers", "revenue",
        half_up_ratio(cents("revenue"), F.col("customers") * 100, 2).alias("avg_ltv"))


def mrr_movements(ds: Dataset, seg: Segment = ALL) -> DataFrame:
    """Month-start MRR bridge: opening, new, expansion, contraction, churned and closing MRR.

    For each spine month whose previous calendar month is also in the spine,
    every customer's month-start MRR (as in ``monthly_mrr``) is compared with
    the month before: customers appearing bring new MRR, customers gone take
    churned MRR, and the rest expand or contract.  The two months are brought
    together by tagging and grouping, not by a full outer join.
    Columns: month (yyyy-MM), opening_mrr, new_mrr, expansion_mrr,
    contraction_mrr, churned_mrr, closing_mrr.
    """
    spine = month_spine(ds)
    monthly = monthly_mrr(ds, seg)
    cur = monthly.select("customer_id", "month", F.col("mrr").alias("cur"),
                         F.lit(None).cast("decimal(38,6)").alias("prev"))
    prev = monthly.select("customer_id", F.add_months("month", 1).alias("month"),
                          F.lit(None).cast("decimal(38,6)").alias("cur"), F.col("mrr").alias("prev"))
    both = spine.join(F.broadcast(spine.select(F.add_months("month", 1).alias("month"))), "month", "left_semi")
    pairs = (cur.unionByName(prev).join(F.broadcast(both), "month", "left_semi")
             .groupBy("customer_id", "month").agg(F.max("cur").alias("cur"), F.max("prev").alias("prev")))
    zero = F.lit(0).cast("decimal(38,6)")
    c, p = F.col("cur"), F.col("prev")

    def total(expr):
        return F.coalesce(F.sum(expr), zero).cast("decimal(38,6)")

    out = pairs.groupBy("month").agg(
        total(p).alias("opening_mrr"),
        total(F.when(p.isNull(), c)).alias("new_mrr"),
        total(F.when(p.isNotNull() & c.isNotNull() & (c > p), c - p)).alias("expansion_mrr"),
        total(F.when(p.isNotNull() & c.isNotNull() & (c < p), p - c)).alias("contraction_mrr"),
        total(F.when(c.isNull(), p)).alias("churned_mrr"),
        total(c).alias("closing_mrr"))
    return out.select(F.date_format("month", "yyyy-MM").alias("month"), "opening_mrr", "new_mrr",
                      "expansion_mrr", "contraction_mrr", "churned_mrr", "closing_mrr")
