"""First-subscription cohorts and their month-by-month retention."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.expr import as_date, half_up_ratio, month_diff, month_start, norm_status
from encore.model import ALL, Segment
from encore.sources.tables import Dataset


def assign_cohorts(ds: Dataset, seg: Segment = ALL, before=None) -> DataFrame:
    """Each existing customer's first subscription, cohort month and plan.

    The first subscription is the earliest start (ties: lowest id), found with
    a ``min(struct)`` aggregate that combines map-side before the shuffle.  The
    plan filter tests that first plan; ``before`` keeps cohorts earlier than
    its month.  Columns: customer_id, cohort, first_subscription_id, plan_id,
    market_id.
    """
    first = ds.subscriptions.groupBy("customer_id").agg(
        F.min(F.struct("start_date", "subscription_id", "plan_id")).alias("f"))
    cust = ds.customers.select("customer_id", "market_id")
    if seg.market_id is not None:
        cust = cust.where(F.col("market_id") == F.lit(seg.market_id))
    out = first.join(cust, "customer_id", "inner").select(
        "customer_id", month_start("f.start_date").alias("cohort"),
        F.col("f.subscription_id").alias("first_subscription_id"),
        F.col("f.plan_id").alias("plan_id"), "market_id")
    if seg.plan_id is not None:
        out = out.where(F.col("plan_id") == F.lit(seg.plan_id))
    if before is not None:
        out = out.where(F.col("cohort") < month_start(as_date(before)))
    return out


def cohort_sizes(cohorts: DataFrame) -> DataFrame:
    """Customers per cohort; ``assign_cohorts`` is unique per customer."""
    return cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("customers"))


def active_months(ds: Dataset, as_of) -> DataFrame:
    """Distinct (customer_id, month) with a succeeded payment or listening > 0.

    Only months before the month of ``as_of`` count.  Payments reach their
    customer through the subscription; payments of missing subscriptions drop
    out.  Both sides are reduced to distinct keys before they meet, so repeated
    payments and rows need no separate de-duplication.
    """
    cutoff = month_start(as_date(as_of))
    paid = (ds.payments.where((norm_status("status") == "succeeded") & (F.col("payment_date") < cutoff))
            .select("subscription_id", month_start("payment_date").alias("month")).distinct()
            .join(ds.subscriptions.select("subscription_id", "customer_id"), "subscription_id")
            .select("customer_id", "month"))
    listened = (ds.activity.where((F.col("minutes") > 0) & (F.col("activity_date") < cutoff))
                .select("customer_id", month_start("activity_date").alias("month")))
    return paid.unionByName(listened).distinct()


def retention_activity(ds: Dataset, as_of, cohorts: DataFrame) -> DataFrame:
    """Distinct (customer, cohort, month_offset); signals before the cohort count as 0."""
    act = active_months(ds, as_of)
    return (cohorts.join(act, "customer_id", "inner")
            .select("customer_id", "cohort",
                    F.greatest(month_diff("cohort", "month"), F.lit(0)).alias("month_offset"),
                    *[c for c in ("market_id", "plan_id") if c in cohorts.columns])
            .distinct())


def cohort_retention(ds: Dataset, as_of, seg: Segment = ALL) -> DataFrame:
    """Active customers per cohort and month offset (every offset, not only 0-6)."""
    cohorts = assign_cohorts(ds, seg, before=as_of).select("customer_id", "cohort")
    return (retention_activity(ds, as_of, cohorts)
            .groupBy("cohort", "month_offset")
            .agg(F.count(F.lit(1)).alias("active_customers")))


def retention_matrix(ds: Dataset, as_of, seg: Segment = ALL, horizon: int = 6) -> DataFrame:
    """Percent-string retention matrix, one row per cohort.

    Columns: cohort (yyyy-MM), country, plan, cohort_size, month_0..month_<horizon>.
    Month 0 is 100.0%; other cells are the share active at that offset with one
    decimal, or an em dash when nobody was active.
    """
    cohorts = assign_cohorts(ds, seg, before=as_of).select("customer_id", "cohort")
    sizes = cohort_sizes(cohorts).withColumnRenamed("customers", "cohort_size")
    counts = cohort_retention(ds, as_of, seg).where(F.col("month_offset").between(1, horizon))
    wide = counts.groupBy("cohort").agg(*[
        F.max(F.when(F.col("month_offset") == k, F.col("active_customers"))).alias(f"_m{k}")
        for k in range(1, horizon + 1)])
    grid = sizes.join(wide, "cohort", "left")
    cells = []
    for k in range(1, horizon + 1):
        pct = F.concat(half_up_ratio(F.col(f"_m{k}") * 100, "cohort_size", 1).cast("string"), F.lit("%"))
        cells.append(F.when(F.col(f"_m{k}") > 0, pct).otherwise(F.lit("—")).alias(f"month_{k}"))
    country, plan = _segment_labels(ds, seg)
    return grid.select(
        F.date_format("cohort", "yyyy-MM").alias("cohort"), F.lit(country).cast("string").alias("country"),
        F.lit(plan).cast("string").alias("plan"), "cohort_size",
        F.lit("100.0%").alias("month_0"), *cells)


def _segment_labels(ds: Dataset, seg: Segment) -> tuple[str | None, str | None]:
    """The segment's country and plan labels (GLOBAL / ALL when unset).

    A set filter is looked up in its catalog table: one value from a fixed-size
    dimension, read on the driver.
    """
    country, plan = "GLOBAL", "ALL"
    if seg.market_id is not None:
        row = ds.catalog("markets").where(F.col("market_id") == seg.market_id).select("country").first()
        country = row[0] if row else None
    if seg.plan_id is not None:
        row = ds.catalog("plans").where(F.col("plan_id") == seg.plan_id).select("plan_name").first()
        plan = row[0] if row else None
    return country, plan


def retention_all_segments(ds: Dataset, as_of, horizon: int = 6) -> DataFrame:
    """Retention counts for every (market, first plan) segment plus all totals.

    Each customer is counted in four segments: its own (market, plan), its
    market with plan NULL, its plan with market NULL, and the grand total.
    Rows exist for offsets 0..horizon, with 0 where nobody was active.
    Columns: market_id, plan_id, cohort, month_offset, cohort_size, active_customers.
    """
    cohorts = assign_cohorts(ds, ALL, before=as_of).select("customer_id", "cohort", "market_id", "plan_id")
    seg = F.explode(F.array(
        F.struct(F.col("market_id").alias("m"), F.col("plan_id").alias("p")),
        F.struct(F.col("market_id").alias("m"), F.lit(None).cast("short").alias("p")),
        F.struct(F.lit(None).cast("short").alias("m"), F.col("plan_id").alias("p")),
        F.struct(F.lit(None).cast("short").alias("m"), F.lit(None).cast("short").alias("p"))))
    sizes = (cohorts.select("cohort", seg.alias("s"))
             .groupBy(F.col("s.m").alias("market_id"), F.col("s.p").alias("plan_id"), "cohort")
             .agg(F.count(F.lit(1)).alias("cohort_size")))
    act = (retention_activity(ds, as_of, cohorts)
           .where(F.col("month_offset") <= horizon)
           .select("cohort", "month_offset", seg.alias("s"))
           .groupBy(F.col("s.m").alias("market_id"), F.col("s.p").alias("plan_id"), "cohort", "month_offset")
           .agg(F.count(F.lit(1)).alias("active_customers")))
    grid = sizes.withColumn("month_offset", F.explode(F.sequence(F.lit(0), F.lit(horizon))))
    keys = ["market_id", "plan_id", "cohort", "month_offset"]
    joined = grid.join(act, [grid[k].eqNullSafe(act[k]) for k in keys], "left")
    return joined.select(*[grid[k] for k in keys], grid["cohort_size"],
                         F.coalesce(act["active_customers"], F.lit(0)).cast("bigint").alias("active_customers"))


def monthly_active(ds: Dataset, as_of) -> DataFrame:
    """Distinct active customers per closed month, with payers and listeners apart.

    Each source is reduced to distinct customer-months, tagged, and the tags
    are combined per customer-month, so one shuffle by (customer, month)
    serves all three counts.  Columns: month, active_customers, payers, listeners.
    """
    cutoff = month_start(as_date(as_of))
    paid = (ds.payments.where((norm_status("status") == "succeeded") & (F.col("payment_date") < cutoff))
            .select("subscription_id", month_start("payment_date").alias("month")).distinct()
            .join(ds.subscriptions.select("subscription_id", "customer_id"), "subscription_id")
            .select("customer_id", "month", F.lit(True).alias("pays"), F.lit(False).alias("listens")))
    listened = (ds.activity.where((F.col("minutes") > 0) & (F.col("activity_date") < cutoff))
                .select("customer_id", month_start("activity_date").alias("month"),
                        F.lit(False).alias("pays"), F.lit(True).alias("listens")))
    per = paid.unionByName(listened).groupBy("customer_id", "month").agg(
        F.bool_or("pays").alias("pays"), F.bool_or("listens").alias("listens"))
    return per.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if("pays").alias("payers"), F.count_if("listens").alias("listeners"))
