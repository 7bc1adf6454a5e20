"""Monthly churn forecast: who of a month's subscribers will be gone when the next one starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.expr import as_date, first_month_start_from, month_start, norm_status
from encore.operators import ml
from encore.operators.base import distinct_payments
from encore.session import stable
from encore.sources.tables import Dataset

FORECAST_FEATURES = [*ml.FEATURES, "plan_id", "tenure_days", "recent_minutes", "recent_days", "recent_payments"]


def subscriber_months(ds: Dataset, last) -> DataFrame:
    """Existing customers subscribed on the first of each month up to ``last``, with what was known that day.

    A subscription covers the days from its start to its end, whatever its
    status.  ``days_active`` and ``plan_id`` describe the covering subscription that started last.
    Listening and payments count if dated before the day; the
    ``recent`` features cover the month before it.  Events are summed per
    customer and month before they are accumulated, so a customer's rows are
    bounded by the months of the calendar.
    ``lost`` is 1 if the customer is not subscribed a month later; it means
    nothing for ``last`` itself.
    """
    last = as_date(last)
    known_from = lambda day: F.add_months(month_start(day), 1).alias("month")
    subs = ds.subscriptions.where(F.col("start_date") <= last)
    covered = subs.withColumns({"_from": first_month_start_from("start_date"),
                                "_to": F.least(F.coalesce("end_date", last), last)}).where("_from <= _to")
    current = covered.select(
        "customer_id", F.explode(F.expr("sequence(_from, _to, interval 1 month)")).alias("month"),
        F.struct("start_date", "subscription_id", "plan_id").alias("current"), F.col("start_date").alias("first_start"))
    # A subscription that begins and ends between two firsts still dates the customer's tenure.
    begun = subs.select("customer_id", first_month_start_from("start_date").alias("month"),
                        F.col("start_date").alias("first_start"))
    heard = ds.activity.where(F.col("activity_date") < last).groupBy("customer_id", known_from("activity_date")).agg(
        F.sum("minutes").alias("minutes"), F.count(F.lit(1)).alias("days"))
    paid = (distinct_payments(ds, where=F.col("payment_date") < last)
            .groupBy("subscription_id", known_from("payment_date"))
            .agg(F.count(F.lit(1)).alias("payments"), F.count_if(norm_status("status") == "failed").alias("failed"))
            .join(ds.subscriptions.select("subscription_id", "customer_id"), "subscription_id").drop("subscription_id"))
    events = current
    for more in (begun, heard, paid):
        events = events.unionByName(more, allowMissingColumns=True)
    months = events.groupBy("customer_id", "month").agg(
        F.max("current").alias("current"), F.min("first_start").alias("first_start"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("minutes", "days", "payments", "failed")])

    order = Window.partitionBy("customer_id").orderBy("month")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda c: F.sum(c).over(so_far)
    following = F.lead(F.when(F.col("current").isNotNull(), F.col("month"))).over(order)
    known = months.select(
        "customer_id", "month", "current",
        F.datediff("month", "current.start_date").alias("days_active"), F.col("current.plan_id").alias("plan_id"),
        F.datediff("month", F.min("first_start").over(so_far)).alias("tenure_days"),
        F.coalesce(F.try_divide(total("minutes"), total("days")), F.lit(0.0)).alias("avg_minutes"),
        total("failed").alias("failed_payments"), F.col("minutes").alias("recent_minutes"),
        F.col("days").alias("recent_days"), F.col("payments").alias("recent_payments"),
        F.when(following.eqNullSafe(F.add_months("month", 1)), 0).otherwise(1).alias("lost"))
    return (known.where(F.col("current").isNotNull()).drop("current")
            .join(ds.customers.select("customer_id", "age", "market_id"), "customer_id"))


def churn_forecast(ds: Dataset, month, trees: int = 100, depth: int = 6, seed: int = 42) -> DataFrame:
    """Chance of being lost within the month, for the subscribers of ``month`` and of the month after it.

    A random forest learns from the subscribers of all earlier months.  Where
    these hold no lost or no kept customer, everyone gets their share of lost
    ones, and 0.5 where there are none at all.
    Columns: month, customer_id, lost (null for the later month, whose outcome is open), probability.
    """
    month = as_date(month)
    later = F.add_months(month, 1)
    rows = stable(subscriber_months(ds, later))
    past, asked = rows.where(F.col("month") < month), rows.where(F.col("month") >= month)
    share = past.agg(F.avg("lost")).first()[0]
    if share in (None, 0.0, 1.0):
        scored = asked.withColumn("probability", F.lit(0.5 if share is None else share))
    else:
        model = ml.train_churn_model(past, trees, depth, seed, label="lost", features=FORECAST_FEATURES)
        scored = ml.predict_churn(model, asked, FORECAST_FEATURES)
    return scored.select("month", "customer_id", F.when(F.col("month") < later, F.col("lost")).alias("lost"), "probability")
