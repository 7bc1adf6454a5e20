"""Customer value forecast: revenue of the coming months, learned from an earlier period of the same length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.expr import as_date
from encore.operators.base import distinct_payments
from encore.operators.billing import is_annual
from encore.session import stable
from encore.sources.tables import Dataset

# A customer's group: yearly or monthly payer, still subscribed or not, and days since the last payment up to these.
RECENCY = (31, 62, 93, 185, 370)
GROUP = ["annual", "subscribed", "recency"]
PRIOR_CUSTOMERS = 10  # a group's mean counts as much as the mean of all similar ones from this many customers on


def customer_payments(ds: Dataset) -> DataFrame:
    """Succeeded payments with their customer and the months they pay for (12 on annual plans, else 1)."""
    yearly = ds.catalog("plans").where(is_annual()).select("plan_id").distinct().withColumn("months", F.lit(12))
    subs = ds.subscriptions.select("subscription_id", "customer_id", "plan_id").join(yearly, "plan_id", "left")
    return (distinct_payments(ds, "succeeded").join(subs, "subscription_id")
            .select("customer_id", "payment_date", "amount", F.coalesce("months", F.lit(1)).alias("months")))


def paying_customers(ds: Dataset, payments: DataFrame, day, months: int) -> DataFrame:
    """Customers who paid before ``day``, by what was known then, with their revenue of the ``months`` from it.

    ``rate`` is what a month has cost them on average.  A subscription whose end lies
    on ``day`` or later counts as running, as its end was not known yet.
    """
    day, before = as_date(day), F.col("payment_date") < as_date(day)
    inside = ~before & (F.col("payment_date") < F.add_months(day, months))
    paid = payments.groupBy("customer_id").agg(
        F.sum(F.when(before, F.col("amount"))).alias("_past"), F.sum(F.when(before, F.col("months"))).alias("_months"),
        F.max(F.when(before, F.struct("payment_date", "months"))).alias("_last"),
        F.coalesce(F.sum(F.when(inside, F.col("amount"))), F.lit(0)).cast("decimal(38,2)").alias("revenue"))
    running = (ds.subscriptions.where((F.col("start_date") < day) & (F.col("end_date").isNull() | (F.col("end_date") >= day)))
               .select("customer_id").distinct().withColumn("subscribed", F.lit(True)))
    age = F.datediff(day, "_last.payment_date")
    return (paid.where(F.col("_last").isNotNull()).join(ds.customers.select("customer_id"), "customer_id", "left_semi")
            .join(running, "customer_id", "left")
            .select("customer_id", "revenue", (F.greatest("_past", F.lit(0)) / F.col("_months")).cast("double").alias("rate"),
                    (F.col("_last.months") > 1).alias("annual"), F.coalesce("subscribed", F.lit(False)).alias("subscribed"),
                    sum((age > limit).cast("int") for limit in RECENCY).alias("recency")))


def customer_value_forecast(ds: Dataset, day, months: int = 12) -> DataFrame:
    """Expected revenue of the ``months`` from ``day`` for every customer who paid before it.

    Customers who had paid by the start of the period before are grouped by how they
    stood then.  Their sums and counts say how many months' worth a group goes on to
    pay; small groups lean on all that were equally subscribed.  A customer is
    expected to pay that many times their own monthly rate.  Without customers to
    learn from, half the months are expected of those still subscribed.
    Columns: customer_id, expected_revenue, revenue (what has been paid since ``day``).
    """
    payments = stable(customer_payments(ds))
    earlier = paying_customers(ds, payments, F.add_months(as_date(day), -months), months).where("rate > 0")
    groups = earlier.groupBy(*GROUP).agg(F.sum(F.col("revenue").cast("double") / F.col("rate")).alias("paid"),
                                         F.count(F.lit(1)).alias("n"))
    overall = groups.groupBy("subscribed").agg((F.sum("paid") / F.sum("n")).alias("usual"))
    own = (groups.join(overall, "subscribed")  # at most one row for each way to stand
           .withColumn("worth", (F.col("paid") + PRIOR_CUSTOMERS * F.col("usual")) / (F.col("n") + PRIOR_CUSTOMERS)))
    unknown = F.when(F.col("subscribed"), months / 2).otherwise(0.0)
    return (paying_customers(ds, payments, day, months)
            .join(F.broadcast(own.select(*GROUP, "worth")), GROUP, "left").join(F.broadcast(overall), "subscribed", "left")
            .select("customer_id", (F.col("rate") * F.coalesce("worth", "usual", unknown)).alias("expected_revenue"), "revenue"))
