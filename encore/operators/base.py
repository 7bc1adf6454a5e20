"""Frames that many reports start from: cleaned payments, linked subscriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.expr import month_start, norm_status
from encore.model import Segment
from encore.sources.tables import Dataset


def distinct_payments(ds: Dataset, status: str | None = None, where=None) -> DataFrame:
    """Payments with repeated rows (same ``payment_id``) collapsed to one.

    ``status`` keeps only that normalized status and ``where`` adds any other
    row predicate; both run before the de-duplication shuffle, so that only
    matching rows move and Parquet can skip the rest at the scan.  Repeats are exact
    copies, so which copy survives does not matter.  The de-duplication
    shuffles on ``payment_id``, which is spread evenly whatever the skew of
    subscriptions or customers.
    """
    pay = ds.payments
    if status is not None:
        pay = pay.where(norm_status("status") == F.lit(status))
    if where is not None:
        pay = pay.where(where)
    return pay.dropDuplicates(["payment_id"])


def subscriptions_of_customers(ds: Dataset, seg: Segment | None = None) -> DataFrame:
    """Subscriptions whose customer exists, with the customer's ``market_id``.

    The segment filter keeps the customer's market and the subscription's plan.
    """
    subs = ds.subscriptions
    cust = ds.customers.select("customer_id", "market_id")
    if seg is not None and seg.market_id is not None:
        cust = cust.where(F.col("market_id") == F.lit(seg.market_id))
    if seg is not None and seg.plan_id is not None:
        subs = subs.where(F.col("plan_id") == F.lit(seg.plan_id))
    return subs.join(cust, "customer_id", "inner")


def month_spine(ds: Dataset) -> DataFrame:
    """First days of the months in which any subscription starts.

    The spine may have gaps; it ignores every filter.
    """
    return ds.subscriptions.select(month_start("start_date").alias("month")).distinct()


def spine_bounds(ds: Dataset):
    """The last spine month, as a Python date (one scalar aggregate)."""
    row = ds.subscriptions.agg(F.max(month_start("start_date")).alias("m")).first()
    return row["m"] if row else None


ROWS_PER_TASK = 1_000_000


def dealt_by(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys``, about ``ROWS_PER_TASK`` of its ``rows`` rows to a partition.

    For grouping or ordering by keys that hardly repeat.  Spark sizes partitions
    by their compressed bytes, and many millions of short keys fit into one,
    which take many times that in a task's memory.  Fewer rows than
    ``ROWS_PER_TASK`` are left as they are.
    """
    return df.repartition(-(-rows // ROWS_PER_TASK), *keys) if rows > ROWS_PER_TASK else df
