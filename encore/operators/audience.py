"""Distinct listeners over any range of days, from small sketches kept for each day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.expr import month_start
from encore.sources.tables import Dataset

LOG_ENTRIES = 14  # 2 ** 14 entries: a standard error of 0.8% for one sketch


def daily_sketches(ds: Dataset) -> DataFrame:
    """One theta sketch of the customers who listened, per market and day.

    Tasks sketch their own rows and only sketches are shuffled, so neither a busy day nor a
    busy customer weighs more than another.  Columns: market_id, activity_date, listeners.
    """
    heard = ds.activity.where("minutes > 0").join(ds.customers.select("customer_id", "market_id"), "customer_id")
    return heard.groupBy("market_id", "activity_date").agg(
        F.theta_sketch_agg("customer_id", F.lit(LOG_ENTRIES)).alias("listeners"))


def merged(sketches: DataFrame, *by) -> DataFrame:
    """Sketches of all listeners per ``by`` (columns or expressions), however many days they span."""
    return sketches.groupBy(*by).agg(F.theta_union_agg("listeners", F.lit(LOG_ENTRIES)).alias("listeners"))


def monthly_audience(sketches: DataFrame) -> DataFrame:
    """Estimated listeners per market and month, and how many of them had listened the month before.

    Both come from merging and intersecting stored sketches; no listening row is read again.
    Columns: market_id, month, listeners, returning (doubles).
    """
    months = merged(sketches, "market_id", month_start("activity_date").alias("month"))
    before = months.select("market_id", F.add_months("month", 1).alias("month"), F.col("listeners").alias("_before"))
    both = F.theta_sketch_estimate(F.theta_intersection("listeners", "_before"))
    return (months.join(before, ["market_id", "month"], "left")
            .select("market_id", "month", F.theta_sketch_estimate("listeners").cast("double").alias("listeners"),
                    F.coalesce(both, F.lit(0)).cast("double").alias("returning")))
