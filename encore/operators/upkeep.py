"""Cohort retention kept up to date by adding and retracting changes.

The state is one table of changes that only grows.  It holds, by ``kind``:

* ``month``: signals of a customer in a month (payments and listening days), added or taken away;
* ``cell``: customers added to or taken from a cohort's month offset;
* ``day``: the delivered figure that a listening day has now, and when it was received;
* ``stored``: the highest id of the listening rows that the first run counted.

A run looks only at customers with a change: it compares the months in which
they were active before and after, and notes the difference in the cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.expr import as_date, month_diff, month_start
from encore.operators.base import distinct_payments
from encore.operators.cohorts import assign_cohorts
from encore.operators.loads import date_range, on_dates
from encore.session import stable
from encore.sources.tables import Dataset

STATE_COLUMNS = "customer_id long, cohort date, date date, month_offset int, amount long, received_at timestamp_ntz, kind string"


def stored_signals(ds: Dataset) -> DataFrame:
    """``customer_id, month, amount``: succeeded payments and days with listening in the stored tables."""
    paid = (distinct_payments(ds, "succeeded").join(ds.subscriptions.select("subscription_id", "customer_id"), "subscription_id")
            .select("customer_id", month_start("payment_date").alias("month")))
    listened = ds.activity.where("minutes > 0").select("customer_id", month_start("activity_date").alias("month"))
    return paid.unionByName(listened).groupBy("customer_id", "month").agg(F.count(F.lit(1)).alias("amount"))


def delivered_days(ds: Dataset, state: DataFrame) -> DataFrame:
    """Listening days whose delivered figure is newer than the one in ``state``.

    The delivery received last counts (ties: more minutes).  Returns ``customer_id,
    date, received_at, minutes`` and ``amount``, the change in the day's signals: a day
    without an earlier delivery had one for each stored row with listening.
    """
    feed = ds.activity_feed.where("minutes >= 0").join(ds.customers.select("customer_id"), "customer_id", "left_semi")
    low, high = date_range(feed)
    keys, newest = ["customer_id", "date"], lambda minutes: F.max(F.struct("received_at", F.col(minutes).cast("long").alias("minutes")))
    latest = feed.withColumnRenamed("activity_date", "date").groupBy(keys).agg(newest("minutes").alias("new"))
    applied = (state.where((F.col("kind") == "day") & F.col("date").between(F.lit(low), F.lit(high)))
               .groupBy(keys).agg(newest("amount").alias("old")))
    last_id = state.where("kind = 'stored'").agg(F.max("amount")).first()[0]
    stored = (on_dates(ds.activity, low, high).where((F.col("minutes") > 0) & (F.col("activity_id") <= F.lit(last_id)))
              .groupBy("customer_id", F.col("activity_date").alias("date")).agg(F.count(F.lit(1)).alias("rows")))
    before = F.when(F.col("old").isNotNull(), (F.col("old.minutes") > 0).cast("long")).otherwise(F.coalesce("rows", F.lit(0)))
    return (latest.join(applied, keys, "left").where("old IS NULL OR new > old").join(stored, keys, "left")
            .select(*keys, "new.received_at", "new.minutes", ((F.col("new.minutes") > 0).cast("long") - before).alias("amount")))


def month_changes(ds: Dataset, signals: DataFrame) -> DataFrame:
    """The ``month`` rows for ``customer_id, month, amount``; customers without a subscription have no cohort and drop out."""
    return (signals.groupBy("customer_id", "month").agg(F.sum("amount").alias("amount")).where("amount != 0")
            .join(assign_cohorts(ds).select("customer_id", "cohort"), "customer_id")
            .select("customer_id", "cohort", F.col("month").alias("date"), "amount", F.lit("month").alias("kind")))


def cell_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """The ``cell`` rows that follow from new ``month`` rows.

    A customer is in a cell while any of its months holds a signal; months before the
    cohort count as offset 0.
    """
    columns = ["customer_id", "cohort", "date", "amount"]
    before = state.where("kind = 'month'").join(changes.select("customer_id").distinct(), "customer_id", "left_semi")
    months = (before.select(*columns, F.col("amount").alias("old")).unionByName(changes.select(*columns, F.lit(0).alias("old")))
              .groupBy("customer_id", "cohort", "date").agg(F.sum("old").alias("old"), F.sum("amount").alias("new")))
    offset = F.greatest(month_diff("cohort", "date"), F.lit(0)).alias("month_offset")
    return (months.groupBy("customer_id", "cohort", offset)
            .agg((F.bool_or(F.col("new") > 0).cast("long") - F.bool_or(F.col("old") > 0).cast("long")).alias("amount"))
            .groupBy("cohort", "month_offset").agg(F.sum("amount").alias("amount")).where("amount != 0")
            .withColumn("kind", F.lit("cell")))


def first_state(ds: Dataset, state: DataFrame) -> DataFrame:
    """State rows that count the stored tables; ``state`` is still empty."""
    months = stable(month_changes(ds, stored_signals(ds)))
    last = ds.activity.agg(F.coalesce(F.max("activity_id"), F.lit(0)).alias("amount")).withColumn("kind", F.lit("stored"))
    return (months.unionByName(cell_changes(state, months), allowMissingColumns=True)
            .unionByName(last, allowMissingColumns=True))


def delivered_state(ds: Dataset, state: DataFrame) -> DataFrame:
    """State rows that bring in the delivered listening; none if all of it is known."""
    days = stable(delivered_days(ds, state))
    months = stable(month_changes(ds, days.select("customer_id", month_start("date").alias("month"), "amount")))
    known = days.select("customer_id", "date", "received_at", F.col("minutes").alias("amount"), F.lit("day").alias("kind"))
    return (known.unionByName(months, allowMissingColumns=True)
            .unionByName(cell_changes(state, months), allowMissingColumns=True))


def retention_counts(state: DataFrame, as_of) -> DataFrame:
    """``cohort, month_offset, active_customers`` in months closed by ``as_of``."""
    closed = F.add_months("cohort", F.col("month_offset")) < month_start(as_date(as_of))
    return (state.where((F.col("kind") == "cell") & closed).groupBy("cohort", "month_offset")
            .agg(F.sum("amount").alias("active_customers")).where("active_customers > 0"))
