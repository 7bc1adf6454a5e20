"""Daily listening: by the plan of the day, its unusual days, and its revisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.expr import month_start
from encore.sources.tables import Dataset


def plan_in_force(rows: DataFrame, date_col: str, subscriptions: DataFrame) -> DataFrame:
    """Add the ``plan_id`` that each row's customer was on at the row's date, or null.

    That is the plan of the latest-started subscription covering the day (ties:
    highest id).  Instead of a range join, every subscription is expanded into the
    months it covers and cut to them.  Of those covering the same days of a month
    only the latest can matter, so a customer's month keeps a short list, however
    many subscriptions overlap, and rows meet it in an equi-join.  The months are many
    times the subscriptions whose size Spark knows, so the join must not broadcast them.
    """
    span = rows.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi")).first()
    low, high = F.lit(span["lo"]).cast("date"), F.lit(span["hi"]).cast("date")
    first, last = F.greatest("start_date", low), F.least(F.coalesce("end_date", high), high)
    months = (subscriptions.withColumns({"_from": first, "_to": last}).where("_from <= _to")
              .select("customer_id", "start_date", "subscription_id", "plan_id", "_from", "_to",
                      F.explode(F.sequence(month_start("_from"), month_start("_to"), F.expr("interval 1 month"))).alias("_month")))
    latest = months.groupBy("customer_id", "_month", F.greatest("_from", "_month").alias("from"),
                            F.least("_to", F.last_day("_month")).alias("to")).agg(
        F.max(F.struct("start_date", "subscription_id", "plan_id")).alias("sub"))
    plans = latest.groupBy("customer_id", "_month").agg(
        F.sort_array(F.collect_list(F.struct("sub", "from", "to")), asc=False).alias("_plans")).hint("merge")
    day = F.col(date_col)
    covering = F.filter("_plans", lambda p: (p["from"] <= day) & (p["to"] >= day))
    return (rows.withColumn("_month", month_start(date_col)).join(plans, ["customer_id", "_month"], "left")
            .withColumn("plan_id", F.get(covering, F.lit(0))["sub"]["plan_id"]).drop("_plans", "_month"))


def listening_by_plan(ds: Dataset) -> DataFrame:
    """Listeners, minutes and tracks per month and the plan in force on each listening day.

    Rows are summed per customer first, so listeners are counted without a
    distinct aggregation.  Columns: month, plan_id, listeners, minutes, tracks.
    """
    rows = plan_in_force(ds.activity.select("customer_id", "activity_date", "minutes", "tracks"), "activity_date",
                         ds.subscriptions)
    per_customer = rows.groupBy(month_start("activity_date").alias("month"), "plan_id", "customer_id").agg(
        F.sum("minutes").alias("minutes"), F.sum("tracks").alias("tracks"), F.max("minutes").alias("_most"))
    return per_customer.groupBy("month", "plan_id").agg(
        F.count_if(F.col("_most") > 0).alias("listeners"), F.sum("minutes").alias("minutes"), F.sum("tracks").alias("tracks"))


def market_days(ds: Dataset) -> DataFrame:
    """Minutes per market and day, with 0 for days without rows since the market's first.

    All markets run to the last day in all of activity.  Columns: market_id, activity_date, minutes.
    """
    markets = ds.catalog("markets").select("market_id").distinct()
    per_day = (ds.activity.join(ds.customers.select("customer_id", "market_id"), "customer_id")
               .join(markets, "market_id", "left_semi").groupBy("market_id", "activity_date").agg(F.sum("minutes").alias("minutes")))
    last = ds.activity.agg(F.max("activity_date").alias("_last"))
    days = (per_day.groupBy("market_id").agg(F.min("activity_date").alias("_first")).join(F.broadcast(last))
            .select("market_id", F.explode(F.sequence("_first", "_last")).alias("activity_date")))
    return days.join(per_day, ["market_id", "activity_date"], "left").withColumn("minutes", F.coalesce("minutes", F.lit(0)))


def median(values: Column, count: int) -> Column:
    """The median of an array of ``count`` numbers."""
    ordered = F.array_sort(values)
    return (F.get(ordered, F.lit((count - 1) // 2)) + F.get(ordered, F.lit(count // 2))) / F.lit(2.0)


def unusual_days(days: DataFrame, group: str, date_col: str, value: str, weeks: int, factor: float) -> DataFrame:
    """Days whose value is far from the same weekday's in the ``weeks`` weeks before.

    ``days`` has every day of a group.  ``expected`` is the median of the earlier
    values and ``spread`` the median of their distances from it; neither is moved
    by a few odd days.  A day is reported if it lies more than ``factor`` spreads
    away; days with a shorter past are not judged.
    """
    before = Window.partitionBy(group, F.dayofweek(date_col)).orderBy(date_col).rowsBetween(-weeks, -1)
    judged = (days.withColumn("_past", F.collect_list(value).over(before)).where(F.size("_past") == weeks)
              .withColumn("expected", median(F.col("_past"), weeks)))
    distances = F.transform("_past", lambda x: F.abs(x - F.col("expected")))
    return (judged.withColumn("spread", median(distances, weeks))
            .where(F.abs(F.col(value) - F.col("expected")) > F.lit(factor) * F.col("spread"))
            .select(group, date_col, value, "expected", "spread"))


VERSION_KEY = ["customer_id", "activity_date"]


def new_versions(feed: DataFrame, stored: DataFrame, customers: DataFrame, history: DataFrame) -> DataFrame:
    """The versions of customer-days that a delivery adds to ``history``.

    Deliveries with null or negative minutes or an unknown customer are left out,
    and of a day's rows received at the same time the one with most minutes counts.
    A day not yet in ``history`` starts with its figure in ``stored`` (ties: highest
    activity id), if it has one.  From there, each figure that differs from the one
    before makes a version.  Deliveries received no later than a day's latest
    version are known already, so a feed can be given again.
    Columns: customer_id, activity_date, version, minutes, valid_from.
    """
    told = (feed.where("minutes >= 0").join(customers.select("customer_id").distinct(), "customer_id", "left_semi")
            .groupBy(*VERSION_KEY, F.col("received_at").alias("valid_from")).agg(F.max("minutes").alias("minutes")))
    told = told.withColumns({"version": F.lit(None).cast("int"), "known": F.lit(False)})
    latest = history.groupBy(*VERSION_KEY).agg(F.max(F.struct("version", "minutes", "valid_from")).alias("_last"))
    latest = latest.select(*VERSION_KEY, "_last.valid_from", "_last.minutes", "_last.version", F.lit(True).alias("known"))
    days = told.select(*VERSION_KEY).distinct()
    first = (stored.groupBy(*VERSION_KEY).agg(F.max_by("minutes", "activity_id").alias("minutes"))
             .join(days, VERSION_KEY, "left_semi").join(latest, VERSION_KEY, "left_anti")
             .select(*VERSION_KEY, F.lit(None).cast("timestamp_ntz").alias("valid_from"), "minutes",
                     F.lit(0).alias("version"), F.lit(False).alias("known")))
    figures = told.unionByName(latest).unionByName(first)
    # A day's starting figure comes first: it is the only one with a version number.
    order = Window.partitionBy(*VERSION_KEY).orderBy(F.col("version").isNull(), "valid_from")
    start = F.first(F.struct("version", "valid_from")).over(order)
    seen = (F.col("_start.version") > 0) & (F.col("valid_from") <= F.col("_start.valid_from"))
    open_now = figures.withColumn("_start", start).where(F.col("known") | ~F.coalesce(seen, F.lit(False)))
    changed = ~F.col("minutes").eqNullSafe(F.lag("minutes").over(order)) & ~F.col("known")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (open_now.withColumn("_new", changed)
            .withColumn("version", F.coalesce("_start.version", F.lit(0)) + F.count_if("_new").over(so_far).cast("int"))
            .where("_new").select(*VERSION_KEY, "version", "minutes", "valid_from"))


def version_periods(history: DataFrame) -> DataFrame:
    """Add ``valid_to``: when the next version of the same customer-day came, null for the latest."""
    following = F.lead("valid_from").over(Window.partitionBy(*VERSION_KEY).orderBy("version"))
    return history.select(*VERSION_KEY, "version", "minutes", "valid_from", following.alias("valid_to"))
