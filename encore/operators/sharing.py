"""Account sharing: more sessions running at once than a plan allows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.base import dealt_by
from encore.sources.tables import Dataset


def concurrent_session_breaches(ds: Dataset) -> DataFrame:
    """Subscriptions that at some moment had more running sessions than their plan's ``max_sessions``.

    A session runs from ``started_at`` up to, but not including, ``ended_at``;
    sessions without an end after their start are ignored.  Each is a +1 and a
    -1.  Running totals are built in two levels: over a subscription's days,
    whose number the calendar bounds, and within the days on which the limit can
    be passed at all.  So a subscription with very many sessions is spread over
    its days.  Changes of the same moment count together, as a running total
    takes in all rows of its moment.
    Columns: subscription_id, customer_id, max_sessions, peak_sessions,
    first_breach_at, seconds_over.
    """
    runs = ds.sessions.where(F.col("ended_at") > F.col("started_at"))
    change = lambda at, by: F.struct(F.col(at).alias("at"), F.lit(by).alias("change"))
    rows = 2 * ds.sessions.count()
    moments = dealt_by(runs.select("subscription_id", F.explode(F.array(change("started_at", 1), change("ended_at", -1))).alias("m"))
                       .select("subscription_id", "m.at", "m.change", F.to_date("m.at").alias("day")),
                       rows, "subscription_id", "day")

    by_day = Window.partitionBy("subscription_id").orderBy("day")
    limits = ds.subscriptions.select("subscription_id", "customer_id", "plan_id").join(
        ds.catalog("plans").select("plan_id", "max_sessions"), "plan_id").drop("plan_id")
    totals = moments.groupBy("subscription_id", "day").agg(
        F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("starts"), F.min("at").alias("first_at"))
    days = (dealt_by(totals, rows, "subscription_id")
            .select("subscription_id", "day", "starts", F.lead("first_at").over(by_day).alias("next_day_at"),
                    (F.sum("change").over(by_day) - F.col("change")).alias("opening"))
            .join(limits, "subscription_id").where(F.col("opening") + F.col("starts") > F.col("max_sessions")))

    within = Window.partitionBy("subscription_id", "day").orderBy("at")
    over = (moments.join(days.drop("starts"), ["subscription_id", "day"])
            .withColumn("running", F.col("opening") + F.sum("change").over(within))
            .withColumn("until", F.coalesce(F.lead("at").over(within), F.col("next_day_at")))
            .where(F.col("running") > F.col("max_sessions")))
    total = over.groupBy("subscription_id", "customer_id", "max_sessions").agg(
        F.max("running").alias("peak_sessions"), F.min("at").alias("first_breach_at"),
        F.sum(F.col("until") - F.col("at")).alias("time_over"))
    part = lambda unit: F.extract(F.lit(unit), "time_over")
    seconds = part("DAY") * 86400 + part("HOUR") * 3600 + part("MINUTE") * 60 + F.floor(part("SECOND"))
    return total.withColumn("seconds_over", seconds.cast("bigint")).drop("time_over")
