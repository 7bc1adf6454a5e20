"""Survival of continuous tenure: how long subscribers stay, counting those who still do."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.expr import as_date
from encore.operators.spells import subscription_spells
from encore.sources.tables import Dataset


def plan_spells(ds: Dataset, as_of) -> DataFrame:
    """Spells started by ``as_of``, with the plan they began on and whether they were lost before it.

    The plan is that of the spell's earliest-started period (ties: lowest
    subscription id).  ``days`` counts the whole spell if it was lost, else its
    days up to ``as_of``.  Columns: customer_id, plan_id, days, lost.
    """
    cut = as_date(as_of)
    begun = (ds.subscriptions.where("end_date IS NULL OR end_date >= start_date")
             .groupBy("customer_id", F.col("start_date").alias("spell_start"))
             .agg(F.min_by("plan_id", "subscription_id").alias("plan_id")))
    spells = subscription_spells(ds, as_of).where(F.col("spell_start") <= cut)
    return spells.join(begun, ["customer_id", "spell_start"]).select(
        "customer_id", "plan_id", (F.datediff(F.least("spell_end", cut), "spell_start") + 1).alias("days"),
        (F.col("spell_end") < cut).alias("lost"))


def survival_curve(spells: DataFrame, group: str, days: str = "days", lost: str = "lost") -> DataFrame:
    """Kaplan-Meier estimate per ``group``: the share staying longer than each tenure at which someone was lost.

    Spells are counted per group and number of days first, so the windows run
    over at most one row for each day of the calendar.  A spell still running
    counts as at risk up to the days observed and never as lost.
    Columns: ``group``, tenure_days, at_risk, lost, survival.
    """
    counts = spells.groupBy(group, F.col(days).alias("tenure_days")).agg(
        F.count(F.lit(1)).alias("_ended"), F.count_if(lost).alias("lost"))
    longest_first = Window.partitionBy(group).orderBy(F.desc("tenure_days"))
    shortest_first = Window.partitionBy(group).orderBy("tenure_days")
    steps = counts.withColumn("at_risk", F.sum("_ended").over(longest_first)).where("lost > 0")
    kept = 1 - F.col("lost") / F.col("at_risk")
    return steps.select(group, "tenure_days", "at_risk", "lost", F.product(kept).over(shortest_first).alias("survival"))
