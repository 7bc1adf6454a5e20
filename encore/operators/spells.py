"""Continuous tenure: merge touching or overlapping periods into spells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.expr import as_date, month_start
from encore.sources.tables import Dataset


def subscription_spells(ds: Dataset, as_of) -> DataFrame:
    """Each customer's periods merged into spells of continuous tenure.

    An open end reads as the later of start and ``as_of``; periods ending
    before they start are ignored.  Periods merge when one starts no later
    than the day after another ends.  Each period ``[start, end]`` becomes a
    +1 on its start day and a -1 on the day after its end; the changes are
    summed per customer and day first, so a customer's rows are bounded by the
    days of the calendar, however many periods they hold.  A running sum over
    those days is the number of periods covering a day: a spell opens where it
    rises from zero and closes the day before it returns to zero.  A period
    ending the day before another starts nets to zero on that day, so the two
    merge.
    Columns: customer_id, spell_start, spell_end, periods, is_open.
    """
    cut = as_date(as_of)
    periods = (ds.subscriptions.where(F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
               .select("customer_id", "start_date", "end_date",
                       F.coalesce("end_date", F.greatest("start_date", cut)).alias("_end")))
    opens = periods.select("customer_id", F.col("start_date").alias("day"), F.lit(1).alias("_delta"),
                           F.lit(1).alias("_starts"), F.col("end_date").isNull().alias("_open"))
    closes = periods.select("customer_id", F.date_add("_end", 1).alias("day"), F.lit(-1).alias("_delta"),
                            F.lit(0).alias("_starts"), F.lit(False).alias("_open"))
    days = opens.unionByName(closes).groupBy("customer_id", "day").agg(
        F.sum("_delta").alias("_delta"), F.sum("_starts").alias("_starts"), F.bool_or("_open").alias("_open"))
    upto = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding,
                                                                         Window.currentRow)
    cover = F.sum("_delta").over(upto)
    rises = F.when((F.col("_cover") > 0) & (F.col("_cover") == F.col("_delta")), 1).otherwise(0)
    numbered = (days.withColumn("_cover", cover).withColumn("_rise", rises)
                .withColumn("_spell", F.sum("_rise").over(upto)))
    return numbered.groupBy("customer_id", "_spell").agg(
        F.min("day").alias("spell_start"),
        F.date_sub(F.max(F.when(F.col("_cover") == 0, F.col("day"))), 1).alias("spell_end"),
        F.sum("_starts").cast("bigint").alias("periods"),
        F.bool_or("_open").alias("is_open")).drop("_spell")


def tenure_by_cohort(ds: Dataset, as_of) -> DataFrame:
    """Mean and longest continuous tenure (days, ends inclusive) per cohort of existing customers."""
    spells = subscription_spells(ds, as_of).join(ds.customers.select("customer_id"), "customer_id", "left_semi")
    per = spells.groupBy("customer_id").agg(
        F.sum(F.datediff("spell_end", "spell_start") + 1).alias("tenure"),
        F.min("spell_start").alias("_first"))
    return per.groupBy(month_start("_first").alias("cohort")).agg(
        F.count(F.lit(1)).alias("customers"), F.avg("tenure").cast("double").alias("avg_tenure_days"),
        F.max("tenure").cast("bigint").alias("max_tenure_days"))
