"""Revenue recognition: payments earned over the days they pay for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.expr import cents, from_units, half_up_ratio, month_start, norm_currency
from encore.operators.base import distinct_payments
from encore.operators.billing import is_annual
from encore.sources.tables import Dataset


def revenue_recognition(ds: Dataset) -> DataFrame:
    """Billed, earned and deferred revenue per month and currency.

    A succeeded payment pays for a month from its date, or for a year if its plan
    is annual.  By each month's end the share of paid days that have passed is
    earned, rounded to cents, so its months add up to the payment.  Payments alike in
    currency, date, amount and length are counted before they are spread, as
    they are earned alike.  Columns: month, currency, billed, earned, deferred.
    """
    yearly = ds.catalog("plans").where(is_annual()).select("plan_id").distinct()
    annual = (ds.subscriptions.join(yearly, "plan_id", "left_semi").select("subscription_id").distinct()
              .withColumn("_months", F.lit(12)))
    alike = (distinct_payments(ds, "succeeded").join(annual, "subscription_id", "left")
             .groupBy(norm_currency("currency").alias("currency"), "payment_date", cents("amount").alias("cents"),
                      F.coalesce("_months", F.lit(1)).alias("_months")).agg(F.count(F.lit(1)).alias("n")))
    ends = F.add_months("payment_date", F.col("_months"))
    spread = alike.withColumns({"_end": ends, "_days": F.datediff(ends, "payment_date")}).withColumn(
        "month", F.explode(F.sequence(month_start("payment_date"), month_start(F.date_sub("_end", 1)), F.expr("interval 1 month"))))
    elapsed = lambda day: F.greatest(F.lit(0), F.datediff(F.least(day, F.col("_end")), F.col("payment_date")))
    earned_by = lambda day: half_up_ratio(F.col("cents") * elapsed(day), F.col("_days"), 0)
    earned = earned_by(F.add_months("month", 1)) - earned_by(F.col("month"))
    per_month = spread.groupBy("month", "currency").agg(
        F.sum(F.when(F.col("month") == month_start("payment_date"), F.col("cents") * F.col("n")).otherwise(0)).alias("billed"),
        F.sum(earned * F.col("n")).alias("earned"))
    to_date = Window.partitionBy("currency").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    deferred = F.sum(F.col("billed") - F.col("earned")).over(to_date)
    return per_month.select("month", "currency", *[from_units(c, 2).alias(n) for c, n in
                                                   (("billed", "billed"), ("earned", "earned"), (deferred, "deferred"))])
