"""Payment streams: daily totals by outcome, and repeated-failure alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.expr import norm_currency, norm_status


def unique_payments(stream: DataFrame) -> DataFrame:
    """Drop repeated ``payment_id`` rows across the whole stream (state keeps seen ids).

    Repeats may arrive any time later, so no watermark bounds the state; a
    large deployment should use the RocksDB state store provider.
    """
    return stream.dropDuplicates(["payment_id"]).withColumns(
        {"status": norm_status("status"), "currency": norm_currency("currency")})


def daily_totals_partials(batch: DataFrame) -> DataFrame:
    """Attempts by outcome and succeeded amount per (payment_date, currency) of one batch."""
    st = F.col("status")
    return batch.groupBy("payment_date", "currency").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(st == "succeeded").alias("succeeded"),
        F.count_if(st == "failed").alias("failed"), F.count_if(st == "refunded").alias("refunded"),
        F.coalesce(F.sum(F.when(st == "succeeded", F.col("amount"))), F.lit(0)).cast("decimal(38,2)")
        .alias("succeeded_amount"))


WINDOW_DAYS = 30  # two failures within this many days (inclusive) raise an alert


def failure_alerts(failed: DataFrame, earlier: DataFrame, alerted: DataFrame) -> DataFrame:
    """``customer_id, alert_date, failures`` of the customers whom the failures of one batch bring to an alert.

    ``failed`` and ``earlier`` hold ``customer_id, payment_id, payment_date`` of this batch and of those
    before it; ``alerted`` customers raise no second alert.  The alert falls on
    the earliest failure with another one in the ``WINDOW_DAYS`` days up to it.  Such a pair
    has a failure of this batch in it, so only earlier failures near the batch's dates are read.
    """
    low, high = failed.agg(F.min("payment_date"), F.max("payment_date")).first()
    near = earlier.where(F.col("payment_date").between(F.date_sub(F.lit(low), WINDOW_DAYS - 1), F.date_add(F.lit(high), WINDOW_DAYS - 1)))
    open_customers = failed.select("customer_id").distinct().join(alerted, "customer_id", "left_anti")
    days = (failed.unionByName(near).join(open_customers, "customer_id", "left_semi").dropDuplicates(["payment_id"])
            .groupBy("customer_id", "payment_date").agg(F.count(F.lit(1)).alias("rows")))
    up_to = Window.partitionBy("customer_id").orderBy(F.unix_date("payment_date")).rangeBetween(1 - WINDOW_DAYS, 0)
    return (days.withColumn("failures", F.sum("rows").over(up_to)).where("failures >= 2")
            .groupBy("customer_id").agg(F.min(F.struct("payment_date", "failures")).alias("first"))
            .select("customer_id", F.col("first.payment_date").alias("alert_date"), "first.failures"))


def recoveries(payments: DataFrame, days: int, late: str) -> DataFrame:
    """Failed payments of a stream, each with every later success of its subscription within ``days``.

    A failure without one comes out with a null ``recovered_on`` once the watermark has passed
    its last day, so the state of both sides covers ``days`` and the lateness allowed, however
    long the stream runs.  A success on the day of the failure counts.
    """
    def side(status: str, **columns: str) -> DataFrame:
        at = F.col("payment_date").cast("timestamp").alias(f"{status}_at")
        return (payments.where(norm_status("status") == status)
                .select(*[F.col(c).alias(name) for name, c in columns.items()], at).withWatermark(f"{status}_at", late))

    failed = side("failed", payment_id="payment_id", subscription_id="subscription_id", failed_on="payment_date")
    paid = side("succeeded", paid_subscription="subscription_id", recovered_on="payment_date")
    in_time = F.expr(f"succeeded_at BETWEEN failed_at AND failed_at + INTERVAL {int(days)} DAYS")
    return (failed.join(paid, (F.col("subscription_id") == F.col("paid_subscription")) & in_time, "left_outer")
            .select("payment_id", "subscription_id", "failed_on", "recovered_on"))
