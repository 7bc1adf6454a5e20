"""Session streams: hourly starts per device, and hourly counts with late rows dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.expr import norm_text

# The hour a session started in, by its own clock: the session zone plays no part.
_HOUR = "started_at - make_dt_interval(0, 0, minute(started_at), extract(SECOND FROM started_at))"


def hourly_partials(batch: DataFrame) -> DataFrame:
    """Per (hour, device, customer) of one batch: sessions and open sessions.

    Keeping the customer in the partial key lets the reader count distinct
    customers exactly across batches.
    """
    return batch.groupBy(F.expr(_HOUR).alias("hour"), norm_text("device").alias("device"),
                         "customer_id").agg(F.count(F.lit(1)).alias("sessions"),
                                            F.count_if(F.col("ended_at").isNull()).alias("open_sessions"))


def hourly_from_partials(partials: DataFrame) -> DataFrame:
    """Reduce the partial log to sessions, open sessions and distinct customers per (hour, device)."""
    per_customer = partials.groupBy("hour", "device", "customer_id").agg(
        F.sum("sessions").alias("sessions"), F.sum("open_sessions").alias("open_sessions"))
    return per_customer.groupBy("hour", "device").agg(
        F.sum("sessions").cast("bigint").alias("sessions"), F.sum("open_sessions").cast("bigint").alias("open_sessions"),
        F.count(F.lit(1)).alias("customers"))


def split_late(batch: DataFrame, latest_seen, lateness_seconds: int) -> tuple[DataFrame, DataFrame]:
    """Split one micro-batch into on-time and late rows.

    ``latest_seen`` is the largest ``started_at`` of all earlier batches (None
    before the first); rows more than ``lateness_seconds`` behind it are late.
    This is the event-time watermark at micro-batch granularity, applied to the
    raw rows so that late ones can be counted and kept aside.
    """
    if latest_seen is None:
        return batch, batch.limit(0)
    threshold = F.lit(latest_seen.isoformat(sep=" ")).cast("timestamp_ntz") - F.expr(f"INTERVAL {int(lateness_seconds)} SECONDS")
    on_time = F.col("started_at") >= threshold
    return batch.where(on_time), batch.where(~on_time)


def hourly_counts(rows: DataFrame) -> DataFrame:
    """Sessions per hour of ``started_at``."""
    return rows.groupBy(F.expr(_HOUR).alias("hour")).agg(
        F.count(F.lit(1)).alias("sessions"))
