"""Streaming load of delivered daily listening, and running minutes per day and market.

The first valid delivery of a customer-day wins (earliest ``received_at``,
then larger minutes); every later delivery is rejected however late it
arrives.  That rule needs memory across micro-batches.  The memory is the
sink itself: each micro-batch reads the customer-days that earlier batches
claimed, for the batch's own date range only, and decides its rows with the
same joins and map-side ``min`` as the nightly load.  Everything stays in the
JVM, a restarted batch rewrites only its own partition of the sink, and no
per-key state or Python call grows with the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators.loads import on_dates, select_activity_deliveries

REJECTED_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("activity_date", T.DateType()),
    T.StructField("minutes", T.ShortType()), T.StructField("tracks", T.ShortType()),
    T.StructField("received_at", T.TimestampNTZType()), T.StructField("reason", T.StringType())])


def decide_batch(batch: DataFrame, customers: DataFrame, stored: DataFrame | None,
                 claimed: DataFrame, lo, hi) -> tuple[DataFrame, DataFrame]:
    """Loaded and rejected rows of one micro-batch of feed rows dated ``lo``..``hi``.

    ``stored`` is the activity table that existed before the stream (its days
    are rejected as already loaded) and ``claimed`` the customer-days earlier
    micro-batches loaded (later deliveries of them are rejected).  Both are
    read for the batch's dates only.  Returns ``(chosen, rejected)``:
    ``chosen`` has customer_id, activity_date, minutes, tracks;
    ``rejected`` has the feed columns and a comma-separated ``reason``.
    """
    existing = on_dates(stored, lo, hi) if stored is not None else claimed.where(F.lit(False))
    chosen, rejected = select_activity_deliveries(batch, existing, customers, on_dates(claimed, lo, hi))
    return chosen, rejected.select(*[f.name for f in REJECTED_SCHEMA.fields if f.name != "reason"],
                                   F.concat_ws(",", "reasons").alias("reason"))


def daily_minutes_partials(chosen: DataFrame, customers: DataFrame) -> DataFrame:
    """Listeners and minutes per (activity_date, market_id) of one micro-batch's chosen rows."""
    loaded = chosen.join(customers.select("customer_id", "market_id"), "customer_id")
    return loaded.groupBy("activity_date", "market_id").agg(
        F.count(F.lit(1)).alias("listeners"), F.sum("minutes").cast("bigint").alias("minutes"))
