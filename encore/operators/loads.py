"""Validated loads and storage layout: payments, daily activity, clustered rewrites."""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.expr import month_start, norm_currency, norm_status
from encore.operators.base import distinct_payments
from encore.operators.ids import assign_ids
from encore.sources.tables import SCHEMAS, Dataset

PAYMENT_STATUSES = ("succeeded", "failed", "refunded")


def tag_payments(ds: Dataset) -> DataFrame:
    """Distinct payments with ``reasons``, every reason that speaks against them; an empty array means none.

    Repeated rows collapse to one; status is trimmed and lower-cased, currency
    trimmed and upper-cased.  A payment is quarantined for an unknown status, a
    negative amount, a currency no market uses, an unknown method or a missing
    subscription.
    """
    pay = distinct_payments(ds).withColumns({"status": norm_status("status"), "currency": norm_currency("currency")})
    currencies = ds.small_side("markets", ds.table("markets").select(
        norm_currency("currency").alias("currency")).distinct().withColumn("_cur_ok", F.lit(True)))
    methods = ds.small_side("payment_methods", ds.table("payment_methods").select("method_id").distinct()
                            .withColumn("_method_ok", F.lit(True)))
    subs = ds.subscriptions.select("subscription_id").distinct().withColumn("_sub_ok", F.lit(True))
    flagged = (pay.join(currencies, "currency", "left").join(methods, "method_id", "left")
               .join(subs, "subscription_id", "left"))
    reasons = F.array_compact(F.array(
        F.when(~F.coalesce(F.col("status").isin(*PAYMENT_STATUSES), F.lit(False)), F.lit("invalid_status")),
        F.when(F.col("amount") < 0, F.lit("negative_amount")),
        F.when(F.col("_cur_ok").isNull(), F.lit("unknown_currency")),
        F.when(F.col("_method_ok").isNull(), F.lit("unknown_method")),
        F.when(F.col("_sub_ok").isNull(), F.lit("missing_subscription"))))
    return flagged.select(*[f.name for f in SCHEMAS["payments"].fields], reasons.alias("reasons"))


def validate_payments(ds: Dataset) -> tuple[DataFrame, DataFrame]:
    """The payments of :func:`tag_payments` as ``(kept, quarantined)``; the latter keep their ``reasons``."""
    tagged = tag_payments(ds)
    return tagged.where(F.size("reasons") == 0).drop("reasons"), tagged.where(F.size("reasons") > 0)


def load_validated_payments(ds: Dataset, out_dir: str) -> DataFrame:
    """Write every payment once, clean or quarantined, to ``<out_dir>/payments``; return the clean ones.

    The folders ``outcome=clean`` and ``outcome=quarantined`` are filled by one job,
    so the checks run once.  The table is replaced on every run, so a rerun never
    duplicates rows.
    """
    path, outcome = f"{out_dir}/payments", F.when(F.size("reasons") == 0, "clean").otherwise("quarantined")
    tag_payments(ds).withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(path)
    schema = T.StructType([*SCHEMAS["payments"].fields, T.StructField("outcome", T.StringType())])
    return ds.spark.read.schema(schema).parquet(path).where("outcome = 'clean'").drop("outcome")


ROWS_PER_FILE = 2_000_000


def write_clustered(df: DataFrame, path: str, partition_col: str, partition_expr, sort_by: list[Column],
                    num_partitions: int | None = None) -> None:
    """Write ``df`` partitioned by ``partition_expr`` and clustered by ``sort_by`` inside.

    Range partitioning on (partition key, sort keys) splits a large partition
    value over several tasks and keeps neighbouring keys in the same files, so
    Parquet min/max statistics let filters on the sort keys skip row groups,
    while the directory layout lets filters on the partition key skip files.
    There is one task for every ``ROWS_PER_FILE`` rows, so files keep their size as
    the table grows.
    """
    n = num_partitions or math.ceil(df.count() / ROWS_PER_FILE) or 1
    keyed = df.withColumn(partition_col, partition_expr)
    order = [F.col(partition_col), *sort_by]
    (keyed.repartitionByRange(n, *order).sortWithinPartitions(*order)
     .write.mode("overwrite").partitionBy(partition_col).parquet(path))


def rewrite_payments_layout(payments: DataFrame, path: str, num_partitions: int | None = None) -> None:
    """Lay payments out by month of ``payment_date``, clustered by status and subscription."""
    write_clustered(payments, path, "payment_month", month_start("payment_date"),
                    [norm_status("status"), F.col("subscription_id")], num_partitions)


def read_payments_layout(spark: SparkSession, path: str, date_from=None, date_to=None) -> DataFrame:
    """Read the clustered payments; a date range becomes a partition filter too.

    Filters on ``payment_date`` alone cannot prune directories, so the range is
    also stated on ``payment_month``, which Spark turns into partition pruning.
    """
    schema = T.StructType(SCHEMAS["payments"].fields + [T.StructField("payment_month", T.DateType())])
    df = spark.read.schema(schema).parquet(path)
    if date_from is not None:
        d = F.lit(_dt.date.fromisoformat(str(date_from)))
        df = df.where((F.col("payment_month") >= F.trunc(d, "month")) & (F.col("payment_date") >= d))
    if date_to is not None:
        d = F.lit(_dt.date.fromisoformat(str(date_to)))
        df = df.where((F.col("payment_month") <= F.trunc(d, "month")) & (F.col("payment_date") <= d))
    return df


ACTIVITY_COLUMNS = ["activity_id", "customer_id", "activity_date", "minutes", "tracks"]


def date_range(df: DataFrame):
    """Smallest and largest ``activity_date`` of ``df`` (``(None, None)`` when empty)."""
    row = df.agg(F.min("activity_date").alias("lo"), F.max("activity_date").alias("hi")).first()
    return row["lo"], row["hi"]


def on_dates(df: DataFrame, lo, hi) -> DataFrame:
    """Rows of ``df`` dated within ``[lo, hi]``; a plain predicate, so it reaches the Parquet scan."""
    return df.where(F.col("activity_date").between(F.lit(lo), F.lit(hi)))


def select_activity_deliveries(feed: DataFrame, existing: DataFrame, customers: DataFrame,
                               claimed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Pick the customer-days to load from a delivery of daily listening.

    Rows with null or negative minutes or an unknown customer are rejected; a
    customer-day already in ``existing`` is skipped; a customer-day in
    ``claimed`` (loaded from an earlier part of the same feed) rejects the row
    as a later delivery; of the remaining rows of a customer-day the one
    received first (ties: larger minutes) is loaded and the others are
    rejected as later deliveries.  Returns ``(chosen, rejected)``: ``chosen``
    has customer_id, activity_date, minutes, tracks (= minutes div 3) and
    ``rejected`` the feed columns plus ``reasons``.
    """
    known = customers.select("customer_id").distinct().withColumn("_known", F.lit(True))
    loaded = existing.select("customer_id", "activity_date").distinct().withColumn("_loaded", F.lit(True))
    tagged = feed.join(known, "customer_id", "left").join(loaded, ["customer_id", "activity_date"], "left")
    checks = [F.when(F.col("minutes").isNull(), F.lit("null_minutes")),
              F.when(F.col("minutes") < 0, F.lit("negative_minutes")),
              F.when(F.col("_known").isNull(), F.lit("unknown_customer")),
              F.when(F.col("_loaded").isNotNull(), F.lit("day_already_loaded"))]
    if claimed is not None:
        taken = claimed.select("customer_id", "activity_date").distinct().withColumn("_claimed", F.lit(True))
        tagged = tagged.join(taken, ["customer_id", "activity_date"], "left")
        checks.append(F.when(F.col("_claimed").isNotNull(), F.lit("later_delivery")))
    first_reasons = F.array_compact(F.array(*checks))
    tagged = tagged.withColumn("reasons", first_reasons)
    feed_cols = [f.name for f in SCHEMAS["activity_feed"].fields]
    # Identical deliveries collapse to one row with a multiplicity before the
    # per-key choice, and the choice itself is a ``min`` that combines
    # map-side, so a customer-day delivered many times never lands whole in
    # one task.
    copies = tagged.where(F.size("reasons") == 0).groupBy(*feed_cols).agg(F.count(F.lit(1)).alias("_n"))
    order = F.struct(F.col("received_at"), (-F.col("minutes").cast("int")).alias("_m"),
                     F.col("tracks").isNull().alias("_tn"), (-F.col("tracks").cast("int")).alias("_t"))
    best = copies.groupBy("customer_id", "activity_date").agg(
        F.min(F.struct(order.alias("o"), F.col("minutes"))).alias("_best"))
    chosen = best.select("customer_id", "activity_date", F.col("_best.minutes").alias("minutes"),
                         F.floor(F.col("_best.minutes") / 3).cast("short").alias("tracks"))
    ranked = copies.join(best.select("customer_id", "activity_date", F.col("_best.o").alias("_o")),
                         ["customer_id", "activity_date"])
    extra = F.when(order.eqNullSafe(F.col("_o")), F.col("_n") - 1).otherwise(F.col("_n"))
    later = (ranked.withColumn("_k", extra).where(F.col("_k") > 0)
             .select(*feed_cols, F.explode(F.sequence(F.lit(1), F.col("_k"))).alias("_copy"))
             .select(*feed_cols, F.array(F.lit("later_delivery")).alias("reasons")))
    rejected = tagged.where(F.size("reasons") > 0).select(*feed_cols, "reasons").unionByName(later)
    return chosen, rejected


def number_activity(chosen: DataFrame, start: int) -> DataFrame:
    """Give chosen customer-days ids ``start, start + 1, ...`` in (customer, date) order."""
    numbered = assign_ids(chosen, ["customer_id", "activity_date"], start=start, id_col="activity_id")
    return numbered.select(*ACTIVITY_COLUMNS)
