"""Streaming jobs over the exported tables read as file streams.

Each job runs its stream until everything available has been processed
(``availableNow``), then returns the current result read from its sink.
Passing the same ``target`` again resumes from the stream's checkpoint and
adds only what arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.expr import norm_status
from encore.operators import loads as ld
from encore.operators.ids import next_id
from encore.session import work_dir
from encore.sources.tables import SCHEMAS, Dataset
from encore.streaming import activity as sa
from encore.streaming import payments as sp
from encore.streaming import sessions as ss
from encore.streaming.io import BatchLog, run_available, stream_table


def _schema(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


def activity_feed_stream_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stream the delivered feed into the activity table; return the rows loaded so far.

    Loaded rows go to ``<target>/activity``, rejected rows with their reason to
    ``<target>/rejected``; ids continue after the largest stored id.  Each
    micro-batch checks its rows against the stored activity and against the
    customer-days earlier batches loaded, both read for the batch's dates only.
    """
    target = target or work_dir(spark, "activity_stream")
    ds = Dataset(spark, data_dir)
    base_next = next_id(ds.activity, "activity_id")
    loaded_log = BatchLog(f"{target}/activity", SCHEMAS["activity"])
    rejected_log = BatchLog(f"{target}/rejected", sa.REJECTED_SCHEMA)
    stream = stream_table(spark, data_dir, "activity_feed")
    customers, activity = ds.customers, ds.activity

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        lo, hi = ld.date_range(batch)
        if lo is not None:
            earlier = loaded_log.read(spark).where(F.col("batch_id") < batch_id)
            chosen, rejected = sa.decide_batch(batch, customers, activity, earlier, lo, hi)
            start = max(base_next, next_id(earlier, "activity_id"))
            loaded_log.write(ld.number_activity(chosen, start), batch_id)
            rejected_log.write(rejected, batch_id)
        batch.unpersist()

    run_available(stream, handle, f"{target}/_checkpoint")
    return loaded_log.read(spark).select("activity_id", "customer_id", "activity_date", "minutes", "tracks")


def stream_daily_minutes_by_market(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Running listeners and minutes per day and market from the streamed feed.

    Each micro-batch keeps the first valid delivery of every customer-day not
    claimed by an earlier batch, records those customer-days, and writes its
    per day and market partial totals; the result sums the partials.
    """
    target = target or work_dir(spark, "minutes_stream")
    ds = Dataset(spark, data_dir)
    claims = BatchLog(f"{target}/claimed", _schema("customer_id bigint, activity_date date"))
    log = BatchLog(f"{target}/partials", _schema(
        "activity_date date, market_id smallint, listeners bigint, minutes bigint"))
    stream = stream_table(spark, data_dir, "activity_feed")
    customers = ds.customers

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        lo, hi = ld.date_range(batch)
        if lo is not None:
            earlier = claims.read(spark).where(F.col("batch_id") < batch_id)
            chosen, _ = sa.decide_batch(batch, customers, None, earlier, lo, hi)
            chosen = chosen.persist()
            claims.write(chosen.select("customer_id", "activity_date"), batch_id)
            log.write(sa.daily_minutes_partials(chosen, customers), batch_id)
            chosen.unpersist()
        batch.unpersist()

    run_available(stream, handle, f"{target}/_checkpoint")
    return log.read(spark).groupBy("activity_date", "market_id").agg(
        F.sum("listeners").cast("bigint").alias("listeners"), F.sum("minutes").cast("bigint").alias("minutes"))


def stream_session_starts_hourly(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Sessions, open sessions and distinct customers per hour and device."""
    target = target or work_dir(spark, "sessions_hourly")
    log = BatchLog(f"{target}/partials", _schema(
        "hour timestamp_ntz, device string, customer_id bigint, sessions bigint, open_sessions bigint"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(ss.hourly_partials(batch), batch_id)

    run_available(stream_table(spark, data_dir, "sessions"), handle, f"{target}/_checkpoint")
    return ss.hourly_from_partials(log.read(spark))


def stream_session_counts_late_drop(spark: SparkSession, data_dir: str, target: str | None = None,
                                    lateness_seconds: int = 3600, max_files_per_trigger: int | None = None,
                                    folder: bool = False) -> DataFrame:
    """Hourly session counts; rows arriving over ``lateness_seconds`` behind the latest start seen are dropped.

    The latest start seen is carried from batch to batch in a one-row-per-batch
    log; dropped rows are kept in ``<target>/late`` for inspection.
    """
    target = target or work_dir(spark, "sessions_late")
    counts = BatchLog(f"{target}/counts", _schema("hour timestamp_ntz, sessions bigint"))
    marks = BatchLog(f"{target}/latest", _schema("latest timestamp_ntz"))
    late = BatchLog(f"{target}/late", SCHEMAS["sessions"])
    source = stream_table(spark, data_dir, "sessions", max_files_per_trigger, folder)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        seen = marks.read(spark).where(F.col("batch_id") < batch_id).agg(F.max("latest")).first()[0]
        on_time, dropped = ss.split_late(batch, seen, lateness_seconds)
        counts.write(ss.hourly_counts(on_time), batch_id)
        late.write(dropped, batch_id)
        newest = batch.agg(F.max("started_at")).first()[0]
        latest = max([t for t in (seen, newest) if t is not None], default=None)
        marks.write(spark.createDataFrame([(latest,)], "latest timestamp_ntz"), batch_id)
        batch.unpersist()

    run_available(source, handle, f"{target}/_checkpoint")
    return counts.read(spark).groupBy("hour").agg(F.sum("sessions").cast("bigint").alias("sessions"))


def stream_payment_daily_totals(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Daily attempts by outcome and succeeded amount per currency, payment ids counted once."""
    target = target or work_dir(spark, "payment_totals")
    log = BatchLog(f"{target}/partials", _schema(
        "payment_date date, currency string, attempts bigint, succeeded bigint, failed bigint, refunded bigint, "
        "succeeded_amount decimal(38,2)"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(sp.daily_totals_partials(batch), batch_id)

    run_available(sp.unique_payments(stream_table(spark, data_dir, "payments")), handle, f"{target}/_checkpoint")
    return log.read(spark).groupBy("payment_date", "currency").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("attempts", "succeeded", "failed", "refunded")],
        F.sum("succeeded_amount").cast("decimal(38,2)").alias("succeeded_amount"))


def stream_failed_payment_alerts(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """One alert per customer at their first two failed payments within 30 days."""
    target = target or work_dir(spark, "failure_alerts")
    alerts = BatchLog(f"{target}/alerts", _schema("customer_id bigint, alert_date date, failures bigint"))
    failures = BatchLog(f"{target}/failures", _schema("customer_id bigint, payment_id bigint, payment_date date"))
    subs = Dataset(spark, data_dir).subscriptions.select("subscription_id", "customer_id")
    failed = (stream_table(spark, data_dir, "payments").where(norm_status("status") == "failed")
              .join(subs, "subscription_id").select("customer_id", "payment_id", "payment_date"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        failures.write(batch, batch_id)
        logged, before = failures.read(spark), F.col("batch_id") < batch_id
        batch = logged.where(F.col("batch_id") == batch_id).drop("batch_id")
        alerts.write(sp.failure_alerts(batch, logged.where(before).drop("batch_id"), alerts.read(spark).where(before)), batch_id)

    run_available(failed, handle, f"{target}/_checkpoint")
    return alerts.read(spark).select("customer_id", "alert_date", "failures")


def stream_recovered_payments(spark: SparkSession, data_dir: str, target: str | None = None, days: int = 7,
                              late: str = "1 day") -> DataFrame:
    """Failed payments and the first success of the same subscription within ``days``, null if none came.

    Failures whose days are not over yet are left out, unless they have already been
    recovered; a later run with the same ``target`` adds them.  Rows more than ``late`` behind the
    newest may be dropped.
    """
    target = target or work_dir(spark, "recovered_payments")
    log = BatchLog(f"{target}/recoveries", _schema("payment_id bigint, subscription_id bigint, failed_on date, recovered_on date"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)

    run_available(sp.recoveries(stream_table(spark, data_dir, "payments"), days, late), handle, f"{target}/_checkpoint")
    return log.read(spark).groupBy("payment_id", "subscription_id", "failed_on").agg(F.min("recovered_on").alias("recovered_on"))


STREAM_SESSION_STARTS_HOURLY_SQL = """
SELECT date_trunc('hour', started_at) AS hour, lower(trim(device)) AS device, count(*) AS sessions,
       count(*) FILTER (WHERE ended_at IS NULL) AS open_sessions, count(DISTINCT customer_id) AS customers
FROM sessions GROUP BY ALL
"""

STREAM_PAYMENT_DAILY_TOTALS_SQL = """
SELECT payment_date, upper(trim(currency)) AS currency, count(*) AS attempts,
       count(*) FILTER (WHERE lower(trim(status)) = 'succeeded') AS succeeded,
       count(*) FILTER (WHERE lower(trim(status)) = 'failed') AS failed,
       count(*) FILTER (WHERE lower(trim(status)) = 'refunded') AS refunded,
       CAST(coalesce(sum(amount) FILTER (WHERE lower(trim(status)) = 'succeeded'), 0) AS DECIMAL(38,2))
         AS succeeded_amount
FROM (SELECT DISTINCT * FROM payments) GROUP BY ALL
"""

STREAM_DAILY_MINUTES_BY_MARKET_SQL = """
WITH firsts AS (
  SELECT f.*, row_number() OVER (PARTITION BY f.customer_id, f.activity_date
                                 ORDER BY f.received_at, f.minutes DESC) AS rn
  FROM activity_feed f
  WHERE f.minutes IS NOT NULL AND f.minutes >= 0 AND f.customer_id IN (SELECT customer_id FROM customers))
SELECT f.activity_date, c.market_id, count(*) AS listeners, CAST(sum(f.minutes) AS BIGINT) AS minutes
FROM firsts f JOIN customers c ON c.customer_id = f.customer_id WHERE rn = 1 GROUP BY ALL
"""

STREAM_FAILED_PAYMENT_ALERTS_SQL = """
WITH f AS (SELECT DISTINCT p.payment_id, p.payment_date, s.customer_id FROM payments p
           JOIN subscriptions s ON s.subscription_id = p.subscription_id WHERE lower(trim(p.status)) = 'failed'),
w AS (SELECT a.customer_id, a.payment_date AS d,
             (SELECT count(*) FROM f b WHERE b.customer_id = a.customer_id
                AND b.payment_date BETWEEN a.payment_date - 29 AND a.payment_date) AS n
      FROM (SELECT DISTINCT customer_id, payment_date FROM f) a)
SELECT customer_id, min(d) AS alert_date, arg_min(n, d) AS failures FROM w WHERE n >= 2 GROUP BY customer_id
"""

ACTIVITY_FEED_STREAM_LOAD_KEYS_SQL = """
SELECT customer_id, activity_date, minutes, CAST(minutes // 3 AS SMALLINT) AS tracks FROM (
  SELECT f.*, row_number() OVER (PARTITION BY f.customer_id, f.activity_date
                                 ORDER BY f.received_at, f.minutes DESC) AS rn
  FROM activity_feed f
  WHERE f.minutes IS NOT NULL AND f.minutes >= 0 AND f.customer_id IN (SELECT customer_id FROM customers)
    AND NOT EXISTS (SELECT 1 FROM activity a WHERE a.customer_id = f.customer_id AND a.activity_date = f.activity_date))
WHERE rn = 1
"""

ACTIVITY_FEED_STREAM_LOAD_SQL = f"""
SELECT (SELECT max(activity_id) FROM activity) + row_number() OVER (ORDER BY customer_id, activity_date)
         AS activity_id, customer_id, activity_date, minutes, tracks
FROM ({ACTIVITY_FEED_STREAM_LOAD_KEYS_SQL})
"""

STREAM_SESSION_COUNTS_LATE_DROP_SQL = """
SELECT date_trunc('hour', started_at) AS hour, count(*) AS sessions FROM sessions GROUP BY 1
"""

# Failures are over when the newest failure and the newest success are both more than 7 days and the lateness past them.
STREAM_RECOVERED_PAYMENTS_SQL = """
WITH p AS (SELECT DISTINCT payment_id, subscription_id, payment_date AS d, lower(trim(status)) AS status FROM payments),
f AS (SELECT payment_id, subscription_id, d AS failed_on,
             (SELECT min(s.d) FROM p s WHERE s.status = 'succeeded' AND s.subscription_id = p.subscription_id
                AND s.d BETWEEN p.d AND p.d + 7) AS recovered_on
      FROM p WHERE status = 'failed'),
now AS (SELECT least(max(d) FILTER (status = 'failed'), max(d) FILTER (status = 'succeeded')) - 1 AS mark FROM p)
SELECT f.* FROM f, now WHERE recovered_on IS NOT NULL OR failed_on + 7 < mark
"""
