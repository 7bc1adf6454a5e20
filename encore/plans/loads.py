"""Load and layout jobs: validated payments, clustered payments, nightly activity."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import loads as ld
from encore.operators.ids import assign_ids, next_id
from encore.session import work_dir
from encore.sources.tables import SCHEMAS, Dataset


def payments_validated_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed, de-duplicated payments that pass validation (quarantine written beside them)."""
    return ld.load_validated_payments(Dataset(spark, data_dir), out_dir or work_dir(spark, "payments_load"))


def table_layout_rewrite(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite payments by month, clustered by status and subscription; read it back unchanged."""
    path = out_dir or work_dir(spark, "payments_by_month")
    ld.rewrite_payments_layout(Dataset(spark, data_dir).payments, path)
    cols = [f.name for f in SCHEMAS["payments"].fields]
    return ld.read_payments_layout(spark, path).select(*cols)


def stored_activity(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """The activity table with the rows that loads have appended under ``target``."""
    base = Dataset(spark, data_dir).activity
    try:
        added = spark.read.schema(SCHEMAS["activity"]).parquet(f"{target}/activity")
        added.limit(1).collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return base
        raise
    return base.unionByName(added)


def daily_activity_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load the delivered feed into the activity table; return the rows added by this run.

    New rows are appended to ``<target>/activity``; the table the job reads as
    already loaded is the stored activity plus that folder, so running the
    same delivery again adds nothing.  Stored days are read only between the
    feed's first and last date.  Rejected rows and their reasons go to
    ``<target>/rejected/run=<id>``.  Ids continue after the largest stored id.
    """
    target = target or work_dir(spark, "activity_load")
    ds = Dataset(spark, data_dir)
    existing = stored_activity(spark, data_dir, target)
    lo, hi = ld.date_range(ds.activity_feed)
    days = ld.on_dates(existing, lo, hi) if lo is not None else existing
    chosen, rejected = ld.select_activity_deliveries(ds.activity_feed, days, ds.customers)
    start = next_id(existing, "activity_id")
    loaded = ld.number_activity(chosen, start)
    loaded.write.mode("append").parquet(f"{target}/activity")
    run = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:6]
    rejected.write.mode("overwrite").parquet(f"{target}/rejected/run={run}")
    stored = spark.read.schema(SCHEMAS["activity"]).parquet(f"{target}/activity")
    return stored.where(F.col("activity_id") >= start)


def assign_surrogate_ids(spark: SparkSession, data_dir: str, start: int | None = None) -> DataFrame:
    """Number every delivered feed row after the largest stored activity id, in arrival order."""
    ds = Dataset(spark, data_dir)
    first = start if start is not None else next_id(ds.activity, "activity_id")
    numbered = assign_ids(ds.activity_feed, ["received_at", "customer_id", "activity_date", "minutes", "tracks"],
                          start=first, id_col="row_id")
    return numbered.select("row_id", "customer_id", "activity_date", "minutes", "tracks", "received_at")


PAYMENTS_VALIDATED_LOAD_SQL = """
SELECT DISTINCT p.payment_id, p.subscription_id, p.method_id, upper(trim(p.currency)) AS currency, p.amount,
       p.payment_date, lower(trim(p.status)) AS status
FROM payments p
WHERE lower(trim(p.status)) IN ('succeeded', 'failed', 'refunded') AND p.amount >= 0
  AND upper(trim(p.currency)) IN (SELECT upper(trim(currency)) FROM markets)
  AND p.method_id IN (SELECT method_id FROM payment_methods)
  AND p.subscription_id IN (SELECT subscription_id FROM subscriptions)
"""

TABLE_LAYOUT_REWRITE_SQL = "SELECT * FROM payments"

DAILY_ACTIVITY_LOAD_KEYS_SQL = """
SELECT customer_id, activity_date, minutes, CAST(minutes // 3 AS SMALLINT) AS tracks FROM (
  SELECT f.*, row_number() OVER (PARTITION BY f.customer_id, f.activity_date
                                 ORDER BY f.received_at, f.minutes DESC) AS rn
  FROM activity_feed f
  WHERE f.minutes IS NOT NULL AND f.minutes >= 0
    AND f.customer_id IN (SELECT customer_id FROM customers)
    AND NOT EXISTS (SELECT 1 FROM activity a WHERE a.customer_id = f.customer_id
                    AND a.activity_date = f.activity_date))
WHERE rn = 1
"""

DAILY_ACTIVITY_LOAD_SQL = f"""
SELECT (SELECT max(activity_id) FROM activity) + row_number() OVER (ORDER BY customer_id, activity_date)
         AS activity_id, customer_id, activity_date, minutes, tracks
FROM ({DAILY_ACTIVITY_LOAD_KEYS_SQL})
"""

ASSIGN_SURROGATE_IDS_SQL = """
SELECT (SELECT max(activity_id) FROM activity)
       + row_number() OVER (ORDER BY received_at NULLS FIRST, customer_id NULLS FIRST, activity_date NULLS FIRST,
                                     minutes NULLS FIRST, tracks NULLS FIRST) AS row_id,
       customer_id, activity_date, minutes, tracks, received_at
FROM activity_feed
"""
