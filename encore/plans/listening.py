"""Listening jobs: plans in force, unusual days and the history of revised figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import audience, listening
from encore.session import lasting_dir, stable, work_dir
from encore.sources.tables import Dataset, read_or_empty

HISTORY_COLUMNS = "customer_id long, activity_date date, version int, minutes short, valid_from timestamp_ntz"


def listening_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly listening per plan, each day credited to the plan the customer was on."""
    return listening.listening_by_plan(Dataset(spark, data_dir))


def unusual_listening_days(spark: SparkSession, data_dir: str, weeks: int = 12, factor: float = 6) -> DataFrame:
    """Days on which a market's minutes are far from their usual level for the weekday."""
    return listening.unusual_days(listening.market_days(Dataset(spark, data_dir)), "market_id", "activity_date", "minutes",
                                  weeks, factor)


def listening_revisions(spark: SparkSession, data_dir: str, history_path: str | None = None) -> DataFrame:
    """Add the delivered figures to the history of versions, and return it with the time each was valid.

    The history is a table that only grows: a run appends the versions that are
    new, and a version's end is read off the next one.  Giving a feed again
    appends nothing.  It lies in ``history_path``, by default in a folder kept for
    ``data_dir``.  Deliveries are expected in the order in which they were received.
    """
    ds, path = Dataset(spark, data_dir), history_path or lasting_dir(spark, "listening_history", data_dir)
    added = stable(listening.new_versions(ds.activity_feed, ds.activity, ds.customers, read_or_empty(spark, path, HISTORY_COLUMNS)))
    if not added.isEmpty():
        added.write.mode("append").parquet(path)
    return listening.version_periods(read_or_empty(spark, path, HISTORY_COLUMNS))


def approx_monthly_audience(spark: SparkSession, data_dir: str, sketch_path: str | None = None) -> DataFrame:
    """Estimated listeners per market and month, and those who came back from the month before.

    The daily sketches behind it are written to ``sketch_path`` (by default in a new
    folder of the shared one), where ``encore.operators.audience.merged`` answers for any other range of days.
    """
    path = sketch_path or work_dir(spark, "listener_sketches")
    audience.daily_sketches(Dataset(spark, data_dir)).write.mode("overwrite").parquet(path)
    return audience.monthly_audience(spark.read.parquet(path))


LISTENING_BY_PLAN_SQL = """
WITH r AS (SELECT a.*, (SELECT s.plan_id FROM subscriptions s
                        WHERE s.customer_id = a.customer_id AND s.start_date <= a.activity_date
                          AND (s.end_date IS NULL OR s.end_date >= a.activity_date)
                        ORDER BY s.start_date DESC, s.subscription_id DESC LIMIT 1) AS plan_id
           FROM activity a)
SELECT CAST(date_trunc('month', activity_date) AS DATE) AS month, plan_id,
       count(DISTINCT CASE WHEN minutes > 0 THEN customer_id END) AS listeners,
       sum(minutes)::BIGINT AS minutes, sum(tracks)::BIGINT AS tracks
FROM r GROUP BY 1, 2
"""

UNUSUAL_LISTENING_DAYS_SQL = """
WITH t AS (SELECT c.market_id, a.activity_date AS d, sum(a.minutes) AS m
           FROM activity a JOIN customers c ON c.customer_id = a.customer_id
           WHERE c.market_id IN (SELECT market_id FROM markets) GROUP BY 1, 2),
f AS (SELECT market_id, min(d) AS lo FROM t GROUP BY 1),
g AS (SELECT market_id, lo, CAST(unnest(generate_series(lo, (SELECT max(activity_date) FROM activity), INTERVAL 1 DAY)) AS DATE) AS d
      FROM f),
v AS (SELECT g.market_id, g.lo, g.d, coalesce(t.m, 0)::BIGINT AS m FROM g LEFT JOIN t ON t.market_id = g.market_id AND t.d = g.d),
p AS (SELECT a.market_id, a.d, a.m, b.m AS past, median(b.m) OVER (PARTITION BY a.market_id, a.d) AS expected
      FROM v a JOIN v b ON b.market_id = a.market_id AND b.d < a.d AND b.d >= a.d - 84 AND (a.d - b.d) % 7 = 0
      WHERE a.d - 84 >= a.lo)
SELECT market_id, d AS activity_date, m AS minutes, any_value(expected)::DOUBLE AS expected,
       median(abs(past - expected))::DOUBLE AS spread
FROM p GROUP BY market_id, d, m HAVING abs(m - any_value(expected)) > 6 * median(abs(past - expected))
"""

LISTENING_REVISIONS_SQL = """
WITH f AS (SELECT customer_id, activity_date, received_at AS t, max(minutes) AS minutes FROM activity_feed
           WHERE minutes >= 0 AND customer_id IN (SELECT customer_id FROM customers) GROUP BY 1, 2, 3),
s AS (SELECT customer_id, activity_date, NULL::TIMESTAMP AS t, arg_max(minutes, activity_id) AS minutes FROM activity a
      WHERE EXISTS (FROM f WHERE f.customer_id = a.customer_id AND f.activity_date = a.activity_date) GROUP BY 1, 2),
o AS (SELECT *, lag(minutes) OVER (PARTITION BY customer_id, activity_date ORDER BY t NULLS FIRST) AS before
      FROM (FROM f UNION ALL FROM s)),
v AS (SELECT *, row_number() OVER w AS version, lead(t) OVER w AS valid_to FROM o WHERE before IS DISTINCT FROM minutes
      WINDOW w AS (PARTITION BY customer_id, activity_date ORDER BY t NULLS FIRST))
SELECT customer_id, activity_date, version::INTEGER AS version, minutes, t AS valid_from, valid_to FROM v
"""
