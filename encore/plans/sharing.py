"""Account-sharing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.operators import sharing
from encore.sources.tables import Dataset


def concurrent_session_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriptions with more sessions at once than their plan allows."""
    return sharing.concurrent_session_breaches(Dataset(spark, data_dir))


CONCURRENT_SESSION_BREACHES_SQL = """
WITH runs AS (
  SELECT s.subscription_id, b.customer_id, p.max_sessions, s.started_at, s.ended_at
  FROM sessions s JOIN subscriptions b ON b.subscription_id = s.subscription_id JOIN plans p ON p.plan_id = b.plan_id
  WHERE s.ended_at > s.started_at),
moments AS (SELECT subscription_id, started_at AS since FROM runs UNION SELECT subscription_id, ended_at FROM runs),
spans AS (SELECT *, lead(since) OVER (PARTITION BY subscription_id ORDER BY since) AS until FROM moments),
counted AS (
  SELECT r.subscription_id, r.customer_id, r.max_sessions, t.since, t.until, count(*) AS running
  FROM spans t JOIN runs r ON r.subscription_id = t.subscription_id AND r.started_at <= t.since AND r.ended_at > t.since
  GROUP BY ALL)
SELECT subscription_id, customer_id, max_sessions, max(running) AS peak_sessions, min(since) AS first_breach_at,
       CAST(floor(sum(epoch_us(until) - epoch_us(since)) / 1000000) AS BIGINT) AS seconds_over
FROM counted WHERE running > max_sessions GROUP BY ALL
"""
