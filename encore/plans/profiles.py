"""Tenure, customer profile and approximate summary jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore import DEFAULT_AS_OF
from encore.operators import approx, paths, profile, spells, survival
from encore.sources.tables import Dataset


def subscription_spells(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Continuous spells of tenure per customer."""
    return spells.subscription_spells(Dataset(spark, data_dir), as_of)


def tenure_by_cohort(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean and longest continuous tenure per cohort."""
    return spells.tenure_by_cohort(Dataset(spark, data_dir), as_of)


def tenure_survival_by_plan(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of subscribers staying longer than each number of days, per plan they began on."""
    return survival.survival_curve(survival.plan_spells(Dataset(spark, data_dir), as_of), "plan_id")


def paths_before_leaving(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 90,
                         min_share: float = 0.02, max_length: int = 4) -> DataFrame:
    """Orders of billing events that customers who left often had in their last ``days`` days."""
    return paths.frequent_paths(paths.histories_before_leaving(Dataset(spark, data_dir), as_of, days),
                                min_share, max_length)


def customer_360(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One profile row per customer."""
    return profile.customer_360(Dataset(spark, data_dir), as_of)


def approx_monthly_active_customers(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Estimated distinct active customers per closed month."""
    return approx.approx_monthly_active(Dataset(spark, data_dir), as_of)


def approx_minutes_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of daily minutes per market."""
    return approx.approx_minutes_percentiles(Dataset(spark, data_dir))


def approx_heavy_session_customers(spark: SparkSession, data_dir: str, share: float = 0.01,
                                   counters: int = 1000) -> DataFrame:
    """Customers holding at least ``share`` of all sessions, in one pass."""
    return approx.heavy_hitters(Dataset(spark, data_dir).sessions, "customer_id", share, counters)


SUBSCRIPTION_SPELLS_SQL = """
WITH p AS (
  SELECT customer_id, subscription_id, start_date, end_date,
         coalesce(end_date, greatest(start_date, DATE '2026-06-18')) AS e
  FROM subscriptions WHERE end_date IS NULL OR end_date >= start_date),
m AS (
  SELECT *, max(e) OVER (PARTITION BY customer_id ORDER BY start_date, e, subscription_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_e FROM p),
n AS (
  SELECT *, sum(CASE WHEN prev_e IS NULL OR start_date > prev_e + 1 THEN 1 ELSE 0 END)
            OVER (PARTITION BY customer_id ORDER BY start_date, e, subscription_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k FROM m)
SELECT customer_id, min(start_date) AS spell_start, max(e) AS spell_end, count(*) AS periods,
       bool_or(end_date IS NULL) AS is_open
FROM n GROUP BY customer_id, k
"""

TENURE_BY_COHORT_SQL = f"""
WITH s AS ({SUBSCRIPTION_SPELLS_SQL}),
t AS (SELECT customer_id, sum(spell_end - spell_start + 1) AS tenure, min(spell_start) AS f
      FROM s WHERE customer_id IN (SELECT customer_id FROM customers) GROUP BY customer_id)
SELECT CAST(date_trunc('month', f) AS DATE) AS cohort, count(*) AS customers,
       avg(tenure)::DOUBLE AS avg_tenure_days, max(tenure)::BIGINT AS max_tenure_days
FROM t GROUP BY 1
"""

TENURE_SURVIVAL_BY_PLAN_SQL = f"""
WITH s AS ({SUBSCRIPTION_SPELLS_SQL}),
t AS (SELECT (SELECT p.plan_id FROM subscriptions p WHERE p.customer_id = s.customer_id AND p.start_date = s.spell_start
                AND (p.end_date IS NULL OR p.end_date >= p.start_date) ORDER BY p.subscription_id LIMIT 1) AS plan_id,
             least(spell_end, DATE '2026-06-18') - spell_start + 1 AS days, spell_end < DATE '2026-06-18' AS gone
      FROM s WHERE spell_start <= DATE '2026-06-18'),
r AS (SELECT DISTINCT plan_id, days FROM t WHERE gone),
c AS (SELECT r.plan_id, r.days, count(*) AS at_risk, count(*) FILTER (gone AND t.days = r.days) AS lost
      FROM r JOIN t ON t.plan_id = r.plan_id AND t.days >= r.days GROUP BY 1, 2)
SELECT a.plan_id, a.days::INTEGER AS tenure_days, a.at_risk, a.lost, product(1 - b.lost / b.at_risk) AS survival
FROM c a JOIN c b ON b.plan_id = a.plan_id AND b.days <= a.days GROUP BY 1, 2, 3, 4
"""

CUSTOMER_360_SQL = """
WITH subs AS (SELECT customer_id, CAST(date_trunc('month', min(start_date)) AS DATE) AS cohort, count(*) AS n
              FROM subscriptions GROUP BY customer_id),
cur AS (SELECT customer_id, plan_id FROM (
          SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC, subscription_id DESC) rn
          FROM subscriptions WHERE lower(trim(status)) = 'active'
            AND (end_date IS NULL OR end_date >= DATE '2026-06-18')) WHERE rn = 1),
rev AS (SELECT s.customer_id, sum(p.amount) AS r FROM (SELECT DISTINCT * FROM payments) p
        JOIN subscriptions s ON s.subscription_id = p.subscription_id
        WHERE lower(trim(p.status)) = 'succeeded' GROUP BY s.customer_id),
act AS (SELECT customer_id, avg(minutes) AS m FROM activity WHERE activity_date >= DATE '2026-06-18' - 7
        GROUP BY customer_id),
fail AS (SELECT s.customer_id, count(DISTINCT p.payment_id) AS f FROM payments p
         JOIN subscriptions s ON s.subscription_id = p.subscription_id
         WHERE lower(trim(p.status)) = 'failed' AND p.payment_date >= DATE '2026-06-18' - 30 GROUP BY s.customer_id)
SELECT c.customer_id, m.country, subs.cohort, coalesce(subs.n, 0) AS subscriptions, pl.plan_name AS current_plan,
       CAST(coalesce(rev.r, 0) AS DECIMAL(38,2)) AS revenue, act.m AS avg_minutes_7d, coalesce(fail.f, 0) AS failed_30d
FROM customers c LEFT JOIN markets m ON m.market_id = c.market_id
LEFT JOIN subs ON subs.customer_id = c.customer_id LEFT JOIN cur ON cur.customer_id = c.customer_id
LEFT JOIN plans pl ON pl.plan_id = cur.plan_id LEFT JOIN rev ON rev.customer_id = c.customer_id
LEFT JOIN act ON act.customer_id = c.customer_id LEFT JOIN fail ON fail.customer_id = c.customer_id
"""
