"""Cohort, retention and monthly-activity jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore import DEFAULT_AS_OF
from encore.model import Segment
from encore.operators import cohorts as co
from encore.operators import upkeep
from encore.plans.churn import _COHORTS
from encore.session import lasting_dir
from encore.sources.tables import Dataset, read_or_empty


def customer_cohorts(spark: SparkSession, data_dir: str, market_id=None, plan_id=None,
                     before=None) -> DataFrame:
    """Month and plan of each customer's first subscription."""
    return co.assign_cohorts(Dataset(spark, data_dir), Segment(market_id, plan_id), before)


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per first-subscription cohort."""
    return co.cohort_sizes(co.assign_cohorts(Dataset(spark, data_dir)))


def customer_active_months(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct customer-months with a succeeded payment or listening."""
    return co.active_months(Dataset(spark, data_dir), as_of)


def cohort_retention_counts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                            market_id=None, plan_id=None) -> DataFrame:
    """Active customers per cohort and month offset."""
    return co.cohort_retention(Dataset(spark, data_dir), as_of, Segment(market_id, plan_id))


def retention_counts_all_segments(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Retention counts of every market and first-plan segment, with totals."""
    return co.retention_all_segments(Dataset(spark, data_dir), as_of)


def retention_matrix_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                            market_id=None, plan_id=None) -> DataFrame:
    """Percent retention matrix, ordered by cohort."""
    return co.retention_matrix(Dataset(spark, data_dir), as_of, Segment(market_id, plan_id)).orderBy("cohort")


def monthly_active_customers(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct paying or listening customers per closed month, sources apart."""
    return co.monthly_active(Dataset(spark, data_dir), as_of)


def retention_upkeep(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, history_path: str | None = None) -> DataFrame:
    """Retention counts that follow delivered listening, without counting everything again.

    The first run counts the stored tables.  Every run then brings in the deliveries
    that it has not seen: a later figure replaces a day's earlier one, so a
    customer may enter a month or leave it.  The state lies in ``history_path``, by default in a
    folder kept for ``data_dir``; each step adds its rows to it in one write.
    Cohorts are fixed when a month is counted; start a new state after
    correcting first subscriptions.
    """
    ds, path = Dataset(spark, data_dir), history_path or lasting_dir(spark, "retention_state", data_dir)
    for step in (upkeep.first_state, upkeep.delivered_state):
        state = read_or_empty(spark, path, upkeep.STATE_COLUMNS)
        if step is upkeep.delivered_state or state.isEmpty():
            step(ds, state).write.mode("append").partitionBy("kind").parquet(path)
    return upkeep.retention_counts(read_or_empty(spark, path, upkeep.STATE_COLUMNS), as_of)


CUSTOMER_COHORTS_SQL = f"""
WITH {_COHORTS}
SELECT customer_id, cohort, first_subscription_id, plan_id, market_id FROM cohorts
"""

COHORT_SIZES_SQL = f"""
WITH {_COHORTS}
SELECT cohort, count(*) AS customers FROM cohorts GROUP BY cohort
"""

_ACTIVE_MONTHS = """act AS (
  SELECT DISTINCT s.customer_id, CAST(date_trunc('month', p.payment_date) AS DATE) AS month
  FROM payments p JOIN subscriptions s ON s.subscription_id = p.subscription_id
  WHERE lower(trim(p.status)) = 'succeeded'
    AND p.payment_date < date_trunc('month', DATE '2026-06-18')
  UNION
  SELECT DISTINCT customer_id, CAST(date_trunc('month', activity_date) AS DATE)
  FROM activity WHERE minutes > 0 AND activity_date < date_trunc('month', DATE '2026-06-18'))"""

CUSTOMER_ACTIVE_MONTHS_SQL = f"WITH {_ACTIVE_MONTHS} SELECT customer_id, month FROM act"

_RET = f"""{_COHORTS}, {_ACTIVE_MONTHS},
kept AS (SELECT * FROM cohorts WHERE cohort < DATE '2026-06-01'),
ret AS (
  SELECT DISTINCT k.customer_id, k.cohort, k.market_id, k.plan_id,
         greatest(0, (year(a.month) - year(k.cohort)) * 12 + month(a.month) - month(k.cohort)) AS month_offset
  FROM kept k JOIN act a ON a.customer_id = k.customer_id)"""

COHORT_RETENTION_COUNTS_SQL = f"""
WITH {_RET}
SELECT cohort, CAST(month_offset AS INTEGER) AS month_offset, count(*) AS active_customers
FROM ret GROUP BY cohort, month_offset
"""

RETENTION_COUNTS_ALL_SEGMENTS_SQL = f"""
WITH {_RET},
sizes AS (
  SELECT market_id, plan_id, cohort, count(*) AS cohort_size FROM kept
  GROUP BY GROUPING SETS ((market_id, plan_id, cohort), (market_id, cohort), (plan_id, cohort), (cohort))),
actc AS (
  SELECT market_id, plan_id, cohort, month_offset, count(*) AS n FROM ret WHERE month_offset <= 6
  GROUP BY GROUPING SETS ((market_id, plan_id, cohort, month_offset), (market_id, cohort, month_offset),
                          (plan_id, cohort, month_offset), (cohort, month_offset)))
SELECT s.market_id, s.plan_id, s.cohort, CAST(o.k AS INTEGER) AS month_offset, s.cohort_size,
       coalesce(a.n, 0) AS active_customers
FROM sizes s CROSS JOIN range(0, 7) o(k)
LEFT JOIN actc a ON a.market_id IS NOT DISTINCT FROM s.market_id AND a.plan_id IS NOT DISTINCT FROM s.plan_id
  AND a.cohort = s.cohort AND a.month_offset = o.k
"""

RETENTION_MATRIX_REPORT_SQL = f"""
WITH {_RET},
sizes AS (SELECT cohort, count(*) AS n FROM kept GROUP BY cohort),
c AS (SELECT cohort, month_offset, count(*) AS a FROM ret GROUP BY cohort, month_offset)
SELECT strftime(s.cohort, '%Y-%m') AS cohort, 'GLOBAL' AS country, 'ALL' AS plan, s.n AS cohort_size,
       '100.0%' AS month_0,
       {", ".join(
           f"coalesce((SELECT CAST((2 * a * 1000 + s.n) // (2 * s.n) // 10 AS VARCHAR) || '.' || "
           f"CAST((2 * a * 1000 + s.n) // (2 * s.n) % 10 AS VARCHAR) || '%' FROM c "
           f"WHERE c.cohort = s.cohort AND c.month_offset = {k}), '—') AS month_{k}"
           for k in range(1, 7))}
FROM sizes s ORDER BY cohort
"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = """
WITH pay AS (
  SELECT DISTINCT s.customer_id, CAST(date_trunc('month', p.payment_date) AS DATE) AS month
  FROM payments p JOIN subscriptions s ON s.subscription_id = p.subscription_id
  WHERE lower(trim(p.status)) = 'succeeded' AND p.payment_date < DATE '2026-06-01'),
lis AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', activity_date) AS DATE) AS month
  FROM activity WHERE minutes > 0 AND activity_date < DATE '2026-06-01'),
allm AS (SELECT * FROM pay UNION SELECT * FROM lis)
SELECT month, count(*) AS active_customers,
       (SELECT count(*) FROM pay WHERE pay.month = allm.month) AS payers,
       (SELECT count(*) FROM lis WHERE lis.month = allm.month) AS listeners
FROM allm GROUP BY month
"""

RETENTION_UPKEEP_SQL = f"""
WITH {_COHORTS},
latest AS (SELECT customer_id, activity_date, minutes FROM activity_feed
           WHERE minutes >= 0 AND customer_id IN (SELECT customer_id FROM customers)
           QUALIFY row_number() OVER (PARTITION BY customer_id, activity_date ORDER BY received_at DESC, minutes DESC) = 1),
days AS (SELECT * FROM latest UNION ALL
         SELECT customer_id, activity_date, minutes FROM activity a
         WHERE NOT EXISTS (FROM latest l WHERE l.customer_id = a.customer_id AND l.activity_date = a.activity_date)),
act AS (SELECT customer_id, activity_date AS d FROM days WHERE minutes > 0 UNION ALL
        SELECT s.customer_id, p.payment_date FROM payments p JOIN subscriptions s ON s.subscription_id = p.subscription_id
        WHERE lower(trim(p.status)) = 'succeeded')
SELECT cohort, CAST(greatest(0, (year(d) - year(cohort)) * 12 + month(d) - month(cohort)) AS INTEGER) AS month_offset,
       count(DISTINCT customer_id) AS active_customers
FROM cohorts JOIN act USING (customer_id) WHERE cohort < DATE '2026-06-01' AND d < DATE '2026-06-01' GROUP BY 1, 2
"""
