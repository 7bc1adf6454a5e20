"""Churn, MRR and lifetime-value jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.model import Segment
from encore.operators import churn as ch
from encore.operators.base import month_spine as _spine
from encore.sources.tables import Dataset


def month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which any subscription starts."""
    return _spine(Dataset(spark, data_dir))


def active_at_month_start(spark: SparkSession, data_dir: str, market_id=None, plan_id=None) -> DataFrame:
    """Customers subscribed on the first day of each spine month."""
    return ch.active_at_month_start(Dataset(spark, data_dir), Segment(market_id, plan_id))


def customer_churn_report(spark: SparkSession, data_dir: str, market_id=None, plan_id=None) -> DataFrame:
    """Monthly customer churn, ordered by month."""
    return ch.customer_churn(Dataset(spark, data_dir), Segment(market_id, plan_id)).orderBy("month")


def customer_churn_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly customer churn of every market."""
    return ch.customer_churn_by_market(Dataset(spark, data_dir))


def subscription_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    """MRR of each subscription."""
    return ch.subscription_mrr(Dataset(spark, data_dir))


def monthly_mrr(spark: SparkSession, data_dir: str, market_id=None, plan_id=None) -> DataFrame:
    """Month-start MRR per customer."""
    return ch.monthly_mrr(Dataset(spark, data_dir), Segment(market_id, plan_id)).drop("market_id")


def mrr_churn_report(spark: SparkSession, data_dir: str, market_id=None, plan_id=None) -> DataFrame:
    """Monthly MRR churn, ordered by month."""
    return ch.mrr_churn(Dataset(spark, data_dir), Segment(market_id, plan_id)).orderBy("month")


def mrr_churn_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly MRR churn of every market, in its currency."""
    return ch.mrr_churn_by_market(Dataset(spark, data_dir))


def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realized revenue per customer."""
    return ch.customer_revenue(Dataset(spark, data_dir))


def cohort_ltv_report(spark: SparkSession, data_dir: str, market_id=None, plan_id=None) -> DataFrame:
    """Realized LTV per cohort, ordered by cohort."""
    return ch.cohort_ltv(Dataset(spark, data_dir), Segment(market_id, plan_id)).orderBy("cohort")


# --- DuckDB statements of the same results, written from the definitions ---

_SPINE = "spine AS (SELECT DISTINCT CAST(date_trunc('month', start_date) AS DATE) AS month FROM subscriptions)"

# Exact half-up percent with two decimals, as text: h = hundredths of a percent.
_PCT2 = ("CAST(({h}) // 100 AS VARCHAR) || '.' || lpad(CAST(({h}) % 100 AS VARCHAR), 2, '0') || '%'")


def _pct2(num: str, den: str) -> str:
    h = f"(2 * ({num}) * 10000 + ({den})) // (2 * ({den}))"
    return _PCT2.format(h=h)


MONTH_SPINE_SQL = f"WITH {_SPINE} SELECT month FROM spine"

ACTIVE_AT_MONTH_START_SQL = f"""
WITH {_SPINE}
SELECT DISTINCT sp.month, s.customer_id
FROM spine sp
JOIN subscriptions s ON s.start_date <= sp.month AND (s.end_date IS NULL OR s.end_date >= sp.month)
JOIN customers c ON c.customer_id = s.customer_id
"""

_ACTIVE = f"""{_SPINE},
act AS (
  SELECT DISTINCT sp.month, s.customer_id, c.market_id
  FROM spine sp
  JOIN subscriptions s ON s.start_date <= sp.month AND (s.end_date IS NULL OR s.end_date >= sp.month)
  JOIN customers c ON c.customer_id = s.customer_id),
flagged AS (
  SELECT a.*, NOT EXISTS (SELECT 1 FROM act b WHERE b.customer_id = a.customer_id
                          AND b.month = CAST(a.month + INTERVAL 1 MONTH AS DATE)) AS lost
  FROM act a
  WHERE CAST(a.month + INTERVAL 1 MONTH AS DATE) IN (SELECT month FROM spine))"""

CUSTOMER_CHURN_REPORT_SQL = f"""
WITH {_ACTIVE}
SELECT strftime(month, '%Y-%m') AS month, count(*) AS active_customers,
       count(*) FILTER (WHERE lost) AS lost_customers,
       {_pct2("count(*) FILTER (WHERE lost)", "count(*)")} AS churn_pct
FROM flagged GROUP BY month ORDER BY month
"""

CUSTOMER_CHURN_BY_MARKET_SQL = f"""
WITH {_ACTIVE}
SELECT f.market_id, m.country, strftime(f.month, '%Y-%m') AS month, count(*) AS active_customers,
       count(*) FILTER (WHERE lost) AS lost_customers,
       {_pct2("count(*) FILTER (WHERE lost)", "count(*)")} AS churn_pct
FROM flagged f JOIN markets m ON m.market_id = f.market_id
GROUP BY f.market_id, m.country, f.month
"""

_SUB_MRR = """sub_mrr AS (
  SELECT s.subscription_id, count(p.payment_id) AS succeeded_payments,
         CASE WHEN count(p.payment_id) = 0 THEN CAST(0 AS DECIMAL(38,6))
              ELSE CAST(trunc(CAST(sum(p.amount) AS DECIMAL(38,2)) * 1000000 / count(p.payment_id)) AS HUGEINT)
                   * CAST(0.000001 AS DECIMAL(38,6)) END AS mrr
  FROM subscriptions s
  LEFT JOIN (SELECT DISTINCT payment_id, subscription_id, amount FROM payments
             WHERE lower(trim(status)) = 'succeeded') p ON p.subscription_id = s.subscription_id
  GROUP BY s.subscription_id)"""

SUBSCRIPTION_MRR_SQL = f"""
WITH {_SUB_MRR}
SELECT subscription_id, CAST(mrr AS DECIMAL(38,6)) AS mrr, succeeded_payments FROM sub_mrr
"""

_MONTHLY = f"""{_SPINE}, {_SUB_MRR},
cov AS (
  SELECT sp.month, s.customer_id, c.market_id, s.subscription_id, m.mrr,
         row_number() OVER (PARTITION BY sp.month, s.customer_id
                            ORDER BY s.start_date DESC, s.subscription_id DESC) AS rn
  FROM spine sp
  JOIN subscriptions s ON s.start_date <= sp.month AND (s.end_date IS NULL OR s.end_date >= sp.month)
  JOIN customers c ON c.customer_id = s.customer_id
  JOIN sub_mrr m ON m.subscription_id = s.subscription_id),
monthly AS (SELECT month, customer_id, market_id, subscription_id, mrr FROM cov WHERE rn = 1)"""

MONTHLY_MRR_SQL = f"""
WITH {_MONTHLY}
SELECT month, customer_id, subscription_id, CAST(mrr AS DECIMAL(38,6)) AS mrr FROM monthly
"""

_MRR_FLAGGED = f"""{_MONTHLY},
flagged AS (
  SELECT a.*,
         CAST(a.month + INTERVAL 1 MONTH AS DATE) IN (SELECT month FROM spine)
         AND NOT EXISTS (SELECT 1 FROM monthly b WHERE b.customer_id = a.customer_id
                         AND b.month = CAST(a.month + INTERVAL 1 MONTH AS DATE)) AS lost
  FROM monthly a)"""


def _mrr_pct(lost: str, opening: str) -> str:
    num = f"CAST(({lost}) * 1000000 AS HUGEINT) * 100"
    den = f"CAST(({opening}) * 1000000 AS HUGEINT)"
    h = f"(2 * {num} * 100 + {den}) // (2 * {den})"
    return f"CASE WHEN ({opening}) = 0 THEN NULL ELSE {_PCT2.format(h=h)} END"


MRR_CHURN_REPORT_SQL = f"""
WITH {_MRR_FLAGGED}
SELECT strftime(month, '%Y-%m') AS month,
       CAST(sum(mrr) AS DECIMAL(38,6)) AS opening_mrr,
       CAST(coalesce(sum(mrr) FILTER (WHERE lost), 0) AS DECIMAL(38,6)) AS lost_mrr,
       {_mrr_pct("coalesce(sum(mrr) FILTER (WHERE lost), 0)", "sum(mrr)")} AS churn_pct
FROM flagged GROUP BY month ORDER BY month
"""

MRR_CHURN_BY_MARKET_SQL = f"""
WITH {_MRR_FLAGGED}
SELECT f.market_id, m.currency, strftime(f.month, '%Y-%m') AS month,
       CAST(sum(mrr) AS DECIMAL(38,6)) AS opening_mrr,
       CAST(coalesce(sum(mrr) FILTER (WHERE lost), 0) AS DECIMAL(38,6)) AS lost_mrr,
       {_mrr_pct("coalesce(sum(mrr) FILTER (WHERE lost), 0)", "sum(mrr)")} AS churn_pct
FROM flagged f JOIN markets m ON m.market_id = f.market_id
GROUP BY f.market_id, m.currency, f.month
"""

_CUST_REV = """cust_rev AS (
  SELECT s.customer_id, CAST(sum(p.amount) AS DECIMAL(38,2)) AS revenue, count(*) AS payments
  FROM (SELECT DISTINCT payment_id, subscription_id, amount FROM payments
        WHERE lower(trim(status)) = 'succeeded') p
  JOIN subscriptions s ON s.subscription_id = p.subscription_id
  GROUP BY s.customer_id)"""

CUSTOMER_REVENUE_SQL = f"WITH {_CUST_REV} SELECT customer_id, revenue, payments FROM cust_rev"

_COHORTS = """firsts AS (
  SELECT s.customer_id, s.subscription_id, s.plan_id, s.start_date, c.market_id,
         row_number() OVER (PARTITION BY s.customer_id ORDER BY s.start_date, s.subscription_id) AS rn
  FROM subscriptions s JOIN customers c ON c.customer_id = s.customer_id),
cohorts AS (
  SELECT customer_id, CAST(date_trunc('month', start_date) AS DATE) AS cohort,
         subscription_id AS first_subscription_id, plan_id, market_id
  FROM firsts WHERE rn = 1)"""

COHORT_LTV_REPORT_SQL = f"""
WITH {_COHORTS}, {_CUST_REV}
SELECT strftime(cohort, '%Y-%m') AS cohort, count(*) AS customers,
       CAST(coalesce(sum(r.revenue), 0) AS DECIMAL(38,2)) AS revenue,
       CAST(CASE WHEN coalesce(sum(r.revenue), 0) >= 0
                 THEN (2 * CAST(coalesce(sum(r.revenue), 0) * 100 AS HUGEINT) + count(*)) // (2 * count(*))
                 ELSE -((2 * CAST(-coalesce(sum(r.revenue), 0) * 100 AS HUGEINT) + count(*)) // (2 * count(*)))
            END AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(38,2)) AS avg_ltv
FROM cohorts c LEFT JOIN cust_rev r ON r.customer_id = c.customer_id
GROUP BY cohort ORDER BY cohort
"""


def mrr_movements(spark: SparkSession, data_dir: str, market_id=None, plan_id=None) -> DataFrame:
    """Monthly MRR bridge from one month start to the next, ordered by month."""
    return ch.mrr_movements(Dataset(spark, data_dir), Segment(market_id, plan_id)).orderBy("month")


MRR_MOVEMENTS_SQL = f"""
WITH {_MONTHLY},
pairs AS (
  SELECT coalesce(c.month, CAST(p.month + INTERVAL 1 MONTH AS DATE)) AS month, c.mrr AS cur, p.mrr AS prev
  FROM monthly c FULL OUTER JOIN monthly p
    ON p.customer_id = c.customer_id AND CAST(p.month + INTERVAL 1 MONTH AS DATE) = c.month),
kept AS (SELECT * FROM pairs WHERE month IN (SELECT month FROM spine)
           AND CAST(month - INTERVAL 1 MONTH AS DATE) IN (SELECT month FROM spine))
SELECT strftime(month, '%Y-%m') AS month,
       CAST(coalesce(sum(prev), 0) AS DECIMAL(38,6)) AS opening_mrr,
       CAST(coalesce(sum(cur) FILTER (WHERE prev IS NULL), 0) AS DECIMAL(38,6)) AS new_mrr,
       CAST(coalesce(sum(cur - prev) FILTER (WHERE cur > prev), 0) AS DECIMAL(38,6)) AS expansion_mrr,
       CAST(coalesce(sum(prev - cur) FILTER (WHERE cur < prev), 0) AS DECIMAL(38,6)) AS contraction_mrr,
       CAST(coalesce(sum(prev) FILTER (WHERE cur IS NULL), 0) AS DECIMAL(38,6)) AS churned_mrr,
       CAST(coalesce(sum(cur), 0) AS DECIMAL(38,6)) AS closing_mrr
FROM kept GROUP BY month ORDER BY month
"""
