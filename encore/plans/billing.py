"""Pricing, billing and payment reporting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore import DEFAULT_AS_OF
from encore.operators import billing as bl
from encore.operators import recognition
from encore.operators.base import distinct_payments
from encore.sources.tables import Dataset


def revenue_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Royalty and margin of every distinct payment."""
    pay = distinct_payments(Dataset(spark, data_dir)).select("payment_id", "amount")
    return bl.revenue_split(pay)


def resolve_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local list price and currency of each subscription."""
    return bl.resolve_prices(Dataset(spark, data_dir)).select(
        "subscription_id", "customer_id", "plan_id", "market_id", "price", "currency")


def billing_schedule(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Expected charges of every priced subscription."""
    return bl.billing_schedule(Dataset(spark, data_dir), as_of).drop("customer_id")


def billing_reconciliation(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Expected charges up to the cutoff that were never collected."""
    return bl.billing_reconciliation(Dataset(spark, data_dir), as_of)


def revenue_recognition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed, earned and still deferred revenue per month and currency."""
    return recognition.revenue_recognition(Dataset(spark, data_dir))


def subscription_days(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 180) -> DataFrame:
    """Covered days of each subscription in the last ``days`` dates."""
    return bl.subscription_days(Dataset(spark, data_dir), as_of, days)


def latest_subscription(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each customer's most recently created subscription."""
    return bl.latest_subscription(Dataset(spark, data_dir), as_of)


def geo_pricing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price grid with splits and payment totals per plan and currency."""
    return bl.geo_pricing_report(Dataset(spark, data_dir))


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly attempts and failures per payment method."""
    return bl.payment_method_mix(Dataset(spark, data_dir))


def royalty_payout_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly royalty payout per currency."""
    return bl.royalty_payout_by_month(Dataset(spark, data_dir))


_DPAY = "(SELECT DISTINCT * FROM payments)"

REVENUE_SPLIT_SQL = f"""
SELECT payment_id, amount, CAST(round(amount * 0.70, 2) AS DECIMAL(10,2)) AS royalty,
       CAST(round(amount * 0.30, 2) AS DECIMAL(10,2)) AS margin
FROM {_DPAY}
"""

_PRICED = """priced AS (
  SELECT s.subscription_id, s.customer_id, s.plan_id, c.market_id, s.start_date,
         coalesce(s.end_date, DATE '2026-06-18') AS stop, pp.price, m.currency,
         coalesce(pl.plan_name ILIKE '%annual%', false) AS annual
  FROM subscriptions s JOIN customers c ON c.customer_id = s.customer_id
  JOIN (SELECT DISTINCT plan_id, market_id, price FROM plan_prices) pp
    ON pp.plan_id = s.plan_id AND pp.market_id = c.market_id
  JOIN markets m ON m.market_id = c.market_id
  LEFT JOIN plans pl ON pl.plan_id = s.plan_id)"""

RESOLVE_PRICES_SQL = f"""
WITH {_PRICED}
SELECT subscription_id, customer_id, plan_id, market_id, price, currency FROM priced
"""

_CHARGES = f"""{_PRICED},
expanded AS (
  SELECT *, unnest(generate_series(0, (year(stop) - year(start_date)) * 12 + month(stop) - month(start_date))) AS n
  FROM priced WHERE NOT annual AND stop >= start_date),
charges AS (
  SELECT subscription_id, customer_id, start_date AS charge_date, price AS amount, currency FROM priced WHERE annual
  UNION ALL
  SELECT subscription_id, customer_id, CAST(start_date + to_months(n) AS DATE), price, currency
  FROM expanded WHERE CAST(start_date + to_months(n) AS DATE) <= stop)"""

BILLING_SCHEDULE_SQL = f"""
WITH {_CHARGES}
SELECT subscription_id, charge_date, CAST(amount AS DECIMAL(10,2)) AS amount, currency FROM charges
"""

BILLING_RECONCILIATION_SQL = f"""
WITH {_CHARGES}
SELECT c.subscription_id, c.customer_id, c.charge_date, CAST(c.amount AS DECIMAL(10,2)) AS amount, c.currency,
       (SELECT count(DISTINCT p.payment_id) FROM payments p
        WHERE p.subscription_id = c.subscription_id AND lower(trim(p.status)) = 'failed'
          AND date_trunc('month', p.payment_date) = date_trunc('month', c.charge_date)) AS failed_attempts
FROM charges c
WHERE c.charge_date <= DATE '2026-06-18'
  AND NOT EXISTS (SELECT 1 FROM payments p WHERE p.subscription_id = c.subscription_id
                  AND lower(trim(p.status)) = 'succeeded'
                  AND date_trunc('month', p.payment_date) = date_trunc('month', c.charge_date))
"""

SUBSCRIPTION_DAYS_SQL = """
SELECT s.subscription_id, s.customer_id, CAST(d.day AS DATE) AS day
FROM subscriptions s
JOIN (SELECT unnest(generate_series(DATE '2026-06-18' - 179, DATE '2026-06-18', INTERVAL 1 DAY)) AS day) d
  ON s.start_date <= d.day AND d.day <= coalesce(s.end_date, DATE '2026-06-18')
"""

LATEST_SUBSCRIPTION_SQL = """
SELECT customer_id, subscription_id, plan_id, start_date, coalesce(end_date, DATE '2026-06-18') AS end_date, status
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY subscription_id DESC) rn FROM subscriptions)
WHERE rn = 1
"""

GEO_PRICING_REPORT_SQL = f"""
WITH grid AS (
  SELECT DISTINCT pp.plan_id, pp.market_id, pl.plan_name, m.country, m.currency, pp.price
  FROM plan_prices pp LEFT JOIN plans pl ON pl.plan_id = pp.plan_id
  LEFT JOIN markets m ON m.market_id = pp.market_id)
SELECT g.plan_id, g.market_id, g.plan_name, g.country, g.currency, g.price,
       CAST(round(g.price * 0.70, 2) AS DECIMAL(10,2)) AS royalty,
       CAST(round(g.price * 0.30, 2) AS DECIMAL(10,2)) AS margin,
       count(p.payment_id) AS payment_count, CAST(sum(p.amount) AS DECIMAL(38,2)) AS gross_revenue
FROM grid g
LEFT JOIN ({_DPAY} p JOIN subscriptions s ON s.subscription_id = p.subscription_id)
  ON s.plan_id = g.plan_id AND upper(trim(p.currency)) = upper(trim(g.currency))
GROUP BY ALL
"""

PAYMENT_METHOD_MIX_SQL = f"""
SELECT CAST(date_trunc('month', p.payment_date) AS DATE) AS month, p.method_id, pm.method_name,
       count(*) AS attempts, count(*) FILTER (WHERE lower(trim(p.status)) = 'failed') AS failed,
       CAST(CAST((2 * 10000 * count(*) FILTER (WHERE lower(trim(p.status)) = 'failed') + count(*))
                 // (2 * count(*)) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(5,2)) AS DECIMAL(5,2)) AS failure_pct
FROM {_DPAY} p LEFT JOIN payment_methods pm ON pm.method_id = p.method_id
GROUP BY ALL
"""

ROYALTY_PAYOUT_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month, upper(trim(currency)) AS currency,
       count(*) AS payments, CAST(sum(amount) AS DECIMAL(38,2)) AS gross,
       CAST(sum(round(amount * 0.70, 2)) AS DECIMAL(38,2)) AS royalty,
       CAST(sum(round(amount * 0.30, 2)) AS DECIMAL(38,2)) AS margin
FROM {_DPAY} WHERE lower(trim(status)) = 'succeeded'
GROUP BY ALL
"""


def payment_retry_recovery(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Share of failed payments recovered by a success within ``days``, per month."""
    return bl.payment_retry_recovery(Dataset(spark, data_dir), days)


PAYMENT_RETRY_RECOVERY_SQL = f"""
WITH f AS (SELECT DISTINCT payment_id, subscription_id, payment_date FROM payments
           WHERE lower(trim(status)) = 'failed'),
s AS (SELECT DISTINCT subscription_id, payment_date FROM payments WHERE lower(trim(status)) = 'succeeded'),
w AS (SELECT f.payment_id, f.payment_date,
             (SELECT min(s.payment_date - f.payment_date) FROM s WHERE s.subscription_id = f.subscription_id
                AND s.payment_date BETWEEN f.payment_date AND f.payment_date + 7) AS wait
      FROM f)
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month, count(*) AS failed_payments,
       count(wait) AS recovered,
       CAST(CAST((2 * 10000 * count(wait) + count(*)) // (2 * count(*)) AS DECIMAL(38,0))
            * CAST(0.01 AS DECIMAL(5,2)) AS DECIMAL(5,2)) AS recovery_pct,
       avg(wait)::DOUBLE AS avg_days_to_recover
FROM w GROUP BY 1
"""

REVENUE_RECOGNITION_SQL = """
WITH p AS (SELECT DISTINCT payment_id, subscription_id, upper(trim(currency)) AS currency, amount, payment_date
           FROM payments WHERE lower(trim(status)) = 'succeeded'),
q AS (SELECT p.*, (amount * 100)::HUGEINT AS c,
             CAST(payment_date + CASE WHEN pl.plan_name ILIKE '%annual%' THEN INTERVAL 12 MONTH ELSE INTERVAL 1 MONTH END AS DATE) AS e
      FROM p LEFT JOIN subscriptions s ON s.subscription_id = p.subscription_id LEFT JOIN plans pl ON pl.plan_id = s.plan_id),
m AS (SELECT *, CAST(unnest(generate_series(date_trunc('month', payment_date), date_trunc('month', e - 1), INTERVAL 1 MONTH)) AS DATE) AS month
      FROM q),
d AS (SELECT *, e - payment_date AS days, greatest(0, month - payment_date) AS d0,
             least(CAST(month + INTERVAL 1 MONTH AS DATE), e) - payment_date AS d1 FROM m),
r AS (SELECT month, currency, CASE WHEN payment_date >= month THEN c ELSE 0 END AS billed,
             sign(c) * ((2 * abs(c) * d1 + days) // (2 * days) - (2 * abs(c) * d0 + days) // (2 * days)) AS earned FROM d),
g AS (SELECT month, currency, sum(billed) AS billed, sum(earned) AS earned FROM r GROUP BY 1, 2)
SELECT month, currency, billed / 100 AS billed, earned / 100 AS earned,
       sum(billed - earned) OVER (PARTITION BY currency ORDER BY month) / 100 AS deferred FROM g
"""
