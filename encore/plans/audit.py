"""Integrity audit jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore import DEFAULT_AS_OF
from encore.operators import audit as au
from encore.sources.tables import Dataset


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each base table."""
    return au.table_counts(Dataset(spark, data_dir))


def overlapping_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of one customer's overlapping periods."""
    return au.overlapping_subscriptions(Dataset(spark, data_dir))


def uncovered_activity(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Listening days outside every period of the customer."""
    return au.uncovered_activity(Dataset(spark, data_dir), as_of)


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose parent reference points at nothing, over every link."""
    return au.all_orphans(Dataset(spark, data_dir))


def price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced plan-market pairs against all combinations."""
    return au.price_coverage(Dataset(spark, data_dir))


def device_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of sessions per device, largest first."""
    return au.device_share(Dataset(spark, data_dir))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking the model's value rules."""
    return au.constraint_violations(Dataset(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of primary or unique keys found on more than one row."""
    return au.all_duplicate_keys(Dataset(spark, data_dir))


def integrity_audit_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Finding counts of every audit, in one job."""
    return au.integrity_audit_report(Dataset(spark, data_dir), as_of)


TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ["payment_methods", "markets", "plans", "plan_prices", "customers", "subscriptions",
              "payments", "sessions", "activity"])

OVERLAPPING_SUBSCRIPTIONS_SQL = """
SELECT a.customer_id, a.subscription_id AS first_id, a.start_date AS first_start, a.end_date AS first_end,
       b.subscription_id AS second_id, b.start_date AS second_start, b.end_date AS second_end
FROM subscriptions a JOIN subscriptions b
  ON a.customer_id = b.customer_id AND a.subscription_id < b.subscription_id
 AND a.start_date < coalesce(b.end_date, DATE '9999-12-31') AND b.start_date < coalesce(a.end_date, DATE '9999-12-31')
"""

UNCOVERED_ACTIVITY_SQL = """
SELECT a.activity_id, a.customer_id, a.activity_date FROM activity a
WHERE NOT EXISTS (SELECT 1 FROM subscriptions s WHERE s.customer_id = a.customer_id
                  AND s.start_date <= a.activity_date
                  AND a.activity_date <= coalesce(s.end_date, DATE '2026-06-18'))
"""

_LINKS = [("plan_prices", "plan_id", "plans", "plan_id"), ("plan_prices", "market_id", "markets", "market_id"),
          ("customers", "market_id", "markets", "market_id"),
          ("subscriptions", "customer_id", "customers", "customer_id"),
          ("subscriptions", "plan_id", "plans", "plan_id"),
          ("payments", "subscription_id", "subscriptions", "subscription_id"),
          ("payments", "method_id", "payment_methods", "method_id"),
          ("sessions", "customer_id", "customers", "customer_id"),
          ("sessions", "subscription_id", "subscriptions", "subscription_id"),
          ("activity", "customer_id", "customers", "customer_id")]
_FIRST = {"plan_prices": "CAST(plan_id AS VARCHAR) || '/' || CAST(market_id AS VARCHAR)",
          "customers": "CAST(customer_id AS VARCHAR)", "subscriptions": "CAST(subscription_id AS VARCHAR)",
          "payments": "CAST(payment_id AS VARCHAR)", "sessions": "CAST(session_id AS VARCHAR)",
          "activity": "CAST(activity_id AS VARCHAR)", "plans": "CAST(plan_id AS VARCHAR)"}

ORPHAN_ROWS_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{c}.{col}' AS link, {_FIRST[c]} AS row_key, CAST({col} AS BIGINT) AS missing_id "
    f"FROM {c} x WHERE {col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{k} = x.{col})"
    for c, col, p, k in _LINKS)

PRICE_COVERAGE_SQL = """
SELECT priced, expected, expected - priced AS missing FROM (
  SELECT (SELECT count(*) FROM (SELECT DISTINCT plan_id, market_id FROM plan_prices pp
          WHERE plan_id IN (SELECT plan_id FROM plans) AND market_id IN (SELECT market_id FROM markets))) AS priced,
         (SELECT count(*) FROM plans) * (SELECT count(*) FROM markets) AS expected)
"""

DEVICE_SHARE_SQL = """
SELECT lower(trim(device)) AS device, count(*) AS sessions,
       CAST(CAST((2 * 10000 * count(*) + (SELECT count(*) FROM sessions)) // (2 * (SELECT count(*) FROM sessions))
            AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(5,2)) AS DECIMAL(5,2)) AS share_pct
FROM sessions GROUP BY lower(trim(device))
"""

_RULES = [
    ("customers", "customers.age", "age IS NULL OR age NOT BETWEEN 13 AND 99"),
    ("customers", "customers.email", "length(email) > 254"),
    ("plans", "plans.max_sessions", "max_sessions NOT BETWEEN 1 AND 6"),
    ("plan_prices", "plan_prices.price", "price <= 0"),
    ("subscriptions", "subscriptions.end_date", "end_date IS NOT NULL AND end_date <= start_date"),
    ("subscriptions", "subscriptions.status", "lower(trim(status)) NOT IN ('active', 'cancelled', 'trial')"),
    ("payments", "payments.amount", "amount < 0"),
    ("payments", "payments.status", "lower(trim(status)) NOT IN ('succeeded', 'failed', 'refunded')"),
    ("payments", "payments.currency", "length(trim(currency)) <> 3"),
    ("activity", "activity.minutes", "minutes < 0"),
    ("activity", "activity.tracks", "tracks < 0"),
    ("sessions", "sessions.ip_address", "length(ip_address) > 45"),
    ("sessions", "sessions.device", "length(device) > 100"),
]

CONSTRAINT_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{t}' AS table_name, {_FIRST[t]} AS row_key, '{r}' AS rule FROM {t} WHERE {cond}"
    for t, r, cond in _RULES)

_KEYS = [("payment_methods", ["method_id"]), ("payment_methods", ["method_name"]), ("markets", ["market_id"]),
         ("markets", ["country_code"]), ("plans", ["plan_id"]), ("plan_prices", ["plan_id", "market_id"]),
         ("customers", ["customer_id"]), ("customers", ["email"]), ("subscriptions", ["subscription_id"]),
         ("payments", ["payment_id"]), ("sessions", ["session_id"]), ("activity", ["activity_id"]),
         ("activity", ["customer_id", "activity_date"])]


def _kv(k: str) -> str:
    return "lower(trim(email))" if k == "email" else f"CAST({k} AS VARCHAR)"


DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{','.join(ks)}' AS key_columns, "
    f"concat_ws(',', {', '.join(_kv(k) for k in ks)}) AS key_value, count(*) AS occurrences "
    f"FROM {t} GROUP BY {', '.join(_kv(k) for k in ks)} HAVING count(*) > 1"
    for t, ks in _KEYS)
