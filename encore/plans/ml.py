"""Churn model jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import DEFAULT_AS_OF
from encore.functions.expr import as_date
from encore.operators import forecast, ml, value
from encore.session import work_dir
from encore.sources.tables import Dataset


def churn_features(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Feature rows and churn labels per subscription."""
    return ml.churn_features(Dataset(spark, data_dir), as_of)


def stratified_split(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, test_size: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Repeatable 80/20 split of the feature rows, class shares kept."""
    feats = ml.churn_features(Dataset(spark, data_dir), as_of)
    return ml.stratified_split(feats, "churn", "subscription_id", test_size, seed).select(
        "subscription_id", "churn", "split")


def _report(spark: SparkSession, data_dir: str, as_of) -> ml.ChurnModelReport:
    return ml.train_and_evaluate(ml.churn_features(Dataset(spark, data_dir), as_of))


def churn_predictions(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Held-out rows with the forest's probability and prediction."""
    return _report(spark, data_dir, as_of).predictions.select("subscription_id", "churn", "probability", "prediction")


def feature_importances(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Importance of each model feature."""
    return _report(spark, data_dir, as_of).importances


def churn_model_training(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                         out_dir: str | None = None) -> DataFrame:
    """Train and evaluate the churn forest; per-class held-out metrics.

    The full report goes to ``out_dir`` (by default a new folder in the shared
    one): accuracy, per-class, macro and weighted metrics to ``metrics``, and the
    features' importances to ``importances``.
    """
    out = out_dir or work_dir(spark, "churn_model")
    report = _report(spark, data_dir, as_of)
    report.importances.write.mode("overwrite").parquet(f"{out}/importances")
    report.metrics.write.mode("overwrite").parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics").where(F.col("metric").isin("0", "1")).select(
        F.col("metric").cast("int").alias("label"), "precision", "recall", "f1", "support")


def churn_forecast(spark: SparkSession, data_dir: str, month="2026-05-01", out_dir: str | None = None) -> DataFrame:
    """Forecast for the subscribers of ``month``, beside what became of them.

    The forecast for the month after it, whose outcome is still open, is
    written to ``<out_dir>/month=<its first day>``.
    """
    out = out_dir or work_dir(spark, "churn_forecast")
    forecast.churn_forecast(Dataset(spark, data_dir), month).write.mode("overwrite").partitionBy("month").parquet(out)
    return spark.read.parquet(out).where(F.col("month") == as_date(month)).select("customer_id", "lost", "probability")


def customer_value_forecast(spark: SparkSession, data_dir: str, cutoff="2025-06-18", months: int = 12,
                            as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Forecast revenue of the ``months`` from ``cutoff`` per paying customer, beside what they went on to pay.

    The forecast from ``as_of``, whose outcome is still open, is written to
    ``<out_dir>/from=<as_of>`` (by default in a new folder of the shared one).
    """
    ds, out = Dataset(spark, data_dir), out_dir or work_dir(spark, "customer_value")
    value.customer_value_forecast(ds, as_of, months).drop("revenue").write.mode("overwrite").parquet(f"{out}/from={as_of}")
    return value.customer_value_forecast(ds, cutoff, months).withColumnRenamed("revenue", "actual_revenue")


CHURN_FEATURES_SQL = """
WITH mins AS (SELECT customer_id, avg(minutes) AS m FROM activity GROUP BY customer_id),
fails AS (SELECT s.customer_id, count(DISTINCT p.payment_id) AS n FROM payments p
          JOIN subscriptions s ON s.subscription_id = p.subscription_id
          WHERE lower(trim(p.status)) = 'failed' GROUP BY s.customer_id)
SELECT s.subscription_id, s.customer_id, c.age, c.market_id,
       CAST(coalesce(s.end_date, DATE '2026-06-18') - s.start_date AS INTEGER) AS days_active,
       coalesce(m.m, 0.0) AS avg_minutes, coalesce(f.n, 0) AS failed_payments,
       CAST(CASE WHEN lower(trim(s.status)) = 'active' THEN 0 ELSE 1 END AS INTEGER) AS churn
FROM subscriptions s JOIN customers c ON c.customer_id = s.customer_id
LEFT JOIN mins m ON m.customer_id = s.customer_id LEFT JOIN fails f ON f.customer_id = s.customer_id
"""
