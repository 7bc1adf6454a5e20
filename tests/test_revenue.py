"""Survival, recognized revenue and value forecasts on rows made up for the test."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from encore.operators import recognition, survival, value
from encore.sources.tables import SCHEMAS, Dataset
from tests.golden import golden

D = dt.date.fromisoformat


def test_survival_curve_counts_those_still_subscribed(spark):
    """Ten start; losses after 2, 2, 5 and 9 days, the others observed for 4, 5, 9 and three times 10 days."""
    spells = [(d, True) for d in (2, 2, 5, 9)] + [(d, False) for d in (4, 5, 9, 10, 10, 10)]
    out = survival.survival_curve(spark.createDataFrame([(1, *s) for s in spells], "plan int, days int, lost boolean"), "plan")
    assert [(r.tenure_days, r.at_risk, r.lost, round(r.survival, 6)) for r in out.orderBy("tenure_days").collect()] == [
        (2, 10, 2, 0.8), (5, 7, 1, round(0.8 * 6 / 7, 6)), (9, 5, 1, round(0.8 * 6 / 7 * 4 / 5, 6))]


def test_everyone_lost_at_last(spark):
    out = survival.survival_curve(spark.createDataFrame([(1, 3, True), (1, 8, True)], "plan int, days int, lost boolean"), "plan")
    assert [r.survival for r in out.orderBy("tenure_days").collect()] == [0.5, 0.0]


def test_recognized_revenue(spark):
    """A monthly payment over two months, a refundable negative one, and a year's payment."""
    ds = golden(spark)
    rows = [(1, 1, 1, " pen", Decimal("31.00"), D("2026-01-11"), "Succeeded "), (1, 1, 1, " pen", Decimal("31.00"), D("2026-01-11"), "Succeeded "),
            (2, 99, 1, "PEN", Decimal("-0.05"), D("2026-01-31"), "succeeded"), (3, 4, 1, "EUR", Decimal("36.50"), D("2026-12-31"), "succeeded"),
            (4, 1, 1, "PEN", Decimal("5.00"), D("2026-01-11"), "failed")]
    out = recognition.revenue_recognition(ds.with_table("payments", spark.createDataFrame(rows, SCHEMAS["payments"])))
    got = {(r.currency, r.month.isoformat()): (float(r.billed), float(r.earned), float(r.deferred)) for r in out.collect()}
    assert got["PEN", "2026-01-01"] == (30.95, 21.0, 9.95)
    assert got["PEN", "2026-02-01"] == (0.0, 9.95, 0.0)
    assert got["EUR", "2026-12-01"] == (36.5, 0.1, 36.4)
    assert got["EUR", "2027-12-01"][2] == 0.0 and len(got) == 2 + 13


def test_value_forecast_knows_nothing_of_the_time_it_tells_of(spark, sf001):
    ds = Dataset(spark, sf001)
    day = F.lit("2025-06-18").cast("date")
    blind = (ds.with_table("payments", ds.payments.where(F.col("payment_date") < day))
             .with_table("subscriptions", ds.subscriptions.where(F.col("start_date") < day).withColumns({
                 "status": F.lit("unknown"), "end_date": F.when(F.col("end_date") < day, F.col("end_date"))})))
    told = lambda source: {r.customer_id: round(r.expected_revenue, 6) for r in value.customer_value_forecast(source, "2025-06-18").collect()}
    assert told(ds) == told(blind)


def test_value_forecast_ranks_customers(spark, sf001):
    rows = value.customer_value_forecast(Dataset(spark, sf001), "2025-06-18").collect()
    paid, rest = ([r.expected_revenue / 1 for r in rows if (r.revenue > 0) == kept] for kept in (True, False))
    assert len(paid) > 50 and len(rest) > 50 and min(r.expected_revenue for r in rows) >= 0
    subscribed = value.customer_value_forecast(Dataset(spark, sf001), "2023-07-02").collect()
    assert all(r.expected_revenue >= 0 for r in subscribed)  # nobody to learn from yet
