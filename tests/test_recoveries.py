"""Recovered payments and failure alerts from a stream that arrives in several deliveries."""

import datetime as dt

from pyspark.sql import functions as F

from encore.plans.streams import STREAM_RECOVERED_PAYMENTS_SQL, stream_failed_payment_alerts, stream_recovered_payments
from encore.sources.tables import SCHEMAS
from tests.oracle import assert_same

D = dt.date.fromisoformat


def test_a_success_may_come_in_a_later_delivery(spark, tmp_path):
    def deliver(name, *rows):  # made-up payments: id, subscription, date, status
        rows = [(i, s, 1, "EUR", None, D(day), status) for i, s, day, status in rows]
        spark.createDataFrame(rows, SCHEMAS["payments"]).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
        found = stream_recovered_payments(spark, str(tmp_path), target=str(tmp_path / "out"))
        return {r.payment_id: r.recovered_on and str(r.recovered_on) for r in found.collect()}

    assert deliver("payments", (1, 1, "2026-03-01", "failed"), (1, 1, "2026-03-01", "failed"), (2, 2, "2026-03-01", "Failed "),
                   (3, 3, "2026-03-02", "failed"), (4, 3, "2026-03-02", "succeeded")) == {3: "2026-03-02"}
    assert deliver("payments-2", (5, 1, "2026-03-08", "succeeded"), (6, 1, "2026-03-06", "succeeded"),
                   (7, 2, "2026-03-09", "succeeded")) == {1: "2026-03-06", 3: "2026-03-02"}
    # both outcomes have to move on before payment 2 is given up: its success came a day too late
    assert deliver("payments-3", (8, 4, "2026-03-20", "failed"), (9, 5, "2026-03-20", "succeeded")) == {
        1: "2026-03-06", 2: None, 3: "2026-03-02"}


def test_deliveries_by_date_equal_one_pass(spark, sf001, tmp_path):
    payments = spark.read.parquet(f"{sf001}/payments.parquet")
    bounds = ["2023-01-01", "2025-01-01", "2026-01-01", "2026-05-25", "2027-01-01"]
    for n, (low, high) in enumerate(zip(bounds, bounds[1:])):
        part = payments.where((F.col("payment_date") >= low) & (F.col("payment_date") < high))
        part.coalesce(1).write.parquet(f"{tmp_path}/payments-{n}.parquet")
        found = stream_recovered_payments(spark, str(tmp_path), target=str(tmp_path / "out"))
    payments.coalesce(1).write.parquet(f"{tmp_path}/whole")
    whole = tmp_path / "data"
    whole.mkdir()
    (whole / "payments.parquet").symlink_to(next((tmp_path / "whole").glob("*.parquet")))
    assert assert_same(found, STREAM_RECOVERED_PAYMENTS_SQL, str(whole))


def test_alerts_come_once_and_reach_back_to_earlier_deliveries(spark, tmp_path):
    subs = [(s, customer, 1, D("2026-01-01"), None, "active") for s, customer in ((1, 1), (2, 1), (3, 2), (4, 3))]
    spark.createDataFrame(subs, SCHEMAS["subscriptions"]).write.parquet(f"{tmp_path}/subscriptions.parquet")

    def deliver(name, *rows):  # made-up failures: id, subscription, date
        rows = [(i, s, 1, "EUR", None, D(day), "failed") for i, s, day in rows]
        spark.createDataFrame(rows, SCHEMAS["payments"]).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
        found = stream_failed_payment_alerts(spark, str(tmp_path), target=str(tmp_path / "out"))
        return sorted((r.customer_id, str(r.alert_date), r.failures) for r in found.collect())

    assert deliver("payments", (1, 1, "2026-03-01"), (1, 1, "2026-03-01"), (2, 3, "2026-03-01"), (3, 4, "2026-03-05")) == []
    first = (1, "2026-03-30", 2)  # the 30th day, over another subscription; customer 2's is the 31st
    assert deliver("payments-2", (4, 2, "2026-03-30"), (5, 3, "2026-03-31"), (3, 4, "2026-03-05"), (6, 99, "2026-03-05")) == [first]
    assert deliver("payments-3", (7, 1, "2026-03-02"), (8, 4, "2026-02-20"), (9, 4, "2026-02-19")) == [first, (3, "2026-02-20", 2)]
    assert deliver("payments-4") == [first, (3, "2026-02-20", 2)]
