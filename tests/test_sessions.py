"""Jobs under other session settings and table layouts: zones, part folders, no checkpoint folder, repeated runs."""

import os

import pytest
from pyspark.sql import functions as F
from encore.plans import ml, streams

STREAMS = ["stream_payment_daily_totals", "stream_session_starts_hourly", "activity_feed_stream_load",
           "stream_daily_minutes_by_market", "stream_failed_payment_alerts", "stream_session_counts_late_drop"]


@pytest.fixture(scope="module")
def folders(spark, sf001, tmp_path_factory):
    """The stream tables written as folders of part files."""
    root = str(tmp_path_factory.mktemp("folders"))
    for name in os.listdir(sf001):
        if name.split(".")[0] in ("payments", "sessions", "activity", "activity_feed", "customers", "subscriptions", "markets"):
            spark.read.parquet(f"{sf001}/{name}").coalesce(1).write.parquet(f"{root}/{name}")
    return root


@pytest.mark.parametrize("name", STREAMS)
def test_streams_read_tables_of_any_layout(spark, sf001, folders, name):
    job = getattr(streams, name)
    assert job(spark, folders).count() == job(spark, sf001).count() > 0


def test_results_do_not_depend_on_the_session_zone(spark, sf001):
    def run():
        hours = sorted(map(str, streams.stream_session_starts_hourly(spark, sf001).select("hour", "sessions").collect()))
        late = sorted(map(str, streams.stream_session_counts_late_drop(spark, sf001).collect()))
        return hours, late

    want = run()
    spark.conf.set("spark.sql.session.timeZone", "America/Lima")
    try:
        assert run() == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_training_report_is_written(spark, sf001, tmp_path):
    classes = ml.churn_model_training(spark, sf001, out_dir=str(tmp_path)).collect()
    metrics = {r.metric: r for r in spark.read.parquet(f"{tmp_path}/metrics").collect()}
    total = sum(r.support for r in classes)
    assert metrics["accuracy"].f1 > max(r.support for r in classes) / total
    importances = spark.read.parquet(f"{tmp_path}/importances")
    assert importances.agg(F.sum("importance")).first()[0] == pytest.approx(1)
