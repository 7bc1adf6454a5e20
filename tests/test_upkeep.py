"""Retention state over small tables made up for the test: changes add and retract customers, and equal a recount."""

import datetime as dt

from encore.plans.cohorts import RETENTION_UPKEEP_SQL, cohort_retention_counts, retention_upkeep
from encore.sources.tables import SCHEMAS
from tests.oracle import assert_same

D = dt.date.fromisoformat


def _write(spark, root, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


def _cells(df):
    return {(str(r.cohort), r.month_offset): r.active_customers for r in df.collect()}


def test_deliveries_add_and_retract_customers(spark, tmp_path):
    root, history = str(tmp_path), str(tmp_path / "state")
    _write(spark, root, "customers", [(i, f"c{i}@example.com", D("2026-01-01"), 1, None) for i in (1, 2, 3)])
    _write(spark, root, "subscriptions", [(i, i, 1, D("2026-01-05"), None, "active") for i in (1, 2)])  # 3 has none
    _write(spark, root, "payments", [(1, 1, 1, "EUR", None, D("2026-02-05"), " Succeeded")] * 2)
    # customer 2 has a repeated day in February, and one day before the cohort begins
    _write(spark, root, "activity", [(1, 1, D("2026-02-06"), 10, 3), (2, 2, D("2026-02-06"), 10, 3), (3, 2, D("2026-02-06"), 5, 1),
                                     (4, 2, D("2025-12-30"), 5, 1), (5, 3, D("2026-02-06"), 5, 1)])
    _write(spark, root, "activity_feed", [])
    run = lambda: _cells(retention_upkeep(spark, root, history_path=history))
    first = {("2026-01-01", 0): 1, ("2026-01-01", 1): 2}
    assert run() == first == _cells(cohort_retention_counts(spark, root))

    at = lambda day: dt.datetime(2026, 3, day)
    feed = [(1, D("2026-02-06"), 0, 0, at(1)), (2, D("2026-02-06"), 0, 0, at(1)),  # 1 still paid in February
            (1, D("2026-03-02"), 30, 10, at(3)), (1, D("2026-03-02"), -1, 0, at(4)), (9, D("2026-03-02"), 30, 10, at(3))]
    _write(spark, root, "activity_feed", feed)
    second = {("2026-01-01", 0): 1, ("2026-01-01", 1): 1, ("2026-01-01", 2): 1}
    assert run() == second
    rows = spark.read.parquet(history).count()
    assert run() == second and spark.read.parquet(history).count() == rows  # nothing new, nothing written

    _write(spark, root, "activity_feed", [*feed, (2, D("2026-02-06"), 7, 2, at(5)), (1, D("2026-03-02"), 0, 0, at(2))])
    assert run() == {**second, ("2026-01-01", 1): 2}  # the figure received on the 2nd is older than the known one


def test_later_deliveries_equal_a_recount(spark, sf001, tmp_path):
    """The feed comes in three parts, by the time at which it was received."""
    root = tmp_path / "data"
    root.mkdir()
    for name in ("customers", "subscriptions", "payments", "activity"):
        (root / f"{name}.parquet").symlink_to(f"{sf001}/{name}.parquet")
    feed = spark.read.parquet(f"{sf001}/activity_feed.parquet")
    times = sorted(r[0] for r in feed.select("received_at").distinct().collect())
    for end in (times[len(times) // 3], times[2 * len(times) // 3], times[-1]):
        feed.where(feed.received_at <= end).coalesce(1).write.mode("overwrite").parquet(str(root / "feed"))
        part = next((root / "feed").glob("*.parquet"))
        (root / "activity_feed.parquet").unlink(missing_ok=True)
        (root / "activity_feed.parquet").symlink_to(part)
        assert assert_same(retention_upkeep(spark, str(root), history_path=str(tmp_path / "state")), RETENTION_UPKEEP_SQL, str(root))
