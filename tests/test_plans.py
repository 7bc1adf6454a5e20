"""Physical plans: no Python in batch reports, no nested-loop joins, filters reach the scan."""

import pytest

from encore.operators import base
from encore.operators.loads import read_payments_layout, rewrite_payments_layout
from encore.plans import audit, cohorts, listening, sharing
from encore.sources.tables import Dataset


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [audit.uncovered_activity, audit.overlapping_subscriptions, listening.listening_by_plan],
                         ids=lambda j: j.__name__)
def test_periods_expanded_to_months_are_not_broadcast(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("job", [audit.duplicate_keys, sharing.concurrent_session_breaches],
                         ids=lambda j: j.__name__)
def test_rarely_repeated_keys_are_dealt_by_row_count(spark, sf001, job, monkeypatch):
    as_usual = sorted(map(str, job(spark, sf001).collect()))
    monkeypatch.setattr(base, "ROWS_PER_TASK", 3000)
    dealt = job(spark, sf001)
    assert "REPARTITION_BY_NUM" in plan_of(dealt)
    assert as_usual and sorted(map(str, dealt.collect())) == as_usual


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(cohorts.cohort_sizes(spark, sf001))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line and "customers" in line]
    assert scans and all("email" not in s for s in scans)


def test_layout_prunes_partitions(spark, sf001, tmp_path):
    path = str(tmp_path / "payments")
    rewrite_payments_layout(Dataset(spark, sf001).payments, path)
    df = read_payments_layout(spark, path, "2025-03-05", "2025-04-20")
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(payment_month" in plan
    assert df.where("payment_date < '2025-03-05' OR payment_date > '2025-04-20'").count() == 0
    part = [line for line in plan.splitlines() if "PartitionFilters" in line][0]
    assert "payment_month#" in part and "2025-03-01" in part and "2025-04-01" in part
    assert df.count() == Dataset(spark, sf001).payments.where(
        "payment_date BETWEEN '2025-03-05' AND '2025-04-20'").count()
