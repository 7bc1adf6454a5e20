"""Reports over the hand-made data set, against values worked out by hand."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from encore.model import Segment
from encore.operators import billing, churn, cohorts, ml, profile
from encore.sources.tables import SCHEMAS, Dataset
from tests.golden import AS_OF, golden

D = dt.date.fromisoformat


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_customer_churn(spark):
    out = churn.customer_churn(golden(spark))
    assert rows(out, "month", "active_customers", "lost_customers", "churn_pct") == [
        ("2025-11", 1, 0, "0.00%"), ("2025-12", 2, 0, "0.00%"), ("2026-03", 4, 1, "25.00%"),
        ("2026-04", 4, 0, "0.00%")]


def test_plan_switch_counts_as_churn(spark):
    out = churn.customer_churn(golden(spark), Segment(plan_id=1))
    assert rows(out, "month", "active_customers", "lost_customers") == [("2026-03", 1, 1)]


def test_mrr_churn(spark):
    out = churn.mrr_churn(golden(spark))
    got = rows(out, "month", "opening_mrr", "lost_mrr", "churn_pct")
    assert [(m, float(o), float(lo), p) for m, o, lo, p in got] == [
        ("2025-11", 16.90, 0.0, "0.00%"), ("2025-12", 106.89, 0.0, "0.00%"), ("2026-01", 106.89, 0.0, "0.00%"),
        ("2026-03", 13015.79, 12900.0, "99.11%"), ("2026-04", 123.79, 0.0, "0.00%"),
        ("2026-05", 123.79, 0.0, "0.00%")]


def test_retention_matrix(spark):
    out = cohorts.retention_matrix(golden(spark), AS_OF)
    got = rows(out, "cohort", "country", "plan", "cohort_size", *[f"month_{k}" for k in range(7)])
    dash = "—"
    assert got == [
        ("2025-11", "GLOBAL", "ALL", 1, "100.0%", "100.0%", dash, dash, "100.0%", dash, dash),
        ("2025-12", "GLOBAL", "ALL", 1, "100.0%", dash, dash, dash, dash, dash, dash),
        ("2026-01", "GLOBAL", "ALL", 2, "100.0%", "50.0%", "50.0%", "50.0%", dash, dash, dash),
        ("2026-03", "GLOBAL", "ALL", 1, "100.0%", dash, dash, dash, dash, dash, dash),
        ("2026-05", "GLOBAL", "ALL", 1, "100.0%", dash, dash, dash, dash, dash, dash)]


def test_segment_labels(spark):
    out = cohorts.retention_matrix(golden(spark), AS_OF, Segment(market_id=4, plan_id=2))
    assert {(r["country"], r["plan"]) for r in out.collect()} == {("Peru", "Premium Individual")}


def test_cohort_ltv(spark):
    out = churn.cohort_ltv(golden(spark))
    assert rows(out, "cohort", "customers", "revenue", "avg_ltv") == [
        ("2025-11", 1, Decimal("33.80"), Decimal("33.80")), ("2025-12", 1, Decimal("89.99"), Decimal("89.99")),
        ("2026-01", 2, Decimal("12934.70"), Decimal("6467.35")), ("2026-03", 1, Decimal("0.00"), Decimal("0.00")),
        ("2026-05", 1, Decimal("9.99"), Decimal("9.99"))]


def test_features(spark):
    out = ml.churn_features(golden(spark), AS_OF)
    assert rows(out, "subscription_id", "days_active", "avg_minutes", "failed_payments", "churn") == [
        (1, 229, 42.0, 1, 0), (2, 59, 29.0, 1, 1), (3, 85, 29.0, 1, 0), (4, 211, 0.0, 0, 0),
        (5, 50, 10.0, 0, 1), (6, 105, 0.0, 0, 1), (7, 34, 30.0, 0, 0)]


def test_billing_schedule(spark):
    out = billing.billing_schedule(golden(spark), AS_OF).where(F.col("subscription_id").isin(2, 4))
    assert rows(out, "subscription_id", "charge_date") == [
        (2, D("2026-01-31")), (2, D("2026-02-28")), (2, D("2026-03-31")), (4, D("2025-12-01"))]


def test_renewal_chain(spark):
    terms = spark.createDataFrame([(9, D("2026-01-31"), 1, 1), (9, D("2026-01-31"), 2, 1), (9, D("2026-01-31"), 3, 2)],
                                  "customer_id long, first_start date, term_index int, term_months int")
    out = billing.renewal_periods(terms, AS_OF)
    assert rows(out, "term_index", "period_start", "period_end", "status") == [
        (1, D("2026-01-31"), D("2026-02-28"), "cancelled"), (2, D("2026-03-01"), D("2026-04-01"), "cancelled"),
        (3, D("2026-04-02"), D("2026-06-02"), "cancelled")]


def test_renewal_last_term_running_is_active(spark):
    terms = spark.createDataFrame([(9, D("2026-05-01"), 1, 1), (9, D("2026-05-01"), 2, 3)],
                                  "customer_id long, first_start date, term_index int, term_months int")
    out = billing.renewal_periods(terms, AS_OF)
    assert rows(out, "term_index", "period_end", "status") == [(1, D("2026-06-01"), "cancelled"), (2, None, "active")]


def _fold_terms(first, months, as_of):
    """Chain terms one by one in Python, clamping to the month's last day."""
    import calendar
    cut, out, start = D(as_of), [], first
    for i, m in enumerate(months, start=1):
        y, mo = divmod(start.month - 1 + m, 12)
        y += start.year
        end = dt.date(y, mo + 1, min(start.day, calendar.monthrange(y, mo + 1)[1]))
        if start <= cut:
            out.append((i, start, end))
        start = end + dt.timedelta(days=1)
    return out


def test_renewal_chain_with_many_terms(spark):
    # Made-up terms: customer 1 holds far more terms than can start by the
    # cutoff, customer 2 has a zero-month term, customer 3 starts on a 31st.
    months = {1: [1 + (i % 3) for i in range(3000)], 2: [1, 0, 2, 1], 3: [1] * 8}
    firsts = {1: D("2020-03-31"), 2: D("2026-01-15"), 3: D("2025-10-31")}
    data = [(c, firsts[c], i, m) for c, ms in months.items() for i, m in enumerate(ms, start=1)]
    terms = spark.createDataFrame(data, "customer_id long, first_start date, term_index int, term_months int")
    got = {(r[0], r[1], r[2], r[3]) for r in billing.renewal_periods(terms, AS_OF).select(
        "customer_id", "term_index", "period_start", "period_end").collect()}
    want = set()
    for c, ms in months.items():
        periods = _fold_terms(firsts[c], ms, AS_OF)
        for i, s, e in periods:
            running = i == len(ms) and s <= D(AS_OF) < e
            want.add((c, i, s, None if running else e))
    assert got == want




def test_revenue_split_rounding(spark):
    df = spark.createDataFrame([(Decimal("9.95"),), (Decimal("-9.95"),), (Decimal("0.00"),)], "amount decimal(10,2)")
    got = [(r["royalty"], r["margin"]) for r in billing.revenue_split(df).collect()]
    assert got == [(Decimal("6.97"), Decimal("2.99")), (Decimal("-6.97"), Decimal("-2.99")),
                   (Decimal("0.00"), Decimal("0.00"))]


def test_payment_retry_recovery(spark):
    # Made-up payments: recovered on the 7th day, too late on the 8th, across a month's end, and the same day.
    paid = [(1, 1, "2026-01-10", "failed"), (1, 1, "2026-01-10", "failed"), (2, 1, "2026-01-17", "succeeded"),
            (3, 1, "2026-01-20", "failed"), (4, 1, "2026-01-28", "succeeded"), (5, 2, "2026-01-31", " Failed"),
            (6, 2, "2026-02-02", "succeeded"), (7, 3, "2026-02-05", "failed"), (8, 3, "2026-02-05", "succeeded"),
            (9, 4, "2026-01-21", "succeeded")]
    payments = spark.createDataFrame([(i, s, 1, "EUR", Decimal("9.90"), D(d), st) for i, s, d, st in paid],
                                     SCHEMAS["payments"])
    out = billing.payment_retry_recovery(Dataset.of(spark, payments=payments))
    assert rows(out, "month", "failed_payments", "recovered", "recovery_pct", "avg_days_to_recover") == [
        (D("2026-01-01"), 3, 2, Decimal("66.67"), 4.5), (D("2026-02-01"), 1, 1, Decimal("100.00"), 0.0)]


def test_empty_tables_keep_schema(spark):
    ds = Dataset(spark, None)
    out = churn.customer_churn(ds)
    assert out.count() == 0
    assert out.columns == ["month", "active_customers", "lost_customers", "churn_pct"]


def test_mrr_movements(spark):
    """From March to April one customer moves from 8.90 to 16.90 and one with 12,900.00 is lost."""
    out = churn.mrr_movements(golden(spark))
    columns = ["opening_mrr", "new_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr", "closing_mrr"]
    assert {r.month: [float(r[c]) for c in columns] for r in out.collect()} == {
        "2025-12": [16.90, 89.99, 0, 0, 0, 106.89], "2026-01": [106.89, 0, 0, 0, 0, 106.89],
        "2026-04": [13015.79, 0, 8.0, 0, 12900.0, 123.79], "2026-05": [123.79, 0, 0, 0, 0, 123.79]}


def test_customer_360(spark):
    found = {r.customer_id: tuple(r)[2:] for r in profile.customer_360(golden(spark), AS_OF).collect()}
    assert len(found) == 7
    assert found[1] == (D("2025-11-01"), 1, "Premium Individual", Decimal("33.80"), 10.0, 1)
    assert found[2] == (D("2026-01-01"), 2, "Premium Individual", Decimal("34.70"), 29.0, 0)
    assert found[4] == (D("2026-01-01"), 1, None, Decimal("12900.00"), None, 0)
    assert found[7] == (None, 0, None, Decimal("0.00"), None, 0)
