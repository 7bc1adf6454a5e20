"""One-pass approximate summaries with stated error bounds."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.expr import as_date, month_start, norm_status
from encore.session import stable
from encore.sources.tables import Dataset


def approx_monthly_active(ds: Dataset, as_of, rsd: float = 0.01) -> DataFrame:
    """Distinct active customers per closed month, estimated with HyperLogLog++.

    The signals are never de-duplicated: each task keeps a small sketch per
    month and only sketches are shuffled.  With ``rsd=0.01`` the standard
    error is 1%, so a 5% bound holds with a wide margin.
    Columns: month, active_customers (double).
    """
    cutoff = month_start(as_date(as_of))
    paid = (ds.payments.where((norm_status("status") == "succeeded") & (F.col("payment_date") < cutoff))
            .select("subscription_id", month_start("payment_date").alias("month"))
            .join(ds.subscriptions.select("subscription_id", "customer_id"), "subscription_id")
            .select("customer_id", "month"))
    listened = (ds.activity.where((F.col("minutes") > 0) & (F.col("activity_date") < cutoff))
                .select("customer_id", month_start("activity_date").alias("month")))
    return paid.unionByName(listened).groupBy("month").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("active_customers"))


def approx_minutes_percentiles(ds: Dataset, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of daily minutes per market.

    ``percentile_approx`` keeps a mergeable quantile summary per task; its rank
    error is at most ``n / accuracy``.  Columns: market_id, activity_rows, p50, p90.
    """
    rows = ds.activity.select("customer_id", "minutes").join(
        ds.customers.select("customer_id", "market_id"), "customer_id")
    return rows.groupBy("market_id").agg(
        F.count(F.lit(1)).alias("activity_rows"),
        F.percentile_approx("minutes", [0.5, 0.9], accuracy).alias("_q")).select(
        "market_id", "activity_rows", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))


def _misra_gries(key: str, k: int):
    """Per-partition Misra-Gries summary with ``k`` counters, fed batch by batch."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        decrement = 0
        seen = 0
        for pdf in batches:
            seen += len(pdf)
            summary = summary.add(pdf[key].value_counts(), fill_value=0)
            if len(summary) > k:
                cut = int(summary.nlargest(k + 1).iloc[-1])
                summary = summary[summary > cut] - cut
                decrement += cut
        out = pd.DataFrame({"item": summary.index.astype("int64"), "count": summary.values.astype("int64"),
                            "decrement": 0, "rows": 0})
        tail = pd.DataFrame({"item": [None], "count": [0], "decrement": [decrement], "rows": [seen]})
        yield pd.concat([out, tail], ignore_index=True).astype(
            {"item": "Int64", "count": "int64", "decrement": "int64", "rows": "int64"})

    return run


def heavy_hitters(df: DataFrame, key: str, share: float = 0.01, counters: int = 1000) -> DataFrame:
    """Keys holding at least ``share`` of all rows, found in one pass (Misra-Gries).

    Each task reads its rows once and keeps ``counters`` counters; only those
    summaries are shuffled.  A key's ``estimate`` never exceeds its true count
    and falls short by at most ``error_bound`` (the sum of the per-task
    decrements, itself at most rows / (counters + 1)).  Every key with a true
    share of at least ``share`` is returned; ``guaranteed`` marks keys whose
    estimate alone proves it.  Columns: <key>, estimate, error_bound,
    share_low, share_high, guaranteed.
    """
    if share * (counters + 1) <= 1:
        raise ValueError("a key with this share can get lost; use more than 1 / share counters")
    summaries = stable(df.select(F.col(key).cast("bigint").alias(key)).mapInPandas(
        _misra_gries(key, counters), "item long, count long, decrement long, rows long"))
    totals = summaries.where(F.col("item").isNull()).agg(
        F.sum("decrement").alias("e"), F.sum("rows").alias("n")).first()
    bound, rows = int(totals["e"] or 0), int(totals["n"] or 0)
    est = summaries.where(F.col("item").isNotNull()).groupBy("item").agg(F.sum("count").alias("estimate"))
    upper = F.col("estimate") + F.lit(bound)
    need = F.lit(share * rows)
    return est.where(upper >= need).select(
        F.col("item").alias(key), "estimate", F.lit(bound).cast("bigint").alias("error_bound"),
        (F.col("estimate") / F.lit(rows)).alias("share_low"), (upper / F.lit(rows)).alias("share_high"),
        (F.col("estimate") >= need).alias("guaranteed"))
