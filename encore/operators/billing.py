"""Local pricing, billing schedules, renewals and payment reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.expr import as_date, half_up_ratio, month_diff, month_start, norm_currency, norm_status
from encore.operators.base import distinct_payments
from encore.sources.tables import Dataset

ROYALTY_SHARE = "0.70"  # share of gross paid out as royalties
MARGIN_SHARE = "0.30"   # operating margin share


def revenue_split(df: DataFrame, amount: str = "amount", royalty: str = ROYALTY_SHARE,
                  margin: str = MARGIN_SHARE) -> DataFrame:
    """Add ``royalty`` and ``margin``: each share of ``amount`` rounded half-up to cents.

    The shares are rounded separately, so they may not add up to the amount
    (9.95 gives 6.97 and 2.99).  Decimal arithmetic keeps this exact.
    """
    amt = F.col(amount).cast("decimal(12,2)")
    return df.withColumns({
        "royalty": F.round(amt * F.lit(royalty).cast("decimal(3,2)"), 2).cast("decimal(10,2)"),
        "margin": F.round(amt * F.lit(margin).cast("decimal(3,2)"), 2).cast("decimal(10,2)"),
    })


def price_list(ds: Dataset) -> DataFrame:
    """Distinct (plan_id, market_id, price) rows; repeated catalog rows are copies."""
    return ds.small_side("plan_prices", ds.table("plan_prices").dropDuplicates(["plan_id", "market_id"]))


def resolve_prices(ds: Dataset) -> DataFrame:
    """Local list price and currency of each priced subscription.

    Subscriptions of missing customers, of customers whose market is unknown,
    and of unpriced plan-market pairs drop out.
    """
    subs = ds.subscriptions.select("subscription_id", "customer_id", "plan_id", "start_date", "end_date")
    cust = ds.customers.select("customer_id", "market_id")
    prices = price_list(ds)
    markets = ds.catalog("markets").select("market_id", "currency")
    return (subs.join(cust, "customer_id").join(prices, ["plan_id", "market_id"])
            .join(markets, "market_id"))


def is_annual(plan_name: str = "plan_name"):
    """Plans whose name contains "annual", in any case, bill once a year."""
    return F.coalesce(F.col(plan_name).ilike("%annual%"), F.lit(False))


def billing_schedule(ds: Dataset, as_of) -> DataFrame:
    """One row per expected charge of every priced subscription.

    Monthly plans charge on ``start + n months`` (day clamped to the month's
    end) for every such date up to ``coalesce(end, as_of)``, inclusive; an
    annual plan charges once, on its start.  The charge dates are generated by
    ``sequence`` inside each row, so no cross join with a calendar is needed.
    Columns: subscription_id, customer_id, charge_date, amount, currency.
    """
    priced = resolve_prices(ds).join(ds.catalog("plans").select("plan_id", "plan_name"), "plan_id", "left")
    stop = F.coalesce(F.col("end_date"), as_date(as_of))
    n_max = month_diff("start_date", stop)
    offsets = F.when(is_annual(), F.array(F.lit(0))).when(
        stop >= F.col("start_date"), F.sequence(F.lit(0), n_max))
    charges = priced.select("subscription_id", "customer_id", "start_date", "price", "currency", stop.alias("_stop"),
                            is_annual().alias("_annual"), F.explode(offsets).alias("_n"))
    charges = charges.withColumn("charge_date", F.add_months("start_date", F.col("_n")))
    charges = charges.where(F.col("_annual") | (F.col("charge_date") <= F.col("_stop")))
    return charges.select("subscription_id", "customer_id", "charge_date",
                          F.col("price").cast("decimal(10,2)").alias("amount"), "currency")


def billing_reconciliation(ds: Dataset, as_of) -> DataFrame:
    """Expected charges up to ``as_of`` with no succeeded payment in their month.

    ``failed_attempts`` counts distinct failed payments of the subscription in
    that month.  Payments are first reduced to one row per (subscription,
    month, outcome) so the join moves small keys only.
    """
    cut = as_date(as_of)
    due = billing_schedule(ds, as_of).where(F.col("charge_date") <= cut).withColumn(
        "month", month_start("charge_date"))
    pay = ds.payments.where(F.col("payment_date") < F.add_months(month_start(cut), 1)).select(
        "payment_id", "subscription_id", month_start("payment_date").alias("month"), norm_status("status").alias("st"))
    per_month = pay.where(F.col("st").isin("succeeded", "failed")).groupBy("subscription_id", "month").agg(
        F.bool_or(F.col("st") == "succeeded").alias("collected"),
        F.count_distinct(F.when(F.col("st") == "failed", F.col("payment_id"))).alias("failed_attempts"))
    joined = due.join(per_month, ["subscription_id", "month"], "left")
    return joined.where(~F.coalesce("collected", F.lit(False))).select(
        "subscription_id", "customer_id", "charge_date", "amount", "currency",
        F.coalesce("failed_attempts", F.lit(0)).cast("bigint").alias("failed_attempts"))


_PERIOD = T.StructType([T.StructField("term_index", T.IntegerType()),
                        T.StructField("period_start", T.DateType()),
                        T.StructField("period_end", T.DateType())])


def renewal_periods(terms: DataFrame, as_of) -> DataFrame:
    """Chain each customer's ordered terms into dated periods with a status.

    Input columns: customer_id, first_start, term_index, term_months.  Period 1
    starts on ``first_start``; each ends ``term_months`` calendar months after
    its start and the next starts the day after.  Month-end clamping makes each
    period depend on the previous one, so the terms are folded in order with
    ``aggregate`` rather than summed.  Periods starting after ``as_of`` are
    dropped; the customer's last term, when kept and running at ``as_of``, is
    active with an open end, every other kept period is cancelled.

    Only the terms that can start by ``as_of`` are gathered per customer: a
    term of at least one month spans at least 28 days and the next starts a
    day later, so term ``k`` starts at least ``29 * (k - 1)`` days after the
    first start.  A customer's gathered list is thereby bounded by the days
    between the first start and ``as_of``.  Customers holding a term under a
    month keep all their terms.
    Columns: customer_id, term_index, period_start, period_end, status.
    """
    cut = as_date(as_of)
    stats = terms.groupBy("customer_id").agg(
        F.min("first_start").alias("first_start"),
        F.max("term_index").cast("int").alias("last_index"),
        F.min("term_months").alias("_shortest"))
    can_start = ((F.col("_shortest") < 1)
                 | ((F.col("term_index") - 1) * 29 <= F.datediff(cut, F.col("first_start"))))
    reachable = terms.select("customer_id", "term_index", "term_months").join(stats, "customer_id").where(can_start)
    grouped = reachable.groupBy("customer_id", "first_start", "last_index").agg(
        F.sort_array(F.collect_list(F.struct(F.col("term_index").cast("int").alias("i"),
                                             F.col("term_months").cast("int").alias("m")))).alias("terms"))

    def step(acc, t):
        start = F.when(F.size(acc) == 0, F.col("first_start")).otherwise(
            F.date_add(F.element_at(acc, -1)["period_end"], 1))
        return F.concat(acc, F.array(F.struct(t["i"].alias("term_index"), start.alias("period_start"),
                                              F.add_months(start, t["m"]).alias("period_end"))))

    empty = F.array().cast(T.ArrayType(_PERIOD))
    chained = grouped.select("customer_id", "last_index",
                             F.explode(F.aggregate("terms", empty, step)).alias("p"))
    kept = chained.select("customer_id", "last_index", "p.*").where(F.col("period_start") <= cut)
    running = ((F.col("term_index") == F.col("last_index")) & (F.col("period_start") <= cut)
               & (cut < F.col("period_end")))
    return kept.select("customer_id", "term_index", "period_start",
                       F.when(running, F.lit(None).cast("date")).otherwise(F.col("period_end")).alias("period_end"),
                       F.when(running, F.lit("active")).otherwise(F.lit("cancelled")).alias("status"))


def subscription_days(ds: Dataset, as_of, days: int = 180) -> DataFrame:
    """One row per subscription and covered day among the last ``days`` dates to ``as_of``."""
    cut = as_date(as_of)
    lo = F.greatest(F.col("start_date"), F.date_sub(cut, days - 1))
    hi = F.least(F.coalesce(F.col("end_date"), cut), cut)
    return ds.subscriptions.select("subscription_id", "customer_id",
                                   F.explode(F.when(lo <= hi, F.sequence(lo, hi))).alias("day"))


def latest_subscription(ds: Dataset, as_of) -> DataFrame:
    """Highest subscription id per customer, with an open end read as ``as_of``."""
    best = ds.subscriptions.groupBy("customer_id").agg(
        F.max(F.struct("subscription_id", "plan_id", "start_date", "end_date", "status")).alias("w"))
    return best.select("customer_id", "w.subscription_id", "w.plan_id", "w.start_date",
                       F.coalesce("w.end_date", as_date(as_of)).alias("end_date"), "w.status")


def geo_pricing_report(ds: Dataset) -> DataFrame:
    """Per plan x market price cell: price, its split, and payments in that plan and currency.

    Payments of every status count.  They are attributed by plan and currency,
    so markets sharing a currency each show that currency's full total.
    """
    pay = distinct_payments(ds).select("subscription_id", norm_currency("currency").alias("cur"), "amount")
    per_sub = pay.groupBy("subscription_id", "cur").agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_s"))
    per_plan = (per_sub.join(ds.subscriptions.select("subscription_id", "plan_id"), "subscription_id")
                .groupBy("plan_id", "cur").agg(F.sum("_n").alias("payment_count"),
                                               F.sum("_s").alias("gross_revenue")))
    grid = (price_list(ds).join(ds.catalog("plans").select("plan_id", "plan_name"), "plan_id", "left")
            .join(ds.catalog("markets").select("market_id", "country", "currency"), "market_id", "left"))
    grid = revenue_split(grid.withColumn("cur", norm_currency("currency")), "price")
    out = grid.join(per_plan, ["plan_id", "cur"], "left")
    return out.select("plan_id", "market_id", "plan_name", "country", "currency", "price", "royalty", "margin",
                      F.coalesce("payment_count", F.lit(0)).cast("bigint").alias("payment_count"),
                      F.col("gross_revenue").cast("decimal(38,2)").alias("gross_revenue"))


def payment_method_mix(ds: Dataset) -> DataFrame:
    """Monthly attempts, failures and failure % per payment method."""
    pay = distinct_payments(ds)
    agg = pay.groupBy(month_start("payment_date").alias("month"), "method_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(norm_status("status") == "failed").alias("failed"))
    methods = ds.catalog("payment_methods").select("method_id", "method_name")
    return agg.join(methods, "method_id", "left").select(
        "month", "method_id", "method_name", "attempts", "failed",
        half_up_ratio(F.col("failed") * 100, "attempts", 2).cast("decimal(5,2)").alias("failure_pct"))


def royalty_payout_by_month(ds: Dataset) -> DataFrame:
    """Monthly royalty payout and margin per currency from succeeded payments."""
    pay = revenue_split(distinct_payments(ds, "succeeded"))
    return pay.groupBy(month_start("payment_date").alias("month"), norm_currency("currency").alias("currency")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast("decimal(38,2)").alias("gross"),
        F.sum("royalty").cast("decimal(38,2)").alias("royalty"),
        F.sum("margin").cast("decimal(38,2)").alias("margin"))


def payment_retry_recovery(ds: Dataset, days: int = 7) -> DataFrame:
    """Failed payments recovered by a succeeded payment of the same subscription within ``days``.

    A failure on day ``d`` counts as recovered when the subscription has a
    succeeded payment dated ``d`` through ``d + days``.  The range condition
    is joined through date buckets of ``days + 1`` days: each failure looks in
    its own bucket and the next, so a subscription with a long history is
    split by time instead of meeting all of its payments at once.
    Columns: month (of the failure), failed_payments, recovered, recovery_pct,
    avg_days_to_recover.
    """
    width = days + 1
    epoch = F.lit("1970-01-01").cast("date")
    failed = distinct_payments(ds, "failed").select("payment_id", "subscription_id", F.col("payment_date").alias("f_date"))
    paid = (distinct_payments(ds, "succeeded").select("subscription_id", F.col("payment_date").alias("s_date"))
            .distinct().withColumn("bucket", F.floor(F.datediff("s_date", epoch) / width)))
    probes = failed.withColumn("bucket", F.explode(F.array(
        F.floor(F.datediff("f_date", epoch) / width), F.floor(F.datediff("f_date", epoch) / width) + 1)))
    hits = probes.join(paid, ["subscription_id", "bucket"]).where(
        (F.col("s_date") >= F.col("f_date")) & (F.col("s_date") <= F.date_add("f_date", days)))
    first = hits.groupBy("payment_id").agg(F.min(F.datediff("s_date", "f_date")).alias("_wait"))
    per = failed.join(first, "payment_id", "left").groupBy(month_start("f_date").alias("month")).agg(
        F.count(F.lit(1)).alias("failed_payments"), F.count("_wait").alias("recovered"),
        F.avg("_wait").cast("double").alias("avg_days_to_recover"))
    return per.select("month", "failed_payments", "recovered",
                      half_up_ratio(F.col("recovered") * 100, "failed_payments", 2).cast("decimal(5,2)")
                      .alias("recovery_pct"), "avg_days_to_recover")
