"""Event paths: ordered patterns of events that many histories share."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.expr import as_date, norm_status
from encore.operators.base import distinct_payments
from encore.operators.spells import subscription_spells
from encore.session import stable
from encore.sources.tables import Dataset


def frequent_paths(histories: DataFrame, min_share: float, max_length: int) -> DataFrame:
    """``path, length, histories, share`` of event orders found in at least ``min_share`` of all histories.

    ``histories`` has one row per history, with its events in order in the string array
    ``events``.  Other events may lie between those of a path, and a history counts once for each path.
    """
    histories = stable(histories.select(F.transform("events", lambda e: F.array(e)).alias("sequence")))
    total = histories.count()
    found = PrefixSpan(minSupport=min_share, maxPatternLength=max_length).findFrequentSequentialPatterns(histories)
    return found.select(F.array_join(F.flatten("sequence"), " > ").alias("path"),
                        F.size("sequence").alias("length"), F.col("freq").cast("bigint").alias("histories"),
                        (F.col("freq") / F.lit(max(total, 1))).alias("share"))


def histories_before_leaving(ds: Dataset, as_of, days: int) -> DataFrame:
    """``customer_id, spell_end, events``: what happened in the last ``days`` days of every ended spell of tenure.

    Events are charges by outcome (``succeeded``, ``failed``, ``refunded``) and ``new period``, a
    subscription that follows another within the spell.  Equal events of one day count once, and
    different ones are ordered by name, so a history is bounded by its days.
    """
    spells = (subscription_spells(ds, as_of).where(F.col("spell_end") < as_date(as_of))
              .select("customer_id", "spell_start", "spell_end"))
    subs = ds.subscriptions
    charges = (distinct_payments(ds, where=norm_status("status").isin("succeeded", "failed", "refunded"))
               .join(subs.select("subscription_id", "customer_id"), "subscription_id")
               .select("customer_id", F.col("payment_date").alias("day"), norm_status("status").alias("event")))
    periods = subs.select("customer_id", F.col("start_date").alias("day"), F.lit("new period").alias("event"))
    in_window = (F.col("day") > F.date_sub("spell_end", days)) & (F.col("day") <= F.col("spell_end"))
    later = (F.col("event") != "new period") | (F.col("day") > F.col("spell_start"))
    events = (charges.unionByName(periods).join(spells, "customer_id").where(in_window & later)
              .groupBy("customer_id", "spell_end")
              .agg(F.sort_array(F.collect_set(F.struct("day", "event")))["event"].alias("events")))
    return (spells.join(events, ["customer_id", "spell_end"], "left")
            .select("customer_id", "spell_end", F.coalesce("events", F.array().cast("array<string>")).alias("events")))
