"""A small hand-made data set whose report results were worked out by hand.

The customers, subscriptions, payments and listening rows are made up for the
tests; the expected values follow from the report rules.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from encore.sources.catalogs import catalogs
from encore.sources.tables import SCHEMAS, Dataset

AS_OF = "2026-06-18"
D = dt.date.fromisoformat

CUSTOMERS = [(1, 4, 22), (2, 4, 35), (3, 2, 41), (4, 5, 29), (5, 4, 50), (6, 2, 19), (7, 4, 33)]
CURRENCY = {2: "EUR", 4: "PEN", 5: "COP"}
SUBSCRIPTIONS = [
    (1, 1, 2, "2025-11-01", None, "active"),
    (2, 2, 1, "2026-01-31", "2026-03-31", "cancelled"),
    (3, 2, 2, "2026-04-01", "2026-06-25", "active"),
    (4, 3, 5, "2025-12-01", "2026-06-30", "active"),
    (5, 4, 2, "2026-01-10", "2026-03-01", "cancelled"),
    (6, 5, 3, "2026-03-05", None, "trial"),
    (7, 6, 2, "2026-05-15", None, "active"),
]
PAYMENTS = [  # subscription, amount, date, status
    (1, "16.90", "2025-11-01", "succeeded"), (1, "16.90", "2025-12-01", "succeeded"),
    (1, "16.90", "2026-05-19", "failed"),
    (2, "8.90", "2026-01-31", "succeeded"), (2, "8.90", "2026-02-28", "succeeded"),
    (3, "16.90", "2026-04-01", "succeeded"), (3, "16.90", "2026-05-18", "failed"),
    (4, "89.99", "2025-12-01", "succeeded"),
    (5, "12900.00", "2026-01-10", "succeeded"), (5, "12900.00", "2026-02-10", "refunded"),
    (7, "9.99", "2026-05-15", "succeeded"),
]
ACTIVITY = [(1, "2026-02-10", 0), (1, "2026-03-10", 40), (1, "2026-06-10", 150), (1, "2026-06-11", 20),
            (1, "2026-06-18", 0), (2, "2026-06-15", 29), (4, "2026-03-02", 10), (6, "2026-06-17", 30)]
SESSIONS = [(1, 1, 1, "Smart TV"), (2, 1, 1, "Smart TV"), (3, 2, 3, None)]


def golden(spark) -> Dataset:
    market_of = {c: m for c, m, _ in CUSTOMERS}
    sub_customer = {s[0]: s[1] for s in SUBSCRIPTIONS}
    customers = [(c, f"c{c}@example.com", D("2025-10-01"), m, a) for c, m, a in CUSTOMERS]
    subs = [(i, c, p, D(s), D(e) if e else None, st) for i, c, p, s, e, st in SUBSCRIPTIONS]
    pays = [(n, s, 1, CURRENCY[market_of[sub_customer[s]]], Decimal(a), D(d), st)
            for n, (s, a, d, st) in enumerate(PAYMENTS, start=1)]
    act = [(n, c, D(d), m, m // 3) for n, (c, d, m) in enumerate(ACTIVITY, start=1)]
    start = dt.datetime(2026, 6, 17, 12, 0, 0)
    sess = [(i, c, s, start, None, None, dev, True) for i, c, s, dev in SESSIONS]
    frames = {k: v for k, v in catalogs(spark).items()}
    frames.update({
        "customers": spark.createDataFrame(customers, SCHEMAS["customers"]),
        "subscriptions": spark.createDataFrame(subs, SCHEMAS["subscriptions"]),
        "payments": spark.createDataFrame(pays, SCHEMAS["payments"]),
        "activity": spark.createDataFrame(act, SCHEMAS["activity"]),
        "sessions": spark.createDataFrame(sess, SCHEMAS["sessions"]),
    })
    return Dataset.of(spark, **frames)
