"""Concurrent sessions on a few made-up sessions, worked out by hand."""

import datetime as dt

from encore.operators.sharing import concurrent_session_breaches
from encore.sources.tables import SCHEMAS
from tests.golden import golden

T = dt.datetime.fromisoformat


def test_breaches(spark):
    ds = golden(spark)
    ds = ds.with_table("plans", spark.createDataFrame([(1, "Solo", 0, 1), (2, "Duo", 0, 2)], SCHEMAS["plans"]))
    runs = [  # subscription, start, end
        (2, "2026-03-01 23:00:00", "2026-03-03 01:00:00"), (2, "2026-03-02 23:59:00", "2026-03-03 00:01:30"),
        (2, "2026-03-03 01:00:00", "2026-03-03 02:00:00"),  # starts the second another ends
        (2, "2026-03-03 03:00:00", None), (2, "2026-03-03 03:00:00", "2026-03-03 03:00:00"),
        (1, "2026-03-01 10:00:00", "2026-03-01 11:00:00"), (1, "2026-03-01 10:00:00", "2026-03-01 11:00:00"),
        (99, "2026-03-01 10:00:00", "2026-03-01 11:00:00"), (99, "2026-03-01 10:00:00", "2026-03-01 11:00:00")]
    rows = [(i, 7, s, T(a), b and T(b), None, None, False) for i, (s, a, b) in enumerate(runs)]
    got = {}
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got[zone] = concurrent_session_breaches(ds.with_table("sessions", spark.createDataFrame(rows, SCHEMAS["sessions"]))).collect()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got["UTC"] == got["America/New_York"]
    assert [tuple(r) for r in got["UTC"]] == [(2, 2, 1, 2, T("2026-03-02 23:59:00"), 150)]
