"""Day boundaries stay in UTC whatever the session time zone."""

from __future__ import annotations

import datetime as dt

from shopfloor.functions.time import utc_date


def test_utc_date_ignores_session_zone(spark):
    ts = dt.datetime(2025, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert df.select(utc_date(df.ts).alias("d")).first().d == dt.date(2025, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
