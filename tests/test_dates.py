"""Strict date parsing, calendar parts, month shifts, day gaps and shard names."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from regweave.functions.dates import (add_months, calendar_enrich, day_gap, normalize_timestamps,
                                      shard_suffix)


def test_strict_parse(spark):
    cases = {
        "2023-02-10 08:09:10": dt.datetime(2023, 2, 10, 8, 9, 10),
        "2023-02-10": dt.datetime(2023, 2, 10),
        "2023/02/10": dt.datetime(2023, 2, 10),
        "20230210": dt.datetime(2023, 2, 10),
        "2023年02月10日": dt.datetime(2023, 2, 10),
        "2023-02-30": None, "2023-01-32": None, " 2023-02-10": None, "2023-2-10": None,
        "": None, None: None, "2023-02-10T08:09:10": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    rows = normalize_timestamps(df, "t").collect()
    for r in rows:
        assert r["change_ts"] == cases[r["t"]], r
        assert r["valid"] == (cases[r["t"]] is not None)
        if r["valid"]:
            assert r["change_text"] == cases[r["t"]].strftime("%Y-%m-%d %H:%M:%S")


def test_calendar(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 7, 5, 6, 7),), (None,)], "ts timestamp")
    rows = calendar_enrich(df, "ts").collect()
    r = [x for x in rows if x["ts"] is not None][0]
    assert (r["weekday"], r["weekday_label"], r["date_label"]) == (0, "星期日", "2024年01月07日")
    assert (r["days_in_month"], r["leap_year"], r["quarter"], r["quarter_start"]) == (31, True, 1, True)
    empty = [x for x in rows if x["ts"] is None][0]
    assert all(empty[c] is None for c in ("year", "weekday", "leap_year", "weekday_label"))


def test_leap_years(spark):
    df = spark.createDataFrame([(dt.datetime(y, 3, 1),) for y in (1900, 2000, 2024, 2023)], "ts timestamp")
    got = {r["year"]: r["leap_year"] for r in calendar_enrich(df, "ts").collect()}
    assert got == {1900: False, 2000: True, 2024: True, 2023: False}


def test_month_shift_clamps_and_keeps_time(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 1, 31, 10, 0),), (dt.datetime(2024, 1, 31, 1, 2, 3),)],
                               "ts timestamp")
    got = [r[0] for r in df.select(add_months("ts", 1)).collect()]
    assert got == [dt.datetime(2023, 2, 28, 10, 0), dt.datetime(2024, 2, 29, 1, 2, 3)]


def test_day_gap_truncates_toward_zero(spark):
    a, b = dt.datetime(2024, 1, 3, 12), dt.datetime(2024, 1, 1, 13)
    df = spark.createDataFrame([(a, b), (b, a)], "x timestamp, y timestamp")
    assert [r[0] for r in df.select(day_gap("x", "y")).collect()] == [1, -1]


def test_shards(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 2, 14, 23, 0),)], "ts timestamp")
    r = df.select(*[shard_suffix("ts", i).alias(str(i)) for i in (1, 7, 30, 5)]).first()
    assert tuple(r) == ("_20240214", "_20240212_20240218", "_20240201_20240229", "")


def test_period_rollup_grains(spark):
    from regweave.functions.dates import period_rollup
    t = dt.datetime(2024, 2, 29, 23, 50, 5)
    df = spark.createDataFrame([(t, "a"), (t, "b"), (None, "a")], "ts timestamp, k string")
    want = {
        "15 minutes": (dt.datetime(2024, 2, 29, 23, 45), dt.datetime(2024, 3, 1, 0, 0)),
        "hour": (dt.datetime(2024, 2, 29, 23, 0), dt.datetime(2024, 3, 1, 0, 0)),
        "day": (dt.datetime(2024, 2, 29), dt.datetime(2024, 3, 1)),
        "week": (dt.datetime(2024, 2, 26), dt.datetime(2024, 3, 4)),
        "month": (dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)),
        "quarter": (dt.datetime(2024, 1, 1), dt.datetime(2024, 4, 1)),
    }
    for grain, (start, end) in want.items():
        got = period_rollup(df, "ts", grain, {"n": F.count(F.lit(1))}).collect()
        assert [tuple(r) for r in got] == [(start, end, 2)], grain


def test_reschedule_units_and_lag(spark):
    from regweave.functions.dates import reschedule
    base = dt.datetime(2023, 1, 31, 8, 30)
    df = spark.createDataFrame([(base, dt.datetime(2023, 3, 1, 8, 0)), (base, None)],
                               "t timestamp, done timestamp")
    got = reschedule(df, "t", {"years": 1, "months": 1, "hours": 2}, against="done").collect()
    assert got[0]["due_ts"] == dt.datetime(2024, 2, 29, 10, 30)
    assert got[0]["lag_days"] == 28 and got[0]["late"] is False
    assert got[1]["lag_days"] is None and got[1]["late"] is None
    with pytest.raises(ValueError):
        reschedule(df, "t", {"weeks": 1})
