"""Date jobs over the change history, company rows and the log, against
brute-force Python date arithmetic over the same tables."""

import calendar
import datetime as dt
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from regweave.plans import changes, logs

LAYOUTS = [
    (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
    (r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"),
    (r"\d{4}/\d{2}/\d{2}", "%Y/%m/%d"),
    (r"\d{8}", "%Y%m%d"),
    (r"\d{4}年\d{2}月\d{2}日", "%Y年%m月%d日"),
]
WEEKDAYS = ["星期日", "星期一", "星期二", "星期三", "星期四", "星期五", "星期六"]


def rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def naive(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def parse(text):
    if text is None:
        return None
    for shape, fmt in LAYOUTS:
        if re.fullmatch(shape, text):
            try:
                return dt.datetime.strptime(text, fmt)
            except ValueError:
                return None
    return None


def plus_month(t):
    if t is None:
        return None
    y, m = (t.year + 1, 1) if t.month == 12 else (t.year, t.month + 1)
    return t.replace(year=y, month=m, day=min(t.day, calendar.monthrange(y, m)[1]))


def millis(t):
    return (t - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1) // 1000


def gap_days(later, earlier):
    if later is None or earlier is None:
        return None
    d = millis(later) - millis(earlier)
    q = abs(d) // 86_400_000
    return q if d >= 0 else -q


def spark_rows(df):
    return Counter(tuple(naive(v) for v in r) for r in df.collect())


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_change_time_normalize(spark, request, which):
    folder = request.getfixturevalue(which)
    want = Counter()
    for r in rows(folder, "company_change_info"):
        ts = parse(r["change_time"])
        want[(r["id"], r["change_time"], ts, ts.strftime("%Y-%m-%d %H:%M:%S") if ts else None,
              ts is not None)] += 1
    assert spark_rows(changes.change_time_normalize(spark, folder)) == want


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_change_filing_lag(spark, request, which):
    folder = request.getfixturevalue(which)
    want = Counter()
    for r in rows(folder, "company_change_info"):
        ts, created = parse(r["change_time"]), naive(r["createTime"])
        due = plus_month(ts)
        late = None if created is None or due is None else created > due
        want[(r["id"], ts, created, due, gap_days(created, ts), late)] += 1
    assert spark_rows(changes.change_filing_lag(spark, folder)) == want


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_change_activity_rollup(spark, request, which):
    folder = request.getfixturevalue(which)
    counts = Counter()
    for r in rows(folder, "company_change_info"):
        if r["createTime"] is not None:
            start = naive(r["createTime"]).replace(day=1, hour=0, minute=0, second=0, microsecond=0)
            counts[(start, r["change_item"])] += 1
    want = Counter({(s, plus_month(s), item, n): 1 for (s, item), n in counts.items()})
    assert spark_rows(changes.change_activity_rollup(spark, folder)) == want


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_company_calendar_enrich(spark, request, which):
    folder = request.getfixturevalue(which)
    want = Counter()
    for r in rows(folder, "company"):
        t = naive(r["from_time"])
        if t is None:
            want[(r["id"], None) + (None,) * 13] += 1
            continue
        wd = (t.weekday() + 1) % 7
        want[(r["id"], t, t.year, t.month, t.day, t.hour, t.minute, t.second, wd,
              calendar.monthrange(t.year, t.month)[1], calendar.isleap(t.year), (t.month - 1) // 3 + 1,
              t.month in (1, 4, 7, 10), f"{t.year:04d}年{t.month:02d}月{t.day:02d}日", WEEKDAYS[wd])] += 1
    assert spark_rows(changes.company_calendar_enrich(spark, folder)) == want


def shards(t):
    d = t.date()
    monday = d - dt.timedelta(days=d.weekday())
    first = d.replace(day=1)
    last = d.replace(day=calendar.monthrange(d.year, d.month)[1])
    f = "%Y%m%d"
    return (f"_{d:{f}}", f"_{monday:{f}}_{monday + dt.timedelta(days=6):{f}}", f"_{first:{f}}_{last:{f}}")


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_log_period_shards(spark, request, which):
    folder = request.getfixturevalue(which)
    want = Counter()
    for r in rows(folder, "log_messages"):
        t = naive(r["ts"])
        want[(r["kafka_partition"], r["kafka_offset"], t, *shards(t))] += 1
    assert spark_rows(logs.log_period_shards(spark, folder)) == want
