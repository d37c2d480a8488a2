"""Jobs without reference SQL, checked against brute-force Python over the same
tables, exact round trips, or the error bound of an approximate aggregate."""

import datetime as dt
import json
import os
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from regweave.functions import text as T
from regweave.plans import company, logs
from regweave.plans.company import current_companies
from regweave.sources.tables import Tables

SCRUB = str.maketrans("", "", "\\'\"")


def rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def utc(v):
    if not isinstance(v, dt.datetime):
        return v
    return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v


def py_field(value, n):
    if value is None:
        return None
    parts = value.rstrip(" ").split(" ")
    return parts[n - 1] if len(parts) >= n else None


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_scrub_company_text(spark, request, which):
    folder = request.getfixturevalue(which)
    want = Counter(
        tuple(v.translate(SCRUB) if isinstance(v, str) else utc(v) for v in r.values())
        for r in rows(folder, "company"))
    got = Counter(tuple(utc(v) for v in r) for r in company.scrub_company_text(spark, folder).collect())
    assert got == want


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_parse_log_lines(spark, request, which):
    folder = request.getfixturevalue(which)
    spec = {"product_click": {"user": 1, "product": 2, "category": 3},
            "search": {"user": 1, "term": 2},
            "ad_click": {"day": 1, "user": 2}}
    names = ["user", "product", "category", "term", "day"]
    want = Counter()
    for r in rows(folder, "log_messages"):
        f = spec.get(r["topic"], {})
        want[(r["topic"], r["kafka_partition"], r["kafka_offset"], utc(r["ts"]),
              *[py_field(r["value"], f[n]) if n in f else None for n in names])] += 1
    out = logs.parse_log_lines(spark, folder)
    assert out.columns == ["topic", "kafka_partition", "kafka_offset", "ts"] + names
    got = Counter(tuple(utc(v) if isinstance(v, dt.datetime) else v for v in r) for r in out.collect())
    assert got == want


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_log_traffic_rollup(spark, request, which):
    folder = request.getfixturevalue(which)
    log = pd.DataFrame(rows(folder, "log_messages"))
    log["ts"] = pd.to_datetime(log["ts"], utc=True).dt.tz_localize(None)
    log["start"] = log["ts"].dt.floor("15min")
    g = log.groupby(["start", "topic"], dropna=False)
    want = {(k[0].to_pydatetime(), k[1]): (len(v), v["msg_key"].dropna().nunique()) for k, v in g}
    got = {(utc(r["period_start"]), r["topic"]): (r["messages"], r["keys"])
           for r in logs.log_traffic_rollup(spark, folder).collect()}
    assert got == want


def test_approx_distinct_users_per_hour(spark, sf):
    log = pd.DataFrame(rows(sf, "log_messages")).dropna(subset=["msg_key"])
    log["hour"] = pd.to_datetime(log["ts"], utc=True).dt.tz_localize(None).dt.floor("h")
    exact = {(k[0].to_pydatetime(), k[1]): v["msg_key"].nunique() for k, v in log.groupby(["hour", "topic"])}
    got = {(utc(r["hour_start"]), r["topic"]): r["users"]
           for r in logs.approx_distinct_users_per_hour(spark, sf).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (0 if n <= 100 else 0.05 * n), (k, got[k], n)


def test_approx_capital_quantiles(spark, sf):
    parsed = company.capital_normalization(spark, sf).where(F.col("status") == "ok")
    amounts = {}
    for r in parsed.select("currency", "amount").collect():
        amounts.setdefault(r["currency"], []).append(r["amount"])
    out = {r["currency"]: r for r in company.approx_capital_quantiles(spark, sf).collect()}
    assert set(out) == set(amounts)
    for cur, vals in amounts.items():
        vals.sort()
        n = len(vals)
        assert out[cur]["n"] == n
        for name, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            q = out[cur][name]
            below = sum(1 for v in vals if v < q)
            upto = sum(1 for v in vals if v <= q)
            # The answer is a value of the column whose rank is within 1/1000 of p·n.
            assert q in vals
            assert below <= p * n + n / 1000 + 1 and upto >= p * n - n / 1000 - 1, (cur, name)


def test_partition_labels(spark, sf):
    names = {r["id"]: r["name"] for r in rows(sf, "human")}
    df = company.partition_labels(spark, sf)
    parts = df.rdd.getNumPartitions()
    got = df.collect()
    assert sorted(r["id"] for r in got) == sorted(names)
    for r in got:
        name = names[r["id"]]
        head, _, k = r["label"].rpartition("_")
        assert head == ("null" if name is None else name) and 1 <= int(k) <= parts


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_partition_score_lookup(spark, request, which):
    folder = request.getfixturevalue(which)
    labels = {}
    for r in rows(folder, "lookup_codes"):
        if r["dict"] == "industry":
            labels.setdefault(r["code"], r["label"])
    want = Counter((r["company_id"], r["category_code"], labels.get(r["category_code"]))
                   for r in rows(folder, "company_category"))
    got = Counter(tuple(r) for r in company.partition_score_lookup(spark, folder).collect())
    assert got == want


def test_sample_companies(spark, sf, tmp_path):
    source = Counter(tuple(utc(v) for v in r.values()) for r in rows(sf, "company"))
    first = company.sample_companies(spark, sf)
    got = Counter(tuple(utc(v) for v in r) for r in first.collect())
    assert not got - source
    n, total = sum(got.values()), sum(source.values())
    assert abs(n / total - 0.3) < 0.05
    # The same rows in other files give the same sample.
    spark.read.parquet(f"{sf}/company.parquet").repartition(3).write.parquet(f"{tmp_path}/company.parquet")
    assert Counter(tuple(utc(v) for v in r) for r in company.sample_companies(spark, str(tmp_path)).collect()) == got


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_company_activity_union(spark, request, which):
    folder = request.getfixturevalue(which)
    out = company.company_activity_union(spark, folder)
    tag = [c for c in out.columns if c not in ("company_id",) and out.schema[c].dataType.typeName() == "string"][0]
    got = Counter(r[tag] for r in out.collect())
    want = {name: sum(1 for r in rows(folder, name) if r["company_id"] is not None)
            for name in ("company_change_info", "company_staff", "company_investor")}
    assert dict(got) == want


def iso(v):
    return v.strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] if isinstance(v, dt.datetime) else v


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_company_documents_round_trip(spark, request, which):
    folder = request.getfixturevalue(which)
    cur = T.scrub_table(current_companies(Tables(spark, folder)["company"]))
    want = {r["id"]: {k: v for k, v in r.asDict().items() if v is not None} for r in cur.collect()}
    docs = company.company_documents_json(spark, folder).collect()
    assert len(docs) == len(want)
    for d in docs:
        parsed = json.loads(d["json"])
        expect = want[parsed["id"]]
        assert set(parsed) == set(expect)
        for k, v in expect.items():
            if isinstance(v, dt.datetime):
                assert parsed[k].startswith(iso(utc(v))), (k, parsed[k], v)
            else:
                assert parsed[k] == v, (k, parsed[k], v)


def test_dated_snapshots_replace_only_their_date(spark, sf, tmp_path):
    from regweave.sources.storage import dated_snapshot, read_snapshot
    base = str(tmp_path / "snapshots")
    d1, d2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    changes = Tables(spark, sf)["company_change_info"]
    dated_snapshot(changes, base, "change", d1)
    dated_snapshot(changes.limit(5), base, "change", d2)
    dated_snapshot(changes.where(F.col("company_id").isNotNull()), base, "change", d1)
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"

    def bag(df):
        return Counter(tuple(utc(v) for v in r) for r in df.collect())

    want1 = bag(changes.where(F.col("company_id").isNotNull()))
    assert bag(read_snapshot(spark, base, "change", d1).drop("run_date")) == want1
    assert read_snapshot(spark, base, "change", d2).count() == 5
    stage = company.dated_stage_snapshot(spark, sf, run_date=d1, base=str(tmp_path / "job"))
    assert bag(stage.drop("run_date")) == bag(changes)
