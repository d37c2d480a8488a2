"""Change histories, peer groups, shared audiences and releases, against plain Python over the same rows."""

import random
from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from regweave.plans import changes as H
from regweave.plans import peers, recommendations
from regweave.plans.company import report_financials_normalize
from regweave.sources.tables import Tables


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_timeline_equals_brute_force(spark, request, tmp_path, which):
    folder = request.getfixturevalue(which)
    items, aside = defaultdict(list), set()
    dates = {r.id: r.change_ts for r in H.change_time_normalize(spark, folder).collect()}
    for r in {r.id: r for r in Tables(spark, folder)["company_change_info"].collect()}.values():
        if None in (r.company_id, r.change_item, dates[r.id]):
            aside.add(r.id)
        else:
            items[r.company_id, r.change_item].append((dates[r.id], r.id, r.content_before, r.content_after))
    want = set()
    for key, rows in items.items():
        rows.sort(key=lambda r: r[:2])
        ends = [r[0] for r in rows] + [None]
        value = rows[0][2]
        want.add((*key, 0, None, value, None, ends[0], False))
        for n, (start, change, before, after) in enumerate(rows, 1):
            want.add((*key, n, change, after, start, ends[n], before != value))
            value = after
    found = [tuple(r) for r in H.company_change_timeline(spark, folder, str(tmp_path / "changes")).collect()]
    assert len(found) == len(want) and set(found) == want
    assert {r.id for r in spark.read.parquet(str(tmp_path / "changes")).where("not usable").select("id").collect()} == aside


def test_gaps_across_months(spark):
    # Made-up changes: the second begins with another value than the first left, and two share an instant.
    rows = [(1, "2024-01-05", "a", "b"), (2, "2024-03-01", "x", "c"), (3, "2024-03-01", "c", None), (4, "2024-03-02", None, "d")]
    table = spark.createDataFrame([(i, 7, "name", *r) for i, *r in rows], "id long, company_id long, change_item string, t string, content_before string, content_after string")
    found = H.periods(table.withColumn("change_ts", F.to_timestamp("t"))).orderBy("period").collect()
    assert [(r.period, r.value, r.gap) for r in found] == [(0, "a", False), (1, "b", False), (2, "c", True), (3, None, False), (4, "d", False)]
    assert found[2].valid_from == found[2].valid_to and found[4].valid_to is None
    assert H.periods(table.limit(0).withColumn("change_ts", F.to_timestamp("t"))).count() == 0


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_peers_equal_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    t = Tables(spark, folder)
    labels = {r.code: r.label for r in t["lookup_codes"].where("dict = 'industry'").collect()}
    codes = defaultdict(list)
    for r in t["company_category"].where("category_code is not null").collect():
        codes[r.company_id].append(r.category_code)
    companies = {r.id for r in t["company"].select("id").collect()} - {None}
    raw = {r.id: r.total_sales or "" for r in t["annual_report"].collect()}
    last = {}
    for r in sorted(report_financials_normalize(spark, folder).collect(), key=lambda r: r.id):
        foreign = any(unit in raw[r.id] for unit in ("美", "欧", "日", "港", "英", "加", "澳", "新", "韩", "法", "德", "瑞"))
        last[r.company_id, r.year] = None if foreign else r.total_sales
    sales = {k: v for k, v in last.items() if v is not None and None not in k}
    groups, want = defaultdict(dict), {}
    for (company, year), value in sales.items():
        industry = labels.get(min(codes[company])) if codes.get(company) else None
        if company in companies and industry:
            groups[year, industry][company] = value
    for (year, industry), rows in groups.items():
        for company, value in rows.items():
            others = [v for c, v in rows.items() if c != company]
            before = sales.get((company, year - 1))
            want[company, year] = (industry, value, len(others),
                                   (sum(v < value for v in others) + sum(v == value for v in others) / 2) / len(others) if others else None,
                                   float(median(rows.values())), float(value) / float(before) if before else None)
    found = {(r.company_id, r.year): tuple(r)[2:] for r in peers.industry_peer_benchmark(spark, folder).collect()}
    assert found.keys() == want.keys() and len(found) > 50
    for key, row in found.items():
        assert row[:3] == want[key][:3] and row[3:] == pytest.approx(want[key][3:]), key


@pytest.mark.parametrize("many", [0, 3, 8, 100])
def test_shared_audiences_for_any_bound(spark, many):
    # Made-up clicks, with two crawlers that visit most products.
    chance = random.Random(many)
    clicks = {(f"u{chance.randrange(40)}", f"p{chance.randrange(25)}") for _ in range(140)}
    clicks |= {(f"crawler{n}", f"p{p}") for n in range(2) for p in range(40) if p % (n + 5)}
    audience = defaultdict(set)
    for user, product in clicks:
        audience[product].add(user)
    want = set()
    for a, users in audience.items():
        scored = [(-len(users & other) / len(users | other), b, len(users & other)) for b, other in audience.items() if b != a and users & other]
        want |= {(a, rank, b, n, -score) for rank, (score, b, n) in enumerate(sorted(scored)[:5], 1)}
    rows = spark.createDataFrame([*clicks, *clicks], "user string, product string")
    assert {tuple(r) for r in recommendations.shared_audiences(rows, many=many).collect()} == want


def test_sets_of_heavy_users_do_not_travel_with_pairs(spark, monkeypatch):
    written = []
    monkeypatch.setattr(recommendations, "stored", lambda df, name: written.append(df) or df)
    rows = spark.createDataFrame([(f"u{u}", f"p{p}") for u in range(4) for p in range(u, 6)], "user string, product string")
    written.append(recommendations.shared_audiences(rows, many=2))
    assert not [df.columns for df in written if any("array" in kind for _, kind in df.dtypes)]
