"""Exposure and ownership through chains, against plain walks and a direct linear solve on random graphs with loops."""

import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from regweave.operators.graph import loop_components
from regweave.plans.ownership import beneficial_owners, effective_shares, exposure, investor_exposure


def above(up, node):
    found, going = set(), set(up[node])
    while going:
        found |= going
        going = {y for x in going for y in up[x]} - found
    return found


def exposure_by_walks(nodes, holdings):
    up, paid = defaultdict(set), defaultdict(Decimal)
    for investor, company, amount in holdings:
        up[company].add(investor)
        paid[company] += amount or 0
    tops = {n: above(up, n) for n in nodes}
    looped = {n: n in tops[n] or any(x in tops[x] for x in tops[n]) for n in nodes}
    depth = {}

    def longest(n):
        if n not in depth:
            depth[n] = max((1 + longest(x) for x in up[n]), default=0)
        return depth[n]

    return {(n, sum((paid[x] for x in tops[n] | {n}), Decimal(0)), len(tops[n] - {n}), None if looped[n] else longest(n), looped[n]) for n in nodes}


def random_holdings(seed, n=60, links=70):
    chance = random.Random(seed)
    rows = [(chance.randrange(n), chance.randrange(n), chance.choice([None, Decimal(3), Decimal("0.5")])) for _ in range(links)]
    return rows + rows[:3] + [(i, i + 1, Decimal(1)) for i in range(100, 115)]  # repeated holdings and a long chain


@pytest.mark.parametrize("seed", [1, 2])
def test_exposure_equals_walks(spark, seed):
    rows, nodes = random_holdings(seed), [*range(60), *range(100, 116), 500]
    got = exposure(spark.createDataFrame([(n,) for n in nodes], "id long"),
                   spark.createDataFrame(rows, "investor_id long, company_id long, amount decimal(38,6)")).collect()
    assert len(got) == len(nodes)
    assert set(map(tuple, got)) == exposure_by_walks(nodes, rows)


def test_components_of_two_joined_rings_and_a_bridge(spark):
    links = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 6), (6, 4), (7, 7), (6, 8), (8, 9), (0, 1)]
    got = loop_components(spark.createDataFrame(links, "u long, v long")).collect()
    assert sorted(map(tuple, got)) == [(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (6, 4), (7, 7)]
    assert loop_components(spark.createDataFrame([], "u long, v long")).count() == 0


def read(folder, *tables):
    return [pd.read_parquet(f"{folder}/{t}.parquet") for t in tables]


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_exposure_of_the_registry(spark, request, which):
    folder = request.getfixturevalue(which)
    company, *investors = read(folder, "company", "company_investor", "company_investor_increment")
    nodes = set(company.id.dropna().astype(int))
    rows = pd.concat(investors).query("investor_type == 2").dropna(subset=["investor_id", "company_id"])
    rows = [(int(r.investor_id), int(r.company_id), r.amount) for r in rows.itertuples() if {r.investor_id, r.company_id} <= nodes]
    got = investor_exposure(spark, folder).collect()
    assert len(got) == len(nodes)
    assert set(map(tuple, got)) == exposure_by_walks(nodes, rows)


def shares_by_solving(rows):
    """``rows``: (company, type, investor, amount)."""
    total = defaultdict(float)
    for company, _, _, amount in rows:
        total[company] += float(amount)
    firms = sorted({r[0] for r in rows} | {r[2] for r in rows if r[1] == 2 and r[2] is not None})
    people = sorted({r[2] for r in rows if r[1] == 1 and r[2] is not None})
    at, who = {c: i for i, c in enumerate(firms)}, {p: i for i, p in enumerate(people)}
    w, d, up = np.zeros((len(firms), len(firms))), np.zeros((len(firms), len(people))), defaultdict(set)
    for company, kind, investor, amount in rows:
        if investor is None:
            continue
        if kind == 2:
            w[at[company], at[investor]] += float(amount) / total[company]
            up[company].add(investor)
        if kind == 1:
            d[at[company], who[investor]] += float(amount) / total[company]
    reached = {c: any(d[at[x]].any() for x in above(up, c) | {c}) for c in firms}
    for c in firms:
        if not reached[c]:  # closed circles without people have no unique solution; theirs is zero
            w[at[c]] = 0
    solved = np.linalg.solve(np.eye(len(firms)) - w, d)
    return {(c, p): solved[at[c], who[p]] for c in firms for p in people if any(d[at[x], who[p]] for x in above(up, c) | {c})}


def assert_shares(got, want):
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 1e-11 * max(want[k], 1e-3) for k in want)
    total = defaultdict(float)
    for (company, _), share in got.items():
        total[company] += share
    assert max(total.values()) <= 1 + 1e-9


def test_shares_through_a_loop_that_hardly_leaks(spark):
    amounts = [(1, 2, 2, 999), (1, 1, 7, 1), (2, 2, 1, 1000), (3, 2, 1, 1), (3, 3, 5, 1), (4, 2, 4, 10), (5, 2, 4, 1), (5, 1, 8, 1)]
    rows = [(*r, Decimal(amount)) for *r, amount in amounts]
    got = effective_shares(spark.createDataFrame(rows, "company_id long, investor_type int, investor_id long, amount decimal(38,6)"))
    assert_shares({(r.company_id, r.person_id): r.share for r in got.collect()}, shares_by_solving(rows))


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_owners_of_the_registry(spark, request, which):
    folder = request.getfixturevalue(which)
    human, *investors = read(folder, "human", "company_investor", "company_investor_increment")
    rows = pd.concat(investors).dropna(subset=["company_id", "amount"]).query("amount > 0")
    rows = [(int(r.company_id), None if pd.isna(r.investor_type) else int(r.investor_type), None if pd.isna(r.investor_id) else int(r.investor_id), r.amount)
            for r in rows.itertuples()]
    got = beneficial_owners(spark, folder).collect()
    assert_shares({(r.company_id, r.person_id): r.share for r in got}, shares_by_solving(rows))
    held = {(c, p) for c, kind, p, _ in rows if kind == 1}
    names = dict(zip(human.id, human.name))
    assert all(r.direct == ((r.company_id, r.person_id) in held) and r.person_name == names.get(r.person_id) for r in got)
