"""Parent walks and ownership groups against brute-force walks in Python."""

import pytest

from regweave.operators.graph import connected_groups, ultimate_parents
from regweave.plans import company


def brute_parents(parent: dict):
    out = {}
    for start in parent:
        seen, node, depth = {start}, start, 0
        while True:
            p = parent[node]
            if p in (None, 0):
                out[start] = (node, depth, False, False)
                break
            if p not in parent:
                out[start] = (node, depth, True, False)
                break
            if p in seen:
                out[start] = (None, None, False, True)
                break
            seen.add(p)
            node, depth = p, depth + 1
    return out


def brute_groups(nodes, edges):
    adj = {n: set() for n in nodes}
    for u, v in edges:
        adj[u].add(v)
        adj[v].add(u)
    out = {}
    for n in nodes:
        if n in out:
            continue
        comp, todo = {n}, [n]
        while todo:
            for m in adj[todo.pop()]:
                if m not in comp:
                    comp.add(m)
                    todo.append(m)
        for m in comp:
            out[m] = (min(comp), len(comp))
    return out


def test_parents_small(spark):
    # chain 5->4->3->2->1, broken 7->99, loop 8<->9, tail 10->8, self loop 11, zero 12
    parent = {1: None, 2: 1, 3: 2, 4: 3, 5: 4, 7: 99, 8: 9, 9: 8, 10: 8, 11: 11, 12: 0}
    df = spark.createDataFrame(list(parent.items()), "id bigint, parent_id bigint")
    got = {r["id"]: (r["root_id"], r["depth"], r["broken"], r["loop"]) for r in ultimate_parents(df).collect()}
    assert got == brute_parents(parent)


def test_parents_long_chain(spark):
    parent = {i: (i - 1 if i > 1 else None) for i in range(1, 300)}
    df = spark.createDataFrame(list(parent.items()), "id bigint, parent_id bigint")
    got = {r["id"]: (r["root_id"], r["depth"], r["broken"], r["loop"]) for r in ultimate_parents(df).collect()}
    assert got == brute_parents(parent)


def test_groups_small(spark):
    nodes = list(range(1, 15))
    edges = [(1, 2), (2, 3), (5, 4), (4, 6), (6, 5), (9, 8), (10, 9), (13, 10), (7, 7)]
    n = spark.createDataFrame([(x,) for x in nodes], "id bigint")
    e = spark.createDataFrame(edges, "u bigint, v bigint")
    got = {r["id"]: (r["group_id"], r["group_size"]) for r in connected_groups(n, e).collect()}
    assert got == brute_groups(nodes, edges)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_parents_on_tables(spark, request, which):
    folder = request.getfixturevalue(which)
    cur = company.current_companies(company.Tables(spark, folder)["company"]).select("id", "parent_id")
    parent = {r["id"]: r["parent_id"] for r in cur.collect()}
    got = {r["id"]: (r["root_id"], r["depth"], r["broken"], r["loop"])
           for r in company.ultimate_parent(spark, folder).collect()}
    assert got == brute_parents(parent)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_groups_on_tables(spark, request, which):
    folder = request.getfixturevalue(which)
    t = company.Tables(spark, folder)
    cur = company.current_companies(t["company"]).select("id", "parent_id").collect()
    nodes = {r["id"] for r in cur}
    edges = [(r["id"], r["parent_id"]) for r in cur if r["parent_id"] in nodes]
    inv = t["company_investor"].where("investor_type = 2").select("company_id", "investor_id").collect()
    edges += [(a, b) for a, b in inv if a in nodes and b in nodes]
    got = {r["id"]: (r["group_id"], r["group_size"]) for r in company.ownership_groups(spark, folder).collect()}
    assert got == brute_groups(sorted(nodes), edges)
