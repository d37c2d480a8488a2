"""Join and nesting operators on small hand-made tables, odd rows included."""

import json
import uuid
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regweave.functions.documents import patch_documents
from regweave.operators.nest import attach_branches, attach_many, collect_children, nest_hierarchy, tagged_union
from regweave.operators.relational import cross_pairs, left_enrich, polymorphic_join, sample_rows
from regweave.plans.company import partition_score_lookup


def test_left_enrich_keeps_every_fact(spark):
    facts = spark.createDataFrame([(1, 10), (2, 99), (3, None)], "f bigint, k bigint")
    dim = spark.createDataFrame([(10, "x")], "id bigint, label string")
    got = sorted(tuple(r) for r in left_enrich(facts, dim, "k", "id",
                                               {"dim_id": F.col("id"), "label": F.upper("label")}).collect())
    assert got == [(1, 10, 10, "X"), (2, 99, None, None), (3, None, None, None)]


def test_polymorphic_join_by_type(spark):
    rows = spark.createDataFrame([(1, 1, 7), (2, 2, 7), (3, 3, 7), (4, None, 7), (5, 1, 8)],
                                 "r int, t int, ref bigint")
    people = spark.createDataFrame([(7, "ann")], "id bigint, name string")
    firms = spark.createDataFrame([(7, "acme", "bj")], "id bigint, name string, base string")
    out = polymorphic_join(rows, "t", "ref",
                           {1: (people, "id", {"name": F.col("name")}),
                            2: (firms, "id", {"name": F.col("name"), "base": F.col("base")})},
                           labels={1: "person", 2: "firm"})
    got = sorted((r["r"], r["name"], r["base"], r["type"]) for r in out.collect())
    # Types 3 and null are dropped; a person without a match keeps its label.
    assert got == [(1, "ann", None, "person"), (2, "acme", "bj", "firm"), (5, None, None, "person")]


def test_attach_many_gives_empty_lists(spark):
    parent = spark.createDataFrame([(1,), (2,)], "id bigint")
    child = spark.createDataFrame([(1, "a"), (1, "a"), (None, "z")], "fk bigint, v string")
    lists = collect_children(child, "fk", F.struct("v"), ["v"], "vs")
    out = {r["id"]: r["vs"] for r in attach_many(parent, "id", [(lists, "fk", "vs")]).collect()}
    assert [x["v"] for x in out[1]] == ["a", "a"] and out[2] == []


def test_attach_branches_one_hop(spark):
    rows = spark.createDataFrame([(1, 0, "root"), (2, 1, "b"), (3, 2, "c"), (4, None, "d"), (5, 1, "e")],
                                 "id bigint, parent bigint, name string")
    roots = rows.where(F.col("id").isin(1, 2, 4)).select("id")
    out = attach_branches(roots, rows, "id", "parent", F.struct("name"), ["name"], "kids")
    got = {r["id"]: [k["name"] for k in r["kids"]] for r in out.collect()}
    assert got == {1: ["b", "e"], 2: ["c"], 4: []}


def test_nest_hierarchy_two_levels(spark):
    header = spark.createDataFrame([(10, 1, "2020"), (11, 1, "2019"), (12, None, "2021")],
                                   "rid bigint, owner bigint, year string")
    detail = spark.createDataFrame([(10, "p"), (10, "q"), (99, "orphan")], "rid bigint, item string")
    items = collect_children(detail, "rid", F.struct("item"), ["item"], "items")
    out = nest_hierarchy(header, "rid", "owner", [F.col("year")], [(items, "rid", "items")],
                         "reports", [F.col("year")])
    got = {r["owner"]: [(x["year"], [i["item"] for i in x["items"]]) for x in r["reports"]]
           for r in out.collect()}
    # The ownerless header and the orphan detail do not appear.
    assert got == {1: [("2019", []), ("2020", ["p", "q"])]}


def test_cross_pairs(spark):
    left = spark.range(3).withColumnRenamed("id", "a")
    assert cross_pairs(left, spark.range(4).withColumnRenamed("id", "b")).count() == 12


def test_samples_keep_copies_apart_and_ignore_partitions(spark):
    rows = spark.createDataFrame([(i, None) for i in range(2000)] + [(5000, "copy")] * 1000, "id long, v string")
    first = sorted(map(str, sample_rows(rows, 0.3, 7).collect()))
    assert first == sorted(map(str, sample_rows(rows.repartition(5), 0.3, 7).collect()))
    copies = sum("copy" in r for r in first)
    assert 200 < copies < 400 and 500 < len(first) - copies < 700
    assert sample_rows(rows, 0.0).count() == 0 and sample_rows(rows, 1.0).count() == 3000


def test_tagged_union_fills_one_struct(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "k long, v string")
    b = spark.createDataFrame([(2, 5)], "k long, n long")
    got = tagged_union({"a": a, "b": b}, "k", {"a": "left", "b": "right"}).collect()
    assert Counter((r.k, r.tablename, r.left and tuple(r.left), r.right and tuple(r.right)) for r in got) == Counter(
        {(1, "a", ("x",), None): 2, (2, "b", None, (5,)): 1})


def test_patched_documents_keep_other_fields(spark):
    docs = spark.createDataFrame([(1, '{"id":1,"name":"甲","n":null}')], "k long, json string")
    schema = StructType.fromDDL("id long, name string, n long")
    got = patch_documents(docs, "json", schema, {"name": F.upper(F.lit("b")), "copy": F.col("doc.id")}).first()
    assert json.loads(got.json) == {"id": 1, "name": "B", "copy": 1}


def test_large_dictionaries_are_joined(spark, odd):
    sent, joined = (partition_score_lookup(spark, odd, max_chars=n) for n in (10**7, 0))
    assert Counter(map(tuple, sent.collect())) == Counter(map(tuple, joined.collect()))
