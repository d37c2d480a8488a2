"""Stored results that later runs build on: snapshots, documents of two runs, round trips and catalog sources."""

import datetime as dt
import json
import uuid

import pytest
from pyspark.sql import functions as F

from regweave.functions.dates import with_fields
from regweave.plans import registry as R
from regweave.plans.company import company_latest_snapshot
from regweave.sources.storage import latest_record, publish_record, read_upserted, upsert
from regweave.sources.tables import Tables

from helpers import norm


def rows(df):
    return sorted(map(repr, (tuple(norm(v) for v in r) for r in df.collect())))


def test_two_increments_update_one_table(spark, tmp_path):
    def merge(stored, changes):
        both = changes if stored is None else stored.join(changes, "id", "left_anti").unionByName(changes)
        return both.dropDuplicates(["id"])

    table = lambda *rows: spark.createDataFrame(rows, "id long, v string")
    store = str(tmp_path / "store")
    first = upsert(table(*((i, "old") for i in range(100))), store, merge, buckets=8)
    second = upsert(table((5, "new"), (200, "new")), store, merge)
    assert second.count() == 101 and {r.id for r in second.where("v = 'new'").collect()} == {5, 200}
    assert first.count() == 100 and first.where("v = 'new'").count() == 0

    def fail(stored, changes):
        return merge(stored, changes).withColumn("v", F.raise_error(F.lit("stops half-way")))

    with pytest.raises(Exception, match="half-way"):
        upsert(table((6, "lost")), store, fail)
    assert rows(read_upserted(spark, store)) == rows(second)
    assert rows(upsert(table(), store, merge)) == rows(second)


def test_records_are_published_once(spark, tmp_path):
    folder = str(tmp_path / "records")
    assert latest_record(spark, folder) == {"number": 0}
    publish_record(spark, folder, {"number": 1, "who": "甲"})
    with pytest.raises(FileExistsError):
        publish_record(spark, folder, {"number": 1, "who": "late"})
    assert latest_record(spark, folder) == {"number": 1, "who": "甲"}


def test_snapshot_takes_a_second_increment(spark, odd, tmp_path):
    tables = tmp_path / "tables"
    company = spark.read.parquet(f"{odd}/company.parquet")
    company.write.parquet(str(tables / "company.parquet"))
    spark.read.parquet(f"{odd}/company_increment.parquet").write.parquet(str(tables / "company_increment.parquet"))
    store = str(tmp_path / "store")
    first = company_latest_snapshot(spark, str(tables), store)
    before = rows(first)
    assert before == rows(company_latest_snapshot(spark, odd))
    later = company.where("id is not null").orderBy("id").limit(1).select(
        *[F.lit(dt.datetime(2027, 1, 1)).alias(c) if c == "updatetime" else F.lit("renamed").alias(c) if c == "name" else c for c in company.columns])
    later.write.mode("overwrite").parquet(str(tables / "company_increment.parquet"))
    second = company_latest_snapshot(spark, str(tables), store)
    assert second.where("name = 'renamed'").count() == 1 and second.count() == first.count()
    assert rows(first) == before


def test_damaged_and_missing_rows_are_found(spark):
    doc = lambda i, **more: json.dumps({"id": i, "branchList": [{"a": 1}, {"a": 2}], "staffListAll": []} | more, ensure_ascii=False)
    built = spark.createDataFrame([(i, "key", doc(i, name=" 甲😀 ")) for i in range(4)], "id long, name string, json string")
    stored = [("key", doc(0, name=" 甲😀 ")), ("key", doc(1, name="甲😀")), ("other", doc(2, name=" 甲😀 "))]
    got = R.compare_stored(built, spark.createDataFrame(stored, "name string, json string")).collect()
    assert {r.id: (r.same, r.elements if r.json else None) for r in got} == {0: (True, 2), 1: (False, 2), 2: (False, 2), 3: (False, None)}


@pytest.mark.parametrize("given, values, want", [
    ("2027-02-10 12:00:00.5", {"day": 31, "hour": 9, "minute": 0, "second": 0}, "2027-03-03 09:00:00"),
    ("2028-02-10 12:00:00.5", {"day": 31, "hour": 9}, "2028-03-02 09:00:00.5"),
    ("2027-04-30 23:59:59", {"day": 31, "hour": 9, "minute": 0, "second": 0}, "2027-05-01 09:00:00"),
    ("2027-01-31 00:00:00", {"month": 2}, "2027-03-03 00:00:00"),
    ("2027-12-31 08:30:00", {"year": 2028}, "2028-12-31 08:30:00"),
    (None, {"day": 31}, None),
])
def test_set_fields(spark, given, values, want):
    df = spark.createDataFrame([(given,)], "t string").select(F.col("t").cast("timestamp").alias("t"))
    assert df.select(with_fields("t", values) == F.lit(want).cast("timestamp")).first()[0] in ((True,) if want else (None,))
