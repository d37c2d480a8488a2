"""Stored results: completion markers, numbered records, dated snapshots and tables updated by key."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _at(spark: SparkSession, path: str):
    """The file system that holds ``path`` (local, HDFS or an object store), and the path as it takes it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, target = _at(spark, path)
    return bool(fs.exists(target))


def completed(spark: SparkSession, path: str) -> bool:
    """True when a write job finished at ``path``; one that stopped half-way leaves no marker."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def latest_record(spark: SparkSession, folder: str) -> dict:
    """The record with the highest ``number`` in ``folder``; number 0 where there is none."""
    fs, target = _at(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(target)] if fs.exists(target) else []
    numbers = [n for n in names if n.isdigit()]
    if not numbers:
        return {"number": 0}
    stream = _at(spark, f"{folder}/{max(numbers)}")
    stream = stream[0].open(stream[1])
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def publish_record(spark: SparkSession, folder: str, record: dict) -> None:
    """Make ``record`` the latest of ``folder``, at once and as a whole.

    A record is small: it says which stored folders make up a result.  Those are
    never changed afterwards, so whoever read an older record can go on reading.
    Fails with ``FileExistsError`` when somebody else published that number first.
    """
    fs, target = _at(spark, f"{folder}/{record['number']:08d}")
    _, draft = _at(spark, f"{folder}/_{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(bytearray(json.dumps(record).encode()))
    out.close()
    if fs.exists(target) or not fs.rename(draft, target):
        fs.delete(draft, False)
        raise FileExistsError(str(target))


def files_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A text that changes when a file under ``paths`` is added, removed or rewritten; no file is read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
             .select("path", "modificationTime", "length"))
    return "-".join(str(x) for x in files.agg(
        F.count(F.lit(1)), F.coalesce(F.bit_xor(F.xxhash64(*files.columns)), F.lit(0))).first())


def default_run_date(spark: SparkSession) -> dt.date:
    """Yesterday in the session time zone."""
    zone = ZoneInfo(spark.conf.get("spark.sql.session.timeZone") or "UTC")
    return dt.datetime.now(zone).date() - dt.timedelta(days=1)


def stage_path(base: str, run_date: dt.date, stage: str) -> str:
    """``base/yyyyMMdd/stage``: where a stage of one run date lives."""
    return f"{base.rstrip('/')}/{run_date.strftime('%Y%m%d')}/{stage}"


def dated_snapshot(df: DataFrame, base: str, stage: str, run_date: dt.date | None = None) -> None:
    """Store ``df`` as stage ``stage`` of ``run_date`` under ``base``.

    The table is partitioned by ``run_date`` with dynamic partition overwrite,
    so rewriting a date replaces that date only and leaves the others.
    """
    day = run_date or default_run_date(df.sparkSession)
    (df.withColumn("run_date", F.lit(day).cast("date"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("run_date").parquet(f"{base.rstrip('/')}/{stage}"))


def read_snapshot(spark: SparkSession, base: str, stage: str, run_date: dt.date) -> DataFrame:
    """Read one date of a stored stage; the date filter prunes the other date folders."""
    df = spark.read.parquet(f"{base.rstrip('/')}/{stage}")
    return df.where(F.col("run_date") == F.lit(run_date).cast("date"))


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def read_upserted(spark: SparkSession, store: str) -> DataFrame:
    """The current rows of a table kept by :func:`upsert`."""
    record = latest_record(spark, f"{store}/versions")
    return spark.read.schema(StructType.fromJson(record["schema"])).parquet(*record["places"].values())


def upsert(rows: DataFrame, store: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame], key: str = "id",
           buckets: int = 64) -> DataFrame:
    """Update the table at ``store`` by ``rows`` and return it.

    The table lies in buckets by a hash of ``key``.  ``merge(stored, rows)`` gives the
    new rows of the buckets that ``rows`` fall into (``stored`` is None for a new
    table); the others stay as they are.  The new version counts from the moment its
    record is published, so a call that fails changes nothing, and frames
    read before stay readable.  Of two calls at once, the slower one fails.
    """
    spark = rows.sparkSession
    record = latest_record(spark, f"{store}/versions")
    places, buckets = record.get("places", {}), record.get("buckets", buckets)
    touched = [str(r[0]) for r in rows.select(_bucket(key, buckets)).distinct().collect()]  # at most ``buckets`` rows
    if not touched and places:
        return read_upserted(spark, store)
    old = [places[b] for b in touched if b in places]
    stored = spark.read.schema(StructType.fromJson(record["schema"])).parquet(*old) if old else None
    merged = merge(stored, rows)
    folder = f"{store}/data-{uuid.uuid4().hex[:12]}"
    merged.withColumn("_bucket", _bucket(key, buckets)).hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(folder)
    fs, target = _at(spark, folder)
    written = {s.getPath().getName().split("=")[1]: s.getPath().toString() for s in fs.listStatus(target) if "=" in s.getPath().getName()}
    kept = {b: place for b, place in places.items() if b not in touched}
    publish_record(spark, f"{store}/versions", {"number": record["number"] + 1, "buckets": buckets, "places": (kept | written) or {"": folder},
                                                "schema": merged.schema.jsonValue()})
    return read_upserted(spark, store)
