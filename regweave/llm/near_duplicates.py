"""Near-duplicate documents by BagMinHash signatures of their five-word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regweave.llm.spans import BASE, Texts, map_texts, mixed, span_hashes, text_hash, text_slices
from regweave.operators.graph import connected_groups
from regweave.session import work_path

SHINGLE_WORDS = 5
# Texts with a similarity of 0.8 agree in at least one band of six values with a chance of 0.998.
BANDS, BAND_VALUES = 21, 6
# Texts of a bucket, and bytes of their units, that one task compares with as many others at a time.
BLOCK_TEXTS, BLOCK_BYTES = 512, 4_000_000


def shingle_units(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """``(text, hash)`` of every unit of weight: the k-th copy of a shingle in a text is a unit of its own.

    So two texts share as many units as their multisets of shingles overlap.  A
    text with fewer than five words has one shingle of all its words.
    """
    data, ends = texts.data, texts.ends
    inside = data > 32
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = ends[:-1][ends[:-1] < ends[1:]]
    first[heads] = inside[heads]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    words = span_hashes(texts.prefix_sums(), starts, stops)
    owner = np.searchsorted(ends, starts, "right") - 1
    sizes = np.bincount(owner, minlength=len(ends) - 1)
    begins = np.cumsum(sizes) - sizes
    at = np.arange(len(words))
    rank = at - begins[owner]
    shingles = np.zeros(len(words), np.uint64)
    for k in range(SHINGLE_WORDS):
        there = rank + k < sizes[owner]
        shingles[there] = mixed(shingles[there] + words[at[there] + k])
    whole = rank <= np.maximum(sizes[owner] - SHINGLE_WORDS, 0)
    owner, shingles = owner[whole], shingles[whole]
    codes = pd.factorize(mixed(shingles + owner.astype(np.uint64) * np.uint64(BASE)))[0]
    order = np.argsort(codes, kind="stable")
    group = np.append(0, np.cumsum(np.bincount(codes)))
    copy = np.empty(len(codes), np.int64)
    copy[order] = np.arange(len(codes)) - group[codes[order]]
    return owner, mixed(shingles + copy.astype(np.uint64))


def signatures(owner: np.ndarray, units: np.ndarray, n: int, size: int = BANDS * BAND_VALUES) -> np.ndarray:
    """A BagMinHash signature of each of ``n`` texts; a text without units has infinite values.

    Every unit of weight is a Poisson process whose points fall on random
    components, and a component's value is its earliest point.  Points are made
    in order of time, and only up to a limit by which each component of the
    text very likely has one; texts where that fails get a later limit.
    """
    found = np.full(n * size, np.inf)
    counts = np.bincount(owner, minlength=n)
    limit = size * (log(size) + 3) / np.maximum(counts, 1)
    open_ = counts > 0
    while open_.any():
        rows = np.flatnonzero(open_[owner])
        time, step = np.zeros(len(rows)), 0
        while len(rows):
            step += 1
            h = mixed(units[rows] + np.uint64(step * BASE % 2**64))
            time = time - np.log(((h >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53)
            early = time < limit[owner[rows]]
            rows, time = rows[early], time[early]
            component = (mixed(h[early]) % np.uint64(size)).astype(np.int64)
            np.minimum.at(found, owner[rows] * size + component, time)
        open_ &= np.isinf(found.reshape(n, size)).any(axis=1)
        limit[open_] *= 2
    return found.reshape(n, size)


def band_keys(found: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    values = found.view(np.uint64).reshape(len(found), BANDS, BAND_VALUES)
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(found), 1))
    for k in range(BAND_VALUES):
        keys = mixed(keys + values[:, :, k])
    return keys


def _texts(docs: DataFrame) -> DataFrame:
    """Documents with the hash by which equal texts are known; null counts as empty."""
    return docs.select("doc_id", text_hash().alias("text_hash"), F.coalesce("text", F.lit("")).alias("text"))


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(values)).cast(pa.list_(pa.int64()))


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, texts in text_slices(pc.utf8_lower(batch.column("text"))):
            owner, units = shingle_units(texts)
            keys = band_keys(signatures(owner, units, last - first)).view(np.int64)
            empty = np.bincount(owner, minlength=last - first) == 0
            ends = np.append(0, np.cumsum(np.where(empty, 0, BANDS)))
            rows = batch.slice(first, last - first)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("text_hash"), _lists(keys[~empty].ravel(), ends)],
                                             ["doc_id", "text_hash", "keys"])


def _unit_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, texts in text_slices(pc.utf8_lower(batch.column("text"))):
            owner, units = shingle_units(texts)
            # 32 bits tell the units of two texts apart well enough.
            ends = np.append(0, np.cumsum(np.bincount(owner, minlength=last - first)))
            units = (units >> np.uint64(32)).astype("<u4")
            rows = batch.slice(first, last - first)
            sets = [units[a:b].tobytes() for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("text_hash"), pa.array(sets, pa.binary())],
                                             ["doc_id", "text_hash", "units"])


def _overlapping(similarity: float):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("a"), batch.column("b")):
                a, b = (np.frombuffer(x.as_buffer(), "<u4") for x in (a, b))
                shared = len(np.intersect1d(a, b))
                keep.append(shared >= similarity * (len(a) + len(b) - shared))
            yield batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))
    return check


def _links_between_classes(similarity: float):
    """Links among the texts of two blocks, found by comparing all of them that no earlier link connects."""
    def find(table: pa.Table) -> pa.Table:
        table = table.sort_by("asks")
        sets = [np.frombuffer(x, "<u4") for x in table.column("units").to_pylist()]
        sizes = np.array([len(x) for x in sets])
        starts = np.cumsum(sizes) - sizes
        codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
        asks, rest, text, group = (table.column(c).to_numpy() for c in ("asks", "rest", "text_hash", "group"))
        group, others, u, v = group.copy(), int((~asks).sum()), [], []
        if others:
            flat, marked = codes[:sizes[:others].sum()], np.zeros(codes.max() + 1, bool)
            for a in range(others, len(text)):
                # Two texts outside the bucket's largest class meet twice, once from either side.
                wanted = (group[:others] != group[a]) & (~rest[:others] | (text[:others] > text[a]))
                if not wanted.any():
                    continue
                own = codes[starts[a]:starts[a] + sizes[a]]
                marked[own] = True
                shared = np.add.reduceat(marked[flat], starts[:others], dtype=np.int64)
                marked[own] = False
                near = np.flatnonzero(wanted & (shared >= similarity * (sizes[:others] + sizes[a] - shared)))
                for b in near[np.unique(group[near], return_index=True)[1]]:
                    u.append(min(text[a], text[b]))
                    v.append(max(text[a], text[b]))
                group[np.isin(group, group[near])] = group[a]
        return pa.table({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})
    return find


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``(doc_id, text_hash, class_key, class_id, class_size)`` for every row of ``docs``.

    Documents are linked when their texts are equal, or when the weighted
    Jaccard similarity of their shingles, without case, reaches ``similarity``;
    linked documents form a class, known by ``class_key``; ``class_id`` is its smallest ``doc_id``.
    Null texts count as empty, and all empty texts are one class.

    Equal texts are one node from the start.  All nodes of a band's bucket are
    compared with one node of it, the same in every band, and what is still
    apart then with two more that differ from band to band.  This connects most
    of a large class at the cost of a few comparisons for each node.  Where a
    bucket still holds several classes, every two nodes of different classes
    are compared, in blocks that are spread over tasks.
    """
    spark = docs.sparkSession
    path = work_path(spark, "band-keys")
    texts = _texts(docs)
    map_texts(texts, _keyed, "doc_id long, text_hash long, keys array<long>").write.parquet(path)
    keyed = spark.read.parquet(path)

    nodes = keyed.groupBy("text_hash").agg(F.min(F.struct(F.coalesce("doc_id", F.lit(0)).alias("id"), "keys")).alias("one"))
    members = nodes.select("text_hash", F.explode("one.keys").alias("key"))
    mark = F.struct(F.xxhash64("key", "text_hash"), "text_hash")
    ends = (members.groupBy("key").agg(F.min("text_hash").alias("first"), F.max("text_hash").alias("last"),
                                       F.min(mark)["text_hash"].alias("low"), F.max(mark)["text_hash"].alias("high"))
            .where("first != last").drop("last"))
    path = work_path(spark, "buckets")
    members.join(ends, "key").drop("key").distinct().write.parquet(path)
    buckets = spark.read.parquet(path)

    def pairs(*leaders: str) -> DataFrame:
        each = buckets.select("text_hash", F.explode(F.array(*leaders)).alias("other")).where("text_hash != other")
        return each.select(F.least("text_hash", "other").alias("u"), F.greatest("text_hash", "other").alias("v")).distinct()

    wanted = (buckets.select("text_hash").distinct().join(nodes, "text_hash")
              .select("text_hash", F.col("one.id").alias("_id")))
    path = work_path(spark, "units")
    needed = texts.withColumn("_id", F.coalesce("doc_id", F.lit(0))).join(wanted, ["text_hash", "_id"])
    map_texts(needed.select("doc_id", "text_hash", "text"), _unit_sets,
              "doc_id long, text_hash long, units binary").write.parquet(path)
    units = spark.read.parquet(path)

    def linked(candidates: DataFrame) -> DataFrame:
        both = (candidates.join(units.select(F.col("text_hash").alias("u"), F.col("units").alias("a")), "u")
                .join(units.select(F.col("text_hash").alias("v"), F.col("units").alias("b")), "v"))
        path = work_path(spark, "links")
        map_texts(both, _overlapping(similarity), "u long, v long").write.parquet(path)
        return spark.read.parquet(path)

    def groups(links: DataFrame) -> DataFrame:
        ids = links.select(F.explode(F.array("u", "v")).alias("id")).distinct()
        return connected_groups(ids, links).select(F.col("id").alias("text_hash"), F.col("group_id").alias("group"))

    links = linked(pairs("first"))
    known = groups(links)
    apart = (pairs("low", "high")
             .join(known.select(F.col("text_hash").alias("u"), F.col("group").alias("gu")), "u", "left")
             .join(known.select(F.col("text_hash").alias("v"), F.col("group").alias("gv")), "v", "left")
             .where("gu is null or gv is null or gu != gv").select("u", "v"))
    links = links.unionByName(linked(apart))
    links = links.unionByName(_remaining_links(members, units, groups(links), similarity))
    known = groups(links)

    grouped = keyed.select("doc_id", "text_hash").join(known, "text_hash", "left").withColumn("group", F.coalesce("group", "text_hash"))
    classes = grouped.groupBy("group").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return grouped.join(classes, "group").select("doc_id", "text_hash", F.col("group").alias("class_key"), "class_id", "class_size")


def _remaining_links(members: DataFrame, units: DataFrame, known: DataFrame, similarity: float) -> DataFrame:
    """Links ``(u, v)`` between nodes that share a bucket but no class yet, enough of them to connect their classes.

    All nodes outside a bucket's largest class ask all its nodes, so a bucket
    with one large class and a few other nodes costs no more than its size.
    """
    spark = members.sparkSession
    path = work_path(spark, "bucket-classes")
    sizes = units.select("text_hash", F.length("units").alias("bytes"))
    (members.join(sizes, "text_hash").join(known, "text_hash", "left")
     .withColumn("group", F.coalesce("group", "text_hash")).write.parquet(path))
    classed = spark.read.parquet(path)
    classes = classed.groupBy("key", "group").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes"))
    largest = F.max(F.struct("n", "bytes", "group"))

    def blocks(n: Column, size: Column) -> Column:
        return F.greatest(F.ceil(n / BLOCK_TEXTS), F.ceil(size / BLOCK_BYTES)).cast("int")

    # The first comparisons were of all nodes where there are only two.
    mixed_buckets = (classes.groupBy("key").agg(F.sum("n").alias("n"), F.sum("bytes").alias("bytes"), largest.alias("most"))
                     .where("n > 2 and n > most.n")
                     .select("key", F.col("most.group").alias("main"), blocks(F.col("n"), F.col("bytes")).alias("all_blocks"),
                             blocks(F.col("n") - F.col("most.n"), F.col("bytes") - F.col("most.bytes")).alias("asking_blocks")))

    def cells(asks: bool, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("text_hash"), F.col(own)).cast("int")
        each = F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        return (placed.where("rest" if asks else "true")
                .select("key", "text_hash", "group", "rest", F.lit(asks).alias("asks"), block.alias(own), each.alias(other))
                .select("key", "text_hash", "group", "rest", "asks", "all_blocks", "asking_blocks"))

    placed = classed.join(mixed_buckets, "key").withColumn("rest", F.col("group") != F.col("main"))
    compared = cells(False, "all_blocks", "asking_blocks").unionByName(cells(True, "asking_blocks", "all_blocks"))
    path = work_path(spark, "links")
    (compared.join(units.select("text_hash", "units"), "text_hash").groupBy("key", "all_blocks", "asking_blocks")
     .applyInArrow(_links_between_classes(similarity), "u long, v long").distinct().write.parquet(path))
    return spark.read.parquet(path)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near-duplicates of every document; a document without any is a class of its own."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return near_duplicate_classes(docs).select("doc_id", "class_id", "class_size")
