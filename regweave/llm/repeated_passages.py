"""Removing long byte strings that stand in more than one place of a corpus.

Two equal windows of 400 bytes have the same smallest hash of a short string in
them, their anchor.  Neighbouring windows with one anchor form a context, and
one row for each context is all that most of the work needs: a context that
occurs twice repeats every window in it.  Only where different contexts share
an anchor, at the ends of repeated passages, are single windows compared.  That
is done within a bucket of anchors, or across the cluster for an anchor with very many contexts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regweave.llm.spans import Texts, gather, map_texts, span_hashes, text_hash, text_slices
from regweave.session import work_path

ANCHOR_BYTES = 32
# Contexts that a task compares at once, and contexts of one anchor from which their windows are dealt out singly.
BUCKET_CONTEXTS = 20_000
GROUP_CONTEXTS = 2_000


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values, from minima up to and from the borders of blocks."""
    padded = np.append(values, np.full(-len(values) % width, values.max(), values.dtype)).reshape(-1, width)
    up = np.minimum.accumulate(padded, 1).ravel()
    down = np.minimum.accumulate(padded[:, ::-1], 1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(down[:n], up[width - 1:width - 1 + n])


def contexts(texts: Texts, length: int) -> tuple[np.ndarray, ...]:
    """``(text, low, high, anchor, context)``: the first and last window of each context, and its two hashes."""
    none = np.zeros(0, np.int64)
    if len(texts.data) < length:
        return none, none, none, none, none
    sums = texts.prefix_sums()
    at = np.arange(len(texts.data) - ANCHOR_BYTES + 1)
    short = span_hashes(sums, at, at + ANCHOR_BYTES)
    # The first of equal hashes counts, so the place fills the lower half.
    ranked = short & np.uint64(0xFFFFFFFF00000000) | at.astype(np.uint64)
    place = (sliding_minimum(ranked, length - ANCHOR_BYTES + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    sizes = np.maximum(np.diff(texts.ends) - length + 1, 0)
    windows = gather(texts.ends[:-1], sizes)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = place[windows]
    new = np.ones(len(windows), bool)
    new[1:] = (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])
    low = np.flatnonzero(new)
    high = np.append(low[1:], len(windows)) - 1
    low = low[:len(high)]
    return (owner[low], windows[low] - texts.ends[owner[low]], windows[high] - texts.ends[owner[low]],
            short[place[low]].view(np.int64), span_hashes(sums, windows[low], windows[high] + length).view(np.int64))


def _find_contexts(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, texts in text_slices(batch.column("text")):
                text, low, high, anchor, context = contexts(texts, length)
                keys = batch.column("key").slice(first, last - first).take(pa.array(text))
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(low, pa.int32()), pa.array(high, pa.int32()), pa.array(anchor), pa.array(context)],
                    ["key", "low", "high", "anchor", "context"])
    return find


def _take_strings(length: int):
    """The bytes of each context asked for, one row each."""
    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                data = (batch.column("text")[row].as_py() or "").encode()
                spans = batch.column("spans")[row].values
                low, high = (spans.field(k).to_pylist() for k in range(2))
                yield pa.RecordBatch.from_arrays(
                    [spans.field(2), spans.field(3), pa.array([data[a:b + length] for a, b in zip(low, high)], pa.binary())],
                    ["context", "deal", "string"])
    return take


def _windows(strings: pa.Array, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """``(first, owner, offset, hash)`` of all windows of runs of strings."""
    strings = strings.cast(pa.large_binary())
    ends = np.frombuffer(strings.buffers()[1], np.int64, len(strings) + 1, strings.offset * 8)
    data = np.frombuffer(strings.buffers()[2], np.uint8)
    for first in range(0, len(strings), 1000):
        some = ends[first:first + 1001]
        texts = Texts(data[some[0]:some[-1]], some - some[0])
        counts = np.diff(some) - length + 1
        start = gather(texts.ends[:-1], counts)
        owner = np.repeat(np.arange(len(counts)), counts)
        yield first, owner, start - texts.ends[owner], span_hashes(texts.prefix_sums(), start, start + length)


def _compare_here(length: int):
    """Repeated windows of the contexts of one bucket."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        parts = [(first + owner, offset, hashes) for first, owner, offset, hashes in _windows(table["string"].chunk(0), length)]
        owner, offset, hashes = (np.concatenate(x) for x in zip(*parts))
        codes = pd.factorize(hashes)[0]
        again = np.bincount(codes)[codes] > 1
        ends = np.append(0, np.cumsum(np.bincount(owner[again], minlength=len(table))))
        offsets = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(offset[again].astype(np.int32)))
        found = pa.table({"context": table["context"], "offsets": offsets})
        return found.filter(pa.array(np.diff(ends) > 0))
    return compare


def _hash_windows(length: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, owner, offset, hashes in _windows(batch.column("string"), length):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), batch.column("context").take(pa.array(first + owner)),
                     pa.array(offset.astype(np.int32))], ["window", "context", "offset"])
    return windows


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                data = np.frombuffer((batch.column("text")[row].as_py() or "").encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                spans = batch.column("spans")[row]
                if spans.is_valid and len(spans):
                    start, stop = (spans.values.field(k).to_numpy(False) for k in range(2))
                    np.add.at(change, start, 1)
                    np.add.at(change, stop + length, -1)
                gone = np.cumsum(change[:-1]) > 0
                kept = data[~gone].tobytes()
                runs = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(row, 1), "n_bytes": [len(data)], "n_removed": [int(gone.sum())],
                    "n_spans": [runs], "kept": pa.array([kept], pa.binary()), "kept_sha256": [hashlib.sha256(kept).hexdigest()]})
    return cut


def remove_repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also starts anywhere else in ``docs``.

    The other place may be in the same document and may overlap.  All strings
    are judged on the input.  Returns ``(doc_id, n_bytes, n_removed, n_spans,
    kept, kept_sha256)`` for every row; ``n_spans`` counts the runs of removed
    bytes and ``kept`` holds the others.  A null text counts as empty.  Rows
    equal in id and text repeat each other like any others.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = work_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    texts = docs.select("doc_id", F.xxhash64("doc_id", text_hash()).alias("key"), "text")
    places = stored(map_texts(texts.select("key", "text"), _find_contexts(length),
                              "key long, low int, high int, anchor long, context long"), "contexts")
    shared = places.groupBy("anchor").count().where("count > 1").select("anchor")
    places = stored(places.join(shared, "anchor", "left_semi"), "shared-contexts")

    distinct = places.groupBy("anchor", "context").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "low", "high")).alias("one"))
    several = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("n_contexts")).where("n_contexts > 1")
    # Contexts with one anchor meet in one bucket, but for anchors with very many (deal -1).
    compared = stored(distinct.join(several, "anchor").select(
        "context", "one.*", F.when(F.col("n_contexts") > GROUP_CONTEXTS, -1).otherwise(F.col("anchor")).alias("deal")), "compared")
    by_text = compared.groupBy("key").agg(F.collect_list(F.struct("low", "high", "context", "deal")).alias("spans"))
    strings = stored(map_texts(texts.select("key", "text").join(by_text, "key").select("text", "spans"), _take_strings(length),
                               "context long, deal long, string binary"), "strings")
    buckets = max(1, compared.count() // BUCKET_CONTEXTS)
    partly = (strings.where("deal != -1").groupBy(F.pmod("deal", F.lit(buckets)).alias("bucket"))
              .applyInArrow(_compare_here(length), "context long, offsets array<int>"))
    windows = map_texts(strings.where("deal = -1"), _hash_windows(length), "window long, context long, offset int")
    # The windows of one context differ, so a window found twice stands in two contexts.
    again = windows.groupBy("window").count().where("count > 1").select("window")
    partly = partly.unionByName(windows.join(again, "window", "left_semi")
                                .groupBy("context").agg(F.collect_set("offset").alias("offsets")))

    whole = distinct.where("n > 1").select("context", F.lit(None).cast("array<int>").alias("offsets"))
    marks = whole.unionByName(partly.join(whole.select("context"), "context", "left_anti"))
    each = F.when(F.col("offsets").isNull(), F.array(F.struct(F.col("low").alias("start"), F.col("high").alias("stop")))).otherwise(
        F.transform("offsets", lambda i: F.struct((F.col("low") + i).alias("start"), (F.col("low") + i).alias("stop"))))
    repeated = (places.join(marks, "context").groupBy("key").agg(F.flatten(F.collect_list(each)).alias("spans")))
    return map_texts(texts.join(repeated, "key", "left").select("doc_id", "text", "spans"), _cut(length),
                     "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")


def without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that stand elsewhere too."""
    return remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("kept")
