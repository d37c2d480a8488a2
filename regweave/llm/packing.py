"""Packing documents into training sequences of a fixed length by the sum-of-squares rule."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regweave.llm.spans import map_texts
from regweave.llm.tokens import encode_column, tokenizer_text
from regweave.session import work_path

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, key long"


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item, longest items placed first.

    An item goes where the sum over all gaps of the squared number of open bins
    with that gap becomes smallest, to the tightest such bin.  This keeps gaps
    of every size at hand for the items to come.
    """
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened = 0
    count = np.zeros(capacity + 1, np.int64)  # open bins by gap
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    for i, size in zip(order.tolist(), lengths[order].tolist()):
        # Moving a bin from gap g to g - size changes the sum by 2 * (count[g - size] - count[g] + 1).
        change = count[:capacity - size + 1] - count[size:] + 1
        change[0] = -count[size]  # a full bin no longer counts
        change[count[size:] == 0] = len(lengths) + 1
        left = int(change.argmin())
        if change[left] > len(lengths):
            left, bin_ = capacity - size, opened
            opened += 1
        else:
            count[left + size] -= 1
            bin_ = waiting[left + size].pop()
        bins[i], offsets[i] = bin_, capacity - left - size
        if left:
            count[left] += 1
            waiting[left].append(bin_)
    return bins, offsets


def document_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """The pieces of every document: its ids closed by ``end_id``, cut only where it is longer than ``capacity``.

    The first piece takes the remainder, so all others fill a sequence.  ``key``
    tells rows with equal ``doc_id`` apart, as far as their texts differ.
    """
    definition = tokenizer_text(tokenizer_file)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column("doc_id").to_pylist(), []
            for row, tokens in encode_column(batch.column("text"), definition, end_id):
                n = len(tokens)
                marks = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                rows += [(ids[row], k, a, b - a, zlib.crc32(tokens[a:b].astype("<u4").tobytes()), zlib.crc32(tokens.tobytes()))
                         for k, (a, b) in enumerate(zip(marks, marks[1:]))]
            columns = list(zip(*rows)) or [[]] * 6
            kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32", "key"])

    return map_texts(docs.select("doc_id", "text"), cut, PIECES)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 1024,
                   block_pieces: int = 16_384) -> DataFrame:
    """Place every document of ``docs`` in sequences of at most ``capacity`` ids.

    Returns ``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``,
    one row for each piece.  Null texts count as empty and still take their end
    id; rows with null or equal ids are packed each on its own.  The pieces are
    dealt by a hash into blocks of about ``block_pieces``; each block is packed
    alone, which leaves a few sequences of a block partly filled.
    """
    spark = docs.sparkSession
    path = work_path(spark, "pieces")
    document_pieces(docs, tokenizer_file, end_id, capacity).write.parquet(path)
    pieces = spark.read.parquet(path)
    blocks = max(1, round(pieces.where(F.col("length") < capacity).count() / block_pieces))

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["length", "doc_id", "key", "piece"], kind="stable")
        bins, offsets = sum_of_squares(block["length"].to_numpy(), capacity)
        block["sequence_id"] = bins * blocks + block.pop("block")
        block["offset"] = offsets
        return block.drop(columns="key")

    columns = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    dealt = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "key", "piece"), F.lit(blocks)))
    return dealt.groupBy("block").applyInPandas(pack, columns)


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 1024 ids."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer, end_id=2)
