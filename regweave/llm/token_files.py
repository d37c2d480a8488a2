"""Token files: the ids of a corpus in zstandard frames, one frame for each document.

A file is a run of zstandard frames, so any zstandard tool can read it.  A
skippable frame at its end, the seek table, holds for each document its id, the
place and sizes of its frame and a checksum of its ids; a reader decompresses
only the frames it needs.  Spark's own writer commits the files, so a task that
is lost and run again leaves no broken or doubled file.  That writer puts
``SEPARATOR``, an empty skippable frame, after each piece that it writes.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regweave.llm.spans import map_texts
from regweave.llm.tokens import encode_column, tokenizer_text, word_encoder
from regweave.session import work_path

SKIPPABLE = 0x184D2A50
SEPARATOR = struct.pack("<II", SKIPPABLE, 0)
FOOTER = "<QI"  # number of documents, bytes of an id
ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "u1"), ("at", "<u8"), ("packed", "<u4"), ("size", "<u4"), ("check", "<u4")])
# Bytes of frames that a task gathers before it hands them to the writer.
PIECE_BYTES = 4_000_000


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode ``text`` of ``docs`` and write the ids, each document's closed by ``end_id``, under ``path``.

    Documents lie in ascending ``doc_id`` order across the files in name order,
    null ids first and equal ids by text.  A null text counts as empty.  Other
    columns are not read.  Each shuffle partition becomes one file, which adaptive execution sizes.
    """
    definition = tokenizer_text(tokenizer_file)

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = np.dtype("<u2" if max(end_id, word_encoder(definition).vocabulary_size) < 1 << 16 else "<u4")
        pack = zstandard.ZstdCompressor(level=3, write_content_size=True)
        table, piece, at, held = [], [], 0, 0

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([b"".join(piece)], pa.binary())], ["piece"])

        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for row, tokens in encode_column(batch.column("text"), definition, end_id):
                raw = tokens.astype(width).tobytes()
                frame = pack.compress(raw)
                check = xxhash.xxh32_intdigest(raw)
                table.append((ids[row] or 0, ids[row] is not None, at, len(frame), len(raw), check))
                piece.append(frame)
                at, held = at + len(frame), held + len(frame)
                if held >= PIECE_BYTES:
                    yield flush()
                    piece, held, at = [], 0, at + len(SEPARATOR)
        if table:
            seek = np.array(table, ENTRY).tobytes() + struct.pack(FOOTER, len(table), width.itemsize)
            piece.append(struct.pack("<II", SKIPPABLE, len(seek)) + seek)
            yield flush()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (map_texts(ordered, frames, "piece binary")
     .select(F.col("piece").cast("string"))
     .write.option("lineSep", SEPARATOR.decode("ascii")).text(path))


def seek_table(content: bytes) -> tuple[np.ndarray, np.dtype]:
    """The entries of a token file and the type of its ids."""
    stop = len(content) - len(SEPARATOR)
    count, width = struct.unpack_from(FOOTER, content, stop - struct.calcsize(FOOTER))
    start = stop - struct.calcsize(FOOTER) - count * ENTRY.itemsize
    return np.frombuffer(content, ENTRY, count, start), np.dtype(f"<u{width}")


def read_frame(content: bytes, entry: np.void, kind: np.dtype) -> np.ndarray:
    """The ids of one document; raises ``ValueError`` when they do not fit their checksum."""
    at = int(entry["at"])
    raw = zstandard.ZstdDecompressor().decompress(content[at:at + int(entry["packed"])], int(entry["size"]))
    if xxhash.xxh32_intdigest(raw) != entry["check"]:
        raise ValueError(f"the ids of document {entry['doc_id']} are damaged")
    return np.frombuffer(raw, kind).astype("<u4")


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).where("length > 0")


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``(doc_id, start, tokens)``: ``start`` counts the ids of all documents before, ``tokens`` holds 32-bit ids.

    With ``doc_ids`` only the frames of these documents are decompressed.
    """
    wanted = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                table, kind = seek_table(content.as_buffer())
                yield pa.RecordBatch.from_pydict({"file": [name], "n": [int(table["size"].sum()) // kind.itemsize]})

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                content = content.as_buffer()
                table, kind = seek_table(content)
                starts = (np.cumsum(table["size"].astype(np.int64)) - table["size"]) // kind.itemsize
                rows = np.arange(len(table)) if wanted is None else np.flatnonzero(
                    np.isin(table["doc_id"], wanted) & (table["has_id"] == 1))
                for some in np.array_split(rows, max(1, len(rows) // 500)):
                    yield pa.RecordBatch.from_pydict({
                        "file": [name] * len(some),
                        "doc_id": pa.array(table["doc_id"][some], pa.int64(), mask=table["has_id"][some] == 0),
                        "within": starts[some],
                        "tokens": pa.array([read_frame(content, table[i], kind).tobytes() for i in some], pa.binary())})

    files = _files(spark, path).select("path", "content")
    # One row for each file, so the running sum over them is small.
    before = (files.mapInArrow(totals, "file string, n long")
              .select("file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("before")))
    found = files.mapInArrow(documents, "file string, doc_id long, within long, tokens binary")
    return found.join(F.broadcast(before), "file").select(
        "doc_id", (F.col("before") + F.col("within")).alias("start"), "tokens")


def token_file_digests(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read the files back and digest what they hold.

    Returns ``(doc_id, start, n_tokens, ids_crc32)``; the checksum covers the ids as 32-bit integers.
    """
    path = work_path(spark, "tokens")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, tokenizer, end_id=1)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))
