"""Finding benchmark items in documents, also where the copy was edited.

Edit distance is hard to look up, Hamming distance is not.  The random walk of
Chakraborty, Goldenberg and Koucky turns the one into the other: it reads a
string from its start and copies the current character at each step, while a
random bit, chosen by step and character, says whether to go on to the next
one.  After an edit two walks soon fall into step again, so strings with few
edits give walks that agree in most steps.  Equal samples of steps then find
candidates, and the edit distance over a window of the item's size decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regweave.llm.spans import Texts, map_texts, mixed, text_slices

STEPS = 48  # of a walk, which then covers about 24 characters
SAMPLE = 14  # steps that make up a key
BLANK = 32


def repetitions(recall: float, similarity: float) -> int:
    """Samples needed so that the walks of two strings of this ``similarity`` have an equal one with chance ``recall``.

    Walks fall into step again after an edit, so the share of steps that differ
    is about three quarters of the share of edits.
    """
    differing = 0.75 * (1 - similarity)
    return max(1, ceil(log(1 - recall) / log(1 - (1 - differing) ** SAMPLE))) if differing else 1


def plain(column: pa.Array) -> Iterator[tuple[int, int, Texts]]:
    """Runs of texts in lower case, with one blank for all ASCII characters other than letters and digits."""
    letters = np.full(256, BLANK, np.uint8)
    for members in (range(48, 58), range(97, 123), range(128, 256)):
        letters[list(members)] = members
    for first, last, texts in text_slices(pc.utf8_lower(column)):
        data = letters[texts.data]
        keep = data != BLANK
        keep[1:] |= keep[:-1].copy()  # the first blank after a word
        kept = np.append(0, np.cumsum(keep))
        yield first, last, Texts(data[keep], kept[texts.ends])


class Walks:
    """Random walks and the samples of their steps, the same in every process."""

    def __init__(self, recall: float, similarity: float):
        rng = np.random.default_rng(7)
        self.moves = rng.integers(0, 2, (STEPS, 256))
        self.values = rng.integers(0, 2**64, (STEPS, 256), np.uint64)  # a key adds up those of its steps
        self.samples = [set(rng.choice(STEPS, SAMPLE, replace=False).tolist()) for _ in range(repetitions(recall, similarity))]

    def keys(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """A key for each sample (rows) and each start (columns); ``data`` goes on for ``STEPS`` after the last start."""
        keys = np.zeros((len(self.samples), len(starts)), np.uint64)
        for a in range(0, len(starts), 1 << 15):  # so that a run of starts stays in the processor's cache
            at = starts[a:a + (1 << 15)].copy()
            part = keys[:, a:a + (1 << 15)]
            for step in range(STEPS):
                char = data.take(at).astype(np.int64)
                value = self.values[step].take(char)
                for k, sample in enumerate(self.samples):
                    if step in sample:
                        part[k] += value
                at += self.moves[step].take(char)
        return mixed(keys + np.arange(1, len(keys) + 1, dtype=np.uint64)[:, None])


def word_starts(texts: Texts) -> np.ndarray:
    start = texts.data != BLANK
    start[1:] &= texts.data[:-1] == BLANK
    heads = texts.ends[:-1][texts.ends[:-1] < texts.ends[1:]]
    start[heads] = texts.data[heads] != BLANK
    return np.flatnonzero(start)


class Item(NamedTuple):
    item_id: int
    text: bytes
    places: dict[int, int]  # by character, a bit for each place where it stands

    def edits(self, window: bytes) -> int:
        """The least edit distance between the item and any part of ``window`` (Myers' bit-vector method)."""
        if self.text in window:
            return 0
        size = len(self.text)
        mask, high = (1 << size) - 1, 1 << (size - 1)
        plus, minus, score, least = mask, 0, size, size
        for char in window:
            equal = self.places.get(char, 0)
            down = equal | minus
            across = (((equal & plus) + plus) ^ plus) | equal
            up = minus | (~(across | plus) & mask)
            left = plus & across
            score += bool(up & high) - bool(left & high)
            least = min(least, score)
            up, left = up << 1 & mask, left << 1 & mask
            plus, minus = left | (~(down | up) & mask), up & down
        return least


class Block:
    """Some benchmark items and the keys of their walks from every word."""

    def __init__(self, rows: list[tuple[int, str]], walks: Walks):
        self.walks, self.items = walks, []
        keys, owners, offsets = [], [], []
        ids = [i for i, _ in rows]
        for first, last, texts in plain(pa.array([t for _, t in rows], pa.string())):
            data = np.append(texts.data, np.zeros(STEPS, np.uint8))
            starts = word_starts(texts)
            owner = np.searchsorted(texts.ends, starts, "right") - 1
            words = np.bincount(owner, minlength=last - first)
            # A walk from the last few words would leave the item.
            far = (texts.ends[owner + 1] - starts >= STEPS * 3 // 4) | (starts == texts.ends[owner])
            use = far & (words[owner] >= 5)
            keys.append(walks.keys(data, starts[use]))
            owners.append(owner[use] + first)
            offsets.append(starts[use] - texts.ends[owner[use]])
            for i in range(last - first):
                text = texts.data[texts.ends[i]:texts.ends[i + 1]].tobytes().rstrip()
                self.items.append(Item(ids[first + i], text, {c: sum(1 << k for k, x in enumerate(text) if x == c) for c in set(text)}))
        keys, owner, offset = np.concatenate(keys, 1), np.concatenate(owners), np.concatenate(offsets)
        order = np.argsort(keys.ravel(), kind="stable")
        self.keys = keys.ravel()[order]
        self.owner, self.offset = np.tile(owner, len(keys))[order], np.tile(offset, len(keys))[order]
        self.bits = max(16, (16 * len(self.keys)).bit_length())
        self.there = np.zeros(1 << self.bits, bool)
        self.there[self.keys >> np.uint64(64 - self.bits)] = True

    def candidates(self, texts: Texts) -> set[tuple[int, int, int]]:
        """``(text, item, start)`` wherever a walk in a text has a key of an item; starts are rounded."""
        starts = word_starts(texts)
        data = np.append(texts.data, np.zeros(STEPS, np.uint8))
        found = set()
        for keys in self.walks.keys(data, starts):
            some = np.flatnonzero(self.there[keys >> np.uint64(64 - self.bits)])
            low, high = np.searchsorted(self.keys, keys[some]), np.searchsorted(self.keys, keys[some], "right")
            for at, a, b in zip(starts[some[low < high]], low[low < high], high[low < high]):
                text = int(np.searchsorted(texts.ends, at, "right")) - 1
                found.update((text, int(self.owner[k]), int(at - self.offset[k]) // 16) for k in range(a, b))
        return found


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, recall: float = 0.5,
                           block_items: int = 50_000) -> DataFrame:
    """``(doc_id, item_id, edits, item_chars)`` wherever a document holds a benchmark item.

    An item counts as held when the edit distance between it and a part of the
    text is at most ``1 - similarity`` of its length, both without case,
    punctuation and spacing.  ``recall`` is the chance to notice the walk from
    one word of an item with as many edits as allowed; each of its words gives
    another chance, so few items of ten words or more are missed even then.  Items of fewer than
    five words, and null or empty texts, match nothing.  Equal rows of ``docs``
    give equal result rows.

    The benchmark is read in blocks of ``block_items`` items, each of which goes
    over all documents, so no task holds more than one block.
    """
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    blocks = ceil(items.count() / block_items)
    dealt = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(max(blocks, 1))))
    schema = "doc_id long, item_id long, edits int, item_chars int"
    found = docs.sparkSession.createDataFrame([], schema)
    for number in range(blocks):
        rows = [(r.item_id, r.text) for r in dealt.where(F.col("block") == number).collect()]
        found = found.unionByName(map_texts(docs.select("doc_id", "text"), _search(rows, similarity, recall), schema))
    return found


def _search(rows: list[tuple[int, str]], similarity: float, recall: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = Block(rows, Walks(recall, similarity))
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for first, _, texts in plain(batch.column("text")):
                least: dict[tuple[int, int], int] = {}
                for text, number, start in sorted(block.candidates(texts)):
                    item = block.items[number]
                    slack = 16 + int(len(item.text) * (1 - similarity))
                    low, high = texts.ends[text], texts.ends[text + 1]
                    a = max(low, start * 16 - slack)
                    if least.get((text, number), 1):
                        edits = item.edits(texts.data[a:min(high, start * 16 + 16 + len(item.text) + slack)].tobytes())
                        least[text, number] = min(edits, least.get((text, number), edits))
                out = [(ids[first + text], block.items[number].item_id, edits, len(block.items[number].text))
                       for (text, number), edits in least.items() if edits <= len(block.items[number].text) * (1 - similarity)]
                columns = list(zip(*out)) or [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
                    ["doc_id", "item_id", "edits", "item_chars"])
    return search


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All items of the table ``benchmark`` that documents hold."""
    return contaminated_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                                  spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
