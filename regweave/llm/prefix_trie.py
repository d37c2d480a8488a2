"""The prefix tree of conversations: every shared beginning once, with what lies below it.

Each conversation becomes a row of turn ids.  Rows are dealt by range to shards,
so equal beginnings stand next to each other.  A shard sorts its rows as a
padded matrix; where a row differs from the one before it at or before some
turn, a node of that depth starts.  Nodes inside one shard are complete.  Only
those on the path of a shard's first or last row can go on in another shard:
these open nodes, two paths for each shard, meet by their key afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regweave.session import stored

# A word is a run of characters other than space and the control characters tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
SHARD_TURNS = 200_000
# Columns of the matrix that are sorted at once, so that one long conversation does not widen all rows.
SLAB = 32

SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
# ``key`` is set for open nodes, ``parent_key`` for all nodes with an open parent; ``ends`` lists the ids that end in an open node.
NODES = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), *[(c, pa.int64()) for c in SUMS],
                   ("words", pa.int64()), ("key", pa.binary()), ("parent_key", pa.binary()), ("ends", pa.string()), ("ends_sha256", pa.string())])
NODES_DDL = ", ".join(f"{f.name} {'long' if f.type == pa.int64() else f.type}" for f in NODES)
RESULT = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256"]


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _ranks(turns: np.ndarray) -> np.ndarray:
    """Numbers from 1 in the order of the turn ids, pairs of numbers."""
    order = np.lexsort((turns[:, 1], turns[:, 0]))
    new = np.ones(len(turns), np.int64)
    new[1:] = (turns[order[1:]] != turns[order[:-1]]).any(1)
    rank = np.empty(len(turns), np.int64)
    rank[order] = np.cumsum(new)
    return rank


def node_levels(conv: np.ndarray, ends: np.ndarray, rank: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(rows, node, parent)`` for each depth: the rows that reach it, the node of each, and the node above each node.

    Row ``i`` has the ranks ``rank[ends[i]:ends[i + 1]]``; rows of one node stand together.
    """
    length, depth = np.diff(ends), 0
    rows, node = np.argsort(conv, kind="stable"), np.zeros(len(conv), np.int64)
    levels = [(rows, node, np.zeros(1, np.int64))]
    while True:
        longer = length[rows] > depth
        rows, node = rows[longer], node[longer]
        if not len(rows):
            return levels
        columns = depth + np.arange(min(SLAB, int(length[rows].max()) - depth))
        filled = columns < length[rows][:, None]
        matrix = np.where(filled, rank[np.minimum(ends[rows][:, None] + columns, len(rank) - 1)], 0)
        order = np.lexsort((conv[rows], *matrix.T[::-1], node))
        rows, node, matrix, filled = rows[order], node[order], matrix[order], filled[order]
        change = np.ones(matrix.shape, bool)
        change[1:] = matrix[1:] != matrix[:-1]
        change[1:, 0] |= node[1:] != node[:-1]
        starts = np.logical_or.accumulate(change, 1)
        for column in range(len(columns)):
            reach = filled[:, column]
            start = starts[reach, column]
            parent = node[reach][start]
            node[reach] = np.cumsum(start) - 1
            levels.append((rows[reach], node[reach], parent))
        depth += len(columns)


def _edge_rows(conv: np.ndarray, ends: np.ndarray, rank: np.ndarray) -> list[int]:
    """The first and the last row in the order by which rows are dealt to shards: by turns, the shorter first, then by id."""
    length, found = np.diff(ends), []
    for last in (False, True):
        rows, depth = np.arange(len(conv)), 0
        while not (length[rows] == depth).any() or last and not (length[rows] == depth).all():
            rows = rows[length[rows] > depth]
            here = rank[ends[rows] + depth]
            rows = rows[here == (here.max() if last else here.min())]
            depth += 1
        rows = rows[length[rows] == depth]
        found.append(int(rows[conv[rows].argmax() if last else conv[rows].argmin()]))
    return found


def shard_nodes(conv: np.ndarray, ends: np.ndarray, turns: np.ndarray, words: np.ndarray) -> Iterator[dict[str, object]]:
    """The nodes of one shard, a dictionary of columns for each depth from the lowest up.

    Sums of open nodes take in only closed children and what lies below these.
    """
    length, rank = np.diff(ends), _ranks(turns)
    levels = node_levels(conv, ends, rank)
    firsts = [np.flatnonzero(np.r_[True, node[1:] != node[:-1]]) for _, node, _ in levels]
    smallest = [np.minimum.reduceat(conv[rows], first) for (rows, _, _), first in zip(levels, firsts)]
    keys: list[dict[int, bytes]] = [{} for _ in levels]
    for row in _edge_rows(conv, ends, rank):
        path = hashlib.blake2b(digest_size=16)
        for depth in range(length[row] + 1):
            if depth:
                path.update(turns[ends[row] + depth - 1].tobytes())
            rows, node, _ = levels[depth]
            keys[depth][int(node[(rows == row).argmax()])] = path.digest()

    added: dict[str, np.ndarray] = {}  # what the closed nodes one level below add to the nodes ``into``
    into = np.zeros(0, np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        (rows, node, parent), first = levels[depth], firsts[depth]
        closed = np.ones(len(first), bool)
        closed[list(keys[depth])] = False
        sums = {c: np.zeros(len(first), np.int64) for c in SUMS}
        for column, values in added.items():
            np.add.at(sums[column], into, values)
        sums["n_convs"] = np.add.reduceat(np.ones(len(rows), np.int64), first)
        last_words = words[ends[rows[first]] + depth - 1] if depth else np.zeros(len(first), np.int64)
        sums["n_leaves"] += closed & (sums["n_children"] == 0)
        sums["saved_tokens"] += np.where(closed, (sums["n_convs"] - 1) * last_words, 0)

        ended = length[rows] == depth
        ids = conv[rows[ended]]
        cuts = np.r_[0, np.cumsum(np.bincount(node[ended], minlength=len(first)))].tolist()
        lists = [",".join(map(str, ids[a:b].tolist())) for a, b in zip(cuts, cuts[1:])]
        above = keys[depth - 1] if depth else {}
        yield {"conv_id": smallest[depth], "depth": np.full(len(first), depth),
               "parent_conv_id": smallest[depth - 1][parent] if depth else [None], **sums, "words": last_words,
               "key": [keys[depth].get(i) for i in range(len(first))], "parent_key": [above.get(i) for i in parent.tolist()],
               "ends": [None if c else x for c, x in zip(closed, lists)],
               "ends_sha256": [_sha256(x) if c else None for c, x in zip(closed, lists)]}
        into, added = parent[closed], {"n_children": np.ones(int(closed.sum()), np.int64)} | {c: sums[c][closed] for c in SUMS[2:]}


def _find_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(batches) if (batches := [b for b in batches if len(b)]) else None
    if table is None:
        return
    table = table.combine_chunks()
    turns = table["turns"].chunk(0)
    a, b, words = (turns.flatten().field(k).to_numpy(False) for k in range(3))
    ends = np.r_[0, np.cumsum(turns.value_lengths().to_numpy(False).astype(np.int64))]
    for level in shard_nodes(table["conv_id"].to_numpy(), ends, np.stack([a, b], 1), words.astype(np.int64)):
        yield from pa.table(level, NODES).to_batches(max_chunksize=50_000)


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each key of sorted ``(key, ends)`` rows, whose lists are read as one long list."""
    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"key": [now], "ends_sha256": [state.hexdigest()]})

    now, state = None, hashlib.sha256()
    for batch in batches:
        for key, ends in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if key == now:
                state.update(b"," + ends.encode())
                continue
            if now is not None:
                yield result()
            now, state = key, hashlib.sha256(ends.encode())
    if now is not None:
        yield result()


def _join_open(nodes: pd.DataFrame) -> pd.DataFrame:
    """Add up the open nodes from the lowest to the root; every open node but the root has an open parent."""
    nodes = nodes.sort_values("depth", ascending=False, kind="stable").reset_index(drop=True)
    place = pd.Series(nodes.index, nodes["key"])
    parent = nodes["parent_key"].map(place).fillna(-1).astype(int).to_numpy()
    children, leaves, saved = (nodes[c].to_numpy().copy() for c in SUMS[1:])
    own = (nodes["n_convs"] - 1).to_numpy() * nodes["words"].to_numpy()
    for i, up in enumerate(parent):
        leaves[i] += children[i] == 0
        saved[i] += own[i]
        if up >= 0:
            children[up] += 1
            leaves[up] += leaves[i]
            saved[up] += saved[i]
    nodes["n_children"], nodes["n_leaves"], nodes["saved_tokens"] = children, leaves, saved
    nodes["parent_conv_id"] = pd.array([nodes["conv_id"][up] if up >= 0 else None for up in parent], "Int64")
    return nodes[["key", "conv_id", "depth", "parent_conv_id", *SUMS]]


def conversation_rows(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """``(conv_id, turns)``: two hashes and the number of words of each turn, in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    ids = F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
                   F.regexp_count(text, F.lit(WORD)).alias("words"))
    rows = (turns.where("conv_id is not null").select("conv_id", ids.alias("id")).groupBy("conv_id")
            .agg(F.transform(F.sort_array(F.collect_list("id")), lambda x: x.dropFields("turn")).alias("turns")))
    if members is None:
        return rows
    all_ids = members.where("conv_id is not null").select("conv_id").distinct()
    return all_ids.join(rows, "conv_id", "left").withColumn("turns", F.coalesce("turns", F.array().cast(rows.schema["turns"].dataType)))


def prefix_trie(turns: DataFrame, members: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each different beginning of the conversations in ``turns`` ``(conv_id, turn, role, text)``.

    A node is a sequence of first turns, equal in role and text, from the empty
    root (depth 0) on; its members are the conversations that start with it.
    Returns ``(conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens, ends_sha256)``: the node's smallest member, its depth, the same
    for its parent (null for the root), its members and children, and the
    childless nodes below it or itself.  ``saved_tokens`` are the words of turns
    below it or its own that need not be read again when each node is read once.
    ``ends_sha256`` is the SHA-256 of the ids of members that end here, ascending
    with commas between.

    ``members`` may name conversations without turns, which end in the root.
    Turns stand in the order of ``turn``, null first; equal ones in the order of a
    hash of their role and text, and repeated rows are repeated turns.  A null
    role or text counts as empty.  Rows without ``conv_id`` are left out.  No
    conversations give no rows.  One conversation's turn ids, 20 bytes a turn, must fit in a task.
    """
    rows = stored(conversation_rows(turns, members), "turn-ids")
    total = rows.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    # The id comes last, so that copies of one conversation spread over shards.
    shards = rows.repartitionByRange(1 + total // shard_turns, "turns", "conv_id")
    nodes = stored(shards.mapInArrow(_find_nodes, NODES_DDL), "nodes")

    parts = nodes.where("key is not null")
    # Of several shards, the earlier one holds the smaller ids that end in a node.
    first_end = F.substring_index("ends", ",", 1).cast("long")
    hashes = (parts.where("ends != ''").select("key", first_end.alias("first"), "ends").repartition("key").sortWithinPartitions("key", "first")
              .select("key", "ends").mapInArrow(_hash_ends, "key binary, ends_sha256 string"))
    met = parts.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent_key").alias("parent_key"),
                                   F.first("words").alias("words"), *[F.sum(c).alias(c) for c in SUMS])
    opened = stored(met.groupBy().applyInPandas(_join_open, "key binary, " + ", ".join(f"{c} long" for c in RESULT[:-1])), "open-nodes")
    parents = opened.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    closed = (nodes.where("key is null").join(parents, "parent_key", "left")
              .withColumn("parent_conv_id", F.coalesce("_parent", "parent_conv_id")))
    opened = opened.join(hashes, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_sha256(""))))
    return closed.select(RESULT).unionByName(opened.select(RESULT))
