"""Graph walks over company links: top parents and connected ownership groups.

Both are iterative DataFrame jobs.  Each round is a few joins and
aggregations; the state is checkpointed to the shared folder between rounds
so that the lineage stays short and a lost executor recomputes one round,
not the whole walk.  The number of rounds grows with the logarithm of the
longest chain, not with its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regweave.session import shared_dir


def _cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ultimate_parents(nodes: DataFrame) -> DataFrame:
    """Follow parent links to the top parent by pointer jumping.

    ``nodes`` holds ``(id, parent_id)``, one row per id; a parent of 0 or null
    means none.  Returns ``(id, root_id, depth, broken, loop)``: ``broken`` when
    the last node's parent is not a node, ``loop`` (with null root and depth)
    when the walk revisits a node.  Each round doubles the distance every
    unresolved node jumps; a round that resolves nobody leaves only nodes that
    lead into a cycle.
    """
    n = nodes.select(
        "id", F.when(F.col("parent_id") != 0, F.col("parent_id")).alias("parent"))
    ids = n.select(F.col("id").alias("_node"))
    s = (n.join(ids, F.col("parent") == F.col("_node"), "left")
         .select(
             "id",
             F.when(F.col("parent").isNull() | F.col("_node").isNull(), F.lit(True))
              .otherwise(F.lit(False)).alias("done"),
             F.when(F.col("parent").isNotNull() & F.col("_node").isNotNull(), F.col("parent"))
              .otherwise(F.col("id")).alias("anc"),
             F.when(F.col("parent").isNotNull() & F.col("_node").isNotNull(), F.lit(1))
              .otherwise(F.lit(0)).alias("dist"),
             (F.col("parent").isNotNull() & F.col("_node").isNull()).alias("broken")))
    s = _cut(s)
    while True:
        nxt = s.alias("a").join(
            s.select(F.col("id").alias("b_id"), F.col("done").alias("b_done"),
                     F.col("anc").alias("b_anc"), F.col("dist").alias("b_dist"),
                     F.col("broken").alias("b_broken")),
            (~F.col("a.done")) & (F.col("a.anc") == F.col("b_id")), "left")
        step = ~F.col("done") & F.col("b_id").isNotNull()
        nxt = nxt.select(
            "id",
            F.when(step, F.col("b_done")).otherwise(F.col("done")).alias("done"),
            F.when(step, F.col("b_anc")).otherwise(F.col("anc")).alias("anc"),
            F.when(step, F.col("dist") + F.col("b_dist")).otherwise(F.col("dist")).alias("dist"),
            F.when(step, F.col("b_broken")).otherwise(F.col("broken")).alias("broken"))
        nxt = _cut(nxt)
        before = s.where(F.col("done")).count()
        after = nxt.where(F.col("done")).count()
        s = nxt
        if after == before:
            break
    return s.select(
        "id",
        F.when(F.col("done"), F.col("anc")).alias("root_id"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
        F.when(F.col("done"), F.col("broken")).otherwise(F.lit(False)).alias("broken"),
        (~F.col("done")).alias("loop"))


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _star(edges: DataFrame) -> DataFrame:
    """The same links as a set: from the larger to the smaller id, once each."""
    return (edges.where(F.col("u") != F.col("v"))
            .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())


def connected_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Connected components by alternating large-star and small-star rounds.

    ``nodes`` holds ``id``; ``edges`` holds undirected ``(u, v)`` between nodes.
    Returns ``(id, group_id, group_size)`` with ``group_id`` the smallest id of
    the group.  The rounds contract every component into a star around its
    smallest id (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014) and end when a round changes no link; neighbour minima are
    partial aggregates, so a node with very many links is reduced map-side
    before the shuffle.
    """
    e, seen = _cut(_star(edges)), None
    while True:
        # One aggregate tells whether a round changed the set of links.
        now = e.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == seen or now[0] == 0:
            break
        seen = now
        # large star: every neighbour larger than u links to the minimum of u's neighbourhood
        nb = _both_ways(e)
        m = nb.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("m", "u").alias("m"))
        large = _star(nb.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        # small star: u and its smaller neighbours link to the minimum of them
        m2 = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(m2, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            m2.select("u", F.col("m").alias("v")))
        e = _cut(_star(small))
    label = (_both_ways(e).groupBy("u").agg(F.min("v").alias("m"))
             .select(F.col("u").alias("_id"), F.least("u", "m").alias("_g")))
    grouped = (nodes.select("id").join(label, F.col("id") == F.col("_id"), "left")
               .select("id", F.coalesce("_g", "id").alias("group_id")))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_id").select("id", "group_id", "group_size")


# Steps along links that are planned together before the state is stored.
HOPS = 3


def _without_ends(edges: DataFrame) -> DataFrame:
    """Links ``(u, v)`` that may lie on a loop: something leads to ``u``, and ``v`` leads on."""
    for _ in range(HOPS):
        starts, stops = edges.select(F.col("u").alias("_n")).distinct(), edges.select(F.col("v").alias("_n")).distinct()
        edges = edges.join(stops, F.col("u") == F.col("_n"), "left_semi").join(starts, F.col("v") == F.col("_n"), "left_semi")
    return edges


def loop_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` of the nodes on loops of directed links ``(u, v)``; ``component`` is its smallest id.

    Nodes that lead to each other form one component.  Links that no loop can use
    are taken off at both ends first.  Then every node learns the smallest
    label among the nodes before it and among those after it; nodes of one
    component learn the same two, so links between nodes that differ are
    cut.  Labels are drawn anew each time, until no link is cut.  A node that only
    links to itself is on a loop as well.
    """
    plain = _cut(edges.select("u", "v").distinct())
    own = plain.where("u = v").select(F.col("u").alias("id"))
    links, count = plain.where("u != v"), None
    while True:
        left = _cut(_without_ends(links))
        links, before, count = left, count, left.count()
        if count == 0 or count == before:
            break
    draw, kept = 0, count
    while kept:
        draw += 1
        label = F.xxhash64(F.lit(draw), "id")
        state = _cut(links.select(F.col("u").alias("id")).distinct().select("id", label.alias("a"), label.alias("b")))
        seen = None
        while True:
            for _ in range(HOPS):
                after = links.join(state, F.col("u") == F.col("id")).select(F.col("v").alias("id"), "a", F.lit(None).cast("long").alias("b"))
                before_ = links.join(state, F.col("v") == F.col("id")).select(F.col("u").alias("id"), F.lit(None).cast("long").alias("a"), "b")
                state = state.unionByName(after).unionByName(before_).groupBy("id").agg(F.min("a").alias("a"), F.min("b").alias("b"))
            state = _cut(state)
            now = state.agg(F.bit_xor(F.xxhash64("id", "a", "b"))).first()
            if now == seen:
                break
            seen = now
        ends = [state.select(F.col("id").alias(n), F.col("a").alias(f"a_{n}"), F.col("b").alias(f"b_{n}")) for n in "uv"]
        cut = _cut(links.join(ends[0], "u").join(ends[1], "v").where("a_u = a_v and b_u = b_v").select("u", "v"))
        now_kept = cut.count()
        if now_kept == kept:
            break
        links, kept = cut, now_kept
    groups = connected_groups(links.select(F.col("u").alias("id")).distinct(), links)
    alone = own.join(groups, "id", "left_anti").select("id", F.col("id").alias("component"))
    return groups.select("id", F.col("group_id").alias("component")).unionByName(alone)


def longest_ways(edges: DataFrame) -> DataFrame:
    """``(id, above, steps)``: every node from which links ``(u, v)`` lead to ``id``, and the longest way.

    The links must be free of loops.  Each round joins the ways found so far to
    each other, so their reach doubles, and keeps one row for each pair of nodes.
    """
    ways = _cut(edges.select(F.col("v").alias("id"), F.col("u").alias("above"), F.lit(1).alias("steps")).distinct())
    seen = None
    while True:
        now = ways.agg(F.count(F.lit(1)), F.sum("steps")).first()
        if now == seen or not now[0]:
            return ways
        seen = now
        onward = ways.select(F.col("id").alias("above"), F.col("above").alias("top"), F.col("steps").alias("more"))
        longer = ways.join(onward, "above").select("id", F.col("top").alias("above"), (F.col("steps") + F.col("more")).alias("steps"))
        ways = _cut(ways.unionByName(longer).groupBy("id", "above").agg(F.max("steps").alias("steps")))
