"""Nesting child tables under parents as sorted lists of structs.

A child table is aggregated by its foreign key first (partial aggregation on
the map side, one list per parent), and only then joined to the parents, so
two raw child tables are never joined to each other and no parent row is
multiplied.  Lists are sorted on explicit keys so that documents do not depend
on shuffle order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sorted_list(element: Column, sort_keys: list[str | Column]) -> Column:
    """Aggregate: the list of ``element`` structs sorted by ``sort_keys`` (nulls first).

    A name is a field of the elements (``outer.inner`` one inside another), which is looked up in the
    finished list, so that a shuffle carries no value twice.  Columns are carried beside the elements.
    """
    beside = [c.alias(f"k{i}") for i, c in enumerate(sort_keys) if isinstance(c, Column)]

    def keyed(e: Column) -> Column:
        key = [reduce(lambda field, name: field[name], c.split("."), e["v"]).alias(f"k{i}") if isinstance(c, str) else e[f"k{i}"]
               for i, c in enumerate(sort_keys)]
        return F.struct(F.struct(*key).alias("k"), e["v"].alias("v"))

    rows = F.collect_list(F.struct(element.alias("v"), *beside))
    return F.transform(F.sort_array(F.transform(rows, keyed)), lambda e: e["v"])


def collect_children(child: DataFrame, fk: str, element: Column, sort_keys: list[str | Column],
                     name: str) -> DataFrame:
    """``(fk, name)`` with one sorted list per non-null foreign key."""
    return (child.where(F.col(fk).isNotNull())
            .groupBy(F.col(fk))
            .agg(sorted_list(element, sort_keys).alias(name)))


def attach_lists(parent: DataFrame, key: str, lists: DataFrame, fk: str, name: str) -> DataFrame:
    """Join pre-aggregated lists to parents; childless parents get ``[]``."""
    joined = parent.join(lists.withColumnRenamed(fk, "_fk"), F.col(key) == F.col("_fk"), "left").drop("_fk")
    empty = F.array().cast(lists.schema[name].dataType)
    return joined.withColumn(name, F.coalesce(F.col(name), empty))


def attach_children(parent: DataFrame, child: DataFrame, key: str, fk: str,
                    element: Column, sort_keys: list[str | Column], name: str) -> DataFrame:
    """Nest a child table as a sorted list; parents without children get ``[]``."""
    return attach_lists(parent, key, collect_children(child, fk, element, sort_keys, name), fk, name)


def attach_first(parent: DataFrame, child: DataFrame, key: str, fk: str, column: str,
                 out: str) -> DataFrame:
    """Attach one scalar from a child table without fan-out: the smallest non-null value."""
    firsts = (child.where(F.col(fk).isNotNull() & F.col(column).isNotNull())
              .groupBy(F.col(fk).alias("_fk")).agg(F.min(column).alias(out)))
    return parent.join(firsts, F.col(key) == F.col("_fk"), "left").drop("_fk")


def tagged_union(tables: dict[str, DataFrame], key: str, structs: dict[str, str]) -> DataFrame:
    """Stack tables with different columns under one key and a ``tablename`` tag.

    ``tables`` maps a tag to a DataFrame that has ``key``; ``structs`` maps the
    tag to the name of the struct column holding that table's other columns.
    Each output row fills its own struct and leaves the others null.
    """
    parts = []
    for tag, df in tables.items():
        others = [c for c in df.columns if c != key]
        parts.append(df.select(F.col(key), F.lit(tag).alias("tablename"),
                               F.struct(*others).alias(structs[tag])))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    ordered = [key, "tablename"] + [structs[t] for t in tables]
    return out.select(*ordered)


def attach_many(parent: DataFrame, key: str, lists: list[tuple[DataFrame, str, str]]) -> DataFrame:
    """Attach several pre-aggregated ``(lists, fk, name)`` child lists, one left join each.

    Each child table was grouped by its own key before, so the joins are
    one-to-one and parents are never multiplied; childless parents get ``[]``.
    """
    for lists_df, fk, name in lists:
        parent = attach_lists(parent, key, lists_df, fk, name)
    return parent


def attach_branches(roots: DataFrame, rows: DataFrame, key: str, parent_key: str,
                    element: Column, sort_keys: list[str | Column], name: str) -> DataFrame:
    """One hop of a self-reference: under each root, the rows whose ``parent_key``
    is the root's ``key`` (0 or null means no parent).

    ``rows`` may be the full table while ``roots`` are only some of its rows,
    so children are found even when they are not roots themselves.
    """
    children = rows.where(F.col(parent_key).isNotNull() & (F.col(parent_key) != 0))
    return attach_children(roots, children, key, parent_key, element, sort_keys, name)


def nest_hierarchy(header: DataFrame, header_key: str, owner: str, header_part: list[Column],
                   details: list[tuple[DataFrame, str, str]], name: str, sort_keys: list[str]) -> DataFrame:
    """Two-level nesting: detail lists under their header rows, then the headers under their owner.

    ``details`` are ``(lists, fk, list name)`` grouped by header key;
    ``header_part`` are the header's own fields (inlined columns, or one struct
    that wraps them).  Returns ``(owner, name)`` with one sorted list per owner.
    """
    h = attach_many(header, header_key, details)
    element = F.struct(*header_part, *[F.col(n) for _, _, n in details])
    return collect_children(h, owner, element, sort_keys, name)
