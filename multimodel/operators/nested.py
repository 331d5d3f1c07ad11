"""Nested documents: put child rows under their parent and read them back out.

A parent row holds its children as ``array<struct>``. Children are aggregated per parent key
(combined on the map side), then left-joined to the parents, so childless parents keep an empty
array and orphan children vanish. The flat child table stays the better form for a parent with
very many children; the arrays here are the document the caller asked for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from multimodel.session import new_location
from multimodel.sources.sinks import write_table

#: Children of one parent that are numbered together.
SLICE_CHILDREN = 10_000


def sorted_structs(fields: Sequence[str | Column], order: Sequence[tuple[str | Column, str]]) -> Column:
    """Aggregate: array of ``struct(fields)`` sorted by ``order`` (``asc``/``desc`` + NULL place).

    ``order`` items are ``(column, "asc_nulls_last")`` and similar. The sort key travels with each
    element and is dropped after sorting.
    """
    key_fields = []
    for i, (c, how) in enumerate(order):
        c = F.col(c) if isinstance(c, str) else c
        nulls_last = how.endswith("nulls_last")
        key_fields += [(c.isNull() if nulls_last else c.isNotNull()).alias(f"n{i}"),
                       c.alias(f"k{i}")]
    value = F.struct(*[F.col(f) if isinstance(f, str) else f for f in fields])
    elements = F.collect_list(F.struct(F.struct(*key_fields).alias("k"), value.alias("v")))
    return F.transform(F.sort_array(elements), lambda e: e["v"])


def nest_children(parents: DataFrame, children: DataFrame, parent_key: str, child_key: str,
                  array_col: str, element: Column) -> DataFrame:
    """Parents with an ``array_col`` of their children; ``element`` is an aggregate per parent.

    ``element`` is usually ``sorted_structs(...)`` or ``F.sort_array(F.collect_list(...))``.
    Parents with no children get ``[]``.
    """
    grouped = children.groupBy(F.col(child_key).alias(parent_key)).agg(element.alias(array_col))
    empty = F.array().cast(grouped.schema[array_col].dataType)
    return (parents.join(grouped, parent_key, "left")
            .withColumn(array_col, F.coalesce(F.col(array_col), empty)))


def number_pages(children: DataFrame, parent_key: str, page_size: int) -> DataFrame:
    """Add ``page`` to every child, so that no page of a parent holds more than ``page_size`` children.

    Pages of a parent count from 1 without gaps. Its children are dealt into slices of about
    ``SLICE_CHILDREN``, and each slice is numbered by itself: no task ever holds all children of a
    parent, however many there are. The last page of a slice may be partly filled.
    """
    sizes = children.groupBy(parent_key).agg(F.ceil(F.count(F.lit(1)) / SLICE_CHILDREN).alias("_slices"))
    # Stored, since a child must not change its slice when a task runs again.
    dealt = write_table(children.join(sizes, parent_key).withColumn("_slice", F.floor(F.rand(1) * F.col("_slices")))
                        .drop("_slices"), new_location(children.sparkSession, "child-slices"))
    before = F.sum(F.ceil(F.col("n") / page_size)).over(
        Window.partitionBy(parent_key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))
    slices = (dealt.groupBy(parent_key, "_slice").agg(F.count(F.lit(1)).alias("n"))
              .select(parent_key, "_slice", F.coalesce(before, F.lit(0)).alias("_before")))
    place = F.row_number().over(Window.partitionBy(parent_key, "_slice").orderBy(F.xxhash64(*children.columns)))
    return (dealt.withColumn("_place", place).join(slices, [parent_key, "_slice"])
            .select(*children.columns, (F.col("_before") + F.ceil(F.col("_place") / page_size)).cast("bigint").alias("page")))


def unnest_children(docs: DataFrame, array_col: str, parent_cols: Sequence[str],
                    keep_childless: bool = True) -> DataFrame:
    """One row per (parent, child); with ``keep_childless`` a parent with ``[]`` gives one NULL child."""
    gen = F.inline_outer(array_col) if keep_childless else F.inline(array_col)
    return docs.select(*parent_cols, gen)


def scan_children(docs: DataFrame, parent_filter: Column, array_col: str) -> DataFrame:
    """The children of the parents matching ``parent_filter``, one row each."""
    return docs.where(parent_filter).select(F.inline(array_col))


def collection_group(groups: dict[str, tuple[DataFrame, str]], array_col: str,
                     where: Column | None = None) -> DataFrame:
    """Every child of one sub-collection name across parent collections, with its parent.

    ``groups`` maps a parent collection name to ``(documents, parent id column)``. Children of
    different collections may have different fields; missing ones become NULL.
    """
    out = None
    for name, (docs, id_col) in groups.items():
        part = docs.select(F.lit(name).alias("parent_collection"),
                           F.col(id_col).alias("parent_id"), F.inline(array_col))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out.where(where) if where is not None else out
