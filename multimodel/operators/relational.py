"""Relational operators: one row per key, top-k, counts, distinct values and key lookups.

One row per key is computed with ``min``/``max`` over a struct whose field order is the sort
order. Unlike ``row_number`` over a window, that aggregate is combined on the map side before the
shuffle, so a key holding a third of all rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from multimodel.functions.predicates import micros

_NEGATABLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
              T.DecimalType)


def _sort_fields(df: DataFrame, order: Sequence[tuple[str, str]]) -> list[Column]:
    """Struct fields whose ascending order is ``order``; each item is (column, direction).

    Directions: ``asc`` / ``desc`` with ``_nulls_first`` or ``_nulls_last``. Descending order is
    taken by negating numbers and timestamps (as microseconds); text has no such negation, so
    descending text is only allowed as the greatest-wins order of ``latest_per_key``.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    fields: list[Column] = []
    for i, (name, how) in enumerate(order):
        direction, _, nulls = how.partition("_nulls_")
        nulls = nulls or ("first" if direction == "asc" else "last")
        c = F.col(name)
        if direction == "desc":
            dtype = types[name]
            if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
                c = -micros(c)
            elif isinstance(dtype, T.DateType):
                c = -F.unix_date(c)
            elif isinstance(dtype, _NEGATABLE):
                c = -c
            else:
                raise TypeError(f"cannot order {name} ({dtype.simpleString()}) descending here")
        null_flag = F.col(name).isNotNull() if nulls == "first" else F.col(name).isNull()
        fields += [null_flag.alias(f"_n{i}"), c.alias(f"_k{i}")]
    return fields


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, str]],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """One whole row per key: the first in ``order``, e.g. ``[("loaded_at", "desc")]``.

    Returns the key columns and ``columns`` (default: all others), taken together from one row.
    """
    columns = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    pick = F.min(F.struct(*_sort_fields(df, order),
                          F.struct(*[F.col(c) for c in columns]).alias("row"))).alias("_pick")
    return df.groupBy(*keys).agg(pick).select(*keys, *[F.col(f"_pick.row.{c}").alias(c)
                                                       for c in columns])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One whole row per key: the greatest by ``order`` compared left to right, NULL lowest.

    This is "the last write wins" when ``order`` starts with the write time. It is idempotent:
    applying it to its own output together with the same rows again gives the same result.
    """
    columns = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    rest = [c for c in columns if c not in order]
    pick = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_pick")
    return df.groupBy(*keys).agg(pick).select(*keys, *[F.col(f"_pick.{c}").alias(c)
                                                       for c in columns])


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a per-partition top-k and one small merge."""
    return df.orderBy(*order).limit(k)


def table_counts(tables: dict[str, DataFrame], name_col: str = "table_name",
                 count_col: str = "rows") -> DataFrame:
    """One row per table with its row count, computed in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias(count_col))
             .select(F.lit(name).alias(name_col), count_col) for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def count_where(df: DataFrame, conditions: dict[str, Column], total: str | None = None) -> DataFrame:
    """One row counting all rows (as ``total``) and the rows matching each condition, in one scan."""
    aggs = [F.count(F.lit(1)).alias(total)] if total else []
    aggs += [F.count_if(F.coalesce(cond, F.lit(False))).alias(name)
             for name, cond in conditions.items()]
    return df.agg(*aggs)


def distinct_values(df: DataFrame, field: str, where: Column | None = None) -> DataFrame:
    """Distinct values of one field (NULL included once); array fields are flattened first."""
    if where is not None:
        df = df.where(where)
    if isinstance(df.schema[field].dataType, T.ArrayType):
        return df.select(F.explode_outer(field).alias(field)).distinct()
    return df.select(field).distinct()


def lookup_by_key(ids: DataFrame, docs: DataFrame, key: str, found_col: str = "found") -> DataFrame:
    """Each id with a flag saying whether ``docs`` holds a row with exactly that key."""
    present = docs.select(key).where(F.col(key).isNotNull()).distinct() \
        .withColumn(found_col, F.lit(True))
    return (ids.join(present, key, "left")
            .select(key, F.coalesce(F.col(found_col), F.lit(False)).alias(found_col)))


def include_fields(docs: DataFrame, fields: Sequence[str], id_column: str = "_id") -> DataFrame:
    """Keep the document id and the listed fields; a field the collection lacks is skipped."""
    present = [f for f in fields if f in docs.columns and f != id_column]
    keep = ([id_column] if id_column in docs.columns else []) + present
    return docs.select(*[F.col(f"`{c}`") for c in keep])


def exclude_fields(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Every field except the listed ones (names may contain spaces; unknown names are ignored)."""
    return docs.drop(*fields)


def key_records(df: DataFrame, key: str, fields: Sequence[str], record_col: str = "record") -> DataFrame:
    """``(key, record)`` pairs: the listed fields packed into one struct per row."""
    return df.select(key, F.struct(*[F.col(f) for f in fields]).alias(record_col))


def group_collect(df: DataFrame, key: str, value: str, out_col: str = "values") -> DataFrame:
    """All values of each key as a sorted array, duplicates and NULLs kept.

    Values travel wrapped in a struct because ``collect_list`` drops bare NULLs. The whole group
    becomes one row, so use it only where groups are known to be small; an algebraic aggregate
    (a count or a sum) is the scalable form of the same question.
    """
    wrapped = F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"))))
    return df.groupBy(key).agg(F.transform(wrapped, lambda e: e["v"]).alias(out_col))
