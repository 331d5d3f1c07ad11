"""Two-valued predicates for document queries, and an exact microsecond count for timestamps.

Document stores treat "no match" as false, while SQL comparisons involving NULL give NULL, and
``NOT NULL`` is still NULL. ``is_true`` collapses NULL to false; apply it before any negation.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _values(values: Iterable | Column) -> Column:
    if isinstance(values, Column):
        return values
    return F.array(*[F.lit(v) for v in values])


def is_true(cond: Column) -> Column:
    """``cond`` with NULL read as false."""
    return F.coalesce(cond, F.lit(False))


def array_any(arr: Column | str, values: Iterable | Column) -> Column:
    """The array shares at least one element with ``values``; NULL arrays and elements never match."""
    return is_true(F.arrays_overlap(_col(arr), _values(values)))


def array_all(arr: Column | str, values: Iterable | Column) -> Column:
    """The array holds every element of ``values``; an empty list of values matches nothing."""
    vals = F.array_distinct(_values(values))
    holds_all = F.size(F.array_intersect(vals, _col(arr))) == F.size(vals)
    return is_true((F.size(vals) > 0) & holds_all)


def array_none(arr: Column | str, values: Iterable | Column) -> Column:
    """The array holds no element of ``values``; empty and NULL arrays match. Complement of any."""
    return ~array_any(arr, values)


def field_or_null(df: DataFrame, name: str) -> Column:
    """Column ``name``, or a NULL literal when the table has no such field (a missing field)."""
    return F.col(f"`{name}`") if name in df.columns else F.lit(None)


def micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a timestamp without time zone, exactly and as a long."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                            _col(ts).cast("timestamp_ntz"))


def any_of(conds: Iterable[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)
