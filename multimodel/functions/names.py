"""Split a one-field personal name into first and last name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_name(name: Column | str, trim: bool = False) -> Column:
    """``struct(fname, lname)`` from ``Last,First`` or ``First Last``; NULL when it cannot split.

    A name containing a comma is split at every comma: the first piece is the last name and the
    second the first name. Otherwise it is split at every single space: first name, then last name.
    Later pieces are dropped, and nothing is trimmed unless ``trim`` is set, so ``Doe, Jane`` gives
    ``" Jane"`` and two spaces in a row give an empty last name. A name with neither a comma nor a
    space, or NULL, gives NULL so that the caller can quarantine the row.
    """
    name = F.col(name) if isinstance(name, str) else name
    by_comma = F.split(name, ",", -1)
    by_space = F.split(name, " ", -1)
    fname = F.when(name.contains(","), F.get(by_comma, 1)).otherwise(F.get(by_space, 0))
    lname = F.when(name.contains(","), F.get(by_comma, 0)).otherwise(F.get(by_space, 1))
    if trim:
        fname, lname = F.trim(fname), F.trim(lname)
    splittable = name.contains(",") | name.contains(" ")
    return F.when(splittable, F.struct(fname.alias("fname"), lname.alias("lname")))
