"""Joining long texts with what was found out about them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Values, of eight bytes or so each, that may be sent to every executor.
MOST_VALUES = 4_000_000


def join_texts(texts: DataFrame, found: DataFrame, on: str, how: str = "inner",
               values: Column | None = None) -> DataFrame:
    """Join ``texts`` with the stored table ``found``, without moving the texts where ``found`` is small.

    ``values`` counts the values in a row of ``found`` if it holds arrays. Up to ``MOST_VALUES`` are
    sent to every executor; beyond that both sides are dealt by the key.
    """
    count = found.agg(F.sum(values if values is not None else F.lit(1))).first()[0] or 0
    return texts.join(F.broadcast(found) if count <= MOST_VALUES else found, on, how)
