"""Connected components of a large undirected graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """For each id of ``links`` (columns ``a`` and ``b``) the smallest id of its component.

    Returns ``node`` and ``root`` for every linked node but the roots. Large and small stars take
    turns: every node's larger neighbours are tied to its smallest neighbour, then its smaller ones
    too. No more links arise than there were, whatever a node's degree, and the number of rounds
    grows with the logarithm of the number of nodes.
    """
    # From here on ``a`` is the larger end. ``checkpoint`` lets rounds survive lost executors.
    links = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    state = _state(links)
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        links = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = (links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", F.col("least").alias("b"))).distinct().checkpoint())
        before, state = state, _state(links)
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _state(links: DataFrame) -> tuple:
    """Changes when the set of links does."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                           F.sum(F.xxhash64("b", "a") % 1_000_003)).first())
