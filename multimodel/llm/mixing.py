"""Mixing sources to target weights by systematic sampling.

A corpus draws on sources of very different size. Each source gets a share of the mix by its
weight, but no document may repeat more than a few times, so a small source stops at that multiple
of its size and the others share what it leaves. A document's expected number of copies is its
source's target over its source's size. Within a source these expectations are added up document
by document, one random offset is added, and a document is emitted once per whole number that its
stretch of the running sum crosses. Documents run in order of size, so that the words taken stay
close to the target.

The running sum is split: rows are counted per source, size class and slice, the starts of these
groups are summed up first, and each group then sums its own rows. A source that holds most of the
corpus is thereby dealt over thousands of groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from multimodel.llm.texts import WORD_PATTERN
from multimodel.sources.tables import table_path

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
#: Hash slices per source and size class.
SLICES = 256
#: Expected copies are held in units of ``2 ** -UNIT_BITS``, so that sums over a source are exact.
UNIT_BITS = 26


def word_count(text: str = "text") -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to a table of one row per ``source`` with its ``source_size``.

    Sources take the weights in turn by name. The targets add up to the total size. A source whose
    share by weight exceeds ``max_repeats`` times its size gets just that, and the rest is shared
    by weight among the others. The table has one short row per source and is ordered in one task.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy("source")
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    ranked = (sources
              .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                 (F.row_number().over(by_name) - 1) % len(weights) + 1))
              .withColumn("limit", F.col("source_size") * max_repeats)
              .withColumn("total", F.sum("source_size").over(everything))
              # What a unit of weight gets if just the sources before this one stop at their limits.
              .withColumn("level", (F.col("total") - F.sum("limit").over(
                  by_limit.rowsBetween(Window.unboundedPreceding, 0)) + F.col("limit"))
                  / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("stops", F.col("limit") < F.col("level") * F.col("weight")))
    level = F.max(F.when(~F.col("stops"), F.col("level"))).over(everything)
    target = F.when(F.col("stops"), F.col("limit").cast("double")).otherwise(
        F.least(level * F.col("weight"), F.col("limit").cast("double")))
    return ranked.select(*sources.columns, target.alias("target"))


def with_copies(df: DataFrame, size: Column, source: str = "source", key: str = "doc_id", seed: int = 17,
                weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """For each row of ``df`` how often the mix holds it.

    Returns ``row`` (all columns of ``df`` as a struct), ``size``, ``source_size``, ``target`` and
    ``copies``. Rows without a source form a source of their own that comes last. Rows of size 0
    take part, but add nothing. Equal rows are interchangeable, and reruns give the same result.
    """
    name = F.when(F.col(source).isNull(), "null").otherwise(F.concat(F.lit("="), F.col(source)))
    rows = (df.select(F.struct("*").alias("row"), name.alias("source"), size.alias("size"),
                      F.xxhash64(F.col(key), F.lit(seed)).alias("draw"))
            .withColumn("class", F.floor(F.log2(F.col("size") + 1) * 16))
            .withColumn("slice", F.pmod("draw", F.lit(SLICES))))
    group = ["source", "class", "slice"]
    groups = rows.groupBy(group).agg(F.count("*").alias("n"), F.sum("size").alias("words")).checkpoint()
    sources = source_targets(groups.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, max_repeats)
    before = Window.partitionBy("source").orderBy("class", "slice").rowsBetween(Window.unboundedPreceding, -1)
    unit = 1 << UNIT_BITS
    expected = F.when(F.col("source_size") == 0, 0).otherwise(F.least(
        F.floor(F.col("target") / F.col("source_size") * unit), F.lit(max_repeats * unit))).cast("long")
    starts = (groups.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))
              .join(sources, "source")
              .withColumn("expected", expected)
              .withColumn("start", F.col("start") * F.col("expected")
                          + F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(unit)))
              .drop("n", "words"))
    own = Window.partitionBy(group).orderBy("size", "draw", F.xxhash64("row"))
    end = F.col("start") + F.sum("expected").over(own.rowsBetween(Window.unboundedPreceding, 0))
    return (rows.join(starts, group).withColumn("end", end)
            .select("row", "size", "source_size", "target",
                    (F.shiftright("end", UNIT_BITS) - F.shiftright(F.col("end") - F.col("expected"), UNIT_BITS))
                    .alias("copies")))


def mix(df: DataFrame, text: str = "text", **options) -> DataFrame:
    """The mixed corpus: the rows of ``df``, each as often as the mix holds it."""
    return (with_copies(df, word_count(text), **options)
            .select("row", F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int"))))
            .select("row.*"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, next to its source's size and target."""
    documents = (spark.read.parquet(table_path(data_dir, "documents"))
                 .select("doc_id", "source", word_count().alias("size")).checkpoint())
    return with_copies(documents, F.col("size")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
