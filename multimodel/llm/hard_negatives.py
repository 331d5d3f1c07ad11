"""Hard negatives: for an anchor and its positives, rows of other labels that are nearly as close.

All inner products are exact whole numbers. Two searches find the largest of them, first among rows
of the anchor's label, then among the others within each positive's range:

1. Of equal vectors with equal labels only the smallest ids go on, as many as can appear in a result.
2. Vectors are dealt into buckets of about one length. An anchor goes to the buckets whose longest
   vector can still reach its range.
3. A bucket holds a sorted list per coordinate. The score that a vector has to reach bounds its angle
   to the anchor, hence each of its coordinates. The ranges of the anchor's largest coordinates are
   cut out of their lists and intersected, and only what is left is multiplied in full.

Anchors and buckets meet in blocks, so no task holds more than two of them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from multimodel.session import new_location
from multimodel.sources.sinks import write_table
from multimodel.sources.tables import table_path

SCALE = 256
#: Lengths within one bucket differ by this factor at most.
BAND = 1.1
BLOCK = 16_384
#: Coordinates whose lists are intersected.
FOCUS = 3
#: Vectors multiplied first, for a score that the others have to beat.
FIRST = 256

_MET = "anchor_id long, mark long, vec_id long, score long"


class Bucket:
    """Vectors with a sorted list for each coordinate asked for."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        lengths = np.sqrt((vectors.astype(float)**2).sum(axis=1))
        self.shortest, self.longest = float(lengths.min()), float(lengths.max())
        self.unit = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def sorted_list(self, place: int) -> tuple[np.ndarray, np.ndarray]:
        if place not in self.lists:
            order = np.argsort(self.unit[:, place])
            self.lists[place] = order, self.unit[order, place]
        return self.lists[place]

    def reaching(self, query: np.ndarray, least: float) -> np.ndarray:
        """Rows that may have an inner product of ``least`` or more with ``query``."""
        length = math.sqrt(float((query.astype(float)**2).sum()))
        reach = length * (self.longest if least > 0 else self.shortest)
        cosine = least / reach - 1e-9 if reach else (2.0 if least > 0 else -1.0)
        if cosine > 1:
            return np.empty(0, np.int64)
        everything = np.arange(len(self.vectors))
        if cosine <= -1:
            return everything
        widest, found = math.acos(cosine), []
        for place in np.argsort(-np.abs(query))[:FOCUS]:
            own = math.acos(max(-1.0, min(1.0, float(query[place]) / length)))
            low, high = math.cos(min(math.pi, own + widest)) - 1e-9, math.cos(max(0.0, own - widest)) + 1e-9
            order, values = self.sorted_list(int(place))
            start, end = np.searchsorted(values, low), np.searchsorted(values, high, side="right")
            if end - start < len(order):
                found.append((end - start, order[start:end], place, low, high))
        if not found:
            return everything
        rows = min(found, key=lambda f: f[0])[1]
        for _, _, place, low, high in found:
            values = self.unit[rows, place]
            rows = rows[(values >= low) & (values <= high)]
        return rows


def best_within(bucket: Bucket, ids: np.ndarray, allowed: np.ndarray, query: np.ndarray,
                ranges: list[tuple[float, float]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Rows and scores of the ``k`` largest products in each range; of equal ones the smaller ids."""
    first = np.flatnonzero(allowed)[:FIRST]
    scores = bucket.vectors[first] @ query
    raised = []
    for low, high in ranges:
        inside = scores[(scores >= low) & (scores <= high)]
        raised.append((float(np.partition(inside, -k)[-k]) if len(inside) >= k else low, high))
    rows = bucket.reaching(query, min(low for low, _ in raised))
    rows = rows[allowed[rows]]
    scores, found = bucket.vectors[rows] @ query, []
    for low, high in raised:
        at = np.flatnonzero((scores >= low) & (scores <= high))
        if len(at) > k:
            at = at[scores[at] >= np.partition(scores[at], -k)[-k]]
        at = at[np.lexsort((ids[rows[at]], -scores[at]))[:k]]
        found.append((rows[at], scores[at]))
    return found


def _search(anchors: DataFrame, vectors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The best ``k`` vectors of the anchor's label, or of others, in each of an anchor's ranges.

    ``anchors`` has ``id``, ``label``, ``x``, ``length`` and ``ranges`` of ``mark``, ``low`` and ``high``.
    """
    group = F.col("label") if same_label else F.lit(0).cast("long")
    band = F.when(F.col("length") > 0, F.floor(F.log("length") / math.log(BAND))).otherwise(-10**6)
    vectors = vectors.withColumns({"group": group, "band": band})
    anchors = anchors.withColumn("group", group)
    # As stored tables these have a known size, so that Spark sends them to all tasks where they are small.
    buckets = write_table(vectors.groupBy("group", "band").agg(F.count("*").alias("n"), F.max("length").alias("longest"))
                          .select("group", "band", "longest", F.ceil(F.col("n") / BLOCK).alias("parts")),
                          new_location(vectors.sparkSession, "hard-negatives-buckets"))
    blocks = write_table(anchors.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")),
                         new_location(vectors.sparkSession, "hard-negatives-blocks"))
    place = F.xxhash64("id")
    least = F.array_min(F.transform("ranges", lambda r: r.low))
    asked = (anchors.join(blocks, "group").join(buckets, "group")
             .where(F.col("longest") * F.col("length") * (1 + 1e-9) >= least)
             .select("group", "band", F.pmod(place, "blocks").alias("block"),
                     F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "id", "label", "x", "ranges"))
    held = (vectors.join(buckets.drop("longest"), ["group", "band"]).join(blocks, "group")
            .select("group", "band", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                    F.pmod(place, "parts").alias("part"), "id", "label", "x"))

    def meet(found: pa.Table, asked: pa.Table) -> pa.Table:
        ids, marks, others, scores = [], [], [], []
        if len(found) and len(asked):
            rows, queries = (t.column("x").combine_chunks().flatten().to_numpy().reshape(len(t), -1)
                             for t in (found, asked))
            # Products of whole numbers are exact in doubles, and much faster, as long as they stay small.
            if max((np.abs(x).max(initial=0) + 1.0) for x in (rows, queries))**2 * rows.shape[1] < 2**53:
                rows, queries = rows.astype(float), queries.astype(float)
            bucket, own = Bucket(rows), found.column("id").to_numpy()
            labels = found.column("label").to_numpy()
            for anchor, label, query, ranges in zip(asked.column("id").to_pylist(), asked.column("label").to_pylist(),
                                                    queries, asked.column("ranges").to_pylist()):
                allowed = ((labels == label) == same_label) & (own != anchor)
                best = best_within(bucket, own, allowed, query, [(r["low"], r["high"]) for r in ranges], k)
                for r, (at, score) in zip(ranges, best):
                    ids.append(np.full(len(at), anchor))
                    marks.append(np.full(len(at), r["mark"]))
                    others.append(own[at])
                    scores.append(score.astype(np.int64))
        columns = [np.concatenate(c) if c else np.empty(0, np.int64) for c in (ids, marks, others, scores)]
        return pa.table([pa.array(c.astype(np.int64)) for c in columns], ["anchor_id", "mark", "vec_id", "score"])

    keys = ["group", "band", "part", "block"]
    met = held.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(meet, _MET)
    order = Window.partitionBy("anchor_id", "mark").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(df: DataFrame, anchors: Column, key: str = "vec_id", label: str = "label", column: str = "embedding",
         positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = SCALE) -> DataFrame:
    """Hard negatives for the rows of ``df`` that meet the condition ``anchors``.

    Entries become whole numbers, ``floor(scale * entry)``, and scores are inner products of these;
    higher ones come first, then smaller ids. The positives of an anchor are its first ``positives``
    other rows of the same label. Each gets the first ``negatives`` rows of other labels that score
    at least ``percent`` percent of the positive's score, and no more than it. Returns
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``; a positive without such rows, or with a score below zero, has none.

    Rows without key, label or vector, with null or non-finite entries, or with another number of
    entries than most take no part. Several rows of one id and label are one if their vectors are equal.
    """
    spark = df.sparkSession
    usable = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = (df.select(F.col(f"`{key}`").cast("long").alias("id"), F.xxhash64(f"`{label}`").alias("label"),
                      F.col(f"`{column}`").cast("array<double>").alias("x"), F.coalesce(anchors, F.lit(False)).alias("asked"))
            .where(F.col("id").isNotNull() & df[label].isNotNull() & (F.size("x") > 0) & usable)
            .withColumn("x", F.transform("x", lambda v: F.floor(v * scale).cast("long")))
            .withColumn("length", F.sqrt(F.aggregate("x", F.lit(0.0), lambda a, v: a + v.cast("double") * v)))
            .dropDuplicates(["id", "label", "x"]))
    rows = write_table(rows, new_location(spark, "hard-negatives-vectors"))
    sizes = rows.groupBy(F.size("x").alias("wide")).count().orderBy(F.desc("count"), "wide").first()
    rows = rows.where(F.size("x") == (sizes["wide"] if sizes else 0))
    copy = F.row_number().over(Window.partitionBy("label", "x").orderBy("id"))
    vectors = write_table(rows.withColumn("copy", copy).where(F.col("copy") <= max(positives, negatives) + 1)
                          .select("id", "label", "x", "length"), new_location(spark, "hard-negatives-distinct"))
    asked = rows.where("asked").select("id", "label", "x", "length")

    everything = F.array(F.struct(F.lit(0).cast("long").alias("mark"), F.lit(float("-inf")).alias("low"),
                                  F.lit(float("inf")).alias("high")))
    near = _search(asked.withColumn("ranges", everything), vectors, positives, True).where("score >= 0").select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    score = F.col("positive_score")
    ranges = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(
        F.col("positive_id").alias("mark"), F.ceil(score * percent / 100).cast("double").alias("low"),
        score.cast("double").alias("high"))).alias("ranges"))
    found = _search(asked.join(ranges, "id"), vectors, negatives, False).withColumnsRenamed(
        {"mark": "positive_id", "vec_id": "negative_id", "score": "negative_score"})
    return found.join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_hard_negatives(spark: SparkSession, data_dir: str, every: int = 100) -> DataFrame:
    """Hard negatives for each embedding whose id is divisible by ``every``.

    Every seventh row first moves on to the next of the ten labels, so that some rows carry a label
    that their vector does not suggest.
    """
    rows = spark.read.parquet(table_path(data_dir, "embeddings"))
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine(rows.withColumn("label", moved), F.col("vec_id") % every == 0)
