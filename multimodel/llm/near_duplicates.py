"""Near-duplicate documents: banded minhash signatures, Bayesian pruning, exact confirmation.

Two documents are linked when their sets of five-word shingles overlap by at least the threshold
(intersection over union). The steps:

1. Each document's shingles are hashed and sketched. Documents with equal sets form a class, which
   goes on as one document, so that copies cost nothing more, however many there are.
2. Sketches are cut into bands, of fewer minhashes for lower thresholds. Linked documents share a
   band with a probability of over 0.9999997. Documents that share one lie in a common bucket.
3. Each bucket has a centre, the document that shares buckets with most others, and every document is
   compared with the centres of its buckets. Documents around a centre that do not belong to its
   largest component after that are compared with the others there, block by block within a task
   that returns confirmed links only. Thousands of alike documents thus never become all their pairs.
4. A comparison looks at a batch of the sketch at a time, and drops a pair as soon as the posterior
   probability that it reaches the threshold falls under ``MISS``. Survivors are confirmed on their
   full sets of shingles.
5. Linked classes form components, named by their smallest id.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from multimodel.llm.joins import join_texts
from multimodel.llm.shingles import MayLink, connected, set_marks, shingle_sets
from multimodel.llm.texts import Texts, map_texts, mix
from multimodel.session import new_location
from multimodel.sources.sinks import write_table
from multimodel.sources.tables import table_path

#: Percent of the union that the intersection has to reach.
PERCENT = 85
MINHASHES = 192
#: Chance at which two documents at the threshold may share no band.
APART = 3e-7
#: Chance at which pruning may lose a link.
MISS = 1e-7
#: Places of the sketches compared before the next look at the posterior.
BATCH = 32

_FACTORS = (mix(np.arange(1, MINHASHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def band_rows(percent: int) -> int:
    """The most minhashes in a band with which documents at the threshold share one, but for ``APART``."""
    fitting = [n for n in range(1, 7) if (1 - (percent / 100) ** n) ** (MINHASHES // n) <= APART]
    return max(fitting, default=1)


def minhashes(found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row per minhash and a column per set of shingles."""
    full = np.diff(bounds) > 0
    least = np.zeros((len(_FACTORS), len(full)), np.uint32)
    if full.any():
        top = (found >> np.uint64(32)).astype(np.uint32)
        for k, factor in enumerate(_FACTORS):
            least[k, full] = np.minimum.reduceat(top * factor, bounds[:-1][full])
    return least


def signatures(least: np.ndarray) -> pa.Array:
    """The low byte of each set's minhashes. Their high bytes are nearly all zero for large sets."""
    low = np.ascontiguousarray(least.astype(np.uint8).T)
    return pa.array([row.tobytes() for row in low], pa.binary())


def sketch(texts: Texts, rows: int) -> list:
    """Per text the size and two hashes of its set, its bands' hashes and a byte per minhash.

    A band has ``rows`` minhashes.
    """
    found, bounds = shingle_sets(texts)
    least = minhashes(found, bounds)
    count = MINHASHES // rows
    bands = np.zeros((count, len(texts)), np.uint64)
    for k in range(rows):
        bands = mix(bands * np.uint64(31) + least[k:count * rows:rows] + np.arange(count, dtype=np.uint64)[:, None])
    return [np.diff(bounds), *set_marks(found, bounds),
            pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * count),
                                     pa.array(np.ascontiguousarray(bands.T).view(np.int64).ravel())), signatures(least)]


def least_matches(percent: int, miss: float = MISS) -> np.ndarray:
    """After each batch, how many equal places a pair needs to go on.

    With every similarity equally likely beforehand, the posterior probability of one at or over
    the threshold is then at least ``miss``.
    """
    similarity = (np.arange(20_000) + 0.5) / 20_000
    equal = similarity + (1 - similarity) / 256  # minhashes that differ share their byte by chance
    needed = []
    for n in range(BATCH, len(_FACTORS) + 1, BATCH):
        for m in range(n + 1):
            log = m * np.log(equal) + (n - m) * np.log(1 - equal)
            weight = np.exp(log - log.max())
            if weight[similarity >= percent / 100].sum() >= miss * weight.sum():
                needed.append(m)
                break
    return np.array(needed)


def similar_sketches(percent: int) -> MayLink:
    """Which pairs of sketches pass every batch."""
    needed = least_matches(percent)

    def may_link(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, others: np.ndarray) -> np.ndarray:
        alive, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
        for k, least in enumerate(needed):
            part = slice(k * BATCH, (k + 1) * BATCH)
            matches = matches + (left[alive, part] == right[alive, part]).sum(axis=1)
            alive, matches = alive[matches >= least], matches[matches >= least]
        return np.isin(np.arange(len(left)), alive)
    return may_link


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """Component of near-duplicates for every row of ``df``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id of the component) and
    ``kept`` (whether the row bears that id). Texts that are null or hold no word are linked with
    nothing. Rows without an id are kept only if no row with an id has the same shingles. ``key``
    is an integer column.
    """
    spark = df.sparkSession
    texts = df.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketched = write_table(
        map_texts(texts, functools.partial(sketch, rows=band_rows(percent)),
                  "n_shingles long, sum long, xor long, bands array<long>, sketch binary"),
        new_location(spark, "near-duplicates-sketches"))
    same = ["n_shingles", "sum", "xor"]
    classes = write_table(
        sketched.where("n_shingles > 0 and doc_id is not null").groupBy(same)
        .agg(F.min("doc_id").alias("rep"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")),
        new_location(spark, "near-duplicates-classes"))
    buckets = classes.select("rep", F.explode("bands").alias("key"))
    sizes = buckets.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = buckets.join(sizes, "key").select("key", "rep", "n").checkpoint()
    signed = classes.select("rep", F.col("n_shingles").alias("size"), F.col("sketch").alias("signature"))
    roots = connected(members, signed, texts.withColumnRenamed("doc_id", "rep"), percent, similar_sketches(percent))

    named = (classes.select(*same, "rep").join(roots, F.col("rep") == F.col("node"), "left")
             .select(*same, F.coalesce("root", "rep").alias("root")))
    return (sketched.select("doc_id", *same).join(named, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id"))))


def keep_one(df: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """The rows of ``df`` without near-duplicates of rows with a smaller id; rows without an id stay."""
    found = near_duplicates(df, key, text, percent)
    gone = found.where("not kept and doc_id is not null").select(F.col("doc_id").alias(key)).distinct().checkpoint()
    return join_texts(df, gone, key, "left_anti")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
