"""Quality classifier: logistic regression on hashed word n-grams, trained online.

A text becomes a sparse vector: its words and pairs of neighbouring words are hashed into
``2 ** BITS`` places, counted, damped by a logarithm and scaled to length one. Letters and signs that touch
count as separate words, so that ``fine,`` and ``fine`` share a place, and a word that follows itself
counts as the same pair whatever the word. The weights are learned with
follow-the-regularised-leader updates, which keep rare and useless places at exactly zero. A score
is a sparse dot product with the weights.

The training rows are bounded by a parameter; scoring covers every text in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from multimodel.llm.texts import IS_BLANK, WORD_CODES, Texts, hash_runs, map_texts, text_slices
from multimodel.sources.tables import table_path

BITS = 18
#: Rows that training reads at most, chosen by a hash of their ids.
TRAINING_ROWS = 20_000

_KIND = np.where(IS_BLANK, 0, 2)
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places and values of each text's sparse vector; the last array bounds the texts in them."""
    kinds = _KIND[texts.data]
    fresh = kinds > 0
    fresh[1:] &= kinds[1:] != kinds[:-1]
    heads = texts.bounds[:-1][np.diff(texts.bounds) > 0]
    fresh[heads] = kinds[heads] > 0
    starts = np.flatnonzero(fresh)
    words = hash_runs(texts.data, starts, WORD_CODES)
    text_of = np.searchsorted(texts.bounds, starts, side="right") - 1
    pairs = np.where(words[1:] == words[:-1], np.uint64(1), words[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ words[1:])
    pairs = pairs[text_of[1:] == text_of[:-1]]
    pair_of = text_of[:-1][text_of[1:] == text_of[:-1]]
    place = np.concatenate([words, pairs * np.uint64(0xD6E8FEB86659FD93)]) >> np.uint64(64 - BITS)
    keys = np.sort((np.concatenate([text_of, pair_of]).astype(np.uint64) << np.uint64(BITS)) | place)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    values = np.log1p(np.diff(np.append(first, len(keys))))
    keys = keys[first]
    text_of = (keys >> np.uint64(BITS)).astype(np.int64)
    values = values / np.sqrt(np.bincount(text_of, values**2, len(texts)))[text_of]
    return ((keys & np.uint64(2**BITS - 1)).astype(np.int64), values.astype(np.float32),
            np.searchsorted(text_of, np.arange(len(texts) + 1)))


def train(examples: Iterator[tuple[np.ndarray, np.ndarray, int]], alpha: float = 5.0, beta: float = 1.0,
          l1: float = 0.05, l2: float = 0.001) -> np.ndarray:
    """Weights by follow-the-regularised-leader updates over ``(places, values, label)``; the last is the bias."""
    size = 2**BITS + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return np.where(np.abs(z[at]) <= l1, 0.0,
                        -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for places, values, label in examples:
        at, x = np.append(places, size - 1), np.append(values, 1.0)
        w = weights(at)
        error = 1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label
        g = error * x
        z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
        n[at] += g * g
    return weights(slice(None))


def fit(labelled: DataFrame, text: str = "text", label: str = "label", passes: int = 3) -> np.ndarray:
    """Learn from the rows of ``labelled``, a bounded number: one task reads all of them.

    Rows whose label is null are left out. Without any row all weights are zero, and every text
    scores 0.5. The rows are visited in the order of a hash, so that reruns agree.
    """
    rows = (labelled.where(F.col(label).isNotNull())
            .select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")))

    def vectors(part: Texts) -> list[pa.Array]:
        places, values, bounds = features(part)
        packed = [[x[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
                  for x in (places.astype(np.uint32), values)]
        return [pa.array(x, pa.binary()) for x in packed]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [(np.frombuffer(p, np.uint32), np.frombuffer(v, np.float32), y) for batch in batches
                for p, v, y in zip(*(c.to_pylist() for c in batch.columns))]
        if seen:
            learned = train(x for _ in range(passes) for x in seen)
            yield pa.RecordBatch.from_arrays([pa.array([learned.astype(np.float32).tobytes()])], ["weights"])

    found = (map_texts(rows, vectors, "places binary, numbers binary").select("places", "numbers", "label")
             .repartition(1).sortWithinPartitions(F.xxhash64("places"), "places", "numbers", "label")
             .mapInArrow(learn, "weights binary").collect())
    return np.frombuffer(found[0][0], np.float32) if found else np.zeros(2**BITS + 1, np.float32)


def scores(texts: Texts, weights: np.ndarray) -> np.ndarray:
    """The probability of label 1 for each text."""
    places, values, bounds = features(texts)
    text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))
    margin = np.bincount(text_of, weights[places] * values.astype(float), len(texts)) + weights[-1]
    return 1 / (1 + np.exp(-margin))


def score(df: DataFrame, weights: np.ndarray, text: str = "text") -> DataFrame:
    """Replace the column ``text`` by ``score``; null and empty texts get the score of no words."""
    shared = df.sparkSession.sparkContext.broadcast(weights)
    return map_texts(df, lambda part: [scores(part, shared.value)], "score double", text)


def keep(df: DataFrame, weights: np.ndarray, threshold: float, text: str = "text") -> DataFrame:
    """The rows of ``df`` whose text scores at least ``threshold``, with all their columns."""
    shared, at = df.sparkSession.sparkContext.broadcast(weights), df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(at)):
                yield batch.slice(part.first, len(part)).filter(
                    pa.array(scores(part, shared.value) >= threshold))

    return df.mapInArrow(run, df.schema)


def held_out(doc_id: str = "doc_id", parts: int = 5):
    """True for the fifth of all ids that training never reads."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == 0


def fit_quality(spark: SparkSession, data_dir: str, documents: DataFrame | None = None,
                rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights learned from the labelled documents that are not held out.

    At most ``rows`` documents are read, those with the smallest hashes of their ids. Documents
    with contradicting labels are left out.
    """
    if documents is None:
        documents = spark.read.parquet(table_path(data_dir, "documents"))
    labels = (spark.read.parquet(table_path(data_dir, "labels")).where(~held_out())
              .groupBy("doc_id").agg(F.min("quality").alias("label"), F.max("quality").alias("other"))
              .where("label = other").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    chosen = F.broadcast(labels.select("doc_id", "label"))  # at most ``rows`` ids
    return fit(documents.select("doc_id", "text").join(chosen, "doc_id"))


def document_quality_scores(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """The quality score of every document, and whether it reaches ``threshold``."""
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    scored = score(documents, fit_quality(spark, data_dir))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
