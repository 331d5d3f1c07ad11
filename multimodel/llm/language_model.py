"""Language-model scores by prediction by partial matching, next to a word-frequency baseline.

The model predicts a text byte by byte. It looks for the byte after the longest context that it
knows. Where the byte was never seen there, it pays for an escape and tries the next shorter context,
leaving out the bytes that the longer one has ruled out. Each distinct byte of a context yields a part
of its count to the escape. Texts are lower-cased (A-Z) and their words parted by single blanks.

The trie is a table with a row per context, which grows with the corpus. Frequent strings and words
are looked up in tables of bounded size that every task holds; the other occurrences are joined with
the whole trie and all word counts. Scores are thus the same whatever those bounds are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from multimodel.llm.texts import (IS_BLANK, LOWER_WORD_CODES, Texts, hash_runs, map_texts, text_slices,
                                  word_starts)
from multimodel.session import new_location
from multimodel.sources.sinks import write_table
from multimodel.sources.tables import table_path

#: Bytes of context at most, up to 7.
ORDER = 5
#: Strings and words that every task looks up by itself, without a join.
MOST_STRINGS = 1_000_000
MOST_WORDS = 500_000

#: The part of a count that each distinct byte of a context yields to the escape.
YIELD = 0.4

_END = 10
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def strings(texts: Texts, order: int) -> tuple[np.ndarray, np.ndarray]:
    """For every byte to predict, the byte and ``order`` bytes before it as one number, and text bounds.

    Each text is its words, parted by blanks, and an end mark. Before a text there are only end marks.
    """
    data = _LOWER[texts.data]
    blank = IS_BLANK[data]
    kept = ~blank
    after_word = blank[1:] & ~blank[:-1]
    kept[1:] |= after_word
    heads = texts.bounds[:-1][np.diff(texts.bounds) > 0]
    kept[heads] = ~blank[heads]
    data = np.where(blank, np.uint8(32), data)[kept]
    ends = np.append(0, np.cumsum(kept))[texts.bounds]
    closed = ends[1:][(np.diff(ends) > 0)]
    closing = closed[data[closed - 1] == 32] - 1  # a blank after the last word
    data = np.delete(data, closing)
    ends = ends - np.searchsorted(closing, ends)
    marks = np.full(len(ends), order + 1)
    marks[0], marks[-1] = order, 1
    data = np.insert(data, np.repeat(ends, marks), _END)
    bounds = ends[:-1] + np.arange(len(texts)) * (order + 1) + order
    numbers, width = data.astype(np.uint64), 1
    while width <= order:
        step = min(width, order + 1 - width)
        numbers[step:] |= (numbers[:-step] & np.uint64(2**(8 * width) - 1)) << np.uint64(8 * step)
        width += step
    predicted = np.ones(len(data), bool)
    predicted[(bounds[:, None] - np.arange(1, order + 1)).ravel()] = False
    return numbers[predicted], np.append(0, np.cumsum(np.diff(ends) + 1))


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = np.sort(values)
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])
    return values[first], np.diff(np.append(first, len(values)))


def count(df: DataFrame, text: str = "text", order: int = ORDER) -> tuple[DataFrame, DataFrame]:
    """How often each string of ``order + 1`` bytes and each word occurs in ``df``.

    Returns stored tables of ``value`` and ``n``; words are given by their hashes.
    """
    def merged(parts: list, words: bool) -> Iterator[pa.RecordBatch]:
        values, n = (np.concatenate(x) for x in zip(*parts))
        parts.clear()
        rows = np.argsort(values)
        values, n = values[rows], n[rows]
        first = np.flatnonzero(np.append(True, values[1:] != values[:-1])[:len(values)])
        if len(first):
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(first), words)), pa.array(values[first].view(np.int64)),
                pa.array(np.add.reduceat(n, first))], ["words", "value", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: tuple[list, list] = ([], [])
        for batch in batches:
            for part in text_slices(batch.column(0), 2 << 20):
                found[0].append(_runs(strings(part, order)[0]))
                found[1].append(_runs(hash_runs(part.data, word_starts(part)[0], LOWER_WORD_CODES)))
                for words, parts in enumerate(found):
                    if sum(len(x[0]) for x in parts) > 2_000_000:  # keeps the task's memory small
                        yield from merged(parts, bool(words))
        for words, parts in enumerate(found):
            if parts:
                yield from merged(parts, bool(words))

    spark = df.sparkSession
    counts = write_table(df.select(F.col(text).cast("string")).mapInArrow(run, "words boolean, value long, n long")
                         .groupBy("words", "value").agg(F.sum("n").alias("n")),
                         new_location(spark, "language-model-counts"))
    return tuple(counts.where(F.col("words") == kind).select("value", "n") for kind in (False, True))


def _least_count(counts: DataFrame, most: int) -> int:
    """The smallest count from which on at most ``most`` rows of ``counts`` remain."""
    steps = (counts.groupBy(F.floor(F.log2("n") * 16).alias("step"))
             .agg(F.count("*").alias("rows"), F.min("n").alias("n")).orderBy(F.desc("step")).collect())
    total, least = 0, max([1, *(r["n"] + 1 for r in steps[:1])])
    for step in steps:  # some hundred rows, whatever the size of the corpus
        total += step["rows"]
        if total > most:
            return least
        least = step["n"]
    return 1


class Table:
    """Finds the places of 64-bit keys by open addressing, for whole arrays at once."""

    def __init__(self, keys: np.ndarray):
        self.shift = np.uint64(64 - max(4, int(len(keys) * 2).bit_length()))
        self.slots = np.full((1 << int(np.uint64(64) - self.shift)) + 1, -1, np.int32)
        self.keys = keys
        left, slot = np.arange(len(keys)), self._slot(keys)
        while len(left):
            free = self.slots[slot] < 0
            self.slots[slot[free]] = left[free]  # of several that want a slot, the last gets it
            lost = self.slots[slot] != left
            left, slot = left[lost], (slot[lost] + 1) % len(self.slots)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1, np.int32)
        slot = self._slot(keys)
        found = self.slots[slot]
        left = np.flatnonzero((found >= 0) & (self.keys[found] != keys))
        while len(left):
            slot[left] = (slot[left] + 1) % len(self.slots)
            found[left] = self.slots[slot[left]]
            left = left[(found[left] >= 0) & (self.keys[found[left]] != keys[left])]
        return found


class Known(NamedTuple):
    """Decimal logarithms of frequent strings or words."""

    keys: Table
    logs: np.ndarray  # the last one, of keys that aren't there, is 0

    @classmethod
    def of(cls, rows: DataFrame) -> Known:
        """From the columns ``value`` and ``log`` of a bounded number of rows."""
        found = rows.select("value", "log").toArrow()
        return cls(Table(found.column("value").to_numpy().view(np.uint64)), np.append(found.column("log").to_numpy(), 0.0))

    def sums(self, keys: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
        """The sum of each text's logarithms, and its keys that aren't known."""
        at = self.keys.find(keys)
        rest = np.searchsorted(np.flatnonzero(at < 0), bounds)
        return (np.diff(np.append(0, np.cumsum(self.logs[at]))[bounds]),
                pa.ListArray.from_arrays(pa.array(rest.astype(np.int32)), pa.array(keys[at < 0].view(np.int64))))


class Model(NamedTuple):
    order: int
    trie: DataFrame  # stored: depth, context, followers (count by byte) and their total
    frequent: Known


def train(counts: DataFrame, order: int = ORDER, most: int = MOST_STRINGS) -> Model:
    """The trie from counts of its longest strings; tasks will look up ``most`` of them by themselves."""
    trie, strings_ = None, counts.select("value", "n")
    for depth in range(order, -1, -1):
        if depth < order:
            mask = F.lit(2**(8 * (depth + 1)) - 1).cast("long")
            strings_ = strings_.groupBy(F.col("value").bitwiseAND(mask).alias("value")).agg(F.sum("n").alias("n"))
        # A context is followed by at most 256 different bytes.
        byte = F.col("value").bitwiseAND(F.lit(255)).cast("int")
        level = strings_.groupBy(F.shiftrightunsigned("value", 8).alias("context")).agg(
            F.map_from_entries(F.collect_list(F.struct(byte, "n"))).alias("followers"), F.sum("n").alias("total"))
        level = level.select(F.lit(depth).alias("depth"), "*")
        trie = trie.union(level) if trie else level
    trie = write_table(trie, new_location(counts.sparkSession, "language-model-trie"))
    frequent = (trie.where(F.col("depth") == order).select("context", "total", F.explode("followers").alias("byte", "n"))
                .where(F.col("n") >= _least_count(counts, most))  # at most ``most`` rows
                .select(F.shiftleft("context", 8).bitwiseOR(F.col("byte")).alias("value"),
                        F.log10((F.col("n") - YIELD) / F.col("total")).alias("log")))
    return Model(order, trie, Known.of(frequent))


def log_probabilities(model: Model, asked: DataFrame) -> DataFrame:
    """Add ``log``, the decimal log probability of the last byte of each string given those before it.

    ``asked`` has just the column ``value``, a string of ``order + 1`` bytes as a number.
    """
    byte = F.col("value").bitwiseAND(F.lit(255)).cast("int")
    found = asked.select("value", F.lit(0.0).alias("log"), F.lit(False).alias("done"),
                         F.array().cast("array<int>").alias("ruled_out"))
    for depth in range(model.order, -1, -1):
        nodes = model.trie.where(F.col("depth") == depth).drop("depth")
        if depth < 2:
            nodes = F.broadcast(nodes)  # at most 256 contexts
        context = F.shiftrightunsigned("value", 8).bitwiseAND(F.lit(2**(8 * depth) - 1).cast("long"))
        left = F.col("total") - F.aggregate("ruled_out", F.lit(0).cast("long"), lambda total, b: total + F.coalesce(
            F.col("followers")[b], F.lit(0)))
        escape = YIELD * (F.size("followers") - F.size("ruled_out"))
        found = (found.withColumn("own", context).join(nodes, F.col("own") == F.col("context"), "left")
                 .select("value", "log", "done", "ruled_out", "followers", F.col("followers")[byte].alias("n"),
                         left.alias("left"), escape.alias("escape"))
                 .select("value",
                         (F.col("log") + F.when(F.col("done") | F.col("followers").isNull(), 0.0)
                          .when(F.col("n").isNotNull(), F.log10((F.col("n") - YIELD) / F.col("left")))
                          .when(F.col("escape") > 0, F.log10(F.col("escape") / F.col("left"))).otherwise(0.0)).alias("log"),
                         (F.col("done") | F.col("n").isNotNull()).alias("done"),
                         F.coalesce(F.map_keys("followers"), "ruled_out").alias("ruled_out")))
        if depth == model.order:  # strings that the training texts hold need no shorter contexts
            found = found.checkpoint()
            known, found = found.where("done").select("value", "log"), found.where("not done")
    # A byte that occurs nowhere shares the last escape with all others of its kind.
    never = F.log10(F.greatest(F.lit(1), 256 - F.size("ruled_out")))
    return known.union(found.select("value", F.when(F.col("done"), F.col("log")).otherwise(F.col("log") - never)))


def _rest(scored: DataFrame, column: str) -> DataFrame:
    """How often each row of ``scored`` holds each of the keys that its task could not look up."""
    return scored.select("row", F.explode(column).alias("value")).groupBy("row", "value").agg(F.count("*").alias("times"))


def _rest_of_scores(scored: DataFrame, model: Model) -> DataFrame:
    """Per ``row`` the sum ``more`` of the log probabilities of its ``rare_strings``."""
    rest = _rest(scored, "rare_strings").checkpoint()
    return (rest.join(log_probabilities(model, rest.select("value").distinct()), "value")
            .groupBy("row").agg(F.sum(F.col("times") * F.col("log")).alias("more")))


def score(df: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Replace the column ``text`` by ``score``, the decimal log probability of the whole text.

    A null text is an empty one: just its end. A column ``score`` of ``df`` is replaced.
    """
    shared, order = df.sparkSession.sparkContext.broadcast(model.frequent), model.order
    kept = [c for c in df.columns if c.lower() not in (text.lower(), "score")]
    others = F.struct(F.lit(0).alias("none"), *(F.col(f"`{c}`").alias(f"kept{i}") for i, c in enumerate(kept)))
    scored = write_table(
        map_texts(df.select(others.alias("others"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("row")),
                  lambda part: shared.value.sums(*strings(part, order)), "score double, rare_strings array<long>"),
        new_location(df.sparkSession, "language-model-scores"))
    return (scored.join(_rest_of_scores(scored, model), "row", "left")
            .select(*(F.col(f"others.kept{i}").alias(c) for i, c in enumerate(kept)),
                    (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score")))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model and baseline scores of all documents, learned from six sevenths of them.

    A null text is an empty one: just its end. The baseline gives a word of count ``c`` the
    probability ``(c + 1) / (N + V + 1)``, with ``N`` tokens, ``V`` of them different; the end of a
    text is a token.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    documents = (spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
                 .withColumn("held_out", held_out))
    training = documents.where("not held_out")
    longest, words = count(training)
    texts = training.count()
    total = words.agg(F.count("*").alias("kinds"), F.sum("n").alias("n")).first()
    tokens, kinds = (total["n"] or 0) + texts, total["kinds"] + (texts > 0)
    words = words.withColumn("log", F.log10(F.col("n") + 1))
    least = _least_count(words, MOST_WORDS)
    share = np.log10(tokens + kinds + 1)
    model = train(longest)
    shared = spark.sparkContext.broadcast((model.frequent, Known.of(words.where(F.col("n") >= least))))
    order = model.order

    def scores(part: Texts) -> list:
        frequent, known = shared.value
        starts, bounds = word_starts(part)
        summed, rare_words = known.sums(hash_runs(part.data, starts, LOWER_WORD_CODES), bounds)
        n = np.diff(bounds) + 1
        return [n, n - rare_words.value_lengths().to_numpy() - (texts == 0), summed + np.log10(texts + 1) - n * share,
                rare_words, *frequent.sums(*strings(part, order))]

    scored = write_table(
        map_texts(documents.withColumn("row", F.monotonically_increasing_id()), scores,
                  "n_tokens long, n_known long, base_score double, rare_words array<long>, "
                  "score double, rare_strings array<long>"),
        new_location(spark, "language-model-scores"))
    rare = (_rest(scored, "rare_words").join(words.where(F.col("n") < least), "value").groupBy("row")
            .agg(F.sum("times").alias("known"), F.sum(F.col("times") * F.col("log")).alias("weight")))
    return scored.join(rare, "row", "left").join(_rest_of_scores(scored, model), "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("weight", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"))
