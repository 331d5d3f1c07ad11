"""Word counts and word statistics over a text column.

Counting sums per word with map-side partial sums, so only one row per distinct word and
partition crosses the shuffle. Approximate distinct counts use HyperLogLog sketches merged
without a shuffle of the words themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from multimodel.functions.text import tokens
from multimodel.operators.sketches import approx_distinct


def token_arrays(df: DataFrame, text_col: str, keep: list[str] | tuple[str, ...] = (),
                 out_col: str = "tokens") -> DataFrame:
    """One array of tokens per row with non-NULL text, in order."""
    return df.where(F.col(text_col).isNotNull()).select(*keep, tokens(text_col).alias(out_col))


def token_rows(df: DataFrame, text_col: str) -> DataFrame:
    """One ``(word, 1)`` row per token occurrence."""
    return df.select(F.explode(tokens(text_col)).alias("word")) \
        .select("word", F.lit(1).cast("bigint").alias("n"))


def word_counts(df: DataFrame, text_col: str, count_col: str = "count") -> DataFrame:
    """``(word, count)`` over all non-NULL texts; the counts sum to the number of tokens."""
    return token_rows(df, text_col).groupBy("word").agg(F.sum("n").alias(count_col))


def occurrence_lists(df: DataFrame, text_col: str) -> DataFrame:
    """``(word, ones)``: an array with one 1 per occurrence, the shape of a grouped word count.

    Built from the count rather than by gathering the occurrences, so no group is collected into
    one task; the array itself still has one element per occurrence.
    """
    return word_counts(df, text_col, "_n") \
        .select("word", F.array_repeat(F.lit(1).cast("bigint"), F.col("_n").cast("int"))
                .alias("ones"))


def approx_distinct_words(df: DataFrame, text_col: str, max_relative_error: float = 0.02) -> DataFrame:
    """One row ``words_estimate``: sketch estimate of the number of distinct tokens."""
    return token_rows(df, text_col).agg(
        approx_distinct("word", max_relative_error).alias("words_estimate"))


def top_words(df: DataFrame, text_col: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words with their counts (ties to the smaller word).

    Counts are exact, so every estimate error bound holds trivially; the cost is the same single
    shuffle of per-partition partial counts as the word count.
    """
    counts = word_counts(df, text_col, "count_estimate")
    return counts.orderBy(F.desc("count_estimate"), "word").limit(k) \
        .select("word", F.col("count_estimate").cast("double").alias("count_estimate"))

