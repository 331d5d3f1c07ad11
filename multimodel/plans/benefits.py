"""Word jobs over app key-benefit descriptions: tokens, word counts and word statistics.

Tokens are maximal runs of non-white-space characters (Unicode white space, case and punctuation
kept), as Python's ``str.split()`` gives them. NULL descriptions have no tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from multimodel.operators.words import (approx_distinct_words, occurrence_lists, token_arrays,
                                        token_rows, top_words, word_counts)
from multimodel.session import new_location
from multimodel.sources.tables import read_table

# Python's str.split() white space, spelled out for DuckDB's regular expressions (whose \s is
# ASCII only): tab to carriage return, U+001C to U+001F, space, U+0085, no-break space, U+1680,
# U+2000 to U+200A, line and paragraph separators, U+202F, U+205F and U+3000.
_TOKEN_SQL = (r"regexp_extract_all(description, '[^\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}"
              r"\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')")


def _benefits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "key_benefits")


def benefit_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(app_id, tokens)``: each non-NULL description split into its words, in order."""
    return token_arrays(_benefits(spark, data_dir), "description", ["app_id"])


BENEFIT_TOKENS_SQL = f"""
SELECT app_id, {_TOKEN_SQL} AS tokens FROM key_benefits WHERE description IS NOT NULL
"""


def benefit_token_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``(word, 1)`` row per word occurrence."""
    return token_rows(_benefits(spark, data_dir), "description")


BENEFIT_TOKEN_ROWS_SQL = f"""
SELECT word, CAST(1 AS BIGINT) AS n FROM (SELECT unnest({_TOKEN_SQL}) AS word FROM key_benefits)
"""


def word_occurrence_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word, ones)``: one 1 per occurrence of the word, the grouped form of the word count."""
    return occurrence_lists(_benefits(spark, data_dir), "description")


WORD_OCCURRENCE_LISTS_SQL = f"""
SELECT word, list(CAST(1 AS BIGINT)) AS ones
FROM (SELECT unnest({_TOKEN_SQL}) AS word FROM key_benefits) GROUP BY word
"""


def benefit_word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``(word, count)`` over all descriptions; also written as ``word<TAB>count`` text lines."""
    counts = word_counts(_benefits(spark, data_dir), "description")
    out = out_dir.rstrip("/") if out_dir else new_location(spark, "word_count")
    counts.write.parquet(f"{out}/word_count")
    stored = spark.read.parquet(f"{out}/word_count")
    stored.select(F.concat_ws("\t", "word", F.col("count").cast("string"))).write \
        .text(f"{out}/word_count_text")
    return stored


BENEFIT_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest({_TOKEN_SQL}) AS word FROM key_benefits)
GROUP BY word
"""


def benefit_distinct_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row ``words_estimate``: distinct words, estimated within 2% by HyperLogLog++."""
    return approx_distinct_words(_benefits(spark, data_dir), "description", 0.02)


def benefit_frequent_words_approx(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words with their counts (ties to the smaller word)."""
    return top_words(_benefits(spark, data_dir), "description", k)


BENEFIT_FREQUENT_WORDS_APPROX_SQL = f"""
SELECT word, CAST(count(*) AS DOUBLE) AS count_estimate
FROM (SELECT unnest({_TOKEN_SQL}) AS word FROM key_benefits)
GROUP BY word ORDER BY count(*) DESC, word LIMIT 100
"""
