"""Quality rules as weak supervision: rules vote or abstain, and a learned model weighs the votes.

Requiring that a document passes every rule makes the strictest rule decide. Here each rule votes
for good or for bad, or abstains where its measure says little. Expectation-maximisation over all
documents estimates how often each rule is right, without labels, and a document is kept when the
posterior probability that it is good reaches a threshold.

The model sees only how often each combination of votes occurs, at most three to the power of the number of rules,
so that the driver's share of the work does not grow with the corpus.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from multimodel.llm.texts import (IS_BLANK, WORD_CODES, Texts, byte_codes, hash_runs, map_texts, per_text,
                                  windows, word_starts)
from multimodel.sources.tables import table_path

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

_LINE_CODES = byte_codes(zero=b"\n")
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
#: First and last characters of scripts that put no blanks between words.
_UNSPACED = [(0x0E00, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)]
_LETTER, _UPPER, _ALONE = 1, 2, 3
_IS_SHOUT = np.isin(np.arange(256), list(b"!?"))

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_lines long, n_letters long, n_upper long, n_shouts long, n_units long")


@functools.cache
def _letter_kinds() -> np.ndarray:
    """Per character whether it is a letter (or a mark on one), a capital, or one of an unspaced script."""
    groups = [unicodedata.category(chr(i)) for i in range(sys.maxunicode + 1)]
    kinds = np.array([_UPPER if g in ("Lu", "Lt") else _LETTER if g[0] in "LM" else 0 for g in groups], np.uint8)
    for first, last in _UNSPACED:
        kinds[first:last + 1][kinds[first:last + 1] > 0] = _ALONE
    return kinds


def _letters(data: np.ndarray) -> np.ndarray:
    """The kind of the character that starts at each byte, 0 elsewhere."""
    kinds = _letter_kinds()
    found = np.where(data < 128, kinds[data], 0)
    at = np.flatnonzero(data >= 0xC0)
    parts = [np.take(data, at + k, mode="clip").astype(np.int64) & 0x3F for k in range(4)]
    two = (parts[0] & 0x1F) << 6 | parts[1]
    three = (parts[0] & 0x0F) << 12 | parts[1] << 6 | parts[2]
    four = (parts[0] & 0x07) << 18 | parts[1] << 12 | parts[2] << 6 | parts[3]
    found[at] = kinds[np.minimum(np.select([data[at] < 0xE0, data[at] < 0xF0], [two, three], four), sys.maxunicode)]
    return found


def measure(texts: Texts) -> list[np.ndarray]:
    """The columns of ``MEASURES`` for some whole texts.

    ``n_units`` counts words, and each letter of scripts that put no blanks between words.
    """
    data, bounds = texts.data, texts.bounds
    starts, words = word_starts(texts)
    n_lines, n_dup_lines = _lines(texts, starts)
    letters = _letters(data)
    return [np.diff(words), per_text(~IS_BLANK[data] & _STARTS_CHARACTER[data], bounds),
            per_text(_IS_SYMBOL[data], bounds), n_dup_lines,
            _repeated_words(hash_runs(data, starts, WORD_CODES), words), n_lines,
            per_text(letters > 0, bounds), per_text(letters == _UPPER, bounds),
            per_text(_IS_SHOUT[data], bounds), np.diff(words) + per_text(letters == _ALONE, bounds)]


def _lines(texts: Texts, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word per text, and those of them that equal an earlier line of the text."""
    breaks = np.flatnonzero(texts.data == 10) + 1
    heads = texts.bounds[:-1][np.diff(texts.bounds) > 0]
    starts = np.union1d(heads, breaks[breaks < len(texts.data)])
    filled = np.diff(np.searchsorted(words, np.append(starts, len(texts.data)))) > 0
    text_of = np.searchsorted(texts.bounds, starts, side="right")[filled] - 1
    hashes = hash_runs(texts.data, starts, _LINE_CODES)[filled]
    order = np.lexsort((hashes, text_of))
    same = (hashes[order][1:] == hashes[order][:-1]) & (text_of[order][1:] == text_of[order][:-1])
    return (np.bincount(text_of, minlength=len(texts)),
            np.bincount(text_of[order][1:][same], minlength=len(texts)))


def _repeated_words(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Words per text that lie in a window of words found at least twice in the text."""
    found, at = windows(hashes, bounds, REPEAT_WINDOW)
    text_of = np.searchsorted(bounds, at, side="right").astype(np.uint64)
    keys = found + text_of * np.uint64(0xD6E8FEB86659FD93)
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    covered = np.zeros(len(hashes) + REPEAT_WINDOW, bool)
    if len(twice):
        place = np.searchsorted(twice, keys)
        repeated = at[twice[np.minimum(place, len(twice) - 1)] == keys]
        for k in range(REPEAT_WINDOW):
            covered[repeated + k] = True
    return per_text(covered[:len(hashes)], bounds)


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def rules() -> dict[str, tuple[Column, float, float]]:
    """Per rule a measure, the value up to which it votes good, and that from which it votes bad."""
    return {
        "symbols": (_share("n_symbols", "n_units"), 0.05, 0.25),
        "word_length": (F.abs(_share("word_chars", "n_units") - 6.5), 3.5, 6.5),
        "repeated_lines": (_share("n_dup_lines", "n_lines"), 0.05, 0.5),
        "repeated_words": (_share("n_repeat_words", "n_words"), 0.05, 0.3),
        "capitals": (_share("n_upper", "n_letters"), 0.15, 0.5),
        "shouting": (_share("n_shouts", "n_units"), 0.05, 0.25),
        "letters": (1 - _share("n_letters", "word_chars"), 0.3, 0.7),
    }


def votes(measured: DataFrame) -> DataFrame:
    """Add ``votes``: per rule 1 (good), -1 (bad) or 0 (abstains), in the order of ``rules()``."""
    return measured.withColumn("votes", F.array(*(
        F.when(value <= good, 1).when(value >= bad, -1).otherwise(0).cast("tinyint")
        for value, good, bad in rules().values())))


def fit(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100, strength: float = 20.0) -> np.ndarray:
    """The posterior probability of good for each pattern of votes, by expectation-maximisation.

    Texts are good, or bad in one of several ways, one for each rule. For each of these classes every
    rule has an accuracy: how often it is right, when it votes. Different faults thus don't compete,
    however unequal their shares are. Rules accuse only where good texts are hardly ever found, so
    that their accuracy on good texts is taken to be 99.9% at least, and at least half of all texts
    count as good. No vote then works against its own meaning: texts that no rule accuses are always
    kept. ``strength`` counts as so many votes for the first guess.
    """
    up, down = (patterns > 0).astype(float), (patterns < 0).astype(float)
    own = np.eye(patterns.shape[1])
    on_good, on_bad = np.full(len(own), 0.9995), 0.1 + 0.8 * own
    accused = down.any(axis=1)
    posterior = np.column_stack([np.where(accused, 0.1, 0.95), np.where(
        accused[:, None], 0.9 * down / np.maximum(down.sum(axis=1), 1)[:, None], 0.05 / len(own))])
    for _ in range(rounds if len(counts) else 0):
        weight = counts[:, None] * posterior
        good, bad = weight[:, 0], weight[:, 1:].T
        on_good = np.clip((good @ up + 0.9995 * strength) / (good @ (up + down) + strength), 0.999, 0.9999)
        on_bad = np.clip((bad @ down + (0.1 + 0.8 * own) * strength) / (bad @ (up + down) + strength), 0.05, 0.99)
        share = np.clip(good.sum() / counts.sum(), 0.5, 0.99)
        shares = np.append(share, (1 - share) * (bad.sum(axis=1) + 1e-6) / (bad.sum() + 1e-6 * len(own)))
        odds = np.log(shares) + np.column_stack([up @ np.log(on_good) + down @ np.log(1 - on_good),
                                                 up @ np.log(1 - on_bad.T) + down @ np.log(on_bad.T)])
        posterior = np.exp(odds - odds.max(axis=1, keepdims=True))
        posterior /= posterior.sum(axis=1, keepdims=True)
    return posterior[:, 0]


def judge(measured: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add ``votes``, ``quality`` (posterior probability of good) and ``accepted`` to measured texts.

    Columns of these names are replaced.
    """
    voted = votes(measured.drop("quality"))
    seen = voted.groupBy("votes").count().collect()  # at most three votes per rule
    patterns = np.array([r["votes"] for r in seen], float).reshape(len(seen), len(rules()))
    posterior = fit(patterns, np.array([r["count"] for r in seen], float))
    table = voted.sparkSession.createDataFrame(
        [(r["votes"], float(p)) for r, p in zip(seen, posterior)], "votes array<tinyint>, quality double")
    return (voted.join(F.broadcast(table), "votes", "left")
            .withColumn("accepted", F.col("quality") >= threshold))


def document_quality_rules(spark: SparkSession, data_dir: str, min_words: int = 20) -> DataFrame:
    """Measures and verdict for every document.

    A null text has no words. ``base_failed`` marks texts under ``min_words`` words or with over
    30% of their words in repeated windows; they are not kept, whatever the rules say.
    """
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    measured = map_texts(documents, measure, MEASURES).checkpoint()
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judge(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("accepted")).alias("kept"), "quality")
