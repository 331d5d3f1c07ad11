"""Text columns as NumPy arrays: the words, word windows and 64-bit hashes of many texts at once.

Arrow keeps a text column as one run of UTF-8 bytes with offsets. The helpers below work on those
bytes directly, so that counting and hashing words costs a few nanoseconds per byte and no Python
object per word. Hashes are the same in every process, and two different words, lines or windows
share a 64-bit hash with a chance of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Words are runs of anything but these bytes: blank and the five controls from tab to return.
BLANKS = b" \t\n\x0b\x0c\r"
#: The same as a regular expression of Spark SQL.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(int(_STEP), -1, 2**64))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit sways every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def byte_codes(lower: bool = False, zero: bytes = b"") -> np.ndarray:
    """A random-looking 64-bit code per byte; ``lower`` gives A-Z the codes of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
    if lower:
        codes[65:91] = codes[97:123]
    codes[list(zero)] = 0
    return codes


WORD_CODES = byte_codes(zero=BLANKS)
LOWER_WORD_CODES = byte_codes(lower=True, zero=BLANKS)
IS_BLANK = np.isin(np.arange(256), list(BLANKS))


class _Powers:
    """Powers of an odd number and of its inverse, grown to the longest slice seen."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            for name, factor in (("up", _STEP), ("down", _STEP_INVERSE)):
                steps = np.full(max(n, 1 << 20), factor)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up[:n], cls.down


class Texts(NamedTuple):
    """Some whole texts of a column: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray
    first: int

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_slices(column: pa.Array, slice_bytes: int = 1 << 18) -> Iterator[Texts]:
    """Cut a text column into runs of whole texts of about ``slice_bytes``; null reads as empty."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Texts(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row], row)
        row = end


def hash_runs(data: np.ndarray, starts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each start to the next; bytes of code 0 at a run's end don't count."""
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = _Powers.upto(len(data))
    return mix(np.add.reduceat(codes[data] * up, starts) * down[starts])


def word_starts(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Where words start, and which of them belong to each text (``bounds`` into the words)."""
    inside = ~IS_BLANK[texts.data]
    fresh = inside.copy()
    fresh[1:] &= ~inside[:-1]
    heads = texts.bounds[:-1][np.diff(texts.bounds) > 0]
    fresh[heads] = inside[heads]
    starts = np.flatnonzero(fresh)
    return starts, np.searchsorted(starts, texts.bounds)


def windows(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``size`` words within one text, and the words at which they start."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    whole = np.ones(count, bool)
    crossing = (bounds[1:, None] - np.arange(1, size)).ravel()
    whole[crossing[(crossing >= 0) & (crossing < count)]] = False
    at = np.flatnonzero(whole)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * _STEP + words[k:k + count]
    return mix(total[at]), at


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between each two bounds."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))


def map_texts(df: DataFrame, compute: Callable[[Texts], Iterable], schema: str, text: str = "text",
              slice_bytes: int = 1 << 18) -> DataFrame:
    """Replace the column ``text`` by the columns that ``compute`` returns for each run of texts.

    ``compute`` gets whole texts and returns one array per column of ``schema``, with an element
    per text. The other columns of ``df`` pass through and come first, but for those that bear one
    of the new names.
    """
    fields = df.sparkSession.createDataFrame([], schema).schema
    replaced = {text.lower(), *(name.lower() for name in fields.names)}
    kept = [c for c in df.columns if c.lower() not in replaced]
    names = [*kept, *fields.names]
    df = df.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{text}`").cast("string"))
    out = StructType([*df.schema[:len(kept)], *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(len(kept)), slice_bytes):
                rows = batch.slice(part.first, len(part))
                made = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(part)]
                yield pa.RecordBatch.from_arrays([*rows.columns[:len(kept)], *made], names)

    return df.mapInArrow(run, out)
