"""Exact removal of passages that occur earlier in the corpus, by sorting sampled suffixes.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts earlier: in a document with
a smaller id, or before it in the same document. A suffix array would put equal strings side by
side, but its sorted suffixes take many times the space of the text. Here only some suffixes are
sorted, and the others follow from them:

1. Every window of ``LENGTH`` bytes names an anchor, the place in it whose next ``ANCHOR`` bytes have
   the smallest hash. Equal windows name equal anchors at the same distance. Neighbouring windows
   mostly share one, so that only one suffix in about thirty is an anchor.
2. A tuple per anchor goes through Spark's external sort: a hash of the anchor's bytes, a hash of the
   stretch that all its windows cover, and the place. Equal stretches then stand side by side in the
   order of their places, and all but the first repeat it as a whole.
3. Where anchors are equal and stretches are not, a repeated passage may begin or end inside. The
   windows of these stretches go through the same sort again, one tuple each.

Every task first settles the repeats among its own documents, a portion at a time. A passage that a
third of all documents hold thus reaches the sort once per portion, not once per document. The same
goes for an anchor that stands in many different stretches, such as a line that many texts share: two
of its tuples say so, and the others are dealt out by their stretch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from multimodel.llm.joins import join_texts
from multimodel.llm.texts import Texts, _Powers, byte_codes, mix, text_slices
from multimodel.session import new_location
from multimodel.sources.sinks import write_table
from multimodel.sources.tables import table_path

LENGTH = 100
ANCHOR = 40

_CODES = byte_codes()
#: A tuple: two hashes, the document, the first window and their number; it is below zero for known repeats.
_TUPLE = "anchor long, stretch long, doc_id long, start int, n int"
#: Tuples that a task settles at once.
PORTION = 200_000
#: Added to the number of windows where the anchor is known to have other stretches.
_SHARED = 1 << 20
#: A name that no column of a user's table is likely to bear.
_FOUND = "__repeated_spans"
_PLACE = "doc_id long, start int, n int, repeated boolean"


class _Sums:
    """Hashes of any strings within a slice of texts."""

    def __init__(self, texts: Texts):
        up, self.down = _Powers.upto(len(texts.data) + 1)
        self.sums = np.zeros(len(texts.data) + 1, np.uint64)
        np.cumsum(_CODES[texts.data] * up[:-1], out=self.sums[1:])

    def hash(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.down[start]


def stretches(texts: Texts, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, stretch hash, first window and number of windows for every anchor."""
    size = len(texts.data)
    if size < length:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 2
    sums = _Sums(texts)
    hashes = mix(sums.hash(slice(0, size - anchor + 1), slice(anchor, size + 1)))
    # The least hash of each window and its place; of equal hashes the first counts.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    reach, places = 1, length - anchor + 1
    while reach < places:
        step = min(reach, places - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # Windows must not leave their text.
    whole = np.diff(texts.bounds) >= length
    step = np.zeros(size + 2, np.int64)
    step[texts.bounds[:-1][whole]] += 1
    step[texts.bounds[1:][whole] - length + 1] -= 1
    inside = np.cumsum(step)[:len(at)] > 0
    change = at[1:] != at[:-1]
    first = np.flatnonzero(inside & np.append(True, change | ~inside[:-1]))
    last = np.flatnonzero(inside & np.append(change | ~inside[1:], True))
    place = at[first]
    shape = ((last - first) * length + place - first).astype(np.uint64)
    return hashes[place], mix(sums.hash(first, last + length) + mix(shape)), first, last - first + 1


def _tuples(anchor: np.ndarray, stretch: np.ndarray, doc: np.ndarray, start: np.ndarray,
            n: np.ndarray) -> pa.RecordBatch:
    """Tuples for the sort. Repeats of other tuples of the batch are marked as known and spread out."""
    both = anchor ^ mix(stretch)
    ordered = np.sort(both)
    often = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(often):
        rows = np.flatnonzero(often[np.minimum(np.searchsorted(often, both), len(often) - 1)] == both)
        rows = rows[np.lexsort((start[rows], doc[rows], both[rows]))]
        head = np.flatnonzero(np.append(True, both[rows][1:] != both[rows][:-1]))
        head = rows[np.repeat(head, np.diff(np.append(head, len(rows))))]
        later = rows[(doc[rows] != doc[head]) | (start[rows] != start[head])]
        n, anchor = n.copy(), anchor.copy()
        n[later] *= -1
        anchor[later] = mix(doc[later].astype(np.uint64) * np.uint64(1 << 32) + start[later].astype(np.uint64))
    order = np.lexsort((stretch, anchor))
    other = np.append(True, anchor[order][1:] != anchor[order][:-1])
    place = np.cumsum(other | np.append(True, stretch[order][1:] != stretch[order][:-1]))
    third = order[place - place[np.maximum.accumulate(np.where(other, np.arange(len(other)), 0))] > 1]
    if len(third):
        n, anchor = n.copy(), anchor.copy()
        n[third] += _SHARED
        anchor[third] = mix(anchor[third] ^ stretch[third])
    return pa.RecordBatch.from_arrays(
        [pa.array(anchor.view(np.int64)), pa.array(stretch.view(np.int64)), pa.array(doc),
         pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32))],
        ["anchor", "stretch", "doc_id", "start", "n"])


def _in_portions(parts: Iterator[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size >= PORTION:
            yield _tuples(*map(np.concatenate, zip(*held)))
            held, size = [], 0
    if held:
        yield _tuples(*map(np.concatenate, zip(*held)))


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of sorted tuples: the repeats, and first stretches whose anchor has other stretches too."""
    held = None  # the first tuple of the last stretch, and whether its anchor is known to have others
    names = ["doc_id", "start", "n", "repeated"]
    for batch in batches:
        anchor, stretch, doc, start, n = (c.to_numpy() for c in batch.columns)
        known = n < 0
        if known.any():
            yield pa.RecordBatch.from_arrays([pa.array(doc[known]), pa.array(start[known]), pa.array(-n[known]),
                                              pa.array(np.ones(known.sum(), bool))], names)
        rows, shared_before = [x[~known] for x in (anchor, stretch, doc, start, n)], False
        if held:
            rows, shared_before = [np.append(h, x) for h, x in zip(held[0], rows)], held[1]
        anchor, stretch, doc, start, n = rows
        if not len(anchor):
            continue
        head = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (stretch[1:] != stretch[:-1])))
        own = np.repeat(head, np.diff(np.append(head, len(anchor))))
        later = (doc != doc[own]) | (start != start[own])
        same = anchor[head][1:] == anchor[head][:-1]
        shared = np.append(same, False) | np.append(shared_before, same) | (n[head] >= _SHARED)
        held = ([x[head[-1]] for x in rows], bool(shared[-1]))
        n = n % _SHARED
        partly = head[:-1][shared[:-1]]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([x[later], x[partly]])) for x in (doc, start, n)]
            + [pa.array(np.repeat([True, False], [later.sum(), len(partly)]))], names)
    if held and held[1]:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*held[0][2:4], held[0][4] % _SHARED)]
                                         + [pa.array([False])], names)


def _sorted(tuples: DataFrame) -> DataFrame:
    return (tuples.repartition("anchor").sortWithinPartitions("anchor", "stretch", "doc_id", "start")
            .mapInArrow(_settle, _PLACE))


def repeated_spans(df: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH,
                   anchor: int = ANCHOR) -> DataFrame:
    """The spans to remove: ``doc_id`` and ``spans``, an array of ``start`` and ``end`` in bytes.

    Spans neither touch nor overlap. Documents without repeats have no row. Texts are judged as they
    are, not as they would be after removal. ``key`` is an integer column; rows without a key are
    left alone and count for nothing, and equal rows count as one document.
    """
    texts = df.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
            ids = batch.column(0).to_numpy()
            for part in text_slices(batch.column(1)):
                hashes, wider, first, n = stretches(part, length, anchor)
                row = np.searchsorted(part.bounds, first, side="right") - 1
                yield hashes, wider, ids[part.first + row], first - part.bounds[row], n
        for batch in batches:
            yield from _in_portions(parts(batch))

    def every_window(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
            ids, asked = batch.column(0).to_numpy(), batch.column(2)
            for part in text_slices(batch.column(1)):
                own = asked.slice(part.first, len(part))
                row = np.repeat(np.arange(len(part)), own.value_lengths().to_numpy())
                start, n = (own.flatten().field(k).to_numpy().astype(np.int64) for k in (0, 1))
                within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                row, start = np.repeat(row, n), np.repeat(start, n) + within
                at = part.bounds[row] + start
                hashes = mix(_Sums(part).hash(at, at + length))
                yield hashes, np.zeros_like(hashes), ids[part.first + row], start, np.ones_like(start)
        for batch in batches:
            yield from _in_portions(parts(batch))

    spark = df.sparkSession
    places = write_table(_sorted(texts.mapInArrow(anchors, _TUPLE)), new_location(spark, "repeated-stretches"))
    partly = (places.where("not repeated").groupBy("doc_id")
              .agg(F.array_distinct(F.collect_list(F.struct("start", "n"))).alias("asked"))).checkpoint()
    windows = join_texts(texts, partly, "doc_id", values=F.size("asked")).mapInArrow(every_window, _TUPLE)
    repeats = places.where("repeated").union(_sorted(windows)).select("doc_id", "start", "n")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            row = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
            start, n = (lists.flatten().field(k).to_numpy().astype(np.int64) for k in (0, 1))
            order = np.lexsort((start, row))
            row, start, end = row[order], start[order], (start + n - 1 + length)[order]
            # The furthest end so far in each row; rows are kept apart by a distance longer than any text.
            apart = row * (int(end.max(initial=0)) + 1)
            reached = np.maximum.accumulate(end + apart)
            head = np.flatnonzero(np.append(True, (start + apart)[1:] > reached[:-1]))
            tail = np.append(head[1:], len(row)) - 1
            bounds = np.searchsorted(row[head], np.arange(len(batch) + 1)).astype(np.int32)
            spans = pa.StructArray.from_arrays([pa.array(start[head]), pa.array((reached - apart)[tail])],
                                               ["start", "end"])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(bounds), spans)],
                                             ["doc_id", "spans"])

    return (repeats.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("found"))
            .mapInArrow(merge, "doc_id long, spans array<struct<start:long,end:long>>"))


def remaining(text: bytes, spans: list[dict], whole_characters: bool = False) -> bytes:
    """``text`` without the spans; if asked for, characters that a span cuts through stay."""
    kept, at = [], 0
    for span in spans:
        start, end = span["start"], span["end"]
        while whole_characters and start < end and text[start] & 0xC0 == 0x80:
            start += 1
        while whole_characters and start < end < len(text) and text[end] & 0xC0 == 0x80:
            end -= 1
        kept.append(text[at:start])
        at = end
    return b"".join([*kept, text[at:]])


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``df`` with the repeated passages cut out of its texts; texts that held nothing else go.

    Characters stay whole, so up to three bytes of a repeated one may remain. Other columns stay.
    """
    spans = repeated_spans(df, key, text, **options).select(F.col("doc_id").alias(key), F.col("spans").alias(_FOUND))
    spans = spans.checkpoint()
    names, at = df.columns, df.columns.index(text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = batch.column(at).to_pylist(), batch.column(len(names)).to_pylist()
            left = [t if not s else remaining(t.encode(), s, True).decode() for t, s in zip(texts, found)]
            columns = batch.columns[:len(names)]
            columns[at] = pa.array(left, batch.column(at).type)
            yield pa.RecordBatch.from_arrays(columns, names).filter(
                pa.array([bool(t) or not s for t, s in zip(left, found)], pa.bool_()))

    joined = join_texts(df, spans, key, "left", F.size(_FOUND) * 2)
    return joined.select(*(F.col(f"`{c}`") for c in names), _FOUND).mapInArrow(cut, df.schema)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the removal of repeated passages leaves of every document, as sizes and a SHA-256."""
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    spans = repeated_spans(documents).checkpoint()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column(1), batch.column(2).to_pylist()):
                raw = text.as_buffer().to_pybytes() if text.is_valid else b""
                left = remaining(raw, found or [])
                rows.append((len(raw), len(raw) - len(left), len(found or []), hashlib.sha256(left).hexdigest()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))] if rows else
                                             [batch.column(0)] * 4 + [batch.column(1)],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return (join_texts(documents, spans, "doc_id", "left", F.size("spans") * 2)
            .mapInArrow(digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"))
