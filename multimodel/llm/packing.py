"""Packing tokenised documents into sequences of fixed length by best fit.

Documents become token ids with an end mark, documents longer than a sequence are cut into pieces,
and pieces are placed from the longest down, each into the open sequence that it fills best. A
segment tree over remaining capacities finds that sequence in a logarithmic number of steps.

Pieces are dealt by hash into groups of some thousand, each packed by one task; a group leaves at
most about one sequence partly filled. A group is small at any size of the corpus.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from multimodel.llm.texts import IS_BLANK, Texts, text_slices
from multimodel.session import new_location
from multimodel.sources.sinks import write_table
from multimodel.sources.tables import table_path

CAPACITY = 4096
END_ID = 1
#: Pieces that one task packs together, on average.
GROUP_PIECES = 8192
#: A name that no column of a user's table is likely to bear.
_GROUP = "__packing_group"

# Kinds of bytes: letter, digit, sign. The tokenizer never joins two of them; other bytes are left to it.
_KIND = np.zeros(256, np.uint8)
_KIND[[*range(33, 39), *range(40, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 3
_KIND[[*range(65, 91), *range(97, 123)]] = 1
_KIND[48:58] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words seen.

    For tokenizers that lower-case, treat white space only as a border, and never join letters,
    digits and signs. Texts that may hold a special token are encoded as a whole.
    """

    def __init__(self, path: str, most_words: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.most_words = Tokenizer.from_file(path), most_words
        self.model = self.tokenizer.model
        self.numbers: dict[bytes, int] = {}
        self.ends = np.zeros(1, np.int64)
        self.ids = np.empty(0, np.uint32)

    def forget(self) -> None:
        """Keep the quarter of the words that was learned first, which holds the frequent ones."""
        kept = self.most_words // 4
        self.numbers = dict(islice(self.numbers.items(), kept))
        self.ends = self.ends[:kept + 1]
        self.ids = self.ids[:self.ends[-1]]

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and the bounds of each text in them."""
        if len(self.numbers) > self.most_words:
            self.forget()
        data = _LOWER[texts.data]
        kinds = _KIND[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (kinds[1:] != kinds[:-1]) & (kinds[1:] > 0) & (kinds[:-1] > 0)
        cut[texts.bounds] = True
        places = np.flatnonzero(cut)
        spaced = np.insert(data, places, 32)
        bounds = texts.bounds + np.searchsorted(places, texts.bounds)
        filled = ~IS_BLANK[spaced]
        starts = np.flatnonzero(filled[1:] & ~filled[:-1]) + 1
        words = spaced.tobytes().split()
        numbers = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(numbers < 0)
        if len(missing):
            unknown = [words[i] for i in missing.tolist()]
            self._learn(list(dict.fromkeys(unknown)))
            numbers[missing] = np.fromiter(map(self.numbers.__getitem__, unknown), np.int64, len(unknown))
        first, lengths = self.ends[numbers], self.ends[numbers + 1] - self.ends[numbers]
        ends = np.append(0, np.cumsum(lengths))
        ids = self.ids[np.repeat(first - ends[:-1], lengths) + np.arange(ends[-1])]
        bounds = ends[np.searchsorted(starts, bounds)]
        if b"<|" in texts.data.tobytes():
            return self._with_special(texts, ids, bounds)
        return ids, bounds

    def _learn(self, words: list[bytes]) -> None:
        """Add the ids of new words. Plain letters need none of the steps before the tokenizer's model."""
        words.sort(key=bytes.isalpha)
        plain = next((i for i, word in enumerate(words) if word.isalpha()), len(words))
        found = [x.ids for x in self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in words[:plain]],
                                                                 add_special_tokens=False)]
        found += [[x.id for x in self.model.tokenize(w.decode())] for w in words[plain:]]
        self.numbers.update(zip(words, range(len(self.numbers), len(self.numbers) + len(words))))
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum([len(x) for x in found]))
        self.ids = np.concatenate([self.ids, np.array([i for x in found for i in x], np.uint32)])

    def _with_special(self, texts: Texts, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        each = np.split(ids, bounds[1:-1])
        for i, (a, b) in enumerate(zip(texts.bounds, texts.bounds[1:])):
            if b"<|" in (text := texts.data[a:b].tobytes()):
                each[i] = np.array(self.tokenizer.encode(text.decode("utf-8", "replace"),
                                                         add_special_tokens=False).ids, np.uint32)
        return np.concatenate(each), np.append(0, np.cumsum([len(x) for x in each]))


@functools.lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """The worker process's own encoder; its memory of words serves all of the worker's tasks."""
    return WordEncoder(path)


def token_pieces(df: DataFrame, tokenizer: str, text: str = "text", capacity: int = CAPACITY,
                 end_id: int = END_ID) -> DataFrame:
    """Replace the column ``text`` by one row per piece: ``piece``, ``start``, ``length`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit numbers. Every document ends with ``end_id``; only
    documents of over ``capacity`` ids are cut. A null text is an empty one: just the end mark.
    ``tokenizer`` is a file that every executor can open.
    """
    kept = [c for c in df.columns if c.lower() not in (text.lower(), "piece", "start", "length", "ids")]
    df = df.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{text}`").cast("string"))
    out = df.drop(text).schema
    for name, kind in (("piece", "integer"), ("start", "long"), ("length", "long"), ("ids", "binary")):
        out = out.add(name, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(len(kept))):
                ids, bounds = _encoder(tokenizer).encode(part)
                raw = np.insert(ids, bounds[1:], end_id).astype("<u4").tobytes()
                bounds = bounds + np.arange(len(bounds))
                count = -(-np.diff(bounds) // capacity)
                row = np.repeat(np.arange(len(part)), count)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                start = piece * capacity
                length = np.minimum(np.diff(bounds)[row] - start, capacity)
                at = (bounds[row] + start) * 4
                rows = batch.slice(part.first, len(part)).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([
                    *rows.columns[:len(kept)], pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
                    pa.array([raw[a:b] for a, b in zip(at, at + length * 4)], pa.binary())], out.names)

    return df.mapInArrow(run, out)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length, placed from the longest down into the tightest open bin."""
    leaves = 1 << int(capacity).bit_length()
    filled = [0] * (2 * leaves)  # segment tree: open bins below each node, leaves by remaining capacity
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets, opened = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0

    def change(room: int, by: int) -> None:
        node = leaves + room
        while node:
            filled[node] += by
            node >>= 1

    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        node = leaves + length
        if not filled[node]:
            while node > 1 and (node & 1 or not filled[node + 1]):
                node >>= 1
            node = node + 1 if node > 1 else 0
            while node and node < leaves:
                node = 2 * node + (not filled[2 * node])
        if node:
            room = node - leaves
            chosen = waiting[room].pop()
            change(room, -1)
        else:
            room, chosen, opened = capacity, opened, opened + 1
        bins[i], offsets[i] = chosen, capacity - room
        if room > length:
            waiting[room - length].append(chosen)
            change(room - length, 1)
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, whose ``length`` is between 1 and ``capacity``.

    ``pieces`` is read twice and should be a stored table. Columns of the two names are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    groups = -(-pieces.count() // group_pieces) or 1
    names = [*pieces.columns, "sequence_id", "offset"]
    out = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def run(group: pa.Table) -> pa.Table:
        number = group.column(_GROUP)[0].as_py()
        bins, offsets = best_fit(group.column("length").to_numpy(), capacity)
        return pa.table([*group.drop([_GROUP]).columns, pa.array((number << 32) + bins), pa.array(offsets)], names)

    dealt = pieces.withColumn(_GROUP, F.pmod(F.xxhash64(*(f"`{c}`" for c in pieces.columns)), F.lit(groups)))
    return dealt.groupBy(_GROUP).applyInArrow(run, out)


def document_packing(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences; ``ids_crc32`` identifies its ids.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    pieces = _document_pieces(spark.read.parquet(table_path(data_dir, "documents")), tokenizer)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids").checkpoint())


def packed_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pack a table of documents: the ``ids`` of a sequence's pieces, in the order of ``offset``, fill it."""
    pieces = _document_pieces(documents, tokenizer)
    return pack(write_table(pieces, new_location(documents.sparkSession, "packing-pieces")))


def _document_pieces(documents: DataFrame, tokenizer: str | None) -> DataFrame:
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_pieces(documents.select("doc_id", "text"), tokenizer)
