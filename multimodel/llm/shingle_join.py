"""Similarity join on word shingles: every group of documents whose sets overlap by a given share.

Any two sets that overlap enough share a token (a shingle's hash) among the first few of each, in an
order common to all sets. Tokens that many documents hold would make such an index useless, so they
come last, and only combinations of two or three of them are indexed:

1. All tasks count the shingles that they meet often; the most frequent ones form two classes.
2. A set's prefix is extended until it must share an indexed entry with every set that overlaps
   enough: a rare token counts at once, a frequent one only next to others in the same bin. Bins
   split a class by hash, so that a prefix has about as many combinations as tokens. Their number
   depends on the set's size, and each set is indexed for its own range of sizes and the one below.
3. Documents that share an entry are told apart by 88 bits each, so that a common phrase alone brings
   no two of them together. The others are verified until every group is connected: first on minhashes,
   then on their full sets. Bits and minhashes each drop a linked pair with a chance of 1e-7.

Documents with equal sets go through all this as one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from multimodel.llm.joins import join_texts
from multimodel.llm.near_duplicates import MISS, minhashes, signatures, similar_sketches
from multimodel.llm.shingles import connected, set_marks, shingle_sets
from multimodel.llm.texts import Texts, map_texts, mix, text_slices
from multimodel.session import new_location
from multimodel.sources.sinks import write_table
from multimodel.sources.tables import table_path

PERCENT = 80
#: A task counts this many shingles at a time, and reports those that it meets ``OFTEN`` times or more.
COUNTED = 4_000_000
OFTEN = 4
#: Shingles in the two frequent classes, at most. A shingle with a larger share of all reports is in them.
MOST_FREQUENT = 1_000_000
#: Documents from which a shingle is frequent, and very frequent. Combinations have two and three tokens.
FREQUENT = (50, 2_000)
#: Smaller sets are indexed by single tokens.
LEAST_COMBINED = 16
#: Bits of a set that tell it from others, and how many of them are the lowest ones of each of its entries.
BITS, IN_ENTRY = 88, 24
#: Documents with a common entry that are compared with each other at once. More stay together unseen.
COMPARED = 1024


def frequent_shingles(texts: DataFrame, frequent: tuple[int, int] = FREQUENT) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of frequent shingles, sorted, and how many of them a combination needs (2 or 3).

    Documents count, not occurrences. A task leaves out what it meets fewer than ``OFTEN`` times among
    ``COUNTED`` shingles, so that counts may be too low by that share. All tasks use the same result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def report() -> pa.RecordBatch:
            every = np.sort(np.concatenate(held))
            head = np.flatnonzero(np.append(True, every[1:] != every[:-1]))
            count = np.diff(np.append(head, len(every)))
            often = count >= OFTEN
            return pa.RecordBatch.from_arrays([pa.array(every[head][often].view(np.int64)), pa.array(count[often])],
                                              ["token", "n"])
        for batch in batches:
            for part in text_slices(batch.column(0)):
                held.append(shingle_sets(part)[0])
                size += len(held[-1])
                if size >= COUNTED:
                    yield report()
                    held, size = [], 0
        if size:
            yield report()

    counts = write_table(texts.select("text").mapInArrow(run, "token long, n long").groupBy("token")
                         .agg(F.sum("n").alias("n")).where(F.col("n") >= frequent[0]),
                         new_location(texts.sparkSession, "shingle-join-frequent"))
    # At most ``MOST_FREQUENT`` shingles can have that share of the sum.
    share = (counts.agg(F.sum("n")).first()[0] or 0) / MOST_FREQUENT
    found = counts.where(F.col("n") >= share).toArrow()
    tokens, n = found.column("token").to_numpy().view(np.uint64), found.column("n").to_numpy()
    order = np.argsort(tokens)
    return tokens[order], np.where(n[order] >= frequent[1], 3, 2)


def size_ranges(percent: int, longest: int) -> np.ndarray:
    """Where ranges of sizes start, so that sets which overlap enough lie in one range or in neighbouring ones."""
    starts = [1]
    while starts[-1] <= longest:
        starts.append(starts[-1] * 100 // percent + 1)
    return np.array(starts)


def combined_entries(tokens: np.ndarray, kinds: np.ndarray, needed: int, start: int, percent: int) -> list[int]:
    """Index entries of one set for the range of sizes from ``start``.

    ``tokens`` come in the common order, ``kinds`` say how many of them a combination needs. The
    prefix ends where any set that misses fewer than ``needed`` of its tokens must share an entry.
    """
    bins: dict[tuple[int, int], list[int]] = defaultdict(list)
    entries: list[int] = []
    for token, kind in zip(tokens.tolist(), kinds.tolist()):
        if kind == 1 or start < LEAST_COMBINED:
            entries.append(token)
            needed -= 1
        else:
            own = bins[kind, token % max(1, start * percent // (800 * (kind - 1)))]
            for others in combinations(own, kind - 1):
                entries.append(hash((start, token, *others)) & (1 << 64) - 1)
            own.append(token)
            needed -= len(own) >= kind
        if not needed:
            break
    return entries


def index_entries(texts: Texts, frequent: np.ndarray, needs: np.ndarray, percent: int) -> list:
    """Size, two hashes and signature of each text's set, 64 of its ``BITS``, and its entries in the index.

    Each bit is the lowest of a minhash. Entries end in the other ``IN_ENTRY`` bits of their set.
    """
    found, bounds = shingle_sets(texts)
    size = np.diff(bounds)
    needed = size - -(-percent * size // 100) + 1
    kinds = np.ones(len(found), np.int64)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, found), len(frequent) - 1)
        kinds = np.where(frequent[at] == found, needs[at], 1)
    rare = np.append(0, np.cumsum(kinds == 1))
    enough = rare[bounds[1:]] - rare[bounds[:-1]] >= needed
    # Sets with enough rare tokens: the first of these.
    own = np.repeat(np.arange(len(size)), size)
    first = (kinds == 1) & enough[own] & (rare[1:] - rare[bounds[:-1]][own] <= needed[own])
    entries = np.split(found[first], np.searchsorted(own[first], np.arange(1, len(size))))
    starts = size_ranges(percent, int(size.max(initial=1)))
    for i in np.flatnonzero(~enough & (size > 0)):
        tokens, kind = found[bounds[i]:bounds[i + 1]], kinds[bounds[i]:bounds[i + 1]]
        order = np.argsort(kind, kind="stable")
        place = int(np.searchsorted(starts, size[i], side="right")) - 1
        entries[i] = np.array(sorted({e for start in starts[max(place - 1, 0):place + 1].tolist() for e in
                                      combined_entries(tokens[order], kind[order], int(needed[i]), start, percent)}),
                              np.uint64)
    lengths = np.append(0, np.cumsum([len(e) for e in entries])).astype(np.int32)
    flat = np.concatenate(entries) if entries else np.empty(0, np.uint64)
    least = minhashes(found, bounds)
    bits = np.packbits(np.ascontiguousarray(least[:BITS].T & 1).astype(np.uint8), axis=1)
    more = np.pad(bits[:, 8:], ((0, 0), (0, 8 - IN_ENTRY // 8))).view(np.uint64).ravel()
    flat = flat >> np.uint64(IN_ENTRY) << np.uint64(IN_ENTRY) | np.repeat(more, np.diff(lengths))
    return [size, *set_marks(found, bounds), signatures(least), np.ascontiguousarray(bits[:, :8]).view(np.int64).ravel(),
            pa.ListArray.from_arrays(pa.array(lengths), pa.array(flat.view(np.int64)))]


def most_different(percent: int) -> int:
    """In how many of ``BITS`` bits two linked sets differ at most, but for a chance of ``MISS``."""
    p, beyond = (1 - percent / 100) / 2, 0.0
    for n in range(BITS, 0, -1):
        beyond += comb(BITS, n) * p**n * (1 - p)**(BITS - n)
        if beyond > MISS:
            return n
    return 0


def alike_rows(entries: np.ndarray, bits: np.ndarray, most: int) -> np.ndarray:
    """The first row of each row's group, in which steps of up to ``most`` different bits lead to all others.

    ``entries`` are sorted. Groups do not reach beyond an entry, whatever bits it ends in.
    """
    keys, both = entries >> IN_ENTRY, np.stack([entries, bits]).view(np.uint64)

    def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count(both[:, a] ^ both[:, b]).sum(axis=0) <= most

    rows, head, step = np.arange(len(keys)), np.searchsorted(keys, keys), 0
    first = np.where(near(rows, head), head, rows)
    # Where all are like the first one, nothing is left to compare.
    at = np.flatnonzero(np.bincount(head, first != head, len(keys))[head])
    while len(at):
        step += 1
        at = at[at < len(keys) - step]
        at = at[keys[at] == keys[at + step]]
        a = at[first[at] != first[at + step]]
        a = a[near(a, a + step)]
        while len(a := a[first[a] != first[a + step]]):
            x, y = first[a], first[a + step]
            np.minimum.at(first, np.maximum(x, y), np.minimum(x, y))
            while (first[first] != first).any():
                first = first[first]
    return first


def possible_members(entries: DataFrame, percent: int) -> DataFrame:
    """Buckets (``key``, ``rep`` and size ``n``) of the documents that share an entry and may be linked.

    ``entries`` has ``key``, ``rep`` and ``bits``, and is moved once. Documents that share an entry lie
    in different buckets unless similar bits lead from one to the other.
    """
    most = most_different(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def buckets(rows: np.ndarray) -> pa.RecordBatch:
            entry, reps, bits = rows
            keys = entry >> IN_ENTRY
            head = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
            count = np.diff(np.append(head, len(keys)))
            small = np.repeat((count <= COMPARED) & (count > 1), count) & (keys != unseen)
            first = np.repeat(head, count)
            places = np.flatnonzero(small)
            first[places] = places[alike_rows(entry[places], bits[places], most)]
            n = np.bincount(first, minlength=len(keys))[first]
            kept = (n > 1) | (keys == unseen)
            names = np.where(small, mix(keys.view(np.uint64) + mix(reps[first].view(np.uint64))).view(np.int64), keys)
            return pa.RecordBatch.from_arrays([pa.array(x[kept]) for x in (names, reps, n)], ["key", "rep", "n"])

        held, unseen = np.empty((3, 0), np.int64), None  # ``unseen``: an entry whose documents stay together
        for batch in batches:
            held = np.concatenate([held, [np.asarray(c) for c in batch.columns]], axis=1)
            if not len(batch):
                continue
            key = held[0, -1] >> IN_ENTRY
            last, follows = int(np.searchsorted(held[0], key << IN_ENTRY)), unseen if key == unseen else None
            if held.shape[1] - last > COMPARED:  # the last entry's documents may go on, and are too many to compare
                last, follows = held.shape[1], key
            yield buckets(held[:, :last])
            held, unseen = held[:, last:], follows
        yield buckets(held)

    return (entries.select("key", "rep", "bits").repartition(F.shiftright("key", IN_ENTRY)).sortWithinPartitions("key")
            .mapInArrow(run, "key long, rep long, n long"))


def similar_documents(df: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT,
                      frequent: tuple[int, int] = FREQUENT) -> DataFrame:
    """Group of similar documents for every row of ``df``.

    Two documents are linked when their sets of five-word shingles, lower-cased, overlap by at least
    ``percent`` (50 to 100) percent of their union. Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id that links lead to, the row's own included. Texts that are null
    or hold no word are linked with nothing. Rows without an id are linked only with rows of equal
    shingles. ``key`` is an integer column; other columns of ``df`` are not looked at.
    """
    spark = df.sparkSession
    texts = df.select(F.col(f"`{key}`").cast("long").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    tokens, needs = frequent_shingles(texts, frequent)
    same = ["n_shingles", "sum", "xor"]
    indexed = write_table(map_texts(texts, lambda part: index_entries(part, tokens, needs, percent),
                                    "n_shingles long, sum long, xor long, signature binary, bits long, entries array<long>"),
                          new_location(spark, "shingle-join-entries"))
    classes = write_table(indexed.where("n_shingles > 0 and doc_id is not null").groupBy(same)
                          .agg(F.min("doc_id").alias("rep")), new_location(spark, "shingle-join-classes"))
    chosen = join_texts(indexed.withColumnRenamed("doc_id", "rep"), classes.select("rep"), "rep")
    members = possible_members(chosen.select(F.explode("entries").alias("key"), "rep", "bits"), percent).checkpoint()
    signed = chosen.select("rep", F.col("n_shingles").alias("size"), "signature")
    roots = connected(members, signed, texts.withColumnRenamed("doc_id", "rep"), percent, similar_sketches(percent))

    named = (classes.select(*same, "rep").join(roots, F.col("rep") == F.col("node"), "left")
             .select(*same, F.coalesce("root", "rep").alias("root")))
    return (indexed.select("doc_id", *same).join(named, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")))


def document_similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all documents whose shingles overlap by 80 percent or more."""
    return similar_documents(spark.read.parquet(table_path(data_dir, "documents")))
