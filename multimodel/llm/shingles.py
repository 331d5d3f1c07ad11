"""Sets of word shingles, and the exact check whether two of them overlap enough.

Links say which documents belong together. Thousands of alike documents would have millions of
links, so that only as many are looked for as it takes to connect every group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from multimodel.llm.components import components
from multimodel.llm.joins import join_texts
from multimodel.llm.texts import LOWER_WORD_CODES, Texts, hash_runs, map_texts, mix, windows, word_starts
from multimodel.session import new_location
from multimodel.sources.sinks import write_table

SHINGLE_WORDS = 5
#: Documents that one task compares with as many others.
BLOCK = 512

MayLink = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and the bounds of each text in them.

    A text of fewer than five words has one shingle, of all its words; one without words has none.
    """
    starts, words = word_starts(texts)
    hashes = hash_runs(texts.data, starts, LOWER_WORD_CODES)
    length = np.diff(words)
    short = (length > 0) & (length < SHINGLE_WORDS)
    count = np.where(short, 1, np.maximum(length - SHINGLE_WORDS + 1, 0))
    bounds = np.append(0, np.cumsum(count))
    found = np.empty(bounds[-1], np.uint64)
    found[np.repeat(~short, count)] = windows(hashes, words, SHINGLE_WORDS)[0]
    for i in np.flatnonzero(short):
        places = np.arange(1, length[i] + 1, dtype=np.uint64)
        found[bounds[i]] = mix((hashes[words[i]:words[i + 1]] * mix(places)).sum(keepdims=True))[0]
    for a, b in zip(bounds, bounds[1:]):
        found[a:b].sort()
    fresh = np.append(True, found[1:] != found[:-1])[:len(found)]
    fresh[bounds[:-1][count > 0]] = True
    return found[fresh], np.append(0, np.cumsum(fresh))[bounds]


def set_marks(found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Two hashes of each set; equal sets have equal ones."""
    marks = np.zeros((2, len(bounds) - 1), np.uint64)
    full = np.diff(bounds) > 0
    if full.any():
        heads = bounds[:-1][full]
        marks[0, full] = np.add.reduceat(mix(found), heads)
        marks[1, full] = np.bitwise_xor.reduceat(found, heads)
    return marks.view(np.int64)


def packed_sets(texts: Texts) -> list:
    """Each text's shingles as the bytes of one array."""
    found, bounds = shingle_sets(texts)
    return [pa.array([found[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())]


def byte_rows(column: pa.Array) -> np.ndarray:
    """Binary values of one length as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def centres_of(members: DataFrame) -> DataFrame:
    """Every document ``rep`` with the centres of its buckets.

    ``members`` has ``key``, ``rep`` and ``n``, the size of the bucket. A bucket's centre is the
    document that shares buckets with most others, so that alike documents mostly have one centre.
    """
    company = members.groupBy("rep").agg(F.sum("n").alias("company"))
    centres = (members.join(company, "rep").groupBy("key")
               .agg(F.max(F.struct("company", (-F.col("rep")).alias("rep"))).alias("best"))
               .select("key", (-F.col("best.rep")).alias("centre")))
    return members.join(centres, "key").select("centre", "rep").distinct().checkpoint()


def connected(members: DataFrame, signatures: DataFrame, texts: DataFrame, percent: int, may_link: MayLink) -> DataFrame:
    """Components (``node``, ``root``) of the documents that share a bucket and overlap enough.

    Every document is compared with the centres of its buckets. After that, most documents around a
    centre belong to one component. The others are compared with all of them, block by block. Each
    comparison begins with signatures. Only documents that have a possible partner by these are
    compared again on their sets, in tasks that return just the links that connect something new.

    ``members`` has ``key``, ``rep`` and ``n``; ``signatures`` is a stored table of ``rep``, ``size`` and
    ``signature``, binary values of one length; ``texts`` has ``rep`` and ``text``. ``may_link`` gets
    signatures and sizes of the two sides of some pairs, and says which of these may be linked.
    """
    around = centres_of(members)
    pairs = around.where("rep <> centre").select(F.col("centre").alias("a"), F.col("rep").alias("b"))
    pairs = _possible(pairs, signatures, may_link).checkpoint()
    links = _confirm(pairs, _sets(texts, pairs.select(F.explode(F.array("a", "b")).alias("rep"))), percent).checkpoint()

    spark, roots = around.sparkSession, components(links)
    placed = (around.join(roots, around.rep == roots.node, "left")
              .select("centre", "rep", F.coalesce("root", "rep").alias("root")).checkpoint())
    close = _meet(placed, signatures, lambda tile: _open(tile, may_link), "centre long, rep long, root long")
    close = write_table(close.distinct(), new_location(spark, "shingles-open"))
    more = _meet(close, _sets(texts, close.select("rep")), lambda tile: _link(tile, percent), "a long, b long")
    return components(links.union(more))


def _sets(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The sets of the documents ``wanted``, as a stored table of ``rep`` and ``shingles``."""
    wanted = wanted.distinct().checkpoint()
    return write_table(map_texts(join_texts(texts, wanted, "rep"), packed_sets, "shingles binary").dropDuplicates(["rep"]),
                       new_location(texts.sparkSession, "shingles-sets"))


def _possible(pairs: DataFrame, signatures: DataFrame, may_link: MayLink) -> DataFrame:
    """The pairs ``a, b`` whose signatures leave a link possible."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                sides = [f(batch.column(k)) for k, f in ((2, byte_rows), (3, byte_rows), (4, np.asarray), (5, np.asarray))]
                yield batch.select(["a", "b"]).filter(pa.array(may_link(*sides)))

    sides = (signatures.select(F.col("rep").alias(x), F.col("signature").alias(f"signature_{x}"), F.col("size").alias(f"size_{x}"))
             for x in "ab")
    return (pairs.join(next(sides), "a").join(next(sides), "b")
            .select("a", "b", "signature_a", "signature_b", "size_a", "size_b").mapInArrow(run, pairs.select("a", "b").schema))


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets overlap by ``percent`` percent of their union or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.sort(np.concatenate([x, y]))
                shared = int((both[1:] == both[:-1]).sum())
                linked.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    sides = (sets.select(F.col("rep").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ba")
    return (pairs.join(next(sides), "b").join(next(sides), "a").select("a", "b", "set_a", "set_b")
            .mapInArrow(run, pairs.select("a", "b").schema))


def _meet(placed: DataFrame, facts: DataFrame, compare: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Compare the documents outside a centre's largest component with all those around the centre.

    ``placed`` has ``centre``, ``rep`` and ``root``. ``compare`` gets one block of each side with the
    columns of ``facts``; ``asks`` tells the sides apart.
    """
    mixed = write_table(
        placed.groupBy("centre", "root").agg(F.count("*").alias("n")).groupBy("centre")
        .agg(F.sum("n").alias("n"), F.max(F.struct("n", "root")).alias("main")).where("n > main.n")
        .select("centre", F.col("main.root").alias("main"), F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"),
                F.ceil((F.col("n") - F.col("main.n")) / BLOCK).cast("int").alias("strays")),
        new_location(placed.sparkSession, "shingles-centres"))
    rows = placed.join(mixed, "centre").withColumn("place", F.xxhash64("rep"))
    asked = rows.where("root <> main").select(
        "centre", "rep", "root", F.lit(True).alias("asks"), F.pmod("place", "strays").cast("int").alias("i"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("j"))
    every = rows.select(
        "centre", "rep", "root", F.lit(False).alias("asks"),
        F.explode(F.sequence(F.lit(0), F.col("strays") - 1)).alias("i"), F.pmod("place", "blocks").cast("int").alias("j"))
    return asked.union(every).join(facts, "rep").groupBy("centre", "i", "j").applyInArrow(compare, schema)


def _roots(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids and numbered components of a tile's documents, and the rows of its two sides."""
    asks = tile.column("asks").to_numpy()
    return (tile.column("rep").to_numpy(), np.unique(tile.column("root").to_numpy(), return_inverse=True)[1],
            np.flatnonzero(asks), np.flatnonzero(~asks))


def _open(tile: pa.Table, may_link: MayLink) -> pa.Table:
    """The documents that may be linked with one of another component."""
    _, root, asking, others = _roots(tile)
    signatures, sizes, found = byte_rows(tile.column("signature")), tile.column("size").to_numpy(), np.zeros(len(tile), bool)
    for x in asking:
        near = others[root[others] != root[x]]
        near = near[may_link(np.broadcast_to(signatures[x], (len(near), signatures.shape[1])), signatures[near],
                             np.full(len(near), sizes[x]), sizes[near])]
        found[near] = True
        found[x] |= len(near) > 0
    return tile.select(["centre", "rep", "root"]).filter(pa.array(found))


def _link(tile: pa.Table, percent: int) -> pa.Table:
    """Links between documents of different components, but none between components that it has just connected."""
    rep, root, asking, others = _roots(tile)
    found = [np.frombuffer(x.as_buffer(), np.uint64) for x in tile.column("shingles")]
    sizes, links = np.array([len(x) for x in found]), []
    for x in asking:
        near = others[(root[others] != root[x]) & (100 * np.minimum(sizes[others], sizes[x])
                                                   >= percent * np.maximum(sizes[others], sizes[x]))]
        while len(near):
            some, near = near[:64], near[64:]
            tokens = np.concatenate([found[y] for y in some])
            at = np.minimum(np.searchsorted(found[x], tokens), sizes[x] - 1)
            shared = np.add.reduceat((found[x][at] == tokens).astype(np.int64), np.cumsum(sizes[some]) - sizes[some])
            for y in some[100 * shared >= percent * (sizes[x] + sizes[some] - shared)]:
                if root[y] != root[x]:
                    links.append((rep[x], rep[y]))
                    root[root == root[y]] = root[x]
            near = near[root[near] != root[x]]
    return pa.table([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])
