"""Similarity join, hard negatives and whitening on rows made up here, against plain versions."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from multimodel.llm import hard_negatives, near_duplicates, shingle_join, whitening

ODD = [None, [], [float("nan")] * 8, [None] + [1.0] * 7, [float("inf")] * 8, [1.0, 2.0]]


def groups(texts, percent):
    """Smallest id of each text's group, by comparing all pairs."""
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if root[a] != root[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return [(i, len(s), r) for i, (s, r) in enumerate(zip(sets, root))]


@pytest.fixture(scope="module")
def texts():
    """Texts around a few common lines, so that frequent shingles make up most of many sets."""
    draw = random.Random(8)
    lines = [" ".join(f"l{k}w{i}" for i in range(n)) for k, n in enumerate((9, 26, 40, 60))]
    made = []
    for i in range(260):
        own = lines[i % 4].split()
        for _ in range(draw.choice((0, 1, 1, 2, 3))):
            own[draw.randrange(len(own))] = f"x{draw.randrange(40)}"
        made.append(" ".join(own + [f"y{i}k{k}" for k in range(draw.choice((0, 1, 4, 9)))]))
    return made + ["", None, " \n\t", "one two", "One TWO", made[0], made[0] + " more", "word " * 3000]


def test_a_common_phrase_alone_brings_no_documents_together(spark):
    """Three hundred documents share an entry; only three of them, and those of another one, have similar bits."""
    draw = np.random.default_rng(5)
    bits = draw.integers(-2**63, 2**63, 310)
    bits[[40, 290]] = bits[7], bits[7] ^ 0b1011
    ends = draw.integers(0, 2**24, 310)
    ends[[40, 290]] = ends[7]
    rows = [((11 << 24) + int(ends[i]), i, int(bits[i])) for i in range(300)]
    rows += [(12 << 24, i, int(bits[301])) for i in (301, 302, 303)] + [(13 << 24, 5, 0)]
    frame = spark.createDataFrame(rows, "key long, rep long, bits long").repartition(4)

    found = {}
    for key, rep, n in shingle_join.possible_members(frame, 80).collect():
        found.setdefault((key, n), set()).add(rep)
    assert {301, 302, 303} in found.values() and any({7, 40, 290} <= reps for reps in found.values())
    assert all(len(reps) == n for (_, n), reps in found.items())
    assert sum(map(len, found.values())) < 60  # a few are alike by chance


def test_entries_of_many_documents_are_kept_whole(spark):
    """An entry of more documents than are compared at once keeps them all, in whatever batches they come."""
    most = 3 * shingle_join.COMPARED
    frame = spark.createDataFrame([(key << 24, i, i * 0x9E3779B97F4A7C1 % 2**63) for key in (1, 2) for i in range(most)],
                                  "key long, rep long, bits long")
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    for batch in ("700", size):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
        found = shingle_join.possible_members(frame, 80).groupBy("key").agg(F.countDistinct("rep"))
        assert sorted(map(tuple, found.collect())) == [(1, most), (2, most)]


@pytest.mark.parametrize("percent, frequent", [(80, (4, 20)), (80, (10**6, 10**7)), (60, (4, 60)), (95, (4, 8))])
def test_similarity_join_equals_brute_force(spark, texts, percent, frequent):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = shingle_join.similar_documents(frame, percent=percent, frequent=frequent)
    assert sorted(map(tuple, found.collect())) == groups(texts, percent)


def test_thousands_of_similar_texts_without_links(spark):
    """Each text shares a 30-word line and has 40 words of its own; one group of copies stays linked."""
    line = " ".join(f"common{i}" for i in range(30))
    texts = [line + " " + " ".join(f"w{i}k{k}" for k in range(40)) for i in range(2000)]
    texts += [texts[7] + f" z{i}" for i in range(300)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = [i if i < 2000 else 7 for i in range(2300)]
    for job in (shingle_join.similar_documents, near_duplicates.near_duplicates):
        assert [r["component_id"] for r in job(frame).orderBy("doc_id").collect()] == want


def test_similarity_join_of_odd_tables(spark, texts):
    frame = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts[:9])],
                                  "doc_id long, text string, component_id int, n_shingles int")
    assert shingle_join.similar_documents(frame).columns == ["doc_id", "n_shingles", "component_id"]
    assert shingle_join.similar_documents(frame.limit(0)).isEmpty()
    nameless = frame.union(frame.limit(2).withColumn("doc_id", F.lit(None).cast("long")))
    assert shingle_join.similar_documents(nameless).where("doc_id is null").count() == 2


def test_hard_negatives_equal_brute_force(spark):
    draw = np.random.default_rng(9)
    vectors = draw.standard_normal((600, 8)) * draw.choice([0.2, 1.0, 6.0], (600, 1))
    vectors[100:300] = vectors[100]  # a third of the rows are one vector
    vectors[300:310] = 0
    labels = [None if i % 41 == 0 else f"label {i % 4}" for i in range(600)]
    rows = [(i, v.tolist(), label, "clash") for i, (v, label) in enumerate(zip(vectors, labels))]
    rows += [(1000 + i, v, "label 0", "clash") for i, v in enumerate(ODD)] + [rows[50]]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string, rank string").repartition(4)
    whole, want = np.floor(256 * vectors).astype(int), []
    for a in range(0, 600, 20):
        if labels[a] is None:
            continue
        scores = whole @ whole[a]
        order = [i for i in np.lexsort((np.arange(600), -scores)) if i != a and labels[i] is not None]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fitting = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            want += [(a, p, r, n, scores[p], scores[n]) for r, n in enumerate(fitting[:5], 1)]
    found = hard_negatives.mine(frame, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(want) and len(want) > 100
    assert hard_negatives.mine(frame.limit(0), F.lit(True)).isEmpty()


def test_coordinate_ranges_leave_out_only_what_is_out_of_reach():
    draw = np.random.default_rng(3)
    vectors = np.floor(100 * draw.standard_normal((4000, 3)))
    bucket, skipped = hard_negatives.Bucket(vectors), 0
    for query in vectors[:50]:
        scores = vectors @ query
        for least in np.quantile(scores, [0.3, 0.9, 0.999]):
            rows = bucket.reaching(query, least)
            assert set(np.flatnonzero(scores >= least)) <= set(rows)
            skipped += len(vectors) - len(rows)
    assert skipped > 150 * 4000 / 4


@pytest.mark.parametrize("matrix", [
    np.diag([3.0, 3, 3, 1, 1]), np.kron(np.eye(3), [[2.0, 1], [1, 2]]), np.ones((6, 6)), np.array([[2.0]]),
    np.cov(np.random.default_rng(1).standard_normal((12, 40)))])
def test_leading_eigenvectors(matrix):
    values, vectors = whitening.leading(matrix, 4)
    assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:4], abs=1e-12)
    assert vectors @ vectors.T == pytest.approx(np.eye(len(values)), abs=1e-12)
    assert matrix @ vectors.T == pytest.approx(vectors.T * values, abs=1e-12)


def test_whitened_vectors_are_uncorrelated(spark):
    draw = np.random.default_rng(5)
    vectors = draw.standard_normal((500, 8)) @ draw.standard_normal((8, 8))
    vectors[200:400] = vectors[0]  # copies count once
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)] + [(1000 + i, v, "clash") for i, v in enumerate(ODD)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string").repartition(4)
    found = whitening.whiten(frame).toPandas()
    whole = np.floor(256 * vectors).astype(int)
    distinct = np.unique(whole, axis=0)
    spread, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    want = (whole - distinct.mean(axis=0)) @ directions[:, :-5:-1] / np.sqrt(spread[:-5:-1])
    table = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(table) == pytest.approx(np.abs(want), abs=1e-9) and len(found) == 2000
    assert found["identity_error"].max() < 1e-9 and set(found["n"]) == {len(distinct)}
    apart = ((len(distinct) * whole - distinct.sum(axis=0))**2).sum(axis=1)
    assert found[found["component"] == 1].sort_values("vec_id")["deviation"].tolist() == apart.tolist()
    assert whitening.whiten(frame.limit(0)).isEmpty() and whitening.whiten(frame.where("vec_id between 200 and 300")).isEmpty()
