"""Plan properties of the jobs that return a lazy plan: no pairs, no Python, no key windows,
filters and column lists pushed to the scan."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from multimodel.plans import appstore, benefits, college, moviegraph, museum

# Jobs that only build a plan (no out_dir, no loops that run jobs while planning).
LAZY_JOBS = [
    fn for module in (appstore, benefits, college, moviegraph, museum)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    and "out_dir" not in inspect.signature(fn).parameters
    and name not in {"person_hop_distances", "person_reachable_4hops", "person_shortest_path",
                     "movie_graph_components"}
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "Window ", "WindowGroupLimit"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("extended")
    return out.getvalue()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_plan_has_no_pairs_python_or_windows(spark, sf0001, job):
    plan = _plan(job(spark, sf0001)).split("== Physical Plan ==")[-1]
    for word in FORBIDDEN:
        assert word not in plan, f"{job.__name__} plans {word.strip()}"


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(museum.artworks_by_constituent_and_class(spark, sf0001))
    assert "PushedFilters: [IsNotNull(Classification), EqualTo(Classification,Print)]" in plan
    assert "ReadSchema: struct<_id:string,Title:string,ConstituentID:array<bigint>," \
           "Classification:string,Date:string>" in plan
    plan = _plan(college.students_by_status(spark, sf0001))
    assert "EqualTo(status,CUR)" in plan
    plan = _plan(college.class_key_conflicts(spark, sf0001))
    assert "ReadSchema: struct<cno:string,cname:string,credits:bigint>" in plan


def test_hot_key_picks_combine_before_the_shuffle(spark, sf0001):
    physical = _plan(college.choose_class(spark.read.parquet(f"{sf0001}/class_raw.parquet"))) \
        .split("== Physical Plan ==")[-1]
    # variants are deduplicated by a hash aggregate on both sides of the first shuffle, and the
    # pick itself is combined per partition before its own shuffle
    assert physical.count("HashAggregate(keys=[cno#") >= 2
    assert "partial_min" in physical


def test_traversal_rounds_shuffle_only_the_frontier(spark, sf0001):
    from multimodel.operators.graph import _adjacency, _cut, _follow
    edges = spark.read.parquet(f"{sf0001}/movie_edges.parquet")
    nodes = spark.read.parquet(f"{sf0001}/movie_nodes.parquet")
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold",
                                            "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        adj = _cut(_adjacency(edges))
        frontier = _cut(nodes.selectExpr("id", "1 AS slices"))
        physical = _plan(_follow(frontier, adj)) \
            .split("== Physical Plan ==")[-1]
    finally:
        for key, value in saved.items():
            spark.conf.set(key, value)
    assert physical.count("Exchange") == 1
    assert "Exchange hashpartitioning(id#" in physical
