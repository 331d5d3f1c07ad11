"""Movie-graph, word and streaming jobs: DuckDB statements, brute force and restart behaviour."""

from __future__ import annotations

from collections import Counter, defaultdict, deque

import pytest
from oracle import assert_same, duckdb_rows
from pyspark.sql import functions as F

from multimodel.operators import graph
from multimodel.plans import benefits as b
from multimodel.plans import moviegraph as g
from multimodel.streaming import ingest as s

ORACLE_CASES = [
    (g.most_connected_people, g.MOST_CONNECTED_PEOPLE_SQL, False),
    (g.graph_load, g.GRAPH_LOAD_SQL, True),
    (g.graph_label_counts, g.GRAPH_LABEL_COUNTS_SQL, False),
    (g.graph_quarantined_edges, g.GRAPH_QUARANTINED_EDGES_SQL, False),
    (g.graph_detach_delete, g.GRAPH_DETACH_DELETE_SQL, True),
    (g.movies_released_between, g.MOVIES_RELEASED_BETWEEN_SQL, False),
    (g.movies_earliest_top10, g.MOVIES_EARLIEST_TOP10_SQL, False),
    (g.movie_incoming_people, g.MOVIE_INCOMING_PEOPLE_SQL, False),
    (g.movie_directors, g.MOVIE_DIRECTORS_SQL, False),
    (g.movie_actor_roles, g.MOVIE_ACTOR_ROLES_SQL, False),
    (g.movie_people_edge_details, g.MOVIE_PEOPLE_EDGE_DETAILS_SQL, False),
    (g.person_acted_movies, g.PERSON_ACTED_MOVIES_SQL, False),
    (g.person_coactors, g.PERSON_COACTORS_SQL, False),
    (g.person_two_hop, g.PERSON_TWO_HOP_SQL, False),
    (g.two_hop_counts, g.TWO_HOP_COUNTS_SQL, False),
    (g.two_hop_role_counts, g.TWO_HOP_ROLE_COUNTS_SQL, False),
    (b.benefit_tokens, b.BENEFIT_TOKENS_SQL, False),
    (b.benefit_token_rows, b.BENEFIT_TOKEN_ROWS_SQL, False),
    (b.word_occurrence_lists, b.WORD_OCCURRENCE_LISTS_SQL, False),
    (b.benefit_word_count, b.BENEFIT_WORD_COUNT_SQL, True),
    (b.benefit_frequent_words_approx, b.BENEFIT_FREQUENT_WORDS_APPROX_SQL, False),
    (s.course_enrolment_counts_stream, s.COURSE_ENROLMENT_COUNTS_STREAM_SQL, True),
    (s.takes_streaming_ingest, s.TAKES_STREAMING_INGEST_SQL, True),
    (s.review_bursts_stream, s.REVIEW_BURSTS_STREAM_SQL, True),
]


@pytest.mark.parametrize("job,sql,writes", ORACLE_CASES, ids=[j.__name__ for j, _, _ in ORACLE_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, tmp_path, job, sql, writes, folder):
    data_dir = f"{data_root}/{folder}"
    df = job(spark, data_dir, out_dir=str(tmp_path / "out")) if writes else job(spark, data_dir)
    assert_same(df, data_dir, sql)


def test_student_stream_equals_batch_upsert(spark, odd, tmp_path):
    from multimodel.plans.college import STUDENT_UPSERT_LATEST_SQL
    df = s.student_changes_stream_upsert(spark, odd, out_dir=str(tmp_path / "o"))
    assert_same(df, odd, STUDENT_UPSERT_LATEST_SQL)


# ---------------------------------------------------------------------------------------------
# Graph traversals against plain Python on the same edges

def _valid_edges(data_dir):
    _, rows = duckdb_rows(data_dir, """
        SELECT edge_id, src, dst FROM movie_edges
        WHERE src IN (SELECT id FROM movie_nodes) AND dst IN (SELECT id FROM movie_nodes)""")
    return list(rows.elements())


def _adjacency(edges):
    adj = defaultdict(list)
    for eid, src, dst in edges:
        adj[src].append((dst, eid))
        if src != dst:
            adj[dst].append((src, eid))
    return adj


def _bfs(adj, seed):
    dist = {seed: 0}
    queue = deque([seed])
    while queue:
        u = queue.popleft()
        for v, _ in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    return dist


def _trail_reach(adj, seed, k):
    """Every node at the end of a trail (no repeated edge) of 1..k edges, by enumeration."""
    found = set()

    def walk(u, used, depth):
        if depth == k:
            return
        for v, eid in adj[u]:
            if eid not in used:
                found.add(v)
                walk(v, used | {eid}, depth + 1)

    walk(seed, frozenset(), 0)
    return found


def _small_graph(spark, tmp_path, edges, nodes):
    """A made-up graph of Person nodes joined by ACTED_IN edges, written as the two tables."""
    folder = tmp_path / "graph"
    spark.createDataFrame([(n, ["Person"], n, None, None) for n in nodes],
                          "id string, labels array<string>, name string, title string, "
                          "released bigint").write.parquet(str(folder / "movie_nodes.parquet"))
    spark.createDataFrame([(e, s_, d, "ACTED_IN", None) for e, s_, d in edges],
                          "edge_id string, src string, dst string, type string, "
                          "roles array<string>").write.parquet(str(folder / "movie_edges.parquet"))
    return str(folder)


@pytest.mark.parametrize("job", [g.person_coactors, g.person_two_hop])
def test_pairs_of_a_popular_movie_are_shared_by_tasks(spark, tmp_path, job):
    """A made-up movie in which p0 has two roles and 8,000 others have one each; its edges lie in one small file."""
    people = [f"p{i}" for i in range(8001)]
    nodes = [("m", ["Movie"], None, "M"), *((p, ["Person"], p, None) for p in people)]
    edges = [("again", "p0", "m", "ACTED_IN"), *((f"e{p}", p, "m", "ACTED_IN") for p in people)]
    folder = str(tmp_path)
    spark.createDataFrame(nodes, "id string, labels array<string>, name string, title string") \
        .coalesce(1).write.parquet(f"{folder}/movie_nodes.parquet")
    spark.createDataFrame(edges, "edge_id string, src string, dst string, type string") \
        .coalesce(1).write.parquet(f"{folder}/movie_edges.parquet")
    pairs = job(spark, folder).withColumn("task", F.spark_partition_id())
    found = pairs.groupBy("task").agg(F.count("*").alias("n"), F.countDistinct("edge1", "edge2").alias("d")).collect()
    assert sum(r["n"] for r in found) == sum(r["d"] for r in found) == 2 * 8001
    assert max(r["n"] for r in found) < 8001


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hop_distances_match_bfs(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    dist = _bfs(_adjacency(_valid_edges(data_dir)), "p0")
    got = {r["id"]: r["hops"] for r in g.person_hop_distances(spark, data_dir).collect()}
    assert got == dist


def test_edges_of_a_hub_lie_in_several_partitions(spark, monkeypatch):
    monkeypatch.setattr(graph, "SLICE_EDGES", 50)
    # a made-up star: every node follows the hub
    edges = spark.range(1000).selectExpr("concat('e', id) AS edge_id", "concat('n', id) AS src", "'hub' AS dst")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # would merge so few rows
    try:
        adj = graph._cut(graph._adjacency(edges))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    hub = adj.where("src = 'hub'")
    assert hub.count() == 1000 and adj.count() == 2000
    assert hub.select(F.spark_partition_id()).distinct().count() > 1
    assert {r["slices"] for r in adj.where("dst = 'hub'").select("slices").collect()} == {20}
    assert graph.bfs_distances(edges, "n1").groupBy("hops").count().orderBy("hops").collect() == [(0, 1), (1, 1), (2, 999)]


def test_components_of_a_badly_ordered_path_take_few_rounds(spark, monkeypatch):
    # made-up path: the least id at one end, then all others from the greatest down
    order = [f"n{i:03}" for i in [0, *range(199, 0, -1)]]
    rounds, cut = [], graph._cut
    monkeypatch.setattr(graph, "_cut", lambda df: rounds.append(1) or cut(df))
    nodes = spark.createDataFrame([(n,) for n in order], "id string")
    edges = spark.createDataFrame([(a + b, a, b) for a, b in zip(order, order[1:])], "edge_id string, src string, dst string")
    found = graph.connected_components(nodes, edges).collect()
    assert sorted(map(tuple, found)) == [(n, "n000") for n in sorted(order)]
    assert len(rounds) < 20


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_components_match_union_find(spark, data_root, folder):
    odd = f"{data_root}/{folder}"
    _, nodes = duckdb_rows(odd, "SELECT id FROM movie_nodes")
    parent = {n: n for (n,) in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, src, dst in _valid_edges(odd):
        ra, rb = find(src), find(dst)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    expected = {n: find(n) for n in parent}
    got = {r["id"]: r["component"] for r in g.movie_graph_components(spark, odd).collect()}
    assert got == expected


@pytest.mark.parametrize("edges,seed,expected", [
    # two parallel edges bring the seed back; without them it is not reachable
    ([("e1", "a", "m"), ("e2", "a", "m"), ("e3", "b", "m")], "a", {"a", "b", "m"}),
    ([("e1", "a", "m"), ("e3", "b", "m")], "a", {"b", "m"}),
    # a 4-cycle through the seed, and a 5-cycle that is too long
    ([("e1", "a", "b"), ("e2", "b", "c"), ("e3", "c", "d"), ("e4", "d", "a")], "a",
     {"a", "b", "c", "d"}),
    ([("e1", "a", "b"), ("e2", "b", "c"), ("e3", "c", "d"), ("e4", "d", "e"), ("e5", "e", "a")],
     "a", {"b", "c", "d", "e"}),
    # a self-loop on the seed
    ([("e1", "a", "a"), ("e2", "a", "b")], "a", {"a", "b"}),
])
def test_reachable_small_cases(spark, tmp_path, edges, seed, expected):
    nodes = sorted({n for _, x, y in edges for n in (x, y)})
    folder = _small_graph(spark, tmp_path, edges, nodes)
    got = {r["id"] for r in g.person_reachable_4hops(spark, folder, seed=seed).collect()}
    assert got == expected
    assert got == _trail_reach(_adjacency(edges), seed, 4)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reachable_matches_enumeration_on_sample(spark, data_root, folder):
    sf0001 = f"{data_root}/{folder}"
    edges = _valid_edges(sf0001)
    got = {r["id"] for r in g.person_reachable_4hops(spark, sf0001).collect()}
    dist = _bfs(_adjacency(edges), "p0")
    expected = {n for n, d in dist.items() if 1 <= d <= 4}
    # the seed's own membership is checked by exhaustive enumeration of its short trails
    if "p0" in _trail_reach_seed_only(_adjacency(edges), "p0", 4):
        expected.add("p0")
    assert got == expected


def _trail_reach_seed_only(adj, seed, k):
    def back(u, used, depth):
        if depth == k:
            return False
        for v, eid in adj[u]:
            if eid in used:
                continue
            if v == seed or back(v, used | {eid}, depth + 1):
                return True
        return False

    return {seed} if back(seed, frozenset(), 0) else set()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shortest_path_is_least_among_shortest(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    edges = _valid_edges(sf001)
    adj = _adjacency(edges)
    rows = g.person_shortest_path(spark, sf001).collect()
    dist_from_target = _bfs(adj, "p1")
    if "p0" not in dist_from_target:
        assert rows == []
        return
    (row,) = rows
    d = dist_from_target["p0"]
    assert row["hops"] == d == len(row["edge_ids"])
    # greedy least node at each step among nodes still on a shortest path
    path, u = ["p0"], "p0"
    for step in range(d):
        u = min(v for v, _ in adj[u] if dist_from_target.get(v) == d - step - 1)
        path.append(u)
    assert list(row["node_ids"]) == path
    least_edges = [min(eid for v, eid in adj[x] if v == y) for x, y in zip(path, path[1:])]
    assert list(row["edge_ids"]) == least_edges


def test_shortest_path_none_when_disconnected(spark, tmp_path):
    folder = _small_graph(spark, tmp_path, [("e1", "p0", "m")], ["p0", "m", "p1"])
    assert g.person_shortest_path(spark, folder).count() == 0


def test_searches_from_both_ends_stay_small(spark, monkeypatch):
    """Made-up trees of 341 nodes, joined at their roots: a search from one leaf alone would reach them all."""
    edges = [(f"{t}{i}", f"{t}{i}", f"{t}{(i - 1) // 4}") for t in "ab" for i in range(1, 341)] + [("top", "a0", "b0")]
    seen, cut = [], graph._cut
    monkeypatch.setattr(graph, "_cut", lambda df: seen.append(cut(df)) or seen[-1])
    path = graph.shortest_path(spark.createDataFrame(edges, "edge_id string, src string, dst string"), "a340", "b340").first()
    assert path["hops"] == 9 and path["edge_ids"] == ["a340", "a84", "a20", "a4", "top", "b4", "b20", "b84", "b340"]
    assert sum(df.count() for df in seen if {"seed", "path"} <= set(df.columns)) < 500


def test_many_pairs_share_the_search_from_hubs(spark, monkeypatch):
    """Made-up casts: 300 people in films of two that all meet in one star, none of whom shares a film with another."""
    edges = [(f"{who}{i}", f"{who}{i}" if who == "p" else "star", f"m{i}") for i in range(300) for who in ("p", "star")]
    pairs = [(f"p{i}", f"p{(i * 7 + 1) % 300}") for i in range(300)]
    seen, cut = [], graph._cut
    monkeypatch.setattr(graph, "_cut", lambda df: seen.append(cut(df)) or seen[-1])
    found = graph.shortest_paths(spark.createDataFrame(edges, "edge_id string, src string, dst string"),
                                 spark.createDataFrame(pairs, "source string, target string"), least=False).collect()
    assert len(found) == 300 and all(r["hops"] == (0 if r["source"] == r["target"] else 4) for r in found)
    assert max(df.count() for df in seen) <= 1200  # from each person by itself: 300 times 300


def test_follower_paths_run_through_work_only(spark, odd):
    found = {(r["follower_id"], r["followed_id"]): r for r in g.follower_work_paths(spark, odd).collect()}
    _, follows = duckdb_rows(odd, """
        SELECT DISTINCT src, dst FROM movie_edges WHERE type = 'FOLLOWS'
        AND src IN (SELECT id FROM movie_nodes) AND dst IN (SELECT id FROM movie_nodes)""")
    _, work = duckdb_rows(odd, """
        SELECT edge_id, src, dst FROM movie_edges WHERE type <> 'FOLLOWS'
        AND src IN (SELECT id FROM movie_nodes) AND dst IN (SELECT id FROM movie_nodes)""")
    adj = _adjacency(list(work.elements()))
    assert set(found) == set(follows)
    ends = {edge: {src, dst} for edge, src, dst in work}
    for (a, b), r in found.items():
        assert r["hops"] == _bfs(adj, a).get(b)
        if r["hops"] is not None:
            nodes = r["node_ids"]
            assert (nodes[0], nodes[-1]) == (a, b) and len(r["edge_ids"]) == r["hops"] == len(nodes) - 1
            assert all(ends[e] == {x, y} for e, x, y in zip(r["edge_ids"], nodes, nodes[1:]))


def test_movie_documents(spark, odd, tmp_path):
    docs = g.movie_cast_documents(spark, odd, out_dir=str(tmp_path / "o"))
    _, n = duckdb_rows(odd, "SELECT count(*) FROM movie_nodes WHERE list_contains(labels, 'Movie')")
    assert docs.count() == list(n)[0][0]
    flat = Counter((r["id"], r["person_id"]) for r in docs.select("id", F.inline("cast")).collect())
    _, expected = duckdb_rows(odd, """
        SELECT e.dst, e.src FROM movie_edges e JOIN movie_nodes p ON p.id = e.src
        JOIN movie_nodes m ON m.id = e.dst
        WHERE e.type = 'ACTED_IN' AND list_contains(m.labels, 'Movie')""")
    assert flat == expected


# ---------------------------------------------------------------------------------------------
# Words

def test_distinct_words_estimate_within_bound(spark, odd):
    est = b.benefit_distinct_words_approx(spark, odd).first()["words_estimate"]
    exact = b.benefit_word_count(spark, odd, out_dir=None).count()
    assert abs(est - exact) <= 0.02 * exact


# ---------------------------------------------------------------------------------------------
# Streams: restart and replay

def test_counts_stream_survives_restart_and_replay(spark, odd, tmp_path):
    source = tmp_path / "src"
    raw = spark.read.parquet(f"{odd}/class_raw.parquet").repartition(5)
    raw.write.parquet(str(source / "class_raw.parquet"))
    files = sorted(p for p in (source / "class_raw.parquet").iterdir() if p.suffix == ".parquet")
    # first run sees only half of the files; the others arrive later
    held = tmp_path / "held"
    held.mkdir()
    for p in files[2:]:
        p.rename(held / p.name)
    out = str(tmp_path / "out")
    s.course_enrolment_counts_stream(spark, str(source), out_dir=out, max_files_per_trigger=1)
    for p in held.iterdir():
        p.rename(source / "class_raw.parquet" / p.name)
    # forget that the last batch was committed, so the restart replays it
    commits = sorted((tmp_path / "out" / "_checkpoint" / "commits").glob("[0-9]*"),
                     key=lambda p: int(p.name))
    last = commits[-1]
    last.unlink()
    crc = last.with_name(f".{last.name}.crc")
    if crc.exists():
        crc.unlink()
    result = s.course_enrolment_counts_stream(spark, str(source), out_dir=out,
                                              max_files_per_trigger=1)
    assert_same(result, odd, s.COURSE_ENROLMENT_COUNTS_STREAM_SQL)


def test_latest_stream_survives_replay(spark, odd, tmp_path):
    source = tmp_path / "src"
    spark.read.parquet(f"{odd}/student_raw.parquet").repartition(5) \
        .write.parquet(str(source / "student_raw.parquet"))
    out = str(tmp_path / "out")
    first = s.student_changes_stream_upsert(spark, str(source), out_dir=out,
                                            max_files_per_trigger=1)
    commits = sorted((tmp_path / "out" / "_checkpoint" / "commits").glob("[0-9]*"),
                     key=lambda p: int(p.name))
    last = commits[-1]
    last.unlink()
    crc = last.with_name(f".{last.name}.crc")
    if crc.exists():
        crc.unlink()
    again = s.student_changes_stream_upsert(spark, str(source), out_dir=out,
                                            max_files_per_trigger=1)
    from multimodel.plans.college import STUDENT_UPSERT_LATEST_SQL
    assert_same(first, odd, STUDENT_UPSERT_LATEST_SQL)
    assert_same(again, odd, STUDENT_UPSERT_LATEST_SQL)


def _shortest_brute(adj, source, target):
    """Least (node_ids, edge_ids) among all fewest-edge paths, by enumerating shortest paths."""
    dist = _bfs(adj, source)
    if target not in dist:
        return None
    best = None

    def walk(u, nodes, edges):
        nonlocal best
        if u == target:
            cand = (nodes, edges)
            best = cand if best is None or cand < best else best
            return
        for v, eid in adj[u]:
            if dist.get(v) == dist[u] + 1:
                walk(v, nodes + [v], edges + [eid])

    walk(source, [source], [])
    return best


@pytest.mark.parametrize("seed", range(6))
def test_traversals_match_brute_force_on_random_multigraphs(spark, tmp_path, monkeypatch, seed):
    import random
    monkeypatch.setattr(graph, "SLICE_EDGES", 1 + seed % 3)  # most nodes have several slices
    rng = random.Random(seed)
    names = [f"n{i}" for i in range(7)]
    # made-up multigraph: parallel edges and self-loops allowed
    edges = [(f"e{i}", rng.choice(names), rng.choice(names)) for i in range(rng.randint(5, 11))]
    folder = _small_graph(spark, tmp_path, edges, names)
    adj = _adjacency(edges)
    got = {r["id"] for r in g.person_reachable_4hops(spark, folder, seed="n0").collect()}
    assert got == _trail_reach(adj, "n0", 4)
    rows = g.person_shortest_path(spark, folder, "n0", "n1").collect()
    expected = _shortest_brute(adj, "n0", "n1")
    if expected is None:
        assert rows == []
    else:
        (row,) = rows
        assert (list(row["node_ids"]), list(row["edge_ids"])) == expected
        assert row["hops"] == len(expected[1])
    # all nodes at once, next to one that has no edges
    frame = spark.createDataFrame(edges, "edge_id string, src string, dst string")
    seeds = spark.createDataFrame([(n,) for n in [*names, names[0], "lone", None]], "seed string")
    reached = {tuple(r) for r in graph.reachable_from(frame, seeds, 3).collect()}
    assert reached == {(n, x) for n in names for x in _trail_reach(adj, n, 3)}
    pairs = seeds.alias("a").join(seeds.alias("b")).selectExpr("a.seed AS source", "b.seed AS target")
    found = graph.shortest_paths(frame, pairs).collect()
    assert len(found) == 64
    for r in found:
        path = _shortest_brute(adj, r["source"], r["target"])
        assert path == (None if r["hops"] is None else (r["node_ids"], r["edge_ids"])), r
        assert r["hops"] == (None if path is None else len(path[1]))


def test_any_shortest_paths_match_brute_force(spark, monkeypatch):
    import random
    monkeypatch.setattr(graph, "HUBS", 9)  # some paths avoid the hubs, and some graphs have none
    monkeypatch.setattr(graph, "SLICE_EDGES", 2)
    rng = random.Random(5)
    # made-up multigraphs side by side, every other one without odd cycles
    edges, names = [], [f"{g}n{i}" for g in "abcdefghijkl" for i in range(8)]
    for g in range(12):
        own = names[8 * g:8 * g + 8]
        for i in range(rng.randint(6, 13)):
            edges.append((f"{g}e{i}", rng.choice(own[:4] if g % 2 else own), rng.choice(own[4:] if g % 2 else own)))
    adj, ends = _adjacency(edges), {e: {a, b} for e, a, b in edges}
    pairs = [(a, b) for a in names for b in names if a[0] == b[0]] + [("an0", "bn0"), ("lone", "lone"), ("an1", "lone")]
    found = graph.shortest_paths(spark.createDataFrame(edges, "edge_id string, src string, dst string"),
                                 spark.createDataFrame(pairs, "source string, target string"), least=False).collect()
    assert len(found) == len(pairs)
    for r in found:
        nodes, hops = r["node_ids"], 0 if r["source"] == r["target"] else _bfs(adj, r["source"]).get(r["target"])
        assert r["hops"] == hops, r
        if hops is not None:
            assert len(r["edge_ids"]) == hops == len(nodes) - 1 and (nodes[0], nodes[-1]) == (r["source"], r["target"])
            assert all(ends[e] == {x, y} for e, x, y in zip(r["edge_ids"], nodes, nodes[1:])), r


# ---------------------------------------------------------------------------------------------
# Everything that the graph jobs write

def test_graph_jobs_write_nodes_and_edges(spark, odd, tmp_path):
    from multimodel.operators.integrity import KeyViolation
    from multimodel.sources.sinks import TableVersions
    g.graph_load(spark, odd, out_dir=str(tmp_path / "load"))
    loaded = TableVersions(spark, str(tmp_path / "load"))
    assert_same(loaded.read("nodes"), odd, "SELECT * FROM movie_nodes")
    assert_same(loaded.read("quarantined_edges"), odd, g.GRAPH_QUARANTINED_EDGES_SQL)
    g.graph_detach_delete(spark, odd, out_dir=str(tmp_path / "delete"))
    assert_same(TableVersions(spark, str(tmp_path / "delete")).read("edges"), odd, """
        WITH gone AS (SELECT id FROM movie_nodes WHERE list_contains(labels, 'Movie') AND released < 1930)
        SELECT * FROM movie_edges WHERE NOT EXISTS (SELECT 1 FROM gone WHERE id = src OR id = dst)""")
    repeated = _small_graph(spark, tmp_path, [("e1", "a", "b")], ["a", "b", "a"])
    with pytest.raises(KeyViolation):
        g.graph_load(spark, repeated, out_dir=str(tmp_path / "refused"))
    assert not (tmp_path / "refused").exists()


def test_movie_documents_hold_names_roles_and_directors(spark, odd, tmp_path):
    docs = g.movie_cast_documents(spark, odd, out_dir=str(tmp_path / "o"))
    assert_same(docs.select("id", F.inline("cast")), odd, """
        SELECT m.id, p.id AS person_id, p.name, e.roles FROM movie_edges e JOIN movie_nodes p ON p.id = e.src
        JOIN movie_nodes m ON m.id = e.dst WHERE e.type = 'ACTED_IN' AND list_contains(m.labels, 'Movie')""")
    assert_same(docs.select("id", F.explode("directors").alias("director")), odd, """
        SELECT DISTINCT m.id, p.id AS director FROM movie_edges e JOIN movie_nodes p ON p.id = e.src
        JOIN movie_nodes m ON m.id = e.dst WHERE e.type = 'DIRECTED' AND list_contains(m.labels, 'Movie')""")
    for row in docs.select("cast.person_id", "directors").collect():
        assert row["person_id"] == sorted(row["person_id"]) and row["directors"] == sorted(row["directors"])


def _neighbours(edges):
    near = defaultdict(list)
    for e in edges.where("src != dst").select("src", "dst").collect():
        near[e["src"]].append(e["dst"])
        near[e["dst"]].append(e["src"])
    return near


def test_page_ranks_solve_their_equations(spark, odd):
    nodes, edges = g._graph(spark, odd)
    near, ids = _neighbours(edges), [r["id"] for r in nodes.select("id").collect()]
    exact = dict.fromkeys(ids, 1 / len(ids))
    for _ in range(150):
        alone = sum(exact[i] for i in ids if not near[i])
        exact = {i: (0.15 + 0.85 * alone) / len(ids) + 0.85 * sum(exact[j] / len(near[j]) for j in near[i]) for i in ids}
    got = {r["id"]: r["rank"] for r in graph.page_ranks(nodes, edges).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[i] - exact[i]) <= 0.005 * exact[i] for i in ids)


def test_page_ranks_without_edges(spark):
    nodes = spark.createDataFrame([("a",), ("b",)], "id string")
    edges = spark.createDataFrame([("e", "a", "a")], "edge_id string, src string, dst string")
    assert {r["id"]: r["rank"] for r in graph.page_ranks(nodes, edges).collect()} == {"a": 0.5, "b": 0.5}
    assert graph.page_ranks(nodes.limit(0), edges.limit(0)).count() == 0


def test_reach_estimates_are_near_the_true_numbers(spark, odd):
    nodes, edges = g._graph(spark, odd)
    near = _neighbours(edges)
    got = {(r["id"], r["hops"]): r["nodes"] for r in graph.reach_estimates(nodes, edges, 3).collect()}
    assert len(got) == 3 * nodes.count()
    for start in sorted(i for i, _ in got)[::15]:
        seen = last = {start}
        for hops in (1, 2, 3):
            last = {j for i in last for j in near[i]} - seen
            seen = seen | last
            assert abs(got[start, hops] - len(seen) + 1) <= max(1, 0.1 * len(seen))


def test_late_review_joins_two_bursts(spark, tmp_path):
    """Reviews made up for the test: the third file closes the gap between the first two."""
    folder, out = tmp_path / "tables" / "reviews.parquet", str(tmp_path / "out")
    schema = s.SCHEMAS["reviews"]

    def arrive(review, hour):
        posted = F.lit(f"2021-01-01 {hour}:00:00").cast("timestamp_ntz")
        (spark.createDataFrame([(review, "a", None, 1, None, None, None)], schema).withColumn("posted_at", posted)
         .write.mode("append").parquet(str(folder)))
        return sorted((r["reviews"], r["low_reviews"]) for r in
                      s.review_bursts_stream(spark, str(tmp_path / "tables"), out).collect())

    assert arrive("r1", "01") == [(1, 1)]
    assert arrive("r2", "12") == [(1, 1), (1, 1)]
    assert arrive("r3", "07") == [(3, 3)]
    assert arrive("r3", "07") == [(3, 3)]
