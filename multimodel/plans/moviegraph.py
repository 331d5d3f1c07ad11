"""Movie-graph jobs: pattern matches, traversals and documents over ``movie_nodes``/``movie_edges``.

People and movies are nodes with labels; edges (ACTED_IN, DIRECTED, PRODUCED, WROTE, REVIEWED,
FOLLOWS) run from a person to a movie, FOLLOWS between people. Edges whose endpoints are not both
nodes are ignored by every query: traversals drop them first, pattern matches by joining both
ends of each edge to node rows. The values a query is anchored on (a title, a name) are scalar
subqueries inside the plan; the driver never collects data to build them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from multimodel.operators.graph import (bfs_distances, check_edges, connected_components, detach_delete,
                                        has_label, label_counts, page_ranks, reach_estimates, reachable_within,
                                        select_nodes, shortest_path, shortest_paths, undirected, valid_edges)
from multimodel.operators.nested import nest_children, sorted_structs
from multimodel.operators.relational import top_k
from multimodel.session import new_location
from multimodel.sources.sinks import TableVersions, write_table
from multimodel.sources.tables import read_table

SEED = "p0"
OTHER_PERSON = "p1"

#: Edges of one movie that are paired with others together; a movie with more has them in several slices.
PAIR_SLICE_EDGES = 1_000


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir.rstrip("/") if out_dir else new_location(spark, job)


def _nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_nodes")


def _graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Nodes and the edges whose endpoints are both nodes, for traversals."""
    nodes = _nodes(spark, data_dir)
    return nodes, valid_edges(nodes, read_table(spark, data_dir, "movie_edges"))


def _pattern(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Nodes and all edges, for pattern matches.

    A pattern joins both ends of every edge it uses to node rows, which already drops edges with
    a missing endpoint; validating them first would only add shuffles over the whole edge table.
    """
    return _nodes(spark, data_dir), read_table(spark, data_dir, "movie_edges")


def _people(nodes: DataFrame, id_col: str = "person_id", name_col: str = "person_name") -> DataFrame:
    return nodes.where(has_label("Person")).select(F.col("id").alias(id_col),
                                                   F.col("name").alias(name_col))


def name_of(nodes: DataFrame, node_id: str = SEED) -> Column:
    """Scalar: the name of one node."""
    return nodes.where(F.col("id") == node_id).select("name").limit(1).scalar()


def busiest_movie_title(nodes: DataFrame, edges: DataFrame) -> Column:
    """Scalar: title of the Movie node with the most incoming edges from Person nodes (ties:
    least id)."""
    people = nodes.where(has_label("Person")).select(F.col("id").alias("src"))
    movies = nodes.where(has_label("Movie")).select(F.col("id").alias("dst"), "title")
    incoming = edges.join(people, "src", "left_semi").groupBy("dst") \
        .agg(F.count(F.lit(1)).alias("n"))
    return incoming.join(movies, "dst").orderBy(F.desc("n"), "dst").limit(1).select("title").scalar()


# ---------------------------------------------------------------------------------------------
# Loading and changing the graph

def graph_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store nodes and edges after checking node ids; edges with a missing endpoint are
    quarantined. Returns the accepted edges, parallel edges included."""
    out = _out(spark, out_dir, "movie_graph")
    nodes = _nodes(spark, data_dir)
    checked = check_edges(nodes, read_table(spark, data_dir, "movie_edges")).store(new_location(spark, "checked-edges"))
    versions = TableVersions(spark, out)
    version = versions.commit({"nodes": nodes, "edges": checked.rows, "quarantined_edges": checked.rejects})
    return versions.read("edges", version)


GRAPH_LOAD_SQL = """
SELECT * FROM movie_edges
WHERE src IN (SELECT id FROM movie_nodes) AND dst IN (SELECT id FROM movie_nodes)
"""


def graph_quarantined_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges set aside by ``graph_load`` because an endpoint has no node, with which one
    (``src``, ``dst`` or ``both``)."""
    return check_edges(_nodes(spark, data_dir), read_table(spark, data_dir, "movie_edges")).rejects


GRAPH_QUARANTINED_EDGES_SQL = """
SELECT edge_id, src, dst, type, roles,
       CASE WHEN s AND d THEN 'both' WHEN s THEN 'src' ELSE 'dst' END AS missing FROM (
  SELECT *, src NOT IN (SELECT id FROM movie_nodes) AS s, dst NOT IN (SELECT id FROM movie_nodes) AS d
  FROM movie_edges) WHERE s OR d
"""


def graph_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes per distinct label set (labels sorted)."""
    return label_counts(_nodes(spark, data_dir))


GRAPH_LABEL_COUNTS_SQL = """
SELECT list_sort(labels) AS labels, count(*) AS nodes FROM movie_nodes GROUP BY list_sort(labels)
"""


def graph_detach_delete(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        before_year: int = 1930) -> DataFrame:
    """Delete movies released before ``before_year`` with every edge attached to them.

    Remaining nodes and edges (dangling ones included) are written as one new version; the
    remaining nodes are returned.
    """
    out = _out(spark, out_dir, "movie_graph")
    nodes = _nodes(spark, data_dir)
    kept_nodes, kept_edges = detach_delete(
        nodes, read_table(spark, data_dir, "movie_edges"),
        has_label("Movie") & (F.col("released") < before_year))
    versions = TableVersions(spark, out)
    version = versions.commit({"nodes": kept_nodes, "edges": kept_edges})
    return versions.read("nodes", version)


GRAPH_DETACH_DELETE_SQL = """
SELECT * FROM movie_nodes
WHERE NOT coalesce(list_contains(labels, 'Movie') AND released < 1930, false)
"""


# ---------------------------------------------------------------------------------------------
# Node queries

def movies_released_between(spark: SparkSession, data_dir: str, first: int = 1990,
                            last: int = 2000) -> DataFrame:
    """Movies released in ``first``..``last`` inclusive, ordered by year, then id."""
    return _nodes(spark, data_dir).where(has_label("Movie") & F.col("released").between(first, last)) \
        .select("id", "title", "released").orderBy("released", "id")


MOVIES_RELEASED_BETWEEN_SQL = """
SELECT id, title, released FROM movie_nodes
WHERE list_contains(labels, 'Movie') AND released BETWEEN 1990 AND 2000 ORDER BY released, id
"""


def movies_earliest_top10(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` earliest-released movies (NULL year last, then id)."""
    movies = _nodes(spark, data_dir).where(has_label("Movie")).select("id", "title", "released")
    return top_k(movies, [F.col("released").asc_nulls_last(), F.asc("id")], k)


MOVIES_EARLIEST_TOP10_SQL = """
SELECT id, title, released FROM movie_nodes WHERE list_contains(labels, 'Movie')
ORDER BY released NULLS LAST, id LIMIT 10
"""


# ---------------------------------------------------------------------------------------------
# Pattern matches

def movie_incoming_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edge from a Person into a Movie titled T (the busiest movie's title), one row each."""
    nodes, edges = _pattern(spark, data_dir)
    title = busiest_movie_title(nodes, edges)
    movies = nodes.where(has_label("Movie") & (F.col("title") == title)) \
        .select(F.col("id").alias("movie_id"))
    return (edges.join(movies, edges["dst"] == movies["movie_id"])
            .join(_people(nodes), edges["src"] == F.col("person_id"))
            .select("person_id", "person_name", "edge_id", "type", "movie_id"))


_TITLE_SQL = """
  SELECT m.title FROM movie_edges e
  JOIN movie_nodes p ON p.id = e.src JOIN movie_nodes m ON m.id = e.dst
  WHERE list_contains(p.labels, 'Person') AND list_contains(m.labels, 'Movie')
  GROUP BY m.id, m.title ORDER BY count(*) DESC, m.id LIMIT 1"""

MOVIE_INCOMING_PEOPLE_SQL = f"""
SELECT p.id AS person_id, p.name AS person_name, e.edge_id, e.type, m.id AS movie_id
FROM movie_edges e JOIN movie_nodes p ON p.id = e.src JOIN movie_nodes m ON m.id = e.dst
WHERE list_contains(p.labels, 'Person') AND list_contains(m.labels, 'Movie')
  AND m.title = ({_TITLE_SQL})
"""


def movie_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """DIRECTED edges into nodes titled T, with the director's id and name; no label condition."""
    nodes, edges = _pattern(spark, data_dir)
    title = busiest_movie_title(nodes, edges)
    targets = nodes.where(F.col("title") == title).select(F.col("id").alias("dst"))
    names = nodes.select(F.col("id").alias("src"), F.col("name").alias("director_name"))
    return (edges.where(F.col("type") == "DIRECTED").join(targets, "dst", "left_semi")
            .join(names, "src")
            .select("edge_id", F.col("src").alias("director_id"), "director_name"))


MOVIE_DIRECTORS_SQL = f"""
SELECT e.edge_id, e.src AS director_id, s.name AS director_name
FROM movie_edges e JOIN movie_nodes s ON s.id = e.src JOIN movie_nodes d ON d.id = e.dst
WHERE e.type = 'DIRECTED' AND d.title = ({_TITLE_SQL})
"""


def _people_edges_to_title(nodes: DataFrame, edges: DataFrame, edge_type: str | None) -> DataFrame:
    """Edges joining, in either direction, a Person node and a Movie node titled T."""
    title = busiest_movie_title(nodes, edges)
    both = undirected(edges)
    if edge_type is not None:
        both = both.where(F.col("type") == edge_type)
    movies = nodes.where(has_label("Movie") & (F.col("title") == title)) \
        .select(F.col("id").alias("dst"))
    return (both.join(movies, "dst", "left_semi")
            .join(_people(nodes), F.col("src") == F.col("person_id"))
            .select("person_id", "person_name", "edge_id", "type", "roles"))


def movie_actor_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """People joined by an ACTED_IN edge, either way, to movies titled T, with their roles."""
    nodes, edges = _pattern(spark, data_dir)
    return _people_edges_to_title(nodes, edges, "ACTED_IN")


def movie_people_edge_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edge, any type and either way, between people and movies titled T, with roles."""
    nodes, edges = _pattern(spark, data_dir)
    return _people_edges_to_title(nodes, edges, None)


def _both_ways_sql(type_filter: str) -> str:
    return f"""
WITH t AS ({_TITLE_SQL})
SELECT p.id AS person_id, p.name AS person_name, e.edge_id, e.type, e.roles
FROM movie_edges e JOIN movie_nodes p ON p.id = e.src JOIN movie_nodes m ON m.id = e.dst
WHERE {type_filter} list_contains(p.labels, 'Person') AND list_contains(m.labels, 'Movie')
  AND m.title = (SELECT title FROM t)
UNION ALL
SELECT p.id, p.name, e.edge_id, e.type, e.roles
FROM movie_edges e JOIN movie_nodes p ON p.id = e.dst JOIN movie_nodes m ON m.id = e.src
WHERE {type_filter} list_contains(p.labels, 'Person') AND list_contains(m.labels, 'Movie')
  AND m.title = (SELECT title FROM t) AND e.src <> e.dst
"""


MOVIE_ACTOR_ROLES_SQL = _both_ways_sql("e.type = 'ACTED_IN' AND")
MOVIE_PEOPLE_EDGE_DETAILS_SQL = _both_ways_sql("")


def person_acted_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies that people named like ``p0`` acted in, by release year (NULL first), then edge."""
    nodes, edges = _pattern(spark, data_dir)
    actors = nodes.where(F.col("name") == name_of(nodes)).select(F.col("id").alias("src"))
    movies = nodes.select(F.col("id").alias("movie_id"), "title", "released")
    return (edges.where(F.col("type") == "ACTED_IN").join(actors, "src", "left_semi")
            .join(movies, F.col("dst") == F.col("movie_id"))
            .select("edge_id", "movie_id", "title", "released")
            .orderBy(F.col("released").asc_nulls_first(), "edge_id"))


PERSON_ACTED_MOVIES_SQL = """
SELECT e.edge_id, e.dst AS movie_id, m.title, m.released
FROM movie_edges e JOIN movie_nodes s ON s.id = e.src JOIN movie_nodes m ON m.id = e.dst
WHERE e.type = 'ACTED_IN' AND s.name = (SELECT name FROM movie_nodes WHERE id = 'p0')
ORDER BY m.released NULLS FIRST, e.edge_id
"""


def _paired(first: DataFrame, second: DataFrame, key: str) -> DataFrame:
    """Every edge ``edge1`` of ``first`` with every other edge ``edge2`` of ``second`` at the same ``key``.

    A popular movie makes most of the pairs from few edges. Its edges in ``second`` are therefore dealt
    into slices, each of which meets a copy of those in ``first``, so that all tasks share the pairs.
    """
    slices = second.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / PAIR_SLICE_EDGES).cast("int").alias("slices"))
    dealt = second.join(slices, key).withColumn("slice", F.pmod(F.xxhash64("edge2"), F.col("slices")).cast("int"))
    copied = first.join(slices, key).withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    # A fixed number of partitions: Spark would merge these by their size, which says nothing of the pairs they make.
    # Both sides have them, as Spark may broadcast either.
    tasks = int(first.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt, copied = (side.drop("slices").repartition(tasks, key, "slice") for side in (dealt, copied))
    return dealt.join(copied, [key, "slice"]).where(F.col("edge1") != F.col("edge2"))


def person_coactors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of distinct ACTED_IN edges: one from a Person named like ``p0`` to a movie, one from
    any Person to the same movie; a parallel edge makes a person its own co-actor."""
    nodes, edges = _pattern(spark, data_dir)
    acted = edges.where(F.col("type") == "ACTED_IN").select("edge_id", "src", "dst")
    seeds = nodes.where(has_label("Person") & (F.col("name") == name_of(nodes))) \
        .select(F.col("id").alias("src"))
    titles = nodes.select(F.col("id").alias("dst"), "title")
    # Titles join the seeds' edges, not the pairs, of which there are far more.
    e1 = acted.join(seeds, "src", "left_semi").select(F.col("edge_id").alias("edge1"), "dst").join(titles, "dst")
    # Only edges into the seeds' movies can pair with e1; cut them down before any other join.
    e2 = acted.join(e1.select("dst"), "dst", "left_semi") \
        .join(_people(nodes, "src", "coactor"), "src") \
        .select(F.col("edge_id").alias("edge2"), F.col("src").alias("coactor_id"), "coactor", "dst")
    return _paired(e1, e2, "dst").select("edge1", "edge2", "coactor_id", "coactor", "title")


PERSON_COACTORS_SQL = """
WITH v AS (SELECT e.* FROM movie_edges e
           WHERE e.src IN (SELECT id FROM movie_nodes) AND e.dst IN (SELECT id FROM movie_nodes)
             AND e.type = 'ACTED_IN'),
person AS (SELECT id, name FROM movie_nodes WHERE list_contains(labels, 'Person'))
SELECT e1.edge_id AS edge1, e2.edge_id AS edge2, p2.id AS coactor_id, p2.name AS coactor, m.title
FROM v e1 JOIN person p1 ON p1.id = e1.src
JOIN v e2 ON e2.dst = e1.dst AND e2.edge_id <> e1.edge_id
JOIN person p2 ON p2.id = e2.src
JOIN movie_nodes m ON m.id = e1.dst
WHERE p1.name = (SELECT name FROM movie_nodes WHERE id = 'p0')
"""


def person_two_hop(spark: SparkSession, data_dir: str) -> DataFrame:
    """From people named like ``p0`` through any movie to any person, edges either way.

    One row per pair of different edges (the far person may be the same one), with both types.
    """
    nodes, edges = _pattern(spark, data_dir)
    both = undirected(edges).select("edge_id", "src", "dst", "type")
    seeds = nodes.where(has_label("Person") & (F.col("name") == name_of(nodes))) \
        .select(F.col("id").alias("src"))
    movies = nodes.where(has_label("Movie")).select(F.col("id").alias("movie_id"), "title")
    r1 = both.join(seeds, "src", "left_semi") \
        .select(F.col("edge_id").alias("edge1"), F.col("dst").alias("movie_id"),
                F.col("type").alias("role1")).join(movies, "movie_id")
    # Only edges at the seeds' movies can pair with r1; cut them down before any other join.
    r2 = both.join(r1.select(F.col("movie_id").alias("src")), "src", "left_semi") \
        .join(_people(nodes, "person2_id", "person2_name"),
              F.col("dst") == F.col("person2_id")) \
        .select(F.col("edge_id").alias("edge2"), F.col("src").alias("movie_id"),
                F.col("type").alias("role2"), "person2_id", "person2_name")
    return _paired(r1, r2, "movie_id").select("movie_id", "title", "role1", "person2_id", "person2_name", "role2",
                                              "edge1", "edge2")


PERSON_TWO_HOP_SQL = """
WITH v AS (SELECT * FROM movie_edges
           WHERE src IN (SELECT id FROM movie_nodes) AND dst IN (SELECT id FROM movie_nodes)),
u AS (SELECT edge_id, src, dst, type FROM v
      UNION ALL SELECT edge_id, dst, src, type FROM v WHERE src <> dst),
person AS (SELECT id, name FROM movie_nodes WHERE list_contains(labels, 'Person')),
movie AS (SELECT id, title FROM movie_nodes WHERE list_contains(labels, 'Movie'))
SELECT m.id AS movie_id, m.title, r1.type AS role1, p2.id AS person2_id, p2.name AS person2_name,
       r2.type AS role2, r1.edge_id AS edge1, r2.edge_id AS edge2
FROM u r1 JOIN person p1 ON p1.id = r1.src JOIN movie m ON m.id = r1.dst
JOIN u r2 ON r2.src = m.id AND r2.edge_id <> r1.edge_id
JOIN person p2 ON p2.id = r2.dst
WHERE p1.name = (SELECT name FROM movie_nodes WHERE id = 'p0')
"""


def most_connected_people(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` Person nodes with the most edges of any type to or from nodes (ties: least id),
    with their name and edge count; a self-loop counts once."""
    nodes, edges = _graph(spark, data_dir)
    ends = undirected(edges).groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("edges"))
    people = nodes.where(has_label("Person")).select("id", "name")
    return top_k(people.join(ends, "id"), [F.desc("edges"), F.asc("id")], k)


MOST_CONNECTED_PEOPLE_SQL = """
WITH v AS (SELECT * FROM movie_edges
           WHERE src IN (SELECT id FROM movie_nodes) AND dst IN (SELECT id FROM movie_nodes)),
u AS (SELECT src AS id FROM v UNION ALL SELECT dst FROM v WHERE src <> dst)
SELECT n.id, n.name, count(*) AS edges FROM u JOIN movie_nodes n ON n.id = u.id
WHERE list_contains(n.labels, 'Person') GROUP BY n.id, n.name ORDER BY edges DESC, n.id LIMIT 10
"""


# ---------------------------------------------------------------------------------------------
# Traversals

def person_hop_distances(spark: SparkSession, data_dir: str, seed: str = SEED) -> DataFrame:
    """``(id, hops)``: least number of edges from ``seed`` to every node connected to it."""
    nodes, edges = _graph(spark, data_dir)
    return bfs_distances(edges, seed).join(nodes.select("id"), "id", "left_semi")


def person_reachable_4hops(spark: SparkSession, data_dir: str, seed: str = SEED,
                           max_hops: int = 4) -> DataFrame:
    """Distinct nodes reachable from ``seed`` by 1 to ``max_hops`` edges used at most once each."""
    _, edges = _graph(spark, data_dir)
    return reachable_within(edges, seed, max_hops)


def person_shortest_path(spark: SparkSession, data_dir: str, source: str = SEED,
                         target: str = OTHER_PERSON) -> DataFrame:
    """One least shortest path between two people, edges either way; no row if none exists."""
    nodes, edges = _graph(spark, data_dir)
    path = shortest_path(edges, source, target)
    present = nodes.where(F.col("id").isin(source, target)).agg(F.count(F.lit(1))).scalar()
    return path.where(present == (1 if source == target else 2))


def follower_work_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """How everyone who follows another person is linked to them through work.

    One shortest path per pair (any, if there are several) over all edges but FOLLOWS, in either direction: ``hops``,
    ``node_ids`` and ``edge_ids``, which are NULL where work does not link the two.
    """
    _, edges = _graph(spark, data_dir)
    follows = F.col("type") == "FOLLOWS"
    pairs = edges.where(follows).select(F.col("src").alias("source"), F.col("dst").alias("target"))
    return shortest_paths(edges.where(~follows), pairs, least=False).select(
        F.col("source").alias("follower_id"), F.col("target").alias("followed_id"), "hops", "node_ids", "edge_ids")


def movie_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every node with its connected component, named by the component's least node id."""
    nodes, edges = _graph(spark, data_dir)
    return connected_components(nodes, edges)


def movie_graph_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every person and movie, to find the best-connected ones overall."""
    return page_ranks(*_graph(spark, data_dir))


def people_reach_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many nodes lie within one to four edges of each person, to find the best-placed people."""
    nodes, edges = _graph(spark, data_dir)
    return reach_estimates(nodes, edges, max_hops=4).join(select_nodes(nodes, "Person").select("id"), "id", "left_semi")


# ---------------------------------------------------------------------------------------------
# Documents

def movie_document_table(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """One document per Movie node: its cast (person, name, roles) and its sorted director ids."""
    movies = nodes.where(has_label("Movie")).select("id", "title", "released")
    names = nodes.select(F.col("id").alias("person_id"), "name")
    cast = edges.where(F.col("type") == "ACTED_IN") \
        .join(names, F.col("src") == F.col("person_id")) \
        .select("dst", "person_id", "edge_id", "name", "roles")
    docs = nest_children(movies, cast, "id", "dst", "cast",
                         sorted_structs(["person_id", "name", "roles"],
                                        [("person_id", "asc_nulls_last"),
                                         ("edge_id", "asc_nulls_last")]))
    directed = edges.where(F.col("type") == "DIRECTED") \
        .join(nodes.select(F.col("id").alias("src")), "src", "left_semi").select("dst", "src")
    return nest_children(docs, directed, "id", "dst", "directors",
                         F.array_sort(F.collect_set("src")))


def movie_cast_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Movie document table: each movie nesting its cast with roles and its directors."""
    out = _out(spark, out_dir, "movie_documents")
    nodes, edges = _pattern(spark, data_dir)
    return write_table(movie_document_table(nodes, edges), f"{out}/movies")


def _named_like_seed(spark: SparkSession, data_dir: str, person: str) -> DataFrame:
    """The nodes labelled Person as ``person_id`` and ``name``, and whether they bear the name of ``person``."""
    nodes = _nodes(spark, data_dir)
    name = nodes.where(F.col("id") == person).select("name").limit(1).scalar()
    return nodes.where(has_label("Person")).select(
        F.col("id").alias("person_id"), F.col("name").alias("person_name"),
        F.coalesce(F.col("name") == name, F.lit(False)).alias("seed"))


def coactor_counts(spark: SparkSession, data_dir: str, person: str = SEED) -> DataFrame:
    """How many movies and pairs of roles tie each actor to people named like ``person``.

    The seeds' edges are counted per movie first, so that the work follows the number of edges,
    not the number of pairs in a cast. An edge makes no pair with itself.
    """
    people = _named_like_seed(spark, data_dir, person)
    nodes = _nodes(spark, data_dir).select(F.col("id").alias("dst"))
    acted = (read_table(spark, data_dir, "movie_edges").where("type = 'ACTED_IN'")
             .join(people, F.col("src") == F.col("person_id")).join(nodes, "dst", "left_semi"))
    casts = acted.where("seed").groupBy("dst").agg(F.count("*").alias("seeds"))
    return (acted.join(casts, "dst").withColumn("pairs", F.col("seeds") - F.col("seed").cast("long"))
            .where("pairs > 0").groupBy(F.col("person_id").alias("coactor_id"), F.col("person_name").alias("coactor"))
            .agg(F.countDistinct("dst").alias("movies"), F.sum("pairs").alias("links")))


COACTOR_COUNTS_SQL = """
WITH acted AS (
  SELECT e.edge_id, e.dst, p.id, p.name FROM movie_edges e JOIN movie_nodes p ON p.id = e.src
  JOIN movie_nodes m ON m.id = e.dst WHERE e.type = 'ACTED_IN' AND list_contains(p.labels, 'Person'))
SELECT b.id AS coactor_id, any_value(b.name) AS coactor, count(DISTINCT b.dst) AS movies, count(*) AS links
FROM acted a JOIN acted b ON a.dst = b.dst AND a.edge_id <> b.edge_id
WHERE a.name = (SELECT name FROM movie_nodes WHERE id = 'p0') GROUP BY b.id
"""


def _two_hop_roles(spark: SparkSession, data_dir: str, person: str) -> DataFrame:
    """Pairs of edges from people named like ``person`` through a movie to each person, and their movies.

    One row per person and pair of edge types, edges taken either way. The first edges are counted
    per movie, so that the work follows the number of edges, not of pairs. An edge makes no pair
    with itself.
    """
    people = _named_like_seed(spark, data_dir, person)
    movies = select_nodes(_nodes(spark, data_dir), "Movie").select(F.col("id").alias("dst"))
    ends = (undirected(read_table(spark, data_dir, "movie_edges")).select("src", "dst", "type")
            .join(people, F.col("src") == F.col("person_id")).join(movies, "dst", "left_semi"))
    first = ends.where("seed").groupBy("dst", F.col("type").alias("role1")).agg(F.count("*").alias("n"))
    itself = (F.col("seed") & F.col("type").eqNullSafe(F.col("role1"))).cast("long")
    return (ends.join(first, "dst").withColumn("pairs", F.col("n") - itself).where("pairs > 0")
            .groupBy(F.col("person_id").alias("person2_id"), F.col("person_name").alias("person2_name"),
                     "role1", F.col("type").alias("role2"))
            .agg(F.sum("pairs").alias("pairs"), F.countDistinct("dst").alias("movies")))


def two_hop_counts(spark: SparkSession, data_dir: str, person: str = SEED) -> DataFrame:
    """How many pairs of edges lead from people named like ``person`` through a movie to each person."""
    return _two_hop_roles(spark, data_dir, person).drop("movies")


def two_hop_role_counts(spark: SparkSession, data_dir: str, person: str = SEED) -> DataFrame:
    """In how many movies, and by how many pairs of edges, people named like ``person`` meet each person."""
    return _two_hop_roles(spark, data_dir, person).select(
        F.col("person2_id").alias("person_id"), F.col("person2_name").alias("person_name"), "role1", "role2", "movies",
        F.col("pairs").alias("paths"))


TWO_HOP_ROLE_COUNTS_SQL = """
WITH v AS (SELECT e.* FROM movie_edges e SEMI JOIN movie_nodes a ON a.id = e.src SEMI JOIN movie_nodes b ON b.id = e.dst),
u AS (SELECT edge_id, type, src, dst FROM v UNION SELECT edge_id, type, dst, src FROM v),
t AS (SELECT u.*, p.name FROM u JOIN movie_nodes p ON p.id = u.src AND list_contains(p.labels, 'Person')
      JOIN movie_nodes m ON m.id = u.dst AND list_contains(m.labels, 'Movie'))
SELECT b.src AS person_id, any_value(b.name) AS person_name, a.type AS role1, b.type AS role2,
       count(DISTINCT b.dst) AS movies, count(*) AS paths
FROM t a JOIN t b ON a.dst = b.dst AND a.edge_id <> b.edge_id
WHERE a.name = (SELECT name FROM movie_nodes WHERE id = 'p0') GROUP BY b.src, role1, role2
"""


TWO_HOP_COUNTS_SQL = f"""
SELECT person2_id, person2_name, role1, role2, count(*) AS pairs FROM ({PERSON_TWO_HOP_SQL}) GROUP BY ALL
"""


def movie_credits_publish(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish movies and their credits as two flat tables of one version; returns the credits.

    A cast of any size is rows, never one array.
    """
    nodes = _nodes(spark, data_dir)
    movies = nodes.where(has_label("Movie"))
    credits = (read_table(spark, data_dir, "movie_edges")
               .join(movies.select(F.col("id").alias("dst")), "dst", "left_semi")
               .join(nodes.select(F.col("id").alias("src"), "name"), "src")
               .select(F.col("dst").alias("movie_id"), "edge_id", F.col("src").alias("person_id"), "name",
                       "type", "roles"))
    versions = TableVersions(spark, _out(spark, out_dir, "movie_credits_publish"))
    version = versions.commit({"movies": movies.select("id", "title", "released"), "credits": credits})
    return versions.read("credits", version)


MOVIE_CREDITS_PUBLISH_SQL = """
SELECT m.id AS movie_id, e.edge_id, p.id AS person_id, p.name, e.type, e.roles
FROM movie_edges e JOIN movie_nodes m ON m.id = e.dst AND list_contains(m.labels, 'Movie')
JOIN movie_nodes p ON p.id = e.src
"""
