"""Property-graph operators over a node table and an edge table.

Nodes are ``(id, labels array<string>, ...properties)`` and edges ``(edge_id, src, dst, type,
...properties)``, with parallel edges allowed. Pattern matches are joins; traversals are
breadth-first frontier loops in which every round is a join against the adjacency table, an
aggregation per reached node and an anti join against what was already visited. The driver only
sees one small count per round, and each round's state is checkpointed to the shared checkpoint
folder so the plan does not grow with the number of rounds and a lost executor only repeats one
round.

Within one path no edge repeats, but nodes may; edges are therefore compared by ``edge_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from multimodel.operators.integrity import assert_primary_key
from multimodel.operators.sketches import lg_k_for
from multimodel.session import new_location
from multimodel.sources.sinks import Checked, write_table

#: Edges of one node that lie together; a node with more has its edges in several slices.
SLICE_EDGES = 100_000

#: Nodes that searches for many pairs share; each is one bit of a positive long.
HUBS = 63


def valid_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges whose ``src`` and ``dst`` are both node ids (exact comparison)."""
    ids = nodes.select("id")
    return (edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
            .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
            .select(*edges.columns))


def check_edges(nodes: DataFrame, edges: DataFrame) -> Checked:
    """Check that node ids are unique, and reject edges with a ``missing`` endpoint."""
    assert_primary_key(nodes, ["id"], "nodes")
    ids = nodes.select("id").withColumn("_node", F.lit(True))
    flagged = (edges.join(ids.withColumnRenamed("id", "src").withColumnRenamed("_node", "_src"),
                          "src", "left")
               .join(ids.withColumnRenamed("id", "dst").withColumnRenamed("_node", "_dst"),
                     "dst", "left"))
    ok = F.col("_src").isNotNull() & F.col("_dst").isNotNull()
    missing = (F.when(F.col("_src").isNull() & F.col("_dst").isNull(), "both")
               .when(F.col("_src").isNull(), "src").otherwise("dst"))
    return Checked.of(flagged, ok, edges.columns, [*edges.columns, missing.alias("missing")])


def undirected(edges: DataFrame) -> DataFrame:
    """Each edge in both directions, keeping its ``edge_id``; a self-loop is listed once.

    Adds ``forward`` (true in the stored direction).
    """
    stored = F.struct("src", "dst", F.lit(True).alias("forward"))
    turned = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(False).alias("forward"))
    ways = F.when(F.col("src") != F.col("dst"), F.array(stored, turned)).otherwise(F.array(stored))
    others = [c for c in edges.columns if c not in ("src", "dst")]
    return (edges.select(*others, F.explode(ways).alias("way"))
            .select(*(f"way.{c}" if c in ("src", "dst") else c for c in edges.columns), "way.forward"))


def has_label(label: str, labels: str | Column = "labels") -> Column:
    labels = F.col(labels) if isinstance(labels, str) else labels
    return F.coalesce(F.array_contains(labels, label), F.lit(False))


def select_nodes(nodes: DataFrame, label: str | None = None, cond: Column | None = None) -> DataFrame:
    """Nodes carrying ``label`` (any label if None) and matching ``cond`` (NULL never matches)."""
    keep = has_label(label) if label else F.lit(True)
    if cond is not None:
        keep = keep & F.coalesce(cond, F.lit(False))
    return nodes.where(keep)


def label_counts(nodes: DataFrame) -> DataFrame:
    """Nodes per distinct label set; labels are sorted so their stored order does not matter."""
    return nodes.groupBy(F.sort_array("labels").alias("labels")) \
        .agg(F.count(F.lit(1)).alias("nodes"))


def detach_delete(nodes: DataFrame, edges: DataFrame, cond: Column) -> tuple[DataFrame, DataFrame]:
    """Delete the nodes matching ``cond`` and every edge touching them (dangling edges stay)."""
    gone = nodes.where(F.coalesce(cond, F.lit(False))).select("id")
    kept_nodes = nodes.join(gone, "id", "left_anti")
    kept_edges = (edges.join(gone.withColumnRenamed("id", "src"), "src", "left_anti")
                  .join(gone.withColumnRenamed("id", "dst"), "dst", "left_anti")
                  .select(*edges.columns))
    return kept_nodes, kept_edges


def _sliced(both: DataFrame) -> DataFrame:
    """Add ``slice``, the slice of ``src`` that an edge lies in, and ``slices``, how many ``dst`` has.

    A node has one slice for every ``SLICE_EDGES`` edges begun, so the edges of a hub lie in many
    partitions. ``both`` holds every edge in both directions. Checkpointing keeps the partitioning,
    so each round's join with the frontier shuffles only the frontier, never the edges.
    """
    # Reading the counts back as a table lets Spark split a hub's edges in the joins below.
    counts = write_table(
        both.groupBy("src").agg(F.ceil(F.count(F.lit(1)) / SLICE_EDGES).cast("int").alias("slices")),
        new_location(both.sparkSession, "graph-slices"))
    return (both.join(counts.withColumnRenamed("slices", "own"), "src")
            .join(counts.withColumnRenamed("src", "dst"), "dst")
            .select(*both.columns, "slices",
                    F.pmod(F.xxhash64(*both.columns), F.col("own")).cast("int").alias("slice"))
            .repartition("src", "slice"))


def _adjacency(edges: DataFrame) -> DataFrame:
    """Edges both ways with their ids, in slices."""
    return _sliced(undirected(edges).select("src", "dst", "edge_id"))


def _follow(frontier: DataFrame, adj: DataFrame) -> DataFrame:
    """Rows ``f`` of the frontier (``id``, ``slices``, ...) with each of their edges ``a``."""
    asked = frontier.withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    return asked.alias("f").join(adj.alias("a"), (F.col("f.id") == F.col("a.src"))
                                 & (F.col("f.slice") == F.col("a.slice")))


def _union(pieces: list[DataFrame]) -> DataFrame:
    out = pieces[0]
    for piece in pieces[1:]:
        out = out.unionByName(piece)
    return out


def _grow(pieces: list[DataFrame], piece: DataFrame, every: int = 8) -> list[DataFrame]:
    """Add one checkpointed round to a visited set kept as a union of rounds.

    Each round is already materialised, so the set needs no checkpoint of its own; every few
    rounds the pieces are folded into one checkpoint so that the plan stays small.
    """
    pieces = pieces + [piece]
    return [_cut(_union(pieces))] if len(pieces) >= every else pieces


def _cut(df: DataFrame) -> DataFrame:
    """Materialise a loop's state in the checkpoint folder and drop its lineage.

    A checkpoint keeps the hash partitioning of what it stores, and so does a union of equally
    partitioned inputs. The visited sets therefore start partitioned by id, and each round's
    newly reached nodes come out of an aggregation by id: the anti join against everything
    visited so far shuffles only the new candidates.
    """
    return df.checkpoint(eager=True)


def bfs_distances(edges: DataFrame, seed: str, max_hops: int | None = None) -> DataFrame:
    """``(id, hops)``: least number of edges from ``seed`` to each reachable node, direction ignored.

    The seed has hops 0. Stops on an empty frontier or after ``max_hops`` rounds.
    """
    adj = _cut(_adjacency(edges))
    start = _seeded(adj.sparkSession.createDataFrame([(seed,)], "seed string"), adj)
    frontier = _cut(start.select("id", "slices", F.lit(0).alias("hops")).repartition("id"))
    visited = [frontier.select("id", "hops")]
    hop = 0
    while max_hops is None or hop < max_hops:
        hop += 1
        reached = (_follow(frontier, adj).select(F.col("a.dst").alias("id"), "a.slices")
                   .groupBy("id").agg(F.max("slices").alias("slices"))
                   .join(_union(visited).select("id"), "id", "left_anti"))
        frontier = _cut(reached)
        if frontier.isEmpty():
            break
        visited = _grow(visited, frontier.select("id", F.lit(hop).alias("hops")))
    return _union(visited)


def _seeded(seeds: DataFrame, adj: DataFrame) -> DataFrame:
    """``seed``, the same node as ``id``, and its number of slices, for every distinct seed."""
    slices = adj.groupBy(F.col("src").alias("seed")).agg((F.max("slice") + 1).alias("slices"))
    return (seeds.select(F.col(seeds.columns[0]).alias("seed")).where("seed is not null").distinct()
            .join(slices, "seed", "left").select("seed", F.col("seed").alias("id"), F.coalesce("slices", F.lit(1)).alias("slices")))


def reachable_from(edges: DataFrame, seeds: DataFrame, max_hops: int) -> DataFrame:
    """``(seed, id)``: distinct nodes at the end of some path of 1 to ``max_hops`` edges from each seed.

    ``seeds`` has one column of node ids; all of them are searched together. Direction is ignored
    and no edge is used twice. For every node but the seed this is breadth-first distance. The seed
    belongs to its own result only if it lies on a cycle of at most ``max_hops`` distinct edges (a
    closed trail through it always contains such a cycle). Each reached node records its branch, the
    seed neighbour its search came through, and the tree edge that first reached it; the shortest
    cycle through the seed is then the least ``d(u) + d(v) + 1`` over non-tree edges whose ends lie
    in different branches (the seed being a branch of its own), or 1 for a self-loop on the seed.
    State is one row per seed and node.
    """
    adj = _cut(_adjacency(edges))
    unknown = F.lit(None).cast("string")
    frontier = _cut(_seeded(seeds, adj).select("seed", "id", "slices", F.lit(0).alias("d"), unknown.alias("branch"),
                                               unknown.alias("tree_edge")).repartition("seed", "id"))
    pieces = [frontier]
    for hop in range(1, max_hops + 1):
        step = (_follow(frontier, adj)
                .select("f.seed", F.col("a.dst").alias("id"), "a.slices",
                        F.struct(F.coalesce(F.col("f.branch"), F.col("a.dst")).alias("branch"),
                                 F.col("a.edge_id").alias("edge")).alias("via"))
                .join(_union(pieces).select("seed", "id"), ["seed", "id"], "left_anti"))
        frontier = _cut(step.groupBy("seed", "id").agg(F.max("slices").alias("slices"), F.min("via").alias("via")).select(
            "seed", "id", "slices", F.lit(hop).alias("d"), F.col("via.branch").alias("branch"),
            F.col("via.edge").alias("tree_edge")))
        if frontier.isEmpty():
            break
        pieces = _grow(pieces, frontier)
    visited = _union(pieces)
    near = visited.where(F.col("d") < max_hops)
    tree = visited.where(F.col("tree_edge").isNotNull()).select("seed", F.col("tree_edge").alias("edge_id"))
    u, v = near.alias("u"), near.alias("v")
    cycles = (edges.alias("e").join(u, F.col("e.src") == F.col("u.id"))
              .join(v, (F.col("e.dst") == F.col("v.id")) & (F.col("u.seed") == F.col("v.seed")))
              .where(~F.col("u.branch").eqNullSafe(F.col("v.branch"))
                     | ((F.col("e.src") == F.col("u.seed")) & (F.col("e.dst") == F.col("u.seed"))))
              .where(F.when(F.col("e.src") == F.col("e.dst"), 1).otherwise(F.col("u.d") + F.col("v.d") + 1) <= max_hops)
              .select("u.seed", "e.edge_id").join(tree, ["seed", "edge_id"], "left_anti"))
    return (visited.where(F.col("d") > 0).select("seed", "id")
            .unionByName(cycles.select("seed", F.col("seed").alias("id")).distinct()))


def reachable_within(edges: DataFrame, seed: str, max_hops: int) -> DataFrame:
    """``reachable_from`` for one seed; returns ``id``."""
    seeds = edges.sparkSession.createDataFrame([(seed,)], "seed string")
    return reachable_from(edges, seeds, max_hops).select("id")


def shortest_paths(edges: DataFrame, pairs: DataFrame, max_hops: int | None = None, least: bool = True) -> DataFrame:
    """One fewest-edge path for each distinct pair ``source``, ``target``, direction ignored.

    Returns ``source``, ``target``, ``node_ids``, ``edge_ids`` and ``hops``, which are null if there is
    no path (of at most ``max_hops`` edges, where given). Among shortest paths the least ``node_ids``
    wins, then the least ``edge_ids``. That takes a search around every source and target, which suits
    few pairs. For many, ``least=False`` takes any shortest path: the nodes with the most neighbours,
    through which most pairs are linked, are then searched from once for all pairs, and a pair has a
    search of its own only for shorter paths that avoid them.
    """
    # Of parallel edges, a path takes the least; self-loops are on no shortest path.
    links = (edges.where("src != dst").groupBy(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
             .agg(F.min("edge_id").alias("edge_id")))
    adj = _cut(_adjacency(links))
    pairs = _cut(pairs.select("source", "target").where("source is not null and target is not null").distinct())
    itself = pairs.where("source = target").select("source", "target", F.struct(
        F.array("source").alias("node_ids"), F.array().cast("array<string>").alias("edge_ids")).alias("path"))
    linked = adj.select("src").distinct()
    waiting = _cut(pairs.where("source <> target")
                   .join(linked.withColumnRenamed("src", "source"), "source", "left_semi")
                   .join(linked.withColumnRenamed("src", "target"), "target", "left_semi")
                   .select("source", "target", F.lit(max_hops).cast("int").alias("longest")))
    found = _paths_from_both_ends(adj, waiting) if least else _paths_by_hubs(adj, waiting)
    return (pairs.join(itself.unionByName(found), ["source", "target"], "left")
            .select("source", "target", "path.node_ids", "path.edge_ids", F.size("path.edge_ids").alias("hops"))
            .withColumn("hops", F.when(F.col("edge_ids").isNotNull(), F.col("hops"))))


def _paths_from_both_ends(adj: DataFrame, waiting: DataFrame) -> DataFrame:
    """``source``, ``target`` and the least shortest ``path`` of at most ``longest`` edges (null: any number).

    All pairs are searched together and from both ends: a round grows the search around all sources or
    around all targets, whichever has reached fewer nodes last, and a pair is done when its two searches
    meet. Each thus stays within about half the distance, where one from a single end would reach nearly
    everything. Searches end with their pairs, and pairs end with a search that finds nothing new.
    """
    nothing = F.array().cast("array<string>")
    waiting = waiting.where("longest is null or longest > 0")
    done = [waiting.limit(0).select("source", "target", F.struct(
        F.array("source").alias("node_ids"), nothing.alias("edge_ids")).alias("path"))]
    layers, visited, sizes = {}, {}, {}
    for end in ("source", "target"):
        layers[end] = _cut(_seeded(waiting.select(end), adj).select(
            "seed", "id", "slices", F.struct(F.array("id").alias("node_ids"), nothing.alias("edge_ids")).alias("path"))
            .repartition("seed", "id"))
        visited[end], sizes[end] = [layers[end].select("seed", "id")], layers[end].count()
    hops = 0
    while sizes["source"] and sizes["target"]:
        hops += 1
        end = min(sizes, key=sizes.get)
        node, edge = F.array("a.dst"), F.array("a.edge_id")
        nodes, steps = F.col("f.path.node_ids"), F.col("f.path.edge_ids")
        longer = ((nodes, node), (steps, edge)) if end == "source" else ((node, nodes), (edge, steps))
        reached = (_follow(layers[end], adj)
                   .select("f.seed", F.col("a.dst").alias("id"), "a.slices", F.struct(
                       F.concat(*longer[0]).alias("node_ids"), F.concat(*longer[1]).alias("edge_ids")).alias("path"))
                   .join(_union(visited[end]), ["seed", "id"], "left_anti")
                   .groupBy("seed", "id").agg(F.max("slices").alias("slices"), F.min("path").alias("path")))
        layers[end] = _cut(reached)
        visited[end] = _grow(visited[end], layers[end].select("seed", "id"))
        # A path of so many edges has a node in the last layer of both searches.
        s, t = layers["source"].alias("s"), layers["target"].alias("t")
        met = _cut(waiting.join(s, F.col("source") == F.col("s.seed"))
                   .join(t, (F.col("target") == F.col("t.seed")) & (F.col("s.id") == F.col("t.id")))
                   .groupBy("source", "target").agg(F.min(F.struct(
                       F.concat("s.path.node_ids", F.expr("slice(t.path.node_ids, 2, size(t.path.node_ids) - 1)")).alias("node_ids"),
                       F.concat("s.path.edge_ids", "t.path.edge_ids").alias("edge_ids"))).alias("path")))
        done = _grow(done, met)
        waiting = _cut(waiting.join(met, ["source", "target"], "left_anti")
                       .join(layers[end].select(F.col("seed").alias(end)).distinct(), end, "left_semi")
                       .where(F.col("longest").isNull() | (F.col("longest") > hops)).select("source", "target", "longest"))
        for side in layers:
            layers[side] = _cut(layers[side].join(waiting.select(F.col(side).alias("seed")).distinct(), "seed", "left_semi"))
            sizes[side] = layers[side].count()
    return _union(done)


def _hub_distances(adj: DataFrame) -> tuple[DataFrame, int]:
    """``id``, ``hop`` and ``hubs``: which of the ``HUBS`` nodes with the most neighbours lie just ``hop`` edges away.

    Each hub is one bit, so that all are searched from at once with one number per node and round. The
    second result has the bits of hubs whose component holds a cycle of an odd number of edges: an edge
    between two nodes equally far from the hub.
    """
    top = (adj.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("n"), (F.max("slice") + 1).alias("slices"))
           .orderBy(F.desc("n"), "id").limit(HUBS))
    bit = F.expr("shiftleft(1L, pos)")
    state = _cut(top.agg(F.collect_list(F.struct("id", "slices")).alias("top")).select(F.posexplode("top"))
                 .select("col.id", "col.slices", bit.alias("seen"), bit.alias("hubs"), F.lit(0).cast("long").alias("odd")))
    rounds, odd, more = [], 0, not state.isEmpty()
    while more:
        rounds.append(state.where("hubs != 0").select("id", F.lit(len(rounds)).alias("hop"), "hubs"))
        sent = _follow(state.where("hubs != 0").select("id", "slices", "hubs"), adj).select(
            F.col("a.dst").alias("id"), "a.slices", F.col("f.hubs").alias("sent"))
        state = _cut(state.drop("odd").unionByName(sent, allowMissingColumns=True).groupBy("id").agg(
            F.max("slices").alias("slices"), *(F.coalesce(F.bit_or(c), F.lit(0)).alias(c) for c in ("seen", "hubs", "sent")))
            .selectExpr("id", "slices", "seen | sent AS seen", "sent & ~seen AS hubs", "sent & hubs AS odd"))
        more, cycles = state.agg(F.max(F.col("hubs") != 0), F.bit_or("odd")).first()
        odd |= cycles
    return (_union(rounds) if rounds else state.select("id", F.lit(0).alias("hop"), "hubs")), odd


def _paths_by_hubs(adj: DataFrame, waiting: DataFrame) -> DataFrame:
    """``source``, ``target`` and any shortest ``path`` of at most ``longest`` edges (null: any number).

    The shortest way through a hub is known from both ends' distances to it. A shorter path can only
    avoid all hubs, and is looked for among the other nodes. Without odd cycles all paths between two
    nodes are even or all are odd, so such a path is shorter by two edges at least.
    """
    away, odd = _hub_distances(adj)
    near, far = (away.select(F.col("id").alias(end), F.col("hop").alias(f"{end}_hop"), F.col("hubs").alias(f"{end}_hubs"))
                 for end in ("source", "target"))
    shared = F.col("source_hubs").bitwiseAND(F.col("target_hubs"))
    # A pair that has a hub at one end is followed from the other end only.
    through = (waiting.join(near, "source").join(far, "target").where(shared != 0).groupBy("source", "target").agg(F.min(F.struct(
        (F.col("source_hop") + F.col("target_hop")).alias("hops"), F.least("source_hop", "target_hop").alias("nearer"),
        shared.bitwiseAND(-shared).alias("hub"), "source_hop", "target_hop")).alias("via")))
    known = _cut(waiting.join(through, ["source", "target"], "left").select("source", "target", "longest", "via.*"))
    shorter = F.col("hops") - F.when(F.col("hub").bitwiseAND(F.lit(odd)) != 0, 1).otherwise(2)
    hubs = away.where("hop = 0").select("id")
    others = (adj.join(F.broadcast(hubs.withColumnRenamed("id", "src")), "src", "left_anti")
              .join(F.broadcast(hubs.withColumnRenamed("id", "dst")), "dst", "left_anti").select(*adj.columns))
    # A hub reaches its whole component: ends that share none are linked only where no hub is.
    apart = known.where("hops is null").join(near, "source", "left_anti").join(far, "target", "left_anti").select(*known.columns)
    direct = _cut(_paths_from_both_ends(others, _cut(known.where("nearer > 0").unionByName(apart).select(
        "source", "target", F.least("longest", shorter).alias("longest")))))
    known = _cut(known.where("hops <= coalesce(longest, hops)").join(direct, ["source", "target"], "left_anti"))

    # Walk from each end to the pair's hub, one edge nearer in each round.
    ends = known.select("hub", F.explode(F.array(*(F.struct(F.col(end).alias("seed"), F.col(f"{end}_hop").alias("left"))
                                                   for end in ("source", "target")))).alias("end")).select("end.*", "hub").distinct()
    walks = _cut(ends.join(_seeded(ends.select("seed"), adj), "seed").select(
        "seed", "hub", "left", "id", "slices", F.array("id").alias("nodes"), F.array().cast("array<string>").alias("steps")))
    arrived = []
    while not walks.isEmpty():
        arrived = _grow(arrived, walks.where("left = 0").select("seed", "hub", "nodes", "steps"))
        nearer = away.select(F.col("id").alias("dst"), (F.col("hop") + 1).alias("left"), "hubs")
        # Walks to the same hub go on together from a node where they meet.
        ahead = (_follow(walks.where("left > 0").select("id", "slices", "hub", "left").distinct(), adj)
                 .select("f.id", "f.hub", "f.left", "a.dst", "a.edge_id", "a.slices")
                 .join(nearer, ["dst", "left"]).where(F.col("hub").bitwiseAND(F.col("hubs")) != 0)
                 .groupBy("id", "hub").agg(F.min(F.struct("dst", "edge_id", "slices")).alias("to")))
        walks = _cut(walks.drop("slices").join(ahead, ["id", "hub"]).select(
            "seed", "hub", (F.col("left") - 1).alias("left"), F.col("to.dst").alias("id"), "to.slices",
            F.concat("nodes", F.array("to.dst")).alias("nodes"), F.concat("steps", F.array("to.edge_id")).alias("steps")))
    if not arrived:
        return direct
    there, back = (_union(arrived).select(F.col("seed").alias(end), "hub", F.col("nodes").alias(f"{end}_nodes"),
                                          F.col("steps").alias(f"{end}_steps")) for end in ("source", "target"))
    return direct.unionByName(known.join(there, ["source", "hub"]).join(back, ["target", "hub"]).select("source", "target", F.struct(
        F.concat("source_nodes", F.expr("slice(reverse(target_nodes), 2, size(target_nodes) - 1)")).alias("node_ids"),
        F.concat("source_steps", F.reverse("target_steps")).alias("edge_ids")).alias("path")))


def shortest_path(edges: DataFrame, source: str, target: str) -> DataFrame:
    """``shortest_paths`` for one pair: ``node_ids``, ``edge_ids`` and ``hops``; no row if there is no path."""
    pair = edges.sparkSession.createDataFrame([(source, target)], "source string, target string")
    return shortest_paths(edges, pair).where("hops is not null").select("node_ids", "edge_ids", "hops")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)``: the least node id of each node's connected component.

    Each round a node takes the least label among itself and its neighbours (an aggregation
    combined on the map side), then the label of its label. A node whose label fell also passes the
    new one to the node that the old one names, and with it to all others that bear the old label:
    long paths thus take a few rounds in whatever order their ids come. Labels only fall and stay
    within a component, so the loop ends when no label changes, with every node holding its
    component's least id. Each node's previous label rides along, so spotting a change needs no
    extra join.
    """
    adj = _cut(_sliced(undirected(edges).where(F.col("src") != F.col("dst")).select("src", "dst").distinct()))
    slices = adj.groupBy(F.col("src").alias("id")).agg((F.max("slice") + 1).alias("slices"))
    state = _cut(nodes.select("id").join(slices, "id", "left")
                 .select("id", F.col("id").alias("component"), F.col("id").alias("old"),
                         F.coalesce("slices", F.lit(1)).alias("slices")))
    unknown = F.lit(None).cast("string").alias("old")
    while True:
        own = state.select("id", "component", F.col("component").alias("old"), "slices")
        offered = _follow(own, adj).select(F.col("a.dst").alias("id"), "f.component", unknown, "a.slices")
        passed = state.where(F.col("component") != F.col("old")).select(
            F.col("old").alias("id"), "component", unknown, F.lit(1).alias("slices"))
        spread = own.unionByName(offered).unionByName(passed).groupBy("id").agg(
            F.min("component").alias("component"), F.max("old").alias("old"), F.max("slices").alias("slices"))
        # The state is stored without a partitioning, so that Spark can split a label that most nodes bear.
        state = _cut(spread.alias("a").join(own.alias("b"), F.col("a.component") == F.col("b.id"), "left")
                     .select("a.id", F.least("a.component", "b.component").alias("component"), "a.old", "a.slices"))
        if state.where(F.col("component") != F.col("old")).isEmpty():
            return state.select("id", "component")


def page_ranks(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.005) -> DataFrame:
    """``(id, rank)``: PageRank of every node, direction ignored; the ranks sum to 1.

    Parallel edges count one by one, self-loops not at all. A node without edges spreads its rank over
    all nodes. No rank is off by more than ``tolerance``, relative to its exact value.

    Ranks are kept in units of what a node has without neighbours, which is known beforehand. Since the
    walk is the same both ways, its eigenvalues are real, and Chebyshev's weights on the last two rounds
    take about a quarter of the rounds of plain repetition. The loop ends on a bound of the error: what
    a round would still change stays, summed over all later rounds, below a multiple of ranks and degrees.
    """
    adj = _cut(_sliced(undirected(edges.where("src != dst")).groupBy("src", "dst").agg(F.count("*").alias("n"))
                       .select("src", "dst", "n")))
    linked = adj.groupBy(F.col("src").alias("id")).agg(F.sum("n").alias("degree"), (F.max("slice") + 1).alias("slices"))
    total = nodes.count()
    found = linked.agg(F.count("*").alias("nodes"), F.sum("degree").alias("ends")).first()
    per_end = found["nodes"] / (1 - damping) / (found["ends"] or 1)
    state = _cut(linked.withColumns({"rank": 1 + damping * per_end * F.col("degree"), "old": F.lit(0.0)}))
    weight = 1.0
    while found["nodes"]:
        sent = (_follow(state.select("id", "slices", (F.col("rank") / F.col("degree")).alias("share")), adj)
                .select(F.col("a.dst").alias("id"), (F.col("share") * F.col("n")).alias("received")))
        summed = state.unionByName(sent, allowMissingColumns=True).groupBy("id").agg(
            *(F.max(c).alias(c) for c in ("degree", "slices", "rank", "old")),
            (1 + damping * F.coalesce(F.sum("received"), F.lit(0.0))).alias("next"))
        summed = _cut(summed)
        change, most = summed.agg(
            F.max(F.abs(F.col("next") - F.col("rank")) / (1 + (1 - damping) * per_end * F.col("degree"))),
            F.max(per_end * F.col("degree") / F.greatest("rank", F.lit(1.0)))).first()
        if change * (1 + most) <= tolerance:
            break
        state = summed.select("id", "degree", "slices", (weight * (F.col("next") - F.col("old")) + F.col("old")).alias("rank"),
                              F.col("rank").alias("old"))
        weight = 1 / (1 - damping**2 * weight / (2 if weight == 1 else 4))
    else:
        summed = state
    alone = (1 - damping) / ((total - damping * (total - found["nodes"])) or 1)
    return (nodes.select("id").join(summed.select("id", "rank"), "id", "left")
            .select("id", (alone * F.coalesce("rank", F.lit(1.0))).alias("rank")))


def reach_estimates(nodes: DataFrame, edges: DataFrame, max_hops: int, max_relative_error: float = 0.1) -> DataFrame:
    """``(id, hops, nodes)``: about how many other nodes lie within 1 to ``max_hops`` edges of each node.

    Every node holds a sketch of the nodes within reach and takes over those of its neighbours once per
    hop, so that a round costs one sketch per edge however many nodes are within reach. Direction is
    ignored. Sketches are sized to put ``max_relative_error`` four standard errors out.
    """
    adj = _cut(_sliced(undirected(edges.where("src != dst")).select("src", "dst").distinct()))
    slices = adj.groupBy(F.col("src").alias("id")).agg((F.max("slice") + 1).alias("slices"))
    state = _cut(nodes.groupBy("id").agg(F.hll_sketch_agg("id", lg_k_for(max_relative_error, 4)).alias("within"))
                 .join(slices, "id", "left").select("id", "within", F.coalesce("slices", F.lit(1)).alias("slices")))
    rounds = []
    for hop in range(1, max_hops + 1):
        taken = _follow(state, adj).select(F.col("a.dst").alias("id"), "f.within", "a.slices")
        state = _cut(state.unionByName(taken).groupBy("id").agg(F.hll_union_agg("within").alias("within"),
                                                                F.max("slices").alias("slices")))
        rounds.append(state.select("id", F.lit(hop).alias("hops"), (F.hll_sketch_estimate("within") - 1).alias("nodes")))
    return _union(rounds)
