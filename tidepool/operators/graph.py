"""Follower-graph joins and undamped PageRank.

Edges are rows ``src -> dst``; repeated rows are separate edges everywhere (paths, degrees and
rank shares count them again). A ranked graph has one row per node: ``node_id, rank,
neighbors`` with the out-links in link order, repeats kept.
"""

from __future__ import annotations

import re
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.session import list_children, materialize, path_exists, remove_owned, shuffle_partitions
from tidepool.sources.graph_text import read_adjacency, read_ranks, write_adjacency

_PATHS_PER_TASK = 2_000_000  # two-hop paths that fit into a task's memory while they are counted


def two_hop_paths(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``end_node, start_node`` for every pair of edges ``a -> b``, ``b -> c`` (one row per
    path: duplicates, round trips and direct friends are kept).

    A reduce-side equi-join on the middle node; adaptive execution splits a middle node with
    very many edges across tasks.
    """
    first = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    second = edges.select(F.col(src).alias("b"), F.col(dst).alias("c"))
    return first.join(second, "b").select(F.col("c").alias("end_node"), F.col("a").alias("start_node"))


def node_degrees(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node_id, out_degree, in_degree`` for every node, from one aggregation (each edge gives
    one row to its source and one to its target; no join)."""
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col(src).alias("node_id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                F.struct(F.col(dst).alias("node_id"), F.lit(0).alias("o"), F.lit(1).alias("i")),
            )
        ).alias("e")
    )
    return ends.groupBy(F.col("e.node_id").alias("node_id")).agg(
        F.sum("e.o").cast("bigint").alias("out_degree"), F.sum("e.i").cast("bigint").alias("in_degree")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every node of the links ``a, b``; a component is named by its smallest id.

    Alternates two steps until nothing changes (Kiveris et al. 2014): every node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself to the smallest. Links
    become stars around the smallest ids in a few rounds; each round is written to the checkpoint folder.
    Minima are combined before the shuffle and skewed joins are split, so a node with very many
    links is no bottleneck. Nodes that are linked only to themselves have no row.
    """
    current = materialize(_ordered(links.select("a", "b")), "links")
    seen = None
    while True:
        mark = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            break
        seen = mark
        both = current.union(current.select(F.col("b"), F.col("a")))
        lowest = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("low"))
        large_star = _ordered(current.join(lowest, F.col("a") == F.col("node")).select("b", "low"))
        smaller = large_star.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("low"))
        current = materialize(_ordered(
            large_star.join(smaller, F.col("b") == F.col("node")).select(F.col("a"), F.col("low").alias("b"))
            .union(smaller.select("node", "low"))), "links")
    stars = current.select(F.col("b").alias("id"), F.col("a").alias("component"))
    return stars.union(current.select("a", "a").distinct())


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, smaller id first, without links from a node to itself."""
    a, b = links.columns
    return links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where("a < b").distinct()


def friend_circles(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``user_id, circle_id, circle_size``: users linked by chains of mutual edges.

    A circle is named by its smallest user; a user without mutual edges is a circle of one. Both
    directions of an edge meet in one aggregation, so repeated edges are combined before the
    shuffle and no join is needed to find the mutual ones.
    """
    a, b = F.col(src), F.col(dst)
    mutual = (
        edges.where(a != b).groupBy(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
        .agg(F.bool_or(a < b).alias("up"), F.bool_or(a > b).alias("down")).where("up AND down")
    )
    users = edges.select(F.explode(F.array(a, b)).alias("user_id")).distinct()
    placed = materialize(
        users.join(connected_components(mutual).withColumnRenamed("id", "user_id"), "user_id", "left")
        .select("user_id", F.coalesce("component", "user_id").alias("circle_id")), "circles")
    sizes = placed.groupBy("circle_id").agg(F.count(F.lit(1)).alias("circle_size"))
    return placed.join(sizes, "circle_id").select("user_id", "circle_id", "circle_size")


def follower_triangles(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``user_id, n_contacts, n_triangles, clustering``: how many of a user's contacts are linked with each other.

    Users are linked if one follows the other. Each link points from the user with fewer contacts to
    the one with more, and a triangle is found only at its user with the fewest. There no user has
    more than the square root of twice the number of links to pair up, so popular accounts are no
    bottleneck and still count in full.
    """
    a, b = F.col(src), F.col(dst)
    links = materialize(
        edges.where(a != b).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct(), "contacts")
    contacts = links.select(F.explode(F.array("a", "b")).alias("user_id")).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_contacts"))
    place = F.struct("n_contacts", "user_id")
    ranked = (
        links.join(contacts.select(F.col("user_id").alias("a"), place.alias("a_place")), "a")
        .join(contacts.select(F.col("user_id").alias("b"), place.alias("b_place")), "b")
    )
    arcs = materialize(ranked.select(
        F.least("a_place", "b_place").alias("low"), F.greatest("a_place", "b_place").alias("high")), "arcs")
    pairs = arcs.withColumnRenamed("high", "middle").join(arcs, "low").where("middle < high")
    triangles = pairs.join(arcs.withColumnRenamed("low", "middle"), ["middle", "high"])
    corners = triangles.select(F.explode(F.array("low.user_id", "middle.user_id", "high.user_id")).alias("user_id"))
    counted = corners.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_triangles"))
    n, found = F.coalesce("n_contacts", F.lit(0)), F.coalesce("n_triangles", F.lit(0))
    return (
        edges.select(F.explode(F.array(a, b)).alias("user_id")).distinct()
        .join(contacts, "user_id", "left").join(counted, "user_id", "left")
        .select("user_id", n.alias("n_contacts"), found.alias("n_triangles"),
                F.when(n >= 2, found / (n * (n - 1) / 2)).alias("clustering"))
    )


def follower_reach(edges: DataFrame, steps: int = 3, src: str = "src", dst: str = "dst", lg_k: int = 12) -> DataFrame:
    """``user_id, reach``: about how many others a user's post gets to when followers pass it on ``steps`` times.

    Every user starts with a sketch of a set that holds only the user, and in each step adds the
    sketches of all followers. A sketch takes at most ``2 ** lg_k`` bytes however many users it
    stands for, and far less for a few. Its standard error is 1.04 / sqrt(2 ** lg_k), 1.6% by default.
    """
    a, b = F.col(src), F.col(dst)
    follows = materialize(edges.where(a != b).select(a.alias("follower"), b.alias("author")).distinct(), "followers")
    users = edges.select(F.explode(F.array(a, b)).alias("user_id"))
    reached = users.groupBy("user_id").agg(F.hll_sketch_agg("user_id", lg_k).alias("audience"))
    for _ in range(steps):
        reached = materialize(reached, "audiences")
        passed_on = follows.join(reached, F.col("follower") == F.col("user_id")).select("author", "audience")
        reached = reached.union(passed_on).groupBy("user_id").agg(F.hll_union_agg("audience").alias("audience"))
    others = F.hll_sketch_estimate("audience") - 1  # the author is always in the set
    return reached.select("user_id", others.cast("double").alias("reach"))


def _spread_lowest(arcs: DataFrame, start: DataFrame) -> DataFrame:
    """``node_id, label``: the lowest label of ``start`` from which the arcs ``a -> b`` lead to each node.

    Only nodes whose label changed pass it on. Nodes that no label reaches have no row.
    """
    # Arcs never change and outweigh the labels: deal them out by their start once for all rounds.
    arcs = arcs.select("a", "b").repartition(shuffle_partitions(arcs.sparkSession), "a").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        labels = materialize(start.select("node_id", "label", F.lit(True).alias("fresh")), "labels")
        while not labels.where("fresh").isEmpty():
            told = arcs.join(labels.where("fresh"), F.col("a") == F.col("node_id")).select("b", "label", "fresh")
            lowest = F.min(F.struct("label", "fresh"))  # a label that a node already had is not fresh
            labels = materialize(
                labels.withColumn("fresh", F.lit(False)).union(told).groupBy("node_id").agg(lowest.alias("l"))
                .select("node_id", "l.label", "l.fresh"), "labels")
    finally:
        arcs.unpersist()
    return labels.select("node_id", "label")


def strong_components(links: DataFrame) -> DataFrame:
    """``node_id, component``: nodes of the links ``a -> b`` that reach each other, named by the smallest.

    Every node takes the lowest id that leads to it. The nodes of one such id that also lead back to
    it are its component; links between different ids or with a finished node then go. The first
    pass starts from the busiest node alone, which as a rule finishes the large core at once. Later
    passes start from all nodes and finish at least every component that no other leads into. Nodes
    without a row are components of their own.
    """
    arcs = materialize(links.where("a <> b").select("a", "b").distinct(), "arcs")
    done = links.sparkSession.createDataFrame([], arcs.select(F.col("a").alias("node_id"), F.col("a").alias("label")).schema)
    busiest = node_degrees(arcs, "a", "b").orderBy(F.desc(F.col("in_degree") * F.col("out_degree")), "node_id").limit(1)
    start = busiest.select("node_id", F.col("node_id").alias("label"))
    while not arcs.isEmpty():
        lowest = _spread_lowest(arcs, start)
        inside = materialize(
            arcs.join(lowest.toDF("a", "from_label"), "a", "left").join(lowest.toDF("b", "to_label"), "b", "left")
            .where(F.col("from_label").eqNullSafe(F.col("to_label"))).select("a", "b", "from_label"), "arcs")
        back = inside.where("from_label IS NOT NULL").select(F.col("b").alias("a"), F.col("a").alias("b"))
        finished = _spread_lowest(back, lowest.where("node_id = label"))
        done = done.union(finished)
        open_arcs = inside.join(finished.select(F.col("node_id").alias("a")), "a", "left_anti").join(
            finished.select(F.col("node_id").alias("b")), "b", "left_anti").select("a", "b")
        # A node that nothing leads to, or that leads nowhere, is a component of its own.
        arcs = materialize(
            open_arcs.join(open_arcs.select(F.col("b").alias("a")), "a", "left_semi")
            .join(open_arcs.select(F.col("a").alias("b")), "b", "left_semi").select("a", "b"), "arcs")
        start = arcs.select(F.col("a").alias("node_id"), F.col("a").alias("label")).distinct()
    names = done.groupBy("label").agg(F.min("node_id").alias("component"))
    return done.join(names, "label").select("node_id", "component")


def page_bow_tie(graph: DataFrame) -> DataFrame:
    """``node_id, component_id, component_size, region``: the large-scale structure of a link graph.

    The core is the largest set of pages that all reach each other (among equals, the one with the
    smallest page). Pages leading to it are ``in``, pages it leads to ``out``, the rest ``other``.
    Takes about as many rounds as the longest of the shortest ways between pages.
    """
    links = graph.select(F.col("node_id").alias("a"), F.explode("neighbors").alias("b")).dropna()
    pages = graph.select("node_id").union(links.select("b")).dropna().distinct()
    placed = materialize(
        pages.join(strong_components(links), "node_id", "left")
        .select("node_id", F.coalesce("component", "node_id").alias("component_id")), "components")
    sizes = placed.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    core = sizes.orderBy(F.desc("component_size"), "component_id").limit(1).select("component_id")
    start = materialize(placed.join(core, "component_id", "left_semi").select("node_id", F.lit(0).alias("label")), "core")
    arcs = materialize(links.where("a <> b").distinct(), "arcs")
    after = _spread_lowest(arcs, start).select("node_id", F.lit(True).alias("after"))
    before = _spread_lowest(arcs.select(F.col("b").alias("a"), F.col("a").alias("b")), start).select(
        "node_id", F.lit(True).alias("before"))
    region = (F.when(F.col("before") & F.col("after"), "core").when(F.col("before"), "in")
              .when(F.col("after"), "out").otherwise("other"))
    return (
        placed.join(sizes, "component_id").join(after, "node_id", "left").join(before, "node_id", "left")
        .select("node_id", "component_id", "component_size", region.alias("region"))
    )


def two_hop_path_count(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``n_paths``: number of two-hop paths, the sum over nodes of in-degree times out-degree,
    without listing the paths."""
    return node_degrees(edges, src, dst).agg(
        F.coalesce(F.sum(F.col("in_degree") * F.col("out_degree")), F.lit(0)).cast("bigint").alias("n_paths")
    )


def friend_suggestions(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``user_id, candidate_id, n_paths``: friends of friends not yet followed.

    Paths ``a -> b -> c`` with ``c != a`` and no edge ``a -> c``, counted per ``(a, c)``.
    Repeated edges are first collapsed into weights, so the join multiplies counts instead of
    rows. A small edge list can have very many paths, and one popular middle node most of them.
    The tasks are therefore as many as the paths need, and a node with many paths is sliced by
    its followers. Existing edges are counted along with the paths and drop their pair.
    """
    weighted = materialize(
        edges.groupBy(F.col(src).alias("s"), F.col(dst).alias("d")).agg(F.count(F.lit(1)).alias("m")), "follows")
    through = F.col("in_degree") * F.col("out_degree")
    middles = materialize(node_degrees(weighted, "s", "d").where(through > 0).select(
        F.col("node_id").alias("b"), through.alias("n"),
        F.least(F.col("in_degree"), F.ceil(through / _PATHS_PER_TASK)).alias("slices")), "middles")
    tasks = max(shuffle_partitions(edges.sparkSession), (middles.agg(F.sum("n")).first()[0] or 0) // _PATHS_PER_TASK + 1)
    slices = middles.select("b", "slices")
    first = weighted.select(F.col("s").alias("a"), F.col("d").alias("b"), F.col("m").alias("m1")).join(slices, "b").select(
        "a", "b", "m1", F.pmod(F.xxhash64("a"), "slices").alias("slice"))
    second = weighted.select(F.col("s").alias("b"), F.col("d").alias("c"), F.col("m").alias("m2")).join(slices, "b").select(
        "b", "c", "m2", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"))
    paths = first.repartition(tasks, "b", "slice").join(second, ["b", "slice"]).where(F.col("a") != F.col("c"))
    followed = weighted.select(F.col("s").alias("a"), F.col("d").alias("c"), F.lit(None).cast("long").alias("n"))
    counted = paths.select("a", "c", (F.col("m1") * F.col("m2")).alias("n")).union(followed).repartition(tasks, "a").groupBy(
        "a", "c").agg(F.sum("n").alias("n_paths"), F.bool_or(F.col("n").isNull()).alias("followed"))
    return counted.where(~F.col("followed")).select(
        F.col("a").alias("user_id"), F.col("c").alias("candidate_id"), "n_paths")


def edges_to_ranked_graph(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node_id, rank, neighbors``: every node of the edge list with rank ``1/N`` and its
    targets sorted ascending (repeats and self-loops kept; empty for nodes without out-edges)."""
    nodes = edges.select(F.explode(F.array(F.col(src), F.col(dst))).alias("node_id")).distinct()
    n_nodes = nodes.agg(F.count(F.lit(1))).scalar()
    out_links = edges.groupBy(F.col(src).alias("node_id")).agg(
        F.sort_array(F.collect_list(F.col(dst))).alias("neighbors")
    )
    empty = F.array().cast(T.ArrayType(edges.schema[dst].dataType))
    graph = nodes.join(out_links, "node_id", "left")
    return graph.select(
        "node_id",
        (F.lit(1.0) / n_nodes.cast("double")).alias("rank"),
        F.coalesce(F.col("neighbors"), empty).alias("neighbors"),
    )


def complete_graph(graph: DataFrame) -> DataFrame:
    """The graph plus every node that appears only as a link target (rank 0, no links)."""
    targets = graph.select(F.explode("neighbors").alias("node_id")).distinct()
    missing = targets.join(graph.select("node_id"), "node_id", "left_anti")
    element_type = graph.schema["neighbors"].dataType.elementType
    extra = missing.select(
        "node_id", F.lit(0.0).alias("rank"), F.array().cast(T.ArrayType(element_type)).alias("neighbors")
    )
    return graph.select("node_id", "rank", "neighbors").unionByName(extra)


def _propagate(ranks: DataFrame, links: DataFrame) -> DataFrame:
    """New ranks from one round: each node splits its rank evenly over its links (a repeated
    link takes a share per occurrence) and every node sums what it receives; nodes without
    in-links get 0."""
    shares = ranks.join(links, "node_id").select(
        F.explode("neighbors").alias("target"),
        (F.col("rank") / F.size("neighbors")).alias("share"),
    )
    received = shares.groupBy("target").agg(F.sum("share").alias("received"))
    return links.join(received, links["node_id"] == received["target"], "left").select(
        links["node_id"], F.coalesce(F.col("received"), F.lit(0.0)).alias("rank"), links["neighbors"]
    )


def pagerank_step(graph: DataFrame) -> DataFrame:
    """``node_id, rank, neighbors`` after one undamped round over the completed graph."""
    full = complete_graph(graph)
    return _propagate(full.select("node_id", "rank"), full.select("node_id", "neighbors"))


def latest_round(spark, out_dir: str, up_to: int | None = None) -> tuple[int, str] | None:
    """Number and folder of the latest completely written round under ``out_dir``, if any."""
    done = []
    for name in list_children(spark, out_dir):
        m = re.fullmatch(r"round-(\d+)-[0-9a-f]+", name)
        path = f"{out_dir.rstrip('/')}/{name}"
        if m and (up_to is None or int(m[1]) <= up_to) and path_exists(spark, f"{path}/_SUCCESS"):
            done.append((int(m[1]), path))
    return max(done, default=None)


def pagerank(graph: DataFrame, iterations: int, out_dir: str, resume: bool = True) -> DataFrame:
    """Undamped PageRank for ``iterations`` rounds, written round by round.

    Each round's ranked graph is written to a new folder ``out_dir/round-NNNN-<id>`` as adjacency
    text and the next round reads its ranks back from there, which cuts the lineage and makes every
    round durable. With ``resume``, a run finds the latest complete round in ``out_dir`` and carries
    on from it, giving the same final ranks; a round that was being written when a run stopped is
    ignored and written anew. Rounds written by this run are removed once the following round is
    complete; those of other runs are never touched. Links stay cached between rounds.

    Returns the final ``node_id, rank, neighbors`` (zero rounds: the completed input graph).
    """
    spark = graph.sparkSession
    id_type = graph.schema["node_id"].dataType.simpleString()
    full = complete_graph(graph)
    if iterations <= 0:
        return full
    # Links never change: hash-partition them by node once and keep them cached, so every
    # round's joins on node_id shuffle only the (small) rank rows and received shares.
    n_parts = shuffle_partitions(spark)
    links = full.select("node_id", "neighbors").repartition(n_parts, "node_id").persist(
        StorageLevel.MEMORY_AND_DISK)
    done, path = (latest_round(spark, out_dir, iterations) if resume else None) or (0, None)
    ranks = read_ranks(spark, path, id_type) if path else full.select("node_id", "rank")
    own = None  # the latest round that this run has written
    try:
        for i in range(done + 1, iterations + 1):
            path = f"{out_dir.rstrip('/')}/round-{i:04d}-{uuid.uuid4().hex[:12]}"
            write_adjacency(_propagate(ranks, links), path)
            if own:
                remove_owned(spark, own)
            own = path
            ranks = read_ranks(spark, path, id_type)
    finally:
        links.unpersist()
    return read_adjacency(spark, path, id_type)
