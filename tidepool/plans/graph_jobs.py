"""Graph jobs over the follower edges (``follows``) and the ranked page graph (``link_graph``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.operators import graph as ops
from tidepool.plans import tables
from tidepool.session import work_dir
from tidepool.sources.graph_text import read_adjacency, read_edge_list, write_adjacency
from tidepool.sources.sinks import tab_line, write_lines


def two_hop_paths(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  compression: str = "gzip") -> DataFrame:
    """Friends of friends: every two-hop path written as ``end_node TAB start_node`` text
    lines; the result is read back from the written files.

    There are far more paths than edges, so the text is compressed; ``compression="none"`` writes it plain."""
    path = out_dir or work_dir(spark, "two_hop_paths")
    paths = ops.two_hop_paths(tables.follows(spark, tables_dir))
    write_lines(paths.select(tab_line("end_node", "start_node").alias("line")), path, compression=compression)
    back = read_edge_list(spark, path, "bigint")
    return back.select(F.col("src").alias("end_node"), F.col("dst").alias("start_node"))


TWO_HOP_PATHS_SQL = """
SELECT b.followee_id AS end_node, a.follower_id AS start_node
FROM follows a JOIN follows b ON a.followee_id = b.follower_id
"""


def two_hop_path_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of two-hop paths in the follower graph, from degrees alone."""
    return ops.two_hop_path_count(tables.follows(spark, tables_dir))


TWO_HOP_PATH_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_paths
FROM follows a JOIN follows b ON a.followee_id = b.follower_id
"""


def node_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In- and out-degree of every user."""
    return ops.node_degrees(tables.follows(spark, tables_dir))


NODE_DEGREES_SQL = """
WITH ends AS (SELECT follower_id AS node_id, 1 AS o, 0 AS i FROM follows
              UNION ALL SELECT followee_id, 0, 1 FROM follows)
SELECT node_id, CAST(sum(o) AS BIGINT) AS out_degree, CAST(sum(i) AS BIGINT) AS in_degree
FROM ends GROUP BY node_id
"""


def friend_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts to suggest: friends of friends not yet followed, with the number of paths."""
    return ops.friend_suggestions(tables.follows(spark, tables_dir))


FRIEND_SUGGESTIONS_SQL = """
WITH direct AS (SELECT DISTINCT follower_id AS a, followee_id AS c FROM follows)
SELECT a.follower_id AS user_id, b.followee_id AS candidate_id, CAST(count(*) AS BIGINT) AS n_paths
FROM follows a JOIN follows b ON a.followee_id = b.follower_id
WHERE a.follower_id <> b.followee_id
  AND NOT EXISTS (SELECT 1 FROM direct d WHERE d.a = a.follower_id AND d.c = b.followee_id)
GROUP BY 1, 2
"""


def friend_circles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Circles of friends: users linked, directly or through others, by following each other."""
    return ops.friend_circles(tables.follows(spark, tables_dir))


FRIEND_CIRCLES_SQL = """
WITH RECURSIVE friends AS (
  SELECT DISTINCT a.follower_id AS a, a.followee_id AS b
  FROM follows a JOIN follows b ON a.followee_id = b.follower_id AND a.follower_id = b.followee_id
  WHERE a.follower_id <> a.followee_id),
circle(user_id, circle_id) USING KEY (user_id) AS (
  SELECT id, id FROM (SELECT follower_id AS id FROM follows UNION SELECT followee_id FROM follows)
  UNION
  SELECT f.b, min(c.circle_id)
  FROM circle c JOIN friends f ON f.a = c.user_id JOIN recurring.circle old ON old.user_id = f.b
  WHERE c.circle_id < old.circle_id GROUP BY f.b)
SELECT user_id, circle_id, CAST(count(*) OVER (PARTITION BY circle_id) AS BIGINT) AS circle_size FROM circle
"""


def follower_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely knit each user's surroundings are: contacts, triangles and clustering."""
    return ops.follower_triangles(tables.follows(spark, tables_dir))


FOLLOWER_TRIANGLES_SQL = """
WITH links AS (SELECT follower_id AS a, followee_id AS b FROM follows WHERE follower_id <> followee_id
               UNION SELECT followee_id, follower_id FROM follows WHERE follower_id <> followee_id),
users AS (SELECT follower_id AS user_id FROM follows UNION SELECT followee_id FROM follows),
contacts AS (SELECT a AS user_id, count(*) AS n FROM links GROUP BY a),
triangles AS (SELECT x.a AS user_id, count(*) // 2 AS t
              FROM links x JOIN links y ON y.a = x.b JOIN links z ON z.a = y.b AND z.b = x.a GROUP BY x.a)
SELECT user_id, coalesce(n, 0) AS n_contacts, coalesce(t, 0) AS n_triangles,
       CASE WHEN n >= 2 THEN coalesce(t, 0) / (n * (n - 1) / 2) END AS clustering
FROM users LEFT JOIN contacts USING (user_id) LEFT JOIN triangles USING (user_id)
"""


def follower_reach(spark: SparkSession, tables_dir: str, steps: int = 3) -> DataFrame:
    """Estimated number of users that a post by each user can reach in up to three steps."""
    return ops.follower_reach(tables.follows(spark, tables_dir), steps)


def page_bow_tie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page graph's core, the pages leading into it, those led to, and the rest."""
    return ops.page_bow_tie(tables.link_graph(spark, tables_dir))


PAGE_BOW_TIE_SQL = """
WITH RECURSIVE arcs AS (
  SELECT DISTINCT a, b FROM (SELECT node_id AS a, unnest(neighbors) AS b FROM link_graph) WHERE b IS NOT NULL),
pages AS (SELECT node_id FROM link_graph UNION SELECT b FROM arcs),
reach(a, b) AS (SELECT node_id, node_id FROM pages
                UNION SELECT r.a, x.b FROM reach r JOIN arcs x ON x.a = r.b),
placed AS (SELECT r.a AS node_id, min(r.b) AS component_id, count(*) AS component_size
           FROM reach r JOIN reach s ON s.a = r.b AND s.b = r.a GROUP BY r.a),
core AS (SELECT component_id AS id FROM placed ORDER BY component_size DESC, component_id LIMIT 1)
SELECT node_id, component_id, component_size,
       CASE WHEN component_id = id THEN 'core'
            WHEN (node_id, id) IN (SELECT (a, b) FROM reach) THEN 'in'
            WHEN (id, node_id) IN (SELECT (a, b) FROM reach) THEN 'out' ELSE 'other' END AS region
FROM placed, core
"""


def edges_to_ranked_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The follower graph as a ranked adjacency graph with uniform starting ranks."""
    return ops.edges_to_ranked_graph(tables.follows(spark, tables_dir))


_FOLLOWS_GRAPH = """
ids AS (SELECT follower_id AS node_id FROM follows UNION SELECT followee_id FROM follows),
outs AS (SELECT follower_id AS node_id, list_sort(list(followee_id)) AS neighbors FROM follows GROUP BY 1),
graph AS (SELECT ids.node_id, 1.0::DOUBLE / (SELECT count(*) FROM ids) AS rank,
                 coalesce(outs.neighbors, CAST([] AS BIGINT[])) AS neighbors
          FROM ids LEFT JOIN outs USING (node_id))"""

EDGES_TO_RANKED_GRAPH_SQL = f"WITH {_FOLLOWS_GRAPH} SELECT node_id, rank, neighbors FROM graph"


def _pagerank_rounds(graph_cte: str, iterations: int) -> str:
    """CTEs ``nodes``, ``links`` and ``r0 .. r<iterations>`` of undamped PageRank over a ranked
    graph named by ``graph_cte`` (target-only nodes added with rank 0)."""
    parts = [
        f"""nodes AS (
  SELECT node_id, rank, neighbors FROM {graph_cte}
  UNION ALL
  SELECT DISTINCT t AS node_id, 0.0::DOUBLE AS rank, CAST([] AS BIGINT[]) AS neighbors
  FROM (SELECT unnest(neighbors) AS t FROM {graph_cte})
  WHERE t NOT IN (SELECT node_id FROM {graph_cte}))""",
        "links AS (SELECT node_id AS src, unnest(neighbors) AS dst, len(neighbors) AS deg FROM nodes)",
        "r0 AS (SELECT node_id, rank FROM nodes)",
    ]
    for i in range(1, iterations + 1):
        parts.append(
            f"""r{i} AS MATERIALIZED (
  SELECT n.node_id, coalesce(s.x, 0.0::DOUBLE) AS rank FROM nodes n LEFT JOIN
  (SELECT l.dst, sum(r.rank / l.deg) AS x FROM links l JOIN r{i - 1} r ON r.node_id = l.src GROUP BY l.dst) s
  ON s.dst = n.node_id)"""
        )
    return ",\n".join(parts)


def pagerank(spark: SparkSession, tables_dir: str, iterations: int = 15, out_dir: str | None = None) -> DataFrame:
    """Fifteen undamped PageRank rounds over the link graph, each round written as adjacency
    text (a stopped run resumes from the latest round in ``out_dir``)."""
    return ops.pagerank(tables.link_graph(spark, tables_dir), iterations, out_dir or work_dir(spark, "pagerank"))


PAGERANK_SQL = f"""
WITH {_pagerank_rounds("link_graph", 15)}
SELECT n.node_id, r15.rank, n.neighbors FROM nodes n JOIN r15 USING (node_id)
"""


def pagerank_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One round of rank propagation over the link graph."""
    return ops.pagerank_step(tables.link_graph(spark, tables_dir))


PAGERANK_STEP_SQL = f"""
WITH {_pagerank_rounds("link_graph", 1)}
SELECT n.node_id, r1.rank, n.neighbors FROM nodes n JOIN r1 USING (node_id)
"""


def follows_pagerank(spark: SparkSession, tables_dir: str, iterations: int = 15,
                     out_dir: str | None = None) -> DataFrame:
    """PageRank over the follower graph: uniform start, fifteen undamped rounds."""
    graph = ops.edges_to_ranked_graph(tables.follows(spark, tables_dir))
    ranked = ops.pagerank(graph, iterations, out_dir or work_dir(spark, "follows_pagerank"))
    return ranked.select("node_id", "rank")


FOLLOWS_PAGERANK_SQL = f"""
WITH {_FOLLOWS_GRAPH},
{_pagerank_rounds("graph", 15)}
SELECT node_id, rank FROM r15
"""


def pagerank_top_nodes(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` highest-ranked pages after fifteen rounds (ties by node id)."""
    ranked = pagerank(spark, tables_dir)
    order = [F.col("rank").desc(), F.col("node_id").asc()]
    top = ranked.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), "node_id", "rank")


PAGERANK_TOP_NODES_SQL = f"""
WITH {_pagerank_rounds("link_graph", 15)},
p AS (SELECT CAST(row_number() OVER (ORDER BY rank DESC, node_id ASC) AS INTEGER) AS position, node_id, rank
      FROM r15)
SELECT position, node_id, rank FROM p WHERE position <= 100
"""


def ranked_graph_text_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The link graph written as adjacency text and read back with the adjacency reader."""
    path = out_dir or work_dir(spark, "ranked_graph_text")
    write_adjacency(tables.link_graph(spark, tables_dir), path)
    return read_adjacency(spark, path)


RANKED_GRAPH_TEXT_ROUNDTRIP_SQL = "SELECT node_id, rank, neighbors FROM link_graph"
