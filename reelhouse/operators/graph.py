"""Iterative graph traversal over an undirected edge DataFrame.

Both algorithms are rounds of joins and aggregates on the edge list.  Each round's
result is written to the shared folder (``spark.checkpoint.dir``), so lineage stays one
round deep and a lost executor recomputes at most one round.  Only a count and a hash
sum per round reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import written


def both_directions(edges: DataFrame, a: str = "person_a_id", b: str = "person_b_id") -> DataFrame:
    """(src, dst) in both directions for an undirected edge list."""
    return (edges.select(F.col(a).alias("src"), F.col(b).alias("dst"))
            .unionByName(edges.select(F.col(b).alias("src"), F.col(a).alias("dst"))))


def connected_components(edges: DataFrame, a: str = "person_a_id", b: str = "person_b_id") -> DataFrame:
    """(vertex, label) with label = the smallest vertex id reachable.

    Alternates two rewrites of the edge list until nothing changes.  The first links
    every larger neighbour of a vertex to the smallest vertex around it, the second does
    the same for the vertex and its smaller neighbours.  Each keeps the components and
    pulls long paths into stars, so the rounds grow with the logarithm of the graph,
    whatever the order of its ids.  A vertex whose only edges lead to itself is its own
    component; edges with a null end are ignored.
    """
    ends = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null")
    loops = ends.where("u = v").select("u").distinct()
    links = written(ends.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                    .distinct(), "links")
    state = _fingerprint(links)
    while True:
        links = written(_toward_smallest(_toward_smallest(links, larger=True), larger=False), "links")
        previous, state = state, _fingerprint(links)
        if state == previous:
            break
    roots = links.select(F.col("v").alias("u")).union(loops).distinct().join(links.select("u"), "u", "left_anti")
    return (links.select(F.col("u").alias("vertex"), F.col("v").alias("label"))
            .union(roots.select(F.col("u").alias("vertex"), F.col("u").alias("label"))))


def _toward_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Relink each vertex's larger (or smaller) neighbours to the smallest vertex around it."""
    around = links.union(links.select("v", "u")) if larger else links
    smallest = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    if larger:
        moved = around.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = (links.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(smallest.select("u", F.col("m").alias("v"))))
    return moved.where("u != v").distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def breadth_first(edges: DataFrame, sources: DataFrame, a: str = "person_a_id", b: str = "person_b_id") -> DataFrame:
    """(vertex, hops): fewest edges from any vertex of ``sources`` (column ``vertex``).

    One round per hop; it ends when a round reaches no new vertex.
    """
    arcs = written(both_directions(edges, a, b), "arcs")
    frontier = written(sources.select("vertex").distinct().withColumn("hops", F.lit(0)), "reached")
    visited = frontier
    hop = 0
    while not frontier.isEmpty():
        hop += 1
        frontier = written(frontier.select(F.col("vertex").alias("src")).join(arcs, "src")
                           .select(F.col("dst").alias("vertex")).distinct()
                           .join(visited.select("vertex"), "vertex", "left_anti")
                           .withColumn("hops", F.lit(hop)), "reached")
        visited = visited.unionByName(frontier)
    return visited
