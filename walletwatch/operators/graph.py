"""Iterative graph algorithms over a DataFrame of edges with the columns `source` and `target`.

Every iteration is checkpointed to shared storage, so a lost executor costs at most one iteration.
High-degree vertices are salted in joins and pre-aggregated before shuffles.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    stack,
    when,
    zeroifnull,
)

from walletwatch.functions.draws import KeyedRandom
from walletwatch.operators.joins import SALT, HotKeys, fits_broadcast, lookup_join
from walletwatch.session import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    shuffle_partitions,
)

DAMPING = 0.85
MAX_UNION_INPUTS = 16


class Adjacency:
    """A materialized edge list, reused in joins with a different vertex set on each iteration."""

    def __init__(self, edges: DataFrame):
        self.edges = materialize(edges)
        self._hubs = HotKeys(self.edges, "source")
        self._by_source: DataFrame | None = None

    def __enter__(self) -> "Adjacency":
        return self

    def __exit__(self, *_: object) -> None:
        if self._by_source is not None:
            self._by_source.unpersist()

    def leaving(self, vertices: DataFrame) -> DataFrame:
        """Return the outgoing edges of `vertices`, joined with the attributes of their source vertex."""
        sources = vertices.withColumnRenamed("vertex", "source")
        if fits_broadcast(sources):
            return self.edges.join(broadcast(sources), "source")
        if self._by_source is None:
            # Partition and sort the edges once, so that later iterations shuffle only the vertices.
            self._by_source = (
                self._hubs.spread(self.edges, "target")
                .repartition(shuffle_partitions(vertices.sparkSession), "source", SALT)
                .sortWithinPartitions("source", SALT)
                .persist()
            )
        return self._by_source.join(self._hubs.replicate(sources), ["source", SALT])


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `vertex` that has an edge other than a self-loop.

    Edges are treated as undirected, and each component is labelled with an arbitrary member's ID. Uses
    randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration ranks the vertices randomly,
    relabels each with the lowest-ranked vertex in its neighbourhood, and merges equal labels. The graph shrinks
    geometrically, so the number of iterations is logarithmic in its size, regardless of its diameter.
    Alternate iterations exclude a vertex from its own neighbourhood, which merges all leaves of a star.
    """
    remaining_edges, edge_count = materialize_with_count(
        _to_undirected(edges, "source", "target")
    )
    if not edge_count:
        return remaining_edges.toDF("vertex", "component")

    mappings = []
    while edge_count:
        iteration = len(mappings)
        mapping = materialize(
            _min_neighbour(
                remaining_edges, seed=iteration, include_self=iteration % 2 == 1
            )
        )
        mappings.append(mapping)
        relabelled = remaining_edges
        for endpoint, other_endpoint in (("source", "target"), ("target", "source")):
            labels = mapping.toDF(endpoint, f"new_{endpoint}")
            relabelled = lookup_join(
                relabelled,
                labels,
                endpoint,
                spread_by=other_endpoint,
                keys_like=remaining_edges,
            )
        remaining_edges, edge_count = materialize_with_count(
            _to_undirected(relabelled, "new_source", "new_target")
        )

    components = mappings.pop()
    for mapping in reversed(mappings):
        resolved = lookup_join(
            mapping,
            components.toDF("component", "final"),
            "component",
            "left",
            spread_by="vertex",
        )
        components = resolved.select(
            "vertex", coalesce("final", "component").alias("component")
        )
    return components


def _to_undirected(edges: DataFrame, source_col: str, target_col: str) -> DataFrame:
    return (
        edges.filter(col(source_col) != col(target_col))
        .select(
            least(source_col, target_col).alias("source"),
            greatest(source_col, target_col).alias("target"),
        )
        .distinct()
    )


def _min_neighbour(edges: DataFrame, seed: int, include_self: bool) -> DataFrame:
    vertex_rank, neighbour_rank = (
        KeyedRandom(name, seed).bits("contraction") for name in ("vertex", "neighbour")
    )
    bidirectional = edges.select(
        stack(lit(2), "source", "target", "target", "source").alias(
            "vertex", "neighbour"
        )
    )
    representative = min_by("neighbour", neighbour_rank)
    if include_self:
        representative = when(
            vertex_rank < F.min(neighbour_rank), col("vertex")
        ).otherwise(representative)
    return bidirectional.groupBy("vertex").agg(representative.alias("component"))


def find_nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search from `origins` along directed edges.

    Returns one row per reachable `vertex`, with its distance in `hops` and the smallest `origin` at that distance.
    """
    initial_frontier = (
        origins.select("vertex")
        .distinct()
        .withColumns({"hops": lit(0), "origin": col("vertex")})
    )
    frontier, frontier_size = materialize_with_count(initial_frontier)
    levels = [frontier]
    with Adjacency(edges.select("source", "target").distinct()) as adjacency:
        while frontier_size:
            visited = reduce(DataFrame.unionByName, levels)
            if len(levels) >= MAX_UNION_INPUTS:
                visited = materialize(visited)
                levels = [visited]
            neighbours = (
                adjacency.leaving(frontier)
                .groupBy(col("target").alias("vertex"))
                .agg((F.min("hops") + 1).alias("hops"), F.min("origin").alias("origin"))
                .join(visited, "vertex", "left_anti")
            )
            frontier, frontier_size = materialize_with_count(neighbours)
            levels.append(frontier)
    return reduce(DataFrame.unionByName, levels)


def personalized_pagerank(
    edges: DataFrame,
    origins: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 0.001,
) -> DataFrame:
    """Compute personalized PageRank by power iteration.

    With probability `damping` the random walk follows an edge, counting parallel edges separately.
    Otherwise, and at dangling vertices, it teleports to a uniformly chosen vertex of `origins`. The result
    has `vertex`, `is_origin` and `rank`, with an L1 error of at most `tolerance`.
    """
    with Adjacency(
        edges.groupBy("source", "target").agg(F.count("*").alias("weight"))
    ) as adjacency:
        vertices, counts = materialize_with_metrics(
            _build_pagerank_vertices(adjacency.edges, origins),
            origins=count_if("is_origin"),
            origins_with_exit=count_if(col("is_origin") & col("degree").isNotNull()),
        )
        personalization = col("is_origin").cast("double") / max(1, counts["origins"])
        ranks = vertices.withColumn("rank", personalization)
        non_dangling_mass = counts["origins_with_exit"] / max(1, counts["origins"])
        for iteration in count(1):
            next_ranks = _propagate_ranks(adjacency, ranks).withColumn(
                "rank",
                damping * col("inflow")
                + (1 - damping * non_dangling_mass) * personalization,
            )
            ranks, metrics = materialize_with_metrics(
                next_ranks.drop("inflow"),
                change=zeroifnull(F.sum(F.abs(col("rank") - col("previous")))),
                movable=zeroifnull(F.sum(when(col("degree").isNotNull(), col("rank")))),
            )
            non_dangling_mass = metrics["movable"]
            # Each iteration multiplies the error by at most `damping`, which gives both of these bounds.
            if (
                min(metrics["change"] * damping / (1 - damping), 2 * damping**iteration)
                <= tolerance
            ):
                return ranks.select("vertex", "is_origin", "rank")


def _build_pagerank_vertices(
    weighted_edges: DataFrame, origins: DataFrame
) -> DataFrame:
    """Return every vertex with `is_origin` and its out-degree as `degree`, which is null for dangling vertices."""
    vertex_rows = (
        weighted_edges.select(col("source").alias("vertex"), "weight")
        .unionByName(
            weighted_edges.select(col("target").alias("vertex")),
            allowMissingColumns=True,
        )
        .unionByName(
            origins.select("vertex", lit(True).alias("is_origin")),
            allowMissingColumns=True,
        )
    )
    is_origin = F.count("is_origin") > 0
    return vertex_rows.groupBy("vertex").agg(
        is_origin.alias("is_origin"), F.sum("weight").alias("degree")
    )


def _propagate_ranks(adjacency: Adjacency, ranks: DataFrame) -> DataFrame:
    """Return every vertex with its `previous` rank and the sum of its incoming rank contributions as `inflow`."""
    rank_per_edge = ranks.filter(col("rank") > 0).select(
        "vertex", (col("rank") / col("degree")).alias("share")
    )
    contributions = adjacency.leaving(rank_per_edge).select(
        col("target").alias("vertex"), (col("share") * col("weight")).alias("inflow")
    )
    return (
        contributions.unionByName(
            ranks.select("vertex", "is_origin", "degree", "rank"),
            allowMissingColumns=True,
        )
        .groupBy("vertex")
        .agg(
            F.max("is_origin").alias("is_origin"),
            F.max("degree").alias("degree"),
            F.max("rank").alias("previous"),
            zeroifnull(F.sum("inflow")).alias("inflow"),
        )
    )
