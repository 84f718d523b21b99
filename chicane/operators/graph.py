"""Graph algorithms on (`clique`, `node`) membership rows, where all nodes in a clique are adjacent.

A clique of n nodes takes n rows rather than n * n edges, so even a huge clique has linear cost.
Node ids are bigint and memberships must be unique. Every iteration is checkpointed to shared storage,
which keeps query plans short and lets a job survive executor loss. There is no iteration limit.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    inline,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from chicane.operators.combine import join_groups, union_all
from chicane.operators.skew import get_pairing_limit
from chicane.sources.storage import Workspace, materialize, read_table


def count_neighbours(memberships: DataFrame) -> DataFrame:
    """Return (`node`, `neighbours`): the number of other nodes that share a clique with each node.

    Nodes with identical clique sets have the same count, so it is computed for one representative.
    Its largest clique is counted by size. Only its other cliques are scanned, for neighbours outside
    the largest, and large cliques are salted to spread the work across tasks.
    """
    clique_sizes = memberships.groupBy("clique").agg(F.count("*").alias("size"))
    sized_memberships = join_groups(memberships, clique_sizes, ["clique"])
    fingerprint = array(
        *(bit_xor(xxhash64(lit(seed), "clique")) for seed in range(2))
    ).alias("cliques")
    largest_clique = F.max(struct("size", col("clique").alias("home"))).alias("largest")
    nodes = materialize(
        sized_memberships.groupBy("node").agg(fingerprint, largest_clique)
    )
    representatives = nodes.groupBy("cliques", "largest.home").agg(
        F.min("node").alias("node")
    )

    other_cliques = sized_memberships.join(representatives, "node").where(
        col("clique") != col("home")
    )
    extra_neighbour_counts = (
        with_members(other_cliques.drop("node"), sized_memberships)
        .join(
            memberships.withColumnRenamed("clique", "home"),
            ["home", "node"],
            "left_anti",
        )
        .groupBy("cliques")
        .agg(count_distinct("node").alias("elsewhere"))
    )
    degree = col("largest.size") - 1 + coalesce("elsewhere", lit(0))
    return join_groups(nodes, extra_neighbour_counts, ["cliques"], "left").select(
        "node", degree.alias("neighbours")
    )


def with_members(df: DataFrame, memberships: DataFrame) -> DataFrame:
    """Join each row to every `node` in its `clique`, salting large cliques. Both inputs need the clique's `size`."""
    num_salts = ceil(col("size") / get_pairing_limit(memberships.sparkSession))
    replicated_df = df.withColumn("slice", explode(sequence(lit(0), num_salts - 1)))
    salted_members = memberships.select(
        "clique", pmod(xxhash64("node"), num_salts).alias("slice"), "node"
    )
    return replicated_df.join(salted_members, ["clique", "slice"]).drop("slice")


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return (`node`, `component`, `size`), where each component is identified by its smallest node id.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Every node is mapped to its
    lowest-hash neighbour, which shrinks the graph by a roughly constant factor, so even a long chain
    takes a logarithmic number of iterations.
    """
    hubs = memberships.groupBy("clique").agg(F.min("node").alias("hub"))
    hub_edges = join_groups(memberships, hubs, ["clique"]).where(
        col("node") != col("hub")
    )
    bidirectional_edges = expr(
        "array(struct(node, hub AS to), struct(hub AS node, node AS to))"
    )

    with Workspace(memberships.sparkSession, "components") as workspace:
        edges, edge_count = workspace.save_and_count(
            hub_edges.select(inline(bidirectional_edges)).distinct()
        )
        mappings = []
        while edge_count:
            mappings.append(_find_min_hash_neighbours(edges, seed=len(mappings)))
            edges, edge_count = workspace.save_and_count(
                _contract_edges(edges, mappings[-1])
            )

        labels = memberships.select("node", col("node").alias("target")).distinct()
        labels = materialize(_compose_mappings(labels, mappings))

    components = labels.groupBy("target").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_groups(labels, components, ["target"]).drop("target")


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Return (`node`, `target`), where `target` has the lowest hash among the node and its neighbours.

    The hash of a single bigint is one-to-one, so there are no ties and the result is deterministic.
    """

    def hash_column(name: str) -> Column:
        return xxhash64(lit(seed), name)

    min_neighbours = edges.groupBy("node").agg(
        min_by("to", hash_column("to")).alias("to")
    )
    target = when(hash_column("to") < hash_column("node"), col("to")).otherwise(
        col("node")
    )
    return min_neighbours.select("node", target.alias("target"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    mapped_edges = join_groups(
        join_groups(edges, mapping, ["node"]),
        mapping.toDF("to", "target_of_to"),
        ["to"],
    )
    return (
        mapped_edges.select("target", "target_of_to")
        .toDF("node", "to")
        .where(col("node") != col("to"))
        .distinct()
    )


def _compose_mappings(mapping: DataFrame, later_mappings: list[DataFrame]) -> DataFrame:
    """Resolve each node in `mapping` to its final target. Later mappings are smaller, so they are joined first."""
    if not later_mappings:
        return mapping
    final_targets = _compose_mappings(later_mappings[0], later_mappings[1:]).toDF(
        "target", "final"
    )
    joined_df = join_groups(mapping, final_targets, ["target"], "left")
    return joined_df.select("node", coalesce("final", "target").alias("target"))


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return (`node`, `hops`, `source`) with the nearest source of every node reachable from `sources`.

    `sources` has a single column, `node`. Ties in distance are broken by the smallest source id.
    This is a breadth-first search, with one iteration per hop.
    """
    spark = memberships.sparkSession
    with Workspace(spark, "search") as workspace:
        initial_frontier = sources.distinct().select(
            "node", lit(0).alias("hops"), col("node").alias("source")
        )
        levels = [workspace.save(initial_frontier)]
        for hops in count(1):
            frontier_cliques = (
                memberships.join(levels[-1], "node")
                .groupBy("clique")
                .agg(F.min("source").alias("source"))
            )
            # The graph is undirected, so any neighbour already visited is in the last two levels.
            unvisited = join_groups(memberships, frontier_cliques, ["clique"]).join(
                union_all(levels[-2:]), "node", "left_anti"
            )
            next_frontier = unvisited.groupBy("node").agg(
                lit(hops).alias("hops"), F.min("source").alias("source")
            )
            level, node_count = workspace.save_and_count(next_frontier)
            if not node_count:
                return materialize(
                    read_table(spark, initial_frontier.schema, *workspace.paths)
                )
            levels.append(level)
