"""The teammate network, a graph that links drivers who drove for the same team in the same race."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, explode, lit, sort_array

from chicane.operators.combine import join_groups
from chicane.operators.graph import (
    connected_components,
    find_nearest_sources,
    count_neighbours,
)
from chicane.operators.selection import first_per_group
from chicane.operators.skew import get_pairing_limit, split_skewed_groups
from chicane.sources.storage import materialize
from chicane.warehouse.schema import CONSTRUCTOR, DRIVER, RACE
from chicane.warehouse.star import Star


def lineups(star: Star) -> DataFrame:
    """Build the network's membership table: each team's lineup in a race is a `clique`, and each driver a `node`.

    A lineup is identified by its minimum `result_id`. Teams field the same drivers in many races, so
    deduplicating lineups makes the network many times smaller than the results table.
    """
    lineup_key = ["race_id", "constructor_id"]
    clique_id = F.min("result_id").alias("clique")
    entries = star.results(RACE, DRIVER, CONSTRUCTOR).select(
        *lineup_key, "result_id", col("driver_id").alias("node")
    )
    non_skewed, skewed = split_skewed_groups(
        entries, lineup_key, get_pairing_limit(star.spark), star.most_results_per(RACE)
    )

    driver_ids = sort_array(collect_set("node").over(Window.partitionBy(lineup_key)))
    distinct_lineups = (
        non_skewed.withColumn("nodes", driver_ids).groupBy("nodes").agg(clique_id)
    )
    memberships = distinct_lineups.select("clique", explode("nodes").alias("node"))
    if skewed is not None:
        with_clique_id = join_groups(
            skewed, skewed.groupBy(lineup_key).agg(clique_id), lineup_key
        )
        memberships = memberships.unionByName(
            with_clique_id.select("clique", "node").distinct()
        )
    return materialize(memberships)


def teammate_components(star: Star) -> DataFrame:
    """Return each driver's number of `teammates` and the id and size of their connected component."""
    network = lineups(star)
    drivers = count_neighbours(network).join(connected_components(network), "node")
    return drivers.toDF("driver_id", "teammates", "component_id", "component_size")


def champions(star: Star) -> DataFrame:
    """Return (`year`, `driver_id`) for each season's top scorer, breaking ties by lowest id."""
    points = coalesce(F.sum("points"), lit(0)).alias("points")
    totals = star.results(RACE, DRIVER).groupBy("year", "driver_id").agg(points)
    return first_per_group(totals, ["year"], ["-points", "driver_id"]).select(
        "year", "driver_id"
    )


def teammate_separation(star: Star) -> DataFrame:
    """Return each driver's nearest champion and the distance in hops, or nulls if no champion is reachable."""
    network = lineups(star)
    nearest_champions = find_nearest_sources(
        network, champions(star).select(col("driver_id").alias("node"))
    )
    return (
        network.select("node")
        .distinct()
        .join(nearest_champions, "node", "left")
        .toDF("driver_id", "hops", "champion_id")
    )
