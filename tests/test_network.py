"""Test the teammate network and driver ratings against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from chicane.analysis import jobs
from chicane.operators.graph import (
    connected_components,
    find_nearest_sources,
    count_neighbours,
)
from tests.compare import collect_sorted, expected_rows
from tests.history import result, write_history


def group_rows(rows, *key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in key_columns)].append(row)
    return groups


def build_adjacency(cliques):
    adjacency = defaultdict(set)
    for clique in cliques:
        for node in clique:
            adjacency[node] |= set(clique) - {node}
    return adjacency


def expected_nearest_sources(adjacency, sources):
    """Map each reachable node to (hops, nearest source), breaking ties by lowest source ID."""
    visited, frontier = {}, {source: (0, source) for source in sources}
    while frontier:
        visited |= frontier
        candidates = [
            ((hops + 1, source), neighbour)
            for node, (hops, source) in frontier.items()
            for neighbour in adjacency[node]
        ]
        frontier = {
            neighbour: route
            for route, neighbour in sorted(candidates, reverse=True)
            if neighbour not in visited
        }
    return visited


def build_teammate_adjacency(results):
    teams = group_rows(results, "race_id", "constructor_id").values()
    return build_adjacency([row["driver_id"] for row in team] for team in teams)


def make_memberships(spark, cliques):
    rows = [
        (clique_id, node) for clique_id, clique in enumerate(cliques) for node in clique
    ]
    return spark.createDataFrame(rows, "clique bigint, node bigint")


def test_components_of_long_chain_large_clique_and_isolated_node(spark):
    chain = random.Random(1).sample(range(1000, 9000), 600)
    cliques = [*zip(chain, chain[1:]), range(-5, 300), (299, 400), (1, 2, 400), (700,)]
    memberships_df = make_memberships(spark, cliques)
    expected = {
        node: (min(component), len(component))
        for component in (chain, [*range(-5, 300), 400], [700])
        for node in component
    }
    assert {
        row.node: (row.component, row.size)
        for row in connected_components(memberships_df).collect()
    } == expected
    expected_degrees = {
        node: len(neighbours) for node, neighbours in build_adjacency(cliques).items()
    }
    assert dict(count_neighbours(memberships_df).collect()) == expected_degrees


def test_nearest_source_breaks_ties_by_lowest_id(spark):
    cliques = [(9, 1), (1, 2), (2, 3), (3, 4), (2, 5, 6), (6, 7), (7, 8), (20, 21)]
    actual_df = find_nearest_sources(
        make_memberships(spark, cliques),
        spark.createDataFrame([(9,), (4,), (4,)], "node bigint"),
    )
    assert collect_sorted(actual_df) == sorted(
        (node, *route)
        for node, route in expected_nearest_sources(
            build_adjacency(cliques), [9, 4]
        ).items()
    )


def test_teammate_components(spark, small_dir):
    adjacency = build_teammate_adjacency(expected_rows(small_dir, "described_results"))
    reachable = {
        driver: expected_nearest_sources(adjacency, [driver]) for driver in adjacency
    }
    expected = sorted(
        (driver, len(adjacency[driver]), min(reachable[driver]), len(reachable[driver]))
        for driver in adjacency
    )
    assert (
        collect_sorted(jobs.teammate_network_components(spark, small_dir)) == expected
    )


def test_teammate_separation_with_skewed_team_sizes(spark, awkward_dir, tight_limits):
    results = expected_rows(awkward_dir, "described_results")
    points_by_season = defaultdict(Counter)
    for row in results:
        points_by_season[row["year"]][row["driver_id"]] += row["points"] or 0
    adjacency = build_teammate_adjacency(results)
    nearest_champions = expected_nearest_sources(
        adjacency,
        [
            min(points, key=lambda driver: (-points[driver], driver))
            for points in points_by_season.values()
        ],
    )
    expected = sorted(
        (driver, *nearest_champions.get(driver, (None, None))) for driver in adjacency
    )
    assert collect_sorted(jobs.teammate_separation(spark, awkward_dir)) == expected


def test_drivers_without_teammates_or_opponents(spark, tmp_path):
    data_dir = write_history(
        tmp_path,
        results=[result(1, points=5.0), result(2), result(3, round_no=2, driverid=2)],
    )
    assert collect_sorted(jobs.teammate_separation(spark, data_dir)) == [
        (1, 0, 1),
        (2, None, None),
    ]
    assert collect_sorted(jobs.teammate_network_components(spark, data_dir)) == [
        (1, 0, 1, 1),
        (2, 0, 2, 1),
    ]
    assert collect_sorted(jobs.teammate_strength_rating(spark, data_dir)) == [
        (1, 0, 0, 1.0),
        (2, 0, 0, 1.0),
    ]
    assert jobs.driver_elo_ratings(spark, data_dir).isEmpty()


def test_teammate_strength(spark, awkward_dir):
    results = expected_rows(awkward_dir, "described_results")
    ranked_results = [row for row in results if row["position_order"] is not None]
    pairwise_wins = Counter(
        (a["driver_id"], b["driver_id"])
        for team in group_rows(ranked_results, "race_id", "constructor_id").values()
        for a, b in permutations(team, 2)
        if a["driver_id"] != b["driver_id"]
        and a["position_order"] < b["position_order"]
    )
    wins = Counter(winner for winner, _ in pairwise_wins.elements())
    comparison_counts = Counter(
        driver for pair in pairwise_wins.elements() for driver in pair
    )
    strengths = {row["driver_id"]: 1.0 for row in results}
    for _ in range(20):
        denominators = {
            driver: 2 / (strength + 1) for driver, strength in strengths.items()
        }
        for pair, count in pairwise_wins.items():
            for driver in pair:
                denominators[driver] += count / (
                    strengths[pair[0]] + strengths[pair[1]]
                )
        strengths = {
            driver: (wins[driver] + 1) / denominator
            for driver, denominator in denominators.items()
        }

    expected = [
        (
            driver,
            comparison_counts[driver],
            wins[driver],
            pytest.approx(strengths[driver], rel=1e-10),
        )
        for driver in sorted(strengths)
    ]
    assert collect_sorted(jobs.teammate_strength_rating(spark, awkward_dir)) == expected


def expected_elo_ratings(results):
    ranked_results = [row for row in results if row["position_order"] is not None]
    ratings, rows = defaultdict(lambda: 1500.0), []
    for (year,), season_results in sorted(group_rows(ranked_results, "year").items()):
        residuals_by_driver = defaultdict(list)
        for race_results in group_rows(season_results, "race_id").values():
            for entry, opponent in permutations(race_results, 2):
                if entry["driver_id"] != opponent["driver_id"]:
                    position_gap = opponent["position_order"] - entry["position_order"]
                    expected_score = 1 / (
                        1
                        + 10
                        ** (
                            (
                                ratings[opponent["driver_id"]]
                                - ratings[entry["driver_id"]]
                            )
                            / 400
                        )
                    )
                    residuals_by_driver[entry["driver_id"]].append(
                        (position_gap > 0) + (position_gap == 0) / 2 - expected_score
                    )
        for driver, residuals in residuals_by_driver.items():
            previous_rating = ratings[driver]
            ratings[driver] += 400 * sum(residuals) / len(residuals)
            rows.append(
                (driver, year, len(residuals), previous_rating, ratings[driver])
            )
    return sorted(rows)


@pytest.mark.parametrize(
    "split", [False, True], ids=["listed fields", "condensed fields"]
)
def test_elo_ratings(spark, awkward_dir, request, split):
    if split:
        request.getfixturevalue("tight_limits")
    results = expected_rows(awkward_dir, "described_results")
    expected = [
        pytest.approx(row, rel=0, abs=1e-9) for row in expected_elo_ratings(results)
    ]
    assert collect_sorted(jobs.driver_elo_ratings(spark, awkward_dir)) == expected
