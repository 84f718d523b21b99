"""Test the skew-safe operators against simple, non-distributed reference implementations."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array, col

from chicane.operators import selection
from chicane.operators.numbering import number_rows
from chicane.operators.ranking import (
    histogram,
    quantile,
    with_ranks,
    with_histogram_counts,
)
from chicane.operators.skew import split_skewed_groups
from chicane.operators.steps import StepWindow
from tests.compare import collect_sorted

ID_SETS = {
    "none": [],
    "extremes": [2**63 - 1, -(2**63), 0, -1, 65_535, 65_536],
    "scattered": random.Random(1).sample(range(-(2**35), 2**35), 2000),
}


@pytest.mark.parametrize("ids", ID_SETS.values(), ids=ID_SETS)
def test_surrogate_keys_are_consecutive_and_ordered_by_id(spark, ids):
    df = spark.createDataFrame([(n,) for n in ids], "id bigint").repartition(3)
    keys = {
        row.id: row.key for row in number_rows(df, "id", "key", first_key=10).collect()
    }
    assert keys == {n: key for key, n in enumerate(sorted(ids), start=10)}


@pytest.mark.parametrize("include_own", [False, True])
def test_rows_in_same_step_share_running_total(spark, tight_limits, include_own):
    rng = random.Random(5)
    rows = [
        (rng.choice([None, n % 30]), rng.randint(1, 4), rng.choice([None, 1, 5]))
        for n in range(200)
    ]

    def expected_running_total(name, step):
        values = [
            row[2]
            for row in rows
            if row[0] == name and row[1] < step + include_own and row[2]
        ]
        return sum(values) if values else None

    df = spark.createDataFrame(rows, "name int, step int, value int")
    actual_df = StepWindow(["name"], "step", include_own).accumulate(
        df, {"total": col("value")}
    )
    assert Counter(map(tuple, actual_df.collect())) == Counter(
        (*row, expected_running_total(*row[:2])) for row in rows
    )


def test_only_groups_over_limit_are_treated_as_skewed(spark):
    df = spark.createDataFrame(
        [("a",)] * 3 + [("b",)] * 2 + [(None,)] * 4, "name string"
    )
    non_skewed_df, skewed_df = split_skewed_groups(df, ["name"], limit=2)
    assert Counter(row.name for row in non_skewed_df.collect()) == {"b": 2}
    assert Counter(row.name for row in skewed_df.collect()) == {"a": 3, None: 4}
    assert split_skewed_groups(df, ["name"], limit=4).crowded is None


@pytest.mark.parametrize(
    "options, ranks",
    [
        ({}, {None: 1, 25: 2, 18: 3, 10: 5}),
        ({"dense": True}, {None: 1, 25: 2, 18: 3, 10: 4}),
        ({"highest_first": False}, {10: 1, 18: 2, 25: 4, None: 5}),
    ],
)
def test_ranks(spark, options, ranks):
    scores = [25, 18, 18, 10, None]
    df = spark.createDataFrame(
        [(None, score) for score in scores], "year int, score int"
    )
    ranked_df = with_ranks(df, ["year"], {"place": "score"}, **options)
    assert Counter(ranked_df.select("score", "place").collect()) == Counter(
        (score, ranks[score]) for score in scores
    )


def test_histogram_counts_for_skewed_high_cardinality_group(spark, tight_limits):
    groups = {"crowded": [*range(-5, 100), 7, 7, 40], "small": [3, 1, 3]}
    df = spark.createDataFrame(
        [(name, n) for name in groups for n in groups[name]], "name string, n int"
    )
    actual_df = with_histogram_counts(df, ["name"], "n").select(
        "name", "n", "rows", "rows_below", "group_rows"
    )
    assert collect_sorted(actual_df) == sorted(
        (name, n, values.count(n), sum(other < n for other in values), len(values))
        for name, values in groups.items()
        for n in values
    )


def test_quantiles_are_exact(spark):
    rng = random.Random(4)
    groups = {
        size: [rng.randint(-5, 5) for _ in range(size)] for size in (1, 2, 3, 4, 7, 500)
    }
    rows_with_nulls = [
        (size, n) for size, values in groups.items() for n in [*values, None]
    ]
    df = spark.createDataFrame(rows_with_nulls, "size int, n int")
    probabilities = [0.0, 0.25, 0.5, 0.75, 1.0]
    actual_df = (
        histogram(df, ["size"], "n")
        .groupBy("size")
        .agg(array(*(quantile("n", p) for p in probabilities)))
    )
    assert dict(actual_df.collect()) == {
        size: list(np.quantile(values, probabilities))
        for size, values in groups.items()
    }


@pytest.fixture
def scores(spark):
    rows = [
        ("x", 2023, 100),
        ("x", 2024, 10),
        ("y", 2024, 50),
        ("z", 2024, None),
        (None, 2022, 5),
    ]
    return spark.createDataFrame(rows, "name string, year int, points int")


def points(df):
    return [row.points for row in df.collect()]


def test_filters_ignore_unset_bounds(scores):
    assert points(selection.where_equal(scores, name="x", year=None)) == [100, 10]
    assert points(selection.where_between(scores, "year", high=2023)) == [100, 5]
    assert points(selection.where_between(scores, "year", 2023, 2023)) == [100]


@pytest.mark.parametrize("as_table", [False, True])
def test_member_filters(spark, scores, as_table):
    members = (
        spark.createDataFrame([("x",), ("x",), (None,)], "listed string")
        if as_table
        else ["x", "x", None]
    )
    assert Counter(points(selection.where_member(scores, "name", members))) == Counter(
        [100, 10]
    )
    assert Counter(
        points(selection.where_member(scores, "name", members, exclude=True))
    ) == Counter([50, None, 5])


def test_member_filter_distinguishes_empty_list_from_none(scores):
    assert selection.where_member(scores, "name", []).count() == 0
    assert selection.where_member(scores, "name", [], exclude=True).count() == 5
    assert selection.where_member(scores, "name", None).count() == 5


def test_null_sorts_as_highest_value(scores):
    assert points(selection.sort_rows(scores, "points")) == [5, 10, 50, 100, None]
    assert points(selection.take_first(scores, 2, "-points")) == [None, 100]
    assert points(selection.take_last(scores, 2, "-points")) == [10, 5]
    assert points(selection.sort_by_measure_desc(scores, "points")) == [
        100,
        50,
        10,
        5,
        None,
    ]


def test_top_members_are_ranked_on_filtered_rows_by_default(scores):
    season_df = selection.where_equal(scores, year=2024)
    assert points(selection.where_top_member(season_df, "name", "points", 1)) == [50]
    assert points(
        selection.where_top_member(season_df, "name", "points", 1, ranked_on=scores)
    ) == [10]
    assert points(
        selection.where_top_member(
            season_df, "name", "points", 1, candidates=["x", "z"]
        )
    ) == [10]
