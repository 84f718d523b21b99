"""Hand-computed test cases covering intentional differences between similar metrics."""

import pyarrow.parquet as pq
import pytest

from chicane.analysis import jobs as analysis
from chicane.dashboards import charts
from chicane.dashboards import jobs as dashboards
from chicane.dashboards.extract import VIEW_NAME
from chicane.features import jobs as features
from chicane.ingest import jobs as ingest
from chicane.warehouse import jobs as warehouse
from tests.compare import assert_same_rows, collect_sorted, expected_table
from tests.history import ENGINE, FINISHED, UNKNOWN_ID, result, write_history


def values(df, column, order_by="result_id"):
    return [row[column] for row in df.orderBy(order_by).collect()]


def test_season_leader_is_ranked_within_season(spark, tmp_path):
    results = [
        result(1, points=100.0),
        result(2, year=2024, points=10.0),
        result(3, year=2024, driverid=2, points=50.0),
    ]
    leaders = dashboards.season_leader(
        spark, write_history(tmp_path, results=results)
    ).collect()
    assert sorted(leaders) == [
        ("all", "Ada Number1", 110, 10),
        ("filtered", "Ada Number2", 50, 50),
    ]


def test_charts_return_sorted_rows_from_stored_extract(spark, awkward_dir):
    extract_df = dashboards.typed_extract(spark, awkward_dir)
    assert spark.table(VIEW_NAME).count() == extract_df.count()
    recent_df = extract_df.where("year >= 2020")
    assert_same_rows(
        charts.driver_standings(recent_df, 15),
        expected_table(awkward_dir, "driver_standings"),
    )
    for chart_df, measure in [
        (charts.constructor_standings(recent_df), "points"),
        (charts.constructor_finish_rate(recent_df), "finish_rate"),
        (charts.retirements(recent_df, "driver_name"), "total_dnfs"),
        (charts.driver_wins_podiums(recent_df, 12), "podiums"),
        (charts.driver_avg_position_gained(recent_df), "avg_position_gained"),
    ]:
        measure_values = [row[measure] for row in chart_df.collect()]
        assert measure_values == sorted(measure_values, reverse=True)
    highlighted_df = charts.leader_flag(recent_df, "Guest Entrant").where(
        "is_leader > 0"
    )
    assert [row.driver_name for row in highlighted_df.collect()] == ["Guest Entrant"]


def test_headline_gap_is_zero_on_tie_and_null_without_runner_up(spark, tmp_path):
    scores = [
        (2022, 1, 7.0),
        (2023, 2, 5.0),
        (2023, 1, 5.0),
        (2024, 1, 1.0),
        (2024, 3, 9.5),
    ]
    results = [
        result(n, year=year, driverid=driver_id, points=points)
        for n, (year, driver_id, points) in enumerate(scores)
    ]
    assert collect_sorted(
        dashboards.season_headline(spark, write_history(tmp_path, results=results))
    ) == [
        (2022, "Ada Number1", 7, None, 20),
        (2023, "Ada Number1", 5, 0, 20),
        (2024, "Ada Number3", 9.5, 8.5, 20),
    ]


def test_season_end_reliability_accumulates_across_team_changes(spark, tmp_path):
    starts = [(1, FINISHED), (1, ENGINE), (2, FINISHED)]
    results = [
        result(n, round_no=n, constructorid=constructor_id, statusid=status_id)
        for n, (constructor_id, status_id) in enumerate(starts, 1)
    ]
    reliability_df = features.season_end_reliability(
        spark, write_history(tmp_path, results=results)
    )
    assert collect_sorted(
        reliability_df.select("constructor_name", "round", "reliability_rate")
    ) == [
        ("Team 1", 2, 50),
        ("Team 2", 3, 66.7),
    ]


def test_sprint_points_can_change_championship_winner(spark, tmp_path):
    results = [result(1, points=25.0), result(2, driverid=2, points=18.0)]
    sprints = [result(0, driverid=2, points=8.0, sprintid=1)] * 2 + [
        result(0, driverid=3, points=None, sprintid=2)
    ]
    data_dir = write_history(tmp_path, results=results, sprint_results=sprints)
    columns = "driver_id", "total_points", "championship_rank", "rank_without_sprints"
    standings_df = analysis.championship_with_sprints(spark, data_dir).select(*columns)
    assert collect_sorted(standings_df) == [(1, 25, 2, 1), (2, 26, 1, 2), (3, 0, 3, 3)]


def test_qualifying_and_race_pace_are_ranked_independently(spark, tmp_path):
    qualifying = [
        {
            "qualifyid": 1,
            "raceid": 1,
            "driverid": 1,
            "q1": "1:21.000",
            "q2": "1:20.000",
            "q3": "0",
        },
        {"qualifyid": 2, "raceid": 1, "driverid": 2, "q1": "1:30.000"},
    ]
    times = [(1, "1:39"), (1, "1:41"), (1, "\\N"), (2, "90"), (3, "85")]
    laps = [
        {"raceid": 1, "driverid": driver_id, "lap": lap, "time": time}
        for lap, (driver_id, time) in enumerate(times)
    ]
    pace_df = analysis.qualifying_vs_race_pace(
        spark, write_history(tmp_path, qualifying=qualifying, lap_times=laps)
    )
    columns = (
        "driver_id",
        "qualifying_ms",
        "median_lap_ms",
        "pace_ratio",
        "qualifying_rank",
        "race_pace_rank",
    )
    assert collect_sorted(pace_df.select(*columns)) == [
        (1, 80_000, 100_000, 1.25, 1, 2),
        (2, 90_000, 90_000, 1, 2, 1),
    ]


def test_grain_audit_ignores_exact_duplicates(spark, tmp_path):
    results = [
        result(1, points=2.0),
        result(2, points=3.0),
        result(3, driverid=2),
        *[result(4, round_no=2)] * 3,
    ]
    assert collect_sorted(
        warehouse.grain_audit(spark, write_history(tmp_path, results=results))
    ) == [
        ("large_team", 202301, 1, 3, 1, 5),
        ("repeated_driver", 202301, 1, 2, 1, 5),
    ]


def test_orphan_check_distinguishes_orphans_from_null_foreign_keys(spark, tmp_path):
    results = [
        result(1),
        result(2, driverid=None),
        *[result(3, driverid=UNKNOWN_ID)] * 2,
    ]
    rows = collect_sorted(
        warehouse.orphan_check(spark, write_history(tmp_path, results=results))
    )
    assert len(rows) == 16 and [row for row in rows if any(row[3:])] == [
        ("results", "driverid", 4, 1, 2, 1)
    ]


def test_null_sentinel_is_matched_as_case_sensitive_substring(spark, tmp_path):
    results = [
        result(1, position="\\N", time="a\\Nb"),
        result(2, time="\\n", rank=""),
        result(3, rank=" \\N"),
    ]
    sentinel_df = ingest.sentinel_rows(spark, write_history(tmp_path, results=results))
    assert collect_sorted(sentinel_df) == [
        ("results", 1, "position,time", 2),
        ("results", 3, "rank", 2),
    ]
