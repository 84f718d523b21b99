"""Test that incremental updates are idempotent and independent of ordering and batching."""

from chicane.incremental import jobs
from chicane.incremental.append import load_persistent_key_maps
from chicane.incremental.features import SeasonFeatureTable
from chicane.incremental.revisions import VersionedResultsTable, results_as_of
from chicane.sources.raw import read_raw
from chicane.warehouse.schema import DRIVER
from chicane.warehouse.star import RawStar
from tests.compare import assert_same_rows, expected_table
from tests.history import append_raw_file, result, make_revision, write_history


def test_new_driver_with_lower_id_preserves_existing_surrogate_keys(spark, tmp_path):
    raw_dir = write_history(tmp_path / "raw")
    load_persistent_key_maps(spark, raw_dir, f"{tmp_path}/keys")
    append_raw_file(
        raw_dir, "drivers", [{"driverid": 0, "forename": "New", "surname": "Comer"}]
    )
    key_map_df = load_persistent_key_maps(spark, raw_dir, f"{tmp_path}/keys")[DRIVER]
    assert {row.driver_id: row.driver_key for row in key_map_df.collect()} == {
        n: n for n in range(1, 10)
    } | {0: 10}


def test_revision_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    revisions_df = read_raw(spark, awkward_dir, "result_revisions")
    table = VersionedResultsTable(spark, str(tmp_path))
    table.start(read_raw(spark, awkward_dir, "results"))
    for batch_filter in (
        "deleted",
        "revisionid >= 75",
        "revisionid < 100",
        "NOT deleted",
    ):
        table.merge(revisions_df.where(batch_filter))
    assert_same_rows(table.read(), expected_table(awkward_dir, "result_upsert"))


def test_results_as_of_returns_point_in_time_snapshots(spark, tmp_path):
    revisions = [
        make_revision(1, 1, hour=1, points=8.0),
        make_revision(2, 1, hour=1, points=6.0),
        make_revision(3, 1, hour=2, deleted=True),
        make_revision(4, 1, hour=3, points=9.0),
    ]
    raw_dir = write_history(
        tmp_path, results=[result(1, points=10.0)], result_revisions=revisions
    )
    history_df = jobs.result_history(spark, raw_dir)
    snapshots = [
        results_as_of(history_df, f"2023-06-01 0{hour}:00:00").collect()
        for hour in range(4)
    ]
    assert [[row.points for row in rows] for rows in snapshots] == [[10], [6], [], [9]]


def test_refresh_rewrites_only_affected_seasons(spark, tmp_path):
    results = [
        result(n, round_no=n, driverid=driver_id, points=float(n))
        for n, driver_id in enumerate([1, 1, 2, 3, 4], 1)
    ]
    revisions = [
        make_revision(1, 1, hour=0, driverid=2, points=9.0),
        make_revision(2, 4, hour=0, deleted=True),
    ]
    raw_dir = write_history(
        tmp_path / "raw", results=results, result_revisions=revisions
    )
    table = SeasonFeatureTable(RawStar(spark, raw_dir), f"{tmp_path}/features")
    table.build()
    for _ in range(2):
        table.refresh(read_raw(spark, raw_dir, "result_revisions"))
        features_df = table.read().select(
            "result_id", "driver_key", "rolling_form_index", "recomputed"
        )
        assert sorted(features_df.collect()) == [
            (1, 2, 9, True),
            (2, 1, 2, True),
            (3, 2, 6, True),
            (5, 4, 5, False),
        ]


def test_third_load_appends_with_sequential_surrogate_keys(spark, tmp_path):
    raw_dir = write_history(
        tmp_path / "raw", results=[result(50), result(40, year=2024)]
    )
    jobs.season_append(spark, raw_dir, str(tmp_path))
    append_raw_file(raw_dir, "races", [{"raceid": 202501, "year": 2025, "round": 1}])
    append_raw_file(
        raw_dir,
        "results",
        [result(30, year=2025), result(20, year=2024), result(40, year=2024)],
    )
    stored_df = jobs.season_append(spark, raw_dir, str(tmp_path)).select(
        "result_key", "result_id", "load_no"
    )
    assert sorted(stored_df.collect()) == [
        (1, 50, 1),
        (2, 40, 2),
        (3, 20, 3),
        (4, 30, 3),
    ]


def test_refresh_ignores_late_arriving_stale_revisions(spark, tmp_path):
    newer = [
        make_revision(1, 1, hour=2, points=9.0),
        make_revision(2, 2, hour=2, deleted=True),
    ]
    older = [
        make_revision(3, 1, hour=1, points=3.0),
        make_revision(4, 2, hour=1),
        make_revision(5, 3, hour=1, points=1.0),
    ]
    raw_dir = write_history(
        tmp_path / "raw", results=[result(1), result(2)], result_revisions=newer + older
    )
    table = SeasonFeatureTable(RawStar(spark, raw_dir), f"{tmp_path}/features")
    table.build()
    for batch_filter in ("revisionid <= 2", "revisionid > 2"):
        table.refresh(read_raw(spark, raw_dir, "result_revisions").where(batch_filter))
    assert sorted(table.read().select("result_id", "rolling_form_index").collect()) == [
        (1, 9),
        (3, 5),
    ]


def test_standings_include_only_races_and_revisions_as_of_timestamp(spark, tmp_path):
    results = [
        result(1, points=10.0),
        result(2, round_no=2, driverid=2, points=8.0, positionorder=2),
    ]
    raw_dir = write_history(
        tmp_path,
        results=results,
        result_revisions=[make_revision(1, 1, hour=0, points=5.0)],
    )
    timestamps = ["2023-03-01 12:00:00", "2023-05-31 23:59:59", "2023-06-01 00:00:00"]
    rows = (
        jobs.standings_as_of(spark, raw_dir, timestamps)
        .orderBy("as_of", "championship_rank")
        .collect()
    )
    assert [(row.driver_id, row.points) for row in rows] == [
        (1, 10),
        (1, 10),
        (2, 8),
        (2, 8),
        (1, 5),
    ]
