"""Test temporary storage, table publishing and CSV ingestion."""

import csv
import io
from pathlib import Path

import pytest

from chicane.ingest import jobs
from chicane.session import overridden
from chicane.sources import jdbc, storage
from chicane.sources.publishing import AppendTable, ReleaseStore, UpsertTable
from chicane.sources.raw import read_raw
from tests.compare import collect_sorted
from tests.history import write_history

SCHEMA = "id int, name string"


def test_workspace_uses_configured_checkpoint_dir(spark, tmp_path):
    with overridden(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with overridden(
            spark, {"spark.checkpoint.dir": str(tmp_path)}
        ), storage.Workspace(spark, "test") as workspace:
            assert workspace.save_and_count(spark.range(3))[1] == 3
            assert (
                Path(workspace.folder).is_relative_to(tmp_path)
                and Path(workspace.folder).exists()
            )
    assert tmp_path.exists() and not Path(workspace.folder).exists()


def test_jdbc_url_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(jdbc, "is_local", lambda session: False)
    with pytest.raises(RuntimeError, match="jdbc.url"):
        jdbc.Database.from_session(spark)
    # The URL and password are dummy values; no connection is opened.
    settings = {"url": "jdbc:postgresql://db.example/racing", "password": "made-up"}
    with overridden(
        spark, {jdbc.SETTINGS_PREFIX + name: value for name, value in settings.items()}
    ):
        database = jdbc.Database.from_session(spark)
    assert database.options == settings
    assert "made-up" not in repr(database)


def test_release_is_staged_separately_and_published_only_on_success(spark, tmp_path):
    releases = ReleaseStore(spark, str(tmp_path))
    with releases.publish() as first_release:
        assert releases.current() is None
    with pytest.raises(KeyboardInterrupt), releases.publish() as aborted_release:
        raise KeyboardInterrupt
    assert releases.current() == first_release != aborted_release


def test_append_is_idempotent_and_matches_columns_by_name(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    spark.createDataFrame([(9, "left by a stopped writer")], SCHEMA).write.parquet(
        f"{tmp_path}/batch-1"
    )
    assert collect_sorted(table.read()) == []
    table.append(spark.createDataFrame([("a", 1)], "name string, id int"), 1)
    table.append(spark.createDataFrame([(1, "replayed")], SCHEMA), 1)
    table.append(spark.createDataFrame([(2, "b")], SCHEMA), 2)
    assert collect_sorted(table.read()) == [(1, "a"), (2, "b")]


def test_upserts_and_deletes_across_compactions(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["id"], compact_after=3)
    expected = {}
    for batch_id in range(8):
        upserts, deleted_id = {
            batch_id % 4: f"batch {batch_id}",
            10 + batch_id: None,
        }, (batch_id + 2) % 4
        table.upsert(
            spark.createDataFrame(upserts.items(), SCHEMA),
            spark.createDataFrame([(deleted_id,)], "id int"),
        )
        table.upsert(spark.createDataFrame([(0, "replayed")], SCHEMA), batch=batch_id)
        expected = {
            key: name for key, name in (expected | upserts).items() if key != deleted_id
        }
        assert collect_sorted(table.read()) == sorted(expected.items())
    assert collect_sorted(
        table.read(matching=spark.createDataFrame([(3,), (1,)], "id int"))
    ) == [(3, "batch 7")]


@pytest.fixture
def download(tmp_path):
    download_dir = tmp_path / "landing" / "history"
    (download_dir / "old").mkdir(parents=True)
    (download_dir / "old" / "races.csv").write_text("raceId\n1\n")
    (download_dir / "notes.txt").write_text("not a table")
    (download_dir / "status.csv").write_text('status,statusId\n"Spun, ""off""\n",1\n')
    (download_dir / "results.csv").write_text(
        "resultId,points,position,grid,a.b\n5000000000,1,\\N,NA,x\n2,0.5,3, 4 ,\n"
    )
    return download_dir


def test_clean_csv_export_writes_processed_tables(spark, download, tmp_path):
    summary_df = jobs.clean_csv_export(spark, str(download), str(tmp_path))
    assert collect_sorted(summary_df) == [
        ("results", 2, 5, 2, 3, 0, 0),
        ("statuses", 1, 2, 0, 0, 0, 0),
    ]
    results_df = read_raw(spark, f"{tmp_path}/processed", "results").select(
        "resultid", "points", "position", "grid"
    )
    assert collect_sorted(results_df) == [
        (2, 0.5, "3", 4),
        (5_000_000_000, 1.0, None, None),
    ]
    assert collect_sorted(read_raw(spark, f"{tmp_path}/processed", "statuses")) == [
        (1, 'Spun, "off"\n')
    ]


def test_clean_csv_export_preserves_or_quarantines_all_data(spark, tmp_path):
    (export_dir := tmp_path / "export").mkdir()
    for n in range(12):
        (export_dir / f"other{n}.csv").write_text("Year,url\n2020,\\N\n")
    (export_dir / "blank.csv").write_text("")
    # Synthetic records, intentionally malformed for this test.
    (export_dir / "results.csv").write_text(
        'resultId,grid,tyre\n1,\\N,soft\n2,pit,hard\n3,4,"a\nb",extra\n4,5\n'
    )
    summary = collect_sorted(
        jobs.clean_csv_export(spark, str(export_dir), str(tmp_path))
    )
    assert len(summary) == 14 and summary[0] == ("blank", 0, 0, 0, 0, 0, 0)
    assert summary[-2:] == [("other9", 1, 2, 0, 1, 0, 0), ("results", 3, 3, 1, 2, 1, 1)]
    processed_dir = f"{tmp_path}/processed"
    assert collect_sorted(spark.read.parquet(f"{processed_dir}/other9.parquet")) == [
        (2020, None)
    ]
    results = collect_sorted(spark.read.parquet(f"{processed_dir}/results.parquet"))
    assert results == [(1, None, "soft"), (2, None, "hard"), (4, 5, None)]
    quarantined = spark.read.parquet(f"{processed_dir}/_quarantine/results").collect()
    assert set(quarantined) == {(None, '3,4,"a\nb",extra'), ("grid", "pit")}


def test_landed_downloads_appear_in_ingest_manifest(spark, download, tmp_path):
    jobs.land_downloads(spark, str(download.parent), f"{tmp_path}/raw")
    manifest_df = jobs.ingest_manifest(spark, f"{tmp_path}/raw").drop(
        "file_id", "size_kb"
    )
    assert collect_sorted(manifest_df) == [
        ("history", "results.csv", 2, 5),
        ("history", "status.csv", 1, 2),
    ]


def test_schema_profile_lists_every_column(spark, small_dir):
    profile = collect_sorted(
        jobs.schema_profile(spark, small_dir).where("table_name = 'statuses'")
    )
    row_count = read_raw(spark, small_dir, "statuses").count()
    assert profile == [
        ("statuses", 1, "statusid", "bigint", row_count, "bigint", None),
        ("statuses", 2, "status", "string", row_count, "string", None),
    ]


def test_profiles_reflect_schema_drift(spark, tmp_path):
    data_dir = write_history(tmp_path)
    rows = [
        ("1", 0.0, 2**60, True),
        (" 1 ", -0.0, 2**60 + 1, True),
        ("\\N", float("nan"), None, None),
    ]
    statuses_df = spark.createDataFrame(
        [*rows, ("1", 2.5, None, False)],
        "statusid string, x double, y bigint, z boolean",
    )
    statuses_df.write.mode("overwrite").parquet(f"{data_dir}/statuses.parquet")
    drift_df = (
        jobs.schema_profile(spark, data_dir)
        .dropna(subset="difference")
        .select("column_name", "difference")
    )
    assert dict(drift_df.collect()) == {
        "statusid": "retyped",
        "status": "missing",
        **dict.fromkeys("xyz", "added"),
    }

    statistics = collect_sorted(
        jobs.column_statistics(spark, data_dir, ["statuses", "lap_times"])
    )
    assert statistics[0] == (
        "lap_times",
        "driverid",
        2,
        "bigint",
        0,
        0,
        0,
        None,
        None,
        None,
    )
    assert [row[1:] for row in statistics[5:]] == [
        ("statusid", 1, "string", 3, 2, 2, None, None, 3),
        ("x", 2, "double", 3, 2, 2, 0.0, 2.5, None),
        ("y", 3, "bigint", 2, 2, 1, 2.0**60, 2.0**60, None),
        ("z", 4, "boolean", 3, 2, 2, None, None, None),
    ]
