"""Test models against held-out seasons and approximations against exact results."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, rand, to_json, unix_date, when

from chicane.analysis import jobs as analysis
from chicane.analysis.circuits import distinct_drivers_between
from chicane.features.pre_race import dated_results, pre_race_features
from chicane.models import jobs, prediction
from chicane.models.clusters import MEASURES, with_clusters
from chicane.models.fitting import ConvergenceError
from chicane.warehouse.star import open_star
from tests.compare import assert_same_rows, collect_sorted, expected_rows
from tests.history import (
    ENGINE,
    make_default_dimensions,
    race_id,
    result,
    write_history,
)


def expected_dated_results(data_dir):
    return [
        row for row in expected_rows(data_dir, "classified_results") if row["race_date"]
    ]


def on_podium(row):
    return int(row["position_order"] is not None and row["position_order"] <= 3)


def test_podium_prediction_outperforms_base_rate(spark, medium_dir, tmp_path):
    results = expected_dated_results(medium_dir)
    predictions = jobs.podium_prediction(spark, medium_dir, str(tmp_path)).toPandas()
    holdout_labels = sorted(
        (row["result_id"], on_podium(row)) for row in results if row["year"] > 2022
    )
    assert sorted(zip(predictions.result_id, predictions.is_podium)) == holdout_labels
    assert predictions.probability.between(0, 1).all()

    base_rate = np.mean([on_podium(row) for row in results if row["year"] <= 2022])
    mse, baseline_mse = (
        ((estimate - predictions.is_podium) ** 2).mean()
        for estimate in (predictions.probability, base_rate)
    )
    assert mse <= 0.85 * baseline_mse
    metrics = spark.read.parquet(f"{tmp_path}/podium/quality").first()
    assert (metrics.squared_error, metrics.baseline_error) == pytest.approx(
        (mse, baseline_mse)
    )


def test_dnf_risk_meets_auc_and_calibration_thresholds(spark, medium_dir, tmp_path):
    predictions = jobs.dnf_risk_prediction(spark, medium_dir, str(tmp_path)).toPandas()
    holdout_rows = [
        row for row in expected_dated_results(medium_dir) if row["year"] > 2022
    ]
    holdout_labels = [
        (row["result_id"], int(row["status_category"] != "Finished"))
        for row in holdout_rows
    ]
    assert sorted(zip(predictions.result_id, predictions.is_dnf)) == sorted(
        holdout_labels
    )

    dnf_count = predictions.is_dnf.sum()
    auc = (
        predictions.risk.rank()[predictions.is_dnf == 1].mean() - (dnf_count + 1) / 2
    ) / (len(predictions) - dnf_count)
    assert auc >= 0.57
    assert abs(predictions.risk.mean() - predictions.is_dnf.mean()) <= 0.04
    assert spark.read.parquet(
        f"{tmp_path}/dnf_risk/quality"
    ).first().area_under_roc == pytest.approx(auc, abs=0.005)


def test_prediction_falls_back_to_typical_rate_without_training_data(spark, tmp_path):
    data_dir = write_history(tmp_path, results=[result(1)])
    assert collect_sorted(jobs.podium_prediction(spark, data_dir)) == [
        (1, 2023, 1, prediction.PODIUM.typical_rate)
    ]


def test_out_of_season_dates_do_not_cause_data_leakage(spark, tmp_path):
    date_overrides = {race_id(2022, 2): "2023-12-01", race_id(2023, 2): "2022-01-01"}
    races = [
        race | {"date": date_overrides.get(race["raceid"], race["date"])}
        for race in make_default_dimensions()["races"]
    ]
    results = [
        result(1, year=2022),
        result(2, 2, year=2022, statusid=ENGINE),
        result(3),
        result(4, round_no=2),
    ]
    predictions_df = jobs.dnf_risk_prediction(
        spark, write_history(tmp_path, races=races, results=results)
    )
    assert collect_sorted(predictions_df.select("result_id", "risk")) == [
        (3, 0.0),
        (4, prediction.DNF.typical_rate),
    ]


def test_features_do_not_leak_same_day_or_future_outcomes(spark, awkward_dir):
    results_df = dated_results(open_star(spark, awkward_dir))
    cutoff_day = unix_date(lit(date(2023, 5, 3)))
    on_or_after_cutoff = col("race_day") >= cutoff_day
    overrides = {
        "finished": 1 - col("finished"),
        "failed": 1,
        "position_order": 1,
        "points": 99.0,
    }
    perturbed_df = results_df.withColumns(
        {
            name: when(on_or_after_cutoff, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )
    ids_through_cutoff_df = results_df.where(col("race_day") <= cutoff_day).select(
        "result_id"
    )
    assert not results_df.where(col("race_day") == cutoff_day).isEmpty()

    def build_features_through_cutoff(df):
        features_df = pre_race_features(df).join(ids_through_cutoff_df, "result_id")
        for outcome in (prediction.PODIUM, prediction.DNF):
            inputs_df = prediction.build_examples(df, outcome).select(
                "result_id", to_json("inputs").alias(outcome.estimate)
            )
            features_df = features_df.join(inputs_df, "result_id")
        return features_df

    assert_same_rows(
        build_features_through_cutoff(perturbed_df),
        build_features_through_cutoff(results_df),
    )


def test_effects_are_close_to_exact_ridge_solution(spark, medium_dir):
    rows = expected_rows(medium_dir, "classified_results")
    finishers = [
        row
        for row in rows
        if row["status_category"] == "Finished" and row["position_order"] is not None
    ]
    entity_pairs = [
        (("driver", row["driver_id"]), ("constructor", row["constructor_id"]))
        for row in finishers
    ]
    finish_counts = Counter(entity for pair in entity_pairs for entity in pair)
    index = {entity: i for i, entity in enumerate(finish_counts)}
    mean_position = np.mean([row["position_order"] for row in finishers])
    normal_matrix = 10 * np.eye(len(index))
    rhs = np.zeros(len(index))
    for pair, row in zip(entity_pairs, finishers):
        pair_indices = [index[entity] for entity in pair]
        normal_matrix[np.ix_(pair_indices, pair_indices)] += 1
        rhs[pair_indices] += row["position_order"] - mean_position
    exact_effects = np.linalg.solve(normal_matrix, rhs)

    actual = collect_sorted(jobs.driver_car_effects(spark, medium_dir))
    assert [row[:3] for row in actual] == [
        (*entity, finish_counts[entity]) for entity in sorted(index)
    ]
    assert [row[3] for row in actual] == pytest.approx(
        [exact_effects[index[entity]] for entity in sorted(index)], abs=0.01
    )


def test_clusters_have_low_inertia_and_centroids_are_written(
    spark, medium_dir, tmp_path
):
    driver_seasons = defaultdict(list)
    for row in expected_rows(medium_dir, "classified_results"):
        if (row["grid"] or 0) > 0 and None not in (
            row["position_order"],
            row["points"],
        ):
            values = (
                row["grid"],
                row["position_order"],
                float(row["points"]),
                row["status_category"] == "Finished",
            )
            driver_seasons[row["driver_id"], row["year"]].append(values)
    expected = {
        key: np.mean(values, axis=0)
        for key, values in sorted(driver_seasons.items())
        if len(values) >= 5
    }

    actual = (
        jobs.driver_season_clusters(spark, medium_dir, str(tmp_path))
        .orderBy("driver_id", "year")
        .toPandas()
    )
    measures = actual[list(MEASURES)]
    assert list(zip(actual.driver_id, actual.year)) == list(expected)
    assert np.allclose(measures, list(expected.values()))

    z_scores = (measures - measures.mean()) / measures.std(ddof=0)
    centroids = z_scores.groupby(actual.cluster).mean()
    squared_distances = (
        (z_scores.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == actual.cluster).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(actual)), actual.cluster].sum()
        <= 0.3 * (z_scores**2).to_numpy().sum()
    )
    stored_centroids = (
        spark.read.parquet(f"{tmp_path}/cluster_centres").orderBy("cluster").toPandas()
    )
    assert np.allclose(
        stored_centroids[list(MEASURES)], measures.groupby(actual.cluster).mean()
    )


def test_single_driver_season_forms_one_cluster(spark, tmp_path):
    data_dir = write_history(
        tmp_path, results=[result(n, round_no=n) for n in range(1, 6)]
    )
    assert [
        row.cluster for row in jobs.driver_season_clusters(spark, data_dir).collect()
    ] == [0]


def test_distinct_drivers_are_estimated_from_stored_sketches(
    spark, medium_dir, tmp_path
):
    entrants = defaultdict(list)
    for row in expected_rows(medium_dir, "classified_results"):
        if row["circuit_id"] is not None:
            entrants[row["circuit_country"], row["year"]].append(row["driver_id"])

    def expected_distinct_count(country, start_year, end_year):
        drivers = {
            driver
            for year in range(start_year, end_year + 1)
            for driver in entrants.get((country, year), [])
        }
        return pytest.approx(len(drivers), rel=0.05, abs=2)

    estimates = analysis.approx_distinct_drivers(
        spark, medium_dir, str(tmp_path)
    ).collect()
    actual = {tuple(row[:2]): tuple(row[2:]) for row in estimates}
    assert actual == {
        (country, year): (
            len(entries),
            expected_distinct_count(country, year, year),
            expected_distinct_count(country, 2000, year),
        )
        for (country, year), entries in entrants.items()
    }
    sketches_df = spark.read.parquet(f"{tmp_path}/driver_sketches")
    for country, estimate in distinct_drivers_between(
        sketches_df, 2015, 2018
    ).collect():
        assert estimate == expected_distinct_count(country, 2015, 2018)


def test_lap_time_quantile_rank_error_is_within_half_a_percent(spark, medium_dir):
    races = pq.read_table(f"{medium_dir}/races.parquet").to_pylist()
    circuit_year_by_race = {
        race["raceid"]: (race["circuitid"], race["year"]) for race in races
    }
    times_by_circuit_year = defaultdict(list)
    for lap in expected_rows(medium_dir, "distinct_laps"):
        if lap["ms"] and lap["race_id"] in circuit_year_by_race:
            times_by_circuit_year[circuit_year_by_race[lap["race_id"]]].append(
                lap["ms"]
            )

    actual = analysis.approx_lap_time_quantiles(spark, medium_dir).collect()
    assert len(actual) == len(times_by_circuit_year)
    for circuit, year, lap_count, fastest_ms, *estimates in actual:
        times = sorted(times_by_circuit_year[circuit, year])
        assert (lap_count, fastest_ms) == (len(times), times[0])
        for probability, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((probability - 0.005) * lap_count), 1)
            max_rank = min(math.ceil((probability + 0.005) * lap_count) + 1, lap_count)
            assert times[min_rank - 1] <= estimate <= times[max_rank - 1]


def test_fit_raises_convergence_error_at_max_iterations(spark, tmp_path):
    df = spark.range(200).withColumns(
        {name: rand(seed) for seed, name in enumerate(MEASURES)}
    )
    with pytest.raises(ConvergenceError):
        with_clusters(df, max_iterations=1)
    training_df = df.selectExpr(
        "array(avg_grid, avg_finish) AS inputs",
        "int(avg_grid < avg_points) AS is_podium",
    )
    with pytest.raises(ConvergenceError):
        prediction.train(
            training_df, prediction.PODIUM, f"{tmp_path}/model", max_iterations=1
        )
