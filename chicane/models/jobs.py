"""Modelling jobs. `data_dir` holds raw tables or a loaded warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chicane.features.pre_race import dated_results
from chicane.models import clusters, effects, prediction
from chicane.sources.storage import materialize, output_path, write_table
from chicane.warehouse.star import open_star


def podium_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_training_year: int = 2022,
) -> DataFrame:
    """Train and save a podium model on earlier seasons, and predict each starter's probability in later ones."""
    results = dated_results(open_star(spark, data_dir))
    return prediction.train_and_predict(
        results,
        prediction.PODIUM,
        last_training_year,
        output_path(spark, output_dir, "podium"),
    )


def dnf_risk_prediction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_training_year: int = 2022,
) -> DataFrame:
    """Train and save a DNF model on earlier seasons, and predict each starter's risk in later ones."""
    results = dated_results(open_star(spark, data_dir))
    return prediction.train_and_predict(
        results,
        prediction.DNF,
        last_training_year,
        output_path(spark, output_dir, "dnf_risk"),
    )


def driver_car_effects(
    spark: SparkSession, data_dir: str, penalty: float = effects.PENALTY
) -> DataFrame:
    """Estimate the effect of each driver and each team's car on finishing position."""
    return effects.driver_car_effects(open_star(spark, data_dir), penalty)


def driver_season_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    profiles: int = clusters.PROFILES,
) -> DataFrame:
    """Cluster driver seasons into performance profiles and write the cluster centres."""
    clustered_df = clusters.with_clusters(
        materialize(clusters.compute_season_measures(open_star(spark, data_dir))),
        profiles,
    )
    write_table(
        clusters.cluster_centres(clustered_df),
        output_path(spark, output_dir, "cluster_centres"),
    )
    return clustered_df
