"""Ridge regression that decomposes finishing positions into driver and car effects.

There is one coefficient per driver and per team. MLlib would hold them all in one vector on every
machine, so the normal equations are solved on DataFrames instead. Given the team effects, each
driver effect has a closed form. Substituting it leaves one equation per team, and that system is
solved with the conjugate gradient method.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

from chicane.features.base import classified_results
from chicane.functions.outcomes import FINISHED, status_class
from chicane.operators.combine import join_groups
from chicane.sources.storage import Workspace, materialize
from chicane.warehouse.star import Star

PENALTY = 10.0
TOLERANCE_PLACES = 0.01


def driver_car_effects(
    star: Star, penalty: float = PENALTY, tolerance: float = TOLERANCE_PLACES
) -> DataFrame:
    """Estimate each driver's and team's `effect` on finishing position, using only cars that finished.

    The effects minimise the sum of squared errors plus an L2 term weighted by `penalty`. Each is
    within `tolerance` of the exact solution. A negative effect is better than average.
    """
    if penalty <= 0 or tolerance <= 0:
        raise ValueError("The penalty and the tolerance must be positive")
    is_finisher = (status_class(col("status")) == FINISHED) & col(
        "position_order"
    ).isNotNull()
    finishers = classified_results(star).where(is_finisher)
    driver_team_totals = finishers.groupBy("driver_id", "constructor_id").agg(
        count("*").alias("finishes"), F.sum("position_order").alias("places")
    )

    with Workspace(star.spark, "effects") as workspace:
        driver_teams, metrics = workspace.save_and_measure(
            driver_team_totals, mean=try_divide(F.sum("places"), F.sum("finishes"))
        )
        driver_teams = driver_teams.withColumn(
            "excess", col("places") - col("finishes") * (metrics["mean"] or 0.0)
        )
        driver_totals = driver_teams.groupBy("driver_id").agg(
            (F.sum("finishes") + penalty).alias("driver_weight"),
            F.sum("excess").alias("driver_excess"),
        )
        share = col("finishes") / col("driver_weight")
        driver_teams = workspace.save(
            join_groups(driver_teams, driver_totals, ["driver_id"]).withColumn(
                "share", share
            )
        )

        team_effects = _solve_conjugate_gradient(
            _build_team_equations(driver_teams, penalty),
            lambda vector: _multiply_matrix_vector(driver_teams, vector),
            tolerance,
            workspace,
        )
        residual = col("excess") - col("finishes") * col("effect")
        driver_effects = (
            driver_teams.join(
                team_effects.select("constructor_id", "effect"), "constructor_id"
            )
            .groupBy("driver_id")
            .agg(
                F.sum("finishes").alias("finishes"),
                F.sum(residual / col("driver_weight")).alias("effect"),
            )
        )
        drivers_df, teams_df = (
            effects_df.select(
                lit(kind).alias("kind"),
                col(f"{kind}_id").alias("member_id"),
                "finishes",
                "effect",
            )
            for kind, effects_df in (
                ("driver", driver_effects),
                ("constructor", team_effects),
            )
        )
        return materialize(drivers_df.unionByName(teams_df))


def _build_team_equations(driver_teams: DataFrame, penalty: float) -> DataFrame:
    """Return one row per team with the initial `residual` (the right-hand side) and the matrix `diagonal` and `row_sum`."""
    finishes = col("finishes")
    return driver_teams.groupBy("constructor_id").agg(
        F.sum(finishes).alias("finishes"),
        (F.sum(finishes) + penalty).alias("weight"),
        F.sum(col("excess") - col("share") * col("driver_excess")).alias("residual"),
        (F.sum(finishes * (1 - col("share"))) + penalty).alias("diagonal"),
        (F.sum(finishes * penalty / col("driver_weight")) + penalty).alias("row_sum"),
    )


def _multiply_matrix_vector(driver_teams: DataFrame, teams: DataFrame) -> DataFrame:
    """Add a `product` column: the team coefficient matrix multiplied by the `direction` vector."""
    with_direction = driver_teams.join(
        teams.select("constructor_id", "direction"), "constructor_id"
    )
    driver_sums = with_direction.groupBy("driver_id").agg(
        F.sum(col("share") * col("direction")).alias("absorbed")
    )
    team_sums = (
        join_groups(driver_teams, driver_sums, ["driver_id"])
        .groupBy("constructor_id")
        .agg(F.sum(col("finishes") * col("absorbed")).alias("absorbed"))
    )
    product = col("weight") * col("direction") - col("absorbed")
    return (
        teams.join(team_sums, "constructor_id")
        .withColumn("product", product)
        .drop("absorbed")
    )


def _solve_conjugate_gradient(
    equations: DataFrame,
    matvec: Callable[[DataFrame], DataFrame],
    tolerance: float,
    workspace: Workspace,
) -> DataFrame:
    """Solve the system by conjugate gradient with a diagonal preconditioner, adding the solution as `effect`.

    All inner products of an iteration are computed during its write, so each iteration takes one job.
    The matrix has non-positive off-diagonal entries and positive row sums, so the maximum of
    `abs(residual) / row_sum` bounds the error of every coefficient.
    """
    residual, direction, product, diagonal = (
        col(name) for name in ("residual", "direction", "product", "diagonal")
    )
    state = equations.withColumns(
        {"effect": lit(0.0), "direction": residual / diagonal}
    )
    while True:
        state, metrics = workspace.save_and_measure(
            matvec(state),
            error_bound=coalesce(F.max(F.abs(residual) / col("row_sum")), lit(0.0)),
            curvature=F.sum(direction * product),
            residual_norm=F.sum(residual * residual / diagonal),
            overlap=F.sum(residual * product / diagonal),
            product_norm=F.sum(product * product / diagonal),
        )
        if metrics["error_bound"] <= tolerance:
            return state
        step_size = metrics["residual_norm"] / metrics["curvature"]
        next_norm = (
            metrics["residual_norm"]
            - 2 * step_size * metrics["overlap"]
            + step_size**2 * metrics["product_norm"]
        )
        next_residual = residual - step_size * product
        state = state.withColumns(
            {
                "effect": col("effect") + step_size * direction,
                "residual": next_residual,
                "direction": next_residual / diagonal
                + next_norm / metrics["residual_norm"] * direction,
            }
        )
