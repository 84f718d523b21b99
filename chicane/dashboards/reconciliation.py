"""Reconcile the dashboard extract with the warehouse and show how missing results affect the standings."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, count_if, isnull, lit, when

from chicane.operators.ranking import with_ranks
from chicane.sources.storage import Workspace, materialize, write_table
from chicane.warehouse.schema import CIRCUIT, DRIVER, RACE, STATUS, to_points
from chicane.warehouse.star import Star

logger = logging.getLogger(__name__)

SIDES = ("warehouse", "extract")
REASONS = ("lost_status", "lost_circuit", "unexplained")

_ENTRY_COLUMNS = ["result_id", "year", "driver_name"]


def reconcile(star: Star, extract: DataFrame, output_dir: str) -> DataFrame:
    """Return each side's entries, points and rank, plus mismatch counts by reason, per season and driver name.

    Results `found_in` only one side are written to `<output_dir>/differences` with a `reason`, and
    `<output_dir>/verdict` records whether the check `passed`. Results with an unknown status or circuit
    are expected to be missing from the extract; any other unmatched result fails the check.
    """
    extract_df = extract.select(
        *_ENTRY_COLUMNS,
        to_points(col("points")).alias("points"),
        lit("extract").alias("found_in"),
    )
    with Workspace(star.spark, "reconciliation") as workspace:
        facts = workspace.save(_facts_with_missing_reason(star))
        unmatched_ids = workspace.save(_unmatched_result_ids(facts, extract_df))
        warehouse_only = facts.join(unmatched_ids, "result_id", "left_semi")
        extract_only = extract_df.join(unmatched_ids, "result_id", "left_semi")
        warehouse_only = warehouse_only.union(facts.where(isnull("result_id")))
        extract_only = extract_only.union(
            extract_df.where(isnull("result_id"))
        ).dropDuplicates(_ENTRY_COLUMNS)
        unmatched = warehouse_only.unionByName(
            extract_only.withColumn("reason", lit("unexplained"))
        ).drop("points")
        differences = write_table(unmatched, f"{output_dir}/differences")

        entries = facts.drop("reason").unionByName(extract_df)
        combined = entries.unionByName(
            differences.drop("found_in"), allowMissingColumns=True
        )
        driver_totals = materialize(
            combined.groupBy("year", "driver_name").agg(
                *(
                    count_if(col("found_in") == side).alias(f"{side}_entries")
                    for side in SIDES
                ),
                *(
                    count_if(col("reason") == reason).alias(reason)
                    for reason in REASONS
                ),
                *(_sum_points_for_side(side).alias(f"{side}_points") for side in SIDES),
            )
        )

    unexplained_count = count_if(col("reason") == "unexplained")
    verdict = differences.agg(
        (unexplained_count == 0).alias("passed"), unexplained_count.alias("unexplained")
    )
    if (
        failure_count := write_table(verdict, f"{output_dir}/verdict")
        .first()
        .unexplained
    ):
        logger.error(
            "The extract fails its check: %d results in %s/differences are unexplained",
            failure_count,
            output_dir,
        )

    # Drivers with no rows on a side get a null sort key there, so they rank last and don't affect other ranks.
    sort_keys = {
        f"{side}_deficit": when(col(f"{side}_entries") > 0, -col(f"{side}_points"))
        for side in SIDES
    }
    rank_specs = {f"{side}_rank": f"{side}_deficit" for side in SIDES}
    ranked = with_ranks(
        driver_totals.withColumns(sort_keys), ["year"], rank_specs, highest_first=False
    )
    rank_cols = (
        when(col(sort_key).isNotNull(), col(rank)).alias(rank)
        for rank, sort_key in rank_specs.items()
    )
    return ranked.select(*driver_totals.columns, *rank_cols)


def _unmatched_result_ids(facts: DataFrame, extract_df: DataFrame) -> DataFrame:
    """Return the result IDs found on only one side. Comparing only IDs avoids shuffling the names."""
    ids = facts.select("result_id", lit(1).alias("side")).union(
        extract_df.select("result_id", lit(2))
    )
    return (
        ids.groupBy("result_id")
        .agg(bit_or("side").alias("sides"))
        .where("sides < 3")
        .select("result_id")
    )


def _facts_with_missing_reason(star: Star) -> DataFrame:
    """Return every fact row with the `reason` to report if it is missing from the extract."""
    facts = star.results(RACE, DRIVER)
    for dimension in (STATUS, CIRCUIT):
        join_key = star.link_column(dimension)
        dimension_keys = star.dimension(dimension).select(
            join_key, lit(True).alias(f"has_{dimension.entity}")
        )
        facts = facts.join(dimension_keys, join_key, "left")
    reason = when(isnull("has_status"), "lost_status").when(
        isnull("has_circuit"), "lost_circuit"
    )
    side = lit("warehouse").alias("found_in")
    return facts.select(
        *_ENTRY_COLUMNS, "points", side, reason.otherwise("unexplained").alias("reason")
    )


def _sum_points_for_side(side: str) -> Column:
    return coalesce(F.sum(when(col("found_in") == side, col("points"))), lit(0)).cast(
        "double"
    )
