"""Dashboard jobs. `data_dir` holds raw tables or a loaded warehouse, and `years` are inclusive.

For a chart it may also be a published extract, which needs no join. A top-N chart ranks its drivers
on the years on show if `rank_scope` is `filtered`, and on every year if it is `all`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from chicane.dashboards import charts, extract, reconciliation
from chicane.operators.combine import union_all
from chicane.operators.selection import Members, where_between, where_equal
from chicane.reports.spot_checks import season_calendar
from chicane.session import run_concurrently
from chicane.sources.storage import output_path, write_table
from chicane.warehouse.schema import DRIVER
from chicane.warehouse.star import open_star

YearRange = tuple[int, int]

OVERVIEW_YEARS = (2020, 2024)
RELIABILITY_YEARS = (2019, 2024)
RANK_SCOPES = ("filtered", "all")

# One name stands for all unnamed guests, so it would distort charts about individual drivers.
PLACEHOLDER_NAMES = ("Guest Entrant",)


def _load_flat_view(
    spark: SparkSession, data_dir: str, years: YearRange | None
) -> DataFrame:
    if extract.is_typed_extract(spark, data_dir):
        return where_between(
            extract.read_typed_extract(spark, data_dir), "year", *years or ()
        )
    star = open_star(spark, data_dir)
    return extract.flat_view(star.seasons(*years) if years else star.counted())


def _load_ranking_view(
    spark: SparkSession, data_dir: str, rank_scope: str
) -> DataFrame | None:
    if rank_scope not in RANK_SCOPES:
        raise ValueError(
            f"The rank scope must be one of {RANK_SCOPES}, not {rank_scope!r}"
        )
    return flat_view(spark, data_dir) if rank_scope == "all" else None


def flat_view(
    spark: SparkSession, data_dir: str, season: int | None = None
) -> DataFrame:
    """Give the dashboards' flat view of the results without storing it."""
    return _load_flat_view(
        spark, data_dir, None if season is None else (season, season)
    )


def typed_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the flat view as typed Parquet, and check that no row was lost."""
    return extract.write_typed_extract(
        open_star(spark, data_dir), output_path(spark, output_dir, "typed_extract")
    )


def csv_extract_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the flat view as CSV, and return what a reader of those files gets."""
    path = output_path(spark, output_dir, "csv_extract")
    extract.write_csv_extract(flat_view(spark, data_dir), path)
    return extract.read_csv_extract(spark, path)


def kpi_totals(
    spark: SparkSession, data_dir: str, years: YearRange = OVERVIEW_YEARS
) -> DataFrame:
    """Total the retirements, podiums, points and wins for the overview tiles."""
    return charts.kpi_totals(_load_flat_view(spark, data_dir, years))


def constructor_standings(
    spark: SparkSession, data_dir: str, years: YearRange = OVERVIEW_YEARS
) -> DataFrame:
    """Rank the teams by their points."""
    return charts.constructor_standings(_load_flat_view(spark, data_dir, years))


def constructor_wins_podiums(
    spark: SparkSession, data_dir: str, season: int | None = None
) -> DataFrame:
    """Count each team's wins and podiums per season."""
    return charts.constructor_wins_podiums(flat_view(spark, data_dir, season))


def failure_rate_heatmap(
    spark: SparkSession, data_dir: str, years: YearRange = RELIABILITY_YEARS
) -> DataFrame:
    """Lay out failure rates with a row per team and a column per season."""
    return charts.failure_rate_heatmap(
        _load_flat_view(spark, data_dir, years), range(years[0], years[1] + 1)
    )


def constructor_finish_rate(
    spark: SparkSession, data_dir: str, years: YearRange = RELIABILITY_YEARS
) -> DataFrame:
    """Rank the teams by the share of their entries that ran without a failure."""
    return charts.constructor_finish_rate(_load_flat_view(spark, data_dir, years))


def dnf_by_team(
    spark: SparkSession, data_dir: str, years: YearRange = OVERVIEW_YEARS
) -> DataFrame:
    """Split each team's retirements into crashes and other causes."""
    return charts.retirements(
        _load_flat_view(spark, data_dir, years), "constructor_name"
    )


def dnf_by_driver(
    spark: SparkSession,
    data_dir: str,
    years: YearRange = OVERVIEW_YEARS,
    drivers: Members | None = None,
) -> DataFrame:
    """Split each driver's retirements into crashes and other causes."""
    return charts.retirements(
        _load_flat_view(spark, data_dir, years), "driver_name", drivers
    )


def driver_standings(
    spark: SparkSession,
    data_dir: str,
    years: YearRange = OVERVIEW_YEARS,
    count: int = 15,
    drivers: Members | None = None,
    rank_scope: str = "filtered",
) -> DataFrame:
    """List the drivers with the most points."""
    ranked_on = _load_ranking_view(spark, data_dir, rank_scope)
    return charts.driver_standings(
        _load_flat_view(spark, data_dir, years), count, drivers, ranked_on
    )


def driver_wins_podiums(
    spark: SparkSession,
    data_dir: str,
    years: YearRange = OVERVIEW_YEARS,
    count: int = 12,
    drivers: Members | None = None,
    rank_scope: str = "filtered",
) -> DataFrame:
    """List the drivers with the most podiums, and their wins."""
    ranked_on = _load_ranking_view(spark, data_dir, rank_scope)
    return charts.driver_wins_podiums(
        _load_flat_view(spark, data_dir, years), count, drivers, ranked_on
    )


def points_by_season(
    spark: SparkSession,
    data_dir: str,
    years: YearRange = OVERVIEW_YEARS,
    excluded: Members = PLACEHOLDER_NAMES,
) -> DataFrame:
    """Total each driver's points season by season."""
    return charts.points_by_season(_load_flat_view(spark, data_dir, years), excluded)


def driver_avg_position_gained(
    spark: SparkSession,
    data_dir: str,
    years: YearRange = OVERVIEW_YEARS,
    excluded: Members = PLACEHOLDER_NAMES,
) -> DataFrame:
    """Rank the drivers by the places that they gain on average, pit-lane starts included."""
    return charts.driver_avg_position_gained(
        _load_flat_view(spark, data_dir, years), excluded
    )


def top_driver_progression(
    spark: SparkSession,
    data_dir: str,
    season: int = 2023,
    count: int = 5,
    drivers: Members | None = None,
    rank_scope: str = "filtered",
) -> DataFrame:
    """Trace the running points of a season's best drivers, round by round."""
    ranked_on = _load_ranking_view(spark, data_dir, rank_scope)
    return charts.top_driver_progression(
        flat_view(spark, data_dir, season), count, drivers, ranked_on
    )


def grid_vs_finish(
    spark: SparkSession,
    data_dir: str,
    season: int = 2023,
    surname: str = "Zelvorin",
    drivers: Members | None = None,
) -> DataFrame:
    """Plot grid against finish for a season's results of the listed drivers, or else of those with one surname.

    An extract has only whole names, so there the surname is the end of the name.
    """
    view = flat_view(spark, data_dir, season)
    if drivers is None and extract.is_typed_extract(spark, data_dir):
        drivers = (
            view.where(col("driver_name").endswith(f" {surname}"))
            .select("driver_name")
            .distinct()
        )
    elif drivers is None:
        drivers = where_equal(
            open_star(spark, data_dir).dimension(DRIVER), surname=surname
        ).select("driver_name")
    return charts.grid_vs_finish(view, drivers)


def grid_delta_distribution(
    spark: SparkSession, data_dir: str, season: int | None = None
) -> DataFrame:
    """Give each driver's box plot of places gained."""
    return charts.grid_delta_distribution(flat_view(spark, data_dir, season))


def season_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give each season's leader, the lead over second place and the number of races."""
    star = open_star(spark, data_dir)
    return charts.season_headline(extract.flat_view(star), season_calendar(star))


def season_leader(spark: SparkSession, data_dir: str, season: int = 2024) -> DataFrame:
    """Name a season's leader, beside the name that a tile shows if it ranks before it filters."""
    return charts.season_leader(flat_view(spark, data_dir), season)


def leader_flag(
    spark: SparkSession,
    data_dir: str,
    season: int = 2024,
    highlighted: str | None = None,
) -> DataFrame:
    """Give a season's points per driver with one name highlighted, by default the leader's."""
    return charts.leader_flag(flat_view(spark, data_dir, season), highlighted)


def fixed_scope_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put the alphabetically last winner's name on every result, as a value that no filter changes."""
    finishes = flat_view(spark, data_dir).select(
        "result_id", "driver_name", "finish_position"
    )
    return charts.with_last_winner_name(finishes)


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work out the dashboard measures ahead of time for every season, team and country filter."""
    return charts.dashboard_cube(flat_view(spark, data_dir))


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: YearRange = OVERVIEW_YEARS,
    reliability_years: YearRange = RELIABILITY_YEARS,
    season: int = 2023,
    rank_scopes: Members = RANK_SCOPES,
    drivers: Members | None = None,
    excluded: Members = PLACEHOLDER_NAMES,
) -> DataFrame:
    """Publish the extract, store every chart's rows from that copy alone, and give each one's control totals."""
    folder = output_path(spark, output_dir, "dashboards")
    published = f"{folder}/extract"
    extract.write_typed_extract(open_star(spark, data_dir), published)

    leaders = top_driver_progression(spark, published, season, drivers=drivers).select(
        "driver_name"
    )
    rates = [
        f"rate_{year}" for year in range(reliability_years[0], reliability_years[1] + 1)
    ]
    # Each chart with its rank scope, its options, and the columns that its control total sums.
    plan = {
        (constructor_standings, "filtered"): ({"years": years}, ["points"]),
        (points_by_season, "filtered"): (
            {"years": years, "excluded": excluded},
            ["points"],
        ),
        (constructor_wins_podiums, "filtered"): ({}, ["podiums"]),
        (dnf_by_driver, "filtered"): (
            {"years": years, "drivers": drivers},
            ["total_dnfs"],
        ),
        (dnf_by_team, "filtered"): ({"years": years}, ["total_dnfs"]),
        (failure_rate_heatmap, "filtered"): ({"years": reliability_years}, rates),
        (constructor_finish_rate, "filtered"): (
            {"years": reliability_years},
            ["finish_rate"],
        ),
        (grid_vs_finish, "filtered"): (
            {"season": season, "drivers": leaders},
            ["finish_position"],
        ),
        (driver_avg_position_gained, "filtered"): (
            {"years": years, "excluded": excluded},
            ["avg_position_gained"],
        ),
        (kpi_totals, "filtered"): ({"years": years}, ["total_points"]),
    }
    for scope in rank_scopes:
        ranking = {"drivers": drivers, "rank_scope": scope}
        plan[top_driver_progression, scope] = {"season": season, **ranking}, [
            "running_points"
        ]
        plan[driver_standings, scope] = {"years": years, **ranking}, ["points"]
        plan[driver_wins_podiums, scope] = {"years": years, **ranking}, ["podiums"]

    def publish(entry: tuple) -> DataFrame:
        (chart, scope), (options, measures) = entry, plan[entry]
        stored = write_table(
            chart(spark, published, **options), f"{folder}/{scope}/{chart.__name__}"
        )
        sums = [F.sum(name).cast("double") for name in measures]
        total = when(
            coalesce(*sums).isNotNull(), sum(coalesce(part, lit(0.0)) for part in sums)
        )
        labels = lit(chart.__name__).alias("chart"), lit(scope).alias("rank_scope")
        return stored.agg(
            *labels, F.count("*").alias("row_count"), total.alias("measure_total")
        )

    return union_all(run_concurrently(spark, publish, plan).values())


def extract_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extract_dir: str | None = None,
) -> DataFrame:
    """Check an extract, by default a fresh one, against the warehouse: what it loses, why, and whose rank moves.

    The results that only one side has are stored as `differences`, beside a `verdict`.
    """
    star = open_star(spark, data_dir)
    folder = output_path(spark, output_dir, "extract_reconciliation")
    if extract_dir is None:
        extract.write_typed_extract(star, extract_dir := f"{folder}/extract")
    return reconciliation.reconcile(
        star, extract.read_typed_extract(spark, extract_dir), folder
    )
