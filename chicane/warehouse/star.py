"""Join facts to their dimensions, reading from a loaded warehouse or directly from the raw tables.

No broadcast hints are used because drivers, constructors and races all grow with the data. Spark
broadcasts a dimension if its measured size allows, and otherwise uses a shuffle join with skew handling.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from chicane.operators.numbering import number_rows
from chicane.operators.selection import deduplicate
from chicane.operators.skew import get_group_limit, get_max_group_size
from chicane.session import (
    run_concurrently,
    enable_skew_splitting,
    get_results_per_task,
    estimate_task_count,
)
from chicane.sources.publishing import ReleaseStore
from chicane.sources.raw import read_raw
from chicane.sources.storage import materialize, read_input
from chicane.warehouse.schema import (
    CIRCUIT,
    CONSTRUCTOR,
    DRIVER,
    RACE,
    RESULTS,
    STATUS,
    TABLES,
    Table,
)

# Join races first so season filters reduce the facts early. Statuses and circuits are small and need no shuffle,
# so joining them last keeps their string columns out of the other shuffles. Circuits are joined through races.
_JOIN_ORDER = (RACE, CONSTRUCTOR, DRIVER, STATUS, CIRCUIT)

# Column names shared by several dimensions. They are prefixed with the entity name before joining.
_AMBIGUOUS_COLUMNS = ("name", "nationality", "country")


class RowCountBounds(NamedTuple):
    """Upper bounds on the total number of results and the number of results per race."""

    results: int
    largest_field: int


@dataclass(frozen=True, eq=False)
class Star(ABC):
    """Query interface to the star schema. Both implementations return the same rows for the same raw data."""

    spark: SparkSession
    folder: str
    filters: tuple[tuple[Table, Column], ...] = ()
    year_filters: tuple[Column, ...] = ()
    census: RowCountBounds | None = None

    def __post_init__(self) -> None:
        enable_skew_splitting(self.spark)

    @abstractmethod
    def table(self, table: Table, with_key: bool = False) -> DataFrame:
        """Read a table without joins. The surrogate key is guaranteed to be present only if `with_key` is set."""

    @abstractmethod
    def most_results_per(self, dimension: Table) -> int:
        """Return an upper bound on the result count per dimension key, using a single-column scan."""

    @abstractmethod
    def _result_links(self) -> DataFrame:
        """Return results with their foreign keys, possibly including duplicates and unmatched rows."""

    @abstractmethod
    def link_column(self, dimension: Table) -> str:
        """Return the name of the join key for a dimension."""

    @abstractmethod
    def _narrowed(
        self, table: Table, filtered_dims: Mapping[Table, DataFrame]
    ) -> DataFrame:
        """Return deduplicated facts inner-joined to the filtered dimensions."""

    @abstractmethod
    def _where_known(self, facts_df: DataFrame, dimension: Table) -> DataFrame:
        """Keep facts that have a match in `dimension`, without adding its columns."""

    def where(self, dimension: Table, condition: Column) -> Star:
        """Return a copy restricted to the dimension rows matching `condition` and their facts."""
        return replace(self, filters=(*self.filters, (dimension, condition)))

    def seasons(self, first_year: int, last_year: int) -> Star:
        year_filter = col("year").between(first_year, last_year)
        return replace(
            self.where(RACE, year_filter),
            year_filters=(*self.year_filters, year_filter),
        )

    def season(self, year: int | None) -> Star:
        """Filter to one season, or apply no filter if `year` is None."""
        return self if year is None else self.seasons(year, year)

    def surname(self, surname: str | None) -> Star:
        """Filter drivers by exact surname, or apply no filter if `surname` is None."""
        return (
            self if surname is None else self.where(DRIVER, col("surname") == surname)
        )

    def counted(self) -> Star:
        """Return this star with row count statistics (`census`) from a single-column scan, for full-history jobs.

        Deduplication then uses `by_race`, so downstream joins and aggregations get results partitioned by race.
        """
        if self.census:
            return self
        race_key = self.link_column(RACE)
        race_counts_df = (
            self._result_links().dropna(subset=race_key).groupBy(race_key).count()
        )
        total_results, max_race_size = race_counts_df.agg(
            F.sum("count"), F.max("count")
        ).first()
        return replace(
            self, census=RowCountBounds(total_results or 0, max_race_size or 0)
        )

    def by_race(self, results_df: DataFrame) -> DataFrame:
        """Repartition results by race, sizing partitions by row count rather than compressed size.

        Spark skips the shuffle if the data is already partitioned this way. The input is returned unchanged
        if `census` is unset or a race exceeds the group size limit.
        """
        return (
            self.by_group(results_df, [RACE.id], self.census.largest_field)
            if self.census
            else results_df
        )

    def by_group(
        self, results_df: DataFrame, group_keys: Sequence[str], max_group_size: int
    ) -> DataFrame:
        """Repartition like `by_race`, but on `group_keys`. `max_group_size` is an upper bound on rows per group."""
        if self.census is None or max_group_size > get_group_limit(self.spark):
            return results_df
        return results_df.repartition(
            estimate_task_count(self.spark, self.census.results), *group_keys
        )

    def _races_fit_tasks(self) -> bool:
        return self.census is not None and self.census.largest_field <= get_group_limit(
            self.spark
        )

    def _needs_many_tasks(self) -> bool:
        return self.census is not None and self.census.results > get_results_per_task(
            self.spark
        )

    def _starts_by_race(
        self, table: Table, filtered_dims: Mapping[Table, DataFrame]
    ) -> bool:
        """Return whether `_narrowed` repartitions these facts with `by_race`."""
        return False

    def dimension(self, table: Table, with_key: bool = False) -> DataFrame:
        """Return a filtered dimension with unambiguous column names, such as `race_name` and `driver_name`."""
        df = self.table(table, with_key).withColumnsRenamed(
            {name: f"{table.entity}_{name}" for name in _AMBIGUOUS_COLUMNS}
        )
        if table is DRIVER:
            df = df.withColumn("driver_name", concat("forename", lit(" "), "surname"))
        for dimension, condition in self.filters:
            if dimension is table:
                df = df.where(condition)
        return df

    def facts(
        self,
        table: Table,
        *dimensions: Table,
        keys: Collection[Table] = (),
        later: Collection[Table] = (),
    ) -> DataFrame:
        """Return deduplicated facts with a known race, driver and constructor, joined to `dimensions`.

        These are inner joins, so requesting the status or circuit also drops facts without a match.
        `keys` lists dimensions whose surrogate key is needed alongside the natural key. `later` lists those
        the caller will join using `with_members`; until then, unmatched facts may remain.
        """
        join_dims = {*dimensions, *dict(self.filters)}
        dim_dfs = run_concurrently(
            self.spark,
            lambda dimension: self.dimension(dimension, dimension in keys),
            join_dims,
        )
        filtered_dims = {
            dimension: dim_dfs[dimension]
            for dimension in table.links
            if dimension in dict(self.filters)
        }
        facts_df = self._narrowed(table, filtered_dims)
        if (
            RACE in dim_dfs
            and self._starts_by_race(table, filtered_dims)
            and self._needs_many_tasks()
        ):
            # Results are already partitioned by race, so a sort-merge join avoids a broadcast without reshuffling them.
            dim_dfs[RACE] = dim_dfs[RACE].hint("merge")
        for dimension in _JOIN_ORDER:
            if dimension in filtered_dims:
                continue
            if dimension in dim_dfs:
                facts_df = facts_df.join(
                    dim_dfs[dimension], self.link_column(dimension)
                )
            elif dimension in table.requires and dimension not in later:
                facts_df = self._where_known(facts_df, dimension)
        return facts_df

    def results(
        self,
        *dimensions: Table,
        keys: Collection[Table] = (),
        later: Collection[Table] = (),
    ) -> DataFrame:
        """Return race results joined to `dimensions`. See `facts`."""
        return self.facts(RESULTS, *dimensions, keys=keys, later=later)

    def longest_season(self) -> int:
        """Return an upper bound on results per driver and season. Only skewed driver keys are counted by season."""
        driver_key = self.link_column(DRIVER)
        group_limit = get_group_limit(self.spark)
        if (max_driver_results := self.most_results_per(DRIVER)) <= group_limit:
            return max_driver_results
        results_df = self._result_links()
        skewed_drivers_df = materialize(
            results_df.groupBy(driver_key).count().where(col("count") > group_limit)
        )
        skewed_results_df = self.with_members(
            results_df.join(skewed_drivers_df, driver_key, "left_semi"), RACE
        )
        return max(
            group_limit, get_max_group_size(skewed_results_df, driver_key, "year")
        )

    def with_members(self, facts_df: DataFrame, *dimensions: Table) -> DataFrame:
        """Inner-join additional dimensions to this star's facts, after any steps that don't need their columns.

        If `census` is set, joins where both sides exceed the per-task row target use sort-merge, not broadcast.
        """
        for dimension in sorted(dimensions, key=_JOIN_ORDER.index):
            dim_df = self.dimension(dimension)
            if self._needs_many_tasks() and dim_df.count() > get_results_per_task(
                self.spark
            ):
                dim_df = dim_df.hint("merge")
            facts_df = facts_df.join(dim_df, self.link_column(dimension))
        return facts_df

    def attach(
        self, df: DataFrame, *dimensions: Table, keys: Collection[Table] = ()
    ) -> DataFrame:
        """Inner-join dimensions on their natural keys to a DataFrame from outside the warehouse."""
        for dimension in sorted(dimensions, key=_JOIN_ORDER.index):
            df = df.join(self.dimension(dimension, dimension in keys), dimension.id)
        return df


class StoredStar(Star):
    """One release of a loaded warehouse. Foreign keys were validated on load, so unused dimensions aren't read.

    Fact tables are partitioned by season, so season filters use partition pruning.
    """

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}"

    def table(self, table: Table, with_key: bool = True) -> DataFrame:
        return read_input(self.spark, table.schema, self.path(table)).select(
            table.columns
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return all seven tables by name, unfiltered and with their declared columns."""
        return {table.name: self.table(table) for table in TABLES}

    def by_season(self, table: Table) -> DataFrame:
        """Read facts for the selected seasons, including the `year` partition column."""
        facts_df = read_input(self.spark, f"{table.schema}, year int", self.path(table))
        return reduce(DataFrame.where, self.year_filters, facts_df)

    def most_results_per(self, dimension: Table) -> int:
        return get_max_group_size(self.by_season(RESULTS), dimension.key)

    def _result_links(self) -> DataFrame:
        return self.by_season(RESULTS).drop("year")

    def link_column(self, dimension: Table) -> str:
        return dimension.key

    def _narrowed(
        self, table: Table, filtered_dims: Mapping[Table, DataFrame]
    ) -> DataFrame:
        facts_df = self.by_season(table).drop("year")
        for dimension, dim_df in filtered_dims.items():
            facts_df = facts_df.join(dim_df, dimension.key)
        return facts_df

    def _where_known(self, facts_df: DataFrame, dimension: Table) -> DataFrame:
        return facts_df


class RawStar(Star):
    """A star schema view over the raw tables. It joins on natural keys and needs no warehouse load."""

    def table(self, table: Table, with_key: bool = False) -> DataFrame:
        df = self._narrowed(table, {}) if table.requires else self._conformed(table)
        return number_rows(df, table.id, table.key) if with_key else df

    def most_results_per(self, dimension: Table) -> int:
        results_df = read_raw(self.spark, self.folder, RESULTS.source)
        return get_max_group_size(
            results_df.dropna(subset=dimension.source_id), dimension.source_id
        )

    def _result_links(self) -> DataFrame:
        return self._conformed(RESULTS)

    def link_column(self, dimension: Table) -> str:
        return dimension.id

    def _where_known(self, facts_df: DataFrame, dimension: Table) -> DataFrame:
        return facts_df.join(
            self.dimension(dimension).select(dimension.id), dimension.id
        )

    def _narrowed(
        self, table: Table, filtered_dims: Mapping[Table, DataFrame]
    ) -> DataFrame:
        """Filter before deduplicating, so unfiltered facts are shuffled at most once, by a join that handles skew.

        Duplicates share foreign keys, so adding those to the deduplication key reuses the join's partitioning.
        `census` includes duplicates, so map-side deduplication is unnecessary when it shows no oversized race.
        """
        facts_df = self._conformed(table)
        foreign_keys = [dim.id for dim in table.requires]
        if self._starts_by_race(table, filtered_dims):
            # Put the race key first so the join to races can reuse this sort order.
            return deduplicate(self.by_race(facts_df), [*foreign_keys, table.id])
        for dimension, dim_df in filtered_dims.items():
            facts_df = facts_df.join(dim_df, dimension.id)
        return facts_df.dropDuplicates([table.id, *foreign_keys])

    def _starts_by_race(
        self, table: Table, filtered_dims: Mapping[Table, DataFrame]
    ) -> bool:
        return table is RESULTS and not filtered_dims and self._races_fit_tasks()

    def _conformed(self, table: Table) -> DataFrame:
        return table.conform(read_raw(self.spark, self.folder, table.source))


def open_published_star(spark: SparkSession, warehouse_dir: str) -> StoredStar | None:
    """Open the current release in `warehouse_dir`, or return None if none has been published."""
    release_dir = ReleaseStore(spark, warehouse_dir).current()
    return StoredStar(spark, release_dir) if release_dir else None


def open_star(spark: SparkSession, data_dir: str) -> Star:
    """Open the star schema in `data_dir`, which contains either a loaded warehouse or raw tables."""
    return open_published_star(spark, data_dir) or RawStar(spark, data_dir)
