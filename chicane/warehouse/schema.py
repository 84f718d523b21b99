"""Warehouse table definitions, from which schemas, type conversions and constraints are derived."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from chicane.functions.lap_time import lap_time_ms
from chicane.functions.text import (
    clean_number,
    clean_text,
    to_date,
    to_decimal,
    to_integer,
)
from chicane.session import built_once
from chicane.sources.storage import to_ddl_schema

POINTS_TYPE = "decimal(6,2)"
SPEED_TYPE = "decimal(8,3)"


def to_points(points: Column) -> Column:
    """Cast points to a decimal so that totals don't depend on summation order. NaN becomes null."""
    return points.try_cast(POINTS_TYPE)


def to_speed(text: Column) -> Column:
    return to_decimal(text, SPEED_TYPE)


@dataclass(frozen=True)
class Field:
    """A warehouse column and its conversion from the raw column `source`.

    Values that `convert` can't parse become null, and strings are never truncated. A strict load
    rejects unparseable values if `must_convert` is set, and strings longer than `max_length`.
    """

    name: str
    dtype: str
    source: str
    convert: Callable[[Column], Column] | None = None
    required: bool = False
    must_convert: bool = False
    max_length: int | None = None

    def value(self) -> Column:
        source_column = col(self.source)
        return self.convert(source_column) if self.convert else source_column


@dataclass(frozen=True, eq=False)
class Table:
    """A warehouse table for one `entity`, loaded from the raw table `source`.

    It has a surrogate key, a natural key, a foreign key per referenced dimension, and `fields`.
    A row is loaded only if it matches every dimension in `requires`; `optional` foreign keys are nullable.
    """

    name: str
    source: str
    entity: str
    fields: tuple[Field, ...]
    requires: tuple[Table, ...] = ()
    optional: tuple[Table, ...] = ()

    @property
    def key(self) -> str:
        return f"{self.entity}_key"

    @property
    def id(self) -> str:
        return f"{self.entity}_id"

    @property
    def source_id(self) -> str:
        return f"{self.entity}id"

    @property
    def links(self) -> tuple[Table, ...]:
        return self.requires + self.optional

    @property
    def types(self) -> dict[str, str]:
        key_columns = [self.key, self.id, *(dimension.key for dimension in self.links)]
        return dict.fromkeys(key_columns, "bigint") | {
            field.name: field.dtype for field in self.fields
        }

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> str:
        return to_ddl_schema(self.types)

    def natural_ids(self) -> list[Column]:
        """Return the natural keys of this table and its dimensions, aliased to their warehouse names."""
        return [col(table.source_id).alias(table.id) for table in (self, *self.links)]

    def values(self) -> list[Column]:
        """Return the expressions that clean and convert each field from its raw column."""
        return [field.value().alias(field.name) for field in self.fields]

    def conform(self, raw_df: DataFrame, *key_columns: str) -> DataFrame:
        """Select the converted fields along with `key_columns`, which default to the natural keys."""
        sc = raw_df.sparkSession.sparkContext
        return raw_df.select(
            *(key_columns or built_once(sc, self.natural_ids)),
            *built_once(sc, self.values),
        )


def _text_field(
    name: str, source: str, max_length: int, required: bool = False
) -> Field:
    return Field(
        name, "string", source, clean_text, required=required, max_length=max_length
    )


def _parsed_integer_field(name: str, source: str) -> Field:
    return Field(name, "int", source, to_integer, must_convert=True)


DRIVER = Table(
    "dim_driver",
    "drivers",
    "driver",
    fields=(
        _text_field("driver_ref", "driverref", 100),
        _text_field("code", "code", 10),
        _text_field("forename", "forename", 100, required=True),
        _text_field("surname", "surname", 100, required=True),
        Field("dob", "date", "dob", to_date, must_convert=True),
        _text_field("nationality", "nationality", 100),
    ),
)

CONSTRUCTOR = Table(
    "dim_constructor",
    "constructors",
    "constructor",
    fields=(
        _text_field("constructor_ref", "constructorref", 100),
        _text_field("name", "name", 150, required=True),
        _text_field("nationality", "nationality", 100),
    ),
)

CIRCUIT = Table(
    "dim_circuit",
    "circuits",
    "circuit",
    fields=(
        _text_field("circuit_ref", "circuitref", 100),
        _text_field("name", "name", 150, required=True),
        _text_field("location", "location", 150),
        _text_field("country", "country", 100),
        Field("lat", "double", "lat", clean_number),
        Field("lng", "double", "lng", clean_number),
        _parsed_integer_field("alt", "alt"),
    ),
)

STATUS = Table(
    "dim_status",
    "statuses",
    "status",
    fields=(_text_field("status", "status", 100, required=True),),
)

RACE = Table(
    "dim_race",
    "races",
    "race",
    optional=(CIRCUIT,),
    fields=(
        Field("year", "int", "year", required=True),
        Field("round", "int", "round", required=True),
        _text_field("name", "name", 150),
        Field("race_date", "date", "date", to_date, must_convert=True),
    ),
)

RESULTS = Table(
    "fact_race_results",
    "results",
    "result",
    requires=(RACE, DRIVER, CONSTRUCTOR),
    optional=(STATUS,),
    fields=(
        Field("grid", "int", "grid"),
        _parsed_integer_field("position", "position"),
        Field("position_order", "int", "positionorder"),
        Field("points", POINTS_TYPE, "points", to_points, must_convert=True),
        Field("laps", "int", "laps"),
        _text_field("time_text", "time", 50),
        _parsed_integer_field("milliseconds", "milliseconds"),
        _parsed_integer_field("fastest_lap", "fastestlap"),
        _parsed_integer_field("rank", "rank"),
        _text_field("fastest_lap_time_text", "fastestlaptime", 20),
        Field("fastest_lap_ms", "int", "fastestlaptime", lap_time_ms),
        Field(
            "fastest_lap_speed",
            SPEED_TYPE,
            "fastestlapspeed",
            to_speed,
            must_convert=True,
        ),
    ),
)

SESSIONS = ("q1", "q2", "q3")

QUALIFYING = Table(
    "fact_qualifying",
    "qualifying",
    "qualify",
    requires=(RACE, DRIVER, CONSTRUCTOR),
    fields=(
        Field("position", "int", "position"),
        *(_text_field(f"{session}_text", session, 20) for session in SESSIONS),
        *(Field(f"{session}_ms", "int", session, lap_time_ms) for session in SESSIONS),
    ),
)

# Sprints aren't stored in the warehouse. They are read from the raw layer under the same rules.
SPRINTS = Table(
    "sprint_results",
    "sprint_results",
    "sprint",
    requires=(RACE, DRIVER, CONSTRUCTOR),
    optional=(STATUS,),
    fields=(Field("points", POINTS_TYPE, "points", to_points),),
)

DIMENSIONS = (DRIVER, CONSTRUCTOR, CIRCUIT, STATUS, RACE)
FACTS = (RESULTS, QUALIFYING)

# Dependency order: each table comes after the tables it references.
TABLES = DIMENSIONS + FACTS
