"""Small raw tables for tests. All names, results and corrupt values are synthetic."""

from __future__ import annotations

import random
import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from chicane.operators.skew import GROUP_LIMIT_SETTING, PAIRING_LIMIT_SETTING
from chicane.sources.raw import SCHEMAS

# Thresholds low enough for the hot keys of a small table to trigger skew handling.
TIGHT_LIMITS = {GROUP_LIMIT_SETTING: "32", PAIRING_LIMIT_SETTING: "8"}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

FINISHED = 1
COLLISION = 2
ENGINE = 3
DISQUALIFIED = 4
STATUSES = [
    "Finished",
    "Collision",
    "Engine",
    "Disqualified",
    "+1 Lap",
    "+2 laps",
    "finished",
    "Accident ",
    "Fatal accident",
    "Lap counter",
    "Spun off",
    "Finished",
]
UNKNOWN_ID = 987_654


def append_raw_file(data_dir: str | Path, table_name: str, rows: list[dict]) -> None:
    """Append one Parquet file to a raw table. Columns missing from a row are written as null."""
    columns = (declaration.split() for declaration in SCHEMAS[table_name].split(","))
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns])
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def write_history(data_dir: str | Path, **tables: list[dict]) -> str:
    """Write all raw tables. Fact tables default to empty, and dimensions default to `make_default_dimensions`."""
    for table_name in SCHEMAS:
        append_raw_file(
            data_dir,
            table_name,
            (make_default_dimensions() | tables).get(table_name, []),
        )
    return str(data_dir)


def race_id(year: int, round_no: int) -> int:
    return year * 100 + round_no


def make_default_dimensions() -> dict[str, list[dict]]:
    """Build dimensions with drivers 1-9, teams 1-3, one circuit, all statuses and 20 races per year for 2022-2024."""
    return {
        "drivers": [
            {"driverid": n, "forename": "Ada", "surname": f"Number{n}"}
            for n in range(1, 10)
        ],
        "constructors": [
            {"constructorid": n, "name": f"Team {n}"} for n in range(1, 4)
        ],
        "circuits": [{"circuitid": 1, "name": "Ring", "country": "Nowhere"}],
        "statuses": [
            {"statusid": n, "status": status}
            for n, status in enumerate(STATUSES, start=1)
        ],
        "races": [
            {
                "raceid": race_id(year, n),
                "year": year,
                "round": n,
                "circuitid": 1,
                "date": f"{year}-03-{n:02}",
            }
            for year in (2022, 2023, 2024)
            for n in range(1, 21)
        ],
    }


def result(
    result_id: int, round_no: int = 1, year: int = 2023, **overrides: object
) -> dict:
    """Build a result row that defaults to a finish by driver 1 for team 1, then apply `overrides`."""
    ids = {
        "resultid": result_id,
        "raceid": race_id(year, round_no),
        "driverid": 1,
        "constructorid": 1,
    }
    return (
        ids
        | {"statusid": FINISHED, "grid": 1, "positionorder": 1, "points": 0.0}
        | overrides
    )


def make_revision(
    revision_id: int,
    result_id: int,
    hour: int,
    deleted: bool = False,
    **overrides: object,
) -> dict:
    """Build a revision row that is both issued and received `hour` hours after the feed starts."""
    timestamp = datetime(2023, 6, 1) + timedelta(hours=hour)
    payload = {"resultid": result_id} if deleted else result(result_id, **overrides)
    return {
        "revisionid": revision_id,
        "issued_at": timestamp,
        "received_at": timestamp,
        "deleted": deleted,
    } | payload


_MISSING = [None, "", "\\N", " \\N\t", "\u00a0", "\u3000\n", "\\N\u0085"]
_NEARLY_MISSING = ["\\n", "\\N\\N", "a\\Nb", "nan", "NA"]
_INTEGERS = [
    "7",
    " 12 ",
    "+3",
    "-4",
    "007",
    "1.0",
    "12a",
    "\t5",
    "2147483648",
    "\u0663",
]
_SPEEDS = ["201.5", " 187 ", ".5", "9.", "-0.0005", "99999.9995", "1e2", "1,5"]
_DATES = [
    "2001-02-03",
    " 1999-12-31 ",
    "2023-02-29",
    "0000-01-01",
    "1500-03-01",
    "2020-1-2",
    "tbc",
]
_TIMES = [
    "0",
    "-1:30",
    " 1 : 31.25\u00a0",
    "1e2",
    "88.",
    "1:34:50.616",
    "1d",
    "inf",
    "9999999",
    "1" * 25,
]
_NAMES = [
    "Zelvorin",
    "Zelvorin",
    "Zelvorin",
    "zelvorin",
    "Zelvorin ",
    "Andr\u00e9",
    "Andre\u0301",
    'O\'Quote, "Jr"',
    "Line\r\nBreak",
    "Lone\rReturn",
    "Back\\slash\\",
    "\U0001d4b5eta",
    "\uff3aeta",
    "NA",
    "L" * 101,
]


def make_dirty_history(seed: int = 5) -> dict[str, list[dict]]:
    """Generate dirty raw tables with a few hundred results. One driver, team and race each appear in about a third."""
    rng = random.Random(seed)
    choice = rng.choice

    def sample_dirty(values: list) -> object:
        return (
            choice(_MISSING + _NEARLY_MISSING)
            if rng.random() < 0.25
            else choice(values)
        )

    def maybe_corrupt(value: object, *replacements: object) -> object:
        return choice(replacements) if rng.random() < 0.08 else value

    def sample_fk(ids: list[int]) -> int | None:
        return maybe_corrupt(
            ids[0] if rng.random() < 0.3 else choice(ids), None, UNKNOWN_ID
        )

    def sample_lap_time() -> str | None:
        return (
            sample_dirty(_TIMES)
            if rng.random() < 0.2
            else f"1:{rng.randint(20, 29)}.{rng.randint(0, 3) * 250:03}"
        )

    def add_duplicates(rows: list[dict]) -> list[dict]:
        all_rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 40
        rng.shuffle(all_rows)
        return all_rows

    drivers = [50, -3, 2**40, *range(100, 127)]
    teams = [9, 2**33, *range(1, 7)]
    races = [
        race_id(year, n) + part * 2**34
        for year in (2023, 2024, 2020, 2019)
        for n in (2, 1, 3)
        for part in (0, 1)
    ]
    statuses = list(range(1, len(STATUSES) + 1))

    def make_entry_keys() -> dict:
        return {
            "raceid": sample_fk(races[:-1]),
            "driverid": sample_fk(drivers[:-1]),
            "constructorid": sample_fk(teams[:-1]),
        }

    def make_outcome() -> dict:
        return make_entry_keys() | {
            "statusid": sample_fk(statuses),
            "grid": maybe_corrupt(rng.randint(1, 8), 0, -1, None),
            "positionorder": maybe_corrupt(rng.randint(1, 8), None),
            "points": maybe_corrupt(
                choice([0.0, 0.1, 0.2, 0.5, 10.0, 25.0]),
                None,
                float("nan"),
                1e4,
                -2.0,
                0.125,
            ),
            "laps": maybe_corrupt(30, None),
        }

    def make_string_fields() -> dict:
        integers = {
            name: sample_dirty(_INTEGERS)
            for name in ("number", "position", "milliseconds", "fastestlap", "rank")
        }
        timings = {
            "time": sample_dirty(["+1.5", "t" * 51]),
            "fastestlaptime": sample_lap_time(),
            "fastestlapspeed": sample_dirty(_SPEEDS),
        }
        return integers | timings

    def make_random_revision(revision_id: int) -> dict:
        issued = datetime(2023, 3, 25) + timedelta(
            hours=rng.randint(0, 60), microseconds=choice([0, 0, 1])
        )
        delay = timedelta(seconds=choice([0.25, 3600, 3600.000001, 90_000]))
        deleted = rng.random() < 0.2
        result_id = choice(
            [result_ids[0], choice(result_ids), 7000 + rng.randint(0, 9)]
        )
        metadata = {
            "revisionid": revision_id,
            "issued_at": issued,
            "received_at": issued + delay,
            "deleted": deleted,
        }
        return metadata | {"resultid": result_id} | ({} if deleted else make_outcome())

    result_ids = [*range(-20, 300), *range(5 * 10**9, 5 * 10**9 + 200)]
    results = [
        {"resultid": n} | make_outcome() | make_string_fields() for n in result_ids
    ]
    race_driver_pairs = [
        (race, driver) for race in (*races[:3], UNKNOWN_ID) for driver in drivers[:6]
    ]
    lap_counts = dict.fromkeys(race_driver_pairs, 8) | {race_driver_pairs[0]: 90}
    return {
        "results": add_duplicates(results),
        "qualifying": add_duplicates(
            [
                {"qualifyid": n, "position": maybe_corrupt(rng.randint(1, 8), None)}
                | make_entry_keys()
                | {session: sample_lap_time() for session in ("q1", "q2", "q3")}
                for n in range(200)
            ]
        ),
        "sprint_results": add_duplicates(
            [
                {"sprintid": n, "position": sample_dirty(_INTEGERS)} | make_outcome()
                for n in range(60)
            ]
        ),
        "lap_times": add_duplicates(
            [
                {"raceid": race, "driverid": driver, "lap": lap}
                | {
                    "position": maybe_corrupt(rng.randint(1, 6), None),
                    "time": sample_lap_time(),
                }
                for (race, driver), laps in lap_counts.items()
                for lap in range(1, laps + 1)
                if rng.random() < 0.9
            ]
        ),
        "pit_stops": add_duplicates(
            [
                {"raceid": race, "driverid": driver, "stop": stop}
                | {
                    "lap": maybe_corrupt(rng.randint(1, laps), None),
                    "duration": sample_lap_time(),
                }
                for (race, driver), laps in lap_counts.items()
                for stop in range(1, rng.randint(1, laps // 2))
            ]
        ),
        "result_revisions": add_duplicates(
            [make_random_revision(n) for n in range(150)]
        ),
        "drivers": [
            {
                "driverid": n,
                "forename": choice(["Ada", "Bo"]),
                "surname": _NAMES[index % len(_NAMES)],
            }
            | {"dob": sample_dirty(_DATES)}
            | {
                "code": sample_dirty(["ABC", "\U0001d4b5" * 10, "c" * 11]),
                "nationality": sample_dirty(["Northern", " Southern"]),
            }
            | ({"forename": "Guest", "surname": "Entrant"} if n == 120 else {})
            for index, n in enumerate(drivers)
        ],
        "constructors": [
            {
                "constructorid": n,
                "name": choice(["Works", "works", "Blue, Inc.", "n" * 151]),
            }
            | {"nationality": sample_dirty(["Northern"])}
            for n in teams
        ],
        "circuits": [
            {
                "circuitid": n,
                "name": choice(["Ring", "Park"]),
                "country": country,
                "alt": sample_dirty(_INTEGERS),
            }
            | {"lat": choice([1.5, float("nan")]), "lng": choice([-2.25, None])}
            for n, country in enumerate(["North", "South", "\\N", "North"])
        ],
        "races": [
            {
                "raceid": n,
                "year": n % 2**34 // 100,
                "round": n % 2**34 % 100,
                "name": sample_dirty(["Grand Prix"]),
            }
            | {"circuitid": {5: None, 8: UNKNOWN_ID}.get(index, index % 4)}
            | {
                "date": {3: "\\N", 9: "2024-02-30"}.get(
                    index, f" {n % 2**34 // 100}-05-0{rng.randint(1, 4)}"
                )
            }
            for index, n in enumerate(races)
        ],
    }
