"""Column expressions for race outcomes: status categories, wins, podiums and positions gained."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import try_subtract, when

FINISHED = "Finished"
ACCIDENT = "Accident"
OTHER = "Other"
MECHANICAL = "Mechanical"
MECHANICAL_OR_OTHER = "Mechanical/Other"

# Statuses that indicate a crash.
ACCIDENT_STATUSES = ("Accident", "Collision", "Collision damage", "Spun off")

# Statuses counted as neither a crash nor a mechanical failure: rulings, withdrawals and medical reasons.
OTHER_STATUSES = (
    "107% Rule",
    "Did not prequalify",
    "Did not qualify",
    "Disqualified",
    "Driver unwell",
    "Excluded",
    "Eye injury",
    "Fatal accident",
    "Illness",
    "Injured",
    "Injury",
    "Not classified",
    "Not restarted",
    "Physical",
    "Safety",
    "Safety concerns",
    "Underweight",
    "Withdrew",
)


def _classify_finish_or_accident(status: Column) -> Column:
    is_finished = (status == FINISHED) | (
        status.startswith("+") & status.contains("Lap")
    )
    return when(is_finished, FINISHED).when(status.isin(*ACCIDENT_STATUSES), ACCIDENT)


def status_class(status: Column) -> Column:
    """Map a status to one of the four report and feature categories. Unlisted and null statuses map to mechanical."""
    return (
        _classify_finish_or_accident(status)
        .when(status.isin(*OTHER_STATUSES), OTHER)
        .otherwise(MECHANICAL)
    )


def dashboard_status_class(status: Column) -> Column:
    """Map a status to one of the three dashboard categories, which combine mechanical and other causes."""
    return _classify_finish_or_accident(status).otherwise(MECHANICAL_OR_OTHER)


def is_win(finish_position: Column) -> Column:
    return finish_position == 1


def is_podium(finish_position: Column) -> Column:
    return finish_position <= 3


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def places_gained(start_position: Column, finish_position: Column) -> Column:
    """Return start minus finish position, which is positive if the car gained positions."""
    return try_subtract(start_position, finish_position)


def places_gained_from_grid(grid: Column, finish_position: Column) -> Column:
    """Return `places_gained`, or null for grid 0, which indicates a pit-lane start or no grid slot."""
    return when(grid > 0, places_gained(grid, finish_position))
