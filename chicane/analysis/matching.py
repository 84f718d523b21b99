"""Record linkage between drivers and external career summaries, which have no driver ids.

`drivers` has `driver_id`, and both it and `summaries` have `driver_name` and `driver_nationality`.
Names and nationalities are compared after normalizing case, accents, Unicode form and whitespace.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    lower,
    regexp_replace,
    sort_array,
    split,
    struct,
    trim,
    when,
)

from chicane.functions.text import clean_text
from chicane.operators.combine import join_groups
from chicane.operators.profiling import column
from chicane.operators.running import Ordering, Total, with_running
from chicane.operators.similar_text import join_by_edit_distance
from chicane.sources.storage import materialize

IDENTITY_COLUMNS = ("driver_name", "driver_nationality")
MAX_EDITS = 2

# Match rules in priority order, each with its join keys.
_MATCH_RULES = {
    "name": ["_name"],
    "name_and_nationality": ["_name", "_nationality"],
    "reordered_name": ["_words"],
}
_MATCH_KEY_COLUMNS = ["_name", "_nationality", "_words"]


def normalize_text(text: Column) -> Column:
    """Lowercase text, strip accents and collapse whitespace. Missing text becomes null."""

    # Spark has no built-in function for Unicode normalization.
    @arrow_udf("string")
    def strip_accents(texts: pa.Array) -> pa.Array:
        combining_marks = dict.fromkeys(range(0x300, 0x370))
        stripped = (
            text and unicodedata.normalize("NFD", text).translate(combining_marks)
            for text in texts.to_pylist()
        )
        return pa.array(
            [text and unicodedata.normalize("NFC", text) for text in stripped],
            pa.string(),
        )

    return lower(
        trim(
            regexp_replace(
                strip_accents(clean_text(text.cast("string"))), r"(?U)\s+", " "
            )
        )
    )


def _with_match_keys(df: DataFrame) -> DataFrame:
    normalized = df.withColumns(
        {
            key: normalize_text(col(name))
            for key, name in zip(_MATCH_KEY_COLUMNS, IDENTITY_COLUMNS)
        }
    )
    return materialize(
        normalized.withColumn(
            "_words", array_join(sort_array(split("_name", " ")), " ")
        )
    )


def match_summaries(drivers: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return every summary with its `driver_id` and `matched_on` rule, or a `problem` if it is unmatched.

    A rule matches if its join key identifies exactly one driver and one summary. The keys are the name,
    the name and nationality, and the name's words in any order. `problem` is `no_name`, `unknown_name`,
    `several_drivers` or `several_summaries`.
    """
    keyed_drivers = _with_match_keys(drivers.select("driver_id", *IDENTITY_COLUMNS))
    keyed_summaries = _with_match_keys(summaries)
    joined = keyed_summaries
    for rule, join_keys in _MATCH_RULES.items():
        driver_counts = keyed_drivers.groupBy(join_keys).agg(
            count("*").alias("drivers"), F.min("driver_id").alias("id")
        )
        key_counts = (
            keyed_summaries.groupBy(join_keys)
            .agg(count("*").alias("summaries"))
            .join(driver_counts, join_keys)
        )
        joined = join_groups(
            joined,
            key_counts.select(*join_keys, struct("*").alias(f"_by_{rule}")),
            join_keys,
            "left",
        )

    def match_by_rule(rule: str) -> Column:
        candidate = col(f"_by_{rule}")
        match = struct(candidate.id.alias("driver_id"), lit(rule).alias("matched_on"))
        return when((candidate.drivers == 1) & (candidate.summaries == 1), match)

    candidate_count = coalesce(*(f"_by_{rule}.drivers" for rule in _MATCH_RULES))
    problem = (
        when(col("_match").isNotNull(), None)
        .when(col("_name").isNull(), "no_name")
        .when(candidate_count.isNull(), "unknown_name")
        .when(candidate_count > 1, "several_drivers")
        .otherwise("several_summaries")
    )
    matched = joined.withColumn("_match", coalesce(*map(match_by_rule, _MATCH_RULES)))
    return matched.select(
        *map(column, summaries.columns), "_match.*", problem.alias("problem")
    )


def enrich_drivers(drivers: DataFrame, matches: DataFrame) -> DataFrame:
    """Left join `match_summaries` output to drivers. The added columns are null without an unambiguous match."""
    return drivers.join(
        matches.dropna(subset="driver_id").drop(*IDENTITY_COLUMNS, "problem"),
        "driver_id",
        "left",
    )


def _unmatched_names(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    # Force a sort-merge join: stored names compress so well that Spark would broadcast millions of them.
    return (
        df.select("_name")
        .dropna()
        .distinct()
        .join(
            reference_df.select("_name").distinct().hint("merge"), "_name", "left_anti"
        )
    )


def suggest_drivers(
    drivers: DataFrame, summaries: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Suggest fuzzy matches between summaries and drivers whose names have no exact match on the other side.

    `summaries` needs a `summary_id`. Suggestions are ranked by `distance`, then `same_nationality`, then id.
    """
    keyed_drivers = _with_match_keys(
        drivers.select("driver_id", *IDENTITY_COLUMNS)
    ).select("driver_id", "_name", "_nationality")
    keyed_summaries = _with_match_keys(
        summaries.select("summary_id", *IDENTITY_COLUMNS)
    ).select("summary_id", "_name", "_nationality")
    similar_names = join_by_edit_distance(
        _unmatched_names(keyed_summaries, keyed_drivers),
        _unmatched_names(keyed_drivers, keyed_summaries),
        max_edits,
    )
    pairs = similar_names.hint("merge").join(
        keyed_summaries.toDF("summary_id", "left", "claimed"), "left"
    )
    same_nationality = coalesce(col("claimed") == col("known"), lit(False))
    candidates = (
        pairs.hint("merge")
        .join(keyed_drivers.toDF("driver_id", "right", "known"), "right")
        .select(
            "summary_id",
            "driver_id",
            "distance",
            same_nationality.alias("same_nationality"),
            (~same_nationality).alias("differs"),
        )
    )
    candidate_order = Ordering(["summary_id"], ["distance", "differs"], "driver_id")
    return with_running(
        materialize(candidates), candidate_order, {"candidate_rank": Total(lit(1))}
    ).drop("differs")
