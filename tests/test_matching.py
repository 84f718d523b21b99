"""Test matching career summaries to drivers. All names are fictitious."""

import random

import duckdb

from chicane.analysis import jobs
from chicane.operators.similar_text import join_by_edit_distance
from tests.compare import collect_sorted
from tests.history import write_history


def write_driver_history(raw_dir, driver_rows, summaries):
    drivers = [
        dict(zip(("driverid", "forename", "surname", "nationality"), row))
        for row in driver_rows
    ]
    stats = [
        dict(zip(("summaryid", "driver", "nationality"), row), race_wins=row[0])
        for row in summaries
    ]
    return write_history(raw_dir, drivers=drivers, career_stats=stats + stats[:1])


def test_matches_unambiguous_summaries_and_reports_unmatched(spark, tmp_path):
    driver_rows = [
        (1, "André ", "Alone", "A"),
        (2, "Sam", "Twin", "A"),
        (3, "Sam", "Twin", "B"),
        (4, "Kim", "Same", "A"),
        (5, "Kim", "Same", "A"),
        (6, "No", "Summary", None),
        (7, "Lee", "Back", "A"),
        (8, "Two", "Times", "A"),
    ]
    summaries = [
        (1, " ANDRE ALONE", "Other"),
        (2, "Sam Twin", "b"),
        (3, "Kim Same", "A"),
        (4, "No Driver", "A"),
        (5, "Back Lee", None),
        (6, "\\N", "A"),
        (7, "Two Times", "A"),
        (8, "two times", "A"),
    ]
    enriched_df = jobs.career_stats_enrichment(
        spark,
        write_driver_history(tmp_path / "raw", driver_rows, summaries),
        str(tmp_path),
    )
    unmatched = (None, None)
    assert enriched_df.orderBy("driver_id").select(
        "matched_on", "race_wins"
    ).collect() == [
        ("name", 1),
        unmatched,
        ("name_and_nationality", 2),
        *[unmatched] * 3,
        ("reordered_name", 5),
        unmatched,
    ]
    problems_df = (
        spark.read.parquet(f"{tmp_path}/career_matches")
        .select("summary_id", "problem")
        .dropna()
    )
    assert dict(problems_df.collect()) == {
        3: "several_drivers",
        4: "unknown_name",
        6: "no_name",
        7: "several_summaries",
        8: "several_summaries",
    }


def test_match_review_ranks_candidates_and_excludes_exactly_matched_drivers(
    spark, tmp_path
):
    driver_rows = [
        (1, "Ana", "Marten", "A"),
        (2, "Ana", "Martin", "A"),
        (3, "Ana", "Martin", "B"),
        (4, "Ana", "Marti", "B"),
        (5, "Ana", "Martíns", "B"),
        (6, "Ana", "Morgen", "B"),
    ]
    raw_dir = write_driver_history(
        tmp_path,
        driver_rows,
        [(1, "ANA MARTIM", "b"), (2, "Ana Marti", "B"), (3, None, "B")],
    )
    assert sorted(
        jobs.career_match_review(spark, raw_dir).collect(),
        key=lambda row: row.candidate_rank,
    ) == [
        (1, 3, 1, True, 1),
        (1, 2, 1, False, 2),
        (1, 5, 2, True, 3),
        (1, 1, 2, False, 4),
    ]


def test_edit_distance_join_matches_brute_force(spark):
    rng = random.Random(1)

    def apply_random_edits(text):
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", "x", "y"])
                + text[position + rng.randrange(2) :]
            )
        return text

    base_names = ["a", "short name", "a name that is longer than what is indexed"]
    left, right = (
        sorted({apply_random_edits(name) for name in base_names * 60}) for _ in range(2)
    )
    expected = duckdb.execute(
        "SELECT a, b, levenshtein(a, b) AS d FROM unnest(?) l(a), unnest(?) r(b) WHERE d <= 2",
        [left, right],
    ).fetchall()
    input_dfs = (
        spark.createDataFrame([(text,) for text in texts], "text string")
        for texts in (left, right)
    )
    assert collect_sorted(join_by_edit_distance(*input_dfs, max_edits=2)) == sorted(
        expected
    )
