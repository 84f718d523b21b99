import pyarrow.compute as pc
import pytest

from chicane.llm import jobs
from tests.compare import assert_same_rows, expected_table


@pytest.mark.parametrize(
    ("job", "statement", "findings"),
    [
        (
            jobs.fertility_quality,
            "word_measures",
            ["n_symbols", "n_dup_lines", "n_repeat_words"],
        ),
        (jobs.repeated_bytes, "repeated_bytes", ["n_removed"]),
        (jobs.copied_passages, "copied_passages", ["n_removed"]),
        (
            jobs.personal_data,
            "certain_personal_data",
            ["n_email", "n_ip", "n_card", "n_phone"],
        ),
    ],
)
def test_job_matches_reference_query_on_full_corpus(
    spark, medium_dir, job, statement, findings
):
    expected = expected_table(medium_dir, statement)
    assert all(pc.sum(expected[column]).as_py() > 0 for column in findings)
    assert_same_rows(job(spark, medium_dir).select(expected.column_names), expected)
