"""Test warehouse loading, validation and publishing."""

import logging
import random

import pytest

from chicane.plans import refresh
from chicane.sources.jdbc import SETTINGS_PREFIX, Database
from chicane.sources.storage import write_table
from chicane.warehouse import jobs as table_jobs
from chicane.warehouse.schema import RESULTS
from chicane.warehouse.star import open_published_star
from tests.history import UNKNOWN_ID, result, write_history


def stored_result_ids(spark, warehouse_dir):
    return sorted(
        row.result_id
        for row in open_published_star(spark, warehouse_dir).table(RESULTS).collect()
    )


def test_fact_load_drops_unknown_driver_rows_but_keeps_unknown_status_rows(
    spark, tmp_path, caplog
):
    data_dir = write_history(
        tmp_path,
        results=[result(1, driverid=UNKNOWN_ID), result(2, statusid=UNKNOWN_ID)] * 2,
    )
    with caplog.at_level(logging.WARNING, "chicane"):
        facts_df = table_jobs.fact_race_results(spark, data_dir)
    assert [
        (row.result_key, row.result_id, row.status_key) for row in facts_df.collect()
    ] == [(1, 2, None)]
    assert "dropped 1 rows" in caplog.text
