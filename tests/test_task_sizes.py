"""Test that partition count, rather than partition size, scales with table size."""

from pathlib import Path

import pytest
from chicane.session import TASK_DEFAULTS, tune_partitions
from tests.history import result

INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture
def session(spark):
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.shuffle.partitions", "2")
    return isolated_session


def test_smaller_table_does_not_reduce_partition_count(session):
    for table_bytes in (1 << 30, 4 << 30, 1 << 20):
        tune_partitions(session, table_bytes)
    assert session.conf.get(INITIAL_PARTITIONS_SETTING) == "512"
    assert {name: session.conf.get(name) for name in TASK_DEFAULTS} == TASK_DEFAULTS


def test_tune_partitions_preserves_user_settings(session):
    user_settings = dict.fromkeys(TASK_DEFAULTS, "99m") | {
        INITIAL_PARTITIONS_SETTING: "7"
    }
    for name, value in user_settings.items():
        session.conf.set(name, value)
    tune_partitions(session, 4 << 30)
    assert {name: session.conf.get(name) for name in user_settings} == user_settings
