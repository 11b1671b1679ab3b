"""Rewriting tables: an empty report, and state that can't be read."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stockpledge import jobs


def report(spark, ids, day):
    return spark.createDataFrame([(i,) for i in ids], "commitment_id string").withColumn("report_date", F.lit(day))


def test_unreadable_state_stops_the_merge(spark, tmp_path):
    broken = tmp_path / "state"
    broken.mkdir()
    (broken / "part-0.parquet").write_text("made up for this test: not Parquet")
    with pytest.raises(Exception):
        jobs.merge_commitment_versions_job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), str(broken))
    assert [p.name for p in broken.iterdir()] == ["part-0.parquet"]
