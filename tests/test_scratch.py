"""Tests for checkpoint retention and temporary folder cleanup."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from fanpulse.folders import Folder
from fanpulse.scratch import RollingCheckpoints
from tests.support import collect_sorted_tuples


def test_only_latest_checkpoints_are_retained(spark):
    checkpoints = RollingCheckpoints(keep=2)
    df = spark.range(3)
    files = []
    for _ in range(4):
        df, metrics = checkpoints.save(
            df.withColumn("id", col("id") + 1), total=F.sum("id")
        )
        files.append(df.inputFiles()[0])
    assert (collect_sorted_tuples(df), metrics) == ([(4,), (5,), (6,)], {"total": 15})
    assert [Folder(spark, file).exists() for file in files] == [
        False,
        False,
        True,
        True,
    ]


def test_failed_save_preserves_previous_checkpoint(spark):
    checkpoints = RollingCheckpoints()
    df, _ = checkpoints.save(spark.range(1))
    with pytest.raises(SparkRuntimeException):
        checkpoints.save(df.filter(raise_error("lost").isNull()))
    assert collect_sorted_tuples(df) == [(0,)]


def test_only_temporary_folders_can_be_removed(spark, tmp_path):
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).remove_temporary()
    assert tmp_path.exists()
