from pathlib import Path

import pytest
from pyspark.sql import functions as F

from millrace.errors import JobError
from millrace.session import run_together
from millrace.sources.scratch import materialize, create_scratch_folder, scratch_scope
from millrace.sources.warehouse import Warehouse

COUNTS_SCHEMA = {"key": "int", "count": "bigint"}


def sum_counts_by_key(df):
    return df.groupBy("key").agg(F.sum("count").alias("count"))


@pytest.fixture
def checkpoint_dir(spark, monkeypatch):
    """Return a setter that mocks spark.checkpoint.dir, which cannot be changed in a running session."""
    original_get = spark.conf.get

    def set_checkpoint_dir(folder):
        def mock_get(key, *default):
            return (
                folder if key == "spark.checkpoint.dir" else original_get(key, *default)
            )

        monkeypatch.setattr(spark.conf, "get", mock_get)

    return set_checkpoint_dir


def test_scratch_tables_use_configured_checkpoint_dir(spark, tmp_path, checkpoint_dir):
    checkpoint_dir(str(tmp_path))
    assert all(
        str(tmp_path) in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster(
    spark, monkeypatch, checkpoint_dir
):
    checkpoint_dir(None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        create_scratch_folder(spark, "test")


def test_scratch_scope_removes_only_its_own_folders(spark, tmp_path, checkpoint_dir):
    checkpoint_dir(str(tmp_path))
    outer_folder = create_scratch_folder(spark, "outer")
    with scratch_scope():
        assert materialize(spark.range(3)).count() == 3
        assert run_together(spark, lambda: materialize(spark.range(2)).count()) == [2]
    assert list(tmp_path.iterdir()) == [Path(outer_folder)]


def test_warehouse_does_not_drop_managed_table(spark, tmp_path):
    spark.sql(f"CREATE DATABASE owned LOCATION '{tmp_path}/catalog'")
    spark.range(3).write.saveAsTable("owned.numbers")
    with pytest.raises(JobError, match=r"owned\.numbers belongs to"):
        Warehouse(spark, str(tmp_path), "owned", {"numbers": {"id": "bigint"}}).replace(
            "numbers", spark.range(1)
        )
    assert spark.table("owned.numbers").count() == 3
