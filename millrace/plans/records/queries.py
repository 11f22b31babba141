"""Record queries over a data directory containing `cadastros`."""

from __future__ import annotations

import json
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.records.experiment import (
    CLEANING_KEY,
    TRAIN_PERCENT_KEY,
    run_experiment,
)
from millrace.plans.records.validation import drop_incomplete, run_record_validation
from millrace.session import run_together
from millrace.sources.files import SharedPath
from millrace.sources.scratch import create_scratch_folder
from millrace.sources.tables import read_table, table_path

_TRAIN_PERCENT = 70


def records_null_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records with a non-null age and income, without validating the values."""
    return drop_incomplete(read_table(spark, data_dir, "cadastros")).rows


def record_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validation job and return the union of its accepted and rejected outputs."""
    result = run_record_validation(
        spark,
        table_path(data_dir, "cadastros"),
        create_scratch_folder(spark, "records"),
    )
    return result.accepted_rows.unionByName(result.rejected_rows).drop("rotulo")
