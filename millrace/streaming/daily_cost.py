"""Daily confusion matrix counts and misclassification cost per model, from the stream of logged predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr
from pyspark.sql.streaming import StreamingQuery

from millrace.operators.metrics import confusion_aggs
from millrace.operators.rows import first_per_key
from millrace.operators.thresholds import DEFAULT_COSTS
from millrace.plans.predictions.evaluation import DEFAULT_RULE, get_all_outcomes
from millrace.sources.incremental import IncrementalTable
from millrace.streaming.runner import (
    DEFAULT_OPTIONS,
    StreamOptions,
    read_stream,
    start_batches,
)

_DAY_KEY_SCHEMA = {"modelo_id": "bigint", "scored_date": "date"}
_METRICS_SCHEMA = dict.fromkeys(
    ("logged", "unusable", "tp", "fp", "fn", "tn", "cost"), "bigint"
)


def _get_latest_per_day(versions: DataFrame) -> DataFrame:
    return first_per_key(versions, list(_DAY_KEY_SCHEMA), [desc("batch")])


def _daily_cost_table(spark: SparkSession, output: str) -> IncrementalTable:
    return IncrementalTable(
        spark,
        f"{output}/daily_cost",
        _DAY_KEY_SCHEMA | _METRICS_SCHEMA | {"batch": "bigint"},
        merge=_get_latest_per_day,
    )


def start_daily_cost(
    spark: SparkSession,
    source: str,
    output: str,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> StreamingQuery:
    """Maintain daily error counts and cost per model. There is no watermark, so late predictions are included."""
    daily_metrics = (
        get_all_outcomes(read_stream(spark, source, "predicoes", options))
        .groupBy("modelo_id", expr("date(pontuado_em) AS scored_date"))
        .agg(expr("count(*) AS logged"), *confusion_aggs(DEFAULT_RULE))
        .withColumns(
            {
                "unusable": expr("logged - tp - fp - fn - tn"),
                "cost": DEFAULT_COSTS.total(),
            }
        )
    )
    table = _daily_cost_table(spark, output)

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        table.add(batch_id, batch_df.selectExpr("*", f"{batch_id}L AS batch"))

    return start_batches(daily_metrics, upsert, table, output, options, mode="update")


def daily_cost(spark: SparkSession, output: str) -> DataFrame:
    """Read the stored metrics, one row per model and day."""
    return _daily_cost_table(spark, output).read().drop("batch")
