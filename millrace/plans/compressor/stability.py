"""Detect drift in each sensor's distribution relative to the training data.

Comparing means misses a sensor that is stuck or noisy around its usual level. The population stability index
(PSI) compares full distributions by summing (a - e) * ln(a / e) over each bin's actual and expected share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, expr, percentile_approx, when

from millrace.plans.compressor.readings import LABEL, branch
from millrace.sources.schemas import COMPRESSOR_SENSORS

# Conventional PSI thresholds at which drift warrants monitoring or retraining.
WATCH_THRESHOLD = 0.1
RETRAIN_THRESHOLD = 0.25

_BINS = range(10)
_SKETCH_ACCURACY = 1_000
# Additive smoothing keeps the PSI finite when a bin is empty.
_PSEUDOCOUNT = 0.5
_SENSOR_KEY = ["branch", "slot"]


def _with_decile_bins(sensor_values: DataFrame) -> DataFrame:
    """Assign each value a `bin` based on the deciles of its sensor's training values."""
    quantiles = [i / len(_BINS) for i in _BINS[1:]]
    deciles = percentile_approx("value", quantiles, _SKETCH_ACCURACY).alias("deciles")
    # Safe to broadcast: one row per branch and sensor, regardless of the number of readings.
    bin_edges = broadcast(
        sensor_values.filter("trains").groupBy(*_SENSOR_KEY).agg(deciles)
    )
    bin_sql = " + ".join(f"int(value > deciles[{i}])" for i in range(len(quantiles)))
    return sensor_values.join(bin_edges, _SENSOR_KEY).selectExpr(
        "*", f"{bin_sql} AS bin"
    )


def _smoothed_shares_sql(counts_col: str, total_col: str) -> str:
    return f"transform({counts_col}, n -> (n + {_PSEUDOCOUNT}D) / ({total_col} + {_PSEUDOCOUNT * len(_BINS)}D))"


def sensor_stability(readings: DataFrame) -> DataFrame:
    """Compute the PSI (`stability_index`) and recommended action (`advice`) per branch, calendar week and sensor.

    Takes the output of `read_readings`. Expected shares come from the branch's labelled readings; sensors
    with no labelled values are omitted.
    """
    sensor_values = (
        readings.withColumn("branch", branch())
        .selectExpr(
            "*",
            "trunc(date(horario_leitura), 'week') AS week_start",
            f"{LABEL} IN (0, 1) AS trains",
        )
        .selectExpr(
            "*",
            f"posexplode(slice(input_values, 1, {len(COMPRESSOR_SENSORS)})) AS (slot, value)",
        )
        .filter("value IS NOT NULL")
    )
    weekly_histograms = (
        _with_decile_bins(sensor_values)
        .groupBy(*_SENSOR_KEY, "week_start")
        .agg(
            expr("count(*) AS value_count"),
            array(*(expr(f"count_if(bin = {bin_id})") for bin_id in _BINS)).alias(
                "seen"
            ),
            array(
                *(expr(f"count_if(bin = {bin_id} AND trains)") for bin_id in _BINS)
            ).alias("trained"),
        )
    )
    train_bin_totals = (
        expr(f"sum(trained[{bin_id}]) OVER (PARTITION BY {', '.join(_SENSOR_KEY)})")
        for bin_id in _BINS
    )
    actual = _smoothed_shares_sql("seen", "value_count")
    expected = _smoothed_shares_sql("trained", "train_count")
    psi_terms = f"zip_with({actual}, {expected}, (a, e) -> (a - e) * ln(a / e))"
    psi = col("stability_index")
    return (
        weekly_histograms.withColumn("trained", array(*train_bin_totals))
        .withColumn("train_count", expr("reduce(trained, 0L, (total, n) -> total + n)"))
        .selectExpr(
            "branch",
            "week_start",
            f"array{COMPRESSOR_SENSORS}[slot] AS sensor",
            "value_count",
            "train_count",
            f"reduce({psi_terms}, 0D, (total, term) -> total + term) AS stability_index",
        )
        .withColumn(
            "advice",
            when(psi >= RETRAIN_THRESHOLD, "retrain")
            .when(psi >= WATCH_THRESHOLD, "watch")
            .otherwise("stable"),
        )
    )
