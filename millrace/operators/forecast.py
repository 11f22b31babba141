"""Scenario forecasts for multiple monthly time series, using a random walk with drift."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, expr, min_by, month, when

from millrace.errors import JobError
from millrace.functions.dates import calendar_months_between
from millrace.functions.draws import standard_normal

_BAND_TOLERANCE = 1e-6


@dataclass(frozen=True)
class ForecastAssumptions:
    """The planning assumptions behind a forecast.

    Each scenario grows by its factor times the drift. The seasonal lift applies to high-season months and
    does not carry forward. The band around the 'base' scenario widens with the square root of the step.
    """

    horizon: int = 12
    growth_factors: Mapping[str, float] = field(
        default_factory=lambda: {"base": 1.0, "optimistic": 1.15, "pessimistic": 0.75}
    )
    high_season: tuple[int, ...] = (11, 12)
    seasonal_lift: float = 1.35
    first_margin: float = 800.0
    shock_deviation: float = 100.0

    def __post_init__(self) -> None:
        if self.horizon < 1:
            raise JobError(
                f"the horizon must be at least one month, not {self.horizon}"
            )


DEFAULT_ASSUMPTIONS = ForecastAssumptions()


def _with_scenarios(
    steps: DataFrame, assumptions: ForecastAssumptions, cumulative_shock_sql: str = "0D"
) -> DataFrame:
    """Add the scenario and forecast band columns. Requires `last_level`, `drift`, `step` and `data_mes`."""
    lift = when(
        month("data_mes").isin(*assumptions.high_season), assumptions.seasonal_lift
    ).otherwise(1.0)
    scenarios = {
        name: expr(f"last_level + step * drift * {factor!r}D + {cumulative_shock_sql}")
        * lift
        for name, factor in assumptions.growth_factors.items()
    }
    margin = expr(f"{assumptions.first_margin!r}D * sqrt(step)")
    return steps.withColumns({**scenarios, "margin": margin}).selectExpr(
        "*", "base - margin AS band_low", "base + margin AS band_high"
    )


def forecast_series(
    trends: DataFrame,
    key: str,
    assumptions: ForecastAssumptions = DEFAULT_ASSUMPTIONS,
    shock_seed: int | None = None,
) -> DataFrame:
    """Forecast each series from `estimate_drift`, one row per step. Series with null drift are skipped.

    With a `shock_seed`, every step draws a normally distributed `shock` that all scenarios share and accumulate.
    """
    steps = (
        trends.filter("drift IS NOT NULL")
        .selectExpr("*", f"explode(sequence(1, {assumptions.horizon})) AS step")
        .selectExpr(
            key,
            "step",
            "add_months(last_month, step) AS data_mes",
            "last_level",
            "drift",
        )
    )
    if shock_seed is None:
        return _with_scenarios(steps, assumptions)
    shock = assumptions.shock_deviation * standard_normal(
        shock_seed, "shock", key, "step"
    )
    cumulative_shock_sql = (
        f"sum(shock) OVER (PARTITION BY {key} ORDER BY step ROWS UNBOUNDED PRECEDING)"
    )
    steps_with_shocks = steps.withColumn("shock", shock).selectExpr(
        "*", f"{cumulative_shock_sql} AS _shocks"
    )
    return _with_scenarios(steps_with_shocks, assumptions, "_shocks").drop("_shocks")


def backtest(
    df: DataFrame,
    key: str,
    level: str,
    assumptions: ForecastAssumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Hold out the last `horizon` months of each gap-free series, forecast them and compute error metrics.

    Series with fewer than two training months have no drift estimate and are skipped.
    """
    series_window = Window.partitionBy(key)
    holdout = (
        df.withColumn(
            "_origin",
            add_months(F.max("data_mes").over(series_window), -assumptions.horizon),
        )
        .withColumn("step", calendar_months_between("_origin", "data_mes"))
        .withColumns(
            {
                "_visible_changes": -F.min("step").over(series_window),
                "_first_level": min_by(level, "step").over(series_window),
                "last_level": F.max(expr(f"if(step = 0, {level}, NULL)")).over(
                    series_window
                ),
            }
        )
        .filter("step > 0 AND _visible_changes > 0")
        .selectExpr("*", "(last_level - _first_level) / _visible_changes AS drift")
    )
    return (
        _with_scenarios(holdout, assumptions)
        .groupBy(key, "last_level", "drift")
        .agg(
            *(
                expr(f"avg(abs({name} - {level})) AS mae_{name}")
                for name in assumptions.growth_factors
            ),
            expr(f"avg(base - {level}) AS bias_base"),
            expr(
                f"int(count_if(abs(base - {level}) <= margin + {_BAND_TOLERANCE!r}D)) AS months_in_band"
            ),
        )
    )
