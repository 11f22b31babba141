"""Feature standardization using statistics from the training set only."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, posexplode

from millrace.sources.tables import create_small_dataframe


@dataclass(frozen=True)
class Scaler:
    """A standard scaler holding each feature's mean and divisor; both are None if there was no training data."""

    statistics: Mapping[str, Sequence[float | None]]

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> Scaler:
        """Compute mean and population standard deviation in one pass. Constant features get divisor 1 and scale to 0.

        Spark ML's `StandardScaler` uses the sample standard deviation and works on vectors instead of columns.
        """
        stats_df = (
            train_df.select(posexplode(array(*features)).alias("slot", "x"))
            .groupBy("slot")
            .agg(
                expr(
                    "if(min(x) = max(x), array(min(x), 1D), array(avg(x), stddev_pop(x)))"
                )
            )
        )
        stats_by_idx = dict(stats_df.collect())
        return cls(
            {
                name: stats_by_idx.get(idx, [None, None])
                for idx, name in enumerate(features)
            }
        )

    @classmethod
    def from_table(cls, stats_df: DataFrame) -> Scaler:
        """Load a scaler from the output of `as_table`."""
        return cls({row.feature: (row.mean, row.divisor) for row in stats_df.collect()})

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each feature with (value - mean) / divisor."""
        return df.withColumns(
            {
                name: expr(
                    f"try_divide({name} - try_cast('{mean}' AS double), try_cast('{divisor}' AS double))"
                )
                for name, (mean, divisor) in self.statistics.items()
            }
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        rows = [(name, *stats) for name, stats in self.statistics.items()]
        return create_small_dataframe(
            spark, rows, {"feature": "string", "mean": "double", "divisor": "double"}
        )
