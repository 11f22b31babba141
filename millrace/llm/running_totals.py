"""Running totals over randomly ordered rows within groups of any size.

Input rows have a non-null `group`, an `amount` and a `draw`, a uniform 64-bit hash used as the sort key. Its leading
bits split each group into buckets (`band`), so even a heavily skewed group is distributed across all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from millrace.session import get_shuffle_partitions
from millrace.sources.scratch import materialize

_BANDS_PER_TASK = 4


class RunningTotals:
    """Aggregates each band once and reuses the subtotals for both group totals and per-row running totals."""

    def __init__(self, df: DataFrame):
        band_bits = (
            _BANDS_PER_TASK * get_shuffle_partitions(df.sparkSession)
        ).bit_length()
        self._rows = df.withColumn("band", shiftright("draw", 64 - band_bits))
        self._bands = materialize(
            self._rows.groupBy("group", "band").agg(F.sum("amount").alias("in_band"))
        )

    def per_group(self) -> DataFrame:
        """Return the `total` for each `group`."""
        return self._bands.groupBy("group").agg(F.sum("in_band").alias("total"))

    def per_row(self, group_attrs: DataFrame | None = None) -> DataFrame:
        """Add `before`, the exclusive running total of `amount` per group, and join `group_attrs` on `group` if given.

        The order of rows with equal `draw` values is undefined.
        """

        def cumulative_window(*partition_by: str, order: str):
            return (
                Window.partitionBy(*partition_by)
                .orderBy(order)
                .rowsBetween(Window.unboundedPreceding, 0)
            )

        band_start = F.sum("in_band").over(
            cumulative_window("group", order="band")
        ) - col("in_band")
        bands = self._bands.select("group", "band", band_start.alias("band_start"))
        joined = self._rows.join(
            bands if group_attrs is None else bands.join(group_attrs, "group"),
            ["group", "band"],
        )
        running_total = col("band_start") + F.sum("amount").over(
            cumulative_window("group", "band", order="draw")
        )
        return joined.withColumn("before", running_total - col("amount")).drop(
            "band", "band_start"
        )
