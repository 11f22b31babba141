"""Gap-free row numbers for surrogate keys and report positions."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from millrace.sources.scratch import materialize


def with_sequential_key(
    df: DataFrame, key_col: str, order_by: Sequence[str | Column], first: int = 1
) -> DataFrame:
    """Prepend `key_col`, which numbers the rows from `first`. `order_by` must define a total ordering.

    An unpartitioned window would run in a single task. Instead, each range partition of a distributed
    sort numbers its own rows and is then offset by the row counts of the preceding partitions.
    The sort is materialized first, so recomputation cannot change the partition boundaries. Only one
    row per partition is collected.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _position",
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_position"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    for partition_id, min_position, row_count in partition_stats:
        offsets[partition_id] = first - min_position
        first += row_count
    offset_sql = f"from_json('{json.dumps(offsets)}', 'array<bigint>')[_range]"
    return sorted_df.select(
        expr(f"_position + {offset_sql} AS `{key_col}`"), *df.columns
    )
