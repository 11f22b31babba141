"""Many-to-one joins that handle skewed join keys.

The lookup side is broadcast if its files are small enough. Otherwise each hot key is salted in
proportion to its frequency, and only the matching lookup rows are replicated.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, xxhash64

from millrace.session import get_shuffle_partitions
from millrace.sources.files import SharedPath
from millrace.sources.scratch import materialize

# Any key outside the top 1,000 accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1_000
# Salted keys are hash-partitioned, so it takes many small splits per task to balance the load.
_SPLITS_PER_TASK = 32

# Maps the hash of each frequent key, including null, to its fraction of all rows.
_KeyShares = dict[int, float]


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` has input files and their total size is within the session's broadcast threshold."""
    spark = df.sparkSession
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    files = df.inputFiles()
    sizes = (SharedPath.from_uri(spark, file).size() for file in files)
    return bool(files) and all(total <= threshold for total in accumulate(sizes))


def _salt_count_sql(key: str, shares: _KeyShares, num_partitions: int) -> str:
    """Build the SQL for the number of salt buckets of a row's key, which is 1 unless the key is hot."""
    salt_counts = {
        key_hash: math.ceil(share * num_partitions * _SPLITS_PER_TASK)
        for key_hash, share in shares.items()
    }
    hot_keys = {
        f"{key_hash}L": count for key_hash, count in salt_counts.items() if count > 1
    }
    if not hot_keys:
        return "1"
    entries = ", ".join(f"{key_hash}, {count}" for key_hash, count in hot_keys.items())
    return f"if(xxhash64(`{key}`) IN ({', '.join(hot_keys)}), map({entries})[xxhash64(`{key}`)], 1)"


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    eq_op: str,
    spread_by: str,
    how: str,
    get_shares: Callable[[], _KeyShares],
) -> DataFrame:
    if df.schema[key].dataType != lookup.schema[key].dataType:
        raise TypeError(f"{key} must have the same type on both sides")
    condition = f"`{key}` {eq_op} _other_key"
    if fits_broadcast(lookup):
        lookup = broadcast(lookup)
    else:
        num_salts_sql = _salt_count_sql(
            key, get_shares(), get_shuffle_partitions(df.sparkSession)
        )
        df = df.selectExpr(
            "*", f"int(pmod(xxhash64(`{spread_by}`), {num_salts_sql})) AS _salt"
        )
        lookup = lookup.selectExpr(
            "*", f"explode(sequence(0, {num_salts_sql} - 1)) AS _other_salt"
        )
        condition += " AND _salt = _other_salt"
    joined = df.join(lookup.withColumnRenamed(key, "_other_key"), expr(condition), how)
    return joined.drop("_other_key", "_salt", "_other_salt")


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    *,
    spread_by: str,
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension that is unique on `key`; `how` is 'inner' or 'left'.

    `spread_by` is the fact id column, used to derive the salt. The broadcast decision uses input file size,
    so the dimension must not be larger than its files. Hot keys are detected in one pass with a top-k sketch;
    pass `keys_from` to scan another DataFrame instead when `facts` is expensive to compute.
    """

    def get_shares() -> _KeyShares:
        key_source = facts if keys_from is None else keys_from
        total, top_keys = key_source.selectExpr(
            "count(*)", f"approx_top_k(xxhash64(`{key}`), {_MAX_HOT_KEYS})"
        ).first()
        return {key_hash: count / total for key_hash, count in top_keys}

    return _salted_join(facts, dimension, key, "=", spread_by, how, get_shares)


def with_duplicate_key_totals(
    df: DataFrame, key: str, *agg_exprs: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Add the group size, `group_rows`, and the SQL aggregates `agg_exprs` to each row with a duplicate `key`.

    Null keys form one group. With how='left', rows with a unique key are also kept, with null aggregates.
    A window function would give the same result, but would shuffle each group into a single task.
    """
    aggregates = map(expr, ["count(*) AS group_rows", *agg_exprs])
    duplicates = materialize(df.groupBy(key).agg(*aggregates).filter("group_rows > 1"))

    def get_shares() -> _KeyShares:
        top_keys = (
            duplicates.orderBy(desc("group_rows"))
            .select(xxhash64(key), "group_rows")
            .take(_MAX_HOT_KEYS)
        )
        total = df.count()
        return {key_hash: count / total for key_hash, count in top_keys}

    return _salted_join(df, duplicates, key, "<=>", spread_by, how, get_shares)
