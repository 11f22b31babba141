import random
import statistics
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, spark_partition_id

from millrace.errors import KeyViolation, SourceError
from millrace.operators.columns import conform_to_schema
from millrace.operators.joins import (
    fits_broadcast,
    join_dimension,
    with_duplicate_key_totals,
)
from millrace.operators.keys import UniqueKey, check_keys, validate_keys
from millrace.operators.median import exact_median
from millrace.operators.numbering import with_sequential_key
from millrace.operators.rows import drop_local_duplicates
from millrace.sources.scratch import materialize
from tests.support import make_df, physical_plan, collect_sorted


@pytest.fixture
def all_partitions(spark):
    """Disable AQE shuffle partition coalescing to simulate a large dataset."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def skewed_facts(spark):
    """Return a fact table where a third of the rows share a hot key and another third have a null key."""
    return spark.range(24_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END AS key"
    )


def largest_partition_share(df):
    sizes = [
        size
        for _, size in df.groupBy(spark_partition_id())
        .agg(count(F.hash("*")))
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("all_partitions")
def test_sequential_keys_follow_sort_order_across_partitions(spark):
    words = [f"{random.Random(n).random()}" for n in range(3000)]
    df = make_df(
        spark, [(word,) for word in [None, *words]], word="string"
    ).repartition(5)
    numbered = with_sequential_key(df, "key", [asc_nulls_last("word")], first=10)
    assert len(numbered.inputFiles()) > 1
    assert collect_sorted(numbered) == list(enumerate([*sorted(words), None], 10))


@pytest.mark.parametrize(
    "values",
    [
        [4.0],
        [1.0, None, 2.0],
        [5.0] * 1000 + [1.0, 9.0],
        [1.0] * 5000 + [3.0] * 5000,
        [-0.0, 0.0, -1.0, 1.0],
        [1e308, 1.5e308, -1e308],
        [random.Random(n).lognormvariate(0, 9) for n in range(60_000)],
        [
            random.Random(n).choice([2.0, random.Random(-n).uniform(1.9, 3)])
            for n in range(30_001)
        ],
    ],
    ids=len,
)
def test_exact_median_with_multiple_passes(spark, values):
    df = make_df(spark, [(value,) for value in values], amount="double").repartition(4)
    assert exact_median(df, "amount", tally_limit=1) == statistics.median(
        v for v in values if v is not None
    )


def test_median_of_all_null_column_is_none(spark):
    assert exact_median(make_df(spark, [(None,)], amount="double"), "amount") is None


def test_dimension_is_broadcast_only_when_size_is_known(spark, skewed_facts):
    dimension = spark.range(500).selectExpr("id AS key")
    assert not fits_broadcast(dimension)
    plan = physical_plan(
        join_dimension(skewed_facts, materialize(dimension), "key", spread_by="id")
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


@pytest.mark.usefixtures("no_broadcast", "all_partitions")
def test_salted_join_distributes_hot_and_null_keys_across_partitions(
    spark, skewed_facts
):
    dimension = materialize(spark.range(500).selectExpr("id AS key", "id * 2 AS twice"))
    joined = join_dimension(skewed_facts, dimension, "key", spread_by="id", how="left")
    assert collect_sorted(joined) == collect_sorted(
        skewed_facts.join(dimension, "key", "left"), *joined.columns
    )
    assert largest_partition_share(joined) < 0.16


@pytest.mark.usefixtures("no_broadcast", "all_partitions")
def test_duplicate_key_totals_match_window_aggregation_without_skew(skewed_facts):
    actual = with_duplicate_key_totals(
        skewed_facts, "key", "min(id) AS lowest", spread_by="id"
    )
    expected = skewed_facts.selectExpr(
        "*", "count(*) OVER (PARTITION BY key)", "min(id) OVER (PARTITION BY key)"
    )
    assert collect_sorted(actual) == collect_sorted(expected)
    assert largest_partition_share(actual) < 0.16


def test_local_deduplication_keeps_distinct_rows_and_drops_most_duplicates(spark):
    deduped = drop_local_duplicates(
        spark.range(60_000, numPartitions=4).selectExpr(
            "if(id % 3 = 0, -1L, id) AS id"
        ),
        "id",
    )
    assert "Exchange" not in physical_plan(deduped)
    row_count, distinct_count = deduped.selectExpr(
        "count(*)", "count(DISTINCT id)"
    ).first()
    assert distinct_count == 40_001 <= row_count < 40_020


def test_key_check_reports_duplicate_values(spark):
    df = make_df(
        spark,
        [("a",), ("a",), ("a",), ("",), ("",), ("b",), (None,), (None,)],
        code="string",
    )
    report = check_keys([UniqueKey("codes", "code", df)])
    assert collect_sorted(report.summary) == [("codes", "code", 8, 2, 3, 2, 3, False)]
    assert collect_sorted(report.repeated, "key_value", "row_count") == [
        ("", 2),
        ("a", 3),
    ]


@pytest.mark.parametrize("ids", [[1, 1], [1, None]])
def test_key_violation_includes_table_and_column_name(spark, ids):
    valid_key = UniqueKey("sound", "id", spark.range(3))
    validate_keys(valid_key)
    with pytest.raises(KeyViolation, match=r"^broken\.id is not a key"):
        validate_keys(
            valid_key,
            UniqueKey(
                "broken",
                "id",
                make_df(spark, [(row_id,) for row_id in ids], id="bigint"),
            ),
        )


def test_conform_to_schema_casts_compatible_values(spark):
    rows = [("2026-08-01", 3, 1.5, "x"), (None,) * 4]
    df = make_df(spark, rows, day="string", n="bigint", price="double", more="string")
    target_schema = {"n": "int", "price": "decimal(10,2)", "day": "date"}
    converted = conform_to_schema(df, target_schema, "sales")
    assert converted.dtypes == list(target_schema.items())
    assert collect_sorted(converted) == [
        (3, Decimal("1.50"), date(2026, 8, 1)),
        (None,) * 3,
    ]


@pytest.mark.parametrize(
    ("value", "found", "declared"),
    [
        (2**31, "bigint", "int"),
        (1.5, "double", "int"),
        ("many", "string", "int"),
        ("1.005", "string", "decimal(10,2)"),
        (1e8, "double", "decimal(10,2)"),
        ("2026-08-01 10:00:00", "string", "date"),
    ],
)
def test_conform_to_schema_rejects_lossy_casts(spark, value, found, declared):
    with pytest.raises(SourceError, match=r"sales\.cell does not fit"):
        conform_to_schema(
            make_df(spark, [(value,)], cell=found), {"cell": declared}, "sales"
        )
