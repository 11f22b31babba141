"""Tests for the physical plan properties that queries rely on to scale."""

import re

import pytest

from millrace.plans.compressor import queries as compressor
from millrace.plans.predictions import queries as predictions
from millrace.plans.retail import queries as retail
from millrace.plans.sales import queries as sales
from millrace.plans.shipping import queries as shipping
from tests.support import by_name, physical_plan

EXPECTED_SHUFFLES = {
    shipping.crm_text_standardize: 0,
    shipping.shipments_parse_dates: 0,
    shipping.shipments_keep_first: 1,
    retail.retail_orphan_audit: 0,
    retail.retail_revenue_share: 2,
    sales.sales_forecast_backtest: 2,
    sales.sales_scenario_forecast: 2,
    predictions.model_variant_comparison: 1,
    predictions.model_best_threshold: 2,
    compressor.compressor_latest_readings: 2,
}


@pytest.mark.parametrize("query", EXPECTED_SHUFFLES, ids=by_name)
def test_plan_is_distributed_and_jvm_only_with_expected_shuffles(
    spark, small_dir, query
):
    plan = physical_plan(query(spark, small_dir))
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop|EvalPython", plan)
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))
        == EXPECTED_SHUFFLES[query]
    )


@pytest.mark.parametrize(
    "query",
    [shipping.shipments_keep_first, compressor.compressor_latest_readings],
    ids=by_name,
)
def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, query):
    assert re.search(
        r"row_number\(\), \d, Partial", physical_plan(query(spark, small_dir))
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = physical_plan(predictions.model_cost_curve(spark, small_dir))
    assert (
        "ReadSchema: struct<modelo_id:bigint,probabilidade:double,rotulo:int>" in plan
    )
    assert re.search(r"PushedFilters: .*In\(rotulo", plan)
    dim_time_plan = physical_plan(shipping.shipping_dim_time(spark, small_dir))
    assert (
        "ReadSchema: struct<linha:bigint,id_transacao:string,data_envio:string>"
        in dim_time_plan
    )
