"""Compare every query that can be expressed in SQL against its reference SQL in DuckDB."""

import pytest

from millrace.plans.compressor import queries as compressor
from millrace.plans.compressor import sql as compressor_sql
from millrace.plans.credit import queries as credit
from millrace.plans.credit import sql as credit_sql
from millrace.plans.governance import queries as governance
from millrace.plans.governance import sql as governance_sql
from millrace.plans.predictions import queries as predictions
from millrace.plans.predictions import sql as predictions_sql
from millrace.plans.records import queries as records
from millrace.plans.records import sql as records_sql
from millrace.plans.retail import queries as retail
from millrace.plans.retail import sql as retail_sql
from millrace.plans.sales import queries as sales
from millrace.plans.sales import sql as sales_sql
from millrace.plans.shipping import queries as shipping
from millrace.plans.shipping import sql as shipping_sql
from tests.support import assert_same_table, by_name, run_sql

REFERENCE_SQL = {
    shipping.crm_mojibake_repair: shipping_sql.REPAIRED_CUSTOMERS,
    shipping.crm_text_standardize: shipping_sql.STANDARDIZED_CUSTOMERS,
    shipping.crm_document_normalize: shipping_sql.CUSTOMERS_PER_DOCUMENT,
    shipping.shipments_keep_first: shipping_sql.DEDUPLICATED_SHIPMENTS,
    shipping.shipments_parse_dates: shipping_sql.DATE_PARSE_RESULTS,
    shipping.shipments_freight_fill: shipping_sql.IMPUTED_FREIGHT,
    shipping.shipments_enriched: shipping_sql.ENRICHED_SHIPMENTS,
    shipping.shipments_repeat_conflicts: shipping_sql.DUPLICATE_CONFLICTS,
    shipping.shipping_dim_customer: shipping_sql.CUSTOMER_DIMENSION,
    shipping.shipping_dim_time: shipping_sql.TIME_DIMENSION,
    shipping.shipping_dim_status: shipping_sql.STATUS_DIMENSION,
    shipping.shipping_row_audit: shipping_sql.ROW_COUNT_RECONCILIATION,
    shipping.shipping_orphan_audit: shipping_sql.ORPHANS,
    shipping.freight_by_state: shipping_sql.FREIGHT_BY_STATE,
    shipping.status_share_by_month: shipping_sql.STATUS_SHARE_BY_MONTH,
    shipping.freight_forecast_by_state: shipping_sql.FREIGHT_FORECAST,
    retail.retail_typed_load: retail_sql.TYPED_LOAD_PROFILE,
    retail.retail_dim_customer: retail_sql.CUSTOMER_DIMENSION,
    retail.retail_dim_product: retail_sql.PRODUCT_DIMENSION,
    retail.retail_dim_time: retail_sql.TIME_DIMENSION,
    retail.retail_star_job: retail_sql.SALES_FACT,
    retail.retail_star_export: retail_sql.EXPORT_PROFILE,
    retail.retail_revenue_share: retail_sql.REVENUE_SHARE,
    retail.retail_orphan_audit: retail_sql.ORPHAN_ITEMS,
    retail.product_monthly_units: retail_sql.MONTHLY_UNITS,
    retail.product_demand_forecast: retail_sql.DEMAND_FORECAST,
    sales.sales_monthly_change: sales_sql.MONTHLY_CHANGE,
    sales.sales_drift: sales_sql.DRIFT,
    sales.sales_scenario_forecast: sales_sql.SCENARIO_FORECAST,
    sales.sales_forecast_report: sales_sql.FORMATTED_PROJECTION,
    sales.sales_forecast_backtest: sales_sql.BACKTEST,
    governance.unique_key_check: governance_sql.KEY_SUMMARY,
    governance.warehouses_rebuild: governance_sql.STAR_SUMMARY,
    records.records_null_filter: records_sql.COMPLETE_RECORDS,
    records.record_validation_job: records_sql.VALIDATED_RECORDS,
    predictions.model_confusion_matrix: predictions_sql.CONFUSION_MATRIX,
    predictions.model_binary_metrics: predictions_sql.BINARY_METRICS,
    predictions.model_classification_report: predictions_sql.CLASSIFICATION_REPORT,
    predictions.model_cost_curve: predictions_sql.COST_CURVE,
    predictions.model_best_threshold: predictions_sql.BEST_THRESHOLD,
    predictions.model_scorecard: predictions_sql.SCORECARD_LINES,
    predictions.model_cost_sensitivity: predictions_sql.COST_SENSITIVITY,
    predictions.model_calibration: predictions_sql.CALIBRATION,
    predictions.model_threshold_labels: predictions_sql.DECISIONS,
    predictions.model_variant_comparison: predictions_sql.VARIANT_COMPARISON,
    predictions.model_monthly_monitor: predictions_sql.MONTHLY_MONITOR,
    predictions.model_threshold_review: predictions_sql.THRESHOLD_REVIEW,
    predictions.model_promotion_gate: predictions_sql.VERDICTS,
    credit.credit_class_balance: credit_sql.CLASS_BALANCE,
    credit.credit_logistic_score: credit_sql.LOGISTIC_SCORE,
    credit.credit_formula_evaluation: credit_sql.FORMULA_EVALUATION,
    compressor.compressor_daily_routing: compressor_sql.DAILY_ROUTING,
    compressor.compressor_latest_readings: compressor_sql.LATEST_READINGS,
    compressor.compressor_sensor_drift: compressor_sql.SENSOR_DRIFT,
}

QUERIES_WITH_JOINS = [
    shipping.crm_document_normalize,
    shipping.shipments_enriched,
    shipping.shipments_repeat_conflicts,
    shipping.shipping_row_audit,
    shipping.status_share_by_month,
    retail.retail_revenue_share,
    retail.retail_orphan_audit,
    predictions.model_threshold_labels,
]


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=by_name)
def test_query_matches_reference_sql(spark, data_dir, query):
    expected = run_sql(REFERENCE_SQL[query], data_dir)
    assert expected.num_rows > 0
    assert_same_table(query(spark, data_dir), expected)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=by_name)
def test_query_matches_reference_sql_on_empty_tables(spark, empty_dir, query):
    assert_same_table(query(spark, empty_dir), run_sql(REFERENCE_SQL[query], empty_dir))


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("query", QUERIES_WITH_JOINS, ids=by_name)
def test_salted_joins_match_reference_sql(spark, odd_dir, query):
    assert_same_table(query(spark, odd_dir), run_sql(REFERENCE_SQL[query], odd_dir))
