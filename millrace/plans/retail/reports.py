"""Revenue and demand reports built from order items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.dates import month_start, format_month
from millrace.functions.numbers import percentage
from millrace.operators.forecast import forecast_series
from millrace.operators.series import estimate_drift, fill_gaps, latest_month
from millrace.sources.scratch import materialize

_TOTAL_EXPRS = {
    "fact_rows": "count(*)",
    "quantidade": "coalesce(sum(quantidade), 0)",
    "receita": "CAST(coalesce(sum(valor_pago), 0) AS decimal(38,2))",
}


def _aggregate_sales(order_items: DataFrame, *keys: str | Column) -> DataFrame:
    return order_items.groupBy(*keys).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in _TOTAL_EXPRS.items())
    )


def _aggregate_by_product_month(order_items: DataFrame) -> DataFrame:
    """Aggregate by product and month, materializing the result because finding the latest month takes an extra pass."""
    return materialize(
        _aggregate_sales(
            order_items, "produto_id", month_start("data_pedido").alias("data_mes")
        )
    )


def compute_revenue_share(order_items: DataFrame) -> DataFrame:
    """Compute each category's revenue and its percentage of the total for that month and customer state."""
    return (
        _aggregate_sales(
            order_items, month_start("data_pedido").alias("mes"), "estado", "categoria"
        )
        .withColumn("mes", format_month("mes"))
        .selectExpr(
            "*", "sum(receita) OVER (PARTITION BY mes, estado) AS _all_categories"
        )
        .withColumn("percentual", percentage("receita", "_all_categories"))
        .drop("_all_categories")
    )


def compute_monthly_units(order_items: DataFrame) -> DataFrame:
    """Compute gap-filled monthly totals per product, from its first sale to the latest month with any sale."""
    monthly = _aggregate_by_product_month(order_items)
    return fill_gaps(
        monthly, "produto_id", list(_TOTAL_EXPRS), until=latest_month(monthly)
    ).drop("gap")


def forecast_demand(order_items: DataFrame) -> DataFrame:
    """Forecast twelve months of unit demand per product, extending the series from `compute_monthly_units`."""
    monthly = _aggregate_by_product_month(order_items)
    trends = estimate_drift(
        monthly, "produto_id", "quantidade", until=latest_month(monthly)
    )
    return forecast_series(trends, "produto_id").drop("last_level", "drift", "margin")
