"""The retail star schema: one fact row per order item, with customer, product and date dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.functions.dates import date_key, month_key, format_month
from millrace.operators.calendar import DATE_DIMENSION_SCHEMA, build_date_dimension
from millrace.operators.joins import join_dimension
from millrace.operators.numbering import with_sequential_key
from millrace.plans.retail.operational import OperationalTables
from millrace.session import run_together
from millrace.sources.schemas import MONEY_TYPE
from millrace.sources.scratch import scratch_scope
from millrace.sources.warehouse import Warehouse

FACT_TABLE = "fato_vendas"

STAR_SCHEMAS = {
    "dim_cliente": {
        "sk_cliente": "bigint",
        "nk_cliente": "bigint",
        "nome": "string",
        "cidade": "string",
        "estado": "string",
    },
    "dim_produto": {
        "sk_produto": "bigint",
        "nk_produto": "bigint",
        "nome_produto": "string",
        "categoria": "string",
        "preco_unitario": MONEY_TYPE,
    },
    "dim_tempo": {**DATE_DIMENSION_SCHEMA, "nome_mes": "string"},
    FACT_TABLE: {
        "sk_venda": "bigint",
        "sk_cliente": "bigint",
        "sk_produto": "bigint",
        "sk_tempo": "int",
        "nk_pedido_id": "bigint",
        "quantidade": "int",
        "receita": MONEY_TYPE,
        "nk_item": "bigint",
        "ano_mes": "int",
    },
}


def retail_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """Return the `retail` warehouse under `location`. Its fact table is partitioned by `ano_mes` (yyyymm)."""
    return Warehouse(spark, location, "retail", STAR_SCHEMAS, {FACT_TABLE: "ano_mes"})


def customer_dimension(customers: DataFrame, first_key: int = 1) -> DataFrame:
    """Build the customer dimension, assigning surrogate keys in ID order so rebuilds are deterministic."""
    dim_df = customers.withColumnRenamed("cliente_id", "nk_cliente")
    return with_sequential_key(dim_df, "sk_cliente", ["nk_cliente"], first_key)


def product_dimension(products: DataFrame, first_key: int = 1) -> DataFrame:
    """Build the product dimension, assigning surrogate keys in ID order so rebuilds are deterministic."""
    dim_df = products.withColumnRenamed("produto_id", "nk_produto")
    return with_sequential_key(dim_df, "sk_produto", ["nk_produto"], first_key)


def build_time_dimension(orders: DataFrame) -> DataFrame:
    """Build the date dimension from distinct order dates, with English month names."""
    return build_date_dimension(orders, "data_pedido").withColumn(
        "nome_mes", format_month("data_completa", "MMMM")
    )


def join_order_items(tables: OperationalTables) -> DataFrame:
    """Inner join items to their orders, customers and products, excluding orders with a null date.

    Orders are joined to customers first so that items, the largest table, goes through only two joins.
    """
    dated_orders = tables.orders.filter("data_pedido IS NOT NULL")
    orders = join_dimension(
        dated_orders, tables.customers, "cliente_id", spread_by="pedido_id"
    )
    order_items = join_dimension(tables.items, orders, "pedido_id", spread_by="item_id")
    return join_dimension(
        order_items,
        tables.products,
        "produto_id",
        spread_by="item_id",
        keys_from=tables.items,
    )


def build_sales_fact(
    tables: OperationalTables,
    customers: DataFrame,
    products: DataFrame,
    first_key: int = 1,
) -> DataFrame:
    """Build the sales fact table with surrogate keys from the given dimensions.

    Assigning keys in month order leaves the rows clustered for the partitioned write, avoiding another shuffle.
    """
    keyed_tables = tables._replace(
        customers=customers.selectExpr("nk_cliente AS cliente_id", "sk_cliente"),
        products=products.selectExpr("nk_produto AS produto_id", "sk_produto"),
    )
    fact_df = join_order_items(keyed_tables).select(
        "sk_cliente",
        "sk_produto",
        date_key("data_pedido").alias("sk_tempo"),
        col("pedido_id").alias("nk_pedido_id"),
        "quantidade",
        col("valor_pago").alias("receita"),
        col("item_id").alias("nk_item"),
        month_key("data_pedido").alias("ano_mes"),
    )
    return with_sequential_key(fact_df, "sk_venda", ["ano_mes", "nk_item"], first_key)


@scratch_scope()
def load_star(warehouse: Warehouse, tables: OperationalTables) -> DataFrame:
    """Create or replace the four star schema tables and return the stored fact table."""
    customers, products, _ = run_together(
        warehouse.spark,
        lambda: warehouse.replace("dim_cliente", customer_dimension(tables.customers)),
        lambda: warehouse.replace("dim_produto", product_dimension(tables.products)),
        lambda: warehouse.replace("dim_tempo", build_time_dimension(tables.orders)),
    )
    return warehouse.replace(FACT_TABLE, build_sales_fact(tables, customers, products))


def read_fact_with_natural_keys(warehouse: Warehouse) -> DataFrame:
    """Read the fact table and look up its customer and product natural keys in the stored dimensions."""
    fact_df = joined_df = warehouse.read(FACT_TABLE)
    for entity in ("cliente", "produto"):
        key_lookup = warehouse.read(f"dim_{entity}").select(
            f"sk_{entity}", f"nk_{entity}"
        )
        joined_df = join_dimension(
            joined_df,
            key_lookup,
            f"sk_{entity}",
            spread_by="sk_venda",
            keys_from=fact_df,
        )
    return joined_df.select(
        "nk_item",
        *fact_df.drop("nk_item", "ano_mes").columns,
        "nk_cliente",
        "nk_produto",
    )
