"""DuckDB SQL reference implementations of the retail queries, used by the tests to verify results."""

from __future__ import annotations

from millrace.plans.retail.operational import TABLE_NAMES
from millrace.plans.retail.star import STAR_SCHEMAS
from millrace.plans.sales.sql import forecast_ctes
from millrace.sources.schemas import TABLE_SCHEMAS

CUSTOMER_DIMENSION = """
SELECT rank() OVER (ORDER BY cliente_id) AS sk_cliente, * RENAME (cliente_id AS nk_cliente) FROM oltp_clientes"""

PRODUCT_DIMENSION = """
SELECT rank() OVER (ORDER BY produto_id) AS sk_produto, * RENAME (produto_id AS nk_produto) FROM oltp_produtos"""

TIME_DIMENSION = """
SELECT (year(d) * 10000 + month(d) * 100 + day(d))::INT AS sk_tempo, d AS data_completa,
       year(d) AS ano, month(d) AS mes, monthname(d) AS nome_mes
FROM (SELECT DISTINCT data_pedido AS d FROM oltp_pedidos)"""

STAR_CTES = f"""
dim_cliente AS ({CUSTOMER_DIMENSION}), dim_produto AS ({PRODUCT_DIMENSION}), dim_tempo AS ({TIME_DIMENSION}),
fato_vendas AS (
    SELECT rank() OVER (ORDER BY ano, mes, item_id) AS sk_venda, *,
           item_id AS nk_item, pedido_id AS nk_pedido_id, valor_pago AS receita
    FROM oltp_itens_pedido JOIN oltp_pedidos USING (pedido_id) JOIN dim_tempo ON data_completa = data_pedido
    JOIN dim_cliente ON nk_cliente = cliente_id JOIN dim_produto ON nk_produto = produto_id)"""

_TOTAL_EXPRS = """count(*) AS fact_rows, coalesce(sum(quantidade), 0)::BIGINT AS quantidade,
             coalesce(sum(receita), 0)::DECIMAL(38,2) AS receita"""

_PRODUCT_CTES = f"""{STAR_CTES},
monthly AS (
    SELECT *, quantidade AS amount
    FROM (SELECT produto_id AS series, make_date(ano, mes, 1) AS data_mes, {_TOTAL_EXPRS} FROM fato_vendas GROUP BY 1, 2)),
{forecast_ctes(until="(SELECT max(data_mes) FROM monthly)")}"""


def _profile_counts_sql(column: str) -> str:
    return f"""count(*) AS row_count, count(*) FILTER ({column} IS NULL) AS null_count,
               count(DISTINCT {column}) AS distinct_count"""


def _column_sum_sql(column: str) -> str:
    return (
        f"sum({column})"
        if column in ("quantidade", "receita", "preco_unitario")
        else "NULL"
    )


TYPED_LOAD_PROFILE = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{dtype}' AS data_type, {_profile_counts_sql(column)} FROM {table}"
    for table in TABLE_NAMES
    for column, dtype in TABLE_SCHEMAS[table].items()
)

EXPORT_PROFILE = f"WITH {STAR_CTES} " + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {_profile_counts_sql(column)},
               {_column_sum_sql(column)}::DECIMAL(38,2) AS total FROM {table}"""
    for table, columns in STAR_SCHEMAS.items()
    for column in columns
    if column not in ("nk_item", "ano_mes")
)

SALES_FACT = f"""WITH {STAR_CTES}
SELECT nk_item, sk_venda, sk_cliente, sk_produto, sk_tempo, nk_pedido_id, quantidade, receita, nk_cliente, nk_produto
FROM fato_vendas"""

REVENUE_SHARE = f"""WITH {STAR_CTES},
cells AS (SELECT left(data_pedido::VARCHAR, 7) AS mes, estado, categoria, {_TOTAL_EXPRS} FROM fato_vendas GROUP BY 1, 2, 3),
cents AS (
    SELECT *, (receita * 100)::HUGEINT AS part, (sum(receita) OVER (PARTITION BY mes, estado) * 100)::HUGEINT AS whole
    FROM cells)
SELECT * EXCLUDE (part, whole),
       (sign(part * whole) * ((20000 * abs(part) + abs(whole)) // nullif(2 * abs(whole), 0)))::DOUBLE / 100
           AS percentual
FROM cents"""

ORPHAN_ITEMS = """
SELECT item_id, i.pedido_id, i.produto_id, valor_pago, o.pedido_id IS NULL AS no_order,
       p.produto_id IS NULL AS no_product, NOT no_order AND c.cliente_id IS NULL AS no_customer,
       NOT no_order AND o.data_pedido IS NULL AS no_date
FROM oltp_itens_pedido i
LEFT JOIN oltp_pedidos o ON o.pedido_id = i.pedido_id
LEFT JOIN oltp_produtos p ON p.produto_id = i.produto_id
LEFT JOIN oltp_clientes c ON c.cliente_id = o.cliente_id
WHERE no_order OR no_product OR no_customer OR no_date"""

MONTHLY_UNITS = f"""WITH {_PRODUCT_CTES}
SELECT series AS produto_id, data_mes, coalesce(fact_rows, 0) AS fact_rows, coalesce(quantidade, 0) AS quantidade,
       coalesce(receita, 0) AS receita
FROM calendar LEFT JOIN monthly USING (series, data_mes)"""

DEMAND_FORECAST = f"""WITH {_PRODUCT_CTES}
SELECT * EXCLUDE (lift, margin) RENAME (series AS produto_id) FROM forecast"""
