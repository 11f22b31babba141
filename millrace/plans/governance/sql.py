"""DuckDB reference SQL for testing the governance queries."""

from __future__ import annotations

from millrace.plans.retail import sql as retail
from millrace.plans.shipping import sql as shipping


def _key_stats_sql(table: str, column: str, source: str | None = None) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count(k) AS null_keys, count(DISTINCT k) AS distinct_keys,
           count(DISTINCT k) FILTER (n > 1) AS repeated_keys, coalesce(max(n), 0) AS max_rows_per_key,
           count(*) = count(DISTINCT k) AS passes
    FROM (SELECT {column} AS k, count({column}) OVER (PARTITION BY {column}) AS n FROM {source or table})"""


def _table_stats_sql(warehouse: str, table: str, keys_sql: str) -> str:
    return f"""
    SELECT '{warehouse}' AS warehouse, '{table}' AS table_name, count(*) AS row_count,
           count(DISTINCT k) AS distinct_keys, min(k)::BIGINT AS min_key, max(k)::BIGINT AS max_key,
           0::BIGINT AS dangling_rows
    FROM (SELECT {keys_sql}) t(k)"""


KEY_SUMMARY = f"WITH {shipping.STAR_STEPS}" + " UNION ALL ".join(
    [
        _key_stats_sql("clientes_crm", "cliente_id"),
        _key_stats_sql("oltp_clientes", "cliente_id"),
        _key_stats_sql("oltp_produtos", "produto_id"),
        _key_stats_sql("oltp_pedidos", "pedido_id"),
        _key_stats_sql("oltp_itens_pedido", "item_id"),
        _key_stats_sql("leituras_compressor", "leitura_id"),
        _key_stats_sql("cadastros", "registro_id"),
        _key_stats_sql("envios_brutos", "id_transacao", source="lines"),
        _key_stats_sql("clientes_crm", "documento_cpf_cnpj", source="customers"),
    ]
)

STAR_SUMMARY = f"WITH {shipping.STAR_STEPS}, {retail.STAR_CTES}" + " UNION ALL ".join(
    [
        _table_stats_sql("retail", "dim_cliente", "sk_cliente FROM dim_cliente"),
        _table_stats_sql("retail", "dim_produto", "sk_produto FROM dim_produto"),
        _table_stats_sql("retail", "dim_tempo", "sk_tempo FROM dim_tempo"),
        _table_stats_sql("retail", "fato_vendas", "sk_venda FROM fato_vendas"),
        _table_stats_sql(
            "shipping", "dim_cliente", "row_number() OVER () FROM customers"
        ),
        _table_stats_sql(
            "shipping",
            "dim_tempo",
            "DISTINCT replace(shipped::VARCHAR, '-', '')::INT FROM kept",
        ),
        _table_stats_sql("shipping", "dim_status", "sk_status FROM statuses"),
        _table_stats_sql("shipping", "fato_envios", "row_number() OVER () FROM loaded"),
    ]
)
