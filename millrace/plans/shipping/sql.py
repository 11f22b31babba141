"""The shipping queries restated in plain DuckDB SQL, which the tests compare them with."""

from __future__ import annotations

from millrace.functions.text import ascii_folding
from millrace.plans.sales.sql import forecast_ctes


def _quote_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _repair_encoding_sql(text: str) -> str:
    as_bytes = f"unhex(array_to_string([printf('%02x', unicode(c)) FOR c IN string_split({text}, '')], ''))"
    return rf"""coalesce(
        CASE WHEN regexp_matches({text}, '[ÃÂâ]') AND NOT regexp_matches({text}, '[^\x00-\xFF]')
             THEN try(decode({as_bytes})) END, {text})"""


def _standardized_text_lookup_sql(table: str, columns: str) -> str:
    """A lookup from each raw text of the columns to its standardized form. DuckDB has no NFKD either."""
    to_one, to_several = ascii_folding()
    folding = to_one | to_several
    spellings = (
        f"string_split({_quote_literal(chr(10).join(folding.values()))}, chr(10))"
    )
    folded = f"coalesce({spellings}[instr({_quote_literal(''.join(folding))}, c)], if(unicode(c) < 128, c, ''))"
    return f"""(
        SELECT raw, if(raw = '', '', array_to_string([{folded} FOR c IN string_split(repaired, '')], '')) AS text
        FROM (SELECT raw, {_repair_encoding_sql("raw")} AS repaired
              FROM (SELECT DISTINCT unnest([{columns}]) AS raw FROM {table}) WHERE raw IS NOT NULL))"""


CUSTOMER_CTES = f"""
crm_text AS MATERIALIZED
    {_standardized_text_lookup_sql("clientes_crm", "nome_completo, documento_cpf_cnpj, regiao_estado, categoria_conta")},
standard_crm AS (
    SELECT cliente_id, n.text AS nome_completo, d.text AS documento_cpf_cnpj,
           r.text AS regiao_estado, c.text AS categoria_conta
    FROM clientes_crm
    LEFT JOIN crm_text n ON n.raw = nome_completo
    LEFT JOIN crm_text d ON d.raw = documento_cpf_cnpj
    LEFT JOIN crm_text r ON r.raw = regiao_estado
    LEFT JOIN crm_text c ON c.raw = categoria_conta),
customers AS (
    SELECT * REPLACE (regexp_replace(documento_cpf_cnpj, '[^0-9]', '', 'g') AS documento_cpf_cnpj,
                      coalesce(categoria_conta, 'nao informado') AS categoria_conta)
    FROM standard_crm)"""

SHIPMENT_CTES = f"""
export_text AS MATERIALIZED {_standardized_text_lookup_sql("envios_brutos", "id_transacao, data_envio, status_entrega")},
standard_lines AS (
    SELECT linha, lote, i.text AS id_transacao, id_cliente AS cliente_id, d.text AS date_text,
           if(isfinite(valor_frete_usd), valor_frete_usd, NULL) AS freight, s.text AS status_entrega,
           CASE WHEN regexp_full_match(d.text, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                THEN list_reverse(string_split(d.text, '/'))
                WHEN regexp_full_match(d.text, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                THEN string_split(d.text, '-') END::INT[] AS ymd
    FROM envios_brutos e
    LEFT JOIN export_text i ON i.raw = nullif(e.id_transacao, '')
    LEFT JOIN export_text d ON d.raw = nullif(e.data_envio, '')
    LEFT JOIN export_text s ON s.raw = nullif(e.status_entrega, '')),
lines AS (SELECT *, if(ymd[1] > 0, try(make_date(ymd[1], ymd[2], ymd[3])), NULL) AS shipped FROM standard_lines),
kept AS (SELECT * FROM lines WHERE linha IN (SELECT min(linha) FROM lines GROUP BY id_transacao)),
filled AS (
    SELECT *, usd * 5.2::DOUBLE AS brl
    FROM (SELECT *, coalesce(freight, (SELECT median(freight) FROM kept)) AS usd FROM kept)),
statuses AS (
    SELECT dense_rank() OVER (ORDER BY status_entrega NULLS LAST) AS sk_status, status_entrega
    FROM kept GROUP BY status_entrega)"""

STAR_STEPS = f"""{CUSTOMER_CTES}, {SHIPMENT_CTES},
enriched AS (
    SELECT f.*, c.* EXCLUDE (cliente_id), c.cliente_id IS NULL AS no_customer,
           shipped IS NULL AS no_date, status_entrega IS NULL AS no_status,
           no_customer OR no_date OR no_status AS is_lost
    FROM filled f LEFT JOIN customers c ON c.cliente_id = f.cliente_id),
loaded AS (SELECT * FROM enriched WHERE NOT is_lost)"""

REPAIRED_CUSTOMERS = f"""
SELECT cliente_id, name AS nome_completo, tier AS categoria_conta,
       name IS DISTINCT FROM c.nome_completo OR tier IS DISTINCT FROM c.categoria_conta AS repaired
FROM (SELECT *, {_repair_encoding_sql("nome_completo")} AS name, {_repair_encoding_sql("categoria_conta")} AS tier FROM clientes_crm) c"""

STANDARDIZED_CUSTOMERS = f"WITH {CUSTOMER_CTES} SELECT * FROM standard_crm"

CUSTOMERS_PER_DOCUMENT = f"""WITH {CUSTOMER_CTES}
SELECT cliente_id, documento,
       CASE WHEN documento IS NULL THEN NULL WHEN length(documento) = 11 THEN 'cpf'
            WHEN length(documento) = 14 THEN 'cnpj' ELSE 'other' END AS kind,
       CASE WHEN documento <> '' THEN count(*) OVER (PARTITION BY documento) END AS holders
FROM (SELECT cliente_id, documento_cpf_cnpj AS documento FROM customers)"""

DEDUPLICATED_SHIPMENTS = f"""WITH {SHIPMENT_CTES}
SELECT linha, id_transacao, cliente_id, date_text AS data_envio, freight AS valor_frete_usd, status_entrega FROM kept"""

DATE_PARSE_RESULTS = f"""WITH {SHIPMENT_CTES}
SELECT linha, shipped AS data_completa,
       CASE WHEN date_text IS NULL THEN 'missing' WHEN shipped IS NULL THEN 'unreadable'
            WHEN date_text LIKE '%/%' THEN 'day_first' ELSE 'iso' END AS outcome
FROM lines"""

IMPUTED_FREIGHT = f"""WITH {SHIPMENT_CTES}
SELECT linha, id_transacao, freight IS NULL AS imputed, usd AS valor_frete_usd, brl AS valor_frete_brl FROM filled"""

ENRICHED_SHIPMENTS = f"""WITH {STAR_STEPS}
SELECT linha, id_transacao, cliente_id, shipped AS data_envio, status_entrega, usd AS valor_frete_usd,
       brl AS valor_frete_brl, nome_completo, documento_cpf_cnpj, regiao_estado, categoria_conta
FROM enriched"""

DUPLICATE_CONFLICTS = f"""WITH {SHIPMENT_CTES},
pairs AS (
    SELECT k.linha AS kept_linha, k.id_transacao, r.linha,
           r.cliente_id IS DISTINCT FROM k.cliente_id AS a, r.shipped IS DISTINCT FROM k.shipped AS b,
           r.freight IS DISTINCT FROM k.freight AS c, r.status_entrega IS DISTINCT FROM k.status_entrega AS d
    FROM kept k JOIN lines r ON r.id_transacao IS NOT DISTINCT FROM k.id_transacao AND r.linha > k.linha)
SELECT kept_linha, id_transacao, max(linha) AS last_linha, count(*) AS discarded,
       count(*) FILTER (a) AS other_customer, count(*) FILTER (b) AS other_date,
       count(*) FILTER (c) AS other_freight, count(*) FILTER (d) AS other_status,
       count(*) FILTER (a OR b OR c OR d) AS conflicting
FROM pairs GROUP BY ALL"""

CUSTOMER_DIMENSION = f"""WITH {CUSTOMER_CTES}
SELECT rank() OVER (ORDER BY cliente_id) AS sk_cliente, * RENAME (cliente_id AS nk_cliente) FROM customers"""

TIME_DIMENSION = f"""WITH {SHIPMENT_CTES}
SELECT (year(shipped) * 10000 + month(shipped) * 100 + day(shipped))::INT AS sk_tempo,
       shipped AS data_completa, year(shipped) AS ano, month(shipped) AS mes
FROM kept GROUP BY shipped"""

STATUS_DIMENSION = f"WITH {SHIPMENT_CTES} SELECT sk_status, status_entrega AS descricao_status FROM statuses"

ROW_COUNT_RECONCILIATION = f"""WITH {STAR_STEPS}
SELECT (SELECT count(*) FROM envios_brutos) AS shipments_read, (SELECT count(*) FROM clientes_crm) AS customers_read,
       (SELECT count(*) FROM lines ANTI JOIN kept USING (linha)) AS repeats_removed, count(*) AS kept,
       count(*) - count(freight) AS freight_filled, count(*) FILTER (no_customer) AS no_customer,
       count(*) FILTER (no_date) AS no_date, count(*) FILTER (no_status) AS no_status,
       count(*) FILTER (is_lost) AS lost, (SELECT count(*) FROM loaded) AS loaded,
       (SELECT count(*) - count(categoria_conta) FROM clientes_crm) AS categories_filled
FROM enriched"""

ORPHANS = f"""WITH {STAR_STEPS}
SELECT linha, id_transacao, cliente_id, no_customer, no_date, no_status, brl AS valor_frete_brl
FROM enriched WHERE is_lost"""

FREIGHT_BY_STATE = f"""WITH {STAR_STEPS}
SELECT *, row_number() OVER (ORDER BY total_frete_brl DESC NULLS LAST, estado NULLS LAST) AS report_order
FROM (SELECT regiao_estado AS estado, round(fsum(brl), 2) AS total_frete_brl FROM loaded GROUP BY ALL)"""

STATUS_SHARE_BY_MONTH = f"""WITH {STAR_STEPS}
SELECT mes, status_entrega, n AS quantidade_envios, ((20000 * n + total) // (2 * total))::DOUBLE / 100 AS percentual,
       row_number() OVER (ORDER BY mes, status_entrega) AS report_order
FROM (SELECT *, sum(n) OVER (PARTITION BY mes) AS total
      FROM (SELECT left(shipped::VARCHAR, 7) AS mes, status_entrega, count(*) AS n FROM loaded GROUP BY ALL))"""

FREIGHT_FORECAST = f"""WITH {STAR_STEPS},
monthly AS (
    SELECT regiao_estado AS series, date_trunc('month', shipped)::DATE AS data_mes, coalesce(fsum(brl), 0) AS amount
    FROM loaded GROUP BY ALL),
{forecast_ctes(until="(SELECT max(data_mes) FROM monthly)")}
SELECT series AS estado, step, data_mes, base, optimistic, pessimistic FROM forecast"""
