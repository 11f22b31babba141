"""DuckDB reference SQL for testing the deterministic credit queries."""

from millrace.plans.predictions.sql import METRICS, confusion_counts_sql, roc_auc_sql

_SCORED_CTE = """
scored AS (
    SELECT *, CASE WHEN isfinite(renda_mensal) THEN -0.0003::DOUBLE * renda_mensal - 0.005::DOUBLE * score_credito
                                                    + 0.8::DOUBLE * emprestimos_ativos END AS z
    FROM propostas_credito)"""

CLASS_BALANCE = """
SELECT *, row_count / sum(row_count) OVER () AS share,
       row_number() OVER (ORDER BY row_count DESC, inadimplente) = 1 AS is_majority,
       max(row_count) OVER () / sum(row_count) OVER () AS baseline_accuracy
FROM (SELECT inadimplente, count(*) AS row_count FROM propostas_credito WHERE inadimplente IN (0, 1) GROUP BY 1)"""

LOGISTIC_SCORE = f"WITH {_SCORED_CTE} SELECT proposta_id, z, (1 + tanh(z / 2)) / 2 AS probability FROM scored"

FORMULA_EVALUATION = f"""WITH {_SCORED_CTE},
usable AS (SELECT inadimplente, round(z, 9) AS z FROM scored WHERE z IS NOT NULL AND inadimplente IN (0, 1)),
ranked AS (SELECT *, (rank() OVER (ORDER BY z) + count(*) OVER (ORDER BY z)) / 2 AS mid_rank FROM usable)
SELECT *, {METRICS}, (SELECT {roc_auc_sql("inadimplente")} FROM ranked) AS roc_auc
FROM (SELECT 0.5::DOUBLE AS threshold, {confusion_counts_sql("z >= 0", "inadimplente")} FROM usable
      UNION ALL SELECT 0.2::DOUBLE, {confusion_counts_sql("z >= ln(0.25)", "inadimplente")} FROM usable)"""
