"""DuckDB SQL reference implementations of the model evaluations, used to verify results in tests."""

from __future__ import annotations


def confusion_counts_sql(predicate: str, label: str = "rotulo") -> str:
    """Build a SELECT list for the four confusion matrix counts."""
    return f"""count(*) FILTER (({predicate}) AND {label} = 1) AS tp, count(*) FILTER (({predicate}) AND {label} = 0) AS fp,
        count(*) FILTER (NOT ({predicate}) AND {label} = 1) AS fn, count(*) FILTER (NOT ({predicate}) AND {label} = 0) AS tn"""


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator})::DOUBLE / nullif({denominator}, 0), 0)"


METRICS = f"""{_safe_divide("tp + tn", "tp + fp + fn + tn")} AS accuracy, {_safe_divide("tp", "tp + fp")} AS "precision",
    {_safe_divide("tp", "tp + fn")} AS recall, {_safe_divide("2 * tp", "2 * tp + fp + fn")} AS f1"""

# isfinite is needed because DuckDB skips range filters satisfied by Parquet min/max statistics, which exclude NaN.
_HAS_VALID_SCORE = "isfinite(probabilidade) AND probabilidade BETWEEN 0 AND 1"
_VALID_PREDICTIONS_CTE = (
    f"usable AS (SELECT * FROM predicoes WHERE rotulo IN (0, 1) AND {_HAS_VALID_SCORE})"
)

LOG_WITH_OUTCOME = f"(SELECT *, CASE WHEN rotulo IN (0, 1) AND {_HAS_VALID_SCORE} THEN rotulo END AS outcome FROM predicoes)"


def _cost_curve_ctes(group_keys: str) -> str:
    """Build the `curve` and `best` CTEs by evaluating every valid prediction at every threshold."""
    return f"""
    curve AS (
        SELECT * EXCLUDE (tp, tn), 1000 * fp + 50000 * fn AS cost
        FROM (SELECT {group_keys}, step, threshold, {confusion_counts_sql("probabilidade >= threshold")}
              FROM (SELECT *, step * 0.01::DOUBLE AS threshold,
                           make_date(year(pontuado_em), 1 + 6 * (month(pontuado_em) > 6)::INT, 1) AS half_start
                    FROM (SELECT *, unnest(range(101))::INT AS step FROM usable))
              GROUP BY ALL)),
    best AS (
        SELECT {group_keys}, first(step ORDER BY cost, step) AS best_step,
               first(threshold ORDER BY cost, step) AS best_threshold, min(cost) AS best_cost,
               min(cost) FILTER (step = 50) AS default_cost
        FROM curve GROUP BY ALL)"""


CONFUSION_MATRIX = f"WITH {_VALID_PREDICTIONS_CTE} " + " UNION ALL ".join(
    f"""SELECT modelo_id, {actual} AS actual, {predicted} AS predicted,
               count(*) FILTER (rotulo = {actual} AND (probabilidade >= 0.5)::INT = {predicted}) AS row_count
        FROM usable GROUP BY modelo_id""" for actual in (0, 1) for predicted in (0, 1)
)

BINARY_METRICS = f"""WITH {_VALID_PREDICTIONS_CTE}
SELECT *, {METRICS}, {_safe_divide("5 * tp", "5 * tp + 4 * fn + fp")} AS f2,
       {_safe_divide("5 * tp", "5 * tp + fn + 4 * fp")} AS f05
FROM (SELECT modelo_id, {confusion_counts_sql("probabilidade >= 0.5")} FROM usable GROUP BY ALL)"""

CLASSIFICATION_REPORT = f"""WITH {_VALID_PREDICTIONS_CTE},
classes AS (
    SELECT modelo_id, class, {METRICS}, tp + fn AS support
    FROM (SELECT modelo_id, class, {confusion_counts_sql("(probabilidade > 0.5)::INT = class", "(rotulo = class)::INT")}
          FROM (SELECT *, unnest([0, 1]) AS class FROM usable) GROUP BY ALL))
SELECT modelo_id, class::VARCHAR AS line, "precision", recall, f1, support FROM classes
UNION ALL SELECT modelo_id, 'accuracy', NULL, NULL, min(accuracy), sum(support)::BIGINT FROM classes GROUP BY 1
UNION ALL SELECT modelo_id, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
          FROM classes GROUP BY 1
UNION ALL SELECT modelo_id, 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
                 weighted_avg(f1, support), sum(support)::BIGINT
          FROM classes GROUP BY 1"""


def roc_auc_sql(label: str) -> str:
    """Build an expression that computes ROC AUC from each row's `mid_rank` using the Mann-Whitney U statistic."""
    positives = f"count(*) FILTER ({label} = 1)"
    negatives = f"count(*) FILTER ({label} = 0)"
    return f"(sum(mid_rank * {label}) - {positives} * ({positives} + 1) / 2) / nullif({positives} * {negatives}, 0)"


ROC_AUC = f"""WITH {_VALID_PREDICTIONS_CTE}
SELECT modelo_id, count(*) FILTER (rotulo = 1) AS positives, count(*) FILTER (rotulo = 0) AS negatives,
       {roc_auc_sql("rotulo")} AS roc_auc
FROM (SELECT *, (rank() OVER scores + count(*) OVER scores) / 2 AS mid_rank
      FROM usable WINDOW scores AS (PARTITION BY modelo_id ORDER BY probabilidade))
GROUP BY modelo_id"""

COST_CURVE = f"WITH {_VALID_PREDICTIONS_CTE}, {_cost_curve_ctes('modelo_id')} SELECT * FROM curve"

BEST_THRESHOLD = f"WITH {_VALID_PREDICTIONS_CTE}, {_cost_curve_ctes('modelo_id')} SELECT *, default_cost - best_cost AS saving FROM best"

SCORECARD_LINES = f"""
SELECT modelo_id, unnest(range(1, 16))::INT AS line,
       unnest(['Acurácia', 'Precisão', 'Recall', 'F1-Score', 'F2-Score', 'F0.5-Score', 'AUC-ROC',
               'TP', 'TN', 'FP', 'FN', 'Custo com Threshold Padrão', 'Threshold Ideal',
               'Custo com Threshold Ideal', 'Economia Gerada']) AS label,
       unnest([printf('%.4f', measure) FOR measure IN [accuracy, "precision", recall, f1, f2, f05, roc_auc]]
              || [tp, tn, fp, fn]::VARCHAR[]
              || [printf('R$ %,d.00', default_cost), printf('%.2f', best_threshold),
                  printf('R$ %,d.00', best_cost), printf('R$ %,d.00', saving)]) AS figure
FROM ({BINARY_METRICS}) JOIN ({ROC_AUC}) USING (modelo_id) JOIN ({BEST_THRESHOLD}) USING (modelo_id)"""

COST_SENSITIVITY = f"""WITH {_VALID_PREDICTIONS_CTE}, {_cost_curve_ctes("modelo_id")},
repriced AS (
    SELECT modelo_id, step, best_step AS current_step, miss_cost, 1000 * fp + miss_cost * fn AS price
    FROM (SELECT *, unnest([1, 5, 10, 25, 50, 100, 250]) * 1000::BIGINT AS miss_cost FROM curve)
    JOIN best USING (modelo_id))
SELECT modelo_id, miss_cost, current_step, list(price ORDER BY step)[current_step + 1] AS current_cost,
       first(step ORDER BY price, step) AS best_step, min(price) AS best_cost, current_cost - best_cost AS regret
FROM repriced GROUP BY 1, 2, 3"""

CALIBRATION = f"""WITH {_VALID_PREDICTIONS_CTE}
SELECT modelo_id, if(probabilidade = 1, 9, floor(probabilidade * 10))::INT AS band, count(*) AS usable,
       avg(probabilidade) AS mean_probability, avg(rotulo) AS observed_rate,
       avg(probabilidade - rotulo) AS overestimate
FROM usable GROUP BY 1, 2"""

DECISIONS = f"""WITH {_VALID_PREDICTIONS_CTE}, {_cost_curve_ctes("modelo_id")}
SELECT predicao_id, modelo_id, (p > 0.5)::INT AS label_argmax, (p >= 0.5)::INT AS label_default,
       (p >= 0.2::DOUBLE)::INT AS label_low, (p >= best_threshold)::INT AS label_best
FROM (SELECT *, CASE WHEN {_HAS_VALID_SCORE} THEN probabilidade END AS p FROM predicoes)
LEFT JOIN best USING (modelo_id)"""

VARIANT_COMPARISON = f"""WITH {_VALID_PREDICTIONS_CTE},
alarms AS (
    SELECT modelo_id, rotulo, 'base' AS "variant", probabilidade > 0.5 AS alarm FROM usable
    UNION ALL SELECT modelo_id, rotulo, 'threshold', probabilidade >= 0.2::DOUBLE FROM usable
    UNION ALL SELECT modelo_id, rotulo, 'majority', avg(rotulo) OVER (PARTITION BY modelo_id) > 0.5 FROM usable)
SELECT *, recall - first(recall) OVER (PARTITION BY modelo_id ORDER BY "variant") AS recall_gain
FROM (SELECT *, {METRICS} FROM (SELECT modelo_id, "variant", {confusion_counts_sql("alarm")} FROM alarms GROUP BY ALL))"""

MONTHLY_MONITOR = f"""WITH {_VALID_PREDICTIONS_CTE},
monthly AS (
    SELECT modelo_id, date_trunc('month', pontuado_em)::DATE AS data_mes, count(*) AS usable,
           avg(rotulo) AS observed_rate, avg(alarm) AS alarm_rate, avg(probabilidade) AS mean_probability,
           avg((alarm = rotulo)::INT) AS accuracy, coalesce(avg(alarm) FILTER (rotulo = 1), 0) AS recall
    FROM (SELECT *, (probabilidade >= 0.5)::INT AS alarm FROM usable) GROUP BY 1, 2)
SELECT m.*, m.recall - p.recall AS recall_change
FROM monthly m LEFT JOIN monthly p ON p.modelo_id = m.modelo_id AND p.data_mes + INTERVAL 1 MONTH = m.data_mes"""

THRESHOLD_REVIEW = f"""WITH {_VALID_PREDICTIONS_CTE}, {_cost_curve_ctes("modelo_id, half_start")}
SELECT modelo_id, half_start, best_step, best_cost, default_cost, step AS carried_step, cost AS carried_cost
FROM (SELECT *, lag(best_step, 1, 50) OVER (PARTITION BY modelo_id ORDER BY half_start) AS step FROM best)
JOIN curve USING (modelo_id, half_start, step)"""

VERDICTS = f"""
SELECT modelo_id, count(*) AS logged, count(outcome) AS usable,
       count(*) FILTER ((probabilidade >= 0.5)::INT = outcome) AS correct,
       100 * correct / nullif(usable, 0) AS accuracy_pct, 100 * (0.5 + abs(avg(outcome) - 0.5)) AS baseline_pct,
       if(usable > 0 AND 4 * correct >= 3 * usable, 'APROVADO', 'REPROVADO') AS verdict
FROM {LOG_WITH_OUTCOME}
GROUP BY modelo_id"""
