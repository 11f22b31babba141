"""DuckDB SQL reference implementations of the sales queries, used by the tests to verify results."""

from __future__ import annotations

_SCENARIOS = """
    if(month(data_mes) >= 11, 1.35::DOUBLE, 1) AS lift, (last_level + step * drift) * lift AS base,
    (last_level + step * drift * 1.15::DOUBLE) * lift AS optimistic,
    (last_level + step * drift * 0.75::DOUBLE) * lift AS pessimistic,
    800 * sqrt(step) AS margin, base - margin AS band_low, base + margin AS band_high"""


def forecast_ctes(until: str = "max(data_mes)") -> str:
    """Build the gap-filled `history`, `trend` and `forecast` CTEs from `monthly(series, data_mes, amount)`."""
    return f"""
calendar AS (
    SELECT series, unnest(generate_series(opening, closing, INTERVAL 1 MONTH))::DATE AS data_mes
    FROM (SELECT series, min(data_mes) AS opening, {until} AS closing FROM monthly GROUP BY series)),
history AS (
    SELECT *, amount - lag(amount) OVER (PARTITION BY series ORDER BY data_mes) AS change
    FROM (SELECT c.series, c.data_mes, coalesce(m.amount, 0)::DOUBLE AS amount, m.data_mes IS NULL AS gap
          FROM calendar c LEFT JOIN monthly m ON m.series IS NOT DISTINCT FROM c.series AND m.data_mes = c.data_mes)),
trend AS (
    SELECT series, min(data_mes) AS first_month, max(data_mes) AS last_month, count(*)::INT AS month_count,
           arg_max(amount, data_mes) AS last_level, avg(change) AS drift
    FROM history GROUP BY series),
forecast AS (
    SELECT series, step, (last_month + to_months(step))::DATE AS data_mes, {_SCENARIOS}
    FROM (SELECT *, unnest(range(1, 13))::INT AS step FROM trend WHERE month_count > 1))"""


_SALES_CTES = f"""
monthly AS (
    SELECT serie_id AS series, date_trunc('month', data_mes)::DATE AS data_mes, sum(vendas) AS amount
    FROM vendas_mensais WHERE data_mes IS NOT NULL AND isfinite(vendas) GROUP BY 1, 2),
{forecast_ctes()}"""

MONTHLY_CHANGE = f"WITH {_SALES_CTES} SELECT series AS serie_id, data_mes, amount AS vendas, gap, change FROM history"

DRIFT = f"WITH {_SALES_CTES} SELECT * RENAME (series AS serie_id) FROM trend"

SCENARIO_FORECAST = f"WITH {_SALES_CTES} SELECT * EXCLUDE (lift) RENAME (series AS serie_id) FROM forecast"

FORMATTED_PROJECTION = f"""WITH {_SALES_CTES}
SELECT series AS serie_id, step, printf('%02d/%04d', month(data_mes), year(data_mes)) AS month_label,
       trunc(round(base, 6))::BIGINT AS units,
       if(units < 0, '-', '') || replace(format('{{:,}}', abs(units)), ',', '.') AS units_text
FROM forecast"""

BACKTEST = f"""WITH {_SALES_CTES},
stepped AS (
    SELECT history.*, 12 - date_diff('month', data_mes, last_month) AS step
    FROM history JOIN trend USING (series) WHERE month_count >= 14),
visible AS (
    SELECT series, arg_max(amount, step) AS last_level, avg(change) AS drift FROM stepped WHERE step <= 0 GROUP BY ALL),
hidden AS (SELECT *, {_SCENARIOS} FROM stepped JOIN visible USING (series) WHERE step > 0)
SELECT series AS serie_id, last_level, drift, avg(abs(base - amount)) AS mae_base,
       avg(abs(optimistic - amount)) AS mae_optimistic, avg(abs(pessimistic - amount)) AS mae_pessimistic,
       avg(base - amount) AS bias_base, (count(*) FILTER (abs(base - amount) <= margin + 1e-6))::INT AS months_in_band
FROM hidden GROUP BY ALL"""
