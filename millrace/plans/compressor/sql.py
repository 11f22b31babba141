"""DuckDB reference SQL for testing the compressor queries that do not require a model."""

from __future__ import annotations

from millrace.sources.schemas import COMPRESSOR_INPUTS, COMPRESSOR_SENSORS

READING_STEPS = f"""
readings AS (
    SELECT *, if(status_operacao = 2 OR status_operacao BETWEEN 7 AND 14, 'running', 'stopped') AS branch,
           horario_leitura::DATE AS reading_date, epoch_us(recebido_em) - epoch_us(horario_leitura) AS delay_us
    FROM (SELECT DISTINCT * FROM leituras_compressor)),
cells AS (
    SELECT * EXCLUDE (raw), if(isfinite(raw), raw, NULL) AS input_value
    FROM (SELECT leitura_id, compressor_id, horario_leitura, recebido_em, branch, reading_date, falha_7dias,
                 unnest({list(COMPRESSOR_INPUTS)}) AS input_name, unnest([{", ".join(COMPRESSOR_INPUTS)}]) AS raw
          FROM readings))"""

DAILY_ROUTING = f"""WITH {READING_STEPS}
SELECT compressor_id, reading_date, count(*) AS readings, count(*) FILTER (branch = 'running') AS running,
       count(*) FILTER (branch = 'stopped') AS stopped, count(*) - count(status_operacao) AS no_status,
       count(*) FILTER (known < 35) AS incomplete, count(*) FILTER (delay_us > 5000000) AS late
FROM readings JOIN (SELECT leitura_id, count(input_value) AS known FROM cells GROUP BY 1) USING (leitura_id)
GROUP BY 1, 2"""

LATEST_READINGS = f"""WITH {READING_STEPS}
SELECT compressor_id,
       (row_number() OVER (PARTITION BY compressor_id ORDER BY horario_leitura DESC, leitura_id DESC))::INT AS recency,
       leitura_id, horario_leitura, status_operacao,
       if(isfinite(pressao_saida), round(pressao_saida, 2), NULL) AS pressao_saida
FROM readings QUALIFY recency <= 5"""

SENSOR_DRIFT = f"""WITH {READING_STEPS},
sensed AS (SELECT *, input_name AS sensor FROM cells WHERE input_name IN {COMPRESSOR_SENSORS} AND input_value NOTNULL),
trained AS (
    SELECT branch, sensor, avg(input_value) AS train_mean, stddev_pop(input_value) AS train_std,
           count(DISTINCT input_value) = 1 AS constant
    FROM sensed WHERE falha_7dias IN (0, 1) GROUP BY 1, 2)
SELECT * EXCLUDE (constant), (day_mean - train_mean) / if(constant, 1, train_std) AS shift
FROM (SELECT branch, reading_date, sensor, count(*) AS value_count, avg(input_value) AS day_mean
      FROM sensed GROUP BY ALL)
LEFT JOIN trained USING (branch, sensor)"""

ROLLING_FEATURES = f"""WITH {READING_STEPS}
SELECT leitura_id, input_name, compressor_id, horario_leitura, count(*) OVER week AS window_readings, input_value,
       avg(input_value) OVER week AS media_7dias, stddev_samp(input_value) OVER week AS std_7dias,
       input_value - avg(input_value) OVER week AS desvio_7dias
FROM cells
WINDOW week AS (PARTITION BY compressor_id, input_name ORDER BY horario_leitura RANGE INTERVAL 7 DAYS PRECEDING)"""

POINT_FEATURES = f"""WITH {READING_STEPS}
SELECT leitura_id, input_name, compressor_id, horario_leitura, x AS input_value, 0.95::DOUBLE * x AS media_7dias,
       0.1::DOUBLE * x AS std_7dias, x - media_7dias AS desvio_7dias
FROM (SELECT *, coalesce(input_value, 0) AS x FROM cells WHERE branch = 'running')"""
