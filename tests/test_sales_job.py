import math
import statistics
from datetime import date
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from millrace.plans.sales.job import run_sales_forecast
from millrace.plans.sales.queries import sales_forecast_job, sales_scenario_forecast
from tests.odd_tables import make_edge_case_rows, write_table
from tests.support import collect_sorted


def test_shocks_are_gaussian_and_accumulate_on_expected_forecast(spark, sample_dir):
    shocked_rows = sorted(sales_forecast_job(spark, sample_dir).collect())
    expected = {
        (row.serie_id, row.step): row
        for row in sales_scenario_forecast(spark, sample_dir).collect()
    }
    assert len(shocked_rows) == len(expected)

    shocks = [row.shock for row in shocked_rows]
    assert abs(statistics.mean(shocks)) < 500 / math.sqrt(len(shocks))
    assert abs(statistics.stdev(shocks) - 100) < 400 / math.sqrt(len(shocks))
    assert abs(statistics.correlation(shocks[1:], shocks[:-1])) < 5 / math.sqrt(
        len(shocks)
    )

    for series_id, rows in groupby(shocked_rows, key=lambda row: row.serie_id):
        cumulative_shock = 0.0
        for row in rows:
            cumulative_shock += row.shock
            adjusted_shock = cumulative_shock * (1.35 if row.data_mes.month > 10 else 1)
            for column in (
                "base",
                "optimistic",
                "pessimistic",
                "band_low",
                "band_high",
            ):
                assert row[column] - expected[series_id, row.step][
                    column
                ] == pytest.approx(adjusted_shock, abs=1e-6)


def test_shocks_depend_on_seed_not_row_order(spark, tmp_path):
    sales_rows = make_edge_case_rows("vendas_mensais")
    output_dir = str(tmp_path / "out")
    original_source = write_table(
        tmp_path, "vendas_mensais", sales_rows, file="forward"
    )
    reversed_source = write_table(
        tmp_path, "vendas_mensais", sales_rows[::-1], file="backward"
    )
    baseline = collect_sorted(
        run_sales_forecast(spark, original_source, output_dir, seed=1)
    )
    assert (
        collect_sorted(run_sales_forecast(spark, reversed_source, output_dir, seed=1))
        == baseline
    )
    assert (
        collect_sorted(run_sales_forecast(spark, original_source, output_dir, seed=2))
        != baseline
    )


def test_writes_history_and_report_for_custom_horizon(spark, tmp_path):
    rows = [
        (1, date(2026, 8, 1), 10.0),
        (1, date(2026, 10, 9), 50.0),
        (2, date(2026, 8, 1), 5.0),
    ]
    forecast_df = run_sales_forecast(
        spark, write_table(tmp_path, "vendas_mensais", rows), str(tmp_path), horizon=3
    )
    assert collect_sorted(forecast_df, "serie_id", "step", "drift") == [
        (1, 1, 20.0),
        (1, 2, 20.0),
        (1, 3, 20.0),
    ]
    assert sorted(pq.read_table(tmp_path / "history")["vendas"].to_pylist()) == [
        0.0,
        5.0,
        10.0,
        50.0,
    ]
    assert pq.read_table(tmp_path / "report")["month_label"].to_pylist() == [
        "11/2026",
        "12/2026",
        "01/2027",
    ]
