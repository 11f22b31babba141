"""Tests that compare query results on small synthetic datasets with hand-calculated values."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from millrace.plans.compressor import queries as compressor
from millrace.plans.predictions import queries as predictions
from millrace.plans.retail import queries as retail
from millrace.plans.sales import queries as sales
from millrace.plans.shipping import queries as shipping
from millrace.sources.schemas import COMPRESSOR_INPUTS
from tests.odd_tables import write_table
from tests.support import collect_sorted

JUNE = datetime(2026, 6, 30, 23)
JULY = datetime(2026, 7, 1)
NOON = datetime(2026, 8, 1, 12)


def make_reading(reading_id, offset_hours, status, pressure, label=None, delay=0):
    measured_at = NOON + timedelta(hours=offset_hours)
    timestamps = {
        "horario_leitura": measured_at,
        "recebido_em": measured_at + timedelta(seconds=delay),
    }
    attributes = {
        "leitura_id": reading_id,
        "compressor_id": 1,
        "status_operacao": status,
        "falha_7dias": label,
    }
    return (
        dict.fromkeys(COMPRESSOR_INPUTS, 1.0)
        | timestamps
        | attributes
        | {"pressao_saida": pressure}
    )


EXAMPLE_TABLES = {
    "predicoes": [
        (1, 7, JUNE, 0.905, 1),
        (2, 7, JUNE, 0.5, 1),
        (3, 7, JUNE, 0.305, 0),
        (4, 7, JULY, 0.255, 1),
        (5, 7, JULY, 0.705, 0),
        (6, 7, JULY, 0.755, 0),
        (7, 7, JULY, 0.105, 0),
        (8, 7, JULY, 0.105, 0),
        (9, 7, JULY, 0.155, None),
        (10, 7, JULY, math.nan, 1),
    ],
    # Series 1 has 100, a missing month, then 150 + 150 in October. Series 2 has 1,000 for 13 months, then 13,000.
    "vendas_mensais": [
        (1, date(2025, 8, 1), 100.0),
        *[(1, date(2025, 10, 9), 150.0)] * 2,
        (1, None, 9.0),
        *(
            (2, date(2024 + month // 12, month % 12 + 1, 1), 1_000.0)
            for month in range(13)
        ),
        (2, date(2025, 2, 1), 13_000.0),
        (3, date(2025, 1, 1), 5.0),
    ],
    "oltp_clientes": [(1, "Ana", "Santos", "SP")],
    "oltp_produtos": [
        (1, "Lápis", "papel", Decimal(1)),
        (2, "Caneca", "casa", Decimal(9)),
    ],
    "oltp_pedidos": [
        (1, 1, date(2026, 8, 3)),
        (2, 1, date(2026, 10, 31)),
        (3, 99, None),
    ],
    "oltp_itens_pedido": [
        (1, 1, 1, 2, Decimal(10)),
        (2, 2, 1, 9, Decimal(30)),
        (3, 2, 1, -1, Decimal(-10)),
        (4, 2, 2, None, Decimal(40)),
        (5, 3, 1, 1, Decimal(5)),
        (6, None, 99, 1, None),
    ],
    "clientes_crm": [
        (1, "Ana", "012.345.678-90", "SP", "Ouro"),
        (2, "Bia", "０1234567890", "RJ", None),
        (3, "Cia", "12.345.678/0001-00", "RJ", None),
        (4, "Davi", "isento", "RJ", ""),
        (5, "Eva", None, "RJ", "Prata"),
    ],
    # After deduplication, the freight values are 10, 30, 50, 70 and one null, so the median is 40.
    "envios_brutos": [
        (1, 1, "TX-1", 1, "2026-08-01", 10.0, "Entregue"),
        (2, 1, "tx-1", 1, "01/08/2026", 10.0, "ENTREGUE"),
        (3, 1, "tx-1", 2, "2026-08-01", None, "Entregue"),
        (4, 1, "tx-2", 1, "2026-10-05", None, "Entregue"),
        (5, 1, "tx-3", 99, "31/02/2026", 30.0, "Entregue"),
        (6, 1, "tx-4", 1, "2026-12-01", 50.0, ""),
        (7, 1, "tx-5", 2, "2026-10-05", 70.0, "Entregue"),
    ],
    "leituras_compressor": [
        *[make_reading(1, 0, 2, 6.0, label=0, delay=5)] * 2,
        make_reading(2, 1, 14, 10.0, label=1, delay=6),
        make_reading(3, 1, None, 4.0),
        make_reading(4, 2, 3, math.nan),
        make_reading(5, 12, 7, 13.0),
    ],
}


@pytest.fixture(scope="module")
def check(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("worked")
    for name, rows in EXAMPLE_TABLES.items():
        write_table(folder, name, rows)

    def assert_query_result(query, *expected, where="true"):
        assert collect_sorted(query(spark, str(folder)).filter(where)) == [
            pytest.approx(row) for row in expected
        ]

    return assert_query_result


def test_confusion_matrix_and_metrics_treat_score_at_threshold_as_positive(check):
    check(
        predictions.model_confusion_matrix,
        (7, 0, 0, 3),
        (7, 0, 1, 2),
        (7, 1, 0, 1),
        (7, 1, 1, 2),
    )
    check(
        predictions.model_binary_metrics,
        (7, 2, 2, 1, 3, 5 / 8, 1 / 2, 2 / 3, 4 / 7, 10 / 16, 2.5 / 4.75),
    )


def test_classification_report_treats_score_at_threshold_as_negative(check):
    check(
        predictions.model_classification_report,
        (7, "0", 3 / 5, 3 / 5, 3 / 5, 5),
        (7, "1", 1 / 3, 1 / 3, 1 / 3, 3),
        (7, "accuracy", None, None, 1 / 2, 8),
        (7, "macro avg", 7 / 15, 7 / 15, 7 / 15, 8),
        (7, "weighted avg", 1 / 2, 1 / 2, 1 / 2, 8),
    )


def test_compares_base_majority_and_threshold_variants(check):
    check(
        predictions.model_variant_comparison,
        (7, "base", 1, 2, 2, 3, 1 / 2, 1 / 3, 1 / 3, 1 / 3, 0),
        (7, "majority", 0, 0, 3, 5, 5 / 8, 0, 0, 0, -1 / 3),
        (7, "threshold", 3, 3, 0, 2, 5 / 8, 1 / 2, 1, 2 / 3, 2 / 3),
    )


def test_labels_with_min_cost_threshold_of_11_percent(check):
    labels = [
        (2, 7, 0, 1, 1, 1),
        (4, 7, 0, 0, 1, 1),
        (7, 7, 0, 0, 0, 0),
        (9, 7, 0, 0, 0, 1),
        (10, 7, *[None] * 4),
    ]
    check(
        predictions.model_threshold_labels,
        *labels,
        where="predicao_id IN (2, 4, 7, 9, 10)",
    )


def test_june_threshold_causes_false_negative_in_july(check):
    half_year_rows = [
        (7, date(2026, 1, 1), 31, 0, 0, 50, 0),
        (7, date(2026, 7, 1), 11, 2_000, 52_000, 31, 52_000),
    ]
    check(predictions.model_threshold_review, *half_year_rows)
    check(
        predictions.model_monthly_monitor,
        (7, date(2026, 6, 1), 3, 2 / 3, 2 / 3, 0.57, 1, 1, None),
        (7, date(2026, 7, 1), 5, 1 / 5, 2 / 5, 0.385, 2 / 5, 0, -1),
    )


def test_calibration_and_false_negative_cost_sensitivity(check):
    calibration_bins = [
        (7, 5, 1, 0.5, 1, -0.5),
        (7, 7, 2, 0.73, 0, 0.73),
        (7, 9, 1, 0.905, 1, -0.095),
    ]
    check(predictions.model_calibration, *calibration_bins, where="band > 3")
    cost_rows = [
        (7, 1_000, 11, 3_000, 76, 2_000, 1_000),
        (7, 5_000, 11, 3_000, 11, 3_000, 0),
    ]
    check(predictions.model_cost_sensitivity, *cost_rows, where="miss_cost <= 5000")


def test_seasonal_uplift_does_not_carry_into_next_year(check):
    check(
        sales.sales_scenario_forecast,
        (1, 1, date(2025, 11, 1), 540, 560.25, 506.25, 800, -260, 1_340),
        (1, 4, date(2026, 2, 1), 700, 760, 600, 1_600, -900, 2_300),
        where="serie_id != 2 AND step IN (1, 4)",
    )


def test_flat_forecast_backtest_error_reflects_seasonal_uplift_and_final_spike(check):
    mae = (350 + 350 + 12_000) / 12
    check(
        sales.sales_forecast_backtest,
        (2, 1_000, 0, mae, mae, mae, (350 + 350 - 12_000) / 12, 11),
    )


def test_product_monthly_units_and_demand_forecast(check):
    check(
        retail.product_monthly_units,
        (1, date(2026, 8, 1), 1, 2, Decimal(10)),
        (1, date(2026, 9, 1), 0, 0, Decimal(0)),
        (1, date(2026, 10, 1), 2, 8, Decimal(20)),
        (2, date(2026, 10, 1), 1, 0, Decimal(40)),
    )
    check(
        retail.product_demand_forecast,
        (1, 1, date(2026, 11, 1), 14.85, 15.4575, 13.8375, -785.15, 814.85),
        (1, 4, date(2027, 2, 1), 20, 21.8, 17, -1_580, 1_620),
        where="step IN (1, 4)",
    )


def test_revenue_shares_and_orphan_items(check):
    check(
        retail.retail_revenue_share,
        ("2026-08", "SP", "papel", 1, 2, Decimal(10), 100),
        ("2026-10", "SP", "casa", 1, 0, Decimal(40), 66.67),
        ("2026-10", "SP", "papel", 2, 8, Decimal(20), 33.33),
    )
    orphans = [
        (5, 3, 1, Decimal(5), False, False, True, True),
        (6, None, 99, None, True, True, False, False),
    ]
    check(retail.retail_orphan_audit, *orphans)


def test_shipping_audits_reconcile_all_input_rows(check):
    check(shipping.shipping_row_audit, (7, 5, 2, 5, 1, 1, 1, 1, 2, 3, 2))
    orphans = [
        (5, "tx-3", 99, True, True, False, 156),
        (6, "tx-4", 1, False, False, True, 260),
    ]
    check(shipping.shipping_orphan_audit, *orphans)
    check(shipping.shipments_repeat_conflicts, (1, "tx-1", 3, 2, 1, 0, 1, 0, 1))


def test_freight_forecast_extrapolates_two_month_growth_from_52_to_208_brl(check):
    check(
        shipping.freight_forecast_by_state,
        ("sp", 1, date(2026, 11, 1), 386.1, 401.895, 359.775),
        ("sp", 4, date(2027, 2, 1), 520, 566.8, 442),
        where="step IN (1, 4)",
    )


def test_normalizes_cpf_and_cnpj_formats(check):
    check(
        shipping.crm_document_normalize,
        (1, "01234567890", "cpf", 2),
        (2, "01234567890", "cpf", 2),
        (3, "12345678000100", "cnpj", 1),
        (4, "", "other", None),
        (5, None, None, None),
    )


def test_compressor_daily_routing_and_sensor_drift(check):
    daily_rows = [
        (1, date(2026, 8, 1), 4, 2, 2, 1, 1, 1),
        (1, date(2026, 8, 2), 1, 1, 0, 0, 0, 0),
    ]
    check(compressor.compressor_daily_routing, *daily_rows)
    check(
        compressor.compressor_sensor_drift,
        ("running", date(2026, 8, 1), "pressao_saida", 2, 8, 8, 2, 0),
        ("running", date(2026, 8, 2), "pressao_saida", 1, 13, 8, 2, 2.5),
        ("stopped", date(2026, 8, 1), "pressao_saida", 1, 4, None, None, None),
        where="sensor = 'pressao_saida'",
    )
