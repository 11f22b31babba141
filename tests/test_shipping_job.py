"""End-to-end tests for the shipping jobs. All customer and shipment data is synthetic."""

import json
import math
from pathlib import Path

import pytest

from millrace.cli import main
from millrace.plans.shipping.deliveries import merge_delivery, shipment_table
from millrace.plans.shipping.job import ShippingRun, run_shipping_warehouse
from millrace.plans.shipping.printout import read_report_lines
from millrace.plans.shipping.queries import (
    shipments_freight_fill_approx,
    shipments_keep_first,
)
from millrace.plans.shipping.star import shipping_warehouse
from millrace.sources.tables import read_table
from millrace.sources.warehouse import Warehouse
from tests.support import collect_sorted

SHIPMENTS = """linha,lote,id_transacao,id_cliente,data_envio,valor_frete_usd,status_entrega
2,1,tx-a,20,2026-01-09,900,Perdido
1,1,TX-Á,10,05/01/2026,10,Entregue
3,1,tx-b,20,2026-1-5,,EM TRÂNSITO
4,1,tx-c,99,2026-02-01,30,Entregue
5,1,tx-d,10,31/02/2026,50,Entregue
6,1,,10,2026-02-01,20,entregue
"""
CUSTOMERS = [
    {
        "cliente_id": 20,
        "nome_completo": "Zélia",
        "documento_cpf_cnpj": "000.111.222-33",
        "regiao_estado": "RJ",
    },
    {
        "cliente_id": 10,
        "nome_completo": "Ivo",
        "regiao_estado": "SP",
        "categoria_conta": "Ouro",
    },
]
EXPECTED = {
    "dim_cliente": [
        (1, 10, "ivo", None, "sp", "ouro"),
        (2, 20, "zelia", "00011122233", "rj", "nao informado"),
    ],
    "dim_status": [(1, "em transito"), (2, "entregue")],
    "fato_envios": [
        (1, "tx-a", 1, 20260105, 2, 10.0, 20.0),
        (2, "tx-b", 2, 20260105, 1, 25.0, 50.0),
        (3, None, 1, 20260201, 2, 20.0, 40.0),
    ],
    "freight_by_state": [("rj", 50.0, 2), ("sp", 60.0, 1)],
    "status_share_by_month": [
        ("2026-01", "em transito", 1, 50.0, 1),
        ("2026-01", "entregue", 1, 50.0, 2),
        ("2026-02", "entregue", 1, 100.0, 3),
    ],
}


@pytest.fixture
def paths(tmp_path):
    (tmp_path / "envios.csv").write_text(SHIPMENTS, encoding="utf-8")
    (tmp_path / "crm.json").write_text(json.dumps(CUSTOMERS, indent=2))
    return [str(tmp_path / name) for name in ("envios.csv", "crm.json", "warehouse")]


def run_cli(paths):
    shipments_path, customers_path, warehouse_path = paths
    source_args = [
        "--shipments-csv",
        shipments_path,
        "--customers-json",
        customers_path,
    ]
    return main(["shipping-warehouse", *source_args, "--warehouse", warehouse_path])


def test_rerun_after_failure_builds_expected_star_schema(spark, paths, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Warehouse, "register", lambda *_: 1 / 0)
        run_shipping_warehouse(spark, *paths)

    assert run_shipping_warehouse(spark, *paths, exchange_rate=2.0) == ShippingRun(
        6, 2, 5
    )
    assert {
        table: collect_sorted(spark.table(f"shipping.{table}")) for table in EXPECTED
    } == EXPECTED
    dates_df = shipping_warehouse(spark, paths[2]).read("dim_tempo")
    assert collect_sorted(dates_df, "sk_tempo") == [(20260105,), (20260201,), (None,)]


def test_partition_config_stays_set_after_first_reader_finishes(
    spark, paths, monkeypatch
):
    def get_min_partitions():
        return spark.conf.get("spark.sql.files.minPartitionNum", None)

    def fail_after_first_reader(_, first_reader, *other_readers):
        first_reader()
        assert get_min_partitions() is not None
        raise ZeroDivisionError

    monkeypatch.setattr(
        "millrace.plans.shipping.job.run_together", fail_after_first_reader
    )
    with pytest.raises(ZeroDivisionError):
        run_shipping_warehouse(spark, *paths)
    assert get_min_partitions() is None


def test_duplicate_customer_fails_job_before_any_write(spark, paths, tmp_path, caplog):
    (tmp_path / "crm.json").write_text(json.dumps(CUSTOMERS * 2))
    assert run_cli(paths) == 1
    assert "stage 'transform' failed: clientes_crm.cliente_id" in caplog.text
    assert not (tmp_path / "warehouse").exists()


def test_read_failure_logs_stage_name(spark, paths, tmp_path, caplog):
    assert run_cli([str(tmp_path / "absent.csv"), *paths[1:]]) == 1
    assert "stage 'read' failed" in caplog.text and "absent.csv" in caplog.text


def test_load_failure_logs_stage_name(spark, paths, tmp_path, caplog):
    (tmp_path / "warehouse").write_text("a file is in the way")
    assert run_cli(paths) == 1
    assert "stage 'load' failed" in caplog.text


def test_out_of_order_and_replayed_batches_keep_first_records(spark, odd_dir, tmp_path):
    raw_df = read_table(spark, odd_dir, "envios_brutos")
    for batch_id in (4, 2, 4, 1, 3, 2):
        merge_delivery(
            shipment_table(spark, str(tmp_path)),
            batch_id,
            raw_df.filter(f"lote = {batch_id}"),
        )
    merged_df = shipment_table(spark, str(tmp_path)).read()
    expected_df = shipments_keep_first(spark, odd_dir)
    assert collect_sorted(merged_df, *expected_df.columns) == collect_sorted(
        expected_df
    )
    assert tuple(
        merged_df.selectExpr("sum(times_seen)", "every(first_lote <= lote)").first()
    ) == (raw_df.count(), True)


def test_merge_delivery_cli_is_idempotent(spark, paths, tmp_path):
    arguments = [
        "merge-delivery",
        "--source",
        paths[0],
        "--table",
        str(tmp_path / "table"),
        "--delivery",
        "1",
    ]
    assert main(arguments) == main(arguments) == 0
    merged_df = shipment_table(spark, str(tmp_path / "table")).read()
    assert collect_sorted(merged_df, "linha", "times_seen") == [
        (1, 2),
        (3, 1),
        (4, 1),
        (5, 1),
        (6, 1),
    ]


def test_approximate_median_imputation_is_within_rank_error(spark, data_dir):
    rows = shipments_freight_fill_approx(spark, data_dir).collect()
    observed = sorted(row.observed_usd for row in rows if not row.imputed)
    (fill_value,) = {row.valor_frete_usd for row in rows if row.imputed}
    assert (
        observed[math.floor(0.499 * len(observed)) - 1]
        <= fill_value
        <= observed[math.ceil(0.501 * len(observed))]
    )
    assert all(
        row.observed_usd == (None if row.imputed else row.valor_frete_usd)
        for row in rows
    )


def test_prints_and_saves_both_reports_in_order_without_truncation(
    spark, paths, tmp_path, capsys, caplog
):
    command = [
        "shipping-reports",
        "--warehouse",
        paths[2],
        "--output",
        str(tmp_path / "reports"),
    ]
    assert main(command) == 1 and "fato_envios" in caplog.text

    statuses = [f"nota {number:02}" for number in range(30)] + ["z\t\r\n" + "z" * 300]
    lines = (
        f'{number},1,n{number},10,2026-03-01,1,"{status}"\n'
        for number, status in enumerate(statuses, 7)
    )
    Path(paths[0]).write_bytes((SHIPMENTS + "".join(lines)).encode())
    run_shipping_warehouse(spark, *paths, exchange_rate=2.0)
    mtimes_before = {
        file: file.stat().st_mtime_ns for file in Path(paths[2]).rglob("*")
    }
    assert main(command) == main(command) == 0
    assert {
        file: file.stat().st_mtime_ns for file in Path(paths[2]).rglob("*")
    } == mtimes_before

    saved_rows = sorted(read_report_lines(spark, str(tmp_path / "reports")).collect())
    text = "".join(f"{row.line}\n" for row in saved_rows)
    assert capsys.readouterr().out == 2 * text
    assert (
        "".join(
            file.read_text() for file in sorted(tmp_path.glob("reports/text/part-*"))
        )
        == text
    )
    assert [row.line_number for row in saved_rows] == list(range(1, 41))
    assert [
        (row.report, row.kind, " ".join(row.line.split())) for row in saved_rows[:7]
    ] == [
        (1, "title", "Consulta 1 - Total de fretes em BRL por estado"),
        (1, "header", "estado total_frete_brl"),
        (1, "row", "sp 122.00"),
        (1, "row", "rj 2.00"),
        (2, "title", "Consulta 2 - Percentual de status por mes"),
        (2, "header", "mes status_entrega quantidade_envios percentual"),
        (2, "row", "2026-01 em transito 1 50.00"),
    ]
    assert saved_rows[-1].line.split() == [
        "2026-03",
        r"z\t\r\n" + "z" * 300,
        "1",
        "3.23",
    ]
    assert saved_rows[-1][3:9] == (None, None, "2026-03", statuses[-1], 1, 3.23)
