"""Tests for the retail jobs, using synthetic source data."""

from datetime import date
from decimal import Decimal

import pytest

from millrace.cli import main
from millrace.errors import JobError, KeyViolation
from millrace.plans.governance.key_check import run_key_check
from millrace.plans.governance.stars import describe_star_schema
from millrace.plans.retail import export
from millrace.plans.retail.audits import compute_monthly_control_totals
from millrace.plans.retail.job import run_retail_star
from millrace.plans.retail.refresh import run_monthly_refresh
from millrace.plans.retail.star import (
    FACT_TABLE,
    STAR_SCHEMAS,
    read_fact_with_natural_keys,
    retail_warehouse,
)
from millrace.sources.csv_files import write_csv
from tests.odd_tables import write_table
from tests.support import collect_sorted

SOURCE_ROWS = {
    "oltp_clientes": [(50, "Ivo", "Lajeado", "RS"), (60, "Zélia", "Sobral", "CE")],
    "oltp_produtos": [(8, "Rede", "Casa", Decimal("80.00"))],
    "oltp_pedidos": [
        (1, 50, date(2026, 1, 9)),
        (2, 60, date(2026, 2, 3)),
        (3, 60, date(2026, 3, 31)),
    ],
    "oltp_itens_pedido": [
        (11, 1, 8, 1, Decimal(80)),
        (12, 2, 8, 2, Decimal(160)),
        (13, 3, 8, None, None),
    ],
}


def write_source_tables(folder, **overrides):
    for name, rows in (SOURCE_ROWS | overrides).items():
        write_table(folder, name, rows)
    return str(folder)


@pytest.fixture
def star(spark, tmp_path):
    run_retail_star(
        spark,
        write_source_tables(tmp_path / "shop"),
        str(tmp_path / "warehouse"),
        str(tmp_path / "export"),
    )
    return retail_warehouse(spark, str(tmp_path / "warehouse"))


def test_refresh_overwrites_only_requested_month_partitions(spark, star, tmp_path):
    def snapshot_january_files():
        return {
            (file, file.stat().st_mtime_ns)
            for file in tmp_path.glob(f"warehouse/retail/{FACT_TABLE}/*=202601/*")
        }

    files_before = snapshot_january_files()
    # January changes but is not refreshed; February's order is deleted; March gains an order from a new customer.
    updated_source = write_source_tables(
        tmp_path / "later",
        oltp_clientes=[(40, "Ada", "Ijuí", "RS"), *SOURCE_ROWS["oltp_clientes"]],
        oltp_pedidos=[
            (1, 60, date(2026, 1, 9)),
            (3, 60, date(2026, 3, 31)),
            (4, 40, date(2026, 3, 1)),
        ],
        oltp_itens_pedido=[
            *SOURCE_ROWS["oltp_itens_pedido"],
            (14, 4, 8, 5, Decimal(400)),
        ],
    )
    run_monthly_refresh(spark, updated_source, star.location, [202602, 202603])
    month_args = ["--months", "202602", "202603"]
    assert (
        main(
            [
                "retail-refresh",
                "--source",
                updated_source,
                "--warehouse",
                star.location,
                *month_args,
            ]
        )
        == 0
    )

    assert files_before and snapshot_january_files() == files_before
    assert collect_sorted(star.read("dim_cliente"), "sk_cliente", "nk_cliente") == [
        (1, 50),
        (2, 60),
        (3, 40),
    ]
    assert collect_sorted(star.read("dim_tempo"), "sk_tempo") == [
        (20260109,),
        (20260203,),
        (20260301,),
        (20260331,),
    ]
    keys = collect_sorted(
        read_fact_with_natural_keys(star), "sk_venda", "nk_item", "nk_cliente"
    )
    assert keys == [(1, 11, 50), (2, 13, 60), (3, 14, 40)]
    assert collect_sorted(spark.table(f"retail.{FACT_TABLE}")) == collect_sorted(
        star.read(FACT_TABLE)
    )


def test_rerun_overwrites_star_schema_and_export(spark, star, tmp_path):
    reduced_source = write_source_tables(
        tmp_path / "smaller", oltp_itens_pedido=SOURCE_ROWS["oltp_itens_pedido"][1:2]
    )
    exported = run_retail_star(
        spark, reduced_source, star.location, str(tmp_path / "export")
    )
    assert sorted(folder.name for folder in (tmp_path / "export").iterdir()) == sorted(
        STAR_SCHEMAS
    )
    assert collect_sorted(exported[FACT_TABLE]) == [
        (1, 2, 1, 20260203, 2, 2, Decimal(160))
    ]
    assert star.read(FACT_TABLE).count() == 1


def test_audits_detect_corrupt_fact_table_and_incomplete_export(
    spark, star, tmp_path, monkeypatch
):
    star.append(
        FACT_TABLE,
        star.read(FACT_TABLE).filter("nk_item = 11").replace(1, 77, "sk_cliente"),
    )
    assert collect_sorted(
        compute_monthly_control_totals(star.read(FACT_TABLE)), "mes", "shared_keys"
    ) == [(1, 2), (2, 0), (3, 0)]
    assert ("retail", FACT_TABLE, 4, 3, 1, 3, 1) in collect_sorted(
        describe_star_schema(spark, "retail", STAR_SCHEMAS)
    )

    monkeypatch.setattr(
        export, "write_csv", lambda df, path: write_csv(df.limit(1), path)
    )
    with pytest.raises(JobError, match="reads back with 1"):
        export.export_star(star, str(tmp_path / "export"))


@pytest.mark.parametrize("order_id", [1, None])
def test_primary_key_violation_fails_job_before_any_write(spark, tmp_path, order_id):
    source = write_source_tables(
        tmp_path / "shop",
        oltp_pedidos=[*SOURCE_ROWS["oltp_pedidos"], (order_id, 50, None)],
    )
    with pytest.raises(JobError, match=r"oltp_pedidos\.pedido_id"):
        run_retail_star(
            spark, source, str(tmp_path / "warehouse"), str(tmp_path / "export")
        )
    assert [folder.name for folder in tmp_path.iterdir()] == ["shop"]


def test_strict_key_check_writes_duplicate_keys_before_raising(
    spark, odd_dir, tmp_path
):
    with pytest.raises(KeyViolation, match=r"envios_brutos\.id_transacao"):
        run_key_check(spark, odd_dir, str(tmp_path), strict=True)
    duplicates_df = spark.read.parquet(str(tmp_path / "repeated_keys"))
    assert duplicates_df.filter("key_value = 'hot-1'").first().row_count > 200
