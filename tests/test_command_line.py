"""Tests for the CLI: job help, running queries by name, and running SQL on a persisted warehouse."""

import pyarrow.parquet as pq
import pytest

from millrace.cli import JOBS, main
from millrace.plans.sales.queries import sales_drift
from tests.odd_tables import make_edge_case_rows
from tests.support import assert_same_table


@pytest.mark.parametrize("job", JOBS)
def test_job_help_prints_usage(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([job, "--help"])
    assert (
        exc_info.value.code == 0 and f"usage: millrace {job}" in capsys.readouterr().out
    )


def test_query_runs_by_name_and_writes_output(spark, odd_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "--name",
                "sales_drift",
                "--data",
                odd_dir,
                "--output",
                str(tmp_path / "drift"),
            ]
        )
        == 0
    )
    assert_same_table(sales_drift(spark, odd_dir), pq.read_table(tmp_path / "drift"))


@pytest.mark.usefixtures("spark")
def test_unknown_query_fails_and_lists_available_queries(odd_dir, caplog):
    assert main(["query", "--name", "drift", "--data", odd_dir]) == 1
    assert "sales_drift" in caplog.text


def test_sql_queries_persisted_warehouse_without_catalog_entries(
    spark, odd_dir, tmp_path, capsys
):
    args = [
        "sql",
        "--warehouse",
        str(tmp_path),
        "--statement",
        "SELECT count(*) n FROM operational.oltp_pedidos",
    ]
    assert main(args) == 1
    assert main(["retail-load", "--source", odd_dir, "--warehouse", str(tmp_path)]) == 0
    spark.sql("DROP DATABASE operational CASCADE")
    assert main(args) == 0
    assert f"|{len(make_edge_case_rows('oltp_pedidos'))}|" in capsys.readouterr().out

    args[-1] = "SELECT pedido_id FROM operational.oltp_pedidos ORDER BY pedido_id DESC"
    ids = sorted((row[0] for row in make_edge_case_rows("oltp_pedidos")), reverse=True)
    assert main(args) == 0
    assert [
        int(line.strip("|")) for line in capsys.readouterr().out.splitlines()[1:]
    ] == ids and len(ids) > 20
    assert main([*args, "--output", str(tmp_path / "answer")]) == 0
    assert pq.read_table(tmp_path / "answer")["pedido_id"].to_pylist() == ids
