import json

import pyarrow.parquet as pq
import pytest

from millrace.errors import SourceError
from millrace.plans.records.experiment import ExperimentConfig, conduct_experiment
from millrace.plans.records.validation import drop_incomplete, run_record_validation
from tests.odd_tables import make_edge_case_rows, write_table
from tests.support import make_df, collect_sorted

# Synthetic registration records.
RECORDS = [
    (1, "41", "2800", 1),
    (2, "n/d", None, 0),
    (3, "33", "-7", 0),
    (None, "019", "650", 1),
    (5, None, "", 0),
]


def test_null_filter_respects_required_columns_and_enabled_flag(spark, caplog):
    df = make_df(spark, [(1, None), (None, 2), (3, 3)], a="int", b="int")
    result = drop_incomplete(df, required=["a"])
    assert (
        result.received,
        result.removed,
        result.kept,
        collect_sorted(result.rows),
    ) == (3, 1, 2, [(1, None), (3, 3)])
    assert "cleaning is off" not in caplog.text
    disabled_result = drop_incomplete(df, required=["a", "b"], enabled=False)
    assert (disabled_result.removed, collect_sorted(disabled_result.rows)) == (
        0,
        collect_sorted(df),
    )
    assert "cleaning is off" in caplog.text


def test_validation_overwrites_accepted_and_rejected_outputs(spark, odd_dir, tmp_path):
    run_record_validation(spark, f"{odd_dir}/cadastros.parquet", str(tmp_path))
    result = run_record_validation(
        spark, write_table(tmp_path, "cadastros", RECORDS), str(tmp_path)
    )
    assert (result.received, result.accepted, result.rejected) == (5, 2, 3)
    assert collect_sorted(result.accepted_rows, "idade_int", "renda_int") == [
        (19, 650),
        (41, 2800),
    ]
    assert collect_sorted(result.rejected_rows, "registro_id", "reason") == [
        (2, "idade_not_integer"),
        (3, "renda_not_positive"),
        (5, "idade_null"),
    ]


def test_experiment_is_deterministic_across_row_order_and_file_layout(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("millrace.plans.records.experiment._COPIES_PER_TASK", 30)
    rows = make_edge_case_rows("cadastros") + [RECORDS[0]] * 200
    write_table(tmp_path / "one", "cadastros", rows)
    for part in range(3):
        write_table(
            tmp_path / "three", "cadastros", rows[::-1][part::3], file=f"part{part}"
        )
    dfs = (spark.read.parquet(str(tmp_path / name)) for name in ("one", "three"))
    original, reordered = (
        conduct_experiment(df, ExperimentConfig(False, 70)).first() for df in dfs
    )
    assert original == reordered and original.train_rows + original.test_rows == sum(
        row[3] in (0, 1) for row in rows
    )


@pytest.mark.parametrize(
    "text",
    [
        "{",
        "[]",
        "{}",
        '{"limpar_dados_nulos": true, "tamanho_treino_porcentagem": 140}',
    ],
)
def test_invalid_config_error_includes_file_name(spark, tmp_path, text):
    (tmp_path / "config.json").write_text(text)
    with pytest.raises(SourceError, match=r"config\.json"):
        ExperimentConfig.read(spark, str(tmp_path / "config.json"))
