import numpy as np
import pyarrow.parquet as pq
import pytest

from millrace.errors import ModelError
from millrace.plans.plant.job import (
    run_plant_alarms,
    run_plant_failure,
    run_plant_scaling,
    run_plant_split,
)
from millrace.plans.plant.queries import plant_failure_job
from millrace.sources.schemas import PLANT_SENSORS
from tests.odd_tables import write_table
from tests.support import collect_sorted


def brute_force_threshold_costs(test_pdf, false_alarm_cost=1000, miss_cost=50_000):
    alarms = test_pdf.probability.to_numpy() >= np.arange(101)[:, None] * 0.01
    is_failure = (test_pdf.falha == 1).to_numpy()
    return false_alarm_cost * (alarms & ~is_failure).sum(axis=1) + miss_cost * (
        ~alarms & is_failure
    ).sum(axis=1)


def test_job_uses_configured_error_costs_and_saves_usable_model(
    spark, odd_dir, tmp_path
):
    samples_path = f"{odd_dir}/amostras_planta.parquet"
    report = run_plant_failure(
        spark, samples_path, str(tmp_path), seed=5, false_alarm_cost=3, miss_cost=10
    ).first()
    curve = pq.read_table(tmp_path / "cost_curve").to_pandas()
    assert len(curve) == 101 and (curve.cost == 3 * curve.fp + 10 * curve.fn).all()
    assert report.best_cost == curve.cost.min()
    scorecard = (
        pq.read_table(tmp_path / "scorecard").to_pandas().set_index("label").figure
    )
    assert (scorecard["AUC-ROC"], scorecard["Economia Gerada"]) == (
        f"{report.roc_auc:.4f}",
        f"R$ {report.saving:,.2f}",
    )
    alarms = run_plant_alarms(
        spark, samples_path, str(tmp_path / "models"), str(tmp_path)
    )
    assert collect_sorted(alarms.select("threshold").distinct()) == [
        (report.best_threshold,)
    ]


def test_empty_training_data_or_missing_model_raises_model_error(
    spark, empty_dir, tmp_path
):
    samples_path = f"{empty_dir}/amostras_planta.parquet"
    with pytest.raises(ModelError, match="no rows of class"):
        run_plant_failure(spark, samples_path, str(tmp_path))
    with pytest.raises(ModelError, match="plant_failure"):
        run_plant_alarms(spark, samples_path, str(tmp_path / "models"), str(tmp_path))


def test_saved_scaler_reproduces_split_scaling(spark, odd_dir, tmp_path):
    samples_path = f"{odd_dir}/amostras_planta.parquet"
    split = run_plant_split(spark, samples_path, str(tmp_path))
    train = split.where("side = 'train'").toPandas()[list(PLANT_SENSORS)]
    assert np.allclose(train.mean(), 0, atol=1e-6) and set(
        train.std(ddof=0).round(6)
    ) <= {0, 1}
    rescaled = run_plant_scaling(
        spark, samples_path, str(tmp_path / "scaler"), str(tmp_path / "rescaled")
    )
    columns = ("amostra_id", *PLANT_SENSORS)
    assert collect_sorted(
        rescaled.where("falha IN (0, 1)"), *columns
    ) == collect_sorted(split, *columns)
