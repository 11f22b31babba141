"""Tests for train/test splits, feature scaling and class weights."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from millrace.operators.classes import balanced_weights
from millrace.plans.credit.applications import FEATURES, run_credit_split
from millrace.plans.credit.queries import credit_stratified_split
from millrace.plans.plant.queries import plant_class_weights, plant_split_and_scale
from millrace.sources.schemas import PLANT_SENSORS
from tests.support import by_name, collect_sorted


def collect_test_split_ids(df, split_col):
    return {
        row_id for (row_id,) in df.where(split_col == "test").select("id").collect()
    }


def test_credit_split_is_exact_and_independent_of_id_order(spark, data_dir):
    split = (
        credit_stratified_split(spark, data_dir).toPandas().sort_values("proposta_id")
    )
    for _, group in split.groupby("inadimplente"):
        is_test = (group.side == "test").to_numpy()
        assert is_test.sum() == math.ceil(len(group) / 5)
        assert (
            abs(is_test[: len(group) // 2].sum() - is_test.sum() / 2)
            <= 2.5 * math.sqrt(is_test.sum()) + 1
        )


def test_credit_split_writes_features_and_labels_separately(spark, odd_dir, tmp_path):
    run_credit_split(spark, f"{odd_dir}/propostas_credito.parquet", str(tmp_path))
    for split in ("train", "test"):
        features, labels = (
            pq.read_table(tmp_path / split / name) for name in ("features", "labels")
        )
        assert features.column_names == ["proposta_id", *FEATURES]
        assert sorted(features["proposta_id"].to_pylist()) == sorted(
            labels["proposta_id"].to_pylist()
        )


def test_both_splits_are_scaled_with_train_statistics(spark, data_dir):
    sensors = list(PLANT_SENSORS)
    scaled = (
        plant_split_and_scale(spark, data_dir)
        .toPandas()
        .set_index("amostra_id")
        .sort_index()
    )
    raw = (
        pq.read_table(f"{data_dir}/amostras_planta.parquet")
        .to_pandas()
        .set_index("amostra_id")
        .sort_index()
    )
    raw = raw[raw.falha.isin([0, 1]) & np.isfinite(raw[sensors]).all(axis=1)][sensors]
    assert scaled.index.equals(raw.index)
    assert all(
        (group.side == "test").sum() == math.ceil(len(group) / 5)
        for _, group in scaled.groupby("falha")
    )

    train = raw[scaled.side == "train"]
    divisor = train.std(ddof=0).where(train.nunique() > 1, 1.0)
    np.testing.assert_allclose(
        scaled[sensors], (raw - train.mean()) / divisor, atol=1e-7
    )


def test_class_weights_give_each_class_equal_total_weight(spark, data_dir):
    weights = plant_class_weights(spark, data_dir).toPandas()
    assert weights.groupby("falha").weight.sum().to_dict() == pytest.approx(
        {0: len(weights) / 2, 1: len(weights) / 2}
    )
    assert balanced_weights({1: 7}) == {1: 1.0}


@pytest.mark.parametrize(
    "query",
    [credit_stratified_split, plant_class_weights, plant_split_and_scale],
    ids=by_name,
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert collect_sorted(query(spark, empty_dir)) == []
