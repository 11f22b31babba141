"""Tests for the pooled statistics used to measure sensor drift."""

import random
import statistics

import numpy as np
import pandas as pd
import pytest

from millrace.functions.pooling import partial_stats_aggs, pooled_stats_aggs
from tests.odd_tables import write_table
from tests.support import make_df

TABLE_NAME = "leituras_compressor"


@pytest.mark.parametrize(("level", "noise"), [(0, 1), (1e9, 0.01), (4e9 + 0.1, 0)])
def test_pooled_stats_are_numerically_stable_for_large_low_variance_values(
    spark, level, noise
):
    rng = random.Random(2)
    values = [rng.gauss(level, noise) for _ in range(300)]
    rows = [
        *((int(index**0.5), value) for index, value in enumerate(values)),
        (99, None),
    ]
    partial_stats = (
        make_df(spark, rows, part="int", value="double")
        .groupBy("part")
        .agg(*partial_stats_aggs("value"))
    )
    count, mean, sum_squared_deviations = partial_stats.agg(
        *pooled_stats_aggs()
    ).first()
    assert (count, mean) == (300, pytest.approx(statistics.fmean(values), rel=1e-14))
    assert (sum_squared_deviations / count) ** 0.5 == pytest.approx(
        statistics.pstdev(values), abs=1e-6
    )
