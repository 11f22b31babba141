"""Class counts, proportions and balanced class weights for a binary label."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from millrace.errors import ModelError

CLASSES = (0, 1)


def filter_labelled(df: DataFrame, label: str) -> DataFrame:
    """Keep the rows labelled 0 or 1. Null and any other value mean that the outcome is unknown."""
    return df.filter(f"`{label}` IN {CLASSES}")


def count_by_class(df: DataFrame, label: str) -> dict[int, int]:
    """Return the row count of each class present."""
    counts = df.selectExpr(
        *(f"count_if(`{label}` = {value})" for value in CLASSES)
    ).first()
    return {value: count for value, count in zip(CLASSES, counts) if count}


def has_both_classes(class_counts: Mapping[int, int]) -> bool:
    return all(class_counts.get(value) for value in CLASSES)


def require_both_classes(class_counts: Mapping[int, int], dataset_name: str) -> None:
    """Raise `ModelError` if either class has no rows."""
    for value in CLASSES:
        if not class_counts.get(value):
            raise ModelError(
                f"cannot fit a model: {dataset_name} has no rows of class {value}"
            )


def balanced_weights(class_counts: Mapping[int, int]) -> dict[int, float]:
    """Return class weights that give every class the same total weight and average 1 over all rows."""
    return {
        value: sum(class_counts.values()) / (len(class_counts) * count)
        for value, count in class_counts.items()
    }


def balanced_weight(label: str, class_counts: Mapping[int, int]) -> Column:
    """Return `balanced_weights` as a column expression for labelled rows."""
    weights = balanced_weights(class_counts)
    return when(col(label) == 1, weights.get(1, 0.0)).otherwise(weights.get(0, 0.0))


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Return the count and share of each class present, and the majority-class baseline accuracy (0 wins ties)."""
    return (
        df.selectExpr(
            f"count_if(`{label}` = 0) AS zeros", f"count_if(`{label}` = 1) AS ones"
        )
        .selectExpr("*", f"stack(2, 0, zeros, 1, ones) AS (`{label}`, row_count)")
        .filter("row_count > 0")
        .selectExpr(
            label,
            "row_count",
            "row_count / (zeros + ones) AS share",
            f"`{label}` = int(ones > zeros) AS is_majority",
            "greatest(zeros, ones) / (zeros + ones) AS baseline_accuracy",
        )
    )
