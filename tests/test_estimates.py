"""Tests for sketches and the high-cost model.

These have no exact SQL reference, so they are checked against exact counts and held-out years.
"""

import pandas as pd
from acoledger.analytics import high_cost


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_model_fits_single_class_or_empty_training_data(spark):
    features = (f"double(id) AS {name}" for name in high_cost.FEATURES)
    member_years = spark.range(3, numPartitions=1).selectExpr(
        "'A1' AS aco_id", "id AS person_id", "false AS is_high_cost", *features
    )
    for training_df, max_probability in (
        (member_years, 0.05),
        (member_years.limit(0), 0.51),
    ):
        predictions = high_cost.score(
            high_cost.fit(training_df), member_years
        ).collect()
        assert all(0 <= row.probability < max_probability for row in predictions)
