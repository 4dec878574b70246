"""Tests that evaluate the models on held-out data."""

import numpy as np
import pytest
from pyspark.sql.functions import col, length, when

from shelflake.operators import models
from shelflake.plans import estimates
from shelflake.plans.shared_sql import PRICED, TIMESTAMPED
from shelflake.plans.workspace import raw_books
from tests.compare import assert_matches_sql, assert_same_rows

VALID_TITLE_FILTER = "title NOT IN ('', 'Unknown')"


def split(predictions_df, label_col: str):
    labelled_pdf = predictions_df.dropna(subset=label_col).toArrow().to_pandas()
    return labelled_pdf[~labelled_pdf.held_out], labelled_pdf[labelled_pdf.held_out]


def test_price_model_outperforms_median_baseline(spark, medium_dir):
    training, held_out = split(estimates.price_model(spark, medium_dir), "actual_price")

    def mean_absolute_log_error(predicted) -> float:
        return np.abs(np.log(held_out.actual_price / predicted)).mean()

    assert mean_absolute_log_error(
        held_out.predicted_price
    ) <= 0.6 * mean_absolute_log_error(training.actual_price.median())


def test_rating_imputation_outperforms_mean_baseline(spark, medium_dir):
    training, held_out = split(
        estimates.rating_imputation(spark, medium_dir), "known_rating"
    )

    def rmse(predicted) -> float:
        return np.sqrt(((held_out.known_rating - predicted) ** 2).mean())

    assert rmse(held_out.predicted_rating) <= 0.9 * rmse(training.known_rating.mean())


def test_stockout_prediction_meets_auc_threshold(spark, medium_dir):
    _, held_out = split(estimates.stockout_prediction(spark, medium_dir), "went_out")
    positive_scores, negative_scores = (
        held_out.probability[held_out.went_out == label] for label in (True, False)
    )
    auc = (
        np.sign(
            np.subtract.outer(positive_scores.values, negative_scores.values)
        ).mean()
        + 1
    ) / 2
    assert auc >= 0.7


@pytest.mark.parametrize(
    ("query", "is_valid", "labels"),
    [
        (
            estimates.price_model,
            "predicted_price > 0 AND predicted_price < 1e300",
            f"""SELECT shop_id, title, length(title) % 5 = 0 AS held_out,
                       median(price_gbp) FILTER (pence > 0) AS actual_price
                FROM {PRICED} WHERE {VALID_TITLE_FILTER} GROUP BY ALL""",
        ),
        (
            estimates.rating_imputation,
            "predicted_rating BETWEEN 1 AND 5",
            f"""SELECT title, length(title) % 5 = 0 AS held_out,
                       avg(rating) FILTER (rating BETWEEN 1 AND 5) AS known_rating
                FROM raw_books WHERE {VALID_TITLE_FILTER} GROUP BY ALL""",
        ),
        (
            estimates.stockout_prediction,
            "probability BETWEEN 0 AND 1",
            f"""SELECT detail_url, length(detail_url) % 5 = 0 AS held_out,
                       bool_or(NOT in_stock) FILTER (seen_at >= '2025-01-12') AS went_out
                FROM {TIMESTAMPED} WHERE seen_at < '2025-01-26' GROUP BY ALL
                HAVING went_out IS NOT NULL AND min(seen_at) < '2025-01-12'""",
        ),
    ],
    ids=["price", "rating", "stockout"],
)
def test_edge_case_rows_get_correct_labels_and_valid_predictions(
    spark, mixed_dir, query, is_valid, labels
):
    result_df = query(spark, mixed_dir)
    assert_matches_sql(
        result_df.where(is_valid).drop(result_df.columns[-1]), labels, mixed_dir
    )


@pytest.mark.parametrize(
    ("model", "column", "other_value", "label"),
    [
        (models.price_model, "price_raw", "£999", "actual_price"),
        (models.rating_imputation, "rating", 1, "known_rating"),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, small_dir, model, column, other_value, label
):
    raw_df = raw_books(spark, small_dir)
    altered_col = when(length("title") % 5 == 0, other_value).otherwise(col(column))
    assert_same_rows(
        model(raw_df.withColumn(column, altered_col)).drop(label),
        model(raw_df).drop(label),
    )
