"""Models for price prediction, rating imputation and stock-out prediction.

Each model holds out about 20% of its rows from training and flags them as ``held_out``, so the
model can be evaluated directly from its output.
"""

from datetime import UTC, datetime, timedelta
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    avg,
    bool_or,
    col,
    concat,
    count,
    count_if,
    exp,
    greatest,
    least,
    length,
    lit,
    log1p,
    lower,
    when,
    zeroifnull,
)

from shelflake.functions import books, prices, titles
from shelflake.operators.curation import with_price
from shelflake.operators.listings import filter_timestamped_listings
from shelflake.operators.ranks import percentile, price_counts, cumulative_price_counts
from shelflake.operators.skew import join_summary
from shelflake.sources.scratch import materialize

STOCKOUT_CUTOFF = datetime(2025, 1, 12, tzinfo=UTC)

# Number of feature-hashing buckets for title tokens.
_NUM_HASH_FEATURES = 2**16
_MAX_SOLVER_ITERATIONS = 30


def price_model(raw: DataFrame) -> DataFrame:
    """Predict a price from each shop and title, returned alongside the median ``actual_price``."""
    keys = ("shop_id", "title")
    price = col("price_gbp")
    valid_titles_df = with_price(raw.filter(books.is_valid_title(col("title"))))
    priced_df = valid_titles_df.withColumn(
        "price_gbp", when(prices.is_finite(price), price)
    )
    examples_df = (
        cumulative_price_counts(price_counts(priced_df, *keys), *keys)
        .groupBy(*keys)
        .agg(percentile(price, 50).alias("actual_price"))
        .withColumns({"held_out": _is_holdout("title"), "label": F.log("actual_price")})
    )
    return _with_ridge_estimate(
        examples_df, default=log(books.MIN_MID_PRICE), category="shop_id"
    ).select(
        *keys, "held_out", "actual_price", exp("estimate").alias("predicted_price")
    )


def rating_imputation(raw: DataFrame) -> DataFrame:
    """Predict each title's rating from its tokens, alongside its mean ``known_rating``, if any."""
    rating = col("rating")
    examples_df = (
        raw.filter(books.is_valid_title(col("title")))
        .groupBy("title")
        .agg(avg(when(books.is_rated(rating), rating)).alias("known_rating"))
        .withColumns({"held_out": _is_holdout("title"), "label": col("known_rating")})
    )
    return _with_ridge_estimate(
        examples_df, default=float(books.MIN_MEDIUM_RATING)
    ).select(
        "title", "held_out", "known_rating", col("estimate").alias("predicted_rating")
    )


def stockout_prediction(
    raw: DataFrame, cutoff: datetime = STOCKOUT_CUTOFF, horizon_days: int = 14
) -> DataFrame:
    """Predict each listing's stock-out ``probability`` in the ``horizon_days`` from ``cutoff``.

    Fits a logistic regression on stock history before the cutoff, for listings observed both
    before the cutoff and within the horizon. ``went_out`` is the observed outcome.
    """
    seen_at = col("seen_at")
    horizon = timedelta(days=horizon_days)
    is_stockout = ~books.in_stock(col("availability"))
    before_cutoff = seen_at < cutoff
    last_seen_at = F.max(when(before_cutoff, seen_at))
    last_stockout_at = F.max(when(before_cutoff & is_stockout, seen_at))
    features = {
        "share_out": avg(when(before_cutoff, is_stockout.cast("int"))),
        "ever_out": last_stockout_at.isNotNull(),
        "out_when_last_seen": last_stockout_at.eqNullSafe(last_seen_at),
        "log_sightings": log1p(count_if(before_cutoff)),
        "log_recent_sightings": log1p(
            count_if(before_cutoff & (seen_at >= cutoff - horizon))
        ),
    }
    examples_df = materialize(
        filter_timestamped_listings(raw)
        .filter(seen_at < cutoff + horizon)
        .groupBy("detail_url")
        .agg(
            bool_or(when(~before_cutoff, is_stockout)).alias("went_out"),
            *(feature.cast("double").alias(name) for name, feature in features.items()),
        )
        .dropna(subset=["went_out", "share_out"])
        .withColumn("held_out", _is_holdout("detail_url")),
        "examples",
    )
    train_df = examples_df.filter(~col("held_out"))
    probability = _fit_logistic_regression(train_df, col("went_out"), list(features))
    return examples_df.select(
        "detail_url", "held_out", "went_out", probability.alias("probability")
    )


def _is_holdout(key_col: str) -> Column:
    """Flag holdout rows. The split depends only on the key's length, so it is deterministic."""
    return length(key_col) % 5 == 0


def _is_training() -> Column:
    return ~col("held_out") & col("label").isNotNull()


def _with_ridge_estimate(
    examples_df: DataFrame, default: float, category: str | None = None
) -> DataFrame:
    """Add an ``estimate`` of ``label`` using ridge regression on hashed ``title`` tokens.

    If given, ``category`` is added as an extra term, and each of its values also gets a mean
    residual offset that is unaffected by hash collisions. The model is trained only on labelled
    rows outside the holdout set. If there are none, the estimate is ``default``.
    """
    terms = array_distinct(titles.tokenize_title(lower("title")))
    if category:
        terms = array_append(terms, concat(lit(f"{category} "), category))
    examples_df = materialize(examples_df.withColumn("terms", terms), "examples")
    train_df = examples_df.filter(_is_training())
    row_count, min_label, max_label = train_df.agg(
        count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return examples_df.withColumn(
            "estimate", lit(default if min_label is None else min_label)
        )

    encoder = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    encoded_df = encoder.transform(examples_df)
    ridge = LinearRegression(
        solver="l-bfgs",
        maxIter=_MAX_SOLVER_ITERATIONS,
        regParam=1 / row_count,
        standardization=False,
    )
    scored_df = (
        ridge.fit(encoded_df.filter(_is_training()))
        .transform(encoded_df)
        .drop("features")
    )
    estimate = col("prediction")
    if category:
        offset = avg(when(_is_training(), col("label") - estimate)).alias("offset")
        scored_df = join_summary(
            scored_df, scored_df.groupBy(category).agg(offset), [category], "left"
        )
        estimate += zeroifnull("offset")
    return scored_df.withColumn(
        "estimate", least(greatest(estimate, lit(min_label)), lit(max_label))
    )


def _fit_logistic_regression(
    train_df: DataFrame, label: Column, feature_cols: list[str]
) -> Column:
    """Fit a logistic regression and return the probability of ``label`` as a column expression."""
    row_count, positive_count = train_df.agg(count("*"), count_if(label)).first()
    if positive_count in (0, row_count):
        return lit((positive_count + 1) / (row_count + 2))

    features_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(train_df)
    labelled_df = features_df.withColumn("label", label.cast("double"))
    model = LogisticRegression(regParam=1 / row_count, tol=1e-4).fit(labelled_df)
    # Score with the weights alone: using the model would serialize its session to the executors.
    weights = dict(zip(feature_cols, model.coefficients.toArray().tolist()))
    log_odds = model.intercept + sum(
        col(name) * weight for name, weight in weights.items()
    )
    return 1 / (1 + exp(-log_odds))
