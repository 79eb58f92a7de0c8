"""Price prediction from a listing's title and condition."""

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    concat,
    exp,
    greatest,
    least,
    lit,
    nullif,
    struct,
)

from offerloom.learning.features import (
    condition,
    is_training_row,
    log_price,
    title_id,
    title_tokens,
    filter_titled_listings,
    with_fold,
    with_title_features,
)
from offerloom.operators.keyed import lookup
from offerloom.sources.scratch import materialize

# Number of feature hashing buckets.
N_HASHED_WEIGHTS = 2**18

_RIDGE_PENALTY = 0.002
_ITERATIONS = 20
# Prior variance of log price, which smooths features that have few listings.
_PRIOR_VARIANCE = 0.15
# Exponent on the inverse-variance weights. Higher values favour features with consistent prices.
_SHARPNESS = 3
# Clipping bound that keeps the exponential of a prediction finite and positive.
_MAX_LOG_PRICE = 700.0


def predict_prices(listings: DataFrame, n_weights: int = N_HASHED_WEIGHTS) -> DataFrame:
    """Fit on the training fold and return a ``predicted_price`` for every titled listing.

    A ridge regression of log price on all terms captures effects shared across products, such as
    condition, type and lots. Its residuals are then estimated from product-specific title features.
    """
    terms = array_append(title_tokens(), concat(lit("condition "), condition()))
    dataset = materialize(
        with_fold(filter_titled_listings(listings), log_price().isNotNull()).select(
            "url",
            "price",
            "fold",
            "title",
            terms.alias("terms"),
            log_price().alias("label"),
        )
    )
    if dataset.filter(is_training_row()).isEmpty():
        return dataset.select("url", "price", "fold", lit(1.0).alias("predicted_price"))

    hashing_tf = HashingTF(
        numFeatures=n_weights, binary=True, inputCol="terms", outputCol="features"
    )
    featurized = hashing_tf.transform(dataset)
    ridge = LinearRegression(
        solver="l-bfgs",
        regParam=_RIDGE_PENALTY,
        standardization=False,
        maxIter=_ITERATIONS,
    )
    model = ridge.fit(featurized.filter(is_training_row()))
    residuals = model.transform(featurized).withColumn(
        "value", col("label") - col("prediction")
    )
    predictions = with_title_estimate(residuals, residuals.filter(is_training_row()))
    estimate = col("prediction") + coalesce("estimate", lit(0.0))
    clipped = greatest(least(estimate, lit(_MAX_LOG_PRICE)), lit(-_MAX_LOG_PRICE))
    return predictions.select(
        "url", "price", "fold", exp(clipped).alias("predicted_price")
    )


def with_title_estimate(
    df: DataFrame, train_df: DataFrame, other_titles_only: bool = False
) -> DataFrame:
    """Add ``estimate``: the expected log-scale ``value``, from training rows with similar titles.

    Each title feature contributes its training mean, weighted by a power of its inverse predictive
    variance. The estimate is null if no training row shares a feature. With ``other_titles_only``,
    training rows with an identical title are excluded.
    """
    value = col("value")
    moments = {
        "count": F.count("*"),
        "sum": F.sum(value),
        "squares": F.sum(value * value),
    }
    title_stats = train_df.groupBy("title").agg(
        *(expr.alias(name) for name, expr in moments.items())
    )
    totals = struct(*(F.sum(name).alias(name) for name in moments)).alias("total")
    feature_stats = materialize(
        with_title_features(title_stats).groupBy("feature").agg(totals)
    )

    titles = df.select("title").distinct()
    feature_moments = {name: col("total")[name] for name in moments}
    if other_titles_only:
        titles = titles.join(title_stats, "title", "left").fillna(0)
        feature_moments = {
            name: total - col(name) for name, total in feature_moments.items()
        }
    count = nullif(feature_moments["count"], lit(0))
    mean = feature_moments["sum"] / count
    variance = (
        feature_moments["squares"] - count * mean * mean + _PRIOR_VARIANCE
    ) / count
    weight = F.pow(variance * (1 + 1 / count), -_SHARPNESS)
    estimates = (
        lookup(with_title_features(titles), feature_stats, ["feature"], "left")
        .groupBy("title_id")
        .agg((F.sum(mean * weight) / F.sum(weight)).alias("estimate"))
    )
    return lookup(
        df.withColumn("title_id", title_id()), estimates, ["title_id"], "left"
    )
