"""Predict whether scraping a listing's page will yield a valid UPC."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    floor,
    get,
    lit,
    log,
    log10,
    pmod,
    when,
)

from offerloom import sentinels
from offerloom.functions.codes import is_pending, is_valid_code
from offerloom.functions.sellers import feedback_score, username_or_null
from offerloom.learning.features import (
    UNLABELLED,
    condition,
    is_training_row,
    log_price,
    with_fold,
)
from offerloom.operators.keyed import lookup
from offerloom.sources.scratch import materialize

PENDING = "pending"

# Number of folds the training set is split into for out-of-fold target encoding.
_N_FOLDS = 5
# Smoothing weight of the overall success rate, in pseudo-listings per seller, store, price band, etc.
_PRIOR_LISTINGS = 2.0


def predict_scrape_success(listings: DataFrame) -> DataFrame:
    """Predict the ``probability`` of a valid UPC for pending and held-out scraped listings.

    Whether a UPC is provided depends mostly on the seller, so each categorical feature is
    target-encoded by its success rate and a logistic regression is fitted on the encoded values.
    """
    is_scraped = col("url_check").eqNullSafe(sentinels.SCRAPED)
    categorical_features = {
        "account": username_or_null(),
        "store": col("seller"),
        "condition": condition(),
        "price_band": floor(log_price()),
        "feedback_band": floor(log10(feedback_score())),
    }
    features_df = materialize(
        with_fold(listings.filter(is_scraped | is_pending()), is_scraped)
        .replace(UNLABELLED, PENDING, subset=["fold"])
        .select(
            "url",
            "fold",
            when(is_scraped, is_valid_code("upc")).alias("has_code"),
            when(is_training_row(), pmod(F.hash("url"), _N_FOLDS)).alias("part"),
            *(
                value.cast("string").alias(name)
                for name, value in categorical_features.items()
            ),
        )
    )
    label = col("has_code").cast("double")
    overall_rate = features_df.filter(is_training_row()).agg(avg(label)).first()[0]
    if overall_rate in (None, 0.0, 1.0):
        predictions_df = features_df.withColumn(
            "probability", lit(0.5 if overall_rate is None else overall_rate)
        )
    else:
        encoded_df = materialize(
            _with_log_odds(features_df, list(categorical_features), overall_rate)
        ).withColumns({"label": label, "features": array_to_vector(col("log_odds"))})
        model = LogisticRegression(regParam=0.001, maxIter=15).fit(
            encoded_df.filter(is_training_row())
        )
        success_probability = vector_to_array(col("probability"))[1]
        predictions_df = model.transform(encoded_df).withColumn(
            "probability", success_probability
        )
    return predictions_df.filter(~is_training_row()).select(
        "url", "fold", "has_code", "probability"
    )


def _with_log_odds(
    df: DataFrame, feature_cols: list[str], overall_rate: float
) -> DataFrame:
    """Replace the feature columns with an array of smoothed, out-of-fold ``log_odds`` of success."""

    def count_per_fold(outcome: Column) -> Column:
        return array(
            *(count_if(outcome & (col("part") == fold)) for fold in range(_N_FOLDS))
        )

    def sum_out_of_fold(counts_col: str) -> Column:
        total = sum(col(counts_col)[fold] for fold in range(_N_FOLDS))
        return coalesce(total - coalesce(get(counts_col, "part"), lit(0)), lit(0))

    has_code = col("has_code")
    label_counts_df = materialize(
        df.filter(is_training_row())
        .unpivot(["part", "has_code"], feature_cols, "trait", "value")
        .groupBy("trait", "value")
        .agg(
            count_per_fold(has_code).alias("hits"),
            count_per_fold(~has_code).alias("misses"),
        )
    )
    hits = sum_out_of_fold("hits") + _PRIOR_LISTINGS * overall_rate
    misses = sum_out_of_fold("misses") + _PRIOR_LISTINGS * (1 - overall_rate)
    for feature_col in feature_cols:
        lookup_df = label_counts_df.filter(
            col("trait") == feature_col
        ).withColumnRenamed("value", feature_col)
        joined_df = lookup(df, lookup_df, [feature_col], "left").withColumn(
            feature_col, log(hits / misses)
        )
        df = joined_df.select(*df.columns)
    return df.select("url", "fold", "has_code", array(*feature_cols).alias("log_odds"))
