"""UPC prediction from listing titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct

from offerloom.functions.codes import is_valid_code
from offerloom.learning.features import (
    is_training_row,
    title_id,
    filter_titled_listings,
    with_fold,
    with_title_features,
)
from offerloom.operators.keyed import first_per_key, lookup
from offerloom.sources.scratch import materialize

# A feature votes only if this fraction of its listings share a UPC (denominator smoothed by 1).
MIN_CONFIDENCE = 0.1


def predict_upcs(listings: DataFrame) -> DataFrame:
    """Return a ``predicted_upc``, or null, for every titled listing outside the training fold.

    The model has one rule per title feature: its most frequent UPC in training and a confidence.
    The rules matching a title cast weighted votes, so cost scales with title length rather than
    with the number of similar products.
    """
    dataset = materialize(
        with_fold(filter_titled_listings(listings), is_valid_code("upc")).select(
            "url", "upc", "fold", "title"
        )
    )
    confidence = F.max("count") / (F.sum("count") + 1)
    rules = materialize(
        with_title_features(
            dataset.filter(is_training_row()).groupBy("title", "upc").count()
        )
        .groupBy("feature", "upc")
        .agg(F.sum("count").alias("count"))
        .groupBy("feature")
        .agg(
            F.min(struct(-col("count"), "upc"))["upc"].alias("predicted_upc"),
            confidence.alias("confidence"),
        )
        .filter(col("confidence") >= MIN_CONFIDENCE)
    )
    inference_df = dataset.filter(~is_training_row())
    votes = (
        lookup(
            with_title_features(inference_df.select("title").distinct()),
            rules,
            ["feature"],
            "left",
        ).groupBy("title_id", "predicted_upc")
        # Decimal sums are exact, so ties do not depend on aggregation order.
        .agg(F.sum(F.pow("confidence", 2).cast("decimal(7, 6)")).alias("votes"))
    )
    top_candidates = first_per_key(
        votes, ["title_id"], [desc("votes"), "predicted_upc"]
    )
    predictions = lookup(
        inference_df.withColumn("title_id", title_id()),
        top_candidates,
        ["title_id"],
        "left",
    )
    return predictions.select("url", "upc", "fold", "predicted_upc")
