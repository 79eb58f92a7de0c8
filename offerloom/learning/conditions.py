"""Item condition classification from listing titles and prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    concat_ws,
    count,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    signum,
    struct,
    when,
)

from offerloom import sentinels
from offerloom.learning.features import (
    condition,
    is_training_row,
    log_price,
    title_tokens,
    filter_titled_listings,
    with_fold,
)
from offerloom.learning.prices import with_title_estimate
from offerloom.operators.keyed import first_per_key, lookup
from offerloom.sources.scratch import materialize, release

# Prices are bucketed by their log ratio to the price estimated from the title.
_BAND_WIDTH = 0.15
_MAX_BAND = 10
# Smoothing strength: the class priors add this many pseudo-listings to each term.
_PRIOR_LISTINGS = 3.0
# A term is weighted by how far its G statistic exceeds this multiple of its expected chance value.
_EVIDENCE_SHRINKAGE = 1.5
# Evidence is summed as fixed-point integers so that summation order cannot change a prediction.
_UNITS_PER_NAT = 1e6


def predict_conditions(listings: DataFrame) -> DataFrame:
    """Return a ``predicted_condition`` for every titled listing outside the training fold.

    Uses naive Bayes on title tokens ("sealed", "for parts") and the price's deviation from that of
    similar titles. The model is a table of term and condition weights applied with a join, so no
    term, condition or training listing has to be left out. Each title's price is estimated from
    other titles only, so a listing's own price never leaks into its baseline.
    """
    dataset = materialize(
        with_fold(
            filter_titled_listings(listings), condition() != sentinels.UNFOUND
        ).select("url", "condition_id", "fold", "title", log_price().alias("value"))
    )
    raw_band = F.round((col("value") - col("estimate")) / _BAND_WIDTH)
    band = signum(raw_band) * least(F.abs(raw_band), lit(_MAX_BAND))
    terms = array_append(
        title_tokens(), concat_ws(" ", lit("price band"), band.cast("int"))
    )
    priced_train_df = dataset.filter(is_training_row() & isnotnull("value"))
    featurized = materialize(
        with_title_estimate(dataset, priced_train_df, other_titles_only=True).select(
            "url", "condition_id", "fold", terms.alias("terms")
        )
    )
    release(dataset)
    train_df = featurized.filter(is_training_row()).withColumnRenamed(
        "condition_id", "label"
    )
    class_prior = count("*") / train_df.count()
    priors = materialize(train_df.groupBy("label").agg(class_prior.alias("prior")))

    inference_df = featurized.filter(~is_training_row())
    occurrences = inference_df.select("url", explode("terms").alias("term"))
    scores = (
        lookup(
            occurrences,
            materialize(_compute_term_weights(train_df, priors)),
            ["term"],
            "left",
        )
        .groupBy("url", "label", "prior")
        .agg((log("prior") + F.sum("evidence") / _UNITS_PER_NAT).alias("score"))
    )
    top_scores = first_per_key(scores, ["url"], [desc("score"), "label"])
    # Among classes with no term evidence, only the majority class can have the highest score.
    majority_class = priors.agg(F.max(struct("prior", "label"))).scalar()
    beats_baseline = col("score") > log(majority_class["prior"])
    prediction = when(beats_baseline, col("label")).otherwise(majority_class["label"])
    return inference_df.join(top_scores, "url", "left").select(
        "url", "condition_id", "fold", prediction.alias("predicted_condition")
    )


def _compute_term_weights(train_df: DataFrame, priors: DataFrame) -> DataFrame:
    """Compute each ``term``'s weight for each ``label`` it occurs with, relative to other labels.

    Most words are uninformative about condition, and their noise would outweigh a rare signal.
    James-Stein-style shrinkage therefore discounts each term by the part that chance explains.
    """
    n = col("count")
    n_term = col("n_term")
    prior = col("prior")
    occurrences = train_df.select("label", explode("terms").alias("term"))
    counts = lookup(
        occurrences.groupBy("term", "label").count(), priors, ["label"], "left"
    )
    term_totals = counts.groupBy("term").agg(
        F.sum(n).alias("n_term"), F.sum(n * log(n / prior)).alias("fit")
    )
    g_statistic = 2 * (col("fit") - n_term * log(n_term))
    g_threshold = _EVIDENCE_SHRINKAGE * max(priors.count() - 1, 1)
    shrinkage_factor = (1 - g_threshold / g_statistic).alias("trust")
    informative_terms = term_totals.filter(g_statistic > g_threshold).select(
        "term", shrinkage_factor
    )
    evidence = _UNITS_PER_NAT * col("trust") * log1p(n / (_PRIOR_LISTINGS * prior))
    return lookup(counts, informative_terms, ["term"]).select(
        "term", "label", "prior", evidence.cast("bigint").alias("evidence")
    )
