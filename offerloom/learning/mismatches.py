"""Detection of listings that have a product's UPC but do not offer a single unit of that product.

Detection is unsupervised and uses no keyword list. A listing for a different product lacks the
words common to the product's other titles. A lot or an accessory has those words, plus one that is
associated across the catalogue with prices far above or below a product's typical price.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    exp,
    explode,
    greatest,
    length,
    lit,
    log,
    percentile_approx,
    sign,
    struct,
    try_divide,
    when,
)

from offerloom.functions.codes import is_valid_code
from offerloom.learning.features import condition, log_price, title_tokens
from offerloom.operators.keyed import lookup
from offerloom.sources.scratch import materialize

OTHER_PRODUCT = "other_product"
LOT = "lot"
ACCESSORY = "accessory"
# Input columns for mismatch detection.
MISMATCH_INPUT_COLUMNS = ("row_id", "url", "upc", "title", "condition_id", "price")

# Minimum number of listings per product needed to form a majority against an outlier.
MIN_LISTINGS = 3
# A title whose word overlap with the product's other titles is below this is a different product.
MIN_AGREEMENT = 0.25
# A price is an outlier if it differs from the typical price by more than this factor.
PRICE_OUTLIER_FACTOR = 1.5
# Minimum outlier rate for a cue word among the listings that add it (denominator smoothed by 2).
CUE_SHARE = 0.8


def flag_mismatched_listings(listings: DataFrame) -> DataFrame:
    """Return listings with a valid UPC, adding ``is_mismatched`` and the mismatch ``reason``.

    Also adds the supporting evidence: the product's condition-adjusted ``usual_price``, the title's
    ``agreement`` with the product's other titles (0 to 1), and the ``cue`` word.
    """
    valid_listings = materialize(
        _with_usual_price(materialize(listings.filter(is_valid_code("upc"))))
    )
    occurrences = valid_listings.select(
        "row_id",
        "upc",
        (log_price() - log("usual_price")).alias("excess"),
        explode(title_tokens()).alias("word"),
    )
    word_stats = _compute_word_statistics(occurrences, valid_listings)
    # Apply a cue only if the listing's price deviates in the same direction or cannot be compared.
    is_price_consistent = coalesce(col("excess") * col("cue.side") > 0, lit(True))
    agreement = try_divide(F.sum("shared"), F.max("usual") - F.sum("rarity"))
    evidence = (
        lookup(occurrences, word_stats, ["upc", "word"], "left")
        .groupBy("row_id")
        .agg(
            agreement.alias("agreement"),
            F.max(when(is_price_consistent, col("cue"))).alias("cue"),
        )
    )
    reason = (
        when(col("agreement") < MIN_AGREEMENT, OTHER_PRODUCT)
        .when(col("cue.side") > 0, LOT)
        .when(col("cue.side") < 0, ACCESSORY)
    )
    return lookup(valid_listings, evidence, ["row_id"], "left").withColumns(
        {"cue": col("cue.word"), "reason": reason, "is_mismatched": reason.isNotNull()}
    )


def _with_usual_price(listings: DataFrame) -> DataFrame:
    """Add ``usual_price``: the product's median price, adjusted for the listing's condition."""

    def approx_median(value: Column) -> Column:
        return percentile_approx(value, 0.5, 1000)

    graded = listings.withColumn("grade", condition())
    grade_medians = materialize(
        graded.groupBy("grade").agg(approx_median(log_price()).alias("grade_level"))
    )
    graded = lookup(graded, grade_medians, ["grade"])
    residual = log_price() - col("grade_level")
    product_level = when(
        F.count(residual) >= MIN_LISTINGS, approx_median(residual)
    ).alias("product_level")
    usual_price = exp(col("product_level") + col("grade_level")).alias("usual_price")
    return lookup(graded, graded.groupBy("upc").agg(product_level), ["upc"]).select(
        *listings.columns, usual_price
    )


def _compute_word_statistics(occurrences: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute weights per product and word, plus the ``cue`` for words outside its typical title.

    ``rarity`` is the word's weight. ``shared`` is its total weight in the product's titles, leaving
    one occurrence out. ``usual`` is the total weight of all words in all the product's titles.
    """
    log_threshold = math.log(PRICE_OUTLIER_FACTOR)
    count = col("count")
    word_stats = occurrences.groupBy("upc", "word").agg(
        F.count("*").alias("count"),
        F.count("excess").alias("n_priced"),
        count_if(col("excess") > log_threshold).alias("n_above"),
        count_if(col("excess") < -log_threshold).alias("n_below"),
    )
    title_counts = listings.groupBy("upc").agg(
        count_if(col("title") != "").alias("n_titles")
    )
    has_enough_titles = col("n_titles") >= MIN_LISTINGS
    is_extra_word = (2 * count <= col("n_titles")) | ~has_enough_titles
    word_stats = materialize(lookup(word_stats, title_counts, ["upc"]))

    def sum_if_extra_word(column: str) -> Column:
        return F.sum(when(is_extra_word, col(column)))

    n_above = sum_if_extra_word("n_above")
    n_below = sum_if_extra_word("n_below")
    outlier_rate = greatest(n_above, n_below) / (sum_if_extra_word("n_priced") + 2)
    direction = sign(n_above - n_below).alias("side")
    cue = struct(
        outlier_rate.alias("share"), length("word").alias("length"), "word", direction
    )
    global_word_stats = word_stats.groupBy("word").agg(
        (1 / log(F.count("*") + 2)).alias("rarity"),
        when(outlier_rate >= CUE_SHARE, cue).alias("cue"),
    )
    word_stats = lookup(word_stats, global_word_stats, ["word"])
    product_totals = word_stats.groupBy("upc").agg(
        F.sum(count * col("rarity")).alias("usual")
    )
    return lookup(word_stats, product_totals, ["upc"]).select(
        "upc",
        "word",
        "rarity",
        "usual",
        when(has_enough_titles, (count - 1) * col("rarity")).alias("shared"),
        when(is_extra_word, col("cue")).alias("cue"),
    )
