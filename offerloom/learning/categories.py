"""Unsupervised product categorisation from listing titles.

There is no predefined taxonomy. Sellers vary colours, remarks and model numbers, but rarely omit
the brand or the product type, and they put the type after the brand. A word's role can therefore
be inferred from its stability and position across the titles of one product.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    exp,
    get,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from offerloom.functions.codes import is_valid_code
from offerloom.learning.features import log_price, title_tokens
from offerloom.operators.keyed import first_per_key, lookup
from offerloom.sources.scratch import materialize

UNCATEGORISED = "uncategorised"

# Minimum frequency of a core word, relative to the product's most frequent word.
_CORE_SHARE = 0.5
# Smoothing prior for word stability (its weight in titles and its value), and the cap on the
# weight of any one product, also in titles.
_PRIOR_TITLES = 2
_PRIOR_STABILITY = 0.85
_MAX_TITLES = 10
# Score adjustments: a bonus per position into the title, capped at a maximum position, and a
# penalty for words that occur in only one product, such as model numbers.
_POSITION_BONUS = 0.04
_MAX_POSITION = 3
_SINGLE_WORD_PENALTY = 0.1
# A category name includes the preceding modifier if this fraction of its products share it.
_COMPOUND_SHARE = 0.8


def categorise_products(listings: DataFrame) -> DataFrame:
    """Assign each product a ``category`` and compare its price with the category's.

    Typical prices are geometric means. ``price_index`` is the ratio of product to category price.
    """
    tokenized = materialize(
        listings.filter(is_valid_code("upc")).select(
            "upc", title_tokens().alias("tokens"), log_price().alias("log_price")
        )
    )
    products = tokenized.groupBy("upc").agg(
        count("*").alias("n_listings"), avg("log_price").alias("log_price")
    )
    products = materialize(products.join(_extract_head_words(tokenized), "upc", "left"))
    return lookup(products, _summarise_categories(products), ["word"]).select(
        "upc",
        "category",
        "n_listings",
        exp("log_price").alias("typical_price"),
        "category_products",
        "category_listings",
        exp("category_log_price").alias("category_price"),
        exp(col("log_price") - col("category_log_price")).alias("price_index"),
    )


def _extract_head_words(tokenized: DataFrame) -> DataFrame:
    """Return each product's head ``word`` (its type) and the most common preceding ``modifier``."""
    occurrences = tokenized.select(
        "upc", "tokens", posexplode("tokens").alias("place", "word")
    )
    word_stats = (
        occurrences.groupBy(
            "upc", "word", get("tokens", col("place") - 1).alias("modifier")
        )
        .agg(
            count("*").alias("count"),
            F.sum(least("place", lit(_MAX_POSITION))).alias("places"),
        )
        .groupBy("upc", "word")
        .agg(
            F.sum("count").alias("count"),
            (F.sum("places") / F.sum("count")).alias("place"),
            F.max(struct("count", "modifier"))["modifier"].alias("modifier"),
        )
    )
    word_stats = materialize(word_stats)
    max_counts = word_stats.groupBy("upc").agg(F.max("count").alias("top"))
    core_words = lookup(word_stats, max_counts, ["upc"]).filter(
        col("count") >= _CORE_SHARE * col("top")
    )

    # Stability is the probability that another title of the same product also contains the word.
    weight = least(col("top") - 1, lit(_MAX_TITLES))
    weighted_repeats = weight * (col("count") - 1) / greatest(col("top") - 1, lit(1))
    prior = _PRIOR_TITLES * _PRIOR_STABILITY
    stability = (F.sum(weighted_repeats) + prior) / (F.sum(weight) + _PRIOR_TITLES)
    score = (
        stability + _POSITION_BONUS * avg("place") - _SINGLE_WORD_PENALTY / count("*")
    )
    word_scores = core_words.groupBy("word").agg(F.round(score, 9).alias("score"))
    head_words = first_per_key(
        lookup(core_words, word_scores, ["word"]), ["upc"], [desc("score"), "word"]
    )
    return head_words.select("upc", "word", "modifier")


def _summarise_categories(products: DataFrame) -> DataFrame:
    """Compute the category name, counts and mean log price for each head word."""
    phrase_stats = products.groupBy("word", "modifier").agg(
        count("*").alias("count"),
        F.sum("n_listings").alias("n_listings"),
        F.sum("log_price").alias("log_prices"),
        count("log_price").alias("n_priced"),
    )
    top_phrase = F.max(struct("count", "modifier"))
    modifier = when(
        top_phrase["count"] > _COMPOUND_SHARE * F.sum("count") + 0.5,
        top_phrase["modifier"],
    )
    category_name = concat_ws(" ", modifier, coalesce("word", lit(UNCATEGORISED)))
    return phrase_stats.groupBy("word").agg(
        category_name.alias("category"),
        F.sum("count").alias("category_products"),
        F.sum("n_listings").alias("category_listings"),
        try_divide(F.sum("log_prices"), F.sum("n_priced")).alias("category_log_price"),
    )
