"""Feature extraction and train/holdout splitting for listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    explode,
    flatten,
    isnotnull,
    lit,
    log,
    lower,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
    xxhash64,
)

from offerloom import sentinels
from offerloom.functions.prices import is_finite
from offerloom.operators.keyed import with_column_evaluated_once

TRAIN = "train"
HELD_OUT = "held_out"
UNLABELLED = "unlabelled"
# One in every N labelled listings is held out for model evaluation.
HOLD_OUT_EVERY = 5
# Each token is paired with up to this many following tokens.
MAX_PAIR_DISTANCE = 3


def with_fold(listings: DataFrame, is_labelled: Column) -> DataFrame:
    """Add a ``fold`` column: ``train``, ``held_out`` or ``unlabelled``."""
    is_held_out = col("row_id") % HOLD_OUT_EVERY == 0
    fold = when(is_labelled, when(is_held_out, HELD_OUT).otherwise(TRAIN)).otherwise(
        UNLABELLED
    )
    return listings.withColumn("fold", fold)


def is_training_row() -> Column:
    return col("fold") == TRAIN


def filter_titled_listings(listings: DataFrame) -> DataFrame:
    """Return the listings whose title is neither null nor empty."""
    return listings.filter(col("title") != "")


def log_price() -> Column:
    """Return the natural log of the price, or null unless the price is finite and positive."""
    return when(is_finite("price"), log("price"))


def condition() -> Column:
    """Return the condition ID, replacing null with the ``unfound`` sentinel."""
    return coalesce("condition_id", lit(sentinels.UNFOUND))


def title_id() -> Column:
    """Hash the title into a compact key to reduce shuffle size."""
    return when(isnotnull("title"), xxhash64("title"))


def title_tokens() -> Column:
    """Return distinct lowercase title tokens without punctuation (``cd-924y`` matches ``CD924Y``)."""
    normalized = regexp_replace(lower("title"), r"[^\p{L}\p{M}\p{N}\s]+", "")
    return array_distinct(regexp_extract_all(normalized, lit(r"\S+"), 0))


def with_title_features(titles: DataFrame) -> DataFrame:
    """Replace ``title`` with ``title_id`` and one row per hashed token or token pair ``feature``.

    A brand or product type alone is a weak signal, but a nearby pair often identifies one product.
    """

    def build_token_features(token: Column, index: Column) -> Column:
        pairs = transform(
            F.slice("tokens", index + 2, MAX_PAIR_DISTANCE),
            lambda t: t.bitwiseXOR(token),
        )
        return array_append(pairs, token)

    token_hashes = transform(title_tokens(), lambda token: xxhash64(token))
    tokenized = with_column_evaluated_once(titles, "tokens", token_hashes)
    return (
        tokenized.withColumn("title_id", title_id())
        .withColumn(
            "feature", explode(flatten(transform("tokens", build_token_features)))
        )
        .drop("title", "tokens")
    )
