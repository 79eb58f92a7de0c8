"""Lead detection: listings from trusted sellers priced well below their product's mean price."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from offerloom import sentinels
from offerloom.functions.codes import is_valid_code
from offerloom.functions.prices import is_finite
from offerloom.functions.sellers import feedback_score, username_or_null
from offerloom.operators.keyed import lookup, union_all
from offerloom.operators.master import get_latest_sightings
from offerloom.operators.ordered import (
    running_min,
    running_sum,
    with_running_aggregates,
)
from offerloom.operators.pricing import (
    PRICE_TOLERANCE,
    fair_prices,
    filter_priced_listings,
)
from offerloom.sources.scratch import materialize

# A lead must exceed both thresholds: dollars below the mean price, and seller feedback score.
LEAD_MARGIN = 10.0
TRUSTED_FEEDBACK_THRESHOLD = 5000

LEAD_COLUMNS = ("url", "upc", "price", "mean_price", "feedback_score")


@dataclass(frozen=True)
class LeadRule:
    """Thresholds that define a low price and a trusted seller."""

    margin: float = LEAD_MARGIN
    min_feedback: int = TRUSTED_FEEDBACK_THRESHOLD

    def is_low(self, price: str = "price", mean: str = "mean_price") -> Column:
        return col(mean) - (col(price) + self.margin) >= PRICE_TOLERANCE

    def is_trusted(self, feedback: str = "feedback") -> Column:
        return feedback_score(feedback) > self.min_feedback


DEFAULT_RULE = LeadRule()


def prepare_lead_inputs(listings: DataFrame, *extra_columns: str) -> DataFrame:
    """Materialize priced listings as a narrow scratch table for computing both means and leads."""
    columns = ("url", "upc", "price", "feedback", *extra_columns)
    return materialize(filter_priced_listings(listings).select(*columns))


def find_leads(
    listings: DataFrame,
    price_stats: DataFrame,
    rule: LeadRule = DEFAULT_RULE,
    on: Sequence[str] = ("upc",),
) -> DataFrame:
    """Return listings that qualify as leads, joined to ``price_stats``, with a ``feedback_score``."""
    trusted = filter_priced_listings(listings).filter(rule.is_trusted())
    leads = lookup(trusted, price_stats, on).filter(rule.is_low())
    return leads.withColumn("feedback_score", feedback_score())


def leads_by_condition(listings: DataFrame, rule: LeadRule = DEFAULT_RULE) -> DataFrame:
    """Find leads using the mean price per product and condition, excluding unknown conditions."""
    group_keys = ["upc", "condition_id"]
    with_condition = prepare_lead_inputs(
        listings.filter(col("condition_id") != sentinels.UNFOUND), "condition_id"
    )
    mean_prices = with_condition.groupBy(*group_keys).agg(
        avg("price").alias("mean_price"), count("*").alias("n_listings")
    )
    leads = find_leads(with_condition, mean_prices, rule, on=group_keys)
    return leads.select("url", *group_keys, "price", "mean_price", "n_listings")


def price_drop_leads(
    listings: DataFrame, sightings: DataFrame, rule: LeadRule = DEFAULT_RULE
) -> DataFrame:
    """Find listings that are leads at their latest observed price but not at their stored price."""
    latest_prices = (
        get_latest_sightings(sightings.filter(is_finite("price")))
        .filter(rule.is_trusted())
        .select(
            "url", col("price").alias("new_price"), col("captured_at").alias("seen_at")
        )
    )
    is_newer = isnull("captured_at") | (col("seen_at") > col("captured_at"))
    stored = prepare_lead_inputs(listings, "captured_at")
    price_drops = lookup(
        stored.withColumnRenamed("price", "old_price"), latest_prices, ["url"]
    ).filter(is_newer & (col("new_price") < col("old_price")))
    return (
        lookup(price_drops, fair_prices(stored), ["upc"])
        .filter(rule.is_low("new_price") & ~rule.is_low("old_price"))
        .select("url", "upc", "old_price", "new_price", "mean_price", "seen_at")
    )


def find_leads_in_sightings(
    sightings: DataFrame,
    listings: DataFrame,
    price_stats: DataFrame,
    rule: LeadRule = DEFAULT_RULE,
) -> DataFrame:
    """Find leads among sightings. A sighting with no valid UPC falls back to its stored listing's."""
    candidates = sightings.filter(is_finite("price") & rule.is_trusted())
    missing_upc = candidates.filter(~is_valid_code("upc")).drop("upc")
    dfs_with_upc = [
        candidates.filter(is_valid_code("upc")),
        lookup(missing_upc, listings.select("url", "upc"), ["url"]),
    ]
    return find_leads(union_all(dfs_with_upc), price_stats, rule)


def leads_as_of_capture(
    listings: DataFrame, rule: LeadRule = DEFAULT_RULE
) -> DataFrame:
    """Find point-in-time leads using strictly earlier prices, and flag those that still qualify."""
    capture_keys = ["upc", "captured_at"]
    timestamped = prepare_lead_inputs(
        listings.filter(isnotnull("captured_at")), "captured_at"
    )
    capture_totals = timestamped.groupBy(*capture_keys).agg(
        count("*").alias("n"), F.sum("price").alias("total")
    )
    prior_means = with_running_aggregates(
        capture_totals,
        ["upc"],
        ["captured_at"],
        n_earlier=running_sum("n"),
        asked=running_sum("total"),
    ).select(
        *capture_keys,
        "n_earlier",
        try_divide("asked", "n_earlier").alias("earlier_mean"),
    )
    trusted = timestamped.filter(rule.is_trusted()).select(
        "url", *capture_keys, "price"
    )
    leads = lookup(trusted, prior_means, capture_keys).filter(
        rule.is_low(mean="earlier_mean")
    )
    final_means = timestamped.groupBy("upc").agg(avg("price").alias("final_mean"))
    return lookup(leads, final_means, ["upc"]).withColumn(
        "still_lead", rule.is_low(mean="final_mean")
    )


def resale_margins(listings: DataFrame, rule: LeadRule = DEFAULT_RULE) -> DataFrame:
    """Compute each lead's margin to the next higher-priced listing of its product by another seller.

    This avoids joining each lead to every listing of its product. Two offers are precomputed per
    price: the cheapest higher-priced offer, and the cheapest from a different seller than that one.
    A lead's competing offer is always one of the two.
    """
    priced_listings = prepare_lead_inputs(listings, "username")
    leads = find_leads(priced_listings, fair_prices(priced_listings), rule).withColumn(
        "owner", _owner_key()
    )
    competing_offer = when(
        col("above.owner") == col("owner"), col("other_above")
    ).otherwise(col("above"))
    return lookup(
        leads, _find_next_higher_offers(priced_listings), ["upc", "price"]
    ).select(
        "url",
        "upc",
        "price",
        competing_offer["url"].alias("rival_url"),
        competing_offer["price"].alias("rival_price"),
        (competing_offer["price"] - col("price")).alias("margin"),
    )


def seller_scorecard(listings: DataFrame, rule: LeadRule = DEFAULT_RULE) -> DataFrame:
    """Compute each seller's listing, product and lead counts, latest feedback and price-to-mean ratio."""
    listings = materialize(
        listings.select("row_id", "upc", "price", "feedback", "username", "captured_at")
    )
    seller_listings = listings.filter(username_or_null().isNotNull()).withColumn(
        "upc", when(is_valid_code("upc"), col("upc"))
    )
    has_price = is_finite("price")
    relative_price = when(
        has_price & (col("mean_price") > 0), try_divide("price", "mean_price")
    )
    recency = when(feedback_score().isNotNull(), struct("captured_at", "row_id"))
    return (
        lookup(
            seller_listings,
            fair_prices(listings).select("upc", "mean_price"),
            ["upc"],
            "left",
        )
        .groupBy("username")
        .agg(
            count("*").alias("n_listings"),
            count_distinct("upc").alias("n_products"),
            max_by(feedback_score(), recency).alias("feedback_score"),
            avg(relative_price).alias("price_index"),
            count_if(has_price & rule.is_low() & rule.is_trusted()).alias("n_leads"),
        )
    )


def _owner_key() -> Column:
    """Build a seller key from the username, falling back to the URL if the seller is unknown."""
    return coalesce(
        concat(lit("user "), username_or_null()), concat(lit("url "), "url")
    )


def _find_next_higher_offers(priced_listings: DataFrame) -> DataFrame:
    """Find the next higher offer (``above``) per product and price, and the next by another owner."""
    level_keys = ["upc", "price"]
    price_desc = [desc("price")]
    offers = priced_listings.select(
        *level_keys, struct("price", "url", _owner_key().alias("owner")).alias("offer")
    )
    first_offers = offers.groupBy(*level_keys).agg(F.min("offer").alias("first"))

    def null_if_same_owner(offer_column: str) -> Column:
        return when(
            col(f"{offer_column}.owner") != col("first.owner"), col(offer_column)
        )

    price_levels = (
        lookup(offers, first_offers, level_keys)
        .groupBy(*level_keys, "first")
        .agg(F.min(null_if_same_owner("offer")).alias("second"))
    )
    price_levels = with_running_aggregates(
        price_levels, ["upc"], price_desc, above=running_min("first")
    )
    # Find the first owner change after a level's first offer, at the same price level or the next.
    owner_change = coalesce("second", null_if_same_owner("above"))
    price_levels = price_levels.select(
        *level_keys, "above", owner_change.alias("change")
    )
    return with_running_aggregates(
        price_levels, ["upc"], price_desc, other_above=running_min("change")
    )
