"""Per-product price statistics, quartiles, samples and weekly trends."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    percentile_approx,
    shiftright,
    sqrt,
    stddev_samp,
    struct,
    unix_date,
    when,
    xxhash64,
)

from offerloom.functions.codes import is_valid_code, product_code
from offerloom.functions.prices import is_finite
from offerloom.functions.times import week_start
from offerloom.operators.keyed import lookup, top_per_key
from offerloom.operators.ordered import running_sum, with_running_aggregates
from offerloom.schemas import DOUBLE, LONG, STRING, build_schema

STATISTICS_SCHEMA = build_schema(
    upc=STRING, mean_price=DOUBLE, std_price=DOUBLE, min_price=DOUBLE, n_listings=LONG
)
# Number of listings considered sufficient to price a product.
MIN_SAMPLE_SIZE = 50
# Differences below this are treated as rounding error.
PRICE_TOLERANCE = 1e-7

# Prices above _HUGE_PRICE may overflow when squared, so they are scaled down by _HUGE_UNIT first.
_HUGE_PRICE, _HUGE_UNIT = 2.0**400, 2.0**600


def filter_priced_listings(listings: DataFrame, code: str = "upc") -> DataFrame:
    """Keep listings with a valid code and a finite price.

    This also excludes the sentinels, which are the most frequent keys, from downstream shuffles.
    """
    return listings.filter(is_valid_code(code) & is_finite("price"))


def price_statistics() -> list[Column]:
    """Return the aggregate expressions for a group's price statistics."""
    stddev = _zero_stddev_if_constant(
        _aggregate_without_overflow(stddev_samp), F.min("price"), F.max("price")
    )
    return [
        _aggregate_without_overflow(avg).alias("mean_price"),
        stddev.alias("std_price"),
        F.min("price").alias("min_price"),
        F.count("*").alias("n_listings"),
    ]


def fair_prices(listings: DataFrame, code: str = "upc") -> DataFrame:
    """Compute the mean, standard deviation, minimum and count of each product's prices."""
    return filter_priced_listings(listings, code).groupBy(code).agg(*price_statistics())


def fair_prices_any_code(listings: DataFrame) -> DataFrame:
    """Compute :func:`fair_prices` by UPC, falling back to EAN and ignoring leading zeros."""
    use_ean = ~is_valid_code("upc")
    code = product_code(when(use_ean, col("ean")).otherwise(col("upc")))
    return (
        listings.select(code.alias("product_code"), "price", use_ean.alias("by_ean"))
        .filter(isnotnull("product_code") & is_finite("price"))
        .groupBy("product_code")
        .agg(*price_statistics(), count_if("by_ean").alias("n_by_ean"))
    )


def compute_mergeable_statistics(listings: DataFrame) -> DataFrame:
    """Compute :func:`fair_prices` plus ``max_price``, which :func:`merge_statistics` requires."""
    max_price = F.max("price").alias("max_price")
    return (
        filter_priced_listings(listings)
        .groupBy("upc")
        .agg(*price_statistics(), max_price)
    )


def merge_statistics(a: Column, b: Column) -> Column:
    """Merge two structs of price statistics; ``b`` may be null.

    Uses the Chan-Golub-LeVeque pairwise update, which is numerically stable for large means.
    """
    count = a["n_listings"] + b["n_listings"]
    delta = b["mean_price"] - a["mean_price"]
    sum_sq_within = sum(
        F.pow(coalesce(stats["std_price"], lit(0.0)), 2) * (stats["n_listings"] - 1)
        for stats in (a, b)
    )
    sum_sq_between = delta * delta * a["n_listings"] * b["n_listings"] / count
    min_price = least(a["min_price"], b["min_price"])
    max_price = greatest(a["max_price"], b["max_price"])
    stddev = _zero_stddev_if_constant(
        sqrt((sum_sq_within + sum_sq_between) / (count - 1)), min_price, max_price
    )
    merged_stats = {
        "mean_price": a["mean_price"] + delta * b["n_listings"] / count,
        "std_price": stddev,
        "min_price": min_price,
        "n_listings": count,
        "max_price": max_price,
    }
    return struct(
        *(coalesce(value, a[name]).alias(name) for name, value in merged_stats.items())
    )


def estimate_price_quartiles(
    listings: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each product's price quartiles to within ``rank_error``, using mergeable sketches."""
    probabilities = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
    quartiles = percentile_approx(
        "price", list(probabilities.values()), round(1 / rank_error)
    )
    quartile_cols = (
        quartiles[index].alias(name) for index, name in enumerate(probabilities)
    )
    return (
        filter_priced_listings(listings)
        .groupBy("upc")
        .agg(F.count("*").alias("n_listings"), *quartile_cols)
    )


def sample_per_product(
    listings: DataFrame, sample_size: int = MIN_SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` listings per product and add sampling weights.

    Selects the listings with the lowest URL hashes, so the result is independent of partitioning.
    """
    priced_df = filter_priced_listings(listings).select("url", "upc", "price")
    sampled_df = top_per_key(
        priced_df, ["upc"], [xxhash64(lit(seed), "url"), "url"], sample_size, "draw_no"
    )
    counts_df = priced_df.groupBy("upc").agg(F.count("*").alias("n_listings"))
    weight = col("n_listings") / least("n_listings", lit(sample_size))
    return sampled_df.join(counts_df, "upc").select(
        "url", "upc", "price", "n_listings", weight.alias("weight")
    )


def compute_weekly_trend(listings: DataFrame, window_weeks: int = 4) -> DataFrame:
    """Compute weekly price statistics per product, with the previous week's mean and a moving mean.

    The median is exact. It is derived from cumulative counts, so no task holds a full week's prices.
    """
    keys = ["upc", "week_start"]
    price_counts_df = (
        filter_priced_listings(listings)
        .filter(isnotnull("captured_at"))
        .groupBy("upc", week_start("captured_at").alias("week_start"), "price")
        .count()
    )
    price_counts_df = with_running_aggregates(
        price_counts_df, keys, ["price"], n_cheaper=running_sum("count")
    )
    group_sizes_df = price_counts_df.groupBy(*keys).agg(F.sum("count").alias("size"))

    def get_price_at(index: Column) -> Column:
        return F.max(when(col("n_cheaper") <= index, col("price")))

    middle_prices = [
        get_price_at(shiftright(col("size") - offset, 1)) for offset in (1, 0)
    ]
    weekly_df = (
        lookup(price_counts_df, group_sizes_df, keys)
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("n_listings"),
            F.sum(col("price") * col("count")).alias("total"),
            (middle_prices[0] / 2 + middle_prices[1] / 2).alias("median_price"),
            F.min("price").alias("min_price"),
        )
    )

    def compute_window_mean(start_offset: int, end_offset: int) -> Column:
        # One row per calendar week, so the window stays small even for the largest product.
        product_window = Window.partitionBy("upc").orderBy(unix_date("week_start"))
        frame = product_window.rangeBetween(7 * start_offset, 7 * end_offset)
        return F.sum("total").over(frame) / F.sum("n_listings").over(frame)

    return weekly_df.select(
        *keys,
        "n_listings",
        (col("total") / col("n_listings")).alias("mean_price"),
        "median_price",
        "min_price",
        compute_window_mean(-1, -1).alias("previous_mean"),
        compute_window_mean(1 - window_weeks, 0).alias("moving_mean"),
    )


def _aggregate_without_overflow(agg_func: Callable[[Column], Column]) -> Column:
    price = col("price")
    rescaled_result = agg_func(price / _HUGE_UNIT) * _HUGE_UNIT
    return when(F.max(F.abs(price)) > _HUGE_PRICE, rescaled_result).otherwise(
        agg_func(price)
    )


def _zero_stddev_if_constant(
    stddev: Column, min_price: Column, max_price: Column
) -> Column:
    """Set a non-null ``stddev`` to 0 if all prices are equal.

    Merging partial aggregates can otherwise leave a small rounding error.
    """
    return when(stddev.isNotNull() & (min_price == max_price), 0.0).otherwise(stddev)
