"""Sigma clipping: iteratively remove each product's price outliers until convergence.

Listings are first aggregated into *levels*, a product's distinct prices with their counts. Even a
heavily skewed product with a third of all listings rarely has many. Prices are scaled according to
the product's largest remaining price, so squaring an extreme deviation cannot overflow.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    greatest,
    isnull,
    lit,
    log2,
    sort_array,
    sqrt,
    struct,
    when,
)

from offerloom.operators.keyed import lookup, split_by_group_size, union_all
from offerloom.operators.pricing import PRICE_TOLERANCE, filter_priced_listings
from offerloom.schemas import DOUBLE, INT, LONG, STRING, conform_to_schema, build_schema
from offerloom.sources.scratch import materialize, release

# Maximum number of distinct prices per product to collect into a single row.
MAX_PRICES_IN_MEMORY = 200_000

_CLIPPED_SCHEMA = build_schema(
    upc=STRING,
    mean_price=DOUBLE,
    min_price=DOUBLE,
    max_price=DOUBLE,
    n_kept=LONG,
    n_removed=LONG,
    n_rounds=INT,
)


def sigma_clip_prices(
    listings: DataFrame, n_sigma: float = 3.0, max_prices: int = MAX_PRICES_IN_MEMORY
) -> DataFrame:
    """Return per-product price statistics after clipping at ``n_sigma`` standard deviations.

    Products with up to ``max_prices`` distinct prices are clipped in memory. Larger ones are
    clipped in distributed passes until they converge or fit in memory.
    """
    if n_sigma < 1:
        raise ValueError("under one standard deviation, every price may be an outlier")
    price_counts = (
        filter_priced_listings(listings)
        .groupBy("upc", "price")
        .agg(F.count("*").alias("n"), lit(0).cast(LONG).alias("n_removed"))
    )
    results = []
    for n_passes in count():
        small_groups, large_groups = split_by_group_size(
            materialize(price_counts), ["upc"], max_prices
        )
        results.append(_clip_in_memory(small_groups, n_sigma, n_passes))
        if large_groups is None:
            break
        converged, price_counts = _clip_once(large_groups, n_sigma)
        results.append(
            conform_to_schema(
                converged.withColumn("n_rounds", lit(n_passes)), _CLIPPED_SCHEMA
            )
        )
    return union_all(results)


def _clip_in_memory(
    price_counts: DataFrame, n_sigma: float, completed_passes: int
) -> DataFrame:
    """Clip prices until convergence, vectorised over all products in each Arrow batch."""

    def clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for products in batches:
            product_idx = products["levels"].value_parent_indices().to_numpy()
            price, n = (
                field.to_numpy() for field in products["levels"].flatten().flatten()
            )
            n_listings = np.bincount(product_idx, n) + products["n_removed"].to_numpy()
            n_passes = np.full(len(products), completed_passes, np.int32)
            while True:
                n_kept = np.bincount(product_idx, n)
                offsets = np.searchsorted(product_idx, np.arange(len(products) + 1))
                min_max_prices = price[offsets[:-1]], price[offsets[1:] - 1]
                scale = np.ldexp(
                    0.5, np.frexp(np.abs(min_max_prices).max(axis=0, initial=1))[1]
                )
                mean = (
                    np.bincount(product_idx, n * (price / scale[product_idx])) / n_kept
                )
                deviation = np.abs(price / scale[product_idx] - mean[product_idx])
                stddev = np.sqrt(
                    np.bincount(product_idx, n * deviation**2)
                    / np.maximum(n_kept - 1, 1)
                )
                is_outlier = (
                    deviation - n_sigma * stddev[product_idx]
                    > PRICE_TOLERANCE / scale[product_idx]
                )
                if not is_outlier.any():
                    break
                n_passes[np.unique(product_idx[is_outlier])] += 1
                product_idx = product_idx[~is_outlier]
                price = price[~is_outlier]
                n = n[~is_outlier]
            counts = n_kept.astype(np.int64), (n_listings - n_kept).astype(np.int64)
            columns = [
                products["upc"],
                mean * scale,
                *min_max_prices,
                *counts,
                n_passes,
            ]
            yield pa.record_batch(columns, column_names)

    column_names = _CLIPPED_SCHEMA.names
    grouped_prices = price_counts.groupBy("upc", "n_removed").agg(
        sort_array(collect_list(struct("price", "n"))).alias("levels")
    )
    return grouped_prices.mapInArrow(clip_batches, _CLIPPED_SCHEMA)


def _clip_once(price_counts: DataFrame, n_sigma: float) -> tuple[DataFrame, DataFrame]:
    """Run one distributed clipping pass.

    Return statistics for products with no outliers, and the remaining price counts for the rest.
    """
    price = col("price")
    n = col("n")
    scale = col("unit")
    deviation = F.abs(price / scale - col("mean"))
    max_abs_price = greatest(F.max(F.abs(price)), lit(1.0))
    agg_exprs = {
        # Scale by a power of two to avoid rounding error.
        "unit": F.pow(2.0, floor(log2(max_abs_price)) - 1),
        "mean": F.sum(n * (price / scale)) / F.sum(n),
        "spread": sqrt(F.sum(n * deviation**2) / greatest(F.sum(n) - 1, lit(1))),
    }
    for name, agg_expr in agg_exprs.items():
        product_stat = price_counts.groupBy("upc").agg(agg_expr.alias(name))
        prev_counts = price_counts
        price_counts = materialize(lookup(price_counts, product_stat, ["upc"]))
        release(prev_counts)
    is_outlier = deviation - n_sigma * col("spread") > PRICE_TOLERANCE / scale
    products = price_counts.groupBy(
        "upc", (col("mean") * scale).alias("mean_price"), "n_removed"
    ).agg(
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        F.sum(n).alias("n_kept"),
        F.sum(when(is_outlier, n)).alias("n_outliers"),
    )
    outlier_counts = products.select("upc", "n_outliers").dropna()
    inliers = lookup(price_counts.filter(~is_outlier), outlier_counts, ["upc"])
    n_removed = (col("n_removed") + col("n_outliers")).alias("n_removed")
    return products.filter(isnull("n_outliers")), inliers.select(
        "upc", price, n, n_removed
    )
