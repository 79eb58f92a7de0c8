"""Lightweight crawl monitoring: approximate distinct counts, heavy hitters and a URL Bloom filter."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from offerloom.functions.codes import is_valid_code
from offerloom.functions.sellers import username_or_null
from offerloom.functions.times import week_start
from offerloom.operators.keyed import lookup
from offerloom.sources.scratch import materialize

# 2^15 registers give a standard error of about 0.6%.
SKETCH_BITS = 15
# Minimum share of all sightings for a value to count as a heavy hitter.
HEAVY_HITTER_MIN_SHARE = 0.0015

# The URL filter is a split-block Bloom filter: a URL sets one bit in each word of one block.
# With 40 URLs per 512-bit block, the false positive rate is about 0.3%.
URLS_PER_BLOCK = 40
_WORDS_PER_BLOCK = 8


def estimate_catalog_growth(
    rows: DataFrame, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Estimate weekly and cumulative distinct counts of URLs and products.

    Only one HyperLogLog sketch per week and task is shuffled, never the raw values.
    """
    values = {"urls": col("url"), "upcs": when(is_valid_code("upc"), col("upc"))}
    # Hash the values first because the sketch ignores empty strings.
    sketches = (
        hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), sketch_bits).alias(
            name
        )
        for name, value in values.items()
    )
    timestamped = rows.filter(isnotnull("captured_at"))
    weekly_sketches = timestamped.groupBy(
        week_start("captured_at").alias("week_start")
    ).agg(*sketches)
    # An unpartitioned window is safe here: there is only one row per calendar week.
    cumulative_window = Window.orderBy("week_start").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return weekly_sketches.select(
        "week_start",
        *(hll_sketch_estimate(name).alias(f"week_{name}") for name in values),
        *(
            hll_sketch_estimate(hll_union_agg(name).over(cumulative_window)).alias(
                f"total_{name}"
            )
            for name in values
        ),
    )


def find_heavy_hitters(
    sightings: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find URLs, sellers and products that account for at least ``min_share`` of distinct sightings.

    The counts are exact: deduplicating redelivered sightings requires a shuffle anyway, and partial
    aggregation keeps frequent values from skewing the next one.
    """
    facets = materialize(
        sightings.select(
            "sighting_id",
            "url",
            username_or_null().alias("username"),
            when(is_valid_code("upc"), col("upc")).alias("upc"),
        ).distinct()
    )
    n_sightings = facets.agg(count("*")).scalar()
    return (
        facets.unpivot([], ["url", "username", "upc"], "facet", "facet_value")
        .filter(isnotnull("facet_value"))
        .groupBy("facet", "facet_value")
        .agg(count("*").alias("est_sightings"))
        .filter(col("est_sightings") >= n_sightings * min_share)
    )


def build_url_bloom_filter(rows: DataFrame) -> DataFrame:
    """Build a Bloom filter of the URLs in ``rows`` as a table of blocks, using under 2 bytes per URL.

    As a table, the filter is built and queried in parallel and need not fit on a single machine.
    """
    urls = rows.select("url").dropna()
    n_blocks = lit(urls.count() // URLS_PER_BLOCK + 1).cast("bigint")
    return urls.groupBy(_url_block_index(n_blocks).alias("block_no")).agg(
        array(*map(bit_or, _url_bit_masks())).alias("words"), n_blocks.alias("n_blocks")
    )


def with_maybe_known(rows: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add ``maybe_known``, which is false only if the URL is definitely not in the Bloom filter."""
    n_blocks = bloom_filter.agg(F.max("n_blocks")).first()[0] or 1
    bit_checks = (
        col("words")[index].bitwiseAND(bit_mask) != 0
        for index, bit_mask in enumerate(_url_bit_masks())
    )
    with_block_no = rows.withColumn("block_no", _url_block_index(lit(n_blocks)))
    return lookup(with_block_no, bloom_filter, ["block_no"], "left").select(
        *rows.columns, reduce(and_, bit_checks).eqNullSafe(True).alias("maybe_known")
    )


def _url_block_index(n_blocks: Column) -> Column:
    return pmod(xxhash64("url"), n_blocks)


def _url_bit_masks() -> list[Column]:
    """Return a single-bit mask per word of a block, each positioned by six bits of a second hash."""
    return [
        expr(f"shiftleft(1L, int(shiftright(xxhash64('bits', url), {6 * index}) & 63))")
        for index in range(_WORDS_PER_BLOCK)
    ]
