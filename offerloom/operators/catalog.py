"""Catalogue-level aggregations: coverage, product records and data quality checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    min_by,
    mode,
    nullif,
    size,
    sort_array,
    struct,
    when,
)

from offerloom import sentinels
from offerloom.functions import codes
from offerloom.functions.codes import (
    CODE_LABELS,
    is_pending,
    is_valid_code,
    product_code,
)
from offerloom.functions.prices import is_finite
from offerloom.functions.sellers import feedback_score, username_or_null
from offerloom.functions.text import plain_form
from offerloom.operators.components import connected_components
from offerloom.operators.keyed import lookup, split_by_group_size, union_all
from offerloom.operators.master import deduplicate_by_url
from offerloom.schemas import LISTING_COLUMNS
from offerloom.sources.scratch import materialize

# Minimum number of listings for a product to count as covered.
MIN_LISTINGS = 3
# Maximum number of listings per product to aggregate in memory.
MAX_GATHERED_LISTINGS = 1000

_VALUE_CLASSES = ("null", "sentinel", "bad", "usable")
_COLUMN_SENTINELS = {
    "upc": sentinels.CODE_SENTINELS,
    "ean": sentinels.CODE_SENTINELS,
    "condition_id": (sentinels.UNFOUND,),
    "feedback": (sentinels.UNFOUND,),
    "username": (sentinels.UNFOUND,),
    "seller": (sentinels.NO_STORE,),
    "url_check": (sentinels.BLANK,),
}


def compute_coverage(
    listings: DataFrame, min_listings: int = MIN_LISTINGS
) -> DataFrame:
    """Return one row counting listings, products and products with at least ``min_listings``."""
    is_valid = is_valid_code("upc")
    is_covered = is_valid & (col("count") >= min_listings)

    def count_listings_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    upc_counts = listings.groupBy("upc").count()
    return upc_counts.agg(
        count_listings_where(lit(True)).alias("n_listings"),
        count_listings_where(is_pending()).alias("n_pending"),
        count_listings_where(is_valid).alias("n_coded"),
        count_if(is_valid).alias("n_upcs"),
        count_if(is_covered).alias("n_covered_upcs"),
        count_listings_where(is_covered).alias("n_covered_listings"),
    )


def product_catalog(
    listings: DataFrame,
    min_listings: int = MIN_LISTINGS,
    max_gathered: int = MAX_GATHERED_LISTINGS,
) -> DataFrame:
    """Return one record per covered product, with its most frequent title and EAN.

    Products with more than ``max_gathered`` listings use an equivalent two-stage aggregation to
    avoid collecting them in a single task. ``listings`` is evaluated eagerly.
    """
    values = listings.filter(is_valid_code("upc")).select(
        "upc",
        "captured_at",
        nullif("title", lit("")).alias("title"),
        when(is_valid_code("ean"), col("ean")).alias("ean"),
        username_or_null().alias("username"),
    )
    small_groups, large_groups = split_by_group_size(
        materialize(values), ["upc"], max_gathered
    )
    products = _gathered_products(small_groups)
    if large_groups is not None:
        products = products.unionByName(_products_from_value_counts(large_groups))
    return products.filter(col("n_listings") >= min_listings)


def _gathered_products(values: DataFrame) -> DataFrame:
    """Aggregate products with few listings using a single shuffle."""
    # Repartition first: each task has few listings per product, so partial aggregates would be
    # larger than the input rows.
    repartitioned = values.repartition("upc")
    return repartitioned.groupBy("upc").agg(
        mode("title", deterministic=True).alias("title"),
        mode("ean", deterministic=True).alias("ean"),
        count("*").alias("n_listings"),
        size(collect_set("username")).cast("bigint").alias("n_sellers"),
        F.min("captured_at").alias("first_seen"),
        F.max("captured_at").alias("last_seen"),
    )


def _products_from_value_counts(values: DataFrame) -> DataFrame:
    """Aggregate products of any size from value counts, spreading skewed keys across tasks."""
    value_counts = (
        values.unpivot(
            ["upc", "captured_at"], ["title", "ean", "username"], "facet", "value"
        )
        .groupBy("upc", "facet", "value")
        .agg(
            count("*").alias("count"),
            F.min("captured_at").alias("first_seen"),
            F.max("captured_at").alias("last_seen"),
        )
    )

    def has_value(facet: str) -> Column:
        return (col("facet") == facet) & isnotnull("value")

    def most_frequent(facet: str) -> Column:
        return F.min(when(has_value(facet), struct(-col("count"), "value")))["value"]

    return value_counts.groupBy("upc").agg(
        most_frequent("title").alias("title"),
        most_frequent("ean").alias("ean"),
        F.sum(when(col("facet") == "title", col("count"))).alias("n_listings"),
        count_if(has_value("username")).alias("n_sellers"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def validate_codes(master: DataFrame) -> DataFrame:
    """Return each distinct ``upc`` and ``ean`` with its validation result and, if valid, GTIN."""
    labelled_codes = master.select(
        *(col(name).alias(label) for name, label in CODE_LABELS.items())
    )
    return (
        labelled_codes.unpivot([], labelled_codes.columns, "code_label", "code")
        .filter(isnotnull("code"))
        .groupBy("code_label", "code")
        .agg(count("*").alias("n_rows"))
        .withColumn("verdict", codes.code_verdict(col("code")))
        .withColumn("gtin", when(col("verdict") == "ok", codes.gtin("code")))
    )


def code_conflicts(master: DataFrame, *other_tables: DataFrame) -> DataFrame:
    """Find URLs that map to more than one product code across the master and other tables."""
    url_codes = union_all(
        df.select("url", product_code("upc").alias("code"))
        for df in (master, *other_tables)
    )
    # The output lists every code per URL, so deduplicate before collecting to keep the lists small.
    conflicts = (
        url_codes.dropna()
        .distinct()
        .groupBy("url")
        .agg(
            count("*").alias("n_codes"),
            array_join(sort_array(collect_list("code")), ",").alias("codes"),
        )
        .filter(col("n_codes") > 1)
    )
    master_upcs = deduplicate_by_url(master).select(
        "url", col("upc").alias("master_upc")
    )
    return conflicts.join(master_upcs, "url", "left")


def group_code_families(master: DataFrame) -> DataFrame:
    """Group codes into families, the connected components of the rows' UPC-EAN pairs."""
    edges = materialize(
        master.select(
            product_code("upc").alias("a"), product_code("ean").alias("b")
        ).distinct()
    )
    nodes = edges.select(explode(array("a", "b")).alias("node")).dropna().distinct()
    members = nodes.join(connected_components(edges), "node", "left").select(
        col("node").alias("code"), coalesce("component", "node").alias("component")
    )
    families = members.groupBy("component").agg(
        F.min("code").alias("family_code"), count("*").alias("family_size")
    )
    return lookup(members, families, ["component"]).drop("component")


def relisted_duplicates(listings: DataFrame) -> DataFrame:
    """Find listings that duplicate an earlier one with the same seller, title and condition."""
    dedup_keys = ["username", "plain_title", "condition_id"]
    candidates = materialize(
        listings.withColumn("plain_title", plain_form("title"))
        .filter((col("plain_title") != "") & username_or_null().isNotNull())
        .select(*dedup_keys, "row_id", "url", "price")
    )
    originals = candidates.groupBy(*dedup_keys).agg(
        min_by("url", "row_id").alias("original_url"),
        min_by("price", "row_id").alias("original_price"),
        count("*").alias("n_listings"),
    )
    return (
        lookup(candidates, originals.filter(col("n_listings") > 1), dedup_keys)
        .filter(col("url") != col("original_url"))
        .select("url", "price", "original_url", "original_price", "n_listings")
    )


def profile_data_quality(master: DataFrame) -> DataFrame:
    """Count the null, sentinel, malformed and usable values in each listing column."""
    cells = master.select(inline(array(*map(_classify_cell, LISTING_COLUMNS))))
    value_counts = cells.groupBy("column_name", "value_class", "value").count()
    # Add a placeholder row per column so that an empty master still produces a profile.
    placeholders = master.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(LISTING_COLUMNS))).alias("column_name")
    )

    def count_in_class(value_class: str) -> Column:
        return F.sum(when(col("value_class") == value_class, col("count")).otherwise(0))

    return (
        union_all([value_counts, placeholders])
        .groupBy("column_name")
        .agg(
            *(
                count_in_class(value_class).alias(f"n_{value_class}")
                for value_class in _VALUE_CLASSES
            ),
            count("value").alias("n_distinct"),
        )
    )


def _classify_cell(name: str) -> Column:
    """Return a struct of the column name, value class and, if usable, the value as a string."""
    value = col(name)
    # Adding 0.0 normalises -0.0 to 0.0, so both cast to the same string.
    text = (value + 0.0 if name == "price" else value).cast("string")
    is_valid = {
        "upc": is_valid_code,
        "ean": is_valid_code,
        "price": is_finite,
        "feedback": lambda feedback: feedback_score(feedback).isNotNull(),
        "url_check": lambda status: status.isin(sentinels.SCRAPED, sentinels.LOOKED_UP),
    }.get(name, lambda _: text != "")(value)
    value_class = (
        when(value.isNull(), "null")
        .when(value.isin(*_COLUMN_SENTINELS.get(name, ())), "sentinel")
        .when(is_valid, "usable")
        .otherwise("bad")
    )
    return struct(
        lit(name).alias("column_name"),
        value_class.alias("value_class"),
        when(value_class == "usable", text).alias("value"),
    )
