"""Run keyword, store and UPC searches against the stored catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    forall,
    get,
    inline,
    isnull,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from offerloom.functions.prices import is_finite
from offerloom.functions.text import words
from offerloom.operators.cursor import MAX_PRICE, START_PRICE
from offerloom.operators.keyed import lookup, top_per_key, union_all
from offerloom.operators.ordered import number_rows
from offerloom.operators.planning import RESULTS_PER_PAGE, get_distinct_searches
from offerloom.operators.pricing import filter_priced_listings
from offerloom.operators.responses import CURSOR, KEYWORD, PAGED, SEARCH_KEY, STORE, UPC
from offerloom.sources.scratch import materialize

# Request filters: the listing type for all searches and the minimum price for paged searches.
FIXED_PRICE = "FixedPrice"
PAGED_MIN_PRICE = 25.0

CHEAPEST_FIRST = ("price", "url")

# The listing column used as the join key for each exact-match query kind.
_EXACT_MATCHES = {STORE: "seller", UPC: "upc"}


def match_searches(terms: DataFrame, listings: DataFrame) -> DataFrame:
    """Return one row per distinct search and matching listing, with its URL and price.

    A keyword matches if all its words appear in the title; stores and codes must match exactly.
    """
    searches_df = get_distinct_searches(terms)
    listings = materialize(
        listings.select(
            monotonically_increasing_id().alias("listing_no"),
            "url",
            "price",
            *_EXACT_MATCHES.values(),
            words("title").alias("words"),
        )
    )
    match_dfs = [
        _match_keywords(searches_df.filter(col("query_kind") == KEYWORD), listings)
    ]
    for kind, column in _EXACT_MATCHES.items():
        keyed_df = listings.withColumn("query_key", col(column))
        match_dfs.append(
            lookup(
                keyed_df, searches_df.filter(col("query_kind") == kind), ["query_key"]
            )
        )
    return union_all(df.select(*SEARCH_KEY, "url", "price") for df in match_dfs)


def paginate_results(
    terms: DataFrame,
    listings: DataFrame,
    page_size: int = RESULTS_PER_PAGE,
    min_price: float = PAGED_MIN_PRICE,
) -> DataFrame:
    """Paginate keyword and store search results in ascending price order."""
    matches_df = match_searches(
        terms.filter(col("query_kind").isin(KEYWORD, STORE)),
        listings.filter(is_finite("price") & (col("price") >= min_price)),
    )
    results_df = number_rows(matches_df, "result_no", CHEAPEST_FIRST, SEARCH_KEY)
    totals_df = results_df.groupBy(*SEARCH_KEY).agg(count("*").alias("total_entries"))
    paged_df = results_df.withColumn("page_no", ceil(col("result_no") / page_size))
    return lookup(paged_df, totals_df, SEARCH_KEY)


def cheapest_first_page(
    listings: DataFrame,
    page_size: int = RESULTS_PER_PAGE,
    min_price: float = START_PRICE,
    max_price: float = MAX_PRICE,
) -> DataFrame:
    """Return each product's cheapest listings within the price range of a cursor search."""
    in_range_df = filter_priced_listings(listings).filter(
        col("price").between(min_price, max_price)
    )
    first_page_df = top_per_key(
        in_range_df, ["upc"], CHEAPEST_FIRST, page_size, "result_no"
    )
    return first_page_df.select("upc", "result_no", "url", "price", "username")


def apply_request_filters(
    offers_df: DataFrame,
    cursors_df: DataFrame,
    max_price: float = MAX_PRICE,
    paged_min_price: float = PAGED_MIN_PRICE,
) -> DataFrame:
    """Return one row per offer that passes its request's filters, with the request's ``min_price``."""
    mode, price = col("search_mode"), col("price")
    lower_bound = when(mode == CURSOR, col("cursor_before")).when(
        mode == PAGED, paged_min_price
    )
    return (
        offers_df.join(cursors_df, "response_id", "left")
        .select(
            "response_id",
            "search_mode",
            lower_bound.alias("min_price"),
            inline("offers"),
        )
        .filter(col("listing_type") == FIXED_PRICE)
        .filter(isnull("min_price") | (price >= col("min_price")))
        .filter((mode != CURSOR) | (price <= max_price))
    )


def _match_keywords(searches_df: DataFrame, listings: DataFrame) -> DataFrame:
    """Find candidate listings by each keyword's rarest words, then verify that all words match.

    Keywords with the same set of words are evaluated only once.
    """
    keywords_df = searches_df.withColumn("wanted", sort_array(words("query_key")))
    anchors = materialize(
        _find_rarest_words(keywords_df.select("wanted").distinct(), listings)
    )
    probe_keys = array(xxhash64("first.word"), xxhash64("first.word", "second.word"))
    keyword_index_df = anchors.select("wanted", explode(probe_keys).alias("probe"))
    candidates_df = lookup(_probes(listings, anchors), keyword_index_df, ["probe"])
    has_all_words = forall("wanted", lambda word: array_contains("words", word))
    matches_df = candidates_df.join(listings, "listing_no").filter(has_all_words)
    return lookup(matches_df, keywords_df, ["wanted"])


def _find_rarest_words(keywords_df: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each keyword's two rarest words by title ``count``, as ``first`` and ``second``."""
    frequencies_df = (
        listings.select(explode("words").alias("word")).groupBy("word").count()
    )
    query_words_df = keywords_df.withColumn("word", explode("wanted"))
    words_by_frequency = sort_array(collect_list(struct("count", "word")))
    return (
        lookup(query_words_df, frequencies_df, ["word"], "left")
        .groupBy("wanted")
        .agg(
            words_by_frequency[0].alias("first"),
            coalesce(get(words_by_frequency, 1), words_by_frequency[0]).alias("second"),
        )
    )


def _probes(listings: DataFrame, anchors: DataFrame) -> DataFrame:
    """Generate keyword join keys for each ``listing_no`` by hashing single words or word pairs.

    A single-word key joins to every keyword that has it as its rarest word. If those keywords
    outnumber the title's words, it is a hot key and is instead paired with each more frequent title
    word that is some keyword's second-rarest. This limits a word's fan-out to the smaller of the
    two counts, and only two numbers are shuffled per probe.
    """
    anchor_stats_df = anchors.select(posexplode(array("first", "second"))).select(
        "pos", "col.*"
    )
    anchor_stats_df = anchor_stats_df.groupBy("word", "count").agg(
        count_if(col("pos") == 0).alias("n_keywords"),
        bool_or(col("pos") == 1).alias("is_second"),
    )
    title_words_df = listings.select(
        "listing_no", size("words").alias("n_words"), explode("words").alias("word")
    )
    frequency_key = struct("count", "word")
    n_keywords = col("n_keywords")
    first_anchor = struct(
        frequency_key.alias("first"), (n_keywords > col("n_words")).alias("is_crowded")
    )
    pair_hashes = transform(
        F.filter("seconds", lambda second_anchor: second_anchor >= col("first")),
        lambda second_anchor: xxhash64("first.word", second_anchor["word"]),
    )
    probe_keys = when(col("is_crowded"), pair_hashes).otherwise(
        array(xxhash64("first.word"))
    )
    return (
        lookup(title_words_df, materialize(anchor_stats_df), ["word"], "left")
        .groupBy("listing_no")
        .agg(
            collect_list(when(n_keywords > 0, first_anchor)).alias("firsts"),
            collect_list(when(col("is_second"), frequency_key)).alias("seconds"),
        )
        .select("listing_no", "seconds", inline("firsts"))
        .select("listing_no", explode(probe_keys).alias("probe"))
    )
