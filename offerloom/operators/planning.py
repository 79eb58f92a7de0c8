"""Plan data collection: work queues, request grids and yield metrics for past searches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    asc_nulls_first,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    create_map,
    desc,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    max_by,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from offerloom.functions.codes import is_pending, is_valid_code
from offerloom.functions.text import has_content, words
from offerloom.operators import responses as calls
from offerloom.operators.keyed import lookup
from offerloom.operators.master import deduplicate_candidates, filter_new_urls
from offerloom.operators.ordered import (
    number_rows,
    running_sum,
    with_running_aggregates,
)
from offerloom.operators.pages import fetch_failed
from offerloom.operators.pricing import MIN_SAMPLE_SIZE
from offerloom.operators.responses import KEYWORD, PAGED, SEARCH_KEY, STORE, UPC
from offerloom.sources.scratch import materialize

# Codes with fewer listings than this are queried again.
TOP_UP_THRESHOLD = 30
# The last queue position (inclusive) assigned to each account.
ACCOUNT_LIMITS = (5001, 100005)
LOOKUP_BATCH_SIZE = 220
# The last result page to request for each query kind.
LAST_PAGE = {KEYWORD: 99, STORE: 100}
RESULTS_PER_PAGE = 100
# Maximum number of search API calls per account per day.
DAILY_CALL_QUOTA = 5000


def upc_counts(master: DataFrame) -> DataFrame:
    """Count rows per non-null ``upc``, including values that are not valid codes."""
    return (
        master.filter(isnotnull("upc"))
        .groupBy("upc")
        .agg(count("*").alias("n_listings"))
    )


def find_low_sample_upcs(
    master: DataFrame, threshold: int = MIN_SAMPLE_SIZE
) -> DataFrame:
    """Return the ``upc`` values with fewer than ``threshold`` rows."""
    return upc_counts(master).filter(col("n_listings") < threshold)


def rank_by_count(counts_df: DataFrame, output_col: str) -> DataFrame:
    """Rank codes by descending listing count, breaking ties by ``upc``."""
    return number_rows(counts_df, output_col, [desc("n_listings"), "upc"])


def build_collection_plan(
    master: DataFrame,
    threshold: int = TOP_UP_THRESHOLD,
    account_limits: Sequence[int] = ACCOUNT_LIMITS,
) -> DataFrame:
    """Queue low-sample codes by descending listing count and assign each account a queue range."""
    queue_df = rank_by_count(find_low_sample_upcs(master, threshold), "queue_no")
    n_limits_exceeded = sum(
        (col("queue_no") > limit).cast("int") for limit in account_limits
    )
    planned_df = queue_df.filter(col("queue_no") <= max(account_limits))
    return planned_df.withColumn("account_no", n_limits_exceeded + 1)


def build_upc_batches(
    master: DataFrame, batch_size: int = LOOKUP_BATCH_SIZE
) -> DataFrame:
    """Split the distinct ``upc`` values into 0-indexed batches, in order of first occurrence."""
    upcs_df = master.groupBy("upc").agg(F.min("row_id").alias("first_row_id"))
    queue_df = number_rows(upcs_df, "queue_no", ["first_row_id"])
    return queue_df.withColumn("batch_no", floor((col("queue_no") - 1) / batch_size))


def stale_upcs(master: DataFrame, responses: DataFrame) -> DataFrame:
    """Queue valid codes by last successful search: those with none first, then oldest first."""
    last_queried_df = (
        calls.with_totals(calls.filter_by_search(responses, kind=UPC))
        .filter(isnotnull("total_entries"))
        .groupBy(col("query_key").alias("upc"))
        .agg(F.max("captured_at").alias("last_queried_at"))
    )
    products_df = upc_counts(master.filter(is_valid_code("upc"))).join(
        last_queried_df, "upc", "left"
    )
    return number_rows(
        products_df,
        "queue_no",
        [asc_nulls_first("last_queried_at"), "n_listings", "upc"],
    )


def pending_urls(listings: DataFrame) -> DataFrame:
    """Return the URLs of listings that still need to be scraped."""
    return listings.filter(is_pending()).select("url")


def scrape_queue(
    listings: DataFrame, pages: DataFrame, scrape_results: DataFrame
) -> DataFrame:
    """Return pending URLs that have no fetched page or scraped code, with failed fetch counts."""
    attempts_df = pages.groupBy("url").agg(
        bool_or(~fetch_failed()).alias("fetched"),
        count_distinct("page_id").alias("n_attempts"),
        F.max("fetched_at").alias("last_attempt_at"),
    )
    scraped_urls_df = scrape_results.filter(isnotnull("upc")).select("url").distinct()
    return (
        pending_urls(listings)
        .join(scraped_urls_df, "url", "left_anti")
        .join(attempts_df, "url", "left")
        .filter(~col("fetched").eqNullSafe(True))
        .select(
            "url",
            coalesce("n_attempts", lit(0)).alias("failed_fetches"),
            "last_attempt_at",
        )
    )


def get_distinct_searches(terms: DataFrame) -> DataFrame:
    """Return the distinct searches with a non-blank key, without normalizing the keys."""
    return terms.filter(has_content(col("query_key"))).select(*SEARCH_KEY).distinct()


def last_page() -> Column:
    """Look up ``LAST_PAGE`` for each row's ``query_kind``; null for kinds that are not paginated."""
    last_page_by_kind = create_map(
        *(lit(value) for entry in LAST_PAGE.items() for value in entry)
    )
    return last_page_by_kind[col("query_kind")]


def build_request_grid(terms: DataFrame, responses: DataFrame) -> DataFrame:
    """Build one row per page of each keyword and store search, with its call count and status."""
    is_paged_kind = col("query_kind").isin(*LAST_PAGE)
    grid_responses_df = calls.filter_by_search(responses, mode=PAGED).filter(
        col("page_no").between(1, last_page())
    )
    outcome = struct(
        count_distinct("response_id").alias("n_calls"),
        bool_or(isnotnull("total_entries")).alias("answered"),
    )
    # Collect each search's calls into a map of at most 100 pages to avoid shuffling the grid.
    outcomes_df = (
        calls.with_totals(grid_responses_df)
        .groupBy(*SEARCH_KEY, "page_no")
        .agg(outcome.alias("outcome"))
        .groupBy(*SEARCH_KEY)
        .agg(
            map_from_entries(collect_list(struct("page_no", "outcome"))).alias("called")
        )
    )
    page_outcome = col("called")[col("page_no")]
    return (
        get_distinct_searches(terms.filter(is_paged_kind))
        .join(outcomes_df, list(SEARCH_KEY), "left")
        .withColumn("page_no", explode(sequence(lit(1), last_page())))
        .select(
            *SEARCH_KEY,
            "page_no",
            coalesce(page_outcome["n_calls"], lit(0)).alias("n_calls"),
            coalesce(page_outcome["answered"], lit(False)).alias("answered"),
        )
    )


def call_schedule(
    terms: DataFrame,
    responses: DataFrame,
    page_size: int = RESULTS_PER_PAGE,
    daily_quota: int = DAILY_CALL_QUOTA,
    n_accounts: int = len(ACCOUNT_LIMITS),
) -> DataFrame:
    """Schedule the remaining calls of paged searches, filling each account's daily quota in turn.

    Searches are sorted before their pending pages are exploded, so individual calls are not sorted.
    """
    successful_df = calls.with_totals(calls.filter_by_search(responses, mode=PAGED))
    successful_df = successful_df.filter(isnotnull("total_entries"))
    page_in_grid = when(col("page_no").between(1, last_page()), col("page_no"))
    progress_df = successful_df.groupBy(*SEARCH_KEY).agg(
        max_by("total_entries", struct("captured_at", "response_id")).alias(
            "total_entries"
        ),
        collect_set(page_in_grid).alias("done"),
    )
    n_pages = coalesce(ceil(col("total_entries") / page_size), lit(1))
    required_pages = F.filter(
        sequence(lit(1), last_page()), lambda page_no: page_no <= n_pages
    )
    searches_df = (
        terms.filter(col("query_kind").isin(*LAST_PAGE) & has_content(col("query_key")))
        .groupBy(*SEARCH_KEY)
        .agg(F.min("term_id").alias("term_id"))
        .join(progress_df, list(SEARCH_KEY), "left")
        .withColumn(
            "open", coalesce(array_except(required_pages, "done"), required_pages)
        )
    )
    queue_df = with_running_aggregates(
        searches_df, [], ["term_id"], n_earlier=running_sum(size("open"))
    )
    call_index = col("n_earlier") + col("pos")
    account_day_index = floor(call_index / daily_quota)
    return queue_df.select("*", posexplode("open").alias("pos", "page_no")).select(
        *SEARCH_KEY,
        "page_no",
        "total_entries",
        (call_index + 1).alias("call_no"),
        (floor(account_day_index / n_accounts) + 1).cast("int").alias("day_no"),
        (account_day_index % n_accounts + 1).cast("int").alias("account_no"),
    )


def search_yield(responses: DataFrame, master: DataFrame) -> DataFrame:
    """Count the API calls made and the rows, URLs and new URLs returned for each search key."""
    parsed_df = calls.with_offers(calls.parse_responses(responses)).select(
        *SEARCH_KEY,
        "response_id",
        "search_id",
        "total_entries",
        col("offers.url").alias("urls"),
    )
    parsed_df = materialize(calls.deduplicate_responses(parsed_df))
    metrics_df = parsed_df.groupBy(*SEARCH_KEY).agg(
        count_distinct("search_id").alias("n_searches"),
        count("*").alias("n_calls"),
        count_if(isnull("total_entries")).alias("n_failed"),
        F.sum(size("urls")).alias("n_rows"),
    )
    urls_df = (
        parsed_df.withColumn("url", explode("urls"))
        .groupBy(*SEARCH_KEY, "url")
        .agg(F.min("response_id").alias("response_id"))
    )
    new_urls_df = filter_new_urls(
        deduplicate_candidates(urls_df, ["response_id"]),
        master.select("url").distinct(),
    )
    for name, df in (("n_urls", urls_df), ("n_new_urls", new_urls_df)):
        counts_df = df.groupBy(*SEARCH_KEY).agg(count("*").alias(name))
        metrics_df = metrics_df.join(counts_df, list(SEARCH_KEY), "left").fillna(
            {name: 0}
        )
    return metrics_df.withColumn("new_per_call", col("n_new_urls") / col("n_calls"))


def keyword_suggestions(
    master: DataFrame,
    terms: DataFrame,
    top_n: int = 100,
    threshold: int = MIN_SAMPLE_SIZE,
) -> DataFrame:
    """Suggest the unsearched title words that cover the largest number of low-sample products."""
    valid_df = master.filter(is_valid_code("upc")).select("upc", "title")
    searched_words_df = (
        terms.filter(
            (col("query_kind") == KEYWORD) & (array_size(words("query_key")) == 1)
        )
        .select(explode(words("query_key")).alias("word"))
        .distinct()
    )
    order_by = [desc("n_products"), "word"]
    top_words_df = (
        lookup(
            valid_df, find_low_sample_upcs(valid_df, threshold), ["upc"], "left_semi"
        )
        .select("upc", explode(words("title")).alias("word"))
        .groupBy("word")
        .agg(count_distinct("upc").alias("n_products"), count("*").alias("n_listings"))
        .join(searched_words_df, "word", "left_anti")
        .orderBy(*order_by)
        .limit(top_n)
    )
    entry = struct((-col("n_products")).alias("rank"), *top_words_df.columns)
    ranked_df = top_words_df.agg(
        posexplode(sort_array(collect_list(entry))).alias("index", "entry")
    )
    return ranked_df.select(
        *(f"entry.{name}" for name in top_words_df.columns),
        (col("index") + 1).alias("suggestion_no"),
    )
