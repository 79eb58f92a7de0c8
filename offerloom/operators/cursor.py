"""Price cursor pagination: page through a search by raising its minimum price.

Each price at or above the cursor advances it to that price plus $0.50. The result is order-dependent
(10.0, 10.3 ends at 10.5, not 10.8), so partial aggregates cannot be merged. Searches within the size
limits are folded in a single expression; larger ones use a distributed scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    element_at,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from offerloom.operators.keyed import (
    lookup,
    split_by_group_size,
    union_all,
    with_column_evaluated_once,
)
from offerloom.operators.ordered import (
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from offerloom.operators.responses import (
    CALL_LIMIT,
    CALL_ORDER,
    FULL_PAGE_SIZE,
    has_more_pages,
)
from offerloom.sources.scratch import materialize, release

# Price range of a cursor search and the cursor increment, in dollars.
START_PRICE = 1.0
MAX_PRICE = 150.0
CURSOR_STEP = 0.5

# Maximum number of calls and distinct prices per search to collect into a single row.
MAX_CALLS_PER_ROW = CALL_LIMIT + 1
MAX_PRICES_PER_ROW = 50_000


@dataclass(frozen=True)
class CursorRule:
    """Price range and step size of a cursor search."""

    start_price: float = START_PRICE
    max_price: float = MAX_PRICE
    step: float = CURSOR_STEP

    def __post_init__(self) -> None:
        if self.step <= 0:
            raise ValueError(
                "a cursor with a step of 0 or less never gets past a price"
            )

    @property
    def start(self) -> Column:
        return lit(float(self.start_price))

    def advance(self, cursor: Column, prices: Column) -> Column:
        """Return the cursor position after processing an array of prices."""
        return aggregate(
            prices,
            cursor,
            lambda acc, price: when(price >= acc, price + self.step).otherwise(acc),
        )


DEFAULT_RULE = CursorRule()


def compute_price_cursors(
    calls: DataFrame,
    max_calls: int = MAX_CALLS_PER_ROW,
    max_prices: int = MAX_PRICES_PER_ROW,
    rule: CursorRule = DEFAULT_RULE,
) -> DataFrame:
    """Compute the cursor before and after each call of each search.

    ``calls`` has one row per response, as returned by ``get_response_prices``. It is read several
    times, so it should be materialized. The two limits select the algorithm and do not affect the
    result.
    """
    n_full_pages = greatest(array_size("prices") / FULL_PAGE_SIZE, lit(1))
    small_searches, large_searches = split_by_group_size(
        calls, ["search_id"], max_calls, n_full_pages
    )
    cursors = _compute_cursors_by_fold(small_searches, rule)
    if large_searches is not None:
        cursors = cursors.unionByName(
            _compute_cursors_by_scan(large_searches, max_prices, rule)
        )
    return cursors.select(
        "response_id", "search_id", "page_no", "cursor_before", "cursor_after"
    )


def search_states(calls: DataFrame) -> DataFrame:
    """Return each search's cursor, call count and completion flag; see :func:`compute_price_cursors`."""
    final_cursor = F.max("cursor_after").alias("min_price")
    cursors = compute_price_cursors(calls).groupBy("search_id").agg(final_cursor)
    progress = calls.groupBy("search_id").agg(
        count("*").alias("n_calls"),
        max_by("total_entries", struct(*CALL_ORDER)).alias("last_total"),
    )
    is_done = ~has_more_pages("last_total", "n_calls")
    return cursors.join(progress, "search_id").select(
        "search_id", "min_price", "n_calls", is_done.alias("is_done")
    )


def compute_cursor_pages(
    matches: DataFrame,
    keys: Sequence[str],
    page_size: int = FULL_PAGE_SIZE,
    max_prices: int = MAX_PRICES_PER_ROW,
    rule: CursorRule = DEFAULT_RULE,
) -> DataFrame:
    """Paginate each search's matches by cursor and count the matches skipped after each page.

    In ascending order, the prices that advance the cursor are independent of page boundaries, with
    at most one per step. They are computed first and then grouped into pages.
    """
    price_levels = (
        matches.filter(col("price").between(rule.start_price, rule.max_price))
        .groupBy(*keys, "price")
        .count()
    )
    price_levels = with_running_aggregates(
        price_levels, keys, [desc("price")], n_dearer=running_sum("count")
    ).select(*keys, "price", (col("count") + col("n_dearer")).alias("n_from_here"))
    searches = (
        find_cursor_steps(price_levels, keys, max_prices, rule)
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct("price", "n_from_here"))).alias("steps"))
    )
    pages = with_column_evaluated_once(
        searches, "pages", _paginate_steps(col("steps"), page_size, rule)
    )
    next_page = get("pages", col("index") + 1)
    n_items = least("page.total_entries", lit(page_size))
    n_remaining = coalesce(next_page["total_entries"], lit(0))
    return pages.select(
        *keys, "pages", posexplode("pages").alias("index", "page")
    ).select(
        *keys,
        (col("index") + 1).alias("page_no"),
        "page.*",
        n_items.alias("n_items"),
        (col("page.total_entries") - n_items - n_remaining).alias("n_skipped"),
    )


def find_cursor_steps(
    price_levels: DataFrame,
    keys: Sequence[str],
    max_prices: int = MAX_PRICES_PER_ROW,
    rule: CursorRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the rows that advance the cursor, taking each group's distinct prices in ascending order."""
    small_groups, large_groups = split_by_group_size(
        price_levels.filter(col("price") >= rule.start), keys, max_prices
    )
    level = struct("price", *price_levels.drop("price", *keys).columns)
    grouped = small_groups.groupBy(*keys).agg(
        sort_array(collect_list(level)).alias("levels")
    )

    def append_if_step(acc: Column, level: Column) -> Column:
        advances_cursor = level["price"] >= element_at(acc, -1)["price"] + rule.step
        return when(advances_cursor, array_append(acc, level)).otherwise(acc)

    first = F.slice("levels", 1, 1)
    rest = F.slice("levels", 2, size("levels"))
    steps = grouped.select(*keys, inline(aggregate(rest, first, append_if_step)))
    if large_groups is not None:
        step_prices = _traverse_by_pointer_doubling(
            large_groups.select(*keys, "price"), keys, rule
        )
        steps = steps.unionByName(
            lookup(large_groups, step_prices, [*keys, "price"], "left_semi")
        )
    return steps


def _compute_cursors_by_fold(calls: DataFrame, rule: CursorRule) -> DataFrame:
    """Compute cursors for searches whose calls fit in a single row."""
    searches = calls.groupBy("search_id").agg(
        sort_array(collect_list(struct(*CALL_ORDER, "prices"))).alias("calls")
    )

    def append_next_cursor(acc: Column, call: Column) -> Column:
        return array_append(acc, rule.advance(element_at(acc, -1), call["prices"]))

    cursors = aggregate("calls", array(rule.start), append_next_cursor)

    def build_cursor_row(call: Column, index: Column) -> Column:
        return struct(
            *(call[name].alias(name) for name in CALL_ORDER),
            get("cursors", index).alias("cursor_before"),
            get("cursors", index + 1).alias("cursor_after"),
        )

    with_cursors = with_column_evaluated_once(searches, "cursors", cursors)
    return with_cursors.select(
        "search_id", inline(transform("calls", build_cursor_row))
    )


def _compute_cursors_by_scan(
    calls: DataFrame, max_prices: int, rule: CursorRule
) -> DataFrame:
    """Compute cursors for searches of any length.

    The cursor is never below an earlier price, so only a new running maximum can advance it. These
    maxima are in ascending order, as :func:`find_cursor_steps` requires.
    """
    search_keys = ["search_id"]

    def append_if_new_max(acc: Column, price: Column) -> Column:
        current_max = coalesce(try_element_at(acc, lit(-1)), "earlier_high")
        return when(price <= current_max, acc).otherwise(array_append(acc, price))

    with_prior_max = with_running_aggregates(
        calls, search_keys, CALL_ORDER, earlier_high=running_max(array_max("prices"))
    )
    new_maxima = aggregate("prices", array().cast("array<double>"), append_if_new_max)
    price_levels = materialize(
        with_prior_max.select(
            *search_keys, "response_id", explode(new_maxima).alias("price")
        )
    )
    cursor_updates = (
        find_cursor_steps(price_levels, search_keys, max_prices, rule)
        .groupBy("response_id")
        .agg((F.max("price") + rule.step).alias("moved_to"))
    )
    with_updates = calls.select(*search_keys, *CALL_ORDER).join(
        cursor_updates, "response_id", "left"
    )
    cursor_before = coalesce("earlier_move", rule.start)
    return with_running_aggregates(
        with_updates, search_keys, CALL_ORDER, earlier_move=running_max("moved_to")
    ).select(
        *search_keys,
        *CALL_ORDER,
        cursor_before.alias("cursor_before"),
        coalesce("moved_to", cursor_before).alias("cursor_after"),
    )


def _traverse_by_pointer_doubling(
    prices: DataFrame, keys: Sequence[str], rule: CursorRule
) -> DataFrame:
    """Traverse cursor steps from each group's lowest price, doubling the jump on each iteration."""
    join_keys = [*keys, "price"]
    pointers = _find_next_steps(prices, keys, rule)
    visited = materialize(prices.groupBy(*keys).agg(F.min("price").alias("price")))
    while True:
        frontier = lookup(visited, pointers, join_keys).select(
            *keys, col("target").alias("price")
        )
        if frontier.isEmpty():
            release(pointers)
            return visited
        stale_tables = visited, pointers
        visited = materialize(visited.unionByName(frontier))
        first_hops = pointers.select(
            *keys, col("price").alias("origin"), col("target").alias("price")
        )
        pointers = materialize(
            lookup(first_hops, pointers, join_keys).select(
                *keys, col("origin").alias("price"), "target"
            )
        )
        release(*stale_tables)


def _find_next_steps(
    prices: DataFrame, keys: Sequence[str], rule: CursorRule
) -> DataFrame:
    """Map each price to its ``target``: the lowest higher price at or above the resulting cursor."""
    # Sort cursors and prices together. If a price is so large that adding the step does not change
    # it, its cursor must sort after it.
    cursor = col("price") + rule.step
    tiebreaker = when(cursor > col("price"), -1).otherwise(1)
    prices_and_cursors = union_all(
        [
            prices.withColumns({"at": col("price"), "tie": lit(0)}),
            prices.withColumns({"at": cursor, "tie": tiebreaker}),
        ]
    )
    is_price = col("tie") == 0
    target = running_min(when(is_price, col("price")))
    return (
        with_running_aggregates(
            prices_and_cursors, keys, [desc("at"), desc("tie")], target=target
        )
        .filter(~is_price & isnotnull("target"))
        .select(*keys, "price", "target")
    )


def _paginate_steps(steps: Column, page_size: int, rule: CursorRule) -> Column:
    """Group a search's steps into pages, using each step's count of matches at or above its price."""

    def build_page(
        min_price: Column, next_min_price: Column, total_entries: Column
    ) -> Column:
        return struct(
            min_price.alias("min_price"),
            next_min_price.alias("next_min_price"),
            total_entries.cast("bigint").alias("total_entries"),
        )

    def add_step(pages: Column, step: Column) -> Column:
        last_page = element_at(pages, -1)
        cursor = step["price"] + rule.step
        fits_on_page = last_page["total_entries"] - step["n_from_here"] < page_size
        with_extended_page = array_append(
            F.slice(pages, 1, size(pages) - 1),
            last_page.withField("next_min_price", cursor),
        )
        with_new_page = array_append(
            pages, build_page(last_page["next_min_price"], cursor, step["n_from_here"])
        )
        return when(fits_on_page, with_extended_page).otherwise(with_new_page)

    def finalize_pages(pages: Column) -> Column:
        last_page = element_at(pages, -1)
        empty_page = build_page(
            last_page["next_min_price"], last_page["next_min_price"], lit(0)
        )
        is_full = last_page["total_entries"] >= page_size
        return when(is_full, array_append(pages, empty_page)).otherwise(pages)

    first_page = build_page(rule.start, rule.start, steps[0]["n_from_here"])
    return aggregate(steps, array(first_page), add_step, finalize_pages)
