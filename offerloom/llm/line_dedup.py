"""Remove boilerplate lines repeated across a host's pages, using only built-in Spark functions.

Lines are counted as 64-bit hashes with partial aggregation, so large hosts and frequent lines do
not cause skew. A host's boilerplate fits in one array regardless of its page count: it has fewer
entries than the host's mean number of lines per page divided by ``max_ratio``. Each page filters
its own lines against that array, which avoids exploding and regrouping the page text.

The body of a heavily duplicated page is also repeated, but is not boilerplate. Exact duplicates
therefore count once, and near-duplicates (mostly repeated text) are excluded from line counts. The
repetition ratio is measured on clauses, since one edited word would make a whole paragraph unique.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    log2,
    lower,
    octet_length,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    trim,
    try_divide,
    try_parse_url,
    when,
    xxhash64,
)

from offerloom.llm.columns import configure_session, unique_column_name
from offerloom.operators.keyed import first_per_key, lookup, with_column_evaluated_once
from offerloom.sources.scratch import materialize, release

MAX_RATIO = 0.01
MIN_PAGES = 5
# Repetition ratio thresholds: near-duplicate if >= COPY_SHARE, original if <= ORIGINAL_SHARE.
COPY_SHARE, ORIGINAL_SHARE = 0.8, 0.5

# Characters trimmed from both ends of a line before hashing.
_TRIM_CHARS = " \t\r\x0b\x0c"
_CLAUSE_END = "[\r\n.,;:!?。，]"


def remove_boilerplate_lines(
    pages: DataFrame,
    host: Column | str = "source",
    text_col: str = "text",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Drop lines that appear, at any position, on more than ``max_ratio`` of their host's pages.

    Returns every row with the cleaned text, ``n_lines`` (before cleaning) and ``n_dropped``.
    ``host`` may be an expression, such as :func:`extract_host`.

    * A line must also be on at least ``min_pages`` pages, or a small host would lose every line.
    * Lines exactly at the ratio, blank lines and lines repeated only within a page are kept.
    * Each distinct text of a host counts as one page, including the empty and the null text.
    * Duplicate pages do not make a line boilerplate: only the host's boilerplate is dropped.
    * A page that would lose at least ``COPY_SHARE`` of its text loses only the lines that are
      frequent among original pages.
    * Rows with a null host are grouped as one host. A null text stays null and has no lines.
    """
    configure_session(pages.sparkSession)
    host = col(host) if isinstance(host, str) else host
    lines = split(text_col, "\n")
    host_col, boilerplate_col, clean_col = (
        unique_column_name(pages, name) for name in ("site", "common", "kept")
    )

    boilerplate_df = _find_boilerplate_lines(
        pages.select(host, text_col).toDF("host", "text"), max_ratio, min_pages
    )
    joined_df = pages.join(
        boilerplate_df.toDF(host_col, boilerplate_col),
        host.eqNullSafe(col(host_col)),
        "left",
    )

    def drop_boilerplate(confidence: str) -> Column:
        return F.filter(
            lines,
            lambda line: ~_sorted_array_contains(
                col(boilerplate_col)[confidence], _hash_line(line)
            ),
        )

    length = F.length(text_col)
    dropped_ratio = try_divide(length - F.length(array_join(clean_col, "\n")), length)
    clean_lines = when(
        dropped_ratio >= COPY_SHARE, drop_boilerplate("certain")
    ).otherwise(col(clean_col))
    joined_df = with_column_evaluated_once(
        joined_df, clean_col, drop_boilerplate("likely")
    )
    n_lines = coalesce(array_size(lines), lit(0))
    output_columns = {
        text_col: array_join(clean_col, "\n"),
        "n_lines": n_lines,
        "n_dropped": n_lines - coalesce(array_size(clean_col), lit(0)),
    }
    cleaned_df = with_column_evaluated_once(
        joined_df, clean_col, clean_lines
    ).withColumns(output_columns)
    return cleaned_df.drop(host_col, boilerplate_col, clean_col)


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return lower(try_parse_url(url, lit("HOST")))


def _find_boilerplate_lines(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the sorted hashes of ``likely`` and ``certain`` boilerplate ``lines`` per ``host``.

    ``likely`` lines are frequent after excluding near-duplicate pages; ``certain`` lines are
    frequent when only original pages are counted.
    """
    texts = materialize(_deduplicate_host_texts(pages))
    page_counts = texts.groupBy("host").agg(count("*").alias("n_pages"))

    def is_frequent(count_col: str) -> Column:
        return (col(count_col) >= min_pages) & (
            col(count_col) / col("n_pages") > max_ratio
        )

    def collect_frequent_hashes(count_col: str) -> Column:
        return sort_array(collect_list(when(is_frequent(count_col), col("hash"))))

    def filter_frequent(counts: DataFrame) -> DataFrame:
        candidates = lookup(
            counts.filter(col("count") >= min_pages), page_counts, ["host"], "left"
        )
        return candidates.filter(is_frequent("count"))

    clauses = texts.select(
        "host", explode(array_distinct("clauses.hash")).alias("hash")
    )
    frequent_clauses = materialize(
        filter_frequent(clauses.groupBy("host", "hash").count())
    )
    line_counts = (
        lookup(
            texts,
            _compute_repetition_ratios(texts, frequent_clauses),
            ["digest", "host"],
        )
        .filter(col("share") < COPY_SHARE)
        .select("host", "share", explode("lines").alias("hash"))
        .groupBy("host", "hash")
        .agg(count("*"), count_if(col("share") <= ORIGINAL_SHARE))
        .toDF("host", "hash", "count", "n_originals")
    )
    line_hashes = struct(
        collect_frequent_hashes("count").alias("likely"),
        collect_frequent_hashes("n_originals").alias("certain"),
    )
    # Materialize for accurate size statistics: Spark broadcasts it if small, else splits skewed hosts.
    boilerplate_df = materialize(
        filter_frequent(line_counts).groupBy("host").agg(line_hashes.alias("lines"))
    )
    release(texts, frequent_clauses)
    return boilerplate_df


def _deduplicate_host_texts(pages: DataFrame) -> DataFrame:
    """Deduplicate texts per ``host``, returning a ``digest`` and hashed ``lines`` and ``clauses``."""

    def fingerprint_clause(clause: Column) -> Column:
        trimmed = trim(clause)
        return struct(
            xxhash64(trimmed).alias("hash"), octet_length(trimmed).alias("size")
        )

    line_hashes = transform(split("text", "\n"), _hash_line)
    hashed_df = pages.select(
        "host",
        xxhash64("text").alias("digest"),
        array_except(line_hashes, array(_hash_line(lit("")))).alias("lines"),
        transform(split("text", _CLAUSE_END), fingerprint_clause).alias("clauses"),
    )
    return first_per_key(hashed_df, ["digest", "host"], ["digest"])


def _compute_repetition_ratios(
    texts: DataFrame, frequent_clauses: DataFrame
) -> DataFrame:
    """Return the fraction (``share``) of each text's bytes in its host's ``frequent_clauses``."""
    clauses = texts.select("digest", "host", inline("clauses"))
    repeated_bytes = F.sum(when(isnotnull("count"), col("size")).otherwise(0))
    repetition_ratio = repeated_bytes / greatest(F.sum("size"), lit(1))
    joined_df = lookup(clauses, frequent_clauses, ["hash", "host"], "left")
    return joined_df.groupBy("digest", "host").agg(repetition_ratio.alias("share"))


def _hash_line(line: Column) -> Column:
    return xxhash64(btrim(line, lit(_TRIM_CHARS)))


def _sorted_array_contains(sorted_array: Column, value: Column) -> Column:
    """Test membership by binary search, to avoid quadratic time on pages with many lines."""
    exponents = sequence(floor(log2(array_size(sorted_array))).cast("int"), lit(0))

    def advance(state: Column, exponent: Column) -> Column:
        probe_index = state["at"] + call_function("shiftleft", lit(1), exponent)
        can_advance = get(sorted_array, probe_index) <= state["value"]
        return state.withField(
            "at", when(can_advance, probe_index).otherwise(state["at"])
        )

    def is_match(state: Column) -> Column:
        return get(sorted_array, state["at"]) == state["value"]

    initial_state = struct(value.alias("value"), lit(0).alias("at"))
    return coalesce(aggregate(exponents, initial_state, advance, is_match), lit(False))
