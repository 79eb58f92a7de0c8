"""Split the CSV files of legacy crawls into records.

Quoted fields may contain newlines, and Spark's CSV reader cannot split a file in multiline mode.
This module reads files of any size line by line in parallel, then reassembles the few multiline
records.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    isnotnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    url_decode,
    when,
)

from offerloom.functions.csv_fields import ends_within_quotes, split_record
from offerloom.operators.keyed import lookup
from offerloom.operators.ordered import (
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from offerloom.sources.files import Location


def read_csv_files(root: Location) -> DataFrame:
    """Read all ``*.csv`` files under ``root`` into records with the ``csv_records`` schema.

    ``folder`` is the file's directory relative to ``root``. A line whose quote is never properly
    closed becomes a single malformed record, so it does not consume the following lines.
    """
    raw_lines = root.spark.read.text(
        root.path, lineSep="\n", pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    lines = _with_spans(
        raw_lines.select(
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id().alias("place_in_block"),
            col("value").alias("text"),
        )
    )
    closes_span = (
        col("continues")
        & split_record(_prepend_quote(_strip_carriage_return())).isNotNull()
    )
    closed_spans = lines.filter(closes_span).select("span")
    ordered_lines = sort_array(collect_list(struct("line_no", "text")))["text"]
    multiline_records = (
        lookup(lines.filter(isnotnull("span")), closed_spans, ["span"])
        .groupBy("file_path", "span")
        .agg(
            F.min("line_no").alias("line_no"),
            array_join(ordered_lines, "\n").alias("text"),
        )
    )
    single_line_records = lookup(lines, closed_spans, ["span"], "left_anti").select(
        *multiline_records.columns
    )
    path = url_decode(replace("file_path", lit("+"), lit("%2B")))
    path_parts = split(regexp_replace(path, "^[^/]*(//[^/]*)?/", ""), "/")
    relative_dir_parts = F.slice(
        path_parts, root.depth() + 1, size(path_parts) - root.depth() - 1
    )
    records = single_line_records.union(multiline_records).select(
        col("line_no").alias("record_id"),
        array_join(relative_dir_parts, "/").alias("folder"),
        element_at(path_parts, -1).alias("file_name"),
        _strip_carriage_return().alias("record_text"),
    )
    return records.filter(col("record_text") != "")


def _with_spans(lines: DataFrame) -> DataFrame:
    """Number the lines and assign a shared ``span`` ID to those that may form a multiline record.

    A line that ends within quotes toggles the state: it opens a span or closes the open one. A line
    that is invalid inside a quoted field resets the state, ending any open span. A line therefore
    ``continues`` a span if an odd number of toggles has occurred since the last reset.
    """
    opens_quote = ends_within_quotes("text").cast("int")
    resets_span = ~ends_within_quotes(_prepend_quote(col("text"))) & (opens_quote == 0)
    n_opening = col("n_opening")
    lines = with_running_aggregates(
        lines,
        [],
        ["file_path", "file_block_start", "place_in_block"],
        line_no=running_sum(lit(1)),
        n_opening=running_sum(opens_quote),
    )
    lines = with_running_aggregates(
        lines,
        ["file_path"],
        ["line_no"],
        at_reset=running_max(when(resets_span, n_opening)),
        at_start=running_min(n_opening),
    )
    continues_span = (n_opening - coalesce("at_reset", "at_start", n_opening)) % 2 == 1
    span_id = when(continues_span, n_opening).when(opens_quote == 1, n_opening + 1)
    return lines.withColumns({"continues": continues_span, "span": span_id})


def _prepend_quote(text: Column) -> Column:
    return concat(lit('"'), text)


def _strip_carriage_return() -> Column:
    return regexp_replace("text", r"\r\z", "")
