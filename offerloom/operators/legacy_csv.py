"""The CSV files of older crawls: typing their records, mending them and comparing backups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    count,
    equal_null,
    get,
    isnotnull,
    isnull,
    lpad,
    min_by,
    sha2,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from offerloom import sentinels
from offerloom.functions.csv_fields import split_record, unquote
from offerloom.functions.text import extract_full_match_group, is_full_match
from offerloom.functions.times import parse_minute_stamp
from offerloom.operators.keyed import first_per_key, lookup, with_column_evaluated_once
from offerloom.operators.ordered import running_max, with_running_aggregates
from offerloom.schemas import CSV_HEADERS, LISTING_COLUMNS
from offerloom.sources.scratch import materialize

FILE_KEY = ("folder", "file_name")
MASTER_FILE = "master.csv"
BACKUP_FILE_PATTERN = r"[0-9]{14}_backup\.csv"
# How the files spell a missing value.
MISSING_VALUES = ("", "NA", "nan")
UPC_DIGITS = 12
REPAIR_FLAGS = ("price_repaired", "swapped", "upc_repaired")

_DECIMAL_PATTERN = r"[0-9]+(?:\.[0-9]+)?"


def parse_records(records: DataFrame) -> DataFrame:
    """Read each data record under its own file's header.

    Adds the listing columns as text, and ``reason``, which is null unless the record is broken.
    Columns are bound by name, so index columns fall away and absent columns are null.
    """
    names = transform(split_record("record_text"), unquote)
    headers = first_per_key(records, FILE_KEY, ["record_id"]).withColumn("names", names)
    places = (
        array_position("names", header).alias(name)
        for name, header in CSV_HEADERS.items()
    )
    layouts = headers.select(
        *FILE_KEY,
        col("record_id").alias("header_id"),
        array_size("names").alias("width"),
        struct(*places).alias("place"),
    )
    # As a table the layouts have a known size, and if that is small the records are not shuffled.
    headed = lookup(records, materialize(layouts), FILE_KEY)
    data = headed.filter(col("record_id") != col("header_id"))
    fields = transform(split_record("record_text"), _parse_field)
    reason = (
        when(isnull("width"), "broken_header")
        .when(isnull("fields"), "broken_quotes")
        .when(array_size("fields") != col("width"), "wrong_field_count")
    )
    values = (
        get("fields", col(f"place.{name}").cast("int") - 1).alias(name)
        for name in CSV_HEADERS
    )
    return with_column_evaluated_once(data, "fields", fields).select(
        *records.columns, reason.alias("reason"), *values
    )


def get_valid_rows(parsed: DataFrame) -> DataFrame:
    """The sound records, with the listing columns in their declared types. Nothing is mended."""
    return _select_typed_rows(parsed, {"price": _parse_price()})


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """The broken records, with their file and what is wrong with them."""
    broken = parsed.filter(isnotnull("reason"))
    return broken.select("record_id", *FILE_KEY, "reason", "record_text")


def repair_rows(parsed: DataFrame) -> DataFrame:
    """The sound records with three known kinds of damage undone, and a flag for each.

    Older crawlers joined price and shipping as text, wrote title and condition into each other's
    column after a code lookup, and let codes pass through a number type.
    """
    glued = r"([0-9]++\.[0-9]{1,2})([0-9]++\.[0-9]++)"
    mended_price = coalesce(
        extract_full_match_group(
            "price", f"({_DECIMAL_PATTERN}){sentinels.UNFOUND}"
        ).cast("double"),
        extract_full_match_group("price", glued, 1).cast("double")
        + extract_full_match_group("price", glued, 2).cast("double"),
    )
    title_is_condition = is_full_match("title", f"[0-9]+|{sentinels.UNFOUND}")
    swapped = (
        (col("url_check") == sentinels.LOOKED_UP) & title_is_condition
    ).eqNullSafe(True)
    whole = coalesce(extract_full_match_group("upc", r"([0-9]+)\.0"), "upc")
    upc = when(
        is_full_match(whole, "[0-9]{9,11}"), lpad(whole, UPC_DIGITS, "0")
    ).otherwise(whole)
    title = col("title")
    condition = col("condition_id")
    mended = {
        "upc": upc,
        "price": coalesce(mended_price, _parse_price()),
        "title": when(swapped, condition).otherwise(title),
        "condition_id": when(swapped, title).otherwise(condition),
    }
    flags = dict(
        zip(REPAIR_FLAGS, (mended_price.isNotNull(), swapped, ~equal_null(upc, "upc")))
    )
    return _select_typed_rows(parsed, mended | flags)


def filter_backup_records(records: DataFrame) -> DataFrame:
    """The records of the files that are backups."""
    return records.filter(is_full_match("file_name", BACKUP_FILE_PATTERN))


def get_latest_backup_records(records: DataFrame) -> DataFrame:
    """The records of each folder's newest backup."""
    backups = filter_backup_records(records)
    newest = backups.groupBy("folder").agg(F.max("file_name").alias("file_name"))
    return lookup(backups, materialize(newest), FILE_KEY, "left_semi")


def merge_backups(accepted: DataFrame) -> DataFrame:
    """The first record of each url, with ``n_folders``, the number of folders that have the url."""
    record = struct(*accepted.drop("url").columns)
    return (
        accepted.filter(isnotnull("url"))
        .groupBy("url", "folder")
        .agg(min_by(record, "record_id").alias("first"))
        .groupBy("url")
        .agg(
            min_by("first", "first.record_id").alias("first"),
            count("*").alias("n_folders"),
        )
        .select("url", "first.*", "n_folders")
    )


def diff_backups(records: DataFrame) -> DataFrame:
    """The urls that each backup added, removed or changed since its folder's previous backup."""
    backups = filter_backup_records(records)
    files = backups.select(*FILE_KEY).distinct()
    successions = with_running_aggregates(
        files, ["folder"], ["file_name"], previous=running_max("file_name")
    ).filter(isnotnull("previous"))

    rows = get_valid_rows(parse_records(backups)).filter(isnotnull("url"))
    # Comparing a digest keeps the other columns out of both shuffles.
    digest = unhex(sha2(to_json(struct(*_normalize_for_comparison())), 256))
    listings = rows.select(
        *FILE_KEY,
        "url",
        "record_id",
        struct("upc", "price", digest.alias("digest")).alias("new"),
    )
    contents = materialize(
        first_per_key(listings, [*FILE_KEY, "url"], ["record_id"]).drop("record_id")
    )
    later = lookup(contents, successions, FILE_KEY, "left_semi")
    as_previous = contents.withColumnsRenamed({"file_name": "previous", "new": "old"})
    earlier = lookup(as_previous, successions, ["folder", "previous"]).drop("previous")

    kind = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    return (
        later.join(earlier, [*FILE_KEY, "url"], "full")
        .filter(~equal_null("old.digest", "new.digest"))
        .select(
            *FILE_KEY,
            "url",
            kind.alias("change_kind"),
            col("old.upc").alias("old_upc"),
            col("new.upc").alias("new_upc"),
            col("old.price").alias("old_price"),
            col("new.price").alias("new_price"),
        )
    )


def _select_typed_rows(parsed: DataFrame, values: dict[str, Column]) -> DataFrame:
    """The sound records' listing columns, with ``values`` in place of them or after them."""
    columns = {name: col(name) for name in ("record_id", *FILE_KEY, *LISTING_COLUMNS)}
    columns |= {"captured_at": parse_minute_stamp("captured_at"), **values}
    named = (value.alias(name) for name, value in columns.items())
    return parsed.filter(isnull("reason")).select(*named)


def _normalize_for_comparison() -> list[Column]:
    """The listing columns, with negative zero made zero so that equal prices are spelled alike."""
    price = (col("price") + 0.0).alias("price")
    return [price if name == "price" else col(name) for name in LISTING_COLUMNS]


def _parse_field(field: Column) -> Column:
    spellings = [*MISSING_VALUES, *(f'"{value}"' for value in MISSING_VALUES)]
    return when(~field.isin(spellings), unquote(field))


def _parse_price() -> Column:
    return extract_full_match_group("price", f"(-?{_DECIMAL_PATTERN})").cast("double")
