"""Master table operations shared by batch and streaming jobs.

Each step is a single idempotent commit, so an interrupted job can simply be rerun. After the
initial load, only changed rows are written.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from offerloom.functions.codes import is_pending
from offerloom.operators import master as merging
from offerloom.operators.keyed import SortOrder, prefilter_by_keys
from offerloom.operators.pages import extract_latest_page_codes
from offerloom.sources.crawl_folder import CrawlFolder
from offerloom.sources.saved_table import VersionedTable
from offerloom.sources.scratch import materialize, release
from offerloom.sources.tables import has_master, read_master


def read_initial_master(folder: CrawlFolder, data_dir: str) -> DataFrame:
    """Read the folder's master, falling back to the input master and then to an empty DataFrame."""
    if _should_seed_from_input(folder, data_dir):
        return read_master(folder.spark, data_dir)
    return folder.master.read()


def open_master(
    folder: CrawlFolder, data_dir: str, clustered: bool = False
) -> VersionedTable:
    """Return the folder's master, seeding a missing one from any input master, one row per URL."""
    if _should_seed_from_input(folder, data_dir):
        folder.master.replace(
            merging.deduplicate_by_url(read_master(folder.spark, data_dir)), clustered
        )
    return folder.master


def prepare_new_rows(
    master: VersionedTable, listings: DataFrame, order_by: SortOrder, run_id: str
) -> DataFrame:
    """Return the listings missing from the master, with ``row_id`` and ``added_by`` assigned.

    ``listings`` must have one row per URL.
    """
    new_listings = merging.filter_new_urls(listings, master.read())
    numbered_listings = merging.assign_row_ids(
        new_listings, order_by, master.highest("row_id")
    )
    return numbered_listings.withColumn("added_by", lit(run_id))


def add_listings(
    master: VersionedTable, candidates: DataFrame, order_by: SortOrder, run_id: str
) -> None:
    """Append the first candidate, ranked by ``order_by``, for each URL not yet in the master."""
    master.append(
        prepare_new_rows(
            master,
            merging.deduplicate_candidates(candidates, order_by),
            order_by,
            run_id,
        )
    )


def add_page_codes(master: VersionedTable, pages: DataFrame, run_id: str) -> None:
    """Update each pending listing with the codes or sentinels from its latest fetched page."""
    pending = materialize(master.read().filter(is_pending()))
    codes = extract_latest_page_codes(prefilter_by_keys(pages, pending, "url"))
    updates = merging.get_updated_rows(pending, codes)
    master.upsert(updates.withColumn("coded_by", lit(run_id)))
    release(pending)


def _should_seed_from_input(folder: CrawlFolder, data_dir: str) -> bool:
    return not folder.master.exists() and has_master(folder.spark, data_dir)
