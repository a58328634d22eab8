"""Taking over data from before the installation: saved page files, and exports of a database."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankpulse import schemas
from rankpulse.sources.archive import archive_files, archive_index, archived_pages
from rankpulse.sources.exports import read_export
from rankpulse.sources.sinks import PartitionedStore, materialize, new_run_id

FILES_PER_DAY = 8
PAGES_AT_ONCE = 20_000  # of an archive: their files are listed together


def import_page_archive(location: str, pages: PartitionedStore, workspace: str, first_date: dt.date | None = None,
                        last_date: dt.date | None = None) -> DataFrame:
    """Append the saved pages of these dates (all by default) that the page table lacks, and return
    them. A rerun finds every page stored: it opens no page file and appends nothing."""
    spark, run = pages.spark, f"{workspace}/runs/{new_run_id()}"
    missing = materialize(archive_index(spark, location, first_date, last_date).join(
        pages.read().select("page_id"), "page_id", "left_anti"), f"{run}/missing_pages")
    portions = day_portions(missing.groupBy("fetch_date").count().orderBy("fetch_date").collect())
    if not portions:
        return spark.createDataFrame([], pages.schema)
    for days in portions:
        found = archived_pages(missing.where(F.col("fetch_date").isin(days)), archive_files(spark, location, days))
        found.select(*pages.schema.fieldNames()).write.mode("append").parquet(f"{run}/imported")
    rows = spark.read.schema(pages.schema).parquet(f"{run}/imported")
    pages.append(rows, FILES_PER_DAY)
    return rows


def day_portions(counts: list[tuple[dt.date, int]], pages: int = PAGES_AT_ONCE) -> list[list[dt.date]]:
    """Dates in groups of at most so many pages, or of a single date."""
    portions, size = [], 0
    for day, n in counts:
        if not portions or size + n > pages:
            portions, size = [*portions, []], 0
        portions[-1].append(day)
        size += n
    return portions


def import_history(history_exports: str, ledger_exports: str, history: PartitionedStore, ledger: PartitionedStore) -> DataFrame:
    """Fill an empty history and its alert ledger from a database's text exports, and return the
    history. The next trend run goes on from both. The history is written last, so an import that was
    stopped before can be run again."""
    if not history.read().isEmpty():
        raise ValueError(f"{history.location} already has rows")
    if ledger.read().isEmpty():
        ledger.append(read_export(ledger.spark, ledger_exports, schemas.BUZZ_ALERTS_SENT), FILES_PER_DAY)
    history.append(read_export(history.spark, history_exports, schemas.BUZZ_HISTORY), FILES_PER_DAY)
    return history.read()
