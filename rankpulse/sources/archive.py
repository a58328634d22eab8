"""Archives of saved page files: one file per page, in one folder per date.

    fetch_date=2026-11-05/4711.html     the page, UTF-8, nothing else
    fetch_date=2026-11-05/pages.json    a line per page: page_id, board_id, url, status, time_fetched, bytes

A day may have several ``.json`` files. A page counts as saved once it has its line, so write the line
last: a page whose saving broke off is left out until it is saved again. ``bytes`` is the size of the
page's file; Spark never hands out files of size 0, so empty pages are known from their lines alone.
"""

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankpulse.sources.sinks import path_exists


def _folders(df: DataFrame, first: dt.date | None, last: dt.date | None) -> DataFrame:
    """Only the folders of these dates; no file of another one is opened."""
    if first is not None:
        df = df.where(F.col("fetch_date") >= F.lit(first))
    if last is not None:
        df = df.where(F.col("fetch_date") <= F.lit(last))
    return df


def archive_index(spark: SparkSession, location: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """What the archive knows of each page besides its text; a line written twice counts once. Only
    the index files are listed for it, never those of the pages."""
    schema = "page_id long, board_id long, url string, status int, time_fetched string, bytes long, fetch_date date"
    try:
        lines = spark.read.schema(schema).option("basePath", location).json(f"{location}/fetch_date=*/*.json")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND" or not path_exists(spark, location):
            raise
        lines = spark.createDataFrame([], schema)  # an archive without pages
    lines = lines.withColumn("time_fetched", F.col("time_fetched").cast("timestamp_ntz"))
    return _folders(lines, first, last).dropDuplicates(["fetch_date", "page_id"])


def archived_pages(index: DataFrame, files: DataFrame) -> DataFrame:
    """The pages of an index with their html; one whose file is missing is left out."""
    empty = index.where("bytes = 0").withColumn("html", F.lit(""))
    return index.where("bytes > 0").join(files, ["fetch_date", "page_id"]).unionByName(empty)


def archive_files(spark: SparkSession, location: str, days: list[dt.date]) -> DataFrame:
    """The page files of these days: fetch_date, page_id and html, byte for byte. Spark's driver lists
    the files of all these folders, so a large archive is read a few days at a time."""
    files = (spark.read.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary, fetch_date date")
             .option("basePath", location).option("pathGlobFilter", "*.html").load([f"{location}/fetch_date={day}" for day in days]))
    page = F.regexp_extract("path", r"([^/]+)\.html$", 1).try_cast("long")
    files = files.coalesce(3 * spark.sparkContext.defaultParallelism)  # Spark gives each task only some 30 small files
    return files.select("fetch_date", page.alias("page_id"), F.col("content").cast("string").alias("html"))
