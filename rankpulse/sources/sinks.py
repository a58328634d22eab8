"""Writes: appending snapshots and alerts, versioned last-sent lists, outbox messages, and
materialised run outputs.

Every write goes to a location given by the caller. Nothing here deletes: new data is appended
in new files, replaced partitions are overwritten by Spark's dynamic partition overwrite, and a
new version of the sent list is a new folder, so the previous version stays readable.
File-system calls go through Hadoop's FileSystem, so locations may be on any shared store.
"""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankpulse import schemas
from rankpulse.functions.time import calendar_day
from rankpulse.sources.tables import read_or_empty, written_later


def _fs(spark: SparkSession, location: str):
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def path_exists(spark: SparkSession, location: str) -> bool:
    fs, path = _fs(spark, location)
    return bool(fs.exists(path))


def list_children(spark: SparkSession, location: str) -> list[str]:
    """Names of the entries directly under a folder (empty when it does not exist)."""
    fs, path = _fs(spark, location)
    if not fs.exists(path):
        return []
    return [st.getPath().getName() for st in fs.listStatus(path)]


def written_at(spark: SparkSession, location: str) -> int:
    """When a file or folder was last written, in epoch milliseconds of its file system's clock."""
    fs, path = _fs(spark, location)
    return fs.getFileStatus(path).getModificationTime()


def mark(spark: SparkSession, location: str) -> None:
    """Create an empty file: something is done."""
    fs, path = _fs(spark, location)
    fs.create(path).close()


def new_run_id(as_of=None) -> str:
    stamp = as_of.strftime("%Y%m%dT%H%M%S") if as_of is not None else "run"
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def materialize(df: DataFrame, location: str) -> DataFrame:
    """Write once and read back, so later steps (outbox, ledger, saved list) see the same rows
    and cannot re-evaluate a plan over tables the run itself changes."""
    spark = df.sparkSession
    df.write.mode("errorifexists").parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def written_once(spark: SparkSession, location: str, make) -> DataFrame:
    """The table that the first finished call made under ``location``, whatever broke off before.
    ``make`` returns it as a DataFrame and is called only if there is none yet."""
    done = [n for n in sorted(list_children(spark, location)) if path_exists(spark, f"{location}/{n}/_SUCCESS")]
    return spark.read.parquet(f"{location}/{done[0]}") if done else materialize(make(), f"{location}/{new_run_id()}")


def _time_range(df: DataFrame, since, until) -> DataFrame:
    from rankpulse.functions.time import ts_literal

    if since is not None:
        df = df.where(F.col("time_fetched") >= ts_literal(since))
    if until is not None:
        df = df.where(F.col("time_fetched") <= ts_literal(until))
    return df


def _with_fetch_date(df: DataFrame) -> DataFrame:
    return df.withColumn("fetch_date", calendar_day("time_fetched"))


class PartitionedStore:
    """A table read as the union of read-only base locations and one managed location that
    this package appends to, partitioned by the date of ``time_fetched``.

    In a ``repairable`` store whole days can be replaced. A replaced day holds one row without a
    source id, which reads leave out: it tells that the day's base rows no longer count, and it
    lets a day be emptied without deleting files.
    """

    def __init__(self, spark: SparkSession, schema: T.StructType, location: str, base_locations=(), repairable=False):
        self.spark = spark
        self.schema = schema
        self.location = location.rstrip("/")
        self.base_locations = list(base_locations)
        self.repairable = repairable
        self.source = schema.fieldNames()[0]

    def _managed(self, since=None, until=None) -> DataFrame:
        """The managed part with its ``fetch_date``; a time range prunes day folders before any
        file is read."""
        schema = T.StructType([*self.schema.fields, T.StructField("fetch_date", T.DateType())])
        if not path_exists(self.spark, self.location):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).parquet(self.location)
        if since is not None:
            df = df.where(F.col("fetch_date") >= F.lit(since.date()))
        if until is not None:
            df = df.where(F.col("fetch_date") <= F.lit(until.date()))
        return df

    def read_managed(self, since=None, until=None) -> DataFrame:
        """Only the rows that were appended or replaced here, without the base locations."""
        df = self._managed(since, until).where(F.col(self.source).isNotNull())
        return _time_range(df, since, until).select(*self.schema.fieldNames())

    def read(self, since=None, until=None, written_since: int | None = None) -> DataFrame:
        """Base and managed rows, optionally only those with since <= time_fetched <= until, or
        only those in files written at ``written_since`` (epoch milliseconds) or later."""
        managed, names = self._managed(since, until), self.schema.fieldNames()
        base = read_or_empty(self.spark, self.base_locations, self.schema, written_since)
        if self.repairable and self.base_locations and path_exists(self.spark, self.location):
            replaced = managed.where(F.col(self.source).isNull()).select("fetch_date")
            base = _with_fetch_date(base).join(replaced, "fetch_date", "left_anti").select(*names)
        if self.repairable:
            managed = managed.where(F.col(self.source).isNotNull())
        if written_since is not None and path_exists(self.spark, self.location):
            managed = written_later(managed, written_since)
        return _time_range(base.unionByName(managed.select(*names)), since, until)

    def append(self, rows: DataFrame, files_per_day: int = 1) -> None:
        """Append rows in new files, at most ``files_per_day`` for each day; existing files are
        never rewritten."""
        write_days(rows.select(*self.schema.fieldNames()), self.location, files_per_day)

    def replace_days(self, rows: DataFrame, days: DataFrame, files_per_day: int = 1) -> None:
        """Make ``rows`` the whole content of the given days (a ``date`` column), none of them
        included; every other day stays as it is."""
        marks = days.select(F.col("date").cast("timestamp_ntz").alias("time_fetched")).distinct()
        marks = marks.select(*[F.col(f.name) if f.name == "time_fetched" else F.lit(None).cast(f.dataType).alias(f.name)
                               for f in self.schema.fields])
        write_days(rows.select(*self.schema.fieldNames()).unionByName(marks), self.location, files_per_day, replace=True)


def write_days(rows: DataFrame, location: str, files_per_day: int, replace: bool = False) -> None:
    """Write rows under a folder per day of ``time_fetched``. Rows are brought together first, by
    day and a hash of their source, so the number of files doesn't grow with the number of tasks. Each file
    has its rows in order of source and time, so that they compress well there and in later shuffles."""
    source = F.pmod(F.hash(rows.columns[0]), F.lit(files_per_day))
    ordered = _with_fetch_date(rows).repartition("fetch_date", source).sortWithinPartitions("fetch_date", rows.columns[0], "time_fetched")
    writer = ordered.write.partitionBy("fetch_date")
    writer.mode("overwrite" if replace else "append").option("partitionOverwriteMode", "dynamic").parquet(location)


def history_store(spark: SparkSession, location: str, base_locations=()) -> PartitionedStore:
    """Board history, whose days can be replaced when pages arrive late."""
    return PartitionedStore(spark, schemas.BUZZ_HISTORY, location, base_locations, repairable=True)


def velocity_store(spark: SparkSession, location: str) -> PartitionedStore:
    """Velocity rows kept beside the history they come from."""
    return PartitionedStore(spark, schemas.VELOCITY, location, repairable=True)


def pages_store(spark: SparkSession, location: str, base_locations=()) -> PartitionedStore:
    return PartitionedStore(spark, schemas.BUZZ_PAGES, location, base_locations)


def ledger_store(spark: SparkSession, location: str, base_locations=()) -> PartitionedStore:
    return PartitionedStore(spark, schemas.BUZZ_ALERTS_SENT, location, base_locations)


def polls_store(spark: SparkSession, location: str, base_locations=()) -> PartitionedStore:
    return PartitionedStore(spark, schemas.FREE_AGENT_POLLS, location, base_locations)


def pickups_sent_store(spark: SparkSession, location: str) -> PartitionedStore:
    return PartitionedStore(spark, schemas.PICKUPS_SENT, location)


class VersionedTable:
    """A table saved as numbered versions (``version=000001``, ...); reading takes the newest.

    Before the first saved version, the ``initial`` location is the current version; a
    missing initial table counts as empty.
    """

    _VERSION = re.compile(r"^version=(\d+)$")

    def __init__(self, spark: SparkSession, schema: T.StructType, location: str, initial=None):
        self.spark = spark
        self.schema = schema
        self.location = location.rstrip("/")
        self.initial = initial

    def versions(self) -> list[int]:
        out = []
        for name in list_children(self.spark, self.location):
            m = self._VERSION.match(name)
            if m and path_exists(self.spark, f"{self.location}/{name}/_SUCCESS"):
                out.append(int(m.group(1)))
        return sorted(out)

    def version_location(self, n: int) -> str:
        return f"{self.location}/version={n:06d}"

    def read(self, version: int | None = None) -> DataFrame:
        vs = self.versions()
        if version is None and vs:
            version = vs[-1]
        if version is None or version == 0:
            locs = [self.initial] if self.initial else []
            return read_or_empty(self.spark, locs, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.version_location(version))

    def write_new_version(self, df: DataFrame) -> int:
        vs = self.versions()
        n = (vs[-1] if vs else 0) + 1
        df.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(
            self.version_location(n))
        return n


def sent_lists_table(spark: SparkSession, location: str, initial=None) -> VersionedTable:
    return VersionedTable(spark, schemas.SENT_LISTS, location, initial)


def write_outbox(messages: DataFrame, location: str) -> None:
    """One JSON line per message (source key, subject, count and body), beside those already there."""
    cols = [c for c in messages.columns if c != "body"]
    messages.select(*cols, F.to_json("body").alias("body")).write.mode("append").json(location)


def write_report(lines: DataFrame, location: str) -> None:
    """Numbered report lines as readable text, one file per board and report, in order."""
    fields = [F.lpad(F.col("line").cast("string"), 5, " "), "date", F.rpad(F.coalesce("player", F.lit("-")), 32, " "),
              *[F.lpad(F.coalesce(F.col(c).cast("string"), F.lit("-")), 10, " ") for c in ("position", "adds", "adds_per_minute")],
              "time_fetched"]
    text = F.concat_ws("  ", *fields).alias("value")
    (lines.repartition("board_id", "report").sortWithinPartitions("board_id", "report", "line")
     .select("board_id", "report", text).write.partitionBy("board_id", "report").mode("errorifexists").text(location))


def unprocessed_pages(pages: DataFrame, location: str) -> DataFrame:
    """The pages that no finished run has taken in, however late they arrive. Their ids are found
    from narrow columns, and the oldest of their times limits what is read of the wide ones."""
    spark = pages.sparkSession
    if not path_exists(spark, location):
        return pages
    done = spark.read.parquet(location).select("page_id")
    oldest = pages.select("page_id", "time_fetched").join(done, "page_id", "left_anti").agg(F.min("time_fetched")).first()[0]
    if oldest is None:
        return pages.where(F.lit(False))
    return _time_range(pages, oldest, None).join(done, "page_id", "left_anti").select(*pages.columns)


def mark_processed(parsed: DataFrame, location: str, run: str) -> None:
    """Record the pages of a run, once everything else of it is written."""
    parsed.select("page_id").write.mode("errorifexists").parquet(f"{location}/run={run}")


def write_quarantine(quarantined: DataFrame, location: str, run: str) -> None:
    """Add the pages that are not in the quarantine yet, each kind by its page ids."""
    spark = quarantined.sparkSession
    if path_exists(spark, location):
        known = spark.read.schema(quarantined.schema).parquet(location).select("kind", "page_id")
        quarantined = quarantined.join(known, ["kind", "page_id"], "left_anti").select(*quarantined.columns)
    quarantined.write.mode("errorifexists").parquet(f"{location}/run={run}")


def read_sent_lists(spark: SparkSession, location: str) -> DataFrame:
    """Last-sent lists saved as CSV files, one folder ``league_id=...`` per league, each file with
    the header name,%rost,time_fetched. An empty field is NULL, and so is an empty name. Without
    any list nothing was sent yet, so an empty typed frame is returned."""
    if not path_exists(spark, location):
        return spark.createDataFrame([], schemas.SENT_LISTS)
    lines = (spark.read.options(header=True, multiLine=True, quote='"', escape='"', lineSep="\n")
             .schema("name string, `%rost` double, time_fetched string, league_id long").csv(location))
    return lines.select("league_id", F.nullif("name", F.lit("")).alias("name"), F.col("%rost").alias("pct_rost"),
                        F.col("time_fetched").cast("timestamp_ntz").alias("time_fetched"))


def write_sent_lists(lists: DataFrame, location: str) -> None:
    """Save last-sent lists as CSV, one file per league as ``read_sent_lists`` takes them, into a
    new folder."""
    rows = lists.select("league_id", "name", F.nanvl("pct_rost", F.lit(None).cast("double")).alias("%rost"),
                        F.col("time_fetched").cast("string").alias("time_fetched"))
    (rows.repartition("league_id").write.partitionBy("league_id").mode("errorifexists")
     .options(header=True, quote='"', escape='"', lineSep="\n", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
     .csv(location))
