"""Table scans with declared schemas (no inference), and run-scoped reads of the as-of time."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankpulse import schemas


def table_location(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, schema) -> DataFrame:
    """Parquet scan with a declared schema; filters and projections reach the scan."""
    return spark.read.schema(schema).parquet(location)


def read_named(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the known relations from a folder of ``<name>.parquet`` tables."""
    return read_table(spark, table_location(tables_dir, name), schemas.TABLES[name])


def written_later(df: DataFrame, since: int) -> DataFrame:
    """Only the rows in files written at ``since`` (epoch milliseconds) or later; other files are
    not opened."""
    return df.where(F.col("_metadata.file_modification_time") >= F.timestamp_millis(F.lit(since)))


def read_or_empty(spark: SparkSession, locations: list[str], schema, written_since: int | None = None) -> DataFrame:
    """Union of the locations that exist; a missing table reads as an empty typed frame."""
    frames = []
    for loc in locations:
        try:
            df = read_table(spark, loc, schema)
            frames.append(df if written_since is None else written_later(df, written_since))
        except Exception as exc:  # missing path: the table was never written
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
    if not frames:
        return spark.createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f.select(*schema.fieldNames()))
    return out.select(*schema.fieldNames())


def latest_time(df: DataFrame, column: str = "time_fetched") -> dt.datetime | None:
    """Greatest value of a time column (one aggregated value reaches the driver)."""
    return df.agg(F.max(column).alias("t")).first()["t"]
