"""The stored daily summaries: written from history day by day, read for any period."""

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankpulse.functions.time import ts_literal
from rankpulse.operators.periods import daily_summaries
from rankpulse.operators.velocity import velocity, velocity_between
from rankpulse.sources.sinks import list_children, path_exists

NO_DATE = dt.date(1, 1, 1)


def update_summaries(history: DataFrame, location: str, since: dt.date | None = None) -> None:
    """Summarise the days from ``since`` on, in a new folder that replaces what is stored for them.

    By default these are the latest summarised day and all after it, so a regular run reads only new
    history; the first run takes everything. After late pages, name the first repaired day.
    """
    if since is None and _runs(history.sparkSession, location):
        since = stored_summaries(history.sparkSession, location).agg(F.max("date")).first()[0]
    if since is None:
        summaries = daily_summaries(history, velocity(history))
    else:
        start = dt.datetime.combine(since, dt.time())
        summaries = daily_summaries(history.where(F.col("time_fetched") >= ts_literal(start)),
                                    velocity_between(history, start, dt.datetime.max))
    summaries.write.mode("errorifexists").parquet(f"{location}/run={time.time_ns():020d}_{since or NO_DATE}")


def _runs(spark: SparkSession, location: str) -> list[str]:
    return [n for n in sorted(list_children(spark, location)) if path_exists(spark, f"{location}/{n}/_SUCCESS")]


def stored_summaries(spark: SparkSession, location: str) -> DataFrame:
    """The current summary of every board and day: a run's days count up to the first day that a
    later run summarised again."""
    runs, until, current = _runs(spark, location), dt.date.max, []
    for name in reversed(runs):
        current.append((name[4:], until))
        until = min(until, dt.date.fromisoformat(name.rsplit("_", 1)[1]))
    stored = spark.read.option("basePath", location).parquet(*[f"{location}/{n}" for n in runs])
    valid = spark.createDataFrame(current, "run string, until date")
    return stored.join(valid, "run").where(F.col("date") < F.col("until")).drop("run", "until")
