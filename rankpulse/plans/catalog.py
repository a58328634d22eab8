"""Stored tables and derived relations as temporary views, so that SQL can stack queries on them."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rankpulse import schemas
from rankpulse.operators.alerts import trending_today, velocity_today
from rankpulse.operators.leaderboards import daily_peak_rate, daily_top_adds
from rankpulse.operators.velocity import velocity
from rankpulse.sources.tables import read_or_empty, table_location

# Who is on both daily leaderboards. A player's several peak times give one row.
BOTH_LEADERBOARDS_SQL = """
SELECT a.board_id, a.date, a.player, a.max_adds, a.daily_rank AS adds_rank, r.peak_rate, r.rate_rank
FROM daily_top_adds a JOIN (
  SELECT DISTINCT board_id, date, player, daily_max_adds_per_minute AS peak_rate, daily_rank AS rate_rank
  FROM daily_peak_rate) r
ON a.board_id = r.board_id AND a.date = r.date AND a.player = r.player
"""


def register_views(history: DataFrame, as_of: dt.datetime | None, prefix: str = "") -> list[str]:
    """Register snapshots, velocity, trending_today, daily_top_adds and daily_peak_rate."""
    vel = velocity(history)
    views = {
        "snapshots": history,
        "velocity": vel,
        "trending_today": trending_today(velocity_today(history, as_of), as_of) if as_of else trending_today(vel, dt.datetime.min),
        "daily_top_adds": daily_top_adds(history),
        "daily_peak_rate": daily_peak_rate(vel),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)
    return [prefix + n for n in views]


def register_tables(spark: SparkSession, tables_dir: str) -> list[str]:
    """Register every stored table of a folder under its name; a missing one reads as empty."""
    for name, schema in schemas.TABLES.items():
        read_or_empty(spark, [table_location(tables_dir, name)], schema).createOrReplaceTempView(name)
    return list(schemas.TABLES)
