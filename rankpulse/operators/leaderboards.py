"""Daily leaderboards per board, and across boards.

Ranks are SQL RANK(): 1 + the number of strictly greater values, NULL after every number, ties
sharing a rank. ``rank() <= k`` plans as a WindowGroupLimit, which also trims map-side.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankpulse.functions.time import calendar_day
from rankpulse.operators.sequence import cluster_rows
from rankpulse.operators.velocity import with_velocity


PEAK_COLUMNS = ["board_id", "player", "daily_max_adds_per_minute", "date", "daily_rank", "time_fetched"]


def daily_max(df: DataFrame, measure: str, out: str, keys=("board_id",)) -> DataFrame:
    """Largest ``measure`` per source key, player and calendar day (NULLs ignored)."""
    return (df.withColumn("date", calendar_day("time_fetched"))
              .groupBy(*keys, "date", "player").agg(F.max(measure).alias(out)))


def daily_rank(df: DataFrame, measure: str, keys=("board_id",)) -> DataFrame:
    """RANK() within a source key and day, descending, NULLs last, as INT."""
    w = Window.partitionBy(*keys, "date").orderBy(F.col(measure).desc_nulls_last())
    return df.withColumn("daily_rank", F.rank().over(w).cast("int"))


def top_k_per_day(ranked: DataFrame, k: int = 10) -> DataFrame:
    """Keep ranks up to k; ties can keep more than k rows."""
    return ranked.where(F.col("daily_rank") <= k)


def daily_adds_standings(history: DataFrame) -> DataFrame:
    """Every listed player of each board and day, ranked by their highest adds that day."""
    h = history.where(F.col("player").isNotNull())
    ranked = daily_rank(daily_max(h, "adds", "max_adds"), "max_adds")
    return ranked.select("board_id", "date", "player", "max_adds", "daily_rank")


def daily_top_adds(history: DataFrame, k: int = 10) -> DataFrame:
    """Daily leaderboard per board by highest adds, keeping ranks up to k."""
    return top_k_per_day(daily_adds_standings(history), k)


def daily_peak_rate(vel: DataFrame, k: int = 10, rows: int = 0) -> DataFrame:
    """Daily leaderboard per board by peak adds-per-minute, with every time that rate was observed:
    a peak seen on another day also matches. Entries whose maximum is NULL match nothing.

    ``vel`` is read twice, so pass rates that are already stored. The ranked side is at most k
    rows per board-day; adaptive execution broadcasts it when its measured size allows. ``rows``,
    the number of rates if known, keeps the tasks of the join small when it doesn't.
    """
    peaks = daily_max(vel, "adds_per_minute", "daily_max_adds_per_minute")
    ranked = top_k_per_day(daily_rank(peaks, "daily_max_adds_per_minute"), k)
    seen = vel.select("board_id", "player", F.col("adds_per_minute").alias("daily_max_adds_per_minute"), "time_fetched")
    keys = ["board_id", "player", "daily_max_adds_per_minute"]
    return ranked.join(cluster_rows(seen, keys, rows), keys).select(*PEAK_COLUMNS)


def daily_peak_rate_same_day(vel: DataFrame, k: int = 10, rows: int = 0) -> DataFrame:
    """The leaderboard by peak adds-per-minute with the times of the peak on its own day.

    A player's peak carries its times along, so nothing is joined; they are at most the player's
    rows of that day. ``rows``, the number of rates if known, keeps tasks small on large tables.
    """
    rates = vel.select("board_id", "player", calendar_day("time_fetched").alias("date"), "adds_per_minute", "time_fetched")
    keys = ["board_id", "date", "player"]
    times = cluster_rows(rates, keys, rows).groupBy(*keys, "adds_per_minute").agg(F.collect_list("time_fetched").alias("times"))
    peaks = times.groupBy(*keys).agg(F.max("adds_per_minute").alias("daily_max_adds_per_minute"),
                                     F.max_by("times", "adds_per_minute").alias("times"))
    ranked = top_k_per_day(daily_rank(peaks, "daily_max_adds_per_minute"), k)
    return ranked.where(F.col("daily_max_adds_per_minute").isNotNull()).withColumn("time_fetched", F.explode("times")).select(*PEAK_COLUMNS)


def global_daily_peak_rate(vel: DataFrame, k: int = 10) -> DataFrame:
    """Cross-board daily leaderboard by each player's highest rate on any board.

    Two aggregates, both combined map-side, so a player listed on every board is no hot key:
    first per (date, player, board), then per (date, player).
    """
    v = vel.where(F.col("adds_per_minute").isNotNull()).withColumn("date", calendar_day("time_fetched"))
    per_board = v.groupBy("date", "player", "board_id").agg(F.max("adds_per_minute").alias("peak"))
    per_player = per_board.groupBy("date", "player").agg(
        F.max("peak").alias("peak_rate"), F.count(F.lit(1)).alias("boards"))
    w = Window.partitionBy("date").orderBy(F.col("peak_rate").desc())
    ranked = per_player.withColumn("daily_rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("daily_rank") <= k).select(
        "date", "player", "peak_rate", "boards", "daily_rank")


def report_order(df: DataFrame, *cols: str) -> DataFrame:
    """Descending report sort on the given columns, then player ascending as the tie-break."""
    return df.orderBy(*[F.col(c).desc_nulls_last() for c in cols], F.col("player").asc())


def report_lines(today: DataFrame, top_adds: DataFrame, peak_rate: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The three reports of every board as numbered lines in reading order: players trending today
    by adds, then rate; the adds leaderboard by date, then adds; the rate leaderboard by rate."""
    none, long, rate = F.lit(None), "long", "decimal(18,2)"

    def lines(df, report, date, position, adds, per_minute, time, *order):
        return df.select("board_id", F.lit(report).alias("report"), date.cast("date").alias("date"), "player",
                         F.col(position).cast(long).alias("position"), adds.cast(long).alias("adds"),
                         per_minute.cast(rate).alias("adds_per_minute"), time.cast("timestamp_ntz").alias("time_fetched"),
                         F.struct(*[c.cast("decimal(38,2)").alias(f"by_{i}") for i, c in enumerate(order)]).alias("order"))

    c = F.col
    parts = [
        lines(today, "today", F.lit(as_of.date() if as_of else None), "max_buzz_index", c("max_daily_adds"), c("max_daily_apm"), none,
              c("max_daily_adds"), c("max_daily_apm")),
        lines(top_adds, "top_adds", c("date"), "daily_rank", c("max_adds"), none, none, F.unix_date("date"), c("max_adds")),
        lines(peak_rate, "peak_rate", c("date"), "daily_rank", none, c("daily_max_adds_per_minute"), c("time_fetched"),
              c("daily_max_adds_per_minute"), F.lit(0)),
    ]
    w = Window.partitionBy("board_id", "report").orderBy(
        F.desc_nulls_last("order.by_0"), F.desc_nulls_last("order.by_1"), F.desc("date"), "player", "time_fetched")
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).select(
        "board_id", "report", F.row_number().over(w).cast(long).alias("line"), "date", "player", "position", "adds",
        "adds_per_minute", "time_fetched")


# Reference SQL (DuckDB) over a view named buzz_history.
DAILY_ADDS_STANDINGS_SQL = """
WITH m AS (SELECT board_id, CAST(time_fetched AS DATE) AS date, player, max(adds) AS max_adds
           FROM buzz_history WHERE player IS NOT NULL GROUP BY ALL)
SELECT board_id, date, player, max_adds,
  CAST(rank() OVER (PARTITION BY board_id, date ORDER BY max_adds DESC NULLS LAST) AS INTEGER)
    AS daily_rank
FROM m
"""

DAILY_TOP_ADDS_SQL = f"SELECT * FROM ({DAILY_ADDS_STANDINGS_SQL}) WHERE daily_rank <= 10"

_PEAK_SQL = """
, m AS (SELECT board_id, player, CAST(time_fetched AS DATE) AS date,
               max(adds_per_minute) AS daily_max_adds_per_minute FROM velocity GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY board_id, date
                     ORDER BY daily_max_adds_per_minute DESC NULLS LAST) AS INTEGER) AS daily_rank
      FROM m)
SELECT r.board_id, r.player, r.daily_max_adds_per_minute, r.date, r.daily_rank, v.time_fetched
FROM r JOIN velocity v ON r.board_id = v.board_id AND r.player = v.player
  AND r.daily_max_adds_per_minute = v.adds_per_minute {same_day}
WHERE r.daily_rank <= 10
"""

DAILY_PEAK_RATE_SQL = with_velocity(_PEAK_SQL.format(same_day=""))
DAILY_PEAK_RATE_SAME_DAY_SQL = with_velocity(
    _PEAK_SQL.format(same_day="AND CAST(v.time_fetched AS DATE) = r.date"))

GLOBAL_DAILY_PEAK_RATE_SQL = with_velocity("""
, g AS (SELECT CAST(time_fetched AS DATE) AS date, player, max(adds_per_minute) AS peak_rate,
               count(DISTINCT board_id) AS boards
        FROM velocity WHERE adds_per_minute IS NOT NULL GROUP BY ALL)
SELECT * FROM (
  SELECT date, player, peak_rate, boards,
    CAST(rank() OVER (PARTITION BY date ORDER BY peak_rate DESC) AS INTEGER) AS daily_rank FROM g)
WHERE daily_rank <= 10
""")
