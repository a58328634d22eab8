"""Streaming daily aggregates over stored snapshots, with a one-day watermark.

Both run in update mode: every micro-batch emits the changed (board, day, ...) aggregates into
its own sink folder, the state of a day is released once the watermark passes its end, and the
result is read as the latest emitted one per key. Aggregates are monotone (max, sets), so the
latest of a key is final once its day is behind the watermark.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from rankpulse.functions.time import calendar_day, date_instant, instant_date
from rankpulse.operators.leaderboards import daily_rank, top_k_per_day
from rankpulse.schemas import HISTORY_COLUMNS
from rankpulse.streaming.sources import event_time, latest_per_key


def _with_day_window(history_stream: DataFrame) -> DataFrame:
    s = history_stream.select(*HISTORY_COLUMNS).withColumn("_et", event_time())
    return s.withWatermark("_et", "1 day").withColumn("_day", F.window("_et", "1 day"))


def keep_best(best, k: int):
    """The rows with the k largest maxima and their ties; missing maxima come after every number."""
    ranks = best["max_adds"].astype("float64").fillna(float("-inf")).rank(method="min", ascending=False)
    return best[ranks <= k]


def emit_leaders(k: int):
    """A state function that keeps the k best players of a board's day, and those tied with them. That is
    exact: a day's maxima only rise, so a player who fell behind gets back by a new row alone."""
    import pandas as pd

    def update(key, batches, state):
        if state.hasTimedOut:  # the day is final
            state.remove()
            return
        players, maxima = state.get if state.exists else ([], [])
        best = pd.DataFrame({"player": pd.Series(players, dtype="object"), "max_adds": pd.array(maxima, dtype="Int64")})
        for rows in batches:
            rows = pd.DataFrame({"player": rows["player"], "max_adds": rows["adds"].astype("Int64")})
            best = pd.concat([best, rows]).groupby("player", as_index=False)["max_adds"].max()
            best = keep_best(best, k)
        maxima = [None if pd.isna(v) else int(v) for v in best["max_adds"]]
        state.update((best["player"].tolist(), maxima))
        state.setTimeoutTimestamp(((key[1] - dt.date(1970, 1, 1)).days + 1) * 86_400_000)
        yield best.assign(board_id=key[0], date=key[1], part=key[2])[["board_id", "date", "part", "player", "max_adds"]]

    return update


def stream_daily_leaders(history_stream: DataFrame, k: int = 10, parts: int = 16) -> DataFrame:
    """Each board's best players of a day, as they change. The players of a board are dealt over ``parts``
    lists, so that a board with a large share of all rows is spread over tasks; what is kept
    doesn't grow with the players. A day's rows count until rows two days later have been read."""
    date = calendar_day("time_fetched")
    rows = history_stream.where(F.col("player").isNotNull()).select(
        "board_id", date.alias("date"), date_instant(F.date_add(date, 1)).alias("day_end"), F.pmod(F.hash("player"), F.lit(parts)).alias("part"), "player", "adds")
    # event time is the end of the row's day, so a late row counts for as long as its day is open
    return rows.withWatermark("day_end", "2 days").groupBy("board_id", "date", "part").applyInPandasWithState(
        emit_leaders(k), "board_id long, date date, part int, player string, max_adds long",
        "players array<string>, maxima array<long>", "update", GroupStateTimeout.EventTimeTimeout)


def daily_top_adds_from_sink(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    """The leaderboard from the emitted lists: the latest one of each part, ranked per board and day."""
    lists, keys = spark.read.parquet(location), ["board_id", "date", "part"]
    latest = lists.join(lists.groupBy(*keys).agg(F.max("batch_id").alias("batch_id")), [*keys, "batch_id"], "left_semi")
    return top_k_per_day(daily_rank(latest, "max_adds"), k).select("board_id", "date", "player", "max_adds", "daily_rank")


def stream_board_daily_summary(history_stream: DataFrame) -> DataFrame:
    """Running per board-day activity: distinct snapshots, distinct rows, distinct players,
    highest adds, first and last fetch. Distinct sets are held per board-day only until the
    watermark passes the day."""
    s = _with_day_window(history_stream)
    row = F.struct(*[F.col(c) for c in HISTORY_COLUMNS])
    agg = s.groupBy("board_id", "_day").agg(
        F.size(F.collect_set("time_fetched")).cast("long").alias("snapshots"),
        F.size(F.collect_set(row)).cast("long").alias("rows"),
        F.size(F.collect_set("player")).cast("long").alias("players"),
        F.max("adds").alias("max_adds"),
        F.min("time_fetched").alias("first_fetch"),
        F.max("time_fetched").alias("last_fetch"))
    return agg.select("board_id", instant_date(F.col("_day.start")).alias("date"), "snapshots", "rows",
                      "players", "max_adds", "first_fetch", "last_fetch")


def board_daily_summary_from_sink(spark: SparkSession, location: str) -> DataFrame:
    return latest_per_key(spark, location, ["board_id", "date"]).select(
        "board_id", "date", "snapshots", "rows", "players", "max_adds", "first_fetch", "last_fetch")
