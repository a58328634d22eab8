"""Forecast of the counts that players will have at the end of the day, made at noon."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankpulse.functions.time import calendar_day


def end_of_day_forecast(history: DataFrame, first_day: int = 8) -> DataFrame:
    """For each board, date and player listed before noon: the count then, the forecast for the end
    of the day, and the count it really reached (NULL when the player was not listed again).

    Counts grow from noon on by a factor that a board's earlier days show: the sum of their final
    counts over the sum of their noon counts. Days of a board before its ``first_day``-th stored
    one only serve to learn from. A board without earlier final counts is forecast to stand still.
    """
    t, morning = F.col("time_fetched"), F.hour("time_fetched") < 12
    h = history.select("board_id", "player", "adds", "time_fetched", calendar_day("time_fetched").alias("date"))
    # among the rows of one time the largest count is a player's
    last = {name: F.max(F.when(part & F.col("adds").isNotNull(), F.struct(t, F.col("adds"))))["adds"]
            for name, part in (("adds_now", morning), ("final_adds", ~morning))}
    counts = h.where(F.col("player").isNotNull()).groupBy("board_id", "date", "player").agg(
        *[c.alias(name) for name, c in last.items()]).where(F.col("adds_now").isNotNull())
    both = F.col("final_adds").isNotNull()
    totals = counts.where(both).groupBy("board_id", "date").agg(F.sum("adds_now").alias("noon"), F.sum("final_adds").alias("evening"))
    days = h.groupBy("board_id", "date").agg(F.count(F.lit(1)).alias("rows")).join(totals, ["board_id", "date"], "left")
    by_day = Window.partitionBy("board_id").orderBy("date")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    growth = F.when(F.sum("noon").over(earlier) > 0, F.sum("evening").over(earlier) / F.sum("noon").over(earlier))
    learned = days.select("board_id", "date", F.row_number().over(by_day).alias("day"), F.coalesce(growth, F.lit(1.0)).alias("growth"))
    return counts.join(learned.where(F.col("day") >= first_day), ["board_id", "date"]).select(
        "board_id", "date", "player", "adds_now", (F.col("adds_now") * F.col("growth")).alias("forecast_adds"), "final_adds")


def forecast_accuracy(forecasts: DataFrame) -> DataFrame:
    """Per board and date: how far the forecasts were off, beside the error of expecting no further
    adds. forecasts: rows of ``end_of_day_forecast``; those without a final count are left out."""
    final = F.col("final_adds")
    sums = forecasts.where(final.isNotNull()).groupBy("board_id", "date").agg(
        F.count("*").alias("players"), F.sum(F.abs(F.col("adds_now") - final)).cast("double").alias("no_forecast_error"),
        F.sum(F.abs(F.col("forecast_adds") - final)).alias("forecast_error"), F.sum(F.col("forecast_adds") - final).alias("bias"))
    return sums.withColumn("error_ratio", F.col("forecast_error") / F.nullif("no_forecast_error", F.lit(0.0)))
