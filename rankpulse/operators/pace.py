"""Changes of pace: players whose adds keep running ahead of what their board usually shows.

A single fast interval sets off a trend alert. Here the excess over the usual rate accumulates, and
falls back to zero whenever it is used up, so steady risers are noticed before any one interval
stands out. All sums are whole hundredths, so the results are exact.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankpulse.functions.numeric import hundredths_to_decimal
from rankpulse.functions.time import calendar_day


def usual_rates(rates: DataFrame) -> DataFrame:
    """Each board's mean rate in an hour of the day over all earlier dates, in hundredths, rounded half
    away from zero. rates: board_id, date, hour and ``rate`` in hundredths."""
    days = rates.groupBy("board_id", "hour", "date").agg(F.sum("rate").alias("rate"), F.count("*").alias("n"))
    earlier = Window.partitionBy("board_id", "hour").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("board_id", "hour", "date", F.sum("rate").over(earlier).alias("rate"), F.sum("n").over(earlier).alias("n"))
    return days.where("n > 0").select("board_id", "hour", "date", F.expr("sign(rate) * ((2 * abs(rate) + n) div (2 * n))").cast("long").alias("usual"))


def pace_changes(vel: DataFrame, limit: float = 10) -> DataFrame:
    """The first row of each board, date and player at which the accumulated excess over the usual
    rate reaches ``limit``, with the time since which it has been above zero.

    The excess after a row is the larger of 0 and the one before plus the row's rate less the usual one. That
    equals the running sum of these differences less its smallest value so far (at most 0), so no row
    waits for another's result."""
    rates = vel.where("adds_per_minute IS NOT NULL").select(
        "board_id", "player", "time_fetched", "buzz_index", calendar_day("time_fetched").alias("date"), F.hour("time_fetched").alias("hour"),
        (F.col("adds_per_minute") * 100).cast("long").alias("rate"))
    rows = rates.join(usual_rates(rates), ["board_id", "hour", "date"])
    player = Window.partitionBy("board_id", "player", "date")
    so_far = player.orderBy("time_fetched", "buzz_index").rowsBetween(Window.unboundedPreceding, 0)
    before = player.orderBy("time_fetched", "buzz_index").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("sum", F.sum(F.col("rate") - F.col("usual")).over(so_far))
    rows = rows.withColumn("score", F.col("sum") - F.least(F.min("sum").over(so_far), F.lit(0)))
    rows = rows.withColumn("climb", F.count_if(F.col("score") == 0).over(before))
    climb = Window.partitionBy("board_id", "player", "date", "climb").orderBy("time_fetched", "buzz_index")
    rows = rows.withColumn("onset", F.first("time_fetched").over(climb))
    reached = rows.where(F.col("score") >= round(limit * 100)).groupBy("board_id", "date", "player").agg(
        F.min_by(F.struct("onset", "time_fetched", "rate", "usual", "score"), F.struct("time_fetched", "buzz_index")).alias("r"))
    return reached.select("board_id", "date", "player", "r.onset", "r.time_fetched", hundredths_to_decimal("r.rate").alias("adds_per_minute"),
                          hundredths_to_decimal("r.usual").alias("usual_rate"), hundredths_to_decimal("r.score").cast("decimal(28,2)").alias("score"))
