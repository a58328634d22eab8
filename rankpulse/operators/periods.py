"""Distinct players and rate quantiles of any period and choice of boards, from one small summary
per board and day.

A summary holds two counts and two mergeable sketches whose size has a bound, however many rows a
board has: a distinct-count sketch of the players (relative standard error 0.8%) and a quantile
sketch of the adds per minute (rank error below 0.3% in 99 of 100 cases). Merging them keeps
these errors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankpulse.functions.time import calendar_day
from rankpulse.schemas import RATE

DISTINCT_LG_K = 14
QUANTILE_K = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_summaries(history: DataFrame, vel: DataFrame) -> DataFrame:
    """One summary per board and day of the stored rows and their velocity rows."""
    # the sketch takes no notice of an empty string, so names get a first letter
    name = F.concat(F.lit("="), "player")
    seen = history.groupBy("board_id", calendar_day("time_fetched").alias("date")).agg(
        F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg(name, DISTINCT_LG_K).alias("players"))
    rates = vel.where(F.col("adds_per_minute").isNotNull()).groupBy("board_id", calendar_day("time_fetched").alias("date")).agg(
        F.count(F.lit(1)).alias("n"),
        F.kll_sketch_agg_bigint((F.col("adds_per_minute") * 100).cast("long"), QUANTILE_K).alias("rates"))
    return seen.join(rates, ["board_id", "date"], "left").select(
        "board_id", "date", "rows", "players", F.coalesce("n", F.lit(0)).alias("n"), "rates")


def _merged(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("date").agg(
        F.sum("rows").alias("rows"), F.hll_union_agg("players").alias("players"),
        F.sum("n").alias("n"), F.kll_merge_agg_bigint("rates").alias("rates"))


def period_activity(summaries: DataFrame, boards=None, days: int = 7) -> DataFrame:
    """For each date with rows of the chosen boards (all by default): rows, approximate distinct
    players and rate quantiles of that date and the ``days - 1`` dates before it.

    Boards are merged per date first, so what is repeated for each period it belongs to is one
    summary a date.
    """
    if boards is not None:
        summaries = summaries.where(F.col("board_id").isin(list(boards)))
    by_date = _merged(summaries)
    ends = F.explode(F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda i: F.date_add("date", i)))
    served = by_date.select(ends.alias("end"), *by_date.columns[1:]).withColumnRenamed("end", "date")
    period = _merged(served.join(summaries.select("date").distinct(), "date", "left_semi"))
    quantiles = [F.when(F.col("n") > 0, (F.kll_sketch_get_quantile_bigint("rates", F.lit(q)).cast("decimal(20,0)") / 100).cast(RATE)).alias(name)
                 for name, q in QUANTILES.items()]
    return period.select("date", "rows", F.hll_sketch_estimate("players").alias("players"), "n", *quantiles)
