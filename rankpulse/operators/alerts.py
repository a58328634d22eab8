"""Trend alert rules: who is trending today, who was already alerted, and the alert ledger.

A NULL player in the ledger must not silence every alert (as ``NOT IN`` would): ledger keys are
filtered to non-NULL and the exclusion is an anti join. A missing ledger reads as empty.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankpulse.functions.time import calendar_day, day_start, epoch_micros, same_day_until, seconds_between, ts_literal
from rankpulse.operators.reports import trend_backtest
from rankpulse.operators.sequence import cluster_rows
from rankpulse.operators.velocity import qualifying, velocity_between, with_velocity
from rankpulse.schemas import LEDGER_COLUMNS

TREND_ALERT_COLUMNS = ["board_id", "player", "max_buzz_index", "max_daily_adds", "max_daily_apm"]
SWEEP_RANKS, SWEEP_RATES = (5, 10, 20), (5, 10, 25, 50)  # alert limits worth comparing


def trending_today(vel: DataFrame, as_of: dt.datetime, max_rank: int = 10,
                   min_rate: float = 10) -> DataFrame:
    """One row per board and player that qualified on as_of's date up to as_of, with three
    independent maxima (the worst qualifying position, highest adds, highest rate).

    The day filter sits above the predecessor window, which only partitions by day within a
    key, so Catalyst pushes it below that window without changing any predecessor.
    """
    today = qualifying(vel.where(same_day_until("time_fetched", as_of)), max_rank, min_rate)
    return today.groupBy("board_id", "player").agg(
        F.max("buzz_index").alias("max_buzz_index"),
        F.max("adds").alias("max_daily_adds"),
        F.max("adds_per_minute").alias("max_daily_apm"))


def sent_today(ledger: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Ledger keys sent on as_of's date up to as_of; NULL players dropped."""
    return (ledger.where(same_day_until("time_fetched", as_of) & F.col("player").isNotNull())
                  .select("board_id", "player"))


def not_sent_today(candidates: DataFrame, ledger: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Candidates whose board and player have no ledger row today (anti join)."""
    return candidates.join(sent_today(ledger, as_of), ["board_id", "player"], "left_anti")


def velocity_today(history: DataFrame, as_of: dt.datetime, seeds: DataFrame | None = None
                   ) -> DataFrame:
    """Velocity rows of as_of's date up to as_of, without computing the rest of history;
    ``seeds`` are the players' last observations before the day, when kept."""
    return velocity_between(history, day_start(as_of), as_of, seeds)


def trend_alerts(vel: DataFrame, ledger: DataFrame, as_of: dt.datetime, max_rank: int = 10,
                 min_rate: float = 10) -> DataFrame:
    """Trending players not yet alerted today, stamped with the send time as_of."""
    cand = trending_today(vel, as_of, max_rank, min_rate)
    return not_sent_today(cand, ledger, as_of).select(
        *TREND_ALERT_COLUMNS, ts_literal(as_of).alias("time_fetched"))


def trend_outbox(alerts: DataFrame, subject: str = "Buzz Alert") -> DataFrame:
    """One message per board: its alerts keyed by 0-based report position (adds desc, rate
    desc, player). A board's alerts of one run are few, so the map is built per board."""
    w = Window.partitionBy("board_id").orderBy(
        F.col("max_daily_adds").desc_nulls_last(), F.col("max_daily_apm").desc_nulls_last(),
        F.col("player").asc())
    labelled = alerts.withColumn("_label", (F.row_number().over(w) - 1).cast("string"))
    entry = F.struct(F.col("_label"), F.struct("player", "max_buzz_index", "max_daily_adds",
                                               "max_daily_apm"))
    return labelled.groupBy("board_id").agg(
        F.lit(subject).alias("subject"),
        F.count(F.lit(1)).cast("int").alias("alerts"),
        F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("body"))


def clean_ledger(ledger: DataFrame) -> DataFrame:
    """Ledger rows with a player, identical rows once."""
    return ledger.select(*LEDGER_COLUMNS).where(F.col("player").isNotNull()).dropDuplicates()


def ledger_audit(vel: DataFrame, ledger: DataFrame, max_rank: int = 10,
                 min_rate: float = 10) -> DataFrame:
    """Ledger rows that no qualifying observation of the same board, player and day, at or
    before the send time, supports. Only each key-day's first qualifying time matters, so the
    anti join meets one row per key-day."""
    first = trend_backtest(vel, max_rank, min_rate).select(
        "board_id", "player", "date", F.col("time_fetched").alias("first_qualified"))
    led = clean_ledger(ledger).withColumn("date", calendar_day("time_fetched"))
    cond = ((led.board_id == first.board_id) & (led.player == first.player) &
            (led.date == first.date) & (first.first_qualified <= led.time_fetched))
    return led.join(first, cond, "left_anti").select(*LEDGER_COLUMNS)


def alert_latency(vel: DataFrame, ledger: DataFrame, max_rank: int = 10,
                  min_rate: float = 10) -> DataFrame:
    """For each distinct ledger row: when the player first qualified that day (at or before
    the send) and the seconds from then to the send."""
    first = trend_backtest(vel, max_rank, min_rate).select(
        "board_id", "player", "date", F.col("time_fetched").alias("first_time"))
    led = clean_ledger(ledger).withColumn("date", calendar_day("time_fetched"))
    j = led.join(first, ["board_id", "player", "date"], "left")
    fq = F.when(F.col("first_time") <= F.col("time_fetched"), F.col("first_time"))
    return j.select("board_id", "player", F.col("time_fetched").alias("sent_at"),
                    fq.alias("first_qualified"),
                    seconds_between(fq, "time_fetched").alias("latency_seconds"))


def repeat_alerts(ledger: DataFrame) -> DataFrame:
    """Board, player and day keys alerted more than once (exact repeats count)."""
    led = ledger.where(F.col("player").isNotNull()).withColumn("date", calendar_day("time_fetched"))
    agg = led.groupBy("board_id", "player", "date").agg(
        F.count(F.lit(1)).alias("sends"), F.min("time_fetched").alias("first_sent"),
        F.max("time_fetched").alias("last_sent"))
    return agg.where(F.col("sends") > 1)


def alert_outcomes(ledger: DataFrame, history: DataFrame, hours: int = 6) -> DataFrame:
    """For each alert and each h up to ``hours``: the adds the player gained on the board within h
    hours of the send, to tune the alert's limits.

    Counters restart at midnight, so a window over midnight adds up the last count of each of its
    dates, and the count at the send is taken off the first. The gain is NULL when the window has
    no count, or when the count at the send is needed and there is none."""
    t, sent = F.col("t"), F.col("sent_at")
    player_day = ["board_id", "player", "date"]
    counts = history.where("player is not null and adds is not null").select(
        "board_id", "player", calendar_day("time_fetched").alias("date"), F.col("time_fetched").alias("t"), "adds")
    counts = cluster_rows(counts, player_day, history.count()).groupBy(*player_day, "t").agg(F.max("adds").alias("count"))
    alerts = clean_ledger(ledger).withColumnRenamed("time_fetched", "sent_at")
    keys = alerts.columns

    def later(h):
        return sent + F.make_dt_interval(F.lit(0), F.lit(h))

    dates = F.explode(F.sequence(calendar_day(sent), calendar_day(later(hours))))
    last = [F.max_by("count", F.when((t > sent) & (t <= later(h)), t)).alias(f"last_{h}") for h in range(1, hours + 1)]
    daily = (alerts.select("*", dates.alias("date")).join(counts, player_day, "left")
             .groupBy(*keys, "date").agg(F.max_by("count", F.when(t <= sent, t)).alias("base"), *last))
    first_day = F.col("date") == calendar_day(sent)
    totals = daily.groupBy(*keys).agg(F.max("base").alias("base_adds"), *[
        F.struct(F.lit(h).alias("h"), F.sum(f"last_{h}").alias("total"),
                 F.coalesce(F.max(first_day & F.col(f"last_{h}").isNotNull()), F.lit(False)).alias("from_base")).alias(f"h_{h}")
        for h in range(1, hours + 1)])
    gained = F.col("w.total") - F.when(F.col("w.from_base"), F.col("base_adds")).otherwise(0)
    return totals.select(*keys, "base_adds", F.explode(F.array(*[f"h_{h}" for h in range(1, hours + 1)])).alias("w")).select(
        "board_id", "player", "sent_at", "max_buzz_index", "max_daily_apm", "w.h", "base_adds", gained.alias("adds_gained"))


def missed_alerts(vel: DataFrame, ledger: DataFrame, as_of: dt.datetime, last_sent: dt.datetime | None,
                  max_rank: int = 10, min_rate: float = 10) -> DataFrame:
    """The alerts that the scheduled runs after ``last_sent`` and up to as_of would have sent.

    Runs start every five minutes from 05:00 to 23:55. A row is first seen by the run at or after
    its time; a player is alerted by the first run of the day that sees a qualifying row, with
    the maxima known then. ``vel`` must hold the rows from last_sent's date on.
    """
    every, first, last = 300, 5 * 3600, 23 * 3600 + 55 * 60
    midnight = calendar_day("time_fetched").cast("timestamp_ntz")
    clock = (epoch_micros("time_fetched") - epoch_micros(midnight)) / 1_000_000
    seen = F.greatest(F.ceil(clock / every) * every, F.lit(first).cast("long"))
    if last_sent is not None:
        missed = (last_sent - day_start(last_sent)).seconds // every * every + every
        seen = F.when(calendar_day("time_fetched") == F.lit(last_sent.date()), F.greatest(seen, F.lit(missed).cast("long"))).otherwise(seen)
        vel = vel.where(F.col("time_fetched") >= ts_literal(day_start(last_sent)))
    rows = qualifying(vel, max_rank, min_rate).withColumn("seen", seen).where(F.col("seen") <= last)
    run = midnight + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.col("seen"))
    maxima = {"max_buzz_index": "buzz_index", "max_daily_adds": "adds", "max_daily_apm": "adds_per_minute"}
    per_run = rows.groupBy("board_id", "player", run.alias("run")).agg(*[F.max(c).alias(name) for name, c in maxima.items()])
    firsts = per_run.where(F.col("run") <= ts_literal(as_of)).groupBy("board_id", "player", calendar_day("run").alias("date")).agg(
        F.min_by(F.struct("run", *maxima), "run").alias("a"))
    sent = ledger.where(F.col("player").isNotNull()).select("board_id", "player", calendar_day("time_fetched").alias("date"))
    return firsts.join(sent, ["board_id", "player", "date"], "left_anti").select(
        "board_id", "player", *[f"a.{name}" for name in maxima], F.col("a.run").alias("time_fetched"))


def threshold_alerts(vel: DataFrame, ranks=SWEEP_RANKS, rates=SWEEP_RATES) -> DataFrame:
    """The alerts that each pair of limits would have sent, from one pass over the rates."""
    pairs = F.explode(F.array(*[F.struct(F.lit(k).alias("max_rank"), F.lit(r).alias("min_rate")) for k in ranks for r in rates]))
    rows = qualifying(vel, max(ranks), min(rates)).select(
        "board_id", "player", "buzz_index", "adds_per_minute", "time_fetched", pairs.alias("p"))
    met = (F.col("buzz_index") <= F.col("p.max_rank")) & (F.col("adds_per_minute") >= F.col("p.min_rate"))
    return rows.where(met).groupBy("p.max_rank", "p.min_rate", "board_id", "player", calendar_day("time_fetched").alias("date")).agg(
        F.min("time_fetched").alias("sent_at"))


def threshold_sweep(alerts: DataFrame, history: DataFrame, hours: int = 6, ranks=SWEEP_RANKS, rates=SWEEP_RATES) -> DataFrame:
    """Per pair of limits: its alerts (see ``threshold_alerts``), the board-days that have any, and
    the mean number of adds that the alerted players gained over the following hours."""
    sends = alerts.select("board_id", "player", F.col("sent_at").alias("time_fetched")).distinct()
    sends = sends.withColumns({c: F.lit(None).cast("long") for c in ("max_buzz_index", "max_daily_adds", "max_daily_apm")})
    gains = alert_outcomes(sends, history, hours).where(F.col("h") == hours).select("board_id", "player", "sent_at", "adds_gained")
    found = alerts.join(gains, ["board_id", "player", "sent_at"], "left").groupBy("max_rank", "min_rate").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_distinct("board_id", "date").alias("board_days"), F.avg("adds_gained").alias("mean_gain"))
    pairs = alerts.sparkSession.createDataFrame([(k, r) for k in ranks for r in rates], "max_rank int, min_rate int")
    return pairs.join(found, ["max_rank", "min_rate"], "left").fillna(0, ["alerts", "board_days"])


# Reference SQL (DuckDB) over views named after the tables; as_of is the latest stored
# snapshot time, as in the default of the runnable queries.
_AS_OF = "(SELECT max(time_fetched) AS as_of FROM buzz_history)"

TRENDING_TODAY_SQL = with_velocity(f"""
, a AS {_AS_OF}
SELECT board_id, player, max(buzz_index) AS max_buzz_index, max(adds) AS max_daily_adds,
  max(adds_per_minute) AS max_daily_apm
FROM velocity, a
WHERE CAST(time_fetched AS DATE) = CAST(as_of AS DATE) AND time_fetched <= as_of
  AND buzz_index <= 10 AND adds_per_minute >= 10
GROUP BY board_id, player
""")

TREND_ALERT_RUN_SQL = f"""
WITH t AS ({TRENDING_TODAY_SQL}), a AS {_AS_OF},
s AS (SELECT board_id, player FROM buzz_alerts_sent, a WHERE player IS NOT NULL
        AND CAST(time_fetched AS DATE) = CAST(as_of AS DATE) AND time_fetched <= as_of)
SELECT t.*, a.as_of AS time_fetched FROM t, a
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.board_id = t.board_id AND s.player = t.player)
"""

_QUALIFYING = "SELECT * FROM velocity WHERE buzz_index <= 10 AND adds_per_minute >= 10"

LEDGER_AUDIT_SQL = with_velocity(f"""
, q AS ({_QUALIFYING}),
led AS (SELECT DISTINCT * FROM buzz_alerts_sent WHERE player IS NOT NULL)
SELECT l.* FROM led l WHERE NOT EXISTS (
  SELECT 1 FROM q WHERE q.board_id = l.board_id AND q.player = l.player
    AND CAST(q.time_fetched AS DATE) = CAST(l.time_fetched AS DATE)
    AND q.time_fetched <= l.time_fetched)
""")

ALERT_LATENCY_SQL = with_velocity(f"""
, q AS ({_QUALIFYING}),
led AS (SELECT DISTINCT * FROM buzz_alerts_sent WHERE player IS NOT NULL),
f AS (SELECT l.board_id, l.player, l.time_fetched AS sent_at,
        (SELECT min(q.time_fetched) FROM q WHERE q.board_id = l.board_id AND q.player = l.player
           AND CAST(q.time_fetched AS DATE) = CAST(l.time_fetched AS DATE)
           AND q.time_fetched <= l.time_fetched) AS first_qualified
      FROM led l)
SELECT *, date_diff('second', first_qualified, sent_at) AS latency_seconds FROM f
""")

REPEAT_ALERTS_SQL = """
SELECT board_id, player, CAST(time_fetched AS DATE) AS date, count(*) AS sends,
  min(time_fetched) AS first_sent, max(time_fetched) AS last_sent
FROM buzz_alerts_sent WHERE player IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

VELOCITY_TODAY_SQL = with_velocity(f"""
, a AS {_AS_OF}
SELECT velocity.* FROM velocity, a
WHERE CAST(time_fetched AS DATE) = CAST(as_of AS DATE) AND time_fetched <= as_of
""")
