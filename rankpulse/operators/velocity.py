"""Per-player change and rate relation over stored board history.

For every stored row, the predecessor is the previous row of the same board and player ordered
by (time_fetched, buzz_index). It may lie on an earlier day or before an absence: counters reset
daily, so deltas can be negative, and no day filter may run before the lag.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankpulse.functions import numeric as N
from rankpulse.functions.time import calendar_day
import datetime as dt

from rankpulse.functions.time import ts_literal
from rankpulse.operators.sequence import DAY_COLUMN, cluster_rows, drop_copies, last_before, with_previous

VELOCITY_COLUMNS = [
    "board_id", "player", "buzz_index", "adds", "prev_adds", "adds_since_last_fetch",
    "pct_change_from_prev", "adds_per_minute", "prev_time_fetched", "seconds_since_last_fetch",
    "minutes_since_last_fetch", "time_fetched",
]


def clean_history(history: DataFrame) -> DataFrame:
    """Stored rows with a player, identical rows once, clustered by (board, player, day).

    The one shuffle here also serves the predecessor window that follows; the day column it
    carries (``DAY_COLUMN``) is dropped by ``with_previous``. Rows are counted first, so that the
    number of partitions follows the history.
    """
    # board_id is never NULL in stored history; stating it keeps every branch's scan identical
    # (joins on the key would otherwise add it to one branch only), so the shuffle is reused.
    # Rows equal in board, position and time are copies, so no other column is shuffled.
    h = history.select("board_id", "buzz_index", "player", "adds", "time_fetched").where(
        F.col("player").isNotNull() & F.col("board_id").isNotNull() & F.col("time_fetched").isNotNull())
    h = h.withColumn(DAY_COLUMN, calendar_day("time_fetched"))
    key_day = ["board_id", "player", DAY_COLUMN]
    return drop_copies(cluster_rows(h, key_day, history.count()), key_day, ["time_fetched", "buzz_index", "adds"])


_KEYS = ["board_id", "player"]
_ORDER = ["time_fetched", "buzz_index"]
_CARRY = ["adds", "time_fetched", "buzz_index"]


def previous_observation(rows: DataFrame, seed: DataFrame | None = None) -> DataFrame:
    """Adds prev_adds, prev_time_fetched and prev_buzz_index from each row's predecessor."""
    return with_previous(rows, _KEYS, _ORDER, _CARRY, seed=seed)


def velocity(history: DataFrame) -> DataFrame:
    """Change in adds since the player's previous observation on the board, elapsed time and
    adds per minute (divided by the already rounded minutes), exact to two places."""
    return derive_rates(previous_observation(clean_history(history)))


def player_seeds(history: DataFrame, before: dt.datetime, since: dt.datetime | None = None
                 ) -> DataFrame:
    """Each (board, player)'s last observation before ``before`` (optionally only among rows
    from ``since``), as keys and a ``_seq_seed`` struct; an aggregate combined map-side."""
    t = F.col("time_fetched")
    cond = (t < ts_literal(before)) & F.col("player").isNotNull()
    if since is not None:
        cond = cond & (t >= ts_literal(since))
    rows = history.where(cond).select(*_KEYS, *_ORDER, "adds")
    return last_before(rows, _KEYS, _ORDER, _CARRY)


def advance_seeds(seeds: DataFrame, newer: DataFrame) -> DataFrame:
    """Seeds moved forward: per key, the later of the old seed and the newer rows' last one."""
    both = seeds.unionByName(newer)
    order = F.struct(F.col("_seq_seed.time_fetched"), F.col("_seq_seed.buzz_index"))
    return both.groupBy(*_KEYS).agg(F.max_by("_seq_seed", order).alias("_seq_seed"))


def velocity_between(history: DataFrame, start: dt.datetime, end: dt.datetime,
                     seeds: DataFrame | None = None) -> DataFrame:
    """Velocity rows with start <= time_fetched <= end, equal to those rows of ``velocity``.

    Only the rows of the range are shuffled and sorted; the predecessor of each player's first
    row in the range is the last earlier row: from ``seeds`` (``player_seeds`` at ``start``)
    when given, else from an aggregate over the older history (five columns, combined
    map-side). The range filter reaches the Parquet scan.
    """
    t = F.col("time_fetched")
    recent = clean_history(history.where((t >= ts_literal(start)) & (t <= ts_literal(end))))
    seed = seeds if seeds is not None else player_seeds(history, start)
    return derive_rates(previous_observation(recent, seed))


def derive_rates(lagged: DataFrame) -> DataFrame:
    """The velocity columns from rows carrying prev_adds and prev_time_fetched (batch or
    stream), computed natively."""
    delta = N.counter_delta("adds", "prev_adds")
    seconds = N.elapsed_seconds("prev_time_fetched", "time_fetched")
    minutes_h = N.minutes_hundredths(seconds)
    return lagged.select(
        "board_id", "player", "buzz_index", "adds", "prev_adds",
        delta.alias("adds_since_last_fetch"),
        N.pct_change(delta, F.col("adds")).alias("pct_change_from_prev"),
        N.rate_per_minute(delta, minutes_h).alias("adds_per_minute"),
        "prev_time_fetched",
        seconds.alias("seconds_since_last_fetch"),
        N.hundredths_to_decimal(minutes_h).alias("minutes_since_last_fetch"),
        "time_fetched",
    )


def velocity_changes(before: DataFrame, after: DataFrame, rows: int = 0) -> DataFrame:
    """The rows in which two versions of a velocity table differ: ``change`` (added, removed or
    changed) and the row as it is after, or was before if it is removed.

    Both versions are shuffled together by board and day. Rows that follow one another in the tables then
    stay together and compress well, which they would not if a join dealt them out by all their keys.
    ``rows``, the number of rows of both if known, keeps the tasks small.
    """
    keys = ["board_id", "player", "time_fetched", "buzz_index"]
    both = before.select(F.lit(False).alias("_after"), *VELOCITY_COLUMNS).unionByName(after.select(F.lit(True).alias("_after"), *VELOCITY_COLUMNS))
    both = cluster_rows(both.withColumn("_day", calendar_day("time_fetched")), ["board_id", "_day"], rows)
    rest = F.struct(*[c for c in VELOCITY_COLUMNS if c not in keys])
    both = both.groupBy(*keys, "_day").agg(F.max(F.when(~F.col("_after"), rest)).alias("old"), F.max(F.when(F.col("_after"), rest)).alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~F.col("old").eqNullSafe(F.col("new")), "changed")
    both = both.select(change.alias("change"), *keys, F.coalesce("new", "old").alias("row")).where("change IS NOT NULL")
    return both.select("change", *[c if c in keys else F.col(f"row.{c}") for c in VELOCITY_COLUMNS])


def qualifying(vel: DataFrame, max_rank: int = 10, min_rate: float = 10) -> DataFrame:
    """Velocity rows near the top of the board at a high rate (NULL rates fail)."""
    return vel.where((F.col("buzz_index") <= max_rank) &
                     (F.col("adds_per_minute") >= F.lit(min_rate)))


def rank_movers(history: DataFrame) -> DataFrame:
    """How far each stored row's player moved since their previous observation on the board;
    climbing is positive."""
    return moves(previous_observation(clean_history(history)))


def moves(lagged: DataFrame) -> DataFrame:
    """The rank_movers columns from rows carrying their predecessor (batch or stream)."""
    return lagged.select("board_id", "player", "time_fetched", "buzz_index", "prev_buzz_index", "prev_time_fetched",
                         (F.col("prev_buzz_index") - F.col("buzz_index")).alias("rank_change"))


# Reference SQL (DuckDB) over a view named buzz_history. Rounding uses integers: n / d to two
# places, half away from zero, is sign(n) * sign(d) * ((200 * |n| + |d|) // (2 * |d|)) / 100.
VELOCITY_SQL = """
WITH h AS (SELECT DISTINCT * FROM buzz_history WHERE player IS NOT NULL),
p AS (
  SELECT board_id, player, buzz_index, adds, time_fetched,
         lag(adds) OVER w AS prev_adds, lag(time_fetched) OVER w AS prev_time_fetched
  FROM h WINDOW w AS (PARTITION BY board_id, player ORDER BY time_fetched, buzz_index)),
d AS (SELECT *, adds - prev_adds AS delta,
             date_diff('second', prev_time_fetched, time_fetched) AS secs FROM p),
m AS (SELECT *, CASE WHEN secs IS NOT NULL
                     THEN sign(secs) * ((200 * abs(secs) + 60) // 120) END AS min_h FROM d)
SELECT board_id, player, buzz_index, adds, prev_adds, delta AS adds_since_last_fetch,
  CAST(CASE WHEN adds <> 0 THEN sign(delta) * sign(adds)
            * ((200 * abs(delta * 100) + abs(adds)) // (2 * abs(adds))) END / 100.0
       AS DECIMAL(18,2)) AS pct_change_from_prev,
  CAST(CASE WHEN min_h <> 0 THEN sign(delta) * sign(min_h)
            * ((200 * abs(delta * 100) + abs(min_h)) // (2 * abs(min_h))) END / 100.0
       AS DECIMAL(18,2)) AS adds_per_minute,
  prev_time_fetched, secs AS seconds_since_last_fetch,
  CAST(min_h / 100.0 AS DECIMAL(18,2)) AS minutes_since_last_fetch, time_fetched
FROM m
"""

RANK_MOVERS_SQL = """
WITH h AS (SELECT DISTINCT * FROM buzz_history WHERE player IS NOT NULL),
p AS (
  SELECT board_id, player, time_fetched, buzz_index,
         lag(buzz_index) OVER w AS prev_buzz_index, lag(time_fetched) OVER w AS prev_time_fetched
  FROM h WINDOW w AS (PARTITION BY board_id, player ORDER BY time_fetched, buzz_index))
SELECT *, prev_buzz_index - buzz_index AS rank_change FROM p
"""


def with_velocity(sql: str) -> str:
    """Prefix a reference query with the velocity relation as a CTE named ``velocity``."""
    return f"WITH velocity AS ({VELOCITY_SQL})\n{sql}"
