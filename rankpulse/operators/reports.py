"""Activity, quality and rate reports over stored history and free-agent polls.

Each report aggregates by a source key and a calendar day (or hour), so partial aggregation
combines rows map-side and a single hot player never lands in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankpulse.functions.numeric import at_least
from rankpulse.functions.time import calendar_day, seconds_between
from rankpulse.operators.sequence import distinct_rows, distinct_times, with_previous
from rankpulse.operators.velocity import qualifying, with_velocity
from rankpulse.schemas import HISTORY_COLUMNS, POLL_COLUMNS


def _by_day(df: DataFrame) -> DataFrame:
    return df.withColumn("date", calendar_day("time_fetched"))


def board_daily_summary(history: DataFrame) -> DataFrame:
    """Per board and day: snapshots, rows, distinct players, highest adds, first and last fetch.

    Identical rows count once; the dedupe shuffle by (board, day) also serves the aggregate.
    """
    h = distinct_rows(_by_day(history.select(*HISTORY_COLUMNS)), ["board_id", "date"])
    return h.groupBy("board_id", "date").agg(
        F.count_distinct("time_fetched").alias("snapshots"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("player").alias("players"),
        F.max("adds").alias("max_adds"),
        F.min("time_fetched").alias("first_fetch"),
        F.max("time_fetched").alias("last_fetch"),
    )


def player_daily_adds(history: DataFrame) -> DataFrame:
    """Per board, player and day: observations, first and last time, best index, highest adds
    and the adds at the last time (smallest index among namesakes)."""
    h = history.select(*HISTORY_COLUMNS).where(F.col("player").isNotNull())
    h = distinct_rows(_by_day(h), ["board_id", "date", "player"])
    last = F.max(F.struct(F.col("time_fetched"), (-F.col("buzz_index")).alias("neg_index"),
                          F.col("adds")))
    return h.groupBy("board_id", "date", "player").agg(
        F.count(F.lit(1)).alias("observations"),
        F.min("time_fetched").alias("first_seen"),
        F.max("time_fetched").alias("last_seen"),
        F.min("buzz_index").alias("best_index"),
        F.max("adds").alias("max_adds"),
        last["adds"].alias("last_adds"),
    )


def history_quality_report(history: DataFrame) -> DataFrame:
    """Per board and day: rows, repeated rows, NULL adds and players, namesake rows, snapshots.

    One shuffle by (board, day); the distinct-row and namesake counts are nested aggregates on
    that same partitioning.
    """
    h = _by_day(history.select(*HISTORY_COLUMNS)).repartition("board_id", "date")
    copies = h.groupBy(*HISTORY_COLUMNS, "date").agg(F.count(F.lit(1)).alias("copies"))
    namesake = copies.where(F.col("player").isNotNull()).groupBy(
        "board_id", "date", "player", "time_fetched").agg(F.count(F.lit(1)).alias("n"))
    namesakes = namesake.where(F.col("n") > 1).groupBy("board_id", "date").agg(
        F.sum("n").alias("namesake_rows"))
    base = copies.groupBy("board_id", "date").agg(
        F.sum("copies").alias("rows"),
        (F.sum("copies") - F.count(F.lit(1))).alias("duplicate_rows"),
        F.sum(F.when(F.col("adds").isNull(), F.col("copies")).otherwise(0)).alias("null_adds"),
        F.sum(F.when(F.col("player").isNull(), F.col("copies")).otherwise(0)).alias("null_players"),
        F.count_distinct("time_fetched").alias("snapshots"),
    )
    return base.join(namesakes, ["board_id", "date"], "left").select(
        "board_id", "date", F.col("rows").cast("long").alias("rows"),
        F.col("duplicate_rows").cast("long").alias("duplicate_rows"),
        F.col("null_adds").cast("long").alias("null_adds"),
        F.col("null_players").cast("long").alias("null_players"),
        F.coalesce(F.col("namesake_rows"), F.lit(0)).cast("long").alias("namesake_rows"),
        "snapshots")


def counter_resets(vel: DataFrame) -> DataFrame:
    """Board days on which add counters went backwards (the daily reset)."""
    neg = vel.where(F.col("adds_since_last_fetch") < 0).withColumn("date", calendar_day("time_fetched"))
    return neg.groupBy("board_id", "date").agg(
        F.count(F.lit(1)).alias("negative_deltas"),
        F.count_distinct("player").alias("players"),
        F.min("adds_since_last_fetch").alias("min_delta"))


def polling_gaps(history: DataFrame, min_gap_seconds: int = 600) -> DataFrame:
    """Intervals longer than ``min_gap_seconds`` between consecutive stored snapshots of a board."""
    times = distinct_times(history.select("board_id", "time_fetched"), ["board_id"])
    lagged = with_previous(times, ["board_id"], ["time_fetched"], ["time_fetched"])
    gap = seconds_between("prev_time_fetched", "time_fetched")
    return lagged.where(gap > min_gap_seconds).select(
        "board_id", F.col("prev_time_fetched").alias("gap_start"),
        F.col("time_fetched").alias("gap_end"), gap.alias("gap_seconds"))


def hourly_rate_profile(vel: DataFrame) -> DataFrame:
    """Per board and hour of day: observations, mean rate (exact sum over count) and max rate."""
    v = vel.where(F.col("adds_per_minute").isNotNull()).withColumn(
        "hour", F.hour("time_fetched").cast("int"))
    return v.groupBy("board_id", "hour").agg(
        F.count(F.lit(1)).alias("observations"),
        (F.sum("adds_per_minute").cast("double") / F.count(F.lit(1))).alias("mean_rate"),
        F.max("adds_per_minute").alias("max_rate"))


def daily_rate_quantiles_approx(vel: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per board and day: exact row count and approximate p50, p90 and p99 of the rate.

    percentile_approx returns values of the group with rank error 1/accuracy and merges
    partial sketches map-side.
    """
    v = vel.where(F.col("adds_per_minute").isNotNull()).withColumn("date", calendar_day("time_fetched"))
    q = F.percentile_approx("adds_per_minute", [0.5, 0.9, 0.99], accuracy)
    agg = v.groupBy("board_id", "date").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("board_id", "date", "n",
                      *[F.col("q")[i].cast("decimal(18,2)").alias(n)
                        for i, n in enumerate(["p50", "p90", "p99"])])


def daily_distinct_players_approx(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: exact rows and the approximate number of distinct players over all boards."""
    h = history.select("player", "time_fetched").withColumn("date", calendar_day("time_fetched"))
    return h.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("player", rsd).alias("distinct_players"))


def frequent_top_ten_players(history: DataFrame, k: int = 20, max_index: int = 10) -> DataFrame:
    """The k players most often listed in the top positions over all boards and history.

    Counts are exact (a map-side combined count per player, well within any error bound); the
    top k is a distributed take-ordered, ties broken by name.
    """
    h = history.where((F.col("buzz_index") <= max_index) & F.col("player").isNotNull())
    counts = h.groupBy("player").agg(F.count(F.lit(1)).alias("appearances"))
    return counts.orderBy(F.col("appearances").desc(), F.col("player")).limit(k)


def league_daily_summary(polls: DataFrame, min_pct: float = 30) -> DataFrame:
    """Per league and day: polls, rows, highly rostered rows and distinct names among them."""
    p = distinct_rows(_by_day(polls.select(*POLL_COLUMNS)), ["league_id", "date"])
    over = at_least("pct_rost", min_pct)
    return p.groupBy("league_id", "date").agg(
        F.count_distinct("time_fetched").alias("polls"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(over).alias("over_rows"),
        F.count_distinct(F.when(over, F.col("name"))).alias("over_names"))


def polls_quality_report(polls: DataFrame) -> DataFrame:
    """Per league and day: rows, repeated rows (NaN equal to NaN), NULL and NaN percentages,
    NULL names and polls."""
    p = _by_day(polls.select(*POLL_COLUMNS)).repartition("league_id", "date")
    copies = p.groupBy(*POLL_COLUMNS, "date").agg(F.count(F.lit(1)).alias("copies"))
    return copies.groupBy("league_id", "date").agg(
        F.sum("copies").cast("long").alias("rows"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("duplicate_rows"),
        F.sum(F.when(F.col("pct_rost").isNull(), F.col("copies")).otherwise(0)).cast("long").alias("null_pct"),
        F.sum(F.when(F.isnan("pct_rost"), F.col("copies")).otherwise(0)).cast("long").alias("nan_pct"),
        F.sum(F.when(F.col("name").isNull(), F.col("copies")).otherwise(0)).cast("long").alias("null_names"),
        F.count_distinct("time_fetched").alias("polls"))


def trend_backtest(vel: DataFrame, max_rank: int = 10, min_rate: float = 10) -> DataFrame:
    """First qualifying observation per board, player and day (ties on time: smallest index)."""
    q = qualifying(vel, max_rank, min_rate).withColumn("date", calendar_day("time_fetched"))
    first = F.min(F.struct("time_fetched", "buzz_index", "adds", "adds_per_minute"))
    agg = q.groupBy("board_id", "date", "player").agg(first.alias("f"))
    return agg.select("board_id", "date", "player", F.col("f.time_fetched").alias("time_fetched"),
                      F.col("f.buzz_index").alias("buzz_index"), F.col("f.adds").alias("adds"),
                      F.col("f.adds_per_minute").alias("adds_per_minute"))


def cross_board_trending(vel: DataFrame, max_rank: int = 10, min_rate: float = 10) -> DataFrame:
    """Players trending on several boards on one day: boards, peak rate and first time."""
    q = qualifying(vel, max_rank, min_rate).withColumn("date", calendar_day("time_fetched"))
    per_board = q.groupBy("date", "player", "board_id").agg(
        F.max("adds_per_minute").alias("peak"), F.min("time_fetched").alias("first"))
    return per_board.groupBy("date", "player").agg(
        F.count(F.lit(1)).alias("boards"), F.max("peak").alias("peak_rate"),
        F.min("first").alias("first_time"))


def player_trend_days(vel: DataFrame, max_rank: int = 10, min_rate: float = 10) -> DataFrame:
    """Per player: distinct trending days and boards, first and last trending date."""
    q = qualifying(vel, max_rank, min_rate).withColumn("date", calendar_day("time_fetched"))
    cells = q.groupBy("player", "board_id", "date").agg(F.count(F.lit(1)).alias("_n"))
    return cells.groupBy("player").agg(
        F.count_distinct("date").alias("trend_days"),
        F.count_distinct("board_id").alias("boards"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def header_drift(parsed_pages: DataFrame) -> DataFrame:
    """Per board and day, each distinct normalized header layout of the trend table, with the
    number of pages showing it and when it was first seen."""
    p = parsed_pages.where((F.col("status") == 200) & F.col("has_html") & F.col("has_table"))
    return p.groupBy("board_id", calendar_day("fetched_at").alias("date"), "headers").agg(
        F.count(F.lit(1)).alias("pages"), F.min("fetched_at").alias("first_seen"))


# Reference SQL (DuckDB) over views named after the tables.
BOARD_DAILY_SUMMARY_SQL = """
WITH h AS (SELECT DISTINCT * FROM buzz_history)
SELECT board_id, CAST(time_fetched AS DATE) AS date, count(DISTINCT time_fetched) AS snapshots,
  count(*) AS rows, count(DISTINCT player) AS players, max(adds) AS max_adds,
  min(time_fetched) AS first_fetch, max(time_fetched) AS last_fetch
FROM h GROUP BY ALL
"""

PLAYER_DAILY_ADDS_SQL = """
WITH h AS (SELECT DISTINCT * FROM buzz_history WHERE player IS NOT NULL)
SELECT board_id, CAST(time_fetched AS DATE) AS date, player, count(*) AS observations,
  min(time_fetched) AS first_seen, max(time_fetched) AS last_seen, min(buzz_index) AS best_index,
  max(adds) AS max_adds, first(adds ORDER BY time_fetched DESC, buzz_index ASC) AS last_adds
FROM h GROUP BY ALL
"""

HISTORY_QUALITY_REPORT_SQL = """
WITH h AS (SELECT *, CAST(time_fetched AS DATE) AS date FROM buzz_history),
base AS (SELECT board_id, date, count(*) AS rows,
           CAST(sum(CASE WHEN adds IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_adds,
           CAST(sum(CASE WHEN player IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_players,
           count(DISTINCT time_fetched) AS snapshots
         FROM h GROUP BY ALL),
d AS (SELECT DISTINCT * FROM h),
dc AS (SELECT board_id, date, count(*) AS distinct_rows FROM d GROUP BY ALL),
ns AS (SELECT board_id, date, CAST(sum(n) AS BIGINT) AS namesake_rows FROM (
         SELECT board_id, date, player, time_fetched, count(*) AS n FROM d
         WHERE player IS NOT NULL GROUP BY ALL HAVING count(*) > 1) GROUP BY ALL)
SELECT b.board_id, b.date, b.rows, b.rows - dc.distinct_rows AS duplicate_rows, b.null_adds,
  b.null_players, coalesce(ns.namesake_rows, 0) AS namesake_rows, b.snapshots
FROM base b JOIN dc USING (board_id, date) LEFT JOIN ns USING (board_id, date)
"""

COUNTER_RESETS_SQL = with_velocity("""
SELECT board_id, CAST(time_fetched AS DATE) AS date, count(*) AS negative_deltas,
  count(DISTINCT player) AS players, min(adds_since_last_fetch) AS min_delta
FROM velocity WHERE adds_since_last_fetch < 0 GROUP BY ALL
""")

POLLING_GAPS_SQL = """
WITH t AS (SELECT DISTINCT board_id, time_fetched FROM buzz_history),
l AS (SELECT board_id, lag(time_fetched) OVER (PARTITION BY board_id ORDER BY time_fetched)
        AS gap_start, time_fetched AS gap_end FROM t)
SELECT board_id, gap_start, gap_end, date_diff('second', gap_start, gap_end) AS gap_seconds
FROM l WHERE date_diff('second', gap_start, gap_end) > 600
"""

HOURLY_RATE_PROFILE_SQL = with_velocity("""
SELECT board_id, CAST(hour(time_fetched) AS INTEGER) AS hour, count(*) AS observations,
  CAST(sum(adds_per_minute) AS DOUBLE) / count(*) AS mean_rate, max(adds_per_minute) AS max_rate
FROM velocity WHERE adds_per_minute IS NOT NULL GROUP BY ALL
""")

TREND_ALERT_BACKTEST_SQL = with_velocity("""
SELECT board_id, CAST(time_fetched AS DATE) AS date, player, time_fetched, buzz_index, adds,
  adds_per_minute
FROM velocity WHERE buzz_index <= 10 AND adds_per_minute >= 10
QUALIFY row_number() OVER (PARTITION BY board_id, CAST(time_fetched AS DATE), player
                           ORDER BY time_fetched, buzz_index) = 1
""")

TREND_ALERT_KEYS_SQL = f"""
SELECT board_id, player, date FROM ({TREND_ALERT_BACKTEST_SQL})
"""

CROSS_BOARD_TRENDING_SQL = with_velocity("""
SELECT CAST(time_fetched AS DATE) AS date, player, count(DISTINCT board_id) AS boards,
  max(adds_per_minute) AS peak_rate, min(time_fetched) AS first_time
FROM velocity WHERE buzz_index <= 10 AND adds_per_minute >= 10 GROUP BY ALL
""")

PLAYER_TREND_DAYS_SQL = with_velocity("""
SELECT player, count(DISTINCT CAST(time_fetched AS DATE)) AS trend_days,
  count(DISTINCT board_id) AS boards, min(CAST(time_fetched AS DATE)) AS first_date,
  max(CAST(time_fetched AS DATE)) AS last_date
FROM velocity WHERE buzz_index <= 10 AND adds_per_minute >= 10 GROUP BY ALL
""")

LEAGUE_DAILY_SUMMARY_SQL = """
WITH p AS (SELECT DISTINCT * FROM free_agent_polls),
o AS (SELECT *, pct_rost >= 30 AND NOT isnan(pct_rost) AS over FROM p)
SELECT league_id, CAST(time_fetched AS DATE) AS date, count(DISTINCT time_fetched) AS polls,
  count(*) AS rows, count(*) FILTER (WHERE over) AS over_rows,
  count(DISTINCT name) FILTER (WHERE over) AS over_names
FROM o GROUP BY ALL
"""

POLLS_QUALITY_REPORT_SQL = """
WITH p AS (SELECT *, CAST(time_fetched AS DATE) AS date FROM free_agent_polls),
dc AS (SELECT league_id, date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM p) GROUP BY ALL)
SELECT league_id, date, count(*) AS rows, count(*) - any_value(dc.distinct_rows) AS duplicate_rows,
  count(*) FILTER (WHERE pct_rost IS NULL) AS null_pct,
  count(*) FILTER (WHERE isnan(pct_rost)) AS nan_pct,
  count(*) FILTER (WHERE name IS NULL) AS null_names, count(DISTINCT time_fetched) AS polls
FROM p JOIN dc USING (league_id, date) GROUP BY league_id, date
"""

# Exact counts satisfy the error bound of the approximate report; ties at the k-th place are
# broken by name, as in the Spark query.
FREQUENT_TOP_TEN_PLAYERS_SQL = """
SELECT player, count(*) AS appearances FROM buzz_history
WHERE buzz_index <= 10 AND player IS NOT NULL GROUP BY player
ORDER BY appearances DESC, player LIMIT 20
"""


def board_health(page_reasons: DataFrame, history: DataFrame) -> DataFrame:
    """Per board and day: fetched pages, pages that gave no snapshot by reason, and stored
    snapshots, to tell outages and consent walls from quiet boards."""
    p = page_reasons.withColumn("date", calendar_day("time_fetched"))
    pages = p.groupBy("board_id", "date").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("reason").isNull()).alias("usable_pages"),
        F.count_if(F.col("reason") == "status").alias("status_errors"),
        F.count_if(F.col("reason") == "no_html").alias("no_html"),
        F.count_if(F.col("reason") == "no_table").alias("no_table"),
        F.count_if(F.col("reason") == "no_rows").alias("no_rows"))
    stored = history.select("board_id", calendar_day("time_fetched").alias("date"), "time_fetched") \
        .groupBy("board_id", "date").agg(F.count_distinct("time_fetched").alias("stored_snapshots"))
    j = pages.join(stored, ["board_id", "date"], "full")
    return j.select("board_id", "date",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
                      ("pages", "usable_pages", "status_errors", "no_html", "no_table", "no_rows",
                       "stored_snapshots")])


def league_health(page_reasons: DataFrame, polls: DataFrame) -> DataFrame:
    """Per league and day: fetched free-agent pages, pages without rows by reason, and stored
    polls, to tell outages and login walls from quiet leagues. Polls written twice count once."""
    pages = page_reasons.groupBy("league_id", calendar_day("time_fetched").alias("date")).agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("reason") == "status").alias("bad_status"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in ("no_html", "no_table", "no_rows")])
    stored = polls.groupBy("league_id", calendar_day("time_fetched").alias("date")).agg(
        F.count_distinct("time_fetched").alias("polls"))
    return pages.join(stored, ["league_id", "date"], "full").na.fill(0)


BOARD_HEALTH_SQL = r"""
WITH p AS (
  SELECT board_id, CAST(time_fetched AS DATE) AS date,
    CASE WHEN status <> 200 THEN 'status' WHEN html IS NULL THEN 'no_html'
         WHEN NOT regexp_matches(html, '(?i)<table[^>]*class\s*=\s*["'']?([^"''>]*\s)?bz-trends(\s|["''>])')
           THEN 'no_table' END AS reason
  FROM buzz_pages),
pg AS (SELECT board_id, date, count(*) AS pages, count(*) FILTER (WHERE reason IS NULL) AS usable_pages,
         count(*) FILTER (WHERE reason = 'status') AS status_errors,
         count(*) FILTER (WHERE reason = 'no_html') AS no_html,
         count(*) FILTER (WHERE reason = 'no_table') AS no_table, 0 AS no_rows
       FROM p GROUP BY ALL),
st AS (SELECT board_id, CAST(time_fetched AS DATE) AS date, count(DISTINCT time_fetched) AS stored_snapshots
       FROM buzz_history GROUP BY ALL)
SELECT coalesce(pg.board_id, st.board_id) AS board_id, coalesce(pg.date, st.date) AS date,
  CAST(coalesce(pages, 0) AS BIGINT) AS pages, CAST(coalesce(usable_pages, 0) AS BIGINT) AS usable_pages,
  CAST(coalesce(status_errors, 0) AS BIGINT) AS status_errors, CAST(coalesce(no_html, 0) AS BIGINT) AS no_html,
  CAST(coalesce(no_table, 0) AS BIGINT) AS no_table, CAST(coalesce(no_rows, 0) AS BIGINT) AS no_rows,
  CAST(coalesce(stored_snapshots, 0) AS BIGINT) AS stored_snapshots
FROM pg FULL JOIN st ON pg.board_id = st.board_id AND pg.date = st.date
"""

HEADER_DRIFT_SQL = r"""WITH b AS (
  SELECT board_id, time_fetched,
    regexp_extract(list_filter(list_filter(string_split_regex(html, '(?i)<table'), lambda s, i: i > 1), lambda s: regexp_matches(regexp_extract(s, '^([^>]*)>', 1), '(?i)(^|\s)class\s*=\s*("([^"]*\s)?bz-trends(\s[^"]*)?"|''([^'']*\s)?bz-trends(\s[^'']*)?'')'))[1], '(?s)^(.*?)(</table\s*>|$)', 1) AS t
  FROM buzz_pages WHERE status = 200 AND html IS NOT NULL),
h AS (
  SELECT board_id, time_fetched,
    list_transform(regexp_extract_all(
      list_filter(regexp_extract_all(t, '(?is)<tr[^>]*>(.*?)</tr>', 1),
                  lambda r: r ILIKE '%<th%' AND r NOT ILIKE '%<td%')[1], '(?is)<th[^>]*>(.*?)</th>', 1),
      lambda x: lower(trim(regexp_replace(regexp_replace(regexp_replace(x, '<[^>]*>', '', 'g'),
                 '[\x{E000}-\x{F8FF}]', '', 'g'), '\s+', ' ', 'g')))) AS headers
  FROM b WHERE t IS NOT NULL)
SELECT board_id, CAST(time_fetched AS DATE) AS date, headers, count(*) AS pages, min(time_fetched) AS first_seen
FROM h GROUP BY ALL
"""
