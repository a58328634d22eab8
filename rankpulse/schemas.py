"""Declared schemas of every stored relation; pages and tables are never read with inference."""

from pyspark.sql import types as T

_TS = T.TimestampNTZType()

BUZZ_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("board_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("time_fetched", _TS),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

AGENT_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("league_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("time_fetched", _TS),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

BUZZ_HISTORY = T.StructType([
    T.StructField("board_id", T.LongType()),
    T.StructField("buzz_index", T.LongType()),
    T.StructField("player", T.StringType()),
    T.StructField("team_position", T.StringType()),
    T.StructField("drops", T.LongType()),
    T.StructField("adds", T.LongType()),
    T.StructField("pct_of_total_adds", T.DoubleType()),
    T.StructField("total", T.LongType()),
    T.StructField("time_fetched", _TS),
])

BUZZ_ALERTS_SENT = T.StructType([
    T.StructField("board_id", T.LongType()),
    T.StructField("player", T.StringType()),
    T.StructField("max_buzz_index", T.LongType()),
    T.StructField("max_daily_adds", T.LongType()),
    T.StructField("max_daily_apm", T.DecimalType(18, 2)),
    T.StructField("time_fetched", _TS),
])

FREE_AGENT_POLLS = T.StructType([
    T.StructField("league_id", T.LongType()),
    T.StructField("row_pos", T.IntegerType()),
    T.StructField("player", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("pct_rost", T.DoubleType()),
    T.StructField("time_fetched", _TS),
])

SENT_LISTS = T.StructType([
    T.StructField("league_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("pct_rost", T.DoubleType()),
    T.StructField("time_fetched", _TS),
])

PICKUPS_SENT = T.StructType([
    T.StructField("league_id", T.LongType()),
    T.StructField("row_pos", T.IntegerType()),
    T.StructField("board_id", T.LongType()),
    T.StructField("player", T.StringType()),
    T.StructField("trend_time", _TS),
    T.StructField("adds_per_minute", T.DecimalType(18, 2)),
    T.StructField("poll_time", _TS),
    T.StructField("type", T.StringType()),
    T.StructField("pct_rost", T.DoubleType()),
    T.StructField("time_fetched", _TS),
])

VELOCITY = T.StructType([
    T.StructField("board_id", T.LongType()),
    T.StructField("player", T.StringType()),
    T.StructField("buzz_index", T.LongType()),
    T.StructField("adds", T.LongType()),
    T.StructField("prev_adds", T.LongType()),
    T.StructField("adds_since_last_fetch", T.LongType()),
    T.StructField("pct_change_from_prev", T.DecimalType(18, 2)),
    T.StructField("adds_per_minute", T.DecimalType(18, 2)),
    T.StructField("prev_time_fetched", _TS),
    T.StructField("seconds_since_last_fetch", T.LongType()),
    T.StructField("minutes_since_last_fetch", T.DecimalType(18, 2)),
    T.StructField("time_fetched", _TS),
])

TABLES = {
    "buzz_pages": BUZZ_PAGES,
    "agent_pages": AGENT_PAGES,
    "buzz_history": BUZZ_HISTORY,
    "buzz_alerts_sent": BUZZ_ALERTS_SENT,
    "free_agent_polls": FREE_AGENT_POLLS,
    "sent_lists": SENT_LISTS,
    "pickups_sent": PICKUPS_SENT,
}

HISTORY_COLUMNS = [f.name for f in BUZZ_HISTORY.fields]
LEDGER_COLUMNS = [f.name for f in BUZZ_ALERTS_SENT.fields]
POLL_COLUMNS = [f.name for f in FREE_AGENT_POLLS.fields]
SENT_COLUMNS = [f.name for f in SENT_LISTS.fields]

RATE = T.DecimalType(18, 2)
