"""Trending players who can still be picked up: board rows matched with leagues' free-agent lists.

A board names a player and their team apart (``Ann Lee`` and ``Kel - PG,SG``); a free-agent list
holds both in one cell with one position (``Ann Lee Kel PG``). Each trending row is therefore
turned into the cells that may stand for it, and lists are joined on the cell.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankpulse.functions.text import trim_ws
from rankpulse.functions.time import calendar_day
from rankpulse.operators.reports import TREND_ALERT_BACKTEST_SQL
from rankpulse.operators.sequence import cluster_rows, distinct_times, with_neighbors
from rankpulse.schemas import POLL_COLUMNS

PICKUP_COLUMNS = ["league_id", "row_pos", "board_id", "player", "trend_time", "adds_per_minute", "poll_time", "type", "pct_rost"]


def trending_cells(trending: DataFrame, history: DataFrame) -> DataFrame:
    """Each trending row once per cell text that a free-agent list may show for the player. Rows
    whose stored team has no position part have none."""
    keys = ["board_id", "player", "time_fetched", "buzz_index"]
    teams = history.select(*keys, "team_position").where(F.contains("team_position", F.lit(" - ")))
    rows = trending.join(cluster_rows(teams, keys, history.count()), keys).dropDuplicates()
    team = F.substring_index("team_position", " - ", 1)
    positions = F.split(F.expr("substring(team_position, instr(team_position, ' - ') + 3)"), ",")
    cells = F.array_distinct(F.transform(positions, lambda p: F.concat_ws(" ", F.col("player"), team, p)))
    return rows.select("board_id", "player", F.col("time_fetched").alias("trend_time"), "adds_per_minute", F.explode(cells).alias("cell"))


def _listed(polls: DataFrame, cells: DataFrame) -> DataFrame:
    """List rows that show one of the cells, identical rows once."""
    shown = polls.select(*POLL_COLUMNS, trim_ws("player").alias("cell"))
    return (shown.join(cells.select("cell").distinct(), "cell", "left_semi").dropDuplicates()
            .select("cell", "league_id", "row_pos", "type", "pct_rost", F.col("time_fetched").alias("poll_time")))


def trending_pickups(cells: DataFrame, polls: DataFrame, until: dt.datetime | None) -> DataFrame:
    """For each trending row, the leagues whose list at that moment showed the player.

    A list holds until the league's next one. Lists are matched day by day, so a player who trends
    and is listed every day meets only the lists of the same day. ``until`` is the latest trending
    time; a league's last list is laid out up to it.
    """
    times = with_neighbors(distinct_times(polls.select("league_id", "time_fetched"), ["league_id"]),
                           ["league_id"], ["time_fetched"], ["time_fetched"])
    times = times.select("league_id", F.col("time_fetched").alias("poll_time"), F.col("next_time_fetched").alias("replaced_at"))
    end = F.lit(until.date() if until else None).cast("date")
    last_day = F.least(F.coalesce(calendar_day("replaced_at"), end), end)
    lists = _listed(polls, cells).join(times, ["league_id", "poll_time"]).where(calendar_day("poll_time") <= last_day)
    lists = lists.withColumn("day", F.explode(F.sequence(calendar_day("poll_time"), last_day)))
    found = cells.withColumn("day", calendar_day("trend_time")).join(lists, ["cell", "day"])
    current = (F.col("poll_time") <= F.col("trend_time")) & (F.col("replaced_at").isNull() | (F.col("trend_time") < F.col("replaced_at")))
    return found.where(current).select(*PICKUP_COLUMNS)


def current_pickups(cells: DataFrame, current: DataFrame) -> DataFrame:
    """The trending rows whose player is on a league's current list."""
    return cells.join(_listed(current, cells), "cell").select(*PICKUP_COLUMNS)


def pickup_outcomes(sent: DataFrame, polls: DataFrame) -> DataFrame:
    """For each pickup sent, identical rows once: the league's next poll after it, and whether that
    still listed the player's cell. The answer is NULL without a next poll or without the cell."""
    sent = sent.dropDuplicates().withColumnRenamed("time_fetched", "sent_at").withColumn("cell_at", F.col("poll_time"))
    lists = polls.select("league_id", "row_pos", trim_ws("player").alias("cell"), F.col("time_fetched").alias("cell_at"))
    sent = sent.join(lists.dropDuplicates(["league_id", "row_pos", "cell_at"]), ["league_id", "row_pos", "cell_at"], "left")
    # From the latest event back, the last poll seen is the next one; a poll at the time of a send comes after it.
    events = (sent.select("league_id", F.col("sent_at").alias("at")).distinct().withColumn("poll", F.lit(False))
              .union(distinct_times(polls.select("league_id", "time_fetched"), ["league_id"]).withColumn("poll", F.lit(True))))
    later = Window.partitionBy("league_id").orderBy(F.desc("at"), "poll").rowsBetween(Window.unboundedPreceding, -1)
    upcoming = events.withColumn("next_poll", F.min(F.when(F.col("poll"), F.col("at"))).over(later)).where("NOT poll")
    free = lists.select("league_id", F.col("cell_at").alias("next_poll"), "cell").distinct().withColumn("free", F.lit(True))
    known = F.col("next_poll").isNotNull() & F.col("cell").isNotNull()
    return (sent.join(upcoming.select("league_id", F.col("at").alias("sent_at"), "next_poll"), ["league_id", "sent_at"])
            .join(free, ["league_id", "next_poll", "cell"], "left")
            .select("league_id", "board_id", "player", "adds_per_minute", "type", "sent_at", "next_poll",
                    F.when(known, F.coalesce("free", F.lit(False))).alias("still_free")))


def pickup_outbox(pickups: DataFrame, subject: str = "Pickup Alert") -> DataFrame:
    """One message per league: its pickups, numbered from 0 in the order of the list."""
    order = Window.partitionBy("league_id").orderBy("row_pos", "board_id", "player")
    entry = F.struct((F.row_number().over(order) - 1).alias("label"),
                     F.struct("player", "type", "pct_rost", "adds_per_minute").alias("pickup"))
    entries = F.array_sort(F.collect_list("entry"))
    return pickups.select("league_id", entry.alias("entry")).groupBy("league_id").agg(
        F.lit(subject).alias("subject"), F.count(F.lit(1)).cast("int").alias("players"),
        F.map_from_entries(F.transform(entries, lambda e: F.struct(e["label"].cast("string"), e["pickup"]))).alias("body"))


# Reference SQL (DuckDB) over views named buzz_history and free_agent_polls.
TRENDING_PICKUPS_SQL = rf"""
WITH b AS ({TREND_ALERT_BACKTEST_SQL}),
c AS (SELECT DISTINCT b.board_id, b.player, b.time_fetched AS trend_time, b.adds_per_minute,
        split_part(h.team_position, ' - ', 1) AS team,
        unnest(string_split(substr(h.team_position, instr(h.team_position, ' - ') + 3), ',')) AS pos
      FROM b JOIN buzz_history h USING (board_id, player, time_fetched, buzz_index)
      WHERE h.team_position LIKE '% - %'),
p AS (SELECT DISTINCT * FROM free_agent_polls),
t AS (SELECT DISTINCT league_id, time_fetched FROM p),
l AS (SELECT c.*, t.league_id, max(t.time_fetched) AS poll_time FROM c JOIN t ON t.time_fetched <= c.trend_time GROUP BY ALL)
SELECT l.league_id, p.row_pos, l.board_id, l.player, l.trend_time, l.adds_per_minute, l.poll_time, p.type, p.pct_rost
FROM l JOIN p ON p.league_id = l.league_id AND p.time_fetched = l.poll_time
WHERE regexp_replace(p.player, '^\s+|\s+$', '', 'g') = l.player || ' ' || l.team || ' ' || l.pos
"""
