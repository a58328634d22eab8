"""Free-agent availability rules: the roster threshold, the seven-day cooldown, the per-league
alert gate, the last-sent list, and availability over time.

Alerts match names (short names) within a league, exactly. A league alerts when at least one of
its highly rostered names is new or past the cooldown; it then sends its whole list, which
replaces its saved list. Leagues with nobody due keep their saved list and send nothing.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankpulse.functions.numeric import at_least
from rankpulse.functions.text import trim_ws
from rankpulse.functions.time import calendar_day, cooldown_cutoff, epoch_micros, ts_literal
from rankpulse.operators.sequence import distinct_times, poll_sequence, with_neighbors
from rankpulse.schemas import POLL_COLUMNS, SENT_COLUMNS
from rankpulse.session import ensure_checkpoint_dir

ALERT_COLUMNS = ["league_id", "row_pos", "player", "name", "pct_rost", "time_fetched"]


def latest_poll(polls: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each league's rows at its greatest time_fetched no later than as_of, identical rows once."""
    p = polls.select(*POLL_COLUMNS).where(F.col("time_fetched") <= ts_literal(as_of))
    latest = p.groupBy("league_id").agg(F.max("time_fetched").alias("time_fetched"))
    return p.join(latest, ["league_id", "time_fetched"], "left_semi").dropDuplicates().select(*POLL_COLUMNS)


def roster_threshold(df: DataFrame, min_pct: float = 30) -> DataFrame:
    """Rows rostered at min_pct or more; NULL and NaN fail."""
    return df.where(at_least("pct_rost", min_pct))


def over_rows(current: DataFrame, min_pct: float = 30) -> DataFrame:
    """Rows that can be alerted: over the threshold and with a short name."""
    return roster_threshold(current, min_pct).where(F.col("name").isNotNull())


def last_sends(sent: DataFrame) -> DataFrame:
    """Latest send time per league and name."""
    return sent.where(F.col("name").isNotNull()).groupBy("league_id", "name").agg(
        F.max("time_fetched").alias("last_sent"))


def with_due_status(over: DataFrame, sent: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Adds last_sent and status: 'new' (never sent), 'due' (sent at or before as_of - days),
    else 'cooling'."""
    cutoff = ts_literal(cooldown_cutoff(as_of, days))
    j = over.join(last_sends(sent), ["league_id", "name"], "left")
    status = (F.when(F.col("last_sent").isNull(), "new")
               .when(F.col("last_sent") <= cutoff, "due").otherwise("cooling"))
    return j.withColumn("status", status)


def alert_gate(flagged: DataFrame) -> DataFrame:
    """Keep every row of leagues where at least one row is due (no driver-side branch).

    A league's current list is one page, so the window per league is bounded.
    """
    w = Window.partitionBy("league_id")
    due = F.max((F.col("status") != "cooling").cast("int")).over(w)
    return flagged.withColumn("_league_due", due).where(F.col("_league_due") == 1).drop("_league_due")


def free_agent_alerts(current: DataFrame, sent: DataFrame, as_of: dt.datetime,
                      min_pct: float = 30, days: int = 7) -> DataFrame:
    """The full over-threshold list of each league with someone due, stamped as_of."""
    flagged = with_due_status(over_rows(current, min_pct), sent, as_of, days)
    return alert_gate(flagged).select(
        "league_id", "row_pos", "player", "name", "pct_rost", ts_literal(as_of).alias("time_fetched"))


def free_agents_due(current: DataFrame, sent: DataFrame, as_of: dt.datetime,
                    min_pct: float = 30, days: int = 7) -> DataFrame:
    """Every over-threshold row of the current lists with its last send and status."""
    flagged = with_due_status(over_rows(current, min_pct), sent, as_of, days)
    return flagged.select("league_id", "row_pos", "name", "pct_rost", "last_sent", "status")


def free_agent_outbox(alerts: DataFrame, subject: str = "Free Agent Alert") -> DataFrame:
    """One message per alerting league, keyed by page position."""
    entry = F.struct(F.col("row_pos").cast("string"), F.struct("name", "pct_rost", "time_fetched"))
    return alerts.groupBy("league_id").agg(
        F.lit(subject).alias("subject"),
        F.count(F.lit(1)).cast("int").alias("players"),
        F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("body"))


def merge_sent_lists(alerts: DataFrame, sent: DataFrame) -> DataFrame:
    """Next saved list: alerting leagues replaced by their alert rows, others kept exactly."""
    new = alerts.select("league_id", "name", "pct_rost", "time_fetched")
    leagues = alerts.select("league_id").distinct()
    kept = sent.select(*SENT_COLUMNS).join(leagues, ["league_id"], "left_anti")
    return kept.unionByName(new)


def highly_rostered(polls: DataFrame, min_pct: float = 30) -> DataFrame:
    """Every distinct polled row rostered at min_pct or more."""
    p = roster_threshold(polls.select(*POLL_COLUMNS).dropDuplicates(), min_pct)
    return p.select("league_id", "time_fetched", "row_pos", "name", "pct_rost")


def short_name_collisions(polls: DataFrame) -> DataFrame:
    """Short names standing for two or more distinct (trimmed) player cells in a league, and
    how many polls listed two of them together."""
    p = polls.where(F.col("name").isNotNull() & F.col("player").isNotNull()).select(
        "league_id", "name", "time_fetched", trim_ws("player").alias("cell"))
    cells = p.groupBy("league_id", "name", "cell").agg(F.count(F.lit(1)).alias("_n"))
    names = cells.groupBy("league_id", "name").agg(
        F.array_sort(F.collect_list("cell")).alias("players")).where(F.size("players") >= 2)
    per_poll = p.groupBy("league_id", "name", "time_fetched").agg(
        F.count_distinct("cell").alias("cells"))
    together = per_poll.where(F.col("cells") >= 2).groupBy("league_id", "name").agg(
        F.count(F.lit(1)).alias("polls_together"))
    return names.join(together, ["league_id", "name"], "left").select(
        "league_id", "name", "players",
        F.coalesce(F.col("polls_together"), F.lit(0)).alias("polls_together"))


def over_names(polls: DataFrame, min_pct: float = 30) -> DataFrame:
    """Per league, poll and name: the name is over the threshold there, with its best pct."""
    p = roster_threshold(polls.select(*POLL_COLUMNS).dropDuplicates(), min_pct).where(
        F.col("name").isNotNull())
    return p.groupBy("league_id", "time_fetched", "name").agg(F.max("pct_rost").alias("pct_rost"))


def availability_spells(polls: DataFrame, min_pct: float = 30) -> DataFrame:
    """Maximal runs of consecutive polls of a league at which a name stayed over the threshold.

    Gaps and islands: a run is where poll number minus the name's own row number is constant.
    """
    times = distinct_times(polls.select("league_id", "time_fetched"), ["league_id"])
    seq = poll_sequence(times, ["league_id"])
    over = over_names(polls, min_pct).join(seq, ["league_id", "time_fetched"])
    w = Window.partitionBy("league_id", "name").orderBy("seq")
    island = over.withColumn("_island", F.col("seq") - F.row_number().over(w))
    return island.groupBy("league_id", "name", "_island").agg(
        F.min("time_fetched").alias("start_time"), F.max("time_fetched").alias("end_time"),
        F.count(F.lit(1)).alias("polls"), F.max("pct_rost").alias("max_pct")).drop("_island")


def new_arrivals(polls: DataFrame, min_pct: float = 30) -> DataFrame:
    """Names over the threshold at a poll but not at the league's immediately preceding poll.

    Each over name yields two records from one row, 'now' at its poll and 'before' at the
    league's next poll; one aggregate per (league, poll, name) separates arrivals, with no
    poll-to-poll join.
    """
    times = distinct_times(polls.select("league_id", "time_fetched"), ["league_id"])
    seq = with_neighbors(times, ["league_id"], ["time_fetched"], ["time_fetched"])
    over = over_names(polls, min_pct).join(seq, ["league_id", "time_fetched"])
    rec = F.explode(F.array(
        F.struct(F.col("time_fetched").alias("t"), F.col("pct_rost").alias("pct"),
                 F.col("prev_time_fetched").alias("prev_t"), F.lit(0).alias("before")),
        F.struct(F.col("next_time_fetched").alias("t"), F.lit(None).cast("double").alias("pct"),
                 F.lit(None).cast("timestamp_ntz").alias("prev_t"), F.lit(1).alias("before"))))
    both = over.select("league_id", "name", rec.alias("r")).where(F.col("r.t").isNotNull())
    both = both.groupBy("league_id", F.col("r.t").alias("time_fetched"), "name").agg(
        F.max("r.pct").alias("pct_rost"), F.max("r.prev_t").alias("prev_time_fetched"),
        F.max("r.before").alias("before"), F.count("r.pct").alias("now"))
    return both.where((F.col("now") > 0) & (F.col("before") == 0) &
                      F.col("prev_time_fetched").isNotNull()).select(
        "league_id", "time_fetched", "name", "pct_rost", "prev_time_fetched")


def cross_league_availability(polls: DataFrame, min_pct: float = 30) -> DataFrame:
    """Per day and trimmed player cell: leagues where it was available over the threshold and
    its best pct. Two map-side combined aggregates keep a widely listed player balanced."""
    p = roster_threshold(polls.where(F.col("player").isNotNull()), min_pct).select(
        calendar_day("time_fetched").alias("date"), trim_ws("player").alias("player"),
        "league_id", "pct_rost")
    per_league = p.groupBy("date", "player", "league_id").agg(F.max("pct_rost").alias("m"))
    return per_league.groupBy("date", "player").agg(
        F.count(F.lit(1)).alias("leagues"), F.max("m").alias("max_pct"))


REPLAY_SCHEMA = "league_id long, time_fetched timestamp_ntz, row_pos int, name string, pct_rost double"


def next_sends(polls: DataFrame, days: int = 7) -> DataFrame:
    """For each poll (league_id, time_fetched and its non-empty set of ``names``): the poll that would
    send next if this one sent. That is the league's first later poll with a name not in this
    one's, or at least ``days`` days later; it depends on no other send.

    Only the polls of the next ``days`` days are looked at name by name."""
    span = days * 86_400_000_000
    p = polls.withColumn("at", epoch_micros("time_fetched")).withColumn("back", -F.col("at"))
    soon = Window.partitionBy("league_id").orderBy("at").rangeBetween(1, span)
    # In falling order of time, the polls from ``days`` days later on come first.
    late = Window.partitionBy("league_id").orderBy("back").rangeBetween(Window.unboundedPreceding, -span)
    p = p.select("league_id", "time_fetched", "names", F.min("time_fetched").over(late).alias("due"),
                 F.collect_list(F.struct("time_fetched", "names")).over(soon).alias("soon"))
    new = F.filter("soon", lambda x: F.size(F.array_except(x["names"], F.col("names"))) > 0)
    return p.select("league_id", "time_fetched", F.least("due", F.array_min(F.transform(new, lambda x: x["time_fetched"]))).alias("next"))


def sending_polls(links: DataFrame) -> DataFrame:
    """The polls reached from each league's first one over ``next`` links: league_id and time_fetched.

    Pointer jumping: each step doubles the length of the links and adds the polls that one link of that length
    leads to, so n sends take log2(n) steps instead of one after another."""
    keys = ["league_id", "time_fetched"]
    ensure_checkpoint_dir(links.sparkSession)
    links = links.checkpoint()
    reached = links.groupBy("league_id").agg(F.min("time_fetched").alias("time_fetched"))
    links = links.where("next IS NOT NULL")
    while not links.isEmpty():
        ahead = reached.join(links, keys).select("league_id", F.col("next").alias("time_fetched"))
        reached = reached.union(ahead).checkpoint()
        further = links.select("league_id", F.col("time_fetched").alias("next"), F.col("next").alias("further"))
        links = links.join(further, ["league_id", "next"]).select(*keys, F.col("further").alias("next")).checkpoint()
    return reached


def alert_replay(polls: DataFrame, min_pct: float = 30, days: int = 7) -> DataFrame:
    """Replay the alert rule over every poll of every league, the saved list carried from each
    send: the rows of all polls that send. The saved list after a send is that poll's list, so each
    poll's next send can be found on its own, and the chain of sends by following these links."""
    over = over_rows(polls.select(*POLL_COLUMNS).dropDuplicates(), min_pct).select(
        "league_id", "time_fetched", "row_pos", "name", "pct_rost")
    per_poll = over.groupBy("league_id", "time_fetched").agg(F.collect_set("name").alias("names")).where(F.size("names") > 0)
    return over.join(sending_polls(next_sends(per_poll, days)), ["league_id", "time_fetched"], "left_semi").select(
        "league_id", "time_fetched", "row_pos", "name", "pct_rost")


# Reference SQL (DuckDB) over views named after the tables; as_of is the latest stored poll
# time, as in the default of the runnable queries. NaN compares above every number in DuckDB
# as in Spark, so the threshold tests NaN explicitly.
_OVER = "pct_rost >= 30 AND NOT isnan(pct_rost)"
_POLLS_AS_OF = "(SELECT max(time_fetched) AS as_of FROM free_agent_polls)"

HIGHLY_ROSTERED_FREE_AGENTS_SQL = f"""
SELECT DISTINCT league_id, time_fetched, row_pos, name, pct_rost
FROM (SELECT DISTINCT * FROM free_agent_polls) WHERE {_OVER}
"""

FREE_AGENT_LATEST_POLL_SQL = f"""
WITH a AS {_POLLS_AS_OF},
p AS (SELECT DISTINCT f.* FROM free_agent_polls f, a WHERE f.time_fetched <= a.as_of),
m AS (SELECT league_id, max(time_fetched) AS t FROM p GROUP BY 1)
SELECT p.* FROM p JOIN m ON p.league_id = m.league_id AND p.time_fetched = m.t
"""

FREE_AGENTS_DUE_SQL = f"""
WITH a AS {_POLLS_AS_OF}, cur AS ({FREE_AGENT_LATEST_POLL_SQL}),
o AS (SELECT * FROM cur WHERE {_OVER} AND name IS NOT NULL),
s AS (SELECT league_id, name, max(time_fetched) AS last_sent FROM sent_lists
      WHERE name IS NOT NULL GROUP BY ALL)
SELECT o.league_id, o.row_pos, o.name, o.pct_rost, s.last_sent,
  CASE WHEN s.last_sent IS NULL THEN 'new'
       WHEN s.last_sent <= a.as_of - INTERVAL 7 DAY THEN 'due' ELSE 'cooling' END AS status
FROM o CROSS JOIN a LEFT JOIN s ON o.league_id = s.league_id AND o.name = s.name
"""

FREE_AGENT_ALERT_RUN_SQL = f"""
WITH a AS {_POLLS_AS_OF}, cur AS ({FREE_AGENT_LATEST_POLL_SQL}), d AS ({FREE_AGENTS_DUE_SQL}),
leagues AS (SELECT DISTINCT league_id FROM d WHERE status <> 'cooling')
SELECT c.league_id, c.row_pos, c.player, c.name, c.pct_rost, a.as_of AS time_fetched
FROM cur c, a WHERE {_OVER.replace('pct_rost', 'c.pct_rost')} AND c.name IS NOT NULL
  AND c.league_id IN (SELECT league_id FROM leagues)
"""

SENT_LIST_MERGE_SQL = f"""
WITH al AS ({FREE_AGENT_ALERT_RUN_SQL})
SELECT league_id, name, pct_rost, time_fetched FROM al
UNION ALL
SELECT league_id, name, pct_rost, time_fetched FROM sent_lists
WHERE league_id NOT IN (SELECT league_id FROM al)
"""

SHORT_NAME_COLLISIONS_SQL = r"""
WITH p AS (SELECT league_id, name, time_fetched,
             regexp_replace(player, '^\s+|\s+$', '', 'g') AS cell
           FROM free_agent_polls WHERE name IS NOT NULL AND player IS NOT NULL),
c AS (SELECT league_id, name, list(DISTINCT cell ORDER BY cell) AS players FROM p GROUP BY ALL
      HAVING count(DISTINCT cell) >= 2),
t AS (SELECT league_id, name, count(*) AS polls_together FROM (
        SELECT league_id, name, time_fetched FROM p GROUP BY ALL HAVING count(DISTINCT cell) >= 2)
      GROUP BY ALL)
SELECT c.league_id, c.name, c.players, coalesce(t.polls_together, 0) AS polls_together
FROM c LEFT JOIN t USING (league_id, name)
"""

_POLL_SEQUENCE = f"""
d AS (SELECT DISTINCT * FROM free_agent_polls),
polls AS (SELECT league_id, time_fetched,
            row_number() OVER (PARTITION BY league_id ORDER BY time_fetched) AS seq,
            lag(time_fetched) OVER (PARTITION BY league_id ORDER BY time_fetched) AS prev_t
          FROM (SELECT DISTINCT league_id, time_fetched FROM d)),
o AS (SELECT league_id, time_fetched, name, max(pct_rost) AS pct FROM d
      WHERE {_OVER} AND name IS NOT NULL GROUP BY ALL)
"""

FREE_AGENT_AVAILABILITY_SPELLS_SQL = f"""
WITH {_POLL_SEQUENCE},
s AS (SELECT o.*, p.seq - row_number() OVER (PARTITION BY o.league_id, o.name ORDER BY p.seq)
        AS island FROM o JOIN polls p USING (league_id, time_fetched))
SELECT league_id, name, min(time_fetched) AS start_time, max(time_fetched) AS end_time,
  count(*) AS polls, max(pct) AS max_pct
FROM s GROUP BY league_id, name, island
"""

FREE_AGENT_NEW_ARRIVALS_SQL = f"""
WITH {_POLL_SEQUENCE}
SELECT o.league_id, o.time_fetched, o.name, o.pct AS pct_rost, p.prev_t AS prev_time_fetched
FROM o JOIN polls p USING (league_id, time_fetched)
WHERE p.prev_t IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM o o2 WHERE o2.league_id = o.league_id AND o2.time_fetched = p.prev_t
    AND o2.name = o.name)
"""

CROSS_LEAGUE_AVAILABILITY_SQL = rf"""
SELECT CAST(time_fetched AS DATE) AS date, regexp_replace(player, '^\s+|\s+$', '', 'g') AS player,
  count(DISTINCT league_id) AS leagues, max(pct_rost) AS max_pct
FROM free_agent_polls WHERE player IS NOT NULL AND {_OVER} GROUP BY ALL
"""

# The replay as a recursive walk over each league's polls that have an over-threshold name:
# the state carried from poll to poll is the last send time and the names sent then.
FREE_AGENT_ALERT_REPLAY_SQL = f"""
WITH RECURSIVE
o AS (SELECT DISTINCT league_id, time_fetched, row_pos, name, pct_rost
      FROM (SELECT DISTINCT * FROM free_agent_polls) WHERE {_OVER} AND name IS NOT NULL),
p AS (SELECT league_id, time_fetched, list(DISTINCT name ORDER BY name) AS names,
        row_number() OVER (PARTITION BY league_id ORDER BY time_fetched) AS rn
      FROM o GROUP BY league_id, time_fetched),
walk AS (
  SELECT league_id, rn, time_fetched AS sent_at, names AS sent_names, TRUE AS sends
  FROM p WHERE rn = 1
  UNION ALL
  SELECT q.league_id, q.rn,
    CASE WHEN q.sends THEN q.time_fetched ELSE q.sent_at END,
    CASE WHEN q.sends THEN q.names ELSE q.sent_names END,
    q.sends
  FROM (SELECT p.league_id, p.rn, p.time_fetched, p.names, w.sent_at, w.sent_names,
          (w.sent_at <= p.time_fetched - INTERVAL 7 DAY
           OR NOT list_has_all(w.sent_names, p.names)) AS sends
        FROM walk w JOIN p ON p.league_id = w.league_id AND p.rn = w.rn + 1) q)
SELECT o.league_id, o.time_fetched, o.row_pos, o.name, o.pct_rost
FROM o JOIN p ON o.league_id = p.league_id AND o.time_fetched = p.time_fetched
JOIN walk w ON w.league_id = p.league_id AND w.rn = p.rn
WHERE w.sends
"""
