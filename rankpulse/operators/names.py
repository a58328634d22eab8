"""Repair of player names that were stored uncleaned or with damaged spaces."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankpulse.functions.text import trim_ws

# A team code of two to four letters and positions, such as " ABCD - PG,SG". Page cleaning knows
# two and three letters only, so names with longer codes were stored with all that follows them.
TEAM_AFTER_NAME_PATTERN = r"(?U) \w{2,4} - [A-Z,]+"


def repaired_names(history: DataFrame) -> DataFrame:
    """Every row with its player and team repaired, and what was stored as old_player and
    old_team_position: white-space runs are one space, outer white space goes, and a name ends
    before its team code, which becomes the team. An empty name is NULL. A repaired row stays as it is."""
    stored = history.withColumnsRenamed({"player": "old_player", "team_position": "old_team_position"})
    rows = stored.withColumn("_name", trim_ws(F.regexp_replace("old_player", r"(?U)\s+", " ")))
    rows = rows.withColumn("_team", F.regexp_substr("_name", F.lit(TEAM_AFTER_NAME_PATTERN)))
    name = F.regexp_replace("_name", "(?s)" + TEAM_AFTER_NAME_PATTERN + ".*", "")
    return rows.select(*stored.columns, F.nullif(name, F.lit("")).alias("player"),
                       F.coalesce(F.substring("_team", 2, 1 << 30), "old_team_position").alias("team_position"))


def changed_names(history: DataFrame) -> DataFrame:
    """The rows whose player or team the repair changes, repeated rows once."""
    rows = repaired_names(history)
    same = F.col("player").eqNullSafe(F.col("old_player")) & F.col("team_position").eqNullSafe(F.col("old_team_position"))
    return rows.where(~same).dropDuplicates().select(
        "board_id", "time_fetched", "buzz_index", "old_player", "old_team_position", "player", "team_position")


HISTORY_NAME_REPAIR_SQL = r"""
WITH n AS (SELECT DISTINCT * FROM buzz_history),
s AS (SELECT *, trim(regexp_replace(player, '[\s\v\x{85}\p{Z}]+', ' ', 'g')) AS name FROM n),
t AS (SELECT *, nullif(regexp_extract(name, ' [\p{L}\p{M}\p{N}\p{Pc}]{2,4} - [A-Z,]+'), '') AS team FROM s),
r AS (SELECT board_id, time_fetched, buzz_index, player AS old_player, team_position AS old_team_position,
        nullif(CASE WHEN team IS NULL THEN name ELSE name[:strpos(name, team) - 1] END, '') AS player,
        coalesce(team[2:], team_position) AS team_position FROM t)
SELECT * FROM r WHERE player IS DISTINCT FROM old_player OR team_position IS DISTINCT FROM old_team_position
"""
