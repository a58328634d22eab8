"""Trend jobs with side effects: page ingest, history backfill, late-page repair, compaction
and the alert run. Each computes its result once, writes it, and returns what it wrote.

``pages`` → parse → keep changed snapshots → append to history is one job; history →
trending today → not yet alerted → outbox and ledger is the second (they share a run id).
"""

import datetime as dt
import time
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankpulse.functions.time import day_start, ts_literal

from rankpulse.operators.alerts import missed_alerts, trend_alerts, trend_outbox, velocity_today
from rankpulse.operators.names import changed_names, repaired_names
from rankpulse.operators.sequence import cluster_rows
from rankpulse.operators.snapshots import (
    advance_latest, compact_history, keep_changed_pages, latest_vectors, repair_selection,
)
from rankpulse.schemas import HISTORY_COLUMNS
from rankpulse.sources import html as H
from rankpulse.operators.velocity import (
    VELOCITY_SQL, advance_seeds, player_seeds, velocity, velocity_between, velocity_changes,
)
from rankpulse.sources.tables import latest_time
from rankpulse.sources.sinks import (
    PartitionedStore, list_children, mark, mark_processed, materialize, new_run_id, path_exists,
    unprocessed_pages, write_days, write_outbox, write_quarantine, written_at,
)


FILES_PER_DAY = 8  # when a job writes whole days of history


def trend_quarantine(parsed: DataFrame) -> DataFrame:
    """Board pages that yield no snapshot, with the first reason that applies."""
    reason = H.trend_quarantine_reason(parsed)
    return parsed.select(F.lit("buzz").alias("kind"), "page_id", F.col("board_id").alias("source_id"),
                         F.col("fetched_at").alias("time_fetched"), reason.alias("reason")
                         ).where(F.col("reason").isNotNull())


def changed_page_rows(parsed: DataFrame, latest: DataFrame | None) -> DataFrame:
    """Rows of the page snapshots to store, in history columns. Each page is parsed once:
    change detection runs on page-level rows that carry their parsed cells, and only kept
    pages are exploded."""
    kept = keep_changed_pages(H.with_adds_vector(parsed), latest)
    return H.trend_page_rows(kept.drop("adds_vector")).select(*HISTORY_COLUMNS)


def board_state(store: PartitionedStore, location: str) -> DataFrame:
    """Each board's latest stored snapshot, without scanning all of history.

    The newest saved state is brought up to date with the files of the store that were written
    since its run read the history, so a board that stopped long ago adds nothing to read, and a state
    saved before a crash or beside another run can only be behind, never wrong. With no saved
    state, the whole history is read once.
    """
    spark = store.spark
    versions = sorted(n for n in list_children(spark, location) if n.startswith("version=")
                      and path_exists(spark, f"{location}/{n}/_SUCCESS"))
    if not versions:
        return latest_vectors(store.read())
    newer = store.read(written_since=int(versions[-1].rsplit("-", 1)[1]))
    return advance_latest(spark.read.parquet(f"{location}/{versions[-1]}"), latest_vectors(newer))


def save_board_state(state: DataFrame, location: str, read_at: int) -> None:
    """Save a new version, named by write time first so the newest sorts last. read_at: a time of
    the file system's clock before the run read the history."""
    state.write.mode("errorifexists").parquet(f"{location}/version={time.time_ns():020d}-{read_at}")


def ingest_trend_pages(pages: DataFrame, store: PartitionedStore, workspace: str,
                       as_of: dt.datetime | None = None) -> DataFrame:
    """Parse fetched board pages (up to as_of), append changed snapshots to the history store
    and quarantine pages without a snapshot. Returns the appended rows.

    Each page is parsed once, by the first run that finds it. Should a run break off, the next one
    takes its pages again, and nothing is stored twice: a page no newer than its board's latest
    stored snapshot is never stored.
    """
    if as_of is not None:
        pages = pages.where(F.col("time_fetched") <= ts_literal(as_of))
    run, processed = new_run_id(as_of), f"{workspace}/processed/buzz"
    parsed = materialize(H.parse_trend_pages(unprocessed_pages(pages, processed)), f"{workspace}/runs/{run}/parsed")
    write_quarantine(trend_quarantine(parsed), f"{workspace}/quarantine", run)
    state_loc, read_at = f"{workspace}/board_state", written_at(pages.sparkSession, f"{workspace}/runs/{run}/parsed/_SUCCESS")
    latest = materialize(board_state(store, state_loc), f"{workspace}/runs/{run}/board_state_before")
    rows = materialize(changed_page_rows(parsed, latest), f"{workspace}/runs/{run}/ingested")
    store.append(rows)
    fold_into_seeds(rows, f"{workspace}/player_seeds")
    save_board_state(advance_latest(latest, latest_vectors(rows)), state_loc, read_at)
    mark_processed(parsed, processed, run)
    return rows


def backfill_history(pages: DataFrame, location: str) -> DataFrame:
    """Build a history table from scratch out of fetched pages: each board's first snapshot
    and every snapshot whose adds vector differs from the one before. Returns what it wrote."""
    write_days(changed_page_rows(H.parse_trend_pages(pages), None), location, FILES_PER_DAY)
    return pages.sparkSession.read.parquet(location).select(*HISTORY_COLUMNS)


def compact_history_table(history: DataFrame, location: str) -> DataFrame:
    """Write history without repeated rows and unchanged snapshots as a new table, partitioned
    by fetch date; the input is untouched. Returns what it wrote."""
    write_days(compact_history(history), location, FILES_PER_DAY)
    return history.sparkSession.read.parquet(location).select(*HISTORY_COLUMNS)


def repair_names(history: DataFrame, location: str) -> DataFrame:
    """Write history with repaired player names, repeated rows once, as a new table partitioned by
    fetch date; the input is untouched. Returns the rows that the repair changed."""
    write_days(repaired_names(history).select(*HISTORY_COLUMNS).dropDuplicates(), location, FILES_PER_DAY)
    return changed_names(history)


def repair_late_pages(pages: DataFrame, store: PartitionedStore, workspace: str) -> DataFrame:
    """Fold late page snapshots into the board-days they belong to: on every affected day, keep
    the stored and late snapshots that differ from their predecessor in the merged order. Only
    the days with late snapshots are rewritten, other boards' rows unchanged. Returns the rows of
    the affected board-days."""
    return _repair_days(pages, store, workspace)[0]


def _repair_days(pages: DataFrame, store: PartitionedStore, workspace: str) -> tuple[DataFrame, DataFrame]:
    """``repair_late_pages``, with the affected board-days (board_id and date) as well."""
    run = f"{workspace}/runs/{new_run_id()}"
    parsed = materialize(H.with_adds_vector(H.parse_trend_pages(pages)), f"{run}/parsed")
    affected, dropped_stored, kept_late = repair_selection(
        parsed.select("page_id", "board_id", "time_fetched", "adds_vector"), store.read())
    days = materialize(affected, f"{run}/affected_days")
    span = days.agg(F.min("date"), F.max("date")).first()
    if span[0] is None:
        return days.sparkSession.createDataFrame([], store.schema), days
    stored = store.read(dt.datetime.combine(span[0], dt.time()), dt.datetime.combine(span[1], dt.time.max))
    stored = stored.withColumn("date", F.to_date("time_fetched")).join(days.select("date").distinct(), "date", "left_semi")
    others = stored.join(days, ["board_id", "date"], "left_anti").select(*HISTORY_COLUMNS)
    # Few snapshots are dropped: once written, their size is known, and the history needs no shuffle to leave them out.
    dropped = materialize(dropped_stored, f"{run}/dropped_snapshots")
    kept = stored.join(days, ["board_id", "date"], "left_semi").join(dropped, ["board_id", "time_fetched"], "left_anti")
    kept = cluster_rows(kept, ["board_id", "date"], store.read().count()).dropDuplicates().select(*HISTORY_COLUMNS)
    late = H.trend_page_rows(parsed.join(kept_late, "page_id", "left_semi").drop("adds_vector")).select(*HISTORY_COLUMNS)
    out = materialize(kept.unionByName(late), f"{run}/repaired")
    store.replace_days(out.unionByName(materialize(others, f"{run}/other_boards")), days, FILES_PER_DAY)
    fold_into_seeds(out, f"{workspace}/player_seeds")
    return out, days


def late_repair_run(pages: DataFrame, history: PartitionedStore, rates: PartitionedStore, workspace: str) -> DataFrame:
    """The nightly repair: fold late pages into the history, then bring the stored velocity table up
    to date. A row that comes or goes changes itself and its successor, which may lie on any later day, so
    the affected boards are compared from the first repaired day on. Only days with a changed row are
    rewritten. Returns the changes; a second run finds none."""
    spark = history.spark
    if not path_exists(spark, rates.location):
        rates.append(velocity(history.read()), FILES_PER_DAY)
    _, days = _repair_days(pages, history, workspace)
    first = days.agg(F.min("date")).first()[0]
    if first is None:
        return spark.createDataFrame([], rates.schema).select(F.lit("").alias("change"), "*")
    boards, start = days.select("board_id").distinct(), dt.datetime.combine(first, dt.time())
    after = velocity_between(history.read().join(boards, "board_id", "left_semi"), start, dt.datetime(9999, 12, 31))
    before = rates.read(since=start).join(boards, "board_id", "left_semi")
    run = f"{workspace}/runs/{new_run_id()}"
    changes = materialize(velocity_changes(before, after, 2 * before.count()), f"{run}/velocity_changes")
    touched = changes.select(F.to_date("time_fetched").alias("date")).distinct()
    keys = ["board_id", "player", "time_fetched", "buzz_index"]
    kept = (rates.read(since=start).withColumn("date", F.to_date("time_fetched")).join(touched, "date", "left_semi")
            .join(changes.select(*keys), keys, "left_anti").select(*rates.schema.fieldNames()))
    rates.replace_days(materialize(kept.unionByName(changes.where("change != 'removed'").drop("change")), f"{run}/velocity_days"), touched, FILES_PER_DAY)
    return changes


def _seed_tables(spark, location: str) -> dict[str, str]:
    """The newest complete version of each day's seed table, by day."""
    out = {}
    for day in sorted(n for n in list_children(spark, location) if n.startswith("day=")):
        done = [v for v in sorted(list_children(spark, f"{location}/{day}"))
                if path_exists(spark, f"{location}/{day}/{v}/_SUCCESS")]
        if done:
            out[day[4:]] = f"{location}/{day}/{done[-1]}"
    return out


def _write_seeds(seeds: DataFrame, location: str, day: str) -> DataFrame:
    target = f"{location}/day={day}/version={time.time_ns():020d}"
    return materialize(seeds, target)


def day_seeds(history: DataFrame, location: str, day: dt.date) -> DataFrame:
    """Each player's last observation before ``day``, kept under ``location/day=...``.

    Written by the first run of a day and reused by the others. A later day starts from the
    newest earlier seed table and reads only the history rows in between, so the runs of a
    day never scan the whole history. Rows stored afterwards for earlier days are folded in by
    ``fold_into_seeds``.
    """
    spark, start = history.sparkSession, dt.datetime.combine(day, dt.time())
    tables = _seed_tables(spark, location)
    if day.isoformat() in tables:
        return spark.read.parquet(tables[day.isoformat()])
    earlier = [d for d in tables if d < day.isoformat()]
    if not earlier:
        return _write_seeds(player_seeds(history, start), location, day.isoformat())
    newer = player_seeds(history, start, since=dt.datetime.combine(dt.date.fromisoformat(earlier[-1]), dt.time()))
    return _write_seeds(advance_seeds(spark.read.parquet(tables[earlier[-1]]), newer), location, day.isoformat())


def fold_into_seeds(rows: DataFrame, location: str) -> None:
    """Bring the seed tables of later days up to date with newly stored rows, as new versions."""
    oldest = rows.agg(F.min("time_fetched")).first()[0]
    for day, table in _seed_tables(rows.sparkSession, location).items() if oldest else ():
        if day > oldest.date().isoformat():
            newer = player_seeds(rows, dt.datetime.combine(dt.date.fromisoformat(day), dt.time()))
            _write_seeds(advance_seeds(rows.sparkSession.read.parquet(table), newer), location, day)


def save_decision(alerts: DataFrame, workspace: str, run: str) -> str:
    """Keep a run's alerts before anything is sent, so that they can be finished whatever happens.
    Returns the run's name; names sort by time."""
    name = f"{time.time_ns():020d}-{run}"
    materialize(alerts, f"{workspace}/decided/trend/{name}")
    return name


def trend_outbox_location(workspace: str, name: str) -> str:
    return f"{workspace}/outbox/trend/run={name}"


def deliver_trend_alerts(ledger: PartitionedStore, workspace: str, name: str) -> DataFrame:
    """Send and record the alerts that a run decided on, except for what is sent or recorded already:
    one message per board, then the ledger rows, then a mark that the run is finished. Returns
    its alerts; ``resumed`` tells whether this call sent the message."""
    spark, outbox = ledger.spark, trend_outbox_location(workspace, name)
    alerts = spark.read.parquet(f"{workspace}/decided/trend/{name}")
    told = spark.createDataFrame([], "board_id long, resumed boolean")
    if path_exists(spark, outbox):
        told = spark.read.schema("board_id long").json(outbox).distinct().withColumn("resumed", F.lit(False))
    alerts = materialize(alerts.join(told, "board_id", "left").select(*alerts.columns, F.coalesce("resumed", F.lit(True)).alias("resumed")),
                         f"{workspace}/runs/{new_run_id()}/alerts")
    if not alerts.isEmpty():
        unsent = alerts.where("resumed")
        if not unsent.isEmpty():
            write_outbox(trend_outbox(unsent), outbox)
        at = alerts.agg(F.min("time_fetched")).first()[0]
        keys = ["board_id", "player", "time_fetched"]
        missing = alerts.drop("resumed").join(ledger.read_managed(at).select(*keys), keys, "left_anti")
        missing = materialize(missing, f"{workspace}/runs/{new_run_id()}/unrecorded")
        if not missing.isEmpty():
            ledger.append(missing)
    mark(spark, f"{workspace}/finished/trend/{name}")
    return alerts


def resume_trend_alerts(ledger: PartitionedStore, workspace: str) -> DataFrame:
    """Finish every alert run that was stopped after it had decided: each message still goes out
    exactly once. Rows that arrived since change nothing. Returns the alerts of these runs."""
    spark = ledger.spark
    finished = set(list_children(spark, f"{workspace}/finished/trend"))
    stopped = [n for n in sorted(list_children(spark, f"{workspace}/decided/trend"))
               if n not in finished and path_exists(spark, f"{workspace}/decided/trend/{n}/_SUCCESS")]
    none = spark.createDataFrame([], ledger.schema).withColumn("resumed", F.lit(True))
    return reduce(DataFrame.unionByName, [deliver_trend_alerts(ledger, workspace, n) for n in stopped], none)


def run_trend_alerts(history: DataFrame, ledger: PartitionedStore, workspace: str,
                     as_of: dt.datetime, max_rank: int = 10, min_rate: float = 10) -> DataFrame:
    """Alert trending players not yet alerted today: finish stopped runs, decide once, send one
    message per board, then append to the ledger. A second run at the same as_of finds every alert
    in the ledger and sends nothing. Players' last observations before today come from the
    day's seed table, so a run sorts only today's rows."""
    resume_trend_alerts(ledger, workspace)
    seeds = day_seeds(history, f"{workspace}/player_seeds", as_of.date())
    vel = velocity_today(history, as_of, seeds)
    sent = ledger.read(since=day_start(as_of), until=as_of)
    name = save_decision(trend_alerts(vel, sent, as_of, max_rank, min_rate), workspace, new_run_id(as_of))
    return deliver_trend_alerts(ledger, workspace, name).drop("resumed")


def catch_up_trend_alerts(history: DataFrame, ledger: PartitionedStore, workspace: str, as_of: dt.datetime,
                          max_rank: int = 10, min_rate: float = 10) -> DataFrame:
    """After an outage: the alerts of every scheduled run between the ledger's latest send and
    as_of, written as those runs would have written them. A second catch-up finds them in the
    ledger and sends nothing."""
    resume_trend_alerts(ledger, workspace)
    last = latest_time(ledger.read())
    vel = (velocity(history.where(F.col("time_fetched") <= ts_literal(as_of))) if last is None
           else velocity_between(history, day_start(last), as_of))
    sent = ledger.read(since=day_start(last) if last else None)
    name = save_decision(missed_alerts(vel, sent, as_of, last, max_rank, min_rate), workspace, new_run_id(as_of))
    return deliver_trend_alerts(ledger, workspace, name).drop("resumed")


def trend_run(pages: DataFrame, store: PartitionedStore, ledger: PartitionedStore, workspace: str,
              as_of: dt.datetime, max_rank: int = 10, min_rate: float = 10) -> DataFrame:
    """The scheduled run: ingest pages fetched up to as_of, then alert on the updated history."""
    ingest_trend_pages(pages, store, workspace, as_of)
    return run_trend_alerts(store.read(), ledger, workspace, as_of, max_rank, min_rate)


# Reference SQL (DuckDB) over views named buzz_pages and buzz_history. NULL adds are mapped to
# a value no counter takes so that list comparison treats NULL as equal to NULL.
TREND_HISTORY_BACKFILL_SQL = f"""WITH s AS ({H.TREND_SNAPSHOTS_SQL}),
v AS (SELECT page_id, board_id, time_fetched, list(coalesce(adds, -4611686018427387904) ORDER BY buzz_index) AS vec
      FROM s GROUP BY ALL),
l AS (SELECT *, lag(vec) OVER (PARTITION BY board_id ORDER BY time_fetched, page_id) AS prev FROM v)
SELECT s.board_id, s.buzz_index, s.player, s.team_position, s.drops, s.adds, s.pct_of_total_adds, s.total, s.time_fetched FROM s JOIN l USING (page_id) WHERE l.prev IS NULL OR l.vec <> l.prev
"""

TREND_PAGE_INGEST_SQL = f"""WITH s AS ({H.TREND_SNAPSHOTS_SQL}),
v AS (SELECT page_id, board_id, time_fetched, list(coalesce(adds, -4611686018427387904) ORDER BY buzz_index) AS vec
      FROM s GROUP BY ALL),
h AS (SELECT DISTINCT * FROM buzz_history),
lt AS (SELECT board_id, max(time_fetched) AS t FROM h GROUP BY 1),
hv AS (SELECT h.board_id, h.time_fetched, list(coalesce(h.adds, -4611686018427387904) ORDER BY h.buzz_index) AS vec
       FROM h JOIN lt ON h.board_id = lt.board_id AND h.time_fetched = lt.t GROUP BY ALL),
cand AS (SELECT v.* FROM v LEFT JOIN lt USING (board_id) WHERE lt.t IS NULL OR v.time_fetched > lt.t),
q AS (SELECT page_id, board_id, time_fetched, vec, FALSE AS seed FROM cand
      UNION ALL SELECT -1, board_id, time_fetched, vec, TRUE FROM hv),
l AS (SELECT *, lag(vec) OVER (PARTITION BY board_id ORDER BY time_fetched, page_id) AS prev FROM q)
SELECT s.board_id, s.buzz_index, s.player, s.team_position, s.drops, s.adds, s.pct_of_total_adds, s.total, s.time_fetched FROM s JOIN l USING (page_id) WHERE NOT l.seed AND (l.prev IS NULL OR l.vec <> l.prev)
"""

# The scheduled run: ingest every page up to as_of (the latest fetch), then the alert rule on
# the extended history.
TREND_RUN_SQL = f"""
WITH a AS (SELECT max(time_fetched) AS as_of FROM buzz_pages),
ing AS ({TREND_PAGE_INGEST_SQL}),
hist_all AS (SELECT * FROM buzz_history UNION ALL SELECT * FROM ing),
velocity AS ({VELOCITY_SQL.replace("FROM buzz_history", "FROM hist_all")}),
t AS (SELECT board_id, player, max(buzz_index) AS max_buzz_index, max(adds) AS max_daily_adds,
        max(adds_per_minute) AS max_daily_apm
      FROM velocity, a
      WHERE CAST(time_fetched AS DATE) = CAST(as_of AS DATE) AND time_fetched <= as_of
        AND buzz_index <= 10 AND adds_per_minute >= 10
      GROUP BY board_id, player),
s AS (SELECT board_id, player FROM buzz_alerts_sent, a WHERE player IS NOT NULL
        AND CAST(time_fetched AS DATE) = CAST(as_of AS DATE) AND time_fetched <= as_of)
SELECT t.*, a.as_of AS time_fetched FROM t, a
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.board_id = t.board_id AND s.player = t.player)
"""

# Late-page repair: late snapshots merged with stored ones, kept when changed, on the affected
# board-days only.
HISTORY_LATE_REPAIR_SQL = f"""WITH s AS ({H.TREND_SNAPSHOTS_SQL}),
pv AS (SELECT page_id, board_id, time_fetched, list(coalesce(adds, -4611686018427387904) ORDER BY buzz_index) AS vec
       FROM s GROUP BY ALL),
h AS (SELECT DISTINCT * FROM buzz_history),
st AS (SELECT DISTINCT board_id, time_fetched FROM h),
lt AS (SELECT board_id, max(time_fetched) AS t FROM st GROUP BY 1),
late AS (SELECT pv.* FROM pv JOIN lt USING (board_id)
         WHERE pv.time_fetched <= lt.t AND NOT EXISTS (
           SELECT 1 FROM st WHERE st.board_id = pv.board_id AND st.time_fetched = pv.time_fetched)
         QUALIFY row_number() OVER (PARTITION BY pv.board_id, pv.time_fetched ORDER BY pv.page_id) = 1),
aff AS (SELECT DISTINCT board_id, CAST(time_fetched AS DATE) AS d FROM late),
hv AS (SELECT board_id, time_fetched, list(coalesce(adds, -4611686018427387904) ORDER BY buzz_index) AS vec FROM h GROUP BY ALL),
m AS (SELECT -1 AS page_id, board_id, time_fetched, vec FROM hv
      UNION ALL SELECT page_id, board_id, time_fetched, vec FROM late),
l AS (SELECT *, lag(vec) OVER (PARTITION BY board_id ORDER BY time_fetched, page_id) AS prev FROM m),
k AS (SELECT l.* FROM l JOIN aff ON l.board_id = aff.board_id AND CAST(l.time_fetched AS DATE) = aff.d
      WHERE l.prev IS NULL OR l.vec <> l.prev)
SELECT h.* FROM h JOIN k ON h.board_id = k.board_id AND h.time_fetched = k.time_fetched AND k.page_id = -1
UNION ALL
SELECT s.board_id, s.buzz_index, s.player, s.team_position, s.drops, s.adds, s.pct_of_total_adds, s.total,
  s.time_fetched
FROM s JOIN k ON s.page_id = k.page_id AND k.page_id <> -1
"""
