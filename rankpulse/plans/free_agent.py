"""Free-agent jobs with side effects: page ingest and the alert run (outbox, next sent list)."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankpulse.functions.time import ts_literal

from rankpulse.operators.free_agents import free_agent_alerts, free_agent_outbox, merge_sent_lists
from rankpulse.schemas import POLL_COLUMNS
from rankpulse.sources import html as H
from rankpulse.sources.sinks import (
    PartitionedStore, VersionedTable, mark_processed, materialize, new_run_id, read_sent_lists, unprocessed_pages,
    write_outbox, write_quarantine,
)

PAGE_ROW_COLUMNS = ["page_id", *POLL_COLUMNS]


def agent_quarantine(parsed: DataFrame) -> DataFrame:
    """Free-agent pages that yield no rows, with the first reason that applies."""
    reason = H.agent_quarantine_reason(parsed)
    return parsed.select(F.lit("agent").alias("kind"), "page_id", F.col("league_id").alias("source_id"),
                         "time_fetched", reason.alias("reason")).where(F.col("reason").isNotNull())


def page_rows(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    parsed = H.parse_agent_pages(pages)
    return parsed, H.agent_page_rows(parsed).select(*PAGE_ROW_COLUMNS)


def ingest_agent_pages(pages: DataFrame, polls: PartitionedStore, workspace: str, one_per_time: bool = False) -> DataFrame:
    """Parse free-agent pages, skip pages whose league and fetch time are already stored,
    append the rest (without page_id) to the poll table and quarantine pages without rows.
    Of several new pages of one league and time, ``one_per_time`` takes only the first by page_id.
    Returns the new rows with their page_id."""
    run, processed = new_run_id(), f"{workspace}/processed/agent"
    parsed = materialize(H.parse_agent_pages(unprocessed_pages(pages, processed)), f"{workspace}/runs/{run}/parsed")
    rows = H.agent_page_rows(parsed).select(*PAGE_ROW_COLUMNS)
    write_quarantine(agent_quarantine(parsed), f"{workspace}/quarantine", run)
    stored = polls.read().select("league_id", "time_fetched").distinct()
    new = rows.join(stored, ["league_id", "time_fetched"], "left_anti").select(*PAGE_ROW_COLUMNS)
    if one_per_time:
        first = new.groupBy("league_id", "time_fetched").agg(F.min("page_id").alias("page_id")).select("page_id")
        new = new.join(first, "page_id", "left_semi")
    out = materialize(new, f"{workspace}/runs/{run}/ingested")
    polls.append(out)
    mark_processed(parsed, processed, run)
    return out


def import_sent_lists(location: str, sent: VersionedTable) -> DataFrame:
    """Take over CSV lists of sent free agents as the first version of the sent list, so that the
    next alert run repeats no recent alert. A league without a list counts as never sent."""
    if sent.versions():
        raise ValueError(f"a sent list is already saved under {sent.location}")
    return sent.read(sent.write_new_version(read_sent_lists(sent.spark, location)))


def run_free_agent_alerts(current: DataFrame, sent: VersionedTable, workspace: str,
                          as_of: dt.datetime, min_pct: float = 30, days: int = 7) -> DataFrame:
    """Alert each league's full over-threshold list when someone is due; write one outbox
    message per league and save the next sent list as a new version (only when something was
    sent). A second run at the same as_of returns nothing."""
    run = new_run_id(as_of)
    saved = sent.read()
    alerts = materialize(free_agent_alerts(current, saved, as_of, min_pct, days),
                         f"{workspace}/runs/{run}/alerts")
    if alerts.limit(1).count() > 0:
        write_outbox(free_agent_outbox(alerts), f"{workspace}/outbox/free_agent/run={run}")
        sent.write_new_version(merge_sent_lists(alerts, saved))
    return alerts


def current_lists_from_pages(rows: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per league, the rows of its latest page with rows fetched up to as_of (equal times:
    the smallest page_id)."""
    r = rows.where(F.col("time_fetched") <= ts_literal(as_of))
    best = r.groupBy("league_id").agg(F.max(F.struct(
        F.col("time_fetched"), (-F.col("page_id")).alias("neg_page"))).alias("b")).select(
        "league_id", (-F.col("b.neg_page")).alias("page_id"))
    return r.join(best, ["league_id", "page_id"], "left_semi")


def free_agent_run(pages: DataFrame, sent: VersionedTable, workspace: str, as_of: dt.datetime,
                   min_pct: float = 30, days: int = 7) -> DataFrame:
    """The scheduled run: parse fetched pages, take each league's latest list up to as_of and
    alert it when anyone is due."""
    parsed, rows = page_rows(pages)
    run = new_run_id(as_of)
    write_quarantine(agent_quarantine(parsed), f"{workspace}/quarantine", run)
    current = current_lists_from_pages(rows, as_of)
    return run_free_agent_alerts(current.select(*POLL_COLUMNS), sent, workspace, as_of, min_pct, days)


# Reference SQL (DuckDB) over views named agent_pages, free_agent_polls and sent_lists; the
# scheduled run's as_of is the latest page fetch time, as in the runnable query.
FREE_AGENT_PAGE_INGEST_SQL = f"""WITH r AS ({H.AGENT_PAGE_ROWS_SQL})
SELECT r.* FROM r WHERE NOT EXISTS (
  SELECT 1 FROM free_agent_polls f WHERE f.league_id = r.league_id AND f.time_fetched = r.time_fetched)
"""

FREE_AGENT_RUN_SQL = f"""WITH r AS ({H.AGENT_PAGE_ROWS_SQL}), a AS (SELECT max(time_fetched) AS as_of FROM agent_pages),
best AS (SELECT league_id, arg_max(page_id, (time_fetched, -page_id)) AS page_id
         FROM r, a WHERE r.time_fetched <= a.as_of GROUP BY league_id),
cur AS (SELECT r.* FROM r JOIN best USING (league_id, page_id)),
o AS (SELECT * FROM cur WHERE pct_rost >= 30 AND NOT isnan(pct_rost) AND name IS NOT NULL),
s AS (SELECT league_id, name, max(time_fetched) AS last_sent FROM sent_lists WHERE name IS NOT NULL GROUP BY ALL),
due AS (SELECT DISTINCT o.league_id FROM o CROSS JOIN a LEFT JOIN s ON o.league_id = s.league_id AND o.name = s.name
        WHERE s.last_sent IS NULL OR s.last_sent <= a.as_of - INTERVAL 7 DAY)
SELECT o.league_id, o.row_pos, o.player, o.name, o.pct_rost, a.as_of AS time_fetched
FROM o CROSS JOIN a WHERE o.league_id IN (SELECT league_id FROM due)
"""
