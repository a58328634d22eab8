"""The pickup job: new pages in, and to each league the trending players who are free agents there."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankpulse.functions.time import day_start, ts_literal
from rankpulse.operators.alerts import velocity_today
from rankpulse.operators.free_agents import latest_poll
from rankpulse.operators.pickups import current_pickups, pickup_outbox, trending_cells
from rankpulse.operators.reports import trend_backtest
from rankpulse.plans.free_agent import ingest_agent_pages
from rankpulse.plans.trend import day_seeds, ingest_trend_pages
from rankpulse.sources.sinks import PartitionedStore, materialize, new_run_id, pickups_sent_store, write_outbox


def pickup_run(board_pages: DataFrame, agent_pages: DataFrame, history: PartitionedStore, polls: PartitionedStore,
               workspace: str, as_of: dt.datetime, max_rank: int = 10, min_rate: float = 10) -> DataFrame:
    """Ingest both kinds of pages fetched up to as_of, then match today's trending players with
    each league's current list. Each league gets one message with the pickups not yet sent to it
    today. Returns all current pickups; a second run at the same as_of sends nothing."""
    ingest_trend_pages(board_pages, history, workspace, as_of)
    ingest_agent_pages(agent_pages.where(F.col("time_fetched") <= ts_literal(as_of)), polls, workspace, one_per_time=True)
    stored, run = history.read(), new_run_id(as_of)
    seeds = day_seeds(stored, f"{workspace}/player_seeds", as_of.date())
    trending = trend_backtest(velocity_today(stored, as_of, seeds), max_rank, min_rate)
    cells = materialize(trending_cells(trending, history.read(day_start(as_of), as_of)), f"{workspace}/runs/{run}/trending")
    found = materialize(current_pickups(cells, latest_poll(polls.read(), as_of)), f"{workspace}/runs/{run}/pickups")
    ledger = pickups_sent_store(history.spark, f"{workspace}/pickups_sent")
    sent = ledger.read(day_start(as_of), as_of)
    new = materialize(found.join(sent, ["league_id", "board_id", "player"], "left_anti"), f"{workspace}/runs/{run}/new_pickups")
    if not new.isEmpty():
        write_outbox(pickup_outbox(new), f"{workspace}/outbox/pickups/run={run}")
        ledger.append(new.withColumn("time_fetched", ts_literal(as_of)))
    return found
