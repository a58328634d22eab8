"""Runnable queries over a folder of tables (``<folder>/<table>.parquet``).

Each function takes a SparkSession and the folder, reads the tables it needs with their
declared schemas and returns the query's DataFrame. Jobs that write (ingest, alert runs,
compaction, repair) write under a fresh folder below ``spark.checkpoint.dir`` and return what
they wrote. Where a query depends on "now", ``as_of`` defaults to the latest time in its input
table, so replaying a folder is deterministic.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankpulse.operators import alerts as AL
from rankpulse.operators import forecast as FC
from rankpulse.operators import free_agents as FA
from rankpulse.operators import leaderboards as LB
from rankpulse.operators import pace as PC
from rankpulse.operators import pickups as PU
from rankpulse.operators import reports as RP
from rankpulse.operators.periods import period_activity
from rankpulse.operators.velocity import qualifying
from rankpulse.operators.velocity import rank_movers as _rank_movers
from rankpulse.operators.velocity import velocity as _velocity
from rankpulse.plans import catalog as CAT
from rankpulse.plans import free_agent as FAJ
from rankpulse.plans import imports as IM
from rankpulse.plans import periods as PD
from rankpulse.plans import pickups as PJ
from rankpulse.plans import trend as TJ
from rankpulse.session import new_workspace
from rankpulse.sources import html as H
from rankpulse.sources import sinks
from rankpulse.sources.tables import latest_time, read_named, table_location


def _t(spark, d, name) -> DataFrame:
    return read_named(spark, d, name)


def trend_as_of(spark: SparkSession, tables_dir: str) -> dt.datetime:
    """Default as_of for trend queries: the latest stored snapshot time."""
    return latest_time(_t(spark, tables_dir, "buzz_history"))


def polls_as_of(spark: SparkSession, tables_dir: str) -> dt.datetime:
    """Default as_of for free-agent queries: the latest stored poll time."""
    return latest_time(_t(spark, tables_dir, "free_agent_polls"))


def pages_as_of(spark: SparkSession, tables_dir: str, table: str) -> dt.datetime:
    """Default as_of for scheduled runs: the latest fetch time among the pages."""
    return latest_time(_t(spark, tables_dir, table))


# ------------------------------------------------------------------ velocity and reports

def velocity(spark, tables_dir):
    """Every stored row with the change in adds since the player's previous observation on
    the board, elapsed seconds and minutes, and adds per minute."""
    return _velocity(_t(spark, tables_dir, "buzz_history"))


def rank_movers(spark, tables_dir):
    """Every stored row with the player's previous position on the board and how far they
    climbed (positive) or fell."""
    return _rank_movers(_t(spark, tables_dir, "buzz_history"))


def velocity_today(spark, tables_dir, as_of=None):
    """Velocity rows of as_of's date up to as_of, sorting only that day's rows."""
    as_of = as_of or trend_as_of(spark, tables_dir)
    return AL.velocity_today(_t(spark, tables_dir, "buzz_history"), as_of)


def trending_today(spark, tables_dir, as_of=None, max_rank=10, min_rate=10):
    """Players near the top of a board who reached a high adds-per-minute rate on the as_of
    day, with their maxima."""
    as_of = as_of or trend_as_of(spark, tables_dir)
    today = AL.velocity_today(_t(spark, tables_dir, "buzz_history"), as_of)
    return AL.trending_today(today, as_of, max_rank, min_rate)


def daily_top_adds(spark, tables_dir, k=10):
    """Daily leaderboard per board by each player's highest adds, ranks up to k (ties share
    a rank)."""
    return LB.daily_top_adds(_t(spark, tables_dir, "buzz_history"), k)


def daily_adds_standings(spark, tables_dir):
    """Full daily standings per board: every listed player ranked by highest adds."""
    return LB.daily_adds_standings(_t(spark, tables_dir, "buzz_history"))


def _saved_rates(spark, tables_dir, workspace, *more: str) -> DataFrame:
    """The rates that leaderboards need (and more columns), computed once and written, since they are
    read twice."""
    rates = velocity(spark, tables_dir).select("board_id", "player", "adds_per_minute", "time_fetched", *more)
    return sinks.materialize(rates, f"{workspace or new_workspace(spark, 'rates')}/rates")


def daily_peak_rate(spark, tables_dir, k=10, workspace=None):
    """Daily leaderboard per board by peak adds per minute, with every time that peak value
    was seen (on any day)."""
    rates = _saved_rates(spark, tables_dir, workspace)
    return LB.daily_peak_rate(rates, k, rates.count())


def daily_peak_rate_same_day(spark, tables_dir, k=10):
    """The daily peak-rate leaderboard with peak times matched only on the same day."""
    return LB.daily_peak_rate_same_day(velocity(spark, tables_dir), k, _t(spark, tables_dir, "buzz_history").count())


def trend_report(spark, tables_dir, as_of=None, k=10, workspace=None):
    """The printable report of every board: players trending today and both daily leaderboards, as
    numbered lines. They are also written as text, one file per board and report."""
    as_of = as_of or trend_as_of(spark, tables_dir)
    ws = workspace or new_workspace(spark, "trend-report")
    today = trending_today(spark, tables_dir, as_of) if as_of else AL.trending_today(velocity(spark, tables_dir), dt.datetime.min)
    lines = LB.report_lines(today, daily_top_adds(spark, tables_dir, k), daily_peak_rate(spark, tables_dir, k, ws), as_of)
    lines = sinks.materialize(lines, f"{ws}/lines")
    sinks.write_report(lines, f"{ws}/report")
    return lines


def report_sql(spark, tables_dir, statement=CAT.BOTH_LEADERBOARDS_SQL, as_of=None):
    """A user's own SQL over the stored tables and the views velocity, trending_today,
    daily_top_adds and daily_peak_rate. By default: who is on both daily leaderboards."""
    CAT.register_tables(spark, tables_dir)
    history = spark.table("buzz_history")
    CAT.register_views(history, as_of or latest_time(history))
    return spark.sql(statement)


def end_of_day_forecast(spark, tables_dir):
    """At noon of each day, how many adds each listed player will have by its end."""
    return FC.end_of_day_forecast(_t(spark, tables_dir, "buzz_history"))


def forecast_accuracy(spark, tables_dir):
    """Per board and date, how far the noon forecasts were off."""
    return FC.forecast_accuracy(end_of_day_forecast(spark, tables_dir))


def pace_changes(spark, tables_dir, limit=10, workspace=None):
    """Players whose adds run ahead of their board's usual pace for the hour."""
    return PC.pace_changes(_saved_rates(spark, tables_dir, workspace, "buzz_index"), limit)


def pickup_outcomes(spark, tables_dir):
    """For each pickup sent, whether the player was still a free agent at the league's next poll."""
    return PU.pickup_outcomes(_t(spark, tables_dir, "pickups_sent"), _t(spark, tables_dir, "free_agent_polls"))


def global_daily_peak_rate(spark, tables_dir, k=10):
    """Cross-board daily leaderboard by each player's highest rate on any board, with the
    number of boards."""
    return LB.global_daily_peak_rate(velocity(spark, tables_dir), k)


def player_daily_adds(spark, tables_dir):
    """Per board, player and day: observations, first and last time, best position, highest
    and last adds."""
    return RP.player_daily_adds(_t(spark, tables_dir, "buzz_history"))


def board_daily_summary(spark, tables_dir):
    """Per board and day: snapshots, distinct rows and players, highest adds, first and last
    fetch."""
    return RP.board_daily_summary(_t(spark, tables_dir, "buzz_history"))


def history_quality_report(spark, tables_dir):
    """Per board and day: repeated rows, missing adds and players, and namesake rows in
    stored history."""
    return RP.history_quality_report(_t(spark, tables_dir, "buzz_history"))


def counter_resets(spark, tables_dir):
    """Board-days on which add counters went backwards (the daily reset), with how far."""
    return RP.counter_resets(velocity(spark, tables_dir))


def polling_gaps(spark, tables_dir, min_gap_seconds=600):
    """Stretches longer than min_gap_seconds without a stored snapshot: nights and outages."""
    return RP.polling_gaps(_t(spark, tables_dir, "buzz_history"), min_gap_seconds)


def hourly_rate_profile(spark, tables_dir):
    """Per board and hour of day: how many rates were observed, their mean and maximum."""
    return RP.hourly_rate_profile(velocity(spark, tables_dir))


def daily_rate_quantiles_approx(spark, tables_dir):
    """Per board and day: approximate median, 90th and 99th percentile rate, to tune alert
    thresholds."""
    return RP.daily_rate_quantiles_approx(velocity(spark, tables_dir))


def daily_distinct_players_approx(spark, tables_dir):
    """Per day: rows and the approximate number of distinct players over all boards."""
    return RP.daily_distinct_players_approx(_t(spark, tables_dir, "buzz_history"))


def period_activity_approx(spark, tables_dir, boards=None, days=7, workspace=None):
    """For each date, rows, approximate distinct players and rate quantiles of the ``days`` dates up to
    it, on any choice of boards. Answered from stored daily summaries, which are brought up to date first."""
    summaries = f"{workspace or new_workspace(spark, 'periods')}/daily_summaries"
    PD.update_summaries(_t(spark, tables_dir, "buzz_history"), summaries)
    return period_activity(PD.stored_summaries(spark, summaries), boards, days)


def frequent_top_ten_players(spark, tables_dir, k=20):
    """The k players most often listed in the top ten positions over all boards and history."""
    return RP.frequent_top_ten_players(_t(spark, tables_dir, "buzz_history"), k)


def trend_alert_backtest(spark, tables_dir):
    """The alert rule replayed over all history: each board, player and day's first
    qualifying row."""
    return RP.trend_backtest(velocity(spark, tables_dir))


def trend_threshold_sweep(spark, tables_dir, workspace=None):
    """How many trend alerts each choice of limits would have sent, and how many adds the alerted
    players gained in the six hours after."""
    loosest = qualifying(velocity(spark, tables_dir), max(AL.SWEEP_RANKS), min(AL.SWEEP_RATES))
    rates = sinks.materialize(loosest, f"{workspace or new_workspace(spark, 'threshold-sweep')}/rates")
    return AL.threshold_sweep(AL.threshold_alerts(rates), _t(spark, tables_dir, "buzz_history"))


def trending_pickups(spark, tables_dir):
    """For every player who started trending, the leagues in which they were a free agent then."""
    history = _t(spark, tables_dir, "buzz_history")
    cells = PU.trending_cells(trend_alert_backtest(spark, tables_dir), history)
    return PU.trending_pickups(cells, _t(spark, tables_dir, "free_agent_polls"), latest_time(history))


def cross_board_trending(spark, tables_dir):
    """Players trending on several boards the same day: boards, peak rate, first time."""
    return RP.cross_board_trending(velocity(spark, tables_dir))


def player_trend_days(spark, tables_dir):
    """Per player: on how many days and boards they trended, first and last date."""
    return RP.player_trend_days(velocity(spark, tables_dir))


def ledger_audit(spark, tables_dir):
    """Sent alerts that no qualifying observation of the same day (at or before the send)
    supports."""
    return AL.ledger_audit(velocity(spark, tables_dir), _t(spark, tables_dir, "buzz_alerts_sent"))


def alert_latency(spark, tables_dir):
    """For each sent alert, when the player first qualified that day and the delay until the
    send."""
    return AL.alert_latency(velocity(spark, tables_dir), _t(spark, tables_dir, "buzz_alerts_sent"))


def repeat_alerts(spark, tables_dir):
    """Players alerted more than once for the same board and day."""
    return AL.repeat_alerts(_t(spark, tables_dir, "buzz_alerts_sent"))


# ------------------------------------------------------------------ pages

def trend_snapshots(spark, tables_dir):
    """Fetched board pages as cleaned, ranked, time-stamped snapshot rows."""
    return H.trend_page_rows(H.parse_trend_pages(_t(spark, tables_dir, "buzz_pages")))


def page_table_inventory(spark, tables_dir):
    """Every table of every fetched page with its class and row count, to locate boards and
    spot layout changes."""
    return H.table_inventory(_t(spark, tables_dir, "buzz_pages"), "buzz", "board_id").unionByName(
        H.table_inventory(_t(spark, tables_dir, "agent_pages"), "agent", "league_id"))


def page_table_cells(spark, tables_dir):
    """Every table of every fetched page as a grid of cells, to read tables of any layout."""
    return H.table_cells(_t(spark, tables_dir, "buzz_pages"), "buzz").unionByName(
        H.table_cells(_t(spark, tables_dir, "agent_pages"), "agent"))


def page_quarantine(spark, tables_dir):
    """Fetched pages that yield no rows, with the reason, for refetching or inspection."""
    buzz = TJ.trend_quarantine(H.parse_trend_pages(_t(spark, tables_dir, "buzz_pages")))
    agent = FAJ.agent_quarantine(H.parse_agent_pages(_t(spark, tables_dir, "agent_pages")))
    return buzz.unionByName(agent)


def board_health(spark, tables_dir):
    """Per board and day: fetched pages, pages without a snapshot by reason, and stored
    snapshots."""
    parsed = H.parse_trend_pages(_t(spark, tables_dir, "buzz_pages"))
    reasons = parsed.select("board_id", F.col("fetched_at").alias("time_fetched"),
                            H.trend_quarantine_reason(parsed).alias("reason"))
    return RP.board_health(reasons, _t(spark, tables_dir, "buzz_history"))


def league_health(spark, tables_dir):
    """Per league and day: fetched free-agent pages, pages without rows by reason, and polls."""
    parsed = H.parse_agent_pages(_t(spark, tables_dir, "agent_pages"))
    reasons = parsed.select("league_id", "time_fetched", H.agent_quarantine_reason(parsed).alias("reason"))
    return RP.league_health(reasons, _t(spark, tables_dir, "free_agent_polls"))


def alert_outcomes(spark, tables_dir, hours=6):
    """For each trend alert sent, the adds the player gained over the following hours."""
    return AL.alert_outcomes(_t(spark, tables_dir, "buzz_alerts_sent"), _t(spark, tables_dir, "buzz_history"), hours)


def header_drift(spark, tables_dir):
    """Per board and day, the distinct header layouts of the trend table."""
    return RP.header_drift(H.parse_trend_pages(_t(spark, tables_dir, "buzz_pages")))


# ------------------------------------------------------------------ jobs that write

def _history_store(spark, tables_dir, ws):
    return sinks.history_store(spark, f"{ws}/buzz_history",
                               [table_location(tables_dir, "buzz_history")])


def _polls_store(spark, tables_dir, ws):
    return sinks.polls_store(spark, f"{ws}/free_agent_polls", [table_location(tables_dir, "free_agent_polls")])


def _ledger_store(spark, tables_dir, ws):
    return sinks.ledger_store(spark, f"{ws}/buzz_alerts_sent",
                              [table_location(tables_dir, "buzz_alerts_sent")])


def _sent_table(spark, tables_dir, ws):
    return sinks.sent_lists_table(spark, f"{ws}/sent_lists", table_location(tables_dir, "sent_lists"))


def trend_page_ingest(spark, tables_dir, workspace=None):
    """Ingest fetched board pages: keep changed snapshots, append them to history,
    quarantine the rest; returns the appended rows."""
    ws = workspace or new_workspace(spark, "trend-ingest")
    return TJ.ingest_trend_pages(_t(spark, tables_dir, "buzz_pages"),
                                 _history_store(spark, tables_dir, ws), ws)


def trend_history_backfill(spark, tables_dir, workspace=None):
    """Build a history table from scratch out of fetched pages, keeping only changed
    snapshots."""
    ws = workspace or new_workspace(spark, "trend-backfill")
    return TJ.backfill_history(_t(spark, tables_dir, "buzz_pages"), f"{ws}/buzz_history")


def history_compaction(spark, tables_dir, workspace=None):
    """Rewrite history as a new table without repeated rows and unchanged snapshots."""
    ws = workspace or new_workspace(spark, "history-compaction")
    return TJ.compact_history_table(_t(spark, tables_dir, "buzz_history"), f"{ws}/buzz_history")


def history_name_repair(spark, tables_dir, workspace=None):
    """Player names stored uncleaned or with damaged spaces, as stored and as repaired; the whole
    repaired history is written as a new table."""
    ws = workspace or new_workspace(spark, "name-repair")
    return TJ.repair_names(_t(spark, tables_dir, "buzz_history"), f"{ws}/buzz_history")


def history_import(spark, exports_dir, workspace=None):
    """The history and alert ledger of an existing database, taken over from text exports in the
    folders buzz_history and buzz_alerts_sent; trend runs in the same workspace go on from them."""
    ws = workspace or new_workspace(spark, "history-import")
    return IM.import_history(f"{exports_dir}/buzz_history", f"{exports_dir}/buzz_alerts_sent",
                             sinks.history_store(spark, f"{ws}/buzz_history"), sinks.ledger_store(spark, f"{ws}/buzz_alerts_sent"))


def page_archive_import(spark, archive_dir, first_date=None, last_date=None, workspace=None):
    """Saved page files (a folder per date) taken over as fetched pages, ready for ingest or backfill."""
    ws = workspace or new_workspace(spark, "page-archive")
    imported = IM.import_page_archive(archive_dir, sinks.pages_store(spark, f"{ws}/buzz_pages"), ws, first_date, last_date)
    return imported.select("page_id", "board_id", "url", "status", "time_fetched", "html")


def history_late_repair(spark, tables_dir, workspace=None):
    """Fold late pages into the stored history; only the days they belong to are rewritten."""
    ws = workspace or new_workspace(spark, "history-repair")
    return TJ.repair_late_pages(_t(spark, tables_dir, "buzz_pages"), _history_store(spark, tables_dir, ws), ws)


def late_repair_run(spark, tables_dir, workspace=None):
    """The nightly repair run: late pages folded into the history, and every row of the stored
    velocity table that this adds, removes or changes."""
    ws = workspace or new_workspace(spark, "late-repair")
    return TJ.late_repair_run(_t(spark, tables_dir, "buzz_pages"), _history_store(spark, tables_dir, ws),
                              sinks.velocity_store(spark, f"{ws}/velocity"), ws)


def trend_alert_run(spark, tables_dir, as_of=None, workspace=None):
    """Alert trending players not yet alerted today: outbox per board, ledger append;
    returns the alerts."""
    as_of = as_of or trend_as_of(spark, tables_dir)
    ws = workspace or new_workspace(spark, "trend-alerts")
    return TJ.run_trend_alerts(_t(spark, tables_dir, "buzz_history"),
                               _ledger_store(spark, tables_dir, ws), ws, as_of)


def trend_alert_outbox(spark, tables_dir, as_of=None, workspace=None):
    """One alert message per board for the alerts of a trend alert run."""
    return AL.trend_outbox(trend_alert_run(spark, tables_dir, as_of, workspace))


def trend_alert_catch_up(spark, tables_dir, as_of=None, workspace=None):
    """The alerts that every scheduled run missed since the ledger's latest send, recorded and sent."""
    as_of = as_of or trend_as_of(spark, tables_dir) or dt.datetime.min
    ws = workspace or new_workspace(spark, "trend-catch-up")
    return TJ.catch_up_trend_alerts(_t(spark, tables_dir, "buzz_history"), _ledger_store(spark, tables_dir, ws), ws, as_of)


def pickup_run(spark, tables_dir, as_of=None, workspace=None):
    """The scheduled pickup run: take in new pages, then tell each league which players trending
    today are free agents there."""
    as_of = as_of or pages_as_of(spark, tables_dir, "buzz_pages")
    ws = workspace or new_workspace(spark, "pickup-run")
    return PJ.pickup_run(_t(spark, tables_dir, "buzz_pages"), _t(spark, tables_dir, "agent_pages"),
                         _history_store(spark, tables_dir, ws), _polls_store(spark, tables_dir, ws), ws, as_of)


def trend_run(spark, tables_dir, as_of=None, workspace=None):
    """The scheduled trend run: ingest pages fetched up to as_of, then alert on the updated
    history."""
    as_of = as_of or pages_as_of(spark, tables_dir, "buzz_pages")
    ws = workspace or new_workspace(spark, "trend-run")
    return TJ.trend_run(_t(spark, tables_dir, "buzz_pages"), _history_store(spark, tables_dir, ws),
                        _ledger_store(spark, tables_dir, ws), ws, as_of)


def free_agent_page_ingest(spark, tables_dir, workspace=None):
    """Parse fetched free-agent pages not yet stored and append them to the poll table;
    returns the new rows."""
    ws = workspace or new_workspace(spark, "agent-ingest")
    return FAJ.ingest_agent_pages(_t(spark, tables_dir, "agent_pages"), _polls_store(spark, tables_dir, ws), ws)


def free_agent_alert_run(spark, tables_dir, as_of=None, workspace=None):
    """Alert each league's highly rostered list when someone is new or past the cooldown;
    returns the alerts."""
    as_of = as_of or polls_as_of(spark, tables_dir)
    ws = workspace or new_workspace(spark, "agent-alerts")
    current = FA.latest_poll(_t(spark, tables_dir, "free_agent_polls"), as_of)
    return FAJ.run_free_agent_alerts(current, _sent_table(spark, tables_dir, ws), ws, as_of)


def free_agent_alert_outbox(spark, tables_dir, as_of=None, workspace=None):
    """One alert message per league for the alerts of a free-agent alert run."""
    return FA.free_agent_outbox(free_agent_alert_run(spark, tables_dir, as_of, workspace))


def sent_list_import(spark, lists_dir, workspace=None):
    """CSV lists of sent free agents (a folder ``league_id=...`` per league) taken over as the first
    version of the sent list; alert runs in the same workspace go on from it."""
    ws = workspace or new_workspace(spark, "sent-list-import")
    return FAJ.import_sent_lists(lists_dir, sinks.sent_lists_table(spark, f"{ws}/sent_lists"))


def sent_list_merge(spark, tables_dir, as_of=None, workspace=None):
    """The saved last-sent list after an alert run: alerting leagues replaced, others kept."""
    ws = workspace or new_workspace(spark, "agent-alerts")
    free_agent_alert_run(spark, tables_dir, as_of, ws)
    return _sent_table(spark, tables_dir, ws).read()


def free_agent_run(spark, tables_dir, as_of=None, workspace=None):
    """The scheduled free-agent run: each league's latest fetched list at as_of, alerted
    when anyone is due."""
    as_of = as_of or pages_as_of(spark, tables_dir, "agent_pages")
    ws = workspace or new_workspace(spark, "agent-run")
    return FAJ.free_agent_run(_t(spark, tables_dir, "agent_pages"),
                              _sent_table(spark, tables_dir, ws), ws, as_of)


# ------------------------------------------------------------------ free-agent reports

def highly_rostered_free_agents(spark, tables_dir, min_pct=30):
    """Every polled free agent rostered in at least min_pct percent of leagues."""
    return FA.highly_rostered(_t(spark, tables_dir, "free_agent_polls"), min_pct)


def free_agents_due(spark, tables_dir, as_of=None):
    """Each highly rostered free agent of the current lists with its last send and status
    (new, due, cooling)."""
    as_of = as_of or polls_as_of(spark, tables_dir)
    current = FA.latest_poll(_t(spark, tables_dir, "free_agent_polls"), as_of)
    return FA.free_agents_due(current, _t(spark, tables_dir, "sent_lists"), as_of)


def free_agent_latest_poll(spark, tables_dir, as_of=None):
    """Each league's most recent free-agent list at as_of."""
    as_of = as_of or polls_as_of(spark, tables_dir)
    return FA.latest_poll(_t(spark, tables_dir, "free_agent_polls"), as_of)


def short_name_collisions(spark, tables_dir):
    """Short names that stand for more than one player within a league."""
    return FA.short_name_collisions(_t(spark, tables_dir, "free_agent_polls"))


def free_agent_alert_replay(spark, tables_dir):
    """The free-agent alert rule replayed over every poll, the cooldown carried from each send."""
    return FA.alert_replay(_t(spark, tables_dir, "free_agent_polls"))


def free_agent_availability_spells(spark, tables_dir):
    """Runs of consecutive polls during which a highly rostered player stayed available."""
    return FA.availability_spells(_t(spark, tables_dir, "free_agent_polls"))


def free_agent_new_arrivals(spark, tables_dir):
    """Highly rostered players newly available in a league from one poll to the next."""
    return FA.new_arrivals(_t(spark, tables_dir, "free_agent_polls"))


def league_daily_summary(spark, tables_dir):
    """Per league and day: polls, rows and highly rostered players available."""
    return RP.league_daily_summary(_t(spark, tables_dir, "free_agent_polls"))


def polls_quality_report(spark, tables_dir):
    """Per league and day: repeated rows and missing or invalid values in the polls."""
    return RP.polls_quality_report(_t(spark, tables_dir, "free_agent_polls"))


def cross_league_availability(spark, tables_dir):
    """Per day, highly rostered players available in many leagues at once."""
    return FA.cross_league_availability(_t(spark, tables_dir, "free_agent_polls"))
