"""Each query against its reference SQL, run by DuckDB over the same tables."""

import decimal
import math

import duckdb
import pytest
from conftest import tables

from rankpulse.operators import alerts as AL
from rankpulse.operators import free_agents as FA
from rankpulse.operators import leaderboards as LB
from rankpulse.operators import pickups as PU
from rankpulse.operators import reports as RP
from rankpulse.operators import velocity as VE
from rankpulse.plans import free_agent as FAJ
from rankpulse.plans import queries as Q
from rankpulse.plans import trend as TJ
from rankpulse.plans.catalog import BOTH_LEADERBOARDS_SQL
from rankpulse.sources import html as H

REPORT_SQL = f"WITH daily_top_adds AS ({LB.DAILY_TOP_ADDS_SQL}), daily_peak_rate AS ({LB.DAILY_PEAK_RATE_SQL}) {BOTH_LEADERBOARDS_SQL}"

CASES = {
    "velocity": VE.VELOCITY_SQL, "rank_movers": VE.RANK_MOVERS_SQL,
    "trending_today": AL.TRENDING_TODAY_SQL, "ledger_audit": AL.LEDGER_AUDIT_SQL,
    "alert_latency": AL.ALERT_LATENCY_SQL, "repeat_alerts": AL.REPEAT_ALERTS_SQL,
    "daily_top_adds": LB.DAILY_TOP_ADDS_SQL, "daily_adds_standings": LB.DAILY_ADDS_STANDINGS_SQL,
    "daily_peak_rate": LB.DAILY_PEAK_RATE_SQL,
    "daily_peak_rate_same_day": LB.DAILY_PEAK_RATE_SAME_DAY_SQL,
    "global_daily_peak_rate": LB.GLOBAL_DAILY_PEAK_RATE_SQL,
    "board_daily_summary": RP.BOARD_DAILY_SUMMARY_SQL, "player_daily_adds": RP.PLAYER_DAILY_ADDS_SQL,
    "history_quality_report": RP.HISTORY_QUALITY_REPORT_SQL,
    "counter_resets": RP.COUNTER_RESETS_SQL, "polling_gaps": RP.POLLING_GAPS_SQL,
    "hourly_rate_profile": RP.HOURLY_RATE_PROFILE_SQL,
    "trend_alert_backtest": RP.TREND_ALERT_BACKTEST_SQL,
    "cross_board_trending": RP.CROSS_BOARD_TRENDING_SQL,
    "player_trend_days": RP.PLAYER_TREND_DAYS_SQL,
    "league_daily_summary": RP.LEAGUE_DAILY_SUMMARY_SQL,
    "polls_quality_report": RP.POLLS_QUALITY_REPORT_SQL,
    "frequent_top_ten_players": RP.FREQUENT_TOP_TEN_PLAYERS_SQL,
    
    
    "highly_rostered_free_agents": FA.HIGHLY_ROSTERED_FREE_AGENTS_SQL,
    "free_agent_latest_poll": FA.FREE_AGENT_LATEST_POLL_SQL,
    "free_agents_due": FA.FREE_AGENTS_DUE_SQL, "free_agent_alert_run": FA.FREE_AGENT_ALERT_RUN_SQL,
    "sent_list_merge": FA.SENT_LIST_MERGE_SQL,
    "short_name_collisions": FA.SHORT_NAME_COLLISIONS_SQL,
    "free_agent_availability_spells": FA.FREE_AGENT_AVAILABILITY_SPELLS_SQL,
    "free_agent_new_arrivals": FA.FREE_AGENT_NEW_ARRIVALS_SQL,
    "cross_league_availability": FA.CROSS_LEAGUE_AVAILABILITY_SQL,
    "trend_alert_run": AL.TREND_ALERT_RUN_SQL,
    "velocity_today": AL.VELOCITY_TODAY_SQL, "board_health": RP.BOARD_HEALTH_SQL,
    "free_agent_alert_replay": FA.FREE_AGENT_ALERT_REPLAY_SQL,
    "trend_snapshots": H.TREND_SNAPSHOTS_SQL,
    "page_table_inventory": H.PAGE_TABLE_INVENTORY_SQL, "page_quarantine": H.PAGE_QUARANTINE_SQL,
    "header_drift": RP.HEADER_DRIFT_SQL,
    "trend_history_backfill": TJ.TREND_HISTORY_BACKFILL_SQL,
    "trend_page_ingest": TJ.TREND_PAGE_INGEST_SQL,
    "free_agent_page_ingest": FAJ.FREE_AGENT_PAGE_INGEST_SQL, "free_agent_run": FAJ.FREE_AGENT_RUN_SQL,
    "trending_pickups": PU.TRENDING_PICKUPS_SQL, "report_sql": REPORT_SQL,
    "trend_run": TJ.TREND_RUN_SQL, "history_late_repair": TJ.HISTORY_LATE_REPAIR_SQL,
}

TABLES = ["buzz_history", "buzz_alerts_sent", "free_agent_polls", "sent_lists", "buzz_pages",
          "agent_pages"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sorted(rs):
    return sorted((tuple(_norm(x) for x in r) for r in rs), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    return request.param


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, scale, name):
    d = tables(scale)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    expected = con.execute(CASES[name]).fetchall()
    df = getattr(Q, name)(spark, d)
    got = df.collect()
    assert [f for f in df.columns] == [c[0] for c in con.execute(CASES[name]).description]
    assert _sorted(got) == _sorted(expected)


@pytest.mark.parametrize("as_of", ["2026-11-10 23:59:59", "2026-11-20 21:30:00", "2026-11-27 12:00:00"])
def test_trending_at_other_times(spark, as_of):
    import datetime as dt

    from rankpulse.sources.tables import read_named

    d = tables("sf0.01")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    lit = f"(SELECT TIMESTAMP '{as_of}' AS as_of)"
    for sql, query in ((AL.TRENDING_TODAY_SQL, Q.trending_today), (AL.TREND_ALERT_RUN_SQL, None)):
        sql = sql.replace("(SELECT max(time_fetched) AS as_of FROM buzz_history)", lit)
        expected = con.execute(sql).fetchall()
        if query is not None:
            got = query(spark, d, as_of=dt.datetime.fromisoformat(as_of)).collect()
        else:
            ts = dt.datetime.fromisoformat(as_of)
            h = read_named(spark, d, "buzz_history")
            got = AL.trend_alerts(AL.velocity_today(h, ts), read_named(spark, d, "buzz_alerts_sent"),
                                  ts).collect()
        if query is not None:
            assert len(expected) > 0
        assert _sorted(got) == _sorted(expected)
