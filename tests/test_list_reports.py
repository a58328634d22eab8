"""Reports over player boards, alerts and free-agent lists, with expected values worked out by hand."""

import datetime as dt
import math

import pytest
from conftest import history_frame, rows

from rankpulse import schemas
from rankpulse.operators import alerts as AL
from rankpulse.operators import free_agents as FA
from rankpulse.operators import leaderboards as LB
from rankpulse.operators import reports as RP

MON, TUE = dt.date(2026, 11, 2), dt.date(2026, 11, 3)


def at(day, hour, minute=0):
    return dt.datetime(2026, 11, day, hour, minute)


@pytest.fixture(scope="module")
def history(spark):
    """Two Cats share the last snapshot of Monday; Bob has no adds; one row is stored twice."""
    twice = (1, 1, "Ann", 9, "2026-11-02 08:00:00")
    return history_frame(spark, [
        twice, twice, (1, 2, "Bob", None, "2026-11-02 08:00:00"), (1, 3, None, 50, "2026-11-02 08:00:00"),
        (1, 4, "Cat", 9, "2026-11-02 08:00:00"), (1, 11, "Cat", 7, "2026-11-02 09:00:00"), (1, 12, "Cat", 8, "2026-11-02 09:00:00"),
        (1, 2, "Ann", 5, "2026-11-02 09:00:00"), (1, 1, "Ann", 1, "2026-11-03 08:00:00")]).cache()


@pytest.fixture(scope="module")
def polls(spark):
    """League 1 lists two men called Al B. together once; one row is stored twice."""
    nan, twice = math.nan, (1, 0, "Al Bo NY C", "Al B.", "FA", 40.0, at(2, 7))
    return spark.createDataFrame([
        twice, twice, (1, 1, " Al Bu LA C ", "Al B.", "FA", 30.0, at(2, 7)), (1, 2, "Cy", None, "WA", 90.0, at(2, 7)),
        (1, 3, None, "Di E.", "FA", 99.0, at(2, 7)), (1, 0, "Al Bu LA C", "Al B.", "FA", nan, at(2, 17)), (1, 1, "Ed Fo NY G", "Ed F.", "FA", None, at(2, 17)),
        (2, 0, "Al Bu LA C", "Al B.", "FA", 35.5, at(2, 7)), (2, 0, "Al Bu LA C", "Al B.", "FA", 29.9, at(3, 7))], schemas.FREE_AGENT_POLLS).cache()


def test_daily_adds_standings(history):
    assert rows(LB.daily_adds_standings(history)) == [
        (1, MON, "Ann", 9, 1), (1, MON, "Bob", None, 3), (1, MON, "Cat", 9, 1), (1, TUE, "Ann", 1, 1)]


def test_player_daily_adds(history):
    names = ["board_id", "date", "player", "observations", "first_seen", "last_seen", "best_index", "max_adds", "last_adds"]
    assert rows(RP.player_daily_adds(history), names) == [
        (1, MON, "Ann", 2, at(2, 8), at(2, 9), 1, 9, 5), (1, MON, "Bob", 1, at(2, 8), at(2, 8), 2, None, None),
        (1, MON, "Cat", 3, at(2, 8), at(2, 9), 4, 9, 7), (1, TUE, "Ann", 1, at(3, 8), at(3, 8), 1, 1, 1)]


def test_frequent_top_ten_players(history):
    assert rows(RP.frequent_top_ten_players(history)) == [("Ann", 4), ("Bob", 1), ("Cat", 1)]
    assert rows(RP.frequent_top_ten_players(history, k=1)) == [("Ann", 4)]


def test_repeat_alerts(spark):
    sent = [(1, "Ann", at(2, 8)), (1, "Ann", at(2, 8)), (1, "Ann", at(2, 23, 59)), (1, "Ann", at(3, 0)), (2, "Ann", at(2, 9)),
            (1, None, at(2, 8)), (1, None, at(2, 9))]
    ledger = spark.createDataFrame([(b, p, 1, 100, None, t) for b, p, t in sent], schemas.BUZZ_ALERTS_SENT)
    assert rows(AL.repeat_alerts(ledger), ["board_id", "player", "date", "sends", "first_sent", "last_sent"]) == [
        (1, "Ann", MON, 3, at(2, 8), at(2, 23, 59))]


def test_highly_rostered(polls):
    names = ["league_id", "time_fetched", "row_pos", "name", "pct_rost"]
    assert rows(FA.highly_rostered(polls), names) == [
        (1, at(2, 7), 0, "Al B.", 40.0), (1, at(2, 7), 1, "Al B.", 30.0), (1, at(2, 7), 2, None, 90.0), (1, at(2, 7), 3, "Di E.", 99.0),
        (2, at(2, 7), 0, "Al B.", 35.5)]


def test_short_name_collisions(polls):
    assert rows(FA.short_name_collisions(polls), ["league_id", "name", "players", "polls_together"]) == [
        (1, "Al B.", ["Al Bo NY C", "Al Bu LA C"], 1)]


def test_league_daily_summary(polls):
    assert rows(RP.league_daily_summary(polls), ["league_id", "date", "polls", "rows", "over_rows", "over_names"]) == [
        (1, MON, 2, 6, 4, 2), (2, MON, 1, 1, 1, 1), (2, TUE, 1, 1, 0, 0)]


def test_polls_quality_report(polls):
    names = ["league_id", "date", "rows", "duplicate_rows", "null_pct", "nan_pct", "null_names", "polls"]
    assert rows(RP.polls_quality_report(polls), names) == [(1, MON, 7, 1, 1, 1, 1, 2), (2, MON, 1, 0, 0, 0, 0, 1), (2, TUE, 1, 0, 0, 0, 0, 1)]


def test_cross_league_availability(polls):
    assert rows(FA.cross_league_availability(polls), ["date", "player", "leagues", "max_pct"]) == [
        (MON, "Al Bo NY C", 1, 40.0), (MON, "Al Bu LA C", 2, 35.5), (MON, "Cy", 1, 90.0)]


def test_board_health(spark, history):
    """Monday has four pages, two of them without a snapshot; board 2 was fetched but has no history."""
    reasons = spark.createDataFrame([(1, at(2, 8), None), (1, at(2, 9), None), (1, at(2, 10), "status"), (1, at(2, 11), "no_table"), (2, at(2, 8), "no_html")],
                                    "board_id long, time_fetched timestamp_ntz, reason string")
    assert rows(RP.board_health(reasons, history), ["board_id", "date", "pages", "usable_pages", "status_errors", "no_html", "no_table", "no_rows",
                                                    "stored_snapshots"]) == [
        (1, MON, 4, 2, 1, 0, 1, 0, 2), (1, TUE, 0, 0, 0, 0, 0, 0, 1), (2, MON, 1, 0, 0, 1, 0, 0, 0)]
