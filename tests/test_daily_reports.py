"""Daily reports over a few rows, with expected values worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from conftest import history_frame, rows

from rankpulse.operators import reports as RP
from rankpulse.operators.velocity import velocity

TUE, WED = dt.date(2026, 11, 3), dt.date(2026, 11, 4)


@pytest.fixture(scope="module")
def history(spark):
    """Ann gains 100 in five minutes on board 1 and 150 on board 2, and starts again from 3 the
    next day. One row of Bob's is stored twice; two players named Cat share a snapshot."""
    bob = (1, 2, "Bob", 5, "2026-11-03 10:00:00")
    return history_frame(spark, [
        (1, 1, "Ann", 0, "2026-11-03 10:00:00"), bob, bob, (1, 1, "Ann", 100, "2026-11-03 10:05:00"),
        (1, 3, "Cat", 7, "2026-11-03 10:05:00"), (1, 4, "Cat", 8, "2026-11-03 10:05:00"), (1, 1, "Ann", 3, "2026-11-04 10:05:00"),
        (2, 1, "Ann", 0, "2026-11-03 11:00:00"), (2, 1, "Ann", 150, "2026-11-03 11:05:00")]).cache()


def test_board_daily_summary(history):
    names = ["board_id", "date", "snapshots", "rows", "players", "max_adds"]
    assert rows(RP.board_daily_summary(history), names) == [(1, TUE, 2, 5, 3, 100), (1, WED, 1, 1, 1, 3), (2, TUE, 2, 2, 1, 150)]


def test_history_quality_report(history):
    names = ["board_id", "date", "rows", "duplicate_rows", "namesake_rows"]
    assert rows(RP.history_quality_report(history), names) == [(1, TUE, 6, 1, 2), (1, WED, 1, 0, 0), (2, TUE, 2, 0, 0)]


def test_counter_resets(history):
    assert rows(RP.counter_resets(velocity(history)), ["board_id", "date", "negative_deltas", "players", "min_delta"]) == [
        (1, WED, 1, 1, -97)]


def test_trending_days_and_boards(history):
    rates = velocity(history)
    assert rows(RP.cross_board_trending(rates), ["date", "player", "boards", "peak_rate", "first_time"]) == [
        (TUE, "Ann", 2, Decimal("30.00"), dt.datetime(2026, 11, 3, 10, 5))]
    assert rows(RP.player_trend_days(rates), ["player", "trend_days", "boards", "first_date", "last_date"]) == [("Ann", 1, 2, TUE, TUE)]


def test_hourly_rate_profile(history):
    found = {(r["board_id"], r["hour"]): (r["observations"], r["max_rate"]) for r in RP.hourly_rate_profile(velocity(history)).collect()}
    assert found[2, 11] == (1, Decimal("30.00")) and found[1, 10][1] == Decimal("20.00")
