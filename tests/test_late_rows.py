"""Rows that arrive late, clock changes, and reports whose expected rows are worked out by hand."""

import datetime as dt
import os
from decimal import Decimal

from conftest import history_frame, rows
from pyspark.sql import functions as F

from rankpulse import schemas
from rankpulse.operators import alerts as AL
from rankpulse.operators import leaderboards as LB
from rankpulse.operators import reports as RP
from rankpulse.operators.velocity import velocity
from rankpulse.plans import trend as TJ


def t(text):
    return dt.datetime.fromisoformat(text)


def ledger(spark, data):
    return spark.createDataFrame([(b, p, 1, 100, Decimal("12.00"), t(at)) for b, p, at in data], schemas.BUZZ_ALERTS_SENT)


def test_seeds_take_in_rows_stored_later_for_an_earlier_day(spark, workdir):
    day = dt.date(2026, 11, 4)
    old = history_frame(spark, [(1, 1, "Ann", 10, "2026-11-03 20:00:00")])
    late = history_frame(spark, [(1, 1, "Ann", 40, "2026-11-03 23:55:00")])
    TJ.day_seeds(old, f"{workdir}/seeds", day)
    TJ.fold_into_seeds(late, f"{workdir}/seeds")
    seed = TJ.day_seeds(old, f"{workdir}/seeds", day).select("player", "_seq_seed.adds", "_seq_seed.time_fetched")
    assert rows(seed) == [("Ann", 40, t("2026-11-03 23:55:00"))]


def test_seconds_do_not_depend_on_the_session_zone(spark):
    h = history_frame(spark, [(1, 1, "Ann", 10, "2026-03-08 01:58:00"), (1, 1, "Ann", 42, "2026-03-08 02:30:00")])
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # no clock there shows 02:30 on that day
    try:
        found = velocity(h).agg(F.max("seconds_since_last_fetch"), F.max("adds_per_minute")).first()
        gap = RP.polling_gaps(h).first()["gap_seconds"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(found) == (1920, Decimal("1.00")) and gap == 1920


BOARD = [(1, 1, "Ann", 0, "2026-11-03 10:00:00"), (1, 1, "Ann", 100, "2026-11-03 10:05:00"), (1, 2, "Bob", 5, "2026-11-03 10:00:00"),
         (1, 2, "Bob", 6, "2026-11-03 10:05:00"), (2, 1, "Ann", 0, "2026-11-03 10:00:00"), (2, 1, "Ann", 150, "2026-11-03 10:05:00")]


def test_ledger_audit_and_latency(spark):
    vel = velocity(history_frame(spark, BOARD))
    sent = ledger(spark, [(1, "Ann", "2026-11-03 10:07:30"), (1, "Ann", "2026-11-03 10:04:00"), (1, "Bob", "2026-11-03 10:07:30"), (1, None, "2026-11-03 10:07:30")])
    assert rows(AL.ledger_audit(vel, sent), ["player", "time_fetched"]) == [("Ann", t("2026-11-03 10:04:00")), ("Bob", t("2026-11-03 10:07:30"))]
    assert rows(AL.alert_latency(vel, sent), ["player", "sent_at", "latency_seconds"]) == [
        ("Ann", t("2026-11-03 10:04:00"), None), ("Ann", t("2026-11-03 10:07:30"), 150), ("Bob", t("2026-11-03 10:07:30"), None)]


def test_global_peak_rate_takes_the_best_board(spark):
    top = LB.global_daily_peak_rate(velocity(history_frame(spark, BOARD)), 1).first().asDict()
    assert top["player"] == "Ann" and Decimal("30.00") in top.values()


def test_alert_outcomes_over_midnight(spark):
    h = history_frame(spark, [(1, 1, "Ann", 100, "2026-11-03 21:55:00"), (1, 1, "Ann", 130, "2026-11-03 22:30:00"), (1, 3, "Ann", 120, "2026-11-03 22:30:00"),
                              (1, 1, "Ann", 150, "2026-11-03 23:50:00"), (1, 1, "Ann", 7, "2026-11-04 01:00:00"), (1, 1, "Cat", 9, "2026-11-03 23:00:00")])
    sent = ledger(spark, [(1, "Ann", "2026-11-03 22:00:00"), (1, "Ann", "2026-11-03 22:00:00"), (1, "Bob", "2026-11-03 22:00:00"), (1, "Cat", "2026-11-03 22:00:00")])
    found = {(r["player"], r["h"]): (r["base_adds"], r["adds_gained"]) for r in AL.alert_outcomes(sent, h, 3).collect()}
    assert found == {("Ann", 1): (100, 30), ("Ann", 2): (100, 50), ("Ann", 3): (100, 57), **{(p, k): (None, None) for p in ("Bob", "Cat") for k in (1, 2, 3)}}


def test_league_health_counts_pages_and_polls(spark):
    pages = spark.createDataFrame([(1, t("2026-11-03 07:00:00"), None), (1, t("2026-11-03 17:00:00"), "no_table"), (2, t("2026-11-03 07:00:00"), "status")],
                                  "league_id long, time_fetched timestamp_ntz, reason string")
    polls = spark.createDataFrame([(1, t("2026-11-03 07:00:00"))] * 2 + [(3, t("2026-11-02 07:00:00"))], "league_id long, time_fetched timestamp_ntz")
    names = ["league_id", "pages", "bad_status", "no_html", "no_table", "no_rows", "polls"]
    assert rows(RP.league_health(pages, polls), names) == [(1, 2, 0, 0, 1, 0, 1), (2, 1, 1, 0, 0, 0, 0), (3, 0, 0, 0, 0, 0, 1)]
