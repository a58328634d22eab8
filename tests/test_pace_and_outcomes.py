"""Changes of pace against a plain walk; pickup outcomes and forecast accuracy worked out by hand.

Players, boards and counts are made up for the tests."""

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from conftest import rows

from rankpulse import schemas
from rankpulse.operators import forecast, pace, pickups

T = dt.datetime.fromisoformat


def plain_changes(data, limit):
    by_hour, series, out = defaultdict(list), defaultdict(list), []
    for board, player, t, index, rate in data:
        if rate is not None:
            by_hour[board, t.hour].append((t.date(), rate))
            series[board, t.date(), player].append((t, index, rate))
    for (board, date, player), values in series.items():
        score, onset = Decimal(0), None
        for t, _, rate in sorted(values):
            earlier = [r for d, r in by_hour[board, t.hour] if d < date]
            if not earlier:
                continue
            usual = (sum(earlier) / len(earlier)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            onset = t if score == 0 else onset
            score = max(Decimal(0), score + rate - usual)
            if score >= limit:
                out.append((board, date, player, onset, t, rate, usual, score))
                break
    return sorted(out, key=repr)


def test_pace_changes_match_a_plain_walk(spark):
    rng, data = random.Random(3), []
    for day in range(1, 7):
        for minute in range(0, 180, 15):
            for board in (1, 2):
                for index, player in enumerate("ABCD"):
                    rate = rng.choice([None, *(Decimal(rng.randrange(-300, 900)) / 100 for _ in range(5))])
                    data.append((board, player, dt.datetime(2026, 11, day, 10) + dt.timedelta(minutes=minute), index, rate))
    vel = spark.createDataFrame(data, "board_id long, player string, time_fetched timestamp_ntz, buzz_index long, adds_per_minute decimal(18,2)")
    expected = plain_changes(data, 10)
    assert len(expected) > 10 and rows(pace.pace_changes(vel, 10)) == expected


def test_a_steady_riser_is_noticed_before_any_fast_interval(spark):
    """Usually 1 add a minute; then 4 a minute from 10:05 on: 3 + 3 + 3 + 3 reaches 10 at 10:20."""
    data = [(1, "A", T("2026-11-01 10:00:00"), 1, Decimal(1))]
    data += [(1, "B", T(f"2026-11-02 10:{m:02d}:00"), 1, Decimal(r)) for m, r in ((0, 0), (5, 4), (10, 4), (15, 4), (20, 4), (25, 9))]
    vel = spark.createDataFrame(data, "board_id long, player string, time_fetched timestamp_ntz, buzz_index long, adds_per_minute decimal(18,2)")
    found = pace.pace_changes(vel).collect()
    assert [(r["player"], r["onset"], r["time_fetched"], r["score"]) for r in found] == [("B", T("2026-11-02 10:05:00"), T("2026-11-02 10:20:00"), 12)]


def test_pickup_outcomes(spark):
    morning, evening, night = (T(f"2026-11-02 {h}:00:00") for h in ("07", "17", "23"))
    polls = spark.createDataFrame([
        (1, 0, " Ann Lee Bos PG", None, "FA", 40.0, morning), (1, 0, " Ann Lee Bos PG", None, "FA", 40.0, morning),
        (1, 1, "Bo Diaz NY C", None, "FA", 50.0, morning), (1, 2, None, None, "FA", 50.0, morning),
        (1, 5, "Ann Lee Bos PG ", None, "WA", 41.0, evening)], schemas.FREE_AGENT_POLLS)

    def sent(row_pos, player, at, poll_time=morning):
        return (1, row_pos, 7, player, morning, Decimal("12.50"), poll_time, "FA", float("nan"), at)

    noon = T("2026-11-02 12:00:00")
    ledger = spark.createDataFrame([sent(0, "Ann Lee", noon), sent(0, "Ann Lee", noon), sent(1, "Bo Diaz", noon), sent(2, "No Cell", noon), sent(9, None, noon),
                                    sent(0, "Ann Lee", evening), sent(0, "At Once", morning), sent(0, "Ann Lee", night)], schemas.PICKUPS_SENT)
    found = rows(pickups.pickup_outcomes(ledger, polls), ["player", "sent_at", "next_poll", "still_free"])
    assert found == sorted([("Ann Lee", noon, evening, True), ("Bo Diaz", noon, evening, False), ("No Cell", noon, evening, None), (None, noon, evening, None),
                            ("Ann Lee", evening, None, None), ("At Once", morning, evening, True), ("Ann Lee", night, None, None)], key=repr)


def test_forecast_accuracy(spark):
    day = dt.date(2026, 11, 9)
    df = spark.createDataFrame([(1, day, "A", 10, 30.0, 25), (1, day, "B", 10, 12.0, 20), (1, day, "C", 10, 12.0, None), (2, day, "A", 5, 6.0, 5), (3, day, "A", 5, 6.0, None)],
                               "board_id long, date date, player string, adds_now long, forecast_adds double, final_adds long")
    assert rows(forecast.forecast_accuracy(df)) == [(1, day, 2, 25.0, 13.0, -3.0, 0.52), (2, day, 1, 0.0, 1.0, 1.0, None)]
