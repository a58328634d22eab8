"""Hand-worked history: velocity, leaderboards, trending today and the ledger exclusion.

The history below (players A, B, C, D) is made up for the tests.
"""

import datetime as dt
import decimal

from conftest import history_frame, rows

from rankpulse import schemas
from rankpulse.operators import alerts as AL
from rankpulse.operators import leaderboards as LB
from rankpulse.operators.velocity import rank_movers, velocity

D = decimal.Decimal
T = dt.datetime.fromisoformat

HISTORY = [
    (1, 1, "A", 100, "2024-01-01 10:00:00"), (1, 2, "B", 50, "2024-01-01 10:00:00"),
    (1, 3, "C", 0, "2024-01-01 10:00:00"),
    (1, 1, "A", 160, "2024-01-01 10:05:00"), (1, 2, "B", 73, "2024-01-01 10:05:00"),
    (1, 3, "C", 0, "2024-01-01 10:05:00"),
    (1, 2, "A", 160, "2024-01-01 10:10:10"), (1, 1, "B", 160, "2024-01-01 10:10:10"),
    (1, 1, "A", 10, "2024-01-02 05:00:00"), (1, 2, "B", 5, "2024-01-02 05:00:00"),
    (1, 1, "A", 70, "2024-01-02 05:05:00"), (1, 2, "B", 55, "2024-01-02 05:05:00"),
]


def _history(spark, extra=()):
    return history_frame(spark, HISTORY + list(extra))


def test_velocity_golden(spark):
    v = velocity(_history(spark))
    got = {(r.player, r.time_fetched): (r.adds_since_last_fetch, r.pct_change_from_prev,
                                        r.seconds_since_last_fetch, r.minutes_since_last_fetch,
                                        r.adds_per_minute) for r in v.collect()}
    assert len(got) == 12
    assert got[("A", T("2024-01-01 10:00:00"))] == (None, None, None, None, None)
    assert got[("A", T("2024-01-01 10:05:00"))] == (60, D("37.50"), 300, D("5.00"), D("12.00"))
    assert got[("A", T("2024-01-01 10:10:10"))] == (0, D("0.00"), 310, D("5.17"), D("0.00"))
    assert got[("A", T("2024-01-02 05:00:00"))] == (-150, D("-1500.00"), 67790, D("1129.83"), D("-0.13"))
    assert got[("A", T("2024-01-02 05:05:00"))] == (60, D("85.71"), 300, D("5.00"), D("12.00"))
    assert got[("B", T("2024-01-01 10:05:00"))] == (23, D("31.51"), 300, D("5.00"), D("4.60"))
    assert got[("B", T("2024-01-01 10:10:10"))] == (87, D("54.38"), 310, D("5.17"), D("16.83"))
    assert got[("B", T("2024-01-02 05:00:00"))] == (-155, D("-3100.00"), 67790, D("1129.83"), D("-0.14"))
    assert got[("B", T("2024-01-02 05:05:00"))] == (50, D("90.91"), 300, D("5.00"), D("10.00"))
    assert got[("C", T("2024-01-01 10:05:00"))] == (0, None, 300, D("5.00"), D("0.00"))


def test_velocity_ignores_repeats_nulls_and_keeps_namesakes(spark):
    # Made-up odd rows: an exact repeat, a NULL player, and a namesake in the same snapshot.
    extra = [(1, 1, "A", 160, "2024-01-01 10:05:00"), (1, 7, None, 5, "2024-01-01 10:05:00"),
             (1, 9, "A", 1, "2024-01-01 10:05:00")]
    v = velocity(_history(spark, extra))
    assert v.count() == 13
    a = [r for r in v.collect() if r.player == "A" and r.time_fetched == T("2024-01-01 10:05:00")]
    by_index = {r.buzz_index: r for r in a}
    assert by_index[1].prev_adds == 100 and by_index[9].prev_adds == 160


def test_boards_are_isolated(spark):
    other = [(2, idx, p, adds * 3, t) for (_, idx, p, adds, t) in HISTORY]
    v = velocity(_history(spark, other))
    one = rows(v.where("board_id = 1").drop("board_id"))
    assert one == rows(velocity(_history(spark)).drop("board_id"))


def test_rank_movers(spark):
    m = {(r.player, r.time_fetched): r.rank_change for r in rank_movers(_history(spark)).collect()}
    assert m[("A", T("2024-01-01 10:10:10"))] == -1 and m[("B", T("2024-01-01 10:10:10"))] == 1
    assert m[("C", T("2024-01-01 10:00:00"))] is None


def test_daily_top_adds_ties(spark):
    got = rows(LB.daily_top_adds(_history(spark)), ["date", "player", "max_adds", "daily_rank"])
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    assert got == sorted([(d1, "A", 160, 1), (d1, "B", 160, 1), (d1, "C", 0, 3),
                          (d2, "A", 70, 1), (d2, "B", 55, 2)], key=repr)
    k1 = rows(LB.daily_top_adds(_history(spark), k=1), ["date", "player"])
    assert k1 == sorted([(d1, "A"), (d1, "B"), (d2, "A")], key=repr)


def test_daily_peak_rate_fans_out_across_days(spark):
    v = velocity(_history(spark))
    assert LB.daily_peak_rate(v).count() == 7
    assert LB.daily_peak_rate_same_day(v).count() == 5
    ranks = {(r.date, r.player): (r.daily_max_adds_per_minute, r.daily_rank)
             for r in LB.daily_peak_rate(v).collect()}
    assert ranks[(dt.date(2024, 1, 1), "B")] == (D("16.83"), 1)
    assert ranks[(dt.date(2024, 1, 1), "C")] == (D("0.00"), 3)


def test_trending_today(spark):
    v = velocity(_history(spark))
    day1 = rows(AL.trending_today(v, T("2024-01-01 23:59:59")),
                ["player", "max_buzz_index", "max_daily_adds", "max_daily_apm"])
    assert day1 == [("A", 1, 160, D("12.00")), ("B", 1, 160, D("16.83"))]
    day2 = rows(AL.trending_today(v, T("2024-01-02 23:59:59")),
                ["player", "max_buzz_index", "max_daily_adds", "max_daily_apm"])
    assert day2 == [("A", 1, 70, D("12.00")), ("B", 2, 55, D("10.00"))]
    # No later than as_of: at 05:04 on January 2 nobody has qualified yet that day.
    assert AL.trending_today(v, T("2024-01-02 05:04:00")).count() == 0


def test_trend_alerts_skip_players_sent_today(spark):
    v = velocity(_history(spark))
    as_of = T("2024-01-02 23:59:59")
    ledger = spark.createDataFrame([
        (1, "A", 1, 70, D("12.00"), T("2024-01-02 06:00:00")),
        (1, "B", 1, 160, D("16.83"), T("2024-01-01 11:00:00")),
        (1, None, 1, 1, D("1.00"), T("2024-01-02 06:00:00")),
    ], schemas.BUZZ_ALERTS_SENT)
    got = AL.trend_alerts(v, ledger, as_of).collect()
    assert [(r.player, r.time_fetched) for r in got] == [("B", as_of)]
    empty = spark.createDataFrame([], schemas.BUZZ_ALERTS_SENT)
    assert sorted(r.player for r in AL.trend_alerts(v, empty, as_of).collect()) == ["A", "B"]


def test_trend_outbox_labels(spark):
    as_of = T("2024-01-01 23:59:59")
    v = velocity(_history(spark))
    empty = spark.createDataFrame([], schemas.BUZZ_ALERTS_SENT)
    msg = AL.trend_outbox(AL.trend_alerts(v, empty, as_of)).collect()
    assert len(msg) == 1 and msg[0].alerts == 2 and msg[0].subject == "Buzz Alert"
    # Equal adds, so the higher rate (B) comes first.
    assert msg[0].body["0"].player == "B" and msg[0].body["1"].player == "A"


def test_velocity_between_equals_full_velocity(spark):
    from rankpulse.operators.velocity import velocity_between

    h = _history(spark, [(1, 5, "D", 7, "2023-12-31 23:00:00")])
    full = velocity(h)
    for start, end in [("2024-01-02 00:00:00", "2024-01-02 23:59:59"),
                       ("2024-01-01 10:05:00", "2024-01-02 05:00:00")]:
        part = velocity_between(h, T(start), T(end))
        want = full.where((full.time_fetched >= T(start)) & (full.time_fetched <= T(end)))
        assert rows(part) == rows(want)


def test_day_seeds_advance_incrementally(spark, workdir):
    from rankpulse.operators.alerts import velocity_today
    from rankpulse.plans.trend import day_seeds

    h = _history(spark, [(1, 5, "D", 7, "2023-12-31 23:00:00")])
    loc = f"{workdir}/seeds"
    first = day_seeds(h, loc, dt.date(2024, 1, 1))
    second = day_seeds(h, loc, dt.date(2024, 1, 2))  # advanced from the first table
    fresh = day_seeds(h, f"{workdir}/other", dt.date(2024, 1, 2))
    assert rows(second) == rows(fresh) and first.count() == 1
    as_of = T("2024-01-02 23:00:00")
    assert rows(velocity_today(h, as_of, second)) == rows(velocity_today(h, as_of))
