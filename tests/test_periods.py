"""Period answers from stored daily summaries, within their stated errors of exact ones."""

import datetime as dt
import os

import pytest
from conftest import history_frame, rows, tables

from rankpulse.operators.periods import period_activity
from rankpulse.operators.velocity import velocity
from rankpulse.plans import periods as PD
from rankpulse.plans import queries as Q
from rankpulse.sources.tables import read_named


def check(answers, history, vel, boards, days):
    """Each answer against sets and sorted lists of the period's own rows."""
    if boards is not None:
        history, vel = ([r for r in t if r["board_id"] in boards] for t in (history, vel))
    assert sorted(a["date"] for a in answers) == sorted({r["time_fetched"].date() for r in history})
    for a in answers:
        first = a["date"] - dt.timedelta(days=days - 1)
        seen = [r for r in history if first <= r["time_fetched"].date() <= a["date"]]
        names = {r["player"] for r in seen} - {None}
        rates = [r["adds_per_minute"] for r in vel
                 if first <= r["time_fetched"].date() <= a["date"] and r["adds_per_minute"] is not None]
        assert (a["rows"], a["n"]) == (len(seen), len(rates))
        assert abs(a["players"] - len(names)) <= 0.05 * len(names)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            if not rates:
                assert a[name] is None
                continue
            assert a[name] in rates
            assert sum(v < a[name] for v in rates) <= (q + 0.01) * len(rates)
            assert sum(v <= a[name] for v in rates) >= (q - 0.01) * len(rates)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_periods_are_within_the_stated_error(spark, workdir, scale):
    history = read_named(spark, tables(scale), "buzz_history")
    seen, vel = history.select("board_id", "player", "time_fetched").collect(), velocity(history).collect()
    check(Q.period_activity_approx(spark, tables(scale), workspace=workdir).collect(), seen, vel, None, 7)
    some = sorted({r["board_id"] for r in seen})[:2]
    stored = PD.stored_summaries(spark, f"{workdir}/daily_summaries")
    check(period_activity(stored, some, 3).collect(), seen, vel, some, 3)


def test_missing_and_empty_names_and_rates(spark, workdir):
    data = [(1, 1, None, 5, "2026-11-02 08:00:00"), (2, 1, "", 5, "2026-11-04 08:00:00"), (2, 2, " ", None, "2026-11-04 08:00:00")]
    PD.update_summaries(history_frame(spark, data), f"{workdir}/s")
    got = rows(period_activity(PD.stored_summaries(spark, f"{workdir}/s"), days=2))
    assert got == [(dt.date(2026, 11, 2), 1, 0, 0, None, None, None), (dt.date(2026, 11, 4), 2, 2, 0, None, None, None)]


def test_updates_replace_the_days_from_their_first_one_on(spark, workdir):
    early = [(1, 1, "Ann Lee", 5, "2026-11-02 08:00:00"), (1, 1, "Ann Lee", 25, "2026-11-03 08:00:00")]
    late = [(1, 1, "Ann Lee", 45, "2026-11-03 08:01:00"), (1, 2, "Bo Ray", 1, "2026-11-04 08:00:00")]
    PD.update_summaries(history_frame(spark, early), f"{workdir}/s")
    PD.update_summaries(history_frame(spark, early + late), f"{workdir}/s")
    one_day = period_activity(PD.stored_summaries(spark, f"{workdir}/s"), days=1).select("date", "rows", "players", "n", "p99")
    assert [(r[0].day, *r[1:4], r[4] and float(r[4])) for r in one_day.sort("date").collect()] == [(2, 1, 1, 0, None), (3, 2, 1, 2, 20.0), (4, 1, 1, 0, None)]
    assert len([n for n in os.listdir(f"{workdir}/s") if n.startswith("run=")]) == 2
    # the later day was emptied by a repair
    PD.update_summaries(history_frame(spark, early), f"{workdir}/s", since=dt.date(2026, 11, 3))
    assert rows(one_day_of(spark, workdir), ["date", "rows"]) == [(dt.date(2026, 11, 2), 1), (dt.date(2026, 11, 3), 1)]


def one_day_of(spark, workdir):
    return period_activity(PD.stored_summaries(spark, f"{workdir}/s"), days=1)
