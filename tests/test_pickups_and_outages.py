"""Pickups, missed alert runs, alert limits, the printable report, the forecast and repaired days, on
small boards whose results are worked out by hand. All rows are made up for the tests."""

import datetime as dt
import os
from decimal import Decimal

from conftest import history_frame, rows, tables

from rankpulse import schemas
from rankpulse.operators import alerts as AL
from rankpulse.operators import pickups as PU
from rankpulse.operators.forecast import end_of_day_forecast
from rankpulse.operators.reports import trend_backtest
from rankpulse.operators.velocity import velocity
from rankpulse.plans import queries as Q
from rankpulse.plans import trend as TJ
from rankpulse.sources import sinks

t = dt.datetime.fromisoformat

BOARD = [(1, 1, "Ann", 0, "2026-11-03 10:00:00"), (1, 1, "Ann", 100, "2026-11-03 10:05:10"), (1, 2, "Ann", 300, "2026-11-03 10:09:00"),
         (1, 1, "Ann", 900, "2026-11-03 10:12:00"), (1, 3, "Bob", 0, "2026-11-03 23:50:00"), (1, 3, "Bob", 500, "2026-11-03 23:57:00"),
         (1, 4, "Cat", 0, "2026-11-03 09:00:00"), (1, 4, "Cat", 700, "2026-11-03 09:05:00"), (2, 1, "Ann", 0, "2026-11-04 04:00:00"),
         (2, 1, "Ann", 200, "2026-11-04 04:05:00")]


def test_pickups_use_the_list_of_the_moment(spark):
    h = history_frame(spark, BOARD)  # every team reads "Bos - PG"
    polls = spark.createDataFrame([
        (5, 0, " Ann Bos PG ", "Ann B.", "FA", 10.0, t("2026-11-03 07:00:00")), (5, 0, "Ann Bos PG", "Ann B.", "FA", 20.0, t("2026-11-03 17:00:00")),
        (6, 0, "Ann Bos SG", "Ann B.", "FA", 10.0, t("2026-11-03 07:00:00")), (7, 0, "Ann Bos PG", "Ann B.", "WA", None, t("2026-11-03 10:05:11")),
        (5, 0, "Ann Bos PG", "Ann B.", "FA", 20.0, t("2026-11-03 17:00:00")), (8, 3, "Ann Bos PG", "Ann B.", "FA", 1.0, t("2026-10-01 07:00:00"))],
        schemas.FREE_AGENT_POLLS)
    cells = PU.trending_cells(trend_backtest(velocity(h)), h)
    found = PU.trending_pickups(cells, polls, t("2026-11-04 04:05:00"))
    assert rows(found, ["league_id", "board_id", "trend_time", "pct_rost"]) == sorted([
        (5, 1, t("2026-11-03 10:05:10"), 10.0), (8, 1, t("2026-11-03 10:05:10"), 1.0), (5, 2, t("2026-11-04 04:05:00"), 20.0),
        (7, 2, t("2026-11-04 04:05:00"), None), (8, 2, t("2026-11-04 04:05:00"), 1.0)], key=repr)
    assert PU.trending_pickups(cells, polls.where("false"), None).count() == 0


def test_catch_up_sends_what_each_missed_run_would_have_sent(spark, workdir):
    h, as_of = history_frame(spark, BOARD), t("2026-11-04 12:00:00")
    sent = spark.createDataFrame([(1, "Dan", 1, 1, Decimal("12.00"), t("2026-11-03 09:31:00"))], schemas.BUZZ_ALERTS_SENT)
    ledger = sinks.ledger_store(spark, f"{workdir}/ledger")
    ledger.append(sent)
    expected, known, run = [], sent, t("2026-11-03 09:35:00")
    for run in (t("2026-11-03 09:35:00"), t("2026-11-03 10:05:00"), t("2026-11-03 10:10:00"), t("2026-11-03 10:15:00"), t("2026-11-03 23:55:00"),
                t("2026-11-04 05:00:00"), t("2026-11-04 12:00:00")):  # every run between these sees the same rows as the one before
        new = AL.trend_alerts(velocity(h), known, run).collect()
        expected += map(tuple, new)
        known = known.unionByName(spark.createDataFrame(new, schemas.BUZZ_ALERTS_SENT))
    got = TJ.catch_up_trend_alerts(h, ledger, workdir, as_of)
    assert rows(got) == sorted(expected, key=repr) and {(r[1], r[5]) for r in expected} == {
        ("Cat", t("2026-11-03 09:35:00")), ("Ann", t("2026-11-03 10:10:00")), ("Ann", t("2026-11-04 05:00:00"))}
    assert TJ.catch_up_trend_alerts(h, ledger, workdir, as_of).count() == 0
    assert len(os.listdir(f"{workdir}/outbox/trend")) == 1
    assert ledger.read().count() == 4


def test_sweep_counts_alerts_of_each_pair_of_limits(spark):
    h = history_frame(spark, BOARD)
    found = {(r["max_rank"], r["min_rate"]): tuple(r)[2:] for r in AL.threshold_sweep(AL.threshold_alerts(velocity(h)), h).collect()}
    assert len(found) == 12
    assert found[5, 10] == (4, 2, 800.0)  # Ann gains 800 after her first alert; the others are not seen again
    assert found[5, 50] == (3, 1, 600.0)  # Ann's rate on board 1 reaches 50 at 10:09, on board 2 never
    for (k, r), (alerts, _, _) in found.items():
        assert alerts == trend_backtest(velocity(h), k, r).count()


def test_forecast_learns_only_from_earlier_days(spark):
    days = [(1, 1, "Ann", a, f"2026-11-{d:02d} {clock}") for d in range(1, 10) for a, clock in ((100, "11:00:00"), (300, "20:00:00"))]
    h = history_frame(spark, [*days, (1, 2, "Bob", 10, "2026-11-09 09:00:00"), (1, 2, "Bob", None, "2026-11-09 10:00:00"), (2, 1, "Ann", 1, "2026-11-09 10:00:00")])
    assert rows(end_of_day_forecast(h)) == [(1, dt.date(2026, 11, 8), "Ann", 100, 300.0, 300), (1, dt.date(2026, 11, 9), "Ann", 100, 300.0, 300),
                                            (1, dt.date(2026, 11, 9), "Bob", 10, 30.0, None)]
    cut = h.where("time_fetched < timestamp_ntz'2026-11-09 12:00:00'")
    assert rows(end_of_day_forecast(cut), ["date", "player", "forecast_adds"]) == rows(end_of_day_forecast(h), ["date", "player", "forecast_adds"])


def test_forecast_halves_the_error_of_standing_still(spark):
    e = Q.end_of_day_forecast(spark, tables("sf0.01")).where("final_adds is not null").selectExpr(
        "sum(abs(forecast_adds - final_adds)) / sum(abs(adds_now - final_adds)) AS share").first()["share"]
    assert e < 0.35


def test_report_lines_are_numbered_in_reading_order(spark, workdir):
    os.mkdir(f"{workdir}/tables")
    history_frame(spark, BOARD).write.parquet(f"{workdir}/tables/buzz_history.parquet")
    lines = Q.trend_report(spark, f"{workdir}/tables", as_of=t("2026-11-03 23:59:00"), workspace=workdir)
    one = lines.where("board_id = 1").orderBy("report", "line").collect()
    assert [(r["line"], r["player"], r["adds"]) for r in one if r["report"] == "today"] == [(1, "Ann", 900), (2, "Cat", 700), (3, "Bob", 500)]
    assert [(r["player"], r["adds_per_minute"]) for r in one if r["report"] == "peak_rate"] == [
        ("Ann", Decimal("200.00")), ("Cat", Decimal("140.00")), ("Bob", Decimal("71.43"))]
    text = spark.read.text(f"{workdir}/report/board_id=1/report=today").collect()
    assert [r[0].split()[:3:2] for r in text] == [["1", "Ann"], ["2", "Cat"], ["3", "Bob"]]


def test_a_day_can_be_emptied_and_base_rows_replaced(spark, workdir):
    old = history_frame(spark, [(1, 1, "Ann", 5, "2026-11-03 10:00:00"), (1, 1, "Ann", 5, "2026-11-04 10:00:00"), (2, 1, "Bob", 5, "2026-11-04 10:00:00")])
    old.write.parquet(f"{workdir}/base")
    store = sinks.history_store(spark, f"{workdir}/h", [f"{workdir}/base"])
    day = spark.createDataFrame([(dt.date(2026, 11, 4),)], "date date")
    store.replace_days(old.where("board_id = 2"), day)
    assert rows(store.read(), ["board_id", "time_fetched"]) == [(1, t("2026-11-03 10:00:00")), (2, t("2026-11-04 10:00:00"))]
    store.replace_days(old.where("false"), day)
    assert rows(store.read(), ["board_id", "time_fetched"]) == [(1, t("2026-11-03 10:00:00"))]
    store.append(old.where("board_id = 2"))
    assert store.read().count() == 2


def test_files_per_day_do_not_grow_with_tasks(spark, workdir):
    h = history_frame(spark, [(b, 1, "Ann", 5, f"2026-11-0{d} 10:00:00") for b in range(40) for d in (3, 4)]).repartition(16)
    store = sinks.history_store(spark, f"{workdir}/h")
    for _ in range(3):
        store.append(h)
    for day in ("2026-11-03", "2026-11-04"):
        assert len([n for n in os.listdir(f"{workdir}/h/fetch_date={day}") if n.endswith(".parquet")]) == 3


def test_pickup_run_sends_once(spark, workdir):
    d = tables("sf0.01")
    first = rows(Q.pickup_run(spark, d, workspace=workdir))
    sent = os.listdir(f"{workdir}/outbox/pickups")
    assert first and rows(Q.pickup_run(spark, d, workspace=workdir)) == first
    assert os.listdir(f"{workdir}/outbox/pickups") == sent and len(sent) == 1
