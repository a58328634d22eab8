"""Plan checks: the shapes that keep the queries cheap at scale."""

import datetime as dt
import re

from conftest import history_frame, rows, tables

from rankpulse.operators import alerts as AL
from rankpulse.operators import leaderboards as LB
from rankpulse.operators import pickups as PU
from rankpulse.operators import sequence
from rankpulse.operators.velocity import player_seeds, rank_movers, velocity, velocity_changes
from rankpulse.plans import queries as Q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_velocity_shuffles_history_once_and_stays_in_the_jvm(spark):
    plan = _plan(Q.velocity(spark, tables("sf0.001")))
    assert "Python" not in plan
    # One exchange of the full rows by (board, player, day); the other exchange carries one
    # aggregated row per key-day.
    big = re.findall(r"Exchange hashpartitioning\(board_id#\d+L, player#\d+, _seq_day#\d+, \d+\), REPARTITION_BY_COL", plan)
    assert len(big) >= 1
    assert "Window" in plan and "SinglePartition" not in plan


def test_todays_velocity_reads_a_time_range(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = _plan(Q.velocity_today(spark, tables("sf0.001")))
    scans = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert any("GreaterThanOrEqual(time_fetched" in s and "LessThanOrEqual(time_fetched" in s for s in scans)
    assert any("LessThan(time_fetched" in s for s in scans)


def test_top_k_uses_group_limit(spark):
    plan = _plan(Q.daily_top_adds(spark, tables("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_reports_prune_columns(spark):
    plan = _plan(Q.frequent_top_ten_players(spark, tables("sf0.001")))
    schema = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schema and all(set(s.split(",")) <= {"buzz_index:bigint", "player:string"} for s in schema)


def test_page_parse_is_narrow_and_cut_once(spark):
    df = Q.trend_snapshots(spark, tables("sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
    assert "Aggregate" not in plan and "Join" not in plan
    physical = _plan(df)
    assert "url" not in re.findall(r"ReadSchema: struct<([^>]*)>", physical)[0]


def test_copies_are_found_without_a_hash_table_of_the_rows(spark):
    for name in ("velocity", "rank_movers"):
        assert "HashAggregate" not in _plan(getattr(Q, name)(spark, tables("sf0.001"))), name


def _last_observations(spark):
    """Rows of three players, one listed twice at the same time, and each player's last one."""
    h = history_frame(spark, [
        (1, 2, "a", 10, "2026-11-03 10:00:00"), (1, 9, "a", None, "2026-11-03 10:00:00.000001"), (1, 1, "a", 30, "2026-11-03 10:00:00.000001"),
        (1, 3, "b", 5, "2026-11-02 23:59:59.999999"), (1, 1, "b", 7, "2026-11-01 12:00:00"), (2, 1, "a", 8, "1969-12-31 23:00:00")])
    return h, [(1, "a", None, dt.datetime(2026, 11, 3, 10, 0, 0, 1), 9), (1, "b", 5, dt.datetime(2026, 11, 2, 23, 59, 59, 999999), 3),
               (2, "a", 8, dt.datetime(1969, 12, 31, 23), 1)]


def test_last_observations_are_found_without_a_sort_of_the_rows(spark):
    h, last = _last_observations(spark)
    seeds = player_seeds(h, dt.datetime(2026, 11, 4))
    assert rows(seeds.select("board_id", "player", "_seq_seed.*")) == last
    assert "HashAggregate" in _plan(seeds) and "Sort" not in _plan(seeds)


def test_changes_of_pace_compute_velocity_once(spark, workdir):
    plan = _plan(Q.pace_changes(spark, tables("sf0.001"), workspace=workdir))
    assert "buzz_history" not in plan and "prev_time_fetched" not in plan


def test_partitions_follow_the_number_of_rows(spark, monkeypatch):
    h = history_frame(spark, [(b, i, f"p{i}", 10 * b + m * i, f"2026-11-0{d} 10:{m:02d}:00")
                              for b in (1, 2) for i in (1, 2, 3) for d in (3, 4) for m in range(0, 30, 5)])
    sent = spark.createDataFrame([(1, "p1", 1, 10, None, dt.datetime(2026, 11, 3, 10, 7))], "board_id long, player string, max_buzz_index long, max_daily_adds long, "
                                 "max_daily_apm decimal(18,2), time_fetched timestamp_ntz")
    trending = velocity(h).select("board_id", "player", "time_fetched", "buzz_index", "adds_per_minute")

    def results():
        return {"velocity": velocity(h), "moves": rank_movers(h), "peaks": LB.daily_peak_rate(velocity(h), 2, h.count()),
                "same_day": LB.daily_peak_rate_same_day(velocity(h), 2, h.count()), "outcomes": AL.alert_outcomes(sent, h),
                "cells": PU.trending_cells(trending, h)}

    expected = {name: rows(df) for name, df in results().items()}
    monkeypatch.setattr(sequence, "ROWS_PER_PARTITION", 4)
    for name, df in results().items():
        assert re.search(r"hashpartitioning\([^()]*, 18\), REPARTITION_BY_NUM", _plan(df)), name
        assert rows(df) == expected[name], name


def test_versions_of_velocity_are_compared_in_one_shuffle_by_board_and_day(spark):
    data = [(1, i, f"p{i}", 10 * m * i, f"2026-11-0{d} 10:{m:02d}:00") for i in (1, 2) for d in (3, 4) for m in (0, 5)]
    before, after = velocity(history_frame(spark, data)), velocity(history_frame(spark, [*data[1:], (2, 1, "p1", None, "2026-11-03 10:00:00")]))
    changes = velocity_changes(before, after)
    assert {(r["change"], r["board_id"], r["player"], str(r["time_fetched"])) for r in changes.collect()} == {
        ("removed", 1, "p1", "2026-11-03 10:00:00"), ("changed", 1, "p1", "2026-11-03 10:05:00"), ("added", 2, "p1", "2026-11-03 10:00:00")}
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", _plan(changes))
    assert any(re.match(r"board_id#\d+L, _day#\d+, ", k) for k in keys)
    assert not any("time_fetched" in k for k in keys)
