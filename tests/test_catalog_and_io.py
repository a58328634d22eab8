"""SQL views over the derived relations, report ordering, CSV sent lists and pruned reads.

Rows built here are made up for the tests.
"""

import datetime as dt
import os

from conftest import history_frame, tables

from rankpulse import schemas
from rankpulse.operators.leaderboards import report_order
from rankpulse.plans import queries as Q
from rankpulse.plans.catalog import register_views
from rankpulse.plans.free_agent import import_sent_lists
from rankpulse.sources import sinks
from rankpulse.sources.tables import read_named

T = dt.datetime.fromisoformat


def test_views_stack_in_sql(spark):
    h = read_named(spark, tables("sf0.001"), "buzz_history")
    as_of = h.agg({"time_fetched": "max"}).first()[0]
    names = register_views(h, as_of, prefix="t_")
    assert set(names) == {"t_snapshots", "t_velocity", "t_trending_today", "t_daily_top_adds",
                          "t_daily_peak_rate"}
    n = spark.sql("SELECT count(*) FROM t_trending_today t JOIN t_velocity v USING (board_id, player)").first()[0]
    assert n > 0


def test_report_order(spark):
    df = spark.createDataFrame([("B", 5, 1.0), ("A", 5, 1.0), ("C", 9, 0.5), ("D", None, 3.0)],
                               "player string, adds int, rate double")
    assert [r.player for r in report_order(df, "adds", "rate").collect()] == ["C", "A", "B", "D"]


def test_sent_lists_survive_csv(spark, workdir):
    at = T("2024-01-08 07:00:00.123456")
    names = ["Ann L.", " Zo\u00eb, \"Z\" ", "back\\slash", "back\\", "two\nlines", "win\r\nlines", "NA", "null", "#1", "'", '"', None]
    data = [(7, n, 45.123456789012345, at) for n in names] + [(8, "Bob", 0.1 + 0.2, at), (9, None, None, T("2024-01-08 07:00:00"))]
    made_odd = data + [(8, "", float("nan"), at)]
    assert sinks.read_sent_lists(spark, f"{workdir}/missing").count() == 0
    sinks.write_sent_lists(spark.createDataFrame(made_odd, schemas.SENT_LISTS), f"{workdir}/csv")
    table = sinks.sent_lists_table(spark, f"{workdir}/sent")
    back = sorted(map(tuple, import_sent_lists(f"{workdir}/csv", table).collect()), key=repr)
    assert back == sorted([*data, (8, None, None, at)], key=repr)
    assert table.versions() == [1]


def test_default_sql_over_a_folder_without_tables(spark, workdir):
    assert Q.report_sql(spark, workdir).columns == ["board_id", "date", "player", "max_adds", "adds_rank", "peak_rate", "rate_rank"]
    assert Q.report_sql(spark, workdir, "SELECT count(*) AS n FROM sent_lists").first()["n"] == 0


def test_store_reads_prune_days(spark, workdir):
    h = history_frame(spark, [(1, 1, "A", 5, "2024-01-01 10:00:00"), (1, 1, "A", 9, "2024-01-02 10:00:00"),
                              (2, 1, "B", 1, "2024-01-03 10:00:00")])
    store = sinks.history_store(spark, f"{workdir}/h")
    store.append(h)
    days = sorted(n for n in os.listdir(f"{workdir}/h") if n.startswith("fetch_date="))
    assert days == ["fetch_date=2024-01-01", "fetch_date=2024-01-02", "fetch_date=2024-01-03"]
    got = store.read(since=T("2024-01-02 00:00:00"), until=T("2024-01-02 23:59:59"))
    assert [r.adds for r in got.collect()] == [9]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(fetch_date" in plan
