"""Jobs that write: reruns append and send nothing, versions stay readable, repairs touch only
the affected board-days."""

import os

from conftest import tables
from pyspark.sql import functions as F

from rankpulse.plans import queries as Q
from rankpulse.schemas import HISTORY_COLUMNS
from rankpulse.sources import sinks


def test_trend_ingest_rerun_appends_nothing(spark, workdir):
    d = tables("sf0.001")
    first = Q.trend_page_ingest(spark, d, workspace=workdir)
    assert first.count() > 0
    again = Q.trend_page_ingest(spark, d, workspace=workdir)
    assert again.count() == 0
    store = sinks.history_store(spark, f"{workdir}/buzz_history")
    assert store.read_managed().count() == first.count()
    assert any(n.startswith("fetch_date=") for n in os.listdir(f"{workdir}/buzz_history"))
    assert os.listdir(f"{workdir}/quarantine")
    parsed = [spark.read.parquet(f"{workdir}/runs/{run}/parsed").count() for run in os.listdir(f"{workdir}/runs")]
    assert sorted(parsed) == [0, spark.read.parquet(f"{d}/buzz_pages.parquet").count()]  # each page once


def test_trend_alert_run_is_once_per_day(spark, workdir):
    d = tables("sf0.01")
    first = Q.trend_alert_run(spark, d, workspace=workdir)
    n = first.count()
    assert n > 0
    outboxes = os.listdir(f"{workdir}/outbox/trend")
    assert Q.trend_alert_run(spark, d, workspace=workdir).count() == 0
    assert os.listdir(f"{workdir}/outbox/trend") == outboxes
    ledger = sinks.ledger_store(spark, f"{workdir}/buzz_alerts_sent").read_managed()
    assert ledger.count() == n
    assert os.listdir(f"{workdir}/outbox/trend")


def test_trend_run_then_rerun(spark, workdir):
    d = tables("sf0.001")
    first = Q.trend_run(spark, d, workspace=workdir)
    ledger = sinks.ledger_store(spark, f"{workdir}/buzz_alerts_sent").read_managed()
    assert ledger.count() == first.count()
    quarantined = spark.read.parquet(f"{workdir}/quarantine").count()
    assert Q.trend_run(spark, d, workspace=workdir).count() == 0
    assert spark.read.parquet(f"{workdir}/quarantine").count() == quarantined > 0


def test_free_agent_alerts_version_the_sent_list(spark, workdir):
    d = tables("sf0.01")
    alerts = Q.free_agent_alert_run(spark, d, workspace=workdir)
    n = alerts.count()
    table = sinks.sent_lists_table(spark, f"{workdir}/sent_lists", f"{d}/sent_lists.parquet")
    if n:
        assert table.versions() == [1]
        assert table.read(0).count() == spark.read.parquet(f"{d}/sent_lists.parquet").count()
    assert Q.free_agent_alert_run(spark, d, workspace=workdir).count() == 0
    Q.free_agent_run(spark, d, workspace=workdir)
    assert Q.free_agent_run(spark, d, workspace=workdir).count() == 0


def test_late_repair_replaces_only_affected_days(spark, workdir):
    d = tables("sf0.01")
    out = Q.history_late_repair(spark, d, workspace=workdir)
    affected = {(r.board_id, r.date) for r in
                out.select("board_id", F.to_date("time_fetched").alias("date")).distinct().collect()}
    assert affected
    store = sinks.history_store(spark, f"{workdir}/buzz_history", [f"{d}/buzz_history.parquet"])
    after = store.read().withColumn("date", F.to_date("time_fetched"))
    before = Q._t(spark, d, "buzz_history").withColumn("date", F.to_date("time_fetched"))
    keys = spark.createDataFrame(sorted(affected), "board_id long, date date")
    untouched_after = after.join(keys, ["board_id", "date"], "left_anti").select(*HISTORY_COLUMNS)
    untouched_before = before.join(keys, ["board_id", "date"], "left_anti").select(*HISTORY_COLUMNS)
    assert untouched_after.exceptAll(untouched_before).count() == 0
    assert untouched_before.exceptAll(untouched_after).count() == 0


def test_ingest_in_steps_equals_one_ingest(spark, workdir):
    """Pages ingested in three time slices, each run seeded by the saved board state, store
    the same rows as one run over all pages."""
    d = tables("sf0.001")
    pages = Q._t(spark, d, "buzz_pages")
    cuts = sorted(r[0] for r in pages.select("time_fetched").distinct().collect())
    marks = [cuts[len(cuts) // 3], cuts[2 * len(cuts) // 3], cuts[-1]]
    store = sinks.history_store(spark, f"{workdir}/buzz_history", [f"{d}/buzz_history.parquet"])
    from rankpulse.plans.trend import ingest_trend_pages

    for m in marks:
        ingest_trend_pages(pages, store, workdir, as_of=m)
    once = Q.trend_page_ingest(spark, d)
    stepped = store.read_managed()
    assert sorted(map(tuple, stepped.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)


def test_late_repair_twice_changes_nothing(spark, workdir):
    d = tables("sf0.001")
    from rankpulse.plans.trend import repair_late_pages

    store = sinks.history_store(spark, f"{workdir}/buzz_history")
    store.append(Q._t(spark, d, "buzz_history"))
    pages = Q._t(spark, d, "buzz_pages")
    first = sorted(map(tuple, repair_late_pages(pages, store, workdir).collect()), key=repr)
    table_after_first = sorted(map(tuple, store.read_managed().collect()), key=repr)
    second = sorted(map(tuple, repair_late_pages(pages, store, workdir).collect()), key=repr)
    assert sorted(map(tuple, store.read_managed().collect()), key=repr) == table_after_first
    assert set(second) <= set(first)


def test_overlapping_ingests_leave_no_stale_state(spark, workdir, monkeypatch):
    """While one run has read the history but not saved its board state, another stores a newer
    snapshot. The next run must compare with that one."""
    import datetime as dt

    from rankpulse import schemas
    from rankpulse.plans import trend as TJ

    def page(i, minute, adds):  # made up for the test
        head = "".join(f"<th>{h}</th>" for h in ("Player", "Drops", "Adds", "Total"))
        cells = "".join(f"<td>{c}</td>" for c in ("Ann Lee Bos - PG", 1, adds, adds + 1))
        return (i, 5, "u", dt.datetime(2026, 11, 2, 12, minute), 200, f"<table class='bz-trends'><tr>{head}</tr><tr>{cells}</tr></table>")

    def ingest(*pages):
        return TJ.ingest_trend_pages(spark.createDataFrame(list(pages), schemas.BUZZ_PAGES), store, workdir)

    store, save = sinks.history_store(spark, f"{workdir}/buzz_history"), TJ.save_board_state
    ingest(page(1, 0, 10))

    def save_after_another_run(*state):
        monkeypatch.setattr(TJ, "save_board_state", save)
        assert ingest(page(3, 10, 30)).count() == 1
        save(*state)

    monkeypatch.setattr(TJ, "save_board_state", save_after_another_run)
    assert ingest(page(2, 5, 20)).count() == 1
    assert ingest(page(4, 15, 30)).count() == 0  # unchanged since minute 10
    assert ingest(page(5, 20, 20)).count() == 1
    assert sorted(r["adds"] for r in store.read().collect()) == [10, 20, 20, 30]
