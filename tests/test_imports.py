"""Imports of page archives and database exports, and the repair of stored names."""

import datetime as dt
import json
import os

import duckdb
import pytest
from conftest import history_frame, rows, tables

from rankpulse import schemas
from rankpulse.operators.names import HISTORY_NAME_REPAIR_SQL, changed_names
from rankpulse.plans import imports
from rankpulse.plans import queries as Q
from rankpulse.sources import sinks
from rankpulse.sources.archive import archive_files
from rankpulse.sources.exports import read_export, write_export

# Made-up pages: empty, every kind of line break, outer white space, unusual characters.
PAGES = ["", "\r\n a \n\r\t\u0085  ", "<p>é\U0001f3c0\x00﻿</p>", "﻿x\n", "\n"]


def save_archive(folder):
    out = []
    for i, html in enumerate(PAGES):
        at = dt.datetime(2026, 11, 1 + i // 2, 23, 59, 59, 999999 - i)
        day = f"{folder}/fetch_date={at.date()}"
        os.makedirs(day, exist_ok=True)
        with open(f"{day}/{i}.html", "wb") as f:
            f.write(html.encode())
        row = {"page_id": i, "board_id": i % 2, "url": 'https://a.example/"\\\n?q=é', "status": 200 + i, "time_fetched": str(at),
               "bytes": len(html.encode())}
        with open(f"{day}/pages.json", "a") as f:
            f.write(json.dumps(row) + "\n")
        out.append((i, i % 2, row["url"], row["status"], at, html))
    return out


def test_page_archive_keeps_every_character(spark, workdir):
    saved = save_archive(f"{workdir}/archive")
    got = Q.page_archive_import(spark, f"{workdir}/archive", dt.date(2026, 11, 2), dt.date(2026, 11, 2), workdir)
    assert rows(got) == saved[2:4]
    assert rows(Q.page_archive_import(spark, f"{workdir}/archive", workspace=workdir)) == saved[:2] + saved[4:]
    assert Q.page_archive_import(spark, f"{workdir}/archive", workspace=workdir).count() == 0
    stored = sinks.pages_store(spark, f"{workdir}/buzz_pages").read()
    assert rows(stored, ["page_id", "board_id", "url", "status", "time_fetched", "html"]) == saved


def test_a_page_without_its_line_is_not_saved_yet(spark, workdir):
    saved = save_archive(f"{workdir}/archive")
    with open(f"{workdir}/archive/fetch_date=2026-11-01/99.html", "w") as f:
        f.write("cut o")
    assert rows(Q.page_archive_import(spark, f"{workdir}/archive", workspace=workdir)) == saved


def test_an_archive_is_read_a_few_days_at_a_time(spark, workdir, monkeypatch):
    """So that no listing of files grows with the whole archive."""
    listed = []
    monkeypatch.setattr(imports, "archive_files", lambda s, location, days: listed.append(days) or archive_files(s, location, days))
    monkeypatch.setattr(imports.day_portions, "__defaults__", (3,))
    saved = save_archive(f"{workdir}/archive")
    assert rows(Q.page_archive_import(spark, f"{workdir}/archive", workspace=workdir)) == saved
    assert listed == [[dt.date(2026, 11, 1)], [dt.date(2026, 11, 2), dt.date(2026, 11, 3)]]


def test_an_archive_without_pages(spark, workdir):
    os.makedirs(f"{workdir}/archive")
    assert Q.page_archive_import(spark, f"{workdir}/archive", workspace=workdir).count() == 0


NAMES = [None, "", " ", "NULL", "\\N", "N", "\\", "\\\\", "a\tb", "a\nb", "\n", "\n\n", "\\\n", "x\r\ny", "\r", '"q"', "é ", "a\\\tb\\",
         "1\t2\t3\n4\t5", "a" * 7_000 + "\\\n" * 3]


@pytest.mark.parametrize("block", ["128m", "64"])
def test_exports_survive_a_round_trip(spark, workdir, block):
    """Also when a file is cut into blocks that are shorter than its lines."""
    at = dt.datetime(2026, 11, 2, 8, 0, 0, 1)
    data = [(i % 2, i, name, other, None, -i, 1 / (i + 3), 1 << 60, at) for i, name in enumerate(NAMES) for other in (name, "\n")]
    data.append(data[5])
    history = spark.createDataFrame(data, schemas.BUZZ_HISTORY)
    write_export(history.coalesce(1), f"{workdir}/h")
    ledger = spark.createDataFrame([(1, n, 3, 4, None, at) for n in NAMES], schemas.BUZZ_ALERTS_SENT)
    write_export(ledger.coalesce(1), f"{workdir}/l")
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000" if block == "64" else block)
    spark.conf.set("spark.sql.files.openCostInBytes", block if block == "64" else "4m")
    try:
        assert rows(read_export(spark, f"{workdir}/h", schemas.BUZZ_HISTORY)) == rows(history)
        assert rows(read_export(spark, f"{workdir}/l", schemas.BUZZ_ALERTS_SENT)) == rows(ledger)
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_trend_run_goes_on_from_an_imported_history(spark, workdir):
    d = tables("sf0.001")
    for name, schema in (("buzz_history", schemas.BUZZ_HISTORY), ("buzz_alerts_sent", schemas.BUZZ_ALERTS_SENT)):
        write_export(spark.read.schema(schema).parquet(f"{d}/{name}.parquet"), f"{workdir}/exports/{name}")
    imported = Q.history_import(spark, f"{workdir}/exports", workdir)
    stored = rows(spark.read.schema(schemas.BUZZ_HISTORY).parquet(f"{d}/buzz_history.parquet"))
    assert rows(imported) == stored
    os.makedirs(f"{workdir}/new")
    os.symlink(f"{d}/buzz_pages.parquet", f"{workdir}/new/buzz_pages.parquet")
    assert rows(Q.trend_run(spark, f"{workdir}/new", workspace=workdir)) == rows(Q.trend_run(spark, d))
    with pytest.raises(ValueError):
        Q.history_import(spark, f"{workdir}/exports", workdir)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_name_repair_matches_reference_sql(spark, workdir, scale):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW buzz_history AS SELECT * FROM read_parquet('{tables(scale)}/buzz_history.parquet')")
    expected = con.execute(HISTORY_NAME_REPAIR_SQL).fetchall()
    got = Q.history_name_repair(spark, tables(scale), workdir)
    assert expected and rows(got) == sorted(expected, key=repr)
    repaired = sinks.history_store(spark, f"{workdir}/buzz_history").read()
    assert repaired.count() == con.execute("SELECT count(*) FROM (SELECT DISTINCT * FROM buzz_history)").fetchone()[0]
    assert changed_names(repaired).count() == 0


def test_repaired_names(spark):
    names = ["Ann Lee", "Ann Lee ", " Ann \t Lee", "Ann Lee ABCD - PG,SG Sat 7:00 pm", "Zoë ÉRT - C\nx", "Ann Lee ABCDE - PG", " ", None]
    got = changed_names(history_frame(spark, [(1, i, n, 1, "2026-11-02 08:00:00") for i, n in enumerate(names)]))
    assert rows(got, ["buzz_index", "player", "team_position"]) == [
        (1, "Ann Lee", "Bos - PG"), (2, "Ann Lee", "Bos - PG"), (3, "Ann Lee", "ABCD - PG,SG"), (4, "Zoë", "ÉRT - C"), (6, None, "Bos - PG")]
