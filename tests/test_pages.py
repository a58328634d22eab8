"""Page parsing: rendered boards round-trip to their rows, and the regex parser agrees with a
plain html.parser walk over every fetched page of the small tables.

Boards, pages and player names built here are made up for the tests.
"""

import datetime as dt
import html as htmllib
import re
from html.parser import HTMLParser

from conftest import tables

from rankpulse import schemas
from rankpulse.plans import queries as Q
from rankpulse.sources import html as H

T = dt.datetime.fromisoformat


def _render_board(rows, extra_col=False, decoy=True):
    head = ["Player", "Adds  Drops", "Drops", "Adds", "Trades"] + (["Waivers"] if extra_col else []) + ["Total"]
    th = "".join(f"<th>{h}</th>" for h in head)
    body = ""
    for cell, drops, adds, trades, total in rows:
        cells = [htmllib.escape(cell), "70% / 30%", drops, adds, trades] + (["3"] if extra_col else []) + [total]
        body += "<tr>" + "".join(f"<td>\n  {c}\n  </td>" for c in cells) + "</tr>"
    d = '<table class="news-feed"><tr><th>Headline</th></tr><tr><td>x</td></tr></table>' if decoy else ""
    return (f"<html><body>{d}<TABLE Class='Tst-table bz-trends Table'><thead><tr>{th}</tr></thead>"
            f"<tbody>{body}</tbody></table></body></html>")


def test_rendered_board_round_trip(spark):
    rows = [("Player Note Ann Lee Bos - PG,SG Fri 7:00 pm", "10", "150", "0", "160"),
            ("No new player Notes Bo Diaz Jr. NY - C", "16", "24", "0", "40"),
            ("Cy O'Neil-Ray GS - SF,PF", "199", "1", "0", "200"),
            ("Dee Fox", "--", "--", "0", "--"),
            ("Eve Ng", "&#49;2", "1&#44;000", "0", "&nbsp;1,012&#160;")]
    pages = spark.createDataFrame([
        (1, 5, "u", T("2024-01-01 10:00:00.6"), 200, _render_board(rows)),
        (2, 5, "u", T("2024-01-01 10:05:00"), 200, _render_board(rows, extra_col=True)),
        (3, 5, "u", T("2024-01-01 10:10:00"), 503, None),
        (4, 5, "u", T("2024-01-01 10:15:00"), 200, "<html><table class='news-feed'></table></html>"),
    ], schemas.BUZZ_PAGES)
    parsed = H.parse_trend_pages(pages)
    got = {(r.page_id, r.buzz_index): r for r in H.trend_page_rows(parsed).collect()}
    assert len(got) == 10
    e = got[(1, 5)]
    assert (e.player, e.drops, e.adds, e.total) == ("Eve Ng", 12, 1000, 1012)
    for pid in (1, 2):
        a, b, c, d = (got[(pid, i)] for i in (1, 2, 3, 4))
        assert (a.player, a.team_position, a.adds, a.total) == ("Ann Lee", "Bos - PG,SG", 150, 160)
        assert abs(a.pct_of_total_adds - 150 / 1412 * 100) < 0.05
        assert (b.player, b.team_position) == ("Bo Diaz Jr.", "NY - C")
        assert c.player == "Cy O'Neil-Ray"
        assert (d.player, d.team_position, d.adds, d.total, d.pct_of_total_adds) == ("Dee Fox", None, None, None, None)
    assert got[(1, 1)].time_fetched == T("2024-01-01 10:00:01")
    reasons = {r.page_id: r.reason for r in Q.TJ.trend_quarantine(parsed).collect()}
    assert reasons == {3: "status", 4: "no_table"}


class _Tables(HTMLParser):
    """Reference walk: every table, its class, and its rows of cell texts."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables, self.cur, self.row, self.cell, self.depth = [], None, None, None, 0

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.cur = {"class": dict(attrs).get("class"), "trs": 0, "rows": []}
            self.tables.append(self.cur)
        elif tag == "tr" and self.cur is not None:
            self.cur["trs"] += 1
            self.row = []
            self.cur["rows"].append(self.row)
        elif tag in ("td", "th") and self.row is not None:
            self.cell = [tag, ""]
            self.row.append(self.cell)

    def handle_endtag(self, tag):
        if tag in ("td", "th"):
            self.cell = None

    def handle_data(self, data):
        if self.cell is not None:
            self.cell[1] += data


def _walk(h):
    p = _Tables()
    p.feed(h)
    return p.tables


def test_inventory_matches_html_parser(spark):
    for scale in ("sf0.001", "odd"):
        inv = {(r.kind, r.page_id, r.table_index): (r["class"], r.rows)
               for r in Q.page_table_inventory(spark, tables(scale)).collect()}
        expect = {}
        for kind, name, src in (("buzz", "buzz_pages", "board_id"), ("agent", "agent_pages", "league_id")):
            for r in spark.read.parquet(f"{tables(scale)}/{name}.parquet").collect():
                if r.html is None:
                    continue
                for i, t in enumerate(_walk(r.html)):
                    expect[(kind, r.page_id, i)] = (t["class"], t["trs"])
        assert inv == expect


def test_trend_rows_match_html_parser(spark):
    d = tables("odd")
    got = {(r.page_id, r.buzz_index): (r.player, r.adds, r.total)
           for r in Q.trend_snapshots(spark, d).collect()}
    expect = {}
    for r in spark.read.parquet(f"{d}/buzz_pages.parquet").collect():
        if r.status != 200 or r.html is None:
            continue
        ts = [t for t in _walk(r.html) if t["class"] and "bz-trends" in t["class"].split()]
        if not ts:
            continue
        head = [re.sub(r"\s+", " ", re.sub("[\\ue000-\\uf8ff]", "", c[1])).strip().lower()
                for c in ts[0]["rows"][0]]
        body = [row for row in ts[0]["rows"] if any(c[0] == "td" for c in row)]
        for i, row in enumerate(body, start=1):
            cell = dict(zip(head, (c[1].strip() for c in row)))

            def num(v):
                v = (v or "").replace(",", "")
                return int(v) if re.fullmatch(r"[+-]?\d+", v) else None

            raw = cell["player"]
            name = re.sub(r"\s\w{2,3}\s-.+", "", re.sub(r".+Notes?\s+", "", raw))
            expect[(r.page_id, i)] = (name, num(cell.get("adds")), num(cell.get("total")))
    assert got == expect


def test_agent_rows_pair_tables_by_position(spark):
    t1 = ("<table><thead><tr><th colspan='5'>Players</th></tr><tr><th>Player</th><th>type</th>"
          "<th>action</th><th>opp</th><th>STATUS</th></tr></thead><tbody>"
          "<tr><td>Ann Lee Bos PG</td><td>FA</td><td>+</td><td>@x</td><td>1</td></tr>"
          "<tr><td>Zonshan D&#39;Dikvek Obr G</td><td>WA</td><td>+</td><td>@x</td><td>1</td></tr>"
          "<tr><td>Solo</td><td>FA</td><td>+</td><td>@x</td><td>1</td></tr></tbody></table>")
    t2 = ("<table><thead><tr><th colspan='3'>Season</th></tr><tr><th>%ROST</th><th>+/-</th>"
          "<th>AVG</th></tr></thead><tbody><tr><td>45.0</td><td>+1</td><td>2</td></tr>"
          "<tr><td>--</td><td>+1</td><td>2</td></tr></tbody></table>")
    pages = spark.createDataFrame([
        (1, 9, "u", T("2024-01-15 07:00:00"), 200, f"<html>{t1}{t2}</html>"),
        (2, 9, "u", T("2024-01-15 17:00:00"), 200, "<html><form class='login'></form></html>"),
        (3, 9, "u", T("2024-01-15 18:00:00"), 502, None),
    ], schemas.AGENT_PAGES)
    parsed = H.parse_agent_pages(pages)
    got = [(r.row_pos, r.player, r.name, r.type, r.pct_rost)
           for r in H.agent_page_rows(parsed).orderBy("row_pos").collect()]
    assert got == [(0, "Ann Lee Bos PG", "Ann L.", "FA", 45.0),
                   (1, "Zonshan D'Dikvek Obr G", "Zonshan D.", "WA", None),
                   (2, "Solo", None, "FA", None)]
    reasons = {r.page_id: r.reason for r in Q.FAJ.agent_quarantine(parsed).collect()}
    assert reasons == {2: "no_table", 3: "status"}


def test_agent_pages_of_the_tables(spark):
    d = tables("odd")
    got = Q.free_agent_page_ingest(spark, d)
    assert got.count() > 0
    assert got.where("row_pos IS NULL OR league_id IS NULL").count() == 0


def test_header_drift_sees_added_column(spark):
    drift = Q.header_drift(spark, tables("odd"))
    layouts = {tuple(r.headers) for r in drift.collect()}
    assert ("player", "adds drops", "drops", "adds", "trades", "total") in layouts
