"""Queries without reference SQL, checked against plain Python over the same tables: the page
parsers and the ingest rules against an html.parser walk, the approximate reports against
their stated error bounds."""

import html as htmllib
import re
from collections import defaultdict
from html.parser import HTMLParser

from conftest import tables

from rankpulse.plans import queries as Q


class _Walk(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables, self.cur, self.row, self.cell = [], None, None, None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.cur = {"class": dict(attrs).get("class"), "rows": []}
            self.tables.append(self.cur)
        elif tag == "tr" and self.cur is not None:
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


def _tables(h):
    w = _Walk()
    w.feed(h)
    return w.tables


def _count(v):
    v = (v or "").strip().replace(",", "")
    return int(v) if re.fullmatch(r"[+-]?\d+", v) else None


def _round_half_even_3(x):
    import numpy as np

    return float(np.round(x, 3)) * 100


def _trend_rows(page):
    """(buzz_index, player, team_position, drops, adds, pct, total) of a usable page, or None."""
    if page.status != 200 or page.html is None:
        return None
    ts = [t for t in _tables(page.html) if t["class"] and "bz-trends" in t["class"].split()]
    if not ts:
        return None
    t = ts[0]
    head_row = next(r for r in t["rows"] if r and all(c[0] == "th" for c in r))
    head = [re.sub(r"\s+", " ", re.sub("[\\ue000-\\uf8ff]", "", c[1])).strip().lower() for c in head_row]
    body = [r for r in t["rows"] if any(c[0] == "td" for c in r)]
    cells = [dict(zip(head, (c[1].strip() for c in r))) for r in body]
    total = sum(_count(c.get("total")) or 0 for c in cells)
    out = []
    for i, c in enumerate(cells, start=1):
        raw = c["player"]
        m = re.search(r"\w{2,3}\s-\s[A-Z,]+", raw)
        name = re.sub(r"\s\w{2,3}\s-.+", "", re.sub(r".+Notes?\s+", "", raw))
        adds = _count(c.get("adds"))
        pct = None if adds is None or total == 0 else _round_half_even_3(adds / total)
        out.append((i, name, m.group(0) if m else None, _count(c.get("drops")), adds, pct,
                    _count(c.get("total"))))
    return out


def _pages(spark, d, name):
    return spark.read.parquet(f"{d}/{name}.parquet").collect()


def test_trend_snapshots_all_columns(spark):
    d = tables("odd")
    got = {(r.page_id, r.buzz_index): (r.player, r.team_position, r.drops, r.adds,
                                       r.pct_of_total_adds, r.total)
           for r in Q.trend_snapshots(spark, d).collect()}
    expect = {}
    for p in _pages(spark, d, "buzz_pages"):
        for i, name, tp, drops, adds, pct, total in _trend_rows(p) or []:
            expect[(p.page_id, i)] = (name, tp, drops, adds, pct, total)
    assert got.keys() == expect.keys()
    for k, v in expect.items():
        g = got[k]
        assert g[:4] == v[:4] and g[5] == v[5], k
        assert (g[4] is None and v[4] is None) or abs(g[4] - v[4]) < 1e-9, k


def test_quarantine_reasons(spark):
    d = tables("odd")
    got = {(r.kind, r.page_id): r.reason for r in Q.page_quarantine(spark, d).collect()}
    expect = {}
    for p in _pages(spark, d, "buzz_pages"):
        if p.status != 200:
            expect[("buzz", p.page_id)] = "status"
        elif p.html is None:
            expect[("buzz", p.page_id)] = "no_html"
        elif _trend_rows(p) is None:
            expect[("buzz", p.page_id)] = "no_table"
        elif not _trend_rows(p):
            expect[("buzz", p.page_id)] = "no_rows"
    for p in _pages(spark, d, "agent_pages"):
        if p.status != 200:
            expect[("agent", p.page_id)] = "status"
        elif p.html is None:
            expect[("agent", p.page_id)] = "no_html"
        elif len(_tables(p.html)) < 2:
            expect[("agent", p.page_id)] = "no_table"
        elif not any(any(c[0] == "td" for c in r) for t in _tables(p.html)[:2] for r in t["rows"]):
            expect[("agent", p.page_id)] = "no_rows"
    assert got == expect


def test_agent_rows(spark):
    d = tables("odd")
    got = {(r.page_id, r.row_pos): (r.player, r.name, r.type, r.pct_rost)
           for r in Q.free_agent_page_ingest(spark, d).collect()}
    stored = {(r.league_id, r.time_fetched) for r in
              spark.read.parquet(f"{d}/free_agent_polls.parquet").select("league_id", "time_fetched").collect()}
    expect = {}
    for p in _pages(spark, d, "agent_pages"):
        if p.status != 200 or p.html is None or (p.league_id, p.time_fetched) in stored:
            continue
        ts = _tables(p.html)
        if len(ts) < 2:
            continue
        heads, bodies = [], []
        for t in ts[:2]:
            hrows = [r for r in t["rows"] if r and all(c[0] == "th" for c in r)]
            heads.append([c[1].strip() for c in hrows[-1]])
            bodies.append([[c[1].strip() for c in r] for r in t["rows"] if any(c[0] == "td" for c in r)])
        for i in range(max(len(bodies[0]), len(bodies[1]))):
            cell = {}
            for h, b in zip(heads, bodies):
                if i < len(b):
                    for k, v in zip(h, b[i]):
                        cell.setdefault(k, v)
            player = cell.get("Player")
            toks = player.split(" ") if player is not None else []
            name = f"{toks[0]} {toks[1][0]}." if len(toks) > 1 and toks[1] else None
            pct = cell.get("%ROST")
            pct = float(pct) if pct is not None and re.fullmatch(r"[+-]?\d+(\.\d*)?", pct) else None
            expect[(p.page_id, i)] = (player, name, cell.get("type"), pct)
    assert got == expect


def test_backfill_keeps_changed_page_snapshots(spark):
    d = tables("sf0.001")
    snaps = defaultdict(list)
    import datetime as dt

    for p in _pages(spark, d, "buzz_pages"):
        rows = _trend_rows(p)
        if rows:
            t = p.time_fetched
            t = (t + dt.timedelta(microseconds=500000)).replace(microsecond=0)
            snaps[p.board_id].append((t, p.page_id, [r[4] for r in rows], rows))
    expect = set()
    for board, pages in snaps.items():
        prev = None
        for t, pid, vec, rows in sorted(pages, key=lambda x: (x[0], x[1])):
            if vec != prev:
                expect |= {(board, t, r[0], r[1], r[4]) for r in rows}
            prev = vec
    got = {(r.board_id, r.time_fetched, r.buzz_index, r.player, r.adds)
           for r in Q.trend_history_backfill(spark, d).collect()}
    assert got == expect


def test_quantiles_meet_the_rank_rule(spark):
    d = tables("sf0.01")
    vel = Q.velocity(spark, d).where("adds_per_minute IS NOT NULL").select(
        "board_id", "time_fetched", "adds_per_minute").collect()
    groups = defaultdict(list)
    for r in vel:
        groups[(r.board_id, r.time_fetched.date())].append(r.adds_per_minute)
    for r in Q.daily_rate_quantiles_approx(spark, d).collect():
        vals = sorted(groups[(r.board_id, r.date)])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            assert sum(x < v for x in vals) <= (q + 0.01) * n
            assert sum(x <= v for x in vals) >= (q - 0.01) * n


def test_distinct_players_within_five_percent(spark):
    import pyspark.sql.functions as F

    d = tables("sf0.1")
    true = {r.date: r.n for r in spark.read.parquet(f"{d}/buzz_history.parquet").groupBy(
        F.to_date("time_fetched").alias("date")).agg(F.count_distinct("player").alias("n")).collect()}
    assert true
    for r in Q.daily_distinct_players_approx(spark, d).collect():
        assert abs(r.distinct_players - true[r.date]) <= 0.05 * true[r.date]


def test_outboxes_hold_the_alerts(spark):
    d = tables("sf0.01")
    box = Q.trend_alert_outbox(spark, d).collect()
    alerts = Q.trend_alert_run(spark, d).collect()
    assert sum(b.alerts for b in box) == len(alerts)
    assert {(b.board_id, v.player) for b in box for v in b.body.values()} == {
        (a.board_id, a.player) for a in alerts}
    fbox = Q.free_agent_alert_outbox(spark, d).collect()
    falerts = Q.free_agent_alert_run(spark, d).collect()
    assert {(b.league_id, int(k), v.name) for b in fbox for k, v in b.body.items()} == {
        (a.league_id, a.row_pos, a.name) for a in falerts}
    assert all(b.subject == "Free Agent Alert" for b in fbox) and all(b.subject == "Buzz Alert" for b in box)


def test_entities_decode_like_html_unescape():
    assert htmllib.unescape("D&#39;Dikvek &amp; Co") == "D'Dikvek & Co"
