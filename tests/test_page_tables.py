"""Boards on pages with nested tables, spans, comments and scripts, and the grid of every table.

All pages are made up for the tests."""

import datetime as dt
import random
import re
from html.parser import HTMLParser

from rankpulse import schemas
from rankpulse.sources import grid
from rankpulse.sources import html as H

TIME = dt.datetime(2026, 11, 2, 10)
HEAD = "<tr><th>Player</th><th>Drops</th><th>Adds</th><th>Total</th></tr>"


def pages(spark, *htmls):
    return spark.createDataFrame([(i, 5, "u", TIME, 200, h) for i, h in enumerate(htmls)], schemas.BUZZ_PAGES)


def board(spark, html):
    rows = H.trend_page_rows(H.parse_trend_pages(pages(spark, html))).orderBy("buzz_index").collect()
    return [(r["player"], r["drops"], r["adds"], r["total"]) for r in rows]


def test_a_nested_table_stays_inside_its_cell(spark):
    html = (f"<table class='bz-trends'>{HEAD}<tr><td>Ann Lee<table><tr><td> Bos - PG</td></tr></table></td><td>1</td><td>2</td><td>3</td></tr>"
            "<tr><td>Bo Diaz</td><td>4</td><td>5</td><td>9</td></tr></table>")
    assert board(spark, html) == [("Ann Lee", 1, 2, 3), ("Bo Diaz", 4, 5, 9)]


def test_a_cell_that_spans_rows_shifts_no_other(spark):
    html = (f"<table class='bz-trends'>{HEAD}<tr><td>Ann Lee</td><td rowspan='2'>1</td><td>2</td><td>3</td></tr>"
            "<tr><td>Bo Diaz</td><td>9</td><td>10</td></tr></table>")
    assert board(spark, html) == [("Ann Lee", 1, 2, 3), ("Bo Diaz", 1, 9, 10)]


def test_a_cell_that_spans_columns_fills_them(spark):
    html = f"<table class='bz-trends'>{HEAD}<tr><td>Ann Lee</td><td COLSPAN=2>7</td><td>14</td></tr></table>"
    assert board(spark, html) == [("Ann Lee", 7, 7, 14)]


def test_tables_in_comments_and_scripts_do_not_count(spark):
    old = f"<table class='bz-trends'>{HEAD}<tr><td>Old Row</td><td>1</td><td>1</td><td>2</td></tr></table>"
    new = old.replace("Old Row", "New Row")
    for hidden in (f"<!-- {old} -->", f"<script>x = \"{old}<!--\"</script>", f"<STYLE>{old}</STYLE >"):
        assert board(spark, hidden + new) == [("New Row", 1, 1, 2)]
    assert board(spark, f"{new}<!-- never closed {old}") == [("New Row", 1, 1, 2)]


class Grid(HTMLParser):
    """A plain walk over well-formed pages: every table's filled places with tag and text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables, self.stack = [], []

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.stack.append({"n": len(self.tables), "row": -1, "grid": {}, "cell": None, "end": None})
            self.tables.append(self.stack[-1])
        elif tag == "tr":
            self.stack[-1]["row"] += 1
        elif tag in ("td", "th"):
            spans = {k: int(v) if re.fullmatch("[0-9]+", v or "") and int(v) else 1 for k, v in attrs}
            self.stack[-1]["cell"] = [tag, "", spans.get("colspan", 1), spans.get("rowspan", 1)]

    def handle_endtag(self, tag):
        top = self.stack[-1] if self.stack else None
        if tag in ("td", "th"):
            column, left = 0, top["cell"][2]
            while left:
                if (top["row"], column) not in top["grid"]:
                    for r in range(top["cell"][3]):
                        top["grid"][top["row"] + r, column] = top["cell"]
                    left -= 1
                column += 1
            top["cell"] = None
        elif tag in ("thead", "tbody", "table"):
            top["grid"] = {k: v for k, v in top["grid"].items() if k[0] <= top["row"]}
            if tag == "table":
                self.stack.pop()

    def handle_data(self, data):
        for table in self.stack:
            if table["cell"]:
                table["cell"][1] += data

    def cells(self):
        return {(t["n"], r, c, cell[0] == "th", " ".join(cell[1].split())) for t in self.tables for (r, c), cell in t["grid"].items()}


def made_up_table(rng, depth=0):
    def cell():
        tag, inner = rng.choice(["td", "td", "th"]), rng.choice(["", " a &amp; b ", "<b>x</b>\n y", "7&#160;8", "é"])
        if depth < 2 and rng.random() < 0.15:
            inner += made_up_table(rng, depth + 1) + " z"
        spans = rng.choice(["", "", "", " colspan=2", " rowspan='3'", ' ROWSPAN="2" colspan="3"', " colspan=0", " rowspan=x"])
        return f"<{tag}{spans}>{inner}</{tag}>"

    def rows():
        return "".join("<tr>" + "".join(cell() for _ in range(rng.randrange(4))) + "</tr>" for _ in range(rng.randrange(5)))

    return f"<table class='t{depth}'><thead>{rows()}</thead><tbody>{rows()}</tbody><tbody>{rows()}</tbody></table>"


def test_grids_match_a_plain_walk(spark):
    rng = random.Random(4)
    htmls = ["<p>none</p>", "", *("text " + made_up_table(rng) + "<br>" + made_up_table(rng) for _ in range(150))]
    found = {i: set() for i in range(len(htmls))}
    for r in H.table_cells(pages(spark, *htmls), "buzz").collect():
        found[r["page_id"]].add((r["table_index"], r["row_index"], r["col_index"], r["header"], r["text"]))
    for i, html in enumerate(htmls):
        walk = Grid()
        walk.feed(html)
        assert found[i] == walk.cells(), html


def test_missing_end_tags_are_implied():
    flat = grid.flatten_tables("<table><tr><td>a<td rowspan=2>b<tr><td>c<table class=x><td>d")
    assert flat == ("<table><tr><td>a</td><td>b</td></tr><tr><td>cd</td><td>b</td></tr></table>"
                    "<table class=x><tr><td>d</td></tr></table>")


def test_flat_pages_pass_unchanged(spark):
    html = "<p>x</p><table><tr><td>1</td></tr></table><table><tr><th colspan=2>2</th></tr></table>"
    assert H.with_flat_tables(pages(spark, html, None)).select("html").collect() == [(html,), (None,)]
