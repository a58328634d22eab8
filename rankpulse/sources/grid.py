"""Tables with nested tables or cells that span rows, rewritten as flat ones.

The page parser cuts flat tables with regular expressions. This scanner turns any page into
such tables: one after another, in the order of their opening tags, each cell repeated where it
spans several rows or columns. A nested table becomes a table of its own, and its text stays part of the
cell around it. Missing end tags of cells and rows are implied.
"""

import re

TAG = re.compile(r"<(/?)(table|thead|tbody|tfoot|tr|td|th)(?![^\s/>])([^>]*)>", re.I)
ANY_TAG = re.compile("<[^>]*>")
SPAN = r"(?is)(?:^|\s){}\s*=\s*[\"']?\s*([0-9]+)\s*(?=[\"'\s/>]|$)"
COLSPAN, ROWSPAN = SPAN.format("colspan"), SPAN.format("rowspan")
WIDEST = 1000  # as browsers read it, a cell spans no more columns than this
GAP = "<td data-gap>"  # a place that no cell fills, to the left of one that is filled


def span(pattern: str, attributes: str) -> int:
    """How many rows or columns a cell's attributes ask for; 1 unless it is a positive integer."""
    found = re.search(pattern, attributes)
    return int(found[1]) or 1 if found else 1


class _Table:
    """A table while it is read: its finished rows, the cells hanging down into the next row, and
    where the open cell's content starts."""

    def __init__(self, attributes: str):
        self.attributes = attributes
        self.rows: list[dict[int, str]] = []
        self.hanging: dict[int, list] = {}  # by column: rows still to fill, and the cell
        self.cell = None

    def start_row(self) -> None:
        self.rows.append({})
        for column, entry in list(self.hanging.items()):
            self.rows[-1][column] = entry[1]
            entry[0] -= 1
            if not entry[0]:
                del self.hanging[column]

    def start_cell(self, tag: str, attributes: str, at: int) -> None:
        if not self.rows:
            self.start_row()
        self.cell = (tag, at, min(WIDEST, span(COLSPAN, attributes)), span(ROWSPAN, attributes))

    def end_cell(self, html: str, at: int) -> None:
        if self.cell is None:
            return
        tag, start, columns, rows = self.cell
        filled = [f"<{tag}>{ANY_TAG.sub('', html[start:at])}</{tag}>"]
        row, column = self.rows[-1], 0
        while columns:
            if column not in row:
                row[column] = filled
                if rows > 1:
                    self.hanging[column] = [rows - 1, filled]
                columns -= 1
            column += 1
        self.cell = None

    def flat(self) -> str:
        rows = ("".join(row[c][0] if c in row else GAP + "</td>" for c in range(max(row, default=-1) + 1)) for row in self.rows)
        return f"<table{self.attributes}>" + "".join(f"<tr>{row}</tr>" for row in rows) + "</table>"


def flatten_tables(html: str) -> str:
    """All tables of a page without comments and scripts, as flat tables and nothing else."""
    tables, inside = [], []
    for tag in TAG.finditer(html):
        closing, name, attributes = tag[1], tag[2].lower(), tag[3]
        if name == "table" and not closing:
            tables.append(_Table(attributes))
            inside.append(tables[-1])
        elif inside:
            table = inside[-1]
            table.end_cell(html, tag.start())
            if name == "table":
                inside.pop()
            elif name == "tr" and not closing:
                table.start_row()
            elif name in ("td", "th") and not closing:
                table.start_cell(name, attributes, tag.end())
            elif name in ("thead", "tbody", "tfoot"):
                table.hanging.clear()
    for table in reversed(inside):
        table.end_cell(html, len(html))
    return "".join(table.flat() for table in tables)
