"""Extract tables from fetched pages with JVM regular expressions, one page per row.

Most pages hold flat tables, so no DOM is built: the page is split at each ``<table`` opening tag,
each segment is cut at its ``</table``, rows are ``<tr>`` elements, header cells ``<th>`` and
body cells ``<td>``. All of it is narrow (no shuffle) and keeps row order as data: positions
come from ``posexplode`` before any filter. Tag and attribute names match ignoring case.
Comments, scripts and styles are removed first. Only pages with nested tables or cells that span
rows go through Python (see ``grid``), which rewrites their tables as flat ones.
"""

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankpulse.functions.numeric import share_of_total
from rankpulse.functions.text import (
    abbreviate_name, clean_player_name, decode_number_entities, html_unescape, normalize_header,
    parse_count, parse_number, strip_tags, team_position, trim_ws,
)
from rankpulse.functions.time import round_to_second
from rankpulse.sources.grid import COLSPAN, GAP, WIDEST, flatten_tables

TREND_TABLE_CLASS = "bz-trends"

_TABLE_SPLIT = r"(?i)<table\b"
# An opening table tag before the last table's end; possessive, so long pages need no stack.
_NESTED = r"(?i)<table\b(?:[^<]++|<(?!/?table\b))*+<table\b"
_ROWSPAN = r"(?i)\srowspan\s*="
_TABLE_BODY = r"(?is)^(.*?)(?:</table\s*>|$)"
_OPEN_TAG_ATTRS = r"(?s)^([^>]*)>"
_CLASS_ATTR = r"""(?is)(?:^|\s)class\s*="""
_CLASS_VALUE = r"""(?is)(?:^|\s)class\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)"""
_TR = r"(?is)<tr\b[^>]*>(.*?)(?=<tr\b|</tr\s*>|</tbody|</thead|$)"
_TH = r"(?is)<th\b[^>]*>(.*?)(?=<th\b|<td\b|</th\s*>|$)"
_CELL = r"(?is)<t[dh]\b[^>]*>.*?(?=<t[dh]\b|</t[dh]\s*>|$)"
_TD = r"(?is)<td\b[^>]*>(.*?)(?=<td\b|<th\b|</td\s*>|$)"


def _lit(p: str) -> Column:
    return F.lit(p)


def evaluated_once(df: DataFrame) -> DataFrame:
    """Pass the rows through a generator (``inline`` of a one-element array). Later filters on
    the parsed columns cannot be pushed below a generator, so Catalyst does not copy the
    parsing expressions into a pushed-down filter, and each page is cut once."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


@F.pandas_udf(T.StringType())
def _flatten(html: pd.Series) -> pd.Series:
    return html.map(flatten_tables, na_action="ignore")


def with_flat_tables(pages: DataFrame) -> DataFrame:
    """Pages whose html has no comments, scripts and styles, no nested tables and no cells that
    span rows. Pages without any of these pass unchanged; Python sees NULL instead of them."""
    html = F.col("html")
    hidden = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)"
    p = pages.withColumn("html", F.when(html.rlike(r"(?i)<(?:!--|script\b|style\b)"), F.regexp_replace(html, hidden, "")).otherwise(html))
    p = p.withColumn("_uneven", html.rlike(_ROWSPAN) | html.rlike(_NESTED))
    p = p.withColumn("_flat", _flatten(F.when(F.col("_uneven"), html)))
    return p.withColumn("html", F.coalesce("_flat", "html")).drop("_uneven", "_flat")


def page_tables(html) -> Column:
    """Array of table segments: attributes, '>', and content up to the closing tag."""
    after_each_open_tag = F.filter(F.split(html, _TABLE_SPLIT), lambda seg, i: i > 0)
    return F.transform(after_each_open_tag, lambda s: F.regexp_extract(s, _TABLE_BODY, 1))


def table_class(seg) -> Column:
    """Raw class attribute of a table segment (entities still encoded), NULL when absent."""
    attrs = F.regexp_extract(seg, _OPEN_TAG_ATTRS, 1)
    value = F.regexp_replace(F.regexp_extract(attrs, _CLASS_VALUE, 1), r"""^["']|["']$""", "")
    return F.when(attrs.rlike(_CLASS_ATTR), value)


def has_class_token(seg, token: str) -> Column:
    """True when the table's class attribute holds ``token`` as one of its white-space
    separated words; one pattern test on the opening tag."""
    t = re.escape(token)
    pattern = (r"""(?is)^[^>]*?(?:^|\s)class\s*=\s*(?:"(?:[^"]*\s)?""" + t + r"""(?:\s[^"]*)?"|'(?:[^']*\s)?"""
               + t + r"""(?:\s[^']*)?'|""" + t + r"""(?=[\s>]))""")
    return seg.rlike(pattern)


def spread_cells(row) -> Column:
    """A row's cells with their opening tags, each as many times as it spans columns."""
    def columns(cell):
        wanted = F.regexp_extract(F.regexp_extract(cell, _OPEN_TAG_ATTRS, 1), COLSPAN, 1).try_cast("int")
        return F.when(wanted > 0, F.least(wanted, F.lit(WIDEST))).otherwise(1)

    return F.flatten(F.transform(F.regexp_extract_all(row, _lit(_CELL), F.lit(0)), lambda c: F.array_repeat(c, columns(c))))


def table_rows(seg) -> Column:
    """Inner HTML of every <tr> of a table segment, in order, cells repeated over the columns they span."""
    rows = F.regexp_extract_all(seg, _lit(_TR), F.lit(1))
    return F.when(seg.rlike(r"(?i)\scolspan\s*="), F.transform(rows, lambda r: F.array_join(spread_cells(r), ""))).otherwise(rows)


def header_cells(row) -> Column:
    return F.regexp_extract_all(row, _lit(_TH), F.lit(1))


def body_cells(row) -> Column:
    return F.regexp_extract_all(row, _lit(_TD), F.lit(1))


def only_header_rows(trs) -> Column:
    """Rows made of header cells only."""
    return F.filter(trs, lambda r: r.rlike(r"(?i)<th\b") & ~r.rlike(r"(?i)<td\b"))


def only_body_rows(trs) -> Column:
    """Rows holding at least one data cell."""
    return F.filter(trs, lambda r: r.rlike(r"(?i)<td\b"))


def _native_text(c) -> Column:
    """Cell text for numeric cells: tags removed, number entities decoded, trimmed."""
    return trim_ws(decode_number_entities(strip_tags(c)))


def _pos(headers, name: str) -> Column:
    """0-based index of a header, -1 when absent."""
    return (F.array_position(headers, F.lit(name)) - 1).cast("int")


def _at(cells, idx) -> Column:
    return F.when(idx >= 0, F.get(cells, idx))


# Each parsing step below is its own projection so that a regular expression is evaluated
# once per page or cell; Catalyst does not merge projections that would repeat such work.

# ---------------------------------------------------------------- trend boards

def parse_trend_pages(pages: DataFrame) -> DataFrame:
    """Page-level parse of board pages: one row per page with its trend table, if any.

    Columns: page_id, board_id, status, raw and rounded fetch time, has_html, has_table,
    headers (normalized), and ``rows``, an array of raw cells per body row in order.
    """
    tables = page_tables(F.col("html"))
    trend = F.get(F.filter(tables, lambda s: has_class_token(s, TREND_TABLE_CLASS)), 0)
    p = with_flat_tables(pages).select("page_id", "board_id", "status", "time_fetched",
                     F.col("html").isNotNull().alias("has_html"), trend.alias("_table"))
    p = p.select("*", table_rows(F.col("_table")).alias("_trs"))
    headers = F.transform(header_cells(F.get(only_header_rows(F.col("_trs")), 0)),
                          lambda h: normalize_header(strip_tags(h)))
    return evaluated_once(p.select(
        "page_id", "board_id", "status", F.col("time_fetched").alias("fetched_at"),
        round_to_second("time_fetched").alias("time_fetched"), "has_html",
        F.col("_table").isNotNull().alias("has_table"),
        headers.alias("headers"),
        F.transform(only_body_rows(F.col("_trs")), body_cells).alias("rows")))


def usable_trend_pages(parsed: DataFrame) -> DataFrame:
    """Pages that count: status 200, HTML present, a trend table found."""
    return parsed.where((F.col("status") == 200) & F.col("has_html") & F.col("has_table"))


def _with_column_positions(p: DataFrame) -> DataFrame:
    h = F.col("headers")
    return p.select("*", *[_pos(h, n).alias(f"_i_{n}") for n in ("player", "drops", "adds", "total")])


def trend_page_rows(parsed: DataFrame) -> DataFrame:
    """Explode usable pages into cleaned, ranked, stamped snapshot rows (one per body row).

    Cells are located by header name, so an added column (such as 'waivers') moves nothing.
    The share denominator is summed over the page's own rows before exploding: no window.
    """
    p = _with_column_positions(usable_trend_pages(parsed))
    total_txt = F.transform("rows", lambda r: _native_text(_at(r, F.col("_i_total"))))
    p = p.select("*", total_txt.alias("_totals"))
    total_sum = F.aggregate("_totals", F.lit(0).cast("long"),
                            lambda acc, x: acc + F.coalesce(parse_count(x), F.lit(0).cast("long")))
    p = p.select("page_id", "board_id", "time_fetched", "_i_player", "_i_drops", "_i_adds",
                 "_i_total", total_sum.alias("_sum"), F.posexplode("rows").alias("_pos", "_cells"))
    c = F.col("_cells")
    p = p.select("page_id", "board_id", "time_fetched", "_pos", "_sum",
                 strip_tags(_at(c, F.col("_i_player"))).alias("_player_html"),
                 _native_text(_at(c, F.col("_i_drops"))).alias("_drops"),
                 _native_text(_at(c, F.col("_i_adds"))).alias("_adds"),
                 _native_text(_at(c, F.col("_i_total"))).alias("_total"))
    p = p.select("*", trim_ws(html_unescape(F.col("_player_html"))).alias("_raw_player"),
                 parse_count(F.col("_adds")).alias("adds"))
    return p.select(
        "page_id", "board_id", (F.col("_pos") + 1).cast("long").alias("buzz_index"),
        clean_player_name(F.col("_raw_player")).alias("player"),
        team_position(F.col("_raw_player")).alias("team_position"),
        parse_count(F.col("_drops")).alias("drops"),
        "adds",
        share_of_total(F.col("adds"), F.col("_sum")).alias("pct_of_total_adds"),
        parse_count(F.col("_total")).alias("total"),
        "time_fetched")


def with_adds_vector(parsed: DataFrame) -> DataFrame:
    """Pages that give a snapshot (usable, with at least one body row), all parse columns
    kept, plus the adds vector in rank order taken straight from the page row (no regrouping
    of exploded rows)."""
    p = _with_column_positions(usable_trend_pages(parsed).where(F.size("rows") > 0))
    txt = F.transform("rows", lambda r: _native_text(_at(r, F.col("_i_adds"))))
    p = p.select(*parsed.columns, txt.alias("_adds"))
    return p.select(*parsed.columns, F.transform("_adds", parse_count).alias("adds_vector"))


def trend_page_vectors(parsed: DataFrame) -> DataFrame:
    """One row per usable page: page, board, rounded time and the adds vector."""
    return with_adds_vector(parsed).select("page_id", "board_id", "time_fetched", "adds_vector",
                                           F.size("rows").alias("rows"))


def trend_quarantine_reason(parsed: DataFrame) -> Column:
    return (F.when(F.col("status") != 200, "status")
             .when(~F.col("has_html"), "no_html")
             .when(~F.col("has_table"), "no_table")
             .when(F.size("rows") == 0, "no_rows"))


# ---------------------------------------------------------------- free-agent lists

def parse_agent_pages(pages: DataFrame) -> DataFrame:
    """Page-level parse of free-agent pages: the first two tables, each with a two-row header
    whose outer row is discarded; body rows are paired by position."""
    tables = page_tables(F.col("html"))
    p = with_flat_tables(pages).select("page_id", "league_id", "status", "time_fetched",
                     F.col("html").isNotNull().alias("has_html"), tables.alias("_tables"))
    p = p.select("page_id", "league_id", "status", "time_fetched", "has_html",
                 F.coalesce(F.size("_tables"), F.lit(0)).alias("n_tables"),
                 table_rows(F.get(F.col("_tables"), 0)).alias("_trs1"),
                 table_rows(F.get(F.col("_tables"), 1)).alias("_trs2"))

    def inner_headers(trs):
        return F.transform(header_cells(F.element_at(only_header_rows(trs), -1)),
                           lambda x: trim_ws(strip_tags(x)))

    return evaluated_once(p.select(
        "page_id", "league_id", "status", "time_fetched", "has_html", "n_tables",
        inner_headers(F.col("_trs1")).alias("headers1"), inner_headers(F.col("_trs2")).alias("headers2"),
        F.transform(only_body_rows(F.col("_trs1")), body_cells).alias("rows1"),
        F.transform(only_body_rows(F.col("_trs2")), body_cells).alias("rows2")))


def usable_agent_pages(parsed: DataFrame) -> DataFrame:
    return parsed.where((F.col("status") == 200) & F.col("has_html") & (F.col("n_tables") >= 2))


def agent_page_rows(parsed: DataFrame) -> DataFrame:
    """One row per listed player: row_pos, raw player cell, short name, type and pct_rost.
    Where one table is shorter, its cells are NULL. A column is looked up in the first table,
    then in the second."""
    p = usable_agent_pages(parsed)
    n = F.greatest(F.size(F.coalesce("rows1", F.array())), F.size(F.coalesce("rows2", F.array())))
    pairs = F.when(n > 0, F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.struct(
        F.get(F.col("rows1"), i).alias("c1"), F.get(F.col("rows2"), i).alias("c2"))))
    names = ("Player", "type", "%ROST")
    p = p.select("page_id", "league_id", "time_fetched",
                 *[_pos(F.col("headers1"), nm).alias(f"_a{k}") for k, nm in enumerate(names)],
                 *[_pos(F.col("headers2"), nm).alias(f"_b{k}") for k, nm in enumerate(names)],
                 F.posexplode(pairs).alias("row_pos", "_pair"))

    def cell(k):
        return F.when(F.col(f"_a{k}") >= 0, F.get(F.col("_pair.c1"), F.col(f"_a{k}"))).otherwise(
            _at(F.col("_pair.c2"), F.col(f"_b{k}")))

    p = p.select("page_id", "league_id", "row_pos", "time_fetched",
                 strip_tags(cell(0)).alias("_player_html"), strip_tags(cell(1)).alias("_type_html"),
                 _native_text(cell(2)).alias("_pct"))
    p = p.select("*", trim_ws(html_unescape(F.col("_player_html"))).alias("player"))
    return p.select(
        "page_id", "league_id", F.col("row_pos").cast("int").alias("row_pos"),
        "player", abbreviate_name(F.col("player")).alias("name"),
        trim_ws(html_unescape(F.col("_type_html"))).alias("type"),
        parse_number(F.col("_pct")).alias("pct_rost"),
        "time_fetched")


def agent_quarantine_reason(parsed: DataFrame) -> Column:
    no_rows = ((F.size(F.coalesce("rows1", F.array())) == 0) &
               (F.size(F.coalesce("rows2", F.array())) == 0))
    return (F.when(F.col("status") != 200, "status")
             .when(~F.col("has_html"), "no_html")
             .when(F.col("n_tables") < 2, "no_table")
             .when(no_rows, "no_rows"))


# ---------------------------------------------------------------- any page

def table_inventory(pages: DataFrame, kind: str, source_col: str) -> DataFrame:
    """Every <table> of every page with HTML: 0-based index, decoded class, number of <tr>."""
    p = with_flat_tables(pages.where(F.col("html").isNotNull())).select(
        "page_id", F.col(source_col).alias("source_id"),
        F.posexplode(page_tables(F.col("html"))).alias("table_index", "_seg"))
    p = p.select("*", table_class(F.col("_seg")).alias("_class"))
    return p.select(
        F.lit(kind).alias("kind"), "page_id", "source_id",
        F.col("table_index").cast("int").alias("table_index"),
        html_unescape(F.col("_class")).alias("class"),
        F.size(F.regexp_extract_all(F.col("_seg"), _lit(r"(?i)<tr\b"), F.lit(0))).cast("int").alias("rows"))


def table_cells(pages: DataFrame, kind: str) -> DataFrame:
    """Every table of every page with HTML as a grid: one row per filled place, with whether a
    header cell fills it and its text, white-space runs made one space. A cell that spans rows or
    columns fills each of its places."""
    p = with_flat_tables(pages.where(F.col("html").isNotNull())).select(
        "page_id", F.posexplode(page_tables(F.col("html"))).alias("table_index", "_seg"))
    p = p.select("page_id", "table_index", F.posexplode(table_rows(F.col("_seg"))).alias("row_index", "_row"))
    cells = F.regexp_extract_all("_row", _lit(_CELL), F.lit(0))
    p = p.select("page_id", "table_index", "row_index", F.posexplode(cells).alias("col_index", "_cell"))
    p = p.where(~F.col("_cell").startswith(GAP))
    p = p.withColumn("_text", html_unescape(strip_tags("_cell")))
    return p.select(F.lit(kind).alias("kind"), "page_id", "table_index", "row_index", "col_index",
                    F.col("_cell").rlike("(?i)^<th").alias("header"), trim_ws(F.regexp_replace("_text", r"(?U)\s+", " ")).alias("text"))


# Reference SQL (DuckDB) for trend_page_rows over a view named buzz_pages. It assumes closed
# <tr>/<th>/<td> tags and decodes only the entities the pages use (&#39; &quot; &amp;).
TREND_SNAPSHOTS_SQL = r"""WITH pg AS (
  SELECT page_id, board_id, time_fetched,
    list_filter(string_split_regex(html, '(?i)<table'), lambda s, i: i > 1) AS segs
  FROM buzz_pages WHERE status = 200 AND html IS NOT NULL),
tb AS (
  SELECT page_id, board_id, time_fetched,
    regexp_extract(list_filter(segs, lambda s: regexp_matches(regexp_extract(s, '^([^>]*)>', 1),
        '(?i)(^|\s)class\s*=\s*("([^"]*\s)?bz-trends(\s[^"]*)?"|''([^'']*\s)?bz-trends(\s[^'']*)?'')'))[1],
      '(?s)^(.*?)(</table\s*>|$)', 1) AS t
  FROM pg),
rw AS (
  SELECT page_id, board_id, time_fetched,
    regexp_extract_all(t, '(?is)<tr[^>]*>(.*?)</tr>', 1) AS trs
  FROM tb WHERE t IS NOT NULL),
hd AS (
  SELECT page_id, board_id, time_fetched,
    list_transform(regexp_extract_all(list_filter(trs, lambda r: r ILIKE '%<th%' AND r NOT ILIKE '%<td%')[1],
                   '(?is)<th[^>]*>(.*?)</th>', 1),
      lambda h: lower(trim(regexp_replace(regexp_replace(regexp_replace(h, '<[^>]*>', '', 'g'),
                 '[\x{E000}-\x{F8FF}]', '', 'g'), '\s+', ' ', 'g')))) AS headers,
    list_transform(list_filter(trs, lambda r: r ILIKE '%<td%'),
      lambda r: list_transform(regexp_extract_all(r, '(?is)<td[^>]*>(.*?)</td>', 1),
             lambda c: trim(regexp_replace(replace(replace(replace(regexp_replace(c, '<[^>]*>', '', 'g'),
                   '&#39;', ''''), '&quot;', '"'), '&amp;', '&'), '^\s+|\s+$', '', 'g')))) AS rows
  FROM rw),
ex AS (
  SELECT page_id, board_id, time_fetched, headers, rows, unnest(range(1, len(rows) + 1)) AS i FROM hd),
c AS (
  SELECT page_id, board_id, time_fetched, i,
    rows[i][list_position(headers, 'player')] AS raw,
    TRY_CAST(replace(rows[i][list_position(headers, 'drops')], ',', '') AS BIGINT) AS drops,
    TRY_CAST(replace(rows[i][list_position(headers, 'adds')], ',', '') AS BIGINT) AS adds,
    TRY_CAST(replace(rows[i][list_position(headers, 'total')], ',', '') AS BIGINT) AS total,
    list_sum(list_transform(rows, lambda r: coalesce(TRY_CAST(replace(r[list_position(headers, 'total')], ',', '') AS BIGINT), 0))) AS s
  FROM ex)
SELECT page_id, board_id, CAST(i AS BIGINT) AS buzz_index,
  regexp_replace(regexp_replace(raw, '.+Notes?\s+', ''), '\s\w{2,3}\s-.+', '') AS player,
  nullif(regexp_extract(raw, '\w{2,3}\s-\s[A-Z,]+', 0), '') AS team_position,
  drops, adds,
  CASE WHEN s <> 0 AND adds IS NOT NULL THEN round_even(adds / s * 1000, 0) / 1000 * 100 END AS pct_of_total_adds,
  total,
  CAST(date_trunc('second', time_fetched + INTERVAL 500 MILLISECOND) AS TIMESTAMP) AS time_fetched
FROM c
"""

# Reference SQL (DuckDB) for the page reports, over views named buzz_pages and agent_pages.
PAGE_TABLE_INVENTORY_SQL = r"""WITH pages AS (
  SELECT 'buzz' AS kind, page_id, board_id AS source_id, html FROM buzz_pages WHERE html IS NOT NULL
  UNION ALL
  SELECT 'agent', page_id, league_id, html FROM agent_pages WHERE html IS NOT NULL),
t AS (SELECT kind, page_id, source_id, list_filter(string_split_regex(html, '(?i)<table'), lambda s, i: i > 1) AS segs FROM pages),
u AS (SELECT kind, page_id, source_id, unnest(range(1, len(segs) + 1)) AS i, segs FROM t),
v AS (SELECT kind, page_id, source_id, i, regexp_extract(segs[i], '^([^>]*)>', 1) AS attrs,
        regexp_extract(segs[i], '(?s)^(.*?)(</table\s*>|$)', 1) AS body FROM u)
SELECT kind, page_id, source_id, CAST(i - 1 AS INTEGER) AS table_index,
  CASE WHEN regexp_matches(attrs, '(?i)(^|\s)class\s*=') THEN
    replace(replace(replace(replace(regexp_replace(
      regexp_extract(attrs, '(?i)(^|\s)class\s*=\s*("[^"]*"|''[^'']*''|[^\s"''>]+)', 2),
      '^["'']|["'']$', '', 'g'), '&quot;', '"'), '&#39;', ''''), '&lt;', '<'), '&amp;', '&') END AS class,
  CAST(len(regexp_extract_all(body, '(?i)<tr\b', 0)) AS INTEGER) AS rows
FROM v
"""

PAGE_QUARANTINE_SQL = r"""WITH b AS (
  SELECT page_id, board_id, time_fetched, status, html,
    list_filter(list_filter(string_split_regex(html, '(?i)<table'), lambda s, i: i > 1), lambda s: regexp_matches(regexp_extract(s, '^([^>]*)>', 1), '(?i)(^|\s)class\s*=\s*("([^"]*\s)?bz-trends(\s[^"]*)?"|''([^'']*\s)?bz-trends(\s[^'']*)?'')'))[1] AS t FROM buzz_pages),
a AS (SELECT page_id, league_id, time_fetched, status, html, list_filter(string_split_regex(html, '(?i)<table'), lambda s, i: i > 1) AS segs FROM agent_pages)
SELECT 'buzz' AS kind, page_id, board_id AS source_id, time_fetched,
  CASE WHEN status <> 200 THEN 'status' WHEN html IS NULL THEN 'no_html' WHEN t IS NULL THEN 'no_table'
       WHEN NOT regexp_matches(regexp_extract(t, '(?s)^(.*?)(</table\s*>|$)', 1), '(?i)<td') THEN 'no_rows' END AS reason
FROM b WHERE status <> 200 OR html IS NULL OR t IS NULL
  OR NOT regexp_matches(regexp_extract(t, '(?s)^(.*?)(</table\s*>|$)', 1), '(?i)<td')
UNION ALL
SELECT 'agent', page_id, league_id, time_fetched,
  CASE WHEN status <> 200 THEN 'status' WHEN html IS NULL THEN 'no_html' WHEN len(segs) < 2 THEN 'no_table'
       ELSE 'no_rows' END
FROM a WHERE status <> 200 OR html IS NULL OR len(segs) < 2
  OR NOT (regexp_matches(regexp_extract(segs[1], '(?s)^(.*?)(</table\s*>|$)', 1), '(?i)<td')
          OR regexp_matches(regexp_extract(segs[2], '(?s)^(.*?)(</table\s*>|$)', 1), '(?i)<td'))
"""

# Reference SQL (DuckDB) for agent_page_rows over a view named agent_pages (closed tags
# assumed; only the entities the pages use are decoded).
AGENT_PAGE_ROWS_SQL = r"""WITH pg AS (
  SELECT page_id, league_id, time_fetched,
    list_transform(list_filter(string_split_regex(html, '(?i)<table'), lambda s, i: i > 1),
      lambda s: regexp_extract_all(regexp_extract(s, '(?s)^(.*?)(</table\s*>|$)', 1), '(?is)<tr[^>]*>(.*?)</tr>', 1)) AS tabs
  FROM agent_pages WHERE status = 200 AND html IS NOT NULL),
t2 AS (
  SELECT page_id, league_id, time_fetched,
    list_transform(tabs[1:2], lambda trs: list_transform(regexp_extract_all(
        list_filter(trs, lambda r: r ILIKE '%<th%' AND r NOT ILIKE '%<td%')[-1], '(?is)<th[^>]*>(.*?)</th>', 1),
        lambda h: trim(regexp_replace(h, '<[^>]*>', '', 'g'), ' ' || chr(9) || chr(10) || chr(13)))) AS heads,
    list_transform(tabs[1:2], lambda trs: list_transform(list_filter(trs, lambda r: r ILIKE '%<td%'),
        lambda r: list_transform(regexp_extract_all(r, '(?is)<td[^>]*>(.*?)</td>', 1),
          lambda c: trim(replace(replace(replace(regexp_replace(c, '<[^>]*>', '', 'g'), '&#39;', ''''),
                                   '&quot;', '"'), '&amp;', '&'), ' ' || chr(9) || chr(10) || chr(13))))) AS bodies
  FROM pg WHERE len(tabs) >= 2),
ex AS (
  SELECT *, unnest(range(0, greatest(len(bodies[1]), len(bodies[2])))) AS i FROM t2
  WHERE greatest(len(bodies[1]), len(bodies[2])) > 0),
c AS (
  SELECT page_id, league_id, time_fetched, i,
    coalesce(CASE WHEN list_position(heads[1], 'Player') > 0 THEN bodies[1][i + 1][list_position(heads[1], 'Player')] END,
             bodies[2][i + 1][list_position(heads[2], 'Player')]) AS player,
    coalesce(CASE WHEN list_position(heads[1], 'type') > 0 THEN bodies[1][i + 1][list_position(heads[1], 'type')] END,
             bodies[2][i + 1][list_position(heads[2], 'type')]) AS type,
    coalesce(CASE WHEN list_position(heads[1], '%ROST') > 0 THEN bodies[1][i + 1][list_position(heads[1], '%ROST')] END,
             bodies[2][i + 1][list_position(heads[2], '%ROST')]) AS pct
  FROM ex)
SELECT page_id, league_id, CAST(i AS INTEGER) AS row_pos, player,
  CASE WHEN len(string_split(player, ' ')) > 1 AND string_split(player, ' ')[2] <> ''
       THEN string_split(player, ' ')[1] || ' ' || left(string_split(player, ' ')[2], 1) || '.' END AS name,
  type,
  CASE WHEN regexp_full_match(pct, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(pct AS DOUBLE) END AS pct_rost,
  time_fetched
FROM c
"""
