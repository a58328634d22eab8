"""String functions for page cells and player names, built on JVM regexes.

Java's \\w and \\s only cover Unicode with the (?U) flag; (?d) makes '.' stop at '\\n' alone,
as in Python. Entity decoding is the only Python step (html.unescape, Arrow-batched).
"""

import html as _html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Pattern of a team and position suffix such as "Bos - PG,SG" (two or three team letters).
TEAM_POSITION_PATTERN = r"(?U)\w{2,3}\s-\s[A-Z,]+"
# Greedy prefix up to the last "Note"/"Notes" label and the spaces after it.
NOTE_PREFIX_PATTERN = r"(?Ud).+Notes?\s+"
# Team, position and anything after them, starting at the space before the team code.
TEAM_SUFFIX_PATTERN = r"(?Ud)\s\w{2,3}\s-.+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Strip outer white space of any kind (Spark's trim only removes ' ')."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def strip_tags(c) -> Column:
    """Text content of an HTML fragment: tags removed, entities left as they are."""
    return F.regexp_replace(_col(c), r"<[^>]*>", "")


@F.pandas_udf(T.StringType())
def _unescape(s: pd.Series) -> pd.Series:
    return s.map(lambda v: _html.unescape(v) if isinstance(v, str) else v)


def html_unescape(c) -> Column:
    """Decode HTML entities. Only cells containing '&' are sent to Python; the others are
    passed as NULL (Spark evaluates a Python function on every row of a batch), so Arrow
    moves next to nothing for plain cells."""
    c = _col(c)
    return F.coalesce(_unescape(F.when(c.contains("&"), c)), c)


# Entities that can stand for characters of a number: no-break space, comma, signs, point.
_NUMBER_ENTITIES = [
    (r"(?i)&nbsp;|&#0*160;|&#x0*a0;", " "),
    (r"(?i)&comma;|&#0*44;|&#x0*2c;", ","),
    (r"(?i)&plus;|&#0*43;|&#x0*2b;", "+"),
    (r"(?i)&minus;|&#0*8722;|&#0*45;|&#x0*2d;", "-"),
    (r"(?i)&period;|&#0*46;|&#x0*2e;", "."),
]


def decode_number_entities(c) -> Column:
    """Native decoding of the entities that can sit in a number cell (no-break spaces,
    commas, signs, points and digits). Used where Python cannot run (inside higher-order
    functions) and for cells that must parse as numbers; cells without '&' skip it."""
    c = _col(c)
    d = c
    for pattern, text in _NUMBER_ENTITIES:
        d = F.regexp_replace(d, pattern, text)
    for digit in range(10):
        d = F.regexp_replace(d, rf"(?i)&#0*{48 + digit};|&#x0*3{digit};", str(digit))
    return F.when(c.contains("&"), d).otherwise(c)


def cell_text(c) -> Column:
    """Cell HTML to its text: tags removed, entities decoded, outer white space trimmed."""
    return trim_ws(html_unescape(strip_tags(c)))


def normalize_header(c) -> Column:
    """Header label: private-use characters removed, white-space runs made one space,
    trimmed and lower-cased, so 'Total' followed by a private-use glyph becomes 'total'."""
    c = F.regexp_replace(_col(c), r"\p{Co}", "")
    c = F.regexp_replace(c, r"(?U)\s+", " ")
    return F.lower(trim_ws(c))


def parse_count(c) -> Column:
    """Integer cell with thousands separators; anything else ('--', '1.5', text) is NULL.
    The input is evaluated once (try_cast rather than a pattern test and a cast)."""
    return F.regexp_replace(_col(c), ",", "").try_cast("long")


def parse_number(c) -> Column:
    """Decimal cell such as '77.1'; anything non-numeric ('--', 'NaN') is NULL."""
    s = _col(c)
    return F.when(s.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), s.cast("double"))


def team_position(raw) -> Column:
    """First team-position match of a raw player cell, NULL when there is none.
    Must read the raw cell, before clean_player_name removes the suffix."""
    return F.regexp_substr(_col(raw), F.lit(TEAM_POSITION_PATTERN))


def clean_player_name(raw) -> Column:
    """Player name from a raw cell: the note prefix, then the team suffix, removed."""
    c = F.regexp_replace(_col(raw), NOTE_PREFIX_PATTERN, "")
    return F.regexp_replace(c, TEAM_SUFFIX_PATTERN, "")


def abbreviate_name(raw) -> Column:
    """Short name: first token, a space, the second token's first character and '.'.

    Tokens are split at single spaces; NULL when the cell is NULL, has one token, or its second
    token is empty.
    """
    parts = F.split(_col(raw), " ")
    first = F.get(parts, 0)
    second = F.get(parts, 1)
    ok = second.isNotNull() & (F.length(second) > 0)
    return F.when(ok, F.concat(first, F.lit(" "), F.substring(second, 1, 1), F.lit(".")))
