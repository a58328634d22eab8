"""Exact numeric helpers. Every function takes and returns a Column and stays JVM-side.

Rates and percentages are decimals rounded half away from zero, computed with integer
arithmetic so no intermediate rounding (double or decimal) can move a value across a
rounding boundary. A zero or NULL divisor gives NULL instead of an ANSI error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rankpulse.functions.time import seconds_between

from rankpulse.schemas import RATE


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_hundredths(num, den) -> Column:
    """round(num / den, 2) * 100 as an exact BIGINT, half away from zero; NULL if den is 0 or NULL.

    From twice the result, cut towards zero; its operands are repeated as little as possible, since
    a filter on a nested ratio copies them all."""
    d = _col(den).cast("long")
    twice = F.call_function("div", _col(num).cast("long") * 200, d)
    return F.when(d != 0, twice - F.call_function("div", twice, F.lit(2).cast("long")))


def hundredths_to_decimal(h) -> Column:
    """BIGINT hundredths to DECIMAL(18,2) without rounding."""
    return (_col(h).cast("decimal(18,0)") / F.lit(100)).cast(RATE)


def round_ratio(num, den) -> Column:
    """num / den rounded to two places half away from zero, as DECIMAL(18,2)."""
    return hundredths_to_decimal(ratio_hundredths(num, den))


def counter_delta(cur, prev) -> Column:
    """Change of a counter since the previous observation; negative after a reset."""
    return _col(cur) - _col(prev)


def pct_change(delta, cur) -> Column:
    """Delta as a percentage of the current value (not the previous one), two places."""
    return round_ratio(_col(delta) * 100, cur)


def elapsed_seconds(prev_t, t) -> Column:
    """Whole seconds between two timestamps."""
    return seconds_between(prev_t, t)


def minutes_hundredths(seconds) -> Column:
    """Elapsed minutes in hundredths, rounded. Five thirds of a whole number never lie near a half, so
    doubles are exact here."""
    return F.rint(_col(seconds) * 5 / F.lit(3.0)).cast("long")


def rate_per_minute(delta, minutes_h) -> Column:
    """Delta divided by the already rounded minutes (given in hundredths), two places."""
    return round_ratio(_col(delta) * 100, minutes_h)


def share_of_total(adds, total_sum) -> Column:
    """adds / total_sum rounded to 3 places half to even, then times 100, in doubles.

    Mirrors numpy's round: rint(x * 1000) / 1000, then the multiplication by 100.
    NULL when adds is NULL or the sum is 0.
    """
    s = _col(total_sum)
    x = _col(adds).cast("double") / s.cast("double")
    return F.when(s != 0, F.rint(x * 1000) / 1000 * 100)


def valid_pct(pct) -> Column:
    """True when a percentage is a real number (neither NULL nor NaN)."""
    p = _col(pct)
    return p.isNotNull() & ~F.isnan(p)


def at_least(pct, threshold) -> Column:
    """pct >= threshold, where NULL and NaN fail (Spark orders NaN above every number)."""
    p = _col(pct)
    return F.coalesce(valid_pct(p) & (p >= F.lit(threshold)), F.lit(False))
