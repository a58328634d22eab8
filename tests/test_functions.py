"""Scalar functions: exact rounding, page-cell cleaning and short names.

Cells and names below are made up for the tests.
"""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from rankpulse.functions import numeric as N
from rankpulse.functions import text as X
from rankpulse.functions.time import round_to_second


def D(s):
    return decimal.Decimal(s)


def test_round_ratio_half_away_from_zero(spark):
    df = spark.createDataFrame([(87, 517), (-150, 112983), (23 * 100, 160), (1, 0), (None, 3),
                                (5, 1000), (-5, 1000)], "n long, d long")
    got = [r[0] for r in df.select(N.round_ratio("n", "d")).collect()]
    # 87/5.17 style: 0.1683 -> 0.17; 23/160 as a percent is 14.375 -> 14.38 (not 14.37).
    assert got == [D("0.17"), D("-0.00"), D("14.38"), None, None, D("0.01"), D("-0.01")]


def test_rate_uses_rounded_minutes(spark):
    df = spark.createDataFrame([(87, 310), (60, 300), (-150, 67790), (0, 300), (5, 0)],
                               "delta long, secs long")
    minutes_h = N.minutes_hundredths("secs")
    got = df.select(N.hundredths_to_decimal(minutes_h).alias("m"),
                    N.rate_per_minute("delta", minutes_h).alias("r")).collect()
    assert [(r.m, r.r) for r in got] == [
        (D("5.17"), D("16.83")), (D("5.00"), D("12.00")), (D("1129.83"), D("-0.13")),
        (D("5.00"), D("0.00")), (D("0.00"), None)]


def test_pct_change_divides_by_current(spark):
    df = spark.createDataFrame([(160, 100), (10, 160), (0, 0), (73, 50)], "cur long, prev long")
    got = [r[0] for r in df.select(N.pct_change(F.col("cur") - F.col("prev"), F.col("cur"))).collect()]
    assert got == [D("37.50"), D("-1500.00"), None, D("31.51")]


def test_share_of_total_half_to_even(spark):
    df = spark.createDataFrame([(150, 400), (24, 400), (1, 400), (None, 400), (3, 0)],
                               "adds long, s long")
    got = [r[0] for r in df.select(N.share_of_total("adds", "s")).collect()]
    assert got[0] == 37.5 and abs(got[1] - 6.0) < 1e-9
    assert abs(got[2] - 0.2) < 1e-9  # 0.0025 rounds to 0.002 (half to even)
    assert got[3] is None and got[4] is None


def test_threshold_rejects_nan_and_null(spark):
    df = spark.createDataFrame([(30.0,), (29.9,), (float("nan"),), (None,), (80.0,)], "p double")
    assert [r[0] for r in df.select(N.at_least("p", 30)).collect()] == [True, False, False, False, True]


def test_player_cell_cleaning(spark):
    cells = [
        "Player Note Ann Lee Bos - PG,SG Fri 7:00 pm",
        "No new player Notes Bo Diaz Jr. NY - C",
        "Cy O'Neil-Ray GS - SF,PF",
        "Dee Fox UTAH - C",
        "Solo Name",
        "Player Note Nírmi Chørchaik Fen - G Mon 9:30 pm",
    ]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = df.select(X.clean_player_name("c").alias("p"), X.team_position("c").alias("t")).collect()
    assert [(r.p, r.t) for r in got] == [
        ("Ann Lee", "Bos - PG,SG"), ("Bo Diaz Jr.", "NY - C"), ("Cy O'Neil-Ray", "GS - SF,PF"),
        ("Dee Fox UTAH - C", "TAH - C"), ("Solo Name", None), ("Nírmi Chørchaik", "Fen - G")]


def test_short_names(spark):
    cells = ["Ann Lee Bos PG", "Bo Diaz Jr. NY C", "Solo", "Two  Spaces X", None, "Émile Ørsted Den"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(X.abbreviate_name("c")).collect()]
    assert got == ["Ann L.", "Bo D.", None, None, None, "Émile Ø."]


def test_headers_and_numbers(spark):
    df = spark.createDataFrame([("Total", "1,234", "77.1"), ("Adds  Drops", "--", "--"),
                                ("\n  Player \n", " 12 ", "NaN")], "h string, n string, p string")
    got = df.select(X.normalize_header("h"), X.parse_count(X.trim_ws("n")),
                    X.parse_number("p")).collect()
    assert [tuple(r) for r in got] == [("total", 1234, 77.1), ("adds drops", None, None),
                                       ("player", 12, None)]


def test_entity_decoding_and_rounding_to_second(spark):
    df = spark.createDataFrame([("D&#39;Angelo &amp; Co", dt.datetime(2026, 11, 2, 17, 30, 32, 500000)),
                                ("plain", dt.datetime(2026, 11, 2, 17, 30, 32, 499999))],
                               "c string, t timestamp_ntz")
    got = df.select(X.cell_text("c"), round_to_second("t")).collect()
    assert got[0][0] == "D'Angelo & Co" and got[1][0] == "plain"
    assert got[0][1] == dt.datetime(2026, 11, 2, 17, 30, 33)
    assert got[1][1] == dt.datetime(2026, 11, 2, 17, 30, 32)


def test_time_helpers_ignore_the_session_zone(spark):
    from rankpulse.functions.time import as_instant, instant_date, ts_literal

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 2, 30, 0, 600000),),
                                    (dt.datetime(2026, 11, 2, 23, 59, 59, 700000),)], "t timestamp_ntz")
        got = df.select(round_to_second("t"), instant_date(as_instant("t")),
                        ts_literal(dt.datetime(2026, 11, 2, 5, 0))).collect()
        assert [tuple(r) for r in got] == [
            (dt.datetime(2026, 3, 8, 2, 30, 1), dt.date(2026, 3, 8), dt.datetime(2026, 11, 2, 5, 0)),
            (dt.datetime(2026, 11, 3, 0, 0), dt.date(2026, 11, 2), dt.datetime(2026, 11, 2, 5, 0))]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
