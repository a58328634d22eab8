"""Free-agent rules: threshold, cooldown boundary, whole-list send and the replayed fold.

Leagues, player cells and send times built here are made up for the tests.
"""

import datetime as dt
import random

from conftest import rows
from pyspark.sql import functions as F

from rankpulse import schemas
from rankpulse.operators import free_agents as FA

T = dt.datetime.fromisoformat
AS_OF = T("2024-01-15 07:00:00")


def _polls(spark):
    cells = [("Ann Lee Bos PG", 45.0), ("Bo Diaz Jr. NY C", 30.0), ("Cy O'Neil-Ray GS SF", 29.9),
             ("Dee Fox Mia SG", 61.5), ("Eli Moss Den PF", None), ("Solo", 80.0),
             ("Fay Nan Hou C", float("nan"))]
    from rankpulse.functions.text import abbreviate_name

    df = spark.createDataFrame(
        [(7, i, c, None, "FA", p, AS_OF) for i, (c, p) in enumerate(cells)], schemas.FREE_AGENT_POLLS)
    return df.withColumn("name", abbreviate_name("player")).select(*schemas.POLL_COLUMNS)


def _sent(spark):
    return spark.createDataFrame([
        (7, "Ann L.", 45.0, T("2024-01-08 07:00:00")),
        (7, "Bo D.", 30.0, T("2024-01-08 07:00:01")),
        (7, "Bo D.", 30.0, T("2024-01-08 07:00:01")),
        (7, None, 1.0, T("2024-01-14 07:00:00")),
    ], schemas.SENT_LISTS)


def test_due_status_boundary(spark):
    due = {r.name: r.status for r in FA.free_agents_due(_polls(spark), _sent(spark), AS_OF).collect()}
    assert due == {"Ann L.": "due", "Bo D.": "cooling", "Dee F.": "new"}


def test_whole_list_sent_and_second_run_sends_nothing(spark):
    alerts = FA.free_agent_alerts(_polls(spark), _sent(spark), AS_OF)
    assert sorted(r.name for r in alerts.collect()) == ["Ann L.", "Bo D.", "Dee F."]
    saved = FA.merge_sent_lists(alerts, _sent(spark))
    assert FA.free_agent_alerts(_polls(spark), saved, AS_OF).count() == 0
    box = FA.free_agent_outbox(alerts).collect()[0]
    assert box.players == 3 and set(box.body) == {"0", "1", "3"}


def test_league_with_nobody_due_keeps_its_list(spark):
    sent = _sent(spark).unionByName(spark.createDataFrame(
        [(9, "Zed Q.", 50.0, T("2024-01-14 07:00:00"))], schemas.SENT_LISTS))
    polls = _polls(spark).unionByName(spark.createDataFrame(
        [(9, 0, "Zed Quin Sac C", "Zed Q.", "FA", 50.0, AS_OF)], schemas.FREE_AGENT_POLLS))
    alerts = FA.free_agent_alerts(polls, sent, AS_OF)
    assert {r.league_id for r in alerts.collect()} == {7}
    merged = rows(FA.merge_sent_lists(alerts, sent).where("league_id = 9"), ["name"])
    assert merged == [("Zed Q.",)]


def _brute_replay(poll_rows, days=7):
    """Straight loop over polls: the saved list restarts at every send."""
    out = []
    by_league = {}
    for r in poll_rows:
        by_league.setdefault(r[0], []).append(r)
    for lg, rs in by_league.items():
        sent_at, names = None, set()
        for t in sorted({r[6] for r in rs}):
            over = sorted({r for r in rs if r[6] == t and r[5] is not None and r[5] == r[5]
                           and r[5] >= 30 and r[3] is not None})
            if not over:
                continue
            now = {r[3] for r in over}
            if sent_at is None or sent_at <= t - dt.timedelta(days=days) or now - names:
                out += [(lg, t, r[1], r[3], r[5]) for r in over]
                sent_at, names = t, now
    return sorted(out, key=repr)


def test_replay_matches_a_plain_loop(spark):
    rnd = random.Random(7)
    names = ["Ann L.", "Bo D.", "Cy O.", "Dee F."]
    data = []
    t0 = T("2024-01-01 07:00:00")
    for lg in (1, 2):
        for k in range(30):
            t = t0 + dt.timedelta(hours=10 * k + rnd.randint(0, 3))
            for pos, n in enumerate(rnd.sample(names, rnd.randint(0, 4))):
                pct = rnd.choice([25.0, 31.0, 45.5, None, float("nan")])
                data.append((lg, pos, n + " X", n, "FA", pct, t))
    df = spark.createDataFrame(data, schemas.FREE_AGENT_POLLS)
    df = df.unionByName(df.limit(5))  # made-up repeated rows
    got = rows(FA.alert_replay(df), ["league_id", "time_fetched", "row_pos", "name", "pct_rost"])
    assert got == _brute_replay(data)


def test_spells_and_arrivals(spark):
    t = [T("2024-01-01 07:00:00") + dt.timedelta(hours=10 * i) for i in range(5)]
    # Ann over at polls 0,1 then 3,4; Bo only at 2 (made-up names).
    data = [(1, 0, "Ann Lee X", "Ann L.", "FA", 40.0, t[i]) for i in (0, 1, 3, 4)]
    data += [(1, 1, "Ann Lee X", "Ann L.", "FA", 10.0, t[2]), (1, 0, "Bo Diaz X", "Bo D.", "FA", 33.0, t[2])]
    df = spark.createDataFrame(data, schemas.FREE_AGENT_POLLS)
    spells = rows(FA.availability_spells(df), ["name", "start_time", "end_time", "polls"])
    assert spells == sorted([("Ann L.", t[0], t[1], 2), ("Ann L.", t[3], t[4], 2),
                             ("Bo D.", t[2], t[2], 1)], key=repr)
    arrivals = rows(FA.new_arrivals(df), ["time_fetched", "name", "prev_time_fetched"])
    assert arrivals == sorted([(t[2], "Bo D.", t[1]), (t[3], "Ann L.", t[2])], key=repr)


def test_latest_poll_respects_as_of(spark):
    p = _polls(spark)
    older = p.withColumn("time_fetched", F.lit(T("2024-01-14 07:00:00")))
    newer = p.withColumn("time_fetched", F.lit(T("2024-01-16 07:00:00")))
    both = p.unionByName(older).unionByName(newer).unionByName(p)
    got = FA.latest_poll(both, AS_OF)
    assert got.count() == 7 and {r.time_fetched for r in got.collect()} == {AS_OF}


def test_replay_matches_a_walk_over_random_polls(spark):
    """Several leagues with polls hours to weeks apart, exact seven-day gaps and empty lists."""
    import random

    rng, data, expected = random.Random(11), [], []
    for league in range(12):
        t, sent_at, sent = T("2026-11-01 07:00:00"), None, set()
        for _ in range(rng.randrange(1, 60)):
            t += dt.timedelta(hours=rng.choice([1, 10, 14, 84, 168, 200]))
            names = sorted(rng.sample("ABCDE", rng.choice([0, 1, 1, 2, 3])))
            data += [(league, i, f"{n} X PG", f"{n} X.", "FA", 50.0, t) for i, n in enumerate(names)]
            if names and (sent_at is None or t - sent_at >= dt.timedelta(days=7) or set(names) - sent):
                sent_at, sent = t, set(names)
                expected += [(league, t, f"{n} X.") for n in names]
    polls = spark.createDataFrame(data, schemas.FREE_AGENT_POLLS)
    assert rows(FA.alert_replay(polls), ["league_id", "time_fetched", "name"]) == sorted(expected, key=repr)
