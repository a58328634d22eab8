"""Properties: velocity equals a plain per-key loop on random histories, whatever the
partitioning; deltas of a player sum to last minus first.

Random histories are generated here; every name and count is made up.
"""

import datetime as dt
import decimal
import random

from conftest import history_frame, rows

from rankpulse.operators.velocity import velocity, velocity_between

D = decimal.Decimal


def _round2(n: int, d: int):
    """n / d to two places, half away from zero, exactly."""
    if d == 0:
        return None
    q = (200 * abs(n) + abs(d)) // (2 * abs(d))
    q = -q if (n < 0) != (d < 0) else q
    return D(q) / 100


def _brute(data):
    out = []
    seen = sorted(set(data), key=lambda r: (r[0], r[2] is None, r[2] or "", r[4], r[1]))
    prev = {}
    for b, idx, p, adds, t in seen:
        if p is None:
            continue
        key = (b, p)
        pa, pt = prev.get(key, (None, None))
        delta = None if adds is None or pa is None else adds - pa
        secs = None if pt is None else int((t - pt).total_seconds())
        mh = None if secs is None else int(_round2(secs, 60) * 100)
        pct = None if delta is None or not adds else _round2(delta * 100, adds)
        rate = None if delta is None or mh is None or mh == 0 else _round2(delta * 100, mh)
        out.append((b, p, idx, adds, pa, delta, pct, rate, pt, secs,
                    None if mh is None else D(mh) / 100, t))
        prev[key] = (adds, t)
    return out


def _random_history(seed: int):
    rnd = random.Random(seed)
    t0 = dt.datetime(2024, 3, 1, 5, 0, 0)
    data = []
    for b in (1, 2):
        t = t0
        for _ in range(rnd.randint(10, 40)):
            t += dt.timedelta(seconds=rnd.choice([299, 300, 310, 600, 3600 * 7, 86400 * 2]))
            names = rnd.sample(["A", "B", "C", "D", "E"], rnd.randint(1, 4))
            if rnd.random() < 0.2:
                names.append(names[0])  # a namesake in the same snapshot (made up)
            for i, p in enumerate(names, start=1):
                adds = rnd.choice([None, rnd.randint(0, 500)])
                data.append((b, i, p if rnd.random() > 0.05 else None, adds, t))
    data += rnd.sample(data, min(5, len(data)))  # exact repeats
    return data


def test_velocity_matches_a_plain_loop(spark):
    cols = ["board_id", "player", "buzz_index", "adds", "prev_adds", "adds_since_last_fetch",
            "pct_change_from_prev", "adds_per_minute", "prev_time_fetched",
            "seconds_since_last_fetch", "minutes_since_last_fetch", "time_fetched"]
    for seed in range(4):
        data = _random_history(seed)
        h = history_frame(spark, data)
        got = rows(velocity(h), cols)
        assert got == sorted(_brute(data), key=repr), seed
        shuffled = rows(velocity(h.repartition(7).sortWithinPartitions("adds")), cols)
        assert shuffled == got


def test_range_velocity_matches_full(spark):
    data = _random_history(11)
    h = history_frame(spark, data)
    full = velocity(h)
    start, end = dt.datetime(2024, 3, 3), dt.datetime(2024, 3, 5, 12)
    part = velocity_between(h, start, end)
    want = full.where((full.time_fetched >= start) & (full.time_fetched <= end))
    assert rows(part) == rows(want)


def test_deltas_telescope(spark):
    data = [(1, 1, "A", a, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=5 * i))
            for i, a in enumerate([3, 9, 4, 4, 20, 0, 7])]
    v = velocity(history_frame(spark, data)).collect()
    assert sum(r.adds_since_last_fetch or 0 for r in v) == 7 - 3
