"""Change detection: adds vectors compared with the immediate predecessor.

The snapshots below are made up for the tests.
"""

import datetime as dt

from conftest import history_frame, rows

T = dt.datetime.fromisoformat

# Successive snapshots in rank order and whether each is stored (names are not compared).
SEQUENCE = [
    ([("A", 9), ("B", 5)], True),
    ([("A", 9), ("B", 5)], False),
    ([("B", 9), ("A", 5)], False),
    ([("A", 5), ("B", 9)], True),
    ([("A", 9), ("B", 5)], True),
    ([("A", 9), ("B", 5), ("C", 0)], True),
    ([("A", 9), ("B", None), ("C", 0)], True),
    ([("A", 9), ("B", None), ("C", 0)], False),
]


def _times():
    # Two snapshots a day, across midnight, so the predecessor sometimes lies on another day.
    base = T("2024-01-01 22:00:00")
    return [base + dt.timedelta(hours=3 * i) for i in range(len(SEQUENCE))]


def _history(spark, board=1):
    data = []
    for (snap, _), t in zip(SEQUENCE, _times()):
        for i, (p, adds) in enumerate(snap, start=1):
            data.append((board, i, p, adds, t))
    return history_frame(spark, data)


def test_polling_gap_lag_spans_days(spark):
    from rankpulse.operators.reports import polling_gaps

    gaps = polling_gaps(_history(spark), 600).collect()
    assert len(gaps) == len(SEQUENCE) - 1
    assert all(g.gap_seconds == 3 * 3600 for g in gaps)
