"""The streamed leaderboard: bounded state, late rows, and days that are final."""

import datetime as dt

import pandas as pd
from conftest import rows

from rankpulse.operators.leaderboards import daily_top_adds
from rankpulse.streaming.aggregates import emit_leaders


class State:
    """Stands in for the state of one board, day and part."""
    exists, hasTimedOut = False, False

    def update(self, value):
        self.exists, self.get = True, value

    def setTimeoutTimestamp(self, at):
        self.until = at


def test_state_holds_the_best_and_their_ties_only():
    state, day = State(), dt.date(2026, 11, 2)
    # everyone rises in turn; two are tied for the second place in the end
    batches = [pd.DataFrame({"player": [f"p{i}" for i in range(1000)], "adds": range(n, n + 1000)}) for n in (0, 500)]
    last = pd.DataFrame({"player": ["p0", "p1", "p2"], "adds": [2000, 1499, None]})
    for b in (batches[:1], [*batches[1:], last]):
        out = list(emit_leaders(2)((7, day, 0), iter(b), state))[-1]
    assert dict(zip(*state.get)) == {"p0": 2000, "p1": 1499, "p999": 1499}
    assert sorted(out["player"]) == ["p0", "p1", "p999"] and state.until == pd.Timestamp("2026-11-03").value // 1_000_000
