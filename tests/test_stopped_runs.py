"""A trend alert run stopped at any write: the next run finishes it, and every message goes out once."""

import datetime as dt
import json
import os

import pytest
from conftest import history_frame, rows

from rankpulse.plans import trend as TJ
from rankpulse.sources import sinks

AS_OF = dt.datetime(2026, 11, 2, 12, 5)


class Stopped(Exception):
    pass


def history(spark, *more):
    """Two boards with one fast riser each; the names are made up for the test."""
    data = [(b, 1, p, adds, f"2026-11-02 12:0{m}:00") for b, p in ((1, "Ann Lee"), (2, "Bo Diaz")) for m, adds in ((0, 10), (5, 500))]
    return history_frame(spark, data + list(more))


def sent_messages(folder):
    found = []
    for run, _, files in os.walk(f"{folder}/outbox/trend"):
        for name in files:
            if name.endswith(".json"):
                with open(f"{run}/{name}") as f:
                    found += [json.loads(line)["board_id"] for line in f]
    return sorted(found)


@pytest.mark.parametrize("step", range(8))
def test_no_message_is_lost_or_doubled(spark, workdir, monkeypatch, step):
    """Every function that writes counts as a step; the run stops right before or right after one."""
    ledger, left = sinks.ledger_store(spark, f"{workdir}/ledger"), [step]

    def stopping(write):
        def run(*args, **kwargs):
            for after in (False, True):
                if left[0] == 0:
                    left[0] = -1
                    raise Stopped
                left[0] -= 1
                if not after:
                    result = write(*args, **kwargs)
            return result
        return run

    with monkeypatch.context() as patch:
        for name in ("save_decision", "write_outbox", "mark"):
            patch.setattr(TJ, name, stopping(getattr(TJ, name)))
        patch.setattr(ledger, "append", stopping(ledger.append))
        with pytest.raises(Stopped):
            TJ.run_trend_alerts(history(spark), ledger, workdir, AS_OF)
    # Since then, a late row made a third player trend at that time.
    late = [(3, 1, "Cy Fox", 10, "2026-11-02 12:00:00"), (3, 1, "Cy Fox", 400, "2026-11-02 12:05:00")]
    resumed = rows(TJ.resume_trend_alerts(ledger, workdir), ["board_id", "player"])
    assert resumed == ([] if step in (0, 7) else [(1, "Ann Lee"), (2, "Bo Diaz")])
    again = TJ.run_trend_alerts(history(spark, *late), ledger, workdir, AS_OF)
    assert again.count() == (3 if step == 0 else 1)
    assert sent_messages(workdir) == [1, 2, 3]
    assert rows(ledger.read(), ["board_id", "player"]) == [(1, "Ann Lee"), (2, "Bo Diaz"), (3, "Cy Fox")]
    assert TJ.resume_trend_alerts(ledger, workdir).count() == 0
