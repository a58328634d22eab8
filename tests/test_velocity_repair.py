"""The stored velocity table after late pages: equal to a full computation, other days untouched."""

import os

from conftest import rows, tables

from rankpulse.operators.velocity import velocity
from rankpulse.plans import queries as Q
from rankpulse.sources import sinks


def files(folder):
    return {day: sorted(os.listdir(f"{folder}/{day}")) for day in os.listdir(folder) if day.startswith("fetch_date=")}


def test_repaired_velocity_equals_a_full_computation(spark, workdir):
    d = tables("sf0.001")
    history = sinks.history_store(spark, f"{workdir}/buzz_history", [f"{d}/buzz_history.parquet"])
    stored = sinks.velocity_store(spark, f"{workdir}/velocity")
    before = {(r["board_id"], r["player"], r["time_fetched"], r["buzz_index"]): r for r in velocity(history.read()).collect()}
    stored.append(velocity(history.read()))
    old_files = files(f"{workdir}/velocity")

    changes = Q.late_repair_run(spark, d, workspace=workdir).collect()
    after = {(r["board_id"], r["player"], r["time_fetched"], r["buzz_index"]): r for r in velocity(history.read()).collect()}
    expected = ([("added", *after[k]) for k in after.keys() - before.keys()] + [("removed", *before[k]) for k in before.keys() - after.keys()]
                + [("changed", *after[k]) for k in after.keys() & before.keys() if after[k] != before[k]])
    assert expected and sorted(map(tuple, changes), key=repr) == sorted(expected, key=repr)
    assert rows(stored.read()) == sorted(map(tuple, after.values()), key=repr)

    touched = {f"fetch_date={r['time_fetched'].date()}" for r in changes}
    assert {day for day, names in files(f"{workdir}/velocity").items() if old_files.get(day) != names} == touched
    assert Q.late_repair_run(spark, d, workspace=workdir).count() == 0
