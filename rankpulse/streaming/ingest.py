"""Continuous page ingest: each board keeps its last processed snapshot (time and adds vector)
as state, seeded through a stream-static join with a one-row-per-board table from the stored history and
the pages already fetched when the stream first starts. Those are ingested in batch, so no task gets a
board's whole archive. Kept rows go to a Parquet file sink, whose commit log makes appends exactly once across
restarts."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from rankpulse.functions.time import round_to_second
from rankpulse.operators.snapshots import advance_latest
from rankpulse.plans.trend import trend_quarantine
from rankpulse.schemas import HISTORY_COLUMNS
from rankpulse.sources import html as H

ROW_SCHEMA = ("board_id long, buzz_index long, player string, team_position string, drops long, "
              "adds long, pct_of_total_adds double, total long, time_fetched timestamp_ntz")
BOARD_STATE_SCHEMA = "time_us long, page_id long, adds_vector string"


def board_seeds(latest: DataFrame, page_vectors: DataFrame) -> DataFrame:
    """Each board's last snapshot among the latest stored ones and the pages taken in so far,
    whether these were stored or not: board_id, seed_time, seed_vector."""
    pages = page_vectors.groupBy("board_id").agg(
        F.max_by(F.struct("time_fetched", "adds_vector"), F.struct("time_fetched", "page_id")).alias("p"))
    return advance_latest(latest, pages.select("board_id", "p.*")).select(
        "board_id", F.col("time_fetched").alias("seed_time"), F.col("adds_vector").alias("seed_vector"))


def _vector(values) -> list:
    import pandas as pd

    return [None if v is None or pd.isna(v) else int(v) for v in values]


def fold_board_pages(key, batches, state):
    """Walk one board's new pages in (time, page_id) order; keep a page when its adds vector
    differs from the previous page's (kept or not); pages no newer than the state are ignored."""
    import pandas as pd

    pdf = pd.concat(list(batches), ignore_index=True)
    if state.exists:
        last_us, last_page, vec_json = state.get
        last_t = pd.Timestamp(last_us, unit="us")
        prev = json.loads(vec_json) if vec_json is not None else None
    else:
        seed_t = pdf["seed_time"].iloc[0]
        last_t = None if pd.isna(seed_t) else seed_t
        sv = pdf["seed_vector"].iloc[0]
        prev = None if sv is None or (not hasattr(sv, "__len__") and pd.isna(sv)) else _vector(sv)
        last_page = -1
    if last_t is not None:
        pdf = pdf[pdf["time_fetched"] > last_t]
    if pdf.empty:
        return
    kept = []
    for (t, page), rows in pdf.sort_values(["time_fetched", "page_id", "buzz_index"]).groupby(
            ["time_fetched", "page_id"], sort=True):
        vec = _vector(rows["adds"].tolist())
        if prev is None or vec != prev:
            kept.append(rows)
        prev, last_t, last_page = vec, t, page
    state.update((int(last_t.value // 1000), int(last_page), json.dumps(prev)))
    if kept:
        out = pd.concat(kept, ignore_index=True)[[c for c in HISTORY_COLUMNS]]
        for c in ("buzz_index", "drops", "adds", "total"):
            out[c] = out[c].astype("Int64")
        yield out


def stream_snapshot_ingest(page_stream: DataFrame, seeds: DataFrame) -> DataFrame:
    """Rows of changed snapshots from a stream of fetched board pages."""
    new = page_stream.join(seeds.select("board_id", "seed_time"), ["board_id"], "left")
    new = new.where(F.col("seed_time").isNull() | (round_to_second("time_fetched") > F.col("seed_time"))).drop("seed_time")
    rows = H.trend_page_rows(H.parse_trend_pages(new)).join(seeds, ["board_id"], "left")
    return rows.groupBy("board_id").applyInPandasWithState(
        fold_board_pages, ROW_SCHEMA, BOARD_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def stream_quarantine(page_stream: DataFrame) -> DataFrame:
    """Pages of the stream that give no snapshot, with the reason."""
    return trend_quarantine(H.parse_trend_pages(page_stream))
