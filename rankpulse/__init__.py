"""rankpulse: snapshot analytics for polled, ranked player boards on Apache Spark.

Boards of players and their add counts are polled every few minutes, and free-agent lists
twice a day. The package turns fetched pages into stored snapshots, keeps only snapshots that
changed, derives per-player deltas and adds-per-minute, builds daily leaderboards and reports,
and produces de-duplicated alerts, in batch and as Structured Streaming jobs. Every operator is a
function from DataFrames to DataFrames; writes are kept apart in ``rankpulse.sources.sinks``.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]

import sys as _sys

try:
    # Python functions that run on executors (entity decoding, the cooldown fold, stream state)
    # are shipped by value, so workers need not have this package installed.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError):
    pass
