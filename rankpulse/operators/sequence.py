"""Ordering operators that stay balanced under skew.

A window over (source, player) would put every row of a hot key (one player can sit on every
snapshot of a board) into one task. ``with_previous`` instead sorts within (key, calendar day)
and carries each day's last row into the next day through a per-day aggregate, so no task holds
more than one key-day, while the result equals a plain ``lag`` over the whole key.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankpulse.functions.time import epoch_micros

_DAY = "_seq_day"
DAY_COLUMN = _DAY
ROWS_PER_PARTITION = 200_000


def cluster_rows(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """Shuffle by ``keys`` into as many partitions as ``rows``, the number of rows, asks for.

    Adaptive execution merges partitions until there is about one for each core, so a task that sorts
    its rows would need more memory the larger the table is. Small tables are left to it.
    Fewer partitions than the session's default would be shuffled again by a join.
    """
    spark, partitions = df.sparkSession, -(-rows // ROWS_PER_PARTITION)
    if partitions <= spark.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(max(partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys)


def distinct_rows(df: DataFrame, cluster_by: list) -> DataFrame:
    """Drop rows identical in every column, shuffling once by ``cluster_by``.

    A later aggregate or window keyed by a superset of ``cluster_by`` needs no further shuffle.
    """
    return df.repartition(*cluster_by).dropDuplicates()


def drop_copies(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Drop rows identical in every column, where ``keys`` and ``order`` together are all columns.

    Copies are neighbours once a key's rows are in order, so one sort finds them without a hash table
    of the rows, and a later window by the same keys and first order columns needs no other sort.
    """
    row = F.struct(*order)
    before = F.lag(row).over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_seq_copy", before.eqNullSafe(row)).where("NOT _seq_copy").drop("_seq_copy")


def with_previous(df: DataFrame, keys: list[str], order: list[str], carry: list[str],
                  prefix: str = "prev_", seed: DataFrame | None = None) -> DataFrame:
    """Add ``prefix + c`` for every c in ``carry``: the value of the previous row of the same
    ``keys`` group, rows ordered by ``order`` (the first order column is a timestamp).

    ``order`` must be unique within a key group. The previous row may lie on any earlier day.
    When ``df`` already carries ``DAY_COLUMN`` (the date of the first order column), a shuffle
    that produced it by (keys, day) is reused. ``seed`` (keys plus a ``_seq_seed`` struct of
    the carry columns) gives the predecessor of each key's first row, for a ``df`` that only
    holds a recent slice of the rows.
    """
    d = df if _DAY in df.columns else df.withColumn(_DAY, F.to_date(F.col(order[0])))
    payload = F.struct(*[F.col(c) for c in carry])
    within = Window.partitionBy(*keys, _DAY).orderBy(*order)
    rows = d.withColumn("_seq_prev", F.lag(payload).over(within))
    # Last row of every key-day (reusing the window's sort), then the last row of the key's
    # latest earlier day.
    last = rows.groupBy(*keys, _DAY).agg(F.max_by(payload, F.struct(*order)).alias("_seq_last"))
    by_day = Window.partitionBy(*keys).orderBy(_DAY)
    carry_in = last.select(*keys, _DAY, F.lag("_seq_last").over(by_day).alias("_seq_in"))
    joined = rows.join(carry_in, [*keys, _DAY], "left")
    prev = F.coalesce(F.col("_seq_prev"), F.col("_seq_in"))
    if seed is not None:
        joined = joined.join(seed, keys, "left")
        prev = F.coalesce(prev, F.col("_seq_seed"))
    return joined.select(*[F.col(c) for c in df.columns if c != _DAY],
                         *[prev[c].alias(prefix + c) for c in carry])


def last_before(df: DataFrame, keys: list[str], order: list[str], carry: list[str]) -> DataFrame:
    """Per key, the carry columns of its last row by ``order`` (a timestamp and a whole number), as a
    ``_seq_seed`` struct. An aggregate, so it combines map-side and never gathers a key's rows in one task.

    The order is compared as one number and each column is kept by itself. Spark can then update a key's
    values in place; for structs it would first sort all rows that a task reads, however many.
    """
    time, place = epoch_micros(order[0]), F.coalesce(order[1], F.lit(-2**63))
    at = time.cast("decimal(19,0)") * F.lit(Decimal(2**64)) + place.cast("decimal(19,0)")
    last = df.withColumn("_seq_at", at).groupBy(*keys).agg(
        *[(F.max(c) if c == order[0] else F.max_by(c, "_seq_at")).alias(f"_seq_{c}") for c in carry])
    return last.select(*keys, F.struct(*[F.col(f"_seq_{c}").alias(c) for c in carry]).alias("_seq_seed"))


def with_neighbors(df: DataFrame, keys: list[str], order: list[str], carry: list[str]
                   ) -> DataFrame:
    """Both the previous (``prev_``) and the next (``next_``) row's carry columns, from one
    sort per key-day: within a day by lag and lead, across days through each day's first and
    last row and a lag and lead over the key's days."""
    d = df if _DAY in df.columns else df.withColumn(_DAY, F.to_date(F.col(order[0])))
    payload = F.struct(*[F.col(c) for c in carry])
    within = Window.partitionBy(*keys, _DAY).orderBy(*order)
    rows = d.withColumn("_seq_prev", F.lag(payload).over(within)).withColumn(
        "_seq_next", F.lead(payload).over(within))
    ends = rows.groupBy(*keys, _DAY).agg(
        F.min_by(payload, F.struct(*order)).alias("_first"),
        F.max_by(payload, F.struct(*order)).alias("_last"))
    by_day = Window.partitionBy(*keys).orderBy(_DAY)
    carry_in = ends.select(*keys, _DAY, F.lag("_last").over(by_day).alias("_in_prev"),
                           F.lead("_first").over(by_day).alias("_in_next"))
    joined = rows.join(carry_in, [*keys, _DAY], "left")
    prev = F.coalesce(F.col("_seq_prev"), F.col("_in_prev"))
    nxt = F.coalesce(F.col("_seq_next"), F.col("_in_next"))
    return joined.select(*[F.col(c) for c in df.columns if c != _DAY],
                         *[prev[c].alias("prev_" + c) for c in carry],
                         *[nxt[c].alias("next_" + c) for c in carry])


def distinct_times(df: DataFrame, keys: list[str], time_col: str = "time_fetched") -> DataFrame:
    """One row per key and distinct time: the polls or snapshots of a source.

    The aggregate combines map-side, so a source polled often is not a hot key.
    """
    return df.groupBy(*keys, time_col).agg(F.count(F.lit(1)).alias("_rows")).drop("_rows")


def poll_sequence(times: DataFrame, keys: list[str], time_col: str = "time_fetched") -> DataFrame:
    """Number a source's distinct times 1, 2, ... in time order, without a window over the
    whole source: rank within the day plus the count of earlier-day times."""
    d = times.withColumn(_DAY, F.to_date(time_col))
    within = d.withColumn("_seq_in_day", F.row_number().over(
        Window.partitionBy(*keys, _DAY).orderBy(time_col)))
    per_day = d.groupBy(*keys, _DAY).agg(F.count(F.lit(1)).alias("_n"))
    offset = per_day.select(*keys, _DAY, F.coalesce(F.sum("_n").over(
        Window.partitionBy(*keys).orderBy(_DAY).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    out = within.join(offset, [*keys, _DAY], "left")
    return out.select(*[F.col(c) for c in times.columns],
                      (F.col("_offset") + F.col("_seq_in_day")).cast("long").alias("seq"))
