"""What the corpus operators share: bounded slices of Arrow batches, byte views of text, tables
and vocabulary files."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from rankpulse.session import ensure_checkpoint_dir
from rankpulse.sources.tables import table_location

SLICE_BYTES = 8 << 20


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_location(tables_dir, name))


def slices(batches, limit: int = SLICE_BYTES):
    """Record batches cut so that a slice holds about ``limit`` bytes of its ``text`` column at
    most. A row is never cut; one longer than the limit stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a text column; null reads as empty."""
    large = pa.types.is_large_string(column.type)
    return [x or b"" for x in column.cast(pa.large_binary() if large else pa.binary()).to_pylist()]


def texts(column: pa.Array) -> list[str]:
    """A text column as strings; null reads as empty."""
    return [x or "" for x in column.to_pylist()]


def saved(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder and read from there: evaluated once, and
    still readable when executors are lost."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file's bytes, read once on the driver and sent to the tasks, which then need
    no copy of the file. ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()
