r"""Text exports of database tables, as ``COPY ... TO`` style dumps have them: a line per row, no header,
fields separated by tabs, NULL as \N, and a backslash before each tab, line feed, carriage return
and backslash of a text. A text may therefore go on in the next line.

Exports lie in one folder ``board_id=...`` per board. Large files are read in parallel, block by block.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# a tab, then everything up to the next one that no backslash escapes
FIELD_PATTERN = r"(?s)\t((?:[^\t\\]++|\\.)*+)"


def _goes_on(line) -> Column:
    """Whether a line ends within a text: its last backslash escapes the line feed."""
    trailing = F.length(line) - F.length(F.rtrim(F.col(line), F.lit("\\")))
    return trailing % 2 == 1


def export_records(spark: SparkSession, location: str) -> DataFrame:
    """The rows of the exports as board_id and record, with texts over several lines put together.

    Only neighbouring lines of one block are compared; the last line of a block is handed to the next
    one separately. Lines that belong together are few, and only these are grouped.
    """
    lines = (spark.read.schema("value string, board_id long").option("lineSep", "\n").text(location)
             .select("board_id", "value", F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at")))
    lines = lines.withColumn("open", _goes_on("value"))
    ends = lines.groupBy("file", "block").agg(F.max_by("open", "at").alias("open"))
    ends = ends.select("file", "block", F.lag("open", 1, False).over(Window.partitionBy("file").orderBy("block")).alias("before"))
    within = F.lag("open").over(Window.partitionBy("file", "block").orderBy("at"))
    lines = lines.withColumn("continues", within).join(ends, ["file", "block"])
    lines = lines.withColumn("continues", F.coalesce("continues", "before"))

    whole = lines.where(~F.col("open") & ~F.col("continues")).select("board_id", F.col("value").alias("record"))
    order = Window.partitionBy("file").orderBy("block", "at")
    parts = lines.where(F.col("open") | F.col("continues"))
    parts = parts.withColumn("row", F.sum((~F.col("continues")).cast("long")).over(order))
    joined = parts.groupBy("board_id", "file", "row").agg(F.sort_array(F.collect_list(F.struct("block", "at", "value"))).alias("parts"))
    return whole.unionByName(joined.select("board_id", F.array_join("parts.value", "\n").alias("record")))


def read_export(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Exported rows in the columns of ``schema``, whose first one is board_id. A value that doesn't
    fit its column's type fails the read instead of becoming NULL."""
    records = export_records(spark, location)
    fields = F.regexp_extract_all(F.concat(F.lit("\t"), "record"), F.lit(FIELD_PATTERN), 1)

    def value(i: int, field: T.StructField) -> Column:
        raw = F.element_at("fields", i)
        text = F.regexp_replace(raw, r"(?s)\\(.)", "$1")
        return F.when(raw != "\\N", text.cast(field.dataType)).alias(field.name)

    rows = records.select("board_id", fields.alias("fields"))
    return rows.select("board_id", *[value(i, f) for i, f in enumerate(schema.fields[1:], 1)])


def write_export(rows: DataFrame, location: str) -> None:
    """Save rows as ``read_export`` takes them, into a new folder. NaN is written as NULL."""
    fields = []
    for field in rows.schema.fields[1:]:
        c = F.col(field.name)
        if isinstance(field.dataType, T.DoubleType):
            c = F.nanvl(c, F.lit(None).cast("double"))
        fields.append(F.coalesce(F.regexp_replace(c.cast("string"), r"([\t\n\r\\])", r"\\$1"), F.lit("\\N")))
    lines = rows.select("board_id", F.concat_ws("\t", *fields).alias("value"))
    lines.write.partitionBy("board_id").mode("errorifexists").option("lineSep", "\n").text(location)
