"""From raw documents to tokens: quality rules, near-duplicates, benchmark passages, secrets and
byte-pair encoding, one stage after another.

Each stage takes the documents its predecessor kept and returns a DataFrame with the columns of
``documents``; the last one returns token ids. ``run`` writes every stage's result to the shared
checkpoint folder before the next begins, so a stage that fails or loses executors repeats only
its own work.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankpulse.llm import bpe, decontaminate, quality, secrets, simhash
from rankpulse.llm.common import table, vocabulary_file
from rankpulse.session import new_workspace


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return quality.keep_good(docs, quality.language_references(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.keep_one_each(docs, shingle=4, distance=4)


def unseen_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that contain passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, table(spark, tables_dir, "benchmark"))


def masked_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Masks secrets in the texts; n_chars follows."""
    masked = secrets.mask_secrets(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def encoded_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, token ids and their number."""
    found = bpe.encode_documents(docs, vocabulary_file("byte_bpe_50k.json"))
    return found.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("benchmark decontamination", unseen_documents),
    ("secret scans", masked_documents),
    ("byte-pair encoding", encoded_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables."""
    docs, folder = table(spark, tables_dir, "documents"), new_workspace(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/stage-{i}")
        docs = spark.read.parquet(f"{folder}/stage-{i}")
    return docs
