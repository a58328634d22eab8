"""The corpus operators applied to whole tables of a folder, with production settings. Long
results (spans, token ids, texts) are reduced to counts and digests; the operators return them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankpulse.llm import (bpe, chat, decontaminate, language_id, language_model, neighbours, quality, secrets, simhash,
                           token_counts, url_filter, word_runs)
from rankpulse.llm.common import table, vocabulary_file


def digest(column) -> F.Column:
    return F.sha2(F.encode(column, "UTF-8"), 256)


def remainder(modulus: int) -> F.Column:
    """Splits documents for training: the CRC-32 of doc_id as text, modulo ``modulus``. A null
    doc_id counts as 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus, F.lit(0))


URL_RULES = {
    "org/": url_filter.ALLOW,
    "example.org/es/": url_filter.BLOCK,
    "example.org/en/1": url_filter.BLOCK,
    "com/fr/": url_filter.ALLOW,
    "com/de/": url_filter.BLOCK,
}


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's url split into host and path, with the rule that fits it and a verdict."""
    return url_filter.judge_urls(table(spark, tables_dir, "pages"), URL_RULES)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets per document: counts of the plain kinds, a digest of their spans, and all spans."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    found = secrets.scan_secrets(table(spark, tables_dir, "documents"))
    return found.select("doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in secrets.BASE_KINDS),
                        digest(listed(of(*secrets.BASE_KINDS))).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near-duplicates."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"), shingle=4, distance=4)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that occur in benchmark passages, and the items these belong to."""
    found = decontaminate.find_contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("ranges", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        digest(F.array_join("items", ",")).alias("items_sha256"), (F.size("ranges") > 0).alias("contaminated"))


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document encoded to tokens and decoded again, as counts and digests."""
    vocabulary = vocabulary_file("byte_bpe_50k.json", tokenizer_dir)
    found = bpe.encode_documents(table(spark, tables_dir, "documents"), vocabulary)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        digest(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
                        digest(F.col("decoded")).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's counts, distances from the nearest language reference, and verdict."""
    docs = table(spark, tables_dir, "documents")
    return quality.judge_quality(docs, quality.language_references(docs))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's log10 probability under a word model and a partial-matching model, both
    learned from six sevenths of the documents."""
    docs = table(spark, tables_dir, "documents")
    found = language_model.score_documents(docs, docs.where(remainder(7) != 2))
    return found.select("doc_id", (remainder(7) == 2).alias("held_out"), *found.columns[1:])


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's size in bytes and tokens, and whether it exceeds a context of 4,096."""
    found = token_counts.count_tokens(table(spark, tables_dir, "documents"), vocabulary_file("piece_bpe_32k.model", tokenizer_dir))
    return found.withColumn("over_limit", F.col("n_tokens") > 4096)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from the labels of three quarters of the documents."""
    docs = table(spark, tables_dir, "documents")
    found = language_id.identify_language(docs, docs.where(remainder(4) != 2))
    return found.select("doc_id", (remainder(4) == 2).alias("held_out"), *found.columns[1:])


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    return neighbours.nearest_neighbours(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def conversation_digests(conversations: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Conversations formatted for training and read back, as counts and digests."""
    vocabulary = vocabulary_file("byte_bpe_50k.json", tokenizer_dir)
    return chat.read_back(chat.format_conversations(conversations, vocabulary), vocabulary)


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's periodic runs of words: their number, the one that repeats most often, and
    digests of all runs and of the text without repetitions."""
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    strongest = F.aggregate("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(
        b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a))
    found = word_runs.find_runs(docs).select("doc_id", "runs", "collapsed", strongest.alias("top"))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
                        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
                        digest(F.array_join(line, "")).alias("runs_sha256"), digest(F.col("collapsed")).alias("collapsed_sha256"))
