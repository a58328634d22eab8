"""Language identification by the nearest centroid.

A text becomes a vector of its byte trigrams, weighted by TF-IDF and scaled to length one. Every
language has several centroids, found by clustering a bounded sample of its labelled documents;
the closest one by cosine names the language. A text far from all centroids is flagged.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankpulse.llm.common import saved, slices, texts

SIZE_BITS = 12
BROADCAST_ROWS = 1_000_000
AT_ONCE = 200  # languages whose centroids a task holds; more are compared one block after another
#: Bytes of letters for themselves, all others as a space.
LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def trigrams(text: str) -> np.ndarray:
    """Hashed counts of byte trigrams of the lower-cased letters."""
    b = np.frombuffer(b" " + text.lower().encode().translate(LETTERS) + b"  ", np.uint8).astype(np.uint32)
    code = b[:-2] << 16 | b[1:-1] << 8 | b[2:]
    code = code[code != 0x202020]
    return np.bincount(code * np.uint32(2654435761) >> np.uint32(32 - SIZE_BITS), minlength=1 << SIZE_BITS)


def unit_rows(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means; the first centre is the mean, each further one the row furthest from all."""
    centres = unit_rows(vectors.mean(0, keepdims=True))
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(1).argmin()]])
    for _ in range(rounds):
        near = (vectors @ centres.T).argmax(1)
        centres = unit_rows(np.array([vectors[near == j].mean(0) if (near == j).any() else c for j, c in enumerate(centres)]))
    return centres


def learn_centroids(training: DataFrame, per_language: int = 400, clusters: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Centroids (lang and centre) and inverse document frequencies, from at most ``per_language``
    documents of each language. The sample is chosen by a hash of doc_id, and each language is
    clustered in a task of its own."""
    known = training.where("lang is not null and text is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (known.select("lang", "doc_id").withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= per_language).select("doc_id").distinct())
    chosen = saved(chosen)
    if chosen.count() <= BROADCAST_ROWS:  # then the texts need no shuffle
        chosen = F.broadcast(chosen)
    sample = saved(known.select("doc_id", "lang", "text").join(chosen, "doc_id"))

    def frequencies(batches):
        seen = np.zeros(1 << SIZE_BITS, np.int64)
        for batch in slices(batches):
            for text in texts(batch.column("text")):
                seen += trigrams(text) > 0
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(seen))), pa.array(seen)], names=["cell", "n"])

    n = sample.count()
    found = sample.select("text").mapInArrow(frequencies, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    weights = np.zeros(1 << SIZE_BITS)
    weights[found.column("cell").to_numpy()] = np.log((n + 1) / (found.column("n").to_numpy() + 1)) + 0.1

    def centres(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = unit_rows(np.array([trigrams(x) for x in rows["text"]]) * weights)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centre": [*map(list, cluster(vectors, clusters))]})

    return saved(sample.groupBy("lang").applyInPandas(centres, "lang string, centre array<double>")), weights


def identify_language(docs: DataFrame, training: DataFrame, min_similarity: float = 0.2) -> DataFrame:
    """doc_id, lang_pred, score (cosine with the nearest centroid, 0 to 1) and ``rejected`` (the
    score is below ``min_similarity``, so the language may be none of the learned ones).

    ``und`` with score 0 stands for null texts, texts without a letter, and any text if there is
    nothing to learn from. Repeated rows give equal rows; columns but doc_id and text are ignored."""
    fitted, weights = learn_centroids(training)
    languages = [r["lang"] for r in fitted.select("lang").distinct().orderBy("lang").collect()]

    def compare(sent):
        def scan(batches):
            names, towards, weight = sent.value
            for batch in slices(batches, 2 << 20):
                own = texts(batch.column("text"))
                counts = np.array([trigrams(x) for x in own], np.float32)
                size = np.maximum(np.linalg.norm(counts * weight, axis=1), 1e-12)
                cosine = np.clip(counts @ towards / size[:, None], 0, 1)
                best, score = cosine.argmax(1), cosine.max(1).astype(float)
                before = batch.column("score").to_numpy()
                better = (score > before) & np.array([any(map(str.isalpha, x)) for x in own])
                named = [names[b] if new else old for b, new, old in zip(best, better, batch.column("lang_pred").to_pylist())]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), pa.array(named, pa.string()),
                                                  pa.array(np.where(better, score, before))], names=["doc_id", "text", "lang_pred", "score"])
        return scan

    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.lit("und").alias("lang_pred"), F.lit(-1.0).alias("score"))
    for i in range(0, len(languages), AT_ONCE):
        some = fitted.where(F.col("lang").isin(languages[i:i + AT_ONCE])).orderBy("lang").collect()
        towards = (np.array([r["centre"] for r in some]) * weights).astype(np.float32).T
        sent = docs.sparkSession.sparkContext.broadcast(([r["lang"] for r in some], towards, weights.astype(np.float32)))
        found = found.mapInArrow(compare(sent), "doc_id long, text string, lang_pred string, score double")
    score = F.greatest("score", F.lit(0.0))
    return found.select("doc_id", "lang_pred", score.alias("score"), (score < min_similarity).alias("rejected"))
