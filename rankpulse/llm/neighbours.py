"""Approximate nearest neighbours by Euclidean distance, over balanced posting lists.

A bounded sample is split in halves, again and again, so that each of the resulting lists has about as
many vectors as the others; their means are the centroids. Every vector is posted to the list of
its nearest centroid and, if it lies near a boundary, to the next one too. A query reads the
lists whose centroids are hardly farther than its nearest one. Both find centroids by walking
a graph of neighbouring centroids, held in memory by each task. Distances within a list are
computed for all of its queries together.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankpulse.llm.common import saved

LIST_ROWS = 1_000  # vectors a list is meant to hold
MOST_LISTS = 8_192  # bounds the sample and what each task holds; beyond it, lists grow
SAMPLED_PER_LIST = 32
PIECE_ROWS = 20_000  # vectors of one list that a task compares with its queries
BOUNDARY, REACH = 1.05, 1.15  # distance ratios: lists a vector is posted to, lists a query reads
MOST_POSTED = 2
AT_ONCE = 512


def matrix(column) -> np.ndarray:
    """A column of equally long, non-null arrays as rows of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T), 0)


class Centroids:
    """Means of balanced parts of a sample, and a graph that links each to its nearest ones."""

    def __init__(self, sample: np.ndarray, lists: int):
        parts = [np.arange(len(sample))]
        while len(parts) < min(lists, len(sample)):
            parts.sort(key=len)
            parts += self._halves(sample, parts.pop())
        self.means = np.array([sample[p].mean(0) for p in parts])
        nearest = np.concatenate([squared_distances(x, self.means).argmin(1)
                                  for x in np.array_split(sample, 1 + len(sample) // AT_ONCE)])
        self.share = np.bincount(nearest, minlength=len(parts)) / len(sample)
        near = np.concatenate([np.argsort(squared_distances(x, self.means), axis=1)[:, :16]
                               for x in np.array_split(self.means, 1 + len(parts) // AT_ONCE)])
        ring = (np.arange(len(parts)) + 1) % len(parts)  # keeps the graph in one piece
        self.links = np.concatenate([near, ring[:, None]], axis=1)
        self.starts = np.arange(0, len(parts), max(1, math.isqrt(len(parts)) // 2))

    @staticmethod
    def _halves(sample: np.ndarray, part: np.ndarray) -> list[np.ndarray]:
        """Cut at the median along the line between two means, which are improved a few times."""
        x = sample[part]
        a, b = x[0], x[squared_distances(x[:1], x)[0].argmax()]
        for _ in range(4):
            order = np.argsort(x @ (b - a), kind="stable")
            left, right = order[:len(x) // 2], order[len(x) // 2:]
            a, b = x[left].mean(0), x[right].mean(0)
        return [part[left], part[right]]

    def within(self, points: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Point, list and distance for all lists found within ``ratio`` times the distance of
        the nearest, by point and distance. From some starting centroids, the walk goes on from every
        centroid in reach until it meets no new one."""
        out = []
        for first in range(0, len(points), AT_ONCE):
            some = points[first:first + AT_ONCE]
            known = np.full((len(some), len(self.means)), np.inf)
            known[:, self.starts] = np.sqrt(squared_distances(some, self.means[self.starts]))
            done = np.zeros(known.shape, bool)
            while True:
                near = known <= ratio * known.min(1, keepdims=True)
                point, node = np.nonzero(near & ~done)
                if not len(point):
                    break
                done[point, node] = True
                new = np.zeros(known.shape, bool)
                new[np.repeat(point, self.links.shape[1]), self.links[node].ravel()] = True
                point, node = np.nonzero(new & np.isinf(known))
                for i in range(0, len(point), 1 << 16):
                    p, n = point[i:i + (1 << 16)], node[i:i + (1 << 16)]
                    known[p, n] = np.sqrt(((some[p] - self.means[n]) ** 2).sum(1))
            point, node = np.nonzero(near)
            distance = known[point, node]
            order = np.lexsort((distance, point))
            out.append((first + point[order], node[order], distance[order]))
        return tuple(np.concatenate(x) for x in zip(*out))


def posted(rows: DataFrame, centroids: Centroids, ratio: float, most: int | None = None) -> DataFrame:
    """list, vec_id and embedding: each row once for each list within reach, the ``most`` nearest."""

    def scan(batches):
        for batch in batches:
            if batch.num_rows:
                point, node, _ = centroids.within(matrix(batch.column("embedding")), ratio)
                if most:
                    rank = np.arange(len(point)) - np.searchsorted(point, point)
                    point, node = point[rank < most], node[rank < most]
                for i in range(0, len(point), 10_000):
                    some = batch.take(pa.array(point[i:i + 10_000]))
                    yield pa.RecordBatch.from_arrays([pa.array(node[i:i + 10_000]), *some.columns],
                                                     names=["list", "vec_id", "embedding"])

    return rows.select("vec_id", "embedding").mapInArrow(scan, "list long, vec_id long, embedding array<double>")


def nearest_in_list(k: int):
    """Compares the queries and the vectors of one list, or of a piece of it."""

    def compare(_, queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(queries) and len(vectors):
            q, v = matrix(queries["embedding"]), matrix(vectors["embedding"])
            q_id, v_id = queries["vec_id"].to_numpy(), vectors["vec_id"].to_numpy()
            for i in range(0, len(q), 128):
                some = q[i:i + 128]
                rough = squared_distances(some, v)
                limit = np.partition(rough, min(k, len(v)) - 1, axis=1)[:, [min(k, len(v)) - 1]]
                # The short formula is off by rounding; all that may be among the nearest are kept.
                slack = 1e-12 * ((some * some).sum(1)[:, None] + (v * v).sum(1))
                a, b = np.nonzero(rough <= limit + slack + slack.max())
                found.append((q_id[i + a], v_id[b], np.sqrt(((some[a] - v[b]) ** 2).sum(1))))
        return pa.table(dict(zip(["query_id", "vec_id", "score"], map(np.concatenate, zip(*found)))))

    return compare


def usable(vectors: DataFrame) -> tuple[DataFrame, int]:
    """vec_id and embedding (doubles) of the rows that take part, and their number."""
    x = F.col("embedding")
    finite = F.forall(x, lambda e: e.isNotNull() & (F.abs(e) < float("inf")))  # NaN is greater than infinity
    good = (vectors.select("vec_id", x.cast("array<double>").alias("embedding"))
            .where("vec_id IS NOT NULL").where(finite & F.exists(x, lambda e: e != 0)))
    common = good.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return (good.where(F.size("embedding") == common["size"]), common["count"]) if common else (good, 0)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: for each row that ``is_query`` selects, the k
    nearest other rows found, by distance, then vec_id. is_query: a condition on vec_id.

    Rows take no part if vec_id or the vector is null, the vector is all zero, has a null or
    non-finite component, or has another length than most. With k rows or fewer, all others are found.
    Equal vectors are compared once: of each, the k + 1 smallest vec_ids are posted, as no
    others can be among the k nearest. Repeated rows count once."""
    rows, count = usable(vectors)
    lists = min(MOST_LISTS, max(1, count // LIST_ROWS))
    share = min(1.0, SAMPLED_PER_LIST * max(lists, 32) / max(count, 1))
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < share * (1 << 20)).select("embedding").toArrow()
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if not count:
        return empty
    sample = matrix(sample["embedding"]) if len(sample) else matrix(rows.limit(1).select("embedding").toArrow()["embedding"])
    centroids = Centroids(np.unique(sample, axis=0), lists)
    pieces = F.array(*(F.lit(math.ceil(MOST_POSTED * s * count / PIECE_ROWS) or 1) for s in centroids.share.tolist()))
    pieces = F.get(pieces, F.col("list").cast("int"))

    copy = F.dense_rank().over(Window.partitionBy("hash", "embedding").orderBy("vec_id"))
    kept = (rows.withColumn("hash", F.xxhash64("embedding")).withColumn("copy", copy).where(F.col("copy") <= k + 1)
            .dropDuplicates(["hash", "embedding", "vec_id"]))
    index = (posted(kept, centroids, BOUNDARY, MOST_POSTED)
             .withColumn("piece", F.pmod(F.xxhash64("vec_id"), pieces)))
    asked = rows.where(is_query).distinct()
    first = saved(asked.groupBy("embedding").agg(F.min("vec_id").alias("vec_id")))
    probes = (posted(first, centroids, REACH)
              .withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), (pieces - 1).cast("long")))))
    met = (probes.groupBy("list", "piece").cogroup(index.groupBy("list", "piece"))
           .applyInArrow(nearest_in_list(k + 1), "query_id long, vec_id long, score double"))
    best = (met.repartition("query_id").groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("score", "vec_id"))).alias("found")))
    answers = first.join(best, first["vec_id"] == best["query_id"]).select("embedding", F.slice("found", 1, k + 1).alias("found"))
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (asked.withColumnRenamed("vec_id", "query_id").join(answers, "embedding")
            .select("query_id", F.posexplode(others).alias("rank", "near"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "near.vec_id", "near.score"))
