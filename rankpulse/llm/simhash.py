"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

Candidates come from the generalised pigeonhole principle. The 64 bits are dealt into m groups,
correlated bits together. If the groups' thresholds add up to d - m + 1, any two fingerprints
within d bits agree to within the threshold in at least one group. Groups may have unequal
thresholds; dynamic programming picks the ones with the lowest estimated cost. Each fingerprint
probes all keys within the threshold of its own key in a group, and full fingerprints decide.

Only distinct fingerprints take part, so exact copies cost nothing. Links of one bit are found
first and merged into groups; the wider search then joins fingerprints of different groups only,
so a crowd of near copies does not list all of its pairs.
"""

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankpulse.llm.common import saved, slices, utf8

BITS = 64
SEED = 42


def fingerprint(text: bytes, shingle: int) -> int:
    """Majority vote, bit by bit, over the XXH64 hashes of all word shingles of lower-cased
    text (A-Z only). A text shorter than a shingle is one shingle; without words it is zero."""
    words = text.lower().split()
    if not words:
        return 0
    line, digest = b" ".join(words), xxhash.xxh64_digest
    n = max(1, len(words) - shingle + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:n].tolist()
    stops = ends[-n:].tolist()
    votes = np.zeros(BITS, np.int64)
    for i in range(0, n, 255 * 256):
        hashes = b"".join([digest(line[a:b], SEED) for a, b in zip(starts[i:i + 255 * 256], stops[i:i + 255 * 256])])
        hashes += bytes(-len(hashes) % (255 * 8))  # whole blocks of 255 hashes, whose votes fit in a byte
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 255, BITS)
        votes += np.add.reduce(bits, axis=1, dtype=np.uint8).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """doc_id, fingerprint (a signed long) and text_hash of every row; null text counts as empty."""

    def scan(batches):
        for batch in slices(batches):
            prints = [fingerprint(x, shingle) for x in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(prints, pa.int64()), batch.column("text_hash")],
                                             names=["doc_id", "fingerprint", "text_hash"])

    return (docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
            .mapInArrow(scan, "doc_id long, fingerprint long, text_hash long"))


def bit_statistics(prints: DataFrame) -> np.ndarray:
    """How often each two bits are set together (on the diagonal: each bit), over all rows."""

    def scan(batches):
        together = np.zeros((BITS, BITS))
        for batch in batches:
            raw = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
            together += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(together.ravel())],
                                         names=["cell", "n"])

    rows = prints.select("fingerprint").mapInArrow(scan, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    out = np.zeros(BITS * BITS)
    for r in rows.collect():
        out[r["cell"]] = r["n"]
    return out.reshape(BITS, BITS)


def group_bits(together: np.ndarray, n: int, groups: int) -> list[list[int]]:
    """Equal groups of bits; each grows by the free bit most correlated with its members."""
    p = np.diag(together) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    related = np.abs(together / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)
    free, out = set(range(BITS)), []
    for left in range(groups, 0, -1):
        group = [min(free)]
        free.discard(group[0])
        while len(group) < (len(free) + len(group)) / left:
            best = max(free, key=lambda b: (related[b, group].sum(), -b))
            group.append(best)
            free.discard(best)
        out.append(group)
    return out


def allocate(groups: list[list[int]], set_share: np.ndarray, n: int, distance: int,
             compare_cost: float = 0.02) -> list[int]:
    """A threshold per group (-1: unused), adding up to distance - groups + 1, at the lowest
    estimated cost: keys probed, plus ``compare_cost`` for each pair expected to share a key."""
    differ = 2 * set_share * (1 - set_share)
    best = {0: (0.0, [])}  # by the thresholds' sum so far
    for group in groups:
        chance = np.zeros(distance + 2)
        chance[0] = 1  # of so many differing bits within the group
        for b in group:
            chance[1:] = chance[1:] * (1 - differ[b]) + chance[:-1] * differ[b]
            chance[0] *= 1 - differ[b]
        step = {}
        for total, (cost, chosen) in best.items():
            for t in range(-1, distance + 1):
                probes = sum(comb(len(group), k) for k in range(t + 1))
                now = cost + n * probes + compare_cost * n * n / 2 * chance[:t + 1].sum()
                if now < step.get(total + t, (np.inf,))[0]:
                    step[total + t] = now, [*chosen, t]
        best = step
    return best[distance - len(groups) + 1][1]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >= 1 << (BITS - 1) else x


def links(prints: DataFrame, together: np.ndarray, n: int, distance: int) -> DataFrame:
    """Pairs of differing ``label``s of which some two fingerprints are within ``distance`` bits.
    prints: distinct ``fingerprint``s with their ``label``."""
    groups = group_bits(together, n, max(2, distance // 2 + 1))
    thresholds = allocate(groups, np.diag(together) / max(n, 1), n, distance)
    index, probe = [], []
    for g, (bits, t) in enumerate(zip(groups, thresholds)):
        mask = _signed(sum(1 << b for b in bits))
        if t >= 0:
            index.append((g, mask, 0))
        probe += [(g, mask, _signed(sum(1 << b for b in flip)))
                  for k in range(t + 1) for flip in combinations(bits, k)]

    def keyed(side: str, keys: list) -> DataFrame:
        choices = F.array(*(F.struct(F.lit(g).alias("g"), F.lit(m).cast("long").alias("m"), F.lit(x).cast("long").alias("x"))
                            for g, m, x in keys))
        return (prints.select(F.col("fingerprint").alias(f"{side}_print"), F.col("label").alias(f"{side}_label"),
                              F.explode(choices).alias("k"))
                .select(f"{side}_print", f"{side}_label", F.col("k.g").alias("g"),
                        F.col(f"{side}_print").bitwiseAND(F.col("k.m")).bitwiseXOR(F.col("k.x")).alias("key")))

    a, b = keyed("a", probe), keyed("b", index)
    near = F.bit_count(F.col("a_print").bitwiseXOR(F.col("b_print"))) <= distance
    return (a.join(b, (a["g"] == b["g"]) & (a["key"] == b["key"]) & (F.col("a_print") < F.col("b_print"))
                   & (F.col("a_label") != F.col("b_label")) & near)
            .select(F.greatest("a_label", "b_label").alias("a"), F.least("a_label", "b_label").alias("b")).distinct())


def connected(edges: DataFrame) -> DataFrame:
    """(a, b) for every node ``a`` of the graph but the smallest of its component, which is ``b``.

    Alternates two steps until nothing changes: link each node's larger neighbours to the
    smallest one it knows, then its smaller ones. The number of links never grows, and each
    step is a grouped minimum and a join, so a node with very many links is no trouble."""
    edges = saved(edges)
    state = None
    while True:
        both = edges.union(edges.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = saved(small.where("a != b").distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return edges
        state = now


def grouped(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """doc_id, fingerprint and text_hash of every row, and ``first``: the smallest doc_id and text_hash
    among all documents that can be reached over links of at most ``distance`` differing bits."""
    rows = saved(fingerprints(docs, shingle))
    named = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_hash"))
    prints = saved(rows.groupBy("fingerprint").agg(F.min(named).alias("first")))
    n, together = prints.count(), bit_statistics(prints)
    labels = prints.select("fingerprint", F.col("fingerprint").alias("label"))
    for reach in sorted({min(1, distance), distance} - {0}):
        roots = connected(links(labels, together, n, reach))
        labels = (labels.join(roots, labels["label"] == roots["a"], "left")
                  .select("fingerprint", F.coalesce("b", "label").alias("label")))
    labelled = saved(prints.join(labels, "fingerprint"))
    smallest = labelled.groupBy("label").agg(F.min("first").alias("first"))
    return rows.join(labelled.drop("first").join(smallest, "label").select("fingerprint", "first"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """doc_id, fingerprint and component_id of every row: the smallest doc_id among all documents
    that can be reached over links of at most ``distance`` differing bits, itself included.

    Null text counts as empty; texts without words share the fingerprint zero and are linked like
    any other. Repeated rows give repeated rows. A null doc_id is passed over when the smallest is
    chosen. Other columns are ignored."""
    return grouped(docs, shingle, distance).select("doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def keep_one_each(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One document per group of near-duplicates, the one with the smallest doc_id, with all of
    its columns. Different texts may share a doc_id: each is kept or dropped with its own group. Of
    rows that repeat both doc_id and text one stays; rows without a doc_id all stay."""
    found = grouped(docs, shingle, distance)
    gone = found.where("struct(doc_id, text_hash) != first").select("doc_id", F.col("text_hash").alias("__hash")).distinct()
    unnamed = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return (docs.withColumn("__hash", F.xxhash64("text")).join(gone, ["doc_id", "__hash"], "left_anti")
            .withColumn("__unnamed", unnamed).dropDuplicates(["doc_id", "__hash", "__unnamed"]).select(*docs.columns))
