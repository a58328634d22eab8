"""Language-model scores by partial matching (PPM), beside a plain word model.

The model knows every byte context up to five bytes long of all training documents. A byte is coded
in the longest context that occurred. If the byte was not seen there, an escape is paid for and the
next shorter context tried, without the bytes already ruled out. So a byte's probability depends on
the five bytes before it alone, and each such run of six bytes (a gram) is worked out once.

Frequent grams are looked up in the tasks, from a table of limited size. All others are counted per
document and joined with their probabilities, which are worked out from the full counts. Nothing
that was learned is left out, however large the corpus.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankpulse.llm.common import slices, utf8
from rankpulse.session import new_workspace
from rankpulse.sources.sinks import materialize

ORDER = 5
END = b""  # the token that ends a text; no word is empty


def contexts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the texts and a zero byte after each: the ORDER bytes before it in the same
    text (zeros in front) and the byte itself, as one number. Also each text's first place."""
    pad = bytes(ORDER)
    flat = np.frombuffer(b"".join([pad + x + b"\0" for x in texts]), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    firsts = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
    code = np.zeros(len(flat) - ORDER, np.int64)
    for k in range(ORDER + 1):
        code = code << 8 | flat[k:k + len(code)]
    inner = np.ones(len(code), bool)
    ends = np.cumsum(sizes + ORDER)[:-1] - ORDER
    inner[(ends[:, None] + np.arange(ORDER)).ravel()] = False  # windows that reach into the next text
    return code[inner], firsts


def learn_counts(docs: DataFrame, location: str) -> DataFrame:
    """How often each lower-cased (A-Z) word, the end of a text (an empty word) and each byte with
    its context occur, over whole texts: ``word`` or ``code``, and ``n``."""

    def scan(batches, flush: int = 400_000):
        words: Counter = Counter()
        grams: Counter = Counter()

        def rows():
            for i in range(0, len(words), 100_000):
                keys = list(words)[i:i + 100_000]
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.nulls(len(keys), pa.int64()),
                                                  pa.array([words[w] for w in keys], pa.int64())], names=["word", "code", "n"])
            yield pa.RecordBatch.from_arrays([pa.nulls(len(grams), pa.binary()), pa.array(list(grams), pa.int64()),
                                              pa.array(list(grams.values()), pa.int64())], names=["word", "code", "n"])
            words.clear()
            grams.clear()

        for batch in slices(batches, 2 << 20):
            own = [x.lower() for x in utf8(batch.column("text"))]
            for text in own:
                words.update(text.split())
            words[END] += len(own)
            code = np.sort(contexts(own)[0])
            first = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]]))
            for c, n in zip(code[first].tolist(), np.diff(np.append(first, len(code))).tolist()):
                grams[c] += n
            if len(words) > flush or len(grams) > 4 * flush:
                yield from rows()
        yield from rows()

    counts = docs.select("text").mapInArrow(scan, "word binary, code long, n long")
    return materialize(counts.groupBy("word", "code").agg(F.sum("n").alias("n")), location)


class Lookup:
    """Places of whole numbers in an array, by hashing."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.append(keys, -1)
        self.shift = np.uint64(64 - max(4, int(len(keys) * 4).bit_length()))
        self.slots = np.full(1 << (64 - int(self.shift)), len(keys))
        left, slot = np.arange(len(keys)), self._slot(keys)
        while len(left):
            free = self.slots[slot] == len(keys)
            self.slots[slot[free]] = left[free]
            left_out = self.slots[slot] != left
            left, slot = left[left_out], (slot[left_out] + 1) % len(self.slots)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place, or -1."""
        slot = self._slot(keys)
        at = self.slots[slot]
        found = self.keys[at]
        open_ = np.flatnonzero((found != keys) & (found != -1))
        while len(open_):
            slot[open_] = (slot[open_] + 1) % len(self.slots)
            at[open_] = self.slots[slot[open_]]
            found = self.keys[at[open_]]
            open_ = open_[(found != keys[open_]) & (found != -1)]
        return np.where(at == len(self.keys) - 1, -1, at)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys, sorted, and the sum of each one's counts."""
    different, own = np.unique(keys, return_inverse=True)
    return different, np.bincount(own, counts, len(different))


class Trie:
    """Log10 probabilities of bytes in their contexts. levels: for each context length, from 0 on,
    the codes (context and byte, sorted) and their counts. A context must come with all its bytes."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]]):
        log = lambda x: np.log10(np.maximum(x, 1e-300))
        self.codes = [Lookup(codes) for codes, _ in levels]
        self.log_count = [np.append(log(counts), 0.0) for _, counts in levels]
        self.contexts, self.plain, self.excluding = [], [], []
        for k, (codes, counts) in enumerate(levels):
            contexts_, own = np.unique(codes >> 8, return_inverse=True)
            symbols, totals = np.bincount(own, minlength=len(contexts_)), np.bincount(own, counts, len(contexts_))
            self.contexts.append(Lookup(contexts_))
            self.plain.append((log(totals + symbols), log(symbols / (totals + symbols))))
            if k:  # what a shorter context offers once the bytes of this one are ruled out
                short = 256 ** (k - 1) - 1
                at = self.contexts[k - 1].find(contexts_ & short)
                same = self.codes[k - 1].find(codes & (short << 8 | 255))
                others = low_symbols[at] - symbols
                size = low_totals[at] - np.bincount(own, low_counts[same], len(contexts_)) + others
                self.excluding.append((log(size), np.where(others > 0, log(others / np.maximum(size, 1)), 0)))
            low_counts, low_symbols, low_totals = counts, symbols, totals
        self.unseen = -np.log10(max(1, 256 - len(levels[0][0])))

    def score(self, codes: np.ndarray) -> np.ndarray:
        """The log10 probability of each byte in its context."""
        out = np.zeros(len(codes))
        left, above = np.arange(len(codes)), np.full(len(codes), -1)  # above: the longer context escaped from
        for k in range(len(self.codes) - 1, -1, -1):
            code = codes[left] & (256 ** (k + 1) - 1)
            context, hit = self.contexts[k].find(code >> 8), self.codes[k].find(code)
            size, escape = (x[context] if len(x) else np.zeros(len(context)) for x in self.plain[k])
            if k + 1 < len(self.codes) and (after := above >= 0).any():
                size = np.where(after, self.excluding[k][0][above], size)
                escape = np.where(after, self.excluding[k][1][above], escape)
            out[left] += np.where(hit >= 0, self.log_count[k][hit] - size, np.where(context >= 0, escape, 0))
            missed = hit < 0
            left, above = left[missed], context[missed]
        out[left] += self.unseen
        return out


def gram_scores(grams: DataFrame, asked: DataFrame) -> DataFrame:
    """The log10 probability (``score``) of each asked ``code``, seen in training or not. grams: all
    codes of the training text and their counts ``n``.

    Contexts that end in the same two bytes meet in one task, so each task has all it needs but the
    contexts of no and one byte. Those are at most 65,536 codes, which every task gets."""
    pairs = grams.groupBy(F.col("code").bitwiseAND(0xFFFF).alias("code")).agg(F.sum("n").alias("n")).toArrow()
    sent = grams.sparkSession.sparkContext.broadcast((pairs.column("code").to_numpy(), pairs.column("n").to_numpy()))

    def scan(batches):
        parts = [[batch.column(name).to_numpy() for name in ("code", "n")] for batch in batches]
        if not parts:
            return
        code, n = (np.concatenate(x) for x in zip(*parts))
        wanted, code, n = code[n == 0], code[n > 0], n[n > 0]
        trie = Trie([summed(codes & (256 ** (k + 1) - 1), counts)
                     for k in range(ORDER + 1) for codes, counts in [sent.value if k < 2 else (code, n)]])
        for i in range(0, len(wanted), 1 << 20):
            own = wanted[i:i + (1 << 20)]
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(trie.score(own))], names=["code", "score"])

    rows = grams.select("code", "n").union(asked.select("code", F.lit(0).cast("long")))
    return rows.repartition(F.shiftright("code", 8).bitwiseAND(0xFFFF)).mapInArrow(scan, "code long, score double")


def score_documents(docs: DataFrame, training: DataFrame, nodes: int = 1 << 20) -> DataFrame:
    """One row per document: doc_id, n_tokens (words and one end), n_known of them seen in
    training, train_tokens, base_score (a word model with add-one smoothing) and score (the
    partial-matching model), both log10 probabilities of the lower-cased (A-Z) text.

    Words that make up at least one part in ``nodes`` of the training text, and grams that make up
    one in four times as many, are looked up in the tasks; all others are joined with the full
    counts, so ``nodes`` does not alter the result. Null text counts as empty; repeated rows are
    scored alike; without training documents every byte has probability 1/256; other columns are
    ignored."""
    spark = docs.sparkSession
    folder = new_workspace(spark, "language-model")
    counts = learn_counts(training, f"{folder}/counts")
    words = counts.where("word is not null").select("word", "n")
    grams = counts.where("code is not null").select("code", "n")
    n_all, n_distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_bytes = grams.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = words.where(F.col("n") * nodes >= n_all).toArrow()
    context = Window.partitionBy(F.shiftright("code", 8))
    frequent = (grams.withColumn("size", F.sum("n").over(context) + F.count("*").over(context)).where(F.col("n") * 4 * nodes >= n_bytes)
                .select("code", (F.log10("n") - F.log10("size")).alias("score")).toArrow())
    sent = spark.sparkContext.broadcast({
        "common": dict(zip(common.column("word").to_pylist(), np.log10(common.column("n").to_numpy() + 1.0).tolist())),
        "frequent": (frequent.column("code").to_numpy(), frequent.column("score").to_numpy())})

    def scan(batches):
        known, (keys, logs_of) = sent.value["common"].get, sent.value["frequent"]
        frequent, logs_of = Lookup(keys), np.append(logs_of, 0.0)
        for batch in slices(batches, 2 << 20):
            own = [x.lower() for x in utf8(batch.column("text"))]
            codes, firsts = contexts(own)
            place = frequent.find(codes)
            score = np.add.reduceat(logs_of[place], firsts)
            missed = np.flatnonzero(place < 0)
            text_of, codes = np.searchsorted(firsts, missed, side="right") - 1, codes[missed]
            order = np.lexsort((codes, text_of))
            text_of, codes = text_of[order], codes[order]
            new = np.flatnonzero(np.concatenate([[True], (codes[1:] != codes[:-1]) | (text_of[1:] != text_of[:-1])])[:len(codes)])
            gram_ends = np.searchsorted(text_of[new], np.arange(len(own) + 1)).astype(np.int32)
            gram_pairs = pa.StructArray.from_arrays([pa.array(codes[new]), pa.array(np.diff(np.append(new, len(codes))), pa.int32())],
                                                    names=["code", "times"])
            sizes, found, base, rare = [], [], [], []
            for text in own:
                tokens = [*text.split(), END]
                logs = [known(w) for w in tokens]
                others = Counter([w for w, x in zip(tokens, logs) if x is None])
                seen = [x for x in logs if x is not None]
                sizes.append(len(tokens))
                found.append(len(seen))
                base.append(sum(seen))
                rare.append(list(others.items()))
            ends = np.cumsum([0, *map(len, rare)], dtype=np.int32)
            flat = [x for r in rare for x in r]
            pairs = pa.StructArray.from_arrays([pa.array([w for w, _ in flat], pa.binary()), pa.array([n for _, n in flat], pa.int32())],
                                               names=["word", "times"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(found, pa.int64()), pa.array(base, pa.float64()),
                 pa.array(score), pa.ListArray.from_arrays(ends, pairs), pa.ListArray.from_arrays(gram_ends, gram_pairs)],
                names=["doc_id", "n_tokens", "found", "base", "score", "rare", "grams"])

    scored = docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n_tokens long, found long, base double, score double, rare array<struct<word: binary, times: int>>, "
              "grams array<struct<code: long, times: int>>")
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()), f"{folder}/scored")
    rare_words = (scored.select("row", F.explode("rare").alias("r")).select("row", "r.word", "r.times").join(words, "word")
                  .select("row", "times", (F.col("times") * F.log10(F.col("n") + 1)).alias("gain"), F.lit(0.0).alias("fit")))
    rare_grams = scored.select("row", F.explode("grams").alias("g")).select("row", "g.code", "g.times")
    rare_grams = (rare_grams.join(gram_scores(grams, rare_grams.select("code").distinct()), "code")
                  .select("row", F.lit(0).alias("times"), F.lit(0.0).alias("gain"), (F.col("times") * F.col("score")).alias("fit")))
    rest = rare_words.union(rare_grams).groupBy("row").agg(F.sum("times").alias("more"), F.sum("gain").alias("gain"), F.sum("fit").alias("fit"))
    unit = float(np.log10(n_all + n_distinct + 1))
    return scored.drop("rare", "grams").join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("found") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(n_all).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("gain", F.lit(0.0)) - F.col("n_tokens") * unit).alias("base_score"),
        (F.col("score") + F.coalesce("fit", F.lit(0.0))).alias("score"))
