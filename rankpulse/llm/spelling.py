"""Spelling variants: rare words that differ by one letter from a much more frequent one.

Letters are hashed to a few symbols. If two words are one edit apart, their reduced words are at
most one edit apart as well, so each word generates all reduced words within one edit of its own
and is joined with the words that reduce to them. With few symbols there are few to generate;
with many symbols fewer words meet by chance. The number of symbols is chosen for the lowest
estimated cost. The words themselves decide which pairs are near.
"""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankpulse.llm.common import saved, texts

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
WORDS_HELD = 500_000  # distinct words that a task counts before it passes them on
KEYS_AT_ONCE = 1 << 20
LONG_WORD = 100  # longer words are named by a hash while their many keys are joined
MIX, BASE = np.uint64(2654435761), np.uint64(0x9E3779B97F4A7C15)


def word_counts(docs: DataFrame) -> DataFrame:
    """word and n for all runs of letters, with A-Z in lower case."""

    def scan(batches):
        counts = Counter()

        def rows():
            out = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                             names=["word", "n"])
            counts.clear()
            return out

        for batch in batches:
            for text in texts(batch.column("text")):
                counts.update(LETTERS.findall(text.encode().lower().decode()))
                if len(counts) > WORDS_HELD:
                    yield rows()
        yield rows()

    return docs.select("text").mapInArrow(scan, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def choose_symbols(lengths: dict[int, int], row_cost: float = 1.0, pair_cost: float = 0.15) -> int:
    """The number of symbols with the lowest estimated cost: ``row_cost`` for each generated word,
    ``pair_cost`` for each two words that meet. lengths: the number of words by length."""
    def cost(symbols: int) -> float:
        total, alike = 0.0, 1.3 / symbols  # letters are not equally frequent
        for length, n in lengths.items():
            total += row_cost * n * 2 * length * symbols
            total += pair_cost * n * length * (n + 2 * lengths.get(length - 1, 0)) * alike ** min(length - 1, 100)
        return total

    return min(range(2, 33), key=cost)


def reduced_keys(words: np.ndarray, symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the reduced forms of equally long words, and, in one row for each word, of everything
    within one edit of them. A hash is a polynomial in BASE, so an edit only changes one term."""
    length = words.dtype.itemsize // 4
    letters = words.view(np.uint32).reshape(-1, length).astype(np.uint64)
    reduced = (letters * MIX >> np.uint64(16)) % np.uint64(symbols) + np.uint64(1)
    power = np.cumprod(np.concatenate([[np.uint64(1)], np.full(length + 1, BASE)]), dtype=np.uint64)[::-1]
    head = np.zeros((len(words), length + 1), np.uint64)  # hash of the first i symbols
    tail = np.zeros_like(head)  # and of those from i on
    for i in range(length):
        head[:, i + 1] = head[:, i] * BASE + reduced[:, i]
    tail[:, :-1] = np.cumsum((reduced * power[2:])[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1]
    shorter = head[:, :-1] * power[2:] + tail[:, 1:]
    edits = [head[:, -1:], shorter]
    for symbol in np.arange(1, symbols + 1, dtype=np.uint64):
        edits.append(head[:, :-1] * power[1:-1] + symbol * power[2:] + tail[:, 1:])  # replaced
        edits.append(head * power[:-1] + symbol * power[1:] + tail)  # inserted
    return head[:, -1], np.concatenate(edits, axis=1)


def keyed(vocabulary: DataFrame, symbols: int, edits: bool) -> DataFrame:
    """key and word: each word under its own reduced form or, with ``edits``, under everything
    within one edit of it, each once. Long words then have a null word and their hash as id."""

    def scan(batches):
        for batch in batches:
            by_length = defaultdict(list)
            for row in zip(batch.column("word").to_pylist(), batch.column("id").to_pylist()):
                by_length[len(row[0])].append(row)
            for length, rows in by_length.items():
                step = max(1, KEYS_AT_ONCE // (2 * length * symbols + symbols))
                for i in range(0, len(rows), step):
                    words, ids = zip(*rows[i:i + step])
                    own, near = reduced_keys(np.array(words, f"<U{length}"), symbols)
                    which = np.arange(len(words))
                    if edits:
                        near.sort(axis=1)
                        first = np.ones(near.shape, bool)
                        first[:, 1:] = near[:, 1:] != near[:, :-1]
                        own, which = near[first], np.repeat(which, first.sum(axis=1))
                    hidden = edits and length > LONG_WORD
                    named = pa.nulls(len(own), pa.string()) if hidden else pa.array(words).take(pa.array(which))
                    hashes = pa.array(ids, pa.int64()).take(pa.array(which)) if hidden else pa.nulls(len(own), pa.int64())
                    yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), named, hashes], names=["key", "word", "id"])

    return (vocabulary.select("word", F.xxhash64("word").alias("id"))
            .mapInArrow(scan, "key long, word string, id long"))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """word and near for every two words that differ by exactly one inserted, deleted or replaced
    letter, in both orders. vocabulary: distinct words, none empty."""
    lengths = {r[0]: r[1] for r in vocabulary.groupBy(F.char_length("word")).count().collect()}
    symbols = choose_symbols(lengths)
    one_edit = F.levenshtein("word", "near", 1) == 1
    met = (keyed(vocabulary, symbols, edits=True)
           .join(keyed(vocabulary, symbols, edits=False).select("key", F.col("word").alias("near")), "key")
           .where(F.col("word").isNull() | one_edit))
    if max(lengths, default=0) <= LONG_WORD:
        return met.select("word", "near")
    met = saved(met.select("word", "id", "near"))
    long_words = vocabulary.where(F.char_length("word") > LONG_WORD).select("word", F.xxhash64("word").alias("id"))
    return (met.where("word IS NOT NULL").select("word", "near")
            .union(met.drop("word").join(long_words, "id").where(one_edit).select("word", "near").distinct()))


def last_forms(forms: DataFrame) -> DataFrame:
    """word and root: where the chain of forms that starts at each word ends. Each step doubles
    the part of the chain that is known, so a chain of length m takes log2(m) steps."""
    known = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = known.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = saved(known.join(ahead, "root", "left"))
        known = step.select("word", F.coalesce("next", "root").alias("root"))
        if step.where("next IS NOT NULL").isEmpty():
            return known


def spelling_variants(docs: DataFrame, shortest: int = 5, least: int = 3, dominance: float = 2) -> DataFrame:
    """word, n, n_near, form, form_n and root of every word with at least ``shortest`` letters and
    ``least`` occurrences in all texts.

    Words are runs of Latin letters, with A-Z in lower case. n_near counts the words one edit away.
    The most frequent of them (the first in code-point order, if several are) is the word's form if it is at
    least ``dominance`` times (over 1) as frequent; else form and form_n are null. root is the end of the chain
    of forms, or the word itself. Null texts have no words; an empty table gives an empty result.
    Repeated rows count each time; other columns are ignored."""
    vocabulary = saved(word_counts(docs).where((F.char_length("word") >= shortest) & (F.col("n") >= least)))
    near = near_words(vocabulary).join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    chosen = F.when(-F.col("best.col1") >= dominance * F.col("n"), F.col("best"))
    words = saved(vocabulary.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), chosen["near"].alias("form"), (-chosen["col1"]).alias("form_n")))
    roots = last_forms(words.where("form IS NOT NULL"))
    return words.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
