"""Quality rules: how far a document's characters and common words are from its language.

A reference per language holds two histograms over all of its documents: character classes, and
the language's most common words. A document is compared with every reference by Jensen-Shannon
distance (0: alike, 1: nothing in common) and keeps the smallest, so a missing or wrong language
label does no harm. Short documents have noisy histograms and are not judged by them.
"""

from collections import Counter, defaultdict
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankpulse.llm.common import saved, slices, utf8

SYMBOLS = b"#*$%&|<>"
CONTINUATION, SPACE, LOWER, UPPER, DIGIT, SYMBOL, PUNCTUATION, OTHER_LETTER, CONTROL = range(9)
N_CLASSES = 9


def _byte_class(b: int) -> int:
    c = bytes([b])
    if b >= 0x80:
        return CONTINUATION if b < 0xC0 else OTHER_LETTER
    if c.isspace():
        return SPACE
    if c.isalpha():
        return LOWER if c.islower() else UPPER
    if c.isdigit():
        return DIGIT
    if c in SYMBOLS:
        return SYMBOL
    return PUNCTUATION if 0x20 < b < 0x7F else CONTROL


BYTE_CLASSES = bytes(_byte_class(b) for b in range(256))


def character_classes(text: bytes) -> np.ndarray:
    """Code points per class (continuation bytes of UTF-8 are no code points of their own)."""
    return np.bincount(np.frombuffer(text.translate(BYTE_CLASSES), np.uint8), minlength=N_CLASSES)


@dataclass
class References:
    """Per language, the shares of character classes and of common words (last column: the rest)."""

    languages: list[str] = field(default_factory=list)
    words: list[bytes] = field(default_factory=list)
    class_shares: np.ndarray = field(default_factory=lambda: np.zeros((0, N_CLASSES)))
    word_shares: np.ndarray = field(default_factory=lambda: np.zeros((0, 1)))


_WORD, _CLASS, _TOTAL = 0, 1, 2
_COUNTS = "lang string, kind int, key binary, n long"


def _language_counts(batches, flush: int = 400_000):
    """Counts per language in this task; handed on whenever ``flush`` different words are held."""
    words, classes = defaultdict(Counter), defaultdict(lambda: np.zeros(N_CLASSES, np.int64))

    def rows():
        out = [(lang, _WORD, w, n) for lang, c in words.items() for w, n in c.items()]
        out += [(lang, _TOTAL, b"", sum(c.values())) for lang, c in words.items()]
        out += [(lang, _CLASS, bytes([k]), int(n)) for lang, c in classes.items() for k, n in enumerate(c)]
        words.clear()
        classes.clear()
        for i in range(0, len(out), 100_000):
            lang, kind, key, n = zip(*out[i:i + 100_000])
            yield pa.RecordBatch.from_arrays(
                [pa.array(lang, pa.string()), pa.array(kind, pa.int32()), pa.array(key, pa.binary()),
                 pa.array(n, pa.int64())], names=["lang", "kind", "key", "n"])

    for batch in slices(batches):
        for lang, text in zip(batch.column("lang").to_pylist(), utf8(batch.column("text"))):
            words[lang].update(text.split())
            classes[lang] += character_classes(text)
        if sum(map(len, words.values())) > flush:
            yield from rows()
    yield from rows()


def language_references(docs: DataFrame, common_words: int = 50, at_once: int = 200) -> list[References]:
    """References from every document with a language: counted per task, added up in Spark, and
    cut to the ``common_words`` most frequent words of each language. References of up to ``at_once``
    languages share one list of words, so the histograms do not grow with the number of languages."""
    counts = (docs.where("lang is not null").select("lang", "text").mapInArrow(_language_counts, _COUNTS)
              .groupBy("lang", "kind", "key").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "key")
    top = saved(counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= common_words))
    found = defaultdict(dict)
    for r in top.toLocalIterator():
        found[r["lang"]][r["kind"], bytes(r["key"])] = r["n"]
    names = sorted(found)
    return [_references({lang: found[lang] for lang in names[i:i + at_once]}) for i in range(0, len(names), at_once)]


def _references(found: dict[str, dict]) -> References:
    """References from each language's counts by kind and key."""
    ref = References(list(found), sorted({k for c in found.values() for kind, k in c if kind == _WORD}))
    ref.class_shares = np.array([[c.get((_CLASS, bytes([k])), 0) for k in range(N_CLASSES)] for c in found.values()], float)
    ref.class_shares[:, CONTINUATION] = 0
    known = np.array([[c.get((_WORD, w), 0) for w in ref.words] for c in found.values()], float).reshape(len(found), len(ref.words))
    total = np.array([c.get((_TOTAL, b""), 0) for c in found.values()], float)
    ref.word_shares = np.column_stack([known, total - known.sum(1)])
    return ref


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Distance of every histogram in ``p`` from every one in ``q`` (rows; counts or shares)."""
    p = p / np.maximum(p.sum(1, keepdims=True), 1e-300)
    q = q / np.maximum(q.sum(1, keepdims=True), 1e-300)

    def entropy(x):
        return -(x * np.log2(np.where(x > 0, x, 1))).sum(-1)

    out = np.empty((len(p), len(q)))
    for j, ref in enumerate(q):
        out[:, j] = entropy((p + ref) / 2) - (entropy(p) + entropy(ref)) / 2
    return np.sqrt(np.clip(out, 0, 1))


def repeated_words(hashes: np.ndarray, words: list[bytes], size: int = 8) -> int:
    """Words inside windows of ``size`` words that occur twice or more, first occurrence included.
    Window hashes find the candidates; the words themselves decide."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    h, window = hashes.astype(np.uint64), np.zeros(n, np.uint64)
    for j in range(size):
        window = window * np.uint64(0x9E3779B97F4A7C15) + h[j:j + n]
    order = np.sort(window)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    at = np.flatnonzero(np.isin(window, twice))
    keys = [tuple(words[i:i + size]) for i in at.tolist()]
    seen = Counter(keys)
    edges = np.zeros(len(words) + 1, np.int64)
    for i, key in zip(at.tolist(), keys):
        if seen[key] > 1:
            edges[i] += 1
            edges[i + size] -= 1
    return int((np.cumsum(edges) > 0).sum())


@dataclass(frozen=True)
class Limits:
    """Largest distances from the nearest reference, and the text lengths from which they count."""

    class_distance: float = 0.32
    word_distance: float = 0.5
    min_chars: int = 200
    min_words: int = 100


class _CommonWords:
    """Counts a reference's words among the hashes of a text's words; the last count is the rest."""

    def __init__(self, words: list[bytes]):
        place = {hash(w): i for i, w in enumerate(words)}
        self.known = np.array(sorted(place), np.int64)
        self.column = np.array([place[h] for h in self.known.tolist()], np.int64)

    def histogram(self, hashes: np.ndarray) -> np.ndarray:
        out = np.zeros(len(self.known) + 1, np.int64)
        if len(self.known):
            near = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
            out[:-1] = np.bincount(self.column[near[self.known[near] == hashes]], minlength=len(self.known))
        out[-1] = len(hashes) - out[:-1].sum()
        return out


def _judged(batches, references: list[References], limits: Limits):
    """Each slice of the input with its verdicts."""
    common = [_CommonWords(ref.words) for ref in references]
    for batch in slices(batches):
        rows, classes, histograms = [], [], [[] for _ in references]
        for text in utf8(batch.column("text")):
            words = text.split()
            hashes = np.fromiter(map(hash, words), np.int64, len(words))
            c = character_classes(text)
            c[CONTINUATION] = 0
            for out, counter in zip(histograms, common):
                out.append(counter.histogram(hashes))
            lines = [x for x in text.split(b"\n") if x.strip()]
            rows.append((len(words), int(c.sum() - c[SPACE]), int(c[SYMBOL]), len(lines) - len(set(lines)),
                         repeated_words(hashes, words)))
            classes.append(c)
        n, classes = np.array(rows, np.int64), np.array(classes, float)
        failed = (n[:, 0] < 20) | (100 * n[:, 4] > 30 * n[:, 0])
        kept, distances = ~failed, []
        for compared, most, size, least in (
                ([(classes, ref.class_shares) for ref in references], limits.class_distance, classes.sum(1), limits.min_chars),
                ([(np.array(h, float), ref.word_shares) for h, ref in zip(histograms, references)], limits.word_distance, n[:, 0], limits.min_words)):
            judged = (size >= least) & bool(references)
            d = np.min([jensen_shannon(*pair).min(1) for pair in compared], axis=0) if references else np.zeros(len(n))
            kept &= ~judged | (d <= most)
            distances.append(pa.array(d, mask=~judged))
        yield batch, pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), *(pa.array(n[:, i]) for i in range(5)), *distances,
             pa.array(failed), pa.array(kept)], names=[x.split()[0] for x in JUDGED.split(", ")])


JUDGED = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "class_distance double, word_distance double, base_failed boolean, kept boolean")


def judge_quality(docs: DataFrame, references: list[References], limits: Limits = Limits()) -> DataFrame:
    """One row per document: plain counts, distances from the nearest reference, and the verdict.

    ``base_failed``: fewer than 20 words, or over 30% of the words in repeated 8-word windows.
    A document is kept unless that holds or a distance exceeds its limit. Distances are null for
    documents below the length limits and where there are no references. Null text counts as
    empty; repeated rows are judged alike; other columns are ignored; an empty table gives none."""
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: (verdicts for _, verdicts in _judged(batches, references, limits)), JUDGED)


def keep_good(docs: DataFrame, references: list[References], limits: Limits = Limits()) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with all of their columns, in one pass."""
    return docs.mapInArrow(
        lambda batches: (batch.filter(verdicts.column("kept"))
                         for batch, verdicts in _judged(batches, references, limits)), docs.schema)
