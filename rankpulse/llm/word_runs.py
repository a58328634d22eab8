"""Periodic runs of words: stretches in which the same few (or many) words come again and again,
as menus, templates and stuck generators write them.

A run is a longest possible stretch with a smallest period q, at least four periods and six words
long. For each power of two L, the text is cut into blocks of L words. A run with a period from L
to 2L - 1 holds two neighbouring blocks that both occur again one period later. An exact
number-theoretic transform gives the sum of squared differences between each block and every
place in the two blocks after it; where it is zero, the block occurs again. The few distances found
this way are then extended, word by word, to whole runs.

The texts of a slice are searched together, longest first, each followed by a word of its own, so
that no run crosses from one text to the next and short texts drop out as the blocks grow.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rankpulse.llm.common import slices

PRIME, ROOT = 7 * 2 ** 20 + 1, 3  # products of two residues, added up, stay exact in a double
LARGEST_BLOCK = 1 << 19  # its transform, twice as long, is the largest that PRIME allows
TOGETHER = 1 << 15  # words transformed at a time, to stay within a processor's cache
LEAST_PERIODS, LEAST_WORDS = 4, 6
RUNS = "array<struct<start:long,length:long,period:long>>"


def residue(x: np.ndarray) -> np.ndarray:
    """The residue nearest to zero, in place."""
    x -= np.rint(x * (1 / PRIME)) * PRIME
    return x


@lru_cache(maxsize=None)
def powers(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    base = pow(ROOT, (PRIME - 1) // size, PRIME)
    out, step = np.ones(1), pow(base, -1, PRIME) if inverse else base
    while len(out) < size // 2:
        out = np.concatenate([out, residue(out * float(pow(step, len(out), PRIME)))])
    return out[:, None]


def transform(x: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of each column, in bit-reversed order, in place."""
    size, width = x.shape
    half = size // 2
    while half:
        pairs = x.reshape(-1, 2, half, width)
        difference = pairs[:, 0] - pairs[:, 1]
        residue(np.add(pairs[:, 0], pairs[:, 1], out=pairs[:, 0]))
        difference *= powers(2 * half, False)
        pairs[:, 1] = residue(difference)
        half //= 2
    return x


def invert(x: np.ndarray) -> np.ndarray:
    """The columns whose transforms are given in bit-reversed order, times their length."""
    size, width = x.shape
    half = 1
    while half < size:
        pairs = x.reshape(-1, 2, half, width)
        pairs[:, 1] *= powers(2 * half, True)
        second = residue(pairs[:, 1]).copy()
        np.subtract(pairs[:, 0], second, out=pairs[:, 1])
        pairs[:, 0] += second
        residue(x)
        half *= 2
    return x


@lru_cache(maxsize=None)
def negated(size: int) -> np.ndarray:
    """Where the negative of each frequency stands in bit-reversed order."""
    at = np.arange(size)
    top = 1 << np.maximum(np.frexp(at)[1] - 1, 0)
    return np.where(at > 0, 3 * top - 1 - at, 0)


def occurrences(words: np.ndarray, block: int, ahead: int = 1):
    """(start, distance) of each block that, with the block after it, occurs again ``distance``
    words later, for distances from ``ahead * block`` to ``(ahead + 1) * block - 1``."""
    count = len(words) // block
    starts, distances = [], []
    at_once = max(8, TOGETHER // block)
    for first in range(0, count, at_once):
        width = min(at_once, count - first) + 1  # one more, to compare neighbours
        piece = words[first * block:(first + width + ahead + 1) * block]
        values = np.zeros((width + ahead + 1) * block)
        values[:len(piece)] = piece
        spectrum = np.zeros((2 * block, width + ahead + 1))
        spectrum[:block] = values.reshape(-1, block).T
        transform(spectrum)
        after, later = spectrum[:, ahead:ahead + width], spectrum[:, ahead + 1:]
        window = np.concatenate([after[:block] + later[:block], after[block:] - later[block:]])
        product = residue(invert(residue(residue(window) * spectrum[negated(2 * block), :width]))[:block])
        squares = np.concatenate([[0], np.cumsum(residue(values * values))])
        own = squares[block:(width + 1) * block:block][:width] - squares[:width * block:block]
        at = np.arange(width) * block + np.arange(ahead * block, (ahead + 1) * block)[:, None]
        # The transform carries a factor 2 * block, so the squares get it too.
        total = residue(own + squares[at + block] - squares[at]) * (2 * block % PRIME) - 2 * product
        same = residue(total) == 0
        distance, which = np.nonzero(same[:, :-1] & same[:, 1:])
        starts.append((first + which) * block)
        distances.append(ahead * block + distance)
    return np.concatenate(starts), np.concatenate(distances)


def agreeing(words: np.ndarray, start: int, distance: int, step: int) -> int:
    """How many words in a row, from ``start`` on in the direction ``step`` (1 or -1), equal the
    word ``distance`` later."""
    length, size = 0, 64
    while True:
        low = start + length if step > 0 else max(0, start - length - size + 1)
        high = min(low + size, len(words) - distance) if step > 0 else start - length + 1
        differ = words[low:high] != words[low + distance:high + distance]
        if differ.any():
            return length + int((differ if step > 0 else differ[::-1]).argmax())
        length, size = length + high - low, 2 * size


def runs_of(words: np.ndarray, lengths: np.ndarray, largest_block: int = LARGEST_BLOCK) -> np.ndarray:
    """Rows of start, length and period of all runs. words: numbers from 1 on for the words of
    all texts, longest text first, with a number found nowhere else before the first text and
    after each; lengths: the texts' numbers of words."""
    found = np.zeros((0, 3), np.int64)
    ends = np.cumsum(lengths + 1) + 1
    block = 1
    while len(lengths) and lengths[0] >= max(LEAST_WORDS, LEAST_PERIODS * block):
        last = block >= largest_block
        for ahead in range(1, 2 + (int(lengths[0]) // (LEAST_PERIODS * block) if last else 0)):
            # Texts too short for such a period are left out.
            part = words[:ends[np.count_nonzero(lengths >= LEAST_PERIODS * ahead * block) - 1]] if (
                lengths[0] >= LEAST_PERIODS * ahead * block) else words[:0]
            if not len(part):
                break
            starts, distances = occurrences(part, block, ahead)
            # Within a run, a block also occurs again at each multiple of the run's period.
            reach = np.zeros(len(part) + 1, np.int64)
            inside = found[found[:, 0] < len(part)]
            np.maximum.at(reach, inside[:, 0], inside[:, 0] + inside[:, 1])
            new = np.maximum.accumulate(reach)[starts] < starts + distances + block
            order = np.lexsort((starts[new], distances[new]))
            more, before, end = [], 0, 0
            for start, distance in zip(starts[new][order].tolist(), distances[new][order].tolist()):
                if distance == before and start + distance < end:
                    continue  # lies in the stretch just seen
                back = agreeing(words, start, distance, -1)
                forward = agreeing(words, start, distance, 1)
                before, end = distance, start + forward + distance
                length = end - (start - back + 1)
                if back and forward and length >= max(LEAST_WORDS, LEAST_PERIODS * distance):
                    more.append((start - back + 1, length, distance))
            found = np.concatenate([found, np.array(more, np.int64).reshape(-1, 3)])
        if last:
            break
        block *= 2
    return found


def find_runs(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, runs and collapsed of every row. ``runs`` lists the start (a word's
    number, from 0), length and period of each run, by start, then period. ``collapsed`` is the text's
    words, joined by single spaces, without those that only repeat: all words of a run after its
    first period.

    Words are separated by ASCII white space and compared exactly. Null text, like a text
    without words, gives no runs and an empty string. Repeated rows give repeated rows; other
    columns are ignored. A text's whole length counts, whatever it is."""

    def scan(batches):
        for batch in slices(batches):
            text = pc.fill_null(batch.column("text"), "")
            split = pc.ascii_split_whitespace(text)
            words, owner = pc.list_flatten(split), pc.list_parent_indices(split).to_numpy()
            real = pc.greater(pc.binary_length(words), 0)
            words, owner = words.filter(real), owner[real.to_numpy(zero_copy_only=False)]
            lengths = np.bincount(owner, minlength=len(text))
            order = np.argsort(-lengths, kind="stable")
            firsts = np.cumsum(lengths) - lengths  # each text's first word in the slice
            placed = np.empty(len(text), np.int64)  # and in the joined sequence
            placed[order] = np.cumsum(lengths[order] + 1) - lengths[order]
            codes = words.dictionary_encode()
            joined = np.arange(len(words) + len(text) + 1) + len(codes.dictionary) + 1
            joined[np.arange(len(words)) + (placed - firsts)[owner]] = codes.indices.to_numpy() + 1
            runs = runs_of(joined, lengths[order])

            text_of = order[np.searchsorted(placed[order], runs[:, 0], side="right") - 1]
            runs[:, 0] -= placed[text_of]
            by_text = np.lexsort((runs[:, 2], runs[:, 0], text_of))
            runs, text_of = runs[by_text], text_of[by_text]
            # +1 where the repeated part of a run starts, -1 where it ends.
            edges = np.zeros(len(words) + 1, np.int64)
            np.add.at(edges, firsts[text_of] + runs[:, 0] + runs[:, 2], 1)
            np.add.at(edges, firsts[text_of] + runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(edges)[:-1] == 0

            def grouped(values, sizes):
                return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), values)

            kept_words = grouped(words.filter(pa.array(kept)), np.bincount(owner[kept], minlength=len(text)))
            listed = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in range(3)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(lengths, pa.int64()),
                 grouped(listed, np.bincount(text_of, minlength=len(text))), pc.binary_join(kept_words, " ")],
                names=["doc_id", "n_words", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id long, n_words long, runs {RUNS}, collapsed string")
