"""Benchmark decontamination: documents that contain passages of an evaluation set.

The benchmark's word windows go to every task as a hash set, and each document is read once. A
rolling hash over its words finds candidate windows and the words themselves confirm them. A
benchmark too large for one set is searched for in blocks, one after another over the same rows.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rankpulse.llm.common import slices, utf8

#: Lower-cases A-Z; every other ASCII character but digits and letters separates words.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
BLOCK_WINDOWS = 500_000
_SLOTS = 22


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def blocks(benchmark: DataFrame, size: int, limit: int):
    """Lists of (item, words) of at most about ``limit`` windows. Items stream through the driver;
    a long one is cut into pieces that overlap by a window less one word."""
    block, held = [], 0
    for r in benchmark.select("item_id", "text").toLocalIterator():
        words = words_of((r["text"] or "").encode())
        for i in range(0, max(1, len(words) - size + 1) if words else 0, limit):
            piece = words[i:i + limit + size - 1]
            block.append(("" if r["item_id"] is None else str(r["item_id"]), piece))
            held += len(piece)
            if held >= limit:
                yield block
                block, held = [], 0
    if block:
        yield block


class WindowSet:
    """Windows of a block of benchmark items by length, with the items that hold them."""

    def __init__(self, block, size: int):
        self.items: dict[int, dict[bytes, set]] = {}
        for item, words in block:
            n = min(size, len(words))
            at = self.items.setdefault(n, {})
            for i in range(len(words) - n + 1):
                at.setdefault(b" ".join(words[i:i + n]), set()).add(item)
        self.maybe = {}
        for n, windows in self.items.items():
            slots = np.zeros(1 << _SLOTS, bool)
            for window in windows:
                slots[self._slots(window.split(b" "), n)] = True
            self.maybe[n] = slots

    @staticmethod
    def _slots(words: list[bytes], n: int) -> np.ndarray:
        h = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64)
        rolled = np.zeros(len(words) - n + 1, np.uint64)
        for j in range(n):
            rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + h[j:j + len(rolled)]
        return rolled >> np.uint64(64 - _SLOTS)

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Word ranges covered by windows, and the items these belong to."""
        ranges, found = [], set()
        for n, windows in self.items.items():
            if len(words) >= n:
                for i in np.flatnonzero(self.maybe[n][self._slots(words, n)]).tolist():
                    if items := windows.get(b" ".join(words[i:i + n])):
                        ranges.append((i, i + n))
                        found |= items
        return ranges, found


def merged(ranges) -> list[tuple[int, int]]:
    """Sorted ranges with overlapping and touching ones joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


_RANGES = "array<struct<start: int, end: int>>"
_ADDED = [("__n_words", "0L"), ("__ranges", f"cast(array() as {_RANGES})"), ("__items", "cast(array() as array<string>)")]


def _searched(docs: DataFrame, benchmark: DataFrame, size: int, block_windows: int) -> DataFrame:
    """The documents with their number of words, covered word ranges and found items."""
    out = docs.selectExpr("*", *(f"{value} as {name}" for name, value in _ADDED))
    for block in [*blocks(benchmark, size, block_windows)] or [[]]:
        out = out.mapInArrow(_searcher(docs.sparkSession.sparkContext.broadcast(block), size), out.schema)
    return out


def _searcher(block, size: int):
    def scan(batches):
        windows = WindowSet(block.value, size)
        for batch in slices(batches):
            counts, ranges, items = [], [], []
            for text, r, i in zip(utf8(batch.column("text")), batch.column("__ranges").to_pylist(),
                                  batch.column("__items").to_pylist()):
                words = words_of(text)
                more, found = windows.search(words)
                counts.append(len(words))
                ranges.append([{"start": a, "end": b} for a, b in merged([*more, *((x["start"], x["end"]) for x in r)])])
                items.append(sorted(found.union(i)))
            types = batch.schema
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-3], *(pa.array(x, types.field(len(types) - 3 + k).type)
                                        for k, x in enumerate((counts, ranges, items)))], schema=types)

    return scan


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10,
                       block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """One row per document: doc_id, n_words, the word ranges (end exclusive) covered by benchmark
    windows of ``size`` words, and the items these come from (sorted as strings).

    An item with fewer words is one window; one without words never occurs. Null texts have no
    words; an item without an id counts under the empty string. Repeated rows give equal rows, an
    empty benchmark empty ranges; other columns are ignored."""
    return _searched(docs.select("doc_id", "text"), benchmark, size, block_windows).selectExpr(
        "doc_id", "__n_words as n_words", "__ranges as ranges", "__items as items")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """The documents without any benchmark window, with all of their columns."""
    return _searched(docs, benchmark, size, BLOCK_WINDOWS).where("size(__ranges) = 0").select(*docs.columns)


def cut_passages(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """All documents, their ``text`` without the words that benchmark windows cover (and what
    stands between these words). Neighbours of a cut stay apart by a line break."""

    def cut(batches):
        for batch in slices(batches):
            at, out = batch.schema.get_field_index("text"), []
            for text, raw, ranges in zip(batch.column("text").to_pylist(), utf8(batch.column("text")),
                                         batch.column("__ranges").to_pylist()):
                if ranges:
                    places = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(WORD_BYTES))]
                    kept, done = [], 0
                    for r in ranges:
                        kept.append(raw[done:places[r["start"]][0]])
                        done = places[r["end"] - 1][1]
                    text = b"\n".join([*kept, raw[done:]]).decode()
                out.append(text)
            yield batch.set_column(at, batch.schema.field(at), pa.array(out, batch.schema.field(at).type))

    found = _searched(docs, benchmark, size, BLOCK_WINDOWS)
    return found.mapInArrow(cut, found.schema).select(*docs.columns)
