"""Token counts for a piece vocabulary, without building the tokens.

Words not seen before are merged together as ragged arrays: the symbols of all words stand in one
flat array, beside the places where words begin. In every round each word merges its pair of
lowest rank, the leftmost if several are equal; finished words drop out, and what is left of a
word is counted. Words are first cut between characters that stand side by side in no piece,
which no merge can cross, so the sequences stay short in any language.
"""

import re
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from rankpulse.llm.common import slices, texts

SPACE = "▁"  # how pieces write a space
LONG = 256  # sequences of more symbols, such as one letter repeated, are merged one at a time
_NONE = 1 << 62
_WORDS = re.compile(f"{SPACE}+[^{SPACE}]*")


class PieceCounter:
    """Counts tokens under a byte-fallback BPE model that adds a space in front of a text and
    whose pieces hold spaces only as their first character or among themselves."""

    def __init__(self, model: bytes, remember: int = 1_000_000):
        vocab = sentencepiece.SentencePieceProcessor(model_proto=model)
        score = {vocab.id_to_piece(i): vocab.get_score(i) for i in range(vocab.get_piece_size())
                 if not (vocab.is_byte(i) or vocab.is_control(i) or vocab.is_unknown(i))}
        ids, rank = {p: i for i, p in enumerate(score)}, {s: r for r, s in enumerate(sorted({*score.values()}, reverse=True))}
        pairs = sorted((ids[p[:k]] << 32 | ids[p[k:]], rank[s], ids[p]) for p, s in score.items()
                       for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids)
        self.pairs, self.rank, self.merged = np.array(pairs, np.int64).T.copy()
        self.symbol = np.full(0x110000, -1)
        for p, i in ids.items():
            if len(p) == 1:
                self.symbol[ord(p)] = i
        self.beside = np.array(sorted({ord(a) << 32 | ord(b) for p in ids for a, b in zip(p, p[1:])}))
        self.space_pieces = {len(p) for p in ids if not p.strip(SPACE)}
        self.known: dict[str, int] = {}
        self.remember = remember

    def _ranked(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.rank[at], _NONE), self.merged[at]

    def _spaces(self, n: int) -> int:
        """Tokens of n spaces that no word takes in. Their pieces share one rank, below those of
        all words, so they merge from the left, and the longest piece is complete before the next begins."""
        whole, longest = 0, max(self.space_pieces)
        if n > 2 * longest:
            whole = n // longest - 1
        run = [1] * (n - whole * longest)
        while at := next((i for i in range(1, len(run)) if run[i - 1] + run[i] in self.space_pieces), 0):
            run[at - 1:at + 1] = [run[at - 1] + run[at]]
        return whole + len(run)

    def _one(self, symbols: list[int]) -> list[int]:
        """Merges a single long sequence, its pairs in a heap by rank and place."""
        n, after, before = len(symbols), list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        ranks, merged = self._ranked(np.array(symbols[:-1]), np.array(symbols[1:]))
        heap = [(r, i, symbols[i], symbols[i + 1], m) for i, (r, m) in enumerate(zip(ranks.tolist(), merged.tolist())) if r != _NONE]
        heapify(heap)
        while heap:
            _, i, left, right, m = heappop(heap)
            gone = after[i]
            if symbols[i] != left or gone >= n or symbols[gone] != right:
                continue
            symbols[i], symbols[gone] = m, -1
            after[i] = following = after[gone]
            if following < n:
                before[following] = i
            for a, b in ((before[i], i), (i, following)):
                if a >= 0 and b < n:
                    r, m = self._ranked(np.array([symbols[a]]), np.array([symbols[b]]))
                    if r[0] != _NONE:
                        heappush(heap, (int(r[0]), a, symbols[a], symbols[b], int(m[0])))
        return [s for s in symbols if s >= 0]

    def count_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of each word, which begins with one space, and whether that stays a token of its own."""
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        symbol = self.symbol[chars]
        #: A character without a piece becomes its bytes.
        size = np.where(symbol >= 0, 1, 1 + (chars >= 0x80) + (chars >= 0x800) + (chars >= 0x10000))
        total = np.bincount(word, size, len(words)).astype(np.int64)
        pair = chars[:-1] << 32 | chars[1:]
        near = np.minimum(np.searchsorted(self.beside, pair), len(self.beside) - 1)
        first = np.concatenate([[True], (self.beside[near] != pair) | (word[1:] != word[:-1])])
        head = np.concatenate([[True], word[1:] != word[:-1]])
        lone = np.ones(len(words), bool)
        length = np.diff(np.append(np.flatnonzero(first), len(chars)))
        for start in np.flatnonzero(first)[length > LONG].tolist():
            end = start + int(length[np.searchsorted(np.flatnonzero(first), start)])
            left = self._one(symbol[start:end].tolist())
            total[word[start]] -= end - start - len(left)
            lone[word[start]] &= not head[start] or left[0] == symbol[start]
        open_ = np.repeat((length > 1) & (length <= LONG), length)
        symbol, word, first, head = symbol[open_], word[open_], first[open_], head[open_]
        while len(symbol):
            rank, merged = self._ranked(symbol, np.append(symbol[1:], -1))
            rank[np.append(first[1:], True)] = _NONE  # the last symbol of a sequence begins no pair
            place = np.where(rank == _NONE, _NONE, rank << 32 | np.arange(len(rank)))
            starts = np.flatnonzero(first)
            least = np.minimum.reduceat(place, starts)
            at = least[least != _NONE] & 0xFFFFFFFF
            symbol[at] = merged[at]
            np.subtract.at(total, word[at], 1)
            lone[word[at[head[at]]]] = False
            stays = np.repeat(least != _NONE, np.diff(np.append(starts, len(symbol))))
            stays[at + 1] = False
            symbol, word, first, head = symbol[stays], word[stays], first[stays], head[stays]
        return total, lone

    def _learn(self, new: set[str]) -> None:
        """Adds words, each with the spaces before it, to the memory."""
        if len(self.known) > self.remember:
            self.known.clear()
        new = [w for w in new if w not in self.known]
        own = [w.lstrip(SPACE) for w in new]
        for i in range(0, len(new), 100_000):
            total, lone = self.count_words([SPACE + w for w in own[i:i + 100_000]])
            for w, rest, n, alone in zip(new[i:], own[i:], total.tolist(), lone.tolist()):
                spaces = len(w) - len(rest)
                self.known[w] = n if spaces == 1 else n - alone + self._spaces(spaces - 1 + alone)

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        words = [_WORDS.findall((SPACE + x if x else x).replace(" ", SPACE)) for x in texts]
        self._learn(set(chain.from_iterable(words)))
        return [sum(map(self.known.__getitem__, w)) for w in words]


def count_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every row, without begin and end tokens.
    Null text counts as empty; repeated rows give equal rows; other columns are ignored."""
    sent = docs.sparkSession.sparkContext.broadcast({"file": model})

    def scan(batches):
        held = sent.value  # a Python worker keeps it from task to task, and with it the known words
        counter = held["counter"] = held.get("counter") or PieceCounter(held["file"])
        for batch in slices(batches):
            own = texts(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array([len(x.encode()) for x in own], pa.int64()),
                 pa.array(counter.count(own), pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, n_bytes long, n_tokens long")
