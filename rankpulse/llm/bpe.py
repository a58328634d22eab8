"""Byte-pair encoding and decoding with a byte-level vocabulary.

A text is split into short pieces, and each piece is merged on its own: a segment tree over the
ranks of adjacent pairs names the leftmost pair of lowest rank at its root, and each merge
updates three leaves and their ancestors. So a piece of n bytes takes O(n log n) steps, however
long it is. Words repeat, so each task remembers the ones it has encoded.
"""

import json
import re
from bisect import bisect
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from rankpulse.llm.common import slices, texts

#: How byte-level vocabularies of this family split text into pieces.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_NONE = 1 << 62
_BREAK = re.compile(r"(?<=\S)(?= \S)")
_WIDE = re.compile(r"\s | \s")


def words(text: str) -> list[str]:
    """The text cut before each single space between two other characters. A piece can begin with
    such a space but not go over it, so these words can be encoded apart."""
    if _WIDE.search(text):
        return _BREAK.split(text)
    first, *rest = text.split(" ")
    if rest and not (first and rest[-1]):
        return _BREAK.split(text)
    return [first, *[" " + w for w in rest]]


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in a vocabulary file: printable ones for themselves,
    the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Merges and tokens of a vocabulary file, with a memory of encoded words."""

    def __init__(self, file: bytes, remember: int = 1_000_000):
        spec, byte = json.loads(file), byte_characters()
        ids = spec["model"]["vocab"]
        self.token = {i: bytes(byte[c] for c in s) for s, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token |= {i: s.encode() for s, i in self.special.items()}
        self.specials = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.first = np.array([ids[c] for c, _ in sorted(byte.items(), key=lambda x: x[1])])
        merges = spec["model"]["merges"]
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges])
        self.merged = np.array([ids[a + b] for a, b in merges])  # by rank
        self.rank = np.argsort(pairs)
        self.pairs = pairs[self.rank]
        self.known: dict[str, bytes] = {}
        self.remember = remember

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs of tokens, _NONE where they don't merge."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.rank[at], _NONE)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The tokens of each piece, as 32-bit numbers. All pieces take a step at a time, each on
        a segment tree of its own: leaf i holds the rank and place of the pair that begins with
        symbol i, a node the least value below it."""
        width = 1 << max(1, (max(map(len, pieces)) - 1).bit_length())
        size = np.array([len(p) for p in pieces])
        token = np.full((len(pieces), width + 1), -1)
        used = np.arange(width + 1) < size[:, None]
        token[used] = self.first[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, width + 2), (len(pieces), 1))
        before = after - 2
        tree = np.full((len(pieces), 2 * width), _NONE)
        row, i = np.nonzero(used[:, 1:])
        tree[row, width + i] = self._leaf(token, row, i, i + 1)
        for level in range(width.bit_length() - 2, -1, -1):
            nodes = tree[:, 2 << level:4 << level]
            tree[:, 1 << level:2 << level] = np.minimum(nodes[:, ::2], nodes[:, 1::2])
        row = np.arange(len(pieces))
        while len(row := row[tree[row, 1] != _NONE]):
            root = tree[row, 1]
            i = root & 0xFFFFFFFF
            gone = after[row, i]
            token[row, i], token[row, gone] = self.merged[root >> 32], -1
            after[row, i] = following = after[row, gone]
            before[row, np.minimum(following, width)] = i
            previous = before[row, i]
            first = previous < 0
            previous = np.where(first, i, previous)
            tree[row, width + gone] = _NONE
            tree[row, width + i] = self._leaf(token, row, i, following)
            tree[row, width + previous] = self._leaf(token, row, previous, after[row, previous])
            node = width + np.stack([gone, i, previous])
            while node[0, 0] > 1:
                node >>= 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
        left = token >= 0
        ids, ends = token[left].astype("<i4").tobytes(), np.cumsum(4 * left.sum(1)).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def _leaf(self, token, row, i, following) -> np.ndarray:
        right = token[row, np.minimum(following, token.shape[1] - 1)]
        rank = np.where(right < 0, _NONE, self.ranks(token[row, i], right))
        return np.where(rank == _NONE, _NONE, rank << 32 | i)

    def _learn(self, new: set[str]) -> None:
        """Adds words to the memory. Pieces of like length are merged together."""
        if len(self.known) > self.remember:
            self.known.clear()
        new = [word for word in new if word not in self.known]
        found = [PIECES.findall(word) for word in new]
        pieces = sorted((p.encode() for p in set(chain.from_iterable(found))), key=len)
        merged = {}
        while pieces:
            width = 1 << (len(pieces[-1]) - 1).bit_length()
            batch = pieces[bisect(pieces, width // 2, key=len):][-max(1, (1 << 18) // width):]
            del pieces[-len(batch):]
            merged |= zip([p.decode() for p in batch], self.merge(batch))
        self.known |= zip(new, [b"".join(map(merged.__getitem__, ps)) for ps in found])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text. Special tokens' strings in a text become these tokens."""
        parts = [[words(x) for x in self.specials.split(text)] for text in texts]
        self._learn(set(chain.from_iterable(chain.from_iterable(parts))))
        out = []
        for text, own in zip(texts, parts):
            ids = [b"".join(map(self.known.__getitem__, part)) for part in own]
            for k, name in enumerate(self.specials.findall(text)):
                ids[k] += np.array(self.special[name], "<i4").tobytes()
            out.append(np.frombuffer(b"".join(ids), "<i4"))
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, special tokens included; broken UTF-8 becomes U+FFFD."""
        return b"".join(map(self.token.__getitem__, ids.tolist())).decode("utf-8", "replace")


def encode_documents(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """doc_id, token ids and the text decoded from these ids, for every row.
    Null text counts as empty; repeated rows give equal rows; other columns are ignored."""
    sent = docs.sparkSession.sparkContext.broadcast({"file": vocabulary})

    def scan(batches):
        held = sent.value  # a Python worker keeps it from task to task, and with it the known words
        vocab = held["vocabulary"] = held.get("vocabulary") or Vocabulary(held["file"])
        for batch in slices(batches):
            ids = vocab.encode(texts(batch.column("text")))
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.ListArray.from_arrays(ends, np.concatenate(ids)),
                 pa.array([vocab.decode(x) for x in ids], pa.string())], names=["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, ids array<int>, decoded string")
