"""Chat formatting: whole conversations as token ids with a mask of what a model learns to say.

A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``. The three marks are tokens of
their own. Every ``<|`` inside a role or text gets a backslash in between, so it can't be read as
a mark, and loses it again when a conversation is read back. A conversation is rendered and
encoded once, with the offsets of its tokens; binary search finds the assistant's span that each
token lies in.
"""

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Tokenizer

START, ROLE_END, END = MARKS = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def load(vocabulary: bytes) -> Tokenizer:
    """The tokenizer with the marks added to its special tokens."""
    out = Tokenizer.from_str(vocabulary.decode())
    out.add_special_tokens([AddedToken(m, normalized=False, special=True) for m in MARKS])
    return out


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as text, and where the assistant's texts lie in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        text = escape(text)
        head = f"{START}{escape(role)}{ROLE_END}"
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(text)))
        parts += [head, text, END]
        at += len(head) + len(text) + len(END)
    return "".join(parts), spans


def loss_mask(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """For each token (start and end offset), whether it lies in one of the sorted spans."""
    if not spans:
        return np.zeros(len(offsets), bool)
    starts, ends = np.array(spans).T
    # Of empty spans at the same place as the next one, the last is found.
    at = np.searchsorted(starts, offsets[:, 0], side="right") - 1
    return (at >= 0) & (offsets[:, 1] <= ends[at]) & (offsets[:, 0] < ends[at])


FORMATTED = "conv_id long, part long, whole boolean, formatted string, ids array<int>, in_loss array<boolean>"


def format_conversations(conversations: DataFrame, vocabulary: bytes, part_chars: int = 1 << 20) -> DataFrame:
    """The formatted text of all conversations, its token ids, and which of them are learned.

    Turns are ordered by turn, then role, then text, nulls first; a null role or text is empty,
    and repeated rows are repeated turns. Rows with a null conv_id form one conversation.

    Ranges of turns go to the tasks, so many tasks share a conversation that holds a large part of
    all turns. It comes in several rows, cut between turns and in the order of ``part``; so does
    one longer than ``part_chars`` characters. ``whole`` marks rows known to hold all of theirs."""
    sent = conversations.sparkSession.sparkContext.broadcast(vocabulary)

    def scan(batches):
        tokenizer = load(sent.value)

        def rows(parts):
            done = []
            for conv, part, whole, turns in parts:
                text, spans = render(turns)
                encoded = tokenizer.encode(text, add_special_tokens=False)
                mask = loss_mask(np.array(encoded.offsets).reshape(-1, 2), spans)
                done.append((conv, part, whole, text, encoded.ids, mask.tolist()))
            return _batch(done, FORMATTED)

        #: begun: the part's conversation began in this task, and with this part.
        part, begun, current, turns, size, ready, waiting = TaskContext.get().partitionId() << 32, False, None, [], 0, [], 0
        for batch in batches:
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if turns and (conv != current or size >= part_chars):
                    ready.append((current, part, begun and conv != current, turns))
                    waiting += size
                    part, begun, turns, size = part + 1, conv != current, [], 0
                    if waiting >= part_chars:
                        yield rows(ready)
                        ready, waiting = [], 0
                current = conv
                turns.append((role or "", text or ""))
                size += len(text or "") + len(role or "")
        if turns:
            yield rows([*ready, (current, part, False, turns)])

    ordered = (conversations.select("conv_id", "turn", "role", "text").repartitionByRange("conv_id", "turn")
               .sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(scan, FORMATTED)


_COUNTS = "n_turns long, loss_chars long, formatted_chars long, n_tokens long, n_loss_tokens long"
_PARTS = f"conv_id long, part long, whole boolean, turns binary, loss binary, {_COUNTS}"
_READ = f"conv_id long, turns_sha256 string, loss_sha256 string, {_COUNTS}"


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Rows as a record batch with the columns of a Spark schema."""
    kinds = {"long": pa.int64(), "boolean": pa.bool_(), "string": pa.string(), "binary": pa.binary(),
             "array<int>": pa.list_(pa.int32()), "array<boolean>": pa.list_(pa.bool_())}
    fields = pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in schema.split(", "))])
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), fields)], schema=fields)


def read_back(formatted: DataFrame, vocabulary: bytes) -> DataFrame:
    """What formatted conversations hold, read from their text and tokens: one row each, with the
    number of turns, a digest of all roles and texts (each followed by a line break), and length
    and digest of the texts under the mask.

    Parts are read where they are. Of a whole conversation only digests go on; the texts of the
    others meet in the order of their parts, where a digest takes one part at a time."""
    sent = formatted.sparkSession.sparkContext.broadcast(vocabulary)

    def read(batches):
        tokenizer = load(sent.value)
        for batch in batches:
            done = []
            for r in batch.to_pylist():
                turns = [x.removesuffix(END).split(ROLE_END) for x in r["formatted"].split(START)[1:]]
                said = "".join(f"{unescape(role)}\n{unescape(text)}\n" for role, text in turns).encode()
                ids, mask = np.array(r["ids"], np.int64), np.array(r["in_loss"], np.int8)
                edges = np.flatnonzero(np.diff(mask, prepend=0, append=0)).reshape(-1, 2)
                #: Each run of learned tokens is one text.
                loss = "".join(unescape(tokenizer.decode(ids[a:b].tolist(), skip_special_tokens=False)) for a, b in edges.tolist())
                texts = said, loss.encode()
                if r["whole"]:
                    texts = [hashlib.sha256(x).digest() for x in texts]
                done.append((r["conv_id"], r["part"], r["whole"], *texts, len(turns), len(loss), len(r["formatted"]), len(ids),
                             int(mask.sum())))
            if done:
                yield _batch(done, _PARTS)

    def join(batches):
        current, hashes, counts = None, None, None
        for batch in batches:
            done = []
            for conv, _, whole, turns, loss, *more in zip(*(c.to_pylist() for c in batch.columns)):
                if hashes and (whole or conv != current):
                    done.append((current, *(h.hexdigest() for h in hashes), *counts))
                    hashes = None
                if whole:
                    done.append((conv, turns.hex(), loss.hex(), *more))
                    continue
                if not hashes:
                    current, hashes, counts = conv, (hashlib.sha256(), hashlib.sha256()), [0] * len(more)
                for h, text in zip(hashes, (turns, loss)):
                    h.update(text)
                counts = [a + b for a, b in zip(counts, more)]
            if done:
                yield _batch(done, _READ)
        if hashes:
            yield _batch([(current, *(h.hexdigest() for h in hashes), *counts)], _READ)

    parts = formatted.mapInArrow(read, _PARTS).repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return parts.mapInArrow(join, _READ).select("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars",
                                                "n_tokens", "n_loss_tokens")
