"""Secret scans: credentials left in texts.

An Aho-Corasick automaton reads each text once for short keywords. Only where one occurs is a
regular expression tried, anchored at that place. Token formats that carry a checksum of their
own are accepted only if it is right.
"""

import re
import zlib
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from rankpulse.llm.common import slices, texts

DIGITS_62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum_62(body: str) -> str:
    """CRC-32 of a token's random part, as six digits to the base 62."""
    n, out = zlib.crc32(body.encode()), ""
    for _ in range(6):
        n, digit = divmod(n, 62)
        out = DIGITS_62[digit] + out
    return out


def _checked(m: re.Match) -> bool:
    return checksum_62(m[1][:-6]) == m[1][-6:]


#: A private key up to its end line; where that is missing, the header lines and encoded lines that follow.
_PRIVATE_KEY = re.compile(
    r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
    r"(?:[^-]*(?:-(?!----)[^-]*)*-----END [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
    r"|(?:\s*\n[A-Za-z-]+: [^\n]*)*(?:(?:\s|\\[nr])+[A-Za-z0-9+/=]{40,})+(?:(?:\s|\\[nr])+[A-Za-z0-9+/]+={1,2})?)")

#: Keys of common services, by their fixed beginnings.
_SERVICE_KEY = re.compile(r"""(?<![A-Za-z0-9])(?:
    ASIA[A-Z0-9]{16}(?![A-Za-z0-9])
    |AIza[\w-]{35}(?![\w-])
    |github_pat_[A-Za-z0-9]{22}_[A-Za-z0-9]{59}
    |glpat-[\w-]{20,}
    |xox[abeoprs]-[A-Za-z0-9-]{10,}
    |[sr]k_(?:live|test)_[A-Za-z0-9]{16,}
    |SG\.[\w-]{22}\.[\w-]{43}
    |hf_[A-Za-z0-9]{34}(?![A-Za-z0-9])
    |pypi-[\w-]{50,})""", re.X | re.A)

#: Kind, keywords (lower case), pattern, and what a match must fulfil to count. A failing match
#: still uses up its characters. Any run of four hexadecimal digits is a keyword for long ones.
KINDS = [
    ("assign", ["password", "passwd", "secret", "token", "api_key", "apikey"],
     re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
     lambda m: len(m[2]) >= 12),
    ("access", ["akia"], re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18),
    ("hex", None, re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 16),
    ("repository", ["ghp_", "gho_", "ghu_", "ghs_", "ghr_"],
     re.compile(r"gh[pousr]_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), _checked),
    ("registry", ["npm_"], re.compile(r"npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), _checked),
    ("private_key", ["-----begin "], _PRIVATE_KEY, bool),
    ("service_key", ["asia", "aiza", "github_pat_", "glpat-", "xox", "sk_live_", "sk_test_", "rk_live_", "rk_test_", "sg.", "hf_", "pypi-"],
     _SERVICE_KEY, bool),
    ("service_key", ["sk-"], re.compile(r"(?<![A-Za-z0-9])sk-[\w-]{32,}", re.A), lambda m: re.search("[0-9]", m[0])),
    ("signed_token", ["eyj"], re.compile(r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}", re.A), bool),
]
BASE_KINDS = ("assign", "access", "hex")


def automaton() -> ahocorasick.Automaton:
    """Keywords with the place of their kind and their length."""
    out = ahocorasick.Automaton()
    for k, (_, keywords, _, _) in enumerate(KINDS):
        for word in keywords or map("".join, product("0123456789abcdef", repeat=4)):
            out.add_word(word, (k, len(word)))
    out.make_automaton()
    return out


def find_secrets(text: str, keywords: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start, then in the order of the kinds. Matches of a
    kind are those that a search from left to right without overlaps finds."""
    done, found = [0] * len(KINDS), []
    lowered = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")  # A-Z only
    for last, (k, length) in keywords.iter(lowered):
        start = last - length + 1
        if start >= done[k]:
            name, _, pattern, accept = KINDS[k]
            if m := pattern.match(text, start):
                done[k] = m.end()
                if accept(m):
                    found.append((start, k, m.end()))
    return [(KINDS[k][0], start, end) for start, k, end in sorted(found)]


SPANS = "array<struct<kind: string, start: int, end: int>>"


def scan_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and the ``spans`` of all secrets of every row (an empty array where there are none).
    Null text counts as empty; repeated rows give equal rows; other columns are ignored."""

    def scan(batches):
        keywords = automaton()
        for batch in slices(batches):
            spans = [[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(x, keywords)]
                     for x in texts(batch.column("text"))]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(spans, kind)],
                                             names=["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id long, spans {SPANS}")


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """All documents with every column, each secret in ``text`` replaced by ``mask``; where spans
    overlap, one mask stands for all of them. Null text stays null."""

    def scan(batches):
        keywords = automaton()
        for batch in slices(batches):
            at, out = batch.schema.get_field_index("text"), []
            for text in batch.column("text").to_pylist():
                done, parts = 0, []
                for _, start, end in find_secrets(text or "", keywords):
                    if start >= done:
                        parts += [text[done:start], mask]
                    done = max(done, end)
                out.append("".join([*parts, text[done:]]) if parts else text)
            yield batch.set_column(at, batch.schema.field(at), pa.array(out, batch.schema.field(at).type))

    return docs.mapInArrow(scan, docs.schema)
