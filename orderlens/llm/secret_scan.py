"""Find credentials in texts: keyword automaton, anchored patterns near its hits, checksums.

One pass of an Aho-Corasick automaton finds every place where a credential can
begin; only there is the pattern of that kind tried. Kinds whose format embeds
a checksum or a structure are reported only if it holds. Runs of hex digits
have no keyword and are found by one scan for long runs.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "checksum_token", "web_token", "private_key")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# 30 random base-62 characters and the CRC-32 of them in 6 more.
CHECKSUM_TOKEN = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
WEB_TOKEN = re.compile(r"(eyJ[A-Za-z0-9_-]+)\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")
PRIVATE_KEY = re.compile(r"-----BEGIN ((?:[A-Z]+ )*PRIVATE KEY)-----([A-Za-z0-9+/=\s]+)-----END \1-----")
TOKEN_RUN = re.compile(r"eyJ[A-Za-z0-9_-]*")

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign", "apikey": "assign", "api_key": "assign",
    "akia": "access",
    "ghp_": "checksum_token", "gho_": "checksum_token", "ghu_": "checksum_token", "ghs_": "checksum_token", "ghr_": "checksum_token", "npm_": "checksum_token",
    "eyj": "web_token", "-----begin ": "private_key",
}

FOUND = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("n_assign", T.LongType()),
    T.StructField("n_access", T.LongType()),
    T.StructField("n_hex", T.LongType()),
    T.StructField("base_sha256", T.StringType()),
    T.StructField("spans", T.StringType()),
    T.StructField("n_verified", T.LongType()),
])


def crc_in_base62(body: str) -> str:
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


def _is_json(part: str) -> bool:
    try:
        return isinstance(json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4))), dict)
    except (binascii.Error, ValueError, RecursionError):
        return False


#: Pattern and acceptance test of each kind that starts with a keyword.
ANCHORED = {
    "assign": (ASSIGN, lambda m: len(m[2]) >= 6),
    "access": (ACCESS, lambda m: len(m[0]) >= 20),
    "checksum_token": (CHECKSUM_TOKEN, lambda m: crc_in_base62(m[1]) == m[2]),
    "web_token": (WEB_TOKEN, lambda m: _is_json(m[1])),
    "private_key": (PRIVATE_KEY, lambda m: not m[2].isspace()),
}


def keyword_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        automaton.add_word(word, (len(word), kind))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """All (start, end, kind) in code points, by start and then by the order of KINDS."""
    found = [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    # Only ASCII letters are lower-cased, so positions stay those of the text.
    lowered = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    free = dict.fromkeys(ANCHORED, 0)
    for last, (size, kind) in automaton.iter(lowered):
        start = last - size + 1
        if start < free[kind]:
            continue
        pattern, accepted = ANCHORED[kind]
        match = pattern.match(text, start)
        if match:
            # A rejected match still uses up its text, as in a scan from left to right.
            free[kind] = match.end()
            if accepted(match):
                found.append((start, match.end(), kind))
        elif kind == "web_token" and (run := TOKEN_RUN.match(text, start)):
            # What follows the run decides, so no later start in it can match either.
            free[kind] = run.end()
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def _listed(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = keyword_automaton()
    for batch in batches:
        rows = []
        for value in batch.column("text"):
            spans = find_secrets(value.as_py() or "", automaton)
            base = [span for span in spans if span[2] in KINDS[:3]]
            counts = [sum(kind == k for _, _, kind in base) for k in KINDS[:3]]
            rows.append((*counts, hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(spans), len(spans) - len(base)))
        columns = list(zip(*rows, strict=True)) or [[]] * 6
        kinds = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names=FOUND.names)


def secret_spans(docs: DataFrame) -> DataFrame:
    """One row per document with the credentials found in its whole text.

    ``n_assign``, ``n_access`` and ``n_hex`` count assignments of six characters
    or more, cloud access keys and long hex strings; ``n_verified`` counts spans
    accepted by a checksum or structure test. ``spans`` lists all as
    ``kind:start:end`` in code points, end exclusive; ``base_sha256`` digests
    the list of the first three kinds.

    Null and empty texts have no spans (and the digest of an empty list).
    Repeated rows are answered row by row; other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_scan, FOUND)
