"""Secrets in texts: keyword prefilter, anchored patterns, checksums.

One Aho-Corasick pass finds keywords such as "password" or a token prefix.
Patterns are tried only where a keyword starts. Tokens that embed a checksum
are kept only if it is right. Long hexadecimal runs carry no keyword and are
found by one linear pattern.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipcast.llm.spans import Span, digest, joined, lowered
from zipcast.llm.words import scan_texts

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "hub", "pem")
BASE_62 = string.digits + string.ascii_uppercase + string.ascii_lowercase

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}+")
HUB = re.compile(r"gh[pousr]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
PEM = re.compile(r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----")
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "hub": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
    "pem": ("-----begin ",),
}


def right_checksum(body: str, check: str) -> bool:
    """Whether `check` is the CRC-32 of `body` in base 62, as code-hosting tokens end."""
    value = 0
    for c in check:
        value = value * 62 + BASE_62.index(c)
    return value == zlib.crc32(body.encode())


def keyword_automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def secret_spans(keywords: ahocorasick.Automaton, text: str) -> list[Span]:
    """All secrets, by start, then by kind in the order of KINDS."""
    found = [("hex", *m.span()) for m in HEX.finditer(text)]
    ends = dict.fromkeys(KINDS, 0)
    for end, (kind, length) in keywords.iter(lowered(text)):
        start = end + 1 - length
        if start < ends[kind]:
            continue
        if kind == "assign":
            match = ASSIGN.match(text, start)
            keep = match and len(match[1]) >= 8
        elif kind == "access":
            match = ACCESS.match(text, start)
            keep = match and len(match[0]) >= 16
        elif kind == "hub":
            match = HUB.match(text, start)
            keep = match and right_checksum(match[1], match[2])
        else:
            match = keep = PEM.match(text, start)
        if match:
            ends[kind] = match.end()
        if keep:
            found.append((kind, *match.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets of each whole text.

    Returns key, n_assign, n_access, n_hex, base_sha256 (digest of the spans
    of these three kinds) and spans (all, with checked tokens and private keys
    too), each span written as kind:start:end. A null or empty text has none.
    Repeated rows are scanned each; other columns are ignored.
    """

    def reader():
        keywords = keyword_automaton()

        def read(value: str | None) -> tuple:
            spans = secret_spans(keywords, value or "")
            base = [s for s in spans if s[0] in BASE_KINDS]
            counts = [sum(s[0] == kind for s in base) for kind in BASE_KINDS]
            return *counts, digest(joined(base)), joined(spans)

        return read

    added = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return scan_texts(documents, [key], text, added, reader)


def mask_secrets(documents: DataFrame, text: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """The documents with every secret in `text` replaced by `mask`; null stays null."""

    @F.pandas_udf("string")
    def masked(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        keywords = keyword_automaton()
        for texts in parts:
            yield texts.map(lambda x: x if x is None else replace_spans(x, secret_spans(keywords, x), mask))

    return documents.withColumn(text, masked(F.col(text).cast("string")))


def replace_spans(text: str, spans: list[Span], mask: str) -> str:
    """The text with spans replaced; overlapping ones become one mask."""
    out, done = [], 0
    for _, start, end in spans:
        if start >= done:
            out += [text[done:start], mask]
        done = max(done, end)
    return "".join([*out, text[done:]])
