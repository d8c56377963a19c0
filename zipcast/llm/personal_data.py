"""Personal data found by anchor expansion.

An Aho-Corasick automaton finds anchors: at-signs, URL schemes and words that
announce an account number. A small parser for each kind of anchor then grows
the span left and right and validates it. Numbers need no announcement:
addresses, cards and phone numbers are anchored by their digits.
"""

from __future__ import annotations

import re

import ahocorasick
from pyspark.sql import DataFrame

from zipcast.llm.spans import Span, digest, joined, lowered
from zipcast.llm.words import scan_texts

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account")
ACCOUNT_CUES = ("iban", "account number", "account no", "acct", "kontonummer", "passport no", "ssn")

LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# Each starts where a run of digits starts, so no run is scanned twice.
ADDRESS = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+(?=[0-9])[0-9 ().-]+(?<=[0-9])")
LOGIN = re.compile(r"[^\s/?#@:]+(?::[^\s/?#@]*)?@[^\s/?#@]+")
IBAN = re.compile(r"[\s:#.]{0,4}([A-Z]{2}[0-9]{2}(?:[ ]?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
NUMBER = re.compile(r"[\s:#.]{0,4}([0-9](?:[ -]?[0-9]){5,16})(?![0-9])")


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def valid_iban(text: str) -> bool:
    """The bank account check: its letters as numbers leave 1 modulo 97."""
    code = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def email_at(text: str, at: int, floor: int) -> tuple[int, int] | None:
    """The email around the at-sign, starting at `floor` or later."""
    start = at
    while start > floor and LOCAL.match(text, start - 1):
        start -= 1
    domain = DOMAIN.match(text, at + 1) if start < at else None
    return (start, domain.end()) if domain else None


def account_after(text: str, cue_end: int) -> tuple[int, int] | None:
    """The account number that follows a cue: a valid IBAN, or 6 to 17 digits."""
    if (iban := IBAN.match(text, cue_end)) and valid_iban(iban[1]):
        return iban.span(1)
    number = NUMBER.match(text, cue_end)
    return number.span(1) if number else None


def number_spans(text: str) -> list[Span]:
    found = [
        ("ip", *m.span()) for m in ADDRESS.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.groups())
    ]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        # The pattern needs a digit, something between, and a digit.
        if m.end() - m.start() >= 4 and 8 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def anchor_automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word, kind in (("@", "email"), ("://", "login"), *((cue, "account") for cue in ACCOUNT_CUES)):
        found.add_word(word, (len(word), kind))
    found.make_automaton()
    return found


def personal_spans(anchors: ahocorasick.Automaton, text: str) -> list[Span]:
    """All spans of personal data, by kind in the order of KINDS, then by start."""
    found = number_spans(text)
    ends = dict.fromkeys(KINDS, 0)
    for end, (length, kind) in anchors.iter(lowered(text)):
        if kind == "email":
            span = email_at(text, end, ends[kind])
        elif kind == "login":
            login = LOGIN.match(text, end + 1)
            span = login and login.span()
        elif text[max(end - length, 0) : end - length + 1].isalnum():
            continue  # the cue is the end of a longer word
        else:
            span = account_after(text, end + 1)
        if span and span[0] >= ends[kind]:
            found.append((kind, *span))
            ends[kind] = span[1]
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


def find_personal_data(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data of each whole text.

    Returns key, n_email, n_ip, n_card, n_phone, base_sha256 (digest of the
    spans of these four kinds) and spans (all, with logins in URLs and account
    numbers too), each span written as kind:start:end. A null or empty text
    has no spans. Repeated rows are scanned each; other columns are ignored.
    """

    def reader():
        anchors = anchor_automaton()

        def read(value: str | None) -> tuple:
            spans = personal_spans(anchors, value or "")
            base = [s for s in spans if s[0] in BASE_KINDS]
            counts = [sum(s[0] == kind for s in base) for kind in BASE_KINDS]
            return *counts, digest(joined(base)), joined(spans)

        return read

    added = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return scan_texts(documents, [key], text, added, reader)
