"""URL filter: host and path rules first, then a weighted vocabulary.

An Aho-Corasick automaton finds every vocabulary term of a URL in one pass, in
the singular or with a plural s. A hit counts only if no letter or digit touches
it. One strict term, or several distinct soft terms, block the URL.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import ahocorasick
from pyspark.sql import DataFrame

from zipcast.llm.words import scan_texts

# Terms that block a URL by themselves: each names a kind of site that no corpus wants.
STRICT_TERMS = (
    # pornography
    "porn", "porno", "pornstar", "xxx", "hentai", "milf", "camgirl", "sexcam", "sextoy", "nsfw", "bdsm",
    # gambling
    "casino", "sportsbook", "bookmaker", "blackjack", "baccarat",
    # pirated goods and programs
    "warez", "keygen", "torrent", "crackz", "nulled",
    # drugs sold without prescription
    "viagra", "cialis", "levitra", "xanax", "tramadol",
)
# Terms that have other uses, so that only several of them block a URL.
SOFT_TERMS = (
    # pornography and dating
    "adult", "babe", "cam", "dating", "erotic", "escort", "fetish", "hookup", "naked", "nude", "sex", "sexy", "webcam",
    # gambling
    "bet", "betting", "bingo", "gambling", "jackpot", "lottery", "lotto", "poker", "roulette", "slot", "wager",
    # shops that fill search results
    "bonus", "cheap", "coupon", "deal", "discount", "free", "giveaway", "prize", "replica", "wholesale",
    # medicine
    "diet", "drug", "pharmacy", "pill", "prescription", "steroid", "weightloss",
    # money
    "bitcoin", "credit", "crypto", "forex", "loan", "mortgage", "payday",
    # pirated goods and programs
    "crack", "cracked", "hack", "serial", "stream",
    # advertising and counting of visitors
    "ad", "adserver", "affiliate", "banner", "click", "popup", "redirect", "spam", "track", "tracker", "tracking",
)
SOFT_TO_BLOCK = 3

HOST_PATH = re.compile(r"://([^/?#]*)([^?#]*)", re.S)
UPPER_TO_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains and every path that starts with `path`."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: str | None) -> tuple[str, str]:
    """Lower-cased host and path; both empty for null or without "://"."""
    found = HOST_PATH.search(url or "")
    return (found[1].translate(UPPER_TO_LOWER), found[2]) if found else ("", "")


def matching_rule(rules: dict[str, list[Rule]], host: str, path: str) -> Rule | None:
    """The longest fitting rule. `rules` holds them by host."""
    labels = host.split(".")
    fits = [
        rule
        for k in range(len(labels))
        for rule in rules.get(".".join(labels[k:]), ())
        if host and path.startswith(rule.path)
    ]
    return max(fits, key=lambda r: (len(r.name), r.verdict == "block"), default=None)


def term_automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for terms, is_strict in ((soft, False), (strict, True)):
        for term in terms:
            found.add_word(term, (term, len(term), is_strict))
            if term + "s" not in strict + soft:
                found.add_word(term + "s", (term, len(term) + 1, is_strict))
    found.make_automaton()
    return found


def count_terms(automaton: ahocorasick.Automaton, url: str) -> tuple[int, int]:
    """Strict hits and distinct soft terms that stand between boundaries."""
    text, strict, soft = url.translate(UPPER_TO_LOWER), 0, set()
    for end, (term, length, is_strict) in automaton.iter(text):
        start = end - length + 1
        if (start and text[start - 1].isalnum()) or text[end + 1 : end + 2].isalnum():
            continue
        if is_strict:
            strict += 1
        else:
            soft.add(term)
    return strict, len(soft)


def judge_urls(
    pages: DataFrame,
    rules: list[Rule],
    strict: tuple[str, ...] = STRICT_TERMS,
    soft: tuple[str, ...] = SOFT_TERMS,
    soft_to_block: int = SOFT_TO_BLOCK,
    key: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """Allow or block each URL.

    Returns key, host, path, rule (the longest fitting one, else null), verdict
    (the rule's, else the vocabulary's), strict_hits and soft_terms. A null or
    empty URL has no host, no rule and no terms, so it is allowed. Repeated
    rows are judged each; other columns are ignored.
    """
    by_host: dict[str, list[Rule]] = {}
    for rule in rules:
        by_host.setdefault(rule.host, []).append(rule)

    def reader():
        terms = term_automaton(strict, soft)

        def judge(text: str | None) -> tuple:
            host, path = host_and_path(text)
            rule = matching_rule(by_host, host, path)
            n_strict, n_soft = count_terms(terms, text or "")
            blocked = n_strict > 0 or n_soft >= soft_to_block
            verdict = rule.verdict if rule else "block" if blocked else "allow"
            return host, path, rule and rule.name, verdict, n_strict, n_soft

        return judge

    added = "host string, path string, rule string, verdict string, strict_hits long, soft_terms long"
    return scan_texts(pages, [key], url, added, reader)
