"""Benchmark passages in documents, found by Wu-Manber search over words.

The patterns are windows of consecutive benchmark words. A shift table over
pairs of words tells how far the search may jump, so most of a clean document
is never compared. Where the shift is zero, the pair selects a short list of
windows, and a direct comparison confirms the occurrence.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipcast.llm.graph import stored
from zipcast.llm.words import scan_texts

WINDOW = 13
# Words are runs of digits, letters and everything beyond ASCII.
TO_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def split_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TO_WORDS).split()


class WuManber:
    """Search for word sequences of one length."""

    def __init__(self, patterns: dict[tuple[bytes, ...], set[str]]):
        self.length = len(next(iter(patterns)))
        self.block = min(2, self.length)
        self.longest_shift = self.length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], list] = defaultdict(list)
        for words, items in patterns.items():
            for end in range(self.block, self.length + 1):
                pair = words[end - self.block : end]
                self.shift[pair] = min(self.shift.get(pair, self.longest_shift), self.length - end)
            self.buckets[words[-self.block :]].append((list(words), items))

    def search(self, words: list[bytes]):
        """Each occurrence: the position of its first word, and its items."""
        shift, block, far = self.shift.get, self.block, self.longest_shift
        end, n = self.length, len(words)
        while end <= n:
            pair = tuple(words[end - block : end])
            jump = shift(pair, far)
            if not jump:
                start = end - self.length
                for pattern, items in self.buckets[pair]:
                    if words[start:end] == pattern:
                        yield start, items
            end += jump or 1


def item_windows(items: list[tuple[str, bytes]], window: int) -> list[dict]:
    """The windows of all items by length, each with the items that hold it."""
    by_length: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = split_words(text)
        length = min(window, len(words))
        for k in range(len(words) - length + 1 if words else 0):
            by_length[length][tuple(words[k : k + length])].add(item)
    return [dict(x) for x in by_length.values()]


def find_occurrences(
    documents: DataFrame, items: list[tuple[str, bytes]], window: int, keep: list[str], text: str
) -> DataFrame:
    """The columns `keep`, n_words, hits (word ranges as start and end in turn, sorted, disjoint), items."""

    def reader():
        searches = [WuManber(patterns) for patterns in item_windows(items, window)]

        def read(value: bytes | None) -> tuple:
            words, ranges, found = split_words(value), [], set()
            for search in searches:
                for start, names in search.search(words):
                    ranges.append((start, start + search.length))
                    found |= names
            return len(words), merged(ranges), sorted(found)

        return read

    return scan_texts(documents, keep, text, "n_words long, hits array<long>, items array<string>", reader, "binary")


def merged(ranges: list[tuple[int, int]]) -> list[int]:
    """The union of ranges as start, end, start, end, ..."""
    out: list[int] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def united(hits: pd.Series) -> pd.Series:
    """One set of ranges from the lists that the blocks of a benchmark gave."""
    return hits.map(lambda parts: merged([(p[k], p[k + 1]) for p in parts for k in range(0, len(p), 2)]))


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    least_percent: int = 5,
    keep: list[str] | None = None,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    block_bytes: int = 16_000_000,
) -> DataFrame:
    """How much of each whole document occurs in benchmark items.

    An item's windows are its runs of `window` words; a shorter item is one
    window. Returns the columns `keep` (doc_id by default), n_words, n_hit (words inside any occurrence), n_items,
    items_sha256 (digest of the items found, sorted as text, comma-joined) and
    contaminated: at least `least_percent` of 100 words are hit. Null or empty
    texts have no words and are clean; an empty benchmark hits nothing; items
    that share an id count once.

    Tasks hold the patterns of at most `block_bytes` of item text. A larger
    benchmark is searched for in blocks, whose hits are united per row of
    `documents`. Repeated rows, and rows with null ids, are judged each.
    """
    keep = keep or ["doc_id"]
    texts = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).cast("string").alias("text"))
    texts = texts.where("item is not null and text is not null")
    total = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + total // block_bytes
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(blocks)))
    found, keys = None, keep
    if blocks > 1:
        # Stored, so that a row has the same number in every block.
        numbered = documents.select(*dict.fromkeys([*keep, text]), F.monotonically_increasing_id().alias("_row"))
        documents, keys = stored(numbered, "numbered"), ["_row"]
    for block in range(blocks):
        rows = dealt.where(F.col("block") == block).select("item", F.col("text").cast("binary")).collect()
        part = find_occurrences(documents, [(r[0], bytes(r[1])) for r in rows], window, keys, text)
        found = part if found is None else found.unionAll(part)
    if blocks > 1:
        found = (
            found.groupBy("_row")
            .agg(F.max("n_words").alias("n_words"), F.collect_list("hits").alias("h"), F.collect_set("items").alias("i"))
            .select("_row", "n_words", F.pandas_udf(united, "array<long>")("h").alias("hits"), F.array_distinct(F.flatten("i")).alias("items"))
        )
        found = documents.select("_row", *keep).join(found, "_row")
    # Over start, end, start, end, the running difference ends at the sum of lengths.
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, x: x - total)
    counted = found.select(
        *keep,
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
    )
    enough = F.col("n_hit") * 100 >= F.col("n_words") * least_percent
    return counted.withColumn("contaminated", (F.col("n_hit") > 0) & enough)
