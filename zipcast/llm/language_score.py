"""Stupid-backoff scores of documents from n-gram counts of the whole corpus.

Documents are stored once as blocks of word numbers. Each block is exploded into
its distinct n-grams, which go to count tables partitioned by hash. A partition
sums its table and joins it back to the n-grams it was sent; the counts return to
their block, which stays where it is stored, and scores are looked up and summed per
document. A row holds the n-grams of a block and partition as one packed array, so a
frequent n-gram is one element per block however often it occurs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from zipcast.llm.graph import stored_by
from zipcast.llm.words import hash_runs, hash_words, sorted_groups, word_hashes

BACKOFF = 0.4
BLOCK_WORDS = 3_000_000  # the larger a block, the fewer n-grams are sent by several
PART_WORDS = 1_000_000


def packed(numbers: np.ndarray) -> bytes:
    """Integers, compressed byte by byte: first all low bytes, then the next ones, ..."""
    planes = numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(planes.tobytes(), 1)


def unpacked(cell: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(cell), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def word_blocks(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Rows of about `BLOCK_WORDS` words: the keys of the documents, their numbers of words,
    the distinct word hashes from frequent to rare, and every word as its place among them."""
    rows = documents.select(key, F.col(text).cast("string").cast("binary").alias("text"))
    of_keys = T.StructField("keys", T.ArrayType(rows.schema[0].dataType))
    added = "block string, sizes binary, n_words long, vocabulary binary, words binary"
    schema = T.StructType([of_keys, *T.StructType.fromDDL(added).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, into = word_hashes(), to_arrow_schema(schema)

        def block(keys: list, found: list[np.ndarray]) -> pa.RecordBatch:
            vocabulary, words, counts = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
            by_count = np.argsort(-counts)
            places = np.empty_like(by_count)
            places[by_count] = np.arange(len(by_count))
            sizes = np.array([len(x) for x in found])
            row = keys, uuid.uuid4().hex, packed(sizes), len(words), packed(vocabulary[by_count]), packed(places[words])
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, into.types)], into.names)

        keys, found, total = [], [], 0
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = (value.as_py() or b"").lower().split()
                keys.append(name)
                found.append(hash_words(words, hashes))
                total += len(words)
                if total >= BLOCK_WORDS:
                    yield block(keys, found)
                    keys, found, total = [], [], 0
        if keys:
            yield block(keys, found)

    return rows.mapInArrow(run, schema)


def grams_of(words: np.ndarray, sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams that end at each word, and the words that have one in their document."""
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    ends = np.flatnonzero(place >= width - 1)
    if not len(ends):
        return np.empty(0, np.uint64), ends
    return hash_runs(words, width)[ends - width + 1], ends


def words_of(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of a block, and the number of words of each document."""
    return unpacked(row["vocabulary"])[unpacked(row["words"])], unpacked(row["sizes"]).astype(np.int64)


def explode_grams(blocks: DataFrame, order: int, parts: int) -> DataFrame:
    """The distinct n-grams of each block with their counts, by n and hash partition."""
    schema = "width int, part int, block string, grams binary, counts binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limits = np.array([(2**64 * p) // parts for p in range(1, parts)], np.uint64)
        for batch in batches:
            for row in batch.to_pylist():
                words, sizes = words_of(row)
                for width in range(1, order + 1):
                    grams, counts = np.unique(grams_of(words, sizes, width)[0], return_counts=True)
                    cuts = [0, *np.searchsorted(grams, limits), len(grams)]
                    found = {"width": [], "part": [], "block": [], "grams": [], "counts": []}
                    for part, (start, end) in enumerate(zip(cuts[:-1], cuts[1:])):
                        steps = np.diff(grams[start:end], prepend=np.uint64(0))  # sorted, so smaller than the hashes
                        cells = width, part, row["block"], packed(steps), packed(counts[start:end])
                        for column, cell in zip(found.values(), cells):
                            column.append(cell)
                    types = pa.int32(), pa.int32(), pa.string(), pa.binary(), pa.binary()
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(found.values(), types)], list(found))

    return blocks.select("block", "sizes", "vocabulary", "words").mapInArrow(run, schema)


def corpus_counts(grams: DataFrame, least_count: int) -> DataFrame:
    """The rows of `grams` with the corpus-wide count of each n-gram in place of the
    block's own; 0 for n-grams of two or more words seen fewer than `least_count` times."""
    dealt = grams.repartition("width", "part").sortWithinPartitions("width", "part")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, 2):
            rows = group.to_pydict()
            sent = [np.cumsum(unpacked(x)) for x in rows["grams"]]
            table, place = np.unique(np.concatenate(sent), return_inverse=True)
            own = np.concatenate([unpacked(x) for x in rows["counts"]])
            counts = np.bincount(place, own, len(table)).astype(np.int64)
            if rows["width"][0] > 1:
                counts[counts < least_count] = 0
            joined = np.split(counts[place], np.cumsum([len(x) for x in sent])[:-1])
            rows["counts"] = [packed(x) for x in joined]
            del rows["grams"]
            types = pa.int32(), pa.int32(), pa.string(), pa.binary()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows.values(), types)], list(rows))

    return dealt.mapInArrow(run, "width int, part int, block string, counts binary")


def score_words(words: np.ndarray, sizes: np.ndarray, counts: list[np.ndarray], total: int, backoff: float) -> np.ndarray:
    """The log score of each word, given the corpus counts of the block's sorted n-grams by n."""
    for width, table in enumerate(counts, 1):
        grams, ends = grams_of(words, sizes, width)
        seen = np.zeros(len(words))
        seen[ends] = table[np.unique(grams, return_inverse=True)[1]]
        if width == 1:
            scores = np.log(seen / total)
        else:
            known = np.flatnonzero(seen)
            scores[ends] += np.log(backoff)
            scores[known] = np.log(seen[known] / shorter[known - 1])
        shorter = seen
    return scores


def score_documents(
    documents: DataFrame,
    order: int = 2,
    least_count: int = 2,
    backoff: float = BACKOFF,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """How likely each document's words are after the words before them.

    A word scores the count of its n-gram over the count of its context, for the
    longest n up to `order` whose n-gram occurs at least `least_count` times in
    the corpus, times `backoff` for every n passed over; else its share of all
    words. Words are split at white space, A-Z lower-cased. Returns key, n_words,
    log_score (natural logarithms, summed) and mean_log_score (null without
    words). A null or empty text has no words and log_score 0. Repeated rows are
    scored each and count each; other columns are ignored.
    """
    blocks = stored_by(word_blocks(documents, key, text), "block", "blocks")
    total = blocks.agg(F.coalesce(F.sum("n_words"), F.lit(0))).first()[0]
    counts = corpus_counts(explode_grams(blocks, order, 1 + total // PART_WORDS), least_count)
    key_field = T.StructField(key, blocks.schema["keys"].dataType.elementType)
    added = "n_words long, log_score double, mean_log_score double"
    schema = T.StructType([key_field, *T.StructType.fromDDL(added).fields])

    def score(block: pa.Table, tables: pa.Table) -> pa.Table:
        first, tables = block.to_pylist()[0], tables.sort_by([("width", "ascending"), ("part", "ascending")])
        words, sizes = words_of(first)
        sums = np.zeros(len(sizes))
        if len(words):
            found = [
                np.concatenate([unpacked(c.as_py()) for w, c in zip(tables["width"], tables["counts"]) if w.as_py() == width])
                for width in range(1, order + 1)
            ]
            scores = score_words(words, sizes, found, total, backoff)
            sums = np.bincount(np.repeat(np.arange(len(sizes)), sizes), scores, len(sizes))
        means = [s / n if n else None for s, n in zip(sums.tolist(), sizes.tolist())]
        into = to_arrow_schema(schema)
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip((first["keys"], sizes, sums, means), into.types)], into.names)

    return blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(score, schema)
