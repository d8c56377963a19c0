"""Token ids of documents packed into training sequences of one length.

Best-fit decreasing: documents longer than a sequence are first cut into full
ones. Then, from the longest piece to the shortest, each goes into the open
sequence that it fills best. A segment tree over the free space finds that
sequence in a few steps, however many are open.
"""

from __future__ import annotations

from collections.abc import Iterator
from struct import pack as pack_ids
from unicodedata import normalize

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from zipcast.llm.words import BoundedCache

SEQUENCE = 4096
BLOCK_TOKENS = 8_000_000
MARKS = frozenset(b",.;:!?")

Piece = tuple[int, int, int]  # document, start in it, length


class WordCodec:
    """Text to ids, packed as little-endian 32-bit integers, like the tokenizer gives for the whole text.

    The tokenizer must part words at white space and before a single mark after a
    letter, and fold the case of letters, as word-level BPE files do. Frequent
    words are then looked up. Control strings in a text are plain text.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.words = BoundedCache(self.encode_word, 400_000)
        # How the tokenizer spells each Western letter. A word of such letters goes straight
        # to its merges, which takes a quarter of the time.
        letters = [c for c in map(chr, range(256)) if c.isalpha()]
        self.spelling = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c.lower())[0][0] for c in letters}

    def encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        if text.isalpha() and max(text) < "\u0100":
            ids = [token.id for token in self.tokenizer.model.tokenize(text.translate(self.spelling))]
        # A few letters turn into a letter and a mark, which would join the next one.
        elif word[-1] in MARKS and normalize("NFC", text[-2:-1]).lower().isalpha():
            return self.words[word[:-1]] + self.words[word[-1:]]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return pack_ids(f"<{len(ids)}I", *ids)

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.words.__getitem__, text.split()))


class OpenSequences:
    """Open sequences by their free space, in a segment tree with one leaf per amount."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.used = [False] * (2 * self.leaves)  # whether any sequence is below this node
        self.at: list[list[int]] = [[] for _ in range(self.leaves)]

    def put(self, sequence: int, free: int) -> None:
        self.at[free].append(sequence)
        node = free + self.leaves
        while node and not self.used[node]:
            self.used[node] = True
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Removes the tightest sequence with room for `length`; returns it and its free space."""
        node = length + self.leaves
        while not self.used[node]:
            while node & 1:  # a right child: what is larger lies beyond the parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.used[2 * node] else 2 * node + 1
        free = node - self.leaves
        sequence = self.at[free].pop()
        if not self.at[free]:
            while node and not (node < self.leaves and (self.used[2 * node] or self.used[2 * node + 1])):
                self.used[node] = False
                node >>= 1
        return sequence, free


def best_fit(pieces: list[Piece], size: int) -> list[list[Piece]]:
    """Sequences of at most `size` tokens; no piece is cut. The longest go first, equal ones in order."""
    sequences: list[list[Piece]] = []
    still_open = OpenSequences(size)
    for piece in sorted(pieces, key=lambda p: -p[2]):
        found = still_open.take(piece[2])
        if not found:
            found = len(sequences), size
            sequences.append([])
        sequence, free = found
        sequences[sequence].append(piece)
        if free > piece[2]:
            still_open.put(sequence, free - piece[2])
    return sequences


def cut_to_fit(pieces: list[Piece], size: int) -> Iterator[list[Piece]]:
    """Sequences without padding: full ones, then one for each power of two in what is left."""
    left = sum(p[2] for p in pieces)
    pieces = pieces[::-1]
    while left:
        room = size if left >= size else 1 << (left.bit_length() - 1)
        left -= room
        sequence = []
        while room:
            document, start, length = pieces.pop()
            if length > room:
                pieces.append((document, start + room, length - room))
                length = room
            sequence.append((document, start, length))
            room -= length
        yield sequence


def pack(lengths: list[int], size: int, most_padding: float) -> Iterator[list[Piece]]:
    """Sequences that hold each token of the documents once.

    One that best fit leaves with more than `most_padding` free is taken apart;
    such pieces are cut to fit.
    """
    rest = []
    for document, length in enumerate(lengths):
        full = length - length % size
        for start in range(0, full, size):
            yield [(document, start, size)]
        if length > full:
            rest.append((document, full, length - full))
    loose: list[Piece] = []
    for sequence in best_fit(rest, size):
        if size - sum(p[2] for p in sequence) > most_padding * size:
            loose += sequence
        else:
            yield sequence
    yield from cut_to_fit(loose, size)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    size: int = SEQUENCE,
    most_padding: float = 0.01,
    key: str = "doc_id",
    text: str = "text",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """The ids of all whole texts, each text followed by `end_id`, in sequences of `size` tokens.

    Returns one row per piece of a document: key, start (its place in the
    document), ids (little-endian 32-bit integers), doc_tokens (of the whole
    document), sequence_id and offset (its place there, without gaps). At most
    `most_padding` of a sequence is free, unless its length is a power of two.

    A null or empty text has the end id only. Repeated rows are packed each;
    other columns are ignored. Tasks pack blocks of about `block_tokens` of their
    own, so nothing is shuffled. The numbers of the sequences follow the order of the
    input rows; store the result if it is used more than once.
    """
    rows = documents.select(key, F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary").alias("text"))
    added = "start long, ids binary, doc_tokens long, sequence_id long, offset long"
    schema = T.StructType([rows.schema[0], *T.StructType.fromDDL(added).fields])
    end = pack_ids("<I", end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordCodec(tokenizer_file).encode
        into = to_arrow_schema(schema)
        number = TaskContext.get().partitionId() << 40

        def packed(keys: list[pa.Array], ids: list[bytes]) -> Iterator[pa.RecordBatch]:
            nonlocal number
            names = pa.concat_arrays(keys)
            placed: list[tuple] = []
            for sequence in pack([len(x) // 4 for x in ids], size, most_padding):
                at = 0
                for document, start, length in sequence:
                    cell = ids[document]
                    placed.append((document, start, cell[4 * start : 4 * (start + length)], len(cell) // 4, number, at))
                    at += length
                number += 1
                if len(placed) >= 2000:
                    yield as_batch(names, placed)
                    placed = []
            if placed:
                yield as_batch(names, placed)

        def as_batch(names: pa.Array, placed: list[tuple]) -> pa.RecordBatch:
            document, *columns = zip(*placed)
            cells = [pa.array(c, t) for c, t in zip(columns, into.types[1:], strict=True)]
            return pa.RecordBatch.from_arrays([names.take(pa.array(document)), *cells], names=into.names)

        keys, ids, total = [], [], 0
        for batch in batches:
            first = 0
            for k, value in enumerate(batch.column(1)):
                ids.append(encode(value.as_py()) + end)
                total += len(ids[-1]) // 4
                if total >= block_tokens:
                    yield from packed([*keys, batch.column(0)[first : k + 1]], ids)
                    keys, ids, total, first = [], [], 0, k + 1
            keys.append(batch.column(0)[first:])
        if ids:
            yield from packed(keys, ids)

    return rows.mapInArrow(run, schema)
