"""SentencePiece BPE encoding and decoding with a table of last tokens.

The BPE encoding of every prefix of a word ends in exactly one token. The
table stores that token for each prefix: an Aho-Corasick automaton lists the
tokens that end at a position, and the right one is the one that is compatible
with the last token of the prefix before it, that is, no merge would cross
their boundary. Reading the table backwards from the end gives the ids in time
linear in the text.

Texts are first cut at spaces, line ends and marks that no token can span, so
the ids of frequent words are looked up instead of computed.
"""

from __future__ import annotations

import hashlib
import re
import string
from functools import cache
from itertools import groupby

import ahocorasick
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from zipcast.llm.words import BoundedCache, scan_texts

SPACE = "▁"  # how pieces write a space
NEVER = float("inf")


class PieceCodec:
    """Encodes and decodes like the library does with the same BPE model file."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.pieces = [model.id_to_piece(i).replace(SPACE, " ") for i in range(size)]
        self.bytes = {i: int(self.pieces[i][3:5], 16) for i in range(size) if model.is_byte(i)}
        self.byte_ids = {b: i for i, b in self.bytes.items()}
        self.end = model.eos_id()
        self.silent = {i for i in range(size) if model.is_control(i)}
        special = self.silent | self.bytes.keys() | {model.unk_id()}
        self.ids = {self.pieces[i]: i for i in range(size) if i not in special}
        # The higher its score, the earlier a merge that makes the piece.
        self.rank = {piece: -model.get_score(i) for piece, i in self.ids.items()}
        self.characters = {c for p in self.ids for c in p}
        self.spaces = {len(p) for p in self.ids if not p.strip(" ")}
        broken = [p for p in self.ids if " " in p.lstrip(" ") or (p[:2] == "  " and p.strip(" ")) or "\n" in p]
        if broken or len(self.byte_ids) < 256 or not self.characters <= self.ids.keys() or len({self.rank[" " * n] for n in self.spaces if n > 1}) > 1:
            raise ValueError(f"needs byte pieces, and no piece that spans words: {broken[:5]}")
        self.halves = cache(self._halves)
        self.units = self.unit_pattern()
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if piece == " " or (piece.strip(" ") and (len(piece) == 1 or self.halves(piece))):
                self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        self.compatible = BoundedCache(self._compatible, 500_000)

    def unit_pattern(self) -> re.Pattern:
        """Cuts texts where no token can span the cut.

        Spaces go with the word after them, and a line end stands alone. A
        word also ends before a punctuation mark, as no piece has a mark right
        after a letter or digit (but for the few characters in `joined`).
        """
        marks = set(string.punctuation)
        joined = {a for p in self.ids for a, b in zip(p, p[1:]) if b in marks and a.isalnum()}
        letter = rf"[^\W_{re.escape(''.join(sorted(joined)))}]"
        mark = re.escape(string.punctuation)
        return re.compile(rf" *(?:[^\w \n]*{letter}++(?=[{mark} \n]|\Z)|[^ \n]+)|\n| +")

    def split(self, text: str) -> list[str]:
        """The parts of a text that are encoded on their own; the first gets a space in front."""
        return self.units.findall(" " + text.replace(SPACE, " ")) if text else []

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """The two pieces whose merge makes this one; None if merges never reach it."""
        parts = list(piece)
        while len(parts) > 2:
            ranks = [self.rank.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            k = ranks.index(min(ranks))
            if ranks[k] == NEVER:
                return None
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return (parts[0], parts[1]) if len(parts) == 2 else None

    def edge(self, piece: str, side: int) -> list[tuple[str, float]]:
        """The pieces that stood at the right (1) or left (0) edge while `piece`
        was merged, each with the rank of the merge that absorbed it."""
        out, absorbed = [], NEVER
        while piece:
            out.append((piece, absorbed))
            halves = self.halves(piece) if len(piece) > 1 else None
            absorbed, piece = self.rank.get(piece, NEVER), halves[side] if halves else ""
        return out

    def _compatible(self, pair: tuple[int, int]) -> bool:
        """Whether BPE keeps these two tokens apart: no merge across their boundary
        comes before both edges are absorbed (of equal merges the left one is first)."""
        left, right = pair
        rank = self.rank.get
        right_edge = self.edge(self.pieces[right], 0)
        for a, a_absorbed in self.edge(self.pieces[left], 1):
            for b, b_absorbed in right_edge:
                crossing = rank(a + b)
                if crossing is not None and crossing < a_absorbed and crossing <= b_absorbed:
                    return False
        return True

    def split_word(self, word: str) -> list[int]:
        """Ids of a word that has at most one space, at its start, and no unknown character."""
        last, lengths, compatible = [-1] * (len(word) + 1), [0] * (len(word) + 1), self.compatible
        for end, (length, piece) in self.automaton.iter(word):
            end += 1
            if last[end] < 0 and (length == end or compatible[last[end - length], piece]):
                last[end], lengths[end] = piece, length
        ids, end = [], len(word)
        while end:
            ids.append(last[end])
            end -= lengths[end]
        return ids[::-1]

    def split_spaces(self, count: int) -> list[int]:
        """Lengths of the tokens of a run of spaces: the leftmost merge always goes first."""
        done: list[int] = []
        for _ in range(count):
            done.append(1)
            while len(done) > 1 and done[-2] + done[-1] in self.spaces:
                done[-2:] = [done[-2] + done[-1]]
        return done

    def encode_unit(self, unit: str) -> list[int]:
        """Ids of one part that split() gives."""
        word = unit.lstrip(" ")
        spaces = len(unit) - len(word)
        ids: list[int] = []
        for part in self.known_parts(" " * bool(spaces) + word if word else ""):
            ids += self.split_word(part) if part[0] in self.characters else self.spelled(part)
        if ids and spaces:  # the last space went with the word, as its first token or in it
            spaces -= 1
            if ids[0] == self.ids.get(" "):
                spaces, ids = spaces + 1, ids[1:]
        return [self.ids[" " * n] for n in self.split_spaces(spaces)] + ids

    def known_parts(self, word: str) -> list[str]:
        """The word cut around the characters that no piece has."""
        if self.characters.issuperset(word):
            return [word] if word else []
        return ["".join(part) for _, part in groupby(word, self.characters.__contains__)]

    def spelled(self, unknown: str) -> list[int]:
        """Ids of the bytes of unknown characters."""
        return [self.byte_ids[b] for b in unknown.encode()]

    def raw_bytes(self, ids: list[int]) -> bytes:
        return b"".join(
            bytes([self.bytes[i]]) if i in self.bytes else b"" if i in self.silent else self.pieces[i].encode()
            for i in ids
        )

    def encode(self, text: str) -> list[int]:
        """The ids of a text, with the end id last."""
        return [i for unit in self.split(text) for i in self.encode_unit(unit)] + [self.end]

    def decode(self, ids: list[int]) -> str:
        return self.raw_bytes(ids).decode(errors="replace").removeprefix(" ")


def encode_texts(
    documents: DataFrame, model_file: str, keep: list[str] | None = None, text: str = "text"
) -> DataFrame:
    """The columns `keep` (doc_id by default) and ids (array<int>) of each whole text, the end id last.

    A null or empty text has the end id only. Repeated rows are encoded each;
    other columns are ignored.
    """

    def reader():
        codec = PieceCodec(model_file)
        known = BoundedCache(codec.encode_unit)
        return lambda value: ([i for u in codec.split(value or "") for i in known[u]] + [codec.end],)

    return scan_texts(documents, keep or ["doc_id"], text, "ids array<int>", reader)


def round_trip_digests(documents: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encodes each whole text and decodes the ids again.

    Returns key, n_tokens (with the end id), ids_sha256 (of the decimal ids,
    joined by a space) and decoded_sha256. A null or empty text has the end id
    only. Repeated rows are encoded each; other columns are ignored.
    """

    def reader():
        codec = PieceCodec(model_file)

        def both_ways(unit: str) -> tuple[str, bytes]:
            ids = codec.encode_unit(unit)
            return " ".join(map(str, ids)), codec.raw_bytes(ids)

        known = BoundedCache(both_ways)

        def read(value: str | None) -> tuple:
            parts = [known[u] for u in codec.split(value or "")]
            ids = " ".join([p[0] for p in parts] + [str(codec.end)])
            decoded = b"".join([p[1] for p in parts]).decode(errors="replace").removeprefix(" ")
            return ids.count(" ") + 1, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()

        return read

    return scan_texts(documents, [key], text, "n_tokens long, ids_sha256 string, decoded_sha256 string", reader)
