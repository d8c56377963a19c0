"""Packing, fill-in-the-middle and lexical search against plain versions. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from zipcast.llm import lexical_search
from zipcast.llm.fill_in_middle import fill_in_middle, restored
from zipcast.llm.lexical_search import search_documents
from zipcast.llm.packing import OpenSequences, WordCodec, pack, pack_documents
from zipcast.llm.queries import benchmark_search, fill_in_middle_documents, packed_documents, word_tokenizer

ODD_TEXTS = [
    "", None, " ", "\x00a b\x1f c\n\n", "é è\x85 a", "a<", " <P", "say <M> now", "< P> \t\r\n", "你好。世界. 你.好",
    "J̌ İ. it's. He'll! a,, b.. ... 3.14 <|endoftext|>x", "ΑΣ. ΑΣ ς", "word " * 3000, "x" * 200_000 + " y",
]


def table(spark, texts):
    """Documents with a repeated row, a null key and columns whose names the operators use themselves."""
    rows = [(k, t, "extra", 1) for k, t in enumerate(texts)] + [(1, texts[1], "extra", 1), (None, "of a null key", "x", 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, form string, start int")


# -- packing ---------------------------------------------------------------------

def test_word_ids_equal_the_tokenizers():
    codec, library = WordCodec(word_tokenizer()), Tokenizer.from_file(word_tokenizer())
    library.encode_special_tokens = True
    draw, letters = random.Random(1), "aAbJ'sSdDtTrevEm.,;:!?3٣ \n\t́̌é你ΣΑ<|>🙂-"
    drawn = ["".join(draw.choices(letters, k=draw.randint(1, 30))) for _ in range(3000)]
    for text in [t or "" for t in ODD_TEXTS] + drawn:
        ids = np.frombuffer(codec.encode(text.encode()), "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids, text[:50]


def test_the_tightest_sequence_is_taken():
    draw, tree, plain = random.Random(2), OpenSequences(64), []
    for sequence in range(2000):
        free = draw.randint(1, 64)
        tree.put(sequence, free)
        plain.append(free)
        length = draw.randint(1, 64)
        fits = [x for x in plain if x >= length]
        found = tree.take(length)
        assert (found[1] if found else None) == min(fits, default=None)
        if found:
            plain.remove(found[1])


@pytest.mark.parametrize("lengths", [[], [1], [64], [65, 200, 3], [40] * 50, [1] * 77, list(range(1, 150))])
def test_each_token_is_packed_once_with_little_padding(lengths):
    sequences = list(pack(lengths, 64, 0.05))
    held = sorted((d, start + k) for s in sequences for d, start, length in s for k in range(length))
    assert held == [(d, k) for d, n in enumerate(lengths) for k in range(n)]
    for total in (sum(p[2] for p in s) for s in sequences):
        assert 61 <= total <= 64 or total & (total - 1) == 0


@pytest.mark.parametrize("block_tokens", [8_000_000, 500])
def test_packed_documents_read_back(spark, block_tokens):
    codec, documents = WordCodec(word_tokenizer()), table(spark, ODD_TEXTS).repartition(3)
    rows = pack_documents(documents, word_tokenizer(), 2, size=256, block_tokens=block_tokens).collect()
    sequences, texts = {}, {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, len(row.ids) // 4))
        texts.setdefault(row.doc_id, []).append((row.start, bytes(row.ids), row.doc_tokens))
    for pieces in sequences.values():
        pieces.sort()
        assert [at for at, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 256
    end = (2).to_bytes(4, "little")
    assert texts.pop(1) == [(0, end, 1)] * 2  # the repeated row
    for key, pieces in texts.items():
        whole = codec.encode((ODD_TEXTS[key] if key is not None else "of a null key").encode()) + end
        assert b"".join(ids for _, ids, _ in sorted(pieces)) == whole
        assert {n for *_, n in pieces} == {len(whole) // 4}


# -- fill in the middle -----------------------------------------------------------

UNITS = re.compile("[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_example(key, text, seed=42):
    units = UNITS.findall(text)
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    first, second, third, fourth = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    start, end = sorted((first % (len(units) + 1), second % (len(units) + 1)))
    if not text or re.search("<[PSM]>", text) or third % 100 >= 50:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = "".join(units[:start]), "".join(units[start:end]), "".join(units[end:])
    spm = fourth % 100 < 80
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if spm else "psm", len(prefix), len(middle), output


def test_fill_in_middle_equals_a_plain_version(spark):
    texts = ODD_TEXTS * 8
    rows = fill_in_middle(table(spark, texts)).withColumn("restored", restored()).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        text = "of a null key" if row.doc_id is None else texts[row.doc_id] or ""
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == plain_example(row.doc_id, text)
        assert row.restored == text
    assert {r.form for r in rows} == {"plain", "spm", "psm"}


# -- lexical search -----------------------------------------------------------------

TERMS = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERMS.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_ranking(documents, queries, top):
    counted = [(key, Counter(terms_of(text))) for key, text in documents]
    counted = [(key, terms, sum(terms.values())) for key, terms in counted if terms]
    total, held = sum(n for *_, n in counted), Counter(t for _, terms, _ in counted for t in terms)
    asked: dict = {}
    for item, text in queries:
        asked.setdefault(item, set()).update(terms_of(text))
    out = []
    for item, terms in asked.items():
        scores = []
        for key, own, n in counted:
            factor = 50 + 50 * n * len(counted) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * held[t] + 1)))
                * (1_000_000_000 * own[t] // (1000 * own[t] + 20 * factor)) for t in terms & own.keys())
            if score > 0:
                scores.append((-score, key is None, key or 0))
        out += [(item, rank, None if unnamed else key, -score) for rank, (score, unnamed, key) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize(("tree", "block_bytes"), [(50_000, 1_000_000), (90, 60)])
def test_search_equals_scoring_every_document(spark, monkeypatch, tree, block_bytes):
    monkeypatch.setattr(lexical_search, "TREE_DOCUMENTS", tree)
    draw = random.Random(3)
    words = [f"w{k}" for k in range(60)]
    text = lambda most: " ".join(draw.choices(words, [1 / (k + 1) for k in range(60)], k=draw.randint(0, most)))
    texts = [text(40) for _ in range(700)] + ["W1 w2, w30!"] * 150 + [None, "", "w5 " * 20_000, "é w7"]
    queries = [(k, text(12)) for k in range(12)] + [(3, "w59 w58"), (50, None), (51, "absent"), (52, "w1-W2")]
    items = spark.createDataFrame([(*q, "x") for q in queries], "item_id int, text string, score string")
    found = search_documents(table(spark, texts).repartition(4), items, top=20, block_bytes=block_bytes)
    documents = [*enumerate(texts), (1, texts[1]), (None, "of a null key")]
    assert sorted(map(tuple, found.collect()), key=repr) == plain_ranking(documents, queries, 20)


def test_empty_tables(spark):
    none, items = table(spark, ODD_TEXTS).limit(0), spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert pack_documents(none, word_tokenizer(), 2).count() == 0
    assert fill_in_middle(none).count() == 0
    assert search_documents(none, items).count() == 0
    assert search_documents(table(spark, ODD_TEXTS), items.limit(0)).count() == 0


def test_queries_cover_every_document(spark, tiny):
    n = spark.read.parquet(os.path.join(tiny, "documents.parquet")).count()
    packed = packed_documents(spark, tiny)
    assert packed.groupBy("doc_id").agg({"length": "sum", "doc_tokens": "max"}).where("`sum(length)` = `max(doc_tokens)`").count() == n
    assert fill_in_middle_documents(spark, tiny).count() == n
    assert benchmark_search(spark, tiny).where("rank = 1").count() > 0
