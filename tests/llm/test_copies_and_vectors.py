"""Near copies, nearest neighbours, chat windows and the pipeline on small made-up rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from zipcast.llm import near_copies
from zipcast.llm.chat import escape, format_conversations, read_back, unescape
from zipcast.llm.graph import components
from zipcast.llm.near_copies import find_near_copies, near_set_links, super_min_hash
from zipcast.llm.neighbours import nearest_neighbours

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def exact_groups(texts: dict[int, str | None], width: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        size = min(width, len(words))
        sets[i] = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if words else set()
    group = {i: i for i in texts}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


@pytest.mark.parametrize("block", [4096, 7])  # 7: groups are dealt into several blocks
def test_near_copies_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BUCKET_BLOCK", block)
    monkeypatch.setattr(near_copies, "CLUSTER_BLOCK", block * 100)
    draw = random.Random(6)
    texts: dict[int, str | None] = {0: None, 1: "", 2: "one two", 3: "One  two", 4: "one"}
    for _ in range(6):
        source = [f"w{draw.randrange(500)}" for _ in range(draw.randrange(30, 90))]
        for _ in range(12):
            copy = list(source)
            for _ in range(draw.randrange(0, 5)):
                copy[draw.randrange(len(copy))] = f"v{draw.randrange(1000)}"
            texts[len(texts)] = " ".join(copy)
    rows = spark.createDataFrame([(i, t, True) for i, t in texts.items()], "doc_id long, text string, kept boolean")
    found = {r.doc_id: r for r in find_near_copies(rows, width=4).collect()}
    assert {i: r.component_id for i, r in found.items()} == exact_groups(texts, 4)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())
    assert found[0].n_shingles == found[1].n_shingles == 0 and found[2].n_shingles == 1


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_links_join_the_same_sets_as_all_pairs(percent):
    draw = random.Random(percent)
    for _ in range(100):
        sources = [draw.sample(range(100), draw.randint(1, 30)) for _ in range(4)]
        sets = []
        for _ in range(draw.randint(2, 40)):
            found = {x for x in draw.choice(sources) if draw.random() < 0.95} | {draw.randint(0, 150)}
            sets.append(found)
        near = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
                if 100 * len(a & b) >= percent * len(a | b)]
        links = near_set_links([np.array(sorted(x), np.uint64) for x in sets], percent)
        assert {(max(x), min(x)) for x in links} <= set(near)

        def groups(pairs):
            group = list(range(len(sets)))
            for a, b in pairs:
                group = [group[a] if g == group[b] else g for g in group]
            return {frozenset(i for i, g in enumerate(group) if g == x) for x in group}

        assert groups(links) == groups(near)


def test_texts_that_share_a_template_are_not_all_compared(monkeypatch):
    """70% alike: below the threshold, though every text shares most with all others."""
    draw = np.random.default_rng(5)
    template = draw.integers(0, 2**63, 19, dtype=np.uint64)
    sets = [np.append(template, draw.integers(0, 2**63, 4, dtype=np.uint64)) for _ in range(2000)]
    met, sharing = [], near_copies.RareElements.sharing
    monkeypatch.setattr(near_copies.RareElements, "sharing", lambda *x: met.append(sharing(*x)) or met[-1])
    assert near_set_links(sets, 80) == [] and sum(map(len, met)) == 0


def test_signatures_estimate_similarity():
    draw = np.random.default_rng(7)
    shares = []
    for _ in range(100):
        both = draw.integers(0, 2**63, 300, dtype=np.uint64)
        shares.append((super_min_hash(both[:240]) == super_min_hash(both[60:])).mean())
    assert np.mean(shares) == pytest.approx(0.6, abs=0.02)
    assert np.std(shares) < (0.6 * 0.4 / 256) ** 0.5  # lower than with independent hashes


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 90), (90, 95)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {**{i: 1 for i in range(2, 61)}, 95: 90, 100: 90}


def test_neighbours_equal_all_pairs(spark):
    draw = np.random.default_rng(8)
    vectors = draw.normal(size=(300, 16)).astype(np.float32)
    vectors[20:60] = vectors[10]  # ties go to the smaller key
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (299, vectors[299].tolist())]
    frame = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")
    found = nearest_neighbours(frame, frame.where("vec_id % 10 = 0"), k=5).orderBy("query_id", "rank").collect()
    wide = vectors.astype(float)
    lengths, hits = np.sqrt((wide * wide).sum(1)), 0
    for query in range(0, 300, 10):
        scores = (wide * wide[query]).sum(1) / lengths / lengths[query]
        scores[query] = -9
        own = [r.vec_id for r in found if r.query_id == query]
        best = np.lexsort((np.arange(300), -scores))[:5].tolist()
        hits += len(set(own) & set(best))
        assert len(own) == 5 and (query != 40 or own == best)
    assert hits >= 0.9 * 150
    few = frame.where("vec_id < 3")
    assert nearest_neighbours(few, few).count() == 6
    assert nearest_neighbours(few.limit(0), few.limit(0)).count() == 0


def test_escapes_are_reversible():
    draw, parts = random.Random(9), ["<", "|", ">", "\\", "[", "/", "s>", "INST]", "a", "</s>", "<|done|>"]
    for _ in range(20_000):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(9)))
        assert unescape(escape(text)) == text
        assert not any(x in escape(text) for x in ("<|", "|>", "</s>", "[INST]", "[/INST]"))


def test_windows_keep_the_budget_and_learn_each_target_once(spark):
    # Made-up chat turns.
    rows = [(1, 0, "system", "be brief")]
    rows += [(1, k, "user" if k % 2 else "assistant", f"turn {k} " + "word " * (k % 7)) for k in range(1, 60)]
    rows += [(2, 0, None, None), (2, 0, "assistant", "long " * 300), (2, None, "user", "[INST]"), (None, 1, "user", "x")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = format_conversations(frame, MODEL, budget=120, history=40)
    own = windows.where("conv_id = 1").orderBy("window").collect()
    assert len(own) > 3 and all(w.n_tokens <= 120 for w in own)
    assert all(w.text.startswith("<|turn system|>be brief<|done|>") for w in own)
    assert all(w.new_from > len("<|turn system|>be brief<|done|>") for w in own[1:])  # history is repeated
    back = {r.conv_id: r for r in read_back(windows).collect()}
    targets = "".join(t for i, _, role, t in rows if i == 1 and role == "assistant")
    assert (back[1].n_turns, back[1].loss_chars) == (60, len(targets))
    assert (back[2].n_turns, back[2].loss_chars, back[None].n_turns) == (3, 1500, 1)
    assert read_back(format_conversations(frame.limit(0), MODEL)).count() == 0


def test_pipeline_stages_keep_clean_documents(spark, tmp_path):
    draw = random.Random(10)
    prose = lambda: " ".join(draw.choice("the cat and dog were here with that house some people say".split()) for _ in range(60))
    texts = [prose() for _ in range(12)]
    passage = prose()
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(texts)]
    secret = texts[3] + ' token = "abcdefgh12345678"'  # made up
    more = [texts[0], passage, "1234 !", None, secret + " and more of the same story"]
    rows += [(100 + i, t, None, "s", len(t or "")) for i, t in enumerate(more)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert found - {104} == set(range(12))


DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def test_near_copies_with_repeated_and_null_ids(spark):
    texts = [" ".join(f"w{n}x{k}" for k in range(30)) for n in range(5)]
    rows = [(7, texts[0]), (7, texts[0]), (3, texts[0]), (8, texts[1]), (8, texts[1]), (8, texts[2])]
    rows += [(None, texts[3]), (None, texts[4]), (None, texts[4]), (None, texts[1]), (9, ""), (9, ""), (10, None)]
    docs = spark.createDataFrame([(i, t, "en", "web", 0) for i, t in rows], DOCUMENTS)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    expected = [(3, texts[0]), (8, texts[1]), (8, texts[2]), (None, texts[3]), (None, texts[4]), (9, ""), (10, None)]
    assert sorted(map(str, expected)) == sorted(str((r.doc_id, r.text)) for r in kept)


def test_texts_in_many_languages_stay(spark):
    words = {x: [f"{x}{a}{b}" for a in "aeiou" for b in "klmnp"] for x in ("br", "dw", "gl", "sk", "tv")}
    draw = random.Random(4)
    prose = {x: [" ".join(draw.choices(w, k=40)) for _ in range(12)] for x, w in words.items()}
    rows = [(t, x) for x, texts in prose.items() for t in texts]
    rows += [(" ".join(texts[0] for texts in prose.values()), None), ("12 !", None), ("", None), (None, None)]
    docs = spark.createDataFrame([(i, t, x, "web", 0) for i, (t, x) in enumerate(rows)], DOCUMENTS)
    kept = {r.doc_id: r.lang for r in corpus_pipeline.keep_languages(spark, docs, "").collect()}
    assert set(kept) == set(range(61)) and kept[60] in words
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in corpus_pipeline.keep_languages(spark, unlabelled, "").collect()} == set(range(61))
