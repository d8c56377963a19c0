"""Text operators against plain re-statements of what they should find.

All personal data, credentials and addresses in these texts are made up for the test.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import pytest
import sentencepiece

from zipcast.llm.decontaminate import find_contamination
from zipcast.llm.language import fit_language_model, identify_languages, label_words
from zipcast.llm.language_score import score_documents
from zipcast.llm.personal_data import find_personal_data
from zipcast.llm.pieces import PieceCodec, encode_texts, round_trip_digests
from zipcast.llm.queries import document_scores
from zipcast.llm.secrets import BASE_62, find_secrets, mask_secrets
from zipcast.llm.url_filter import Rule, judge_urls

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
DOCS = "doc_id long, text string, spans string, score string"


def documents(spark, texts):
    """Documents with two more columns, whose names clash with results."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def right_luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) < 256 for x in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(d := re.sub("[ -]", "", m[0])) <= 19 and right_luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15),
}
SECRETS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda m: len(m[2]) >= 8,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
}


def plain_spans(kinds: dict, text: str) -> dict:
    return {k: [(k, *m.span()) for m in re.finditer(p, text) if keep(m)] for k, (p, keep) in kinds.items()}


def noise(parts: list[str], count: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice(parts) for _ in range(draw.randrange(1, 30))) for _ in range(count)]


def test_personal_data_equals_plain_patterns(spark):
    parts = ["a", "é", "İ", "@", ".", "b-c", " ", "+", "1", "25", "4111 1111 1111 1111", "4785380592391139", "(", ")", "-", "x@y.z", "256", "1.2.3.4"]
    texts = [None, "", "+12", "a@b.c@d.e", "1.2.3.4.5.6.7.8", "5" * 3000, *noise(parts, 400, 1)]
    for row in find_personal_data(documents(spark, texts)).collect():
        spans = plain_spans(PERSONAL, texts[row.doc_id] or "")
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [len(s) for s in spans.values()]
        base = [f"{k}:{a}:{b}" for s in spans.values() for k, a, b in s]
        assert row.base_sha256 == sha(",".join(base))
        assert set(base) <= set(row.spans.split(","))


def test_cues_and_schemes_add_spans(spark):
    text = "IBAN: GB82 WEST 1234 5698 7654 32, wrong iban GB83WEST12345698765432, https://me:pw@host.example/x"
    spans = find_personal_data(documents(spark, [text])).first().spans.split(",")
    found = {kind: text[int(a) : int(b)] for kind, a, b in (s.split(":") for s in spans)}
    assert found["account"] == "GB82 WEST 1234 5698 7654 32"
    assert found["login"] == "me:pw@host.example"


def test_a_cue_is_a_word_of_its_own(spark):
    texts = ["Homeowners Assn 123456789", "ssn 123456789", "(SSN 123456789"]
    found = [r.spans for r in find_personal_data(documents(spark, texts)).orderBy("doc_id").collect()]
    assert found == ["", "account:4:13", "account:5:14"]


def test_secrets_equal_plain_patterns(spark):
    parts = ["token", "PASSWORD", "paſſwd", "secret", "api_key", "APIKEY", "=", ": ", '"', "'", "abcdefgh", "12345678", " ", "AKIA", "ABCDEFGH1234", "0123456789abcdef", "f", "İ"]
    texts = [None, "", "ab" * 5000, *noise(parts, 400, 2)]
    for row in find_secrets(documents(spark, texts)).collect():
        spans = plain_spans(SECRETS, texts[row.doc_id] or "")
        assert [row.n_assign, row.n_access, row.n_hex] == [len(s) for s in spans.values()]
        order = sorted((s for own in spans.values() for s in own), key=lambda s: (s[1], list(SECRETS).index(s[0])))
        assert row.base_sha256 == sha(",".join(f"{k}:{a}:{b}" for k, a, b in order))


def test_tokens_need_their_checksum_and_masks_hide_them(spark):
    body, value, check = "a1B2c3D4e5" * 3, zlib.crc32(b"a1B2c3D4e5" * 3), ""
    while len(check) < 6:
        value, digit = divmod(value, 62)
        check = BASE_62[digit] + check
    texts = [f"x ghp_{body}{check} y", f"x ghp_{body}{check[:-1]}_ y", "clean", None]
    rows = {r.doc_id: r.spans for r in find_secrets(documents(spark, texts)).collect()}
    assert rows == {0: "hub:2:42", 1: "", 2: "", 3: ""}
    masked = {r.doc_id: r.text for r in mask_secrets(documents(spark, texts)).collect()}
    assert masked == {0: "x [SECRET] y", 1: texts[1], 2: "clean", 3: None}


def test_contamination_equals_plain_search(spark):
    draw = random.Random(3)
    words = lambda n: " ".join(draw.choice("a B c É d,".split()) for _ in range(n))
    items = [(1, words(20)), (2, words(13)), (10, "b c d"), (3, None), (4, "!"), (2, words(15))]
    texts = [None, "", "B c, D", *(words(draw.randrange(1, 200)) for _ in range(60)), *(words(9) + " " + items[0][1] for _ in range(5))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for block_bytes in (16_000_000, 20):  # in one block, and in several
        found = find_contamination(documents(spark, texts), benchmark, block_bytes=block_bytes).collect()
        assert len(found) == len(texts)
        for row in found:
            own, hit, names = split(texts[row.doc_id]), set(), set()
            for item, text in items:
                pattern = split(text)
                size = min(13, len(pattern))
                for k in range(len(pattern) - size + 1 if size else 0):
                    for at in range(len(own) - size + 1):
                        if own[at : at + size] == pattern[k : k + size]:
                            hit.update(range(at, at + size))
                            names.add(str(item))
            expected = len(own), len(hit), len(names), sha(",".join(sorted(names))), bool(hit) and 20 * len(hit) >= len(own)
            assert tuple(row)[1:] == expected


def test_contamination_keeps_rows_with_repeated_and_null_ids(spark):
    items = [(k, " ".join(f"w{k}x{n}" for n in range(13))) for k in range(6)]
    rows = [(1, items[0][1]), (1, items[0][1]), (None, items[1][1]), (None, items[2][1] + " " + items[3][1]), (None, "clean"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for keep in (["doc_id"], ["doc_id", "text"]):
        one, many = (find_contamination(docs, benchmark, keep=keep, block_bytes=size).collect() for size in (16_000_000, 100))
        assert len(many) == len(rows) and sorted(map(str, one)) == sorted(map(str, many))


def test_pieces_equal_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    parts = ["the", "an", " ", "  ", "\n", "é", "▁", "日本", "ｆ", "<s>", "0", ".", "&&&", "x²", "😀"]
    texts = [None, "", " ", " " * 50, "a" * 3000, *noise(parts, 500, 4)]
    for row in round_trip_digests(documents(spark, texts), MODEL).collect():
        ids = library.encode(texts[row.doc_id] or "", add_eos=True)
        assert (row.n_tokens, row.ids_sha256) == (len(ids), sha(" ".join(map(str, ids))))
        assert row.decoded_sha256 == sha(library.decode(ids))
    codec = PieceCodec(MODEL)
    for row in encode_texts(documents(spark, ["ein Text", None]), MODEL).collect():
        assert codec.decode(row.ids) == (["ein Text", None][row.doc_id] or "")


def test_url_rules_and_terms(spark):
    rules = [Rule("org", "/", "allow"), Rule("example.org", "/es/", "block")]
    expected = {
        None: ("", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        "http://Sub.Example.ORG/es/1?x": ("sub.example.org", "/es/1", "example.org/es/", "block"),
        "http://myexample.org/es/1": ("myexample.org", "/es/1", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://a.com/porn": ("a.com", "/porn", None, "block"),
        "http://a.com/popcorn-xxxl": ("a.com", "/popcorn-xxxl", None, "allow"),
        "http://a.com/free-poker-free": ("a.com", "/free-poker-free", None, "allow"),
        "http://a.com/free-poker-bonus": ("a.com", "/free-poker-bonus", None, "block"),
    }
    pages = spark.createDataFrame(list(enumerate(expected)), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert found == dict(enumerate(expected.values()))


def test_terms_count_once_in_singular_and_plural(spark):
    blocked = {"http://loans-poker.com/": True, "http://a.com/loan/loans": False, "http://a.com/Casinos": True,
               "http://a.com/loanss-pokers": False, "http://anti-spam.com/": False}
    pages = spark.createDataFrame(list(enumerate(blocked)), "page_id long, url string")
    found = {r.page_id: r.verdict == "block" for r in judge_urls(pages, [], soft_to_block=2).collect()}
    assert found == dict(enumerate(blocked.values()))
    assert judge_urls(pages.where("false"), []).count() == 0


def test_rare_languages_keep_their_features(spark):
    """Made-up languages: the common one alone has more words than the model keeps."""
    letters = "abcdefghij"
    common = [(" ".join(f"k{letters[i % 10]}{letters[i // 10]}{x}a" for x in letters), "xx") for i in range(100) for _ in range(4)]
    rare = [("zulo zumi zune zupo", "yy")] * 8
    rows = spark.createDataFrame(common + rare, "text string, lang string")
    model = fit_language_model(rows, most_features=40)
    assert {"zulo", "zumi", "zune", "zupo"} <= set(model.features)


def test_languages_and_mixed_spans(spark):
    prose = {"en": "the cat and the dog were here with that", "de": "der hund und die katze waren nicht hier"}
    labelled = [(text + " " + text.split()[k % 8], lang) for lang, text in prose.items() for k in range(8)]
    model = fit_language_model(spark.createDataFrame([*labelled, (None, "en"), ("x", None)], "text string, lang string"))
    mixed = " ".join([prose["en"]] * 4) + ". " + " ".join([prose["de"]] * 3)
    texts = [prose["en"], prose["de"], mixed, None, "", "12 ²!", "κόσμος"]
    rows = {r.doc_id: r for r in identify_languages(documents(spark, texts), model).collect()}
    assert [rows[k].lang_pred for k in range(6)] == ["en", "de", "en", "und", "und", "und"]
    cut = len(" ".join([prose["en"]] * 4))
    assert rows[2].lang_spans == f"en:0:{cut},de:{cut + 2}:{len(mixed)}"
    assert rows[6].lang_pred in ("en", "de") and all(0 <= r.score <= 1 for r in rows.values())


def test_rare_languages_are_found_and_not_favoured(spark):
    draw = random.Random(6)
    ends = [a + b for a in "aeiou" for b in "klmnprstvz"]
    # The first words of a language are in most of its texts, the last ones in few.
    prose = lambda x: " ".join(x + ends[int(50 * draw.random() ** 6)] for _ in range(10))
    common = ["bro", "dwi", "glu", "ska"]
    labelled = [(prose(x), x) for x in common for _ in range(300)] + [(prose("tve"), "tve") for _ in range(6)]
    model = fit_language_model(spark.createDataFrame(labelled, "text string, lang string"))
    assert all(model.word_scores(x + end).argmax() == common.index(x) for x in common for end in ends)
    texts = [(prose(x), x) for x in [*common, "tve"] for _ in range(10)]
    found = {r.doc_id: r.lang_pred for r in identify_languages(documents(spark, [t for t, _ in texts]), model).collect()}
    assert found == {k: x for k, (_, x) in enumerate(texts)}


def test_viterbi_equals_trying_every_path():
    import itertools

    import numpy as np

    draw = np.random.default_rng(5)
    for _ in range(200):
        scores, penalty = draw.normal(size=(6, 3)).round(2), draw.choice([0.3, 1.0, 3.0])
        value = lambda path: sum(scores[k, p] for k, p in enumerate(path)) - penalty * sum(a != b for a, b in zip(path, path[1:]))
        best = max(map(value, itertools.product(range(3), repeat=6)))
        assert value(label_words(scores, penalty).tolist()) == pytest.approx(best)


def test_backoff_scores_equal_direct_counts(spark):
    from collections import Counter
    from math import log

    texts = [None, "", "a", "a b c a b", "A b d", "b c\ta b e e e", "a b c a b"]
    words = [(t or "").lower().split() for t in texts]
    for order in (1, 2, 3):
        counts = [Counter(tuple(w[k : k + n]) for w in words for k in range(len(w) - n + 1)) for n in range(1, order + 1)]
        total = sum(counts[0].values())
        for row in score_documents(documents(spark, texts), order=order).collect():
            own, expected = words[row.doc_id], 0.0
            for end in range(1, len(own) + 1):
                longest = min(order, end)
                for n in range(longest, 0, -1):
                    seen = counts[n - 1][tuple(own[end - n : end])]
                    if n == 1 or seen > 1:
                        context = counts[n - 2][tuple(own[end - n : end - 1])] if n > 1 else total
                        expected += log(seen / context) + (longest - n) * log(0.4)
                        break
            assert (row.n_words, row.log_score) == (len(own), pytest.approx(expected))


def test_scoring_moves_counts_and_not_texts(spark, capsys):
    before = spark.catalog.listTables()
    score_documents(documents(spark, ["a b c", "b c"]), order=3).explain()
    plan = capsys.readouterr().out
    joined = plan[plan.index("FlatMapCoGroupsInArrow"):]
    texts = joined[:joined.index("FileScan")]
    assert "Exchange" not in texts and plan.count("Exchange ") == 2
    assert spark.catalog.listTables() == before


def test_recombined_pairs_score_below_prose(spark, tmp_path):
    texts = ["a b c"] * 5 + ["d b e"] * 5 + ["a b e"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    scores = {r.doc_id: r.log_score for r in document_scores(spark, str(tmp_path)).collect()}
    assert scores[10] < scores[0] - 1


def test_empty_tables(spark):
    none = documents(spark, [])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    model = fit_language_model(spark.createDataFrame([], "text string, lang string"))
    some = documents(spark, ["words"])
    assert find_contamination(some, benchmark).first().contaminated is False
    assert identify_languages(some, model).first().lang_pred == "und"
    results = [find_personal_data(none), find_secrets(none), find_contamination(none, benchmark)]
    results += [identify_languages(none, model), round_trip_digests(none, MODEL), score_documents(none)]
    assert [r.count() for r in results] == [0] * 6
