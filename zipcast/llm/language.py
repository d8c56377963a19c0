"""Language of documents, down to spans of mixed-language text.

Every word gets a score for each language, learned from labelled documents:
from the word itself if it is known, else from its first and last letters. The
range of its letters (Latin, Greek, Cyrillic, ...) first narrows the languages
to those seen in that script. Viterbi then labels the words, paying a penalty
for each switch, so a foreign name does not break a sentence apart.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zipcast.llm.spans import lowered
from zipcast.llm.words import scan_texts

WORD = re.compile(r"[^\W\d_]+")
SWITCH_PENALTY = 12.0
MOST_PER_WORD = 4.0
UNKNOWN = "und"

# The first code point of each range of letters, and its script.
SCRIPT_STARTS = {
    0x0000: "latin", 0x0370: "greek", 0x0400: "cyrillic", 0x0530: "armenian", 0x0590: "hebrew",
    0x0600: "arabic", 0x0700: "other", 0x0900: "devanagari", 0x0980: "bengali", 0x0A00: "indic",
    0x0E00: "thai", 0x0E80: "other", 0x1100: "hangul", 0x1200: "other", 0x1E00: "latin", 0x1F00: "greek",
    0x2000: "other", 0x3040: "kana", 0x3100: "other", 0x3400: "han", 0xA000: "other", 0xAC00: "hangul",
    0xD7B0: "other", 0xF900: "han", 0xFB00: "other",
}
STARTS, SCRIPTS = list(SCRIPT_STARTS), list(SCRIPT_STARTS.values())


def script_of(character: str) -> str:
    return SCRIPTS[bisect_right(STARTS, ord(character)) - 1]


@dataclass
class LanguageModel:
    """Per-word scores: `features` maps a word, or its "^fir" or "ast$" letters,
    to a score per language; `scripts` maps a script to the languages seen in it."""

    languages: list[str]
    features: dict[str, np.ndarray]
    scripts: dict[str, np.ndarray]

    def word_scores(self, word: str) -> np.ndarray:
        scores = self.features.get(word)
        if scores is None:
            parts = [self.features.get("^" + word[:3]), self.features.get(word[-3:] + "$")]
            scores = 0.5 * sum((p for p in parts if p is not None), np.zeros(len(self.languages)))
        seen = self.scripts.get(script_of(word[0]))
        return scores if seen is None else np.where(seen, scores, -2 * MOST_PER_WORD)


def features_of(text: Column) -> Column:
    words = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)"), F.lit(1)))
    starts = F.transform(words, lambda w: F.concat(F.lit("^"), F.substring(w, 1, 3)))
    ends = F.transform(words, lambda w: F.concat(F.right(w, F.lit(3)), F.lit("$")))
    return F.concat(words, F.array_distinct(starts), F.array_distinct(ends))


def fit_language_model(
    labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 1500, most_features: int = 60_000
) -> LanguageModel:
    """Learn word scores from rows with a language.

    Fits on a sample of about `per_language` rows of each language, or all if
    there are fewer, drawn by a hash of the text, and keeps `most_features`: those
    that are commonest in any one language, so that a language with few rows keeps
    its own as well. Rows without text or language are left out; without any
    labelled row the model knows no language.
    """
    rows = labelled.select(F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang"))
    rows = rows.where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(counts, key=lambda x: (-counts[x], x))
    if not languages:
        return LanguageModel([], {}, {})
    shares = F.create_map(*[F.lit(v) for x in languages for v in (x, min(1.0, per_language / counts[x]))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    drawn = rows.where(draw < shares[F.col("lang")])
    in_language = [F.col(f"n{k}") / min(per_language, counts[x]) for k, x in enumerate(languages)]
    seen = (
        drawn.select("lang", F.explode(F.concat(F.array(F.lit("")), features_of(F.col("text")))).alias("feature"))
        .groupBy("feature")
        .agg(*[F.count_if(F.col("lang") == x).alias(f"n{k}") for k, x in enumerate(languages)], F.count("*").alias("n"))
        .where((F.col("n") > 2) | (F.col("feature") == ""))
        .orderBy(F.col("feature") != "", F.desc(F.array_max(F.array(*in_language))), F.desc("n"), "feature")
        .limit(most_features)
        .toPandas()
    )
    table = seen[[f"n{k}" for k in range(len(languages))]].to_numpy(float)
    names = seen["feature"].tolist()
    # The empty feature is in every row, so it counts them. What a language was not seen
    # to have gets the same small share in all, or those with few rows would win it.
    logs = np.log(table / np.maximum(table[0], 1) + 0.5 / table[0].max())
    scores = (logs - logs.mean(1, keepdims=True)).clip(-MOST_PER_WORD, MOST_PER_WORD)
    scripts: dict[str, np.ndarray] = {}
    for name, row in zip(names, table):
        if name.isalpha():
            scripts[script_of(name[0])] = scripts.get(script_of(name[0]), 0) + row
    # A language is seen in a script if it writes over 1% of its own words in it.
    written = sum(scripts.values())
    seen_in = {script: row > 0.01 * written for script, row in scripts.items()}
    return LanguageModel(
        languages,
        dict(zip(names[1:], scores[1:].astype(np.float32))),
        {script: row for script, row in seen_in.items() if row.any()},
    )


def one_language_is_best(scores: np.ndarray, best: int, penalty: float) -> bool:
    """Whether no run of words gains enough in another language to pay for a switch.

    A path with k runs switches k - 1 times, so runs that each gain at most
    half a penalty cannot beat staying with the best single language.
    """
    gains = np.cumsum(scores - scores[:, best : best + 1], axis=0)
    lowest = np.minimum(np.minimum.accumulate(gains, axis=0), 0)
    lowest = np.vstack([np.zeros_like(lowest[:1]), lowest[:-1]])
    return bool((gains - lowest).max() <= penalty / 2)


def label_words(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language index of each word on the best path (Viterbi)."""
    best = int(scores.sum(axis=0).argmax())
    if one_language_is_best(scores, best, penalty):
        return np.full(len(scores), best)
    n = scores.shape[1]
    back, total = [], [0.0] * n
    for row in scores.tolist():
        top = max(total)
        top_at, reach = total.index(top), top - penalty
        back.append([k if total[k] >= reach else top_at for k in range(n)])
        total = [max(t, reach) + s for t, s in zip(total, row)]
    label, labels = total.index(max(total)), []
    for step in reversed(back):
        labels.append(label)
        label = step[label]
    return np.array(labels[::-1])


class WordTable:
    """Scores of the words met so far, as rows of one matrix."""

    def __init__(self, model: LanguageModel, limit: int = 300_000):
        self.model, self.limit = model, limit
        self.start_afresh()

    def start_afresh(self) -> None:
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((1024, len(self.model.languages)), np.float32)

    def lookup(self, words: list[str]) -> np.ndarray:
        """One row of scores per word."""
        if len(self.rows) > self.limit:
            self.start_afresh()
        rows = self.rows
        for word in set(words).difference(rows):
            if len(rows) == len(self.scores):
                self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
            self.scores[len(rows)] = self.model.word_scores(word)
            rows[word] = len(rows)
        return self.scores[np.fromiter(map(rows.__getitem__, words), np.int64, len(words))]


def language_spans(table: WordTable, text: str, penalty: float) -> tuple[str, float, str]:
    """The main language, the share of letters in it, and all spans as lang:start:end."""
    low, languages = lowered(text), table.model.languages
    words = WORD.findall(low)
    if not languages or not any(c.isalpha() for w in words for c in w):
        return UNKNOWN, 0.0, ""
    labels = label_words(table.lookup(words), penalty)
    letters = np.fromiter(map(len, words), np.int64, len(words))
    per_language = np.bincount(labels, letters, len(languages))
    main = int(per_language.argmax())
    first = [0, *(np.flatnonzero(np.diff(labels)) + 1)]
    if len(first) == 1:
        spans = [(WORD.search(low).start(), low.rindex(words[-1]) + len(words[-1]))]
    else:
        at = [m.span() for m in WORD.finditer(low)]
        spans = [(at[a][0], at[b - 1][1]) for a, b in zip(first, [*first[1:], len(words)])]
    named = ",".join(f"{languages[labels[k]]}:{start}:{end}" for k, (start, end) in zip(first, spans))
    return languages[main], float(per_language[main] / letters.sum()), named


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    keep: list[str] | None = None,
    text: str = "text",
    penalty: float = SWITCH_PENALTY,
) -> DataFrame:
    """The language of each whole text.

    Returns the columns `keep` (doc_id by default), lang_pred, score (the share
    of letters in spans of that language, 0 to 1) and lang_spans. A null text,
    or one without letters, is "und" with score 0; so is every text if the
    model knows no language. A text without any known word gets the language
    most common in training. Repeated rows are judged each.
    """

    def reader():
        table = WordTable(model)
        return lambda value: language_spans(table, value or "", penalty)

    return scan_texts(documents, keep or ["doc_id"], text, "lang_pred string, score double, lang_spans string", reader)
