"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes (spark, documents, folder of tables) and returns the documents
it keeps, with the same columns; the last returns their ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipcast.llm.decontaminate import find_contamination
from zipcast.llm.graph import stored
from zipcast.llm.language import UNKNOWN, fit_language_model, identify_languages
from zipcast.llm.near_copies import find_near_copies
from zipcast.llm.pieces import encode_texts
from zipcast.llm.queries import held_out, piece_model, read
from zipcast.llm.secrets import mask_secrets

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops documents without a language; fills in the main language where none was given.

    If there is no language to learn, documents with letters stay as they are.
    """
    model = fit_language_model(docs.where(~held_out()))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(COLUMNS)
    kept = identify_languages(docs, model, COLUMNS).where(F.col("lang_pred") != UNKNOWN)
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps one document of each group of near copies: the one with the smallest doc_id.

    A doc_id can be null or repeat, so rows are searched under numbers of their own.
    """
    rows = stored(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row")), "numbered")
    found = find_near_copies(rows, key="row").join(rows.select("row", "doc_id"), "row")
    # Texts without words are linked with nothing; they are copies if they share a doc_id.
    by_id = (F.col("n_shingles") == 0) & F.col("doc_id").isNotNull()
    groups = found.groupBy(F.when(~by_id, F.col("component_id")).alias("component"), F.when(by_id, F.col("doc_id")).alias("id"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    return rows.join(groups.agg(first.alias("first")).select("first.row"), "row", "left_semi").select(COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    judged = find_contamination(docs, read(spark, base, "benchmark"), keep=COLUMNS)
    return judged.where("not contaminated").select(COLUMNS)


def hide_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replaces secrets in the texts by a mask."""
    return mask_secrets(docs.select(COLUMNS)).withColumn("n_chars", F.length("text").cast("long"))


def encode_pieces(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The token ids of every document."""
    return encode_texts(docs, piece_model(), ["doc_id", "lang", "source"])


STAGES = [
    ("language", keep_languages),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents; each stage starts from the stored result of the one before."""
    docs = read(spark, base, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base), name)
    return STAGES[-1][1](spark, docs, base)
