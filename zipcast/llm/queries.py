"""Each operator over its whole table: functions of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipcast.llm.decontaminate import find_contamination
from zipcast.llm.fill_in_middle import fill_in_middle, restored
from zipcast.llm.language import fit_language_model, identify_languages
from zipcast.llm.language_score import score_documents
from zipcast.llm.lexical_search import search_documents
from zipcast.llm.near_copies import find_near_copies
from zipcast.llm.neighbours import nearest_neighbours
from zipcast.llm.packing import pack_documents
from zipcast.llm.personal_data import find_personal_data
from zipcast.llm.pieces import round_trip_digests
from zipcast.llm.secrets import find_secrets
from zipcast.llm.url_filter import Rule, judge_urls

URL_RULES = [
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
]


def read(spark: SparkSession, base: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{table}.parquet")


def held_out() -> F.Column:
    """One document in four is never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one, among all."""
    vectors = read(spark, base, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block every page by its URL. Two soft terms block one: hosts rarely name three."""
    return judge_urls(read(spark, base, "pages"), URL_RULES, soft_to_block=2)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, from a model that never saw the held-out ones."""
    documents = read(spark, base, "documents").withColumn("held_out", held_out())
    model = fit_language_model(documents.where("not held_out"))
    return identify_languages(documents, model, ["doc_id", "held_out"])


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Emails, addresses, cards, phone numbers and accounts in every document."""
    return find_personal_data(read(spark, base, "documents"))


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near copies among all documents, by shingles of four words."""
    return find_near_copies(read(spark, base, "documents"), width=4)


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Passwords, keys and tokens in every document."""
    return find_secrets(read(spark, base, "documents"))


def document_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark passages in every document."""
    return find_contamination(read(spark, base, "documents"), read(spark, base, "benchmark"))


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Every document encoded into word pieces and decoded again, as digests."""
    return round_trip_digests(read(spark, base, "documents"), piece_model())


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """How likely the words of every document are after the two before them, given the counts of all documents."""
    return score_documents(read(spark, base, "documents"), order=3)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents as token ids in training sequences: where each piece lies, and its checksum."""
    pieces = pack_documents(read(spark, base, "documents"), word_tokenizer(), end_id=2)
    length = (F.octet_length("ids") / 4).cast("long")
    return pieces.select(
        "doc_id", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def fill_in_middle_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document as a plain or fill-in-the-middle example, as digests of the example and of the text read back."""
    return fill_in_middle(read(spark, base, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(), 256).alias("restored_sha256"))


def benchmark_search(spark: SparkSession, base: str) -> DataFrame:
    """The fifty documents that share most with each benchmark item."""
    return search_documents(read(spark, base, "documents"), read(spark, base, "benchmark"))
