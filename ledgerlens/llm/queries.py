"""The operators of this package applied to whole tables of a folder.

Each function takes (spark, folder) and reads ``<folder>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.jaccard_join import near_duplicates
from ledgerlens.llm.language_model import score_texts
from ledgerlens.llm.merge_dropout import encode_texts
from ledgerlens.llm.neighbour_graph import nearest_neighbours
from ledgerlens.llm.packing import pack_texts
from ledgerlens.llm.personal_data import KINDS as PERSONAL_KINDS
from ledgerlens.llm.personal_data import find_personal_data
from ledgerlens.llm.quality_classifier import document_statistics, score_quality
from ledgerlens.llm.quality_rules import judge_documents
from ledgerlens.llm.secret_scan import KINDS as SECRET_KINDS
from ledgerlens.llm.secret_scan import find_secrets
from ledgerlens.llm.spans import digest, listed
from ledgerlens.llm.storage import stored
from ledgerlens.llm.toxicity import score_toxicity
from ledgerlens.llm.url_rules import Rule, judge_urls
from ledgerlens.sources.tables import table_path

URL_RULES = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The content of a tokenizer's file, in a folder that TOKENIZER_DIR names by default."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of at most 2,048 tokens."""
    return pack_texts(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json").decode(), 2048)


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents whose four-word shingles agree to 85 % or more."""
    return near_duplicates(_table(spark, folder, "documents"), width=4, percent=85)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score of every document, learned from the labelled ones."""
    measured = stored(document_statistics(_table(spark, folder, "documents"), "doc_id"), "document_statistics")
    return score_quality(measured, _table(spark, folder, "labels"))


def varied_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as piece ids in which a tenth of all merges is skipped."""
    return encode_texts(_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"), dropout=0.1, seed=1)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, searched among all."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("id") % 20 == 0, 20)


def _span_report(found: DataFrame, kinds: tuple[str, ...], added: str, by_place: bool) -> DataFrame:
    """Per document the number of spans of each kind, a digest of their list, and the list of all spans."""
    fixed = [(k, F.col(k)) for k in kinds]
    return found.select("doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in kinds), digest(listed(fixed, by_place)).alias("base_sha256"),
                        listed([*fixed, (added, F.col(added))], by_place).alias("spans"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal identifiers."""
    return _span_report(find_personal_data(_table(spark, folder, "documents")), PERSONAL_KINDS, "context", by_place=False)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds credentials."""
    return _span_report(find_secrets(_table(spark, folder, "documents")), SECRET_KINDS, "entropy", by_place=True)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether URL_RULES allow each page."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules count in each document, and whether it stays."""
    return judge_documents(_table(spark, folder, "documents"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document under a model of nine tenths of them."""
    return score_texts(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score of every document, learned from the labelled ones."""
    return score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
