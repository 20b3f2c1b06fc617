"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is stored
and read again as the next stage's documents. All but the last keep the columns
of documents. Rows are told apart by id and text, so repeated ids do no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.jaccard_join import near_duplicates
from ledgerlens.llm.packing import pack_texts
from ledgerlens.llm.quality_classifier import document_statistics, score_quality
from ledgerlens.llm.quality_rules import judge_documents
from ledgerlens.llm.queries import tokenizer_file
from ledgerlens.llm.secret_scan import mask_secrets
from ledgerlens.llm.storage import stored
from ledgerlens.sources.tables import table_path

ROW = "_document"


def _named(docs: DataFrame) -> DataFrame:
    return docs.withColumn(ROW, F.struct("doc_id", F.xxhash64("text").alias("text_key")))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return _named(docs).join(rejected.select(ROW).distinct(), ROW, "left_anti").drop(ROW)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject, and from the others lines that many of a host share."""
    others = F.struct(*(c for c in docs.columns if c not in ("text", "n_chars")), (F.col("n_chars") - F.length("text")).alias("n_chars"))
    kept = judge_documents(docs.withColumn(ROW, others), key=ROW).where("kept").select(f"{ROW}.*", "text")
    return kept.withColumn("n_chars", F.col("n_chars") + F.length("text")).select(docs.columns)


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that look like those labelled as poor."""
    measured = stored(document_statistics(_named(docs), "doc_id", ROW), "document_statistics")
    scored = score_quality(measured, spark.read.parquet(table_path(folder, "labels")))
    return _without(docs, scored.where("predicted = 0"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates."""
    named = _named(docs)
    rows = stored(near_duplicates(named, key=ROW, width=5, percent=80), "document_classes")
    others = rows.where(F.col(ROW) != F.col("component_id")).select(ROW)
    repeated = rows.groupBy(ROW).count().where("count > 1").join(others, ROW, "left_anti").select(ROW)
    single = named.join(others.union(repeated).distinct(), ROW, "left_anti")
    return single.unionByName(named.join(repeated, ROW, "left_semi").dropDuplicates([ROW])).drop(ROW)


def mask_document_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts, and bring n_chars up to date."""
    before = F.length("text")
    masked = mask_secrets(docs.withColumn("n_chars", F.col("n_chars") - before))
    return masked.withColumn("n_chars", F.col("n_chars") + F.length("text"))


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of at most 2,048 tokens."""
    return pack_texts(docs, tokenizer_file("word_bpe_49k.json").decode(), 2048)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_document_secrets),
    ("packing", pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline/{name.replace(' ', '_')}")
    return docs
