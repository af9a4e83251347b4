"""Cleaning a corpus for training: five stages, each run on all that the one before has kept.

Toxic documents go, one document of each near-duplicate group stays, documents
with benchmark passages go, personal data becomes pseudonyms, and what is left
is packed into training sequences. Every stage is written as Parquet to the
shared scratch folder and read again, so a lost executor costs one stage's tasks
at most. Rows are told apart by a key of their own, given when they are first
written, so missing or repeated document ids do no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import decontamination, near_duplicates, packing, pseudonyms, toxicity
from eventide.llm.components import saved
from eventide.llm.tokenizing import tokenizer_path
from eventide.tables import read_table


ROW = "row_key"


def _by_row(docs: DataFrame) -> DataFrame:
    """The texts, with the row's key for an id."""
    return docs.select(F.col(ROW).alias("doc_id"), "text")


def _only_kept(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows whose verdict is ``kept``, with all their columns; ``verdicts`` has row keys as doc_id."""
    return docs.join(verdicts.where(~verdicts.kept).select(F.col("doc_id").alias(ROW)), ROW, "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents below the severity at which text is rejected; the model is fitted on the labelled documents."""
    model = toxicity.severity_model(docs, read_table(spark, base_dir, "labels"))
    keyed = saved(docs.withColumn(ROW, F.monotonically_increasing_id()), "keyed")
    return _only_kept(keyed, toxicity.grade(_by_row(keyed), model))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document with the least id of each near-duplicate group: five-word shingles, 80 % in common."""
    groups = near_duplicates.group_near_duplicates(_by_row(docs)).select(F.col("doc_id").alias(ROW), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    first = groups.join(docs.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(F.min(order).alias("first"))
    return docs.join(first.select(f"first.{ROW}"), ROW, "left_semi").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return _only_kept(docs, decontamination.find_items(_by_row(docs), read_table(spark, base_dir, "benchmark")))


def replace_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with personal data replaced by pseudonyms of the same format."""
    return pseudonyms.pseudonymise(docs, key=pseudonyms.pseudonym_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The pieces of all documents, packed into sequences of 1,024 tokens."""
    return packing.pack(docs, tokenizer_path("byte_bpe_50k.json"), end_id=50256)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages on the documents of ``base_dir``; returns the packed pieces."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
