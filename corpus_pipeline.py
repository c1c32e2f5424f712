"""From crawled documents to training sequences, in five stored stages.

Each stage takes (spark, docs, data_dir) and works on all that the one before it kept. All but
the last return documents in the columns they came in.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearspark.llm.decontamination import find_benchmark_passages
from arrearspark.llm.language import UNDETERMINED, identify_language, train_language_model
from arrearspark.llm.neardup import near_duplicates
from arrearspark.llm.packing import pack_documents
from arrearspark.llm.quality import score_quality, train_quality_model
from arrearspark.session import checkpoint_dir


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier, trained on the labelled ones, calls good.

    NULL and empty texts are judged like others, and repeated rows stay or go together.
    """
    model = train_quality_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_quality(docs, model).where("quality_good = 1").select(docs.columns)


def documents_in_a_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Name the language of documents that state none, and drop documents that are in none.

    The languages are learned from the documents that state theirs, and stay as stated. If none
    does, all documents with a letter are kept, and their lang stays NULL. Documents without a
    letter, so NULL and empty texts as well, are dropped; repeated rows stay or go together.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_language(docs, model).where(f"lang_pred <> '{UNDETERMINED}'")
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of near-duplicates.

    Ids are taken to be unique: rows that share one stay or go together.
    """
    return docs.join(near_duplicates(docs).where("not kept"), "doc_id", "left_anti").select(docs.columns)


def documents_without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item.

    NULL and empty texts hold none. Repeated rows stay or go together.
    """
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_benchmark_passages(docs, benchmark).where("n_hit = 0").select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Say for each piece of each document where in which training sequence it lies.

    NULL and empty texts are one end token, and repeated rows are packed each for itself. No
    documents give no pieces.
    """
    return pack_documents(docs, with_ids=False).drop("ids")


STAGES = [
    ("quality", good_documents),
    ("language", documents_in_a_language),
    ("near_duplicates", distinct_documents),
    ("benchmark_passages", documents_without_benchmarks),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each stored in the shared checkpoint folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
