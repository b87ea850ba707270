"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps, with the columns of ``docs``; the last
returns where each piece of a document lies in the packed sequences. :func:`run` writes every stage's result and reads it
again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepulse.llm.mixing import mix_sources
from carepulse.llm.packing import pack_documents
from carepulse.llm.quality import reject_low_quality
from carepulse.llm.simhash import drop_near_duplicates
from carepulse.llm.storage import stored
from carepulse.llm.toxicity import reject_toxic


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Short documents stay if they read like the others: packing has a place for them."""
    return reject_low_quality(docs, min_words=1)


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return reject_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs, shingle=3, max_bits=3)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once; those of small sources up to twice as often."""
    return mix_sources(docs, max_repetition=2.0).select(*docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece with its token ids, ready to be trained on."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality),
    ("toxicity", toxicity),
    ("SimHash near-duplicates", near_duplicates),
    ("source mixture", mixture),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, on the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-stage")
    return docs
