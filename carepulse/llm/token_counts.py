"""Token totals by source, language and tokenizer version, kept up to date from signed changes.

An inserted document counts plus its tokens, a deleted one minus them, and a revised one minus the old text's
and plus the new one's. A batch of changes becomes one small table of signed sums; totals are the sum over all
committed batches. A batch is committed by one row that names the run that wrote it. A committed batch is not written
again, and of two runs that commit one batch at the same time only the first counts, so a repeated batch changes nothing.
"""

from __future__ import annotations

import time
import uuid

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.tokens import encoding

KEYS = ("source", "lang", "tokenizer")
SUMS = ("documents", "tokens", "characters")
DELTAS = "batch string, run string, source string, lang string, tokenizer string, documents long, tokens long, characters long"
COMMITS = "batch string, run string"


def signed_counts(changes: DataFrame, tokenizer: str = "byte-bpe-50k/1", vocabulary: str | None = None) -> DataFrame:
    """Signed sums of ``changes(source, lang, text, sign)``: +1 for a text that came, -1 for one that went.

    ``tokenizer`` names the version that the counts belong to. Null sources and languages are groups of their own;
    null and empty texts count as documents without tokens; a null sign counts nothing; repeated rows count each
    time; other columns are left out.
    """

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encode = encoding(vocabulary).encode_ordinary
        return pd.Series(np.fromiter((len(encode(t)) if t else 0 for t in texts), np.int64, len(texts)))

    sign = F.coalesce("sign", F.lit(0)).cast("long")
    counted = changes.select("source", "lang", sign.alias("sign"), count("text").alias("n"), F.coalesce(F.length("text"), F.lit(0)).alias("chars"))
    sums = counted.groupBy("source", "lang").agg(
        F.sum("sign").alias("documents"),
        F.sum(F.col("sign") * F.col("n")).alias("tokens"),
        F.sum(F.col("sign") * F.col("chars")).alias("characters"),
    )
    return sums.withColumn("tokenizer", F.lit(tokenizer))


def commit_batch(table: str, batch: str, deltas: DataFrame) -> None:
    """Add :func:`signed_counts` to the totals in ``table`` as the batch named ``batch``.

    A batch that is committed already is left as it is, whatever ``deltas`` holds. Safe to repeat after a stop at any
    point: sums without a commit row are never read.
    """
    if committed_runs(deltas.sparkSession, table).filter(F.col("batch") == batch).count():
        return
    run = f"{time.time_ns():020}-{uuid.uuid4().hex}"
    named = deltas.select(F.lit(batch).alias("batch"), F.lit(run).alias("run"), *KEYS, *SUMS)
    named.coalesce(1).write.mode("append").parquet(f"{table}/deltas")
    commit = deltas.sparkSession.createDataFrame([(batch, run)], COMMITS)
    commit.coalesce(1).write.mode("append").parquet(f"{table}/commits")


def committed_runs(spark: SparkSession, table: str) -> DataFrame:
    """The run that counts for each committed batch."""
    try:
        commits = spark.read.schema(COMMITS).parquet(f"{table}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        commits = spark.createDataFrame([], COMMITS)
    return commits.groupBy("batch").agg(F.min("run").alias("run"))


def token_totals(spark: SparkSession, table: str) -> DataFrame:
    """Current totals of ``table`` by source, language and tokenizer version; groups without documents are left out."""
    deltas = spark.read.schema(DELTAS).parquet(f"{table}/deltas")
    totals = deltas.join(committed_runs(spark, table), ["batch", "run"]).groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in SUMS])
    return totals.filter(F.col("documents") != 0)
