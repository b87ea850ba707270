"""Intermediate tables of the training-data operators, kept in the shared folder of the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame

from carepulse.session import job_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint folder and read back.

    Cuts the lineage and computes ``df`` once, so a lost executor repeats only what comes after it.
    """
    path = job_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
