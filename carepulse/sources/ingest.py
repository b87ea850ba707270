"""Ingest of the raw feeds: schema check, row validation, quarantine and typed tables.

Per feed: the file's schema must match the declared one (names and types) or the run fails; a row is
quarantined when a column the feed promises to fill is null (and, for the census, when record_hour is
outside 0..23); the remaining rows are written once each. Values are never altered. Every output is
replaced on rerun. The counts come from one aggregate per feed plus the written table itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.session import job_dir
from carepulse.sources.schemas import FEEDS, REQUIRED, SCHEMAS


class FeedSchemaError(ValueError):
    """A feed file does not carry the declared columns and types."""


def check_schema(spark: SparkSession, name: str, path: str) -> None:
    found = [(f.name, f.dataType) for f in spark.read.parquet(path).schema.fields]
    declared = [(f.name, f.dataType) for f in SCHEMAS[name].fields]
    if found != declared:
        raise FeedSchemaError(f"{name}: file has {found}, declared {declared}")


def rejection_reason(name: str) -> Column:
    """The first failed rule of a row as text, or null for a valid row."""
    rules = [(F.col(c).isNull(), f"null {c}") for c in REQUIRED[name]]
    if name == "resource_allocation":
        rules.append((~F.col("record_hour").between(0, 23), "record_hour outside 0..23"))
    return reduce(lambda acc, rule: acc.when(rule[0], F.lit(rule[1])), rules[1:], F.when(rules[0][0], F.lit(rules[0][1])))


def ingest_feed(spark: SparkSession, name: str, path: str, root: str) -> DataFrame:
    check_schema(spark, name, path)
    rows = spark.read.schema(SCHEMAS[name]).parquet(path).withColumn("_reason", rejection_reason(name))
    quarantined = rows.filter(F.col("_reason").isNotNull()).select(
        F.lit(name).alias("table_name"), F.col("_reason").alias("reason"),
        F.to_json(F.struct(*SCHEMAS[name].fieldNames())).alias("record"),
    )
    quarantined.write.mode("overwrite").parquet(f"{root}/quarantine/table_name={name}")
    valid = rows.filter(F.col("_reason").isNull()).drop("_reason").dropDuplicates()
    valid.write.mode("overwrite").parquet(f"{root}/tables/{name}")
    written = spark.read.schema(SCHEMAS[name]).parquet(f"{root}/tables/{name}")
    marks = rows.select(
        F.lit(1).alias("r"), F.col("_reason").isNotNull().cast("int").alias("q"), F.lit(0).alias("w")
    ).unionByName(written.select(F.lit(0).alias("r"), F.lit(0).alias("q"), F.lit(1).alias("w")))
    counts = marks.agg(
        F.sum("r").cast("bigint").alias("rows_read"), F.sum("q").cast("bigint").alias("rows_quarantined"),
        F.sum("w").cast("bigint").alias("rows_written"),
    )
    return counts.select(
        F.lit(name).alias("table_name"), F.coalesce("rows_read", F.lit(0)).alias("rows_read"),
        F.coalesce("rows_quarantined", F.lit(0)).alias("rows_quarantined"),
        F.coalesce(F.col("rows_read") - F.col("rows_quarantined") - F.col("rows_written"), F.lit(0)).alias("rows_repeated"),
        F.coalesce("rows_written", F.lit(0)).alias("rows_written"),
    )


def ingest_raw_feeds(spark: SparkSession, source: str, out_dir: str | None = None, feeds=FEEDS) -> DataFrame:
    """Validate and write every feed of folder ``source``; one row of counts per feed.

    Typed tables land in ``<out>/tables/<feed>``, rejected rows with their reason in
    ``<out>/quarantine/table_name=<feed>``. Any schema mismatch stops the run before anything is written.
    """
    root = job_dir(spark, "ingest_raw_feeds", out_dir)
    base = source.rstrip("/")
    for name in feeds:
        check_schema(spark, name, f"{base}/{name}.parquet")
    results = [ingest_feed(spark, name, f"{base}/{name}.parquet", root) for name in feeds]
    return reduce(DataFrame.unionByName, results)
