"""Streaming reads of feeds that land as files in a folder, one or more files per daily batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from carepulse.session import ensure_utc
from carepulse.sources.schemas import SCHEMAS


def feed_stream(spark: SparkSession, name: str, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the ``name`` feed from parquet files arriving under ``landing``.

    Files are taken oldest first; ``batch_date`` (the daily batch a file belongs to) is read from
    ``batch_date=...`` folders when the landing zone is laid out that way.
    """
    ensure_utc(spark)
    schema = StructType(SCHEMAS[name].fields + [StructField("batch_date", DateType(), True)])
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.parquet(landing)


def run_until_drained(writer, checkpoint: str):
    """Start ``writer`` on all available input (Trigger.AvailableNow) and wait for it to finish."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
