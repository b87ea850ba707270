"""Loading the hospital feeds as DataFrames with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepulse.session import ensure_utc
from carepulse.sources.schemas import SCHEMAS


class Tables:
    """The hospital feeds of one source, read lazily.

    ``root`` is a folder holding ``<feed>.parquet`` for each feed; ``frames`` overrides single feeds with
    DataFrames (hand-made rows, a JDBC read, the output of an ingest run).
    """

    def __init__(self, spark: SparkSession, root: str | None = None, frames: dict[str, DataFrame] | None = None):
        ensure_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self._frames = dict(frames or {})

    def path(self, name: str) -> str:
        if self.root is None:
            raise KeyError(f"no source folder for feed {name!r}")
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name in self._frames:
            return self._frames[name]
        if name not in SCHEMAS:
            raise KeyError(f"unknown feed {name!r}")
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def has(self, name: str) -> bool:
        """Whether ``name`` is given as a DataFrame (derived tables such as readmissions)."""
        return name in self._frames

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy in which the given feeds are replaced."""
        return Tables(self.spark, self.root, {**self._frames, **frames})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)


def tables_of(spark: SparkSession, source: "str | Tables") -> Tables:
    """Accept a folder of parquet feeds or an existing :class:`Tables`."""
    return source if isinstance(source, Tables) else Tables(spark, source)


def jdbc_tables(
    spark: SparkSession, url: str, properties: dict[str, str], feeds=None,
    splits: dict[str, tuple[str, int, int, int]] | None = None,
) -> Tables:
    """The feeds read from a relational database over JDBC, one table per feed with the same name.

    Each read gets the declared schema as ``customSchema`` so types match the parquet feeds. ``splits`` names, for
    each large table, a column with the lowest and highest value to divide at and the number of parallel range reads;
    rows outside the two values are read too. Other tables come over one connection.
    """
    frames = {}
    for name in feeds or SCHEMAS:
        custom = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[name].fields)
        ranges = dict(zip(("column", "lowerBound", "upperBound", "numPartitions"), (splits or {}).get(name, ())))
        frames[name] = spark.read.jdbc(url, name, properties={**properties, "customSchema": custom}, **ranges)
    return Tables(spark, None, frames)
