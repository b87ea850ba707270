"""Keyed parquet tables that micro-batches merge into, one touched partition at a time.

A table is partitioned by a block column derived from its key, so a merge reads and rewrites only the
partitions its updates touch (dynamic partition overwrite). The merged partitions are first written
beside the table, in ``<path>_pending``, and marked complete in ``<path>_state``. An overwrite that was
stopped half-way is therefore finished by the next merge, before it reads the table.

Rows that are only ever inserted are appended instead: nothing stored is read but its keys, nothing is
written again, and a repeated batch skips the rows that a stopped append had already stored.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: How Spark reports a table that was never written, or whose first write was stopped.
NOTHING_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
#: Up to so many keys are sent to every task that reads stored rows; beyond that, the stored rows are shuffled to meet them.
FEW_KEYS = 1_000_000


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in NOTHING_WRITTEN:
            return None
        raise


def _mark(spark: SparkSession, path: str, pending: bool) -> None:
    spark.range(1).select(F.lit(pending).alias("pending")).coalesce(1).write.mode("overwrite").parquet(f"{path}_state")


def _overwrite(spark: SparkSession, path: str, block: str, added: DataFrame | None = None) -> None:
    """Replace the partitions of ``path`` that the pending rows cover, and mark them as done; or only add the rows ``added``.

    Every write to a table is made here, so that a stop at any of them can be tried.
    """
    if added is not None:
        added.write.mode("append").partitionBy(block).parquet(path)
        return
    pending = spark.read.parquet(f"{path}_pending")
    pending.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(block).parquet(path)
    _mark(spark, path, False)


def finish_overwrite(spark: SparkSession, path: str, block: str) -> None:
    """Complete an overwrite that was stopped after its rows were pending."""
    state = read_table(spark, f"{path}_state", "pending boolean")
    if state is not None and state.filter("pending").count():
        _overwrite(spark, path, block)


def touched_blocks(updates: DataFrame, block: str) -> list:
    """Distinct block values of a batch (bounded by the number of partitions it touches)."""
    return [r[block] for r in updates.select(block).distinct().collect()]


def in_blocks(block: str, blocks: list) -> Column:
    """Rows of one of ``blocks``, of which one may be null."""
    listed = F.col(block).isin([b for b in blocks if b is not None])
    return listed | F.col(block).isNull() if None in blocks else listed


def stored_rows(spark: SparkSession, path: str, block: str, blocks: list) -> DataFrame | None:
    """The rows of some blocks of a table, once a stopped overwrite is finished; None when it was never written."""
    finish_overwrite(spark, path, block)
    table = read_table(spark, path)
    return table.filter(in_blocks(block, blocks)) if table is not None else None


def to_stored_rows(keys: DataFrame) -> DataFrame:
    """``keys`` for a join with stored rows, broadcast when they are few: then no stored row is shuffled."""
    return F.broadcast(keys) if keys.count() <= FEW_KEYS else keys


def merge_partitions(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    block: str,
    combine,
    deletes: bool = False,
) -> None:
    """Rewrite the partitions of ``path`` that ``updates`` touch with ``combine(existing, updates)``.

    ``combine`` receives the existing rows of those partitions (or None) and returns the new rows of
    the same partitions, including the ``block`` column. With ``deletes`` the table has a boolean
    ``active`` column: existing rows reach ``combine`` only when active, rows that ``combine`` leaves
    out are gone, and a touched partition left without rows keeps one inactive marker row (an overwrite
    cannot remove a partition), which readers skip by filtering on ``active``.

    ``updates`` are read several times: checkpoint them first when they are costly to compute.
    """
    blocks = touched_blocks(updates, block)
    existing = stored_rows(spark, path, block, blocks)
    if not blocks:
        return
    if existing is not None and deletes:
        existing = existing.filter("active")
    merged = combine(existing, updates)
    merged.write.mode("overwrite").parquet(f"{path}_pending")
    if deletes:
        present = set(touched_blocks(spark.read.schema(merged.schema).parquet(f"{path}_pending"), block))
        empty = [b for b in blocks if b not in present]
        if empty:
            markers = [
                tuple(b if f.name == block else (False if f.name == "active" else None) for f in merged.schema.fields)
                for b in empty
            ]
            nullable = StructType([StructField(f.name, f.dataType, True) for f in merged.schema.fields])
            spark.createDataFrame(markers, nullable).write.mode("append").parquet(f"{path}_pending")
    _mark(spark, path, True)
    _overwrite(spark, path, block)


def replace_by(key: list[str]):
    """A ``combine`` for :func:`merge_partitions`: updates replace the existing rows of the same key."""

    def combine(existing, updates):
        if existing is None:
            return updates
        return existing.join(to_stored_rows(updates.select(*key)), key, "left_anti").unionByName(updates)

    return combine


def id_block(column: str, size: int) -> Column:
    """Block of consecutive ids; ids assigned in recording order keep recent rows in few blocks."""
    return F.floor(F.col(column) / F.lit(size)).cast("long")


def absent_rows(spark: SparkSession, path: str, rows: DataFrame, key: list[str], block: str) -> DataFrame:
    """The rows whose key is not yet in the table, one per key."""
    existing = stored_rows(spark, path, block, touched_blocks(rows, block))
    fresh = rows.dropDuplicates(key)
    return fresh if existing is None else fresh.join(existing.select(*key), key, "left_anti")


def append_rows(spark: SparkSession, path: str, rows: DataFrame, block: str) -> None:
    """Insert rows that are known to be absent from the table."""
    _overwrite(spark, path, block, rows)


def append_if_absent(spark: SparkSession, path: str, rows: DataFrame, key: list[str], block: str) -> None:
    """Insert rows whose key is not yet in the table; stored rows are neither moved nor written again."""
    append_rows(spark, path, absent_rows(spark, path, rows, key, block), block)
