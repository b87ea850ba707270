"""Current-state tables kept by micro-batches: admissions seen, current discharges, current stays.

Every table is keyed by admission_id and partitioned in blocks of consecutive admission ids, so a daily
batch (mostly recent admissions) rewrites few partitions. Current discharges are divided further, by the
month in which their admission's first discharge was recorded: corrections mostly follow within weeks, so
they rewrite recent months and leave the rest of a block alone. Merges are idempotent and order-free: the
current discharge of an admission is the row with the latest created_at, ties by the larger
discharge_id, whichever order the rows arrive in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.operators.stays import DISCHARGE_COLUMNS
from carepulse.session import checkpoint_root
from carepulse.sources.schemas import SCHEMAS
from carepulse.streaming.tables import (
    absent_rows,
    append_if_absent,
    append_rows,
    finish_overwrite,
    id_block,
    in_blocks,
    merge_partitions,
    read_table,
    replace_by,
    stored_rows,
    to_stored_rows,
    touched_blocks,
)

BLOCK = "id_block"
#: Where a current discharge is stored: ``<id_block>_<month>``, or only ``<id_block>`` in tables from before months were kept.
STORED_IN = "stored_in"
ADMISSION_COLUMNS = tuple(SCHEMAS["admissions"].fieldNames())


class StayLedger:
    """The tables of one ledger under ``root``: admissions, current_discharges, discharge_history."""

    def __init__(self, spark: SparkSession, root: str, block_size: int = 1_000_000):
        self.spark = spark
        self.root = root.rstrip("/")
        self.block_size = block_size
        checkpoint_root(spark)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> DataFrame | None:
        return read_table(self.spark, self.path(name))

    def in_block(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(BLOCK, id_block("admission_id", self.block_size))

    def new_admissions(self, rows: DataFrame) -> DataFrame:
        """The admissions of a batch that are not stored yet, once each."""
        return absent_rows(self.spark, self.path("admissions"), self.in_block(rows), ["admission_id"], BLOCK)

    def add_admissions(self, rows: DataFrame) -> None:
        """Insert admissions not seen before."""
        keyed = self.in_block(rows.select(*ADMISSION_COLUMNS))
        append_if_absent(self.spark, self.path("admissions"), keyed, ["admission_id"], BLOCK)

    def stored_discharges(self, blocks: list) -> DataFrame | None:
        """The current discharges of some blocks of admissions, with the partition they are stored in."""
        finish_overwrite(self.spark, self.path("current_discharges"), BLOCK)
        table = self.table("current_discharges")
        if table is None:
            return None
        table = table.withColumn(STORED_IN, F.col(BLOCK).cast("string"))
        return table.withColumn(BLOCK, F.substring_index(STORED_IN, "_", 1).cast("long")).filter(in_blocks(BLOCK, blocks))

    def rank_discharges(self, rows: DataFrame) -> DataFrame:
        """The discharges of a batch beside the stored ones of the same admissions, newest first.

        ``place`` 1 is the current discharge of its admission, whose id is ``current_id``; ``stored`` tells
        stored rows from those of the batch, and ``stored_in`` is the partition of the admission's stored row, if any.
        """
        incoming = self.in_block(rows.filter(F.col("admission_id").isNotNull())).withColumn("stored", F.lit(False))
        candidates = incoming.withColumn(STORED_IN, F.lit(None).cast("string"))
        existing = self.stored_discharges(touched_blocks(incoming, BLOCK))
        if existing is not None:
            # most admissions of a batch have no stored discharge: whole rows are fetched only for those that do
            held = existing.select("admission_id").join(incoming.select("admission_id"), "admission_id", "left_semi").checkpoint()
            rivals = existing.join(to_stored_rows(held), "admission_id", "left_semi").withColumn("stored", F.lit(True))
            candidates = candidates.unionByName(rivals, allowMissingColumns=True)
        admission = Window.partitionBy("admission_id")
        newest = admission.orderBy(F.col("created_at").desc(), F.col("discharge_id").desc(), F.col("stored").desc())
        ranked = candidates.withColumn("place", F.row_number().over(newest))
        ranked = ranked.withColumn("current_id", F.first("discharge_id").over(newest))
        return ranked.withColumn(STORED_IN, F.max(STORED_IN).over(admission))

    def merge_discharges(self, rows: DataFrame) -> None:
        """Merge discharge rows, corrections included, into the current discharges."""
        self.merge_ranked(self.rank_discharges(rows.select(*DISCHARGE_COLUMNS)).checkpoint())

    def merge_ranked(self, ranked: DataFrame) -> None:
        """Store the discharges of :meth:`rank_discharges` that became current.

        Rows that lose (an older stored row replaced by a newer one, or an incoming row older than the
        stored one) go to ``discharge_history`` with the time they were replaced, before they leave the
        current table. The first discharge of an admission is appended, so only partitions in which a stored
        row is replaced are written again.
        """
        replaced_at = dt.datetime.now(dt.timezone.utc)
        losers = ranked.filter((F.col("place") > 1) & ~F.col("discharge_id").eqNullSafe(F.col("current_id")))
        history = losers.select(*DISCHARGE_COLUMNS, F.lit(replaced_at).alias("replaced_at"), BLOCK)
        append_if_absent(self.spark, self.path("discharge_history"), history, ["discharge_id"], BLOCK)
        path, current = self.path("current_discharges"), became_current(ranked)
        month = F.coalesce(F.date_format("created_at", "yyyy-MM"), F.lit("undated"))
        first = current.filter(F.col(STORED_IN).isNull()).select(*DISCHARGE_COLUMNS, F.concat_ws("_", BLOCK, month).alias(BLOCK))
        append_rows(self.spark, path, first.repartition(BLOCK), BLOCK)
        replacing = current.filter(F.col(STORED_IN).isNotNull()).select(*DISCHARGE_COLUMNS, F.col(STORED_IN).alias(BLOCK))
        merge_partitions(self.spark, path, replacing, BLOCK, replace_by(["admission_id"]))

    def current_discharges(self) -> DataFrame:
        table = self.table("current_discharges")
        return table.select(*DISCHARGE_COLUMNS) if table is not None else self.spark.createDataFrame([], SCHEMAS["discharges"])

    def admissions(self) -> DataFrame:
        table = self.table("admissions")
        return table.select(*ADMISSION_COLUMNS) if table is not None else self.spark.createDataFrame([], SCHEMAS["admissions"])

    def refresh_stays(self, admission_ids: DataFrame) -> None:
        """Recompute the current_stays rows of the given admission ids."""
        ids = self.in_block(admission_ids.select("admission_id").distinct())
        blocks = touched_blocks(ids, BLOCK)
        admissions = stored_rows(self.spark, self.path("admissions"), BLOCK, blocks)
        if admissions is None:
            return
        rows = admissions.join(ids.select("admission_id"), "admission_id", "left_semi")
        discharges = self.stored_discharges(blocks)
        if discharges is None:
            discharges = self.current_discharges()
        rows = rows.join(discharges.select("admission_id", "discharge_at", "outcome_code"), "admission_id", "left").select(
            "admission_id", "patient_id", "branch_id", "department_id", "admission_at", "discharge_at", "outcome_code", BLOCK
        )
        merge_partitions(self.spark, self.path("current_stays"), rows.checkpoint(), BLOCK, replace_by(["admission_id"]))


def became_current(ranked: DataFrame) -> DataFrame:
    """The discharges of a batch that replace the stored one of their admission, or are its first."""
    return ranked.filter((F.col("place") == 1) & ~F.col("stored"))
