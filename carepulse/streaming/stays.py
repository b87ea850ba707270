"""Streaming upserts driven by the admissions and discharges feeds.

* ``run_discharge_corrections`` keeps one current discharge per admission (plus a history of replaced
  rows).
* ``run_stay_load`` keeps the current-stays table (admission with its current discharge) and an audit
  row per daily batch.
* ``run_readmission_detection`` keeps the thirty-day readmission pairs: each micro-batch re-pairs only
  the stays it can affect, from the ledger tables, and replaces their rows in the pairs table, so
  changed pairs are updated and withdrawn ones deleted.

All three consume one stream (the two feeds unioned into one envelope) with ``foreachBatch``; every
step is an idempotent merge, so a redelivered file or a restart that repeats a micro-batch changes
nothing, and the offsets in the checkpoint folder make a restart resume after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.operators.stays import DISCHARGE_COLUMNS
from carepulse.plans.readmissions import readmission_pairs
from carepulse.sources.tables import Tables
from carepulse.streaming.feeds import feed_stream, run_until_drained
from carepulse.streaming.ledger import ADMISSION_COLUMNS, StayLedger, became_current
from carepulse.streaming.tables import append_if_absent, id_block, merge_partitions, read_table


def stay_events(spark: SparkSession, admissions_landing: str, discharges_landing: str, files_per_trigger=None) -> DataFrame:
    """Both feeds as one stream; ``kind`` tells admission rows from discharge rows."""
    admissions = feed_stream(spark, "admissions", admissions_landing, files_per_trigger).withColumn("kind", F.lit("admission"))
    discharges = feed_stream(spark, "discharges", discharges_landing, files_per_trigger).withColumn("kind", F.lit("discharge"))
    return admissions.unionByName(discharges, allowMissingColumns=True)


def _split(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    return batch.filter(F.col("kind") == "admission"), batch.filter(F.col("kind") == "discharge")


# ---------------------------------------------------------------- current discharges
def run_discharge_corrections(
    spark: SparkSession, landing: str, root: str, checkpoint: str, files_per_trigger=None, block_size: int = 1_000_000
) -> DataFrame:
    """Merge the discharge feed into ``<root>/current_discharges``; returns that table."""
    ledger = StayLedger(spark, root, block_size)

    def apply(batch: DataFrame, batch_id: int) -> None:
        ledger.merge_discharges(batch)

    stream = feed_stream(spark, "discharges", landing, files_per_trigger)
    run_until_drained(stream.writeStream.foreachBatch(apply), checkpoint)
    return ledger.current_discharges().select(
        "admission_id", "discharge_id", "discharge_at", "outcome_id", "outcome_code", "created_at"
    )


# ---------------------------------------------------------------- current stays
def run_stay_load(
    spark: SparkSession, admissions_landing: str, discharges_landing: str, root: str, checkpoint: str,
    files_per_trigger=None, block_size: int = 1_000_000,
) -> DataFrame:
    """Load admissions and discharges batches into ``<root>/current_stays``; returns that table.

    ``<root>/audit`` gets one row per daily batch and micro-batch: rows read and rows applied (new
    admissions plus discharges that became current). Rows outside ``batch_date`` folders belong to the
    day they were created.
    """
    ledger = StayLedger(spark, root, block_size)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("batch_date", F.coalesce("batch_date", F.to_date("created_at")))
        admissions, discharges = _split(batch)
        fresh = ledger.new_admissions(admissions.select(*ADMISSION_COLUMNS, "batch_date")).checkpoint()
        ranked = ledger.rank_discharges(discharges.select(*DISCHARGE_COLUMNS, "batch_date")).checkpoint()
        applied = fresh.select("batch_date").unionByName(became_current(ranked).select("batch_date"))
        applied = applied.groupBy("batch_date").agg(F.count("*").alias("rows_applied"))
        read = batch.groupBy("batch_date").agg(F.count("*").alias("rows_read"))
        audit = read.join(applied, "batch_date", "left").select(
            F.lit(batch_id).cast("long").alias("micro_batch"), "batch_date", "rows_read",
            F.coalesce("rows_applied", F.lit(0)).alias("rows_applied"),
        )
        # written before the rows are merged: a batch that is repeated after a stop keeps its first count
        append_if_absent(spark, ledger.path("audit"), audit, ["micro_batch", "batch_date"], "batch_date")
        ledger.add_admissions(fresh)
        ledger.merge_ranked(ranked)
        ledger.refresh_stays(batch.select("admission_id"))  # all of them: a repeated batch inserts nothing new

    stream = stay_events(spark, admissions_landing, discharges_landing, files_per_trigger)
    run_until_drained(stream.writeStream.foreachBatch(apply), checkpoint)
    stays = ledger.table("current_stays")
    if stays is None:
        return spark.createDataFrame(
            [], "admission_id bigint, patient_id bigint, branch_id bigint, department_id bigint, admission_at timestamp, "
            "discharge_at timestamp, outcome_code string"
        )
    return stays.select(
        "admission_id", "patient_id", "branch_id", "department_id", "admission_at", "discharge_at", "outcome_code"
    )


# ---------------------------------------------------------------- readmission pairs
PAIR_BLOCK = "patient_block"


def run_readmission_detection(
    spark: SparkSession, admissions_landing: str, discharges_landing: str, root: str, checkpoint: str,
    files_per_trigger=None, block_size: int = 1_000_000, patient_block_size: int = 100_000,
    horizon_days: int = 31,
) -> DataFrame:
    """Maintain ``<root>/readmissions`` as admissions and discharges arrive; returns the pairs.

    A batch can change the pair of only two kinds of stays: those whose admission or current discharge
    it brings, and stays of the same patient discharged less than ``horizon_days`` before one of its new
    admissions (a later admission cannot pair, and cannot displace a pair that lies before it). Only
    those stays are re-paired, against their patients' admissions in the matching time range; their
    old pairs are replaced, so changed pairs are updated and withdrawn ones deleted.
    """
    ledger = StayLedger(spark, root, block_size)
    pairs_path = ledger.path("readmissions")

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.checkpoint()
        admissions, discharges = _split(batch)
        ledger.add_admissions(admissions)
        ledger.merge_discharges(discharges)
        known = ledger.admissions().select("admission_id", "patient_id", "admission_at")
        brought = batch.select("admission_id").distinct().withColumn("brought", F.lit(True))  # all: a repeated batch inserts nothing new
        arrivals = admissions.groupBy("patient_id").agg(F.min("admission_at").alias("first_new"))
        near = F.col("discharge_at") >= F.col("first_new") - F.make_dt_interval(F.lit(horizon_days))
        affected = (
            known.select("admission_id", "patient_id")
            .join(ledger.current_discharges().select("admission_id", "discharge_at"), "admission_id")
            .join(brought, "admission_id", "left")
            .join(arrivals, "patient_id", "left")
            .filter(F.col("brought") | near)
            .select("admission_id", "patient_id", "discharge_at")
            .checkpoint()
        )
        their_admissions = known.join(affected.select("patient_id").distinct(), "patient_id", "left_semi")
        fresh = (
            readmission_pairs(Tables(spark, frames={"admissions": their_admissions}), stays=affected)
            .withColumn(PAIR_BLOCK, id_block("patient_id", patient_block_size))
            .withColumn("active", F.lit(True))
            .checkpoint()
        )
        touched = affected.select("admission_id", "patient_id", id_block("patient_id", patient_block_size).alias(PAIR_BLOCK))

        def combine(existing, updates):
            if existing is None:
                return fresh
            replaced = updates.select(F.col("admission_id").alias("previous_admission_id"))
            return existing.join(replaced, "previous_admission_id", "left_anti").unionByName(fresh)

        merge_partitions(spark, pairs_path, touched, PAIR_BLOCK, combine, deletes=True)

    stream = stay_events(spark, admissions_landing, discharges_landing, files_per_trigger)
    run_until_drained(stream.writeStream.foreachBatch(apply), checkpoint)
    pairs = read_table(spark, pairs_path)
    if pairs is None:
        return spark.createDataFrame(
            [], "previous_admission_id bigint, new_admission_id bigint, patient_id bigint, days_since_discharge int"
        )
    return pairs.filter("active").select("previous_admission_id", "new_admission_id", "patient_id", "days_since_discharge")
