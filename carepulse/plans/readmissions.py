"""Thirty-day readmissions: derivation, chains of repeated stays and a repeatable audit sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.exprs import whole_days_between
from carepulse.operators.asof import next_admission_within
from carepulse.operators.components import connected_components
from carepulse.operators.sampling import seeded_sample
from carepulse.operators.stays import stays as stays_of
from carepulse.plans.sql_parts import READMISSIONS_CTE
from carepulse.session import checkpoint_root, job_dir
from carepulse.sources.tables import Tables, tables_of

READMISSION_COLUMNS = ("previous_admission_id", "new_admission_id", "patient_id", "days_since_discharge")


def readmission_pairs(t: Tables, max_days: int = 30, stays: DataFrame | None = None) -> DataFrame:
    """Each stay whose next admission of the same patient follows within 1..max_days whole days.

    With ``stays`` (admission_id, patient_id, discharge_at of some stays, e.g. those of a reporting
    window) only those stays are paired, and only admissions that can follow one of them enter the
    as-of window: strictly after the earliest discharge and less than the horizon after the latest.
    The two bounds are scalar subqueries, so the filter runs before any shuffle.
    """
    if t.has("readmissions") and max_days == 30:
        pairs = t.table("readmissions").select(*READMISSION_COLUMNS)
        if stays is None:
            return pairs
        ids = stays.select(F.col("admission_id").alias("previous_admission_id"))
        return pairs.join(ids, "previous_admission_id", "left_semi")
    admissions = t.admissions.select("admission_id", "patient_id", "admission_at")
    if stays is None:
        stays = stays_of(t.admissions, t.discharges, with_los=False)
    else:
        bounds = stays.agg(F.struct(F.min("discharge_at").alias("lo"), F.max("discharge_at").alias("hi"))).scalar()
        admissions = admissions.filter(
            (F.col("admission_at") > bounds["lo"])
            & (F.col("admission_at") < bounds["hi"] + F.make_dt_interval(F.lit(max_days + 1)))
        )
    stays = stays.select("admission_id", "patient_id", "discharge_at")
    nearest = next_admission_within(admissions, stays, horizon_days=max_days + 1)
    days = whole_days_between("discharge_at", "next_admission_at").cast("int")
    return nearest.select(
        F.col("stay_id").alias("previous_admission_id"),
        F.col("next_admission_id").alias("new_admission_id"),
        "patient_id",
        days.alias("days_since_discharge"),
    ).filter(F.col("days_since_discharge").between(1, max_days))


def write_readmissions(t: Tables, path: str, stays: DataFrame | None = None) -> Tables:
    """Derive the pairs once, of all stays or of ``stays``, write them to ``path`` and return ``t`` reading them from there.

    Jobs with several sections call this first: every later section reads the written table (short
    lineage, nothing recomputed after a lost executor) instead of deriving the pairs again.
    """
    readmission_pairs(t, stays=stays).write.mode("overwrite").parquet(path)
    return t.with_frames(readmissions=t.spark.read.parquet(path))


def derive_readmissions(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Readmission pairs over the whole input, written as the ``readmissions`` table and read back."""
    t = write_readmissions(tables_of(spark, source), f"{job_dir(spark, 'derive_readmissions', out_dir)}/readmissions")
    return t.table("readmissions")


DERIVE_READMISSIONS_SQL = "WITH" + READMISSIONS_CTE + "SELECT * FROM readm"


def readmission_chains(spark: SparkSession, source) -> DataFrame:
    """Connected groups of linked readmissions (size >= 2) per patient: revolving-door stays."""
    t = tables_of(spark, source)
    pairs = readmission_pairs(t).select("previous_admission_id", "new_admission_id", "patient_id")
    edges = pairs.select(F.col("previous_admission_id").alias("src"), F.col("new_admission_id").alias("dst"))
    members = connected_components(edges)  # vertex, component
    admissions = t.admissions.select(F.col("admission_id").alias("vertex"), "patient_id", "admission_at")
    members = members.join(admissions, "vertex")
    first_key = F.struct("admission_at", F.col("vertex"))
    last_key = F.struct("admission_at", F.col("vertex"))
    chains = members.groupBy("component").agg(
        F.first("patient_id").alias("patient_id"),
        F.min_by("vertex", first_key).alias("first_admission_id"),
        F.max_by("vertex", last_key).alias("last_admission_id"),
        F.count("*").alias("admissions_in_chain"),
        F.min("admission_at").alias("first_admission_at"),
        F.max("admission_at").alias("last_admission_at"),
    )
    links = (
        pairs.join(members.select(F.col("vertex").alias("previous_admission_id"), "component"), "previous_admission_id")
        .groupBy("component")
        .agg(F.count("*").alias("readmissions"))
    )
    return chains.join(links, "component").select(
        "patient_id", "first_admission_id", "last_admission_id", "admissions_in_chain", "readmissions",
        "first_admission_at", "last_admission_at",
    )


def readmission_audit_sample(spark: SparkSession, source, sample_size: int = 500, seed: int = 42) -> DataFrame:
    """A uniform sample of exactly min(sample_size, pairs) readmission pairs, repeatable for a seed.

    The pairs are checkpointed once (the sampler reads them twice) and sampled by seeded hash priority.
    """
    pairs = readmission_pairs(tables_of(spark, source))
    checkpoint_root(spark)
    return seeded_sample(pairs.checkpoint(), ["previous_admission_id"], int(sample_size), int(seed))
