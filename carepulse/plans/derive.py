"""Derived tables: the physical bed list and completed bills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.operators.stays import current_discharges
from carepulse.session import job_dir
from carepulse.sources.tables import tables_of


def derive_bed_inventory(spark: SparkSession, source, icu_max_beds: int = 8) -> DataFrame:
    """One row per bed: numbers 1..bed_count per department, 'B' + zero-padded number.

    Departments with at most ``icu_max_beds`` beds are ICU units, larger ones general wards.
    """
    departments = tables_of(spark, source).departments.filter(F.col("bed_count") > 0)
    beds = departments.select(
        "branch_id", "department_id", "bed_count", F.explode(F.sequence(F.lit(1), F.col("bed_count"))).alias("n")
    )
    return beds.select(
        "branch_id", "department_id", F.format_string("B%03d", F.col("n")).alias("bed_number"),
        F.when(F.col("bed_count") <= icu_max_beds, "icu").otherwise("general").alias("bed_type"),
    )


DERIVE_BED_INVENTORY_SQL = """
SELECT branch_id, department_id, 'B' || lpad(CAST(n AS VARCHAR), 3, '0') AS bed_number,
       CASE WHEN bed_count <= 8 THEN 'icu' ELSE 'general' END AS bed_type
FROM (SELECT *, unnest(range(1, bed_count + 1)) AS n FROM departments WHERE bed_count > 0)"""


def fill_bill_patient_share(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """Bills with defaults applied, the patient share filled in and billed_at taken from the discharge.

    The completed table is written under ``out_dir`` (default: a folder below the checkpoint root) and
    returned as read back.
    """
    t = tables_of(spark, source)
    discharge = current_discharges(t.discharges).select("admission_id", F.col("discharge_at"))
    insurance = F.coalesce(F.col("insurance_amount"), F.lit(0).cast("decimal(12,2)"))
    patient = F.coalesce(
        F.col("patient_amount").cast("decimal(13,2)"), (F.col("total_amount") - insurance).cast("decimal(13,2)")
    )
    bills = t.billing.join(discharge, "admission_id", "left").select(
        "billing_id", "admission_id", "total_amount", insurance.cast("decimal(12,2)").alias("insurance_amount"),
        patient.alias("patient_amount"), F.coalesce(F.col("currency"), F.lit("INR")).alias("currency"),
        F.coalesce(F.col("billed_at"), F.col("discharge_at")).alias("billed_at"),
    )
    path = f"{job_dir(spark, 'fill_bill_patient_share', out_dir)}/billing"
    bills.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


FILL_BILL_PATIENT_SHARE_SQL = """
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY admission_id ORDER BY created_at DESC, discharge_id DESC) AS rn
                            FROM discharges WHERE admission_id IS NOT NULL) WHERE rn = 1)
SELECT b.billing_id, b.admission_id, b.total_amount, COALESCE(b.insurance_amount, 0) AS insurance_amount,
       COALESCE(b.patient_amount, b.total_amount - COALESCE(b.insurance_amount, 0)) AS patient_amount,
       COALESCE(b.currency, 'INR') AS currency, COALESCE(b.billed_at, c.discharge_at) AS billed_at
FROM billing b LEFT JOIN cur c ON c.admission_id = b.admission_id"""
