"""The wide table of stays, the audit of bills, and who each branch treats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.exprs import AS_OF, age_years, as_date
from carepulse.operators.stays import admissions_with_discharge
from carepulse.plans.readmissions import write_readmissions
from carepulse.plans.sql_parts import READMISSIONS_CTE, STAYS_CTE
from carepulse.plans.views import bills_per_admission
from carepulse.session import job_dir
from carepulse.sources.files import write_dataset
from carepulse.sources.tables import Tables, tables_of

ADMISSION_TYPES = ("Emergency", "Scheduled", "Transfer")
OUTCOMES = ("Recovered", "Improved", "Transferred", "Deceased", "LAMA")


def standard_code(column: str, codes: tuple[str, ...]) -> Column:
    """The one of ``codes`` that the text equals apart from case and outer spaces, else null."""
    text = F.lower(F.trim(F.col(column)))
    return F.coalesce(*[F.when(text == code.lower(), F.lit(code)) for code in codes])


def procedures_per_admission(t: Tables) -> DataFrame:
    """Number of distinct procedure records of each admission; copies of a record are collapsed map-side."""
    records = t.procedures.select("admission_id", "procedure_record_id").distinct()
    return records.groupBy("admission_id").agg(F.count("*").alias("procedure_count"))


def amount(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(0)).cast("decimal(22,2)")


def stay_fact_table(spark: SparkSession, source, out_dir: str | None = None) -> DataFrame:
    """One row per admission with standard codes, discharge, costs, procedures and readmission flags.

    The table is written under ``out_dir``; a rerun replaces it.
    """
    root = job_dir(spark, "stay_fact_table", out_dir)
    t = write_readmissions(tables_of(spark, source), f"{root}/_work/readmissions")
    pairs = t.table("readmissions")
    previous = pairs.select(F.col("previous_admission_id").alias("admission_id"), F.lit(True).alias("readmitted_30d"))
    new = pairs.select(F.col("new_admission_id").alias("admission_id"), F.lit(True).alias("is_readmission")).distinct()
    rows = (
        admissions_with_discharge(t.admissions, t.discharges)
        .join(procedures_per_admission(t), "admission_id", "left")
        .join(bills_per_admission(t), "admission_id", "left")
        .join(previous, "admission_id", "left")
        .join(new, "admission_id", "left")
        .select(
            "admission_id", "patient_id", "branch_id", "department_id",
            standard_code("admission_type", ADMISSION_TYPES).alias("admission_type"), "admission_at", "discharge_at",
            standard_code("outcome_code", OUTCOMES).alias("outcome_code"), "los_days",
            F.coalesce("procedure_count", F.lit(0)).alias("procedure_count"), amount("billed_inr").alias("billed_total"),
            F.coalesce("readmitted_30d", F.lit(False)).alias("readmitted_30d"),
            F.coalesce("is_readmission", F.lit(False)).alias("is_readmission"),
        )
    )
    return write_dataset(rows, f"{root}/stays")


STAY_FACT_TABLE_SQL = "WITH" + READMISSIONS_CTE + """,
codes AS (SELECT unnest(['Emergency', 'Scheduled', 'Transfer', 'Recovered', 'Improved', 'Transferred', 'Deceased', 'LAMA']) AS code)
SELECT a.admission_id, a.patient_id, a.branch_id, a.department_id, t.code AS admission_type, a.admission_at, s.discharge_at,
       o.code AS outcome_code, s.los AS los_days,
       (SELECT count(DISTINCT procedure_record_id) FROM procedures p WHERE p.admission_id = a.admission_id) AS procedure_count,
       COALESCE((SELECT sum(total_amount) FROM billing b WHERE b.admission_id = a.admission_id), 0) AS billed_total,
       a.admission_id IN (SELECT previous_admission_id FROM readm) AS readmitted_30d,
       a.admission_id IN (SELECT new_admission_id FROM readm) AS is_readmission
FROM admissions a LEFT JOIN stays s USING (admission_id)
LEFT JOIN codes t ON t.code IN ('Emergency', 'Scheduled', 'Transfer') AND lower(t.code) = lower(trim(a.admission_type))
LEFT JOIN codes o ON o.code NOT IN ('Emergency', 'Scheduled', 'Transfer') AND lower(o.code) = lower(trim(s.outcome_code))"""


def billing_audit(spark: SparkSession, source) -> DataFrame:
    """Admissions that were discharged without a bill, hold bills whose shares don't add up, or are billed below zero."""
    t = tables_of(spark, source)
    wrong_split = F.col("insurance_amount") + F.col("patient_amount") != F.col("total_amount")
    bills = t.billing.groupBy("admission_id").agg(
        F.sum("total_amount").alias("billed"), F.count_if(wrong_split).alias("split_errors")
    )
    findings = (
        admissions_with_discharge(t.admissions.select("admission_id", "branch_id", "admission_at"), t.discharges)
        .join(bills, "admission_id", "left")
        .withColumn("unbilled", F.col("discharge_id").isNotNull() & F.col("billed").isNull())
        .withColumn("split_errors", F.coalesce("split_errors", F.lit(0)))
        .withColumn("net_credit", F.coalesce(F.col("billed") < 0, F.lit(False)))
        .filter(F.col("unbilled") | (F.col("split_errors") > 0) | F.col("net_credit"))
    )
    return findings.join(procedures_per_admission(t), "admission_id", "left").select(
        "admission_id", "branch_id", "discharge_at", "unbilled", "split_errors", "net_credit",
        F.coalesce("procedure_count", F.lit(0)).alias("procedure_count"), amount("billed").alias("billed_total"),
    )


BILLING_AUDIT_SQL = "WITH" + STAYS_CTE + """,
bills AS (SELECT admission_id, sum(total_amount) AS billed,
                 count(*) FILTER (WHERE insurance_amount + patient_amount <> total_amount) AS split_errors FROM billing GROUP BY 1)
SELECT a.admission_id, a.branch_id, s.discharge_at, s.admission_id IS NOT NULL AND b.admission_id IS NULL AS unbilled,
       COALESCE(b.split_errors, 0) AS split_errors, COALESCE(b.billed < 0, false) AS net_credit,
       (SELECT count(DISTINCT procedure_record_id) FROM procedures p WHERE p.admission_id = a.admission_id) AS procedure_count,
       COALESCE(b.billed, 0) AS billed_total
FROM admissions a LEFT JOIN stays s USING (admission_id) LEFT JOIN bills b ON b.admission_id = a.admission_id
WHERE (s.admission_id IS NOT NULL AND b.admission_id IS NULL) OR b.split_errors > 0 OR b.billed < 0"""


def patient_mix_by_branch(spark: SparkSession, source, as_of=AS_OF) -> DataFrame:
    """Patients, admissions and billed amounts of each branch by age band and insurance type.

    Admissions are first summed per branch and patient, so patients are counted without a distinct aggregate.
    """
    t = tables_of(spark, source)
    age = F.col("age_years")
    band = (
        F.when(age.isNull(), "unknown").when(age < 18, "0-17").when(age < 40, "18-39").when(age < 65, "40-64").otherwise("65+")
    )
    people = t.patients.select(
        "patient_id", age_years("date_of_birth", as_date(as_of)).alias("age_years"), F.lower(F.trim("insurance_type")).alias("insurance")
    )
    treated = (
        t.admissions.select("admission_id", "branch_id", "patient_id")
        .join(bills_per_admission(t), "admission_id", "left")
        .groupBy("branch_id", "patient_id")
        .agg(F.count("*").alias("visits"), F.sum("billed_inr").alias("billed"))
    )
    return (
        treated.join(people, "patient_id", "left")
        .groupBy("branch_id", band.alias("age_band"), F.coalesce("insurance", F.lit("unknown")).alias("insurance_type"))
        .agg(F.count("*").alias("patients"), F.sum("visits").alias("admissions"), F.sum("billed").alias("billed_total"))
        .withColumn("billed_total", amount("billed_total"))
    )


PATIENT_MIX_BY_BRANCH_SQL = """
WITH p AS (SELECT patient_id, lower(trim(insurance_type)) AS insurance,
                  CASE WHEN date_of_birth <= DATE '2026-06-30' THEN date_part('year', age(DATE '2026-06-30', date_of_birth)) END AS years
           FROM patients),
b AS (SELECT admission_id, sum(total_amount) AS billed FROM billing GROUP BY 1)
SELECT a.branch_id, CASE WHEN years IS NULL THEN 'unknown' WHEN years < 18 THEN '0-17' WHEN years < 40 THEN '18-39'
                         WHEN years < 65 THEN '40-64' ELSE '65+' END AS age_band,
       COALESCE(p.insurance, 'unknown') AS insurance_type, count(DISTINCT a.patient_id) AS patients, count(*) AS admissions,
       COALESCE(sum(b.billed), 0) AS billed_total
FROM admissions a LEFT JOIN p USING (patient_id) LEFT JOIN b USING (admission_id) GROUP BY 1, 2, 3"""
