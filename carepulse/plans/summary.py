"""Headline KPIs of a filtered period, as one row or as metric/value rows.

All measures come from a single global aggregate over a tagged union of the inputs (stays, procedure
records, census rows, schedule slots, bills per admission). Each input is pre-aggregated map-side and
only partial aggregates reach the final task, so the plan has no joins between the measure groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.exprs import AS_OF, as_date, pct, round2, where_admitted_between, where_date_between, where_in
from carepulse.operators.stays import of_admissions, stays as stays_of
from carepulse.plans.readmissions import readmission_pairs
from carepulse.plans.sql_parts import READMISSIONS_CTE
from carepulse.plans.views import bills_per_admission, is_emergency, is_scheduled
from carepulse.session import checkpoint_root
from carepulse.sources.tables import Tables, tables_of

KPI_COLUMNS = (
    "avg_length_of_stay_days", "bed_occupancy_rate_pct", "total_admissions", "total_discharges",
    "readmission_rate_30d_pct", "procedure_volume", "emergency_cases_count", "scheduled_cases_count",
    "doctor_utilization_pct", "cost_per_discharge_inr", "outcome_recovered", "outcome_improved",
    "outcome_transferred", "outcome_deceased", "outcome_other",
)
OUTCOME_WORDS = ("Recovered", "Improved", "Transferred", "Deceased")


def filtered_admissions(t: Tables, branch_ids=None, department_ids=None, date_from=None, date_to=None) -> DataFrame:
    """Admissions in [date_from, date_to + 1 day) UTC with a listed branch and department."""
    adm = where_in(where_in(t.admissions, "branch_id", branch_ids), "department_id", department_ids)
    return where_admitted_between(adm, date_from, date_to)


def stored_stays(admissions: DataFrame, t: Tables) -> DataFrame:
    """Stays of ``admissions``, computed once and kept in the checkpoint folder.

    Discharges of other admissions are left out before they are ranked.
    """
    checkpoint_root(t.spark)
    narrow = admissions.select("admission_id", "patient_id", "admission_type", "admission_at")
    return stays_of(narrow, of_admissions(t.discharges, admissions)).checkpoint()


def kpi_row(t: Tables, branch_ids=None, department_ids=None, date_from=None, date_to=None) -> DataFrame:
    admissions = filtered_admissions(t, branch_ids, department_ids, date_from, date_to)
    window_stays = stored_stays(admissions, t)
    flags = readmission_pairs(t, stays=window_stays).select(
        F.col("previous_admission_id").alias("admission_id"), F.lit(1).alias("readm")
    )
    stays = (
        window_stays
        .join(flags, "admission_id", "left")
        .select(
            F.lit("stay").alias("kind"), "los_days", "outcome_code", "admission_type",
            F.coalesce("readm", F.lit(0)).alias("readm"),
        )
    )
    procedures = (
        of_admissions(t.procedures.select("admission_id", "procedure_record_id"), admissions)
        .dropDuplicates(["procedure_record_id"])  # not by admission, so that a busy one can be split in the join
        .select(F.lit("procedure").alias("kind"))
    )
    census = where_date_between(where_in(t.resource_allocation, "branch_id", branch_ids), "record_date", date_from, date_to)
    census = census.join(t.hospital_branches.select("branch_id", "bed_count"), "branch_id").select(
        F.lit("census").alias("kind"), pct("beds_occupied", "bed_count").alias("occupancy")
    )
    slots = where_date_between(t.doctor_schedules, "slot_date", date_from, date_to)
    if branch_ids:
        doctors_in_branches = t.doctors.select("doctor_id", "department_id").join(
            where_in(t.departments, "branch_id", branch_ids).select("department_id"), "department_id"
        )
        slots = slots.join(doctors_in_branches.select("doctor_id"), "doctor_id", "left_semi")
    slots = slots.select(F.lit("slot").alias("kind"), F.col("is_booked").alias("booked"))
    bills = bills_per_admission(t, admissions).select(F.lit("bill").alias("kind"), "billed_inr")
    parts = stays
    for part in (procedures, census, slots, bills):
        parts = parts.unionByName(part, allowMissingColumns=True)

    kind = F.col("kind")
    stay = kind == "stay"
    n_stays = F.count_if(stay)
    outcome_counts = {w: F.count_if(stay & (F.col("outcome_code") == w)) for w in OUTCOME_WORDS}
    row = parts.agg(
        n_stays.alias("stays"),
        F.avg(F.when(stay, F.col("los_days"))).alias("los"),
        F.avg(F.when(kind == "census", F.col("occupancy"))).alias("occupancy"),
        F.sum(F.when(stay, F.col("readm"))).alias("readmitted"),
        F.count_if(kind == "procedure").alias("procedures"),
        F.count_if(stay & is_emergency()).alias("emergency"),
        F.count_if(stay & is_scheduled()).alias("scheduled"),
        F.count_if(kind == "slot").alias("slots"),
        F.count_if((kind == "slot") & F.col("booked")).alias("booked"),
        F.sum(F.when(kind == "bill", F.col("billed_inr"))).alias("billed"),
        F.count_if(kind == "bill").alias("billed_admissions"),
        *[c.alias(f"o_{w}") for w, c in outcome_counts.items()],
    )
    has = F.col("stays") > 0

    def measure(value, dtype: str):
        return F.when(has, F.coalesce(value.cast(dtype), F.lit(0).cast(dtype))).otherwise(F.lit(0).cast(dtype))

    return row.select(
        measure(round2("los"), "double").alias("avg_length_of_stay_days"),
        measure(round2("occupancy"), "double").alias("bed_occupancy_rate_pct"),
        measure(F.col("stays"), "bigint").alias("total_admissions"),
        measure(F.col("stays"), "bigint").alias("total_discharges"),
        measure(round2(pct("readmitted", "stays")), "double").alias("readmission_rate_30d_pct"),
        measure(F.col("procedures"), "bigint").alias("procedure_volume"),
        measure(F.col("emergency"), "bigint").alias("emergency_cases_count"),
        measure(F.col("scheduled"), "bigint").alias("scheduled_cases_count"),
        measure(round2(pct("booked", "slots")), "double").alias("doctor_utilization_pct"),
        measure(round2(F.col("billed").cast("double") / F.nullif("billed_admissions", F.lit(0))), "double").alias(
            "cost_per_discharge_inr"
        ),
        measure(F.col("o_Recovered"), "bigint").alias("outcome_recovered"),
        measure(F.col("o_Improved"), "bigint").alias("outcome_improved"),
        measure(F.col("o_Transferred"), "bigint").alias("outcome_transferred"),
        measure(F.col("o_Deceased"), "bigint").alias("outcome_deceased"),
        measure(F.col("stays") - sum((F.col(f"o_{w}") for w in OUTCOME_WORDS), F.lit(0)), "bigint").alias("outcome_other"),
    )


def kpi_summary(
    spark: SparkSession, source, branch_ids=None, department_ids=None, date_from=None, date_to=None, as_of=AS_OF
) -> DataFrame:
    """One row of headline KPIs; the window defaults to the 90 days before ``as_of``."""
    end = as_date(date_to) if date_to is not None else as_date(as_of)
    start = as_date(date_from) if date_from is not None else as_date(as_of) - dt.timedelta(days=90)
    return kpi_row(tables_of(spark, source), branch_ids, department_ids, start, end)


def kpi_metric_rows(spark: SparkSession, source, branch_ids=None, as_of=AS_OF, days: int = 30) -> DataFrame:
    """The KPI row of the last ``days`` days as (metric, value) rows with title-cased metric names."""
    end = as_date(as_of)
    row = kpi_row(tables_of(spark, source), branch_ids, None, end - dt.timedelta(days=days), end)
    entries = [
        F.struct(F.lit(metric_label(c)).alias("metric"), F.col(c).cast("double").alias("value")) for c in KPI_COLUMNS
    ]
    return row.select(F.explode(F.array(*entries)).alias("m")).select("m.metric", "m.value")


def metric_label(column: str) -> str:
    """'readmission_rate_30d_pct' -> 'Readmission Rate 30D Pct': words title-cased after any non-letter."""
    return column.replace("_", " ").title()


def kpi_sql(date_from: str, date_to: str) -> str:
    """DuckDB statement of the KPI row for a window, no branch or department filter."""
    adm = f"admission_at >= TIMESTAMPTZ '{date_from} 00:00:00+00' AND admission_at < TIMESTAMPTZ '{date_to} 00:00:00+00' + INTERVAL 1 DAY"
    return "WITH" + READMISSIONS_CTE + f""",
fs AS (SELECT * FROM stays WHERE {adm}),
fa AS (SELECT admission_id FROM admissions WHERE {adm}),
k AS (SELECT count(*) AS n, avg(los) AS los,
        count(*) FILTER (WHERE outcome_code = 'Recovered') AS rec, count(*) FILTER (WHERE outcome_code = 'Improved') AS imp,
        count(*) FILTER (WHERE outcome_code = 'Transferred') AS tra, count(*) FILTER (WHERE outcome_code = 'Deceased') AS dec,
        count(*) FILTER (WHERE admission_type = 'Emergency') AS em,
        count(*) FILTER (WHERE admission_type IN ('Scheduled', 'Transfer')) AS sc,
        count(*) FILTER (WHERE admission_id IN (SELECT previous_admission_id FROM readm)) AS re
      FROM fs),
p AS (SELECT count(DISTINCT procedure_record_id) AS v FROM procedures WHERE admission_id IN (SELECT admission_id FROM fa)),
o AS (SELECT avg(CAST(r.beds_occupied AS DOUBLE) * 100 / NULLIF(b.bed_count, 0)) AS v
      FROM resource_allocation r JOIN hospital_branches b USING (branch_id)
      WHERE r.record_date BETWEEN DATE '{date_from}' AND DATE '{date_to}'),
u AS (SELECT count(*) FILTER (WHERE is_booked) * 100.0 / NULLIF(count(*), 0) AS v FROM doctor_schedules
      WHERE slot_date BETWEEN DATE '{date_from}' AND DATE '{date_to}'),
c AS (SELECT CAST(sum(total_amount) AS DOUBLE) / NULLIF(count(DISTINCT admission_id), 0) AS v FROM billing
      WHERE admission_id IN (SELECT admission_id FROM fa))
SELECT CASE WHEN n = 0 THEN 0 ELSE COALESCE(round(los, 2), 0) END AS avg_length_of_stay_days,
       CASE WHEN n = 0 THEN 0 ELSE COALESCE(round(o.v, 2), 0) END AS bed_occupancy_rate_pct,
       n AS total_admissions, n AS total_discharges,
       CASE WHEN n = 0 THEN 0 ELSE round(re * 100.0 / n, 2) END AS readmission_rate_30d_pct,
       CASE WHEN n = 0 THEN 0 ELSE p.v END AS procedure_volume,
       em AS emergency_cases_count, sc AS scheduled_cases_count,
       CASE WHEN n = 0 THEN 0 ELSE COALESCE(round(u.v, 2), 0) END AS doctor_utilization_pct,
       CASE WHEN n = 0 THEN 0 ELSE COALESCE(round(c.v, 2), 0) END AS cost_per_discharge_inr,
       rec AS outcome_recovered, imp AS outcome_improved, tra AS outcome_transferred, dec AS outcome_deceased,
       n - rec - imp - tra - dec AS outcome_other
FROM k, p, o, u, c"""


KPI_SUMMARY_SQL = kpi_sql("2026-04-01", "2026-06-30")
