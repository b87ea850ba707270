"""How long patients stay and how many are in hospital at once, from the stay records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.functions.exprs import AS_OF, as_date, utc_date, utc_midnight
from carepulse.operators.asof import next_admission_within
from carepulse.operators.stays import current_discharges
from carepulse.plans.inpatients import open_admissions
from carepulse.plans.sql_parts import STAYS_CTE
from carepulse.sources.tables import tables_of

#: Longer than any history: an unfinished stay ends at the patient's next admission, whenever that is.
ANY_DAYS = 36_500


def length_of_stay_curve(spark: SparkSession, source, as_of=AS_OF) -> DataFrame:
    """Share of each department's patients still in hospital after ``n`` nights (product-limit estimate).

    Patients who are still in hospital count as long as they have stayed: they are at risk of leaving up to their nights
    so far, and drop out after that. Leaving them out would make stays look shorter than they are. Stays are reduced to
    counts by department and nights before anything is ordered.
    """
    t = tables_of(spark, source)
    day = as_date(as_of)
    until = utc_midnight(day + dt.timedelta(days=1))
    left = current_discharges(t.discharges).filter(F.col("discharge_at") < F.lit(until)).select("admission_id", "discharge_at")
    finished = t.admissions.filter(F.col("admission_at") < F.lit(until)).join(left, "admission_id").select(
        "department_id", F.date_diff(utc_date("discharge_at"), utc_date("admission_at")).alias("n"), F.lit(1).alias("discharged")
    )
    waiting = open_admissions(t, until).select(
        "department_id", F.date_diff(F.lit(day), utc_date("admission_at")).alias("n"), F.lit(0).alias("discharged")
    )
    nights = (
        finished.filter("n >= 0").unionByName(waiting).groupBy("department_id", "n")
        .agg(F.count("*").alias("stays"), F.sum("discharged").alias("discharged"))
    )
    departments = nights.groupBy("department_id").agg(
        F.sum("stays").alias("all_stays"), F.max(F.when(F.col("discharged") > 0, F.col("n"))).alias("longest")
    )
    every_night = departments.filter("longest IS NOT NULL").select(
        "department_id", "all_stays", F.explode(F.sequence(F.lit(0), "longest")).alias("n")
    )
    so_far = Window.partitionBy("department_id").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    counted = (
        every_night.join(nights, ["department_id", "n"], "left").fillna(0, ["stays", "discharged"])
        .withColumn("at_risk", F.col("all_stays") - F.sum("stays").over(so_far) + F.col("stays"))
    )
    stayed_on = F.product(1 - F.col("discharged") / F.col("at_risk")).over(so_far)
    return counted.select("department_id", "n", "at_risk", "discharged", stayed_on.alias("share_in_hospital"))


LENGTH_OF_STAY_CURVE_SQL = "WITH" + STAYS_CTE + """,
s AS (SELECT a.department_id, c.discharge_at IS NOT NULL AS done,
             COALESCE(CAST(timezone('UTC', c.discharge_at) AS DATE), DATE '2026-06-30') - CAST(timezone('UTC', a.admission_at) AS DATE) AS nights
      FROM admissions a
      LEFT JOIN stays c ON c.admission_id = a.admission_id AND c.discharge_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
      WHERE a.admission_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
        AND (c.discharge_at IS NOT NULL OR NOT EXISTS (
             SELECT 1 FROM admissions l WHERE l.patient_id = a.patient_id AND l.admission_at > a.admission_at
             AND l.admission_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'))),
g AS (SELECT department_id, CAST(unnest(range(0, max(nights) + 1)) AS INTEGER) AS n FROM s WHERE done AND nights >= 0 GROUP BY 1),
r AS (SELECT g.department_id, g.n, count(*) AS at_risk, count(*) FILTER (WHERE s.done AND s.nights = g.n) AS discharged
      FROM g JOIN s ON s.department_id = g.department_id AND s.nights >= g.n GROUP BY 1, 2)
SELECT department_id, n, at_risk, discharged,
       product(1 - discharged / at_risk) OVER (PARTITION BY department_id ORDER BY n) AS share_in_hospital
FROM r"""


def peak_inpatients(spark: SparkSession, source, date_from="2025-01-01", date_to="2026-06-30") -> DataFrame:
    """The most patients each branch had in hospital at once in each month of the period, and since when.

    Arrivals and departures are netted by instant, so a patient who leaves as another arrives does not raise the count.
    The running count is taken within a branch's day and starts from the net change of the days before, so the sweep over
    a large branch is spread over its days.
    """
    t = tables_of(spark, source)
    start, end = as_date(date_from), as_date(date_to)
    admissions = t.admissions.select("admission_id", "patient_id", "branch_id", "admission_at")
    stays = admissions.join(current_discharges(t.discharges).select("admission_id", "discharge_at"), "admission_id", "left")
    unfinished = stays.filter("discharge_at IS NULL").withColumn("discharge_at", F.col("admission_at"))
    returned = next_admission_within(admissions, unfinished, ANY_DAYS).select(F.col("stay_id").alias("admission_id"), "next_admission_at")
    stays = stays.join(returned, "admission_id", "left").withColumn("left_at", F.coalesce("discharge_at", "next_admission_at"))
    arrival = F.struct(F.col("admission_at").alias("at"), F.lit(1).alias("change"))
    departure = F.struct(F.col("left_at").alias("at"), F.lit(-1).alias("change"))
    moves = stays.filter("left_at IS NULL OR left_at > admission_at").select("branch_id", F.inline(F.array(arrival, departure)))
    month_starts = admissions.select("branch_id").distinct().select(
        "branch_id", F.explode(F.sequence(F.lit(start.replace(day=1)), F.lit(end), F.expr("INTERVAL 1 MONTH"))).alias("day")
    )
    moves = moves.unionByName(month_starts.select("branch_id", F.col("day").cast("timestamp").alias("at"), F.lit(0).alias("change")))
    instants = moves.filter("at IS NOT NULL").groupBy("branch_id", "at").agg(F.sum("change").alias("change")).withColumn("day", utc_date("at"))
    earlier = Window.partitionBy("branch_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = instants.groupBy("branch_id", "day").agg(F.sum("change").alias("change"))
    days = days.select("branch_id", "day", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("branch_id", "day").orderBy("at")
    counts = (
        instants.withColumn("since_midnight", F.sum("change").over(within))
        .filter(F.col("day").between(F.lit(start.replace(day=1)), F.lit(end)))
        .join(days, ["branch_id", "day"])
        .select("branch_id", F.trunc("day", "month").alias("period_month"), "at", (F.col("before") + F.col("since_midnight")).alias("patients"))
    )
    peaks = counts.groupBy("branch_id", "period_month").agg(F.max(F.struct("patients", (-F.unix_micros("at")).alias("earliest"))).alias("peak"))
    return peaks.join(t.hospital_branches.select("branch_id", "bed_count"), "branch_id", "left").select(
        "branch_id", "period_month", F.col("peak.patients").alias("peak_patients"), F.timestamp_micros(-F.col("peak.earliest")).alias("peak_at"), "bed_count"
    )


PEAK_INPATIENTS_SQL = "WITH" + STAYS_CTE + """,
s AS (SELECT a.branch_id, a.admission_at AS came, COALESCE(c.discharge_at,
             (SELECT min(l.admission_at) FROM admissions l WHERE l.patient_id = a.patient_id AND l.admission_at > a.admission_at),
             TIMESTAMPTZ '2999-01-01 00:00:00+00') AS went
      FROM admissions a LEFT JOIN stays c ON c.admission_id = a.admission_id),
m AS (SELECT branch_id, timezone('UTC', CAST(unnest(generate_series(DATE '2025-01-01', DATE '2026-06-01', INTERVAL 1 MONTH)) AS TIMESTAMP)) AS moment
      FROM (SELECT DISTINCT branch_id FROM admissions)),
i AS (SELECT * FROM m UNION
      SELECT branch_id, came FROM s WHERE came >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND came < TIMESTAMPTZ '2026-07-01 00:00:00+00'),
c AS (SELECT i.branch_id, i.moment, count(s.came) AS patients FROM i LEFT JOIN s ON s.branch_id = i.branch_id AND s.came <= i.moment AND s.went > i.moment
      GROUP BY 1, 2),
p AS (SELECT branch_id, CAST(date_trunc('month', timezone('UTC', moment)) AS DATE) AS period_month, max(patients) AS peak_patients,
             arg_max(moment, (patients, -epoch_us(moment))) AS peak_at FROM c GROUP BY 1, 2)
SELECT p.*, b.bed_count FROM p LEFT JOIN hospital_branches b USING (branch_id)"""
