"""Departments against the network's case mix, and periods of unusual emergency load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.functions.exprs import utc_date
from carepulse.operators.stays import stays as stays_of
from carepulse.plans.sql_parts import STAYS_CTE
from carepulse.plans.views import branch_names
from carepulse.sources.tables import tables_of


def case_mix_adjusted_stay(spark: SparkSession, source) -> DataFrame:
    """Mean stay of each branch's departments beside the mean that the network needs for the same cases.

    Cases are alike in department code, admission type and diagnosis category. Stays are summed per department and
    kind of case first; the network's means come from those sums, not from the stays.
    """
    t = tables_of(spark, source)
    departments = t.departments.select("department_id", F.col("name").alias("department_name"), "code")
    kind = ["code", "kind_of_admission", "diagnosis_category_id"]
    sums = (
        stays_of(t.admissions, t.discharges)
        .groupBy("branch_id", "department_id", F.lower(F.trim("admission_type")).alias("kind_of_admission"), "diagnosis_category_id")
        .agg(F.count("*").alias("n"), F.sum("los_days").alias("days"))
        .join(departments, "department_id")
        .join(branch_names(t), "branch_id")
    )
    alike = Window.partitionBy(*kind)
    return (
        sums.withColumn("expected", F.col("n") * F.sum("days").over(alike) / F.sum("n").over(alike))
        .groupBy("branch_id", "branch_name", "department_id", "department_name")
        .agg(F.sum("n").alias("stays"), F.sum("days").alias("days"), F.sum("expected").alias("expected"))
        .select(
            "branch_id", "branch_name", "department_id", "department_name", "stays",
            (F.col("days") / F.col("stays")).alias("alos_days"), (F.col("expected") / F.col("stays")).alias("expected_alos_days"),
            (F.col("days") / F.nullif("expected", F.lit(0.0))).alias("los_index"),
        )
    )


CASE_MIX_ADJUSTED_STAY_SQL = "WITH" + STAYS_CTE + """,
known AS (SELECT s.*, b.name AS branch_name, d.name AS department_name,
                 avg(s.los) OVER (PARTITION BY d.code, lower(trim(s.admission_type)), a.diagnosis_category_id) AS expected
          FROM stays s JOIN admissions a USING (admission_id) JOIN hospital_branches b ON b.branch_id = s.branch_id
          JOIN departments d ON d.department_id = s.department_id)
SELECT branch_id, branch_name, department_id, department_name, count(*) AS stays, avg(los) AS alos_days,
       avg(expected) AS expected_alos_days, avg(los) / NULLIF(avg(expected), 0) AS los_index
FROM known GROUP BY 1, 2, 3, 4"""


def emergency_surge_periods(spark: SparkSession, source, usual_share_pct: int = 95) -> DataFrame:
    """Runs of consecutive days on which a branch took in more emergency patients than on 95% of its days.

    The windows run over one row per branch and day.
    """
    t = tables_of(spark, source)
    days = (
        t.admissions.filter(F.col("admission_type") == "Emergency")
        .groupBy("branch_id", utc_date("admission_at").alias("day"))
        .agg(F.count("*").alias("n"))
    )
    branch = Window.partitionBy("branch_id")
    up_to_n = branch.orderBy("n").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    usual = F.count("*").over(up_to_n) * 100 >= F.count("*").over(branch) * usual_share_pct
    surges = (
        days.withColumn("usual", usual)
        .withColumn("usual_max", F.min(F.when(F.col("usual"), F.col("n"))).over(branch))
        .filter(F.col("n") > F.col("usual_max"))
        .withColumn("run", F.date_sub("day", F.row_number().over(branch.orderBy("day"))))
    )
    return surges.groupBy("branch_id", "run", "usual_max").agg(
        F.min("day").alias("period_start"), F.max("day").alias("period_end"), F.count("*").alias("surge_days"),
        F.sum("n").alias("emergency_admissions"), F.max("n").alias("peak_admissions"),
    ).select(
        "branch_id", "period_start", "period_end", "surge_days", "emergency_admissions", "peak_admissions", "usual_max"
    )


EMERGENCY_SURGE_PERIODS_SQL = """
WITH d AS (SELECT branch_id, CAST(timezone('UTC', admission_at) AS DATE) AS day, count(*) AS n FROM admissions
           WHERE admission_type = 'Emergency' GROUP BY 1, 2),
u AS (SELECT branch_id, min(n) AS usual_max FROM d
      WHERE (SELECT count(*) FROM d x WHERE x.branch_id = d.branch_id AND x.n <= d.n) * 100
            >= 95 * (SELECT count(*) FROM d x WHERE x.branch_id = d.branch_id) GROUP BY 1),
s AS (SELECT d.*, usual_max FROM d JOIN u USING (branch_id) WHERE n > usual_max),
starts AS (SELECT *, CASE WHEN lag(day) OVER w = day - 1 THEN 0 ELSE 1 END AS first FROM s WINDOW w AS (PARTITION BY branch_id ORDER BY day)),
runs AS (SELECT *, sum(first) OVER (PARTITION BY branch_id ORDER BY day) AS run FROM starts)
SELECT branch_id, min(day) AS period_start, max(day) AS period_end, count(*) AS surge_days, CAST(sum(n) AS BIGINT) AS emergency_admissions,
       max(n) AS peak_admissions, usual_max
FROM runs GROUP BY branch_id, run, usual_max"""
