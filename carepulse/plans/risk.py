"""Readmission risk of recent discharges, read from a table of rates learned on earlier stays.

A patient's earlier admissions are what tells readmissions apart, so the model is a table: for each number of
admissions in the 30 days, the half year and the whole time before a stay, how often such stays were followed by a
readmission.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.functions.exprs import AS_OF, as_date, utc_date, utc_midnight
from carepulse.operators.stays import stays as stays_of
from carepulse.plans.readmissions import readmission_pairs
from carepulse.session import job_dir
from carepulse.sources.files import write_csv
from carepulse.sources.tables import Tables, tables_of

#: Factor and the last count it tells apart; higher counts share a level.
FACTORS = {"admissions_30d": 3, "admissions_180d": 6, "admissions_before": 8}
#: Days back that each factor looks; None is the whole history.
LOOKBACK_DAYS = {"admissions_30d": 30, "admissions_180d": 180, "admissions_before": None}
#: Weight of the average rate in each level, in stays.
SMOOTHING = 20


def with_factors(admissions: DataFrame, stays: DataFrame) -> DataFrame:
    """``stays`` with the number of the patient's admissions on the days before each stay.

    Admissions are counted per patient and day first, so the window holds at most one row per day of a patient. A stay
    recorded as discharged before it began is measured from its discharge.
    """
    stays = stays.withColumn("day", F.least(utc_date("admission_at"), utc_date("discharge_at")))
    days = admissions.select("patient_id", utc_date("admission_at").alias("day"), F.lit(1).alias("n")).unionByName(
        stays.select("patient_id", "day", F.lit(0).alias("n"))
    ).groupBy("patient_id", "day").agg(F.sum("n").alias("n"))
    by_day = Window.partitionBy("patient_id").orderBy(F.unix_date("day"))
    for factor, top in FACTORS.items():
        back = LOOKBACK_DAYS[factor]
        earlier = by_day.rangeBetween(Window.unboundedPreceding if back is None else -back, -1)
        days = days.withColumn(factor, F.least(F.coalesce(F.sum("n").over(earlier), F.lit(0)), F.lit(top)).cast("int"))
    return stays.join(days.drop("n"), ["patient_id", "day"])


def learned_rates(t: Tables, before: dt.date) -> DataFrame:
    """Readmission rate of each combination of factor levels, from what was known when ``before`` began.

    Only stays whose thirty days were over by then count. The table has at most one row per combination of levels.
    """
    known = utc_midnight(before)
    past = t.admissions.filter(F.col("admission_at") < F.lit(known))
    discharges = t.discharges.filter((F.col("created_at") < F.lit(known)) & (F.col("discharge_at") < F.lit(known)))
    stays = stays_of(past, discharges, with_los=False).filter(F.col("discharge_at") < F.lit(known - dt.timedelta(days=31)))
    stays = stays.select("admission_id", "patient_id", "admission_at", "discharge_at")
    pairs = readmission_pairs(Tables(t.spark, t.root, {"admissions": past, "discharges": discharges}), stays=stays)
    followed = pairs.select(F.col("previous_admission_id").alias("admission_id"), F.lit(1).alias("followed"))
    levels = (
        with_factors(past, stays)
        .join(followed, "admission_id", "left")
        .groupBy(*FACTORS)
        .agg(F.count("*").alias("stays"), F.count("followed").alias("readmitted"))
    )
    everyone = Window.partitionBy()
    average = F.sum("readmitted").over(everyone) / F.sum("stays").over(everyone)
    return levels.withColumn("average_risk", average).withColumn(
        "risk", (F.col("readmitted") + SMOOTHING * F.col("average_risk")) / (F.col("stays") + SMOOTHING)
    )


def readmission_risk(
    spark: SparkSession, source, score_from=dt.date(2026, 4, 1), as_of=AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Risk of a readmission within thirty days for each stay discharged from ``score_from`` to ``as_of``.

    The learned rates are written as a CSV file, one line per combination of factor levels, and scores are looked up
    there. A combination never seen before gets the average rate; without any earlier stays every risk is 0.
    """
    t = tables_of(spark, source)
    first, last = as_date(score_from), as_date(as_of)
    rates = write_csv(learned_rates(t, first), f"{job_dir(spark, 'readmission_risk', out_dir)}/model.csv", list(FACTORS))
    average = rates.agg(F.max("average_risk")).first()[0] or 0.0
    recent = stays_of(t.admissions, t.discharges, with_los=False).filter(
        utc_date("discharge_at").between(F.lit(first), F.lit(last))
    )
    scored = with_factors(t.admissions, recent.select("admission_id", "patient_id", "admission_at", "discharge_at"))
    return scored.join(F.broadcast(rates.select(*FACTORS, "risk")), list(FACTORS), "left").select(
        "admission_id", "patient_id", "discharge_at", F.coalesce("risk", F.lit(average)).alias("risk")
    )
