"""Doctors' rosters: slots that cannot both be kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.sources.tables import tables_of

TIME_OF_DAY = r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$"
DAY_SECONDS = 86_400


def seconds_of_day(text: str) -> Column:
    """Seconds since midnight of an ``HH:MM:SS`` text; null for anything else."""
    part = lambda i: F.split(text, ":")[i].cast("int")
    return F.when(F.col(text).rlike(TIME_OF_DAY), part(0) * 3600 + part(1) * 60 + part(2))


def doctor_slot_conflicts(spark: SparkSession, source) -> DataFrame:
    """Times for which a doctor is scheduled more than once: linked overlapping slots as one conflict.

    In order of their start, a slot continues a conflict if it begins before the latest end so far, which also finds slots
    that lie inside an earlier one or are linked only through others. No two slots are ever paired.
    """
    slots = tables_of(spark, source).doctor_schedules.select(
        "doctor_id", "slot_date", "is_booked", seconds_of_day("slot_start").alias("begin"), seconds_of_day("slot_end").alias("end")
    ).filter("begin IS NOT NULL AND end IS NOT NULL")
    at = lambda seconds: F.timestamp_add("SECOND", seconds, F.col("slot_date").cast("timestamp"))
    next_day = F.when(F.col("end") <= F.col("begin"), DAY_SECONDS).otherwise(0)
    slots = slots.select("doctor_id", "is_booked", at(F.col("begin")).alias("starts"), at(F.col("end") + next_day).alias("ends"))
    in_order = Window.partitionBy("doctor_id").orderBy("starts", "ends")
    latest_end = F.max("ends").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("starts") >= latest_end, F.lit(True))
    return (
        slots.withColumn("apart", apart)
        .withColumn("conflict", F.count_if("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doctor_id", "conflict")
        .agg(
            F.min("starts").alias("conflict_start"), F.max("ends").alias("conflict_end"), F.count("*").alias("slots"),
            F.count_if("is_booked").alias("booked_slots"),
        )
        .filter("slots > 1")
        .drop("conflict")
    )


DOCTOR_SLOT_CONFLICTS_SQL = """
WITH t AS (SELECT *, timezone('UTC', slot_date + CAST(slot_start AS TIME)) AS starts,
                  timezone('UTC', slot_date + CAST(slot_end AS TIME) + CASE WHEN slot_end <= slot_start THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END) AS ends
           FROM doctor_schedules
           WHERE regexp_full_match(slot_start, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
             AND regexp_full_match(slot_end, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')),
f AS (SELECT DISTINCT doctor_id, starts AS conflict_start FROM t
      WHERE NOT EXISTS (SELECT 1 FROM t e WHERE e.doctor_id = t.doctor_id AND e.starts < t.starts AND e.ends > t.starts))
SELECT t.doctor_id, f.conflict_start, max(t.ends) AS conflict_end, count(*) AS slots, count(*) FILTER (WHERE t.is_booked) AS booked_slots
FROM t ASOF JOIN f ON f.doctor_id = t.doctor_id AND t.starts >= f.conflict_start
GROUP BY 1, 2 HAVING count(*) > 1"""
