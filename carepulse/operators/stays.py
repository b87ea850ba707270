"""Stays: admissions joined to their current discharge.

The discharge feed carries corrections: a later row (by ``created_at``, ties by the larger
``discharge_id``) replaces an earlier one for the same admission. Both the ranking window and the join
with admissions are keyed by ``admission_id``, so the shuffle of the discharges is shared by the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.exprs import los_days

DISCHARGE_COLUMNS = ("discharge_id", "admission_id", "discharge_at", "outcome_id", "outcome_code", "created_at")


def current_discharges(discharges: DataFrame) -> DataFrame:
    """One row per admission_id: its discharges row with the latest created_at, ties larger discharge_id."""
    latest_first = Window.partitionBy("admission_id").orderBy(F.col("created_at").desc(), F.col("discharge_id").desc())
    return (
        discharges.filter(F.col("admission_id").isNotNull())
        .withColumn("_rank", F.row_number().over(latest_first))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def of_admissions(records: DataFrame, admissions: DataFrame) -> DataFrame:
    """The ``records`` (discharges, procedures, bills) that belong to one of ``admissions``."""
    return records.join(admissions.select("admission_id"), "admission_id", "left_semi")


def stays(admissions: DataFrame, discharges: DataFrame, with_los: bool = True) -> DataFrame:
    """Admissions with their current discharge (inner join); ``los_days`` added when asked."""
    current = current_discharges(discharges).select("admission_id", "discharge_id", "discharge_at", "outcome_code")
    joined = admissions.join(current, "admission_id")
    return joined.withColumn("los_days", los_days()) if with_los else joined


def admissions_with_discharge(admissions: DataFrame, discharges: DataFrame) -> DataFrame:
    """All admissions, with the current discharge columns when there is one (left join)."""
    current = current_discharges(discharges).select("admission_id", "discharge_id", "discharge_at", "outcome_code")
    return admissions.join(current, "admission_id", "left").withColumn("los_days", los_days())
