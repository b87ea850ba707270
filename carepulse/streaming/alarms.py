"""Bed and ICU alarms that start and end only after several readings in a row.

The job keeps the latest reading of every branch and hour, and a table of alarms. Whether an alarm is on at some time
depends on earlier readings only, and every start or end of an alarm settles it. So a batch works out anew, for each
branch, what follows the last start or end before its earliest reading, and replaces the alarms from there on. Late and
corrected readings therefore change the alarms of their own time, and a batch that is repeated after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.functions.exprs import pct
from carepulse.streaming.feeds import feed_stream, run_until_drained
from carepulse.streaming.tables import id_block, merge_partitions, read_table

ALARMS = "branch_id bigint, resource string, started_at timestamp, ended_at timestamp, peak_pct double"
KEY = ["branch_id", "resource"]
#: Branches whose alarms lie in one partition of the alarm table.
BRANCHES_PER_BLOCK = 1000


def alarm_periods(readings: DataFrame, in_a_row: int = 3) -> DataFrame:
    """Alarms in ``readings(branch_id, resource, at, value_pct, high, known)``.

    An alarm starts at the last of ``in_a_row`` successive high readings and ends at the last of as many that are not
    high. ``known`` says whether an alarm is on from that reading, where this was found before, and is null elsewhere.
    """
    in_order = Window.partitionBy(*KEY).orderBy("at")
    last_few = in_order.rowsBetween(1 - in_a_row, 0)
    enough = F.count("*").over(last_few) == in_a_row
    settled = F.coalesce(
        "known",
        F.when(enough & F.min("high").over(last_few), True).when(enough & ~F.max("high").over(last_few), False),
    )
    on = F.coalesce(F.last("settled", ignorenulls=True).over(in_order), F.lit(False))
    before = F.coalesce(F.lag("on").over(in_order), F.lit(False))
    return (
        readings.withColumn("settled", settled)
        .withColumn("on", on)
        .withColumn("before", before)
        .withColumn("alarm", F.count_if(F.col("on") & ~F.col("before")).over(in_order))
        .filter(F.col("on") | F.col("before"))
        .groupBy(*KEY, "alarm")
        .agg(
            F.min("at").alias("started_at"),
            F.max(F.when(~F.col("on"), F.col("at"))).alias("ended_at"),
            F.max("value_pct").alias("peak_pct"),
        )
        .drop("alarm")
    )


def branch_readings(census: DataFrame) -> DataFrame:
    """Whole-branch census rows with a valid hour, their time as ``at`` and its month."""
    at = F.timestamp_add("HOUR", F.col("record_hour"), F.col("record_date").cast("timestamp"))
    return census.filter(F.col("department_id").isNull() & F.col("record_hour").between(0, 23)).select(
        "branch_id", at.alias("at"), F.trunc("record_date", "month").alias("month"),
        F.struct("created_at", "allocation_id", "beds_occupied", "icu_occupied").alias("reading"),
    )


def latest_readings(existing: DataFrame | None, rows: DataFrame) -> DataFrame:
    """One reading per branch and hour: the latest ``created_at``, ties by the larger ``allocation_id``."""
    rows = rows if existing is None else existing.unionByName(rows)
    return rows.groupBy("branch_id", "at", "month").agg(F.max("reading").alias("reading"))


def occupancy_readings(readings: DataFrame, branches: DataFrame, bed_threshold: float, icu_threshold: float) -> DataFrame:
    """Bed and ICU percentages of ``readings``; a branch has none for a capacity of 0."""
    capacities = branches.select("branch_id", "bed_count", "icu_beds")

    def of(resource: str, occupied: str, capacity: str, threshold: float):
        value = pct(F.col(f"reading.{occupied}"), capacity)
        return F.struct(F.lit(resource).alias("resource"), value.alias("value_pct"), (value >= threshold).alias("high"))

    kinds = F.array(of("bed", "beds_occupied", "bed_count", bed_threshold), of("icu", "icu_occupied", "icu_beds", icu_threshold))
    return readings.join(capacities, "branch_id").select("branch_id", "at", F.inline(kinds)).filter(F.col("value_pct").isNotNull())


def run_capacity_alarms(
    spark: SparkSession, landing: str, branches: DataFrame, target: str, checkpoint: str, bed_threshold: float = 85,
    icu_threshold: float = 90, files_per_trigger: int | None = None,
) -> DataFrame:
    """Maintain the alarm table at ``target`` from the census landing folder; returns the alarms.

    ``ended_at`` is null while an alarm lasts. ``<target>_readings`` holds the latest reading of each branch and hour.
    """
    resources = F.explode(F.array(F.lit("bed"), F.lit("icu"))).alias("resource")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = branch_readings(batch).checkpoint()
        merge_partitions(spark, f"{target}_readings", rows, "month", latest_readings)
        changed = rows.groupBy("branch_id").agg(F.min("at").alias("first_change")).select("*", resources)
        alarms = read_table(spark, target)
        if alarms is None:
            alarms = spark.createDataFrame([], f"{ALARMS}, active boolean")
        turns = F.inline(F.array(F.struct(F.col("started_at").alias("at"), F.lit(True).alias("on")), F.struct(F.col("ended_at").alias("at"), F.lit(False).alias("on"))))
        settled = (
            alarms.filter("active").join(changed, KEY).select(*KEY, "first_change", turns).filter(F.col("at") < F.col("first_change"))
            .groupBy(*KEY).agg(F.max(F.struct("at", "on")).alias("since"))
        )
        replaced = changed.join(settled, KEY, "left").select(*KEY, "since", id_block("branch_id", BRANCHES_PER_BLOCK).alias("block")).checkpoint()
        readings = read_table(spark, f"{target}_readings")
        if readings is None:
            return
        earliest = replaced.agg(F.min(F.coalesce("since.at", F.lit("1970-01-01").cast("timestamp")))).first()[0]
        readings = readings.filter(F.col("month") >= F.trunc(F.lit(earliest).cast("timestamp"), "month"))
        following = (
            occupancy_readings(readings, branches, bed_threshold, icu_threshold)
            .join(replaced, KEY)
            .filter(F.col("since").isNull() | (F.col("at") >= F.col("since.at")))
            .withColumn("known", F.when(F.col("at") == F.col("since.at"), F.col("since.on")))
        )
        found = alarm_periods(following).select("*", F.lit(True).alias("active"), id_block("branch_id", BRANCHES_PER_BLOCK).alias("block"))

        def combine(existing, updates):
            if existing is None:
                return found
            since = updates.select(*KEY, F.coalesce("since.at", F.lit("0001-01-01").cast("timestamp")).alias("since"))
            kept = existing.join(since, KEY, "left").filter(F.col("since").isNull() | (F.col("started_at") < F.col("since")))
            return kept.drop("since").unionByName(found)

        merge_partitions(spark, target, replaced, "block", combine, deletes=True)

    stream = feed_stream(spark, "resource_allocation", landing, files_per_trigger)
    run_until_drained(stream.writeStream.foreachBatch(upsert), checkpoint)
    table = read_table(spark, target)
    if table is None:
        return spark.createDataFrame([], ALARMS)
    return table.filter("active").select(*KEY, "started_at", "ended_at", "peak_pct")
