"""Admission counts and census alerts, kept up to date from feeds whose rows may be late or sent again.

Each job keeps the rows it has seen in a table keyed by their ids and partitioned by month. A micro-batch adds
its new rows, then computes the branch-days it touches anew from that table and merges them into the result. So
a row counts once, whatever its age, and repeating a batch after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.functions.exprs import pct
from carepulse.plans.moving import with_moving_average
from carepulse.streaming.feeds import feed_stream, run_until_drained
from carepulse.streaming.tables import append_if_absent, merge_partitions, read_table, touched_blocks


def touched_days(spark: SparkSession, path: str, batch: DataFrame, key: str, day: str) -> DataFrame:
    """Add ``batch`` to the rows seen at ``path``; return all rows of the branch-days it touches."""
    batch = batch.withColumn("month", F.trunc(day, "month")).checkpoint()
    append_if_absent(spark, path, batch, [key], "month")
    seen = read_table(spark, path)
    if seen is None:
        return batch
    days = batch.select("branch_id", day).distinct()
    return seen.filter(F.col("month").isin(touched_blocks(batch, "month"))).join(days, ["branch_id", day], "left_semi")


def run_admission_counts(
    spark: SparkSession, landing: str, target: str, checkpoint: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Drain the admissions landing folder into the counts table at ``target``; returns the table.

    ``<target>_seen`` holds the ids that were counted.
    """

    def combine(existing, changed):
        if existing is None:
            return changed
        return existing.join(changed, ["branch_id", "admission_date"], "left_anti").unionByName(changed)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("admission_id", "branch_id", F.to_date("admission_at").alias("admission_date"))
        counted = touched_days(spark, f"{target}_seen", rows, "admission_id", "admission_date")
        counts = counted.groupBy("branch_id", "admission_date", "month").agg(F.count("*").alias("admissions"))
        merge_partitions(spark, target, counts.checkpoint(), "month", combine)

    run_until_drained(feed_stream(spark, "admissions", landing, files_per_trigger).writeStream.foreachBatch(upsert), checkpoint)
    table = read_table(spark, target)
    if table is None:
        return spark.createDataFrame([], "branch_id bigint, admission_date date, admissions bigint")
    return table.select("branch_id", "admission_date", "admissions")


def run_census_alerts(
    spark: SparkSession, landing: str, branches: DataFrame, target: str, checkpoint: str, threshold: float = 85,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Maintain the alert table: a branch-day is listed while its mean occupancy is >= threshold.

    The table holds one row per alerting branch-day; when a branch-day's mean falls below the threshold
    its row is deleted (a month left without alerts keeps an inactive marker row). ``<target>_seen`` holds
    the readings that were counted. The returned DataFrame lists the alerts.
    """

    def combine(existing, groups):
        current = groups.filter(F.col("value_pct") >= threshold).select(
            "branch_id", "record_date", "value_pct", F.lit(float(threshold)).alias("threshold_pct"),
            F.lit(True).alias("active"), "month",
        )
        if existing is None:
            return current
        return existing.join(groups, ["branch_id", "record_date"], "left_anti").unionByName(current)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("allocation_id", "branch_id", "record_date", "beds_occupied")
        readings = touched_days(spark, f"{target}_seen", rows, "allocation_id", "record_date")
        days = (
            readings.join(branches.select("branch_id", "bed_count"), "branch_id")
            .groupBy("branch_id", "record_date", "month")
            .agg(F.avg(pct("beds_occupied", "bed_count")).alias("value_pct"))
        )
        merge_partitions(spark, target, days.checkpoint(), "month", combine, deletes=True)

    stream = feed_stream(spark, "resource_allocation", landing, files_per_trigger)
    run_until_drained(stream.writeStream.foreachBatch(upsert), checkpoint)
    table = read_table(spark, target)
    if table is None:
        return spark.createDataFrame([], "branch_id bigint, record_date date, value_pct double, threshold_pct double")
    return table.filter("active").select("branch_id", "record_date", "value_pct", "threshold_pct")


def run_occupancy_average(
    spark: SparkSession, landing: str, branches: DataFrame, target: str, checkpoint: str, threshold: float = 85,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Maintain each branch's daily occupancy and its 7-row moving average; returns the table.

    ``<target>_seen`` holds the readings, ``<target>_daily`` one unrounded mean per branch-day. A changed day also
    changes the averages of the up to six rows that follow it, whatever their dates. They are found in the daily
    table, which is small beside the readings, and only the affected rows are merged into the result.
    """
    key = ["branch_id", "record_date"]

    def combine(existing, changed):
        return changed if existing is None else existing.join(changed, key, "left_anti").unionByName(changed)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("allocation_id", "branch_id", "record_date", "beds_occupied")
        days = (
            touched_days(spark, f"{target}_seen", rows, "allocation_id", "record_date")
            .join(branches.select("branch_id", F.col("name").alias("branch_name"), "bed_count"), "branch_id")
            .groupBy("branch_id", "branch_name", "record_date", "month")
            .agg(F.avg(pct("beds_occupied", "bed_count")).alias("daily"))
            .checkpoint()
        )
        merge_partitions(spark, f"{target}_daily", days, "month", combine)
        daily = read_table(spark, f"{target}_daily")
        if daily is None:
            return
        touched = days.select(*key, F.lit(True).alias("touched"))
        last_seven = Window.partitionBy("branch_id").orderBy("record_date").rowsBetween(-6, 0)
        daily = daily.join(touched, key, "left").withColumn("affected", F.max("touched").over(last_seven))
        averages = with_moving_average(daily, threshold, "month", "affected").filter("affected").drop("affected")
        merge_partitions(spark, target, averages.checkpoint(), "month", combine)

    stream = feed_stream(spark, "resource_allocation", landing, files_per_trigger)
    run_until_drained(stream.writeStream.foreachBatch(upsert), checkpoint)
    table = read_table(spark, target)
    if table is None:
        return spark.createDataFrame(
            [], "branch_id bigint, branch_name string, record_date date, occupancy_pct double, moving_avg_7d double, above_threshold boolean"
        )
    return table.drop("month")
