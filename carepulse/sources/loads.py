"""Loads into existing tables: insert-if-absent by natural key, and appends that assign serial keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.session import checkpoint_root
from carepulse.streaming.tables import read_table

#: Natural key of each reference table for insert-if-absent loads, and the id that breaks ties
#: between feed rows with the same natural key (the smallest wins). Rows whose natural key has a null
#: part are matched by that id instead, so a repeated load never inserts them twice.
NATURAL_KEYS: dict[str, tuple[tuple[str, ...], str]] = {
    "hospital_branches": (("branch_id",), "branch_id"),
    "departments": (("branch_id", "code"), "department_id"),
    "outcomes": (("code",), "outcome_id"),
    "procedure_codes": (("procedure_code",), "procedure_code"),
    "doctors": (("employee_id",), "doctor_id"),
    "patients": (("external_id",), "patient_id"),
}


#: Column defaults applied on load: capacities and flags default to 0 / false, money to 0 and the
#: currency to INR; created_at defaults to the load time.
DEFAULTS: dict[str, dict[str, object]] = {
    "hospital_branches": {"bed_count": 0, "icu_beds": 0, "ventilator_count": 0},
    "departments": {"bed_count": 0, "is_critical_care": False},
    "billing": {"insurance_amount": 0, "currency": "INR"},
    "doctor_schedules": {"is_booked": False},
}


def with_defaults(table: str, rows: DataFrame, load_time) -> DataFrame:
    """Fill nulls with the column defaults of ``table`` and a missing created_at with ``load_time``."""
    for column, value in {**DEFAULTS.get(table, {}), "created_at": load_time}.items():
        if column in rows.columns:
            rows = rows.withColumn(column, F.coalesce(F.col(column), F.lit(value).cast(rows.schema[column].dataType)))
    return rows


def load_if_empty(spark: SparkSession, target_path: str, rows: DataFrame) -> bool:
    """Write ``rows`` to the table at ``target_path`` only when it holds no rows yet; True if written."""
    existing = read_table(spark, target_path)
    if existing is not None and not existing.isEmpty():
        return False
    rows.write.mode("append").parquet(target_path)
    return True


def rows_to_insert(target: DataFrame, feed: DataFrame, keys: tuple[str, ...], tie: str) -> DataFrame:
    """Feed rows whose natural key is absent from the target, one per key (the smallest ``tie``)."""
    feed = feed.select(*target.columns)
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    first = Window.partitionBy(*keys).orderBy(F.col(tie).asc())
    keyed = (
        feed.filter(complete)
        .withColumn("_n", F.row_number().over(first))
        .filter(F.col("_n") == 1)
        .drop("_n")
        .join(target.select(*keys), list(keys), "left_anti")
    )
    unkeyed = feed.filter(~complete).join(target.select(tie), [tie], "left_anti")
    return keyed.unionByName(unkeyed).select(*target.columns)


def insert_if_absent(spark: SparkSession, table: str, target_path: str, feed: DataFrame) -> DataFrame:
    """Append to the parquet table at ``target_path`` the feed rows whose natural key it lacks.

    Existing rows are never changed, so a repeated load appends nothing. The new rows are checkpointed
    before the append so the anti join reads the table as it was before this load. Returns the table
    after the load.
    """
    keys, tie = NATURAL_KEYS[table]
    checkpoint_root(spark)
    target = spark.read.parquet(target_path)
    new_rows = rows_to_insert(target, feed, keys, tie).checkpoint()
    if not new_rows.isEmpty():
        new_rows.write.mode("append").parquet(target_path)
    return spark.read.parquet(target_path)


def append_with_serial_keys(
    spark: SparkSession,
    admissions_path: str,
    discharges_path: str,
    batch: DataFrame,
    batch_discharges: DataFrame,
    natural_key: tuple[str, ...] = ("patient_id", "admission_at"),
    order: tuple[str, ...] = ("admission_at", "patient_id"),
) -> DataFrame:
    """Append keyless admissions with ids after the table's maximum and attach their discharges.

    ``batch`` has the admission columns without ``admission_id`` (plus optional extra ordering columns
    named in ``order``); ``batch_discharges`` has the discharge columns without ``admission_id`` and
    carries ``natural_key`` to find its admission. Admissions whose natural key is already in the table
    are skipped, so a batch loaded twice is not appended twice. Their discharges are looked for all the same:
    a load that stopped after writing the admissions is completed by running it again.

    Ids are M + 1, M + 2, ... in ``order``: the batch is range-sorted across partitions, each partition
    numbers its rows, and each partition's offset is the row count of the partitions before it (one small
    row per partition); no single-partition window is involved.
    """
    checkpoint_root(spark)
    target = spark.read.parquet(admissions_path)
    columns = [c for c in target.columns if c != "admission_id"]
    fresh = batch.join(target.select(*natural_key), list(natural_key), "left_anti")
    top = target.agg(F.coalesce(F.max("admission_id"), F.lit(0)).alias("m")).first()["m"]
    numbered = (
        fresh.orderBy(*order)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mid"))
        .checkpoint()
    )
    sizes = numbered.groupBy("_part").agg(F.count("*").alias("n"), F.min("_mid").alias("first")).orderBy("_part").collect()
    offsets, running = [], 0
    for part in sizes:
        offsets.append((part["_part"], part["first"], running))
        running += part["n"]
    offset_df = spark.createDataFrame(offsets, "_part int, first long, offset long")
    keyed = numbered.join(F.broadcast(offset_df), "_part").withColumn(
        "admission_id", F.lit(int(top)) + F.col("offset") + (F.col("_mid") - F.col("first")) + F.lit(1)
    )
    new_admissions = keyed.select("admission_id", *columns).checkpoint()
    discharges = spark.read.parquet(discharges_path)
    new_admissions.write.mode("append").parquet(admissions_path)
    appended = spark.read.parquet(admissions_path).select("admission_id", *natural_key)
    attached = (
        batch_discharges.join(appended, list(natural_key))
        .select(*discharges.columns)
        .join(discharges.select("admission_id", "discharge_id"), ["admission_id", "discharge_id"], "left_anti")
        .select(*discharges.columns)
        .checkpoint()
    )
    attached.write.mode("append").parquet(discharges_path)
    per_admission = attached.groupBy("admission_id").agg(F.count("*").alias("discharge_rows"))
    return new_admissions.join(per_admission, "admission_id", "left").select(
        "patient_id", "admission_at", F.col("admission_id").alias("new_admission_id"),
        F.coalesce("discharge_rows", F.lit(0)).alias("discharge_rows"),
    )
