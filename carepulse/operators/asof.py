"""Forward as-of pairing of discharges with the same patient's next admission.

For every stay, the next admission is the same patient's admission (other than the stay itself) with the
earliest ``admission_at`` strictly after the stay's ``discharge_at``; ties go to the smaller admission_id.

Plan, skew-proof for any patient size:

1. Admissions and discharges become one event stream, range-partitioned on (patient, time, kind, id)
   with admissions sorted before discharges at the same instant, so "strictly after" holds. Range
   partitioning splits a patient with very many events over several partitions by time; the partition
   number is materialised with a checkpoint to the shared checkpoint folder.
2. Inside each partition, one linear window pass (newest first, ``last(..., ignorenulls)`` over
   ``unboundedPreceding .. -1``) finds every event's nearest later admission; a second pass carries the
   admission that follows that one, used when a stay's own admission lies after its discharge.
3. A stay whose patient continues into later partitions may find its next admission there. Each
   partition's carry, the first two admissions of its last patient in later partitions, comes from a
   window over a table of at most three rows per partition; the carry table has one row per partition
   and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.exprs import MICROS_PER_DAY
from carepulse.session import checkpoint_root

ORDER = ("patient_id", "ts", "kind", "event_id")


def _event_stream(admissions: DataFrame, stays: DataFrame) -> DataFrame:
    admission_events = admissions.select(
        "patient_id", F.col("admission_at").alias("ts"), F.lit(0).alias("kind"), F.col("admission_id").alias("event_id")
    )
    discharge_events = stays.select(
        "patient_id", F.col("discharge_at").alias("ts"), F.lit(1).alias("kind"), F.col("admission_id").alias("event_id")
    )
    return admission_events.unionByName(discharge_events)


def _carries(ranged: DataFrame) -> DataFrame:
    """Per partition: the first two admissions of its last patient found in later partitions.

    Partitions are ranges of (patient, time), so every partition after ``p`` that starts with the last
    patient of ``p`` holds more of that patient. Each partition offers the first two admissions of its
    first patient; each partition also asks, for its last patient, for the nearest two offers of later
    partitions. Offers and asks form a table of at most three rows per partition, answered by a window
    per patient: the size is bounded by the partition count, not by the data.
    """
    admission = F.when(F.col("kind") == 0, F.struct("patient_id", "ts", "event_id"))
    ends = ranged.groupBy("pid").agg(
        F.min("patient_id").alias("first_patient"), F.max("patient_id").alias("last_patient"), F.min(admission).alias("m1")
    )
    # the partition's smallest admission belongs to its first patient only if that patient has one
    firsts = ends.filter(F.col("m1.patient_id") == F.col("first_patient")).select("pid", "m1")
    seconds = (
        ranged.filter(F.col("kind") == 0)
        .join(F.broadcast(firsts), "pid")
        .filter((F.col("patient_id") == F.col("m1.patient_id")) & (F.struct("patient_id", "ts", "event_id") > F.col("m1")))
        .groupBy("pid")
        .agg(F.min(F.struct("ts", "event_id")).alias("a2"))
    )
    first_two = firsts.join(seconds, "pid", "left").select(
        "pid", F.col("m1.patient_id").alias("patient_id"),
        F.explode(F.array(
            F.struct(F.lit(1).alias("n"), F.struct(F.col("m1.ts").alias("ts"), F.col("m1.event_id").alias("event_id")).alias("adm")),
            F.struct(F.lit(2).alias("n"), F.col("a2").alias("adm")),
        )).alias("o"),
    )
    offers = first_two.filter(F.col("o.adm").isNotNull()).select("pid", "patient_id", "o.n", "o.adm")
    asks = ends.select(
        "pid", F.col("last_patient").alias("patient_id"), F.lit(3).alias("n"),
        F.lit(None).cast("struct<ts: timestamp, event_id: bigint>").alias("adm"),
    )
    later = Window.partitionBy("patient_id").orderBy(F.col("pid").desc(), F.col("n").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rows = offers.unionByName(asks).withColumn("next_adm", F.last("adm", ignorenulls=True).over(later))
    nearest = F.last(F.when(F.col("adm").isNotNull(), F.struct("adm", "next_adm")), ignorenulls=True).over(later)
    return rows.withColumn("c", nearest).filter(F.col("n") == 3).select(
        "pid", F.col("patient_id").alias("carry_patient"), F.col("c.adm").alias("c1"), F.col("c.next_adm").alias("c2")
    )


def next_admission_within(
    admissions: DataFrame,
    stays: DataFrame,
    horizon_days: int = 31,
    partitions: int | None = None,
) -> DataFrame:
    """Each stay with its next admission when that lies less than ``horizon_days`` days after discharge.

    ``admissions`` needs admission_id, patient_id, admission_at; ``stays`` needs admission_id, patient_id,
    discharge_at. Returns stay_id, patient_id, discharge_at, next_admission_id, next_admission_at for the
    stays whose next admission is within the horizon; other stays are absent.
    """
    spark = admissions.sparkSession
    checkpoint_root(spark)
    events = _event_stream(admissions, stays)
    # without a number, adaptive execution merges small ranges, so that there are as many as the input needs
    ranged = (
        (events.repartitionByRange(partitions, *ORDER) if partitions else events.repartitionByRange(*ORDER))
        .withColumn("pid", F.spark_partition_id())
        .checkpoint()
    )
    carries = _carries(ranged)

    newest_first = (
        Window.partitionBy("pid")
        .orderBy(*[F.col(c).desc() for c in ORDER])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_admission = F.col("kind") == 0
    events = ranged.join(F.broadcast(carries), "pid", "left")
    own_patient = F.col("patient_id") == F.col("carry_patient")
    nearest = F.last(F.when(is_admission, F.struct("patient_id", "ts", "event_id")), ignorenulls=True).over(newest_first)
    events = events.withColumn("n1", nearest)
    # next admission after each admission event, within the partition or from the carry
    after = F.when(
        F.col("n1.patient_id") == F.col("patient_id"), F.struct(F.col("n1.ts").alias("ts"), F.col("n1.event_id").alias("event_id"))
    ).when(own_patient, F.col("c1"))
    events = events.withColumn("after", F.when(is_admission, after))
    candidates = F.last(
        F.when(is_admission, F.struct("patient_id", "ts", "event_id", "after")), ignorenulls=True
    ).over(newest_first)
    events = events.withColumn("n2", candidates)
    in_partition = F.col("n2.patient_id") == F.col("patient_id")
    first = F.when(in_partition, F.struct(F.col("n2.ts").alias("ts"), F.col("n2.event_id").alias("event_id"))).when(
        own_patient, F.col("c1")
    )
    first_after = F.when(in_partition, F.col("n2.after")).when(own_patient, F.col("c2"))
    chosen = F.when(first["event_id"] == F.col("event_id"), first_after).otherwise(first)
    found = (
        events.filter(F.col("kind") == 1)
        .select(
            F.col("event_id").alias("stay_id"), "patient_id", F.col("ts").alias("discharge_at"), chosen.alias("next")
        )
        .filter(F.col("next.event_id").isNotNull())
        .select(
            "stay_id", "patient_id", "discharge_at", F.col("next.event_id").alias("next_admission_id"),
            F.col("next.ts").alias("next_admission_at"),
        )
    )
    horizon_ok = (F.unix_micros("next_admission_at") - F.unix_micros("discharge_at")) < F.lit(horizon_days * MICROS_PER_DAY)
    return found.filter(horizon_ok)
