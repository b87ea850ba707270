"""Shuffled training shards in two passes.

The first pass scatters documents by seeded hashes: a document's shard is the one with the highest hash of
(shard, doc_id), so an added shard takes documents only into itself, and each shard is cut by row into as many
buckets as its size needs, so that they fit in memory even if one doc_id holds most rows. The second pass shuffles every bucket (Fisher-Yates) and writes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.llm.storage import stored
from carepulse.session import job_dir

#: Bytes counted for each record besides its text.
RECORD_BYTES = 16


def shard_columns(key: str, shards: int, seed: int = 23) -> dict:
    """``shard`` of ``shards`` and ``grown_shard`` of one more, both functions of the key and the shard count."""
    scores = [F.struct(F.xxhash64(F.lit(seed), F.lit(i), key).alias("score"), F.lit(i).alias("shard")) for i in range(shards + 1)]
    home = F.array_max(F.array(*scores[:-1]))
    return {"shard": home["shard"], "grown_shard": F.greatest(home, scores[-1])["shard"]}


def in_buckets(docs: DataFrame, shards: int, bucket_bytes: int, seed: int) -> DataFrame:
    """``docs`` as ``row``, with their shard, an ``order`` of each row's own and a ``bucket`` of about ``bucket_bytes``."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + RECORD_BYTES
    home = shard_columns("doc_id", shards, seed)
    sizes = docs.groupBy(home["shard"].alias("shard")).agg(F.sum(size)).collect()
    buckets = dict.fromkeys(range(shards), 1) | {shard: -(-size // bucket_bytes) for shard, size in sizes}
    numbered = docs.select(F.struct(*docs.columns).alias("row"), *[c.alias(n) for n, c in home.items()], F.monotonically_increasing_id().alias("at"))
    salted = numbered.withColumn("order", F.xxhash64(F.lit(seed + 1), "row.doc_id", "at")).drop("at")
    return salted.withColumn("bucket", F.pmod("order", F.array(*[F.lit(buckets[i]).cast("long") for i in range(shards)])[F.col("shard")]))


def write_shards(
    docs: DataFrame, out_dir: str, shards: int = 40, bucket_bytes: int = 16 << 20, seed: int = 23
) -> DataFrame:
    """Write ``docs`` as ``shards`` shuffled shards below ``out_dir`` and return them as stored.

    Adds ``shard`` (also the folder), ``grown_shard`` (the shard if there were one more), ``bucket`` and ``place`` (the
    record's bucket in its shard and place in that), and to the returned rows ``slot``, its place in the shard, without
    gaps from 0. Input columns of these names are replaced. Null and empty texts are records like any other, rows that
    repeat a doc_id share its shard, and a null doc_id counts as one more id. An empty table gives no files and no rows.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "grown_shard", "bucket", "place", "slot")
    record = F.struct(F.xxhash64(F.lit(seed + 2), "order").alias("order"), "row", "grown_shard")
    shuffled = (
        in_buckets(docs, shards, bucket_bytes, seed)
        .groupBy("shard", "bucket")
        .agg(F.collect_list(record).alias("records"))
        .select("shard", "bucket", F.posexplode(F.shuffle(F.sort_array("records"), seed)).alias("place", "record"))
        .select("record.row.*", "record.grown_shard", "bucket", "place", "shard")
    )
    shuffled.write.partitionBy("shard").parquet(out_dir)
    written = spark.read.schema(shuffled.schema).parquet(out_dir)
    sizes = written.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("bucket")) - F.col("n")
    offsets = stored(sizes.select("shard", "bucket", before.alias("slot")), "bucket-offsets")  # of known size: no shuffle while small
    return written.join(offsets, ["shard", "bucket"]).withColumn("slot", F.col("slot") + F.col("place"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 40 shuffled shards: what each shard file holds, by place, size and checksum."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return write_shards(docs, job_dir(spark, "document-shards")).select(
        "doc_id",
        (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"),
        F.col("grown_shard").cast("int").alias("grown_shard"),
    )
