import uuid
import zlib

from carepulse.llm.sharding import document_shards, in_buckets, write_shards
from carepulse.session import checkpoint_root


def out(spark):
    return f"{checkpoint_root(spark)}/shards-{uuid.uuid4().hex}"


def test_shards_hold_every_document_in_gapless_shuffled_slots(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(2000)], "doc_id long, text string")
    found = write_shards(docs, out(spark), shards=7, bucket_bytes=2000).toPandas()
    assert sorted(found.doc_id) == list(range(2000)) and (found.text == "text " + found.doc_id.astype(str)).all()
    for _, shard in found.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard))) and 200 < len(shard) < 380
        assert shard.sort_values("slot").doc_id.tolist() != sorted(shard.doc_id)
    assert set(found.grown_shard[found.grown_shard != found.shard]) == {7}
    grown = write_shards(docs, out(spark), shards=8).toPandas().set_index("doc_id").shard
    assert (grown[found.doc_id].to_numpy() == found.grown_shard.to_numpy()).all()


def test_odd_rows(spark, odd_docs, no_docs):
    found = write_shards(odd_docs.withColumn("slot", odd_docs.lang), out(spark)).toPandas()
    assert len(found) == 9 and found.groupby("doc_id").shard.nunique().max() == 1
    assert write_shards(no_docs, out(spark)).count() == 0


def test_rows_of_one_id_spread_over_buckets(spark):
    docs = spark.createDataFrame([(i if i % 3 else None, "x" * 84) for i in range(3000)], "doc_id long, text string")
    rows = in_buckets(docs, 7, 5000, 23).groupBy("shard", "bucket").count().collect()
    assert sum(r["count"] for r in rows) == 3000 and max(r["count"] for r in rows) <= 100  # 50 rows of 100 bytes on average


def test_sizes_and_checksums_of_a_folder(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    texts = [(r.doc_id, (r.text or "").encode()) for r in odd_docs.collect()]
    found = document_shards(spark, str(tmp_path)).collect()
    order = lambda row: (row[0] is None, row)
    assert sorted(((r.doc_id, r.size, r.text_crc32) for r in found), key=order) == sorted(((i, len(t) + 16, zlib.crc32(t)) for i, t in texts), key=order)
    assert {(r.shard, r.slot) for r in found} == {(s, i) for s in range(40) for i in range(sum(r.shard == s for r in found))}
