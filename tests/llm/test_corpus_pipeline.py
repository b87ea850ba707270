import random

import corpus_pipeline


def test_all_stages_take_odd_rows_and_keep_prose(spark, odd_docs, tmp_path):
    # Made up for the test: random prose with exact copies, rude texts with their labels, and the odd rows.
    rng = random.Random(5)
    words = ["".join(rng.choices(["ba", "lo", "mi", "ter", "son", "ka"], k=2)) for _ in range(30)]
    prose = lambda: " ".join(rng.choices(words, k=80))
    good = [(100 + i, prose(), "en", "ab"[i % 2], None) for i in range(120)]
    copies = [(1000 + i, good[i][1], "en", "a", None) for i in range(10)]
    docs = spark.createDataFrame(good + copies, odd_docs.schema).unionByName(odd_docs)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(100 + i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in packed}
    assert len(ids & set(range(100, 220))) >= 117 and not ids & set(range(1000, 1010)) and not ids & {3, 4, 5}
    assert all(len(r.ids) == 4 * r.length for r in packed)
    places = sorted((r.sequence_id, r.offset, r.length) for r in packed)
    for (seq, at, size), (next_seq, next_at, _) in zip(places, places[1:]):
        assert next_at == (at + size if next_seq == seq else 0)
