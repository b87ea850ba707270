import random
import zlib
from itertools import combinations

import numpy as np

from carepulse.llm.packing import END_ID, fullest, pack_documents, pack_lengths
from carepulse.llm.tokens import encoding


def test_fullest_finds_the_largest_sum():
    rng = random.Random(1)
    for _ in range(200):
        room, items = rng.randint(0, 40), [rng.randint(1, 30) for _ in range(rng.randint(0, 8))]
        best = max(sum(c) for n in range(len(items) + 1) for c in combinations(items, n) if sum(c) <= room)
        chosen = fullest(room, {n: items.count(n) for n in items})
        assert sum(chosen) == best and all(chosen.count(n) <= items.count(n) for n in chosen)


def test_packing_is_close_to_the_least_number_of_sequences():
    rng = random.Random(2)
    counts = {}
    for _ in range(20_000):
        n = min(1024, int(rng.expovariate(1 / 300)) + 1)
        counts[n] = counts.get(n, 0) + 1
    ranges = pack_lengths(counts, 1024)
    used = max(sequence + times for _, _, times, sequence, _ in ranges)
    assert used <= 1.001 * sum(n * k for n, k in counts.items()) / 1024 + 2


def check(docs, capacity):
    packed = pack_documents(docs, capacity).toPandas()
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        ends = sequence.length.cumsum()
        assert (sequence.offset.to_numpy() == np.r_[0, ends[:-1]]).all() and ends.iloc[-1] <= capacity
    return packed


def test_every_id_has_one_place(spark, odd_docs, no_docs):
    rng = random.Random(3)
    texts = {i: "word " * rng.choice((0, 3, 20, 100, 333)) for i in range(300)}
    packed = check(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 64)
    for doc, pieces in packed.sort_values("piece").groupby("doc_id"):
        ids = np.array([*encoding().encode_ordinary(texts[doc]), END_ID], "<u4")
        assert b"".join(pieces.ids) == ids.tobytes() and pieces.piece.tolist() == list(range(len(pieces)))
        assert (pieces.length[pieces.piece > 0] == 64).all() and (pieces.ids_crc32 == pieces.ids.map(zlib.crc32)).all()
        assert pieces.start.tolist() == [0, *pieces.length.cumsum()[:-1]]
    assert check(odd_docs, 1024).groupby("doc_id", dropna=False).ngroups == 8
    assert pack_documents(no_docs).count() == 0


def test_a_special_token_in_a_text_has_its_own_id(spark):
    packed = pack_documents(spark.createDataFrame([(1, "<|endoftext|>")], "doc_id long, text string")).first()
    assert np.frombuffer(packed.ids, "<u4").tolist() == [50256, END_ID]
