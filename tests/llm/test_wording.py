import math

import pytest

from carepulse.llm import wording


def test_familiarity_counts_the_pairs_of_other_documents(spark, monkeypatch):
    monkeypatch.setattr(wording, "PART_CHARS", 8)  # so that there are several parts
    texts = ["one two three", "One two, one two", "two three four", "", None, "猫が好き", "猫が"]
    docs = spark.createDataFrame(list(enumerate(texts)), "text_key long, text string").coalesce(2)
    found = {r.text_key: r.familiarity for r in wording.familiarity(docs).collect()}
    seen = lambda *others: pytest.approx(sum(math.log1p(2 * n) for n in others) / max(len(others), 1), abs=1e-5)
    assert found == {0: seen(2, 1), 1: seen(1, 0, 1), 2: seen(1, 0), 3: 0, 4: 0, 5: seen(1, 0, 0), 6: seen(1)}


def test_a_common_pair_is_sent_once():
    pairs, docs = wording.word_pairs(["of the"] * 200)
    sums, sent = wording.batch_parts(pairs, docs, 200, 4)
    assert sums == pytest.approx(math.log1p(2 * wording.FAMILIAR))
    assert [len(data) for _, data in sent] == [wording.ENTRY.itemsize]
