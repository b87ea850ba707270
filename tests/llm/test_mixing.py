import math

import pytest

from carepulse.llm.mixing import entropy, fit_exponent, mix_sources, repetition, tempered_weights


def test_bisection_meets_the_targets():
    tokens = [1000.0, 100.0, 10.0, 0.0]
    exponent = fit_exponent(tokens, max_repetition=4.0)
    assert repetition(tokens, tempered_weights(tokens, exponent)) == pytest.approx(4.0)
    exponent = fit_exponent(tokens, target_entropy=0.9)
    assert entropy(tempered_weights(tokens, exponent)) == pytest.approx(0.9)
    assert fit_exponent(tokens, target_entropy=5.0) == 0.0
    assert tempered_weights(tokens, 1.0)[0] == pytest.approx(1000 / 1110)


def test_mixture_has_the_target_weights_everywhere(spark):
    rows = [(i, "w " * 10, "big" if i < 3000 else "small") for i in range(3600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs, max_repetition=3.0).toPandas()
    assert set(mixed.doc_id) == set(range(3600))
    reads = mixed.groupby("source").size()
    assert reads["big"] == 3000 and reads["small"] == pytest.approx(1800, rel=0.02)
    weight = mixed.drop_duplicates("source").set_index("source").mix_weight
    assert mixed.mix_position.between(0, 1).all()
    for low in (0.0, 0.25, 0.5, 0.75):
        part = mixed[(mixed.mix_position >= low) & (mixed.mix_position < low + 0.25)]
        assert (part.source == "small").mean() == pytest.approx(weight["small"], abs=0.04)
    epochs = mixed[mixed.source == "small"].sort_values("mix_position")
    assert not epochs.duplicated(["doc_id", "mix_epoch"]).any()
    orders = [epochs[epochs.mix_epoch == e].doc_id.tolist() for e in (0, 1)]
    assert orders[0] != orders[1]


def test_budget_reads_part_of_a_source(spark):
    docs = spark.createDataFrame([(i, "w " * 10, "s") for i in range(4000)], "doc_id long, text string, source string")
    mixed = mix_sources(docs, token_budget=10_000)
    assert mixed.count() == pytest.approx(1000, abs=8)


def test_odd_rows(spark, odd_docs, no_docs):
    mixed = mix_sources(odd_docs.withColumn("mix_epoch", odd_docs.lang)).toPandas()
    assert mixed.columns.tolist() == [*odd_docs.columns, "mix_tokens", "mix_weight", "mix_epoch", "mix_position"]
    assert (mixed.mix_epoch == 0).sum() == 9 and mixed.source.isna().sum() == 1
    assert not mixed.mix_position.map(math.isnan).any()
    assert mix_sources(no_docs).count() == 0
