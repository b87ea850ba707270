import random
from collections import Counter

import numpy as np
import pytest

from carepulse.llm.quality import CLASSES, CharacterModel, ngram_codes, quality_verdicts, reject_low_quality, text_counts

SYLLABLES = ["ba", "lo", "mi", "ter", "son", "ka", "ru", "ven", "di", "pos"]


def prose(rng, words=120):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def test_counts():
    assert text_counts("") == (0, 0, 0, 0, 0)
    assert text_counts("a b ü\n \n#x\na b ü\n#x\n#x") == (9, 12, 3, 3, 8)
    assert text_counts("a\u00a0b c") == (2, 4, 0, 0, 0)  # only ASCII white space parts words
    assert text_counts("r r r r s") == (5, 5, 0, 0, 4)


def test_model_is_a_distribution_and_favours_what_it_saw():
    rng = random.Random(1)
    codes, _ = ngram_codes([prose(rng) for _ in range(50)])
    seen = Counter(codes.tolist())
    model = CharacterModel.fit(np.array(list(seen)), np.array(list(seen.values())))
    for context in (*(c // CLASSES for c in list(seen)[:20]), 12345):
        assert model.probability(context * CLASSES + np.arange(CLASSES)).sum() == pytest.approx(1, abs=1e-5)
    codes = np.arange(0, CLASSES**4, 9973)
    assert np.allclose(model.surprise()[codes], -np.log(model.probability(codes)), rtol=1e-4)
    usual, odd = model.log_perplexity([prose(rng), "zq xj qqk vvz jx kz"])
    assert usual < odd


def test_bands_keep_prose_and_reject_gibberish(spark, odd_docs, no_docs):
    rng = random.Random(2)
    good = [(i, prose(rng), ("en", "de", None)[i % 3]) for i in range(300)]
    bad = [(1000 + i, " ".join("".join(rng.choices("qxzjkvw", k=5)) for _ in range(100)), "en") for i in range(5)]
    flat = [(2000, "ba " * 200, "en")]
    docs = spark.createDataFrame(good + bad + flat, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in quality_verdicts(docs).filter("kept").collect()}
    assert len(kept & set(range(300))) >= 297 and max(kept) < 1000
    assert {r.doc_id for r in reject_low_quality(docs).collect()} == kept
    verdicts = quality_verdicts(odd_docs.withColumn("n_words", odd_docs.lang)).collect()
    assert len(verdicts) == 9 and all(v.base_failed and not v.kept for v in verdicts)
    assert reject_low_quality(odd_docs).count() == reject_low_quality(no_docs).count() == quality_verdicts(no_docs).count() == 0


def test_words_in_senseless_order_and_garbled_capitals_are_rejected(spark):
    # Made up for the test: sentences of a small grammar, the same words shuffled, and garbled capitals and Greek.
    rng = random.Random(3)
    words = ["".join(rng.choices(SYLLABLES, k=3)) for _ in range(400)]
    follows = {w: rng.sample(words, 4) for w in words}

    def sentences():
        said = [rng.choice(words)]
        while len(said) < 150:
            said.append(rng.choice(follows[said[-1]]))
        return said

    good = [(i, " ".join(sentences())) for i in range(300)]
    shuffled = [(1000 + i, " ".join(rng.sample(said, len(said)))) for i, said in enumerate(sentences() for _ in range(5))]
    garbled = [(2000 + i, " ".join("".join(rng.choices(letters, k=6)) for _ in range(150))) for i, letters in enumerate(["QXZJKVWBNM", "ΑΒΓΔΕΖΗΘλμνξ"])]
    docs = spark.createDataFrame(good + shuffled + garbled, "doc_id long, text string").selectExpr("*", "'en' AS lang")
    kept = {r.doc_id for r in reject_low_quality(docs).collect()}
    assert len(kept) >= 297 and max(kept) < 1000
    assert {r.doc_id for r in quality_verdicts(docs).filter("kept").collect()} == kept


def test_symbols_stay_surprising_and_short_prose_can_stay(spark):
    # Made up for the test: a quarter of the texts are strewn with symbols, so a model that learnt from them would expect symbols.
    rng = random.Random(4)
    good = [(i, prose(rng)) for i in range(300)]
    short = [(1000 + i, prose(rng, 12)) for i in range(20)]
    strewn = [(2000 + i, prose(rng).replace(" ", rng.choice(["### ", "$$$ ", " | "]))) for i in range(100)]
    docs = spark.createDataFrame(good + short + strewn, "doc_id long, text string").selectExpr("*", "'en' AS lang")
    kept = {r.doc_id for r in reject_low_quality(docs, min_words=1).collect()}
    assert len(kept & set(range(300))) >= 297 and len(kept & set(range(1000, 1020))) >= 19 and max(kept) < 2000
    assert max(r.doc_id for r in reject_low_quality(docs).collect()) < 1000
    only = docs.filter("doc_id >= 2000")
    assert reject_low_quality(only).count() > 50  # no other prose to learn from
