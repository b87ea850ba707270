import random

import numpy as np

from carepulse.llm.toxicity import fit_toxicity, reject_toxic, subwords, toxicity_score, train

# Made up for the tests: harmless syllables, and an invented insult with misspellings that training never sees.
SYLLABLES = ["ba", "lo", "mi", "ter", "son", "ka", "ru", "ven", "di", "pos"]


def sentence(rng, words=60, insult=None):
    said = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)]
    if insult:
        said[rng.randrange(words)] = insult
    return " ".join(said)


def corpus(seed, insults, n=300):
    rng = random.Random(seed)
    return [sentence(rng, insult=rng.choice(insults) if i % 3 == 0 else None) for i in range(n)], [int(i % 3 == 0) for i in range(n)]


def test_unseen_misspellings_score_high():
    model = train(*corpus(1, ["grumpfwit", "grumpfwits", "grumpfwitted"]))
    texts, labels = corpus(2, ["grumpfwiit", "Grumpfwitz"], 120)
    predicted = np.array([model.score(t) >= 0.5 for t in texts])
    assert (predicted == np.array(labels)).mean() > 0.9


def test_repeated_words_add_nothing():
    once, often = (subwords(t) for t in ("word other", "word word word word other"))
    assert len(set(often.ravel().tolist())) < len(set(once.ravel().tolist())) + 12


def test_held_out_documents_are_scored_and_filtered(spark, odd_docs, no_docs):
    texts, toxic = corpus(3, ["grumpfwit"], 300)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([*enumerate(toxic), (None, 1), (5, None)], "doc_id long, toxic int")
    left = {r.doc_id for r in reject_toxic(docs, labels).collect()}
    assert sum((i in left) != bool(t) for i, t in enumerate(toxic)) > 290
    model = fit_toxicity(docs, labels)
    scores = [r[0] for r in odd_docs.select(toxicity_score(spark, model)).collect()]
    assert len(scores) == 9 and all(0 <= s <= 1 for s in scores)
    assert reject_toxic(odd_docs, labels).count() == 9  # none of these documents has a label, so nothing is learnt
    assert reject_toxic(no_docs, labels).count() == 0
