import random
import re
from collections import Counter, defaultdict

import numpy as np

from carepulse.llm import divergence
from carepulse.llm.divergence import document_source_divergence, shares, source_divergence

SCHEMA = "lang string, source string, text string"


def expected(rows, least_docs, top=10):
    """The same numbers term by term and pair by pair, in Python's whole numbers."""
    counts, seen, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        groups[lang].add(source)
        counts[lang, source].update(terms)
        seen[lang].update(set(terms))
    found = set()
    for lang, sources in groups.items():
        kept = {t for t, n in seen[lang].items() if n >= least_docs}
        whole = sum((counts[lang, s] for s in sources), Counter())
        total = lambda c: sum(c[t] for t in kept) + 2 * len(kept)
        p = lambda c, t: 1 + 10**9 * (c[t] + 2) // total(c)
        f = lambda p, q: (p - q) ** 2 // (p + q)
        for source in sources:
            own = {t: p(counts[lang, source], t) for t in kept}
            pairs = [(-sum(f(own[t], p(counts[lang, o], t)) for t in kept), o.encode(), "pair") for o in sources - {source}]
            telling = [(-f(own[t], q), t.encode(), "term") for t in kept if counts[lang, source][t] and own[t] > (q := p(whole, t))]
            for part, most in ((pairs, None), (telling, top)):
                found |= {(lang, source, kind, item.decode(), -value, i) for i, (value, item, kind) in enumerate(sorted(part)[:most], 1)}
    return found


def test_equals_the_plain_sums(spark, monkeypatch):
    rng = random.Random(3)
    words = ["the", "The", "größer", "ÄRGER", "a1b", "x_y", "don't", "漢字", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [(rng.choice(("en", "de")), rng.choice(("big", "big", "big", "a", "b", "ü", "z")), " ".join(rng.choices(words, range(len(words), 0, -1), k=rng.randint(0, 30)))) for _ in range(300)]
    rows += [("en", "without terms", "12 34"), ("fr", "alone", "un deux"), ("es", "a", "uno"), ("es", "b", None), (None, None, "the the"), ("en", None, "the")]
    docs = spark.createDataFrame(rows, SCHEMA)
    for counts_at_once in (divergence.BLOCK_COUNTS, 500):
        monkeypatch.setattr(divergence, "BLOCK_COUNTS", counts_at_once)
        assert {tuple(r) for r in source_divergence(docs).collect()} == expected(rows, 10)


def test_shares_stay_exact_for_large_counts():
    counts, total = [2, 10**12, 9 * 10**14], 10**15 + 7
    assert shares(np.array(counts), total).tolist() == [1 + 10**9 * c // total for c in counts]


def test_odd_rows(spark, odd_docs, no_docs, tmp_path):
    rows = [(r.lang, r.source, r.text) for r in odd_docs.collect()]
    assert {tuple(r) for r in source_divergence(odd_docs, least_docs=1).collect()} == expected(rows, 1)
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert document_source_divergence(spark, str(tmp_path)).count() == 0
