import random

import numpy as np
import xxhash

from carepulse.llm.simhash import drop_near_duplicates, fingerprint, fingerprint_links, near_duplicates


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text).replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) if words else 0


def test_fingerprint_counts_every_bit():
    for text in ("", " \n", "One", "one two", "A b C d e\tf g", "ÄÖ ä x y z a b", "r " * 50, "a b c d"):
        assert fingerprint(text) == plain_fingerprint(text)


def components(prints):
    root = dict.fromkeys(prints)
    for p in sorted(prints):
        if root[p] is None:
            root[p], reached = p, [p]
            while reached:
                x = reached.pop()
                for y in prints:
                    if root[y] is None and bin((x ^ y) & (1 << 64) - 1).count("1") <= 3:
                        root[y] = p
                        reached.append(y)
    return root


def test_links_join_exactly_what_lies_within_three_bits(spark):
    rng, prints = random.Random(4), set()
    for _ in range(40):
        base = rng.getrandbits(64)
        for _ in range(rng.choice((1, 3, 12))):
            prints.add(base)
            for bit in rng.sample(range(64), rng.choice((1, 2, 3, 3, 4, 5))):
                base ^= 1 << bit
    signed = [int(np.uint64(p).astype(np.int64)) for p in prints]
    links = fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    root = components(signed)
    assert all(root[x.src] == root[x.dst] for x in links)
    joined = {p: {p} for p in signed}
    for x in links:
        if joined[x.src] is not joined[x.dst]:
            joined[x.src] |= joined[x.dst]
            for p in joined[x.dst]:
                joined[p] = joined[x.src]
    assert all(joined[p] is joined[root[p]] for p in signed)


def test_one_document_of_each_group_stays(spark, odd_docs, no_docs):
    groups = {(r.doc_id, r.component_id) for r in near_duplicates(odd_docs).collect()}
    assert groups == {(1, 1), (2, 1), (3, 3), (4, 3), (5, 3), (6, 6), (7, 7), (None, None)}
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3, 6, 7]
    assert drop_near_duplicates(no_docs).count() == near_duplicates(no_docs).count() == 0


def test_unrelated_texts_that_share_an_id_both_stay(spark):
    texts = ["one two three four five six", "red green blue black white grey", "one two three four five six"]
    docs = spark.createDataFrame([(1, texts[0]), (1, texts[1]), (2, texts[2])], "doc_id long, text string")
    assert sorted(map(tuple, drop_near_duplicates(docs).collect())) == [(1, texts[0]), (1, texts[1])]
