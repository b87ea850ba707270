"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle ball hashing.

Fingerprints that differ in at most three bits are linked. The 64 bits are cut into three blocks, and each
fingerprint emits, for each block left out, the rest of its bits as they are and with any one bit flipped.
Of three differing bits at least one lies in some block; with that block left out, at most two remain, one
for each side to flip, so both sides emit a common variant. Fingerprints that meet are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from carepulse.llm.storage import stored
from carepulse.operators.components import connected_components

MAX_BITS = 3
BLOCKS = ((0, 22), (22, 43), (43, 64))


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of the lower-cased text's word shingles, repeats included; 0 for a text without words.

    A bit is set if it is set in over half of the shingles' XXH64 values (seed 42). A text of fewer words
    than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[at : at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs`` with ``fingerprint``, the 64 bits as a signed long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter((fingerprint(t, shingle) for t in texts), np.uint64, len(texts)).view(np.int64))

    return docs.withColumn("fingerprint", of("text"))


def _variants() -> list[tuple[int, int]]:
    """(bits kept, bit flipped) of every variant, as signed longs."""
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    found = []
    for low, high in BLOCKS:
        kept = ((1 << 64) - 1) ^ (((1 << high) - 1) ^ ((1 << low) - 1))
        found += [(signed(kept), 0), *((signed(kept), signed(1 << b)) for b in range(64) if kept >> b & 1)]
    return found


def linked_groups(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint the index of the first one that chains of links within ``prints`` lead to."""
    root = np.full(len(prints), -1)
    for first in range(len(prints)):
        if root[first] >= 0:
            continue
        root[first], reached = first, [first]
        while reached:
            x = prints[reached.pop()]
            left = np.flatnonzero(root < 0)
            new = left[np.bitwise_count(prints[left] ^ x) <= max_bits]
            root[new] = first
            reached += new.tolist()
    return root


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``prints(fingerprint)``, distinct, as ``(src, dst)``: links that join all fingerprints within ``max_bits``.

    In a crowd that meets at one variant, each fingerprint is tied to the first of its linked group rather
    than to every other member.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie in 0..{MAX_BITS}")
    flips = F.array(*[F.struct(F.lit(kept).alias("kept"), F.lit(flip).alias("flip")) for kept, flip in _variants()])
    met = (
        prints.select("fingerprint", F.inline(flips))
        .select(F.col("fingerprint").bitwiseAND(F.col("kept")).bitwiseXOR(F.col("flip")).alias("variant"), "fingerprint")
        .repartition("variant")
        .sortWithinPartitions("variant")
    )

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = np.empty((0, 2), np.int64)
        for batch in batches:
            rows = np.concatenate([rest, batch.to_numpy(np.int64)])
            last = np.searchsorted(rows[:, 0], rows[-1, 0])  # the last variant may go on in the next batch
            rest = rows[last:]
            yield _within(rows[:last], max_bits)
        yield _within(rest, max_bits)

    return met.mapInPandas(links, "src long, dst long").distinct()


def _within(rows: np.ndarray, max_bits: int) -> pd.DataFrame:
    starts = np.flatnonzero(np.r_[True, rows[1:, 0] != rows[:-1, 0]]) if len(rows) else np.empty(0, int)
    sizes = np.diff(np.r_[starts, len(rows)])
    two = starts[sizes == 2]
    a, b = rows[two, 1], rows[two + 1, 1]
    near = np.bitwise_count((a ^ b).view(np.uint64)) <= max_bits
    found = [np.stack([a[near], b[near]], 1)]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        crowd = np.sort(rows[start : start + size, 1])
        root = linked_groups(crowd.view(np.uint64), max_bits)
        tied = root != np.arange(size)
        found.append(np.stack([crowd[root[tied]], crowd[tied]], 1))
    pairs = np.concatenate(found)
    return pd.DataFrame({"src": pairs.min(1), "dst": pairs.max(1)}).drop_duplicates()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per row: the smallest doc_id that links lead to, itself included.

    Null and empty texts have fingerprint 0 and are linked like any other, as are repeated rows. A null
    doc_id gets its component's smallest id, null if that has none. Other columns are left out.
    """
    marked = stored(fingerprints(docs.select("doc_id", "text"), shingle).select("doc_id", "fingerprint"), "fingerprints")
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    roots = connected_components(fingerprint_links(prints, max_bits))
    rooted = prints.join(roots, F.col("fingerprint") == F.col("vertex"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root")
    )
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    components = rooted.join(firsts, "root").select("fingerprint", "component_id")
    return marked.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each component: that with its smallest doc_id.

    Rows without a doc_id give way to rows with one. Of rows with equal doc_ids that with the smallest hash of its text stays,
    and only rows of the same component replace one another.
    """
    own = F.struct(F.isnull("doc_id").alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.xxhash64("text").alias("text"))
    keyed = docs.withColumn("_row", own)
    groups = near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "text"), shingle, max_bits)
    kept = groups.filter(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("_row")).distinct()
    return keyed.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint and the near-duplicate group it belongs to."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    hexed = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return near_duplicates(docs).select("doc_id", hexed.alias("fingerprint"), "component_id")
