"""How far the word use of each source is from the other sources of its language.

Every source is a column of counts over the vocabulary of its language. The vocabulary is reordered so that terms with
equal counts lie together, which leaves each column a few runs of one count. For two sources the boundaries of their
runs are intersected, and the distance of two shares is worked out once for each common run and multiplied by its length.

All arithmetic is on whole numbers: a share is 1 + floor(10^9 (count + 2) / (total + 2 terms)), and the distance of two
shares p and q is floor((p - q)^2 / (p + q)).
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.llm.storage import stored

#: A term is a run of ASCII letters and of characters beyond ASCII.
TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
#: For UTF-8, where the bytes of A to Z stand for nothing else.
LOWER = bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode())
#: Counts that are worked on together: so many distinct terms times the sources of the language.
BLOCK_COUNTS = 4_000_000


def term_counts(docs: DataFrame) -> DataFrame:
    """Per batch of ``docs``, ``lang`` and ``term``: ``docs`` with the term, and its ``counts`` in each of ``sources``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            occurrences, documents = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter)
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                terms = TERM.findall(text.encode().translate(LOWER).decode())
                occurrences[lang][source].update(terms)
                documents[lang].update(set(terms))
            for lang, seen in documents.items():
                sources, counts = {term: [] for term in seen}, {term: [] for term in seen}
                for source, found in occurrences[lang].items():
                    for term, n in found.items():
                        sources[term].append(source)
                        counts[term].append(n)
                lists = [pa.array(sources.values(), pa.list_(pa.string())), pa.array(counts.values(), pa.list_(pa.int64()))]
                columns = [pa.repeat(lang, len(seen)), pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64()), *lists]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "term", "docs", "sources", "counts"])

    return docs.select("lang", "source", "text").mapInArrow(count, "lang string, term string, docs long, sources array<string>, counts array<long>")


def vocabulary(docs: DataFrame, least_docs: int) -> DataFrame:
    """Terms in at least ``least_docs`` documents of a language: ``lang_n`` occurrences there and ``n`` in each source.

    The rows are dealt out by term once, for the number of documents as well as for both sums.
    """
    everywhere = F.sum("docs").over(Window.partitionBy("lang", "term"))
    common = term_counts(docs).withColumn("docs", everywhere).filter(F.col("docs") >= least_docs)
    counts = common.select("lang", "term", F.inline(F.arrays_zip(F.col("sources").alias("source"), F.col("counts").alias("n"))))
    summed = counts.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"))
    return summed.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("by_source"))


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(10^9 counts / total), worked out three digits at a time to stay within 64 bits."""
    whole = np.zeros_like(counts)
    for _ in range(3):
        counts = counts * 1000
        whole = whole * 1000 + counts // total
        counts = counts % total
    return 1 + whole


def runs_of(counts: np.ndarray, upto: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encoding of a column: where each run of one count ends, and the counts. ``upto`` has the entries' ends."""
    last = np.flatnonzero(np.append(counts[1:] != counts[:-1], True))
    return upto[last], counts[last]


def distance(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> int:
    """Summed distance of two columns of shares, once for each stretch in which neither changes."""
    ends = np.union1d(one[0], other[0])
    p, q = (shares_[np.searchsorted(run_ends, ends)] for run_ends, shares_ in (one, other))
    return int(((p - q) ** 2 // (p + q) * np.diff(ends, prepend=0)).sum())


def compare_columns(vectors: pd.DataFrame, columns: pd.DataFrame) -> pd.DataFrame:
    """Distances of all pairs of ``columns(lang, source, total)`` over one block of count vectors."""
    columns = columns.sort_values("source")
    names, pairs = pd.Index(columns["source"]), []
    if len(vectors) and len(names) > 1:
        sizes = vectors["sources"].map(len).to_numpy()
        counts = np.zeros((len(names), len(vectors)), np.int64)
        counts[names.get_indexer(np.concatenate(vectors["sources"])), np.repeat(np.arange(len(vectors)), sizes)] = np.concatenate(vectors["counts"])
        order = np.lexsort(sorted(counts, key=lambda column: -len(np.unique(column))))  # the columns of fewest counts first
        upto = np.cumsum(vectors["terms"].to_numpy()[order])
        runs = [runs_of(column[order], upto) for column in counts]
        encoded = [(ends, shares(values + 2, total)) for (ends, values), total in zip(runs, columns["total"])]
        pairs = [distance(encoded[a], encoded[b]) for a in range(len(names)) for b in range(a + 1, len(names))]
    first, second = np.triu_indices(len(names), 1)
    frame = pd.DataFrame({"source": names[first], "item": names[second], "value": pairs or np.zeros(len(first), np.int64)})
    return frame.assign(lang=columns["lang"].iloc[0])[["lang", "source", "item", "value"]].astype({"lang": object, "source": object, "item": object})


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """How far each source of ``docs(lang, source, text)`` is from every other of its language, and by which terms.

    Only terms in at least ``least_docs`` documents of the language count. Returns ``lang``, ``source``, ``part``,
    ``item``, ``value`` and ``rank`` (by value, then item): part ``pair`` has every other source with the distance
    summed over all terms, part ``term`` the ``top`` terms that the source uses more than its language as a whole.

    Null columns and texts count as ''. A source without any of the terms is compared like the others, one that is alone
    in its language has no pairs, repeated rows count each time, other columns are left out, and an empty table gives no rows.
    """
    named = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = stored(vocabulary(named, least_docs), "vocabulary")
    used = terms.select("lang", "term", "lang_n", F.explode("by_source").alias("of")).select("lang", "term", "lang_n", "of.source", "of.n")

    smoothing = 2 * F.coalesce("terms", F.lit(0))
    groups = (
        named.select("lang", "source").distinct()
        .join(used.groupBy("lang", "source").agg(F.sum("n").alias("source_n")), ["lang", "source"], "left")
        .join(terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("all_n")), "lang", "left")
        .select("lang", "source", (F.coalesce("source_n", F.lit(0)) + smoothing).alias("total"), (F.coalesce("all_n", F.lit(0)) + smoothing).alias("lang_total"))
    )
    groups = stored(groups, "sources")
    parts = [source_distances(terms, groups), telling_terms(used, groups)]
    place = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    ranked = [part.withColumn("rank", F.row_number().over(place)) for part in parts]
    columns = ("lang", "source", "part", "item", "value", "rank")
    pair, term = ranked[0].withColumn("part", F.lit("pair")), ranked[1].filter(F.col("rank") <= top).withColumn("part", F.lit("term"))
    return pair.select(*columns).unionByName(term.select(*columns))


def source_distances(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``value`` for every source and every other source of its language, from blocks of equal count vectors."""
    vectors = stored(terms.groupBy("lang", "by_source").agg(F.count(F.lit(1)).alias("terms")), "count-vectors")
    most = groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 0
    blocks = 1 + vectors.count() * most // BLOCK_COUNTS
    blocked = vectors.select(
        "lang", F.pmod(F.xxhash64("by_source"), F.lit(blocks)).alias("block"),
        F.col("by_source.source").alias("sources"), F.col("by_source.n").alias("counts"), "terms",
    )
    columns = groups.select("lang", "source", "total", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    compared = blocked.groupBy("lang", "block").cogroup(columns.groupBy("lang", "block")).applyInPandas(
        compare_columns, "lang string, source string, item string, value long"
    )
    summed = compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return summed.unionByName(summed.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))


def telling_terms(used: DataFrame, groups: DataFrame) -> DataFrame:
    """Terms whose share in a source is above that in its language, with the distance of the two shares as ``value``."""
    share = "1 + (CAST({0} + 2 AS DECIMAL(19, 0)) * CAST(1000000000 AS DECIMAL(10, 0))) div {1}"
    return (
        used.join(groups, ["lang", "source"])
        .withColumns({"p": F.expr(share.format("n", "total")), "q": F.expr(share.format("lang_n", "lang_total"))})
        .filter(F.col("p") > F.col("q"))
        .select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    )


def document_source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """:func:`source_divergence` of the documents table."""
    return source_divergence(spark.read.parquet(f"{sf_dir}/documents.parquet"))
