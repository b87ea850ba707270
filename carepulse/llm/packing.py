"""Best-fit packing of documents into fixed-length token sequences by minimum bin slack.

What matters for packing is only how many pieces there are of each length, and there are no more lengths than
tokens in a sequence. For one sequence at a time, subset-sum dynamic programming over a bitset finds the
fullest combination of the lengths that are left; it is taken as often as its lengths last and then removed.
The pieces themselves are never gathered: each finds its sequence by its number among those of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.llm.storage import stored
from carepulse.llm.tokens import encoding

END_ID = 2


def fullest(room: int, counts: dict[int, int]) -> list[int]:
    """The multiset of lengths, no more of each than ``counts`` has, with the largest sum up to ``room``."""
    whole, reach, steps = (1 << room + 1) - 1, 1, []
    for length in sorted((n for n in counts if n <= room and counts[n]), reverse=True):
        left, batch = min(counts[length], room // length), 1
        while left and not reach >> room & 1:
            taken = min(batch, left)
            steps.append((length, taken, reach))
            reach |= reach << length * taken & whole
            left, batch = left - taken, batch * 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, []
    for length, taken, before in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * taken
            total -= length * taken
    return chosen


def pack_lengths(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Sequences for ``counts`` pieces of each length, as ranges: (length, first, number, sequence, offset).

    Pieces ``first`` to ``first + number`` of that length go to as many sequences from ``sequence`` on, each
    at ``offset``.
    """
    left, given, ranges, sequence = dict(counts), dict.fromkeys(counts, 0), [], 0
    while longest := max((n for n in left if left[n]), default=0):
        left[longest] -= 1
        chosen = [longest, *fullest(capacity - longest, left)]
        left[longest] += 1
        times = min(left[n] // chosen.count(n) for n in set(chosen))
        offset = 0
        for n in chosen:
            ranges.append((n, given[n], times, sequence, offset))
            given[n] += times
            left[n] -= times
            offset += n
        sequence += times
    return ranges


def token_pieces(docs: DataFrame, capacity: int = 1024, vocabulary: str | None = None) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens, each document ended by id 2.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it), ``length``, ``ids_crc32`` and
    ``ids`` (unsigned 32-bit little-endian). Only longer documents are cut, all pieces but the first being full.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = encoding(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*tokenizer.encode(text or "", allowed_special="all"), END_ID], "<u4")
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity) if piece else 0
                    data = ids[start:end].tobytes()
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(data), data))
            frame = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])
            yield frame.astype({"doc_id": "Int64"})

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
    return docs.select("doc_id", "text").mapInPandas(cut, schema)


def pack_documents(docs: DataFrame, capacity: int = 1024, vocabulary: str | None = None) -> DataFrame:
    """:func:`token_pieces` of ``docs`` with ``sequence_id`` and ``offset``, the place in a sequence without gaps.

    Null and empty texts are the end id alone. Repeated rows are packed as often as they occur, null doc_ids like
    any other, and columns other than ``doc_id`` and ``text`` are left out. An empty table needs no sequence.
    The driver reads one count for each length, ``capacity`` at most.
    """
    spark = docs.sparkSession
    pieces = stored(token_pieces(docs, capacity, vocabulary), "token-pieces")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)).cast("int"))
    sizes = keyed.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = sizes.select(
        F.col("length").alias("b_length"),
        F.col("part").alias("b_part"),
        (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"),
    )
    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    numbered = (
        keyed.withColumn("nth", F.row_number().over(order) - 1)
        .join(before, (F.col("length") == F.col("b_length")) & (F.col("part") == F.col("b_part")))
        .withColumn("nth", F.col("before") + F.col("nth"))
    )
    ranges = np.array(sorted(pack_lengths(counts, capacity)) or np.empty((0, 5)), np.int64).reshape(-1, 5)
    keys = (ranges[:, 0] << 48) + ranges[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (length.to_numpy(np.int64) << 48) + nth.to_numpy(np.int64), "right") - 1
        return pd.DataFrame({"sequence_id": ranges[at, 3] + nth.to_numpy(np.int64) - ranges[at, 1], "offset": ranges[at, 4]})

    placed = numbered.withColumn("place", place("length", "nth"))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1,024 tokens."""
    packed = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return packed.drop("ids")
