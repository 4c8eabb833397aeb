"""Packing documents into training sequences by best-two-fit.

Documents are encoded, closed with an end token, and cut only where they are
longer than a sequence. A bin is filled greedily with the longest pieces that
still fit. Its smallest piece then makes way for two unpacked pieces, if two
together fill the gap more tightly.

A piece matters to this by its length alone, and there are only as many lengths
as tokens in a sequence. So the plan is made from a histogram of lengths: one
recipe for a bin, and how often it is repeated before one of its lengths runs
out. Pieces then find their place by their rank among pieces of equal length.
Histogram and plan stay small for any number of documents; the ranks are
counted in many groups for each length, so a length that a third of all pieces
share is spread as well.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightjar.llm.encoders import byte_slices, shared_model
from nightjar.llm.sentencepiece_codec import crc32_of_ids
from nightjar.llm.staging import staged

SEQUENCE_TOKENS = 2048
END_ID = 0
GROUP_ROWS = 100_000


def cut_documents(documents: DataFrame, model_path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                  with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` ids: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, optionally ``ids``.

    Null and empty texts consist of the end token. Rows that repeat a
    ``doc_id`` are cut as documents of their own.
    """
    encoder = shared_model(documents.sparkSession, model_path)
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]

    def cut(batches):
        encode = encoder()
        for batch in batches:
            for at, texts in byte_slices(batch.column("text")):
                ids, counts = encode.encode(texts)
                ends = np.cumsum(counts)
                pieces = -(-(counts + 1) // capacity)
                row = np.repeat(np.arange(len(texts)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                closed = np.insert(ids, ends, end_id)
                first = np.concatenate([[0], ends[:-1] + np.arange(1, len(ends))])[row] + piece * capacity
                length = np.minimum(capacity, counts[row] + 1 - piece * capacity)
                parts = [closed[a : a + n] for a, n in zip(first, length)]
                columns = [
                    batch.column("doc_id").take(pa.array(at + row)), pa.array(piece.astype(np.int32)), pa.array(piece * capacity),
                    pa.array(length), pa.array(map(crc32_of_ids, parts), pa.int64(), size=len(parts)),
                ]
                if with_ids:
                    columns.append(pa.array([p.astype(np.int32) for p in parts], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return documents.select("doc_id", "text").mapInArrow(cut, schema + ", ids array<int>" * with_ids)


def fill_bin(left: np.ndarray, capacity: int) -> Counter:
    """Lengths of one bin by best-two-fit; ``left[n]`` pieces of length n are unpacked."""
    left, gap, bin_ = left.copy(), capacity, Counter()

    def longest_within() -> np.ndarray:
        """For each gap, the longest unpacked length that fits; 0 for none."""
        return np.maximum.accumulate(np.where(left > 0, np.arange(capacity + 1), 0))

    while length := int(longest_within()[gap]):
        n = min(gap // length, int(left[length]))
        bin_[length] += n
        left[length] -= n
        gap -= n * length
    if gap and bin_.total() > 1:
        smallest = min(bin_)
        room, fits = gap + smallest, longest_within()
        one = np.flatnonzero(left[: room] > 0)
        other = fits[np.minimum(room - one, np.maximum(one - 1, 0))]
        other = np.where((left[one] > 1) & (2 * one <= room), one, other)
        together = np.where(other > 0, one + other, 0)
        if len(one) and together.max() > smallest:
            best = int(together.argmax())
            bin_ += Counter([int(one[best]), int(other[best])])
            bin_[smallest] -= 1
    return +bin_


def pack_lengths(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Places for all pieces, from the number of pieces of each length.

    Rows of (length, first rank, pieces per bin, first bin, offset in the bin),
    by length and rank: pieces of that length, from that rank on, fill equal
    places in consecutive bins.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    used, bins, places = np.zeros(capacity + 1, np.int64), 0, []
    while left.any():
        recipe = fill_bin(left, capacity)
        times = min(int(left[length]) // n for length, n in recipe.items())
        offset = 0
        for length, n in recipe.items():
            places.append((length, used[length], n, bins, offset))
            used[length] += n * times
            left[length] -= n * times
            offset += n * length
        bins += times
    return np.array(sorted(places), np.int64).reshape(-1, 5)


def ranked(pieces: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``pieces`` plus ``rank``, counted from 0 among pieces of equal length, and the histogram it rests on."""
    order = ["doc_id", "piece", "ids_crc32"]
    groups = max(1, -(-pieces.count() // group_rows))
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups)))
    sizes = dealt.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_group").orderBy(*order)
    return dealt.withColumn("_row", F.row_number().over(within) - 1).join(sizes, ["length", "_group"]).withColumn("rank", F.col("_before") + F.col("_row")).drop("_group", "_before", "_row")


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` plus ``sequence_id`` and ``offset``, gapless from 0 in each sequence.

    ``pieces`` must be a stored table or cheap to compute: it is read more than
    once. Which of several pieces of one length goes where follows from hashes
    of their ids, so equal input is packed equally.
    """
    counts = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = pieces.sparkSession.sparkContext.broadcast(pack_lengths(counts, capacity))
    longest_rank = max([1, *counts.values()])

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        plan, length, rank = places.value, length.to_numpy(), rank.to_numpy()
        key = lambda length, rank: length * longest_rank + rank
        _, first, per_bin, bins, offset = plan[np.searchsorted(key(plan[:, 0], plan[:, 1]), key(length, rank), side="right") - 1].T
        sequence, at = np.divmod(rank - first, per_bin)
        return pa.StructArray.from_arrays([pa.array(bins + sequence), pa.array(offset + at * length)], ["sequence_id", "offset"])

    return ranked(pieces).withColumn("_place", place("length", "rank")).select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(documents: DataFrame, model_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode, cut and pack ``documents``; one row per piece, with its place."""
    return pack(staged(cut_documents(documents, model_path, capacity), "pieces"), capacity)
