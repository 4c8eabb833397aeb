"""Fingerprints by order MinHash: alike for texts a few edits apart.

Plain MinHash sees which k-mers two texts share. Here every k-mer carries the
number of its occurrence, each of ``SKETCHES`` hash orders selects the
``TUPLE`` smallest, and these are hashed in the order in which they stand in
the text. Two fingerprints therefore agree where the texts share k-mers as
often and in the same order, which follows edit distance.

K-mers are runs of ``K`` words. The comparison of neighbours needs each text
next to the one after it: texts are sorted by range once, tasks pair their own
rows, and only the first and last row of each task meet in a second step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightjar.llm.hashing import GOLDEN, mixed, ngram_hashes
from nightjar.llm.staging import staged

K, TUPLE, SKETCHES = 2, 2, 64
#: Words handled at once, so that long texts take no more memory than this needs.
BLOCK = 1 << 15
#: Low bits of a key hold the k-mer's place in its block, the others its rank in a hash order.
_PLACE = np.uint64((1 << 24) - 1)
_ORDERS = np.random.default_rng(7).integers(1 << 62, 1 << 63, SKETCHES, dtype=np.uint64)[:, None] * np.uint64(2) + np.uint64(1)


def numbered_kmers(text: str) -> np.ndarray:
    """Hashes of a text's k-mers, each with the number of earlier equal ones; a shorter text is one k-mer."""
    kmers = ngram_hashes(text.split(), K)
    order = np.argsort(kmers, kind="stable")
    ranked = kmers[order]
    runs = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])[: len(ranked)])
    occurrence = np.empty(len(kmers), np.uint64)
    occurrence[order] = np.arange(len(kmers)) - np.repeat(runs, np.diff(np.append(runs, len(kmers))))
    return mixed(kmers + occurrence * GOLDEN)


def fingerprint(text: str) -> np.ndarray:
    """``SKETCHES`` 16-bit values; all zero for a text without words."""
    kmers = numbered_kmers(text)
    if not len(kmers):
        return np.zeros(SKETCHES, np.uint16)
    ranks, places = (np.zeros((SKETCHES, 0), np.uint64) for _ in range(2))
    for at in range(0, len(kmers), BLOCK):
        part = kmers[at : at + BLOCK]
        keys = _ORDERS * part
        keys &= ~_PLACE
        keys |= np.arange(len(part), dtype=np.uint64)
        if len(part) > TUPLE:
            keys = np.partition(keys, TUPLE - 1, axis=1)[:, :TUPLE]
        ranks = np.concatenate([ranks, keys & ~_PLACE], 1)
        places = np.concatenate([places, (keys & _PLACE) + np.uint64(at)], 1)
        if at:
            smallest = np.lexsort((places, ranks))[:, :TUPLE]
            ranks, places = (np.take_along_axis(values, smallest, 1) for values in (ranks, places))
    in_text = np.take_along_axis(ranks, np.argsort(places, axis=1), 1)
    value = np.zeros(SKETCHES, np.uint64)
    for column in in_text.T:
        value = mixed(value + column)
    return np.maximum(value >> np.uint64(48), np.uint64(1)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal values of two fingerprints, from 0 to 1."""
    return float((a == b).mean())


def as_text(values: np.ndarray) -> str:
    return values.astype(">u2").tobytes().hex()


def half_replaced(text: str, other: str) -> str:
    """``text`` with its last half replaced by as much of the beginning of ``other``."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


RESULT = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def compared(text: str, own: np.ndarray, after: str, next_: np.ndarray) -> tuple:
    edited = half_replaced(text, after)
    values = fingerprint(edited)
    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
    return len(text), digest, as_text(own), as_text(values), likeness(own, values), likeness(own, next_)


def compare_neighbours(documents: DataFrame) -> DataFrame:
    """Fingerprint each text, the text with half replaced, and compare with the next one by descending ``doc_id``.

    The last document is followed by the first. Null is the empty text; of
    equal ids, the order follows a hash of the text. Returns ``doc_id`` and the
    columns of ``RESULT``.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", *(column.split()[0] for column in RESULT.split(", ")), "part", "edge", "text"]

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), None
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = text.as_py() or ""
                own = fingerprint(text)
                if before is None:
                    rows.append((doc_id, *[None] * 6, part, "first", text))
                else:
                    rows.append((before[0], *compared(*before[1:], text, own), None, None, None))
                before = doc_id, text, own
            yield as_batch(rows)
        if before is not None:
            yield as_batch([(before[0], *[None] * 6, part, "last", before[1])])

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [None, pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2, pa.int64(), pa.string(), pa.string()]
        columns = list(zip(*rows)) or [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, k) if k else pa.array(c, id_kind) for c, k in zip(columns, kinds)], names)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                result = compared(row["text"], fingerprint(row["text"]), row["after"], fingerprint(row["after"]))
                yield as_batch([(row["doc_id"], *result, None, None, None)]).select(names[:7])

    from pyspark.sql.pandas.types import to_arrow_type

    id_kind = to_arrow_type(documents.schema["doc_id"].dataType)
    falling = F.col("doc_id").desc()
    ordered = documents.select("doc_id", "text").repartitionByRange(falling).sortWithinPartitions(falling, F.xxhash64("text"))
    done = staged(ordered.mapInArrow(pair, f"doc_id {id_type}, {RESULT}, part long, edge string, text string"), "fingerprints")
    firsts = done.where("edge = 'first'").select(F.col("part").alias("next"), F.col("text").alias("after"))
    lasts = done.where("edge = 'last'").select("part", "doc_id", "text")
    by_part = Window.orderBy("part")  # one number of each task; the texts are joined to them
    whole = by_part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = lasts.select("part", F.coalesce(F.lead("part").over(by_part), F.first("part").over(whole)).alias("next"))
    open_pairs = lasts.join(following, "part").join(firsts, "next").select("doc_id", "text", "after")
    return done.where("edge is null").select(*names[:7]).unionByName(open_pairs.mapInArrow(finish, f"doc_id {id_type}, {RESULT}"))
