"""Token ids in compact binary files.

Common ids get small ranks, and ranks are stored in one to four bytes. How many
bytes each takes stands in separate control bytes, two bits per rank, so a
reader finds all lengths by a table lookup and decodes a file with array
operations.

A file is little-endian and complete in itself: a header of four 64-bit
counts (documents, ids, distinct ids, stored bytes), ids per document (64 bit), the
distinct ids from most to least frequent (32 bit), control bytes, rank bytes.
Files hold at most about ``FILE_IDS`` ids, so writing and reading take bounded
memory. Frequencies are those of the file's own documents, all of them counted.

Tasks write to the shared folder under names of their own and report them; the
manifest lists the files of the attempts that succeeded. What a lost or
repeated task wrote besides is never read.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightjar.llm.encoders import byte_slices, shared_model
from nightjar.llm.sentencepiece_codec import crc32_of_ids

FILE_IDS = 8_000_000
END_ID = 0
#: Tasks that read files, at most.
MAX_TASKS = 10_000

#: Bytes of the four ranks behind each control byte, and what to keep of four bytes read at a rank's start.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1
KEEP = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def pack_ids(ids: np.ndarray, counts: np.ndarray) -> bytes:
    """The content of a file: ``ids`` of documents one after another, ``counts`` of them in each."""
    seen = np.bincount(ids)
    by_frequency = np.argsort(-seen, kind="stable")[: np.count_nonzero(seen)]
    rank_of = np.zeros(len(seen), np.uint32)
    rank_of[by_frequency] = np.arange(len(by_frequency))
    ranks = rank_of[ids]
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.append(extra, np.zeros(-len(extra) % 4, np.uint8)).reshape(-1, 4)
    control = (padded << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    stored = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    header = np.array([len(counts), len(ids), len(by_frequency), len(stored)], "<i8")
    return b"".join(x.tobytes() for x in (header, counts.astype("<i8"), by_frequency.astype("<u4"), control, stored))


def unpack_ids(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """``ids`` and ``counts`` as they were given to ``pack_ids``."""
    n_docs, n_ids, n_distinct, n_stored = np.frombuffer(content, "<i8", 4)
    counts = np.frombuffer(content, "<i8", n_docs, 32)
    at = 32 + 8 * n_docs
    by_frequency = np.frombuffer(content, "<u4", n_distinct, at)
    at += 4 * n_distinct
    control = np.frombuffer(content, np.uint8, -(-n_ids // 4), at)
    stored = np.append(np.frombuffer(content, np.uint8, n_stored, at + len(control)), np.zeros(3, np.uint8))
    lengths = LENGTHS[control].ravel()[:n_ids]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    ranks = stored[starts].astype(np.uint32)
    for k in (1, 2, 3):
        ranks |= stored[np.minimum(starts + k, len(stored) - 1)].astype(np.uint32) << np.uint32(8 * k)
    return by_frequency[ranks & KEEP[lengths]], counts


def write_token_files(documents: DataFrame, model_path: str, folder: str, end_id: int = END_ID, file_ids: int = FILE_IDS) -> DataFrame:
    """Encode ``documents`` into files under ``folder`` in ascending ``doc_id`` order; return the manifest.

    The manifest has one row per file: ``path``, ``doc_ids``, ``n_ids`` and
    ``start``, the number of ids in all files before. Every document ends with
    ``end_id``; null and empty texts consist of it. A null ``doc_id`` comes
    first. ``folder`` is a path or URI that every executor reaches.
    """
    encoder, id_type = shared_model(documents.sparkSession, model_path), documents.schema["doc_id"].dataType.simpleString()

    def write(batches):
        encode, part = encoder(), TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        doc_ids, ids, counts, held, number = [], [], [], 0, 0

        def close():
            path = f"{root}/{part:06d}-{number:04d}-{uuid.uuid4().hex}.ids"
            with store.open_output_stream(path) as file:
                file.write(pack_ids(np.concatenate(ids), np.concatenate(counts)))
            listed = pa.concat_arrays(doc_ids)
            return pa.RecordBatch.from_arrays(
                [pa.array([part]), pa.array([number]), pa.array([path]), pa.ListArray.from_arrays(pa.array([0, len(listed)], pa.int32()), listed), pa.array([held])],
                ["part", "number", "path", "doc_ids", "n_ids"],
            )

        for batch in batches:
            for at, texts in byte_slices(batch.column("text")):
                found, n = encode.encode(texts)
                ids.append(np.insert(found, np.cumsum(n), end_id))
                counts.append(n + 1)
                doc_ids.append(batch.column("doc_id").slice(at, len(texts)))
                held += len(ids[-1])
                if held >= file_ids:
                    yield close()
                    doc_ids, ids, counts, held, number = [], [], [], 0, number + 1
        if held:
            yield close()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    listed = ordered.mapInArrow(write, f"part long, number long, path string, doc_ids array<{id_type}>, n_ids long")
    listed.write.parquet(f"{folder}/manifest")
    files = documents.sparkSession.read.schema(listed.schema).parquet(f"{folder}/manifest")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", "number", "n_ids").withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0))).drop("n_ids")
    return files.join(starts, ["part", "number"]).select("path", "doc_ids", "n_ids", "start")


def read_token_files(manifest: DataFrame, folder: str, with_ids: bool = False) -> DataFrame:
    """Documents of the files in ``manifest``: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``, optionally ``ids``."""
    id_type = manifest.schema["doc_ids"].dataType.elementType.simpleString()
    names = ["doc_id", "start", "n_tokens", "ids_crc32", *["ids"] * with_ids]

    def read(batches):
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for i in range(batch.num_rows):
                with store.open_input_stream(batch.column("path")[i].as_py()) as file:
                    ids, counts = unpack_ids(file.read())
                ends = np.cumsum(counts)
                parts = [ids[e - n : e] for e, n in zip(ends, counts)]
                columns = [batch.column("doc_ids")[i].values, pa.array(batch.column("start")[i].as_py() + ends - counts), pa.array(counts), pa.array(map(crc32_of_ids, parts), pa.int64(), size=len(parts))]
                if with_ids:
                    columns.append(pa.array([p.astype(np.int32) for p in parts], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names)

    tasks = min(MAX_TASKS, max(1, manifest.count()))  # a file is work for a task, however short its row
    files = manifest.select("path", "doc_ids", "start").repartition(tasks, "path")
    return files.mapInArrow(read, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids)
