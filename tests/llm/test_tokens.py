"""Encoding, counting, packing and storing tokens, against the tokenizer libraries on whole texts."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from nightjar.llm import packing, sentencepiece_codec, token_counts, token_files
from nightjar.llm.encoders import load_encoder

PARTS = ["a", "B", " ", "  ", "\n", "é", "×", "́", "漢字", "<|endoftext|>", "<s>", "12", "'s", ",", "%%", "]", ":", "😀", "\t", "▁", "\x00", "don't", " "]
ODD = [None, "", " ", "  a", "a ", "a b", "word " * 9000, "x" * 5000, "same", "same"]


def mixed_texts(n=4000):
    rng = random.Random(5)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 12))) for _ in range(n)]


def whole_text_ids(path, texts):
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode(texts)
    return [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_words_give_the_ids_of_whole_texts(name, tokenizer_dir):
    path, texts = os.path.join(tokenizer_dir, name), mixed_texts()
    with open(path, "rb") as file:
        encoder = load_encoder(file.read(), os.path.splitext(name)[1])
    ids, counts = encoder.encode(pa.array(texts))
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == whole_text_ids(path, texts)
    assert encoder.count(pa.array(texts)).tolist() == counts.tolist()


def test_rebuilt_sentencepiece_model_round_trips(documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    texts = [t if t is None else t.replace("▁", "") for t in ODD + mixed_texts(500)]
    rows = sentencepiece_codec.encode_documents(documents(texts), path).orderBy("doc_id").collect()
    assert [r["decoded"] for r in rows] == [t or "" for t in texts]
    assert [r["ids"] for r in rows] == whole_text_ids(path, [t or "" for t in texts])
    assert all(r["same_as_library"] for r in rows)
    with open(path, "rb") as file:
        tokenizer = sentencepiece_codec.build_tokenizer(sentencepiece_codec.read_model(file.read()))
    assert [tokenizer.decode(r["ids"], skip_special_tokens=False) for r in rows] == [t or "" for t in texts]


def test_counts_keep_other_columns(documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    rows = token_counts.with_token_counts(documents(ODD).withColumn("n_tokens", F.lit("own")), path, limit=5000).orderBy("doc_id").collect()
    expected = whole_text_ids(path, [t or "" for t in ODD])
    assert [(r["tokens"]["n_tokens"], r["tokens"]["over_limit"], r["n_tokens"]) for r in rows] == [(len(i), len(i) > 5000, "own") for i in expected]


def test_packing_fills_sequences_without_gaps(documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    texts = ODD + mixed_texts(300) + ["copy of a text"] * 200
    rows = packing.pack_documents(documents(texts), path, capacity=64).collect()
    ids = [i + [0] for i in whole_text_ids(path, [t or "" for t in texts])]
    assert sorted(r[:5] for r in rows) == sorted((d, p // 64, p, len(x[p : p + 64]), crc(x[p : p + 64])) for d, x in enumerate(ids) for p in range(0, len(x), 64))
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in map(sorted, sequences.values()):
        assert [at for at, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert len(sequences) <= 1.02 * sum(map(len, ids)) / 64 + 1
    assert packing.pack_documents(documents([]), path).count() == 0


def test_two_pieces_replace_the_smallest():
    left = np.bincount([6, 3, 2, 2], minlength=11)
    assert sorted(packing.fill_bin(left, 10).elements()) == [2, 2, 6]


def test_token_files_round_trip(spark, documents, tokenizer_dir, scratch_dir):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    texts = ODD + mixed_texts(300)
    manifest = token_files.write_token_files(documents(texts), path, f"{scratch_dir}/files", file_ids=2000)
    rows = token_files.read_token_files(manifest, f"{scratch_dir}/files", with_ids=True).orderBy("doc_id").collect()
    ids = [i + [0] for i in whole_text_ids(path, [t or "" for t in texts])]
    assert [(r["start"], r["ids"], r["ids_crc32"]) for r in rows] == [(sum(map(len, ids[:i])), x, crc(x)) for i, x in enumerate(ids)]
    assert manifest.count() > 1
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    empty = token_files.write_token_files(documents([]), path, f"{scratch_dir}/none")
    assert token_files.read_token_files(empty, f"{scratch_dir}/none").count() == 0


def test_ranks_of_every_width():
    ids = np.repeat(np.arange(70_000, dtype=np.uint32), 2)[::-1]
    back, counts = token_files.unpack_ids(token_files.pack_ids(ids, np.array([len(ids)])))
    assert (back == ids).all() and counts.tolist() == [len(ids)]


def test_long_words_are_not_remembered(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "word_bpe_49k.json"), "rb") as file:
        encoder = load_encoder(file.read(), ".json")
    encoder.forget()
    texts = ["an unbroken " + "xyz" * 30_000, "нет пробелов латиницей " * 50, "short words"] * 2
    for text in texts:  # one call each: places of long words end with the call
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == whole_text_ids(os.path.join(tokenizer_dir, "word_bpe_49k.json"), [text])[0]
    assert set(encoder.known) == {"an", " unbroken", "short", " words"} and len(encoder.ids) < 100_000
