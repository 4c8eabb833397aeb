"""SentencePiece models on the tokenizers library.

A ``.model`` file is a protocol buffer. ``read_model`` reads the fields that
decide how text is encoded; ``build_tokenizer`` makes a tokenizers object with
the same normaliser, space marker, scores and byte fallback. Both kinds of
model are known: unigram models keep their scores, pair-merging (BPE) models
get the merges that their scores imply, best score first.

``encode_documents`` encodes and decodes whole texts and compares every
distinct word with the SentencePiece library itself, so a difference between
the two libraries shows in the result instead of passing silently.
"""

from __future__ import annotations

import functools
import os
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nightjar.llm.encoders import TextEncoder, byte_slices, pieces_start_words, ragged_take

MARKER = "▁"
#: Kinds of pieces and models, as numbered in the file format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protocol-buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 0x7F) << shift
            shift += 7
            if byte < 0x80:
                return value

    while at < len(message):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        else:
            size = {1: 8, 5: 4}.get(kind) or varint()
            yield number, message[at : at + size]
            at += size


@dataclass
class PieceModel:
    """What a model file says about encoding."""

    pieces: list[str] = field(default_factory=list)
    scores: list[float] = field(default_factory=list)
    kinds: list[int] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    unknown_id: int = 0
    charsmap: bytes = b""
    prefix_space: bool = True
    squeeze_spaces: bool = True

    @property
    def words_stand_alone(self) -> bool:
        return self.prefix_space and not self.charsmap and pieces_start_words(self.pieces)


def read_model(content: bytes) -> PieceModel:
    model = PieceModel()
    for number, value in fields(content):
        if number == 1:
            piece = dict(fields(value))
            model.pieces.append(piece.get(1, b"").decode())
            model.scores.append(struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0)
            model.kinds.append(piece.get(3, NORMAL))
        elif number == 2:
            trainer = dict(fields(value))
            model.kind = trainer.get(3, UNIGRAM)
            model.byte_fallback = bool(trainer.get(35, 0))
            model.unknown_id = trainer.get(40, 0)
        elif number == 3:
            normalizer = dict(fields(value))
            model.charsmap = normalizer.get(2, b"")
            model.prefix_space = bool(normalizer.get(3, 1))
            model.squeeze_spaces = bool(normalizer.get(4, 1))
    if model.kind not in (UNIGRAM, BPE):
        raise ValueError("only unigram and BPE models can be rebuilt")
    return model


def implied_merges(model: PieceModel) -> list[tuple[str, str]]:
    """Pairs of pieces that join into a piece, best score first."""
    rank = {p: (-s, i) for i, (p, s, k) in enumerate(zip(model.pieces, model.scores, model.kinds)) if k == NORMAL}
    pairs = [(rank[piece], rank[piece[:i]], (piece[:i], piece[i:])) for piece in rank for i in range(1, len(piece)) if piece[:i] in rank and piece[i:] in rank]
    return [pair for _, _, pair in sorted(pairs)]


def build_tokenizer(model: PieceModel):
    """A tokenizers object that encodes and decodes as the model's own library does."""
    from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers

    unknown = model.pieces[model.unknown_id]
    if model.kind == UNIGRAM:
        tokenizer = Tokenizer(models.Unigram(list(zip(model.pieces, model.scores)), model.unknown_id, model.byte_fallback))
    else:
        vocabulary = {piece: i for i, piece in enumerate(model.pieces)}
        tokenizer = Tokenizer(models.BPE(vocabulary, implied_merges(model), unk_token=unknown, fuse_unk=True, byte_fallback=model.byte_fallback))
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.squeeze_spaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(MARKER)] if model.prefix_space else []
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])
    own = [AddedToken(p, normalized=False) for p, k in zip(model.pieces, model.kinds) if k == USER_DEFINED]
    if own:
        tokenizer.add_tokens(own)
    tokenizer.decoder = decoders.Sequence([
        decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse(), *([decoders.Strip(" ", 1, 0)] if model.prefix_space else []),
    ])
    return tokenizer


class PieceText:
    """Text of ids by table lookup, for batches; equal to what the tokenizer's decoder gives for encoded text."""

    def __init__(self, model: PieceModel):
        text = [bytes([int(p[1:-1], 16)]) if k == BYTE else p.replace(MARKER, " ").encode() for p, k in zip(model.pieces, model.kinds)]
        self.lengths = np.fromiter(map(len, text), np.int64, len(text))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes, self.skipped = np.frombuffer(b"".join(text), np.uint8), int(model.prefix_space)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Texts of ``ids``, ``counts`` of them for each."""
        starts, lengths = self.starts[ids], self.lengths[ids]
        first = (np.cumsum(counts) - counts)[counts > 0]
        starts[first] += self.skipped
        lengths[first] -= self.skipped
        ends = np.append(0, np.cumsum(lengths))[np.append(0, np.cumsum(counts))]
        return pa.Array.from_buffers(pa.large_string(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(ragged_take(self.bytes, starts, lengths))]).cast(pa.string())


class CheckedEncoder(TextEncoder):
    """Encodes with the rebuilt tokenizer and remembers the words that the model's own library encodes otherwise."""

    def __init__(self, model: PieceModel, library):
        self.tokenizer, self.library, self.text = build_tokenizer(model), library, PieceText(model)
        super().__init__(self.compared, True, model.words_stand_alone)
        self.differs: set[str] = set()

    def compared(self, words: list[str]) -> list[list[int]]:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        self.differs.update(w for w, a, b in zip(words, ids, self.library.encode(words, num_threads=1)) if a != b)
        return ids


@functools.lru_cache(maxsize=2)
def checked_encoder(content: bytes, threads: int) -> CheckedEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "true"
    os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
    from sentencepiece import SentencePieceProcessor

    return CheckedEncoder(read_model(content), SentencePieceProcessor(model_proto=content))


def encode_documents(documents: DataFrame, model_path: str, threads: int = 2) -> DataFrame:
    """``doc_id``, ``ids``, ``decoded`` and ``same_as_library`` of each document.

    ``threads`` is the number of threads a task encodes and decodes with. Null
    and empty texts have no ids and decode to the empty text.
    """
    with open(model_path, "rb") as file:
        content = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches):
        encoder = checked_encoder(content.value, threads)
        for batch in batches:
            for at, texts in byte_slices(batch.column("text")):
                ids, counts = encoder.encode(texts)
                ends = np.cumsum(counts)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids.astype(np.int32)))
                numbers, found, words = encoder.words(texts)
                odd = np.array([w in encoder.differs for w in found], bool) if encoder.differs else np.zeros(len(found), bool)
                same = encoder.per_text(odd[numbers].astype(np.int64), words) == 0 if found else np.ones(len(texts), bool)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(texts)), lists, encoder.text.decode(ids, counts), pa.array(same)], ["doc_id", "ids", "decoded", "same_as_library"])

    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string, same_as_library boolean")


def crc32_of_ids(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids as little-endian 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4").tobytes())
