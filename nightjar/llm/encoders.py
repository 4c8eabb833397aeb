"""Tokenizers for batches of whole texts, in Arrow arrays.

Subword models never join text across certain white space, so a text is the
sequence of its words as far as encoding goes. ``TextEncoder`` cuts a batch of
texts at such places, encodes each distinct word once, keeps short words it has
seen, and puts ids together with array operations. The ids are those of
encoding each whole text. What it keeps has a bound in words and characters, so
text without such places, as in scripts without spaces, takes no lasting memory. Where a tokenizer's file doesn't promise such places, texts
are encoded whole.
"""

from __future__ import annotations

import functools
import json
import os
import string
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at once, the number of distinct words a process remembers, and their greatest length in characters.
BATCH_BYTES = 2 << 20
MAX_KNOWN = 250_000
MAX_KNOWN_LENGTH = 32

_SPACE, _NEWLINE, _LATIN_LEAD = 0x20, 0x0A, 0xC3
#: Marks that always start a token of their own after a letter.
STOPS = ",.;:!?%$&*#"
_STOPS = np.isin(np.arange(256), list(STOPS.encode()))
_LETTERS = np.isin(np.arange(256), list(string.ascii_letters.encode()))


def byte_slices(texts: pa.Array, most: int = BATCH_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Slices of at most ``most`` bytes of text, or of one longer text, with their positions."""
    ends = np.cumsum(text_bytes(texts))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield at, texts.slice(at, to - at)
        at = to


def text_bytes(texts: pa.Array) -> np.ndarray:
    """UTF-8 bytes of each text; 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)


def ragged_take(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[start:start + length]`` of every pair, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


class TextEncoder:
    """Ids or token counts of texts under one tokenizer.

    ``encode_words`` maps strings to id lists. ``prefix_space`` says that the
    model puts a space before each text, so that a word after one space encodes
    as a text of its own. ``splits`` is False where words can't be told apart.
    """

    def __init__(self, encode_words, prefix_space: bool, splits: bool):
        self.encode_words, self.prefix_space, self.splits = encode_words, prefix_space, splits
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def words(self, texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
        """Number of each word among the distinct ones, the distinct words, words per text."""
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        first, last = (int(offsets[0]), int(offsets[-1])) if len(offsets) else (0, 0)
        if first == last:
            return np.zeros(0, np.int64), [], np.zeros(len(texts), np.int64)
        data, offsets = np.frombuffer(texts.buffers()[2], np.uint8)[first:last], offsets - first
        begins = np.zeros(last - first + 1, bool)
        begins[offsets[:-1]] = True
        cut = np.zeros(last - first + 1, bool)
        if self.splits:
            visible = (data > _SPACE) & (data < 0x7F)
            ends_word = visible.copy()
            ends_word[1:] |= data[:-1] == _LATIN_LEAD
            if self.prefix_space:
                inner = (data[1:-1] == _SPACE) & (visible[2:] | (data[2:] == _LATIN_LEAD)) & ~begins[2:-1]
            else:
                after_letter = _LETTERS[data]
                after_letter[1:] |= (data[:-1] == _LATIN_LEAD) & (data[1:] != 0x97) & (data[1:] != 0xB7)  # not the signs × and ÷
                inner = (data[1:-1] == _SPACE) | (data[1:-1] == _NEWLINE) | (_STOPS[data[1:-1]] & after_letter[:-2])
            cut[1:-2] = inner & ends_word[:-2]
        at = np.flatnonzero((cut | begins)[:-1])
        per_text = np.diff(np.searchsorted(at, offsets))
        buffers = [None, pa.py_buffer(np.append(at, last - first)), pa.py_buffer(data)]
        distinct = pa.Array.from_buffers(pa.large_string(), len(at), buffers).dictionary_encode()
        numbers, found = distinct.indices.to_numpy().astype(np.int64), distinct.dictionary.to_pylist()
        if self.prefix_space:
            own = np.flatnonzero(begins[at] & (data[at] == _SPACE))  # a text's own leading space stays
            kept = [found[i] for i in numbers[own]]
            found = [w[1:] if w[0] == " " else w for w in found] + kept
            numbers[own] = len(found) - len(kept) + np.arange(len(kept))
        return numbers, found, per_text

    def learn(self, words: list[str]) -> np.ndarray:
        """Places of ``words`` in the tables of ids, encoding the new ones; valid until the next call."""
        if len(self.known) > MAX_KNOWN:
            self.forget()
        kept = len(self.known)
        self.starts, self.lengths = self.starts[:kept], self.lengths[:kept]
        self.ids = self.ids[: int(self.starts[-1] + self.lengths[-1]) if kept else 0]
        places = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(places < 0)
        new = sorted(dict.fromkeys(words[i] for i in missing), key=lambda w: len(w) > MAX_KNOWN_LENGTH)
        if new:
            ids = self.encode_words(new)
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter(chain.from_iterable(ids), np.uint32, int(lengths.sum()))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.ids, self.lengths = np.concatenate([self.ids, flat]), np.concatenate([self.lengths, lengths])
            at = dict(zip(new, range(kept, kept + len(new))))
            places[missing] = [at[words[i]] for i in missing]
            self.known.update((w, i) for w, i in at.items() if len(w) <= MAX_KNOWN_LENGTH)
        return places

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and the number of ids of each; null is empty."""
        numbers, found, per_text = self.words(texts)
        at = self.learn(found)[numbers] if found else numbers
        lengths = self.lengths[at] if found else numbers
        return ragged_take(self.ids, self.starts[at] if found else at, lengths), self.per_text(lengths, per_text)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of ids of each text."""
        numbers, found, per_text = self.words(texts)
        at = self.learn(found)[numbers] if found else numbers
        return self.per_text(self.lengths[at] if found else numbers, per_text)

    @staticmethod
    def per_text(lengths: np.ndarray, words: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(lengths))
        ends = np.cumsum(words)
        return sums[ends] - sums[ends - words]


def words_stand_alone(spec: dict) -> bool:
    """Whether a tokenizers file splits text so that no token joins a word and the space after it."""
    steps = spec.get("pre_tokenizer") or {}
    first = (steps.get("pretokenizers") or [steps])[0]
    by_pattern = first.get("type") == "ByteLevel" and first.get("use_regex") and not first.get("add_prefix_space")
    no_spaces = first.get("type") == "Split" and first.get("behavior") == "Removed" and first.get("invert") and r"[^\s" in first["pattern"].get("Regex", "")
    plain_tokens = all(not t["lstrip"] and not t["rstrip"] and not set(t["content"]) & set(STOPS + " \n") for t in spec.get("added_tokens", []))
    normalizers = (spec.get("normalizer") or {}).get("normalizers") or [spec.get("normalizer") or {"type": "NFC"}]
    return bool((by_pattern or no_spaces) and plain_tokens and all(n["type"] in ("NFC", "Lowercase", "Replace") for n in normalizers))


def pieces_start_words(pieces) -> bool:
    """Whether no vocabulary piece goes on after a word has ended."""
    return not any(a != "▁" and b == "▁" for piece in pieces for a, b in zip(piece, piece[1:]))


@functools.lru_cache(maxsize=4)
def load_encoder(model: bytes, suffix: str) -> TextEncoder:
    """The encoder of a model file's content; a process keeps it for later tasks."""
    if suffix == ".json":
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use every core
        tokenizer = Tokenizer.from_str(model.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return TextEncoder(lambda words: [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)], False, words_stand_alone(json.loads(model)))
    if suffix == ".model":
        from nightjar.llm.sentencepiece_codec import read_model
        from sentencepiece import SentencePieceProcessor

        library, spec = SentencePieceProcessor(model_proto=model), read_model(model)
        return TextEncoder(lambda words: library.encode(words, num_threads=1), True, spec.words_stand_alone)
    raise ValueError(f"no tokenizer library for {suffix!r} files; use .json or .model")


def shared_model(spark, path: str):
    """A function for tasks that gives the encoder of the file at ``path``.

    The file is read here and broadcast: executors need no copy of it, and a
    vocabulary is a few megabytes whatever the corpus.
    """
    with open(path, "rb") as file:
        content = spark.sparkContext.broadcast(file.read())
    suffix = os.path.splitext(path)[1]
    return lambda: load_encoder(content.value, suffix)
