"""Secrets in texts: patterns first, then confirmation by structure.

Three patterns are reported as they match: values assigned to a name such as
``password``, cloud access key ids, and long runs of hexadecimal digits.

Two more kinds are reported only if their content proves to be what it looks
like. Long base64 or hexadecimal runs are decoded and parsed as a private key:
nested lengths must add up to the decoded bytes and the leading version and
first members must be those of a key. Three-part signed tokens must have a
header that decodes to JSON naming an algorithm. Random text of the right
alphabet passes the patterns but not these tests.

A private key in base64 ends where its own lengths say, whatever follows it.
Its lines may be parted by real line breaks or, as in JSON, by escaped ones.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
MIN_ASSIGNED = 12

#: How private keys begin in base64: a DER sequence, or the name of OpenSSH's format.
BASE64_KEY = re.compile(r"M(?=[A-P][A-Za-z0-9+/]{10})|b3BlbnNzaC1rZXktdjEA")
#: The next stretch of base64, after line breaks and indents if there are any; backslashes may escape breaks and slashes.
BASE64_LINE = re.compile(r"(?:(?:[\r\n]|\\+(?:[nr]|(?=/)))[ \t]*)*([A-Za-z0-9+/]+)")
#: Hexadecimal digits, long enough for the shortest private keys.
HEX_KEY = re.compile(r"(?:[0-9a-fA-F]{2}){48,}")
SIGNED_TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{4,}\.[A-Za-z0-9_-]*")

KINDS = ("assign", "access", "hex", "private_key", "signed_token")
REPLACEMENT = "[removed]"

SEQUENCE, INTEGER, OCTETS = 0x30, 0x02, 0x04
OPENSSH_KEY = b"openssh-key-v1\0"
#: Longer members than this are not those of a key.
MAX_KEY_BYTES = 1 << 20


def elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of each element of a DER value; None unless lengths add up to all bytes."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size >= 0x80:
            n = size & 0x7F
            if not 1 <= n <= 4 or at + n > len(data):
                return None
            size = int.from_bytes(data[at : at + n], "big")
            at += n
        if at + size > len(data):
            return None
        found.append((tag, data[at : at + size]))
        at += size
    return found


def openssh_size(read) -> int | None:
    """Bytes that the lengths inside an OpenSSH key add up to; None where they can't be a key's.

    ``read(n)`` gives the first ``n`` bytes, or fewer if there are no more.
    """
    size = len(OPENSSH_KEY)

    def number() -> int | None:
        nonlocal size
        size += 4
        data = read(size)
        return int.from_bytes(data[-4:], "big") if len(data) == size else None

    def member() -> int | None:
        nonlocal size
        length = number()
        if length is not None and length <= MAX_KEY_BYTES:
            size += length
            return length

    cipher, derivation, options, keys = member(), member(), member(), number()
    if not cipher or not derivation or options is None or keys != 1:
        return None
    public, private = member(), member()
    return size if public and private else None


def is_private_key(data: bytes) -> bool:
    """Whether bytes are a private key: an RSA key, an EC key, either in its common wrapping, or an OpenSSH key."""
    if data.startswith(OPENSSH_KEY):
        return openssh_size(lambda n: data[:n]) == len(data)
    whole = elements(data) if data[:1] == bytes([SEQUENCE]) else None
    members = elements(whole[0][1]) if whole and len(whole) == 1 else None
    if not members or len(members) < 2 or members[0][0] != INTEGER or members[0][1] not in (b"\0", b"\1"):
        return False
    tags = [tag for tag, _ in members]
    rsa = len(members) >= 9 and set(tags[:9]) == {INTEGER}
    elliptic = tags[1] == OCTETS and len(members[1][1]) >= 16
    wrapped = tags[1:3] == [SEQUENCE, OCTETS] and elements(members[1][1]) is not None
    return rsa or elliptic or wrapped


def decoded_base64(text: str) -> bytes:
    """Bytes of base64 text in either alphabet; empty if it isn't any."""
    plain = re.sub(r"[\r\n=]", "", text).translate(str.maketrans("-_", "+/"))
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except binascii.Error:
        return b""


def base64_bytes(text: str, start: int, size: int) -> tuple[bytes, int]:
    """The first ``size`` bytes of the base64 lines from ``start``, fewer if they end before, and the position behind them."""
    lines, end, missing = [], start, (4 * size + 2) // 3
    while missing and (line := BASE64_LINE.match(text, end)):
        lines.append(line[1][:missing])
        end = line.start(1) + len(lines[-1])
        missing -= len(lines[-1])
    found = "".join(lines)
    return decoded_base64(found[: len(found) - (len(found) % 4 == 1)]), end  # one character alone holds no byte


def private_key_end(text: str, start: int) -> int | None:
    """Where the private key in base64 that begins at ``start`` ends, by the lengths it states; None if there is none."""
    head, _ = base64_bytes(text, start, len(OPENSSH_KEY))
    if head == OPENSSH_KEY:
        size = openssh_size(lambda n: base64_bytes(text, start, n)[0])
        if size is None:
            return None
    else:
        n = head[1] & 0x7F if head[1] >= 0x80 else 0
        size = 2 + n + (int.from_bytes(head[2 : 2 + n], "big") if n else head[1])
        if n > 4 or head[2 + n : 4 + n] != bytes([INTEGER, 1]):
            return None
    data, end = base64_bytes(text, start, size)
    if not is_private_key(data):
        return None
    padding = "=" * (-size % 3)
    return end + len(padding) if text.startswith(padding, end) else end


def is_signed_token(text: str) -> bool:
    try:
        header = json.loads(decoded_base64(text.partition(".")[0]))
    except ValueError:
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """Start, number of the kind in ``KINDS`` and end of each secret, in order; positions count code points."""

    def found() -> Iterator[tuple[int, int, int]]:
        for m in ASSIGN.finditer(text):
            if m.end(2) - m.start(2) >= MIN_ASSIGNED:
                yield m.start(), 0, m.end()
        if "AKIA" in text:
            for m in ACCESS.finditer(text):
                yield m.start(), 1, m.end()
        for m in HEX.finditer(text):
            yield m.start(), 2, m.end()
        done = 0
        for m in BASE64_KEY.finditer(text):
            if m.start() >= done and (end := private_key_end(text, m.start())):
                yield m.start(), 3, end
                done = end
        for m in HEX_KEY.finditer(text):
            if is_private_key(bytes.fromhex(m[0])):
                yield m.start(), 3, m.end()
        if "eyJ" in text:
            for m in SIGNED_TOKEN.finditer(text):
                if is_signed_token(m[0]):
                    yield m.start(), 4, m.end()

    return sorted(found())


def without_secrets(text: str) -> str:
    """``text`` with every secret, and secrets that touch or overlap as one, replaced by ``REPLACEMENT``."""
    parts, done = [], -1
    for start, _, end in find_secrets(text):
        if start > done:
            parts += [text[max(done, 0) : start], REPLACEMENT]
        done = max(done, end)
    return "".join(parts) + text[max(done, 0) :]


def secret_spans(texts: pa.Array) -> pa.Array:
    spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_secrets(t.as_py() or "")] for t in texts]
    return pa.array(spans, pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})))


def redacted(texts: pa.Array) -> pa.Array:
    return pa.array([without_secrets(t.as_py()) if t.is_valid else None for t in texts], pa.string())


def with_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` plus ``secrets``, the spans found in each text by start and kind; none for null or empty texts."""
    return documents.withColumn("secrets", F.arrow_udf(secret_spans, "array<struct<kind: string, start: int, end: int>>")("text"))


def redact_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with secrets cut out of ``text``; null stays null. All other columns and all rows stay as they are."""
    return documents.withColumn("text", F.arrow_udf(redacted, "string")("text"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
