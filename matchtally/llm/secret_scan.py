"""Secrets in texts: pattern matches, and encoded keys confirmed by their structure.

Patterns find assignments (``password = ...``), access keys and long hex runs.
Base64 and hex candidates are also decoded and parsed, and reported only when
what they hold is built like a key:

* ``jwt``: a signed token, whose header and payload decode to JSON objects and
  whose header names an algorithm;
* ``der``: a PKCS#1, PKCS#8 or SEC1 private key or a public key, whose nested
  DER lengths fit and whose first fields have the types the format asks for;
* ``ssh``: an OpenSSH private or public key, whose length-prefixed fields fit.

Positions are code points, end exclusive. Null and empty texts have no spans.
Each text is scanned whole in one task; a match never crosses documents.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchtally.llm.common import ids_and_text, read, slices, texts

KINDS = ("assign", "access", "hex", "jwt", "der", "ssh")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
# A run starts only where no run character stands before it, so a longer match within one cannot exist.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}+")
# The first part also matches alone, so a long run that starts no token is passed over once.
JWT = re.compile(r"eyJ[A-Za-z0-9_-]++(\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]*+)?")
# Lines of base64 in either alphabet. Dashes belong to the URL-safe one, but not those that frame a PEM key.
ENCODED = re.compile(r"""(?:(?<![A-Za-z0-9+/_-])(?!KEY-----)|(?<=KEY-----))(?=[A-Za-z0-9+/_-]{32})
    (?:[A-Za-z0-9+/_]++|-(?!----(?:BEGIN|END)\x20))++
    (?:\r?\n(?:[A-Za-z0-9+/_]++|-(?!----(?:BEGIN|END)\x20))++)*+={0,2}""", re.X)
LINE = re.compile(r"[^\r\n]+")
INTEGER, BITS, OCTETS, OID, SEQUENCE = 2, 3, 4, 6, 0x30


def _tlv(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """Tag, content start and content end of the DER element at ``at``, if it fits before ``end``."""
    if at + 2 > end:
        return None
    tag, size, at = data[at], data[at + 1], at + 2
    if size >= 0x80:
        width = size & 0x7F
        if not 1 <= width <= 4 or at + width > end or data[at] == 0:
            return None
        size, at = int.from_bytes(data[at:at + width], "big"), at + width
    return (tag, at, at + size) if at + size <= end else None


def _children(data: bytes, at: int, end: int) -> list[tuple[int, int, int]] | None:
    """All elements from ``at`` that fill the space up to ``end`` exactly."""
    found = []
    while at < end:
        element = _tlv(data, at, end)
        if element is None:
            return None
        found.append(element)
        at = element[2]
    return found


def is_der_key(data: bytes) -> bool:
    """Whether ``data`` starts with one DER sequence built like a private or public key."""
    outer = _tlv(data, 0, len(data))
    if outer is None or outer[0] != SEQUENCE or len(data) - outer[2] > 2:
        return False
    parts = _children(data, outer[1], outer[2])
    if not parts:
        return False
    tags = [x[0] for x in parts]
    if len(tags) >= 9 and set(tags[:9]) == {INTEGER}:
        return True  # PKCS#1
    if tags[0] == SEQUENCE and tags[1:] == [BITS] or tags[:3] == [INTEGER, SEQUENCE, OCTETS]:
        names = parts[0] if tags[0] == SEQUENCE else parts[1]
        inner = _children(data, names[1], names[2])
        return bool(inner) and inner[0][0] == OID  # a public key or PKCS#8
    return tags[:2] == [INTEGER, OCTETS] and data[parts[0][1]:parts[0][2]] == b"\x01"  # SEC1


def is_ssh_key(data: bytes) -> bool:
    """Whether ``data`` is an OpenSSH private key container or a public key blob."""
    at = 15 if data.startswith(b"openssh-key-v1\0") else 0
    fields = []
    while at + 4 <= len(data) and len(fields) < 3:
        size = int.from_bytes(data[at:at + 4], "big")
        if at + 4 + size > len(data):
            return False
        fields.append(data[at + 4:at + 4 + size])
        at += 4 + size
    named = bool(fields) and re.match(rb"(ssh-|ecdsa-sha2-|sk-)[a-z0-9@.-]+\Z", fields[0]) is not None
    return len(fields) >= 2 and (named or data.startswith(b"openssh-key-v1\0") and len(fields) == 3)


def _key_kind(data: bytes) -> str:
    return "der" if is_der_key(data) else "ssh" if is_ssh_key(data) else ""


def is_signed_token(token: str) -> bool:
    """Whether the first two parts of ``token`` are JSON objects and the first names an algorithm."""
    try:
        head, body = (json.loads(base64.urlsafe_b64decode(x + "=" * (-len(x) % 4))) for x in token.split(".")[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(body, dict) and isinstance(head.get("alg"), str)


def _decode(run: str) -> bytes:
    run = re.sub(r"[\r\n=]", "", run).replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(run[:len(run) - (len(run) % 4 == 1)] + "=" * (-len(run) % 4))
    except binascii.Error:
        return b""


def _der_chars(head: bytes) -> int:
    """How many base64 characters the DER element takes that starts with ``head``."""
    width = head[1] & 0x7F if head[1] >= 0x80 else 0
    size = int.from_bytes(head[2:2 + width], "big") if width else head[1]
    return -(-4 * (2 + width + size) // 3)


def encoded_keys(text: str, start: int, end: int) -> list[tuple[int, int, str]]:
    """Keys in a run of encoded lines; the lines before and after a key may be plain words that look encoded."""
    lines = [m.span() for m in LINE.finditer(text, start, end)]
    found, at = [], 0
    while at < len(lines):
        first, ends = lines[at][0], []
        head = _decode(text[first:min(first + 24, end)])
        if head[:1] == b"\x30" and len(head) > 6:
            left, last = _der_chars(head), at
            while left > 0 and last < len(lines):
                left, last = left - lines[last][1] + lines[last][0], last + 1
            ends = [last - 1] if left <= 0 else []
        elif head.startswith(b"openssh-key-v1\0"):
            ends = [len(lines) - 1]
        elif head[4:].startswith((b"ssh-", b"ecdsa-sha2-", b"sk-")):
            ends = [at, len(lines) - 1]
        for last in ends:
            data = _decode(text[first:lines[last][1]])
            kind = _key_kind(data)
            if kind:
                found.append((first, lines[last][1], kind))
                at = last
                break
        at += 1
    return found


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Pattern matches as (start, end, kind)."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    return found + [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]


def confirmed_spans(text: str, hexes: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Encoded keys and signed tokens whose structure holds, as (start, end, kind)."""
    found = []
    if "eyJ" in text:
        found += [(m.start(), m.end(), "jwt") for m in JWT.finditer(text) if m[1] and is_signed_token(m[0])]
    for m in ENCODED.finditer(text):
        found += encoded_keys(text, m.start(), m.end())
    for start, end, _ in hexes:
        data = bytes.fromhex(text[start:end - (end - start) % 2])
        kind = _key_kind(data)
        if kind:
            found.append((start, end, kind))
    return found


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """Every span of ``text``, by start, then kind, then end."""
    base = base_spans(text)
    spans = {*base, *confirmed_spans(text, [x for x in base if x[2] == "hex"])}
    return sorted(spans, key=lambda x: (x[0], KINDS.index(x[2]), x[1]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        spans = [[{"kind": k, "start": a, "end": b} for a, b, k in find_secrets(x)] for x in texts(batch[1])]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch[0], pa.array(spans, kind)], ["doc_id", "spans"])


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its ``spans``: an array of (kind, start, end)."""
    return ids_and_text(docs, id_col, text_col).mapInArrow(_scan, "doc_id long, spans array<struct<kind string, start long, end long>>")


def redact(text: str) -> str:
    """``text`` with every secret replaced by ``[secret]``; overlapping spans become one."""
    out, at = [], 0
    for start, end, _ in find_secrets(text):
        if start >= at:
            out += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join(out) + text[at:] if out else text


def redact_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the secrets of every text replaced; texts without one are unchanged, null stays null."""
    place = docs.columns.index(text_col)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            clean = pa.array([None if x is None else redact(x) for x in batch[place].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:place], clean, *batch.columns[place + 1:]], batch.schema.names)

    return docs.mapInArrow(rewrite, docs.schema)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by pattern, and all spans with those confirmed by structure."""
    found = scan_secrets(read(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
                        F.sha2(_joined(base).cast("binary"), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
