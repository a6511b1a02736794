"""Finding credentials in texts.

Plain patterns report named assignments, access-key ids and long hex strings.
Long base64 and hex strings are reported as keys or signed tokens only if
their structure confirms it: a private key's layout whose nested lengths add up
down to the last level, or a signed token's JSON header that names its
algorithm.  Certificates, public keys and signatures are public and give no span.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.arrow_jobs import map_arrow
from encore.tables import load

KINDS = ("assign", "access", "hex", "key", "signed")
BASE_KINDS = KINDS[:3]
MASK = "[secret]"

_ASSIGN = re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
# Keys within YAML are indented, and within JSON their newlines are escaped.
_BREAK = re.compile(r"(?:\r?\n|(?:\\+r)?\\+n)[ \t]*")
_BASE64 = re.compile(rf"[A-Za-z0-9+/]{{24,}}(?:{_BREAK.pattern}[A-Za-z0-9+/]+)*={{0,2}}")
_HEX_ANY = re.compile(r"[0-9a-fA-F]{48,}")
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")

_OPENSSH = b"openssh-key-v1\0"
_INTEGER, _OCTETS, _OBJECT, _SEQUENCE, _TAGGED = 0x02, 0x04, 0x06, 0x30, (0xA0, 0xA1)
# Object ids of password-based encryption (PKCS 5 and PKCS 12) start like this.
_ENCRYPTION = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))


def der_length(data: bytes, at: int = 0) -> tuple[int, int] | None:
    """Start and end of the content of the DER element at ``at``; None if its length field is malformed."""
    if at + 2 > len(data):
        return None
    size, begin = data[at + 1], at + 2
    if size >= 0x80:
        width = size & 0x7F
        if not 1 <= width <= 4 or begin + width > len(data):
            return None
        size, begin = int.from_bytes(data[begin:begin + width], "big"), begin + width
    return begin, begin + size


def _elements(content: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of the DER elements that fill ``content``; None if their lengths don't add up."""
    found, at = [], 0
    while at < len(content):
        inner = der_length(content, at)
        if not inner or inner[1] > len(content):
            return None
        found.append((content[at], content[inner[0]:inner[1]]))
        at = inner[1]
    return found


def _is_private(sequence: bytes) -> bool:
    """Whether a DER sequence's content is laid out as a private key."""
    parts = _elements(sequence)
    if not parts or len(parts) < 2:
        return False
    tags, (first, second) = [tag for tag, _ in parts], (parts[0][1], parts[1][1])
    if tags[0] == _INTEGER and (len(first) != 1 or first[0] > 1):
        return False  # not a version number
    if set(tags) == {_INTEGER}:  # version, then RSA's eight numbers or DSA's five
        return len(parts) in (9, 6) and all(content for _, content in parts)
    if tags[:2] == [_INTEGER, _OCTETS]:  # an elliptic-curve key: version, number, curve and public point
        return len(second) >= 16 and all(t in _TAGGED and _elements(c) for t, c in parts[2:])
    if tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS]:  # version, algorithm and the key in that algorithm's own layout
        inner = _elements(parts[2][1])
        return (_names_algorithm(second) and inner is not None and len(inner) == 1 and all(t in _TAGGED for t in tags[3:])
                and (inner[0][0] in (_INTEGER, _OCTETS) or inner[0][0] == _SEQUENCE and _is_private(inner[0][1])))
    # An encrypted key: how it was encrypted, and its bytes.
    return tags == [_SEQUENCE, _OCTETS] and _names_algorithm(first) and _elements(first)[0][1].startswith(_ENCRYPTION)


def _names_algorithm(sequence: bytes) -> bool:
    parts = _elements(sequence)
    return bool(parts) and parts[0][0] == _OBJECT


def der_key_size(data: bytes) -> int | None:
    """Bytes of the private key in DER that ``data`` starts with, if it does."""
    if data[:1] != b"\x30" or not (outer := der_length(data)) or outer[1] > len(data):
        return None
    return outer[1] if _is_private(data[outer[0]:outer[1]]) else None


def openssh_key_size(data: bytes) -> int | None:
    """Bytes of the OpenSSH private key that ``data`` starts with, if it does: cipher, derivation, keys."""
    if not data.startswith(_OPENSSH):
        return None
    at = len(_OPENSSH)
    for _ in range(3):  # cipher, key derivation and its options
        at += 4 + int.from_bytes(data[at:at + 4], "big")
    count, at = int.from_bytes(data[at:at + 4], "big"), at + 4
    for _ in range(min(count, len(data)) + 1):  # the public keys, then all private ones together
        if at + 4 > len(data):
            return None
        at += 4 + int.from_bytes(data[at:at + 4], "big")
    return at if count and at <= len(data) else None


def _decoded(packed: str) -> bytes:
    """Base64 without padding; a last character that completes no byte is left out."""
    packed = packed[:-1] if len(packed) % 4 == 1 else packed
    return base64.b64decode(packed + "=" * (-len(packed) % 4))


def _key_end(text: str, lines: list[tuple[int, int]]) -> int | None:
    """Where the encoded private key that starts with the first of these lines ends, if it is one."""
    # Letters alone decode too: look at the first bytes before decoding the rest.
    head = _decoded("".join(text[a:b] for a, b in lines[:16]).rstrip("=")[:16])
    outer = der_length(head) if head[:1] == b"\x30" else None
    if not outer and not head.startswith(_OPENSSH[:12]):
        return None
    packed = "".join(text[a:b].rstrip("=") for a, b in lines) if not outer else ""
    size = outer[1] if outer else openssh_key_size(_decoded(packed))
    needed, parts, total = size and -(-size * 4 // 3), [], 0
    for start, end in lines if size else ():
        parts.append(text[start:end].rstrip("="))
        if total + len(parts[-1]) >= needed:
            if outer and not der_key_size(_decoded("".join(parts)[:needed])):
                return None
            last = start + needed - total
            while last < end and text[last] == "=":
                last += 1
            return last
        total += len(parts[-1])
    return None


def _encoded_keys(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Start and end of each key that begins with a line of this base64 text."""
    if text[start - 1:start] == "\\" and text[start] in "nrt":
        start += 1
    lines = []
    for m in _BREAK.finditer(text, start, end):
        lines.append((start, m.start()))
        start = m.end()
    lines.append((start, end))
    done = 0
    for i, (start, _) in enumerate(lines):
        if start >= done and text.startswith(("M", "b3Blbn"), start) and (found := _key_end(text, lines[i:])):
            yield start, found
            done = found


def _signed(token: str) -> bool:
    head = token.split(".", 1)[0]
    try:
        header = json.loads(base64.urlsafe_b64decode(head + "=" * (-len(head) % 4)))
    except (ValueError, binascii.Error, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """All spans as (start, kind number, end) in order; positions count code points."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    for m in _BASE64.finditer(text):
        found += [(start, 3, end) for start, end in _encoded_keys(text, m.start(), m.end())]
    for m in _HEX_ANY.finditer(text):
        data = bytes.fromhex(m[0][:len(m[0]) // 2 * 2])
        if size := der_key_size(data) or openssh_key_size(data):
            found.append((m.start(), 3, m.start() + 2 * size))
    found += [(m.start(), 4, m.end()) for m in _SIGNED.finditer(text) if _signed(m[0])]
    return sorted(found)


def mask_secrets(text: str) -> str:
    """The text with each found span replaced; overlapping spans are replaced as one."""
    parts, at = [], 0
    for start, _, end in find_secrets(text):
        if start >= at:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join(parts) + text[at:]


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per input row its id and ``secrets``: an array of (kind, start, end) by start, then kind.

    NULL and empty texts have an empty array.  Repeated rows and ids give a
    row each, other columns are ignored.
    """
    columns = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in find_secrets(t.as_py() or "")]
                    for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(rows, _SPANS)], ["id", "secrets"])

    schema = (f"id {columns.schema['id'].dataType.simpleString()}, "
              "secrets array<struct<kind: string, start: int, end: int>>")
    return map_arrow(columns, scan, schema).withColumnRenamed("id", id_col)


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All rows and columns, with every found secret in the string column ``text_col`` masked."""

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            texts = [None if (t := x.as_py()) is None else mask_secrets(t) for x in batch.column(at)]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return map_arrow(docs, redact, docs.schema)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_scan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of all documents: counts by pattern, all spans, and a digest of the pattern matches."""
    spans = F.col("secrets")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
    return secret_spans(load(spark, source_dir, "documents")).select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(_listed(F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        _listed(spans).alias("spans"))
