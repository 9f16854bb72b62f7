"""Find credentials in texts, and confirm encoded ones by their structure.

Plain patterns find assignments to names such as password, access key ids and long hexadecimal
strings. Beyond these, long base64 and hexadecimal strings are decoded and reported only if what
they hold is built like a secret: a private key whose nested lengths add up, or a signed token
whose header names its algorithm."""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: All kinds, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "key", "token")
MASK = "[secret]"

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")
_ARMOURED = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----((?:[A-Za-z0-9+/=\s]|\\+[nrt/])+)-----END [A-Z ]*PRIVATE KEY-----")
# Encodings of keys start with a sequence, with the name of their format, or with the first line of a key file.
_BASE64 = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\[nrt]))(?:M[A-P]|b3BlbnNzaC1rZXktdjEA|LS0tLS1CRUdJTi)[A-Za-z0-9+/]{14,}={0,2}")
_NEXT_LINE = re.compile(r"[\x20\t]*(?:\r?\n|(?:\\+r)?\\+n)[\x20\t]*([A-Za-z0-9+/]+={0,2})")
_LONG_HEX = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{62,}")


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every secret, in code points, in order of start and kind."""
    spans = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    spans += [(kind, *m.span()) for kind, pattern in (("access", _ACCESS), ("hex", _HEX)) for m in pattern.finditer(text)]
    if "eyJ" in text:
        spans += [("token", *m.span()) for m in _TOKEN.finditer(text) if is_signed_token(m[0])]
    armoured = [m.span() for m in _ARMOURED.finditer(text) if is_private_key(_decoded(m[1]))] if "PRIVATE KEY" in text else []
    spans += [("key", *span) for span in armoured]
    inside = lambda m: any(start <= m.start() < end for start, end in armoured)
    ends = ((m.start(), _key_end(text, m)) for m in _BASE64.finditer(text) if not inside(m))
    spans += [("key", start, end) for start, end in ends if end]
    spans += [("key", *m.span()) for m in _LONG_HEX.finditer(text) if is_private_key(bytes.fromhex(m[0][: len(m[0]) // 2 * 2]))]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _key_end(text: str, first: re.Match) -> int | None:
    """Where the key ends that starts with this line of base64, or None if there is none.

    Lines of wrapped base64 are equally long, but for the last."""
    begin = _decoded(first[0][:16])
    if begin[0] == 0x30:
        inner = 2 + (begin[1] - 0x80 if begin[1] > 0x80 else 0)
        if begin[inner : inner + 3] not in (b"\x02\x01\0", b"\x02\x01\x01"):
            return None
    lines, ends = [first[0]], [first.end()]
    while len(lines[-1]) == len(lines[0]) and not lines[-1].endswith("=") and (line := _NEXT_LINE.match(text, ends[-1])):
        if len(line[1]) > len(lines[0]):
            break
        lines.append(line[1])
        ends.append(line.end())
    # A word may follow the last line, or a key on a single line.
    found = []
    for count in sorted({len(lines), max(1, len(lines) - 1), 1}, reverse=True):
        data = _decoded("".join(lines[:count]))
        if len(data) > 30 and _holds_key(data):
            if _is_whole(data):
                return ends[count - 1]
            found.append(ends[count - 1])
    return found[0] if found else None


def _is_whole(data: bytes) -> bool:
    """Whether a key or key file ends where the data end."""
    if data.startswith(b"-----BEGIN"):
        return data.rstrip().endswith(b"-----")
    if data.startswith(b"openssh-key-v1\0"):
        at = 15
        for _ in range(3):  # cipher, key derivation and its options
            at += 4 + int.from_bytes(data[at : at + 4])
        keys, at = int.from_bytes(data[at : at + 4]), at + 4
        for _ in range(min(keys, len(data)) + 1):  # public keys, then the private part
            at += 4 + int.from_bytes(data[at : at + 4])
        return at == len(data)
    return True


def _holds_key(data: bytes) -> bool:
    """A private key, or a file with an armoured one."""
    if data.startswith(b"-----BEGIN"):
        return any(is_private_key(_decoded(m[1])) for m in _ARMOURED.finditer(data.decode("latin-1")))
    return is_private_key(data)


def _decoded(text: str) -> bytes:
    text = "".join(re.sub(r"\\+(?:[nrt]|(?=/))", "", text).split()).rstrip("=")
    try:
        return base64.b64decode(text[: len(text) - (len(text) % 4 == 1)] + "=" * (-len(text) % 4 % 3), validate=True)
    except binascii.Error:
        return b""


def is_signed_token(text: str) -> bool:
    """Three parts, the first of which is a JSON object that names an algorithm, the second a JSON object."""
    try:
        header, claims = (json.loads(base64.urlsafe_b64decode(x + "=" * (-len(x) % 4))) for x in text.split(".")[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(claims, dict)


def is_private_key(data: bytes) -> bool:
    """An OpenSSH key, or a sequence of a version number and further values whose lengths fill it exactly."""
    if data.startswith(b"openssh-key-v1\0"):
        at = 15
        for _ in range(3):  # cipher, key derivation and its options
            at += 4 + int.from_bytes(data[at : at + 4])
        return at + 4 <= len(data)
    outer = _value(data, 0)
    if outer is None or outer[0] != 0x30 or outer[2] != len(data):
        return False
    at, tags = outer[1], []
    while at < len(data):
        value = _value(data, at)
        if value is None:
            return False
        tags.append((value[0], data[value[1] : value[2]]))
        at = value[2]
    return len(tags) >= 3 and tags[0][0] == 2 and tags[0][1] in (b"\0", b"\1") and tags[1][0] in (2, 4, 0x30)


def _value(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the value at this place, or None if it doesn't fit."""
    if at + 2 > len(data):
        return None
    length, start = data[at + 1], at + 2
    if length >= 0x80:
        size = length - 0x80
        if not 1 <= size <= 4 or start + size > len(data):
            return None
        length, start = int.from_bytes(data[start : start + size]), start + size
    return (data[at], start, start + length) if start + length <= len(data) else None


def masked(text: str) -> str:
    """The text with every secret replaced; secrets that overlap are replaced together."""
    out, done = [], 0
    for _, start, end in find_secrets(text):
        if start >= done:
            out += [text[done:start], MASK]
        done = max(done, end)
    return "".join(out) + text[done:]


def scan_documents(docs: DataFrame) -> DataFrame:
    """`doc_id`, the number of spans of each plain kind (`n_assign`, `n_access`, `n_hex`), `plain` (these spans)
    and `spans` (all), as kind:start:end in order, joined by commas.

    A null text counts as empty. Repeated rows are scanned each time; other columns are ignored."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_secrets(text) for text in batch.column(1).to_pylist()]
            plain = [[s for s in spans if s[0] in KINDS[:3]] for spans in found]
            counts = [[sum(s[0] == kind for s in spans) for spans in plain] for kind in KINDS[:3]]
            joined = [[",".join("%s:%d:%d" % s for s in spans) for spans in x] for x in (plain, found)]
            yield pa.record_batch([batch.column(0), *[pa.array(x, pa.int64()) for x in counts], *[pa.array(x, pa.string()) for x in joined]],
                                  names=["doc_id", "n_assign", "n_access", "n_hex", "plain", "spans"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(scan, "doc_id long, n_assign long, n_access long, n_hex long, plain string, spans string")


def mask_secrets(docs: DataFrame) -> DataFrame:
    """All rows and columns, with every secret in `text` replaced by a mark; null texts stay null."""
    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(masked, na_action="ignore")

    return docs.withColumn("text", mask("text"))
