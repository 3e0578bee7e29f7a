"""Secrets in texts: patterns, and long encoded runs confirmed by what they decode to.

Three patterns are reported as they match: assignments to names such as password
or token, access key ids and long hexadecimal runs. Further candidates are
reported only once their structure is confirmed: signed tokens whose header
names an algorithm, and base64 or hexadecimal runs that decode to a private key whose
nested lengths fit exactly. Public keys are no secrets.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfwise.llm.frames import per_document

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CAPITAL_HEX = re.compile(r"[0-9A-F]{40,}")
# A whole run of a token's characters that two more parts follow. The token may begin anywhere in the run.
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]{11,}+)(?=(\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]*+))")
# Line breaks and slashes may be written with a backslash, as in JSON.
# An encrypted key in the older form has two header lines that name its cipher.
ARMOUR = re.compile(r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----(?:\s|\\+[nr])*+"
                    r"(Proc-Type: 4,ENCRYPTED(?:\s|\\+[nr])++DEK-Info: [A-Z0-9-]+,(?:[0-9A-F]{16}){1,2}(?=[\s\\]))?"
                    r"((?:[A-Za-z0-9+/=\s]|\\+[nrt/])++)-----END \1-----")
ESCAPED = re.compile(r"\\+(?:[nrt]|(?=/))")
ENCODED = re.compile(r"([A-Za-z0-9+/]{40,})={0,2}")
# Where a key may begin in a base64 run: a DER sequence, or OpenSSH's marker.
BEGINS = re.compile(r"(?=M[A-Za-z0-9+/]{7}|b3BlbnNzaC1rZXktdjEA)")
OPENSSH = b"openssh-key-v1\0"
# Object identifiers of password-based encryption begin so (PKCS 5 and 12).
PASSWORD_BASED = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c"))
# The kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "signed", "key")
# Every text with a span holds a match of this.
HINT = (r"AKIA[A-Z0-9]{16}|[0-9a-f]{24}|(?i:password|passwd|secret|token|api_?key)[\"']? *[:=]"
        r"|eyJ|-----BEGIN|[A-Za-z0-9+/]{40}")


def elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of the DER elements that fill ``data`` exactly, None if none do."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size & 128:
            n = size & 127
            if not 0 < n < 5 or at + n > len(data):
                return None
            size = int.from_bytes(data[at:at + n], "big")
            at += n
        if at + size > len(data):
            return None
        found.append((tag, data[at:at + size]))
        at += size
    return found


def is_openssh_key(data: bytes) -> bool:
    """Whether OpenSSH's marker is followed by cipher, its options, public keys and private part, and no more."""
    at = len(OPENSSH)

    def field() -> int:
        """Size of the field that begins here, which is passed over."""
        nonlocal at
        size = int.from_bytes(data[at:at + 4], "big")
        at += 4 + size
        return size

    named = field() and field()
    field()
    keys = int.from_bytes(data[at:at + 4], "big")
    at += 4
    for _ in range(keys):
        if at >= len(data):
            return False
        field()
    # Some ciphers add a checksum of 16 bytes.
    return bool(named and keys and at < len(data) and field()) and len(data) - at in (0, 16)


def is_key(data: bytes) -> bool:
    """Whether bytes encode a private key, plain or encrypted: a DER sequence of its parts, or OpenSSH's own form."""
    if data.startswith(OPENSSH):
        return is_openssh_key(data)
    outer = elements(data) if data[:1] == b"\x30" else None
    inner = elements(outer[0][1]) if outer and len(outer) == 1 else None
    if not inner or len(inner) < 2:
        return False
    (first, version), (second, content) = inner[:2]
    if first == 0x30:  # how it is encrypted, then the encrypted key
        how = elements(version)
        return len(inner) == 2 and second == 0x04 and bool(how) and how[0][0] == 0x06 and how[0][1].startswith(PASSWORD_BASED)
    if first != 0x02 or len(version) != 1:
        return False
    if second == 0x30:  # the algorithm, then the key
        algorithm = elements(content)
        return len(inner) > 2 and bool(algorithm) and algorithm[0][0] == 0x06
    return second == 0x04 or len(inner) >= 6 and all(tag == 0x02 for tag, _ in inner[1:])


def key_from(run: str) -> int | None:
    """Where in a base64 run a private key begins that fills the rest."""
    for m in BEGINS.finditer(run):
        at, size = m.start(), (len(run) - m.start()) * 3 // 4
        if (len(run) - at) % 4 == 1:
            continue
        head = decoded(run[at:at + 28])
        if head.startswith(OPENSSH):
            fits = int.from_bytes(head[len(OPENSSH):len(OPENSSH) + 4], "big") < size
        else:
            wide = head[1] & 127 if head[1] & 128 else 0
            fits = head[0] == 0x30 and size == 2 + wide + (int.from_bytes(head[2:2 + wide], "big") if wide else head[1])
        if fits and is_key(decoded(run[at:])):
            return at
    return None


def decoded(text: str) -> bytes:
    """The bytes of a base64 run in either alphabet, padded as needed; nothing if it isn't one."""
    text = "".join(text.split()).rstrip("=").translate({45: 43, 95: 47})
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except ValueError:
        return b""


def signed_from(run: str) -> int | None:
    """Where in a run a header begins that fills the rest and names how a token is signed."""
    headers: dict[int, tuple[int, str]] = {}
    at = run.find("eyJ")
    while at >= 0:
        if at % 4 not in headers:  # places a multiple of four apart are decoded together
            headers[at % 4] = at, decoded(run[at:]).decode("latin-1").rstrip()
        first, text = headers[at % 4]
        try:
            header, end = json.JSONDecoder().raw_decode(text, (at - first) // 4 * 3)
            if end == len(text) and isinstance(header, dict) and isinstance(header.get("alg"), str):
                return at
        except (ValueError, RecursionError):
            pass
        at = run.find("eyJ", at + 1)
    return None


def spans(text: str) -> Iterator[tuple[int, int, int]]:
    """Start, number of the kind and end of every secret in a text."""
    for m in ASSIGN.finditer(text):
        if len(m[1]) >= 6:
            yield m.start(), 0, m.end()
    for kind, pattern in ((1, ACCESS), (2, HEX)):
        for m in pattern.finditer(text):
            yield m.start(), kind, m.end()
            if kind == 2 and len(m[0]) % 2 == 0 and is_key(bytes.fromhex(m[0])):
                yield m.start(), 4, m.end()
    for m in CAPITAL_HEX.finditer(text):
        if not m[0].isdigit() and len(m[0]) % 2 == 0 and is_key(bytes.fromhex(m[0])):
            yield m.start(), 4, m.end()
    done = 0
    for m in SIGNED.finditer(text) if "eyJ" in text else ():
        at = signed_from(m[1]) if m.start() >= done else None
        if at is not None:
            done = m.end(2)
            yield m.start() + at, 3, done
    armoured = []
    for m in ARMOUR.finditer(text):
        key = decoded(ESCAPED.sub("", m[3]))
        if key and len(key) % 8 == 0 if m[2] else is_key(key):
            armoured.append(m.span())
            yield m.start(), 4, m.end()
    for m in ENCODED.finditer(text):
        at = key_from(m[1])
        if at is not None and not any(a <= m.start() < b for a, b in armoured):
            yield m.start() + at, 4, m.end()


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document the ``spans`` (kind, start, end in characters) of its secrets, in order.

    One row per input row. Null and empty texts have none. Spans of different
    kinds may overlap; those of one kind never do.
    """
    def start():
        def run(texts: pa.Array) -> dict[str, object]:
            maybe = pc.fill_null(pc.match_substring_regex(texts, HINT), False).to_pylist()
            return {"spans": [[{"kind": KINDS[kind], "start": a, "end": b}
                               for a, kind, b in sorted(spans(texts[k].as_py()))] if hint else []
                              for k, hint in enumerate(maybe)]}
        return run

    return per_document(docs, "spans array<struct<kind: string, start: long, end: long>>", start, id_col, text_col)
