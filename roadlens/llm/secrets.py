"""Finds credentials in texts, also where they are wrapped in URL, Unicode, base64 or compressed layers."""

from __future__ import annotations

import base64
import binascii
import bz2
import lzma
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.sources.tables import read_table

# Kind, pattern, group that must reach the least length, least length.
KINDS = (
    (
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        2,
        6,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
URL_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE_ESCAPES = re.compile(
    r"(?:\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2})|\\u[0-9a-fA-F]{4}|\\x[0-9a-fA-F]{2}|&#(?:[0-9]{1,7}|[xX][0-9a-fA-F]{1,6});"
)
# A long run of base64 signs, with further lines if it is wrapped.
BASE64_RUNS = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:\r?\n[A-Za-z0-9+/_-]{4,})*={0,2}")
BASE64_PARTS = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}|[A-Za-z0-9+]{16,}={0,2}")
BASE64_WORDS = re.compile(r"[A-Za-z0-9+]{16,}={0,2}")
UNPRINTABLE = re.compile(r"[\x00-\x08\x0e-\x1f\x7f]")
# Text between other bytes, from the length of the shortest secret. Secrets and what wraps them are ASCII.
STRETCHES = re.compile(rb"[\t-\r\x20-\x7e]{12,}")
# Unpacked data is scanned in windows of this size that overlap, so memory stays bounded.
WINDOW_BYTES = 8 << 20
OVERLAP_BYTES = 64 << 10

FOUND = "array<struct<kind: string, start: bigint, end: bigint, depth: int>>"


class Layer(NamedTuple):
    """A text and, per character, the span of the original text that it came from (None: itself)."""

    text: str
    starts: np.ndarray | None
    ends: np.ndarray | None
    depth: int

    def origin(self, start: int, end: int) -> tuple[int, int]:
        if self.starts is None:
            return start, end
        return int(self.starts[start:end].min()), int(self.ends[start:end].max())


def scan(text: str) -> Iterator[tuple[int, int, int]]:
    """Leftmost non-overlapping matches of each kind: (kind number, start, end)."""
    for number, (_, pattern, group, least) in enumerate(KINDS):
        for match in pattern.finditer(text):
            if match.end(group) - match.start(group) >= least:
                yield number, match.start(), match.end()


def unescaped(layer: Layer, pattern: re.Pattern, decode) -> Layer | None:
    """The whole layer with every escape replaced by what it stands for."""
    pieces, starts, ends, at = [], [], [], 0

    def carry(start: int, end: int) -> None:
        pieces.append(layer.text[start:end])
        own = np.arange(start, end)
        starts.append(own if layer.starts is None else layer.starts[start:end])
        ends.append(own + 1 if layer.ends is None else layer.ends[start:end])

    for match in pattern.finditer(layer.text):
        plain = decode(match.group())
        if plain is None:
            continue
        carry(at, match.start())
        start, end = layer.origin(match.start(), match.end())
        pieces.append(plain)
        starts.append(np.full(len(plain), start))
        ends.append(np.full(len(plain), end))
        at = match.end()
    if not pieces:
        return None
    carry(at, len(layer.text))
    return Layer("".join(pieces), np.concatenate(starts), np.concatenate(ends), layer.depth + 1)


def decode_url(escapes: str) -> str | None:
    try:
        return bytes.fromhex(escapes.replace("%", "")).decode()
    except UnicodeDecodeError:
        return None


def decode_unicode(escape: str) -> str | None:
    if escape.startswith("&"):
        code = int(escape[3:-1], 16) if escape[2] in "xX" else int(escape[2:-1])
    elif len(escape) == 12:
        code = 0x10000 + ((int(escape[2:6], 16) - 0xD800) << 10) + int(escape[8:], 16) - 0xDC00
    else:
        code = int(escape[2:], 16)
    return chr(code) if code < 0x110000 and not 0xD800 <= code < 0xE000 else None


def window_end(window: bytes) -> bytes:
    """What the next window repeats of this one: the overlap, and a base64 run that is still open at the end.

    A run longer than a window is repeated from a multiple of four signs on its line, so that it can be read on.
    """
    cut = max(0, len(window) - OVERLAP_BYTES)
    others = np.flatnonzero(~_IN_RUNS[np.frombuffer(window, np.uint8)])
    start = int(others[-1]) + 1 if len(others) else 0
    if start >= cut:
        return window[cut:]
    if len(window) - start > WINDOW_BYTES:
        line = max(start, window.rfind(b"\n", 0, cut) + 1)
        start = cut - (cut - line) % 4
    return window[start:]


def unpacked(data: bytes) -> Iterator[bytes]:
    """Overlapping windows of what a gzip, zlib, bzip2 or xz stream holds; nothing for other data."""
    if data[:2] == b"\x1f\x8b" or (data[:1] == b"\x78" and int.from_bytes(data[:2]) % 31 == 0):
        stream = zlib.decompressobj(47)
    elif data[:3] == b"BZh":
        stream = bz2.BZ2Decompressor()
    elif data[:6] == b"\xfd7zXZ\x00":
        stream = lzma.LZMADecompressor()
    else:
        return
    kept = b""
    try:
        while True:
            more = stream.decompress(data, WINDOW_BYTES)
            data = getattr(stream, "unconsumed_tail", b"")
            if more:
                yield (window := kept + more)
                kept = window_end(window)
            if stream.eof or not more:
                return
    except (zlib.error, OSError, lzma.LZMAError, EOFError):
        return


def plain_text(data: bytes) -> str | None:
    """The data as text, if it is UTF-8 without control characters."""
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return None
    return None if UNPRINTABLE.search(text) else text


def decoded_runs(layer: Layer) -> Iterator[Layer]:
    """A layer for each run of base64 signs that holds text, packed or not.

    A run is read as it stands, else line by line, else between signs that may also
    separate words. If no reading gives packed data or pure text, the one with the most
    text between other bytes counts. Unpacked data is text whatever bytes it holds. In
    data that is not packed, each character maps to the signs it came from.
    """
    for run in BASE64_RUNS.finditer(layer.text):
        mixed: list[Layer] = []
        for pattern in (BASE64_RUNS, BASE64_PARTS, BASE64_WORDS):
            found, stretches = False, []
            for part in pattern.finditer(layer.text, run.start(), run.end()):
                signs = part.group().rstrip("=")
                places = None
                if "\n" in signs:
                    places = np.array([i for i, c in enumerate(signs) if c not in "\r\n"])
                    signs = signs.replace("\r", "").replace("\n", "")
                signs = signs[: len(signs) - (len(signs) % 4 == 1)]
                try:
                    data = base64.b64decode(signs.translate(_STANDARD) + "=" * (-len(signs) % 4))
                except binascii.Error:
                    continue

                def layer_at(text: str, at: int) -> Layer:
                    # First byte of each character, then the signs that hold it.
                    widths = np.array([len(c.encode()) for c in text])
                    first = at + np.cumsum(widths) - widths
                    low = first * 4 // 3
                    high = np.minimum((first + widths) * 4 // 3 + 1, len(signs)) - 1
                    if places is not None:
                        low, high = places[low], places[high]
                    low, high = low + part.start(), high + part.start()
                    if layer.starts is not None:
                        low, high = layer.starts[low], layer.ends[high] - 1
                    return Layer(text, low, high + 1, layer.depth + 1)

                packed = False
                for window in unpacked(data):
                    text = window.decode(errors="replace")
                    start, end = layer.origin(*part.span())
                    packed = True
                    yield Layer(text, np.full(len(text), start), np.full(len(text), end), layer.depth + 1)
                if packed:
                    found = True
                elif text := plain_text(data):
                    found = True
                    yield layer_at(text, 0)
                else:
                    stretches.extend(layer_at(m.group().decode(), m.start()) for m in STRETCHES.finditer(data))
            if found:
                mixed = stretches
                break
            if sum(len(s.text) for s in stretches) > sum(len(s.text) for s in mixed):
                mixed = stretches
        yield from mixed


_STANDARD = str.maketrans("-_", "+/")
_IN_RUNS = np.zeros(256, bool)
_IN_RUNS[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-\r\n")] = True


def find_secrets(text: str) -> list[tuple[int, int, int, int]]:
    """Every secret of a text as (start, kind number, end, depth), sorted; depth 0 is the text itself.

    Works off a list of layers: each is scanned, then whatever it wraps joins the
    list, until nothing new turns up. A layer seen before is not opened again, so
    texts that decode to themselves or in circles end.
    """
    waiting, seen, found = [Layer(text, None, None, 0)], {text}, {}
    while waiting:
        layer = waiting.pop(0)
        for kind, start, end in scan(layer.text):
            low, high = layer.origin(start, end)
            found.setdefault((low, kind, high), layer.depth)
        inner = []
        if "%" in layer.text:
            inner.append(unescaped(layer, URL_ESCAPES, decode_url))
        if "\\" in layer.text or "&#" in layer.text:
            inner.append(unescaped(layer, UNICODE_ESCAPES, decode_unicode))
        inner.extend(decoded_runs(layer))
        for new in inner:
            if new and new.text not in seen:
                seen.add(new.text)
                waiting.append(new)
    return sorted((*span, depth) for span, depth in found.items())


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Returns ``doc_id`` and ``found``: the kind, code-point span and depth of every secret of each row.

    Depth 0 marks secrets that stand in the text itself; the others were wrapped
    ``depth`` times, and their span covers what holds them. Null and empty texts
    have none; repeated rows are scanned each; an empty table gives an empty one.
    """

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                found = [
                    [{"kind": KINDS[k][0], "start": a, "end": b, "depth": d} for a, k, b, d in find_secrets(t or "")]
                    for t in part.column(1).to_pylist()
                ]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, _FOUND)], ["doc_id", "found"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(scanned, f"doc_id {kind}, found {FOUND}")


_FOUND = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("depth", pa.int32())]))


def span_list(found: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of all documents: counts by kind, a fingerprint of the plain ones, and every span."""
    found = scan_secrets(read_table(spark, tables_dir, "documents"))
    plain = F.filter("found", lambda s: s["depth"] == 0)

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *(count(kind) for kind, *_ in KINDS),
        F.sha2(span_list(plain).cast("binary"), 256).alias("base_sha256"),
        span_list(F.col("found")).alias("spans"),
    )
