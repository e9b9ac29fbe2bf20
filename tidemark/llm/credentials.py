"""Search for credentials in texts, also inside nested encodings.

A text is the first layer. Each layer is scanned, and whatever is encoded in it (percent
escapes, ``\\uXXXX`` escapes, base64 in one line or many, gzip or zlib data in base64, UTF-16) is decoded into further layers
until nothing new appears; a layer seen before at the same place is not opened again. Every
layer knows which part of the original text it came from, so a find in any depth is reported at
its place in the original text. Layers hold bytes, as all that makes up a credential is ASCII; large
ones lie in a nameless temporary file, so that compressed data is read whole at any size.
"""

from __future__ import annotations

import binascii
import hashlib
import mmap
import re
import tempfile
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"(?<![0-9a-f])[0-9a-f]{24,}")
LEAST_ASSIGNED, LEAST_ACCESS = 6, 20
_KEYWORDS = (b"passw", b"secret", b"token", b"apikey", b"api_key")

_BASE64 = re.compile(rb"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}(?![A-Za-z0-9+/_=-])")
# The same over several lines. Signs at its ends, as those around a PEM block, may come along.
_WRAPPED = re.compile(rb"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:[ \t]*\r?\n[ \t]*[A-Za-z0-9+/_-]++)++")
_GOES_ON = re.compile(rb"[ \t]*\r?\n[ \t]*[A-Za-z0-9+/_-]")
_LINE = re.compile(rb"[A-Za-z0-9+/_-]+")
_STANDARD = bytes.maketrans(b"-_", b"+/")
# Marks letters, digits and signs of each alphabet, to see quickly whether a text has a long run of them.
_HEX_BYTES = bytes(1 if chr(b) in "0123456789abcdef" else 0 for b in range(256))
_BASE64_BYTES = bytes(1 if re.match(r"[A-Za-z0-9+/_-]", chr(b)) and b < 128 else 0 for b in range(256))
# Data is decoded in pieces of about this size, and a layer beyond the second size lies in a file.
_PIECE = 3 << 18
_IN_MEMORY = 1 << 24


def scan(text: str | bytes | mmap.mmap) -> list[tuple[int, int, int]]:
    """(start, end, index in KINDS) of every secret written openly in ``text``."""
    data = text.encode("ascii", "replace") if isinstance(text, str) else text
    small = isinstance(data, bytes)
    found = []
    low = data.lower() if small else b""
    if not small or any(word in low for word in _KEYWORDS):
        found += [(m.start(), m.end(), 0) for m in ASSIGN.finditer(data) if m.end(2) - m.start(2) >= LEAST_ASSIGNED]
    if data.find(b"AKIA") >= 0:
        found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(data) if m.end() - m.start() >= LEAST_ACCESS]
    if not small or b"\x01" * 24 in data.translate(_HEX_BYTES):
        found += [(m.start(), m.end(), 2) for m in HEX.finditer(data)]
    return sorted(found)


class _Layer:
    """Decoded data. Byte i came from original characters ``first[i]`` to ``last[i]``, or all of it from ``first`` to ``last``."""

    def __init__(self, data: bytes | mmap.mmap, first: np.ndarray | int, last: np.ndarray | int):
        self.data, self.first, self.last = data, first, last

    def origin(self, start: int, end: int) -> tuple[int, int]:
        if isinstance(self.first, int):
            return self.first, self.last
        return int(self.first[start:end].min()), int(self.last[start:end].max())

    def key(self) -> tuple:
        return hashlib.sha256(self.data).digest(), *(p if isinstance(p, int) else hashlib.sha256(p).digest() for p in (self.first, self.last))

    def encodes(self) -> bool:
        """Whether anything in it may be encoded."""
        data = self.data
        return not isinstance(data, bytes) or b"\x01" * 16 in data.translate(_BASE64_BYTES) or any(mark in data for _, mark, _, _ in _ESCAPES)


def _slices(data: bytes | mmap.mmap, start: int, end: int, unit: int = 1) -> Iterator[bytes]:
    for at in range(start, end, unit * _PIECE):
        yield data[at : min(at + unit * _PIECE, end)]


def _held(pieces: Iterator[bytes]) -> bytes | mmap.mmap:
    """The pieces joined, in a file that vanishes with its last use where they are large."""
    parts, size, file = [], 0, None
    for piece in pieces:
        parts.append(piece)
        size += len(piece)
        if size > _IN_MEMORY:
            file = file or tempfile.TemporaryFile()
            file.write(b"".join(parts))
            parts, size = [], 0
    if file is None:
        return b"".join(parts)
    with file:
        file.write(b"".join(parts))
        file.flush()
        return mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)


def _unescape_percent(run: bytes) -> bytes:
    return bytes.fromhex(run.replace(b"%", b"").decode())


def _unescape_unicode(run: bytes) -> bytes:
    units = np.frombuffer(bytes.fromhex(run.replace(b"\\u", b"").decode()), ">u2")
    return np.where(units < 128, units, ord("?")).astype(np.uint8).tobytes()


# Runs of escapes, a mark they all have, the length of one escape, and what a run stands for: one byte for each escape.
_ESCAPES = [
    (re.compile(rb"(?:%[0-9A-Fa-f]{2})++"), b"%", 3, _unescape_percent),
    (re.compile(rb"(?:\\u[0-9A-Fa-f]{4})++"), b"\\u", 6, _unescape_unicode),
    # ASCII in UTF-16 of either byte order.
    (re.compile(rb"(?:[^\0]\0){4,}+(?:[^\0](?!\0))?"), b"\0", 2, lambda run: run.replace(b"\0", b"")),
]


def _unescaped(layer: _Layer, pattern: re.Pattern, mark: bytes, unit: int, decode: Callable[[bytes], bytes]) -> _Layer | None:
    """The layer with every escape replaced by the byte it stands for, which comes from where the escape does."""
    data = layer.data
    if data.find(mark) < 0 or not pattern.search(data):
        return None

    def pieces() -> Iterator[bytes]:
        at = 0
        for m in pattern.finditer(data):
            yield from _slices(data, at, m.start())
            yield from map(decode, _slices(data, m.start(), m.end(), unit))
            at = m.end()
        yield from _slices(data, at, len(data))

    if isinstance(layer.first, int):
        return _Layer(_held(pieces()), layer.first, layer.last)
    parts, first, last, at = [], [], [], 0
    for m in pattern.finditer(data):
        start, end = m.span()
        each = np.arange(0, end - start, unit)
        parts += [data[at:start], decode(m[0])]
        first += [layer.first[at:start], np.minimum.reduceat(layer.first[start:end], each)]
        last += [layer.last[at:start], np.maximum.reduceat(layer.last[start:end], each)]
        at = end
    return _Layer(b"".join([*parts, data[at:]]), np.concatenate([*first, layer.first[at:]]), np.concatenate([*last, layer.last[at:]]))


def _from_base64(data: bytes | mmap.mmap, lines: list[tuple[int, int]]) -> Iterator[bytes]:
    """What the lines of one base64 run, without padding, stand for."""
    rest = b""
    for start, end in lines:
        for piece in _slices(data, start, end):
            rest += piece.translate(_STANDARD)
            whole = len(rest) // 4 * 4
            yield binascii.a2b_base64(rest[:whole])
            rest = rest[whole:]
    if len(rest) > 1:
        yield binascii.a2b_base64(rest + b"=" * (4 - len(rest)))


def _is_compressed(head: bytes) -> bool:
    return head[:2] == b"\x1f\x8b" or (head[:1] == b"\x78" and int.from_bytes(head[:2], "big") % 31 == 0)


def _inflated(pieces: Iterator[bytes], damaged: Callable[[], None]) -> Iterator[bytes]:
    """What all members of compressed data hold; of a damaged one, what comes before the damage."""
    stream, begun = zlib.decompressobj(47), False
    for piece in pieces:
        while piece:
            if stream.eof:
                piece = piece.lstrip(b"\0")
                stream, begun = zlib.decompressobj(47), False
                continue
            before = stream.copy()
            try:
                plain = stream.decompress(piece, _PIECE)
            except zlib.error:
                for i in range(len(piece)):
                    try:
                        plain = before.decompress(piece[i : i + 1])
                    except zlib.error:
                        break
                    begun = begun or bool(plain)
                    yield plain
                if begun:
                    damaged()
                return
            begun = begun or bool(plain)
            yield plain
            piece = stream.unused_data if stream.eof else stream.unconsumed_tail
    if begun and not stream.eof:
        yield stream.flush()
        damaged()


def _wrapped(data: bytes | mmap.mmap) -> Iterator[list[tuple[int, int]]]:
    """Lines of each base64 run that goes over several.

    All lines of a run are of one length, but for a shorter last one. The first may be shorter too, behind a
    name, so a run is also given with the line before it.
    """
    for m in _WRAPPED.finditer(data):
        before, run = [], []
        for line in _LINE.finditer(data, m.start(), m.end()):
            size, width = line.end() - line.start(), run[0][1] - run[0][0] if run else 0
            if run and (size > width or run[-1][1] - run[-1][0] < width):
                yield from (r for r in (run, before + run) if len(r) > 1)
                before, run = run[-1:], []
            run.append(line.span())
        yield from (r for r in ([run, before + run] if before else [run]) if len(r) > 1)


def _opened(layer: _Layer, lines: list[tuple[int, int]], place: tuple[int, int], damaged: set[tuple[int, int]]) -> Iterator[_Layer]:
    """What a base64 run stands for, as it is and inflated."""
    data = layer.data
    plain = _held(_from_base64(data, lines))
    if len(lines) == 1 or isinstance(layer.first, int):
        yield _Layer(plain, *place)
    else:  # each byte comes from the lines that hold its characters
        ends = np.cumsum([end - start for start, end in lines])
        places = np.array([layer.origin(*line) for line in lines])
        at = np.arange(len(plain))
        first, last = (places[np.searchsorted(ends, char, "right"), i] for i, char in enumerate((at * 4 // 3, (at * 8 + 7) // 6)))
        yield _Layer(plain, first, last)
    if _is_compressed(plain[:2]):
        yield _Layer(_held(_inflated(_from_base64(data, lines), lambda: damaged.add(place))), *place)


def _inside(layer: _Layer, damaged: set[tuple[int, int]]) -> Iterator[_Layer]:
    """Layers encoded in a layer. Places of compressed data that is damaged or cut short join ``damaged``."""
    for escape in _ESCAPES:
        if plain := _unescaped(layer, *escape):
            yield plain
    data = layer.data
    for lines in _wrapped(data):
        yield from _opened(layer, lines, layer.origin(lines[0][0], lines[-1][1]), damaged)
    for m in _BASE64.finditer(data):
        end = m.end() - data[m.end() - 2 : m.end()].count(b"=")
        if (end - m.start()) % 4 != 1:
            # A line that goes on is no damage; the whole run was opened above.
            faults = set() if _GOES_ON.match(data, m.end()) and end == m.end() else damaged
            yield from _opened(layer, [(m.start(), end)], layer.origin(m.start(), m.end()), faults)


def find_secrets(text: str | None) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]], int]:
    """Openly written secrets, all secrets, and the number of places with compressed data that cannot be read to its end."""
    data = (text or "").encode("ascii", "replace")
    base = scan(data)
    root = _Layer(data, 0, len(data))
    if not root.encodes():
        return base, base, 0
    root.first, root.last = np.arange(len(data)), np.arange(1, len(data) + 1)
    spans, damaged, seen = set(base), set(), set()
    open_layers = [_inside(root, damaged)]
    while open_layers:
        found = next(open_layers[-1], None)
        if found is None:
            open_layers.pop()
            continue
        if found.encodes():
            if (key := found.key()) in seen:
                continue
            seen.add(key)
            open_layers.append(_inside(found, damaged))
        spans |= {(*found.origin(a, b), kind) for a, b, kind in scan(found.data)}
    return base, sorted(spans), len(damaged)


def secret_spans(docs: DataFrame) -> DataFrame:
    """Secrets of every row of ``docs``: ``doc_id``, ``base``, ``spans`` and ``n_closed``.

    ``base`` holds those written openly and ``spans`` all, as arrays of ``kind``, ``start`` and ``end`` (code
    points, end exclusive) by start and then kind. ``n_closed`` counts places with compressed data that is
    damaged or cut short, so that only its beginning was searched. Null and empty texts have no secrets.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    as_rows = lambda found: [{"kind": KINDS[k], "start": a, "end": b} for a, b, k in sorted(found, key=lambda s: (s[0], s[2], s[1]))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, spans, closed = [], [], []
            for value in batch.column(1).cast(pa.binary()):
                own, every, left = find_secrets((value.as_py() or b"").decode("utf-8", "replace"))
                base.append(as_rows(own))
                spans.append(as_rows(every))
                closed.append(left)
            columns = [batch.column(0), pa.array(base, pa.list_(span)), pa.array(spans, pa.list_(span)), pa.array(closed, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "base", "spans", "n_closed"])

    spans = "array<struct<kind:string,start:int,end:int>>"
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, f"doc_id long, base {spans}, spans {spans}, n_closed long")


def redact(text: str | None, spans: list[tuple[int, int]], mark: str = "[secret]") -> str | None:
    """The text with each span, or run of overlapping spans, replaced by ``mark``."""
    if not text or not spans:
        return text
    out, at = [], 0
    for start, end in sorted(spans):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redacted(text: Column, mark: str = "[secret]") -> Column:
    """A text column with its secrets replaced by ``mark``; nulls stay null."""

    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            texts = array.to_pylist()
            yield pa.array([t and redact(t, [s[:2] for s in find_secrets(t)[1]], mark) for t in texts], pa.string())

    return F.arrow_udf(run, "string")(text)
