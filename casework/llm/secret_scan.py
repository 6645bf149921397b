"""Finding credentials in texts, also those hidden under layers of encoding.

Each text is scanned for the plain patterns. A worklist then decodes what looks
encoded, scans the result and looks for further layers inside, until nothing new
appears. URL and Unicode escapes are replaced in the whole text, so that a key and
its value stay together; base64 and compressed data are layers of their own. A hit in
a decoded layer is reported where its encoded form stands in the text.

All patterns are plain ASCII, so layers are bytes: in the document one for each
character. What unpacks to more than a few megabytes is kept in a temporary file and
searched there, so that memory does not grow with it.
"""

from __future__ import annotations

import base64
import bz2
import lzma
import mmap
import re
import tempfile
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from casework.llm.texts import id_and_text, map_batches

#: The kinds of secret, in the order in which spans of equal start are listed.
KINDS = ("assign", "access", "hex")
#: Bytes of a layer that are decoded at a time, and that are held in memory at most.
PIECE, IN_MEMORY = 1 << 20, 8 << 20

_ASSIGN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE
)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(rb"[0-9a-f]{32,}")

_URL_ESCAPE = re.compile(rb"%([0-9A-Fa-f]{2})")
_UNICODE_ESCAPE = re.compile(rb"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})|&#x([0-9A-Fa-f]{1,6});|&#([0-9]{1,7});|\\([nr])")
#: Printable text in which every character takes two bytes, the other being zero.
_WIDE = (re.compile(rb"(?:[\t\n\r\x20-\x7e]\x00){8,}"), re.compile(rb"(?:\x00[\t\n\r\x20-\x7e]){8,}"))
_BASE64_LINE = re.compile(rb"[A-Za-z0-9+/_-]+={0,2}")
_BASE64 = re.compile(rb"[A-Za-z0-9+/_-]{16,}={0,2}(?:[ \t]*\r?\n[ \t]*[A-Za-z0-9+/_-]+={0,2})*")
_TO_STANDARD = bytes.maketrans(b"-_", b"+/")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def _matches(data: bytes | mmap.mmap) -> Iterator[Span]:
    assigns = data.find(b"=") >= 0 or data.find(b":") >= 0  # Looking for these first saves most of the time.
    for m in _ASSIGN.finditer(data) if assigns else ():
        if m.end(2) - m.start(2) >= 8:
            yield Span("assign", *m.span())
    for m in _ACCESS.finditer(data):
        yield Span("access", *m.span())
    for m in _HEX.finditer(data):
        yield Span("hex", *m.span())


def _as_bytes(text: str) -> bytes:
    """One byte for each character; those beyond Latin-1 stand in no pattern."""
    return text.encode("latin-1", "replace")


def plain_spans(text: str) -> list[Span]:
    """The secrets that stand openly in ``text``: leftmost matches of each kind, in order of position."""
    return in_order(_matches(_as_bytes(text)))


def in_order(spans: Iterable[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


class _Layer(NamedTuple):
    """Decoded data and its place in the document: of each byte, or (without ``starts``) of all of it."""

    data: bytes | mmap.mmap
    place: tuple[int, int]
    starts: Sequence[int] | None = None
    ends: Sequence[int] | None = None

    def span(self, start: int, end: int) -> tuple[int, int]:
        return self.place if self.starts is None else (self.starts[start], self.ends[end - 1])

    def key(self) -> tuple:
        """Equal for equal data at the same place."""
        if isinstance(self.data, bytes):
            return self.data, self.place
        digest = blake2b()
        for at in range(0, len(self.data), PIECE):
            digest.update(self.data[at : at + PIECE])
        return digest.digest(), self.place


def _held(pieces: Iterable[bytes]) -> bytes | mmap.mmap:
    """The joined ``pieces``; in a temporary file if they are large."""
    held, size, file = [], 0, None
    for piece in pieces:
        size += len(piece)
        if file is None:
            held.append(piece)
            if size > IN_MEMORY:
                file = tempfile.TemporaryFile()
                file.writelines(held)
                held = []
        else:
            file.write(piece)
    if file is None:
        return b"".join(held)
    file.flush()
    with file:  # the map keeps the file until it is dropped itself
        return mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)


def _unescape(layer: _Layer, escape: re.Pattern[bytes], decode: Callable[[re.Match[bytes]], bytes]) -> _Layer:
    """Replace each match of ``escape``; the new bytes take the place of what they replace."""
    starts, ends = (None, None) if layer.starts is None else (array("q"), array("q"))

    def pieces() -> Iterator[bytes]:
        at = 0
        for m in escape.finditer(layer.data):
            new = decode(m)
            if starts is not None:
                starts.extend(layer.starts[at : m.start()])
                ends.extend(layer.ends[at : m.start()])
                starts.extend([layer.starts[m.start()]] * len(new))
                ends.extend([layer.ends[m.end() - 1]] * len(new))
            yield layer.data[at : m.start()]
            yield new
            at = m.end()
        if starts is not None:
            starts.extend(layer.starts[at:])
            ends.extend(layer.ends[at:])
        yield layer.data[at:]

    return _Layer(_held(pieces()), layer.place, starts, ends)


def _from_unicode(m: re.Match[bytes]) -> bytes:
    if m[5]:
        return b"\n" if m[5] == b"n" else b"\r"
    code = int(m[1] or m[2] or m[3] or b"0", 16) or int(m[4] or b"0")
    return bytes([code]) if code < 256 else b"?"


def _decompressor(start: bytes):
    """An object that unpacks data which begins with ``start``; None if it is not compressed."""
    if start[:2] == b"\x1f\x8b" or start[:1] == b"\x78" and int.from_bytes(start[:2]) % 31 == 0:
        return zlib.decompressobj(wbits=47)
    if start[:3] == b"BZh":
        return bz2.BZ2Decompressor()
    return lzma.LZMADecompressor() if start == b"\xfd7zXZ\x00" else None


def unpacked(data: bytes | mmap.mmap) -> Iterator[bytes]:
    """The content of gzip, zlib, bzip2 or xz data, piece by piece.

    Several packed members one after the other are all read. Of damaged or truncated data comes what stands before the fault.
    """
    at = 0
    while (member := _decompressor(data[at : at + 6])) is not None:
        try:
            while not member.eof:
                left = getattr(member, "unconsumed_tail", b"")
                new = b"" if left or not getattr(member, "needs_input", True) else data[at : at + PIECE]
                at += len(new)
                piece = member.decompress(left or new, PIECE)
                if not (piece or new or left):
                    return  # truncated
                yield piece
        except (zlib.error, OSError, ValueError, EOFError, lzma.LZMAError):
            return
        at -= len(member.unused_data)


def _from_base64(lines: Iterable[bytes]) -> Iterator[bytes]:
    """The bytes that the characters in ``lines`` stand for."""
    left = b""
    for line in lines:
        left += line.rstrip(b"=").translate(_TO_STANDARD)
        whole = len(left) // 4 * 4
        yield base64.b64decode(left[:whole])
        left = left[whole:]
    if len(left) > 1:  # A single character left over holds no byte.
        yield base64.b64decode(left + b"=" * (4 - len(left)))


def _base64_blocks(data: bytes | mmap.mmap) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """The start and end of each stretch of base64, and those of its lines: single lines, and lines that were wrapped.

    Wrapped lines are equally long, but the first may follow other text and the last
    may be shorter.
    """
    for m in _BASE64.finditer(data):
        lines = [x.span() for x in _BASE64_LINE.finditer(data, *m.span())]
        sizes = [b - a for a, b in lines]
        for n, (a, b) in enumerate(lines):
            if sizes[n] >= 16:
                yield a, b, [(a, b)]
            if n + 1 == len(lines) or sizes[n] < 16 or n and sizes[n - 1] == sizes[n]:
                continue
            last = n + 1
            while last + 1 < len(lines) and sizes[last + 1] <= sizes[last] == sizes[n + 1] and data[lines[last][1] - 1] != ord("="):
                last += 1
            yield a, lines[last][1], lines[n : last + 1]


def _layers(layer: _Layer) -> Iterator[_Layer]:
    """What ``layer`` says without its escapes, and what its packed and encoded stretches say."""
    data = layer.data
    if layer.starts is None and _decompressor(data[:6]) is not None:
        yield _Layer(_held(unpacked(data)), layer.place)
    if _URL_ESCAPE.search(data):
        yield _unescape(layer, _URL_ESCAPE, lambda m: bytes([int(m[1], 16)]))
    if _UNICODE_ESCAPE.search(data):
        yield _unescape(layer, _UNICODE_ESCAPE, _from_unicode)
    for wide in _WIDE if data.find(b"\0") >= 0 else ():
        for m in wide.finditer(data):
            yield _Layer(m[0].replace(b"\0", b""), layer.span(*m.span()))
    for start, end, lines in _base64_blocks(data):
        pieces = (data[x : min(x + PIECE, b)] for a, b in lines for x in range(a, b, PIECE))
        yield _Layer(_held(_from_base64(pieces)), layer.span(start, end))


def scan(text: str) -> tuple[list[Span], list[Span]]:
    """The plain spans of ``text``, and all spans with those of its decoded layers.

    A layer whose data was seen before at the same place is not decoded again, so
    encodings that lead back to themselves end.
    """
    document = _Layer(_as_bytes(text), (0, len(text)), range(len(text)), range(1, len(text) + 1))
    plain = in_order(_matches(document.data))
    found, seen = set(plain), set()
    work = [_layers(document)]
    while work:
        layer = next(work[-1], None)  # One layer at a time: its siblings are decoded later.
        if layer is None:
            work.pop()
        elif layer.data and (key := layer.key()) not in seen:
            seen.add(key)
            found |= {Span(s.kind, *layer.span(s.start, s.end)) for s in _matches(layer.data)}
            work.append(_layers(layer))
    return plain, in_order(found)


_SPANS = "array<struct<kind: string, start: int, end: int>>"


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scan every whole text: ``id``, its ``plain`` spans and ``all_spans``, decoded layers included.

    Positions are code points, the end exclusive. A null or empty text has no
    spans; repeated rows are all returned, a null id stays null, and other columns
    are not read.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        scans = [scan(x.as_py()) for x in batch.column(1)]
        plain, every = (pa.array([[s._asdict() for s in x[k]] for x in scans], kind) for k in (0, 1))
        return pa.RecordBatch.from_arrays([batch.column(0), plain, every], ["id", "plain", "all_spans"])

    return map_batches(id_and_text(docs, id_col, text_col), convert, f"id long, plain {_SPANS}, all_spans {_SPANS}")
