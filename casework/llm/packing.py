"""Packing documents of any length into training sequences of one length.

Harmonic packing puts what takes up to 1/k of a sequence into class k and fills the
sequences of a class with k pieces each. Documents may be cut, so they are cut to
fit: into whole sequences, halves, quarters and so on, as their length in binary
says. The pieces of a class then fill its sequences without a gap, and a task
needs to know nothing of the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from casework.llm.batch_bpe import batch_bpe, text_slices
from casework.llm.texts import id_and_text, in_tasks

#: Bits of a sequence's number that count within its task.
_LOCAL_BITS = 36
_SCHEMA = "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Piece(NamedTuple):
    """``ids`` are those of the document from ``start`` on."""

    id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int


def cut(n: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Start and length of each piece of a document of ``n`` tokens: whole sequences, then ever smaller halves."""
    start = 0
    while start < n:
        size = capacity if n - start >= capacity else 1 << ((n - start).bit_length() - 1)
        yield start, size
        start += size


class HarmonicPacker:
    """Fills sequences of ``capacity`` tokens, a power of two, class by class."""

    def __init__(self, capacity: int):
        if capacity < 1 or capacity & (capacity - 1):
            raise ValueError("the length of a sequence must be a power of two")
        self.capacity = capacity
        self._open: dict[int, list[Piece]] = {}

    def add(self, doc: int | None, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Cut a document up; yields the sequences that it fills."""
        for start, size in cut(len(ids), self.capacity):
            pieces = self._open.setdefault(size, [])
            pieces.append(Piece(doc, start, ids[start : start + size], len(ids)))
            if len(pieces) * size == self.capacity:
                yield pieces
                self._open[size] = []

    def rest(self) -> Iterator[list[Piece]]:
        """The sequences for what is left over, full ones first, then shorter ones of a power of two each.

        The largest pieces come first, so their sums meet every such length exactly.
        """
        left = [p for size in sorted(self._open, reverse=True) for p in self._open[size]]
        total = sum(len(p.ids) for p in left)
        sequence, free = [], 0
        for piece in left:
            if not free:
                free = min(self.capacity, 1 << (total.bit_length() - 1))
                total -= free
            sequence.append(piece)
            free -= len(piece.ids)
            if not free:
                yield sequence
                sequence = []


def pack(
    docs: DataFrame, tokenizer: bytes, end_id: int, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every whole text, end it with ``end_id`` and pack all tokens into sequences; one row for each piece.

    ``id``, ``start`` (tokens of the document before the piece), ``length``, ``ids`` (little-endian unsigned 32-bit
    integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Sequences hold ``capacity`` tokens; at
    most one shorter one of each power of two is left over per task, so none needs padding.

    A null or empty text is the end id alone. Repeated rows are all packed, a null id
    stays null, an empty table gives no pieces, and other columns are not read.
    """

    def table(sequences: list[tuple[int, list[Piece]]]) -> pa.RecordBatch:
        rows = []
        for number, pieces in sequences:
            offset = 0
            for p in pieces:
                rows.append((p.id, p.start, len(p.ids), p.ids.tobytes(), p.doc_tokens, number, offset))
                offset += len(p.ids)
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    def run(batches):
        packer, number = HarmonicPacker(capacity), TaskContext.get().partitionId() << _LOCAL_BITS
        for batch in batches:
            for part in text_slices(batch):
                ids, ends = batch_bpe(tokenizer).encode_batch(part.column(1))
                full = []
                for doc, own in zip(part.column(0).to_pylist(), np.split(ids.astype("<u4"), ends[:-1])):
                    full += packer.add(doc, np.append(own, np.uint32(end_id)))
                if full:
                    yield table(list(enumerate(full, number)))
                    number += len(full)
        left = list(packer.rest())
        if left:
            yield table(list(enumerate(left, number)))

    return in_tasks(id_and_text(docs, id_col, text_col), run, _SCHEMA)
