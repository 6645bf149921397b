"""Byte-level BPE encoding and decoding through a sentencepiece model made from the vocabulary.

The ranks of a byte-level vocabulary are written out as a sentencepiece BPE
model: each token's bytes become printable characters, its score is its negative
rank, and the normaliser changes nothing. The library then merges the
best-ranked pair first, as the ranks demand. Pre-tokens are encoded separately;
decoding maps ids back to bytes, so every text returns unchanged.
"""

from __future__ import annotations

import base64
import functools
import struct

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from casework.llm.pretokens import Remembered, as_chars, pieces, pre_tokens
from casework.llm.texts import id_and_text, map_batches

#: Encoded pre-tokens, and pieces of text, that a Python worker keeps; twice as many take about 50 MB.
REMEMBERED = 120_000
#: Values of the model format: the type of the unknown piece, and the kind of model.
_UNKNOWN, _BPE = 2, 2


def read_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """The token bytes and ranks of a ``.tiktoken`` file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines()) if token}


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol-buffer field: a varint, a 32-bit float or a length with its bytes."""

    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the ranks; the unknown piece follows the last rank."""
    by_rank = sorted(ranks, key=ranks.__getitem__)
    if [ranks[t] for t in by_rank] != list(range(len(by_rank))):
        raise ValueError("the vocabulary's ranks must run from 0 without gaps")
    tokens = [_field(1, _field(1, as_chars(t).encode()) + _field(2, -float(rank))) for rank, t in enumerate(by_rank)]
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, _UNKNOWN))
    no_such_id = (1 << 64) - 1  # -1: the model has no begin, end or padding piece
    trainer = _field(3, _BPE) + _field(40, len(tokens)) + b"".join(_field(n, no_such_id) for n in (41, 42, 43))
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(tokens) + unknown + _field(2, trainer) + _field(3, normaliser)


class ByteBpe:
    """Encodes texts to ids and decodes ids to bytes."""

    def __init__(self, vocabulary: bytes):
        ranks = read_ranks(vocabulary)
        self.tokens = sorted(ranks, key=ranks.__getitem__)
        self._ranks = ranks
        self._model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(ranks))
        self._pre_tokens: Remembered[bytes] = Remembered(self._encode_pre_token, REMEMBERED)
        self._pieces: Remembered[bytes] = Remembered(self._encode_piece, REMEMBERED)

    def _encode_pre_token(self, pre_token: str) -> bytes:
        data = pre_token.encode()
        whole = self._ranks.get(data)
        ids = self._model.encode(as_chars(data)) if whole is None else [whole]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_piece(self, piece: str) -> bytes:
        return b"".join(map(self._pre_tokens.__getitem__, pre_tokens(piece)))

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        return b"".join(map(self._pieces.__getitem__, pieces(text)))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@functools.lru_cache(maxsize=2)
def _codec(vocabulary: bytes) -> ByteBpe:
    """Kept by the Python worker from task to task."""
    return ByteBpe(vocabulary)


@functools.lru_cache(maxsize=2)
def _tokens(vocabulary: bytes) -> list[bytes]:
    """The bytes of each id: all that decoding needs."""
    ranks = read_ranks(vocabulary)
    return sorted(ranks, key=ranks.__getitem__)


def id_lists(encoded: list[bytes]) -> pa.ListArray:
    """An Arrow list of 32-bit ids for each item's bytes."""
    ends = np.cumsum([0, *(len(x) // 4 for x in encoded)], dtype=np.int64)
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(encoded), dtype="<i4")))


def encode(docs: DataFrame, vocabulary: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text: ``id`` and the text's token ``ids``.

    A null or empty text has no ids. Repeated rows are encoded alike and all
    returned; a null id stays null; other columns are not read.
    """

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        codec = _codec(vocabulary)
        ids = id_lists([codec.encode(x) for x in batch.column(1).to_pylist()])
        return pa.RecordBatch.from_arrays([batch.column(0), ids], ["id", "ids"])

    return map_batches(id_and_text(docs, id_col, text_col), convert, "id long, ids array<int>")


def decode(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """Add each row's ``decoded`` bytes to ``id`` and ``ids``. Null ids decode to nothing."""

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = _tokens(vocabulary)
        # One document at a time: the ids of a whole batch as Python integers would take hundreds of megabytes.
        lists = (x.values.to_numpy().tolist() if x.is_valid else () for x in batch.column(1))
        decoded = pa.array([b"".join(map(tokens.__getitem__, ids)) for ids in lists], pa.binary())
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), decoded], ["id", "ids", "decoded"])

    return map_batches(encoded.select("id", "ids"), convert, "id long, ids array<int>, decoded binary")
