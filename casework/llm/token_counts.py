"""Token counts by byte-pair merging, without producing token ids."""

from __future__ import annotations

import functools
import heapq
import json

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from casework.llm.pretokens import Remembered, as_chars, pieces, pre_tokens
from casework.llm.texts import id_and_text, map_batches


class TokenCounter:
    """Counts the tokens of texts for a byte-level BPE tokenizer file in JSON form."""

    def __init__(self, tokenizer: bytes):
        spec = json.loads(tokenizer)
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self._ranks = {(left, right): rank for rank, (left, right) in enumerate(merges)}
        #: Strings that are one token wherever they stand in a text.
        self._special = [t["content"] for t in spec["added_tokens"]]
        self._pre_tokens: Remembered[int] = Remembered(lambda x: self.merged_length(as_chars(x.encode())))
        self._pieces: Remembered[int] = Remembered(lambda x: sum(map(self._pre_tokens.__getitem__, pre_tokens(x))))

    def merged_length(self, symbols: str) -> int:
        """How many symbols are left when no adjacent pair can be merged any more.

        A heap yields the pair of lowest rank, leftmost first; a linked list keeps
        the neighbours. An entry whose pair has changed since is passed over.
        """
        ranks, end = self._ranks, len(symbols)
        at: list[str | None] = list(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(ranks[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapq.heapify(heap)
        merges = 0
        while heap:
            _, i, (left, right) = heapq.heappop(heap)
            j = after[i]
            if at[i] != left or j == end or at[j] != right:
                continue
            merges += 1
            at[i], at[j], after[i] = left + right, None, after[j]
            if after[i] < end:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < end and (rank := ranks.get(pair := (at[a], at[b]))) is not None:
                    heapq.heappush(heap, (rank, a, pair))
        return end - merges

    def count(self, text: str) -> int:
        segments = [text]
        for token in self._special:
            segments = [part for segment in segments for part in segment.split(token)]
        return len(segments) - 1 + sum(sum(map(self._pieces.__getitem__, pieces(x))) for x in segments)


@functools.lru_cache(maxsize=2)
def _counter(tokenizer: bytes) -> TokenCounter:
    """Kept by the Python worker from task to task."""
    return TokenCounter(tokenizer)


def count_tokens(docs: DataFrame, tokenizer: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The bytes and tokens of every whole text: ``id``, ``n_bytes``, ``n_tokens``.

    Begin and end tokens are not added; a special token's string inside a text is
    one token. A null or empty text counts zero. Repeated rows are all returned, a
    null id stays null, and other columns are not read.
    """

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        counter = _counter(tokenizer)
        texts = batch.column(1)
        n_bytes = pc.binary_length(texts).cast(pa.int64())
        n_tokens = pa.array([counter.count(x) for x in texts.to_pylist()], pa.int64())
        return pa.RecordBatch.from_arrays([batch.column(0), n_bytes, n_tokens], ["id", "n_bytes", "n_tokens"])

    return map_batches(id_and_text(docs, id_col, text_col), convert, "id long, n_bytes long, n_tokens long")
