"""Byte-level BPE encoding of whole Arrow batches at a time.

Texts fall apart at their spaces, and most parts stand in many texts. Each
distinct part of a batch is encoded once, all of them in one call; the ids of the
texts are then gathered from there with numpy.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from casework.llm.pretokens import PATTERN, byte_chars

#: Bytes of text that are encoded at a time; bounds the memory of a task.
SLICE_BYTES = 12 << 20

_SPACE = r"[\s\x0b\x{85}\p{Z}]"
#: A space inside or at the end of a longer run of white space belongs to the run's pre-token.
_SPACE_IN_RUN = rf"{_SPACE} (?:{_SPACE}|$)"
#: Parts that could form a run of white space with the part before or after them.
_OPEN_EDGE = rf"^{_SPACE}|{_SPACE}$"


def text_slices(batch: pa.RecordBatch, text: int = 1, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``most`` bytes of text, one row at least."""
    ends = np.cumsum(pc.binary_length(batch.column(text)).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def gathered(ids: np.ndarray, counts: np.ndarray, which: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of texts put together from those of distinct parts, and where each text ends among them.

    ``ids`` has the ids of all distinct parts one after the other, ``counts`` how many each has, ``which`` the part at
    each place of the texts, and ``at`` the place where each text starts, with the end of the last.
    """
    starts, n = (np.cumsum(counts) - counts)[which], counts[which]
    ends = np.cumsum(n)
    places = np.repeat(starts - ends + n, n)
    places += np.arange(len(places))
    return ids[places], np.append(0, ends)[at[1:]]


class BatchBpe:
    """Encodes texts as a byte-level BPE tokenizer file in JSON form does, special strings included."""

    def __init__(self, tokenizer: bytes):
        spec = json.loads(tokenizer)
        as_byte = {c: b for b, c in byte_chars().items()}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(map(as_byte.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self._encoding = tiktoken.Encoding("batch", pat_str=PATTERN.pattern, mergeable_ranks=ranks, special_tokens=special)
        self._pre_tokens = tiktoken.Encoding("pre-tokens", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens=special)
        self._special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self._sizes = np.zeros(max([*ranks.values(), *special.values()]) + 1, dtype=np.int64)
        for token, i in (*ranks.items(), *((s.encode(), i) for s, i in special.items())):
            self._sizes[i] = len(token)

    def encode(self, text: str) -> np.ndarray:
        """The ids of one text."""
        try:
            return self._encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # The library's pattern gives up on runs of a million white-space characters.
            found = []
            for segment in self._special.split(text) if self._special else [text]:
                whole = self._special is not None and self._special.fullmatch(segment)
                found += [segment] if whole else PATTERN.findall(segment)
            return np.concatenate([self._pre_tokens.encode_to_numpy(x, allowed_special="all") for x in found])

    def _encode_parts(self, parts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``parts``, each after a space, and how many each has."""
        open_edge = pc.match_substring_regex(parts, _OPEN_EDGE).to_numpy(zero_copy_only=False)
        inner = parts.filter(pa.array(~open_edge))
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(inner)], inner), " ")[0].as_py()
        ids = self.encode(" " + joined) if len(inner) else np.empty(0, np.uint32)
        part_ends = np.cumsum(pc.binary_length(inner).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
        first_after = np.searchsorted(np.cumsum(self._sizes[ids]), part_ends, side="right")
        counts = np.zeros(len(parts), dtype=np.int64)
        counts[~open_edge] = np.diff(first_after, prepend=0)
        if not open_edge.any():
            return ids, counts
        single = {n: self.encode(f" {parts[n].as_py()}") for n in np.flatnonzero(open_edge).tolist()}
        counts[list(single)] = [len(x) for x in single.values()]
        runs = np.split(ids, np.cumsum(counts[~open_edge])[:-1]) if len(inner) else []
        known = dict(zip(np.flatnonzero(~open_edge).tolist(), runs)) | single
        return np.concatenate([known[n] for n in range(len(parts))]), counts

    def encode_batch(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` one after the other, and where each text ends among them."""
        texts = texts.cast(pa.string())
        whole = pc.match_substring_regex(texts, _SPACE_IN_RUN)
        parts = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        at = parts.offsets.to_numpy()
        at, flat = at - at[0], parts.flatten()
        heads = pc.if_else(whole, texts, flat.take(pa.array(at[:-1]))).dictionary_encode()
        words = flat.dictionary_encode()
        head_ids = [self.encode(x) for x in heads.dictionary.to_pylist()]
        word_ids, word_counts = self._encode_parts(words.dictionary)

        counts = np.concatenate([word_counts, [len(x) for x in head_ids]]).astype(np.int64)
        which = words.indices.to_numpy().copy()
        which[at[:-1]] = len(word_counts) + heads.indices.to_numpy()
        return gathered(np.concatenate([word_ids, *head_ids]), counts, which, at)


@functools.lru_cache(maxsize=2)
def batch_bpe(tokenizer: bytes) -> BatchBpe:
    """Kept by the Python worker from task to task."""
    return BatchBpe(tokenizer)
