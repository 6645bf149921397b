"""Token ids in ORC files, ordered by document id.

ORC keeps the ids as run-length encoded integers in stripes. Each stripe can be
read by a task of its own; row indexes and a Bloom filter on the document id let
a reader skip the stripes and row groups that cannot hold a wanted document.
"""

from __future__ import annotations

import functools
import json
import struct
import zlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from casework.llm.batch_bpe import gathered, text_slices
from casework.llm.pretokens import Remembered, as_chars, byte_chars
from casework.llm.texts import id_and_text, in_tasks

FILE_SCHEMA = "doc_id long, part int, start_in_part long, n_tokens int, ids array<int>"


class WordTokenizer:
    """A tokenizer that drops white space, so that the parts between spaces are encoded apart and remembered."""

    def __init__(self, tokenizer: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._parts: Remembered[bytes] = Remembered(self._encode_part)
        self._words: Remembered[bytes] = Remembered(self._encode_word)

    def _encode_word(self, word: str) -> bytes:
        normal = word.lower() if word.isascii() else self._tokenizer.normalizer.normalize_str(word)
        if normal.isalpha():  # one pre-token: the model can take it as it is
            ids = [t.id for t in self._tokenizer.model.tokenize(as_chars(normal.encode()))]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_part(self, part: str) -> bytes:
        word = part.rstrip(".,")
        if word.lower().isalpha():  # letters and the marks after them are pre-tokens of their own
            return self._words[word] + (self._words[part[len(word):]] if len(word) < len(part) else b"")
        return self._encode_word(part)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        return b"".join(map(self._parts.__getitem__, text.replace("\n", " ").split(" ")))


#: Words of Latin letters, with full stops or commas after them: most parts of most texts.
_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_PLAIN_WORD, _WORD_AND_MARKS = rf"^{_LETTERS}+[.,]*$", rf"^({_LETTERS}+)([.,]+)$"


class BatchWordTokenizer:
    """Encodes whole Arrow batches as ``WordTokenizer`` does single texts: each distinct part once, plain words in one call.

    The vocabulary has tokens for the ends of words. Here a zero character ends each word, and the tokens that take it in
    come first in rank, so it joins the last letter before anything else is merged.
    """

    def __init__(self, tokenizer: bytes):
        spec = json.loads(tokenizer)["model"]
        self._others, suffix = WordTokenizer(tokenizer), spec["end_of_word_suffix"]
        as_byte = {c: b for b, c in byte_chars().items()}
        ranks = {}
        for token, i in spec["vocab"].items():
            ends = token.endswith(suffix)
            letters = token[: -len(suffix)] if ends else token
            if letters and all(c in as_byte for c in letters) and not token.startswith("<|"):
                ranks[bytes(map(as_byte.__getitem__, letters)) + b"\0" * ends] = i
        self._words = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self._sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, i in ranks.items():
            self._sizes[i] = len(token)

    def _encode_plain(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words``, and how many each has."""
        lower = pc.utf8_lower(words)
        marks = pc.replace_substring_regex(lower, _WORD_AND_MARKS, "\\1\0\\2")
        ended = pc.binary_join_element_wise(marks, "\0", "")
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(ended)], ended), "")[0].as_py()
        ids = self._words.encode_to_numpy(joined) if len(words) else np.empty(0, np.uint32)
        ends = np.cumsum(pc.binary_length(ended).to_numpy(zero_copy_only=False).astype(np.int64))
        return ids, np.diff(np.searchsorted(np.cumsum(self._sizes[ids]), ends, side="right"), prepend=0)

    def encode_batch(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` one after the other, and where each text ends among them."""
        parts = pc.split_pattern(pc.replace_substring(texts.cast(pa.string()), "\n", " "), " ")
        at = parts.offsets.to_numpy()
        words = parts.flatten().dictionary_encode()
        plain = pc.match_substring_regex(words.dictionary, _PLAIN_WORD).to_numpy(zero_copy_only=False)
        ids, plain_counts = self._encode_plain(words.dictionary.filter(pa.array(plain)))
        others = [self._others.encode(x) for x in words.dictionary.filter(pa.array(~plain)).to_pylist()]
        counts = np.append(plain_counts, [len(x) // 4 for x in others]).astype(np.int64)
        place = np.empty(len(plain), dtype=np.int64)  # of each part in ``counts``
        place[plain], place[~plain] = np.arange(len(plain_counts)), np.arange(len(plain_counts), len(counts))
        ids = np.append(ids, np.frombuffer(b"".join(others), dtype="<u4"))
        return gathered(ids, counts, place[words.indices.to_numpy()], at - at[0])


@functools.lru_cache(maxsize=2)
def _word_tokenizer(tokenizer: bytes) -> BatchWordTokenizer:
    """Kept by the Python worker from task to task."""
    return BatchWordTokenizer(tokenizer)


def write_token_files(
    docs: DataFrame, path: str, tokenizer: bytes, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every whole text, append ``end_id`` to each, and write ORC files in ascending document order.

    A null or empty text is the end id alone. Rows that repeat an id are all
    written, side by side in the order of their text's hash; a null id comes
    first. An empty table gives files without rows. Other columns are not read.
    """

    def run(batches):
        words, part, start = _word_tokenizer(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in text_slices(batch):
                encoded, ends = words.encode_batch(rows.column(1))
                ids = np.insert(encoded.astype("<i4"), ends, end_id)
                ends = ends + np.arange(1, len(ends) + 1)
                sizes = np.diff(ends, prepend=0)
                starts = start + ends - sizes
                start += int(sizes.sum())
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids))
                parts = pa.array(np.full(len(sizes), part, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), parts, pa.array(starts), pa.array(sizes.astype(np.int32)), lists],
                    ["doc_id", "part", "start_in_part", "n_tokens", "ids"],
                )

    tie = F.xxhash64("text")
    ordered = id_and_text(docs, id_col, text_col).withColumn("tie", tie).repartitionByRange("id", "tie")
    rows = ordered.sortWithinPartitions("id", "tie").select("id", "text")
    (
        in_tasks(rows, run, FILE_SCHEMA).write.option("compression", "zstd")
        .option("orc.bloom.filter.columns", "doc_id")
        .option("orc.row.index.stride", "1000")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The files' rows: one per document, with its token ``ids``."""
    return spark.read.schema(FILE_SCHEMA).orc(path)


def read_documents(spark: SparkSession, path: str, ids: Iterable[int]) -> DataFrame:
    """The rows of a few documents. The Bloom filters and row indexes let the reader skip all other stripes and rows."""
    return read_token_files(spark, path).where(F.col("doc_id").isin(list(ids)))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies in the token stream: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it. Only the totals of the
    parts, one row each, are summed up in order.
    """

    def checksums(batches):
        for batch in batches:
            ids = batch.column(3)
            values = memoryview(np.ascontiguousarray(ids.values.to_numpy(), dtype="<i4")).cast("B")
            at = (ids.offsets.to_numpy().astype(np.int64) * 4).tolist()
            sums = pa.array([zlib.crc32(values[a:b]) for a, b in zip(at, at[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], sums], ["doc_id", "part", "place", "ids_crc32"])

    rows = read_token_files(spark, path)
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("first"))
    placed = rows.select("doc_id", "part", F.struct("start_in_part", "n_tokens").alias("place"), "ids")
    summed = in_tasks(
        placed, checksums, "doc_id long, part int, place struct<start_in_part: long, n_tokens: int>, ids_crc32 long"
    )
    return summed.join(firsts, "part").select(
        "doc_id", (F.col("first") + F.col("place.start_in_part")).alias("start"),
        F.col("place.n_tokens").cast("long").alias("n_tokens"), "ids_crc32",
    )
