"""Token files, encoding and counts against the tokenizer libraries. All texts are made up."""

from __future__ import annotations

import glob
import random
import struct
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from casework.llm import bpe_codec, token_counts, token_files
from casework.llm.pretokens import PATTERN
from casework.llm.texts import SLICE_BYTES, map_batches, tokenizer_file
from odd_texts import ODD_TEXTS

RANKS = tokenizer_file("byte_bpe_50k.tiktoken")
BYTE_JSON, WORD_JSON = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("word_bpe_49k.json")
LIBRARY = tiktoken.Encoding("own", pat_str=PATTERN.pattern, mergeable_ranks=bpe_codec.read_ranks(RANKS), special_tokens={})
BYTE_LIBRARY, WORD_LIBRARY = Tokenizer.from_buffer(BYTE_JSON), Tokenizer.from_buffer(WORD_JSON)
CODEC, COUNTER, WORDS = bpe_codec.ByteBpe(RANKS), token_counts.TokenCounter(BYTE_JSON), token_files.WordTokenizer(WORD_JSON)
BATCH_WORDS = token_files.BatchWordTokenizer(WORD_JSON)

PARTS = [*" \n\t\x1c\x85\u3000ab'sléñ12٣²!?·😀\u0300ſKİΣς.,ß", "<|endoftext|>", "<|startoftext|>", "the ", " and", "..."]


def _ids(data: bytes) -> list[int]:
    return list(struct.unpack(f"<{len(data) // 4}I", data))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=20).map("".join))
def test_encoders_agree_with_the_libraries(text):
    ids = LIBRARY.encode_ordinary(text)
    assert _ids(CODEC.encode(text)) == ids
    assert CODEC.decode(ids) == text.encode()
    assert COUNTER.count(text) == len(BYTE_LIBRARY.encode(text, add_special_tokens=False).ids)
    assert _ids(WORDS.encode(text)) == WORD_LIBRARY.encode(text, add_special_tokens=False).ids


def test_remembered_results_survive_a_full_memory():
    small = bpe_codec.ByteBpe(RANKS)
    small._pieces.limit = small._pre_tokens.limit = 3
    text = " ".join(random.Random(1).choices(["alpha", "beta", "gamma", "delta", "epsilon"], k=200))
    assert _ids(small.encode(text)) == LIBRARY.encode_ordinary(text)


def test_documents_return_unchanged(odd_corpus):
    coded = bpe_codec.decode(bpe_codec.encode(odd_corpus, RANKS), RANKS).collect()
    assert sorted(bytes(r.decoded) for r in coded) == sorted((t or "").encode() for t in [*ODD_TEXTS, "one", "no id", None])


def test_large_batches_are_converted_in_small_slices(corpus):
    def size(batch):
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array([batch.nbytes] * batch.num_rows)], ["id", "bytes"])

    docs = corpus([(i, "many words " * 50_000) for i in range(12)]).coalesce(1)
    got = map_batches(docs.select("doc_id", "text"), size, "id long, bytes long").collect()
    assert [r.id for r in got] == list(range(12)) and max(r.bytes for r in got) <= SLICE_BYTES


def test_token_files_hold_the_stream_in_order(spark, odd_corpus, scratch):
    token_files.write_token_files(odd_corpus, f"{scratch}/tokens", WORD_JSON, end_id=1)
    index = sorted(token_files.token_index(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in index] == [None, None, 0, 1, 2, 3, 4, 5, 6, 6, 7]
    assert [r.start for r in index] == [sum(x.n_tokens for x in index[:i]) for i in range(len(index))]
    for r in index[2:]:
        ids = [*WORD_LIBRARY.encode(ODD_TEXTS[r.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (r.n_tokens, r.ids_crc32) == (len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))


@settings(max_examples=50, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PARTS), max_size=20).map("".join), min_size=1, max_size=20))
def test_batches_of_words_agree_with_the_library(texts):
    ids, ends = BATCH_WORDS.encode_batch(pa.array(texts, pa.string()))
    assert [x.tolist() for x in np.split(ids, ends[:-1])] == [e.ids for e in WORD_LIBRARY.encode_batch(texts, add_special_tokens=False)]


def test_single_documents_are_read_by_their_ids(spark, corpus, scratch):
    token_files.write_token_files(corpus([(n, f"text {n}") for n in range(5000)]), f"{scratch}/many", WORD_JSON, end_id=1)
    found = token_files.read_documents(spark, f"{scratch}/many", [17, 4999, 9999])
    want = {n: [*WORD_LIBRARY.encode(f"text {n}", add_special_tokens=False).ids, 1] for n in (17, 4999)}
    assert {r.doc_id: r.ids for r in found.collect()} == want
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(doc_id" in plan
    files = [orc.ORCFile(f) for f in glob.glob(f"{scratch}/many/*.orc")]
    assert {f.row_index_stride for f in files} == {1000}


def test_empty_tables(spark, corpus, scratch):
    none = corpus([])
    assert bpe_codec.encode(none, RANKS).count() == 0
    assert token_counts.count_tokens(none, BYTE_JSON).count() == 0
    token_files.write_token_files(none, f"{scratch}/none", WORD_JSON, end_id=1)
    assert token_files.token_index(spark, f"{scratch}/none").count() == 0
