"""Packing token ids into sequences, and the batch encoder behind it. All texts are made up."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from casework.llm.batch_bpe import BatchBpe, text_slices
from casework.llm.packing import HarmonicPacker, cut, pack
from casework.llm.texts import tokenizer_file

PARTS = ["a", "word", "I'll", "é", "中", "12", ".", " ", " ", " ", "\n", "\t", "\xa0", "\x85", "　", "<|endoftext|>"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def encoded(texts):
    ids, ends = BatchBpe(tokenizer_file("byte_bpe_50k.json")).encode_batch(pa.array(texts, pa.string()))
    return [x.tolist() for x in np.split(ids, ends[:-1])]


def test_batches_are_encoded_as_by_the_library(library):
    choose = random.Random(1)
    texts = ["", " ", "  "] + ["".join(choose.choices(PARTS, k=choose.randint(0, 14))) for _ in range(5000)]
    assert encoded(texts) == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_white_space_beyond_the_pattern_of_the_library():
    long, = encoded([" " * 1_500_000 + "a<|endoftext|>b"])
    assert long[-2:] == [50256, 65]


def test_slices_keep_all_rows():
    texts = ["x" * n for n in (5, 0, 40, 3, 3, 3)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(6)), pa.array(texts)], ["id", "text"])
    slices = list(text_slices(batch, most=10))
    assert [t for s in slices for t in s.column(1).to_pylist()] == texts
    assert len(slices) > 2


@pytest.mark.parametrize("n", [1, 7, 8, 9, 31])
def test_pieces_cover_a_document(n):
    pieces = list(cut(n, 8))
    assert [start for start, _ in pieces] == [sum(size for _, size in pieces[:i]) for i in range(len(pieces))]
    assert sum(size for _, size in pieces) == n
    assert all(size & (size - 1) == 0 and size <= 8 for _, size in pieces)


def test_left_over_pieces_need_no_padding():
    choose = random.Random(2)
    packer, sequences = HarmonicPacker(16), []
    for doc in range(300):
        sequences += packer.add(doc, np.arange(choose.randint(1, 50), dtype=np.uint32))
    assert all(sum(len(p.ids) for p in s) == 16 for s in sequences)
    rest = [sum(len(p.ids) for p in s) for s in packer.rest()]
    assert all(n & (n - 1) == 0 for n in rest)
    assert sum(n < 16 for n in rest) == len({n for n in rest if n < 16})


def test_length_must_be_a_power_of_two():
    with pytest.raises(ValueError):
        HarmonicPacker(100)


def test_every_token_lies_in_one_piece(odd_corpus, library):
    rows = pack(odd_corpus, tokenizer_file("byte_bpe_50k.json"), end_id=1, capacity=16).collect()
    texts = odd_corpus.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).collect()
    want = sorted(library.encode(t.text, add_special_tokens=False).ids + [1] for t in texts)
    assert sum(r.length for r in rows) == sum(map(len, want))
    sequences = defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [a for a, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        total = sum(n for _, n in pieces)
        assert total <= 16 and total & (total - 1) == 0
    docs = defaultdict(dict)
    for r in rows:
        if r.id is not None and r.id != 6:  # 6 and null stand for several rows
            docs[r.id][r.start] = np.frombuffer(r.ids, dtype="<u4").tolist()
    for t in texts:
        if t.doc_id in docs:
            own = docs[t.doc_id]
            assert [i for start in sorted(own) for i in own[start]] == library.encode(t.text, add_special_tokens=False).ids + [1]


def test_no_documents(corpus):
    assert pack(corpus([]), tokenizer_file("byte_bpe_50k.json"), end_id=1).count() == 0
