"""SimHash fingerprints of documents, and groups of documents whose fingerprints nearly agree."""

from __future__ import annotations

from itertools import batched, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from casework.llm.components import connected_components
from casework.llm.gray_index import close_pairs, gray_rank, smallest_linked
from casework.llm.texts import id_and_text, in_tasks, map_batches, stored, without_ids

BITS = 64
#: Fingerprints that one cell of a split group takes.
CELL_ROWS = 1024


def fingerprint(text: str, shingle_words: int) -> int:
    """The 64-bit SimHash of the text's word shingles, as a signed integer.

    ASCII letters are lower-cased and words end at ASCII white space. A text with
    fewer words is one shingle; a text without words has fingerprint zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    set_bits = np.zeros(BITS, dtype=np.int64)
    for part in batched(zip(*(words[i:] for i in range(n))), 1 << 16):
        hashes = np.array([xxh64_intdigest(b" ".join(x), 42) for x in part], dtype=">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    majority = 2 * set_bits > len(words) - n + 1
    return int.from_bytes(np.packbits(majority).tobytes(), signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``code``, the fingerprint, of every whole text; a null text counts as empty."""

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        codes = [fingerprint(x.as_py(), shingle_words) for x in batch.column(1)]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.int64())], ["id", "code"])

    return map_batches(id_and_text(docs, id_col, text_col), convert, "id long, code long")


def _block_masks(distance: int) -> list[int]:
    """Masks of two blocks out of ``distance + 2``: codes within the distance agree on one mask at least."""
    edges = [BITS * i // (distance + 2) for i in range(distance + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def close_links(codes: DataFrame, distance: int) -> DataFrame:
    """Links that connect all ``node`` whose ``code`` differ in at most ``distance`` bits: ``a``, ``b``.

    Codes meet where they agree on a mask. A group of more than ``CELL_ROWS`` codes
    is dealt into parts, and each pair of parts into a cell of its own, so no task
    takes a whole group. Inside a cell the Gray-order index finds the pairs; only
    enough of them to connect the cell are returned.
    """
    masks = [F.struct(F.lit(i).alias("mask"), F.col("code").bitwiseAND(F.lit(_signed(m))).alias("bits"))
             for i, m in enumerate(_block_masks(distance))]
    keyed = codes.select("node", "code", F.explode(F.array(*masks)).alias("k"))
    keyed = keyed.select("node", "code", F.xxhash64("k.mask", "k.bits").alias("group"))
    large = keyed.groupBy("group").count().where(F.col("count") > CELL_ROWS)
    parts = large.select("group", F.ceil(F.col("count") / CELL_ROWS).alias("parts"))
    own = F.pmod(F.xxhash64("code"), F.col("parts"))
    celled = (
        keyed.join(parts, "group", "left")
        .select("node", "code", "group", F.coalesce("parts", F.lit(1)).alias("parts"))
        .select("node", "code", "group", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select("node", "code", F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))
    )

    def links(table: pa.Table) -> pa.RecordBatch:
        node, code, cell = (table.column(i).to_numpy() for i in range(3))
        code = code.view(np.uint64)
        order = np.lexsort((gray_rank(code), cell))
        node, code, cell = node[order], code[order], cell[order]
        root = smallest_linked(len(node), close_pairs(cell, code, distance))
        linked = root != np.arange(len(node))
        return pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]])], ["a", "b"])

    def run(batches):
        """Hold back the last cell of each batch: its rows may go on in the next."""
        held: list[pa.RecordBatch] = []
        for batch in batches:
            cell = batch.column(2).to_numpy()
            cut = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0
            if cut:
                yield links(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield links(pa.Table.from_batches(held))

    return in_tasks(celled.repartition("cell").sortWithinPartitions("cell"), run, "a long, b long")


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document with its fingerprint and group: ``id``, ``code``, ``component``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked, and
    ``component`` is the smallest id that links lead to. Equal fingerprints are
    linked, those of empty texts too. Repeated rows are all returned. A row
    without an id takes the component of its fingerprint, null if no row with an
    id has it. Other columns are not read.
    """
    coded = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    codes = stored(coded.where("id is not null").groupBy("code").agg(F.min("id").alias("node")), "codes")
    joined = connected_components(close_links(codes, distance))
    groups = codes.join(joined, "node", "left").select("code", F.coalesce("component", "node").alias("component"))
    return coded.join(groups, "code", "left").select("id", "code", "component")


def drop_near_copies(
    docs: DataFrame, shingle_words: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest id stays, all columns unchanged.

    A row without an id can't be told from others and stays.
    """
    groups = near_duplicates(docs, shingle_words, distance, id_col, text_col)
    return without_ids(docs, groups.where("id != component").select("id"), id_col)
