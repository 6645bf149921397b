"""Finding benchmark passages inside documents, with DataFrame functions only.

A passage and a benchmark item are compared as multisets of five-word shingles. The
windows of a document are as long as an item, or end with the text. A window gets a
SimHash fingerprint if it holds enough shingles of some item. Each fingerprint is then looked up in a
multi-index of all items: an item stands there under every block of its bits, and under all
values that differ from a block in a few bits, so that equal keys find every item within the distance.
The items found are compared with the window exactly.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.llm.texts import sized, stored, text_or_empty, without_ids

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Fingerprint bits in which a window and its item may differ. Windows at the least similarity differ in about ten.
DISTANCE = 21
#: Blocks of a fingerprint in the index, and the bits of each.
BLOCKS, BLOCK_BITS = 8, 8
#: Benchmark shingles and index entries that are broadcast at most, up to 40 bytes each; more are joined by a shuffle.
BROADCAST_ENTRIES = 1_000_000


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often and deep inside ``use`` it stands."""
    return F.transform(F.array(value), use)[0]


def _shingles(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """A hash for each run of ``size`` words, in order.

    Words are lower-cased runs of letters and digits. A shorter text is one shingle,
    a text without words has none.
    """
    words = F.filter(F.split(F.lower(text_or_empty(text)), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def runs(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - size)
        every = F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(size)]))
        short = F.when(F.size(hashes) > 0, F.array(F.xxhash64(hashes))).otherwise(F.array().cast("array<long>"))
        return F.when(F.size(hashes) >= size, every).otherwise(short)

    return _let(F.transform(words, lambda w: F.xxhash64(w)), runs)


def _fingerprint(shingles: Column) -> Column:
    """The 64-bit SimHash of an array of hashes: each bit is the majority of theirs."""

    def bit(i: Column) -> Column:
        votes = F.aggregate(shingles, F.lit(0), lambda n, x: n + F.getbit(x, i).cast("int"))
        return (votes * 2 > F.size(shingles)).cast("long")

    return F.aggregate(
        F.sequence(F.lit(63), F.lit(0), F.lit(-1)), F.lit(0).cast("long"), lambda code, i: F.shiftleft(code, 1).bitwiseOR(bit(i))
    )


def _blocks(code: Column) -> Column:
    """One key for each block of the code: its number, followed by its bits."""
    bits = [F.shiftrightunsigned(code, BLOCK_BITS * i).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1).cast("long")) for i in range(BLOCKS)]
    return F.array(*[b + (i << BLOCK_BITS) for i, b in enumerate(bits)])


def _near_blocks(code: Column) -> Column:
    """The keys of all codes' blocks that a code within ``DISTANCE`` may share: one of its blocks differs in few bits."""
    flips = [sum(1 << i for i in bits) for n in range(DISTANCE // BLOCKS + 1) for bits in combinations(range(BLOCK_BITS), n)]
    changes = F.array(*[F.lit(f).cast("long") for f in flips])
    return F.flatten(F.transform(_blocks(code), lambda key: F.transform(changes, lambda flip: key.bitwiseXOR(flip))))


def _shared(a: Column, b: Column) -> Column:
    """How many shingles two arrays have in common, repeats counted as often as both have them."""

    def count(of: Column, x: Column) -> Column:
        return F.size(F.filter(of, lambda y: y == x))

    return F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(count(a, x), count(b, x)))


def _promising_windows(hits: DataFrame, similarity: float) -> DataFrame:
    """Windows that hold enough shingles of an item to be similar to it: ``id``, ``length``, ``first_word``.

    ``hits`` has a row for each ``place`` in a text whose shingle stands ``at`` a place of an item. Windows start at
    these places: any other can move on to the next of them without losing one. They also start where the item
    would, to report a passage from its first word. Running counts tell how many hits lie
    before the start and the end of each.
    """
    place, length = F.col("place"), F.col("length")

    def mark(at: Column, hit: int, first_word: Column, sign: int) -> Column:
        return F.struct(at.alias("at"), F.lit(hit).alias("hit"), first_word.cast("int").alias("first_word"), F.lit(sign).alias("sign"))

    marks = [mark(place, 1, F.lit(None), 0)]
    for start in (place, F.greatest(place - F.col("at"), F.lit(0))):
        marks += [mark(start, 0, start, -1), mark(start + length, 0, start, 1)]
    texts_and_items = ["id", "item_id", "length"]
    before = F.sum("hit").over(Window.partitionBy(*texts_and_items).orderBy("at", "hit").rowsBetween(Window.unboundedPreceding, 0))
    return (
        hits.select(*texts_and_items, F.explode(F.array(*marks)).alias("mark"))
        .select(*texts_and_items, "mark.*")
        .distinct()
        .withColumn("before", before)
        .where("first_word is not null")
        .groupBy(*texts_and_items, "first_word")
        .agg(F.sum(F.col("sign") * F.col("before")).alias("held"))
        .where(F.col("held") / F.col("length") >= similarity)
        .select("id", "length", "first_word")
        .distinct()
    )


def _near_items(windows: DataFrame, items: DataFrame) -> DataFrame:
    """Items whose fingerprint is within ``DISTANCE`` of a window's: ``length``, ``code``, ``item_id``, ``item_code``.

    Equal fingerprints, as of a passage that many documents share, are looked up once.
    """
    index = items.select("item_id", "item_code", "length", F.explode(_near_blocks(F.col("item_code"))).alias("block"))
    index = sized(index.distinct(), "benchmark_index", BROADCAST_ENTRIES)
    codes = windows.select("length", "code").distinct().withColumn("block", F.explode(_blocks(F.col("code"))))
    near = F.bit_count(F.col("code").bitwiseXOR(F.col("item_code"))) <= DISTANCE
    return codes.join(index, ["length", "block"]).where(near).select("length", "code", "item_id", "item_code").distinct()


def contaminated_windows(
    docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id"
) -> DataFrame:
    """Windows of documents that repeat a benchmark item: ``id``, ``item_id``, ``first_word``, ``similarity``.

    ``docs`` has ``text`` beside its id, ``benchmark`` has ``item_id`` and ``text``.
    Similarity is the weighted Jaccard index. Only the best window of each document
    and item is returned. An item of fewer than five words matches only a text that
    consists of them, and an item without words or without an id nothing. Null texts count as empty; rows without an id are not searched. Repeated rows count once.
    An empty table on either side gives an empty result.
    """
    items = benchmark.where("item_id is not null").select("item_id", _shingles(F.col("text")).alias("item_shingles"))
    items = items.where(F.size("item_shingles") > 0).withColumn("length", F.size("item_shingles"))
    items = stored(items.withColumn("item_code", _let(F.col("item_shingles"), _fingerprint)), "benchmark_items")
    places = items.select("item_id", "length", F.posexplode("item_shingles").alias("at", "shingle"))
    wanted = sized(places.select("shingle").distinct(), "benchmark_shingles", BROADCAST_ENTRIES)

    texts = docs.select(F.col(id_col).cast("long").alias("id"), "text").where("id is not null")
    # The outer form: the optimizer would filter by the inner one's array first and so compute it twice.
    shingles = texts.select("id", F.posexplode_outer(_shingles(F.col("text"))).alias("place", "shingle"))
    hits = shingles.join(wanted, "shingle", "left_semi").join(places, "shingle")
    windows = _promising_windows(hits, similarity).groupBy("id").agg(F.collect_list(F.struct("length", "first_word")).alias("windows"))
    windows = sized(windows, "candidate_windows", broadcast_rows=50_000)

    cut = F.slice("shingles", F.col("w.first_word") + 1, F.col("w.length"))
    cuts = (
        texts.join(windows, "id")
        .select("id", _shingles(F.col("text")).alias("shingles"), F.explode_outer("windows").alias("w"))
        .select("id", "w.length", "w.first_word", cut.alias("cut"))
    )
    coded = stored(cuts.withColumn("code", _let(F.col("cut"), _fingerprint)), "window_fingerprints")
    pairs = coded.join(_near_items(coded, items), ["length", "code"]).join(items.drop("length"), ["item_id", "item_code"])
    common = _shared(F.col("cut"), F.col("item_shingles"))
    scored = pairs.withColumn("similarity", common / (F.size("cut") + F.size("item_shingles") - common))
    best = F.max(F.struct("similarity", -F.col("first_word"))).alias("best")
    return (
        scored.where(F.col("similarity") >= similarity)
        .groupBy("id", "item_id")
        .agg(best)
        .select("id", "item_id", (-F.col("best.col2")).alias("first_word"), F.col("best.similarity").alias("similarity"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that repeat no benchmark item, all columns unchanged."""
    return without_ids(docs, contaminated_windows(docs, benchmark).select("id"))
