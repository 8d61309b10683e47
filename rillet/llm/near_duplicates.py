"""Near-duplicate texts by weighted MinHash signatures from thrown darts.

A text is the set of its runs of five words. Every element owns a region as wide
as its weight, into which hashed darts fall; each dart carries a rank and a
coordinate, and a coordinate keeps its earliest dart. Two texts agree in a
coordinate with the probability of their (weighted) Jaccard similarity, and the
number of darts depends on the signature's length, not on the text's.

Bands of the signature bring candidates together. Links between different texts
are confirmed on the texts themselves, and linked texts form a class.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructType

from rillet.llm import words
from rillet.llm.components import components, saved

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 48 bands of 8 coordinates miss a pair of similarity 0.8 once in 6,000.
BANDS, BAND_ROWS = 48, 8
#: Each coordinate also leaves 4 bits, stored as 4 planes of so many 64-bit words.
PLANES, PLANE_WORDS = 4, BANDS * BAND_ROWS // 64
#: A pair of similarity 0.8 differs in 72 of 384 coordinates' bits on average, in over 100 once in 8,000.
DIFFERENT = 100
#: Darts of so many texts are thrown together, few enough to stay in a core's cache.
TEXTS_AT_ONCE = 32
#: Chances of at most 0, 1, 2 ... darts where one is expected.
_DARTS = np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 18)]))


def dart_signatures(text: np.ndarray, element: np.ndarray, weight: np.ndarray, n: int, k: int) -> np.ndarray:
    """Signatures of ``n`` weighted sets, each of ``k`` coordinates, as an (n, k) array.

    ``text``, ``element`` and ``weight`` list the sets' elements, ordered by text; a set
    may hold an element once. Sets without elements get zeros.
    """
    signature = np.zeros((n, k), np.uint64)
    first = np.searchsorted(text, np.arange(n + 1))
    for a in range(0, n, TEXTS_AT_ONCE):
        b = min(a + TEXTS_AT_ONCE, n)
        own = slice(first[a], first[b])
        signature[a:b] = _thrown(text[own] - a, element[own], weight[own], b - a, k)
    return signature


def _thrown(text: np.ndarray, element: np.ndarray, weight: np.ndarray, n: int, k: int) -> np.ndarray:
    """Signatures of a few sets. A region gets one dart on average in each unit of rank."""
    signature, earliest = np.zeros(n * k, np.uint64), np.full(n * k, np.inf)
    mass = np.bincount(text, weight, n)
    cells = np.ceil(weight).astype(np.int64)
    cell = _counted(cells)
    owner = np.repeat(text, cells)
    width = np.minimum(np.repeat(weight, cells) - cell, 1)
    region = words.mixed(np.repeat(element, cells) + cell.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    todo, low, darts = mass > 0, np.zeros(n, np.int64), k * np.log(k) + k
    while todo.any():
        high = np.maximum(np.ceil(darts / np.maximum(mass, 1e-300)), low + 1).astype(np.int64)
        use = np.flatnonzero(todo[owner])
        units = (high - low)[owner[use]]
        of = np.repeat(use, units)
        unit = _counted(units) + low[owner[of]]
        key = words.mixed(region[of] + unit.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        hits = np.searchsorted(_DARTS, (key >> np.uint64(11)).astype(np.float64) * 2.0 ** -53, "right")
        of, unit = np.repeat(of, hits), np.repeat(unit, hits)
        key = words.mixed(np.repeat(key, hits) + (_counted(hits) + 1).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
        rank = unit + (key >> np.uint64(11)).astype(np.float64) * 2.0 ** -53
        name = words.mixed(key ^ np.uint64(0xA0761D6478BD642F))
        if (width < 1).any():
            inside = (words.mixed(name) >> np.uint64(11)).astype(np.float64) * 2.0 ** -53 < width[of]
            of, rank, name = of[inside], rank[inside], name[inside]
        slot = owner[of] * k + ((name >> np.uint64(32)) * np.uint64(k) >> np.uint64(32)).astype(np.int64)
        np.minimum.at(earliest, slot, rank)
        first = np.flatnonzero(rank == earliest[slot])
        signature[slot[first]] = name[first]
        todo &= np.isinf(earliest).reshape(n, k).any(1)
        low, darts = high, darts + k
    return signature.reshape(n, k)


def _counted(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2 ... up to each size, one after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word runs of each text: (text, hash, times); a shorter text is one run."""
    split = words.split(texts)
    hashes = split.hashes()
    runs, at = words.ngrams(split, hashes, SHINGLE_WORDS)
    text = split.text_of()[at]
    count = np.diff(split.first)
    short = np.flatnonzero((count > 0) & (count < SHINGLE_WORDS))
    if len(short):
        whole = [np.bitwise_xor.reduce(words.mixed(hashes[a:b] + np.arange(b - a, dtype=np.uint64)))
                 for a, b in zip(split.first[short], split.first[short + 1])]
        runs, text = np.append(runs, np.array(whole, np.uint64)), np.append(text, short)
    order = np.lexsort((runs, text))
    runs, text = runs[order], text[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return text[at], runs[at], np.diff(np.append(at, len(runs)))


@F.arrow_udf(StructType().add("size", IntegerType()).add("bands", ArrayType(LongType()))
             .add("bits", ArrayType(LongType())))
def banded(texts: pa.Array) -> pa.Array:
    """Number of distinct word runs of each text, the hash of each signature band, some bits of each coordinate."""
    sizes, keys, bits = [], [], []
    for block in words.blocks(pa.record_batch({"text": texts})):
        text, runs, _ = shingles(block.column(0))
        signature = dart_signatures(text, runs, np.ones(len(runs)), block.num_rows, BANDS * BAND_ROWS)
        key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (block.num_rows, BANDS))
        for column in np.moveaxis(signature.reshape(-1, BANDS, BAND_ROWS), 2, 0):
            key = words.mixed(key * np.uint64(31) + column)
        sizes.append(np.bincount(text, minlength=block.num_rows).astype(np.int32))
        keys.append(key.view(np.int64))
        planes = [np.packbits((signature >> np.uint64(17 + p) & np.uint64(1)).astype(bool), axis=1) for p in range(PLANES)]
        bits.append(np.hstack(planes).view(np.int64))
    size = np.concatenate(sizes) if sizes else np.zeros(0, np.int32)
    key = np.concatenate(keys) if keys else np.zeros((0, BANDS), np.int64)
    full = size > 0
    bit = np.concatenate(bits) if bits else np.zeros((0, PLANES * PLANE_WORDS), np.int64)
    offsets = np.append(0, np.cumsum(full)).astype(np.int32)
    return pa.StructArray.from_arrays(
        [pa.array(size), pa.ListArray.from_arrays(offsets * BANDS, key[full].ravel()),
         pa.ListArray.from_arrays(offsets * (PLANES * PLANE_WORDS), bit[full].ravel())], ["size", "bands", "bits"])


@F.arrow_udf(DoubleType())
def jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
    """Exact Jaccard similarity of the word runs of two texts."""
    found = []
    for block in words.blocks(pa.record_batch({"text": left, "other": right})):
        n = block.num_rows
        a, b = (shingles(block.column(i)) for i in (0, 1))
        text, runs = np.append(a[0], b[0]), np.append(a[1], b[1])
        order = np.lexsort((runs, text))
        text, runs = text[order], runs[order]
        both = np.bincount(text[1:][(runs[1:] == runs[:-1]) & (text[1:] == text[:-1])], minlength=n)
        found.append(both / np.maximum(np.bincount(text, minlength=n) - both, 1))
    return pa.array(np.concatenate(found) if found else np.zeros(0), pa.float64())


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").where(jaccard("text_a", "text_b") >= SIMILARITY).select("a", "b")


def _like_sized(size: str, other: str) -> Column:
    return F.least(size, other) >= SIMILARITY * F.greatest(size, other)


def _differing(bits: str, other: str) -> Column:
    """In how many coordinates two signatures show different bits."""
    words_differ = []
    for w in range(PLANE_WORDS):
        planes = [F.col(bits)[p * PLANE_WORDS + w].bitwiseXOR(F.col(other)[p * PLANE_WORDS + w]) for p in range(PLANES)]
        words_differ.append(F.bit_count(planes[0].bitwiseOR(planes[1]).bitwiseOR(planes[2]).bitwiseOR(planes[3])))
    return sum(words_differ[1:], words_differ[0])


def duplicate_classes(documents: DataFrame) -> DataFrame:
    """The class of near-duplicates of every document: rows (doc_id, class_id).

    ``documents`` has doc_id and text; other columns are ignored. A class is named by
    its smallest doc_id, and a document without duplicates is its own class. Equal
    texts are one text with several documents. Null, empty and blank texts are like
    no other; a null doc_id gives a null class. Rows that repeat an id stay rows.

    In each band bucket every text is first held against the bucket's most connected
    text, so a large group of copies costs one comparison for each copy. Only pairs
    in one bucket that are still in different classes are then compared directly.
    """
    texts = documents.select("doc_id", "text")
    prints = saved(texts.select("doc_id", F.md5(F.col("text").cast("binary")).alias("digest"),
                                banded("text").alias("s")).select("doc_id", "digest", "s.size", "s.bands", "s.bits"))
    known = prints.where("size > 0 AND doc_id IS NOT NULL")
    first = known.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    originals = known.join(first.select(F.col("first_id").alias("doc_id")), "doc_id").dropDuplicates(["doc_id"])
    entries = originals.select("doc_id", "size", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    entries = saved(entries.join(shared, "bucket"))

    reach = entries.groupBy("doc_id").agg(F.sum("members").alias("reach"))
    ranked = entries.join(reach, "doc_id")
    leaders = ranked.groupBy("bucket").agg(F.max(F.struct("reach", "doc_id", "size")).alias("top"))
    pairs = (entries.join(leaders, "bucket").where((F.col("doc_id") != F.col("top.doc_id")) & _like_sized("size", "top.size"))
             .select(F.least("doc_id", "top.doc_id").alias("a"), F.greatest("doc_id", "top.doc_id").alias("b")).distinct())
    links = saved(_confirmed(pairs, texts))

    grouped = entries.join(components(links).withColumnRenamed("node", "doc_id"), "doc_id", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "doc_id"))
    split = (grouped.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("bucket"))
    split = grouped.join(split, "bucket").select("bucket", "doc_id", "size", "component")
    split = saved(split.join(originals.select("doc_id", "bits", "bands"), "doc_id"))
    other = split.select("bucket", F.col("doc_id").alias("b"), F.col("size").alias("size_b"),
                         F.col("bits").alias("bits_b"), F.col("bands").alias("bands_b"), F.col("component").alias("component_b"))
    first_shared = F.get(F.array_intersect("bands", "bands_b"), F.lit(0)) == F.col("bucket")  # a pair may share many buckets
    left = (split.join(other, "bucket").where((F.col("doc_id") < F.col("b")) & (F.col("component") != F.col("component_b"))
                                              & _like_sized("size", "size_b") & (_differing("bits", "bits_b") <= DIFFERENT) & first_shared)
            .select(F.col("doc_id").alias("a"), "b"))
    links = links.union(_confirmed(left.join(pairs, ["a", "b"], "left_anti"), texts))

    classes = components(links).select(F.col("node").alias("first_id"), F.col("component").alias("class_id"))
    of_text = first.join(classes, "first_id", "left").select("digest", F.coalesce("class_id", "first_id").alias("class_id"))
    plain = prints.select("doc_id", F.when(F.col("size") > 0, F.col("digest")).alias("digest"))
    return plain.join(of_text, "digest", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def without_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with the smallest doc_id of each class of near-duplicates alone."""
    spare = duplicate_classes(documents).where("doc_id <> class_id").select("doc_id").distinct()
    return documents.join(spare, "doc_id", "left_anti").select(documents.columns)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet"))
