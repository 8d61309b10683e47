"""Find passages of benchmark items in training texts, also edited ones.

Seeds are word pairs: neighbours, or words with one other between them. A copy that scores
:data:`LEAKED` in a Smith-Waterman alignment keeps at least half as many of its item's pairs as the item
has words, however the edits are spread. So each item does without its most frequent pairs, up to a quarter as
many as it has words, and a text is a candidate only where enough of the rare ones stand near
each other. Spark joins seeds to passages; only candidates are aligned. Case, punctuation and layout don't count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from rillet.llm import words
from rillet.llm.components import saved

#: Alignment score from which a text holds an item; 1 is a perfect copy of the whole item.
LEAKED = 0.5
MATCH, MISMATCH, GAP = 2, -1, 1
#: Seeds are sieved by so many leading bits before the join.
SIEVE_BITS = 22
#: Cells of alignment tables filled side by side.
CELLS_AT_ONCE = 1 << 21


def word_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words with the next and the next but one: (text, place of the first word, hash), and each text's size."""
    split = words.split(texts, words.LETTERS)
    hashes, text = split.hashes(), split.text_of()
    found = []
    for gap in (1, 2):
        at = np.flatnonzero(text[:-gap] == text[gap:])
        found.append((text[at], at - split.first[text[at]], words.mixed(hashes[at] * np.uint64(0x9E3779B97F4A7C15) + hashes[at + gap])))
    return *(np.concatenate(x) for x in zip(*found)), np.diff(split.first)


def _item_seeds(items: DataFrame) -> DataFrame:
    """All word pairs of the items: (item, seed, place, size)."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, place, seed, size = word_pairs(batch.column("item_text"))
            yield pa.record_batch([batch.column("item").take(pa.array(text)), pa.array(seed.view(np.int64)),
                                   pa.array(place), pa.array(size[text])], ["item", "seed", "place", "size"])
    return items.select("item", "item_text").distinct().mapInArrow(find, "item long, seed long, place long, size long")


def _sieve(seeds: DataFrame) -> np.ndarray:
    """Which leading bits occur among the seeds, one bit for each of 2 ** SIEVE_BITS values, whatever the number of items."""
    leading = F.shiftrightunsigned("seed", 64 - SIEVE_BITS).alias("leading")
    sieve = np.zeros(1 << SIEVE_BITS, bool)
    sieve[seeds.select(leading).distinct().toArrow()["leading"].to_numpy()] = True
    return np.packbits(sieve, bitorder="little")


def _standing(texts: DataFrame, seeds: DataFrame, counted: bool) -> DataFrame:
    """Word pairs of the texts that may be among the seeds: where they stand, or how often."""
    sieve = _sieve(seeds)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(batch):
                text, place, seed, _ = word_pairs(block.column("text"))
                leading = (seed >> np.uint64(64 - SIEVE_BITS)).astype(np.int64)
                known = (sieve[leading >> 3] >> (leading & 7) & 1).astype(bool)
                text, place, seed = text[known], place[known], seed[known].view(np.int64)
                if counted:
                    seed, place = np.unique(seed, return_counts=True)
                    text = np.zeros(len(seed), np.int64)
                yield pa.record_batch([block.column("text_key").take(pa.array(text)), pa.array(seed), pa.array(place)],
                                      ["text_key", "seed", "standing"])
    return texts.mapInArrow(find, "text_key long, seed long, standing long")


def _candidates(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Where a text may hold an item: (text_key, item, start), the passage's first word within three item lengths."""
    kept = F.ceil(F.col("size") / 2) - 1  # pairs that every copy keeps
    spared = F.greatest(F.lit(0), F.least(F.floor(F.col("size") / 4), kept - 1))  # frequent ones to do without
    seeds = saved(_item_seeds(items))
    times = _standing(texts, seeds, counted=True).groupBy("seed").agg(F.sum("standing").alias("times"))
    frequent = Window.partitionBy("item").orderBy(F.desc_nulls_last("times"), "seed", "place")
    rare = saved(seeds.join(times, "seed", "left").withColumn("rank", F.row_number().over(frequent))
                 .where((F.col("rank") > spared) & F.col("times").isNotNull()).drop("rank", "times"))
    hits = _standing(texts, rare, counted=False).join(rare, "seed")
    # The pairs of one copy drift apart by less than an item's length, so one of two overlapping strips holds all.
    strip = F.floor((F.col("standing") - F.col("place")) / F.col("size"))
    strips = hits.select("text_key", "item", "size", "seed", "place", F.explode(F.array(strip, strip - 1)).alias("strip"))
    return (strips.groupBy("text_key", "item", "size", "strip").agg(F.count_distinct("seed", "place").alias("pairs"))
            .where(F.col("pairs") >= F.greatest(F.lit(1), kept - spared)).select("text_key", "item", (F.col("strip") * F.col("size")).alias("start")))


@F.arrow_udf(DoubleType())
def alignment(texts: pa.Array, items: pa.Array, starts: pa.Array) -> pa.Array:
    """Smith-Waterman score of each item with the three item lengths of text from ``start``, as a share of the best possible."""
    text, item, start = words.split(texts, words.LETTERS), words.split(items, words.LETTERS), starts.to_numpy()
    there, wanted = np.append(text.hashes(), np.uint64(0)), item.hashes()
    size, score = np.diff(item.first), np.zeros(len(texts))
    order = np.argsort(size, kind="stable")
    while len(order):
        fits = max(1, int(np.searchsorted(3 * size[order] * np.arange(1, len(order) + 1), CELLS_AT_ONCE)))
        of, order = order[:fits], order[fits:]
        columns = 3 * int(size[of].max())
        place = text.first[of, None] + start[of, None] + np.arange(columns)
        inside = (place >= text.first[of, None]) & (place < text.first[of + 1, None])
        window = np.where(inside, there[np.clip(place, 0, len(there) - 1)], np.uint64(0))
        slope = GAP * np.arange(columns + 1, dtype=np.int32)
        above, best = np.zeros((len(of), columns + 1), np.int32), np.zeros(len(of), np.int32)
        for i in range(int(size[of].max())):
            word = wanted[np.minimum(item.first[of] + i, len(wanted) - 1)]
            same = (window == word[:, None]) & inside & (i < size[of])[:, None]
            row = np.zeros_like(above)
            np.maximum(above[:, :-1] + np.where(same, MATCH, MISMATCH), above[:, 1:] - GAP, out=row[:, 1:])
            above = np.maximum.accumulate(np.maximum(row, 0) + slope, axis=1) - slope
            np.maximum(best, above.max(axis=1), out=best)
        score[of] = best / (MATCH * np.maximum(size[of], 1))
    return pa.array(score)


def _keyed(documents: DataFrame) -> DataFrame:
    """Documents with a key of their text, so that rows without an id count too."""
    return documents.withColumn("text_key", F.xxhash64(F.lower("text")))


def leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every text of ``documents`` that holds an item of ``benchmark``: text_key, item_id and its best score.

    ``documents`` has text and ``benchmark`` has item_id and text; other columns are ignored. The
    key is the hash of the text in small letters. Null and empty texts hold nothing, and null and empty items, or items without an
    id, are held nowhere. An item of two words must stand word for word; a single word says too little to be one.
    """
    texts = _keyed(documents.where("text IS NOT NULL").select("text")).select("text_key", F.lower("text").alias("text"))
    items = (benchmark.where("item_id IS NOT NULL AND text IS NOT NULL")
             .select("item_id", F.lower("text").alias("item_text"), F.xxhash64(F.lower("text")).alias("item")))
    found = texts.join(saved(_candidates(texts, items)), "text_key").join(items, "item")
    scored = found.select("text_key", "item_id", F.size(F.split("item_text", r"[^\p{L}\p{N}]+")).alias("size"),
                          alignment("text", "item_text", "start").alias("score"))
    return scored.groupBy("text_key", "item_id").agg(F.max("score").alias("score"), F.min("size").alias("size")).where(
        (F.col("score") >= LEAKED) & ((F.col("size") > 2) | (F.col("score") == 1))).drop("size")


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark item."""
    leaked = leaks(documents, benchmark).select(F.col("text_key").alias("_leaked")).distinct()
    return documents.join(leaked, F.xxhash64(F.lower(documents["text"])) == F.col("_leaked"), "left_anti")


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item: doc_id, item_id and alignment score."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = leaks(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _keyed(documents.select("doc_id", "text")).join(found, "text_key").select("doc_id", "item_id", "score")
