"""Importance resampling: draw the documents that look most like a target collection.

Documents and target texts are compared by hashed runs of one to three words. A text is
scanned once, keeping the running CRC-32 before and after every word; the CRC of any run
then follows from two of them, because appending bytes to a text shifts its CRC by a
linear map over GF(2) that can be cancelled. No run is ever built as a string.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from rillet.llm import words
from rillet.llm.components import saved
from rillet.operators.ordering import with_positions

#: Hashed word runs are counted in this many buckets.
BUCKETS = 10_000
LONGEST_RUN = 3
#: Shorter documents are never drawn.
LEAST_WORDS = 20

#: ASCII letters as small ones, digits and all bytes above ASCII; the rest are blanks.
_FOLDED = bytes(words.LOWER[b] if words.LETTERS[b] else 0x20 for b in range(256))


def _byte_table() -> np.ndarray:
    """What eight steps of the reflected CRC-32 polynomial make of each byte."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(0xEDB88320), table >> 1)
    return table


_BYTE = _byte_table()


def _step(crc: np.ndarray) -> np.ndarray:
    return _BYTE[crc & 255] ^ crc >> 8


def _mapped(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """Apply a linear map, given by what it makes of each value of each of the four bytes."""
    return table[..., 0, :][crc & 255] ^ table[..., 1, :][crc >> 8 & 255] ^ table[..., 2, :][crc >> 16 & 255] ^ table[..., 3, :][crc >> 24]


#: The shifts by 0 to 255 bytes.
_SHIFTS = np.stack(list(accumulate(range(255), lambda table, _: _step(table), initial=(
    np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]))))


def shifted(crc: np.ndarray, size: np.ndarray) -> np.ndarray:
    """How CRCs of texts enter the CRCs of the same texts with ``size`` more bytes."""
    low = size & 255
    out = np.zeros(len(crc), np.uint32)
    for byte in range(4):
        out ^= _SHIFTS[low, byte, crc >> np.uint32(8 * byte) & 255]
    table, high = _step(_SHIFTS[255]), size >> 8
    while high.any():
        odd = np.flatnonzero(high & 1)
        out[odd] = _mapped(table, out[odd])
        table, high = _mapped(table, table), high >> 1
    return out


def run_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """CRC-32 of every run of one, two and three words: for each length, the text of each run and its CRC."""
    split = [(text.as_py() or "").encode().translate(_FOLDED).split() for text in texts]
    text = np.repeat(np.arange(len(split)), [len(s) for s in split])
    size = np.fromiter(map(len, chain.from_iterable(split)), np.int64, len(text))
    after = np.fromiter(accumulate(chain.from_iterable(split), lambda crc, word: crc32(word, crc32(b" ", crc)), initial=0),
                        np.uint32, len(text) + 1)
    before = ~(_BYTE[(~after ^ 0x20) & 255] ^ ~after >> 8)  # with the blank that follows
    end = np.cumsum(size + 1)
    for n in range(1, LONGEST_RUN + 1):
        inside = np.flatnonzero(text[:len(text) - n + 1] == text[n - 1:])
        last = inside + n - 1
        length = end[last] - end[inside] + size[inside]
        yield text[inside], shifted(before[inside], length) ^ after[last + 1]


def _bucket_counts(texts: DataFrame) -> DataFrame:
    """How often each bucket occurs in all texts, added up in each task first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for block in words.blocks(batch):
                for _, crc in run_hashes(block.column(0)):
                    total += np.bincount(crc % BUCKETS, minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    return texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(documents: DataFrame, target: DataFrame) -> np.ndarray:
    """For each bucket, 1000 times the log of its share of the target over its share of the documents, rounded down.

    Every count is raised by one. The result has :data:`BUCKETS` numbers, whatever the size of the tables.
    """
    counts = (_bucket_counts(documents).withColumn("of", F.lit("s")).union(_bucket_counts(target).withColumn("of", F.lit("t")))
              .groupBy("bucket").agg(*[F.coalesce(F.sum(F.when(F.col("of") == of, F.col("n"))), F.lit(0)).cast("double").alias(of) for of in "st"])
              .toPandas())
    s, t = np.zeros((2, BUCKETS))
    s[counts["bucket"]], t[counts["bucket"]] = counts["s"], counts["t"]
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def _weights(gains: np.ndarray) -> Column:
    kind = StructType().add("n_words", LongType()).add("n_features", LongType()).add("weight", LongType())

    @F.arrow_udf(kind)
    def weigh(texts: pa.Array) -> pa.Array:
        found = [np.zeros((3, 0), np.int64)]
        for block in words.blocks(pa.record_batch({"text": texts})):
            n, total = np.zeros((3, block.num_rows), np.int64), np.zeros(block.num_rows, np.int64)
            for i, (text, crc) in enumerate(run_hashes(block.column(0))):
                n[i] = np.bincount(text, minlength=block.num_rows)
                np.add.at(total, text, gains[crc % BUCKETS])
            found.append(np.stack([n[0], n.sum(0), total]))
        return pa.StructArray.from_arrays([pa.array(c) for c in np.hstack(found)], kind.names)

    return weigh("text")


def importance_ranks(documents: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42) -> DataFrame:
    """Score every document by its likeness to ``target`` and draw ``percent`` of those long enough.

    Both tables have text, and documents have doc_id; other columns are ignored. Returns
    doc_id, n_features (runs of one to three words), weight (their gains added up), score
    (the weight with Gumbel noise fixed by ``seed`` and doc_id, so that the highest scores
    are a draw without replacement in proportion to exp(weight / 1000)) and rank: 1, 2, 3
    and so on for the documents drawn, else null. Ties go to the smaller doc_id.

    Null, empty and blank texts have no features, weight 0 and no rank. Rows that repeat a
    doc_id are scored and ranked each; a null doc_id shares the noise of an empty one. An
    empty target leaves weights that favour rare words.
    """
    gains = bucket_gains(documents, target)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = saved(documents.select("doc_id", _weights(gains).alias("w"))
                   .select("doc_id", "w.n_features", "w.weight", (F.col("w.weight") + noise).alias("score"),
                           (F.col("w.n_words") >= LEAST_WORDS).alias("eligible")))
    drawn = percent * scored.where("eligible").count() // 100
    ordered = with_positions(scored, [F.desc("eligible"), F.desc("score"), F.asc("doc_id")])
    return ordered.select("doc_id", "n_features", "weight", "score", F.when(F.col("position") <= drawn, F.col("position")).alias("rank"))


def resampled(documents: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42) -> DataFrame:
    """The documents that :func:`importance_ranks` draws, with all their columns."""
    drawn = importance_ranks(documents, target, percent, seed).where("rank IS NOT NULL").select("doc_id").distinct()
    return documents.join(drawn, "doc_id", "left_semi")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the twentieth of them drawn by it."""
    return importance_ranks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
