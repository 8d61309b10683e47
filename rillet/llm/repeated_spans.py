"""Remove long word spans that already stand earlier in the corpus.

Runs of a few words, picked by their hash so that every long window holds one, are the
nodes of a sparse De Bruijn graph; the text from one to the next in a document is an
edge. Where every occurrence of a node goes on to the same next node, and the other way
round, the path is compacted, so a long span that is shared as a whole is one item for
Spark to group, however long it is. Windows around a branch are compared one by one.
All comparisons use 128-bit hashes of the words at the source positions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from rillet.llm import words
from rillet.llm.components import free_shuffles, saved

#: A span of this many words that stands earlier is removed.
WINDOW = 20
#: Words in a node.
NODE = 6
_BASES = np.array([0x9E3779B97F4A7C15, 0xD1342543DE82EF95], np.uint64)
_INVERSES = np.array([pow(int(b), -1, 1 << 64) for b in _BASES], np.uint64)


class _Ranges:
    """Hashes of any range of a block's words, from running totals."""

    def __init__(self, hashes: np.ndarray, version: int = 0):
        n = len(hashes)
        power, back = np.full((2, n + 1), 1, np.uint64)
        power[1:], back[1:] = _BASES[version], _INVERSES[version]
        self.back = np.cumprod(back, dtype=np.uint64)
        self.total = np.append(np.uint64(0), np.cumsum(hashes * np.cumprod(power, dtype=np.uint64)[:n], dtype=np.uint64))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return words.mixed((self.total[end] - self.total[start]) * self.back[start] + (end - start).astype(np.uint64))


def _picked(split: words.Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First word of every window, the place of its node, and all nodes: their places and hashes."""
    grams, at = words.ngrams(split, hashes, NODE)
    span = WINDOW - NODE + 1
    if len(grams) < span:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    text = split.text_of()[at]
    window = np.flatnonzero(text[:len(text) - span + 1] == text[span - 1:])
    least = np.lib.stride_tricks.sliding_window_view(grams, span)[window].argmin(1) + window
    node = np.unique(least)
    return at[window], at[least], at[node], grams[node]


def _nodes(documents: DataFrame) -> DataFrame:
    """Every picked node: its hash, where it stands, and the edges before and after it (0 at the text's ends)."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(batch):
                split = words.split(block.column("text"))
                hashes = split.hashes()
                _, _, at, node = _picked(split, hashes)
                text = split.text_of()[at] if len(at) else at
                edge = np.zeros(len(at) + 1, np.uint64)
                joined = np.flatnonzero(text[1:] == text[:-1])
                edge[joined + 1] = _Ranges(hashes).of(at[joined], at[joined + 1] + NODE) | np.uint64(1)
                yield pa.record_batch([pa.array(node.view(np.int64)), block.column("doc_id").take(pa.array(text)),
                                       pa.array((at - split.first[text]).astype(np.int32)),
                                       pa.array(edge[:-1].view(np.int64)), pa.array(edge[1:].view(np.int64))],
                                      ["node", "doc_id", "place", "before", "after"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(find, f"node long, doc_id {kind}, place int, before long, after long")


def _spans(shared: DataFrame) -> DataFrame:
    """Compacted paths and single windows at branches: two hashes, doc_id, first word and number of words.

    ``shared`` has doc_id, text and nodes: the places of its repeated nodes, and
    whether the edges into and out of each are the same at every occurrence.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(batch):
                split = words.split(block.column("text"))
                hashes = split.hashes()
                ranges = _Ranges(hashes), _Ranges(split.hashes(1), 1)
                window, of, _, _ = _picked(split, hashes)
                nodes = block.column("nodes")
                text = np.repeat(np.arange(block.num_rows), nodes.value_lengths().to_numpy())
                place, into, out = (x.to_numpy(zero_copy_only=False) for x in nodes.flatten().flatten())
                at, first = np.unique(split.first[text] + place, return_index=True)
                text, into, out = text[first], into[first], out[first]
                begins = np.ones(len(at), bool)
                begins[1:] = ~(out[:-1] & into[1:] & (text[1:] == text[:-1]))
                path = np.cumsum(begins) - 1
                start, end = at[begins], at[np.append(begins[1:], True)[:len(at)]] + NODE
                long = end - start >= WINDOW
                near = np.searchsorted(at, of)
                shared_window = at[np.minimum(near, len(at) - 1)] == of if len(at) else np.zeros(len(of), bool)
                window, own = window[shared_window], path[near[shared_window]]
                inside = (start[own] <= window) & (window + WINDOW <= end[own])
                start = np.append(start[long], window[~inside])
                end = np.append(end[long], window[~inside] + WINDOW)
                text = split.text_of()[start] if len(start) else start
                yield pa.record_batch([*(pa.array(r.of(start, end).view(np.int64)) for r in ranges),
                                       block.column("doc_id").take(pa.array(text)),
                                       pa.array((start - split.first[text]).astype(np.int32)), pa.array((end - start).astype(np.int32))],
                                      ["h1", "h2", "doc_id", "start", "size"])

    kind = shared.schema["doc_id"].dataType.simpleString()
    return shared.mapInArrow(find, f"h1 long, h2 long, doc_id {kind}, start int, size int")


def _identified(documents: DataFrame) -> DataFrame:
    """The texts as every join reads them, so that one plan shuffles them once."""
    return documents.select("doc_id", "text").where("doc_id IS NOT NULL")


def repeated_spans(documents: DataFrame) -> DataFrame:
    """Word spans that stand earlier: one row per document with ``spans``, a list of start and size.

    Earlier means a smaller doc_id, or the same document further ahead. Only documents
    with such a span are listed. Null texts have no words and rows without a doc_id are
    left out; rows that repeat an id and its text count as one.
    """
    free_shuffles(documents.sparkSession)
    known = _identified(documents)
    nodes = _nodes(known)
    repeated = nodes.groupBy("node").agg(
        F.count("*").alias("times"), F.min("before").alias("b0"), F.max("before").alias("b1"),
        F.min("after").alias("a0"), F.max("after").alias("a1")).where("times > 1")
    repeated = repeated.select("node", F.expr("b0 = b1 AND b0 <> 0").alias("into"), F.expr("a0 = a1 AND a0 <> 0").alias("out"))
    placed = nodes.select("node", "doc_id", "place").join(repeated, "node")
    # Saved, so that the nodes' shuffles are gone before the texts are shuffled.
    listed = saved(placed.groupBy("doc_id").agg(F.collect_list(F.struct("place", "into", "out")).alias("nodes")))
    spans = _spans(known.join(listed, "doc_id"))
    first = spans.groupBy("h1", "h2").agg(F.count("*").alias("times"), F.min(F.struct("doc_id", "start")).alias("first")).where("times > 1")
    later = spans.join(first, ["h1", "h2"]).where(F.struct("doc_id", "start") > F.col("first"))
    return later.groupBy("doc_id").agg(F.collect_set(F.struct("start", "size")).alias("spans"))


@F.arrow_udf(StructType().add("n_words", LongType()).add("n_removed", LongType()).add("kept", StringType()))
def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, cuts in zip(texts, spans):
        found = (text.as_py() or "").encode().split()
        gone = np.zeros(len(found) + 1, np.int64)
        if cuts.is_valid:
            start, size = (x.to_numpy() for x in cuts.values.flatten())
            np.add.at(gone, start, 1)
            np.add.at(gone, start + size, -1)
        kept = np.cumsum(gone)[:-1] == 0
        text = b" ".join(found) if kept.all() else b" ".join([found[i] for i in np.flatnonzero(kept)])
        rows.append((len(found), len(found) - int(kept.sum()), text.decode()))
    columns = zip(*rows) if rows else ([], [], [])
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
                                      ["n_words", "n_removed", "kept"])


def without_repeated_spans(documents: DataFrame) -> DataFrame:
    """Every document's n_words, n_removed and ``kept``, the words that are left joined by a blank."""
    spans = repeated_spans(documents)
    texts = _identified(documents).join(spans, "doc_id", "left").select("doc_id", "text", "spans")
    nameless = documents.where("doc_id IS NULL").select("doc_id", "text", F.lit(None).cast(spans.schema["spans"].dataType).alias("spans"))
    return texts.union(nameless).select("doc_id", _cut("text", "spans").alias("c")).select("doc_id", "c.*")


def distinct_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands earlier in the corpus, and a digest of what is left."""
    kept = without_repeated_spans(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
