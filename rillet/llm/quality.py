"""Text quality by logistic regression over hashed word n-grams.

Words, runs of signs and pairs of neighbouring ones are hashed into a fixed
number of buckets. Weights are learned by follow-the-regularised-leader
(FTRL-proximal) updates, one text at a time, and a text's score is the sparse
dot product of its bucket shares with the weights, put through a sigmoid.

A null or empty text has no buckets and gets the score of the bias alone.
Very long texts are scored whole; equal texts get equal scores.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import words
from rillet.llm.examples import labelled_texts, log_odds_shift, remainder, weights as example_weights

#: Buckets of the feature hash, as a power of two.
BUCKET_BITS = 18
#: At most this many texts of each label are learned from.
SAMPLE_ROWS = 4000


def _buckets(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word and word pair, and the text each lies in."""
    split = words.split(texts, words.SIGNS_APART)
    hashes = split.hashes()
    pairs, at = words.ngrams(split, hashes, 2)
    text = split.text_of()
    shift = np.uint64(64 - bits)
    found = np.concatenate([hashes >> shift, pairs >> shift]).astype(np.int64)
    return found, np.concatenate([text, text[at]])


@dataclass
class QualityModel:
    """Weights of each bucket; the last one is the bias."""

    weights: np.ndarray
    bits: int

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text."""
        scores = []
        for block in words.blocks(pa.record_batch({"text": texts})):
            bucket, text = _buckets(block.column(0), self.bits)
            total = np.bincount(text, self.weights[bucket], block.num_rows)
            count = np.bincount(text, minlength=block.num_rows)
            scores.append(total / np.maximum(count, 1))
        margin = np.concatenate(scores) if scores else np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(margin * SCALE + self.weights[-1], -35, 35)))


#: Bucket shares are small; this brings a text's features to a total of 50.
SCALE = 50.0


def train(examples: DataFrame, *, bits: int = BUCKET_BITS, epochs: int = 4, alpha: float = 0.5,
          beta: float = 1.0, l1: float = 0.01, l2: float = 0.1) -> QualityModel:
    """Learn from a bounded sample with columns text and label (0 or 1).

    Spark tasks count the buckets of whole texts; the bounded sample's bucket shares then
    pass through sequential updates. Without examples every score is one half.
    """
    @F.arrow_udf("array<struct<bucket: int, times: int>>")
    def bucketed(texts: pa.Array) -> pa.Array:
        sizes, buckets, times = [0], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for block in words.blocks(pa.record_batch({"text": texts})):
            bucket, text = _buckets(block.column(0), bits)
            found, count = np.unique(text << bits | bucket, return_counts=True)
            sizes += np.bincount(found >> bits, minlength=block.num_rows).tolist()
            buckets.append(found & (1 << bits) - 1)
            times.append(count)
        pairs = pa.StructArray.from_arrays([pa.array(np.concatenate(x).astype(np.int32)) for x in (buckets, times)], ["bucket", "times"])
        return pa.ListArray.from_arrays(np.cumsum(sizes).astype(np.int32), pairs)

    sample = examples.select("doc_id", "label", bucketed("text").alias("buckets"), example_weights(examples).alias("weight")).toArrow()
    sample = sample.sort_by("doc_id").combine_chunks()
    labels = sample["label"].to_numpy()
    features = []
    for row in sample["buckets"].combine_chunks() if len(sample) else []:
        bucket, count = (row.values.field(x).to_numpy() for x in ("bucket", "times"))
        features.append((np.append(bucket, np.int32(1 << bits)), np.append(SCALE * count / max(count.sum(), 1), 1.0)))
    z, n = np.zeros((1 << bits) + 1), np.zeros((1 << bits) + 1)

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.Generator(np.random.PCG64(7))
    for _ in range(epochs):
        for i in order.permutation(len(features)):
            at, value = features[i]
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ value, -35, 35))) - labels[i]) * value
            squares = gradient * gradient
            z[at] += gradient - (np.sqrt(n[at] + squares) - np.sqrt(n[at])) / alpha * w
            n[at] += squares
    learned = weights(slice(None))
    learned[-1] += log_odds_shift(labels, sample["weight"].to_numpy())
    return QualityModel(learned, bits)


def quality(model: QualityModel) -> Callable[[Column | str], Column]:
    """A column function: the probability that a text is of good quality."""
    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts), pa.float64())
    return scored


def learned_quality(documents: DataFrame, labels: DataFrame) -> Callable[[Column | str], Column]:
    """The quality column function, learned from ``labels.quality`` of documents outside the held-out fold."""
    known = labels.where(remainder(F.col("doc_id"), 3) != 1)
    return quality(train(labelled_texts(documents, known, "quality", rows=SAMPLE_ROWS)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; the labels of one fold in three are held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    score = learned_quality(documents, labels)
    scored = documents.select("doc_id", (remainder(F.col("doc_id"), 3) == 1).alias("held_out"),
                              score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
