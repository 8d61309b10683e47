"""Toxicity of a text by its nearest labelled examples.

Texts are TF-IDF vectors over all words of the examples, each word weighted by how
much the labels depend on it. The nearest examples by exact cosine come from an inverted
index whose postings are grouped in blocks of examples. Rare words have short postings,
which are added up first. Most of the work lies in the common words: the largest weight of
each in a block bounds what an example there can gain, so blocks that can't reach the nearest
examples found so far are never opened. Votes weighted by closeness, calibrated on the
examples themselves, give the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from rillet.llm import words
from rillet.llm.examples import labelled_texts, log_odds_shift, remainder, weights

#: At most this many examples of each label.
SAMPLE_ROWS = 3000
NEIGHBOURS = 15
#: So many of the most frequent words are looked up block by block.
COMMON = 512
#: Blocks opened before any is ruled out, and texts searched side by side.
FIRST_BLOCKS, TEXTS_AT_ONCE = 4, 128
#: Examples in a block of the index.
BLOCK = 64


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of each text: (text, hash, times)."""
    split = words.split(texts, words.LETTERS)
    text, term = split.text_of(), split.hashes()
    order = np.lexsort((term, text))
    text, term = text[order], term[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (term[1:] != term[:-1])
    at = np.flatnonzero(new)
    return text[at], term[at], np.diff(np.append(at, len(text)))


def _ranges(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from each start up to its end, and which range each belongs to."""
    size = end - start
    of = np.repeat(np.arange(len(size)), size)
    return np.arange(len(of)) + (start - np.cumsum(size) + size)[of], of


def _dependence(with_term: np.ndarray, of_class: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of each term with the classes; ``with_term``: texts with it by class."""
    table = np.stack([with_term, of_class - with_term])
    expected = table.sum(2, keepdims=True) * of_class / of_class.sum()
    return 2 * (table * np.log(np.maximum(table, 1e-9) / np.maximum(expected, 1e-9))).sum((0, 2))


@dataclass
class ExampleIndex:
    """Weights of the examples' words. Terms are numbered by falling frequency, so the common ones come first."""

    terms: words.HashIndex
    number: np.ndarray  # of each term in ``terms``
    idf: np.ndarray  # by number, times the term's dependence
    ids: pa.Array
    labels: np.ndarray
    common: np.ndarray  # weight by block, example in the block, and common term
    most: np.ndarray  # largest weight by block and common term
    first: np.ndarray  # where the postings of each term begin; common ones have none
    example: np.ndarray
    weight: np.ndarray
    prior: float = 0.0
    calibration: tuple[float, float] = (1.0, 0.0)

    def vectors(self, text: np.ndarray, term: np.ndarray, times: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unit TF-IDF vectors of ``n`` texts as (first entry of each text, term, weight)."""
        place = self.terms.find(term)
        text, place, times = text[place >= 0], self.number[place[place >= 0]], times[place >= 0]
        weight = times * self.idf[place]
        norm = np.sqrt(np.bincount(text, weight * weight, n))
        return np.searchsorted(text, np.arange(n + 1)), place, weight / norm[text]

    def nearest(self, first: np.ndarray, term: np.ndarray, weight: np.ndarray, skip: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text the nearest examples and their exact cosines, nearest first; ties go to the earlier example.

        ``skip`` names an example for each text that doesn't count as its neighbour.
        """
        for a in range(0, len(first) - 1, TEXTS_AT_ONCE):
            cuts = first[a:a + TEXTS_AT_ONCE + 1]
            own = slice(cuts[0], cuts[-1])
            text, example, cosine = self._nearest(np.diff(cuts), term[own], weight[own], None if skip is None else skip[a:a + TEXTS_AT_ONCE])
            ends = np.searchsorted(text, np.arange(len(cuts)))
            yield from ((example[x:y], cosine[x:y]) for x, y in zip(ends, ends[1:]))

    def _nearest(self, sizes: np.ndarray, term: np.ndarray, weight: np.ndarray, skip: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n, (blocks, size, width) = len(sizes), self.common.shape
        text, every = np.repeat(np.arange(n), sizes), np.arange(n)
        entry, of = _ranges(self.first[term], self.first[term + 1])
        cosine = np.bincount(text[of] * (blocks * size) + self.example[entry], self.weight[entry] * weight[of], n * blocks * size)
        cosine = cosine.reshape(n, blocks, size).astype(float, copy=False)
        frequent = np.zeros((n, width))
        frequent[text[term < width], term[term < width]] = weight[term < width]
        bound = cosine.max(2) + frequent @ self.most.T
        if skip is not None:
            cosine[every, skip // size, skip % size] = -np.inf

        def open_blocks(wanted: np.ndarray) -> None:
            for block in np.flatnonzero(wanted.any(0)):
                those = np.flatnonzero(wanted[:, block])
                cosine[those, block] += frequent[those] @ self.common[block].T

        best = np.argsort(-bound, axis=1, kind="stable")[:, :FIRST_BLOCKS]
        opened = np.zeros(bound.shape, bool)
        opened[every[:, None], best] = True
        open_blocks(opened)
        seen = cosine[every[:, None], best].reshape(n, -1)
        bar = np.partition(seen, -NEIGHBOURS, axis=1)[:, -NEIGHBOURS] if seen.shape[1] >= NEIGHBOURS else np.zeros(n)
        promising = (bound >= bar[:, None] - 1e-12) & (bound > 0) & ~opened
        open_blocks(promising)
        cosine[~(opened | promising)] = -np.inf

        cosine = cosine.reshape(n, -1)
        if cosine.shape[1] > NEIGHBOURS:
            bar = np.partition(cosine, -NEIGHBOURS, axis=1)[:, -NEIGHBOURS]
        text, example = np.nonzero((cosine >= bar[:, None]) & (cosine > 0))
        cosine = cosine[text, example]
        order = np.lexsort((example, -cosine, text))
        kept = order[np.arange(len(order)) - np.searchsorted(text, text) < NEIGHBOURS]
        return text[kept], example[kept], cosine[kept]

    def vote(self, found: np.ndarray, cosine: np.ndarray) -> float:
        """Share of label 1 among neighbours, weighted by closeness; half a vote goes to the general share."""
        weight = cosine * cosine
        return float((weight @ self.labels[found] + 0.5 * self.labels.mean()) / (weight.sum() + 0.5))

    def score(self, found: np.ndarray, cosine: np.ndarray) -> float:
        if not len(found):
            return self.prior
        slope, shift = self.calibration
        return float(1 / (1 + np.exp(-np.clip(slope * self.vote(found, cosine) + shift, -35, 35))))


@F.arrow_udf(ArrayType(StructType().add("term", LongType()).add("times", LongType())))
def _counted_terms(texts: pa.Array) -> pa.Array:
    sizes, terms, counts = [0], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for block in words.blocks(pa.record_batch({"text": texts})):
        text, term, times = _terms(block.column(0))
        sizes += np.bincount(text, minlength=block.num_rows).tolist()
        terms.append(term)
        counts.append(times)
    pairs = pa.StructArray.from_arrays([pa.array(np.concatenate(terms).view(np.int64)), pa.array(np.concatenate(counts))], ["term", "times"])
    return pa.ListArray.from_arrays(np.cumsum(sizes).astype(np.int32), pairs)


def build_index(examples: DataFrame) -> ExampleIndex:
    """Index a bounded sample with columns doc_id, text and label (0 or 1). Equal texts count once.

    Spark tasks count the words of whole texts; only the counts are gathered.
    """
    sample = examples.groupBy(F.lower("text").alias("text")).agg(F.min("doc_id").alias("doc_id"), F.max("label").cast("int").alias("label"),
                                                                 F.max_by(weights(examples), "label").alias("weight"))
    sample = sample.select("doc_id", "label", "weight", _counted_terms("text").alias("terms")).toArrow().sort_by("doc_id").combine_chunks()
    labels, n = sample["label"].to_numpy().astype(np.int64), len(sample)
    if not n:
        nothing = np.zeros(0, np.int64)
        return ExampleIndex(words.HashIndex(nothing.view(np.uint64)), nothing, np.zeros(0), pa.array([], pa.int64()), labels,
                            np.zeros((1, BLOCK, 0)), np.zeros((1, 0)), np.zeros(1, np.int64), nothing, np.zeros(0), prior=0.5)
    counted = sample["terms"].combine_chunks()
    text = np.repeat(np.arange(n), counted.value_lengths().to_numpy())
    term, times = counted.flatten().field("term").to_numpy().view(np.uint64), counted.flatten().field("times").to_numpy()
    keys, place = np.unique(term, return_inverse=True)
    by_class = np.stack([np.bincount(place[labels[text] == c], minlength=len(keys)) for c in (0, 1)], 1)
    dependence = _dependence(by_class, np.maximum(np.bincount(labels, minlength=2), 1))
    telling = dependence > 1e-9  # the others have no weight
    holders = by_class[telling].sum(1)
    by_frequency = np.argsort(-holders, kind="stable")
    number = np.empty_like(by_frequency)
    number[by_frequency] = np.arange(len(number))
    idf = (dependence[telling] * np.log((n + 1) / (holders + 0.5)))[by_frequency]
    width, blocks = min(COMMON, len(idf)), n // BLOCK + 1
    index = ExampleIndex(words.HashIndex(keys[telling]), number, idf, sample["doc_id"].combine_chunks(), labels,
                         np.zeros((blocks, BLOCK, width)), *np.zeros((4, 0)))
    first, place, weight = index.vectors(text, term, times, n)
    example, rare = np.repeat(np.arange(n), np.diff(first)), place >= width
    index.common.reshape(-1, width)[example[~rare], place[~rare]] = weight[~rare]
    index.most = index.common.max(1)
    order = np.flatnonzero(rare)[np.argsort(place[rare], kind="stable")]
    index.example, index.weight = example[order], weight[order]
    index.first = np.searchsorted(place[order], np.arange(len(idf) + 1))

    votes = np.array([index.vote(*near) for near in index.nearest(first, place, weight, skip=np.arange(n))])
    votes[np.diff(first) == 0] = np.nan
    silent = np.isnan(votes)
    shift = log_odds_shift(labels, sample["weight"].to_numpy())
    toxic, clean = (labels[silent].sum() + 0.5) * np.exp(shift), (1 - labels[silent]).sum() + 1.5
    index.prior = float(toxic / (toxic + clean))
    features, truth, line = np.stack([votes[~silent], np.ones((~silent).sum())], 1), labels[~silent], np.array([4.0, -2.0])
    for _ in range(20):
        guess = 1 / (1 + np.exp(-features @ line))
        slope = features.T @ (truth - guess) - 0.1 * (line - [4.0, -2.0])
        line = line + np.linalg.solve((features.T * (guess * (1 - guess))) @ features + 0.1 * np.eye(2), slope)
    index.calibration = (line[0], line[1] + shift)
    return index


def toxicity(index: ExampleIndex):
    """A column function: struct of score and evidence, the nearest examples with their cosine.

    A text without a telling word, such as a null or empty one, has no neighbours; it
    gets the share of label 1 among such examples.
    """
    id_type = pa.list_(pa.struct([("doc_id", index.ids.type), ("cosine", pa.float64())]))
    name = {pa.int64(): "long", pa.int32(): "int"}.get(index.ids.type, "string")

    @F.arrow_udf(f"struct<score: double, evidence: array<struct<doc_id: {name}, cosine: double>>>")
    def scored(texts: pa.Array) -> pa.Array:
        scores, sizes, near, cosines = [], [0], [np.zeros(0, np.int64)], [np.zeros(0)]
        for block in words.blocks(pa.record_batch({"text": texts})):
            for found, cosine in index.nearest(*index.vectors(*_terms(block.column(0)), block.num_rows)):
                scores.append(index.score(found, cosine))
                sizes.append(len(found))
                near.append(found)
                cosines.append(cosine)
        listed = pa.StructArray.from_arrays([index.ids.take(pa.array(np.concatenate(near))), pa.array(np.concatenate(cosines))], ["doc_id", "cosine"])
        evidence = pa.ListArray.from_arrays(np.cumsum(sizes).astype(np.int32), listed).cast(id_type)
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), evidence], ["score", "evidence"])
    return lambda text: scored(F.lower(text))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document with the examples it rests on; the labels of one fold in five are held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = remainder(F.col("doc_id"), 5) == 0
    score = toxicity(build_index(labelled_texts(documents, labels.where(~held_out), "toxic", rows=SAMPLE_ROWS)))
    found = documents.select("doc_id", held_out.alias("held_out"), score("text").alias("found"))
    return found.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.evidence")
