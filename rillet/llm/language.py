"""Language of a text by prediction by partial matching over its bytes.

For every language, counts of byte contexts of up to four bytes form a context tree
with frozen statistics. A byte unseen in a context escapes to the next shorter one.
The language whose tree gives the shortest exact code length for the text wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from rillet.llm import words
from rillet.llm.examples import labelled_texts, remainder

#: Longest context in bytes.
ORDER = 4
#: At most this many texts of each language are learned from.
SAMPLE_ROWS = 400
UNKNOWN = "und"


def _runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the texts the value of it and the ``ORDER`` bytes before, and the text it lies in.

    Blanks stand in for what lies before a text.
    """
    data, offsets = words.text_bytes(pc.binary_join_element_wise(" " * ORDER, pc.fill_null(texts, ""), ""))
    own = np.ones(len(data), bool)
    for i in range(ORDER):
        own[offsets[:-1] + i] = False
    at = np.flatnonzero(own)
    value = np.zeros(len(at), np.uint64)
    for back in range(ORDER, -1, -1):
        value = value << np.uint64(8) | data[at - back]
    return value, np.repeat(np.arange(len(texts)), np.diff(offsets) - ORDER)


@dataclass
class LanguageModel:
    """``costs[k]`` has the bits for each known run of k context bytes and a byte, ``escapes[k]`` those to leave a context; a column for each language."""

    languages: list[str]
    runs: list[words.HashIndex]
    costs: list[np.ndarray]
    contexts: list[words.HashIndex]
    escapes: list[np.ndarray]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits that each language's tree needs for each text."""
        value, text = _runs(texts)
        total = np.zeros((len(texts), len(self.languages)))
        for order in range(ORDER, -1, -1):
            value = value & np.uint64((1 << 8 * (order + 1)) - 1)
            found = self.runs[order].find(value)
            known = found >= 0
            context = self.contexts[order].find(value[~known] >> np.uint64(8))
            for i in range(len(self.languages)):
                total[:, i] += np.bincount(text[known], self.costs[order][found[known], i], len(texts))
                total[:, i] += np.bincount(text[~known], np.where(context >= 0, self.escapes[order][context, i], 0), len(texts))
            value, text = value[~known], text[~known]
        return total + 8 * np.bincount(text, minlength=len(texts))[:, None]


def _counted_runs(examples: DataFrame) -> DataFrame:
    """How often each run of ``ORDER`` context bytes and a byte occurs in each label's texts: (label, run, times)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(batch):
                run, text = _runs(block.column("text"))
                label = block.column("label").dictionary_encode()
                of = label.indices.to_numpy()[text]
                for i, name in enumerate(label.dictionary.to_pylist()):
                    found, times = np.unique(run[of == i], return_counts=True)
                    yield pa.record_batch([pa.array([name] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(times)],
                                          ["label", "run", "times"])
    counted = examples.select(F.lower("text").alias("text"), "label").mapInArrow(count, "label string, run long, times long")
    return counted.groupBy("label", "run").agg(F.sum("times").alias("times"))


def _shortened(run: np.ndarray, times: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs cut to ``order`` context bytes, with their counts added up."""
    keys, place = np.unique(run & np.uint64((1 << 8 * (order + 1)) - 1), return_inverse=True)
    return keys, np.bincount(place, times, len(keys))


def train(examples: DataFrame) -> LanguageModel:
    """Learn from a bounded sample with columns text and label, the language. Spark tasks count the bytes of whole texts."""
    sample = _counted_runs(examples).toArrow().combine_chunks()
    languages = sorted(pc.unique(sample["label"]).to_pylist())
    own = [sample.filter(pc.equal(sample["label"], x)) for x in languages]
    values = [(x["run"].to_numpy().view(np.uint64), x["times"].to_numpy()) for x in own]
    runs, costs, contexts, escapes = [], [], [], []
    for order in range(ORDER + 1):
        counted = [_shortened(*x, order) for x in values]
        keys = np.unique(np.concatenate([k for k, _ in counted] or [np.zeros(0, np.uint64)]))
        count = np.zeros((len(keys), len(languages)))
        for i, (key, times) in enumerate(counted):
            count[np.searchsorted(keys, key), i] = times
        context, of = np.unique(keys >> np.uint64(8), return_inverse=True)
        total, different = np.zeros((2, len(context), len(languages)))
        np.add.at(total, of, count)
        np.add.at(different, of, count > 0)
        seen = total > 0
        escape = np.where(seen, np.log2((total + different) / np.maximum(different, 1) + ~seen), 0)
        shorter = costs[-1][runs[-1].find(keys & np.uint64((1 << 8 * order) - 1))] if order else 8.0
        cost = np.where(count > 0, np.log2((total + different)[of] / np.maximum(count, 1) + (count == 0)), escape[of] + shorter)
        runs.append(words.HashIndex(keys))
        costs.append(cost)
        contexts.append(words.HashIndex(context))
        escapes.append(escape if len(context) else np.zeros((1, len(languages))))
    return LanguageModel(languages, runs, costs, contexts, escapes)


def language(model: LanguageModel):
    """A column function: struct of lang and score, the language's share of belief.

    A null text, one without a letter and every text where nothing was learned get
    ``und`` and 0. On equal code lengths the language first in the alphabet wins.
    """
    @F.arrow_udf(StructType().add("lang", StringType()).add("score", DoubleType()))
    def predicted(texts: pa.Array) -> pa.Array:
        best, score = [], []
        for block in words.blocks(pa.record_batch({"text": texts})):
            bits = model.code_lengths(block.column(0))
            belief = np.exp2(bits.min(1, keepdims=True) - bits)
            best.append(bits.argmin(1))
            score.append(1 / belief.sum(1))
        names = pa.array(model.languages, pa.string()).take(pa.array(np.concatenate(best or [np.zeros(0, np.int64)])))
        return pa.StructArray.from_arrays([names, pa.array(np.concatenate(score or [np.zeros(0)]))], ["lang", "score"])

    def of(text: str):
        if not model.languages:
            return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
        known = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
        return F.when(known, predicted(F.lower(text))).otherwise(F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score")))
    return of


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; one fold in four is held out from learning."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = remainder(F.col("doc_id"), 4) == 2
    model = train(labelled_texts(documents, documents.where(~held_out), "lang", rows=SAMPLE_ROWS))
    found = documents.select("doc_id", held_out.alias("held_out"), language(model)("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
