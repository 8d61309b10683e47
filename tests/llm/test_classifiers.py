"""Quality, toxicity and language: held-out texts, odd texts, and exact search against brute force."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rillet.llm import language, quality, toxicity
from rillet.llm.examples import labelled_texts

ODD = [(1, None), (2, ""), (3, " \n"), (4, "12 34"), (5, "é" * 300_000), (6, "the same"), (6, "the same")]


def _texts(n, words, seed):
    rng = np.random.default_rng(seed)
    return [" ".join(rng.choice(words, 30)) for _ in range(n)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string").withColumn("score", F.lit("clash"))


def test_quality_of_unseen_and_odd_texts(spark, odd):
    good, bad = "the house is on a green hill by the sea".split(), "buy!! now$$$ | win>>> cheap### click".split()
    rows = [(i, t, i % 2) for i, t in enumerate(x for p in zip(_texts(60, bad, 1), _texts(60, good, 2)) for x in p)]
    model = quality.train(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    assert model.score(pa.array(_texts(20, good, 3))).min() > 0.5 > model.score(pa.array(_texts(20, bad, 4))).max()
    scores = [r.s for r in odd.select(quality.quality(model)("text").alias("s")).collect()]
    assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)
    nothing = quality.train(spark.createDataFrame([], "doc_id long, text string, label int"))
    assert nothing.score(pa.array(["a", None])).tolist() == [0.5, 0.5]


def test_language_code_lengths_match_a_plain_model(spark):
    texts = {"a": "banana bandana", "b": "abacus cab"}
    model = language.train(spark.createDataFrame([(1, texts["a"], "a"), (2, texts["b"], "b")], "doc_id long, text string, label string"))

    def bits(text, learned):
        seen = {}
        learned = " " * language.ORDER + learned
        for i in range(language.ORDER, len(learned)):
            for k in range(language.ORDER + 1):
                seen.setdefault(learned[i - k:i], Counter())[learned[i]] += 1
        total, text = 0.0, " " * language.ORDER + text
        for i in range(language.ORDER, len(text)):
            for k in range(language.ORDER, -1, -1):
                counts = seen.get(text[i - k:i])
                if counts and text[i] in counts:
                    total += math.log2((sum(counts.values()) + len(counts)) / counts[text[i]])
                    break
                if counts:
                    total += math.log2((sum(counts.values()) + len(counts)) / len(counts))
            else:
                total += 8
        return total

    probes = ["banana", "a cab", "zebra", ""]
    want = [[bits(p, texts[x]) for x in "ab"] for p in probes]
    assert np.allclose(model.code_lengths(pa.array(probes)), want)


def test_language_of_odd_texts(spark, odd):
    rows = [(1, "der hund und die katze", "de"), (2, "the dog and the cat", "en")]
    examples = spark.createDataFrame(rows, "doc_id long, text string, label string")
    found = [r.x for r in odd.orderBy("doc_id").select(language.language(language.train(examples))("text").alias("x")).collect()]
    assert [x.lang for x in found[:4]] == ["und"] * 4 and found[5] == found[6] and found[5].lang == "en"
    empty = language.language(language.train(examples.where("false")))
    assert {r.x.lang for r in odd.select(empty("text").alias("x")).collect()} == {"und"}


def test_nearest_examples_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "BLOCK", 4)
    monkeypatch.setattr(toxicity, "COMMON", 6)
    calm, rude = [f"calm{i}" for i in range(8)], [f"rude{i}" for i in range(8)]     # made-up words
    rows = [(i, t, int(i % 2)) for i, t in enumerate(x for p in zip(_texts(90, calm, 1), _texts(90, rude + calm[:3], 2)) for x in p)]
    index = toxicity.build_index(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    first, term, weight = index.vectors(*toxicity._terms(pa.array([t for _, t, _ in rows])), len(rows))
    dense = np.zeros((len(rows), len(index.idf)))
    dense[np.repeat(np.arange(len(rows)), np.diff(first)), term] = weight
    for i, (found, cosine) in enumerate(index.nearest(first, term, weight)):
        assert np.allclose(cosine, np.sort(dense @ dense[i])[::-1][:len(found)]) and len(found) == toxicity.NEIGHBOURS
        assert np.allclose(cosine, dense[found] @ dense[i])


def test_words_of_few_toxic_examples_count(spark):
    # All texts are made up for the test.
    rows = [(i, f"calm talk {i % 9}", 0) for i in range(90)] + [(100 + i, f"loud talk {i}", 1) for i in range(20)]
    rows += [(200 + i, f"grob talk {i}", 1) for i in range(3)]
    index = toxicity.build_index(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    found, cosine = next(index.nearest(*index.vectors(*toxicity._terms(pa.array(["grob"])), 1)))
    assert {index.ids[i].as_py() for i in found} == {200, 201, 202} and index.score(found, cosine) > 0.5


def test_toxicity_of_odd_texts(spark, odd):
    rows = [(i, f"fine words {i}", 0) for i in range(40)] + [(100 + i, f"nasty words {i}", 1) for i in range(40)]
    examples = spark.createDataFrame(rows, "doc_id long, text string, label int")
    score = toxicity.toxicity(toxicity.build_index(examples))
    assert spark.createDataFrame([("so nasty",)], "t string").select(score("t").alias("x")).first().x.score > 0.5
    assert all(r.x.score < 0.5 and r.x.evidence == [] for r in odd.select(score("text").alias("x")).collect())
    nothing = toxicity.toxicity(toxicity.build_index(examples.where("false")))
    assert {r.x.score for r in odd.select(nothing("text").alias("x")).collect()} == {0.5}


def test_scores_keep_the_labels_true_share(spark):
    rows = [(i, "same words", int(i % 10 > 0)) for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, flag int")
    sample = labelled_texts(documents.select("doc_id", "text"), documents, "flag", rows=40)
    assert {(r.label, r.weight) for r in sample.collect()} == {(0, 1.0), (1, 9.0)}
    whole, even = (quality.train(x).score(pa.array(["same words"]))[0] for x in (sample, sample.drop("weight")))
    assert whole / (1 - whole) == pytest.approx(9 * even / (1 - even))


def test_samples_hold_whole_texts_once(spark):
    rows = [(i, None, "de") for i in range(30)] + [(100 + i, "lang " * 9000, "de") for i in range(3)] + [(200, "short", "en")] * 9
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sample = labelled_texts(documents, documents, "lang", rows=3).collect()
    assert sorted((r.doc_id, len(r.text)) for r in sample) == [(100, 45_000), (101, 45_000), (102, 45_000), (200, 5)]


def test_samples_are_bounded_even_and_leave_out_nulls(spark):
    documents = spark.range(1, 5000).select(F.col("id").alias("doc_id"), F.when(F.col("id") != 30, F.lit("x")).alias("text"))
    labels = documents.select("doc_id", F.when(F.col("doc_id") > 3, (F.col("doc_id") % 10 == 0).cast("int")).alias("flag"))
    sample = labelled_texts(documents, labels, "flag", rows=50).collect()
    assert sorted(r.label for r in sample) == [0] * 50 + [1] * 50 and 30 not in {r.doc_id for r in sample}
    assert {(r.label, round(r.weight * 50)) for r in sample} == {(0, 4497), (1, 498)}


def test_learning_reads_long_texts_to_their_end(spark):
    # All texts are made up for the test.
    filler = "plain words " * 6000
    rows = [(i, f"{filler} {i} " + ("grob" if i % 2 else "mild"), i % 2) for i in range(40)]
    examples = spark.createDataFrame(rows, "doc_id long, text string, label int")
    index = toxicity.build_index(examples)
    assert index.terms.find(toxicity._terms(pa.array(["grob"]))[1])[0] >= 0
    model = language.train(examples.select("doc_id", "text", F.when(F.col("label") == 1, "a").otherwise("b").alias("label")))
    assert (np.diff(model.code_lengths(pa.array(["grob", "mild"])), axis=1).ravel() > 0).tolist() == [True, False]
