"""The jobs over stored tables: columns, folds and digests, recomputed plainly on a small folder with odd rows."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rillet.llm import language, packing, personal_data, quality, repeated_spans, toxicity

# All texts and personal data are made up for the tests.
PASSAGE = " ".join(f"shared{i}" for i in range(30))
ITEM = "which river runs past the old stone mill before it turns north to the lake"


def _texts():
    rng = np.random.default_rng(5)
    calm, rude = "the house is on green hill by sea and we walk there".split(), "grob loud vile mean".split()
    for i in range(120):
        yield " ".join(rng.choice(calm + rude * (i % 4 == 0), 25)) + f" page{i}"
    yield from [None, "", " \n", "12 34", f"one {PASSAGE} two", f"three {PASSAGE} four {PASSAGE}", f"Ask: {ITEM}, they said.",
                "write to jo@example.org or 10.0.0.1 today", "same words here", "same words here", "word " * 20_000]


TEXTS = dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    documents = spark.createDataFrame([(i, t, "en" if i % 5 else None, "x", i) for i, t in TEXTS.items()],
                                      "doc_id long, text string, lang string, score string, length long")
    documents.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0), int(i % 4 != 0)) for i in range(120)] + [(120, 1, None), (None, 1, 1)],
                          "doc_id long, toxic int, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("q1", ITEM), ("q2", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _fold(doc_id, n):
    return zlib.crc32(str(doc_id).encode()) % n


@pytest.mark.parametrize("job, n, held, label", [(toxicity.document_toxicity, 5, 0, 0), (quality.document_quality, 3, 1, 1)])
def test_scores_of_stored_documents(spark, folder, job, n, held, label):
    rows = {r.doc_id: r for r in job(spark, folder).collect()}
    assert set(rows) == set(TEXTS)
    for i, r in rows.items():
        assert r.held_out == (_fold(i, n) == held) and 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)
    unseen = [i for i in range(120) if rows[i].held_out]
    assert np.mean([rows[i].predicted == (label if i % 4 else 1 - label) for i in unseen]) > 0.8


def test_languages_of_stored_documents(spark, folder):
    rows = {r.doc_id: r for r in language.document_languages(spark, folder).collect()}
    assert set(rows) == set(TEXTS)
    for i, r in rows.items():
        letters = re.search("[a-z]", TEXTS[i] or "")
        assert (r.held_out, r.lang_pred) == (_fold(i, 4) == 2, "en" if letters else "und") and 0 <= r.score <= 1


def test_pieces_of_stored_documents(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4") for i, t in TEXTS.items()}
    pieces = packing.packed_documents(spark, folder).toPandas()
    for p in pieces.itertuples():
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start:p.start + p.length].tobytes()) and p.doc_tokens == len(ids[p.doc_id])
    assert pieces.groupby("doc_id").length.sum().to_dict() == {i: len(x) for i, x in ids.items()}
    full = -(-sum(map(len, ids.values())) // 2048)
    assert pieces.groupby("sequence_id").length.sum().max() <= 2048 and pieces.sequence_id.nunique() <= full + 1


def test_personal_data_of_stored_documents(spark, folder):
    rows = {r.doc_id: r for r in personal_data.personal_data(spark, folder).collect()}
    found = next(i for i, t in TEXTS.items() if t and "jo@" in t)
    want = "email:9:23,ip:27:35"
    for i in TEXTS:
        base = want if i == found else ""
        assert rows[i].base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert (rows[i].n_email, rows[i].n_ip, rows[i].n_card, rows[i].n_phone) == (int(i == found), int(i == found), 0, 0)
    assert rows[found].spans == want


def test_repeats_in_stored_documents(spark, folder):
    seen, want = set(), {}
    for i, text in TEXTS.items():
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = np.zeros(len(own), bool)
        for at in range(len(own) - 19):
            window = tuple(own[at:at + 20])
            gone[at:at + 20] |= window in seen
            seen.add(window)
        kept = " ".join(w for w, g in zip(own, gone) if not g)
        want[i] = (len(own), int(gone.sum()), hashlib.sha256(kept.encode()).hexdigest())
    rows = repeated_spans.distinct_passages(spark, folder).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == want


def test_pipeline_stages_take_effect(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    assert list(stages) == ["quality", "near duplicates", "decontamination", "personal data", "packing"]
    kept = {name: stage(spark, documents, folder) for name, stage in list(stages.items())[:4]}
    assert all(x.columns == documents.columns for x in kept.values())
    texts = {name: {r.doc_id: r.text for r in x.collect()} for name, x in kept.items()}
    same = [i for i, t in TEXTS.items() if t == "same words here"]
    assert len(set(same) & set(texts["near duplicates"])) == 1
    assert set(TEXTS) - set(texts["decontamination"]) == {i for i, t in TEXTS.items() if t and ITEM in t}
    assert "write to [EMAIL] or [IP] today" in texts["personal data"].values() and len(texts["personal data"]) == len(TEXTS)
    assert 0 < len(texts["quality"]) < len(TEXTS)
    packed = corpus_pipeline.run(spark, folder)
    assert 0 < packed.select("doc_id").distinct().count() < len(texts["quality"])


def test_pipeline_over_an_empty_table(spark, folder, tmp):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").where("false").write.parquet(f"{tmp}/{name}.parquet")
    assert corpus_pipeline.run(spark, tmp).count() == 0
