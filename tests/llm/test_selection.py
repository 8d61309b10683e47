"""Fingerprint links, importance draws and hard negatives against plain versions on small, odd rows."""

import hashlib
import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from rillet.llm import hard_negatives, importance, simhash

VOCABULARY = [f"w{i}" for i in range(300)] + ["Été", "ÀB", "don't", "x y", "12"]


def _texts(rng, n):
    texts = [" ".join(rng.choice(VOCABULARY, rng.integers(1, 80))) for _ in range(n)]
    return texts + texts[:5] + [None, "", "  \t\n", "One", "one two", "A\x0bB\x0cC D", "long " * 30_000, "y" * 70_000 + " z z"]


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


# ---------------------------------------------------------------- fingerprints


def _plain_fingerprint(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
    runs = [" ".join(found[i:i + 3]) for i in range(len(found) - 2)] or [" ".join(found)] * bool(found)
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _plain_components(values):
    """Smallest place that steps of up to three differing bits reach."""
    values, name = np.array(values, np.uint64), np.arange(len(values))
    near = np.bitwise_count(values[:, None] ^ values) <= 3
    while True:
        least = np.where(near, name, len(name)).min(1)
        if (least == name).all():
            return name.tolist()
        name = least


def test_fingerprints_match_a_plain_version():
    texts = _texts(np.random.default_rng(1), 60)
    found = simhash.simhash.func(pa.array(texts)).to_numpy().view(np.uint64).tolist()
    assert found == [_plain_fingerprint(t) for t in texts]


def test_near_fingerprints_share_a_key():
    rng = np.random.default_rng(2)
    values = rng.integers(0, 1 << 63, 3000, dtype=np.uint64) << np.uint64(1)
    turned = values.copy()
    for _ in range(3):
        turned ^= np.uint64(1) << rng.integers(0, 64, len(values), dtype=np.uint64)
    turned[:1000] = values[:1000] ^ np.uint64(0b111) << rng.integers(0, 62, 1000, dtype=np.uint64)      # all in one segment
    keys = [simhash.fuzzy_keys.func(pa.array(v.view(np.int64))).to_pylist() for v in (values, turned)]
    assert all(set(a) & set(b) for a, b in zip(*keys))


def test_neighbour_visits_are_never_sent_to_every_task(spark):
    links = simhash._links_by_neighbours(spark.createDataFrame([(0, 1), (7, 2), (1 << 40, 3)], "fingerprint long, first_id long"))
    assert links.collect()
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("crowd", [simhash.CROWD, 1])
def test_links_reach_all_near_fingerprints(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = np.random.default_rng(3)
    values = list(rng.integers(0, 1 << 63, 20, dtype=np.uint64)) + [np.uint64(0)]
    for _ in range(150):                                                    # chains and clusters
        value = values[rng.integers(len(values))]
        for bit in rng.choice(64, rng.integers(1, 5), replace=False):
            value = value ^ np.uint64(1) << np.uint64(bit)
        values.append(value)
    values = list(dict.fromkeys(int(v) for v in values))
    rows = [(v - (1 << 64) if v >> 63 else v, i) for i, v in enumerate(values)]
    links = simhash.fingerprint_links(spark.createDataFrame(rows, "fingerprint long, first_id long"))
    named = {r.node: r.component for r in simhash.components(links).collect()}
    assert [named.get(i, i) for i in range(len(values))] == _plain_components(values)


def test_components_of_odd_documents(spark):
    texts = _texts(np.random.default_rng(4), 30)
    documents = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)] + [(None, texts[0], 7), (3, texts[3], 7)],
                                      "doc_id long, text string, component_id int")
    found = simhash.simhash_components(documents).collect()
    want = dict(enumerate(_plain_components([_plain_fingerprint(t) for t in texts])))
    assert len(found) == len(texts) + 2 and all(r.component_id == want[r.doc_id or 0] for r in found)
    assert simhash.simhash_components(documents.where("false")).count() == 0


# ---------------------------------------------------------------- importance


def _plain_runs(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
    return len(found), [zlib.crc32(" ".join(found[i:i + n]).encode()) for n in (1, 2, 3) for i in range(len(found) - n + 1)]


def test_hashes_of_word_runs_equal_those_of_their_text():
    texts = _texts(np.random.default_rng(5), 20)
    found = [[] for _ in texts]
    for text, crc in importance.run_hashes(pa.array(texts)):
        for i, value in zip(text, crc.tolist()):
            found[i].append(value)
    assert found == [_plain_runs(t)[1] for t in texts]


def test_draws_match_a_plain_version(spark):
    rng = np.random.default_rng(6)
    texts, target = _texts(rng, 120), _texts(rng, 4)[:6]
    documents = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, weight string")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    counts = np.zeros((2, 10_000))
    for row, of in zip(counts, (texts, target)):
        np.add.at(row, [h % 10_000 for t in of for h in _plain_runs(t)[1]], 1)
    s, t = counts
    gain = np.floor(1000 * np.log((t + 1) * (s.sum() + 10_000) / ((s + 1) * (t.sum() + 10_000))))
    want, long = {}, []
    for i, text in enumerate(texts):
        n, runs = _plain_runs(text)
        weight = int(sum(gain[h % 10_000] for h in runs))
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None]
        long += [i] if n >= 20 else []
    long.sort(key=lambda i: (-want[i][2], i))
    for place, i in enumerate(long[:20 * len(long) // 100], 1):
        want[i][3] = place
    found = importance.importance_ranks(documents, wanted, percent=20)
    assert {r.doc_id: list(r)[1:] for r in found.collect()} == want
    drawn = importance.resampled(documents, wanted, percent=20)
    assert drawn.columns == documents.columns and {r.doc_id for r in drawn.collect()} == {i for i in want if want[i][3]}


def test_draws_from_odd_tables(spark):
    documents = spark.createDataFrame([(None, "a b"), (1, "a " * 30), (1, "a " * 30), (2, None)], "doc_id long, text string")
    assert importance.importance_ranks(documents, documents.where("false"), percent=100).where("rank > 0").count() == 2
    assert importance.importance_ranks(documents.where("false"), documents).count() == 0


# ---------------------------------------------------------------- negatives


def _plain_negatives(rows):
    rows = [r for r in rows if None not in r and r[2] and all(x is not None and math.isfinite(x) for x in r[2])]
    found = set()
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(vector, v)), i, of)
                        for i, of, v in rows if i != anchor and len(v) == len(vector))
        for score, positive, _ in [r for r in scored if r[2] == label][:5]:
            within = [r for r in scored if r[2] != label and -50 * score <= -100 * r[0] <= -95 * score][:3]
            found |= {(anchor, positive, place, i, -score, -s) for place, (s, i, _) in enumerate(within, 1)}
    return found


def test_negatives_match_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", 100)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 15)
    rng = np.random.default_rng(7)
    centres = rng.standard_normal((6, 24))
    rows = [(i, i % 4, (centres[i % 6] + rng.standard_normal(24) * 0.7).tolist()) for i in range(400)]
    rows += [(500 + i, i % 4, rows[50][2]) for i in range(20)]              # ties
    rows += [(600 + i, i % 2, [0.5, -1.0, 0.25][:1 + i % 3]) for i in range(30)]
    rows += [(700, None, [1.0] * 24), (710, 1, None), (720, 1, []), (730, 1, [None] * 24), (740, 1, [float("nan")] * 24),
             (750, 1, [0.0] * 24), (760, 9, [1.0] * 24), (None, 1, [1.0] * 24)]
    vectors = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, label int, embedding array<double>, shard string")
    mine = lambda of: [tuple(r) for r in hard_negatives.hard_negatives(of, of.where("vec_id % 10 = 0")).collect()]
    found, want = mine(vectors), _plain_negatives([tuple(r) for r in rows])
    assert len(found) == len(want) > 100 and set(found) == want
    assert mine(vectors.where("false")) == []


def test_bounds_hold_every_score():
    vectors = np.floor(np.random.default_rng(8).standard_normal((300, 37)) * 256)
    bounds = hard_negatives.Bounds(vectors)
    widths = []
    for level in range(len(hard_negatives.LEVELS)):
        low, high = bounds.of(level, np.arange(300), bounds, 5)
        assert (low <= vectors @ vectors[5]).all() and (vectors @ vectors[5] <= high).all()
        widths.append((high - low).mean())
    assert widths == sorted(widths, reverse=True)
