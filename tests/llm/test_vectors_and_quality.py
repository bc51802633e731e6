"""Hard negatives, centroid clusters and the additive quality model on small
made-up rows, against brute-force versions and held-out rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from aislekit.llm.centroid_clusters import cluster_vectors, nearest_centroids
from aislekit.llm.hard_negatives import hard_negatives
from aislekit.llm.quality_classifier import FEATURES, fit_additive, fit_quality, quality_scores, text_features
from aislekit.llm.text_arrays import spans


def brute_force_negatives(ids, labels, vectors, anchors):
    found = set()
    for a in anchors:
        scores = vectors @ vectors[a]
        order = [k for k in np.lexsort((ids, -scores)) if k != a]
        for p in [k for k in order if labels[k] == labels[a]][:5]:
            fits = [k for k in order if labels[k] != labels[a] and 50 * scores[p] <= 100 * scores[k] <= 95 * scores[p]][:3]
            found |= {(int(ids[a]), int(ids[p]), rank, int(ids[k]), int(scores[p]), int(scores[k])) for rank, k in enumerate(fits, 1)}
    return found


@pytest.mark.parametrize("spread", [3, 200])
def test_hard_negatives_equal_brute_force(spark, spread):
    draw = np.random.default_rng(spread)
    centers = draw.integers(-40, 40, (12, 8))
    vectors = centers[draw.integers(0, 12, 900)] + draw.integers(-spread, spread + 1, (900, 8))
    vectors[100:160] = vectors[100]  # ties
    ids, labels = np.arange(900), draw.integers(0, 4, 900)
    labels[300:600] = 1  # a label with a third of all rows
    rows = [(int(k), int(lab), v.tolist()) for k, lab, v in zip(ids, labels, vectors)]
    odd = [rows[5], (2000, None, [1] * 8), (2001, 1, None), (2002, 1, [1, None] * 4), (None, 1, [9] * 8)]
    table = spark.createDataFrame([(*r, "clash") for r in [*rows, *odd]], "vec_id long, label int, vector array<long>, score string")
    found = hard_negatives(table, "vec_id % 50 = 0")
    got = {(r.anchor_id, r.positive_id, r["rank"], r.negative_id, r.positive_score, r.negative_score) for r in found.collect()}
    assert got == brute_force_negatives(ids, labels, vectors, range(0, 900, 50))


def test_hard_negatives_of_few_rows(spark):
    table = spark.createDataFrame([(0, 1, [2, 0]), (1, 1, [4, 0]), (2, 2, [3, 0]), (3, 2, [1, 0])], "vec_id long, label int, vector array<long>")
    assert [tuple(r) for r in hard_negatives(table, "vec_id = 0").collect()] == [(0, 1, 1, 2, 8, 6)]
    assert hard_negatives(table.limit(0), "true").count() == 0
    assert hard_negatives(table, "false").count() == 0


def test_nearest_centroid_by_all_distances():
    draw = np.random.default_rng(2)
    for width, count, size in [(1, 5, 4), (3, 40, 6), (64, 16, 30)]:
        vectors, centroids = draw.integers(-size, size, (3000, width)), draw.integers(-size, size, (count, width))
        distances = np.square(vectors[:, None] - centroids).sum(axis=2)
        cluster, distance = nearest_centroids(vectors, centroids)
        assert (cluster == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_clusters_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    vectors = draw.integers(-30, 30, (500, 4))
    vectors[:170] = vectors[0]
    rows = [(k, v.tolist(), 1) for k, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [1, 2, 3], 1), (902, [1, 2, None, 4], 1), (903, [1 << 40] * 4, 1), (None, [1] * 4, 1)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, vector array<long>, cluster int")
    clustered, centroids = cluster_vectors(table, width=4, clusters=7)
    start = sorted(range(500), key=lambda k: hashlib.sha256(f"1:{k}".encode()).hexdigest())[:7]
    expected = vectors[start].copy()
    for _ in range(3):
        own = np.square(vectors[:, None] - expected).sum(axis=2).argmin(axis=1)
        for c in np.unique(own):
            expected[c] = vectors[own == c].sum(axis=0) // (own == c).sum()
    distances = np.square(vectors[:, None] - expected).sum(axis=2)
    assert (centroids == expected).all()
    assert {tuple(r) for r in clustered.collect()} == {(k, int(d.argmin()), int(d.min())) for k, d in enumerate(distances)}
    few, centers = cluster_vectors(table.where("vec_id < 3"), width=4)
    assert few.count() == 3 and len(centers) == 3
    assert cluster_vectors(table.limit(0), width=4)[0].count() == 0


def test_additive_model_learns_single_tables_and_pairs():
    draw = np.random.default_rng(5)
    features = draw.random((6000, 4))
    low = (features[:, 0] > 0.3) & (features[:, 0] < 0.6)
    exclusive = (features[:, 1] > 0.5) != (features[:, 2] > 0.5)
    labels = (low | exclusive).astype(float)
    model = fit_additive(features[:4000], labels[:4000])
    assert ((model.scores(features[4000:]) > 0.5) == (labels[4000:] > 0)).mean() > 0.95
    assert (1, 2) in model.pairs
    row = features[4000]
    total = model.bias + sum(t[np.searchsorted(e, x, side="right")] for x, e, t in zip(row, model.edges, model.tables))
    total += sum(t[np.searchsorted(model.coarse[a], row[a], side="right"), np.searchsorted(model.coarse[b], row[b], side="right")] for (a, b), t in model.pairs.items())
    assert np.isclose(model.scores(row[None])[0], 1 / (1 + np.exp(-total)))


def test_text_measurements():
    import pyarrow as pa

    texts = next(spans(pa.array(["Ab cd! 12\nAb cd! 12", None, "é" * 50_000])))
    rows = [dict(zip(FEATURES, r)) for r in text_features(texts)]
    assert np.isclose(rows[0]["log_words"], np.log(6)) and np.isclose(rows[0]["repeated_lines"], 0.5) and np.isclose(rows[0]["distinct_words"], 0.5)
    assert np.isclose(rows[0]["capitals"], 2 / 14) and np.isclose(rows[0]["digits"], 4 / 14) and np.isclose(rows[0]["exclamations"], 2 / 14)
    assert rows[1]["log_words"] == 0 and rows[1]["word_length"] == 0
    assert rows[2]["non_ascii"] == 1 and np.isclose(rows[2]["longest_word"], np.log1p(100_000))


def test_quality_of_held_out_documents(spark):
    draw = random.Random(6)
    docs, labels = [], []
    for k in range(600):
        words = ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7))) for _ in range(draw.randint(20, 80))]
        good = k % 3 > 0
        docs.append((k, " ".join(words if good else [w + "##" for w in words] if k % 2 else [w.upper() + "!!" for w in words]), 0.5))
        labels.append((k, int(good)))
    docs += [(1000, None, 0.5), (1001, "", 0.5), (None, "some words", 0.5), docs[0]]
    table = spark.createDataFrame(docs, "doc_id long, text string, score double")
    known = spark.createDataFrame([*labels[:400], (3000, 1), (None, 0), (5, None)], "doc_id long, quality int")
    scored = quality_scores(table, fit_quality(table, known)).collect()
    assert len(scored) == len(docs) and all(0 <= r["score"] <= 1 for r in scored)
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 3 > 0) for r in scored if r["doc_id"] is not None and 400 <= r["doc_id"] < 600)
    alike = quality_scores(table, fit_quality(table, known.where("quality = 1"))).select("score").distinct()
    assert alike.count() == 1
    assert quality_scores(table.limit(0), fit_quality(table.limit(0), known)).count() == 0
