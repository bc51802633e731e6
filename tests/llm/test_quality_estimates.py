"""Robust estimates of small groups, against a search through all their halves."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import functions as F

from aislekit.llm.quality_rules import FEATURES, LEAST_SPREAD, PRIOR_TEXTS, minimum_determinants


def smallest(points: np.ndarray, prior: np.ndarray | None = None) -> tuple[float, np.ndarray]:
    """The smallest determinant over all halves, and that half."""
    found = []
    for half in itertools.combinations(range(len(points)), len(points) // 2):
        means, products = points[list(half)].mean(axis=0), points[list(half)].T @ points[list(half)] / len(half)
        if prior is not None:
            share = PRIOR_TEXTS / (len(half) + PRIOR_TEXTS)
            means = (1 - share) * means + share * prior.mean(axis=0)
            products = (1 - share) * products + share * (prior.T @ prior) / len(prior)
        found.append((float(np.linalg.det(products - np.outer(means, means) + np.diag(np.square(LEAST_SPREAD)))), half))
    determinant, half = min(found)
    return determinant, points[list(half)]


def test_estimates_equal_an_exhaustive_search(spark):
    draw = np.random.default_rng(4)
    groups = {("en", "a"): draw.normal(0, 1, (6, FEATURES)), ("en", None): draw.normal(0, 1, (6, FEATURES)), (None, "a"): draw.normal(2, 1, (10, FEATURES))}
    groups["en", "a"][:2] += 30  # outliers
    groups[None, "a"][:4] *= 20
    rows = [(lang, source, x.tolist()) for (lang, source), points in groups.items() for x in points]
    texts = spark.createDataFrame(rows, "lang string, source string, x array<double>")
    languages = minimum_determinants(texts.select(F.struct("lang").alias("group"), "x"), starts=16)
    halves = {}
    for row in languages.collect():
        lang = row.group.lang
        determinant, halves[lang] = smallest(np.concatenate([p for (of, _), p in groups.items() if of == lang]))
        assert np.isclose(row.determinant, determinant, rtol=1e-6) and np.allclose(row.center, halves[lang].mean(axis=0))
    assert set(halves) == {"en", None}
    sources = minimum_determinants(texts.select(F.struct("lang", "source").alias("group"), "x"), languages, starts=16).collect()
    assert len(sources) == 3
    for row in sources:
        determinant, _ = smallest(groups[row.group.lang, row.group.source], halves[row.group.lang])
        assert np.isclose(row.determinant, determinant, rtol=1e-6)
