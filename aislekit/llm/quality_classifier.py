"""Text quality by a generalised additive model with pairwise interactions.

A text has a few measurements, and each measurement has a lookup table: its
range is cut into bins, and every bin adds something to the text's score.  A few
pairs of measurements have tables of two dimensions.  The tables are learned by
boosting in turns: each step fits one shallow tree to what is still unexplained,
with one measurement or pair only, and adds a small part of it to that table.
No measurement can therefore take credit for another, and the tables can be
read as they are.

The model is fitted to a bounded sample of labelled documents; every text is
scored whole, by adding up one value from each table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislekit.llm.quality_rules import measures, repeated
from aislekit.llm.text_arrays import Texts, segment_sums, spans
from aislekit.llm.workers import tidy

#: Labelled documents to which a model is fitted.
LABELLED_DOCS = 20_000
#: Bins of a measurement, and of each side of a pair.
BINS, PAIR_BINS = 32, 8
ROUNDS, PAIR_ROUNDS, PAIRS = 150, 60, 6
RATE, LEAST_WEIGHT, PENALTY = 0.1, 2.0, 1.0

FEATURES = ("log_words", "word_length", "symbols", "repeated_lines", "repeated_words", "capitals", "digits", "exclamations", "punctuation", "non_ascii", "words_in_line", "distinct_words", "longest_word")

_BYTES = np.arange(256)
_CLASSES = {
    "capitals": (_BYTES >= 65) & (_BYTES <= 90),
    "digits": (_BYTES >= 48) & (_BYTES <= 57),
    "exclamations": np.isin(_BYTES, list(b"!?")),
    "punctuation": np.isin(_BYTES, list(b".,;:")),
    "non_ascii": _BYTES >= 0xC0,
}


def text_features(texts: Texts) -> np.ndarray:
    """A row of measurements for each text, in the order of ``FEATURES``."""
    found = measures(texts)
    starts, ends, ranges = texts.words
    words, letters = np.maximum(found["n_words"], 1), np.maximum(found["word_chars"], 1)
    lines = np.maximum(np.diff(texts.lines[2]), 1)
    rows = np.repeat(np.arange(len(texts)), np.diff(ranges))
    again = segment_sums(repeated(rows, texts.word_hashes)[0].astype(np.int64), ranges)
    longest = np.zeros(len(texts), dtype=np.int64)
    np.maximum.at(longest, rows, ends - starts)
    share = {name: segment_sums(own[texts.data].astype(np.int64), texts.bounds) / letters for name, own in _CLASSES.items()}
    columns = {
        "log_words": np.log(words), "word_length": found["word_chars"] / words, "symbols": found["n_symbols"] / words, "repeated_lines": found["n_dup_lines"] / lines,
        "repeated_words": found["n_repeat_words"] / words, "words_in_line": np.log(words / lines), "distinct_words": 1 - again / words, "longest_word": np.log1p(longest), **share,
    }
    return np.stack([columns[f] for f in FEATURES], axis=1)


@dataclass
class AdditiveModel:
    """``edges`` cut each measurement into bins; ``tables`` hold what a bin adds to
    the score, ``pairs`` the same for the bins of two measurements (by coarser edges)."""

    bias: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        total = np.full(len(features), self.bias)
        for column, edges, table in zip(features.T, self.edges, self.tables):
            total += table[np.searchsorted(edges, column, side="right")]
        for (a, b), table in self.pairs.items():
            total += table[np.searchsorted(self.coarse[a], features[:, a], side="right"), np.searchsorted(self.coarse[b], features[:, b], side="right")]
        return 1 / (1 + np.exp(-total))


def _cuts(column: np.ndarray, bins: int) -> np.ndarray:
    """Values at which a column is cut into at most ``bins`` bins of similar size."""
    return np.unique(np.quantile(column, np.arange(1, bins) / bins, method="higher"))


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return np.where(weight >= LEAST_WEIGHT, np.square(slope) / (weight + PENALTY), -np.inf)


def _split(slope: np.ndarray, weight: np.ndarray) -> int:
    """The bin before which a cut explains most, or 0 if no cut does."""
    left, right = (np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]), (slope.sum(), weight.sum())
    gains = _gain(*left) + _gain(right[0] - left[0], right[1] - left[1])
    if not len(gains) or gains.max() <= right[0] ** 2 / (right[1] + PENALTY):
        return 0
    return int(np.argmax(gains)) + 1


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """What a tree with up to ``2**depth`` leaves adds to each bin."""
    cut = _split(slope, weight) if depth else 0
    if not cut:
        return np.full(len(slope), slope.sum() / (weight.sum() + PENALTY))
    return np.concatenate([_tree(slope[:cut], weight[:cut], depth - 1), _tree(slope[cut:], weight[cut:], depth - 1)])


def _pair_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The best tree that cuts one side of a table and then the other, and what it explains."""
    best, most = np.zeros_like(slope), -np.inf
    for turned in (False, True):
        s, w = (slope.T, weight.T) if turned else (slope, weight)
        for cut in range(1, len(s)):
            halves = [_tree(s[part].sum(axis=0), w[part].sum(axis=0), 1) for part in (slice(cut), slice(cut, None))]
            found = np.stack([halves[0]] * cut + [halves[1]] * (len(s) - cut))
            gain = float((found * s - np.square(found) * (w + PENALTY / w.size) / 2).sum())
            if gain > most:
                best, most = found.T if turned else found, gain
    return best, most


def fit_additive(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit a model to rows of measurements and their labels (0 or 1)."""
    rate = float(np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3))
    bias, width = float(np.log(rate / (1 - rate))), features.shape[1]
    if not len(labels) or labels.min() == labels.max():
        return AdditiveModel(bias, [np.zeros(0)] * width, [np.zeros(1)] * width)
    edges, coarse = ([_cuts(c, bins) for c in features.T] for bins in (BINS, PAIR_BINS))
    bins, wide = ([np.searchsorted(e, c, side="right") for e, c in zip(own, features.T)] for own in (edges, coarse))
    tables = [np.zeros(len(e) + 1) for e in edges]
    score = np.full(len(labels), bias)

    def unexplained() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-score))
        return labels - chance, chance * (1 - chance)

    for _ in range(ROUNDS):
        for own, table in zip(bins, tables):
            slope, weight = unexplained()
            step = RATE * _tree(np.bincount(own, slope, len(table)), np.bincount(own, weight, len(table)))
            table += step
            score += step[own]

    def of_pair(a: int, b: int, values: np.ndarray) -> np.ndarray:
        shape = len(coarse[a]) + 1, len(coarse[b]) + 1
        return np.bincount(wide[a] * shape[1] + wide[b], values, shape[0] * shape[1]).reshape(shape)

    slope, weight = unexplained()
    explained = {p: _pair_tree(of_pair(*p, slope), of_pair(*p, weight))[1] for p in combinations(range(width), 2)}
    pairs = {p: np.zeros((len(coarse[p[0]]) + 1, len(coarse[p[1]]) + 1)) for p in sorted(explained, key=explained.get, reverse=True)[:PAIRS] if explained[p] > 0}
    for _ in range(PAIR_ROUNDS):
        for (a, b), table in pairs.items():
            slope, weight = unexplained()
            step = RATE * _pair_tree(of_pair(a, b, slope), of_pair(a, b, weight))[0]
            table += step
            score += step[wide[a], wide[b]]
    return AdditiveModel(bias, edges, tables, coarse, pairs)


def _features_of(column: pa.Array) -> np.ndarray:
    return np.concatenate([np.zeros((0, len(FEATURES))), *(text_features(t) for t in spans(column))])


def fit_quality(docs: DataFrame, labels: DataFrame, limit: int = LABELLED_DOCS, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> AdditiveModel:
    """Fit a model to at most ``limit`` labelled documents, drawn by a hash of their id.

    Rows without a label or id don't count; documents with contradicting labels
    count once for each.  Without both labels in the sample, every text scores
    the share of good documents."""
    chosen = (labels.select(labels[id_column].alias("id"), labels[label_column].cast("int").alias("label")).where("id is not null and label is not null")
              .distinct().orderBy(F.xxhash64("id"), "id", "label").limit(limit))
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")).join(F.broadcast(chosen), "id").select("text", "label")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in _features_of(batch.column("text"))], pa.binary()), batch.column("label")], names=["features", "label"])

    rows = texts.mapInArrow(tidy(measure), "features binary, label int").toArrow()
    # Sums depend a little on the order of rows, so it is made the same each time.
    data = sorted(zip(rows.column("features").to_pylist(), rows.column("label").to_pylist()))
    features = np.frombuffer(b"".join(f for f, _ in data), dtype=np.float64).reshape(-1, len(FEATURES))
    return fit_additive(features, np.array([label > 0 for _, label in data], dtype=np.float64))


def quality_scores(docs: DataFrame, model: AdditiveModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and ``score`` (0 to 1, higher for better texts) of each row.

    Null, empty and blank texts are scored by their measurements, as all others;
    repeated rows are scored each; other columns are ignored."""
    picked = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(model.scores(_features_of(batch.column("text"))))], names=[id_column, "score"])

    return picked.mapInArrow(tidy(score), f"`{id_column}` {picked.schema['id'].dataType.simpleString()}, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for evaluation."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))
