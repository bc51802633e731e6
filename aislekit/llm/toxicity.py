"""Toxicity from document labels, located in sentences.

Only documents are labelled, so training is multiple-instance learning: a
sentence has a logistic score from its words and their beginnings, and a document is toxic if any of
its sentences is, so sentence scores combine by noisy-or.  The likelihood of
the document labels then decides which words, and so which sentences, carry the
label.

The model is fitted to a bounded sample of labelled documents and holds a
bounded number of words; every text is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislekit.llm.text_arrays import Texts, segment_sums, spans
from aislekit.llm.workers import tidy

#: Labelled documents to which a model is fitted.
LABELLED_DOCS = 4_000
#: Words that a model knows unless told otherwise, and documents in which each must occur.
MOST_WORDS, LEAST_DOCS = 2_000, 5
#: Beginnings of words, in bytes, that count like words: insults are inflected.
BEGINNINGS = (4, 5, 6, 7)
STEPS, RATE, PENALTY = 400, 0.3, 2e-4

_WORD = np.array([chr(b).isalnum() or b >= 0x80 for b in range(128)] + [True] * 128)
_STOP = np.isin(np.arange(256), list(b".!?\n"))


@dataclass
class ToxicityModel:
    """Weights of words, by ascending word hash, and the score of a sentence without any."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float


def sentence_words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and sentence of each word and beginning, in order of sentences, the first byte of each sentence, and each text's range of sentences."""
    low = texts.lowered()
    starts, ends, _ = low._runs(_WORD[low.data])
    begins = np.zeros(len(low.data) + 1, dtype=bool)
    begins[np.flatnonzero(_STOP[low.data]) + 1] = True
    begins[low.bounds] = True
    at = np.flatnonzero(begins[:-1])
    sentence = np.searchsorted(at, starts, side="right") - 1
    longer = [np.flatnonzero(ends - starts > k) for k in BEGINNINGS]
    hashes = np.concatenate([low.hashes(starts, ends), *(low.hashes(starts[w], starts[w] + k) for k, w in zip(BEGINNINGS, longer))])
    sentence = np.concatenate([sentence, *(sentence[w] for w in longer)])
    order = np.argsort(sentence, kind="stable")
    return hashes[order], sentence[order], at, np.searchsorted(at, low.bounds)


def _log_clean(scores: np.ndarray) -> np.ndarray:
    """log(1 - sigmoid(score))."""
    return -np.logaddexp(0, scores)


def sentence_scores(model: ToxicityModel, hashes: np.ndarray, sentence: np.ndarray, count: int) -> np.ndarray:
    scores = np.full(count, model.bias)
    if len(model.hashes) and len(hashes):
        at = np.minimum(np.searchsorted(model.hashes, hashes), len(model.hashes) - 1)
        known = np.flatnonzero(model.hashes[at] == hashes)
        pairs = np.unique(np.stack([sentence[known], at[known]], axis=1), axis=0)
        np.add.at(scores, pairs[:, 0], model.weights[pairs[:, 1]])
    return scores


def fit_toxicity(docs: DataFrame, labels: DataFrame, limit: int = LABELLED_DOCS, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
                 most_words: int = MOST_WORDS) -> ToxicityModel:
    """Fit a model to at most ``limit`` labelled documents, drawn by a hash of their id.

    It knows the ``most_words`` words and beginnings that point most clearly to toxic documents.

    Rows without a label or id don't count; documents with contradicting labels
    count once for each.  Without both labels in the sample the model has no
    words and scores every text by the share of toxic documents."""
    chosen = (labels.select(labels[id_column].alias("id"), labels[label_column].cast("int").alias("label")).where("id is not null and label is not null")
              .distinct().orderBy(F.xxhash64("id"), "id", "label").limit(limit))
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")).join(F.broadcast(chosen), "id").select("text", "label")

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for part in spans(batch.column("text")):
                hashes, sentence, at, ranges = sentence_words(part)
                row = np.searchsorted(ranges, sentence, side="right") - 1
                bounds = np.searchsorted(row, np.arange(len(part) + 1))
                found += [(hashes[a:b].tobytes(), (sentence[a:b] - ranges[k]).astype(np.int32).tobytes(), int(ranges[k + 1] - ranges[k])) for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            columns = list(zip(*found)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.binary()), pa.array(columns[1], pa.binary()), pa.array(columns[2], pa.int64()), batch.column("label")], names=["hashes", "sentence", "sentences", "label"])

    rows = texts.mapInArrow(tidy(words), "hashes binary, sentence binary, sentences long, label int").toArrow().to_pylist()
    label = np.array([r["label"] > 0 for r in rows], dtype=bool)
    rate = float(np.clip(label.mean() if len(rows) else 0.0, 1e-3, 1 - 1e-3))
    if label.all() or not label.any():
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(rate / (1 - rate))))

    each = [np.unique(np.frombuffer(r["hashes"], np.uint64)) for r in rows]
    known, place = np.unique(np.concatenate(each), return_inverse=True)
    doc = np.repeat(np.arange(len(rows)), [len(e) for e in each])
    total, toxic = np.bincount(place, minlength=len(known)), np.bincount(place, label[doc], minlength=len(known))
    surprise = (toxic - total * rate) / np.sqrt(total * rate * (1 - rate))
    surprise[(total < LEAST_DOCS) | (surprise <= 0)] = 0
    kept = np.sort(np.argsort(-surprise, kind="stable")[: min(most_words, int((surprise > 0).sum()))])
    return _fit(known[kept], rows, label, rate)


def _fit(hashes: np.ndarray, rows: list[dict], label: np.ndarray, rate: float) -> ToxicityModel:
    counts = np.array([r["sentences"] for r in rows])
    first = np.cumsum(counts) - counts
    found = np.concatenate([np.frombuffer(r["hashes"], np.uint64) for r in rows])
    sentence = np.concatenate([np.frombuffer(r["sentence"], np.int32) + f for r, f in zip(rows, first)])
    at = np.minimum(np.searchsorted(hashes, found), max(len(hashes) - 1, 0))
    own = np.flatnonzero(hashes[at] == found) if len(hashes) else np.zeros(0, np.int64)
    pairs = np.unique(np.stack([sentence[own], at[own]], axis=1), axis=0)
    # Sentences without a known word all have the same score; they are only counted.
    used, instance = np.unique(pairs[:, 0], return_inverse=True)
    doc = np.searchsorted(first, used, side="right") - 1
    plain = counts - np.bincount(doc, minlength=len(rows))

    values, slopes = np.zeros(len(hashes) + 1), np.full(len(hashes) + 1, 1e-8)
    values[-1] = np.log(rate / max(counts.mean(), 1))
    for _ in range(STEPS):
        scores = values[-1] + np.bincount(instance, values[pairs[:, 1]], minlength=len(used))
        clean = np.bincount(doc, _log_clean(scores), minlength=len(rows)) + plain * _log_clean(values[-1])
        # Slope of the log-likelihood by each sentence's score, over the sentence's probability.
        pull = np.where(label, np.exp(clean) / np.maximum(-np.expm1(clean), 1e-12), -1.0)
        by_sentence = pull[doc] / (1 + np.exp(-scores))
        slope = np.append(np.bincount(pairs[:, 1], by_sentence[instance], minlength=len(hashes)), by_sentence.sum() + (pull * plain).sum() / (1 + np.exp(-values[-1]))) / len(rows)
        slope[:-1] -= PENALTY * values[:-1]
        slopes += slope**2
        values += RATE * slope / np.sqrt(slopes)
    return ToxicityModel(hashes, values[:-1], float(values[-1]))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, least_score: float = 0.3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id, ``score`` (0 to 1) and ``offending``, the sentences that score
    ``least_score`` or more (start and end in bytes, and score), for each row.

    Null and empty texts score like a single sentence without known words; repeated rows are
    scored each; other columns are ignored."""
    picked = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    sentences = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, offending = [], []
            for texts in spans(batch.column("text")):
                hashes, sentence, at, ranges = sentence_words(texts)
                logits = sentence_scores(model, hashes, sentence, len(at))
                clean = np.where(np.diff(ranges) > 0, segment_sums(_log_clean(logits), ranges), _log_clean(np.array(model.bias)))
                scores.append(np.clip(-np.expm1(clean), 0, 1))
                located: list[list[dict]] = [[] for _ in range(len(texts))]
                chance = 1 / (1 + np.exp(-logits))
                ends = np.append(at[1:], len(texts.data))
                for k in np.flatnonzero(chance >= least_score).tolist():
                    row = int(np.searchsorted(ranges, k, side="right")) - 1
                    located[row].append({"start": int(at[k] - texts.bounds[row]), "end": int(ends[k] - texts.bounds[row]), "score": float(chance[k])})
                offending += located
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.concatenate(scores) if scores else [], pa.float64()), pa.array(offending, sentences)], names=[id_column, "score", "offending"])

    return picked.mapInArrow(tidy(score), f"`{id_column}` {picked.schema['id'].dataType.simpleString()}, score double, offending array<struct<start:long,end:long,score:double>>")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for evaluation."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
