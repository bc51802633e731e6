"""Hard negatives for contrastive training, found with an inverted multi-index.

An anchor's positives are its nearest vectors with the same label.  A hard
negative has another label and scores almost as high as the positive, but not
so high that it is probably a positive itself: its score lies in a window below
the positive's score.

Vectors are cut in two halves, each with a small codebook; the pairs of
codewords are cells.  An anchor's inner product with any vector of a cell is at
most the sum of two half scores, each that of the codeword plus the anchor's
length times the radius of the codeword's members.  A heap merges the two sorted
lists of half bounds, so cells come in the order of this sum, and the search
ends when no remaining cell can reach the results of any window: results are
exact.  Similar anchors are searched together.

Anchors and candidates are cut into blocks; each pair of blocks is a task, and
the best of all blocks are merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislekit.llm.exact_search import matrix
from aislekit.llm.groups import whole_groups
from aislekit.llm.stored import stored
from aislekit.llm.workers import tidy

#: Codewords of each half, vectors to which codebooks are fitted, and rounds of fitting.
CODEWORDS, SAMPLE, FIT_ROUNDS = 16, 8192, 5
#: Rows of a block, and rows below which a block isn't divided to keep all cores busy.
BLOCK, SMALL_BLOCK = 16_384, 1024
#: Spark tasks that search blocks; with more pairs of blocks, each task searches several.
MOST_TASKS = 50_000
#: Anchors that are searched together, and candidates scored first; each further step takes twice as many.
GROUP, FIRST_CANDIDATES = 64, 512
LOWEST, HIGHEST = -(2**62), 2**62


def codebook(halves: np.ndarray, count: int = CODEWORDS) -> np.ndarray:
    """Centers of ``count`` groups of similar rows (fewer if there are fewer rows)."""
    words = np.unique(halves, axis=0)
    words = words[np.linspace(0, len(words) - 1, min(count, len(words))).astype(int)].astype(np.float64) if len(words) else np.zeros((1, halves.shape[1]))
    for _ in range(FIT_ROUNDS if len(halves) else 0):
        code = codes(halves, words)
        for c in np.unique(code):
            words[c] = halves[code == c].mean(axis=0)
    return words


def codes(halves: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The codeword next to each row."""
    return np.argmin(np.square(words).sum(axis=1) - 2 * (halves @ words.T), axis=1)


class MultiIndex:
    """Candidates by cell, and the radius of each half's codewords."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: tuple[np.ndarray, np.ndarray]):
        self.books, self.half = books, books[0].shape[1]
        halves = (vectors[:, : self.half].astype(np.float64), vectors[:, self.half :].astype(np.float64))
        code = [codes(part, words) for part, words in zip(halves, books)]
        self.radii = [np.full(len(words), -np.inf) for words in books]
        for part, words, own, radii in zip(halves, books, code, self.radii):
            np.maximum.at(radii, own, np.sqrt(np.square(part - words[own]).sum(axis=1)))
        cell = code[0] * len(books[1]) + code[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.bounds = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1))

    def cells(self, anchors: np.ndarray, highest: float) -> Iterator[tuple[float, int, int]]:
        """The highest score that a candidate of the cell can have with any of the
        anchors, and its range of candidates, in falling order.  Cells whose
        candidates all score above ``highest`` are left out."""
        most, least = [], []
        for part, words, radii in zip((anchors[:, : self.half], anchors[:, self.half :]), self.books, self.radii):
            score, reach = part @ words.T, np.sqrt(np.square(part).sum(axis=1))[:, None] * np.maximum(radii, 0)
            # A little more than the bound, for rounding.
            slack = 1e-9 * (np.abs(score) + reach) + 1e-3
            most.append(np.where(radii < 0, -np.inf, (score + reach + slack).max(axis=0)))
            least.append((score - reach - slack).min(axis=0))
        first, second = np.argsort(-most[0]), np.argsort(-most[1])
        a, b = most[0][first], most[1][second]
        heap = [(-(a[0] + b[0]), 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if bound == np.inf:
                return
            x, y = first[i], second[j]
            begin, end = self.bounds[x * len(b) + y : x * len(b) + y + 2].tolist()
            if end > begin and least[0][x] + least[1][y] <= highest:
                yield -bound, begin, end
            # Each pair of places is reached from one other pair only.
            if j + 1 < len(b):
                heapq.heappush(heap, (-(a[i] + b[j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (-(a[i + 1] + b[0]), i + 1, 0))


def best_in_windows(index: MultiIndex, own: np.ndarray, labels: np.ndarray, anchors: np.ndarray, low: np.ndarray, high: np.ndarray, count: int, same_label: bool) -> tuple[np.ndarray, ...]:
    """Anchor row, window, candidate id and score of the ``count`` best candidates
    in each window; ``low`` and ``high`` have a row for each anchor."""
    row, window, found_ids, found = (np.zeros(0, dtype=np.int64) for _ in range(4))
    limit = np.where(low <= high, low, HIGHEST)
    cells, more, size = index.cells(anchors.astype(np.float64), float(high.max(initial=LOWEST))), True, FIRST_CANDIDATES
    pending = next(cells, None)
    while pending:
        ranges, rows, bound = [], 0, pending[0]
        if not (open_rows := np.flatnonzero((bound >= limit).any(axis=1))).size:
            break
        while pending and rows < size:
            ranges.append(np.arange(pending[1], pending[2]))
            rows += pending[2] - pending[1]
            pending = next(cells, None)
        size *= 2
        chosen = np.concatenate(ranges)
        scores = anchors[open_rows] @ index.vectors[chosen].T
        fits = (index.labels[chosen] == labels[open_rows, None]) == same_label
        fits &= index.ids[chosen] != own[open_rows, None]
        new = []
        for w in range(low.shape[1]):
            near, at = np.nonzero(fits & (scores >= limit[open_rows, w, None]) & (scores <= high[open_rows, w, None]))
            new.append((open_rows[near], np.full(len(near), w), index.ids[chosen[at]], scores[near, at].astype(np.int64)))
        row, window, found_ids, found = (np.concatenate([old, *parts]) for old, parts in zip((row, window, found_ids, found), zip(*new)))
        best = np.lexsort((found_ids, -found, window, row))
        group = row[best] * low.shape[1] + window[best]
        place = np.arange(len(best)) - np.searchsorted(group, group)
        last = best[place == count - 1]
        limit[row[last], window[last]] = found[last]
        best = best[place < count]
        row, window, found_ids, found = row[best], window[best], found_ids[best], found[best]
    return row, window, found_ids, found


def _searched(rows: DataFrame, anchors: DataFrame, books: tuple[np.ndarray, np.ndarray], count: int, same_label: bool) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``positive_score``, ``id`` and ``score`` of
    the best ``count`` candidates in each of an anchor's windows."""
    width = sum(words.shape[1] for words in books)
    cores = rows.sparkSession.sparkContext.defaultParallelism

    def blocks(n: int) -> int:
        return max(1, -(-n // BLOCK))

    n_rows, n_anchors = rows.count(), anchors.count()
    anchor_blocks = blocks(n_anchors)
    row_blocks = max(blocks(n_rows), min(cores, -(-n_rows // SMALL_BLOCK)))
    hashed = F.xxhash64("id")
    to_rows = F.transform(F.sequence(F.lit(0), F.lit(row_blocks - 1)), lambda b: F.pmod(hashed, F.lit(anchor_blocks)) * row_blocks + b)
    to_anchors = F.transform(F.sequence(F.lit(0), F.lit(anchor_blocks - 1)), lambda b: b * row_blocks + F.pmod(hashed, F.lit(row_blocks)))
    pairs = anchors.select(F.explode(to_rows).alias("task"), "id", "label", "v", "windows").unionByName(rows.select(F.explode(to_anchors).alias("task"), "id", "label", "v"), allowMissingColumns=True)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "task"):
            for begin, end in zip(bounds, bounds[1:]):
                part = table.slice(begin, end - begin)
                windows = part.column("windows").to_pylist()
                asks = np.array([w is not None for w in windows], dtype=bool)
                ids, labels, data = part.column("id").to_numpy(), part.column("label").to_numpy(), matrix(part.column("v"), width)
                if float(np.abs(data).max(initial=0)) ** 2 * width < 2**53:
                    data = data.astype(np.float64)  # exact, and much faster
                for label in np.unique(labels[asks]) if same_label else [None]:
                    members, asking = (~asks, asks) if label is None else (~asks & (labels == label), asks & (labels == label))
                    index, queries = MultiIndex(ids[members], labels[members], data[members], books), np.flatnonzero(asking)
                    near = codes(data[queries, : index.half], books[0]) * len(books[1]) + codes(data[queries, index.half :], books[1])
                    queries = queries[np.argsort(near, kind="stable")]
                    for k in range(0, len(queries), GROUP):
                        group = queries[k : k + GROUP]
                        most = max(len(windows[q]) for q in group)
                        # Anchors with fewer windows get some that nothing fits into.
                        filled = [[(w["low"], w["high"], w["id"], w["score"]) for w in windows[q]] + [(1, 0, None, None)] * (most - len(windows[q])) for q in group]
                        low, high = (np.array([[w[side] for w in own] for own in filled], dtype=np.int64) for side in (0, 1))
                        row, window, found, scores = best_in_windows(index, ids[group], labels[group], data[group], low, high, count, same_label)
                        positives = [filled[r][w][2:] for r, w in zip(row, window)]
                        yield pa.RecordBatch.from_arrays([pa.array(ids[group][row]), pa.array([p[0] for p in positives], pa.int64()), pa.array([p[1] for p in positives], pa.int64()), pa.array(found), pa.array(scores)],
                                                         names=["anchor_id", "positive_id", "positive_score", "id", "score"])

    tasks = min(4 * anchor_blocks * row_blocks, MOST_TASKS)
    found = pairs.repartition(tasks, "task").sortWithinPartitions("task").mapInArrow(tidy(search), "anchor_id long, positive_id long, positive_score long, id long, score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95,
                   id_column: str = "vec_id", label_column: str = "label", vector_column: str = "vector") -> DataFrame:
    """The best negatives for each anchor and each of its positives.

    ``is_anchor`` is a SQL condition that marks the anchors' rows.  A row's score is its inner
    product with the anchor, a whole number; equal scores rank by id.  An
    anchor's ``positives`` are the best other rows with its label.  For each of
    them, the ``negatives`` best rows with another label are returned whose
    score is from ``least_percent`` to ``most_percent`` of the positive's:
    anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.  Where fewer exist, all are returned.

    Rows without an id, label or vector, or with a null inside it, take no
    part.  Of several rows with one id, one counts.  Shorter vectors are filled
    up with zeros.  Labels are whole numbers.  Other columns are ignored."""
    picked = vectors.select(vectors[id_column].cast("long").alias("id"), vectors[label_column].cast("long").alias("label"), vectors[vector_column].cast("array<long>").alias("v"), F.expr(is_anchor).alias("asks"))
    valid = picked.where("id is not null and label is not null and v is not null and not exists(v, x -> x is null)")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("v")
            offsets, values = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
            data = [values[a:b].astype(np.int64).tobytes() for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(data, pa.binary()), batch.column("asks")], names=["id", "label", "v", "asks"])

    packed = valid.mapInArrow(tidy(pack), "id long, label long, v binary, asks boolean")
    rows = stored(packed.groupBy("id").agg(F.min(F.struct("label", "v", "asks")).alias("row")).select("id", "row.*"), "labelled-vectors")
    width = max(16, rows.agg(F.max(F.length("v"))).first()[0] or 0) // 8
    sample = matrix(rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("v").toArrow().column("v"), width).astype(np.float64)
    books = codebook(sample[:, : width // 2]), codebook(sample[:, width // 2 :])

    def window(positive_id, positive_score, low, high):
        return F.struct(positive_id.cast("long").alias("id"), positive_score.cast("long").alias("score"), low.cast("long").alias("low"), high.cast("long").alias("high"))

    anchors = rows.where("asks")
    everything = anchors.withColumn("windows", F.array(window(F.lit(None), F.lit(None), F.lit(LOWEST), F.lit(HIGHEST))))
    near = _searched(rows, everything, books, positives, same_label=True)
    # Bounds of the window in whole numbers; dividing rounds towards zero, so remainders are taken off first.
    low = F.expr(f"(score * {least_percent} + pmod(-score * {least_percent}, 100)) div 100")
    high = F.expr(f"(score * {most_percent} - pmod(score * {most_percent}, 100)) div 100")
    wanted = stored(near.groupBy("anchor_id").agg(F.collect_list(window(F.col("id"), F.col("score"), low, high)).alias("windows")), "positives")
    found = _searched(rows, anchors.join(wanted, F.col("id") == F.col("anchor_id")).drop("anchor_id"), books, negatives, same_label=False)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
