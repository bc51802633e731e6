"""Quality rules: fixed limits, then robust outliers for each language and source.

Texts are measured (words, symbols, repeated lines and passages).  For each
language and source, the minimum-covariance-determinant estimate describes its
regular texts: the mean and covariance of that half of the texts whose
covariance has the smallest determinant.  It is searched from several starts.
Each step takes mean and covariance over the closest half of the texts and
measures distances anew, until the determinant stops falling.  Junk in the
minority cannot pull such an estimate towards itself.  Texts whose Mahalanobis
distance is too large are rejected.

Each language has such an estimate too.  Those of its sources lean on it by the
weight of ``PRIOR_TEXTS`` texts, and a text's distances from both are multiplied,
each raised to its share by the same weight.  So the texts of a small source are
judged mostly by their language, and so are sources in which junk is the majority.

The steps are aggregations over one small table of measurements, so a source
may hold any share of all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from aislekit.llm.stored import lasting, stored, working_tables
from aislekit.llm.text_arrays import Texts, segment_sums, spans
from aislekit.llm.workers import tidy

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
FEATURES = 5
#: The pairs of features, each once, that covariances are made of.
PAIRS = [(i, j) for i in range(FEATURES) for j in range(i, FEATURES)]
#: Share of the texts on which each estimate rests, starts of the search, and the least fall of the determinant for which it goes on.
CORE_SHARE, STARTS, LEAST_FALL = 0.5, 4, 1e-2
#: Weight of the language in a source's estimate and verdicts, in texts.
PRIOR_TEXTS = 50
#: First quartile of the chi-squared distribution with five degrees of freedom.
REGULAR_QUARTILE = 2.67
#: Least scale of squared distances, for sources whose texts are all alike.
LEAST_SCALE = 0.2
#: Least standard deviation of each feature; many sources have no symbols or repeats at all.
LEAST_SPREAD = (0.3, 0.3, 0.15, 0.15, 0.15)


def measures(texts: Texts) -> dict[str, np.ndarray]:
    """The measurements of each text; a text without words has none of anything but symbols."""
    starts, ends, ranges = texts.words
    inside = (texts.data & 0xC0) != 0x80
    letters = np.concatenate([[0], np.cumsum(inside)])
    hashes, first = texts.windows(3)
    rows = np.searchsorted(ranges, first, side="right") - 1
    covered = np.zeros(len(starts), dtype=bool)
    again = first[repeated(rows, hashes)[1]]
    for k in range(3):
        covered[again + k] = True
    line_starts, line_ends, lines = texts.lines
    words_before = np.searchsorted(starts, line_starts)
    full = np.searchsorted(starts, line_ends) > words_before
    later = np.zeros(len(line_starts), dtype=bool)
    line_rows = np.repeat(np.arange(len(texts)), np.diff(lines))
    later[full] = repeated(line_rows[full], texts.hashes(line_starts, line_ends)[full])[0]
    return {
        "n_words": np.diff(ranges),
        "word_chars": segment_sums(letters[ends] - letters[starts], ranges),
        "n_symbols": segment_sums(SYMBOLS[texts.data].astype(np.int64), texts.bounds),
        "n_dup_lines": segment_sums(later.astype(np.int64), lines),
        "n_repeat_words": segment_sums(covered.astype(np.int64), ranges),
    }


def repeated(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which (row, hash) pairs equal an earlier one, and which occur more than once."""
    order = np.lexsort((hashes, rows))
    same = np.zeros(len(order) + 1, dtype=bool)
    same[1:-1] = (rows[order][1:] == rows[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    earlier, several = np.zeros(len(order), dtype=bool), np.zeros(len(order), dtype=bool)
    earlier[order], several[order] = same[:-1], same[:-1] | same[1:]
    return earlier, several


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [measures(t) for t in spans(batch.column("text"))]
        columns = [pa.array(np.concatenate([f[m] for f in found]) if found else [], pa.int64()) for m in MEASURES]
        kept = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *columns], names=[*kept, *MEASURES])


def features() -> list[Column]:
    """The transformed statistics: length, word length, and shares on a log scale."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return [F.log(words), F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words) * 3, F.log1p(20 * F.col("n_symbols") / words),
            F.log1p(F.col("n_dup_lines").cast("double")), F.log1p(10 * F.col("n_repeat_words") / words)]


def distance(center: str, inverse: str) -> Column:
    """Squared Mahalanobis distance of ``x`` from a center, by an inverse covariance, given as factors of ``PAIRS``."""
    gap = [F.col("x")[i] - F.col(center)[i] for i in range(FEATURES)]
    return sum(gap[i] * gap[j] * F.col(inverse)[k] for k, (i, j) in enumerate(PAIRS))


@F.pandas_udf(StructType([StructField("inverse", ArrayType(DoubleType())), StructField("determinant", DoubleType())]))
def _inverted(center: pd.Series, products: pd.Series) -> pd.DataFrame:
    """The inverse covariance, as factors of ``PAIRS``, and the covariance's determinant."""
    means, first, second = np.array(center.tolist(), dtype=float).reshape(-1, FEATURES), *np.transpose(PAIRS)
    covariance = np.empty((len(means), FEATURES, FEATURES))
    covariance[:, first, second] = covariance[:, second, first] = np.array(products.tolist(), dtype=float).reshape(-1, len(PAIRS)) - means[:, first] * means[:, second]
    covariance += np.diag(np.square(LEAST_SPREAD))
    factors = np.linalg.inv(covariance)[:, first, second] * np.where(first == second, 1, 2)
    return pd.DataFrame({"inverse": list(factors), "determinant": np.linalg.det(covariance)})


def _starts(points: DataFrame, starts: int) -> DataFrame:
    """Centers from which the search begins: each group's medians and texts drawn from it."""
    medians = F.array(*(F.percentile_approx(F.col("x")[i], 0.5, 1000) for i in range(FEATURES)))
    drawn = [F.min_by("x", F.xxhash64(F.lit(k), "x")) for k in range(1, starts)]
    flat = [1 / LEAST_SPREAD[i] ** 2 if i == j else 0.0 for i, j in PAIRS]
    centers = points.groupBy("group").agg(F.array(medians, *drawn).alias("centers"))
    return centers.select("group", F.posexplode("centers").alias("start", "center")).select(
        "*", F.array(*map(F.lit, flat)).alias("inverse"), F.lit(float("inf")).alias("determinant"))


def _concentrated(points: DataFrame, now: DataFrame, prior: DataFrame | None) -> DataFrame:
    """One step: new estimates from the texts that are closest to the present ones."""
    placed = points.join(now.select("group", "start", "center", "inverse"), "group").select("group", "start", "x", distance("center", "inverse").alias("d"))
    limits = placed.groupBy("group", "start").agg(F.percentile_approx("d", CORE_SHARE, 1000).alias("limit"))
    core = placed.join(limits, ["group", "start"]).where("d <= limit").groupBy("group", "start").agg(
        F.count("*").alias("n"), F.array(*(F.avg(F.col("x")[i]) for i in range(FEATURES))).alias("means"),
        F.array(*(F.avg(F.col("x")[i] * F.col("x")[j]) for i, j in PAIRS)).alias("products"))
    means, products = F.col("means"), F.col("products")
    if prior is not None:
        core = core.join(prior.select(F.col("group.lang").alias("lang"), F.col("means").alias("prior_means"), F.col("products").alias("prior_products")), F.col("group.lang").eqNullSafe(F.col("lang")))
        blend = lambda own, other: (own * F.col("n") + other * PRIOR_TEXTS) / (F.col("n") + PRIOR_TEXTS)
        means, products = F.zip_with("means", "prior_means", blend), F.zip_with("products", "prior_products", blend)
    core = core.select("group", "start", "means", "products", means.alias("center"), products.alias("square"))
    return (core.withColumn("found", _inverted("center", "square")).join(now.select("group", "start", F.col("determinant").alias("before")), ["group", "start"])
            .select("group", "start", "means", "products", "center", "found.*", "before"))


def minimum_determinants(points: DataFrame, prior: DataFrame | None = None, starts: int = STARTS) -> DataFrame:
    """The ``center`` and ``inverse`` covariance with the smallest ``determinant``
    over half of each group's points, for a table (group, x).

    From each start, steps go on until the determinant falls by less than
    ``LEAST_FALL`` of itself; the start that ends lowest wins.  ``prior`` holds such estimates for whole languages;
    each takes part in those of its groups as ``PRIOR_TEXTS`` further texts
    that always belong to the closest half, so a step still can't raise the
    determinant.  Points as far away as the last of the closest half count too."""
    now, ended = stored(_starts(points, starts), "starts"), []
    while True:
        after = stored(_concentrated(points, now, prior), "estimates")
        falls = F.col("determinant") < F.col("before") * (1 - LEAST_FALL)
        ended.append(after.where(~falls))
        now = after.where(falls)
        if now.isEmpty():
            break
    lowest = F.min_by(F.struct("center", "inverse", "determinant", "means", "products"), F.struct("determinant", "start"))
    return stored(reduce(DataFrame.union, ended).groupBy("group").agg(lowest.alias("lowest")).select("group", "lowest.*"), "lowest")


def _with_scales(points: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add ``texts`` and ``scale``, by which squared distances exceed those of regular data."""
    measured = points.join(estimates, "group").select("group", distance("center", "inverse").alias("d"))
    quartile = F.greatest(F.percentile_approx("d", 0.25, 1000) / REGULAR_QUARTILE, F.lit(LEAST_SCALE))
    return estimates.join(measured.groupBy("group").agg(F.count("*").alias("texts"), quartile.alias("scale")), "group")


def judges(texts: DataFrame, most_center_distance: float) -> DataFrame:
    """The estimates by which each lang and source of a table with features ``x`` is judged.

    ``center``, ``inverse`` and ``scale`` are the source's, ``lang_center`` and so
    on those of its language, and ``share`` is the source's part in a verdict,
    which grows with its number of texts.  A source whose center is further than
    ``most_center_distance`` from its language consists of junk for the most part and has none."""
    whole = texts.select(F.struct("lang").alias("group"), "x")
    parts = texts.select(F.struct("lang", "source").alias("group"), "x")
    languages = minimum_determinants(whole)
    sources = _with_scales(parts, minimum_determinants(parts, languages))
    language = _with_scales(whole, languages).select(F.col("group.lang").alias("lang"), *(F.col(c).alias(f"lang_{c}") for c in ("center", "inverse", "scale")))
    both = sources.withColumn("x", F.col("center")).join(language, F.col("group.lang").eqNullSafe(F.col("lang")))
    own = distance("lang_center", "lang_inverse") / F.col("lang_scale") <= most_center_distance
    share = F.when(own, F.col("texts") / (F.col("texts") + PRIOR_TEXTS)).otherwise(0.0)
    return both.select("group.*", "center", "inverse", "scale", "lang_center", "lang_inverse", "lang_scale", share.alias("share"))


def quality_verdicts(docs: DataFrame, most_distance: float = 700.0, least_words: int = 50, most_repeated_percent: int = 50, id_column: str = "doc_id",
                     text_column: str = "text", lang_column: str = "lang", source_column: str = "source", most_center_distance: float = 50.0) -> DataFrame:
    """Measurements and verdict for each text.

    ``base_failed`` marks texts with fewer than ``least_words`` words or too
    large a share of repeated ones; ``kept`` is false for them and for outliers,
    whose squared distance (see ``judges``) exceeds ``most_distance`` (in units in which the first
    quartile of the texts has that of regular data).  Null, empty and
    blank texts fail.  Null languages and sources are groups of their own.
    Repeated rows are judged each; other columns are ignored."""
    picked = docs.select(docs[id_column].alias("id"), docs[lang_column].cast("string").alias("lang"), docs[source_column].cast("string").alias("source"), docs[text_column].alias("text"))
    schema = f"id {picked.schema['id'].dataType.simpleString()}, lang string, source string, " + ", ".join(f"{m} long" for m in MEASURES)
    with working_tables(docs.sparkSession):
        measured = stored(picked.mapInArrow(tidy(_measured), schema).withColumn("x", F.array(*features())), "measures")
        failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))
        estimates = stored(judges(measured.where(~failed).select("lang", "source", "x"), most_center_distance), "judges")
        joined = measured.alias("r").join(estimates.alias("e"), F.expr("r.lang <=> e.lang and r.source <=> e.source"), "left")
        d = (F.pow(distance("center", "inverse") / F.col("scale"), F.col("share"))
             * F.pow(distance("lang_center", "lang_inverse") / F.col("lang_scale"), 1 - F.col("share")))
        verdicts = joined.select(F.col("r.id").alias(id_column), *MEASURES, failed.alias("base_failed"), d.alias("outlier_distance")).withColumn(
            "kept", ~F.col("base_failed") & F.coalesce(F.col("outlier_distance") <= most_distance, F.lit(True)))
        return lasting(verdicts, "verdicts")
