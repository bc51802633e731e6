"""Near-duplicate texts by b-bit MinHash.

1. Each text becomes its set of distinct five-word shingles.  Texts with equal
   sets form a class, which goes on as one row.
2. 128 minima of hashed shingles make 32 band keys of four minima each; of
   every minimum only four mixed bits are kept, packed as four planes of 128
   bits.
3. Classes that share a band key are compared by these bits: the share of
   equal minima, less the chance that different minima have equal bits,
   estimates the similarity.  Estimates a good four standard errors below the
   threshold or higher make two classes candidates.
4. Connected candidates form groups.  Inside a group, links are confirmed on
   the full sets, and connected classes share a component.

A pair at the threshold is missed with a probability of about 1 in 30,000.
Rows that are connected already are never compared again, so a group of copies
yields one row for each member, not one for each pair.  Buckets and groups that
are too large for one task are cut into blocks.  Each block is compared with
representatives of the whole group, and only rows that these don't connect are
compared with the other blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislekit.llm.groups import components, first_reachable, links_within_groups, whole_groups
from aislekit.llm.marks import divided
from aislekit.llm.stored import lasting, stored, working_tables
from aislekit.llm.text_arrays import Texts, mix, powers, spans
from aislekit.llm.workers import tidy

WORDS = 5
MINIMA, BAND_ROWS, BITS = 128, 4, 4
ESTIMATE_SLACK = 0.17
#: Members of a bucket, and shingles of a group, that one task compares.
BUCKET_BLOCK = 4096
GROUP_BLOCK = 4_000_000

_CODES = mix(np.arange(1, 2 * MINIMA + 1, dtype=np.uint64))
_FACTORS = (_CODES[:MINIMA] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_OFFSETS = (_CODES[MINIMA:] >> np.uint64(32)).astype(np.uint32)


def shingle_sets(texts: Texts) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct shingles.  A text of fewer
    words is one shingle; without words it has none."""
    texts = texts.lowered()
    hashes, first = texts.windows(WORDS)
    ranges, words = texts.words[2], texts.word_hashes
    bounds = np.searchsorted(first, ranges)
    for k in range(len(texts)):
        own = words[ranges[k] : ranges[k + 1]]
        if len(own) >= WORDS:
            yield np.unique(hashes[bounds[k] : bounds[k + 1]])
        elif len(own):
            yield mix(np.array([(own * powers(len(own) + 1)[1:]).sum() + np.uint64(len(own))], dtype=np.uint64))
        else:
            yield own


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over the shingles."""
    least = np.full(MINIMA, 0xFFFFFFFF, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    for k in range(0, len(short), 1024):
        np.minimum(least, (short[k : k + 1024] * _FACTORS + _OFFSETS).min(axis=0), out=least)
    return least


def packed(least: np.ndarray) -> bytes:
    """The kept bits of the minima, plane by plane."""
    mixed = mix(least.astype(np.uint64) + np.arange(MINIMA, dtype=np.uint64) * np.uint64(1 << 32))
    return b"".join(np.packbits((mixed >> np.uint64(k)) & np.uint64(1) != 0).tobytes() for k in range(BITS))


def band_keys(least: np.ndarray) -> np.ndarray:
    rows = least.reshape(-1, BAND_ROWS).astype(np.uint64)
    return mix((rows * powers(BAND_ROWS + 1)[1:]).sum(axis=1) + np.arange(len(rows), dtype=np.uint64)).view(np.int64)


def estimates(planes: np.ndarray, row: int, others: np.ndarray) -> np.ndarray:
    """Estimated similarity of one signature with others."""
    differ = np.bitwise_or.reduce(planes[others] ^ planes[row], axis=1)
    equal = 1 - np.bitwise_count(differ).sum(axis=1) / MINIMA
    chance = 0.5**BITS
    return (equal - chance) / (1 - chance)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, bits, bands = [], [], [], []
        for texts in spans(batch.column("text")):
            for shingles in shingle_sets(texts):
                least = minima(shingles) if len(shingles) else None
                sizes.append(len(shingles))
                digests.append(None if least is None else hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                bits.append(None if least is None else packed(least))
                bands.append(None if least is None else band_keys(least))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bits, pa.binary()),
                                          pa.array(bands, pa.list_(pa.int64()))], names=["id", "n_shingles", "digest", "bits", "bands"])


def _candidates(threshold: float):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "task"):
            ids = table.column("id").to_numpy()
            planes = np.frombuffer(b"".join(table.column("bits").to_pylist()), dtype=np.uint64).reshape(len(ids), BITS, -1)
            roots = np.arange(len(ids))
            for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                own = planes[begin:end]
                roots[begin:end] = begin + first_reachable(end - begin, lambda row, others: estimates(own, row, others) >= threshold - ESTIMATE_SLACK)
            yield _links(ids, roots)

    return find


def _links(ids: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    linked = np.flatnonzero(ids[roots] != ids)
    pairs = np.unique(np.stack([ids[linked], ids[roots[linked]]], axis=1), axis=0)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def _confirmed(percent: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "task"):
            ids = table.column("id").to_numpy()
            sets = table.column("shingles").combine_chunks()
            offsets, values = sets.offsets.to_numpy().astype(np.int64), sets.values.to_numpy()
            roots = np.arange(len(ids))
            for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                roots[begin:end] = begin + _connected(values[offsets[begin] : offsets[end]], offsets[begin : end + 1] - offsets[begin], percent)
            yield _links(ids, roots)

    return find


def _connected(shingles: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """Rows connected by links between their full sets."""
    codes = np.unique(shingles, return_inverse=True)[1]
    sizes = np.diff(bounds)
    marked = np.zeros(len(codes), dtype=bool)

    def linked(row: int, others: np.ndarray) -> np.ndarray:
        size = sizes[row]
        near = np.zeros(len(others), dtype=bool)
        fits = np.flatnonzero((100 * np.minimum(sizes[others], size) >= percent * np.maximum(sizes[others], size)))
        if len(fits):
            own = codes[bounds[row] : bounds[row + 1]]
            marked[own] = True
            rows = others[fits]
            ends = np.cumsum(sizes[rows])
            at = np.arange(ends[-1]) + np.repeat(bounds[rows] - (ends - sizes[rows]), sizes[rows])
            common = np.add.reduceat(marked[codes[at]], ends - sizes[rows], dtype=np.int64)
            marked[own] = False
            near[fits] = 100 * common >= percent * (size + sizes[rows] - common)
        return near

    return first_reachable(len(sizes), linked)


def near_duplicates(docs: DataFrame, percent: int = 75, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Components of texts whose shingle sets have a similarity of ``percent`` or more.

    Returns one row for each input row: the id, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links) and ``kept``
    (whether the row has that id).  Null, empty and blank texts have no
    shingles and are linked with nothing.  Rows that repeat an id are one
    document each and share a component if their texts are alike.  A row
    without an id is linked with nothing, has no component and is kept.  Other
    columns are ignored."""
    picked = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"))
    with working_tables(docs.sparkSession):
        return lasting(_components_of(picked, percent).withColumnRenamed("id", id_column), "near-duplicates")


def _components_of(picked: DataFrame, percent: int) -> DataFrame:
    rows = stored(picked.mapInArrow(tidy(_signatures), "id long, n_shingles long, digest binary, bits binary, bands array<long>"), "signatures")
    classes = stored(rows.where("id is not null and digest is not null").groupBy("digest")
                     .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("bits").alias("bits"), F.first("bands").alias("bands")), "classes")

    entries = classes.select("id", F.explode("bands").alias("key"))
    shared = stored(entries.groupBy("key").count().where("count > 1").select("key", F.ceil(F.col("count") / BUCKET_BLOCK).alias("blocks")), "buckets")
    bits = classes.select("id", "bits")

    def similar(tasks: DataFrame) -> DataFrame:
        return tasks.join(bits, "id").repartition("task").sortWithinPartitions("task", "id").mapInArrow(tidy(_candidates(percent / 100)), "a long, b long")

    candidates = links_within_groups(entries, shared, similar)
    groups = components(candidates)

    members = groups.union(groups.select("component", "component")).distinct().toDF("id", "group")
    members = stored(members.join(classes.select("id", "n_shingles"), "id"), "groups")
    blocks = stored(members.groupBy(F.col("group").alias("key")).agg(F.ceil(F.sum("n_shingles") / GROUP_BLOCK).alias("blocks")), "group-sizes")
    # Most texts belong to no group; they aren't moved.
    likely = divided(picked.select(F.col("id").alias("key"), "text"), members.select(F.col("id").alias("key")))[0].withColumnRenamed("key", "id")

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.view(np.int64) for t in spans(batch.column("text")) for s in shingle_sets(t)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("task"), pa.array(sets, pa.list_(pa.int64()))], names=["id", "task", "shingles"])

    def alike(tasks: DataFrame) -> DataFrame:
        sets = tasks.join(likely, "id").select("id", "task", "text").mapInArrow(tidy(shingles), "id long, task long, shingles array<long>")
        return sets.repartition("task").sortWithinPartitions("task", "id").mapInArrow(tidy(_confirmed(percent)), "a long, b long")

    links = links_within_groups(members.select("id", F.col("group").alias("key")), blocks, alike)
    found = components(links)

    component = classes.select("digest", "id").join(found, F.col("id") == F.col("node"), "left").select("digest", F.coalesce("component", "id").alias("component"))
    matched = rows.select("id", "n_shingles", "digest").join(component, "digest", "left")
    component_id = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return matched.select("id", "n_shingles", component_id.alias("component_id"), F.coalesce(component_id == F.col("id"), F.lit(True)).alias("kept"))
