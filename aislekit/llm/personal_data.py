"""Personal data, and the terms that give it away.

Patterns find e-mail and IP addresses, card and phone numbers.  Other words can
reveal the same person: a name that occurs in hardly any text without one
address tells as much as the address.  How much a term discloses is estimated
from the corpus: of the information in meeting an entity at all, -log p(entity),
the term discloses the share that is gone once the term is known,
1 - log p(entity | term) / log p(entity).  Both are counted over whole texts, and
terms beyond a threshold are found in all texts, with or without their entity.

A pair of term and entity counts only if it occurs in several different texts;
near copies of one text are one, so they prove nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislekit.llm.marks import divided
from aislekit.llm.near_duplicates import near_duplicates
from aislekit.llm.stored import lasting, stored, working_tables
from aislekit.llm.text_arrays import Texts, spans
from aislekit.llm.workers import tidy

KINDS = ("email", "ip", "card", "phone")
#: An address is looked for around each ``@``, and a number from its first digit only, so that long runs of letters or digits are read once.
BEFORE_AT, AFTER_AT = re.compile(r"[A-Za-z0-9._%+-]+"), re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: A character without which a pattern can't match.
NEEDS = {"ip": ".", "card": "", "phone": "+"}
#: Different texts in which a pair of term and entity must occur.
LEAST_CONTEXTS = 3
DISCLOSED = 0.9
#: Bits of the filter for values that are looked for in all texts.
MARKS = 1 << 26

_DIGIT = re.compile("[0-9]")
_WORD = np.array([chr(b).isalpha() for b in range(128)] + [True] * 128)
_SPAN = "struct<kind:string,start:long,end:long>"


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def valid(kind: str, value: str) -> bool:
    if kind == "ip":
        parts = [part.lstrip("0") or "0" for part in value.split(".")]
        return all(len(part) <= 3 and int(part) <= 255 for part in parts)
    digits = re.sub("[^0-9]", "", value)
    return 13 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def emails(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of each e-mail address."""
    done, at = 0, text.find("@")
    while at >= 0:
        name = BEFORE_AT.match(text[done:at][::-1])
        host = AFTER_AT.match(text, at + 1) if name else None
        if host:
            yield "email", at - name.end(), host.end()
        done = host.end() if host else at + 1
        at = text.find("@", done)


def entities(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of each entity, by kind and place; kinds may overlap."""
    found = list(emails(text))
    if _DIGIT.search(text):
        for kind, pattern in PATTERNS.items():
            if NEEDS[kind] in text:
                found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if valid(kind, m[0])]
    return found


def terms(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each run of letters, in lower case, and each text's range of them."""
    low = texts.lowered()
    starts, ends, ranges = low._runs(_WORD[low.data])
    return starts, ends, low.hashes(starts, ends), ranges


def _entity_bytes(texts: Texts, found: list[list[tuple[str, int, int]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end in bytes of each entity."""
    rows = np.repeat(np.arange(len(found)), [len(own) for own in found])
    if not len(rows):
        return rows, rows, rows
    at = np.append(np.flatnonzero((texts.data & 0xC0) != 0x80), len(texts.data))
    places = np.array([place for own in found for _, *place in own]) + np.searchsorted(at, texts.bounds)[rows][:, None]
    return rows, at[places[:, 0]], at[places[:, 1]]


def free_terms(texts: Texts, found: list[list[tuple[str, int, int]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, start, end and hash of each term that isn't part of an entity."""
    starts, ends, hashes, ranges = terms(texts)
    rows = np.repeat(np.arange(len(texts)), np.diff(ranges))
    _, begins, stops = _entity_bytes(texts, found)
    if len(begins):
        depth = np.zeros(len(texts.data) + 1, dtype=np.int64)
        np.add.at(depth, begins, 1)
        np.add.at(depth, stops, -1)
        covered = np.concatenate([[0], np.cumsum(np.cumsum(depth) > 0)])
        free = covered[ends] == covered[starts]
        return rows[free], starts[free], ends[free], hashes[free]
    return rows, starts, ends, hashes


def _parts(text: pa.Array) -> Iterator[tuple[Texts, list[list[tuple[str, int, int]]]]]:
    """The texts of a batch in groups, with the entities of each."""
    for part in spans(text):
        yield part, [entities(v.as_py() or "") for v in text.slice(part.first_row, len(part))]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        found, known = [], []
        for part, own in _parts(batch.column("text")):
            found += [[{"kind": k, "start": a, "end": b} for k, a, b in e] for e in own]
            rows, begins, stops = _entity_bytes(part, own)
            hashes = part.lowered().hashes(begins, stops).view(np.int64)
            known += [np.unique(h) for h in np.split(hashes, np.searchsorted(rows, np.arange(1, len(part))))]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("row"), pa.array(found, span), pa.array(known, pa.list_(pa.int64()))], names=["id", "row", "spans", "entities"])


def _distinct_terms(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of the distinct terms of each text of a batch."""
    rows, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for part, own in _parts(text):
        row, _, _, hashes = free_terms(part, own)
        each = [np.unique(h) for h in np.split(hashes, np.searchsorted(row, np.arange(1, len(part))))]
        rows.append(np.repeat(np.arange(len(part)) + part.first_row, [len(h) for h in each]))
        found += each
    return np.concatenate(rows), np.concatenate(found).view(np.int64)


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of a batch each term occurs."""
    for batch in batches:
        term, count = np.unique(_distinct_terms(batch.column("text"))[1], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(count.astype(np.int64))], names=["term", "term_texts"])


def _terms_of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, found = _distinct_terms(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("row").take(pa.array(rows)), pa.array(found)], names=["row", "term"])


def marks(values: DataFrame, column: str) -> np.ndarray:
    """A filter of fixed size that passes all values of a column of hashes, and few others."""
    slot = F.col(column).bitwiseAND(F.lit(MARKS - 1)) + 1
    parts = values.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    filled = np.zeros((MARKS >> 15, 1 << 12), dtype=np.uint8)
    for part, bits in parts.collect():
        filled[part - 1] = np.frombuffer(bits, dtype=np.uint8)
    return filled.ravel()


def marked(filled: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = hashes.view(np.int64) & (MARKS - 1)
    return (filled[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 != 0


def disclosing_terms(scanned: DataFrame, texts: DataFrame, disclosed: float = DISCLOSED) -> DataFrame:
    """Pairs of entity and term of which the term discloses the share ``disclosed`` or more."""
    total = float(max(scanned.count(), 1))
    met = scanned.select("row", F.explode("entities").alias("entity"))
    known = met.groupBy("entity").agg(F.count("*").alias("entity_texts")).where((F.col("entity_texts") >= LEAST_CONTEXTS) & (F.col("entity_texts") < total))
    # The share is large enough if the term occurs in at most ``reach`` times the texts that it has in common with the entity.
    recurring = stored(met.distinct().join(known, "entity").withColumn("reach", F.pow(total / F.col("entity_texts"), F.lit(1 - disclosed))), "recurring")
    filled = marks(recurring, "row")

    def with_entity(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(marked(filled, batch.column("row").to_numpy())))

    likely = texts.select("row", "text").mapInArrow(tidy(with_entity), "row long, text string")
    own = stored(likely.join(recurring.select("row").distinct(), "row", "left_semi"), "entity-texts")
    contexts = near_duplicates(own, id_column="row").select("row", F.col("component_id").alias("context")).distinct()
    counts = texts.select("text").mapInArrow(tidy(_term_counts), "term long, term_texts long").groupBy("term").agg(F.sum("term_texts").alias("term_texts"))
    beside = (own.mapInArrow(tidy(_terms_of_rows), "row long, term long").join(counts.where(F.col("term_texts") >= LEAST_CONTEXTS), "term")
              .join(recurring.join(contexts, "row"), "row").where(F.col("term_texts") <= F.col("reach") * F.col("entity_texts")))
    return (beside.groupBy("entity", "term", "context").agg(F.count("*").alias("texts"), F.max("term_texts").alias("term_texts"), F.max("reach").alias("reach"))
            .groupBy("entity", "term").agg(F.count("*").alias("contexts"), F.sum("texts").alias("together"), F.max("term_texts").alias("term_texts"), F.max("reach").alias("reach"))
            .where((F.col("contexts") >= LEAST_CONTEXTS) & (F.col("term_texts") <= F.col("reach") * F.col("together"))).select("entity", "term"))


def occurrences(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Row, start and end of each place where one of the wanted terms stands."""
    filled = marks(wanted, "term")
    if not filled.any():
        texts = texts.limit(0)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, own in _parts(batch.column("text")):
                rows, starts, ends, hashes = free_terms(part, own)
                some = marked(filled, hashes)
                rows, starts, ends, hashes = rows[some], starts[some], ends[some], hashes[some]
                letters = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])
                before = letters[part.bounds[rows]]
                yield pa.RecordBatch.from_arrays([batch.column("row").take(pa.array(rows + part.first_row)), pa.array(hashes.view(np.int64)), pa.array(letters[starts] - before),
                                                  pa.array(letters[ends] - before)], names=["row", "term", "start", "end"])

    return texts.select("row", "text").mapInArrow(tidy(find), "row long, term long, start long, end long").join(wanted, "term", "left_semi").drop("term")


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The personal data of each text.

    Returns the id, ``row`` (a hash of id and text) and ``spans`` (kind, start
    and end in code points): e-mail and IP addresses, card and phone numbers by
    kind and place, then terms that disclose an entity of any text.  Null and empty texts
    have none; equal rows have equal results; other columns are ignored."""
    picked = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")).withColumn("row", F.xxhash64("id", "text"))
    with working_tables(docs.sparkSession):
        scanned = stored(picked.mapInArrow(tidy(_scan), f"id {picked.schema['id'].dataType.simpleString()}, row long, spans array<{_SPAN}>, entities array<long>"), "entities")
        wanted = stored(disclosing_terms(scanned, picked).select("term").distinct(), "disclosing-terms")
        added = occurrences(picked, wanted).groupBy("row").agg(F.array_sort(F.collect_set(F.struct(F.lit("term").alias("kind"), "start", "end"))).alias("added"))
        found = scanned.join(added, "row", "left").select(F.col("id").alias(id_column), "row", F.concat("spans", F.coalesce("added", F.array().cast(f"array<{_SPAN}>"))).alias("spans"))
        return lasting(found, "personal-data")


def without_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with each span of personal data replaced by its kind, as in <email>.

    All rows and columns are kept; texts without such data stay as they are,
    and are not moved."""
    found = personal_data(docs, id_column, text_column).where("size(spans) > 0").select(F.col("row").alias("key"), "spans").dropDuplicates(["key"])
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), F.xxhash64(docs[id_column], docs[text_column]).alias("key"))
    concerned, others = divided(rows, found)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [replaced(t.as_py(), s.as_py()) if s.is_valid else t.as_py() for t, s in zip(batch.column("text"), batch.column("spans"))]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), batch.column("doc")], names=["text", "doc"])

    joined = concerned.join(found, "key", "left").select(F.col("doc")[text_column].alias("text"), "spans", "doc")
    changed = joined.mapInArrow(tidy(replace), joined.select("text", "doc").schema)
    return changed.select(*(F.col("text").alias(c) if c == text_column else F.col("doc")[c].alias(c) for c in docs.columns)).union(others.select("doc.*"))


def replaced(text: str, found: list[dict]) -> str:
    """Overlapping spans are replaced once, by the kind that begins first."""
    parts, done = [], 0
    for span in sorted(found, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= done:
            parts += [text[done : span["start"]], f"<{span['kind']}>"]
        done = max(done, span["end"])
    return "".join([*parts, text[done:]])
