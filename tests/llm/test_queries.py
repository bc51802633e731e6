"""The corpus queries over small stored tables, with every column worked out by
plain Python.  All texts and vectors are made up for the tests."""

from __future__ import annotations

import base64
import collections
import hashlib
import random
import re
import tempfile
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from aislekit.llm import queries

WORD = r"[^\x20\x09-\x0D]+"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def sentence(draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    draw = random.Random(21)
    found: dict[int, str | None] = {k: sentence(draw, draw.randint(60, 160)) for k in range(120)}
    found |= {200: None, 201: "", 202: " \n\t ", 203: "é ß <|endoftext|> 漢字 \U0001f600", 204: found[3], 205: found[4].upper() + " one more", 206: "same words " * 60}
    found[207] = " ".join([sentence(draw, 2000)] * 20)
    found[208] = "write to a.b@x.example.org, 10.0.0.255 or 10.0.0.256; 4111 1111 1111 1111; +1 (555) 010-9999 " + sentence(draw, 60)
    found[209] = "0" * 4400 + ".1.1.1 " + "7" * 30_000 + " " + "x" * 30_000
    return found


@pytest.fixture(scope="module")
def tables(spark, texts) -> str:
    folder = tempfile.mkdtemp(prefix="corpus-tables-", dir="/tmp")
    rows = [(k, text, "en", ("web", "books", None)[k % 3], len(text or "")) for k, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k % 5 > 0), int(k % 7 == 0)) for k in texts], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_counts_and_encodings_are_those_of_the_tokenizer(spark, texts, tables):
    counter, codec = (Tokenizer.from_file(queries.tokenizer_file(name)) for name in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    for tokenizer in (counter, codec):
        tokenizer.no_truncation()
        tokenizer.no_padding()
    for row in queries.document_token_counts(spark, tables).collect():
        text = texts[row.doc_id] or ""
        count = len(counter.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), count, count > 2048)
    found = queries.encoding_round_trip(spark, tables).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = codec.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        decoded = codec.decode(ids, skip_special_tokens=False)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())


def test_quality_columns(spark, texts, tables):
    found = queries.document_quality(spark, tables).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id] or ""
        words = re.findall(WORD, text)
        windows = list(zip(words, words[1:], words[2:]))
        often = collections.Counter(windows)
        repeated = len({k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)})
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), repeated)
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.base_failed == (len(words) < 50 or 100 * repeated > 50 * len(words))
        assert not (row.kept and row.base_failed)


def test_personal_data_columns(spark, texts, tables):
    def valid(kind: str, value: str) -> bool:
        digits = [int(d) for d in value if d.isdigit()]
        if kind == "ip":
            return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in value.split("."))
        if kind == "card":
            doubled = [d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(digits[::-1])]
            return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    found = {row.doc_id: row for row in queries.document_personal_data(spark, tables).collect()}
    assert found.keys() == texts.keys()
    for doc_id in (200, 201, 203, 208, 5, 6):
        text = texts[doc_id] or ""
        spans = [(kind, m.start(), m.end()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if valid(kind, m[0])]
        counts = collections.Counter(kind for kind, _, _ in spans)
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        row = found[doc_id]
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [counts[kind] for kind in PATTERNS]
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest() and row.spans.startswith(listed)
    assert found[208].n_email == found[208].n_ip == found[208].n_card == found[208].n_phone == 1
    assert found[209].n_ip == 1


def test_near_duplicates_and_mix(spark, texts, tables):
    groups = {row.doc_id: row for row in queries.near_duplicate_documents(spark, tables).collect()}
    assert {k: row.component_id for k, row in groups.items() if row.component_id != k} == {204: 3, 205: 4}
    assert all(row.kept == (row.component_id == k) for k, row in groups.items()) and groups[200].n_shingles == groups[202].n_shingles == 0
    size = {k: len(re.findall(WORD, text or "")) for k, text in texts.items()}
    mixed = queries.mixed_documents(spark, tables).collect()
    assert len(mixed) == len(texts)
    for row in mixed:
        own = sum(n for k, n in size.items() if k % 3 == row.doc_id % 3)
        assert (row.size, row.source_size) == (size[row.doc_id], own) and row.taken <= 2 * row.size and row.target <= 2 * own
    assert sum({row.source_size: row.target for row in mixed}.values()) == pytest.approx(min(1.5, 2.0) * sum(size.values()))


def test_scores_leave_held_out_documents_to_evaluation(spark, texts, tables):
    for found, parts, rest in ((queries.document_toxicity(spark, tables), 4, 2), (queries.document_quality_scores(spark, tables), 5, 0)):
        rows = found.collect()
        assert len(rows) == len(texts)
        for row in rows:
            assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % parts == rest)
            assert 0 <= row.score <= 1 and row.predicted == int(row.score >= 0.3)


def test_vector_queries(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(0, 0.2, (300, 64)).astype(np.float32)
    labels = draw.integers(0, 10, 300)
    rows = [(k, v.tolist(), int(lab)) for k, (v, lab) in enumerate(zip(vectors, labels))]
    rows += [(1000, None, 1), (1100, [float("nan")] * 64, 1), (1200, [None, *[0.1] * 63], 1), (1300, [float("inf")] * 64, 1)]
    folder = tempfile.mkdtemp(prefix="vector-tables-", dir="/tmp")
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{folder}/embeddings.parquet")

    whole = np.floor(64 * vectors.astype(np.float64)).astype(np.int64)
    scores, expected = whole @ whole.T, set()
    for q in range(0, 300, 20):
        best = [k for k in np.lexsort((np.arange(300), -scores[q])) if k != q][:20]
        expected |= {(q, rank, int(k), int(scores[q, k])) for rank, k in enumerate(best, 1)}
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in queries.nearest_vectors(spark, folder).collect()} == expected

    fine = np.floor(256 * vectors.astype(np.float64)).astype(np.int64)
    changed = [int((lab + 1) % 10 if k % 7 == 0 else lab) for k, lab in enumerate(labels)]
    expected = set()
    for a in range(0, 300, 50):
        scores = fine @ fine[a]
        order = [int(k) for k in np.lexsort((np.arange(300), -scores)) if k != a]
        for p in [k for k in order if changed[k] == changed[a]][:5]:
            fits = [k for k in order if changed[k] != changed[a] and 50 * scores[p] <= 100 * scores[k] <= 95 * scores[p]][:3]
            expected |= {(a, p, rank, k, int(scores[p]), int(scores[k])) for rank, k in enumerate(fits, 1)}
    found = queries.mined_negatives(spark, folder).collect()
    assert {(r.anchor_id, r.positive_id, r["rank"], r.negative_id, r.positive_score, r.negative_score) for r in found} == expected

    clusters = queries.vector_clusters(spark, folder).collect()
    assert sorted(r.vec_id for r in clusters) == list(range(300)) and {r.inertia for r in clusters} == {sum(r.distance for r in clusters)}
    for number in {r.cluster for r in clusters}:
        own = [r for r in clusters if r.cluster == number]
        assert {r.cluster_inertia for r in own} == {sum(r.distance for r in own)} and len({r.centroid_sha256 for r in own}) == 1


def test_archived_pages_columns(spark):
    payloads = {1: "<p>a", 2: "<p>a", 3: None, 4: "", 5: "é" * 40_000}
    folder = tempfile.mkdtemp(prefix="page-tables-", dir="/tmp")
    spark.createDataFrame([(k, "http://example.org/", html) for k, html in payloads.items()], "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    last = {html or "": k for k, html in payloads.items()}
    for row in queries.archived_pages(spark, folder).collect():
        data = (payloads[row.page_id] or "").encode()
        first = last[data.decode()]
        assert (row.payload_bytes, row.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (row.record_type, row.refers_to) == (("response", None) if first == row.page_id else ("revisit", first))


def test_pipeline_keeps_columns_and_clean_documents(spark, texts, tables):
    docs = queries.documents(spark, tables).selectExpr("*", "'own' as key", "'own' as size", "'own' as source_size", "'own' as spans", "'own' as copies")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == columns
    kept = docs.collect()
    assert {(r.key, r.size, r.source_size, r.spans, r.copies) for r in kept} == {("own",) * 5}
    assert not {200, 201, 202, 203, 204, 205, 206} & {r.doc_id for r in kept}
    assert all("a.b@x.example.org" not in r.text and r.n_chars == len(r.text) for r in kept)
    encoded = corpus_pipeline.run(spark, tables)
    codec = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    rows = encoded.collect()
    assert rows and all(codec.decode(r.ids, skip_special_tokens=False) == r.text for r in rows)
