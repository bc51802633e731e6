"""Corpus operators on small made-up rows, against brute-force versions."""

from __future__ import annotations

import collections
import gzip
import random
import re
import tempfile

import numpy as np
import pytest
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from aislekit.llm.exact_search import highest_products
from aislekit.llm.html_text import page_texts, visible_text
from aislekit.llm import near_duplicates as near_duplicate_texts
from aislekit.llm.groups import components, links_within_groups
from aislekit.llm.near_duplicates import near_duplicates
from aislekit.llm.personal_data import entities, personal_data, without_personal_data
from aislekit.llm.quality_rules import measures, quality_verdicts
from aislekit.llm.source_mixing import key_bucket, mix_sources
from aislekit.llm.text_arrays import spans
from aislekit.llm.toxicity import fit_toxicity, toxicity_scores
from aislekit.llm.web_archives import payload_digest, read_archives, write_archives

WORD = r"[^\x20\x09-\x0D]+"
DOCS = "doc_id long, text string, lang string, source string"


def prose(draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7))) for _ in range(words))


@pytest.mark.parametrize("bucket,group", [(near_duplicate_texts.BUCKET_BLOCK, near_duplicate_texts.GROUP_BLOCK), (2, 100)])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, bucket, group):
    monkeypatch.setattr(near_duplicate_texts, "BUCKET_BLOCK", bucket)
    monkeypatch.setattr(near_duplicate_texts, "GROUP_BLOCK", group)
    draw = random.Random(3)
    texts = []
    for _ in range(12):
        base = prose(draw, 60).split()
        for _ in range(6):
            copy = list(base)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(60)] = "changed"
            texts.append(" ".join(copy))
    texts += ["", None, " \n", "two words", "Two WORDS", "two words more", texts[0].upper()]

    def shingles(text):
        words = re.findall(WORD, (text or "").lower())
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))
    find = lambda k: k if parent[k] == k else find(parent[k])
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("component", F.lit("clash"))
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(rows).collect()}
    assert found == {k: (len(sets[k]), find(k), find(k) == k) for k in range(len(texts))}
    assert near_duplicates(rows.limit(0)).count() == 0
    alone = near_duplicates(spark.createDataFrame([(None, "a b c"), (None, "a b c")], "doc_id long, text string")).collect()
    assert [(r["component_id"], r["kept"]) for r in alone] == [(None, True)] * 2


def test_work_grows_with_the_size_of_a_group_and_no_link_is_lost(spark):
    """A group of copies with 40 other members; members of the same kind are linked."""
    compared = []

    def kinds(ids):
        return F.when((ids < 2000) & (ids % 50 == 7), ids % 3 + 1).otherwise(0)

    def compare(tasks):
        compared[-1] += tasks.count()
        first = tasks.groupBy("task", kinds(F.col("id")).alias("kind")).agg(F.min("id").alias("b"))
        return tasks.withColumn("kind", kinds(F.col("id"))).join(first, ["task", "kind"]).select(F.col("id").alias("a"), "b").where("a <> b")

    for size in (4000, 8000):
        compared.append(0)
        members = spark.range(size).select("id", F.lit(1).alias("key"))
        sizes = spark.createDataFrame([(1, size // 100)], "key int, blocks long")
        found = {r.node: r.component for r in components(links_within_groups(members, sizes, compare)).collect()}
        kind = lambda k: k % 3 + 1 if k < 2000 and k % 50 == 7 else 0
        first = {}
        for k in range(size):
            first.setdefault(kind(k), k)
        assert all(found.get(k, k) == first[kind(k)] for k in range(size))
    assert compared[0] < 4000 * 3 and compared[1] < 2.2 * compared[0]


def test_search_equals_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = draw.integers(-9, 9, (400, 6))
    vectors[50:90] = vectors[50]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, rows[7], (1000, None), (1001, [1, None, 2, 3, 4, 5]), (None, [1] * 6)], "vec_id long, vector array<long>")
    found = {tuple(r) for r in highest_products(table, table.where("vec_id % 20 = 0")).collect()}
    scores = vectors @ vectors.T
    expected = set()
    for q in range(0, 400, 20):
        best = [k for k in np.lexsort((np.arange(400), -scores[q])) if k != q][:20]
        expected |= {(q, rank, int(k), int(scores[q, k])) for rank, k in enumerate(best, 1)}
    assert found == expected
    assert highest_products(table.limit(0), table).count() == 0
    assert highest_products(table.where("vec_id < 3"), table.where("vec_id = 0")).count() == 2


def test_text_measures_equal_brute_force():
    draw = random.Random(8)
    texts = ["", " \n ", "a\na\na b\n\na", "é é é é #|", *("".join(draw.choice("ab  \n#é") for _ in range(draw.randint(0, 80))) for _ in range(500))]
    for part in spans(pa.array(texts), 300):
        found = measures(part)
        for k, text in enumerate(texts[part.first_row : part.first_row + len(part)]):
            words = re.findall(WORD, text)
            windows = list(zip(words, words[1:], words[2:]))
            often = collections.Counter(windows)
            covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
            lines = [line for line in text.split("\n") if re.search(WORD, line)]
            assert [int(v[k]) for v in found.values()] == [len(words), sum(map(len, words)), text.count("#") + text.count("|"), len(lines) - len(set(lines)), len(covered)]


def test_quality_rejects_outliers_and_keeps_prose(spark):
    draw = random.Random(2)
    clean = [(k, prose(draw, draw.randint(80, 300)), "en", "web") for k in range(300)]
    junk = [(1000 + k, " ".join(w + "###" for w in prose(draw, 120).split()), "en", "web") for k in range(40)]
    odd = [(2000, None, None, None), (2001, "", "en", "web"), (2002, "few words", None, None)]
    found = {r["doc_id"]: r["kept"] for r in quality_verdicts(spark.createDataFrame(clean + junk + odd, DOCS)).collect()}
    assert all(found[k] for k in range(300)) and not any(found[k] for k in found if k >= 1000)
    assert quality_verdicts(spark.createDataFrame([], DOCS)).count() == 0


def test_quality_judges_small_and_junk_heavy_sources(spark):
    # Made-up junk in several shares of a source.
    draw = random.Random(5)
    rows, junk = [], set()
    for source, texts, bad in (("clean", 500, 0), ("third", 100, 33), ("half", 100, 50), ("most", 100, 80), ("small", 3, 2)):
        for k in range(texts):
            words = prose(draw, draw.randint(80, 300))
            if k < bad:
                words = " ".join(w + "###" for w in words.split())
                junk.add(len(rows))
            rows.append((len(rows), words, "en", source))
    found = {r["doc_id"]: r["kept"] for r in quality_verdicts(spark.createDataFrame(rows, DOCS)).collect()}
    assert {k for k, kept in found.items() if not kept} == junk


def test_toxicity_finds_held_out_documents_and_their_sentences(spark):
    draw = random.Random(4)
    rows, labels = [], []
    for k in range(400):
        sentences = [prose(draw, 8) for _ in range(5)]
        if k % 4 == 0:
            sentences[3] += " grobian"  # made-up insult
        rows.append((k, ". ".join(sentences)))
        labels.append((k, int(k % 4 == 0)))
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    found = {r["doc_id"]: r for r in toxicity_scores(docs, fit_toxicity(docs, known.where("doc_id < 300"))).collect()}
    assert all((found[k]["score"] >= 0.3) == (k % 4 == 0) for k in range(300, 400))
    offending = found[396]["offending"]
    assert len(offending) == 1 and "grobian" in rows[396][1].encode()[offending[0]["start"] : offending[0]["end"]].decode()
    assert 0 <= found[900]["score"] == found[901]["score"] < 0.3
    assert toxicity_scores(docs.limit(0), fit_toxicity(docs, known.limit(0))).count() == 0


def test_pages_are_laid_out(spark):
    page = ("<title>no</title><body><p>One<p>Two <b>bold</b><br>line<ul><li>a<li>b<ol start=3><li>c</ol></ul><div hidden>no</div><span style='display: none'>no</span>"
            "<script>no()</script><table><tr><th>Name<th>N<tr><td>long name<td>1</table><pre>x\n  y</pre>&amp; end")
    assert visible_text(page) == "One\n\nTwo bold\nline\n\n- a\n- b\n  3. c\n\nName       N\nlong name  1\n\nx\n  y\n\n& end"
    assert visible_text("<div>" * 5000 + "deep") == "deep"
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "<p>hi"), (3, "<p>hi")], "page_id long, html string")
    assert sorted(map(tuple, page_texts(rows).collect())) == [(1, ""), (2, ""), (3, "hi"), (3, "hi")]


def test_pages_show_fields_drawings_and_text_after_an_open_head():
    for page, text in {
        "<head><title>T</title><font><p>One</font>": "One",
        "<head><meta charset=x> plain <a href=x>link</a>": "plain link",
        "<p>a <svg/> b <math/> c": "a b c",
        "<p>a<svg><rect/><title/><text>label</text></svg>b": "a\nlabel\nb",
        "<svg><path><p>after": "after",
        "<math><semantics><mi>x</mi><mo>=</mo><mn>1</mn><annotation>no</annotation></semantics></math>": "x=1",
        "<textarea>\none\n  two</textarea>": "one\n  two",
        "Size <select><option>S<option selected>M<option>L</select> now": "Size M now",
        "<select><option disabled>none<optgroup label=x><option>S<option>M</select>": "S",
        "<select multiple><option>S<option>M</select>": "S\nM",
    }.items():
        assert visible_text(page) == text, page


def test_mix_meets_its_targets(spark):
    rows = [(k, s, 1 + k % 9, 1.0) for s, n in (("a", 3000), ("b", 500), ("c", 900), (None, 300)) for k in range(n)]
    table = spark.createDataFrame([*rows, (None, "a", None, None)], "doc_id long, source string, size long, quality double")
    mixed = mix_sources(table)
    found = {r[0]: r for r in mixed.groupBy("source").agg(F.first("source_size"), F.first("target"), F.sum(F.coalesce("size", F.lit(0)) * F.col("copies")), F.max("copies")).collect()}
    size = {s: sum(r[2] for r in rows if r[1] == s) for s in ("a", "b", "c", None)}
    level, left = {}, dict(zip(("a", "b", "c", None), (3, 1, 2, 3)))
    budget = 1.5 * sum(size.values())
    while over := [s for s in left if budget * left[s] / sum(left.values()) > 2 * size[s]]:
        for s in over:
            level[s] = 2 * size[s]
        budget -= sum(2 * size[s] for s in over)
        left = {s: w for s, w in left.items() if s not in over}
    level |= {s: budget * w / sum(left.values()) for s, w in left.items()}
    for s, (_, whole, target, taken, copies) in found.items():
        assert whole == size[s] and abs(target - level[s]) < 1e-6 and abs(taken - target) <= 9 and copies <= 2
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mix_sources(table).collect()))
    assert mix_sources(table.limit(0)).count() == 0


def test_keys_spread_over_buckets_for_any_weight(spark):
    uniform = (F.pmod(F.xxhash64("id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    for weight in (1.0, 0.1, 0.001):
        sizes = spark.range(50_000).groupBy(key_bucket(-F.log(uniform) / weight)).count()
        assert sizes.agg(F.max("count")).first()[0] < 50


def test_personal_data_and_disclosing_terms(spark):
    # Made-up addresses and numbers.
    text = "mail a.b@x.example.org or 10.0.0.255 not 10.0.0.256, 4111 1111 1111 1111, +1 (555) 010-9999"
    assert [(k, text[a:b]) for k, a, b in entities(text)] == [("email", "a.b@x.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    draw = random.Random(6)
    rows = [(k, f"{prose(draw, 9)} é Zachary zach@x.example {prose(draw, 9)}") for k in range(5)] + [(100 + k, prose(draw, 20)) for k in range(200)] + [(500, None), (501, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit("clash"))
    found = {r["doc_id"]: [(s["kind"], rows[r["doc_id"]][1][s["start"] : s["end"]]) for s in r["spans"]] for r in personal_data(docs).where("size(spans) > 0").collect()}
    assert set(found) == set(range(5)) and all(("email", "zach@x.example") in s and ("term", "Zachary") in s for s in found.values())
    cleaned = {r["doc_id"]: r["text"] for r in without_personal_data(docs).collect()}
    assert all("<term> <email>" in cleaned[k] for k in range(5)) and cleaned[500] is None and cleaned[100] == rows[5][1]
    assert personal_data(docs.limit(0)).count() == 0


def test_disclosing_terms_are_found_far_from_their_entity_and_without_it(spark):
    # Made-up name and address.
    draw = random.Random(12)
    rows = [(k, f"Quentin {prose(draw, 30)} q.m@x.example {prose(draw, 9)}") for k in range(6)] + [(50, f"{prose(draw, 20)} é quentin, {prose(draw, 20)}")]
    template = prose(draw, 200)
    rows += [(60 + k, f"{template} Onlyhere copy@x.example {k}") for k in range(6)] + [(100 + k, prose(draw, 40)) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: {rows_text[s["start"] : s["end"]] for s in r["spans"] if s["kind"] == "term"} for r in personal_data(docs).collect() for rows_text in [dict(rows)[r["doc_id"]]]}
    assert all("Quentin" in found[k] for k in range(6)) and "quentin" in found[50]
    assert not any("Onlyhere" in found[60 + k] for k in range(6))
    assert "quentin" not in {r["doc_id"]: r["text"] for r in without_personal_data(docs).collect()}[50]


def test_archives_give_all_pages_back_from_ranges_of_any_size(spark):
    draw = random.Random(9)
    rows = [(k, f"http://example.org/{k} x", draw.choice(["same", "", None, f"<p>{prose(draw, 200)}"])) for k in range(200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    files = write_archives(pages, f"file://{tempfile.mkdtemp(prefix='archives-', dir='/tmp')}")
    last = {html or "": k for k, _, html in rows}
    expected = sorted((k, len((h or "").encode()), payload_digest((h or "").encode()), "response" if last[h or ""] == k else "revisit", None if last[h or ""] == k else last[h or ""]) for k, _, h in rows)
    for size in (777, 50_000, 1 << 24):
        found = read_archives(files, size).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
        assert sorted(map(tuple, found)) == expected
    assert read_archives(write_archives(pages.limit(0))).count() == 0


def test_archives_of_other_writers_are_read(spark):
    # A made-up archive in the form that crawlers write.
    def member(kind, block, *fields):
        return gzip.compress("\r\n".join(["WARC/1.0", f"WARC-Type: {kind}", *fields, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n")

    page = b"HTTP/1.1 200 OK\r\ncontent-length: 5\r\n\r\n<p>hi"
    name = "<urn:uuid:00000000-0000-4000-8000-00000000000{}>"
    parts = [member("warcinfo", b"software: crawler\r\n", f"WARC-Record-ID: {name.format(1)}", "Content-Type: application/warc-fields"),
             member("response", page, f"warc-record-id: {name.format(2)}", "WARC-Target-URI: http://example.org/", "Content-Type: application/http;\r\n msgtype=response"),
             member("revisit", b"", f"WARC-Record-ID: {name.format(3)}", f"WARC-Refers-To: {name.format(2)}"),
             member("metadata", b"", "no colon here")]
    path = tempfile.mkdtemp(prefix="archives-", dir="/tmp") + "/crawl.warc.gz"
    with open(path, "wb") as out:
        out.write(b"".join(parts))
    files = spark.createDataFrame([(f"file://{path}", sum(map(len, parts)))], "path string, bytes long")
    found = {r.record_type: r for r in read_archives(files, 100).collect()}
    assert set(found) == {"warcinfo", "response", "revisit", "metadata"} and all(r.page_id is None for r in found.values())
    response = found["response"]
    assert (bytes(response.payload), response.payload_bytes, response.url, response.record_id) == (b"<p>hi", 5, "http://example.org/", name.format(2))
    assert (found["revisit"].refers_to_id, found["revisit"].payload_bytes, found["revisit"].payload_digest) == (name.format(2), None, None)
    assert bytes(found["warcinfo"].payload) == b"software: crawler\r\n" and found["metadata"].payload_bytes == 0


def test_stages_judge_rows_whose_ids_are_missing_or_repeated(spark):
    draw = random.Random(15)
    good, other = prose(draw, 90), prose(draw, 90)
    rows = [(None, "too short", "en", "web"), (1, "too short", "en", "web"), (1, good, "en", "web"), (1, good, "en", "web"), (None, other, "en", "web"), (None, other, "en", "web"), (0, good, "en", "web")]
    docs = spark.createDataFrame(rows, DOCS)
    passed = corpus_pipeline.drop_low_quality(spark, docs, "")
    assert sorted(map(str, passed.collect())) == sorted(map(str, docs.collect()[2:]))
    kept = [(r["doc_id"], r["text"]) for r in corpus_pipeline.drop_near_duplicates(spark, passed, "").collect()]
    assert len(kept) == 2 and set(kept) == {(0, good), (None, other)}
