"""Token counts, encoding and decoding against the tokenizer library."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from aislekit.llm.bpe_codec import decode_column, decode_texts, encode_column, encode_texts
from aislekit.llm.token_counts import count_column, token_counts

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Made-up texts with odd white space, scripts, contractions and special strings."""
    draw = random.Random(5)
    letters = "aab'  strevml1é́ΣİK\n<|>!ßあ🎉d "
    odd = ["", "   ", "it's ''s 'tis don't 'S 'll'", "x<|endoftext|>y <|startoftext|>  z", "<|endoftext|>", "a" * 30_000, "ab " * 9_000, "a  b \n\n c\n 's", "123 4५६ ²³", "\x00\x01"]
    return odd + ["".join(draw.choice(letters) for _ in range(draw.randint(0, 60))) for _ in range(3000)]


def test_counts_equal_the_library(texts):
    expected = [len(e.ids) for e in Tokenizer.from_file(WORDS).encode_batch(texts, add_special_tokens=False)]
    assert count_column(pa.array(texts), WORDS).tolist() == expected


def test_encoding_and_decoding_equal_the_library(texts):
    library = Tokenizer.from_file(BYTES)
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    found = encode_column(pa.array(texts), BYTES)
    assert found.to_pylist() == expected
    assert decode_column(found, BYTES).to_pylist() == library.decode_batch(expected, skip_special_tokens=False)


def test_nulls_repeats_and_other_columns(spark):
    rows = spark.createDataFrame([(1, "one two", "x"), (1, "one two", "x"), (None, None, "y"), (2, "", None)], "doc_id long, text string, n_tokens string")
    counts = sorted(map(tuple, token_counts(rows, WORDS, 1).collect()), key=str)
    assert counts == [(1, 7, 2, True), (1, 7, 2, True), (2, 0, 0, False), (None, 0, 0, False)]
    back = decode_texts(encode_texts(rows, BYTES), BYTES)
    assert sorted(map(tuple, back.select("doc_id", "text", "n_tokens").collect()), key=str) == [(1, "one two", "x"), (1, "one two", "x"), (2, "", None), (None, "", "y")]
    assert token_counts(rows.limit(0), WORDS, 1).count() == 0 and encode_texts(rows.limit(0), BYTES).count() == 0
