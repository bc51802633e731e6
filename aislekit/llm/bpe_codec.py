"""Byte-pair encoding and decoding of whole texts.

The distinct words of a group of texts, in order, are the leaves of a trie.
They are visited depth first; the last token of each prefix is kept on the way
down, so a prefix that many words share is encoded once.  A word's tokens are
read off from its end: its last token, then the last token of what precedes
that, and so on.  Texts are then put together from the tokens of their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from aislekit.llm.bpe import PrefixAutomaton, Vocabulary, automaton
from aislekit.llm.pretokens import cuts, pieces
from aislekit.llm.text_arrays import Texts, spans
from aislekit.llm.workers import tidy

ENCODE_SPAN = 1 << 20
#: States and encoded words kept between groups of texts; beyond that they are made anew.
MOST_STATES = 300_000
MOST_WORDS = 1_000_000
#: Tokens decoded at a time.
DECODE_TOKENS = 1 << 20


def shared_prefix(left: bytes, right: bytes) -> int:
    most = min(len(left), len(right))
    if left[:most] == right[:most]:
        return most
    k = 0
    while left[k] == right[k]:
        k += 1
    return k


def encode_words(words: list[bytes], reader: PrefixAutomaton) -> list[list[int]]:
    """Tokens of each word; the words are distinct and in ascending order."""
    known, step, length = reader.steps, reader.step, reader.vocabulary.lengths
    states, last, before, found = [0], [], b"", []
    for word in words:
        shared = shared_prefix(before, word)
        del states[shared + 1 :], last[shared:]
        state = states[-1]
        for symbol in word[shared:]:
            packed = known.get(state << 9 | symbol)
            if packed is None:
                state, token, _ = step(state, symbol)
            else:
                state, token = packed >> 32, (packed >> 10 & 0x3FFFFF) - 1
            states.append(state)
            last.append(token)
        tokens, at = [], len(word)
        while at:
            tokens.append(last[at - 1])
            at -= length[tokens[-1]]
        found.append(tokens[::-1])
        before = word
    return found


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[starts[i]:starts[i] + lengths[i]]`` for each i, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - (ends - lengths), lengths)]


class EncodedWords:
    """Tokens of the words met so far, found by the words' hashes."""

    def __init__(self, reader: PrefixAutomaton) -> None:
        self.reader = reader
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.starts = np.zeros(0, dtype=np.int64)
        self.lengths = np.zeros(0, dtype=np.int64)
        self.tokens = np.zeros(0, dtype=np.int32)

    def add(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """Encode new words; their hashes are distinct."""
        order = sorted(range(len(words)), key=words.__getitem__)
        encoded = encode_words([words[k] for k in order], self.reader)
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        tokens = np.fromiter(chain.from_iterable(encoded), np.int32, int(lengths.sum()))
        starts = np.cumsum(lengths) - lengths + len(self.tokens)
        new = hashes[order]
        by_hash = np.argsort(new)
        at = np.searchsorted(self.hashes, new[by_hash])
        self.hashes = np.insert(self.hashes, at, new[by_hash])
        self.starts = np.insert(self.starts, at, starts[by_hash])
        self.lengths = np.insert(self.lengths, at, lengths[by_hash])
        self.tokens = np.concatenate([self.tokens, tokens])

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of the texts, one after another, and each text's range of them."""
        begins, _ = cuts(texts, spaces_join=True)
        ends = np.concatenate([begins[1:], [len(texts.data)]])[: len(begins)]
        distinct, first, which = np.unique(texts.hashes(begins, ends), return_index=True, return_inverse=True)
        if len(self.hashes) + len(distinct) > MOST_WORDS:
            self.clear()
        at = np.searchsorted(self.hashes, distinct)
        lacking = np.ones(len(distinct), dtype=bool)
        inside = np.flatnonzero(at < len(self.hashes))
        lacking[inside] = self.hashes[at[inside]] != distinct[inside]
        if lacking.any():
            data = texts.data.tobytes()
            self.add(distinct[lacking], [data[b:e] for b, e in zip(begins[first[lacking]].tolist(), ends[first[lacking]].tolist())])
            at = np.searchsorted(self.hashes, distinct)
        word = at[which]
        bounds = np.concatenate([[0], np.cumsum(self.lengths[word])])
        return gather(self.tokens, self.starts[word], self.lengths[word]), bounds[np.searchsorted(begins, texts.bounds)]


@lru_cache(maxsize=2)
def encoded_words(path: str) -> EncodedWords:
    return EncodedWords(automaton(path))


def encode_column(column: pa.Array, path: str) -> pa.Array:
    """A list of tokens for each text of an Arrow column."""
    words = encoded_words(path)
    reader = words.reader
    if reader.vocabulary.word_end:
        raise ValueError(f"{path}: a vocabulary with marked word ends loses white space and cannot be decoded")
    texts, rows, after = pieces(column, reader.vocabulary.special)
    parts, sizes = [], np.zeros(len(column) + 1, dtype=np.int64)
    for span in spans(texts, ENCODE_SPAN):
        tokens, bounds = words.encode(span)
        own = slice(span.first_row, span.first_row + len(span))
        special = np.flatnonzero(after[own] >= 0)
        parts.append(np.insert(tokens, bounds[special + 1], after[own][special]))
        np.add.at(sizes, rows[own] + 1, np.diff(bounds) + (after[own] >= 0))
        if len(reader.states) > MOST_STATES:
            reader.forget()
    tokens = np.concatenate(parts) if parts else np.zeros(0, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes).astype(np.int32)), pa.array(tokens.astype(np.int32)))


@lru_cache(maxsize=2)
def token_bytes(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all tokens, and where each token's begin and how many they are."""
    vocabulary: Vocabulary = automaton(path).vocabulary
    found = {t: bytes(s) for t, s in vocabulary.symbols.items()} | {t: s.encode() for s, t in vocabulary.special.items()}
    each = [found.get(t, b"") for t in range(max(found) + 1)]
    lengths = np.array([len(b) for b in each])
    return np.frombuffer(b"".join(each), dtype=np.uint8), np.cumsum(lengths) - lengths, lengths


def decode_column(column: pa.ListArray, path: str) -> pa.Array:
    """The text of each list of tokens; bytes that are no UTF-8 become U+FFFD."""
    data, starts, lengths = token_bytes(path)
    bounds = column.offsets.to_numpy().astype(np.int64)
    tokens = column.values.to_numpy()
    found, row = [], 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + DECODE_TOKENS, side="right")) - 1)
        own = tokens[bounds[row] : bounds[end]]
        text = gather(data, starts[own], lengths[own]).tobytes()
        size = np.concatenate([[0], np.cumsum(lengths[own])])[bounds[row : end + 1] - bounds[row]].tolist()
        found += [text[a:b].decode("utf-8", "replace") for a, b in zip(size, size[1:])]
        row = end
    return pa.array(found, pa.large_string())


def encode_texts(docs: DataFrame, tokenizer: str, text_column: str = "text", ids_column: str = "ids") -> DataFrame:
    """Add ``ids_column`` with the tokens of each whole text (array of int).

    ``tokenizer`` is the path of a byte-level JSON file, readable on every
    executor.  No token is added; special strings inside a text become their
    tokens.  Null and empty texts give an empty list.  All columns and rows are
    kept; a column that has the new name is replaced."""
    kept = docs.drop(ids_column)
    schema = StructType([*kept.schema.fields, StructField(ids_column, ArrayType(IntegerType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = encode_column(batch.column(text_column), tokenizer)
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], names=[*batch.schema.names, ids_column])

    return kept.mapInArrow(tidy(encode), schema)


def decode_texts(encoded: DataFrame, tokenizer: str, ids_column: str = "ids", text_column: str = "text") -> DataFrame:
    """Replace the tokens in ``ids_column`` by their text in ``text_column``.
    Null lists give an empty text; special tokens give their strings."""
    kept = encoded.drop(text_column)
    others = [c for c in kept.columns if c != ids_column]
    schema = StructType([*kept.select(others).schema.fields, StructField(text_column, StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(ids_column)
            if ids.null_count:
                ids = pa.array([x or [] for x in ids.to_pylist()], pa.list_(pa.int32()))
            text = decode_column(ids, tokenizer).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), text], names=[*others, text_column])

    return kept.mapInArrow(tidy(decode), schema)
