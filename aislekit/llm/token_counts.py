"""Token counts from a compiled tokenizer.

The tokenizer becomes a deterministic transducer: it reads the symbols of
words, and each transition carries the number of tokens that the encoding
gains.  A batch of texts is one long row of symbols, cut into chunks of equal
length that advance together.  Each chunk maps the state in which it is
entered to the state in which it is left and to its token counts.  The maps
are composed along the row: a chunk that was tried from another state than its
predecessor leaves is read again, only until it meets its former states, which
happens at the first word end at the latest.

Transitions are compiled when a text first needs them.  No text is encoded and
no token list is kept, so memory depends on the batch, not on its tokens.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from aislekit.llm.bpe import END, PrefixAutomaton, automaton
from aislekit.llm.pretokens import cuts, pieces
from aislekit.llm.text_arrays import Texts, spans
from aislekit.llm.workers import tidy

CHUNK = 256
#: Compiled states kept between batches; beyond that they are compiled anew.
MOST_STATES = 300_000
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def normalized(text: str) -> str:
    """Composed characters in lower case; sigma doesn't depend on its place."""
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


class Transitions:
    """(state, symbol) -> next state and gain, in an open hash table that whole arrays look up."""

    def __init__(self, words: PrefixAutomaton) -> None:
        self.words = words
        self.clear(16)

    def clear(self, bits: int) -> None:
        self.bits, self.used = bits, 0
        self.keys = np.full(1 << bits, -1, dtype=np.int64)
        self.next = np.zeros(1 << bits, dtype=np.int32)
        self.gain = np.zeros(1 << bits, dtype=np.int32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * _SPREAD) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _add(self, key: int, state: int, gain: int) -> None:
        slot = int(self._slots(np.array([key]))[0])
        while self.keys[slot] >= 0:
            slot = (slot + 1) & ((1 << self.bits) - 1)
        self.keys[slot], self.next[slot], self.gain[slot] = key, state, gain
        self.used += 1

    def _compile(self, keys: np.ndarray) -> None:
        """Add transitions that the table lacks; slots found before may have moved."""
        if (self.used + len(keys)) * 3 > 1 << self.bits:
            kept = self.keys >= 0
            old = list(zip(self.keys[kept].tolist(), self.next[kept].tolist(), self.gain[kept].tolist()))
            self.clear(self.bits + max(1, int(len(keys) * 3 // (1 << self.bits)).bit_length()))
            for entry in old:
                self._add(*entry)
        for key in keys.tolist():
            state, _, gain = self.words.step(key >> 9, key & 511)
            self._add(key, state, gain)

    def step(self, states: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = states.astype(np.int64) << 9 | symbols
        slots = self._slots(keys)
        odd = np.flatnonzero(self.keys[slots] != keys)
        while len(odd):
            lacking = odd[self.keys[slots[odd]] < 0]
            if len(lacking):
                bits = self.bits
                self._compile(np.unique(keys[lacking]))
                odd = odd if self.bits == bits else np.arange(len(keys))
                slots[odd] = self._slots(keys[odd])
                odd = odd[self.keys[slots[odd]] != keys[odd]]
                continue
            slots[odd] = (slots[odd] + 1) & ((1 << self.bits) - 1)
            odd = odd[self.keys[slots[odd]] != keys[odd]]
        return self.next[slots], self.gain[slots]

    def gains(self, symbols: np.ndarray) -> np.ndarray:
        """Tokens gained at each symbol of a row that begins with a word."""
        lanes = -(-len(symbols) // CHUNK)
        row = np.full(lanes * CHUNK, -1, dtype=np.int64)
        row[: len(symbols)] = symbols
        row[len(symbols) :] = END  # any word end; its gains are cut off below
        row = np.ascontiguousarray(row.reshape(lanes, CHUNK).T)
        states = np.zeros((CHUNK + 1, lanes), dtype=np.int32)
        gains = np.zeros((CHUNK, lanes), dtype=np.int32)
        for k in range(CHUNK):
            states[k + 1], gains[k] = self.step(states[k], row[k])
        while True:
            wrong = np.flatnonzero(states[0, 1:] != states[-1, :-1]) + 1
            if not len(wrong):
                return gains.T.reshape(-1)[: len(symbols)]
            states[0, wrong] = states[-1, wrong - 1]
            for k in range(CHUNK):
                after, gains[k, wrong] = self.step(states[k, wrong], row[k, wrong])
                differs = after != states[k + 1, wrong]
                states[k + 1, wrong] = after
                wrong = wrong[differs]
                if not len(wrong):
                    break


@lru_cache(maxsize=2)
def transitions(path: str) -> Transitions:
    return Transitions(automaton(path))


def word_symbols(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all words, and each text's range of them."""
    begins, blank = cuts(texts, spaces_join=False)
    ends = np.concatenate([begins[1:], [len(texts.data)]])[~blank]
    symbols = texts.data.astype(np.int64)
    symbols[ends - 1] += END
    lengths = np.diff(np.concatenate([begins, [len(texts.data)]]))
    kept = np.repeat(~blank, lengths)
    return symbols[kept], np.concatenate([[0], np.cumsum(kept)])[texts.bounds]


def count_column(column: pa.Array, path: str) -> np.ndarray:
    """Tokens of each text of an Arrow column."""
    table = transitions(path)
    special = table.words.vocabulary.special
    texts, rows, after = pieces(column, special)
    counts = np.zeros(len(column), dtype=np.int64)
    np.add.at(counts, rows[after >= 0], 1)
    for raw in spans(texts):
        plain = pa.array([normalized(t) for t in texts.slice(raw.first_row, len(raw)).to_pylist()], pa.large_string())
        for part in spans(plain, span_bytes=1 << 62):
            symbols, bounds = word_symbols(part)
            gained = np.concatenate([[0], np.cumsum(table.gains(symbols))])
            np.add.at(counts, rows[raw.first_row : raw.first_row + len(raw)], gained[bounds[1:]] - gained[bounds[:-1]])
        if len(table.words.states) > MOST_STATES:
            table.words.forget()
            table.clear(16)
    return counts


def token_counts(docs: DataFrame, tokenizer: str, limit: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token count of each whole text, as a lower-casing tokenizer with marked word ends gives it.

    ``tokenizer`` is the path of its JSON file, readable on every executor.
    Returns the id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens), one row for each input row.  Null and empty
    texts have no tokens; repeated rows and null ids are kept; other columns
    are ignored, whatever their names."""
    picked = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column("text").cast(pa.large_string()).fill_null("")
            n = count_column(text, tokenizer)
            size = pc.binary_length(text)
            yield pa.RecordBatch.from_arrays([batch.column("id"), size.cast(pa.int64()), pa.array(n), pa.array(n > limit)],
                                             names=[id_column, "n_bytes", "n_tokens", "over_limit"])

    id_type = picked.schema["id"].dataType.simpleString()
    return picked.mapInArrow(tidy(count), f"`{id_column}` {id_type}, n_bytes long, n_tokens long, over_limit boolean")
