"""Byte-pair vocabularies as automata over the symbols of a word.

A byte-pair encoding is right exactly when every two neighbouring tokens would
stay as they are if their text were encoded alone.  So the last token of each
prefix of a word follows from the last tokens of shorter prefixes, and a word
can be read symbol by symbol: a state holds the tokens that may still be
growing at this point, each with the token before it.  States are made when
they are first reached and are shared by all words that lead to the same
possibilities.

Symbols are byte values; where the vocabulary marks word ends, the last byte
of a word is its value plus 256.
"""

from __future__ import annotations

import json
from functools import lru_cache

END = 256


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Vocabulary:
    """Tokens, merges and special strings of a byte-level tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.special: dict[str, int] = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.ids: dict[str, int] = model["vocab"]
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.merges = {(self.ids[a], self.ids[b]): (rank, self.ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        alphabet = byte_alphabet()
        self.symbols: dict[int, tuple[int, ...]] = {}
        for token, number in self.ids.items():
            ends = bool(self.word_end) and token.endswith(self.word_end)
            body = [alphabet[c] for c in (token[: -len(self.word_end)] if ends else token)]
            if ends and body:
                body[-1] += END
            if body:
                self.symbols[number] = tuple(body)
        self.lengths = {number: len(symbols) for number, symbols in self.symbols.items()}
        self.single = {s[0]: number for number, s in self.symbols.items() if len(s) == 1}
        self._stays: dict[int, bool] = {}

    def merged(self, symbols: tuple[int, ...]) -> list[int]:
        """Encode a few symbols by applying the merges in order of rank."""
        tokens = [self.single[s] for s in symbols]
        while len(tokens) > 1:
            found = [(*self.merges[p], k) for k, p in enumerate(zip(tokens, tokens[1:])) if p in self.merges]
            if not found:
                break
            _, token, at = min(found, key=lambda m: (m[0], m[2]))
            tokens[at : at + 2] = [token]
        return tokens

    def stays(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens stay as they are."""
        key = left << 32 | right
        known = self._stays.get(key)
        if known is None:
            known = self._stays[key] = self.merged(self.symbols[left] + self.symbols[right]) == [left, right]
        return known


class PrefixAutomaton:
    """Reads words symbol by symbol; each step tells the last token of the
    prefix read so far and by how many tokens its encoding grew."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        leaf: dict[int, int] = {}  # shared by all nodes without children
        self.children: list[dict[int, int]] = [leaf]
        self.token: list[int] = [-1]
        for number, symbols in vocabulary.symbols.items():
            if len(symbols) > 1 and vocabulary.merged(symbols) != [number]:
                continue  # no text is ever encoded with this token
            node = 0
            for s in symbols:
                nxt = self.children[node].get(s)
                if nxt is None:
                    if not self.children[node]:
                        self.children[node] = {}
                    nxt = self.children[node][s] = len(self.children)
                    self.children.append(leaf)
                    self.token.append(-1)
                node = nxt
            self.token[node] = number
        self.forget()

    def forget(self) -> None:
        """Drop all states but the start."""
        start = (_packed(0, -1, 0),)
        self.states: list[tuple[int, ...]] = [start]
        self.numbers: dict[tuple[int, ...], int] = {start: 0}
        self.steps: dict[int, int] = {}

    def step(self, state: int, symbol: int) -> tuple[int, int, int]:
        """(next state, last token, tokens gained).  The state after a word's
        marked end is the start."""
        key = state << 9 | symbol
        known = self.steps.get(key)
        if known is None:
            known = self.steps[key] = _packed(*self._derive(state, symbol))
        return _unpacked(known)

    def _derive(self, state: int, symbol: int) -> tuple[int, int, int]:
        growing, last, gained = [], -1, 0
        for node, before, count in map(_unpacked, self.states[state]):
            nxt = self.children[node].get(symbol)
            if nxt is None:
                continue
            token = self.token[nxt]
            if last < 0 and token >= 0 and (before < 0 or self.vocabulary.stays(before, token)):
                last, gained = token, count + 1
            if self.children[nxt]:
                growing.append((nxt, before, count))
        if symbol >= END:
            return 0, last, gained
        key = (*(_packed(node, before, count - gained) for node, before, count in growing), _packed(0, last, 0))
        number = self.numbers.get(key)
        if number is None:
            number = self.numbers[key] = len(self.states)
            self.states.append(key)
        return number, last, gained


def _packed(number: int, token: int, count: int) -> int:
    """One integer instead of three: there are hundreds of thousands of them."""
    return number << 32 | (token + 1) << 10 | count + 512


def _unpacked(packed: int) -> tuple[int, int, int]:
    return packed >> 32, (packed >> 10 & 0x3FFFFF) - 1, (packed & 0x3FF) - 512


@lru_cache(maxsize=4)
def automaton(path: str) -> PrefixAutomaton:
    """The automaton of a tokenizer file, made once in each process."""
    return PrefixAutomaton(Vocabulary(path))
