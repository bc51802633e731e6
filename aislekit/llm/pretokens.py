"""Where byte-level tokenizers cut a text before merging.

Both cutting rules know letters, digits, white space and other characters, and
keep English contractions ('s, 't, 're, 've, 'm, 'll, 'd) together.  Cuts are
found for all texts of a batch at once.  Special strings in a text stand for
one token each and divide it into pieces.
"""

from __future__ import annotations

import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aislekit.llm.text_arrays import Texts

SPACE, LETTER, DIGIT, OTHER = range(4)
#: Characters with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


@lru_cache(maxsize=1)
def kinds() -> np.ndarray:
    """The kind of every code point."""
    first = np.frombuffer("".join(unicodedata.category(chr(c))[0] for c in range(0x110000)).encode(), dtype=np.uint8)
    table = np.full(0x110000, OTHER, dtype=np.uint8)
    table[first == ord("L")] = LETTER
    table[first == ord("N")] = DIGIT
    table[WHITE_SPACE] = SPACE
    return table


def characters(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Byte position and kind of each character."""
    data = texts.data
    at = np.flatnonzero((data & 0xC0) != 0x80)
    lead = data[at]
    code = lead.astype(np.int32)
    for least, most, mask, more in ((0xC0, 0xDF, 0x1F, 1), (0xE0, 0xEF, 0x0F, 2), (0xF0, 0xFF, 0x07, 3)):
        some = np.flatnonzero((lead >= least) & (lead <= most))
        value = lead[some].astype(np.int32) & mask
        for k in range(1, more + 1):
            value = value << 6 | (data[at[some] + k] & 0x3F)
        code[some] = value
    return at, kinds()[code]


def cuts(texts: Texts, spaces_join: bool) -> tuple[np.ndarray, np.ndarray]:
    """Byte position at which each part begins, and whether it is white space.

    With ``spaces_join``, a single space belongs to the part that follows it
    and digits stay together; without it, each digit is a part of its own."""
    at, kind = characters(texts)
    n = len(at)
    if not n:
        return at, np.zeros(0, dtype=bool)
    first = np.zeros(n + 1, dtype=bool)
    first[np.searchsorted(at, texts.bounds)] = True
    first[n] = True
    cut = first.copy()
    cut[1:n] |= kind[1:] != kind[:-1]
    if spaces_join:
        # White space before a word gives its last character away.
        last = np.flatnonzero((kind == SPACE) & cut[1:] & ~first[1:])
        cut[last] = True
        cut[last[texts.data[at[last]] == 0x20] + 1] = False
    else:
        cut[:n] |= kind == DIGIT
    padded = np.concatenate([texts.data, np.zeros(4, dtype=np.uint8)])
    quotes = np.flatnonzero((texts.data[at] == 0x27) & cut[:n])
    edges = np.concatenate([first, np.ones(4, dtype=bool)])
    for letters in CONTRACTIONS:
        fits = np.ones(len(quotes), dtype=bool)
        for k, letter in enumerate(letters, 1):
            fits &= (padded[at[quotes] + k] == letter) & ~edges[quotes + k]
        found = quotes[fits]
        cut[found + 1] = False
        cut[found + 1 + len(letters)] = True
    begins = np.flatnonzero(cut[:n])
    # A joined space is white space itself, but its part is not.
    ends = np.concatenate([begins[1:], [n]])
    return at[begins], kind[ends - 1] == SPACE


def pieces(column: pa.Array, special: dict[str, int]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Cut texts at special strings: the pieces, the row of each, and the
    token of the special string after it (-1 for none)."""
    column = column.cast(pa.large_string()).fill_null("")
    rows = np.arange(len(column))
    pattern = "|".join(map(re.escape, sorted(special, key=len, reverse=True)))
    if not pattern or not pc.any(pc.match_substring_regex(column, pattern)).as_py():
        return column, rows, np.full(len(column), -1)
    found = [(row, part) for row, text in enumerate(column.to_pylist()) for part in _parts(text, pattern, special)]
    return (pa.array([text for _, (text, _) in found], pa.large_string()), np.array([row for row, _ in found]),
            np.array([token for _, (_, token) in found]))


def _parts(text: str, pattern: str, special: dict[str, int]) -> list[tuple[str, int]]:
    parts, done = [], 0
    for match in re.finditer(pattern, text):
        parts.append((text[done : match.start()], special[match[0]]))
        done = match.end()
    return [*parts, (text[done:], -1)]
