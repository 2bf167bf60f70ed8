"""Words of Arrow texts as 64-bit hashes, without a Python object per word.

A word is a run of ASCII letters, digits, underscores and non-ASCII characters
other than punctuation, white space, and signs of mathematics and currency;
case is folded.  In scripts written without spaces each character is a word.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT_BYTES = 1 << 20
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*b"0123456789_abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = True
_IN_WORD[128:] = True
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(1 << 16, _MULTIPLIER))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end and the n + 1 bounds of each text;
    a null text is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


@cache
def _breaks() -> str:
    """A pattern of the non-ASCII characters that end a word, and of those that
    are a word each, as its group."""
    ends = {"Pc", "Pd", "Ps", "Pe", "Pi", "Pf", "Po", "Zs", "Zl", "Zp", "Sm", "Sc"}
    marks = [c for c in range(128, sys.maxunicode + 1) if unicodedata.category(chr(c)) in ends]
    marks += [0x85, 0x200B, 0xFEFF]  # next line, and spaces without width
    alone = "".join(rf"\p{{{script}}}" for script in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))
    return "[" + "".join(rf"\x{{{c:X}}}" for c in marks) + f"]|([{alone}])"


def spaced(texts: pa.Array) -> pa.Array:
    """Texts whose words are apart by ASCII characters alone."""
    if pc.all(pc.string_is_ascii(texts), min_count=0).as_py():
        return texts
    return pc.replace_substring_regex(texts, _breaks(), r" \1 ")


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the n + 1 bounds of each text's words."""
    data, bounds = text_bytes(spaced(pc.utf8_lower(texts)))
    hashes, places = [], []
    low, size = 0, SEGMENT_BYTES
    while low < len(data):
        part = data[low : low + size]
        inside = _IN_WORD[part]
        if low + size < len(data):
            gaps = np.flatnonzero(~inside)
            if not len(gaps):  # a word longer than the segment
                size *= 2
                continue
            part, inside = part[: gaps[-1] + 1], inside[: gaps[-1] + 1]
        fresh = inside.copy()
        fresh[1:] &= ~inside[:-1]
        starts_here = bounds[np.searchsorted(bounds, low) : np.searchsorted(bounds, low + len(part))] - low
        fresh[starts_here] = inside[starts_here]  # texts lie end to end: a word never spans two
        letters = part[inside].astype(np.uint64) + np.uint64(1)
        first = np.flatnonzero(fresh[inside])
        if len(first):
            place = np.arange(len(letters)) - np.repeat(first, np.diff(first, append=len(letters)))
            hashes.append(mix(np.add.reduceat(letters * _POWERS[place & 0xFFFF], first)))
            places.append(np.flatnonzero(fresh) + low)
        low, size = low + len(part), SEGMENT_BYTES
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), bounds)


def combine(parts: list[np.ndarray]) -> np.ndarray:
    """One hash for each ordered tuple of hashes."""
    total = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        total = total * _MULTIPLIER + part
    return mix(total)


def word_grams(hashes: np.ndarray, bounds: np.ndarray, n: int, skip: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``n`` words, with ``skip`` words left out
    between the neighbours of a run, and the bounds of each text's runs."""
    reach = (n - 1) * (skip + 1)
    count = len(hashes) - reach
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    grams = combine([hashes[k * (skip + 1) : k * (skip + 1) + count] for k in range(n)])
    whole = np.ones(len(hashes), bool)
    ends = np.repeat(bounds[1:], reach) - np.tile(np.arange(1, reach + 1), len(bounds) - 1)
    whole[ends[ends >= 0]] = False
    before = np.concatenate([[0], np.cumsum(whole)])
    return grams[whole[:count]], before[bounds]
