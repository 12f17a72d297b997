"""Word and shingle hashes computed on whole Arrow text buffers.

A word is a run of bytes other than ASCII white space. Hashes are 64-bit and the
same in every process: a polynomial over the word's bytes, mixed at the end.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

#: Words in a shingle.
SHINGLE = 5
#: Bytes of text hashed at once; a longer document makes a block of its own.
BLOCK_BYTES = 1 << 19

_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_RANDOM = np.random.Generator(np.random.PCG64(20_240_501)).integers(0, 1 << 64, 512, np.uint64)
_BYTE = _RANDOM[:256]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class _Tables:
    """Powers of the base and of its inverse, as long as the longest block so far."""

    up = _powers(_BASE, BLOCK_BYTES)
    down = _powers(_INVERSE, BLOCK_BYTES)

    @classmethod
    def grow(cls, count: int) -> None:
        if count > len(cls.up):
            cls.up, cls.down = _powers(_BASE, count), _powers(_INVERSE, count)


def mix(values: np.ndarray) -> np.ndarray:
    """Finaliser that spreads every input bit over all output bits."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into blocks: first row, bytes, and ends (n + 1, from 0) of its rows. Nulls are empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + BLOCK_BYTES, "right")) - 1)
        yield row, raw[ends[row]:ends[last]], ends[row:last + 1] - ends[row]
        row = last


def word_spans(inside: np.ndarray, ends: np.ndarray,
               breaks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of ``inside`` bytes, none across rows, and each row's first run (n + 1, from 0).

    Runs also end at the positions in ``breaks``.
    """
    if not len(inside):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(ends), np.int64)
    cut = np.zeros(len(inside) + 1, bool)
    cut[ends] = True
    if breaks is not None:
        cut[breaks] = True
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:-1]
    stops[:-1] &= ~inside[1:] | cut[1:-1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return starts, stops, np.searchsorted(starts, ends)


class SpanHasher:
    """Hashes of any spans of one block's bytes."""

    def __init__(self, data: np.ndarray):
        _Tables.grow(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * _Tables.up[:len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix((self.sums[stops] - self.sums[starts]) * _Tables.down[starts])


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end byte of every word of a block, and each row's first word (n + 1, from 0)."""
    starts, stops, first = word_spans(~_WHITE[data], ends)
    return SpanHasher(data)(starts, stops), starts, stops, first


def shingle_hashes(words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """Hash of every run of ``size`` words; a shorter text with words is a single shingle."""
    size = min(size, len(words))
    if not size:
        return words
    count = len(words) - size + 1
    total = words[:count].copy()
    for i in range(1, size):
        total *= np.uint64(_BASE)
        total += words[i:i + count]
    return mix(total)


def text_shingles(column: pa.Array, size: int = SHINGLE) -> Iterator[np.ndarray]:
    """Shingle hashes of each text in turn, in text order and with repeats."""
    for _, data, ends in text_blocks(column):
        words, _, _, first = word_hashes(data, ends)
        for start, end in zip(first[:-1], first[1:], strict=True):
            yield shingle_hashes(words[start:end], size)


_LETTER = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

#: Scripts written without spaces: Thai and Lao, Burmese, Khmer, Tai, kana, Bopomofo, Han and Yi.
_UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF), (0x1A20, 0x1AAF), (0x2E80, 0x2FDF),
             (0x3005, 0x3007), (0x3021, 0x312F), (0x31A0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0xA4CF), (0xA9E0, 0xA9FF),
             (0xAA60, 0xAADF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x1AFF0, 0x1B16F), (0x20000, 0x3FFFF))
#: Invisible characters within words: soft hyphen, and the joiners of Persian and Indic scripts.
_JOINERS = (0x00AD, 0x200C, 0x200D)
_BETWEEN, _WORD, _MARK, _ALONE, _ALONE_MARK = range(5)


@cache
def _kinds() -> np.ndarray:
    """Part that each character beyond ASCII plays in tokens."""
    groups = "".join(unicodedata.category(chr(i))[0] for i in range(0x110000)).encode()
    groups = np.frombuffer(groups, np.uint8)
    kinds = np.where(np.isin(groups, list(b"LN")), _WORD, np.where(groups == ord("M"), _MARK, _BETWEEN)).astype(np.uint8)
    for low, high in _UNSPACED:
        part, letters = kinds[low:high + 1], groups[low:high + 1] == ord("L")
        part[letters] = _ALONE
        part[part == _MARK] = _ALONE_MARK
    kinds[0x3007] = _ALONE  # the Han zero counts as a number
    kinds[list(_JOINERS)] = _MARK
    return kinds


def _split_scripts(data: np.ndarray, inside: np.ndarray) -> np.ndarray | None:
    """Take punctuation beyond ASCII out of ``inside``; gives where tokens of scripts without spaces begin and end."""
    lead = np.flatnonzero(data >= 0xC0)
    if not len(lead):
        return None
    head = data[lead]
    size = 2 + (head >= 0xE0) + (head >= 0xF0)
    code = head.astype(np.int32) & (0x7F >> size)
    for i in range(1, 4):
        more = size > i
        code[more] = code[more] << 6 | data[lead[more] + i] & 0x3F
    kind = _kinds()[code]
    between = kind == _BETWEEN
    for i in range(4):
        inside[lead[between & (size > i)] + i] = False
    alone, after = kind >= _ALONE, lead + size
    marked = np.zeros(len(lead), bool)  # a mark follows and belongs to the same token
    marked[:-1] = (after[:-1] == lead[1:]) & ((kind[1:] == _MARK) | (kind[1:] == _ALONE_MARK))
    return np.concatenate((lead[kind == _ALONE], after[alone & ~marked]))


def token_spans(data: np.ndarray, ends: np.ndarray) -> tuple[SpanHasher, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of a block without punctuation, and a hasher that ignores the case of A to Z.

    A token is a run of letters, digits and their marks. In scripts written
    without spaces, each letter with its marks is a token. Gives the hasher,
    starts, ends and each row's first token.
    """
    inside = _LETTER[data]
    starts, stops, first = word_spans(inside, ends, _split_scripts(data, inside))
    return SpanHasher(_LOWER[data]), starts, stops, first
