"""Word n-grams of many texts at once, each distinct one worked on once per batch.

A word is a run of the digits, the letters a-z and all characters outside ASCII; A-Z count as a-z. An n-gram's text is its words,
joined by one space."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from obskit.llm.words import text_bytes

#: The longest n-grams, and the words that are worked on together.
LONGEST = 3
WORDS = 1 << 14
_U = np.uint64
_NONE = np.uint32(0xFFFFFFFF)

_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def ngram_buckets(column: pa.Array, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """All n-grams of a binary column in parts: `bucket` and `count` of each distinct n-gram of the part, and for
    each occurrence its text's index and the n-gram's place in both.

    Texts of any length are cut into parts of WORDS words, and no n-gram is lost or counted twice at a cut."""
    data, offsets = text_bytes(column)
    inside = _IN_WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | np.append(True, ~inside[:-1])[: len(data)]))
    ends = np.flatnonzero(inside & (edge[1:] | np.append(~inside[1:], True)[: len(data)])) + 1
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets)))
    for new in range(0, len(starts), WORDS):
        # The last words of the part before stand in front, so that n-grams across the cut are whole.
        part = slice(max(0, new - LONGEST + 1), new + WORDS)
        begin, end = starts[part][0], ends[part][-1]
        letters = _LOWER[data[begin:end][inside[begin:end]]]
        lengths = ends[part] - starts[part]
        words = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(np.append(0, np.cumsum(lengths)).astype(np.int32)), pa.py_buffer(letters)])
        words = words.dictionary_encode()
        spelling, ends_at = text_bytes(words.dictionary)
        spelling, ends_at = spelling.tobytes(), ends_at.tolist()
        spelling = [spelling[i:j] for i, j in zip(ends_at, ends_at[1:])]
        yield _part(words.indices.to_numpy().astype(np.uint32), spelling, text[part], new - max(0, new - LONGEST + 1), buckets)


def _part(words: np.ndarray, spelling: list[bytes], text: np.ndarray, skip: int, buckets: int) -> tuple[np.ndarray, ...]:
    """`skip` words at the start end no n-gram of this part."""
    grams, texts = [], []
    for n in range(1, LONGEST + 1):
        last = np.arange(max(skip, n - 1), len(words))
        last = last[text[last] == text[last - n + 1]]
        gram = np.full((len(last), LONGEST), _NONE)
        for i in range(n):
            gram[:, i] = words[last - n + 1 + i]
        grams.append(gram)
        texts.append(text[last])
    gram = np.concatenate(grams)
    slot, owner = intern(gram)
    used = np.flatnonzero(owner >= 0)
    place = np.zeros(len(owner), np.int64)
    place[used] = np.arange(len(used))
    place = place[slot]
    crc = _checksums(gram[owner[used]], spelling)
    return (crc % np.uint32(buckets)).astype(np.int64), np.bincount(place, minlength=len(used)), np.concatenate(texts), place


def intern(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put all rows into an open-addressed table, equal ones into one slot.

    Returns each row's slot, and for each slot one of its rows, or -1. A row starts at the slot of its xxhash64 and goes on
    to the next one as long as the slot's row has other bytes."""
    size = 1 << max(4, (2 * len(gram)).bit_length())
    owner = np.full(size, -1, np.int64)
    slot = (xxhash64(gram) & _U(size - 1)).astype(np.int64)
    left = np.arange(len(gram))
    front, back = gram[:, 0] | gram[:, 1].astype(_U) << _U(32), gram[:, 2]
    while len(left):
        at = slot[left]
        free = owner[at] < 0
        owner[at[free]] = left[free]
        held = owner[at]
        left = left[(front[held] != front[left]) | (back[held] != back[left])]
        slot[left] = (slot[left] + 1) & (size - 1)
    return slot, owner


_P1, _P2, _P3, _P4, _P5 = map(_U, (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return x << _U(bits) | x >> _U(64 - bits)


def xxhash64(rows: np.ndarray) -> np.ndarray:
    """The xxhash64 (seed 0) of the bytes of each row of three 32-bit numbers."""
    rows = rows.astype(_U)
    with np.errstate(over="ignore"):
        x = _P5 + _U(12)
        x = x ^ _turned((rows[:, 0] | rows[:, 1] << _U(32)) * _P2, 31) * _P1
        x = _turned(x, 27) * _P1 + _P4
        x = _turned(x ^ rows[:, 2] * _P1, 23) * _P2 + _P3
        x = (x ^ x >> _U(33)) * _P2
        x = (x ^ x >> _U(29)) * _P3
        return x ^ x >> _U(32)


def _followed(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


def _zeros() -> np.ndarray:
    """Tables that change a text's CRC-32 into its part in the CRC-32 of a longer text: [n] for n bytes more.

    That change is linear, so it is looked up byte by byte."""
    one = np.array([[zlib.crc32(b"\0", b << 8 * i) ^ zlib.crc32(b"\0") for b in range(256)] for i in range(4)], np.uint32)
    tables = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(63):
        tables.append(_followed(one, tables[-1]))
    return np.stack(tables)


_ZEROS = _zeros()


def _before(crc: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What texts with these checksums add to the checksums of texts that go on for `length` bytes."""
    crc, left = crc.copy(), np.arange(len(crc))
    while len(left):
        at, x = np.minimum(length[left], len(_ZEROS) - 1) * 1024, crc[left]
        table = _ZEROS.reshape(-1)
        crc[left] = table[at + (x & 255)] ^ table[at + 256 + (x >> 8 & 255)] ^ table[at + 512 + (x >> 16 & 255)] ^ table[at + 768 + (x >> 24)]
        length = length - len(_ZEROS) + 1
        left = left[length[left] > 0]
    return crc


def _checksums(gram: np.ndarray, spelling: list[bytes]) -> np.ndarray:
    """The CRC-32 of each n-gram's text, put together from those of its words."""
    size = np.fromiter(map(len, spelling), np.int64, len(spelling))
    alone = np.fromiter(map(zlib.crc32, spelling), np.uint32, len(spelling))
    after = alone ^ _before(np.full(len(spelling), zlib.crc32(b" "), np.uint32), size)
    crc = alone[gram[:, 0]]
    for i in range(1, LONGEST):
        more = np.flatnonzero(gram[:, i] != _NONE)
        word = gram[more, i]
        crc[more] = _before(crc[more], size[word] + 1) ^ after[word]
    return crc
