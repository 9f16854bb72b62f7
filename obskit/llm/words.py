"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

A word is a run of bytes other than the space and \\x09-\\x0D; letters A-Z count as a-z."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

_BLOCK = 1 << 18
_U = np.uint64


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    x = (x ^ (x >> _U(33))) * _U(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> _U(33))) * _U(0xC4CEB9FE1A85EC53)
    return x ^ (x >> _U(33))


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_VALUE = mixed(np.arange(1, 257, dtype=_U) * _U(0x9E3779B97F4A7C15))
_VALUE[_SPACE] = 0
_VALUE[ord("A") : ord("Z") + 1] = _VALUE[ord("a") : ord("z") + 1]


def utf8(text: str | Column) -> Column:
    """The text's bytes, which `text_bytes` reads without a copy; a null text counts as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary Arrow column, and where each value starts (one more than values)."""
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and the index of each text's first word (one more than texts).

    Works in blocks that end between words, so one very long text needs little more memory than
    its bytes and its hashes."""
    space = _SPACE[data]
    first = np.zeros(len(data), bool)
    if len(data):
        first[1:] = space[:-1]
        first[offsets[:-1][offsets[:-1] < len(data)]] = True
        first &= ~space
    starts = np.flatnonzero(first)
    hashes = np.empty(len(starts), _U)
    done = 0
    while done < len(starts):
        upto = max(done + 1, int(np.searchsorted(starts, starts[done] + _BLOCK)))
        begin, end = starts[done], starts[upto] if upto < len(starts) else len(data)
        up, down = _powers(1 << int(end - begin).bit_length())
        at = starts[done:upto] - begin
        # Each byte counts by its place in the block; the second factor makes that its place in the word.
        hashes[done:upto] = np.add.reduceat(_VALUE[data[begin:end]] * up[: end - begin], at) * down[at]
        done = upto
    return mixed(hashes), np.searchsorted(starts, offsets)


@lru_cache(maxsize=4)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    base = 0x9E3779B97F4A7C15
    up, down = (np.cumprod(np.append(_U(1), np.full(count - 1, x, _U)), dtype=_U) for x in (base, pow(base, -1, 1 << 64)))
    return up, down
