"""Pack documents into training sequences of one length with little padding.

Each document is tokenised and closed with an end token. Whole windows are cut off its front and
become sequences of their own; the rest is cut into short pieces. Multiway Karmarkar-Karp
differencing shares out the pieces of some hundred windows at a time: it keeps partial partitions,
always takes the two whose windows differ most, and joins them fullest window to emptiest, so that
the differences cancel. If a window exceeds the capacity, the pieces are shared out again over
more windows. Everything happens inside the input partition; no token is shuffled."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from obskit.llm.words import utf8

WINDOW = 2048
END_ID = 1
#: Longest piece of a document's rest. Short pieces even out better.
PIECE = 512
#: Windows whose pieces are shared out together.
GROUP = 128
#: Word forms of which a Python worker remembers the ids.
KNOWN_WORDS = 1_000_000

_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document: `ids` (little-endian unsigned 32-bit token ids), where it
    starts in the document, and its sequence and place there.

    `tokenizer` is the content of a tokenizers JSON file whose tokens never span white space.
    Null and empty texts give the end token alone; repeated rows are packed each time; a null
    doc_id is kept. Other columns are ignored. An empty table gives no rows."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _word_ids(tokenizer)
        end = np.uint32(end_id).astype("<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 32
        waiting, tokens = [], 0
        for batch in batches:
            done = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = ids_of.encode(text) + end
                n = len(ids) // 4
                whole = n - n % window
                for start in range(0, whole, window):
                    done.append((doc_id, start, window, ids[4 * start : 4 * (start + window)], n, sequence, 0))
                    sequence += 1
                for start in range(whole, n, PIECE):
                    length = min(PIECE, n - start)
                    waiting.append((doc_id, start, length, ids[4 * start : 4 * (start + length)], n))
                    tokens += length
                while tokens >= 2 * GROUP * window:
                    upto, taken = 0, 0
                    while taken < GROUP * window:
                        taken += waiting[upto][2]
                        upto += 1
                    placed, sequence = _place(waiting[:upto], window, sequence)
                    waiting, tokens = waiting[upto:], tokens - taken
                    done += placed
                if len(done) > 4096:
                    yield _batch(done)
                    done = []
            if done:
                yield _batch(done)
        if waiting:
            yield _batch(_place(waiting, window, sequence)[0])

    return rows.mapInArrow(pack, _SCHEMA)


def balanced_windows(lengths: list[int], capacity: int) -> np.ndarray:
    """The window of each piece, so that no window holds more than `capacity`."""
    count = max(1, -(-sum(lengths) // capacity))
    while True:
        windows, fullest = _difference(lengths, count)
        if fullest <= capacity:
            return windows
        count += max(1, count // 200)


def _difference(lengths: list[int], count: int) -> tuple[np.ndarray, int]:
    """Multiway differencing: the window of each piece, and the fullest window's sum."""
    parts: list[tuple] = []
    heap = []
    for i, length in enumerate(lengths):
        sums = np.zeros(count, np.int64)
        sums[0] = length
        parts.append((sums,))
        heap.append((-length, i))
    heapq.heapify(heap)
    while len(heap) > 1:
        left, right = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        sums = parts[left][0] + parts[right][0][::-1]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        parts[left], parts[right] = parts[left][1:], parts[right][1:]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), len(parts)))
        parts.append((sums, left, right, order))
    fullest = int(parts[heap[0][1]][0][0])
    windows = np.zeros(len(lengths), np.int64)
    places = {heap[0][1]: np.arange(count)}
    parts[heap[0][1]] = parts[heap[0][1]][1:]
    for i in range(len(parts) - 1, -1, -1):
        place = places.pop(i)
        if i < len(lengths):
            windows[i] = place[0]
        else:
            left, right, order = parts[i]
            before = np.empty(count, np.int64)
            before[order] = place
            places[left], places[right] = before, before[::-1]
    return windows, fullest


def _place(pieces: list[tuple], window: int, sequence: int) -> tuple[list[tuple], int]:
    windows = balanced_windows([x[2] for x in pieces], window)
    used = {w: i for i, w in enumerate(dict.fromkeys(windows.tolist()))}
    filled = [0] * len(used)
    placed = []
    for piece, w in zip(pieces, windows.tolist()):
        placed.append((*piece, sequence + used[w], filled[used[w]]))
        filled[used[w]] += piece[2]
    return placed, sequence + len(used)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    long = pa.int64()
    kinds = (long, long, long, pa.binary(), long, long, long)
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names=names)


class _WordIds(dict):
    """The ids of each lower-cased word, as bytes; filled as words appear."""

    def __init__(self, tokenizer: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)

    def encode(self, text: bytes) -> bytes:
        if b"<|" in text:  # special tokens are found in the text as it stands
            return self._ids(text)
        return b"".join(map(self.__getitem__, text.lower().split()))

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(b".,!?")
        # Letters and a run of punctuation are tokenised apart, so the stem's ids can be reused.
        if stem and len(stem) < len(word) and stem.decode().isalpha():
            ids = self[stem] + self[word[len(stem) :]]
        else:
            ids = self._ids(word)
        if len(self) < KNOWN_WORDS:
            self[word] = ids
        return ids

    def _ids(self, text: bytes) -> bytes:
        return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def _word_ids(tokenizer: str) -> _WordIds:
    """One per Python worker, so that later tasks know the words of earlier ones."""
    return _WordIds(tokenizer)
