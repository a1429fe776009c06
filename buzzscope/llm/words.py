"""Words of whole text columns as numpy arrays.

A column of an Arrow batch is one run of UTF-8 bytes.  Words are found and
hashed over that run at once, not document by document, so short texts cost
no more per byte than long ones.  All separators are ASCII, so bytes of
longer UTF-8 characters never split a word wrongly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _kept(separators: list[range]) -> np.ndarray:
    kept = np.ones(256, dtype=bool)
    for codes in separators:
        kept[codes.start : codes.stop] = False
    return kept


#: Letters and digits, and every character beyond ASCII, after lower-casing.
ALNUM = _kept([range(0x00, 0x30), range(0x3A, 0x61), range(0x7B, 0x80)])
#: Everything but ASCII white space.
SOLID = _kept([range(0x09, 0x0E), range(0x20, 0x21)])


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values: every input bit reaches every
    output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
BYTE_STEP = np.uint64(0x2545F4914F6CDD1D)
WORD_STEP = np.uint64(0xD6E8FEB86659FD93)


def _powers(step: np.uint64, n: int) -> np.ndarray:
    out = np.full(max(n, 1), step, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


@dataclass
class Words:
    """The words of several documents: word i is ``text[start[i]:end[i]]``
    (lower-cased bytes) with hash ``hashes[i]``; document d has the words
    ``first[d]`` to ``first[d + 1]``."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def joined(self, begin: int, stop: int) -> bytes:
        """The words from ``begin`` to ``stop`` with one space between them."""
        return b" ".join(self.text[self.start[i] : self.end[i]].tobytes() for i in range(begin, stop))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its offsets; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch, texts: pa.Array | None = None, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` whose ``texts`` (its column text where not given)
    hold about ``limit`` bytes, at least one row each, so that memory does not
    grow with the rows of a batch."""
    if not batch.num_rows:
        return
    _, offsets = text_bytes(batch.column("text") if texts is None else texts)
    begin = 0
    while begin < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[begin] + limit, side="right")) - 1
        stop = min(max(stop, begin + 1), batch.num_rows)
        yield batch.slice(begin, stop - begin)
        begin = stop


def words(column: pa.Array, kept: np.ndarray = ALNUM) -> Words:
    """Find and hash the words of a column; ``kept`` says which bytes, after
    A-Z are lower-cased, belong to words."""
    data, offsets = text_bytes(column)
    text = LOWER[data]
    inside = kept[text]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    fresh = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[fresh] = inside[fresh]
    start = np.flatnonzero(begins)
    places = np.flatnonzero(inside)
    if not len(start):
        none = np.zeros(0, dtype=np.int64)
        return Words(text, none, none, none.astype(np.uint64), np.zeros(len(offsets), dtype=np.int64))
    heads = np.searchsorted(places, start)
    lengths = np.diff(np.append(heads, len(places)))
    within = np.arange(len(places)) - np.repeat(heads, lengths)
    terms = BYTE_VALUES[text[places]] * _powers(BYTE_STEP, int(lengths.max()))[within]
    hashes = mixed(np.add.reduceat(terms, heads))
    return Words(text, start, start + lengths, hashes, np.searchsorted(start, offsets))


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and for each the place of its
    first word.  A run never crosses documents; a document with fewer words,
    but not none, is one run."""
    n = len(found.hashes)
    counts = np.diff(found.first)
    left = np.repeat(found.first[1:], counts) - np.arange(n)
    powers = _powers(WORD_STEP, size + 1)
    sums = np.zeros(n, dtype=np.uint64)
    for k in range(min(size, n)):
        sums[: n - k] += np.where(left[: n - k] > k, found.hashes[k:] * powers[k], np.uint64(0))
    short = (counts > 0) & (counts < size)
    whole = left >= size
    whole[found.first[:-1][short]] = True
    at = np.flatnonzero(whole)
    return mixed(sums[at] + np.minimum(left[at], size).astype(np.uint64)), at


def distinct(hashes: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    hashes = np.sort(hashes)
    return hashes[np.append(True, hashes[1:] != hashes[:-1])] if len(hashes) else hashes


def shingle_sets(column: pa.Array, size: int, kept: np.ndarray) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``size`` words."""
    found = words(column, kept)
    hashes, at = windows(found, size)
    edges = np.searchsorted(at, found.first)
    return [distinct(hashes[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
