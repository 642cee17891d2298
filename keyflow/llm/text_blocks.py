"""Word scanning over Arrow text columns, a block of documents at a time.

Texts are read as UTF-8 bytes. Every byte above 0x7F belongs to a letter or
sign outside ASCII, so splitting on ASCII separators needs no decoding, and a
whole block is split and hashed by a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def _byte_table(is_word) -> np.ndarray:
    return np.array([is_word(b) for b in range(256)], dtype=bool)


#: Digits, letters of either case and everything outside ASCII.
ALNUM_WORDS = _byte_table(lambda b: b > 0x7F or chr(b).isalnum())
#: Everything but space, tab, line feed, vertical tab, form feed and return.
SPACED_WORDS = _byte_table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: Everything but the line feed.
LINES = _byte_table(lambda b: b != 0x0A)
#: A-Z to a-z, any other byte unchanged.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)

_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose output bits depend on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


@dataclass
class Block:
    """Consecutive rows of a text column: ``data`` holds their bytes back to
    back, row ``first + i`` spans ``bounds[i]:bounds[i + 1]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Words of a block in order: byte spans, and ``of_row`` bounds, so that
    row i has words ``of_row[i]:of_row[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    of_row: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The block row of each word."""
        return np.repeat(np.arange(len(self.of_row) - 1), np.diff(self.of_row))


def blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of whole rows of about ``max_bytes``.
    Nulls read as empty; a longer text is a block of its own."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    values = column.buffers()[2]
    data = np.frombuffer(values, dtype=np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Block(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def find_words(block: Block, word_bytes: np.ndarray) -> Words:
    """Maximal runs of ``word_bytes`` inside each row of the block."""
    inside = np.zeros(len(block.data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[block.data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = block.bounds[:-1][np.diff(block.bounds) > 0]
    starts[edges] = inside[1:-1][edges]
    lasts = block.bounds[1:][np.diff(block.bounds) > 0] - 1
    ends[lasts] = inside[1:-1][lasts]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(starts, ends, np.searchsorted(starts, block.bounds))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, equal for equal bytes wherever they stand."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    size = max(BLOCK_BYTES, 1 << (len(data)).bit_length())
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(size, _MULTIPLIER)[: len(data)], out=sums[1:])
    local = (sums[ends] - sums[starts]) * _powers(size, _INVERSE)[starts]
    return mix(local + (ends - starts).astype(np.uint64))


def hash_texts(texts: list[str]) -> np.ndarray:
    """:func:`hash_spans` of whole strings."""
    raw = [t.encode("utf-8") for t in texts]
    ends = np.cumsum([len(r) for r in raw], dtype=np.int64)
    starts = ends - np.array([len(r) for r in raw], dtype=np.int64)
    return hash_spans(np.frombuffer(b"".join(raw), dtype=np.uint8), starts, ends)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive hashes, in order; windows that
    would cross from one row to the next are for the caller to leave out."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(width):
        out *= np.uint64(_MULTIPLIER)
        out += hashes[k : k + n]
    return mix(out)


def hash_runs(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each run ``hashes[start:end]``, equal for equal runs wherever they stand."""
    size = max(1 << 16, 1 << len(hashes).bit_length())
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * _powers(size, _MULTIPLIER)[: len(hashes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(size, _INVERSE)[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Piece(Block):
    """A block whose first row may go on from the piece before it (``continues``)
    and whose last row may go on in the next one (``unfinished``)."""

    continues: bool
    unfinished: bool


def pieces(column: pa.Array, word_bytes: np.ndarray, max_bytes: int = BLOCK_BYTES) -> Iterator[Piece]:
    """:func:`blocks` for work that carries its state along a text: a text over
    ``max_bytes`` comes in several pieces, cut between words, so memory doesn't
    grow with its length (but for a single longer word)."""
    for block in blocks(column, max_bytes):
        start, size = 0, len(block.data)
        if size <= 2 * max_bytes or block.rows > 1:
            yield Piece(block.first, block.data, block.bounds, False, False)
            continue
        while start < size:
            end = min(start + max_bytes, size)
            while end < size:
                gaps = np.flatnonzero(~word_bytes[block.data[end : end + max_bytes]])
                end = min(end + max_bytes, size) if not len(gaps) else end + int(gaps[0]) + 1
                if len(gaps):
                    break
            yield Piece(block.first, block.data[start:end], np.array([0, end - start]), start > 0, end < size)
            start = end
