"""Sets of word shingles as 64-bit hashes, computed for whole Arrow batches of texts at a time.

Words are runs of characters other than the six ASCII white-space characters; A-Z count as a-z.
A text with fewer words than a shingle has one shingle, its whole sequence of words. A text
without words, or a missing one, has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORDS = 5
#: Bytes hashed at a time, so that working memory does not follow the size of a batch.
PIECE = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.default_rng(20_011).integers(0, 2**64, 256, np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the result depends on every bit of the value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word of the bytes, which must not begin or end inside a word."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    forward, back = _powers(_BASE, len(data)), _powers(pow(_BASE, -1, 2**64), len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * forward, out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * back[starts])


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and where each text's words begin and end in them."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: offsets[-1]]
    hashes, bounds = [np.empty(0, np.uint64)], np.zeros(len(texts) + 1, np.int64)
    first, done = 0, 0
    while first < len(texts):
        # as many whole texts as fit a piece; a longer one goes alone, cut at white space
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PIECE, "right")) - 1)
        at, end = int(offsets[first]), int(offsets[last])
        while at < end:
            cut = end
            if end - at > PIECE:
                spaces = np.flatnonzero(_SPACE[data[at + PIECE : end]])
                cut = at + PIECE + int(spaces[0]) if len(spaces) else end
            piece = data[at:cut]
            if last - first > 1:
                piece, at_text = _parted(piece, offsets[first : last + 1] - at)
            starts, found = _word_hashes(piece)
            if last - first > 1:
                bounds[first + 1 : last + 1] = done + np.searchsorted(starts, at_text[1:])
            hashes.append(found)
            done += len(found)
            at = cut
        bounds[last] = done
        if last - first > 1 and end == int(offsets[first]):
            bounds[first + 1 : last] = done
        first = last
    return np.concatenate(hashes), bounds


def _parted(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with a space after each, so that no word reaches into the next, and their new offsets."""
    return np.insert(data, offsets[1:], 32), offsets + np.arange(len(offsets))


def shingle_sets(texts: pa.Array, words: int = WORDS) -> Iterator[np.ndarray]:
    """Each text's set of shingles as a sorted array of different hashes."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + 2 * PIECE)))
        yield from _sets(texts.slice(first, last - first), words)
        first = last


def _sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    hashes, bounds = words_of(texts)
    joined = hashes.copy()
    for k in range(1, words):
        joined = joined[:-1] * _STEP + hashes[k:] if len(joined) > 1 else joined[:0]
    joined = mix(joined)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - start >= words:
            found = np.sort(joined[start : end - words + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        elif end > start:
            whole = np.uint64(end - start)
            with np.errstate(over="ignore"):
                for x in hashes[start:end]:
                    whole = whole * _STEP + x
            yield mix(np.array([whole], np.uint64))
        else:
            yield joined[:0]
