"""Hashes of lines of text: keys under which similar lines meet, and sketches that rule out unlike ones.

All lines of a batch are hashed together, word by word, in numpy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Word groups that serve as keys of a line, those with the smallest hashes.
KEYS = 10
# Lines of at most so many words are keyed by word pairs as well, and of at most so many by groups of letters.
PAIRED, LETTERED = 12, 4
KEY_BITS, WEIGHT_BITS = 40, 3
# Lines of at most so many characters are sketched by their letters, longer ones by their words.
SHORT = 80
# Bits of 128 in which the word sketches of two lines differ at least if they count as unlike.
UNLIKE = 50
SPACE = 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Well spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTES = mixed(np.arange(1, 257, dtype=np.uint64))
BYTES[SPACE] = 0
PLACES = mixed(np.arange(1001, 1005, dtype=np.uint64)) | np.uint64(1)


def _bytes(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all lines, and where each line starts, with the end as last."""
    lines = lines.cast(pa.large_string())
    at = np.frombuffer(lines.buffers()[1], np.int64)[lines.offset:lines.offset + len(lines) + 1]
    return np.frombuffer(lines.buffers()[2], np.uint8)[at[0]:at[-1]], at - at[0]


def _hashed(data: np.ndarray, edges: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the pieces of ``data`` that start where ``first`` is set, and each line's number of them."""
    starts = np.flatnonzero(first)
    lengths = np.diff(np.r_[starts, len(data)])
    power = np.r_[np.uint64(1), np.full(lengths.max(), 0x9E3779B97F4A7C15, np.uint64)].cumprod(dtype=np.uint64)
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    return mixed(np.add.reduceat(BYTES[data] * power[place], starts)), np.diff(np.searchsorted(starts, edges))


def _grouped(hashes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(line, hash) of each ``size`` consecutive pieces of a line; of all its pieces if it has fewer."""
    line = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(counts.cumsum(), counts) - np.arange(len(hashes))
    own = np.zeros(len(hashes), np.uint64)
    for j in range(size):
        own[:len(own) - j] += np.where(left[:len(own) - j] > j, hashes[j:] * PLACES[j], np.uint64(0))
    whole = left >= np.minimum(size, counts[line])
    return line[whole], mixed(own[whole])


def _packed(line: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Different (line, hash) pairs in order, the line in the upper 24 bits of a number."""
    packed = np.sort(line.astype(np.uint64) << np.uint64(KEY_BITS) | hashes >> np.uint64(64 - KEY_BITS))
    return packed[np.r_[True, packed[1:] != packed[:-1]]]


def line_sketches(lines: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(line, key) arrays, and each line's length and sketch, for lines of single-spaced words, none empty.

    The smallest hashes of a line's groups of three words are the same in a line that shares
    most groups, wherever words were changed, added or dropped. Short lines have few such
    groups, so all their word pairs count too, and the groups of four letters of the shortest."""
    data, edges = _bytes(lines)
    first = np.r_[True, data[:-1] == SPACE]
    first[edges[:-1]] = True
    words, counts = _hashed(data, edges, first)
    threes = _packed(*_grouped(words, counts, 3))
    owner = (threes >> np.uint64(KEY_BITS)).astype(np.int64)
    rank = np.arange(len(threes)) - np.searchsorted(owner, np.arange(len(lines)))[owner]
    keys = [threes[rank < KEYS]]
    line, pairs = _grouped(words, counts, 2)
    short = counts[line] <= PAIRED
    if short.any():
        keys.append(_packed(line[short], pairs[short]))
    few = np.flatnonzero(counts <= LETTERED)
    if len(few):
        own, ends = _bytes(lines.take(pa.array(few)))
        line, letters = _grouped(*_hashed(own, ends, own & 0xC0 != 0x80), 4)
        keys.append(_packed(few[line], letters))
    keys = np.unique(np.concatenate(keys))

    starts = data & 0xC0 != 0x80
    sizes = np.add.reduceat(starts, edges[:-1], dtype=np.int64)
    sketches = _word_sketches(words, np.diff(np.r_[np.flatnonzero(first), len(data)]), counts)
    brief = np.repeat(sizes <= SHORT, np.diff(edges)) & starts
    if brief.any():
        line = np.repeat(np.arange(len(lines)), np.diff(edges))[brief]
        letters = np.bincount(line * 32 + (data[brief] & 31), minlength=32 * len(lines)).reshape(-1, 32)
        letters = np.minimum(letters, 15).astype(np.uint8)
        own = np.ascontiguousarray(letters[:, :16] | letters[:, 16:] << 4).view(np.uint64)
        sketches = np.where((sizes <= SHORT)[:, None], own, sketches)
    return (keys >> np.uint64(KEY_BITS)).astype(np.int64), keys & np.uint64(2**KEY_BITS - 1), sizes, sketches


def _word_sketches(words: np.ndarray, lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A SimHash of 128 bits for each line, over its different words; long words, which tell more, weigh more."""
    weights = np.clip(lengths - 2, 1, 2**WEIGHT_BITS - 1).astype(np.uint64)
    line = np.repeat(np.arange(len(counts)), counts)
    words = _packed(line, words & ~np.uint64((1 << 64 - KEY_BITS + WEIGHT_BITS) - 1) | weights << np.uint64(64 - KEY_BITS))
    starts = np.searchsorted(words >> np.uint64(KEY_BITS), np.arange(len(counts), dtype=np.uint64))
    weights = (words & np.uint64(2**WEIGHT_BITS - 1)).astype(np.uint8)
    words = words & np.uint64(2**KEY_BITS - 1)
    hashes = np.stack([mixed(words + np.uint64(seed)) for seed in (1 << 50, 1 << 51)], axis=1)
    bits = np.unpackbits(hashes.view(np.uint8), axis=1) * weights[:, None]
    half = np.add.reduceat(weights, starts, dtype=np.int64)[:, None]
    ones = np.array([bits[a:b].sum(axis=0, dtype=np.int64) for a, b in zip(starts, np.r_[starts[1:], len(words)])])
    return np.packbits(2 * ones > half, axis=1).view(np.uint64)


def may_be_similar(sizes: np.ndarray, sketches: np.ndarray, a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """Which of the lines ``a[i]`` and ``b[i]`` may have an edit similarity of ``least``.

    An edit changes one letter's count by one or two letters' counts by one each, so short lines are only ruled out for certain.
    A short and a long line are told apart by their lengths alone."""
    longer = np.maximum(sizes[a], sizes[b])
    may = np.minimum(sizes[a], sizes[b]) >= longer * least - 1e-9
    long = np.flatnonzero(may & (np.minimum(sizes[a], sizes[b]) > SHORT))
    may[long] = np.bitwise_count(sketches[a[long]] ^ sketches[b[long]]).sum(axis=1) < UNLIKE
    short = np.flatnonzero(may & (longer <= SHORT))
    letters = np.ascontiguousarray(sketches).view(np.uint8)
    letters = np.concatenate([letters & 15, letters >> 4], axis=1).astype(np.int8)
    more = letters[a[short]] - letters[b[short]]
    edits = np.maximum(np.maximum(more, 0).sum(axis=1), np.maximum(-more, 0).sum(axis=1))
    may[short] = edits <= longer[short] * (1 - least) + 1e-9
    return may
