"""Patched frame-of-reference blocks for integers, with an index of block starts.

Layout, all little-endian:

    magic           4 bytes, "PFR1"
    count           8 bytes, number of integers
    outliers        8 bytes, number of outliers in all blocks
    for each block of 256 integers:
      least         8 bytes, the smallest integer
    for each block:
      width         1 byte, bits for each difference from the smallest
    for each block:
      patches       1 byte, number of outliers
    for each outlier, block by block:
      place         1 byte, its place in the block
    for each outlier, block by block:
      difference    8 bytes, its full difference
    packed bits     32 * width bytes for each block

The sizes in the index give the start of every block, so a reader can unpack
any span of integers alone.  The last block is filled up with its last integer.
"""

from __future__ import annotations

import struct

import numpy as np

BLOCK = 256
MAGIC = b"PFR1"
_HEAD = struct.Struct("<4sQQ")


def _bits(values: np.ndarray) -> np.ndarray:
    """Bit length of unsigned integers."""
    out = np.zeros(len(values), np.int64)
    for step in (32, 16, 8, 4, 2, 1):
        high = values >> np.uint64(step) > 0
        out += step * high
        values = np.where(high, values >> np.uint64(step), values)
    return out + (values > 0)


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Pack blocks of integers below 2**width; each 64 integers fill ``width`` words."""
    lanes = np.ascontiguousarray(values.reshape(-1, 64).T)
    words = np.zeros((width, lanes.shape[1]), np.uint64)
    for i, lane in enumerate(lanes):
        word, shift = divmod(i * width, 64)
        words[word] |= lane << np.uint64(shift)
        if shift + width > 64:
            words[word + 1] |= lane >> np.uint64(64 - shift)
    return words.T.reshape(len(values), -1)


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    groups = np.ascontiguousarray(words.reshape(-1, width).T)
    mask = np.uint64((1 << width) - 1)
    lanes = np.empty((64, groups.shape[1]), np.uint64)
    for i in range(64):
        word, shift = divmod(i * width, 64)
        lanes[i] = groups[word] >> np.uint64(shift)
        if shift + width > 64:
            lanes[i] |= groups[word + 1] << np.uint64(64 - shift)
        lanes[i] &= mask
    return lanes.T.reshape(len(words), BLOCK)


def pack(values: np.ndarray, percentile: float = 90.0) -> bytes:
    """Encode unsigned integers; ``percentile`` per cent of each block's differences fit its packed width."""
    n = len(values)
    if not n:
        return _HEAD.pack(MAGIC, 0, 0)
    blocks = np.pad(values.astype(np.uint64), (0, -n % BLOCK), mode="edge").reshape(-1, BLOCK)
    least = blocks.min(axis=1)
    rest = blocks - least[:, None]
    at = min(BLOCK - 1, int(BLOCK * percentile / 100))
    width = _bits(np.partition(rest, at, axis=1)[:, at])
    limit = np.where(width < 64, np.uint64(1) << np.minimum(width, 63).astype(np.uint64), np.uint64(0)) - np.uint64(1)
    block, place = np.nonzero(rest > limit[:, None])
    start = np.cumsum(4 * width) - 4 * width
    words = np.zeros(int(4 * width.sum()), np.uint64)
    for w in np.unique(width[width > 0]).tolist():
        same = np.flatnonzero(width == w)
        words[start[same][:, None] + np.arange(4 * w)] = _pack(rest[same] & limit[same][:, None], w)
    parts = (
        least.astype("<u8"), width.astype(np.uint8), np.bincount(block, minlength=len(blocks)).astype(np.uint8),
        place.astype(np.uint8), rest[block, place].astype("<u8"), words.astype("<u8"),
    )
    return _HEAD.pack(MAGIC, n, len(block)) + b"".join(x.tobytes() for x in parts)


def unpack(data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """Integers ``first`` up to ``last`` of an encoded string; only their blocks are unpacked."""
    magic, n, outliers = _HEAD.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a string of packed integers")
    last = n if last is None else min(last, n)
    if first >= last:
        return np.zeros(0, np.uint64)
    blocks, at = -(-n // BLOCK), _HEAD.size
    parts = []
    for kind, count in (("<u8", blocks), ("u1", blocks), ("u1", blocks), ("u1", outliers), ("<u8", outliers)):
        parts.append(np.frombuffer(data, kind, count, at))
        at += parts[-1].nbytes
    least, width, patches, place, difference = parts
    words = np.frombuffer(data, "<u8", -1, at)
    start = np.cumsum(4 * width.astype(np.int64)) - 4 * width.astype(np.int64)
    low, high = first // BLOCK, -(-last // BLOCK)
    out = np.zeros((high - low, BLOCK), np.uint64)
    for w in np.unique(width[low:high]).tolist():
        if w:
            same = np.flatnonzero(width[low:high] == w)
            out[same] = _unpack(words[start[low + same][:, None] + np.arange(4 * w)], w)
    block = np.repeat(np.arange(blocks), patches)
    mine = (block >= low) & (block < high)
    out[block[mine] - low, place[mine]] = difference[mine]
    return (out + least[low:high, None]).ravel()[first - low * BLOCK : last - low * BLOCK]
