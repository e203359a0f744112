"""CRC-32C (Castagnoli) checksums of many even-length byte sequences at once, with numpy."""

from __future__ import annotations

import numpy as np

_BLOCK = 128
_ALL = np.uint32(0xFFFFFFFF)


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What two bytes do to a checksum, and what ``_BLOCK`` byte pairs of zeros do to the low
    and the high half of one."""
    pair = np.arange(1 << 16, dtype=np.uint32)
    for _ in range(16):
        pair = np.where(pair & 1, (pair >> 1) ^ np.uint32(0x82F63B78), pair >> 1)
    low = np.arange(1 << 16, dtype=np.uint32)
    high = low << np.uint32(16)
    for _ in range(_BLOCK):
        low, high = (pair[x & 0xFFFF] ^ (x >> np.uint32(16)) for x in (low, high))
    return pair, low, high


_PAIR, _LOW, _HIGH = _tables()


def crc32c(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Checksum of each sequence ``data[bounds[i]:bounds[i + 1]]`` of little-endian byte pairs.

    Sequences are padded in front to whole blocks (zeros leave a zero checksum as it is), all
    blocks are worked through side by side, and each sequence's blocks are then combined.
    """
    size = np.diff(bounds)
    blocks = -(-size // _BLOCK)
    first = np.concatenate([[0], np.cumsum(blocks)])
    padded = np.zeros((first[-1], _BLOCK), np.uint16)
    flat = padded.reshape(-1)
    at = first[1:] * _BLOCK - size               # where each sequence begins
    flat[np.arange(bounds[-1] - bounds[0]) + np.repeat(at - bounds[:-1] + bounds[0], size)] = data[bounds[0]:bounds[-1]]
    # the start value is all ones: invert the first two pairs
    flat[at[size > 0]] ^= np.uint16(0xFFFF)
    flat[at[size > 1] + 1] ^= np.uint16(0xFFFF)
    state = np.zeros(len(padded), np.uint32)
    for column in np.ascontiguousarray(padded.T):
        x = state ^ column
        state = _PAIR[x & 0xFFFF] ^ (x >> np.uint32(16))
    result = np.zeros(len(size), np.uint32)
    for k in range(int(blocks.max(initial=0))):
        live = np.flatnonzero(blocks > k)
        x = result[live]
        result[live] = _LOW[x & 0xFFFF] ^ _HIGH[x >> np.uint32(16)] ^ state[first[live] + k]
    # one pair inverts only half of the start value; the other half is shifted down
    result[size == 1] ^= np.uint32(0xFFFF)
    result[size == 0] = _ALL
    return result ^ _ALL


def masked(crc: np.ndarray) -> np.ndarray:
    """Checksums changed so that data which holds its own checksum stays well protected."""
    return ((crc >> np.uint32(15)) | (crc << np.uint32(17))) + np.uint32(0xA282EAD8)
