"""CRC-32C (Castagnoli) of byte strings with numpy, and its masked form for stored records."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BLOCK = 4096
_POLYNOMIAL = np.uint32(0x82F63B78)
_ALL = 0xFFFFFFFF


@lru_cache(maxsize=1)
def _tables() -> np.ndarray:
    """Row d: what each byte value adds to the checksum when d more bytes follow it."""
    row = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        row = np.where(row & 1, (row >> 1) ^ _POLYNOMIAL, row >> 1)
    rows = np.empty((_BLOCK, 256), np.uint32)
    rows[0] = row
    for d in range(1, _BLOCK):
        rows[d] = (rows[d - 1] >> 8) ^ row[rows[d - 1] & 255]
    return rows


def crc32c(data: bytes) -> int:
    """The checksum is linear in the bytes, so a block is one table look-up per byte and an XOR over all."""
    tables, state = _tables(), _ALL
    values = np.frombuffer(data, np.uint8)
    for at in range(0, len(values), _BLOCK):
        block = values[at:at + _BLOCK].copy()
        n = len(block)
        head = min(n, 4)
        block[:head] ^= np.frombuffer(state.to_bytes(4, "little"), np.uint8)[:head]
        state = int(np.bitwise_xor.reduce(tables[np.arange(n - 1, -1, -1), block])) ^ (state >> 8 * head)
    return state ^ _ALL


def masked_crc32c(data: bytes) -> int:
    """The checksum rotated by 15 bits plus a constant, so that data which holds checksums stays safe."""
    crc = crc32c(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & _ALL
