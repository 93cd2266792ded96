"""Bit-plane and byte-plane compression for blocks of token ids.

The high bits of ids vary far less than the low bits. Storing each byte or bit position as a separate
stream lets the compressor adapt its entropy coding to each one. Unused high planes are omitted.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import zstandard

BIT_PLANES, BYTE_PLANES = 1, 8


def compress(ids: np.ndarray, plane_bits: int, level: int) -> list[bytes]:
    """Compress each plane in use into a checksummed Zstandard frame, least significant first."""
    n_planes = -(-max(int(ids.max()).bit_length(), 1) // plane_bits)
    planes = (
        (ids >> (plane_index * plane_bits)).astype(np.uint8)
        for plane_index in range(n_planes)
    )
    if plane_bits == BIT_PLANES:
        planes = (np.packbits(plane & 1) for plane in planes)
    compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
    return [compressor.compress(plane) for plane in planes]


def decompress(frames: Sequence[bytes], plane_bits: int, n_ids: int) -> np.ndarray:
    """Decompress a block's frames into token ids, as little-endian unsigned 32-bit integers."""
    ids = np.zeros(n_ids, "<u4")
    decompressor = zstandard.ZstdDecompressor()
    for plane_index, frame in enumerate(frames):
        plane = np.frombuffer(decompressor.decompress(frame), np.uint8)
        if plane_bits == BIT_PLANES:
            plane = np.unpackbits(plane, count=n_ids)
        ids |= plane.astype("<u4") << (plane_index * plane_bits)
    return ids
