"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers.

Based on Zukowski et al., "Super-Scalar RAM-CPU Cache Compression" (2006). Values are split into blocks of 256. Each
block's minimum is subtracted, and the residuals are bit-packed at the width required by a given percentile. Outliers
store their high bits in an exception list. All numbers are little-endian:

    header      number of values (u64), bytes per exception value (u8)
    index       one entry per block plus a sentinel: minimum, first bit plane, first exception (3 x u32)
    planes      32 bytes each: one bit from each of a block's 256 residuals, least significant bit first
    exceptions  each exception's position in its block (u8), followed by each exception's high bits

A block's bit width equals its number of planes. The index allows any range of blocks to be decoded independently.
"""

import math
import struct

import numpy as np

BLOCK_SIZE = 256

_HEADER_FORMAT = "<QB"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_INDEX_ENTRY_DTYPE = np.dtype("<u4")
_PLANE_BYTES = BLOCK_SIZE // 8


def encode(values: np.ndarray, percentile: float = 90) -> bytes:
    """Encode `values`, choosing each block's bit width to fit at least `percentile` percent of its residuals."""
    blocks = (
        np.append(values, values[-1:].repeat(-len(values) % BLOCK_SIZE))
        .astype(np.uint32)
        .reshape(-1, BLOCK_SIZE)
    )
    minima = blocks.min(axis=1)
    blocks -= minima[:, None]
    rank = max(math.ceil(BLOCK_SIZE * percentile / 100), 1) - 1
    bit_widths = np.frexp(np.partition(blocks, rank, axis=1)[:, rank])[1]

    high_bits = blocks >> bit_widths.astype(np.uint32)[:, None]
    exception_idx = np.flatnonzero(high_bits > 0)
    exception_dtype = np.dtype(
        np.min_scalar_type(high_bits.max(initial=0))
    ).newbyteorder("<")

    planes = np.empty((len(blocks), bit_widths.max(initial=0), _PLANE_BYTES), np.uint8)
    for bit in range(planes.shape[1]):
        if bit % 8 == 0:
            byte = (blocks >> bit).astype(np.uint8)
        planes[:, bit] = np.packbits(byte & (1 << bit % 8), bitorder="little").reshape(
            -1, _PLANE_BYTES
        )

    exception_offsets = np.searchsorted(
        exception_idx, np.arange(len(blocks) + 1) * BLOCK_SIZE
    )
    sections = (
        np.stack(
            [np.append(minima, 0), np.cumsum([0, *bit_widths]), exception_offsets],
            axis=1,
        ).astype(_INDEX_ENTRY_DTYPE),
        planes[np.arange(planes.shape[1]) < bit_widths[:, None]],
        (exception_idx % BLOCK_SIZE).astype(np.uint8),
        high_bits.ravel()[exception_idx].astype(exception_dtype),
    )
    return struct.pack(
        _HEADER_FORMAT, len(values), exception_dtype.itemsize
    ) + b"".join(section.tobytes() for section in sections)


def decode(
    data: bytes | memoryview, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Decode the values in `[start, stop)`, or all values by default. Only blocks in that range are read."""
    n_values, exception_bytes = struct.unpack_from(_HEADER_FORMAT, data)
    stop = n_values if stop is None else min(stop, n_values)
    index = np.frombuffer(
        data,
        _INDEX_ENTRY_DTYPE,
        3 * (math.ceil(n_values / BLOCK_SIZE) + 1),
        _HEADER_BYTES,
    ).reshape(-1, 3)
    _, n_planes, n_exceptions = index[-1].tolist()
    planes_start = _HEADER_BYTES + index.nbytes
    planes = np.frombuffer(
        data, np.uint8, n_planes * _PLANE_BYTES, planes_start
    ).reshape(-1, _PLANE_BYTES)
    exception_positions = np.frombuffer(
        data, np.uint8, n_exceptions, planes_start + planes.nbytes
    )
    high_bits = np.frombuffer(
        data,
        f"<u{exception_bytes}",
        n_exceptions,
        planes_start + planes.nbytes + n_exceptions,
    )

    minima, plane_offsets, exception_offsets = index[
        start // BLOCK_SIZE : math.ceil(stop / BLOCK_SIZE) + 1
    ].T
    bit_widths = np.diff(plane_offsets)
    blocks = np.zeros((len(bit_widths), BLOCK_SIZE), np.uint32)
    for lowest_bit in range(0, bit_widths.max(initial=0), 8):
        byte = np.zeros(blocks.size, np.uint8)
        for bit in reversed(range(lowest_bit, lowest_bit + 8)):
            plane = (
                planes.take(plane_offsets[:-1] + bit, axis=0, mode="clip")
                * (bit < bit_widths)[:, None]
            )
            byte += byte
            byte += np.unpackbits(plane, bitorder="little")
        blocks |= byte.reshape(blocks.shape).astype(np.uint32) << lowest_bit

    patches = slice(exception_offsets[0], exception_offsets[-1])
    block_idx = np.repeat(np.arange(len(bit_widths)), np.diff(exception_offsets))
    blocks[block_idx, exception_positions[patches]] |= (
        high_bits[patches].astype(np.uint32) << bit_widths[block_idx]
    )
    blocks += minima[:-1, None]
    return blocks.ravel()[start % BLOCK_SIZE :][: stop - start]
