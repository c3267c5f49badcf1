"""Compact serialization of integer arrays, for rows that carry thousands of values through a shuffle."""

import struct

import numpy as np
import zstandard

# Per-array header: length, base value, bytes per value, and whether the array is sorted.
ARRAY_HEADER = struct.Struct("<QqB?")
# Minimum array length at which a separate entropy code per byte plane pays off.
CUSTOM_CODE_THRESHOLD = 256
# Byte planes benefit from entropy coding but barely from match finding, so the hash tables are kept small.
COMPRESSION = zstandard.ZstdCompressionParameters.from_level(
    1, window_log=17, hash_log=6, min_match=7
)


def pack(*arrays: np.ndarray) -> bytes:
    """Compress arrays by byte plane, delta-encoding sorted arrays and storing others as offsets from their minimum."""
    compressor = zstandard.ZstdCompressor(compression_params=COMPRESSION).compressobj()
    chunks = []
    for array in arrays:
        values = np.asarray(array, "<i8")
        base = values.min() if len(values) else 0
        is_sorted = bool((values[1:] >= values[:-1]).all())
        deltas = values - base
        if is_sorted:
            deltas[1:] = values[1:] - values[:-1]
        width = (int(deltas.view("<u8").max(initial=0)).bit_length() + 7) // 8
        chunks.append(
            compressor.compress(ARRAY_HEADER.pack(len(values), base, width, is_sorted))
        )
        for plane in range(width):
            chunks.append(compressor.compress(deltas.view(np.uint8)[plane::8].copy()))
            if len(values) >= CUSTOM_CODE_THRESHOLD:
                chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def unpack(packed: bytes) -> list[np.ndarray]:
    """Deserialize the output of `pack` into int64 arrays."""
    content = zstandard.ZstdDecompressor().decompressobj().decompress(packed)
    arrays, offset = [], 0
    while offset < len(content):
        length, base, width, is_sorted = ARRAY_HEADER.unpack_from(content, offset)
        offset += ARRAY_HEADER.size
        values = np.zeros(length, "<i8")
        for plane in range(width):
            values.view(np.uint8)[plane::8] = np.frombuffer(
                content, np.uint8, length, offset
            )
            offset += length
        if is_sorted:
            np.cumsum(values, out=values)
        values += base
        arrays.append(values)
    return arrays
