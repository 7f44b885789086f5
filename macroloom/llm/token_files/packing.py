"""Bit packing for fixed-width integers of 1 to 32 bits, least significant bit first."""

import numpy as np

# Eight values are byte-aligned at any bit width, so every eighth value uses the same shifts.
_LANES = 8


def required_bits(max_id: int) -> int:
    """Return the minimum bit width that can represent every id up to ``max_id``."""
    return max(1, max_id.bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack id ``i`` at bit offset ``i * bits``, zero-padding the last byte."""
    if len(ids) and not 0 <= ids.min() <= ids.max() < 2**bits:
        raise ValueError(f"ids from {ids.min()} to {ids.max()} do not fit {bits} bits")
    groups = np.pad(ids, (0, -len(ids) % _LANES)).reshape(-1, _LANES)
    packed = np.zeros((len(groups), bits), np.uint8)
    for lane in range(_LANES):
        byte_offset, shift = divmod(lane * bits, 8)
        shifted = groups[:, lane].astype(np.uint64) << shift
        for bit_offset in range(0, shift + bits, 8):
            packed[:, byte_offset + bit_offset // 8] |= (shifted >> bit_offset).astype(
                np.uint8
            )
    return packed.tobytes()[: (len(ids) * bits + 7) // 8]


def unpack(packed: bytes, bits: int, start: int, count: int) -> np.ndarray:
    """Unpack ``count`` ids from index ``start`` without decoding the rest."""
    byte_offset, shift = divmod(start * bits, 8)
    chunk = packed[byte_offset : ((start + count) * bits + 7) // 8]
    if len(chunk) * 8 < shift + count * bits:
        raise ValueError(
            f"{len(packed)} bytes do not hold {start + count} ids of {bits} bits"
        )
    # View as overlapping 64-bit words, one per byte. Each id fits in the word at its first byte.
    words = np.ndarray(len(chunk), "<u8", bytes(chunk) + bytes(7), strides=1)
    offsets = shift + bits * np.arange(count)
    return (words[offsets >> 3] >> (offsets & 7).astype(np.uint8)).astype("<u4") & (
        2**bits - 1
    )
