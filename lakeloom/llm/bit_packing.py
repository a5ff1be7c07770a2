"""Fixed-width bit packing of integers, least significant bit first.

A group of eight integers fills exactly `bit_width` bytes, so each lane (position within a group) has
the same bit offset in every group and can be shifted in one vectorised operation.
"""

import numpy as np

GROUP_SIZE = 8


def bits_for(vocabulary_size: int) -> int:
    """Return the minimum bit width that can represent every id in a vocabulary."""
    return max(1, (vocabulary_size - 1).bit_length())


def packed_size(count: int, bit_width: int) -> int:
    """Return the size in bytes of `count` packed integers."""
    return (count * bit_width + 7) // 8


def pack(values: np.ndarray, bit_width: int) -> bytes:
    """Pack the values into `bit_width` bits each. The width must be between 1 and 32."""
    if not 1 <= bit_width <= 32 or int(values.max(initial=0)) >> bit_width:
        raise ValueError(f"The values do not fit {bit_width} bits each")
    groups = np.zeros((len(values) // GROUP_SIZE + 1, bit_width), np.uint8)
    for lane in range(GROUP_SIZE):
        byte_offset, shift = divmod(lane * bit_width, 8)
        shifted = (values[lane::GROUP_SIZE].astype("<u8") << shift).view(np.uint8)
        for byte_index in range((shift + bit_width + 7) // 8):
            groups[: len(shifted) // 8, byte_offset + byte_index] |= shifted[
                byte_index::8
            ]
    return groups.ravel()[: packed_size(len(values), bit_width)].tobytes()


def unpack(packed: bytes, count: int, bit_width: int) -> np.ndarray:
    """Unpack the first `count` values. `packed` must start at a group boundary."""
    if len(packed) < packed_size(count, bit_width):
        raise EOFError(
            f"{len(packed)} bytes are too few for {count} values of {bit_width} bits"
        )
    values = np.empty((count // GROUP_SIZE + 1, GROUP_SIZE), "<u4")
    padded = packed + bytes(bit_width + 8)
    for lane in range(GROUP_SIZE):
        byte_offset, shift = divmod(lane * bit_width, 8)
        values[:, lane] = (
            np.ndarray(len(values), "<u8", padded, byte_offset, (bit_width,)) >> shift
            & (1 << bit_width) - 1
        )
    return values.ravel()[:count]
