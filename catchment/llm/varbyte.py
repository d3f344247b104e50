"""Byte-aligned variable-length encoding of 32-bit integers, with lengths stored separately from the data.

Each value takes one to four little-endian data bytes. A control byte stores `length - 1` for four values, in two bits
each, starting at the least significant. This is the Stream VByte layout of Lemire, Kurz and Rupp. Decoding is
branchless: a lookup table specifies which of a group's sixteen output bytes are filled from the data.
"""

import numpy as np

_SHIFTS = np.arange(0, 8, 2)
_USED_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _SHIFTS & 3)[:, :, None]
).reshape(256, 16)


def control_size(count: int) -> int:
    return (count + 3) // 4


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode `values` as control bytes and data bytes. The last group is zero-padded."""
    padded = np.zeros(4 * control_size(len(values)), "<u4")
    padded[: len(values)] = values
    length_codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = (
        length_codes[::4]
        | length_codes[1::4] << 2
        | length_codes[2::4] << 4
        | length_codes[3::4] << 6
    )
    return control, padded.view(np.uint8).take(_used_byte_indices(control))


def unpack(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode and return the first `count` values."""
    decoded = np.zeros(16 * len(control), np.uint8)
    decoded[_used_byte_indices(control)] = data
    return decoded.view("<u4")[:count]


def _used_byte_indices(control: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_USED_BYTE_MASKS.take(control, axis=0))
