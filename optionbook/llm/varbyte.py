"""Byte-aligned variable-length encoding of 32-bit integers, with the lengths stored separately (Stream VByte).

Each integer takes one to four little-endian data bytes. A control byte stores the lengths of four integers,
each as length minus one in two bits, lowest bits first. Data bytes have no continuation flag, so decoding is
vectorized: a lookup table maps each control byte to a mask of which of its integers' sixteen bytes are present.
"""

from __future__ import annotations

import numpy as np

from optionbook.session import register_pickle_by_value

register_pickle_by_value(__name__)

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _SHIFTS & 3)[:, :, None]
).reshape(256, 16)


def _data_byte_indices(control: np.ndarray, count: int) -> np.ndarray:
    return np.flatnonzero(_BYTE_MASKS.take(control, axis=0).ravel()[: 4 * count])


def encode_numbers(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``numbers`` and return the control bytes and the data bytes."""
    padded = np.zeros((-(-len(numbers) // 4), 4), "<u4")
    padded.ravel()[: len(numbers)] = numbers
    extra_bytes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(extra_bytes[:, i] << shift for i, shift in enumerate(_SHIFTS))
    return (
        control,
        padded.view(np.uint8).ravel()[_data_byte_indices(control, len(numbers))],
    )


def decode_numbers(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    numbers = np.zeros(count, "<u4")
    numbers.view(np.uint8)[_data_byte_indices(control, count)] = data
    return numbers
