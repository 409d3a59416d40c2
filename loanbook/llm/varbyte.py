"""Stream VByte (Lemire, Kurz and Rupp, 2018): encode 32-bit integers in one to four bytes each.

Lengths are stored separately from the data, as two bits per integer in a stream of control bytes. One
lookup per control byte gives the lengths of four integers, so decoding needs no branches or loops.
"""

import numpy as np

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
_LENGTHS_BY_CONTROL_BYTE = (np.arange(256, dtype=np.uint8)[:, None] >> _SHIFTS & 3) + 1
_USED_BYTES_BY_CONTROL_BYTE = (
    np.arange(4) < _LENGTHS_BY_CONTROL_BYTE[:, :, None]
).reshape(256, 16)
_MASK_BY_LENGTH = np.array([2 ** (8 * length) - 1 for length in range(5)], np.uint32)


def control_size(count: int) -> int:
    """Return the number of control bytes needed for `count` integers."""
    return -(-count // 4)


def data_sizes(control: bytes) -> np.ndarray:
    """Return the number of data bytes for each control byte's group of four integers."""
    return _LENGTHS_BY_CONTROL_BYTE.sum(axis=1).take(np.frombuffer(control, np.uint8))


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode `values` as control bytes and data bytes. A control byte's lowest bits describe its first value."""
    padded = np.zeros(4 * control_size(len(values)), "<u4")
    padded[: len(values)] = values
    length_codes = sum((padded > mask).view(np.uint8) for mask in _MASK_BY_LENGTH[1:4])
    control = sum(length_codes[i::4] << shift for i, shift in enumerate(_SHIFTS))
    byte_mask = _USED_BYTES_BY_CONTROL_BYTE.take(control, axis=0).ravel()[
        : 4 * len(values)
    ]
    return control.tobytes(), padded.view(np.uint8).compress(byte_mask).tobytes()


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode `count` integers from the output of `encode`."""
    lengths = _LENGTHS_BY_CONTROL_BYTE.take(
        np.frombuffer(control, np.uint8), axis=0
    ).ravel()[:count]
    uint32_by_offset = np.ndarray(len(data), "<u4", data + bytes(3), strides=(1,))
    return uint32_by_offset.take(
        np.cumsum(lengths, dtype=np.int64) - lengths
    ) & _MASK_BY_LENGTH.take(lengths)
