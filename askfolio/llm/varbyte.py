"""Stream VByte encoding of unsigned 32-bit integers (Lemire, Kurz and Rupp, 2018).

Each value takes one to four little-endian *data* bytes. The lengths of four values are packed into
one *control* byte, two bits each starting at the least significant bit, and the control bytes are
stored separately from the data. The last group is zero-padded.
"""

import numpy as np

_GROUP_SIZE = 4
_VALUE_DTYPE = np.dtype("<u4")

_BYTE_LENGTHS = (np.arange(256)[:, None] >> 2 * np.arange(_GROUP_SIZE) & 3) + 1
# For each control byte, a mask of which of the 16 bytes of its four values are stored.
_STORED_BYTE_MASKS = (
    np.arange(_VALUE_DTYPE.itemsize) < _BYTE_LENGTHS[:, :, None]
).reshape(256, -1)


def count_control_bytes(count: int) -> int:
    return -(-count // _GROUP_SIZE)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode the values and return the control bytes and the data bytes."""
    padded = np.zeros(count_control_bytes(len(values)) * _GROUP_SIZE, _VALUE_DTYPE)
    padded[: len(values)] = values
    extra_bytes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(
        extra_bytes[slot::_GROUP_SIZE] << 2 * slot for slot in range(_GROUP_SIZE)
    )
    return control, padded.view(np.uint8)[_stored_byte_indices(control)]


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    padded = np.zeros(len(control) * _GROUP_SIZE, _VALUE_DTYPE)
    padded.view(np.uint8)[_stored_byte_indices(control)] = data
    return padded[:count]


def _stored_byte_indices(control: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))
