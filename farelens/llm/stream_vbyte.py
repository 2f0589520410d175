"""Stream VByte (Lemire et al., 2018): encode 32-bit integers in one to four bytes, with lengths stored separately.

Each control byte holds the lengths of four integers, two bits each. A lookup table maps it to a mask of which of the
group's sixteen little-endian bytes are stored, so encoding or decoding is one vectorised lookup and one masked copy.
"""

import numpy as np

GROUP = 4
_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
_STORED_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)
GROUP_BYTES = _LENGTHS.sum(axis=1)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as control bytes and data bytes. The number of values must be a multiple of `GROUP`."""
    values = np.ascontiguousarray(values, "<u4")
    length_codes = (
        (values >= 1 << 8).astype(np.uint8) + (values >= 1 << 16) + (values >= 1 << 24)
    ).reshape(-1, GROUP)
    control = (
        length_codes[:, 0]
        | length_codes[:, 1] << 2
        | length_codes[:, 2] << 4
        | length_codes[:, 3] << 6
    )
    return control, np.compress(
        _STORED_BYTE_MASKS.take(control, axis=0).ravel(), values.view(np.uint8)
    )


def decode(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    byte_positions = np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))
    if len(byte_positions) != len(data):
        raise ValueError(
            f"The control bytes call for {len(byte_positions)} data bytes, but there are {len(data)}."
        )
    padded = np.zeros(len(control) * 16, np.uint8)
    padded[byte_positions] = data
    return padded.view("<u4")
