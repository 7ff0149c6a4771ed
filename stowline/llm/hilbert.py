"""Hilbert curve encoding in any number of dimensions (Skilling, "Programming the Hilbert curve", 2004)."""

import numpy as np


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row as a row of big-endian bytes. Coordinates must be below ``2**bits``."""
    axes = np.array(coordinates.T, np.uint32, order="C")
    bitmasks = [np.uint32(1 << bit) for bit in range(bits - 1, 0, -1)]
    for bitmask in bitmasks:
        lower_mask = bitmask - np.uint32(1)
        for axis in axes:
            is_bit_set = axis & bitmask != 0
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & lower_mask)
            axes[0] ^= np.where(is_bit_set, lower_mask, swap_mask)
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes)
    last_axis = axes[-1].copy()
    for bitmask in bitmasks:
        axes ^= np.where(last_axis & bitmask != 0, bitmask - np.uint32(1), 0)
    interleaved_bits = np.concatenate(
        [axes >> bit & 1 != 0 for bit in reversed(range(bits))]
    )
    return np.packbits(interleaved_bits.T, axis=1)
