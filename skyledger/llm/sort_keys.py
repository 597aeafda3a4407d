"""Order-preserving encoding of tuples of small integers as byte strings.

Keys are shuffled at their minimum length. Within a task they are zero-padded to whole 64-bit words,
which NumPy copies and compares much faster. Padding does not affect the sort order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np


def key_type(bits: int) -> np.dtype:
    """Return the smallest byte-string dtype that holds keys of the given bit width."""
    return np.dtype(f"S{math.ceil(bits / 8)}")


def pad_keys(keys: np.ndarray) -> np.ndarray:
    """Zero-pad keys to a whole number of 64-bit words."""
    return keys.astype(f"S{8 * math.ceil(keys.itemsize / 8)}", copy=False)


def make_keys(fields: Sequence[tuple[np.ndarray, int]]) -> np.ndarray:
    """Pack `(values, bit width)` fields into padded sort keys, most significant field first."""
    bits = sum(width for _, width in fields)
    n_keys = len(fields[0][0])
    rows = np.empty((n_keys, math.ceil(bits / 64)), ">u8")
    columns = iter(rows.T)
    word = np.zeros(n_keys, np.uint64)
    free_bits = 64
    for values, width in fields:
        values = values.view(f"u{values.itemsize}")
        if width > free_bits:
            width -= free_bits
            next(columns)[:] = word << np.uint64(free_bits) | values >> np.uint64(width)
            free_bits = 64
        # Bits that were already written are shifted out of the word as it refills.
        word <<= np.uint64(width)
        word |= values
        free_bits -= width
    word <<= np.uint64(free_bits)
    next(columns)[:] = word
    return rows.view(f"S{8 * rows.shape[1]}").ravel()


def argsort_keys(keys: np.ndarray, bits: int) -> np.ndarray:
    """Return a stable `argsort`, using a radix sort that packs digit and index into one word."""
    keys, index_bits = pad_keys(keys), max(8, len(keys).bit_length())
    key_bytes = keys.view(np.uint8).reshape(len(keys), keys.itemsize)
    indices = np.arange(len(keys), dtype=np.uint64)
    order = None
    for start_bit in reversed(range(0, bits, 64 - index_bits)):
        byte_offset = min(start_bit // 8, keys.itemsize - 8)
        digits = (
            key_bytes[:, byte_offset : byte_offset + 8]
            .view(">u8")[:, 0]
            .astype(np.uint64)
        )
        if order is not None:
            digits = digits.take(order)
        digits <<= np.uint64(start_bit - 8 * byte_offset)
        digits &= np.uint64(2**64 - 2**index_bits)
        digits |= indices
        digits.sort()
        digits &= np.uint64(2**index_bits - 1)
        order = (
            digits.view(np.int64)
            if order is None
            else order.take(digits.view(np.int64))
        )
    return order
