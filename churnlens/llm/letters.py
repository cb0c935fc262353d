"""Letters of any script, found for whole arrays of code points at once."""

from __future__ import annotations

from functools import cache

import numpy as np


@cache
def lower_letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space where it is no letter."""
    table = np.full(0x110000, ord(" "), dtype=np.uint32)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            lower = char.lower()
            table[point] = ord(lower) if len(lower) == 1 else point
    return table
