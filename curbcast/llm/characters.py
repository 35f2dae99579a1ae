"""Code point arrays for texts, and Unicode property lookup tables indexed by code point."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbcast.llm.arrays import binary_array

# Code points with the Unicode White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
WHITE_SPACE += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

_SURROGATES = slice(0xD800, 0xE000)


@dataclass(frozen=True)
class CharacterBatch:
    """Concatenated texts as code points, with each character's byte offset and each text's first character index.

    Both offset arrays include a final end offset.
    """

    code_points: np.ndarray
    byte_offsets: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> CharacterBatch:
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        return cls(code_points, byte_offsets, np.searchsorted(byte_offsets, offsets))


@cache
def is_letter() -> np.ndarray:
    """Return a boolean lookup table for Unicode general category L (letters)."""
    return pc.utf8_is_alpha(_all_unicode_characters()).to_numpy(zero_copy_only=False)


@cache
def is_number() -> np.ndarray:
    """Return a boolean lookup table for Unicode general category N (numbers)."""
    return pc.utf8_is_numeric(_all_unicode_characters()).to_numpy(zero_copy_only=False)


def _all_unicode_characters() -> pa.Array:
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[_SURROGATES] = 0
    data = np.frombuffer(str(code_points, "utf-32-le").encode(), np.uint8)
    return binary_array(data, CharacterBatch.of(data, np.array([0])).byte_offsets).cast(
        pa.string()
    )
