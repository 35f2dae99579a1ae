"""Column expressions that use the codewords of the length-31 Hamming code as anchors.

A word's syndrome is the XOR of the 1-based positions of its set bits. The 2^26 codewords are the 31-bit words
with syndrome zero. The code is perfect: every word has exactly one codeword within Hamming distance 1, so no
covering code with that radius has fewer anchors.
"""

from __future__ import annotations

import json
from functools import reduce
from itertools import combinations
from operator import xor

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS = 31
COVERING_RADIUS = 1


def nearest_anchor(word: Column) -> Column:
    return word.bitwiseXOR(anchor_xor_masks(word, COVERING_RADIUS)[0])


def anchor_xor_masks(word: Column, radius: int) -> Column:
    """Return the XOR mask between ``word`` and each anchor within Hamming distance ``radius``."""
    masks_by_syndrome: list[list[int]] = [[] for _ in range(WORD_BITS + 1)]
    for distance in range(radius + 1):
        for bits in combinations(range(1, WORD_BITS + 1), distance):
            masks_by_syndrome[reduce(xor, bits, 0)].append(
                sum(1 << (bit - 1) for bit in bits)
            )
    return F.from_json(F.lit(json.dumps(masks_by_syndrome)), "array<array<bigint>>")[
        _syndrome(word)
    ]


def _syndrome(word: Column) -> Column:
    def parity(check_bit: int) -> Column:
        parity_mask = sum(
            1 << (bit - 1) for bit in range(1, WORD_BITS + 1) if bit & check_bit
        )
        return F.bit_count(word.bitwiseAND(parity_mask)) % 2

    return sum(
        parity(1 << bit_index) * (1 << bit_index)
        for bit_index in range(WORD_BITS.bit_length())
    )
