"""Vectorized word segmentation for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbcast.llm.arrays import SliceHasher, flatten, run_starts
from curbcast.llm.characters import CharacterBatch, is_letter, is_number


@dataclass(frozen=True)
class Words:
    """The lowercased words (runs of letters and digits) in a batch of texts. Offsets are in characters."""

    characters: CharacterBatch
    starts: np.ndarray
    ends: np.ndarray
    hasher: SliceHasher

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts into words. Lowercasing preserves character offsets, so they also apply to the original texts."""
        data, offsets = flatten(pc.utf8_lower(texts.cast(pa.large_string())))
        characters = CharacterBatch.of(data, offsets)
        is_word_char = (is_letter() | is_number())[characters.code_points]
        is_boundary = np.zeros(len(is_word_char) + 1, bool)
        is_boundary[run_starts(is_word_char)] = is_boundary[characters.text_offsets] = (
            True
        )
        bounds = np.flatnonzero(is_boundary)
        is_word = is_word_char[bounds[:-1]]
        return cls(
            characters, bounds[:-1][is_word], bounds[1:][is_word], SliceHasher(data)
        )

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    def hashes(self, max_length: int | None = None) -> np.ndarray:
        """Return the hash of each word, or of its first ``max_length`` characters."""
        ends = (
            self.ends
            if max_length is None
            else np.minimum(self.ends, self.starts + max_length)
        )
        return self.hasher.hashes(
            self.characters.byte_offsets[self.starts],
            self.characters.byte_offsets[ends],
        )
