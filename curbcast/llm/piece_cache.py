"""Tokenization cache that encodes each distinct word once. Most words in a corpus repeat, so most lookups hit."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa

from curbcast.llm.arrays import flatten

# Memory overhead of a dict entry and its two bytes objects, excluding their contents.
_BYTES_PER_ENTRY = 120


class PieceCache:
    """Per-worker cache mapping text pieces to token ids, limited to about ``max_bytes`` of memory."""

    def __init__(self, id_type: str, max_bytes: int = 128 << 20):
        self._id_type = np.dtype(id_type)
        self._max_bytes = max_bytes
        self._ids: dict[bytes, bytes] = {}
        self._bytes = 0

    def encode(
        self,
        pieces: pa.Array,
        encode_uncached: Callable[[list[bytes]], Iterable[Sequence[int]]],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all pieces and each piece's offset into them."""
        dict_encoded = pieces.dictionary_encode()
        distinct_pieces = dict_encoded.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()
        packed_ids = list(map(self._ids.get, distinct_pieces))
        miss_indices = [i for i, ids in enumerate(packed_ids) if ids is None]
        for i, ids in zip(
            miss_indices, encode_uncached([distinct_pieces[i] for i in miss_indices])
        ):
            packed_ids[i] = self._ids[distinct_pieces[i]] = np.array(
                ids, self._id_type
            ).tobytes()
            self._bytes += (
                _BYTES_PER_ENTRY + len(distinct_pieces[i]) + len(packed_ids[i])
            )
        if self._bytes > self._max_bytes:
            self._forget_newest()
        data, offsets = flatten(
            pa.array(packed_ids, pa.large_binary()).take(dict_encoded.indices)
        )
        return data.view(self._id_type), offsets // self._id_type.itemsize

    def _forget_newest(self) -> None:
        """Evict entries in LIFO order. Frequent pieces appear early, so the newest are least likely to be reused."""
        while self._bytes > self._max_bytes * 3 // 4:
            piece, ids = self._ids.popitem()
            self._bytes -= _BYTES_PER_ENTRY + len(piece) + len(ids)
