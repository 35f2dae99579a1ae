"""Byte-level BPE: encode documents to token ids using a table of merge ranks, and decode them back to bytes."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbcast.llm.arrays import binary_array, flatten, list_array, lengths_to_offsets
from curbcast.llm.corpus import doc_id, valid_text_bytes
from curbcast.llm.piece_cache import PieceCache
from curbcast.llm.pretokenize import piece_offsets
from curbcast.llm.tasks import map_chunks, map_partitions


class BytePairCodec:
    """A BPE encoder and decoder in which a token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold all 256 single bytes")
        self._ranks = dict(ranks)
        self._cache = PieceCache("int32")

    @classmethod
    def from_file(cls, path: str) -> BytePairCodec:
        """Load a vocabulary file with one base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten(texts)
        piece_bounds = piece_offsets(data, offsets)
        ids, id_offsets = self._cache.encode(
            binary_array(data, piece_bounds),
            lambda uncached: map(self.merge_pairs, uncached),
        )
        return list_array(ids, id_offsets[np.searchsorted(piece_bounds, offsets)])

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        """The bytes of each list of ids. An id that is not in the vocabulary is an error."""
        data, token_offsets, list_offsets = self._spell(encoded)
        return binary_array(data, token_offsets[list_offsets])

    def token_offsets(self, encoded: pa.ListArray) -> pa.ListArray:
        """Return the starting byte offset of each token within its text."""
        _, token_offsets, list_offsets = self._spell(encoded)
        text_starts = np.repeat(token_offsets[list_offsets[:-1]], np.diff(list_offsets))
        return list_array(
            (token_offsets[:-1] - text_starts).astype(np.int32), list_offsets
        )

    def merge_pairs(self, piece: bytes) -> list[int]:
        """Merge the lowest-ranked adjacent pair, leftmost first, until no mergeable pair remains.

        A linked list of parts indexed by start offset and a heap of candidate pairs keep long pieces at O(n log n).
        """
        get_rank, size = self._ranks.get, len(piece)
        if piece in self._ranks:
            return [self._ranks[piece]]
        part_ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        merge_heap = [
            (rank, start, start + 1, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(piece[start : start + 2])) is not None
        ]
        heapq.heapify(merge_heap)
        while merge_heap:
            _, start, middle, end = heapq.heappop(merge_heap)
            if part_ends[start] != middle or part_ends[middle] != end:
                continue
            part_ends[start], part_ends[middle], prev_starts[end] = end, 0, start
            if (
                start > 0
                and (rank := get_rank(piece[prev_starts[start] : end])) is not None
            ):
                heapq.heappush(merge_heap, (rank, prev_starts[start], start, end))
            if (
                end < size
                and (rank := get_rank(piece[start : part_ends[end]])) is not None
            ):
                heapq.heappush(merge_heap, (rank, start, end, part_ends[end]))
        return [
            get_rank(piece[start : part_ends[start]])
            for start in range(size)
            if part_ends[start]
        ]

    def _spell(
        self, encoded: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated token bytes, the tokens' byte offsets, and the index of each list's first token."""
        ids = encoded.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        if tokens.null_count:
            raise ValueError(f"{tokens.null_count} ids are not in the vocabulary")
        return *flatten(tokens), lengths_to_offsets(
            pc.list_value_length(encoded).fill_null(0).to_numpy()
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_rank = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )


def encode_documents(
    docs: DataFrame, codec: BytePairCodec, offsets: bool = True, decoded: bool = False
) -> DataFrame:
    """Return the ``doc_id`` and token ``ids`` for each row, without a shuffle.

    ``offsets`` adds each token's starting byte offset, which maps any token range back to its text.
    ``decoded`` adds the decoded bytes, so the round trip can be verified in the same pass.

    Null and empty texts produce no tokens, and duplicate rows are preserved. Special token strings are encoded
    as ordinary text. Invalid UTF-8 is encoded as the replacement character.
    """
    # Workers reuse broadcasts, so the codec's cache persists across tasks. The broadcast is the size of the vocabulary.
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(codec)

    def encode_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        columns = {
            "doc_id": chunk["doc_id"],
            "ids": broadcast_codec.value.encode(chunk["data"]),
        }
        if offsets:
            columns["offsets"] = broadcast_codec.value.token_offsets(columns["ids"])
        if decoded:
            columns["decoded"] = broadcast_codec.value.decode(columns["ids"])
        return pa.record_batch(columns)

    schema = (
        "doc_id bigint, ids array<int>"
        + ", offsets array<int>" * offsets
        + ", decoded binary" * decoded
    )
    return map_chunks(
        docs.select(doc_id().alias("doc_id"), valid_text_bytes().alias("data")),
        encode_chunk,
        schema,
    )


def decode_documents(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return each row's ``doc_id`` and the ``decoded`` bytes of its ``ids``. Null ``ids`` decode to empty bytes."""
    broadcast_codec = encoded.sparkSession.sparkContext.broadcast(codec)

    def decode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "decoded": broadcast_codec.value.decode(batch["ids"]),
            }
        )

    token_ids_df = encoded.select(
        doc_id().alias("doc_id"), F.col("ids").cast("array<int>").alias("ids")
    )
    return map_partitions(
        token_ids_df,
        lambda batches: map(decode_batch, batches),
        "doc_id bigint, decoded binary",
    )
