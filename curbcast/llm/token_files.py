"""Read and write a tokenised corpus as flat binary files that a trainer can memory-map.

A folder contains one shard per range of document ids. All numbers are little-endian.

- ``NAME.tokens``: the concatenated token ids of all its documents, as uint16 if they fit and otherwise uint32.
- ``NAME.offsets``: the uint64 start offset of each document, followed by the end offset.
- ``NAME.documents``: the int64 ``doc_id`` of each document.

The Parquet table ``manifest`` lists the shards in order, each with its ``base``, the number of tokens in all
preceding shards. It is written last. Every task attempt writes under a unique name and only successful attempts are
listed, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from curbcast.llm.arrays import (
    binary_array,
    bounded_slices,
    list_array,
    lengths_to_offsets,
)
from curbcast.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    select_with_document_key,
    text,
    valid_text_bytes,
)
from curbcast.llm.piece_cache import PieceCache
from curbcast.llm.staging import steps
from curbcast.llm.tasks import chunk_batches, map_partitions
from curbcast.sources.files import FileSystemClient

_SHARD_SCHEMA = (
    "shard int, name string, id_type string, n_documents bigint, n_tokens bigint"
)
_TOKENS_PER_BATCH = 1 << 20
_TEXTS_PER_CALL = 4096
_PROBE_TEXT = "It's  12 o'clock,\tthe END.\n\nÉté\r\n(x)"


class DocumentEncoder:
    """Encodes documents with a ``tokenizers`` file, appending ``end_id`` to each. No other special tokens are added.

    If the tokenizer drops whitespace and encodes words independently, ``by_word`` produces the same ids several
    times faster by caching each distinct word's encoding. Tokenizers that violate this on a probe text are rejected.
    """

    def __init__(self, tokenizer_file: str, end_id: int, by_word: bool = False):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._end_id = end_id
        tokenizer = _load(self._definition)
        if not 0 <= end_id < 1 << 32:
            raise ValueError("The end id must be an unsigned 32-bit number")
        if by_word and list(
            chain(*_encode_texts(tokenizer, _PROBE_TEXT.split()))
        ) != next(_encode_texts(tokenizer, [_PROBE_TEXT])):
            raise ValueError("This tokenizer does not encode words independently")
        self.id_type = (
            "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
        )
        self._words = PieceCache(self.id_type) if by_word else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the offsets of the texts."""
        texts = texts.cast(pa.string())
        if self._words is None:
            id_lists = list(_encode_texts(self._tokenizer, texts.to_pylist()))
            ids = np.fromiter(chain(*id_lists), self.id_type)
            offsets = lengths_to_offsets(list(map(len, id_lists)))
        else:
            words = pc.ascii_split_whitespace(texts)
            ids, word_offsets = self._words.encode(
                words.flatten().cast(pa.binary()), self._encode_words
            )
            offsets = word_offsets[words.offsets.to_numpy()]
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_words(self, words: list[bytes]) -> Iterator[list[int]]:
        return _encode_texts(self._tokenizer, [word.decode() for word in words])

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return _load(self._definition)


def _load(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> Iterator[list[int]]:
    for start in range(0, len(texts), _TEXTS_PER_CALL):
        for encoding in tokenizer.encode_batch_fast(
            texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
        ):
            yield encoding.ids


def write_token_files(
    docs: DataFrame, encoder: DocumentEncoder, folder: str
) -> DataFrame:
    """Tokenise and write all rows with an id in ascending ``doc_id`` order, and return the manifest.

    A null or empty text is encoded as just ``end_id``. Duplicate rows are preserved, and different texts with the
    same id are ordered by checksum. Empty input produces an empty manifest. ``folder`` must not already contain a
    manifest, and must be on a file system accessible to both Spark and PyArrow.
    """
    spark = docs.sparkSession
    fs_client = FileSystemClient(spark)
    if fs_client.exists(f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    fs_client.make_folder(folder)
    folder = fs_client.uri(folder)
    # Workers reuse a broadcast across tasks, which preserves the encoder's cache. It is the size of the tokenizer.
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    texts = select_with_document_key(docs, text().alias("text"))
    sorted_texts = texts.repartitionByRange(*DOCUMENT_KEY_COLUMNS).sortWithinPartitions(
        *DOCUMENT_KEY_COLUMNS
    )
    sorted_texts = sorted_texts.select("doc_id", valid_text_bytes().alias("data"))
    with steps(spark) as step:
        shards = step(
            map_partitions(
                sorted_texts,
                lambda batches: _write_shard(batches, broadcast_encoder.value, folder),
                _SHARD_SCHEMA,
            )
        )
        base_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col(
            "n_tokens"
        )
        shards.withColumn("base", base_offset).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def _write_shard(
    batches: Iterable[pa.RecordBatch], encoder: DocumentEncoder, folder: str
) -> Iterator[pa.RecordBatch]:
    chunks = chunk_batches(batches)
    first_chunk = next(chunks, None)
    if first_chunk is None:
        return
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    shard_id = TaskContext.get().partitionId()
    name = f"shard-{shard_id:06d}-{uuid.uuid4().hex[:12]}"
    n_documents = 0
    n_tokens = 0
    file_system, path = fs.FileSystem.from_uri(f"{folder}/{name}")
    with ExitStack() as stack:
        tokens_file, offsets_file, documents_file = (
            stack.enter_context(file_system.open_output_stream(f"{path}.{extension}"))
            for extension in ("tokens", "offsets", "documents")
        )
        offsets_file.write(np.zeros(1, "<u8"))
        for chunk in chain([first_chunk], chunks):
            ids, chunk_offsets = encoder.encode(chunk["data"])
            tokens_file.write(ids)
            offsets_file.write((n_tokens + chunk_offsets[1:]).astype("<u8"))
            documents_file.write(chunk["doc_id"].to_numpy().astype("<i8"))
            n_documents, n_tokens = n_documents + len(chunk), n_tokens + len(ids)
    manifest_entry = {
        "name": [name],
        "id_type": [encoder.id_type],
        "n_documents": [n_documents],
        "n_tokens": [n_tokens],
    }
    yield pa.record_batch({"shard": pa.array([shard_id], pa.int32()), **manifest_entry})


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_SHARD_SCHEMA}, base bigint").parquet(
        f"{folder}/manifest"
    )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``, with one task per shard.

    ``ids`` is an array or, if ``packed``, a binary column of little-endian uint32 values.
    """
    folder = FileSystemClient(spark).uri(folder)
    manifest = read_manifest(spark, folder)

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_shard(
                f"{folder}/{shard['name']}",
                np.dtype(shard["id_type"]),
                shard["base"],
                packed,
            )

    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<bigint>'}"
    return map_partitions(
        manifest.repartition(max(1, manifest.count())), read_shards, schema
    )


def _read_shard(
    prefix: str, id_type: np.dtype, base_offset: int, packed: bool
) -> Iterator[pa.RecordBatch]:
    with _open(f"{prefix}.tokens") as tokens_file, _open(
        f"{prefix}.offsets"
    ) as offsets_file, _open(f"{prefix}.documents") as documents_file:
        offsets = np.frombuffer(offsets_file.read_buffer(), "<u8").astype(np.int64)
        doc_ids = np.frombuffer(documents_file.read_buffer(), "<i8")
        token_counts = np.diff(offsets)
        for batch_slice in bounded_slices(token_counts, _TOKENS_PER_BATCH):
            batch_offsets = lengths_to_offsets(token_counts[batch_slice])
            ids = np.frombuffer(
                tokens_file.read_buffer(batch_offsets[-1] * id_type.itemsize), id_type
            )
            ids_per_doc = (
                binary_array(ids.astype("<u4"), 4 * batch_offsets)
                if packed
                else list_array(ids.astype(np.int64), batch_offsets)
            )
            columns = {
                "doc_id": doc_ids[batch_slice],
                "start": base_offset + offsets[batch_slice],
                "n_tokens": token_counts[batch_slice],
                "ids": ids_per_doc,
            }
            yield pa.record_batch(columns)


def _open(uri: str) -> pa.NativeFile:
    """Memory-map a local file. Files on other file systems cannot be mapped and are opened for range reads."""
    file_system, path = fs.FileSystem.from_uri(uri)
    return (
        pa.memory_map(path)
        if isinstance(file_system, fs.LocalFileSystem)
        else file_system.open_input_file(path)
    )
