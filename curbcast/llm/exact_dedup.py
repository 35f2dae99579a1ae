"""Exact deduplication by deterministic naming (Karp, Miller and Rosenberg, 1972), unaffected by hash collisions.

Texts are split into fixed-size blocks. Sorting makes identical blocks adjacent, and each run is assigned an integer
content id (the ``name`` column). Adjacent ids are paired and assigned new ids in the same way, level by level, until
each text has a single root id. Two texts are equal if and only if they end at the same level with the same id.

The text is shuffled only once, in blocks, so very long texts and large duplicate groups do not cause task skew.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbcast.llm.arrays import binary_array, flatten, concat_ranges
from curbcast.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    select_with_document_key,
    filter_documents,
    text,
    text_bytes,
)
from curbcast.llm.staging import outcome, steps
from curbcast.llm.tasks import map_chunks, map_partitions
from curbcast.sources.workspace import Materializer

BLOCK_BYTES = 2048

_NODE = "doc_id bigint, text_key bigint, position bigint, n_nodes bigint"
_FACTS = "n_chars int, text_sha256 string"
_NAME_BITS_PER_PARTITION = 36


def without_white_space(data: bytes) -> bytes:
    return data.translate(None, b" \t\n\v\f\r")


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[bytes], bytes] = without_white_space,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``text_key`` per row with an id.

    Rows are grouped by their normalised UTF-8 bytes; null and empty texts share a group. Each group keeps the row
    with the most characters before normalisation, breaking ties by smallest id. Duplicate rows all count towards
    ``group_size``, but only one is marked ``kept``. The digest of the normalised text is informational only.
    """
    if block_bytes < 1:
        raise ValueError("A block needs at least one byte")
    texts = select_with_document_key(
        docs, F.length(text()).alias("n_chars"), text_bytes().alias("data")
    )
    blocks = map_chunks(
        texts,
        lambda chunk: _cut(chunk, normalise, block_bytes),
        f"{_NODE}, {_FACTS}, content binary",
    )
    with steps(docs.sparkSession) as step:
        leaves = _assign_content_ids(step, blocks)
        metadata = leaves.filter("position = 0").select(
            *DOCUMENT_KEY_COLUMNS, "n_chars", "text_sha256"
        )
        # Any unique id works as a tie-breaker for duplicate rows; this one avoids shuffling them into a single task.
        row_id = F.monotonically_increasing_id()
        members = step(
            metadata.join(
                step(_compute_document_content_ids(step, leaves)), DOCUMENT_KEY_COLUMNS
            ).withColumn("repeat", row_id)
        )

        sort_key = F.struct(
            (-F.col("n_chars")).alias("shortness"), *DOCUMENT_KEY_COLUMNS, "repeat"
        )
        aggregations = F.count("*").alias("group_size"), F.min(sort_key).alias("best")
        groups = step(members.groupBy("level", "name").agg(*aggregations))
        columns = (
            F.col("best.doc_id").alias("keep_id"),
            "group_size",
            (sort_key == F.col("best")).alias("kept"),
        )
        return outcome(
            members.join(groups, ["level", "name"]).select(
                "doc_id", *columns, "text_sha256", "text_key"
            )
        )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Callable[[bytes], bytes] = without_white_space
) -> DataFrame:
    """Return the row that ``find_exact_duplicates`` keeps from each duplicate group, with all its columns."""
    return filter_documents(docs, find_exact_duplicates(docs, normalise).filter("kept"))


def _cut(
    texts: pa.RecordBatch, normalise: Callable[[bytes], bytes], block_bytes: int
) -> pa.RecordBatch:
    """Split each normalised text into blocks (one if it is empty). The first block carries the row's metadata."""
    normalised = [normalise(data) for data in texts["data"].to_pylist()]
    data, offsets = flatten(pa.array(normalised, pa.large_binary()))
    n_blocks = np.maximum(1, -(-np.diff(offsets) // block_bytes))
    row_indices = np.repeat(np.arange(len(n_blocks)), n_blocks)
    positions = concat_ranges(0 * n_blocks, n_blocks)
    metadata_indices = pa.array(row_indices, mask=positions > 0)
    return pa.record_batch(
        {
            **{name: texts[name].take(row_indices) for name in DOCUMENT_KEY_COLUMNS},
            "position": positions,
            "n_nodes": n_blocks[row_indices],
            "n_chars": texts["n_chars"].take(metadata_indices),
            "text_sha256": pa.array(
                [hashlib.sha256(data).hexdigest() for data in normalised]
            ).take(metadata_indices),
            "content": binary_array(
                data,
                np.append(offsets[row_indices] + positions * block_bytes, len(data)),
            ),
        }
    )


def _compute_document_content_ids(step: Materializer, leaves: DataFrame) -> DataFrame:
    """Reduce each document to a single root node and return its ``level`` and content id (``name``)."""
    levels = [leaves]
    max_blocks = leaves.agg(F.max("n_nodes")).first()[0] or 1
    for _ in range((max_blocks - 1).bit_length()):
        levels.append(
            _assign_content_ids(
                step, _pair_adjacent_nodes(levels[-1].filter("n_nodes > 1"))
            )
        )
    roots = (
        nodes.filter("n_nodes = 1").select(
            *DOCUMENT_KEY_COLUMNS, F.lit(level).alias("level"), "name"
        )
        for level, nodes in enumerate(levels)
    )
    return reduce(DataFrame.union, roots).dropDuplicates(DOCUMENT_KEY_COLUMNS)


def _pair_adjacent_nodes(nodes: DataFrame) -> DataFrame:
    """Build the parent nodes, whose content is the ids of two adjacent children or of an unpaired last child."""
    parents = nodes.groupBy(
        *DOCUMENT_KEY_COLUMNS,
        F.expr("position DIV 2 AS position"),
        F.expr("(n_nodes + 1) DIV 2 AS n_nodes"),
    )
    left, right = (
        F.max(F.when(F.col("position") % 2 == side, F.col("name"))).cast("string")
        for side in (0, 1)
    )
    return parents.agg(F.concat_ws(" ", left, right).cast("binary").alias("content"))


def _assign_content_ids(step: Materializer, nodes: DataFrame) -> DataFrame:
    """Replace ``content`` with an id (``name``) that nodes share if and only if their content is identical.

    Sorting by checksum first keeps the range bounds small and most comparisons cheap; equality is always checked
    on the bytes. Range partitioning can split a run of identical content, giving it a different id in each
    partition. The content at both boundaries of every partition is therefore retained to reconcile those ids.
    """
    base_schema = nodes.drop("content").schema
    hashed = nodes.withColumn("checksum", _checksum("content"))
    ordered = hashed.repartitionByRange(
        "checksum", "doc_id", "position"
    ).sortWithinPartitions("checksum", "content")
    with_ids = step(
        map_partitions(
            ordered,
            _assign_run_ids,
            f"{base_schema.toDDL()}, name bigint, border binary",
        )
    )

    boundaries = with_ids.filter(F.col("border").isNotNull())
    id_mapping = boundaries.select(
        "name", F.min("name").over(Window.partitionBy("border")).alias("first_name")
    )
    reconciled = with_ids.filter(F.col("border").isNull()).join(
        F.broadcast(id_mapping), "name", "left"
    )
    return reconciled.select(
        *base_schema.names, F.coalesce("first_name", "name").alias("name")
    )


def _checksum(column: str) -> Column:
    return F.xxhash64(column)


def _assign_run_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign run ids in a sorted partition, then emit a ``border`` row per run with its first or last checksum."""
    last_id = TaskContext.get().partitionId() << _NAME_BITS_PER_PARTITION
    last_content, boundaries, with_ids = None, None, None
    for batch in batches:
        content = batch["content"]
        differs = pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        is_run_start = np.append(content[0].as_py() != last_content, differs)
        run_ids = last_id + np.cumsum(is_run_start)
        last_id = run_ids[-1]
        last_content = content[-1].as_py()

        runs = pa.table(
            {"checksum": batch["checksum"], "name": run_ids, "border": content}
        ).filter(is_run_start)
        runs = runs if boundaries is None else pa.concat_tables([boundaries, runs])
        boundaries = runs.filter(
            pc.is_in(runs["checksum"], runs["checksum"].take([0, len(runs) - 1]))
        )
        with_ids = batch.drop_columns(["content", "checksum"]).append_column(
            "name", pa.array(run_ids)
        )
        yield with_ids.append_column("border", pa.nulls(len(batch), content.type))
    if with_ids is not None:
        null_columns = {
            field.name: pa.nulls(len(boundaries), field.type)
            for field in with_ids.schema
        }
        yield from pa.table(
            {**null_columns, "name": boundaries["name"], "border": boundaries["border"]}
        ).to_batches()
