"""Find near-duplicate embeddings with the epsilon grid order join (Boehm et al., 2001), an exact similarity join.

Unit vectors with cosine similarity of at least t lie within epsilon = sqrt(2 - 2t) of each other, and so do their
projections onto the leading principal axes. Vectors are sorted by their cell in an epsilon-wide grid on those
axes. Two intervals of the sorted sequence are joined by splitting them recursively and pruning pairs whose bounding
boxes are more than epsilon apart. Spark runs the recursion down to block level; tasks continue it within blocks.

Pruning is data-dependent: isotropic vectors degrade to an all-pairs comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbcast.llm.arrays import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from curbcast.llm.components import label_components
from curbcast.llm.forest import Edges, spanning_edges
from curbcast.llm.staging import outcome, steps
from curbcast.llm.tasks import map_partitions
from curbcast.sources.workspace import Materializer

MIN_COSINE = 0.95

_BLOCKS = (
    "part int, place bigint, low array<double>, high array<double>, content binary"
)
_FINDINGS = "node bigint, other bigint, n_links bigint"
_FAN_OUT = 16
_LEAF_ROWS = 512
# Any orthonormal axes produce the same edges, so PCA can safely be limited to this many coordinates.
_MAX_FITTED_COORDINATES = 1024
# Array length is the first grid coordinate. This scale puts vectors of different lengths more than epsilon apart.
_LENGTH_SCALE = 4.0
_ROUNDING_MARGIN = 1e-6


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    grid_dimensions: int = 16,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    Two rows share an edge if their double-precision cosine similarity is at least ``min_cosine``. ``n_links`` is a
    row's degree. Each connected component is labelled with its minimum id, which is the one kept. Null, empty and
    zero vectors, and those with null or non-finite elements, have no edges. Vectors of different dimensions never
    match. Identical vectors, including duplicate rows, are compared once but all counted. Null ids are dropped.
    """
    if not -1 <= min_cosine <= 1 or grid_dimensions < 1:
        raise ValueError(
            "The cosine must be from -1 to 1, and the grid needs at least one dimension"
        )
    epsilon = math.sqrt(2 - 2 * min_cosine) + _ROUNDING_MARGIN
    rows = embeddings.select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.col("embedding").alias("vector"),
    )
    rows = rows.filter(F.col("vec_id").isNotNull())
    with steps(embeddings.sparkSession) as step:
        by_vector = rows.filter(_is_finite_nonzero("vector")).groupBy("vector")
        nodes = by_vector.agg(
            F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
        )
        nodes = step(nodes.withColumn("node", F.monotonically_increasing_id()))

        blocks = _build_sorted_blocks(
            step, nodes, _principal_axes(nodes, grid_dimensions), epsilon, block_bytes
        )
        pairs = _close_blocks(step, blocks.drop("content"), epsilon)
        for side in ("left", "right"):
            pairs = pairs.join(
                blocks.select(
                    F.col("block").alias(side), F.col("content").alias(f"{side}_rows")
                ),
                side,
            )
        matches = step(
            map_partitions(
                pairs,
                lambda batches: _join_blocks(batches, min_cosine, epsilon),
                _FINDINGS,
            )
        )

        degrees = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        components = label_components(
            step, nodes.select("node", "first_id"), matches.select("node", "other")
        )
        labelled_nodes = step(
            nodes.join(components, "node").join(degrees, "node", "left")
        )
        component_id = F.coalesce("component_id", "vec_id")
        n_links = F.coalesce("n_links", F.lit(0)) + F.coalesce(
            F.col("copies") - 1, F.lit(0)
        )
        is_canonical = component_id == F.col("vec_id")
        output_columns = (
            n_links.alias("n_links"),
            component_id.alias("component_id"),
            is_canonical.alias("kept"),
        )
        return outcome(
            rows.join(labelled_nodes, "vector", "left").select(
                "vec_id", *output_columns
            )
        )


def _is_finite_nonzero(column: str) -> Column:
    is_finite = F.forall(column, lambda value: F.abs(value) < math.inf)
    return is_finite & F.exists(column, lambda value: value != 0)


def _unit_vectors(vectors: pa.ListArray, width: int) -> np.ndarray:
    """L2-normalise the vectors, then truncate or zero-pad them to ``width`` coordinates."""
    values = vectors.flatten().cast(pa.float64()).to_numpy()
    lengths = pc.list_value_length(vectors).to_numpy()
    starts = lengths_to_offsets(lengths)[:-1]
    values = values / np.repeat(np.maximum.reduceat(np.abs(values), starts), lengths)
    values /= np.repeat(np.sqrt(np.add.reduceat(values**2, starts)), lengths)
    normalised = np.zeros((len(vectors), width))
    normalised[np.arange(width) < lengths[:, None]] = values[
        concat_ranges(starts, starts + np.minimum(lengths, width))
    ]
    return normalised


def _principal_axes(nodes: DataFrame, n_axes: int) -> np.ndarray:
    """Return the leading eigenvectors, as columns, of the covariance matrix of all distinct unit vectors."""
    width = min(
        nodes.agg(F.max(F.size("vector"))).first()[0] or 1, _MAX_FITTED_COORDINATES
    )

    def compute_partial_gram(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width + 1, width + 1))
        for batch in batches:
            augmented = np.pad(
                _unit_vectors(batch["vector"], width),
                ((0, 0), (0, 1)),
                constant_values=1,
            )
            gram += augmented.T @ augmented
        yield pa.record_batch({"entry": np.arange(gram.size), "product": gram.ravel()})

    partial_sums = map_partitions(
        nodes.select("vector"), compute_partial_gram, "entry bigint, product double"
    )
    totals = (
        partial_sums.groupBy("entry").agg(F.sum("product").alias("product")).toArrow()
    )
    gram = np.zeros((width + 1, width + 1))
    gram.flat[totals["entry"].to_numpy()] = totals["product"].to_numpy()
    sums, n_rows = gram[-1, :-1], max(gram[-1, -1], 1)
    return np.linalg.eigh(gram[:-1, :-1] - np.outer(sums, sums) / n_rows)[1][:, ::-1][
        :, :n_axes
    ]


@dataclass(frozen=True)
class _Block:
    """Consecutive vectors in grid order. Each ``point`` is a vector's scaled array length and its projection."""

    nodes: np.ndarray
    copies: np.ndarray
    points: np.ndarray
    units: np.ndarray

    @staticmethod
    def pack(rows: pa.Table) -> bytes:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema) as writer:
            writer.write_table(rows)
        return sink.getvalue().to_pybytes()

    @classmethod
    def unpack(cls, content: bytes) -> _Block:
        rows = pa.ipc.open_stream(content).read_all()
        unit_vectors = _unit_vectors(
            rows["vector"].combine_chunks(), len(rows["vector"][0])
        )
        return cls(
            rows["node"].to_numpy(),
            rows["copies"].to_numpy(),
            _points_to_numpy(rows),
            unit_vectors,
        )


def _points_to_numpy(rows: pa.Table) -> np.ndarray:
    return pc.list_flatten(rows["point"]).to_numpy().reshape(len(rows), -1)


def _build_sorted_blocks(
    step: Materializer,
    nodes: DataFrame,
    axes: np.ndarray,
    epsilon: float,
    block_bytes: int,
) -> DataFrame:
    """Sort the vectors in grid order and pack them into consecutively numbered blocks with bounding boxes."""

    def project(batch: pa.RecordBatch) -> pa.RecordBatch:
        lengths = pc.list_value_length(batch["vector"]).to_numpy()
        points = np.column_stack(
            [lengths * _LENGTH_SCALE, _unit_vectors(batch["vector"], len(axes)) @ axes]
        )
        return batch.append_column(
            "point",
            list_array(points.ravel(), np.arange(len(batch) + 1) * points.shape[1]),
        )

    vectors = nodes.select("node", "copies", "vector")
    points = map_partitions(
        vectors,
        lambda rows: map(project, rows),
        f"{vectors.schema.toDDL()}, point array<double>",
    )
    cells = points.withColumn(
        "cell", F.transform("point", lambda value: F.floor(value / epsilon))
    )
    sorted_points = (
        cells.repartitionByRange("cell", "node")
        .sortWithinPartitions("cell", "node")
        .drop("cell")
    )
    blocks = step(
        map_partitions(
            sorted_points, lambda batches: _pack_blocks(batches, block_bytes), _BLOCKS
        )
    )

    offset = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    partition_offsets = step(
        blocks.groupBy("part").count().select("part", offset.alias("base"))
    )
    with_offsets = blocks.join(F.broadcast(partition_offsets), "part")
    return with_offsets.select(
        (F.col("base") + F.col("place")).alias("block"), "low", "high", "content"
    )


def _pack_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
    for block_index, rows in enumerate(_chunk_by_dimension(batches, block_bytes)):
        box = {
            "low": [_points_to_numpy(rows).min(axis=0)],
            "high": [_points_to_numpy(rows).max(axis=0)],
        }
        yield pa.record_batch(
            {
                "part": partition_id,
                "place": [block_index],
                **box,
                "content": [_Block.pack(rows)],
            }
        )


def _chunk_by_dimension(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    """Yield chunks of consecutive vectors of equal dimension, each up to ``block_bytes`` in double precision."""
    buffer, dimension, capacity = [], 0, 0
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"]).to_numpy()
        bounds = np.append(run_starts(lengths), len(batch)).tolist()
        for start, end in zip(bounds, bounds[1:]):
            while start < end:
                if capacity == 0 or lengths[start] != dimension:
                    if buffer:
                        yield pa.Table.from_batches(buffer)
                    buffer, dimension = [], int(lengths[start])
                    capacity = max(1, block_bytes // (8 * dimension))
                buffer.append(batch[start : min(end, start + capacity)])
                start = start + len(buffer[-1])
                capacity = capacity - len(buffer[-1])
    if buffer:
        yield pa.Table.from_batches(buffer)


def _close_blocks(step: Materializer, boxes: DataFrame, epsilon: float) -> DataFrame:
    """Return the candidate block pairs (``left`` <= ``right``) that pass bounding-box pruning at every level."""
    levels, n_boxes = [step(boxes)], boxes.count()
    while n_boxes > _FAN_OUT:
        levels.append(step(_merge_bounding_boxes(levels[-1])))
        n_boxes = math.ceil(n_boxes / _FAN_OUT)

    pairs = boxes.sparkSession.range(1).select(
        F.col("id").alias("left"), F.col("id").alias("right")
    )
    for level in reversed(levels):
        for side in ("left", "right"):
            child_ids = F.sequence(
                F.col(side) * _FAN_OUT, (F.col(side) + 1) * _FAN_OUT - 1
            )
            bounds = level.select(
                F.col("block").alias(side),
                F.arrays_zip("low", "high").alias(f"{side}_box"),
            )
            pairs = pairs.withColumn(side, F.explode(child_ids)).join(bounds, side)
        gaps = F.zip_with(
            "left_box",
            "right_box",
            lambda a, b: F.greatest(a.low - b.high, b.low - a.high, F.lit(0.0)),
        )
        within_epsilon = (
            F.aggregate(gaps, F.lit(0.0), lambda acc, gap: acc + gap * gap)
            <= epsilon**2
        )
        pairs = step(
            pairs.filter(F.expr("left <= right") & within_epsilon)
            .select("left", "right")
            .hint("rebalance")
        )
    return pairs


def _merge_bounding_boxes(boxes: DataFrame) -> DataFrame:
    bounds = boxes.select(
        F.expr(f"block DIV {_FAN_OUT} AS block"),
        F.posexplode(F.arrays_zip("low", "high")),
    )
    merged_bounds = bounds.groupBy("block", "pos").agg(
        F.min("col.low").alias("low"), F.max("col.high").alias("high")
    )
    box = F.sort_array(F.collect_list(F.struct("pos", "low", "high")))
    return merged_bounds.groupBy("block").agg(
        box["low"].alias("low"), box["high"].alias("high")
    )


def _join_blocks(
    pairs: Iterable[pa.RecordBatch], min_cosine: float, epsilon: float
) -> Iterator[pa.RecordBatch]:
    """Yield ``_FINDINGS`` batches: spanning edges between similar nodes, and self-loops that carry degree counts."""
    for pair in (
        row
        for batch in pairs
        for i in range(len(batch))
        for row in batch.slice(i, 1).to_pylist()
    ):
        left = _Block.unpack(pair["left_rows"])
        right = (
            left if pair["left"] == pair["right"] else _Block.unpack(pair["right_rows"])
        )
        join = _IntervalJoin(left, right, min_cosine, epsilon)
        for src, dst in spanning_edges(
            join.links(slice(0, len(left.nodes)), slice(0, len(right.nodes)))
        ):
            yield pa.record_batch(
                {"node": src, "other": dst, "n_links": np.zeros_like(src)}
            )
        for block, degrees in ((left, join.left_counts), (right, join.right_counts)):
            matched_nodes = block.nodes[degrees > 0]
            yield pa.record_batch(
                {
                    "node": matched_nodes,
                    "other": matched_nodes,
                    "n_links": degrees[degrees > 0],
                }
            )


class _IntervalJoin:
    """Recursive similarity join of two blocks. Accumulates each vector's degree as edges are found."""

    def __init__(self, left: _Block, right: _Block, min_cosine: float, epsilon: float):
        self._left = left
        self._right = right
        self._min_cosine = min_cosine
        self._epsilon = epsilon
        self.left_counts = np.zeros_like(left.copies)
        self.right_counts = np.zeros_like(right.copies)

    def links(self, left_slice: slice, right_slice: slice) -> Iterator[Edges]:
        is_below_diagonal = (
            self._left is self._right and left_slice.start >= right_slice.stop
        )
        if is_below_diagonal or self._are_distant(left_slice, right_slice):
            return
        slice_pairs = list(
            product(_split_interval(left_slice), _split_interval(right_slice))
        )
        if len(slice_pairs) == 1:
            yield self._compare(left_slice, right_slice)
        else:
            for pair in slice_pairs:
                yield from self.links(*pair)

    def _are_distant(self, left_slice: slice, right_slice: slice) -> bool:
        a = self._left.points[left_slice]
        b = self._right.points[right_slice]
        gaps = np.maximum(
            a.min(axis=0) - b.max(axis=0), b.min(axis=0) - a.max(axis=0)
        ).clip(0)
        return gaps @ gaps > self._epsilon**2

    def _compare(self, left_slice: slice, right_slice: slice) -> Edges:
        similarities = self._left.units[left_slice] @ self._right.units[right_slice].T
        rows, columns = np.divmod(
            np.flatnonzero(similarities >= self._min_cosine), similarities.shape[1]
        )
        rows = rows + left_slice.start
        columns = columns + right_slice.start
        if self._left is self._right:
            rows, columns = rows[rows < columns], columns[rows < columns]
        np.add.at(self.left_counts, rows, self._right.copies[columns])
        np.add.at(self.right_counts, columns, self._left.copies[rows])
        return self._left.nodes[rows], self._right.nodes[columns]


def _split_interval(interval: slice) -> list[slice]:
    if interval.stop - interval.start <= _LEAF_ROWS:
        return [interval]
    middle = (interval.start + interval.stop) // 2
    return [slice(interval.start, middle), slice(middle, interval.stop)]
