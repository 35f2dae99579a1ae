"""A regression tree ensemble stored as flat arrays, for vectorized scoring of Arrow batches inside Spark tasks."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

from curbcast.functions.times import DAYS_PER_WEEK, SATURDAY
from curbcast.operators.features import FEATURES

INDICATOR_PREFIX = "loc_"
NODE_FIELDS = ("feature", "threshold", "yes_node", "no_node", "leaf")
NODE_COLUMNS = ("round_no", "tree_id", "position", *NODE_FIELDS)

_CELLS_PER_CHUNK = 1 << 17
_WEEKDAY_OF_EPOCH = 3

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class TreeEnsemble:
    """An additive ensemble of regression trees.

    ``nodes`` has one row of ``NODE_COLUMNS`` per node, with each tree's root at position 0. A row goes to
    ``yes_node`` if its feature is below the threshold, else to ``no_node``. A feature is one of ``FEATURES`` or a
    one-hot indicator ``loc_<zone>``. Leaf values sum to the prediction, or to log(1 + prediction) with ``log_scale``.
    """

    def __init__(self, nodes: pd.DataFrame, log_scale: bool = False):
        self.log_scale = log_scale
        self.nodes = nodes = nodes[list(NODE_COLUMNS)].sort_values(
            list(NODE_COLUMNS[:3]), ignore_index=True
        )
        indicators = sorted(set(nodes["feature"].dropna()) - set(FEATURES))
        unknown_features = [
            name for name in indicators if not name.startswith(INDICATOR_PREFIX)
        ]
        if unknown_features:
            raise ValueError(
                f"The model uses unknown features: {', '.join(unknown_features)}"
            )
        self._inputs = pd.Index([*FEATURES, *indicators])

        # Leaves point to themselves, so all rows can take the same number of steps through all trees.
        node_idx = np.arange(len(nodes))
        root_idx = node_idx - nodes["position"].to_numpy(np.intp)
        is_leaf = nodes["feature"].isna().to_numpy()
        child_offsets = np.nan_to_num(
            nodes[["yes_node", "no_node"]].to_numpy(float)
        ).astype(np.intp)
        children = np.where(
            is_leaf[:, None], node_idx[:, None], root_idx[:, None] + child_offsets
        )
        self._children = children.ravel()
        self._input = np.maximum(self._inputs.get_indexer(nodes["feature"]), 0)
        self._threshold = nodes["threshold"].to_numpy(float)
        self._leaf = nodes["leaf"].to_numpy(float)
        self._roots = np.unique(root_idx)

        tree_rounds = nodes["round_no"].to_numpy(np.int32)[self._roots]
        self.rounds = np.unique(tree_rounds)
        self._last_tree_of_round = (
            np.searchsorted(tree_rounds, self.rounds, side="right") - 1
        )

        self._depth, frontier = 0, self._roots
        while not is_leaf[frontier].all():
            self._depth = self._depth + 1
            frontier = np.unique(children[frontier[~is_leaf[frontier]]])
            if self._depth > len(nodes):
                raise ValueError("A tree of the model contains a cycle")

    def predict(self, pdf: pd.DataFrame) -> np.ndarray:
        """Return a prediction for each row from its ``zone_id`` and ``FEATURES``."""
        return np.concatenate(
            [self._scores(inputs) for inputs in self._observed_inputs(pdf)]
        )

    def predict_by_round(self, pdf: pd.DataFrame) -> np.ndarray:
        """Return staged predictions for each row, using the trees up to each of ``rounds``."""
        cumulative_sums = (
            self._leaves(inputs).cumsum(axis=1) for inputs in self._observed_inputs(pdf)
        )
        return self._unscale(
            np.concatenate(
                [sums[:, self._last_tree_of_round] for sums in cumulative_sums]
            )
        )

    def count_visits(self, pdf: pd.DataFrame) -> np.ndarray:
        """Count the rows that reach each node in ``nodes``."""
        visits = np.zeros(len(self.nodes), np.int64)
        for inputs in self._observed_inputs(pdf):
            prev_idx = -1
            for node_idx in self._walk(inputs):
                visits += np.bincount(
                    node_idx[node_idx != prev_idx], minlength=len(visits)
                )
                prev_idx = node_idx
        return visits

    def roll_forward(self, seeds: pd.DataFrame, num_days: int) -> np.ndarray:
        """Recursively forecast ``num_days`` days from each seed row's ``first_day``.

        Each prediction is appended to the history. ``recent`` holds up to seven of the latest values. While the
        history is shorter than that, the 7-day lag and rolling average fall back to ``history_mean``.
        """
        return np.concatenate(
            [self._roll_chunk(chunk, num_days) for chunk in self._chunks(seeds)]
        )

    def _roll_chunk(self, seeds: pd.DataFrame, num_days: int) -> np.ndarray:
        values = np.full((len(seeds), DAYS_PER_WEEK + num_days), np.nan)
        for row_idx, recent in enumerate(seeds["recent"]):
            values[row_idx, DAYS_PER_WEEK - len(recent) : DAYS_PER_WEEK] = recent
        inputs = self._zone_inputs(seeds["zone_id"])
        first_day = seeds["first_day"].to_numpy("datetime64[D]")
        fallback = seeds["history_mean"].to_numpy(float)
        for step in range(num_days):
            day = first_day + step
            weekday = (day.astype(np.int64) + _WEEKDAY_OF_EPOCH) % DAYS_PER_WEEK
            lags = values[:, step : step + DAYS_PER_WEEK]
            has_short_history = np.isnan(lags[:, 0])
            features = {
                "dayofweek": weekday,
                "month": day.astype("datetime64[M]").astype(np.int64) % 12 + 1,
                "is_weekend": weekday >= SATURDAY,
                "trip_count_lag1": lags[:, -1],
                "trip_count_lag7": np.where(has_short_history, fallback, lags[:, 0]),
                "rolling_avg": np.where(
                    has_short_history, fallback, lags.sum(axis=1) / DAYS_PER_WEEK
                ),
            }
            for col_idx, name in enumerate(FEATURES):
                inputs[:, col_idx] = features[name]
            values[:, step + DAYS_PER_WEEK] = self._scores(inputs)
        return values[:, DAYS_PER_WEEK:]

    def _chunks(self, pdf: pd.DataFrame) -> Iterator[pd.DataFrame]:
        chunk_size = max(1, _CELLS_PER_CHUNK // (len(self._roots) + len(self._inputs)))
        return (
            pdf.iloc[start : start + chunk_size]
            for start in range(0, max(len(pdf), 1), chunk_size)
        )

    def _zone_inputs(self, zone_ids: pd.Series) -> np.ndarray:
        inputs = np.zeros((len(zone_ids), len(self._inputs)))
        indicator_idx = self._inputs.get_indexer(
            INDICATOR_PREFIX + zone_ids.astype(str)
        )
        inputs[indicator_idx >= 0, indicator_idx[indicator_idx >= 0]] = 1.0
        return inputs

    def _observed_inputs(self, pdf: pd.DataFrame) -> Iterator[np.ndarray]:
        for chunk in self._chunks(pdf):
            inputs = self._zone_inputs(chunk["zone_id"])
            inputs[:, : len(FEATURES)] = chunk[list(FEATURES)].to_numpy(float)
            yield inputs

    def _scores(self, inputs: np.ndarray) -> np.ndarray:
        return self._unscale(self._leaves(inputs).sum(axis=1))

    def _unscale(self, raw_scores: np.ndarray) -> np.ndarray:
        return np.expm1(raw_scores) if self.log_scale else raw_scores

    def _leaves(self, inputs: np.ndarray) -> np.ndarray:
        """Return the leaf value that each row reaches in each tree."""
        *_, leaf_idx = self._walk(inputs)
        return self._leaf.take(leaf_idx)

    def _walk(self, inputs: np.ndarray) -> Iterator[np.ndarray]:
        """Traverse the trees level by level, yielding each row's current node index in each tree."""
        row_offsets = np.arange(len(inputs))[:, None] * inputs.shape[1]
        node_idx = np.broadcast_to(self._roots, (len(inputs), len(self._roots)))
        yield node_idx
        for _ in range(self._depth):
            is_below = inputs.take(
                row_offsets + self._input.take(node_idx)
            ) < self._threshold.take(node_idx)
            node_idx = self._children.take(2 * node_idx + ~is_below)
            yield node_idx
