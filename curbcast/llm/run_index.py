"""An r-index (Gagie, Navarro and Prezza, 2018) over one text shard, with matching statistics queries.

The index stores the run-length encoded Burrows-Wheeler transform (BWT) and samples the suffix array only at run
boundaries. Matching statistics are streamed following Boucher et al. (2021): apply the LF mapping while the current
row's symbol extends the match; on a mismatch, jump to the nearer run boundary with the required symbol, whose text
position is sampled.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Symbols are byte values plus one. 0 is the end-of-text sentinel, and the two separators never match.
TEXT_SEPARATOR, PATTERN_SEPARATOR = 257, 258

_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 7
_LANES = 2048


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only ties. ``text`` must end in a unique 0 sentinel."""
    size, prefix_len = len(text), _SYMBOLS_PER_KEY
    padded = np.pad(text, (0, prefix_len))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys = keys << _SYMBOL_BITS | padded[offset : offset + size]
    suffixes = np.argsort(keys)
    keys = keys[suffixes]
    rows = np.arange(size)
    rank = np.empty(size, np.int64)
    while True:
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank[suffixes[rows]] = np.maximum.accumulate(np.where(is_group_start, rows, 0))
        rows = rows[~(is_group_start & np.append(is_group_start[1:], True))]
        if not len(rows):
            return suffixes
        tied_suffixes = suffixes[rows]
        keys = rank[tied_suffixes] * size + rank[tied_suffixes + prefix_len]
        order = np.argsort(keys, kind="stable")
        suffixes[rows], keys, prefix_len = (
            tied_suffixes[order],
            keys[order],
            2 * prefix_len,
        )


class RunLengthIndex:
    """Run-length BWT index over a symbol sequence. Stores the text plus a few integers per run."""

    def __init__(self, symbols: np.ndarray):
        self._text = np.pad(symbols, (0, 1))
        text_positions = (suffix_array(self._text) - 1) % len(self._text)
        bwt = self._text[text_positions]
        self._starts = np.flatnonzero(np.append(True, bwt[1:] != bwt[:-1]))
        self._lengths = np.diff(self._starts, append=len(bwt))
        self._heads = bwt[self._starts]
        self._first_sample = text_positions[self._starts]
        self._last_sample = text_positions[self._starts + self._lengths - 1]

        # The LF mapping moves each run as a contiguous block to its position among the runs sorted by symbol.
        self._by_symbol = np.argsort(self._heads, kind="stable")
        self._symbol_keys = (
            self._heads[self._by_symbol].astype(np.int64) * self.runs + self._by_symbol
        )
        self._targets = np.empty(self.runs, np.int64)
        self._targets[self._by_symbol] = (
            np.cumsum(self._lengths[self._by_symbol]) - self._lengths[self._by_symbol]
        )

    @property
    def runs(self) -> int:
        return len(self._starts)

    def matching_statistics(self, pattern: np.ndarray, limit: int) -> np.ndarray:
        """Return the length of the longest text match starting at each pattern position, capped at ``limit``.

        The cap bounds the lookahead, so the pattern is split into overlapping lanes that are processed in
        lockstep, each from right to left.
        """
        lane_width = max(1, -(-len(pattern) // _LANES))
        lane_starts = np.arange(0, len(pattern), lane_width)
        padded = np.pad(
            pattern, (0, lane_width + 2 * limit), constant_values=PATTERN_SEPARATOR
        )
        pattern_windows = sliding_window_view(padded, limit)
        text_windows = sliding_window_view(np.pad(self._text, (0, limit)), limit)
        rows, match_lengths = np.zeros((2, len(lane_starts)), np.int64)
        statistics = np.empty((lane_width, len(lane_starts)), np.int32)
        for offset in reversed(range(lane_width + limit - 1)):
            run_idx = np.searchsorted(self._starts, rows, side="right") - 1
            rows += self._targets[run_idx] - self._starts[run_idx]
            match_lengths += 1
            mismatches = np.flatnonzero(
                self._heads[run_idx] != padded[lane_starts + offset]
            )
            rows[mismatches], match_lengths[mismatches] = self._jump(
                run_idx[mismatches],
                pattern_windows[lane_starts[mismatches] + offset],
                text_windows,
            )
            if offset < lane_width:
                statistics[offset] = np.minimum(match_lengths, limit)
        return statistics.T.ravel()[: len(pattern)]

    def _jump(
        self, run_idx: np.ndarray, pattern_windows: np.ndarray, text_windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """LF-map the nearest row above or below with the required symbol, whichever gives the longer match."""
        insertion_idx = np.searchsorted(
            self._symbol_keys,
            pattern_windows[:, 0].astype(np.int64) * self.runs + run_idx,
        )
        run_above = self._by_symbol[insertion_idx - 1]
        run_below = self._by_symbol[np.minimum(insertion_idx, self.runs - 1)]
        lcp_above = _common_prefix_length(
            text_windows[self._last_sample[run_above]], pattern_windows
        )
        lcp_below = _common_prefix_length(
            text_windows[self._first_sample[run_below]], pattern_windows
        )
        rows = np.where(
            lcp_above > lcp_below,
            self._targets[run_above] + self._lengths[run_above] - 1,
            self._targets[run_below],
        )
        return rows, np.maximum(lcp_above, lcp_below)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    is_mismatch = np.ones((len(left), left.shape[1] + 1), bool)
    np.not_equal(left, right, out=is_mismatch[:, :-1])
    return is_mismatch.argmax(axis=1)
