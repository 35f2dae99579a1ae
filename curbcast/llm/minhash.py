"""Character shingling, MinHash LSH banding and exact Jaccard similarity using only Spark built-in functions."""

from __future__ import annotations

import random
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASHES = [f"hash_{i}" for i in range(16)]
# Whole-stage codegen only applies to joins with at most 100 fields, so two sketches must fit within that limit.
_WORDS = [f"word_{i}" for i in range(40)]
SKETCH = ["size", *_WORDS]


@dataclass(frozen=True)
class _Shingler:
    """Extracts shingles using a fixed-``width`` encoding, so each can be sliced without scanning the line."""

    size: int
    encoding: str
    width: int

    def hash_rows(self, lines: DataFrame) -> DataFrame:
        """Explode ``line`` into rows of 32-bit ``_HASHES`` of consecutive shingles. The last shingle may repeat.

        Explode and aggregate benefit from codegen and run several times faster than a higher-order array
        function. Packing many shingles into each row amortizes the cost of updating the aggregates.
        """
        keys = lines.drop("line").columns
        encoded = F.col("encoded")
        rows = lines.select(*keys, self._encode("line").alias("encoded"))
        rows = rows.withColumn("start", F.explode(self._starts(encoded, len(_HASHES))))
        starts = (
            F.least(F.col("start") + i * self.width, self._last_start(encoded))
            for i in range(len(_HASHES))
        )
        return rows.select(
            *keys, *(F.hash(self._shingle(encoded, start)) for start in starts)
        ).toDF(*keys, *_HASHES)

    def shingle_set(self, line_col: str) -> Column:
        """Return the line's distinct shingles as an array of 64-bit hashes."""

        def hash_shingles(encoded: Column) -> Column:
            return F.transform(
                self._starts(encoded, 1),
                lambda start: F.xxhash64(self._shingle(encoded, start)),
            )

        # Bind the line to a lambda argument so it is read once. A column reference would be copied per shingle.
        return F.array_distinct(
            F.transform(F.array(self._encode(line_col)), hash_shingles)[0]
        )

    def _encode(self, line_col: str) -> Column:
        return F.encode(F.make_valid_utf8(line_col), self.encoding)

    def _shingle(self, encoded: Column, start: Column) -> Column:
        return F.substring(encoded, start, self.size * self.width)

    def _starts(self, encoded: Column, stride: int) -> Column:
        return F.sequence(
            F.lit(1), self._last_start(encoded), F.lit(stride * self.width)
        )

    def _last_start(self, encoded: Column) -> Column:
        return F.greatest(F.length(encoded) - (self.size * self.width - 1), F.lit(1))


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for finding lines whose character shingles have a Jaccard similarity of at least ``threshold``.

    A line shorter than ``shingle_size`` is treated as a single shingle. Two lines with similarity s share a band
    with probability about 1 - (1 - s ** band_size) ** bands: by default, 99.5% at 0.8 and 99.998% at 0.9.
    """

    threshold: float = 0.8
    shingle_size: int = 8
    bands: int = 10
    band_size: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_size, self.bands, self.band_size) < 1
        ):
            raise ValueError(
                "The threshold must be above 0 and up to 1, and all sizes must be positive"
            )

    def band_keys(self, lines: DataFrame) -> DataFrame:
        """Replace ``line`` with a ``bands`` array of one key per band. The other columns must form a unique key.

        The signature uses one permutation hashing (Li et al., 2012): hashes are split into bins and each bin
        keeps its minimum. Empty bins are densified from the first non-empty bin in a per-bin random order
        (Shrivastava, 2017). Only this method uses UTF-16, which halves the bytes to hash but counts characters
        outside the Basic Multilingual Plane as two.
        """
        keys = lines.drop("line").columns
        bins = [f"bin_{i}" for i in range(self.bands * self.band_size)]
        bits = 31 - len(bins).bit_length()
        binned = (
            f"(({name} >>> 16) * {len(bins)} >> 16 << {bits}) | ({name} & {(1 << bits) - 1})"
            for name in _HASHES
        )
        hashes = _Shingler(self.shingle_size, "UTF-16LE", width=2).hash_rows(lines)
        hashes = hashes.selectExpr(*keys, *binned).toDF(*keys, *_HASHES)
        hashes = hashes.withColumn(
            "touched", _slot_bitmask(f"{name} >> {bits}" for name in _HASHES)
        )

        def aggregate_bin_min(bin_idx: int) -> Column:
            """Return the bin's minimum hash. XOR clears its bin prefix and leaves other bins' hashes out of range."""
            xor_exprs = ", ".join(f"{name} ^ {bin_idx << bits}" for name in _HASHES)
            return _filter_aggregate_by_slot(
                f"min(least({1 << bits}, {xor_exprs}))", bin_idx
            ).alias(bins[bin_idx])

        rng = random.Random(self.seed)
        densified_bins = [
            F.expr(f"coalesce({name}, {', '.join(rng.sample(bins, len(bins)))})")
            for name in bins
        ]
        bands = F.array(
            *(
                F.array(*densified_bins[band :: self.bands])
                for band in range(self.bands)
            )
        )
        densified_keys = F.transform(
            bands, lambda values, band: F.xxhash64(band, values)
        )
        direct_keys = F.array(
            *(
                F.xxhash64(F.lit(band), *bins[band :: self.bands])
                for band in range(self.bands)
            )
        )
        band_keys = F.when(
            F.expr(f"isnull({' | '.join(bins)})"), densified_keys
        ).otherwise(direct_keys)
        return (
            hashes.groupBy(*keys)
            .agg(*map(aggregate_bin_min, range(len(bins))))
            .select(*keys, band_keys.alias("bands"))
        )

    def verify(self, pairs: DataFrame, lines: DataFrame) -> DataFrame:
        """Compute ``is_similar`` for each (``node``, ``other``) pair from the exact Jaccard similarity of its lines.

        Many pairs share the same ``other``, so its shingles are computed once, before the join.
        """
        other_shingles = lines.withColumnRenamed("node", "other").join(
            pairs, "other", "left_semi"
        )
        other_shingles = other_shingles.select(
            "other", self._exact.shingle_set("line").alias("theirs")
        ).hint("rebalance")
        pair_shingles = (
            pairs.join(lines, "node")
            .join(other_shingles, "other")
            .withColumn("ours", self._exact.shingle_set("line"))
        )
        union_size = F.size(F.array_union("ours", "theirs"))
        sizes = pair_shingles.withColumns(
            {"total": F.size("ours") + F.size("theirs"), "either": union_size}
        )
        similarity = (F.col("total") - F.col("either")) / F.col("either")
        return sizes.select(
            "node", "other", (similarity >= self.threshold).alias("is_similar")
        )

    def sketches(self, lines: DataFrame) -> DataFrame:
        """Replace each ``node``'s ``line`` with the ``SKETCH`` columns: a shingle count and an XOR bitmap.

        Each shingle toggles one bit, so shared shingles cancel out when two bitmaps are compared.
        """
        # With more shingles per row, the generated method becomes too large for the JVM to compile.
        hash_cols = _HASHES[:8]
        shingle_sets = lines.select(
            "node", self._exact.shingle_set("line").alias("shingles")
        )
        starts = F.explode(
            F.sequence(F.lit(0), F.size("shingles") - 1, F.lit(len(hash_cols)))
        )
        # Pad each line's last row with zeros, which leave the bitmap unchanged.
        padded_hashes = (
            f"coalesce(get(shingles, start + {i}), 0L) AS {name}"
            for i, name in enumerate(hash_cols)
        )
        word_indices = (
            f"({name} >>> 32) * {len(_WORDS)} >> 32 AS {name}_word"
            for name in hash_cols
        )
        bitmasks = (
            f"shiftleft(bigint({name} != 0), int({name} & 63)) AS {name}_bit"
            for name in hash_cols
        )
        rows = shingle_sets.withColumn("start", starts).selectExpr(
            "node", "size(shingles) AS size", *padded_hashes
        )
        rows = rows.selectExpr("node", "size", *word_indices, *bitmasks)

        def aggregate_word(word_idx: int) -> Column:
            xor_expr = " ^ ".join(
                f"if({name}_word = {word_idx}, {name}_bit, 0L)" for name in hash_cols
            )
            return F.coalesce(
                _filter_aggregate_by_slot(f"bit_xor({xor_expr})", word_idx), F.lit(0)
            ).alias(_WORDS[word_idx])

        rows = rows.withColumn(
            "touched", _slot_bitmask(f"{name}_word" for name in hash_cols)
        )
        return rows.groupBy("node", "size").agg(
            *map(aggregate_word, range(len(_WORDS)))
        )

    def may_be_similar(self, prefix: str) -> Column:
        """Return a predicate that is false only if a row's sketch and its ``prefix`` sketch rule out a match.

        This is the bitmap filter of Sandes et al. (2020): each differing bit implies a shingle unique to one line.
        """

        def build_hamming_sql(words: list[str]) -> str:
            if len(words) == 1:
                return f"bit_count({words[0]} ^ {prefix}{words[0]})"
            return (
                f"({build_hamming_sql(words[::2])} + {build_hamming_sql(words[1::2])})"
            )

        max_distance = (F.col("size") + F.col(f"{prefix}size")) * (
            (1 - self.threshold) / (1 + self.threshold)
        )
        return F.expr(build_hamming_sql(_WORDS)) <= max_distance + 1e-6

    @property
    def _exact(self) -> _Shingler:
        return _Shingler(self.shingle_size, "UTF-32", width=4)


def _slot_bitmask(slots: Iterable[str]) -> Column:
    """Build a bitmask of the few aggregates that a row's shingles affect, so the rest can skip the row."""
    return F.expr(" | ".join(f"shiftleft(1L, ({slot}) & 63)" for slot in slots))


def _filter_aggregate_by_slot(aggregate: str, slot: int) -> Column:
    return F.expr(f"{aggregate} FILTER (WHERE (touched >> {slot % 64}) & 1 = 1)")
