"""Bloom filter joins that avoid shuffling wide rows with no match in the lookup table.

A key set that is too large to broadcast may still fit as a Bloom filter, at a few bits per key. The filter is a
DataFrame of bitmaps: one key hash selects a bitmap, and another selects bits in it (Putze, Sanders and Singler,
"Cache-, hash- and space-efficient Bloom filters", 2007). It is built by an aggregation and applied by a broadcast join.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platbook.operators.sizing import (
    SizedFrame,
    broadcast_limit,
    lookup_join,
    checkpoint_and_measure,
)
from platbook.sources.workspace import checkpoint

# Spark's bitmaps have a fixed size of 2**15 bits, so one 64-bit hash yields four bit positions.
BIT_POSITION_BITS = 15
BITMAP_BITS = 1 << BIT_POSITION_BITS
# The false positive rate is about 1 in 400 at BITS_PER_KEY, and 1 in 6 at the minimum useful size.
BITS_PER_KEY = 16
MIN_BITS_PER_KEY = 4


class BloomFilter(NamedTuple):
    """A blocked Bloom filter of ``size`` bitmaps and the schema of its key columns. Empty bitmaps are not stored."""

    bitmaps: DataFrame
    size: int
    key_types: dict[str, str]

    def possible(self, rows: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus some false positives."""
        return self._joined(rows, "left_semi")

    def ruled_out(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter, the complement of ``possible``."""
        return self._joined(rows, "left_anti")

    def _joined(self, rows: DataFrame, how: str) -> DataFrame:
        if dict(rows.select(*self.key_types).dtypes) != self.key_types:
            raise TypeError(
                f"The keys must be {self.key_types}: equal values of other types hash differently."
            )
        bucket, positions = _bitmap_address(list(self.key_types), self.size)
        bit_checks = (
            _is_set(self.bitmaps["_bitmap"], position) for position in positions
        )
        return rows.join(
            F.broadcast(self.bitmaps),
            reduce(and_, bit_checks, bucket == self.bitmaps["_number"]),
            how,
        )


def build_bloom_filter(
    frame: DataFrame, keys: Sequence[str], count: int
) -> BloomFilter | None:
    """Build a Bloom filter for up to ``count`` keys. Return ``None`` if no useful filter fits the broadcast limit."""
    max_bitmaps = 8 * broadcast_limit(frame.sparkSession) // BITMAP_BITS
    size = min(1 + count * BITS_PER_KEY // BITMAP_BITS, max_bitmaps)
    if size < max(1, math.ceil(count * MIN_BITS_PER_KEY / BITMAP_BITS)):
        return None
    bucket, positions = _bitmap_address(keys, size)
    bits = frame.select(
        bucket.alias("_number"), F.explode(F.array(*positions)).alias("place")
    )
    bitmaps = bits.groupBy("_number").agg(
        F.bitmap_construct_agg("place").alias("_bitmap")
    )
    return BloomFilter(checkpoint(bitmaps), size, dict(frame.select(*keys).dtypes))


def bloom_lookup_join(
    rows: DataFrame,
    table: DataFrame | SizedFrame,
    keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Run ``lookup_join`` on wide, mostly unmatched rows, shuffling only those that pass a Bloom filter.

    Join key types must match on both sides. If even the Bloom filter is too large to broadcast, all rows are shuffled.
    """
    table = table if isinstance(table, SizedFrame) else checkpoint_and_measure(table)
    bloom_filter = (
        None
        if table.fits_broadcast()
        else build_bloom_filter(table.frame, keys, table.rows)
    )
    if bloom_filter is None:
        return lookup_join(rows, table, keys, how)
    joined = lookup_join(bloom_filter.possible(rows), table, keys, how)
    keeps_unmatched = how in ("left", "left_anti")
    return (
        joined.unionByName(bloom_filter.ruled_out(rows), allowMissingColumns=True)
        if keeps_unmatched
        else joined
    )


def _bitmap_address(keys: Sequence[str], size: int) -> tuple[Column, list[Column]]:
    """Return a key's bucket number and its bit positions within that bucket's bitmap."""
    key_hash = F.xxhash64(*keys)
    shifts = range(0, 64 - BIT_POSITION_BITS, BIT_POSITION_BITS)
    positions = [
        F.shiftright(F.xxhash64(key_hash), shift).bitwiseAND(BITMAP_BITS - 1)
        for shift in shifts
    ]
    return F.pmod(key_hash, F.lit(size)), positions


def _is_set(bitmap: Column, position: Column) -> Column:
    byte = F.substring(bitmap, F.shiftright(position, 3).cast("int") + 1, 1)
    return (
        F.bit_get(
            F.conv(F.hex(byte), 16, 10).cast("int"), position.bitwiseAND(7).cast("int")
        )
        == 1
    )
