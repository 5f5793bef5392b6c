"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits that stand for the keys of a table, 16 MB in all.
KEY_BITS = 1 << 27


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a lookup table after counting that it holds at most ``max_rows`` rows.

    Only ``max_rows + 1`` rows are counted. Beyond the bound the table is
    joined as is, and Spark's adaptive execution picks the strategy from the
    measured sizes at run time.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def mark_possible(df: DataFrame, keys: DataFrame, on: Sequence[str], name: str) -> DataFrame:
    """Add the boolean ``name``, false only where ``keys`` holds no row with the same ``on`` columns.

    The keys are sent to all executors as a bitmap of their hashes. Its size doesn't
    depend on their number, so neither the driver nor an executor ever holds them all. A few rows
    without a key are marked too; where they matter, a join must follow, which then moves few rows.
    """
    place = F.pmod(F.xxhash64(*on), F.lit(KEY_BITS))
    bits = keys.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    placed = df.withColumn("_bucket", F.bitmap_bucket_number(place))
    return placed.join(F.broadcast(bits), "_bucket", "left").select(*df.columns, held.alias(name))


def possible_matches(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """The rows of ``df`` that may have a match in ``keys``; see ``mark_possible``."""
    return mark_possible(df, keys, on, "_possible").where("_possible").drop("_possible")
