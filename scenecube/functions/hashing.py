"""Seeded, partition-independent pseudo-random integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_uniform(key: Column, n) -> Column:
    """``int(first 8 hex digits of md5(key), 16) mod n``.

    The value depends on the key text alone, so it is the same under any
    partitioning, retry or engine.
    """
    h = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")
    return (h % (n if isinstance(n, Column) else F.lit(n))).cast("int")
