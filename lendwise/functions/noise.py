"""Keyed random draws: the value depends only on a seed and a row's key.

``randn(seed)`` changes with partitioning and with retries on another
executor; these draws do not, so reruns, streams and backfills agree.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendwise.functions.numeric import col_of

TWO_POW_32 = 4294967296.0


def _box_muller(a: Column, b: Column) -> Column:
    u = (a + F.lit(0.5)) / F.lit(TWO_POW_32)
    v = (b + F.lit(0.5)) / F.lit(TWO_POW_32)
    return F.sqrt(F.lit(-2.0) * F.ln(u)) * F.cos(F.lit(2.0 * math.pi) * v)


def _hex_to_long(hex_text: Column) -> Column:
    return F.conv(hex_text, 16, 10).cast("bigint")


def md5_key_text(seed: int, *keys) -> Column:
    """``seed|key1|key2...`` with dates as yyyy-MM-dd."""
    return F.concat_ws("|", F.lit(str(seed)), *[col_of(k).cast("string") for k in keys])


def md5_normal(seed: int, *keys) -> Column:
    """Standard-normal draw from the MD5 of ``seed|key...``.

    The first and second groups of eight hex digits, read as unsigned 32-bit
    integers a and b, give u = (a + 0.5) / 2^32 and v = (b + 0.5) / 2^32;
    z = sqrt(-2 ln u) cos(2 pi v).
    """
    h = F.md5(md5_key_text(seed, *keys))
    return _box_muller(_hex_to_long(F.substring(h, 1, 8)), _hex_to_long(F.substring(h, 9, 8)))


def hash_normal(seed: int, *keys) -> Column:
    """Standard-normal draw from a 64-bit xxHash of the key columns.

    Cheaper than :func:`md5_normal` for simulations that draw millions of
    values; the two 32-bit halves of the hash feed Box-Muller.
    """
    h = F.xxhash64(F.lit(seed), *[col_of(k) for k in keys])
    low = F.pmod(h, F.lit(4294967296))
    high = F.shiftrightunsigned(h, 32)
    return _box_muller(high.cast("double"), low.cast("double"))
