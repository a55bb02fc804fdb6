"""Seeded MD5-based hashing: reproducible sampling, bootstrap weights and user splits.

Randomness is a pure function of (seed, replicate, user_id), so results do not change with
partitioning, retries or executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296


def _text(c: Column | str | int) -> Column:
    if isinstance(c, (int, str)) and not isinstance(c, bool):
        return F.lit(str(c)) if isinstance(c, int) else F.col(c).cast("string")
    return c.cast("string")


def md5_prefix_hex(seed: int | Column, replicate: Column | str | int, user_id: Column | str) -> Column:
    """The first 8 hex digits of md5('<seed>-<replicate>-<user_id>') as a lowercase string.

    Fixed-width lowercase hex sorts exactly like the number it spells, so ordering and
    threshold tests can use the string and skip the base conversion.
    """
    text = F.concat_ws("-", _text(seed), _text(replicate), _text(user_id))
    return F.substring(F.md5(text), 1, 8)


def hex_threshold(value: int) -> str:
    """``value`` in [0, 2^32) as 8 lowercase hex digits, comparable with ``md5_prefix_hex``."""
    if not 0 <= value < TWO_POW_32:
        raise ValueError("threshold must be in 0 .. 2^32-1")
    return format(value, "08x")


def md5_prefix32(seed: int | Column, replicate: Column | str | int, user_id: Column | str) -> Column:
    """The first 8 hex digits of md5('<seed>-<replicate>-<user_id>') as an integer in [0, 2^32)."""
    return F.conv(md5_prefix_hex(seed, replicate, user_id), 16, 10).cast("long")


def md5_uniform(seed: int | Column, replicate: Column | str | int, user_id: Column | str) -> Column:
    """A uniform draw in [0, 1) from the seeded MD5 prefix."""
    return md5_prefix32(seed, replicate, user_id).cast("double") / float(TWO_POW_32)


def md5_mod(text: Column, n: int) -> Column:
    """The whole 128-bit MD5 digest of ``text``, read as an unsigned big-endian integer, modulo n.

    Folds four 32-bit words: acc = (acc * 2^32 + word) mod n, which never overflows a long for
    n below 2^31.
    """
    if not 0 < n < 2**31:
        raise ValueError("n must be in 1 .. 2^31-1")
    digest = F.md5(text)
    acc = F.lit(0).cast("long")
    for i in range(4):
        word = F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long")
        acc = F.pmod(acc * F.lit(TWO_POW_32) + word, F.lit(n).cast("long"))
    return acc.cast("int")
